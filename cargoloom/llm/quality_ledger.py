"""Quality ledger: compute metrics once per text, then apply and compare policies using only a failure bitmask.

Never change the meaning of a rule's bit. A new or modified rule needs a new bit, and a new rule set needs
a new policy version, so that stored ledgers and the filter results derived from them stay reproducible.
"""

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.llm.columns import with_struct_fields
from cargoloom.llm.workers import map_column_batches, to_utf8_bytes
from cargoloom.session import new_folder, write_parquet


class QualityMetrics(NamedTuple):
    """Counts computed over a full text. Words are split on ASCII whitespace, and blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_cut_lines: int
    n_top_word: int
    n_upper_words: int
    n_letterless_words: int


class Rule(NamedTuple):
    """A quality rule: its bit in the failure bitmask and the SQL predicate on the metrics that sets it."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(3, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(4, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(5, "shouting", "100 * n_upper_words > 50 * n_words"),
    Rule(6, "one_word_dominates", "100 * n_top_word > 30 * n_words"),
    Rule(7, "few_letters", "100 * n_letterless_words > 40 * n_words"),
    Rule(8, "cut_off_lines", "100 * n_cut_lines > 50 * n_lines"),
)


class Policy(NamedTuple):
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        bit_by_name = {rule.name: rule.bit for rule in rules}
        return sum(1 << bit_by_name[name] for name in set(self.rules))

    def keeps(self, rules: Sequence[Rule] = RULES) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return F.col("failures").bitwiseAND(self.mask(rules)) == 0


BASIC_POLICY = Policy(1, ("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    2,
    BASIC_POLICY.rules
    + (
        "many_symbols",
        "odd_word_length",
        "repeated_lines",
        "shouting",
        "one_word_dominates",
        "few_letters",
    ),
)
STRICT_POLICY = Policy(3, STANDARD_POLICY.rules + ("cut_off_lines",))

_SYMBOLS = b"#*$%&|<>"
_ELLIPSES = (b"...", "…".encode())
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_ASCII_LETTERLESS_WORD = re.compile(rb" [^ A-Za-z\x80-\xff]+(?= )")
_METRICS_TYPE = pa.struct(dict.fromkeys(QualityMetrics._fields, pa.int64()))


def evaluate_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the `QualityMetrics` columns for each full `text` and a `failures` bitmask of the rules it fails.

    Null text is treated as empty, so it fails `too_short`. Rows are evaluated independently.
    """
    if (
        not len(rules)
        == len({rule.name for rule in rules})
        == len({rule.bit for rule in rules} & set(range(63)))
    ):
        raise ValueError(
            "Each rule needs a name of its own and a bit of its own, from 0 to 62."
        )
    metrics = map_column_batches(
        lambda texts: pa.array(
            [tuple(_compute_metrics(text)) for text in texts.to_pylist()], _METRICS_TYPE
        ),
        to_utf8_bytes("text"),
        ", ".join(f"{name} long" for name in QualityMetrics._fields),
    )
    failures = sum(
        (F.when(F.expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules),
        F.lit(0).cast("long"),
    )
    return with_struct_fields(docs, metrics).withColumn("failures", failures)


def write_ledger(
    docs: DataFrame, path: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write and return a ledger of each row's `doc_id` (passed through as is), metrics and `failures`, without text.

    The ledger is written to a new directory at `path`, or under the cluster's shared directory by default.
    """
    ledger = evaluate_rules(docs.select("doc_id", "text"), rules).drop("text")
    path = path or new_folder(docs.sparkSession, "ledger")
    write_parquet(ledger, path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add a `kept` flag for rows that pass the policy, along with the `policy_version` applied."""
    return ledger.withColumns(
        {"kept": policy.keeps(rules), "policy_version": F.lit(policy.version)}
    )


def compute_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """For each `rule`, count the documents `failing` it and the documents and words that only it would reject.

    The latter are recovered by removing a rule that is `in_policy`, or lost by adding one that is not. `fails_with`
    is the bitmask of other rules that every failing document also fails. An empty ledger returns no rows.
    """
    failure_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_bits = F.create_map(
        *[F.lit(value) for rule in rules for value in (rule.name, 1 << rule.bit)]
    )
    failures = F.col("failures")
    bit = F.col("bit")
    mask = F.lit(policy.mask(rules))
    fails_rule = failures.bitwiseAND(bit) != 0
    is_sole_failure = failures.bitwiseAND(mask.bitwiseOR(bit)) == bit
    return (
        failure_counts.select("*", F.explode(rule_bits).alias("rule", "bit"))
        .groupBy("rule", (bit.bitwiseAND(mask) != 0).alias("in_policy"))
        .agg(
            F.sum(F.col("docs") * fails_rule.cast("int")).alias("failing"),
            F.sum(F.col("docs") * is_sole_failure.cast("int")).alias("decided_docs"),
            F.sum(F.col("words") * is_sole_failure.cast("int")).alias("decided_words"),
            F.bit_and(F.when(fails_rule, failures.bitwiseXOR(bit))).alias("fails_with"),
        )
    )


def _compute_metrics(text: bytes) -> QualityMetrics:
    words = text.split()
    padded_text = b" ".join([b"", *words, b""])
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return QualityMetrics(
        n_words=len(words),
        word_chars=len(padded_text.translate(None, _UTF8_CONTINUATIONS + b" ")),
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_trigram_words(words),
        n_lines=len(lines),
        n_cut_lines=sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
        n_top_word=max(Counter(words).values(), default=0),
        n_upper_words=sum(map(bytes.isupper, words)),
        n_letterless_words=len(_ASCII_LETTERLESS_WORD.findall(padded_text)),
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    """Count the words covered by a repeated trigram, including its first occurrence."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
