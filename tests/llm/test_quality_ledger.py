"""Tests for quality rules, policies and ablations. The low-quality texts are synthetic."""

from collections import Counter
from functools import reduce
from operator import and_

import pyarrow.parquet as pq
import pytest

from cargoloom.llm import plans
from cargoloom.llm.quality_ledger import (
    BASIC_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Rule,
    compute_ablations,
    apply_policy,
    evaluate_rules,
    write_ledger,
)
from tests.compare import assert_same_rows, collect_records, values
from tests.llm.corpus import (
    documents,
    make_documents,
    prose,
    with_clashing_columns,
    words,
)

CLEAN_TEXT = prose(1, 100)
# Maps each rule name to a text that fails only that rule.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "many_symbols": CLEAN_TEXT.replace(" ", "## "),
    "odd_word_length": CLEAN_TEXT.replace(" ", "overlongsuffix "),
    "repeated_lines": "\n".join([CLEAN_TEXT, *"aabbababbaaa"]),
    "shouting": CLEAN_TEXT.upper(),
    "one_word_dominates": " ".join(f"buy w{number} x{number}" for number in range(40)),
    "few_letters": " ".join(f"{number} w{number}" for number in range(50)),
    "cut_off_lines": "\n".join(f"{prose(seed, 20)}…" for seed in range(5)),
}


def reference_measurements(row: dict) -> dict:
    text = row["text"] or ""
    tokens = words(row["text"])
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = sum(
        any(counts[trigram] > 1 for trigram in trigrams[max(i - 2, 0) : i + 1])
        for i in range(len(tokens))
    )
    lines = text.split("\n")
    return {
        "doc_id": row["doc_id"],
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": sum(
            bool(words(line)) and line in lines[:i] for i, line in enumerate(lines)
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens),
    }


def test_measurements_match_reference(spark, corpus):
    results_df = plans.quality_filter_results(spark, corpus.folder)
    expected = [reference_measurements(row) for row in corpus.rows]
    assert_same_rows(
        collect_records(results_df.drop("kept", "failures", "policy_version")), expected
    )
    assert results_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_filter_results_agree_with_labels(spark, realistic):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{realistic.folder}/labels.parquet").to_pylist()
    }
    results = values(
        plans.quality_filter_results(spark, realistic.folder).filter("NOT base_failed"),
        "doc_id",
        "kept",
    )
    label_matches = [
        kept == labels[doc_id] for doc_id, kept in results if doc_id in labels
    ]
    assert sum(label_matches) > 0.99 * len(label_matches) > 0


def test_each_rule_sets_its_own_bit(spark):
    docs = with_clashing_columns(
        documents(
            spark,
            make_documents(
                [*[LOW_QUALITY_TEXTS[rule.name] for rule in RULES], CLEAN_TEXT]
            ),
        )
    )
    expected = [1 << rule.bit for rule in RULES] + [0]
    assert values(evaluate_rules(docs), "doc_id", "failures") == list(
        enumerate(expected)
    )


def test_policies_apply_to_stored_ledger_without_text(spark, tmp_path):
    texts = [
        CLEAN_TEXT,
        LOW_QUALITY_TEXTS["cut_off_lines"],
        LOW_QUALITY_TEXTS["shouting"],
        None,
    ]
    write_ledger(documents(spark, make_documents(texts)), str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert "text" not in ledger_df.columns
    for policy, expected_ids in (
        (BASIC_POLICY, [0, 1, 2]),
        (STANDARD_POLICY, [0, 1]),
        (STRICT_POLICY, [0]),
    ):
        accepted_df = apply_policy(ledger_df, policy).filter("kept")
        assert values(accepted_df, "doc_id", "policy_version") == [
            (doc_id, policy.version) for doc_id in expected_ids
        ]


def test_ablations_match_toggling_each_rule(spark, corpus):
    ledger_df = write_ledger(plans.documents(spark, corpus.folder))
    entries = values(ledger_df, "failures", "n_words")
    mask = STANDARD_POLICY.mask()
    expected = []
    for rule in RULES if entries else ():
        bit = 1 << rule.bit
        other_failures = [failures ^ bit for failures, _ in entries if failures & bit]
        affected_sizes = [
            size
            for failures, size in entries
            if (failures & mask == 0) != (failures & (mask ^ bit) == 0)
        ]
        common_failures = reduce(and_, other_failures) if other_failures else None
        expected.append(
            (
                rule.name,
                rule.name in STANDARD_POLICY.rules,
                len(other_failures),
                len(affected_sizes),
                sum(affected_sizes),
                common_failures,
            )
        )
    assert values(compute_ablations(ledger_df)) == sorted(expected)


@pytest.mark.parametrize(
    "rule",
    [Rule(0, "new", "true"), Rule(20, "too_short", "true"), Rule(63, "new", "true")],
)
def test_rejects_rule_with_duplicate_name_or_unavailable_bit(spark, rule):
    with pytest.raises(ValueError, match="of its own"):
        evaluate_rules(documents(spark, []), [*RULES, rule])
