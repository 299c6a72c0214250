"""Finding and removing credentials, in SQL functions alone and without a shuffle.

Patterns find what announces itself: a value assigned to a name like `password` (`assign`), a cloud access
key (`access`), a long hexadecimal number (`hex`). Tests of randomness add the keys that do not (`random`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.llm.columns import let, text_or_empty, with_struct_fields
from cargoloom.llm.randomness import randomness_tests, select_random_candidates
from cargoloom.llm.spans import (
    Detector,
    drop_extra_fields,
    sort_by_start,
    replace_spans,
)

RANDOM_KIND = "random"
MIN_LENGTH = 16

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_PLAIN_WORD_PATTERN = "^(?:[A-Z]?[a-z]++|[A-Z]++)$"


def _assigned_value_length(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2))


DETECTORS = (
    Detector(
        "assign", _ASSIGNMENT_PATTERN, lambda match: _assigned_value_length(match) >= 12
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
)


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Add `secrets`, the spans found in each whole `text`, by start and then in the order of the kinds above.

    Spans of different kinds may overlap. A null or empty text has none. Tokens of at least `min_length`
    characters are tested for randomness, and the rate of false discoveries is controlled within each
    text, so a row's result does not depend on other rows.
    """
    return with_struct_fields(
        docs,
        F.struct(
            drop_extra_fields(_secret_spans(false_discovery_rate, min_length)).alias(
                "secrets"
            )
        ),
    )


def redact_secrets(
    docs: DataFrame,
    marker: str = "[SECRET]",
    false_discovery_rate: float = 0.05,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Put the marker into `text` for what `find_secrets` finds. An assignment keeps its name; null stays null."""

    def secret_part(found: Column) -> Column:
        value_start = F.when(
            found["kind"] == "assign",
            found["end"] - _assigned_value_length(found["text"]),
        )
        return found.withField("start", value_start.otherwise(found["start"]))

    parts = F.transform(_secret_spans(false_discovery_rate, min_length), secret_part)
    redacted = replace_spans(
        F.col("text").cast("string"), parts, lambda _: F.lit(marker)
    )
    return with_struct_fields(docs, F.struct(redacted.alias("text")))


def _secret_spans(false_discovery_rate: float, min_length: int) -> Column:
    if min_length < 2 or not 0 < false_discovery_rate < 1:
        raise ValueError(
            "Tokens need two characters to be tested, and the rate must lie between 0 and 1."
        )
    text = text_or_empty()
    tested = F.transform(
        _extract_candidates(text, min_length),
        lambda token: token.withField(
            "p_value", randomness_tests(token["text"], one_sided=True)["p_value"]
        ),
    )
    random = F.transform(
        let(
            tested,
            lambda tokens: select_random_candidates(tokens, false_discovery_rate),
        ),
        lambda token: token.dropFields("p_value"),
    )
    return sort_by_start(
        F.concat(*[detector.find(text) for detector in DETECTORS], random)
    )


def _extract_candidates(text: Column, min_length: int) -> Column:
    """Whole runs of the encodings' characters, and their alphanumeric parts, since a key may follow a prefix.

    Plain words never pass for random. They are left out, or they would use up the error rate and hide keys.
    """

    def runs(characters: str) -> Column:
        pattern = f"(?<![{characters}])[{characters}]{{{min_length},}}"
        return Detector(
            RANDOM_KIND, pattern, lambda token: ~token.rlike(_PLAIN_WORD_PATTERN)
        ).find(text)

    def with_parts(whole: Column) -> Column:
        has_parts = F.exists(whole, lambda token: token["text"].rlike("[+/_-]"))
        return F.when(
            has_parts, let(F.array_sort(F.concat(whole, runs("A-Za-z0-9"))), each_once)
        ).otherwise(whole)

    def each_once(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda token, at: ~token.eqNullSafe(F.get(ordered, at - 1))
        )

    return let(runs("A-Za-z0-9+/_-"), with_parts)
