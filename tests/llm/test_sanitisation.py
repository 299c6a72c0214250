"""Tests for detecting and redacting PII and quasi-identifiers. All names, addresses and numbers are fictitious."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from cargoloom.llm import plans
from cargoloom.llm.sanitisation import DisclosurePolicy, find_risky_terms, sanitise
from tests.compare import assert_same_rows, collect_records, values
from tests.llm.corpus import documents, make_documents, sha256, with_clashing_columns

ASCII_TERM_PATTERN = "[a-z0-9]+"
FRAGMENTS = [
    "4111 1111 1111 1111",
    "4111-1111-1111-1112",
    "+1 (555) 010-99",
    *"10.0. 255 256 a @ x.invalid".split(),
]
FILLER_TEXTS = ["write to the market at once or ask the mayor"] * 50
ENTITY_MENTION_TEXTS = [
    "write to Zelda at z@example.invalid",
    "ask Zelda Marsh at Z@EXAMPLE.invalid or the market",
    "ask Zelda",
]


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_identifier_spans(text: str) -> list[tuple]:
    # Skip texts made of one repeated character: they cannot match, and Python's regex search is quadratic on them.
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text if len(set(text)) > 1 else "")
        if is_valid(match[0])
    ]


def reference_terms(text: str) -> list[str]:
    return re.findall(ASCII_TERM_PATTERN, text.lower())


def add_generalised_terms(terms: list[str]) -> list[str]:
    return [*terms, *(term[:2] + "*" for term in terms)]


def plain_mentions(text: str) -> tuple[list[str], list[list[str]], list[str]]:
    """Return the mentioned entities, the terms before, between and after mentions, and the terms inside mentions."""
    entities = []
    gaps = []
    mention_terms = []
    max_end = 0
    for kind, start, end in sorted(
        reference_identifier_spans(text), key=lambda span: span[1]
    ):
        if start >= max_end:
            entities.append(
                f"{kind} {extract_digits(text[start:end]) if kind in ('card', 'phone') else text[start:end]}"
            )
            gaps.append(reference_terms(text[max_end:start]))
            mention_terms += reference_terms(text[start:end])
        max_end = max(max_end, end)
    return entities, [*gaps, reference_terms(text[max_end:])], mention_terms


def reference_risks(texts: list[str]) -> Counter:
    """Map each risky term or generalisation to its maximum distinct context count over the entities it discloses."""
    terms = reference_terms(" ".join(texts))
    term_counts = Counter(add_generalised_terms(terms))
    context_sizes = Counter()
    cooccurrences = Counter()
    contexts, risks = defaultdict(set), Counter()
    for entities, gaps, mention_terms in map(plain_mentions, texts):
        non_context_terms = (
            mention_terms
            + gaps[0][:-8]
            + [term for gap in gaps[1:-1] for term in gap[8:-8]]
            + gaps[-1][8:]
        )
        cooccurrences.update(
            product(set(entities), add_generalised_terms(non_context_terms))
        )
        for i, entity in enumerate(entities):
            context_terms = (
                gaps[i][8 if i and entities[i - 1] == entity else 0 :][-8:]
                + gaps[i + 1][:8]
            )
            context_sizes[entity] += len(context_terms)
            for candidate in add_generalised_terms(context_terms):
                cooccurrences[entity, candidate] += 1
                contexts[entity, candidate].add(tuple(context_terms))
    for (entity, candidate), distinct_contexts in contexts.items():
        if (
            cooccurrences[entity, candidate]
            >= term_counts[candidate]
            * (context_sizes[entity] / len(terms)) ** (1 - 0.9)
            > 0
        ):
            risks[candidate] = max(risks[candidate], len(distinct_contexts))
    return risks


def reference_term_spans(text: str, risks: Counter) -> list[tuple]:
    min_contexts = 1 if reference_identifier_spans(text) else 2
    risky_matches = [
        match
        for match in re.finditer(ASCII_TERM_PATTERN, text.lower())
        if risks[match[0]] >= min_contexts
    ]
    return sorted(
        ("removed" if risks[match[0][:2] + "*"] else "generalised", *match.span())
        for match in risky_matches
    )


def reference_report(row: dict, risks: Counter | None = None) -> dict:
    text = row["text"] or ""
    identifier_spans = reference_identifier_spans(text)
    counts = {
        f"n_{kind}": sum(span[0] == kind for span in identifier_spans)
        for kind in PATTERNS
    }
    all_spans = (
        identifier_spans + reference_term_spans(text, risks)
        if risks
        else identifier_spans
    )
    identifier_spans_str, all_spans_str = (
        ",".join(":".join(map(str, span)) for span in spans)
        for spans in (identifier_spans, all_spans)
    )
    return {
        "doc_id": row["doc_id"],
        **counts,
        "base_sha256": sha256(identifier_spans_str),
        "spans": all_spans_str,
    }


def assert_identifiers_match_reference(spark, corpus) -> None:
    findings = collect_records(plans.personal_data_findings(spark, corpus.folder))
    for row in findings:
        row["spans"] = re.sub(",(generalised|removed):[0-9:]+", "", row["spans"])
    assert_same_rows(findings, [reference_report(row) for row in corpus.rows])


def assert_all_spans_match_reference(spark, corpus) -> None:
    risks = reference_risks([row["text"] for row in corpus.rows])
    findings = collect_records(plans.personal_data_findings(spark, corpus.folder))
    assert_same_rows(findings, [reference_report(row, risks) for row in corpus.rows])


def sanitise_texts(spark, texts: list[str | None], **policy_kwargs) -> list[str | None]:
    docs = with_clashing_columns(documents(spark, make_documents(texts + FILLER_TEXTS)))
    results = [
        text
        for _, text in values(
            sanitise(docs, DisclosurePolicy(**policy_kwargs)), "doc_id", "sanitised"
        )
    ]
    assert results[len(texts) :] == FILLER_TEXTS
    return results[: len(texts)]


def test_identifiers_match_reference_without_flagging_other_texts(spark, corpus):
    assert_identifiers_match_reference(spark, corpus)


def test_overlapping_identifiers_match_reference(spark, write_corpus):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS + list(" .+_-0📦"), k=50)) for _ in range(500)
    ]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0000000000255.0.0.1", "📦".join(texts)]
    assert_all_spans_match_reference(spark, write_corpus(make_documents(texts)))


def test_disclosure_is_pmi_normalised_by_entity_information_content(spark):
    total_terms = 10 * len(FILLER_TEXTS) + 7 + 10 + 2
    context_size = 4 + 7
    zelda_disclosure = math.log(2 / 3 * total_terms / context_size) / math.log(
        total_terms / context_size
    )
    risky_terms_df = find_risky_terms(
        documents(spark, make_documents(ENTITY_MENTION_TEXTS + FILLER_TEXTS)),
        DisclosurePolicy(threshold=0.8),
    )
    assert values(risky_terms_df) == [
        ("marsh", pytest.approx(1), "generalised"),
        ("zelda", pytest.approx(zelda_disclosure), "removed"),
    ]


def test_term_is_generalised_unless_generalisation_is_also_risky(spark, join_strategy):
    assert sanitise_texts(spark, [*ENTITY_MENTION_TEXTS, None, ""], threshold=0.8) == [
        "write to [REMOVED] at [EMAIL]",
        "ask [REMOVED] ma* at [EMAIL] or the market",
        "ask [REMOVED]",
        None,
        "",
    ]


def test_detects_name_in_text_without_identifiers(spark, write_corpus):
    corpus = write_corpus(make_documents(ENTITY_MENTION_TEXTS + FILLER_TEXTS * 2))
    spans_by_doc = dict(
        values(plans.personal_data_findings(spark, corpus.folder), "doc_id", "spans")
    )
    assert spans_by_doc[2] == "removed:4:9"
    assert {doc_id for doc_id, spans in spans_by_doc.items() if spans} == {0, 1, 2}


def test_min_contexts_elsewhere_limits_redaction_in_texts_without_identifiers(spark):
    texts = [*ENTITY_MENTION_TEXTS[:2], "ask Zelda the Marsh"]
    assert sanitise_texts(spark, texts, threshold=0.8)[2] == "ask [REMOVED] the Marsh"
    assert (
        sanitise_texts(spark, texts, threshold=0.8, min_contexts_elsewhere=1)[2]
        == "ask [REMOVED] the ma*"
    )


def test_policy_controls_redaction_scope_and_replacement(spark):
    assert sanitise_texts(
        spark,
        ENTITY_MENTION_TEXTS,
        threshold=0.8,
        everywhere=True,
        min_contexts=2,
        broader=lambda _: F.lit("X"),
    ) == [
        "write to X at [EMAIL]",
        "ask X Marsh at [EMAIL] or the market",
        "ask X",
    ]


def test_contexts_are_deduplicated_and_exclude_terms_outside_window(spark):
    duplicates = ["Quill the the Zelda 10.0.0.1"] * 3
    assert (
        sanitise_texts(spark, duplicates, window=2)
        == ["Quill the the [REMOVED] [IP]"] * 3
    )
    assert (
        sanitise_texts(spark, duplicates, min_contexts=2)
        == ["Quill the the Zelda [IP]"] * 3
    )


def test_repeated_names_outside_window_count_as_cooccurrences(spark, join_strategy):
    templates = [
        f"{{zelda}} {FILLER_TEXTS[0]} " * 4 + "{zelda} at {email}",
        f"{{quill}} {FILLER_TEXTS[0]} " * 4 + "{ip}",
        "{quill} at {ip}",
    ]
    raw_fields = {
        "zelda": "Zelda",
        "quill": "Quill",
        "email": "z@example.invalid",
        "ip": "10.0.0.1",
    }
    redacted_fields = {
        "zelda": "[REMOVED]",
        "quill": "[REMOVED]",
        "email": "[EMAIL]",
        "ip": "[IP]",
    }
    texts, expected = (
        [template.format(**fields) for template in templates]
        for fields in (raw_fields, redacted_fields)
    )
    assert sanitise_texts(spark, texts) == expected


def test_many_identifiers_in_one_text_avoid_quadratic_blowup(spark):
    text = " ".join(f"the user{number}@example.invalid" for number in range(20_000))
    assert sanitise_texts(spark, [text]) == [" ".join(["the [EMAIL]"] * 20_000)]
