"""Tests for language identification, using held-out texts and a naive Bayes reference without feature hashing."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargoloom.llm import language_id, plans
from cargoloom.llm.language_id import (
    identify_language,
    filter_by_language_score,
    train_classifier,
)
from tests.compare import collect_records, values
from tests.llm.corpus import documents, make_documents, prose, with_clashing_columns

SYLLABLES = {"north": "ka lo mi ne su", "south": "zé ûr yx ka qa"}
LABELLED_DOCS = [
    {"text": prose(seed, 40, syllables), "lang": lang}
    for lang, syllables in SYLLABLES.items()
    for seed in range(3)
]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_classifier(
        documents(
            spark,
            [*LABELLED_DOCS, {"text": "123", "lang": "digits"}, {"text": "no label"}],
        )
    )


def count_ngrams(text: str) -> Counter:
    normalised = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return Counter(
        normalised[i : i + order]
        for order in (1, 2)
        for i in range(len(normalised) - order + 1)
    )


def test_predicts_language_of_held_out_documents(spark, realistic):
    labels = {row["doc_id"]: row["lang"] for row in realistic.rows}
    held_out = collect_records(
        plans.language_predictions(spark, realistic.folder).filter("held_out")
    )
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) > 0.98
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, corpus):
    predictions = collect_records(plans.language_predictions(spark, corpus.folder))
    expected = Counter(
        (row["doc_id"], not any(map(str.isalpha, row["text"] or "")))
        for row in corpus.rows
    )
    assert (
        Counter((row["doc_id"], row["lang_pred"] == "und") for row in predictions)
        == expected
    )
    assert all(
        row["score"] == 0 if row["lang_pred"] == "und" else 0 < row["score"] <= 1
        for row in predictions
    )


def test_score_matches_tempered_naive_bayes_posterior(spark):
    text, num_buckets = "Ka, 12 zéka lo!", 2**20
    counts_per_lang = [
        sum(
            (count_ngrams(row["text"]) for row in LABELLED_DOCS if row["lang"] == lang),
            Counter(),
        )
        for lang in SYLLABLES
    ]
    north_log_prob, south_log_prob = (
        sum(
            n * math.log((counts[ngram] + 0.1) / (counts.total() + 0.1 * num_buckets))
            for ngram, n in count_ngrams(text).items()
        )
        for counts in counts_per_lang
    )
    expected = 1 / (
        1
        + math.exp(
            -abs(north_log_prob - south_log_prob) / math.sqrt(2 * len(" ka zéka lo \0"))
        )
    )
    model = train_classifier(
        documents(spark, LABELLED_DOCS), max_order=2, bucket_bits=20
    )
    assert values(
        identify_language(documents(spark, make_documents([text])), model),
        "lang_pred",
        "score",
    ) == [
        (
            "north" if north_log_prob > south_log_prob else "south",
            pytest.approx(expected, rel=1e-5),
        )
    ]


def test_prediction_uses_full_text_and_ignores_other_columns_and_rows(
    spark, classifier
):
    mostly_south = prose(7, 30_000, SYLLABLES["north"]) + prose(
        8, 90_000, SYLLABLES["south"]
    )
    texts = ["ka", mostly_south, "ka", None, "ka"]
    docs = with_clashing_columns(
        documents(spark, make_documents(texts, lang="north"), partitions=1)
    )
    predictions = values(
        identify_language(docs, classifier), "doc_id", "lang_pred", "score"
    )
    first_pred, long_text_pred, second_pred, _, third_pred = [
        row[1:] for row in predictions
    ]
    assert long_text_pred == ("south", 1.0)
    assert first_pred == second_pred == third_pred


def test_filter_drops_low_confidence_rows_and_keeps_others_unchanged(spark, classifier):
    texts = [
        prose(9, 30, SYLLABLES["south"]),
        "ka",
        "совсем другие буквы " * 50,
        "42",
        None,
    ]
    docs = with_clashing_columns(documents(spark, make_documents(texts)))
    assert collect_records(
        filter_by_language_score(docs, classifier)
    ) == collect_records(docs.filter("doc_id = 0"))


def test_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = documents(spark, make_documents(["text", "42", None]))
    assert values(filter_by_language_score(docs, train_classifier(docs)), "text") == [
        "text"
    ]


def test_breaks_ties_by_language_order_and_tolerates_invalid_utf8(spark):
    docs = documents(spark, [{"lang": "b"}, {"lang": "a"}]).withColumn(
        "text", F.lit(b"same \xff").cast("string")
    )
    assert (
        values(identify_language(docs, train_classifier(docs)), "lang_pred", "score")
        == [("a", 0.5)] * 2
    )


def test_rejects_matrix_exceeding_max_cells(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MATRIX_CELLS", 2**17 + 1)
    with pytest.raises(ValueError, match="too many languages"):
        train_classifier(documents(spark, LABELLED_DOCS))
