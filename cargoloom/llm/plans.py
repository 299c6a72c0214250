"""End-to-end jobs that read the `documents` table from a data directory and return one row per document."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoloom.llm import (
    bpe,
    curriculum,
    identifiers,
    language_id,
    language_model,
    quality_ledger,
    sanitisation,
    secret_scan,
    simhash,
)
from cargoloom.llm.columns import is_held_out
from cargoloom.llm.spans import Detector, format_spans
from cargoloom.llm.workers import map_column_batches

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Overall weights are 5, 2 and 1. High weights decay over the course of training, and low weights ramp up.
SOURCE_SCHEDULES = ((6.0, 5.5, 3.0), (2.0,), (0.5, 0.75, 2.0))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the minimum id in its group.

    Groups are connected components of documents linked by a Hamming distance of at most 3.
    """
    groups = simhash.near_duplicate_groups(
        documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans detected in each document."""
    findings = secret_scan.find_secrets(documents(spark, data_dir))
    return findings.select(
        "doc_id", *_span_summary_columns(F.col("secrets"), secret_scan.DETECTORS)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on 90% of the corpus and return each document's log10 probability and unigram baseline."""
    model, scores = language_model.train_and_score(
        documents(spark, data_dir), is_training=~is_held_out(10)
    )
    return scores.select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on 80% of the corpus and predict each document's language."""
    docs = documents(spark, data_dir)
    held_out = is_held_out(5)
    classifier = language_id.train_classifier(docs.filter(~held_out))
    predictions = language_id.identify_language(docs, classifier)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 checksums of its token ids and decoded bytes."""
    tokenizer = bpe.Tokenizer(bpe.read_ranks(folder=tokenizer_dir))
    encoded = bpe.encode(documents(spark, data_dir), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        map_column_batches(_hash_token_ids, F.col("token_ids"), "string").alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and when each document is sampled in a corpus-sized training mix of up to three epochs."""
    docs = documents(spark, data_dir)
    return curriculum.plan_mix(
        docs, curriculum.assign_schedules_round_robin(docs, SOURCE_SCHEDULES)
    ).report()


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the basic and standard policies."""
    ledger = quality_ledger.write_ledger(documents(spark, data_dir))
    return quality_ledger.apply_policy(ledger, quality_ledger.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_ledger.BASIC_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans in each document that contain personal identifiers (PII) or terms that reveal them."""
    findings = sanitisation.sanitise(
        documents(spark, data_dir).select("doc_id", "text")
    )
    return findings.select(
        "doc_id", *_span_summary_columns(F.col("findings"), identifiers.DETECTORS)
    )


def _span_summary_columns(
    spans: Column, detectors: tuple[Detector, ...]
) -> list[Column]:
    """Build columns for the span count per detector, a checksum of those spans, and the list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    kinds = [detector.kind for detector in detectors]
    counts = [
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    return [
        *counts,
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _hash_token_ids(lists: pa.ListArray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
        pa.string(),
    )
