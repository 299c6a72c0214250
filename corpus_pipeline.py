"""Pipeline that converts raw documents to token ids in training order.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
return the `documents` columns and drop any others. Every stage accepts empty input.
"""

from argparse import ArgumentParser

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoloom.llm import bpe, curriculum, language_id, secret_scan, simhash
from cargoloom.llm.plans import DOCUMENT_COLUMNS, SOURCE_SCHEDULES, documents
from cargoloom.operators.skew import Lookup, running_total
from cargoloom.session import build_session, scratch_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents it cannot classify confidently.

    Documents whose text is null or contains no letters are dropped. Unlabelled documents can still pass.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return language_id.filter_by_language_score(
        docs, language_id.train_classifier(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars` for redacted rows only. No rows are dropped."""
    redacted_df = secret_scan.redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, F.col("text").alias("original"))
    )
    n_chars = F.when(F.col("text") != F.col("original"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times according to its source weight, then sort into training order."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    mix = curriculum.plan_mix(
        docs, curriculum.assign_schedules_round_robin(docs, SOURCE_SCHEDULES)
    )
    return mix.in_training_order().select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with `token_ids` and `n_tokens`. Null text produces no tokens.

    `sequence` is the zero-based row index in storage order. It records the training order, since Spark does
    not guarantee the order in which files are read. It is null for rows not read directly from files.
    """
    encoded_df = bpe.encode(_with_sequence(docs), bpe.Tokenizer(bpe.read_ranks()))
    return encoded_df.select(
        "doc_id", "lang", "source", "sequence", "n_tokens", "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each output as Parquet in the shared directory."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


def _with_sequence(docs: DataFrame) -> DataFrame:
    try:
        metadata = docs.metadataColumn("_metadata")
        indexed_df = docs.select(
            *DOCUMENT_COLUMNS,
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("row")
        )
    except AnalysisException:
        return docs.select(
            *DOCUMENT_COLUMNS, F.lit(None).cast("long").alias("sequence")
        )
    file_counts = running_total(
        indexed_df.groupBy("file").count(), [], ["file"], "count"
    )
    file_offsets = Lookup(
        file_counts.select("file", (F.col("running") - F.col("count")).alias("first")),
        ["file"],
    )
    return file_offsets.join(indexed_df, spread_by=["row"]).withColumn(
        "sequence", F.col("first") + F.col("row")
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="From raw documents to token ids in training order."
    )
    parser.add_argument("data", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
