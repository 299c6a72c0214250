"""Read CSV exports as raw, undecoded lines with the columns file_name, line_no and line_bytes."""

import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoloom.operators.skew import Lookup
from cargoloom.session import cut_lineage

_LINE_FIELDS = "file_name string, line_no bigint, line_bytes binary"
_GLOB_CHARACTER = re.compile(r"[][*?{}\\]")


class ExportSource(Protocol):
    def file_names(self) -> DataFrame:
        """Return one row per currently available file_name."""

    def lines(self, files_df: DataFrame | None = None) -> DataFrame:
        """Read the lines of all files, or only those in `files_df`, a materialized table of distinct file names."""


@dataclass(frozen=True)
class ExportLinesTable:
    """Exports that a collector has already ingested into a Parquet table of lines."""

    spark: SparkSession
    path: str

    def file_names(self) -> DataFrame:
        return self.lines().select("file_name").distinct()

    def lines(self, files_df: DataFrame | None = None) -> DataFrame:
        df = self.spark.read.schema(_LINE_FIELDS).parquet(self.path)
        if files_df is None:
            return df
        return Lookup(files_df, ["file_name"], is_stored=True).join(
            df, spread_by=["line_no"], how="left_semi"
        )


@dataclass(frozen=True)
class CsvFolder:
    """A CSV file or a flat directory of CSV files, with one record per line."""

    spark: SparkSession
    path: str

    def file_names(self) -> DataFrame:
        return self._listing().select("file_name")

    def lines(self, files_df: DataFrame | None = None) -> DataFrame:
        """Read files in parallel splits, numbering lines consecutively across the splits of each file.

        The text source returns bytes without decoding them. Row positions are checkpointed
        because two scans may split the files differently. Only the requested files are opened.
        """
        paths = [self.path] if files_df is None else self._paths_of(files_df)
        if not paths:
            return self.spark.read.schema(_LINE_FIELDS).parquet()
        raw_df = self.spark.read.text(paths).select(
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.col("value").cast("binary").alias("line_bytes"),
        )
        lines_df = cut_lineage(
            raw_df.withColumn("position", F.monotonically_increasing_id())
        )
        split_key = ["file_name", "file_block_start"]
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("file_block_start")
        )
        offsets_df = (
            lines_df.groupBy(*split_key)
            .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
            .select(
                *split_key, (cumulative_lines - F.col("last_position")).alias("shift")
            )
        )
        joined_df = Lookup(offsets_df, split_key).join(lines_df, spread_by=["position"])
        return joined_df.select(
            "file_name", F.expr("position + shift AS line_no"), "line_bytes"
        )

    def _paths_of(self, files_df: DataFrame) -> list[str]:
        """Return the files' glob-escaped paths. Collecting is safe, as the driver already holds the full listing."""
        matched_df = self._listing().join(files_df, "file_name", "left_semi")
        return [
            _GLOB_CHARACTER.sub(r"\\\g<0>", row.path) for row in matched_df.collect()
        ]

    def _listing(self) -> DataFrame:
        files_df = (
            self.spark.read.format("binaryFile").load(self.path).filter("length > 0")
        )
        return files_df.select("_metadata.file_name", "path")
