"""Helpers for handling data skew, where one key or one file holds most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoloom.functions.json_text import row_json
from cargoloom.session import core_count, cut_lineage

BROADCAST_LIMIT = "spark.cargoloom.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_HASH_ENTRY_BYTES = 80
_HOT_KEY_SHARE = 0.002


def has_few_tasks(scan_df: DataFrame) -> bool:
    """Return whether a file scan has so few partitions that most cores would be idle."""
    return (
        scan_df.select().rdd.getNumPartitions() < core_count(scan_df.sparkSession) / 2
    )


def repartition_if_needed(rows: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Repartition the output of a file scan if it would otherwise leave most cores idle.

    This is worthwhile before parsing or encoding text, which costs far more than a shuffle.
    """
    return rows.repartition(*by) if has_few_tasks(rows) else rows


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the rows' size in a join hash table as their JSON size plus a per-entry overhead."""
    row_bytes = F.octet_length(row_json()) + _HASH_ENTRY_BYTES
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether the given size is within the configured broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_LIMIT))
    )


def is_hot_key(rows: DataFrame, key: Sequence[str], share: float) -> Column:
    """Return a predicate matching every key with more than `share` of the rows, with a few false positives possible.

    Candidates are found in one pass with 1 / share counters, without shuffling the rows.
    """
    hash_sql = f"xxhash64({', '.join(key)})"
    candidates = (
        rows.selectExpr(f"{hash_sql} AS digest").freqItems(["digest"], share).first()[0]
    )
    return (
        F.expr(f"{hash_sql} IN ({', '.join(map(str, candidates))})")
        if candidates
        else F.lit(False)
    )


class Lookup:
    """A lookup table with one row per key, for joining to large inputs with skewed join keys.

    The table is materialized and sized once, and broadcast if it is small. Otherwise hot keys are
    salted across all shuffle partitions, and only their lookup rows are replicated. Pass
    `is_stored` to skip materializing rows that are cheap to read again.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], is_stored: bool = False):
        self.rows = rows if is_stored else cut_lineage(rows)
        self._key = list(key)
        self.is_broadcast = fits_broadcast(
            rows.sparkSession, estimate_size_bytes(self.rows)
        )

    def join(
        self, facts: DataFrame, spread_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join facts (left) to the lookup. The salt is a hash of `spread_by`, which should vary within a key."""
        if self.is_broadcast:
            return facts.join(F.broadcast(self.rows), self._key, how)
        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = F.when(
            is_hot_key(facts, self._key, _HOT_KEY_SHARE), num_partitions
        ).otherwise(1)
        salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
        salted_lookup = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_facts.join(
            salted_lookup.hint("merge"), [*self._key, "_salt"], how
        ).drop("_salt")


def running_total(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `running`, the inclusive cumulative sum of `value_col` per key, and `total`, the sum for the whole key.

    A plain window would sort a whole key in one task. Instead, the rows are range-partitioned evenly;
    each partition computes a local cumulative sum, offset by the key's total in earlier partitions.
    Keys must not be null, and `order_by` must be unique within a key.
    """
    partition_key = [*key, "_slice"]
    partitioned = cut_lineage(
        rows.repartitionByRange(*key, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    key_window = Window.partitionBy(*key)
    partition_offsets = (
        partitioned.groupBy(*partition_key)
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *partition_key,
            (F.sum("_sum").over(key_window.orderBy("_slice")) - F.col("_sum")).alias(
                "_start"
            ),
            F.sum("_sum").over(key_window).alias("total"),
        )
    )
    local_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.withColumn("_within", F.sum(value_col).over(local_window))
        .join(partition_offsets.hint("merge"), partition_key)
        .withColumn("running", F.col("_start") + F.col("_within"))
        .drop("_slice", "_start", "_within")
    )
