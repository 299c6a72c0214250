"""Match 64-bit fingerprints within a Hamming radius using covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a non-zero vector of radius + 1 bits, and each such vector v defines a mask:
the positions whose vector has an odd inner product with v. The vectors of `radius` positions cannot span
the space, so some v is orthogonal to all of them. Two fingerprints that differ only at those positions are
equal under v's mask. There are no false negatives, and every mask keeps about half of the bits.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.llm.workers import map_batches
from cargoloom.operators.skew import Lookup

MAX_RADIUS = 5


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build masks that all keep `fixed_bits`, such that any `radius` other bits are cleared by at least one mask."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"The radius must lie between 0 and {MAX_RADIUS}: the number of tables doubles with it."
        )
    # Sort unit vectors first so that every mask gets some positions from the final, partial round-robin cycle.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [1 << bit for bit in range(64) if not fixed_bits >> bit & 1]
    return [
        fixed_bits
        + sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = 512
) -> DataFrame:
    """Return edges `a`, `b` that give the same connected components as all fingerprint pairs within `radius`.

    The `fingerprint` column holds distinct longs. Each bucket yields fewer edges than it has fingerprints.
    Buckets larger than `bucket_limit` are split by a second covering family over the masked-out bits, which
    also has no false negatives. About a quarter of the bits then remain masked out, so at radius 3 a bucket
    holds at most 2^15 fingerprints regardless of the number of near-duplicates. `bucket_limit` only affects
    the execution plan.
    """
    coarse_masks = covering_masks(radius)
    num_tables = len(coarse_masks)
    masks = np.array(
        coarse_masks
        + [fine for mask in coarse_masks for fine in covering_masks(radius, mask)],
        np.uint64,
    )
    bucket_key = F.col("fingerprint").bitwiseAND(_long_array(masks)[F.col("table")])

    hashed = fingerprints.select(
        "fingerprint",
        F.explode(F.sequence(F.lit(0), F.lit(num_tables - 1))).alias("table"),
    )
    hashed = hashed.withColumn("key", bucket_key)
    hot_keys = Lookup(
        hashed.groupBy("table", "key").count().filter(F.col("count") > bucket_limit),
        ["table", "key"],
    )
    first_fine_table = (F.col("table") + 1) * num_tables
    fine_tables = F.sequence(first_fine_table, first_fine_table + num_tables - 1)
    final_tables = F.when(F.col("count").isNull(), F.array("table")).otherwise(
        fine_tables
    )
    buckets = (
        hot_keys.join(hashed, spread_by=["fingerprint"], how="left")
        .select("fingerprint", F.explode(final_tables).alias("table"))
        .repartition("table", bucket_key)
        .sortWithinPartitions(bucket_key, "table")
    )
    return map_batches(
        buckets,
        partial(_find_partition_edges, masks=masks, radius=radius),
        "a long, b long",
    )


def _long_array(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values.view(np.int64))})")


def _find_partition_edges(
    batches: Iterator[pa.RecordBatch], masks: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges from rows sorted by bucket.

    A bucket may cross a batch boundary, so each batch's last bucket is reprocessed with the next batch.
    """
    fingerprints = np.empty(0, np.uint64)
    table_ids = np.empty(0, np.int32)
    for batch in batches:
        fingerprints = np.concatenate(
            [fingerprints, batch["fingerprint"].to_numpy().view(np.uint64)]
        )
        table_ids = np.concatenate([table_ids, batch["table"].to_numpy()])
        keys = fingerprints & masks[table_ids]
        bucket_ids = np.cumsum(
            np.r_[False, (keys[1:] != keys[:-1]) | (table_ids[1:] != table_ids[:-1])]
        )
        roots = fingerprints[_find_component_roots(fingerprints, bucket_ids, radius)]
        is_non_root = roots != fingerprints
        yield pa.record_batch(
            {
                "a": fingerprints[is_non_root].view(np.int64),
                "b": roots[is_non_root].view(np.int64),
            }
        )
        fingerprints = fingerprints[bucket_ids == bucket_ids[-1]]
        table_ids = table_ids[bucket_ids == bucket_ids[-1]]


def _find_component_roots(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's component, connecting same-bucket pairs within `radius`."""
    indices = np.arange(len(fingerprints))
    remaining_in_bucket = (
        np.searchsorted(bucket_ids, bucket_ids, side="right") - indices - 1
    )
    parents, left = indices.copy(), indices
    for offset in range(1, remaining_in_bucket.max() + 1):
        left = left[remaining_in_bucket[left] >= offset]
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset]) <= radius
        ]
        _union(parents, matches, matches + offset)
    return _find(parents, indices)


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        left, right = left[left != right], right[left != right]
        parents[np.maximum(left, right)] = np.minimum(left, right)


def _find(parents: np.ndarray, indices: np.ndarray) -> np.ndarray:
    while ((roots := parents[indices]) != parents[roots]).any():
        parents[indices] = parents[roots]
    return roots
