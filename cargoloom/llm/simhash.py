"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are ASCII-lowercased and split into words on ASCII whitespace. Shingles are all sliding windows
of `shingle_words` words, or the whole sequence if it is shorter. A fingerprint bit is set if it is set
in more than half of the shingles' XXH64 hashes. Texts with no words, including null, have fingerprint
zero and are clustered like any other text.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.llm.columns import deduplicate_by_key
from cargoloom.llm.components import connected_components
from cargoloom.llm.covering import spanning_edges
from cargoloom.llm.workers import map_column_batches, to_utf8_bytes
from cargoloom.operators.skew import Lookup
from cargoloom.session import scratch_table

_SEED = 42
_SHINGLES_PER_CHUNK = 65_536


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash fingerprint as a long."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_column_batches(compute_fingerprints, to_utf8_bytes(text), "long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, directly or
    transitively. Duplicate rows and ids are preserved. Null ids are clustered normally but ignored in the
    minimum, so `component_id` is null only if all ids in the component are null. No text is shuffled.
    """
    fingerprints = scratch_table(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    clustered = _cluster_fingerprints(fingerprints, "doc_id", max_distance)
    duplicates = scratch_table(clustered.filter("is_shared").drop("is_shared"))
    min_id_lookup = Lookup(
        duplicates.groupBy("label").agg(F.min("doc_id").alias("first_id")), ["label"]
    )
    component_lookup = Lookup(
        min_id_lookup.join(duplicates, spread_by=["fingerprint"]).select(
            "fingerprint", "first_id"
        ),
        ["fingerprint"],
    )
    return component_lookup.join(fingerprints, spread_by=["doc_id"], how="left").select(
        "doc_id", "fingerprint", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` component, the one with the minimum id, with all its columns.

    Ties on id are broken deterministically by row content. Texts are shuffled once.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints = docs.select(
        row_key.alias("identity"), simhash("text", shingle_words).alias("fingerprint")
    )
    clusters = _cluster_fingerprints(fingerprints, "identity", max_distance).groupBy(
        "label"
    )
    keys_to_keep = clusters.agg(F.to_json(F.min("identity")).alias("identity"))
    return (
        deduplicate_by_key(docs, F.to_json(row_key))
        .join(keys_to_keep, "identity", "left_semi")
        .select("row.*")
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, id_column: str, max_distance: int
) -> DataFrame:
    """Return each `fingerprint` with its minimum `id_column`, cluster `label` and `is_shared` (cluster has multiple rows).

    Fingerprints are deduplicated first, so exact duplicates add no cost to the similarity search.
    """
    distinct = scratch_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min(id_column).alias(id_column), F.count("*").alias("rows")
        )
    )
    labels = connected_components(
        spanning_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return distinct.join(labels, "fingerprint", "left").select(
        "fingerprint",
        id_column,
        (F.col("label").isNotNull() | (F.col("rows") > 1)).alias("is_shared"),
        F.coalesce("label", "fingerprint").alias("label"),
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )
