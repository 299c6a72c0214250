"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.operators.skew import Lookup
from cargoloom.session import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected `node` with a representative node of its component as `label`.

    `edges` has long columns `a` and `b`. Each iteration merges every node into its lowest-ranked neighbour
    under a new pseudo-random ranking and keeps only the edges between the resulting groups. The graph shrinks
    by a constant fraction per iteration regardless of topology, and high-degree nodes are pre-aggregated and
    salted. Iterations are written to Parquet so that the number of read tasks shrinks with the graph; a
    checkpoint would keep the original partition count.
    """
    label_lookups = []
    edges = _deduplicate_edges(edges)
    while not label_lookups or not edges.isEmpty():
        label_lookups.append(
            _build_label_lookup(_min_rank_neighbours(edges, seed=len(label_lookups)))
        )
        edges = _deduplicate_edges(
            _relabel(
                _relabel(edges, "a", "b", label_lookups[-1]),
                "b",
                "a",
                label_lookups[-1],
            )
        )
    labels = label_lookups.pop()
    for previous_labels in reversed(label_lookups):
        members = _relabel(
            previous_labels.rows.toDF("member", "group"), "group", "member", labels
        )
        labels = _build_label_lookup(
            members.select(F.col("member").alias("node"), F.col("group").alias("label"))
        )
    return labels.rows


def _build_label_lookup(labels: DataFrame) -> Lookup:
    return Lookup(scratch_table(labels), ["node"], is_stored=True)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return scratch_table(canonical_edges.filter(F.col("a") != F.col("b")).distinct())


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_rank_node = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_rank_node.alias("label")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("label", rank("label")).alias("label")
    )


def _relabel(
    pairs: DataFrame, target_col: str, other_col: str, labels: Lookup
) -> DataFrame:
    joined = labels.join(
        pairs.withColumnRenamed(target_col, "node"), spread_by=[other_col], how="left"
    )
    return joined.select(F.coalesce("label", "node").alias(target_col), other_col)
