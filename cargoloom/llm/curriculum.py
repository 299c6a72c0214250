"""Mixing sources by weights that change over the course of training, in SQL functions alone.

A source's *schedule* is its weight at evenly spaced points from the start of training (0) to its end (1),
with straight lines between them. Its integral is the source's overall weight and decides how many words
the source gives. The integral up to a point is the source's demand so far; each draw of a document gets
the position at which that demand reaches the words drawn up to its middle.

Only the final join and sort move texts. All sums within a source run over range slices, so a source of
any size is spread over the cluster, and no step gathers the sources in one place.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.llm.columns import (
    let,
    deduplicate_by_key,
    unpack_row_columns,
    prefix_scan,
    text_or_empty,
    word_count,
)
from cargoloom.operators.skew import Lookup, running_total
from cargoloom.session import cut_lineage, scratch_table

_TIE_BREAKS = ["doc_id", "text_hash", "row_id"]


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: the `copies` of each row of `docs` in `allocation`, and each copy's `position` in `draws`."""

    docs: DataFrame
    allocation: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """For each row: `doc_id`, `size`, `source_size`, the source's `target`, the words `taken`, `positions`.

        Rows come in the order of their first draws, and those that are never drawn come last.
        """
        drawn = self.draws.groupBy("row_id").agg(
            F.sum("size").alias("taken"),
            F.array_sort(F.collect_list("position")).alias("positions"),
        )
        return (
            self.allocation.join(drawn, "row_id", "left")
            .orderBy(F.col("positions").asc_nulls_last(), "doc_id")
            .withColumns(
                {
                    "taken": F.coalesce("taken", F.lit(0)),
                    "positions": F.coalesce("positions", F.array()),
                }
            )
            .select("doc_id", "size", "source_size", "target", "taken", "positions")
        )

    def in_training_order(self, draws_per_task: int = 1000) -> DataFrame:
        """The rows of `docs` once per draw, with `epoch` and `position`, range-sorted by position.

        Rows that agree in `doc_id`, `source` and `text` stand in for one another. If such repeats have more
        than `draws_per_task` draws between them, the draws are spread over tasks, which changes the plan only.
        """
        identity = F.to_json(F.struct("doc_id", "key", "text_hash")).alias("identity")
        draws = self.draws.select(identity, "epoch", "position")
        rows = deduplicate_by_key(self.docs, F.to_json(F.struct(*_document_key())))
        if (
            draws.groupBy("identity")
            .count()
            .filter(F.col("count") > draws_per_task)
            .isEmpty()
        ):
            drawn = rows.join(draws, "identity")
        else:
            drawn = Lookup(rows, ["identity"]).join(draws, spread_by=["position"])
        in_order = drawn.orderBy("position", "identity")
        return in_order.select(
            *unpack_row_columns(self.docs, without=("epoch", "position")),
            "epoch",
            "position"
        )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times all words of `docs`, by one row of `source` and `weights` per source.

    The sources share the budget by overall weight. None gives more than `max_epochs` times its size; the
    excess goes to the others, and is left unspent once all are at their limit. Null is a source like any
    other, and a source without a schedule gives nothing. A single weight is a constant one.

    Documents are drawn whole, each as often as the others of its source or once more, in a new order for
    each epoch. A source misses its target by at most half a document. A repeated row is a document of its
    own. One without words, a null text included, is never drawn. The same rows and seed give the same plan.
    """
    sized = docs.select(*_document_key(), word_count(text_or_empty()).alias("size"))
    sized = scratch_table(sized.withColumn("row_id", F.monotonically_increasing_id()))
    sources = Lookup(
        _with_targets(_join_schedules(sized, schedules), budget, max_epochs), ["key"]
    )
    with_targets = sources.join(sized, spread_by=["row_id"]).select(
        *sized.columns, "source_size", "target"
    )
    allocation = scratch_table(_with_copies(with_targets, seed))

    epochs = F.explode(F.sequence(F.lit(1), "copies")).alias("epoch")
    draws = allocation.filter(F.col("copies") > 0).select(*sized.columns, epochs)
    draws = draws.withColumn(
        "lot", F.xxhash64(F.lit(seed), "epoch", "doc_id", "text_hash")
    )
    draws = sources.join(
        running_total(draws, ["key"], ["epoch", "lot", *_TIE_BREAKS], "size"),
        spread_by=["row_id"],
    )
    position = _schedule_position(
        (F.col("running") - F.col("size") / 2) / F.col("total")
    )
    return MixPlan(
        docs,
        allocation,
        scratch_table(
            draws.select(*sized.columns, "epoch", position.alias("position"))
        ),
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Deal these schedules, over and over, to the sources in the order of their code points, with null last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    sources = sources.withColumns({"is_null": F.isnull("source"), "one": F.lit(1)})
    choices = F.array(
        *[
            F.array(*[F.lit(float(weight)) for weight in weights])
            for weights in schedules
        ]
    )
    turn = ((F.col("running") - 1) % len(schedules)).cast("int")
    return running_total(sources, [], ["is_null", "source"], "one").select(
        "source", choices[turn].alias("weights")
    )


def _source_key() -> Column:
    """The source as a value that is never null."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")


def _document_key() -> list[Column]:
    return [F.col("doc_id"), _source_key(), F.xxhash64("text").alias("text_hash")]


def _join_schedules(sized: DataFrame, schedules: DataFrame) -> DataFrame:
    """Each source's size, `weights`, the integral at the end of each stretch (`demand`), and overall `weight`."""
    schedules = schedules.select(_source_key(), F.col("weights").cast("array<double>"))
    schedules = cut_lineage(
        schedules.groupBy("key").agg(
            F.min("weights").alias("given"), F.count("*").alias("rows")
        )
    )
    is_sound = (F.size("given") > 0) & F.forall(
        "given", lambda weight: (weight >= 0) & (weight < math.inf)
    )
    if not schedules.filter((F.col("rows") > 1) | ~is_sound.eqNullSafe(True)).isEmpty():
        raise ValueError(
            "A source may have one schedule, of one or more weights that are finite and not negative."
        )

    given = F.coalesce("given", F.array(F.lit(0.0)))
    weights = F.col("weights")
    stretches = F.size(weights) - 1
    areas = F.transform(
        F.slice(weights, 2, stretches),
        lambda right, at: (weights[at] + right) / 2 / stretches,
    )
    return cut_lineage(
        sized.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(schedules, "key", "left")
        .withColumn(
            "weights",
            F.when(F.size(given) == 1, F.concat(given, given)).otherwise(given),
        )
        .select(
            "key",
            "source_size",
            "weights",
            prefix_scan(areas, operator.add).alias("demand"),
        )
        .withColumn("weight", F.element_at("demand", -1))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Raise the words per unit of weight until what the sources at their limit cannot give is shared out."""
    limit = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_full = F.col("weight") * level >= limit
        unclaimed = budget * F.sum("source_size") - F.sum(
            F.when(is_full, limit).otherwise(0.0)
        )
        # Decimals add up alike in any order.
        open_weight = F.sum(F.when(~is_full, F.col("weight").cast("decimal(38,18)")))
        raised = sources.agg(F.try_divide(unclaimed, open_weight)).first()[0]
        if raised is None or raised <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, limit))
        level = raised


def _with_copies(rows: DataFrame, seed: int) -> DataFrame:
    """Add `copies`: the source's whole epochs, and one more for the documents that make up the rest of its target.

    A lottery picks about the right share of them. With the winners from large to small and the others from
    small to large behind them, the cut at the exact number of words falls among the smallest documents.
    """
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rest = F.col("target") - F.floor(epochs) * F.col("source_size")
    lot = F.xxhash64(F.lit(seed), "doc_id", "text_hash") / 2.0**64 + 0.5
    wins = (lot < epochs % 1) & (F.col("size") <= rest)
    queued = rows.withColumns(
        {"lot": lot, "place": F.when(wins, -F.col("size")).otherwise(F.col("size"))}
    )
    once_more = (F.col("running") - F.col("size") / 2 <= rest).cast("int")
    copies = F.when(
        F.col("size") > 0, F.floor(epochs).cast("int") + once_more
    ).otherwise(0)
    summed = running_total(queued, ["key"], ["place", "lot", *_TIE_BREAKS], "size")
    return summed.select(*rows.columns, copies.alias("copies"))


def _schedule_position(share: Column) -> Column:
    """Where a source has demanded this share of its words. Within a stretch the integral is a parabola."""
    weights = F.col("weights")
    demand = F.col("demand")
    stretches = F.size("demand")
    wanted = share * F.col("weight")

    def within(stretch: Column) -> Column:
        rest = (wanted - F.coalesce(F.get(demand, stretch - 1), F.lit(0.0))) * stretches
        left = weights[stretch]
        right = weights[stretch + 1]
        weight_there = F.sqrt(
            F.greatest(left**2 + 2 * (right - left) * rest, F.lit(0.0))
        )
        return (
            stretch
            + F.coalesce(F.try_divide(2 * rest, left + weight_there), F.lit(0.0))
        ) / stretches

    return let(F.size(F.filter(demand, lambda reached: reached < wanted)), within)
