"""Online late-risk model: naive Bayes per carrier, updated incrementally each period.

The model is a table with one row per carrier, context feature value (`circumstance`) and `period`. lines and
late_lines are decayed counts from all earlier periods; new_lines and new_late_lines are the period's own counts.
An empty `circumstance` marks the carrier-level totals. Input lines must have a sequential `period` index column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.models.delivery import context_features
from cargoloom.operators.ranking import top_n_per_group
from cargoloom.operators.skew import Lookup
from cargoloom.schemas import MESSAGE_ID

_KEY_COLUMNS = ("carrier", "circumstance")
_COUNT_COLUMNS = ("lines", "late_lines")
_NEW_COUNT_COLUMNS = ("new_lines", "new_late_lines")
# Pseudo-count that smooths each feature value's late rate towards the carrier's base rate.
_PRIOR_LINES = 10


def update_model(
    previous_state: DataFrame | None, lines: DataFrame, decay_factor: float
) -> DataFrame:
    """Compute the model for each period in `lines`, resuming from an earlier model's `get_latest_state`, if given.

    Counts are multiplied by `decay_factor` once per period. Each key's periods are folded in order,
    so the arithmetic is identical however the input is batched.
    """
    feature = F.explode(F.array(F.lit(""), *_context_features())).alias("circumstance")
    observations = lines.select(
        _carrier(), feature, "period", "late_delivery_risk"
    ).selectExpr(
        *_KEY_COLUMNS,
        "period",
        *[f"0D AS {name}" for name in _COUNT_COLUMNS],
        "bigint(late_delivery_risk <=> 0 OR late_delivery_risk <=> 1) AS new_lines",
        "bigint(late_delivery_risk <=> 1) AS new_late_lines",
    )

    def accumulate_counts(acc: Column, row: Column) -> Column:
        previous = F.element_at(acc, -1)
        decay = F.pow(decay_factor, row["period"] - previous["period"])
        for count_col, new_count_col in zip(_COUNT_COLUMNS, _NEW_COUNT_COLUMNS):
            row = row.withField(
                count_col, (previous[count_col] + previous[new_count_col]) * decay
            )
        return F.array_append(acc, row)

    return (
        (
            observations
            if previous_state is None
            else observations.unionByName(previous_state)
        )
        .filter("circumstance IS NOT NULL")
        .groupBy(*_KEY_COLUMNS, "period")
        .agg(*m.summed(*_COUNT_COLUMNS, *_NEW_COUNT_COLUMNS))
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.array_sort(
                F.collect_list(F.struct("period", *_COUNT_COLUMNS, *_NEW_COUNT_COLUMNS))
            ).alias("rows")
        )
        .select(
            *_KEY_COLUMNS,
            F.inline(
                F.aggregate(
                    F.slice("rows", 2, F.size("rows")),
                    F.slice("rows", 1, 1),
                    accumulate_counts,
                )
            ),
        )
    )


def get_latest_state(model: DataFrame) -> DataFrame:
    """Return the latest row for each key, which is all the state that later periods need."""
    return top_n_per_group(model, _KEY_COLUMNS, [F.desc("period")], 1).drop("list_rank")


def score(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Add late_probability and lines_learned (the carrier's decayed line count), using only earlier periods.

    A line's log-odds are the carrier's base log-odds plus each context feature's deviation from them.
    """
    counts_lookup = Lookup(
        model.drop(*_NEW_COUNT_COLUMNS), [*_KEY_COLUMNS, "period"], is_stored=True
    )

    def with_counts(df: DataFrame, feature: Column) -> DataFrame:
        keyed = df.drop(*_COUNT_COLUMNS).withColumn("circumstance", feature)
        return counts_lookup.join(keyed, spread_by=MESSAGE_ID, how="left").fillna(
            0, subset=_COUNT_COLUMNS
        )

    base_rate = F.col("usual_share")
    scored = (
        with_counts(lines.select("*", _carrier()), F.lit(""))
        .withColumns(
            {
                "usual_share": F.expr("(late_lines + 1) / (lines + 2)"),
                "lines_learned": F.col("lines"),
            }
        )
        .withColumn("log_odds", _log_odds(base_rate))
    )
    smoothed_rate = (F.col("late_lines") + _PRIOR_LINES * base_rate) / (
        F.col("lines") + _PRIOR_LINES
    )
    updated_log_odds = (
        F.col("log_odds") + _log_odds(smoothed_rate) - _log_odds(base_rate)
    )
    for feature in _context_features():
        scored = with_counts(scored, feature).withColumn("log_odds", updated_log_odds)
    return scored.selectExpr(
        *lines.columns, "1 / (1 + exp(-log_odds)) AS late_probability", "lines_learned"
    )


def _carrier() -> Column:
    return F.coalesce("shipping_mode", F.lit("")).alias("carrier")


def _context_features() -> list[Column]:
    """Encode each context feature as a string like 'weekday=2'. Missing values stay null and add no evidence."""
    return [
        F.concat(F.lit(f"{name}="), value) for name, value in context_features().items()
    ]


def _log_odds(probability: Column) -> Column:
    return F.ln(probability / (1 - probability))
