"""Evaluate models on holdout data and write the metrics to the warehouse."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoloom.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


def evaluate_classifier(
    scored: DataFrame, label_col: str, score_col: str, num_bins: int = 10_000
) -> DataFrame:
    """Return one row with a binary classifier's ROC AUC, share of positive labels and mean predicted probability.

    The AUC is computed from a histogram of the scores to avoid sorting the input rows.
    Scores in the same bin count as ties.
    """
    histogram = scored.groupBy(F.floor(F.col(score_col) * num_bins).alias("step")).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
        F.sum(score_col).alias("scores"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - F.col("negatives") / 2
    )
    return histogram.withColumn("outranked", negatives_below).selectExpr(
        "try_divide(sum(positives * outranked), double(sum(positives)) * sum(negatives)) AS area_under_roc",
        "sum(positives) / sum(positives + negatives) AS positive_share",
        "sum(scores) / sum(positives + negatives) AS mean_score",
    )


def mean_absolute_errors(
    scored: DataFrame, label_col: str, *prediction_cols: str
) -> DataFrame:
    """Return one row with the mean absolute error of each prediction column, named <column>_error."""
    return scored.selectExpr(
        *[f"avg(abs({name} - {label_col})) AS {name}_error" for name in prediction_cols]
    )


def write_metrics(
    warehouse: Warehouse, name: str, metrics: DataFrame, model_path: str | None = None
) -> None:
    """Write a row of metrics to the <name>_quality table, with the model path if given, and log it."""
    if model_path:
        metrics = metrics.withColumn("model_path", F.lit(model_path))
    log.info(
        "%s: %s", name, warehouse.replace(f"{name}_quality", metrics).first().asDict()
    )
