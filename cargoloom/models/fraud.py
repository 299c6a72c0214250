"""Score orders for suspected fraud using features available at order time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.functions.numbers import finite
from cargoloom.functions.times import utc_hour_of_day
from cargoloom.models.linear import Predictor
from cargoloom.schemas import SUSPECTED_FRAUD

_CATEGORICAL_COLUMNS = ("payment_type", "customer_segment", "market")


def orders(order_lines: DataFrame) -> DataFrame:
    """Deduplicate lines and aggregate to one row per order with order_date, is_suspected and the model inputs."""
    min_aggs = [
        F.min(name).alias(name) for name in ("order_date", *_CATEGORICAL_COLUMNS)
    ]
    return (
        order_lines.filter("order_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("order_id", "order_item_id")
        .agg(
            *min_aggs,
            F.max(finite("sales")).alias("sales"),
            F.bool_or(F.equal_null("order_status", F.lit(SUSPECTED_FRAUD))).alias(
                "is_suspected"
            ),
        )
        .groupBy("order_id")
        .agg(
            *min_aggs,
            F.sum("sales").alias("order_value"),
            F.bool_or("is_suspected").alias("is_suspected"),
        )
    )


def _build_features() -> dict[str, Column]:
    """Build the features, binning time by 3 hours and log2 order value by 0.25 to limit cardinality for grouping."""
    return {
        **{name: F.col(name) for name in _CATEGORICAL_COLUMNS},
        "time_of_day": F.floor(utc_hour_of_day("order_date") / 3).cast("string"),
        "value_scale": F.rint(F.log2(F.greatest(finite("order_value"), F.lit(1.0))) * 4)
        / 4,
    }


FRAUD_PREDICTOR = Predictor(
    output="fraud_score",
    label="is_suspected",
    is_probability=True,
    traits=_build_features,
)
