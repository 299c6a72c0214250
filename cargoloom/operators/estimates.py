"""Approximate aggregations that use mergeable sketches and samples to avoid a full shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.numbers import finite, percent
from cargoloom.functions.times import utc_date
from cargoloom.operators.ranking import top_n_per_group
from cargoloom.operators.skew import Lookup, is_hot_key

# 2 ** 13 HyperLogLog (HLL) registers give distinct counts a standard error of about 1.2%.
_SKETCH_BITS = 13
# A quantile's rank error is at most the value count divided by this accuracy.
_QUANTILE_ACCURACY = 2000


def _distinct_sketch(name: str, condition: Column | None = None) -> Column:
    """Build an HLL sketch of a column. Values are hashed first because the sketch ignores empty strings."""
    should_count = (
        F.isnotnull(name) if condition is None else F.isnotnull(name) & condition
    )
    return F.hll_sketch_agg(F.when(should_count, F.xxhash64(name)), _SKETCH_BITS)


def _distinct_count(sketch: Column) -> Column:
    """Estimate a distinct count. The self-union is needed because an unmerged sketch is sensitive to input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def city_distinct_counts(shipments: DataFrame) -> DataFrame:
    """Compute the exact row count and approximate distinct shipments and products per customer city name."""
    return (
        shipments.filter("customer_city IS NOT NULL")
        .groupBy(F.col("customer_city").alias("city_name"))
        .agg(
            m.row_count("item_rows"),
            _distinct_count(_distinct_sketch("shipment_id")).alias("approx_shipments"),
            _distinct_count(_distinct_sketch("product_name")).alias("approx_products"),
        )
    )


def estimate_rolling_customers(
    order_lines: DataFrame, window_days: int = 28
) -> DataFrame:
    """Estimate distinct customers, and those with a late order line, over a trailing window per order day.

    Builds each day's sketches once, then merges them across the window instead of replicating input rows.
    """
    daily_sketches = (
        order_lines.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy(utc_date("order_date").alias("day"))
        .agg(
            m.row_count("lines"),
            _distinct_sketch("customer_id").alias("customers"),
            _distinct_sketch("customer_id", m.is_late()).alias("delayed_customers"),
        )
    )
    return (
        daily_sketches.withColumn(
            "days_after", F.expr(f"explode(sequence(0, {window_days - 1}))")
        )
        .groupBy(F.date_add("day", "days_after").alias("order_day"))
        .agg(
            F.expr("sum(lines) FILTER (WHERE days_after = 0) AS day_lines"),
            _distinct_count(F.hll_union_agg("customers")).alias("approx_customers"),
            _distinct_count(F.hll_union_agg("delayed_customers")).alias(
                "approx_delayed_customers"
            ),
        )
        .filter("day_lines IS NOT NULL")
    )


def carrier_quantiles(shipments: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of shipping days and line sales per carrier."""
    measures = {
        "days_for_shipping_real": F.expr("double(days_for_shipping_real)"),
        "sales": finite("sales"),
    }
    summaries = [
        F.struct(
            F.count(column).alias("value_count"),
            F.percentile_approx(column, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        ).alias(name)
        for name, column in measures.items()
    ]
    return (
        shipments.filter("shipping_mode IS NOT NULL")
        .groupBy("shipping_mode")
        .agg(*summaries)
        .unpivot("shipping_mode", list(measures), "measure_name", "summary")
        .filter("summary.value_count > 0")
        .selectExpr(
            "shipping_mode",
            "measure_name",
            "summary.value_count",
            "summary.quantiles[0] AS p50",
            "summary.quantiles[1] AS p90",
            "summary.quantiles[2] AS p99",
        )
    )


def heavy_routes(shipments: DataFrame, one_in: int = 200) -> DataFrame:
    """Find heavy hitters: routes that account for at least 1 / `one_in` of all rows with a route.

    The first pass selects a few hundred candidates. The second counts them and combines all other routes
    into one group, so its shuffle and the following window handle only a few hundred rows. Counts are exact.
    """
    routes = shipments.select(*m.route_key()).dropna()
    route_columns = routes.columns
    is_candidate = is_hot_key(routes, route_columns, 1 / (2 * one_in))
    return (
        routes.groupBy(
            *[F.when(is_candidate, F.col(name)).alias(name) for name in route_columns]
        )
        .agg(m.row_count("approx_shipments"))
        .withColumn("total_rows", F.sum("approx_shipments").over(Window.partitionBy()))
        .filter(
            f"origin_city IS NOT NULL AND approx_shipments * {one_in} >= total_rows"
        )
    )


def sample_by_carrier(shipments: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample up to `size` rows per carrier, adding carrier_rows and sample_weight.

    Selects the rows with the smallest hash of seed and record_id, so the result is independent of row
    order. A log-scale histogram of the hashes gives an exact threshold per carrier. At most about twice
    the sample size falls within it, and only those rows are sorted.
    """
    hashed = (
        shipments.filter("shipping_mode IS NOT NULL")
        .withColumn(
            "_draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "record_id"), 1)
        )
        .withColumn("_magnitude", F.floor(F.log2(F.col("_draw") + 1.0)))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("shipping_mode").orderBy("_magnitude")
    )
    thresholds = (
        hashed.groupBy("shipping_mode", "_magnitude")
        .count()
        .withColumn("rows_below", cumulative_count - F.col("count"))
        .groupBy("shipping_mode")
        .agg(
            F.sum("count").alias("carrier_rows"),
            F.expr(f"max(_magnitude) FILTER (WHERE rows_below < {size}) AS _cut_off"),
        )
    )
    candidates = Lookup(thresholds, ["shipping_mode"]).join(
        hashed, spread_by=["record_id"]
    )
    sample = top_n_per_group(
        candidates.filter("_magnitude <= _cut_off"),
        ["shipping_mode"],
        ["_draw", "record_id"],
        size,
    )
    weight = f"carrier_rows / least(carrier_rows, {size}) AS sample_weight"
    return sample.selectExpr(*shipments.columns, "carrier_rows", weight)


def estimate_from_sample(sample: DataFrame) -> DataFrame:
    """Estimate each carrier's delay rate and mean shipping days from the output of `sample_by_carrier`."""
    return sample.groupBy("shipping_mode").agg(
        F.max("carrier_rows").alias("total_shipments"),
        m.row_count("sample_rows"),
        percent(F.count_if(m.is_late()), F.count("*")).alias("est_delayed_pct"),
        F.avg("days_for_shipping_real").alias("est_delivery_days"),
    )
