"""Jobs for model training, scoring and evaluation on holdout data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.times import utc_date
from cargoloom.models import city_profiles, delivery, demand, fraud, quality
from cargoloom.session import scratch_table
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.sources import tables
from cargoloom.sources.topics import DUMP_BATCH_LIMIT
from cargoloom.streaming import scoring
from cargoloom.streaming.runner import Run, finish

HOLDOUT_START_DATE = date(2023, 9, 1)
FORECAST_START_DATE = date(2023, 10, 1)


def late_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train a late-delivery classifier on order lines before the holdout date and score the holdout set."""
    warehouse = Warehouse(spark, out_dir)
    labeled = tables.shipments(spark, data_dir).filter("late_delivery_risk IN (0, 1)")
    train, holdout = delivery.split_by_order_day(labeled, held_out_from)
    path = delivery.LATE_RISK_PREDICTOR.train(train, warehouse)
    scored = holdout.transform(delivery.LATE_RISK_PREDICTOR.load(path)).withColumn(
        "is_late", m.is_late()
    )
    scores = warehouse.replace(
        "late_risk_predictions",
        scored.select("record_id", "is_late", "late_probability"),
    )
    quality.write_metrics(
        warehouse,
        "late_risk",
        quality.evaluate_classifier(scores, "is_late", "late_probability"),
        path,
    )
    return scores


def shipping_days_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train a shipping-days model on earlier orders and compare holdout predictions with a carrier-mean baseline."""
    warehouse = Warehouse(spark, out_dir)
    labeled = tables.shipments(spark, data_dir).filter("days_for_shipping_real >= 0")
    train, holdout = delivery.split_by_order_day(labeled, held_out_from)
    path = delivery.SHIPPING_DAYS_PREDICTOR.train(train, warehouse)
    scored = delivery.with_baseline_days(holdout, train).transform(
        delivery.SHIPPING_DAYS_PREDICTOR.load(path)
    )
    output = scored.selectExpr(
        "record_id",
        "days_for_shipping_real AS actual_days",
        "baseline_days",
        "predicted_days",
    )
    predictions = warehouse.replace("shipping_days_predictions", output)
    metrics = quality.mean_absolute_errors(
        predictions, "actual_days", "baseline_days", "predicted_days"
    )
    quality.write_metrics(warehouse, "shipping_days", metrics, path)
    return predictions


def suspected_fraud_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train a suspected-fraud classifier on orders before the holdout date and score the holdout set."""
    warehouse = Warehouse(spark, out_dir)
    orders = scratch_table(fraud.orders(tables.order_lines(spark, data_dir)))
    is_train = utc_date("order_date") < F.expr(f"DATE '{held_out_from}'")
    path = fraud.FRAUD_PREDICTOR.train(orders.filter(is_train), warehouse)
    scored = orders.filter(~is_train).transform(fraud.FRAUD_PREDICTOR.load(path))
    scores = warehouse.replace(
        "fraud_scores", scored.select("order_id", "is_suspected", "fraud_score")
    )
    quality.write_metrics(
        warehouse,
        "fraud",
        quality.evaluate_classifier(scores, "is_suspected", "fraud_score"),
        path,
    )
    return scores


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: date = FORECAST_START_DATE,
) -> DataFrame:
    """Forecast three months of ordered units per category, alongside actuals and a monthly-mean baseline."""
    warehouse = Warehouse(spark, out_dir)
    order_lines = tables.order_lines(spark, data_dir)
    forecast = warehouse.replace(
        "demand_forecast", demand.forecast_units(order_lines, first_month)
    )
    metrics = quality.mean_absolute_errors(
        forecast, "actual_units", "baseline_units", "forecast_units"
    )
    quality.write_metrics(warehouse, "demand_forecast", metrics)
    return forecast


def city_delivery_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group customer cities into five delivery clusters, and write the assignments and cluster profiles."""
    clustered = city_profiles.cluster_cities(tables.shipments(spark, data_dir))
    outputs = {
        "city_clusters": clustered,
        "city_cluster_profiles": city_profiles.cluster_profiles(clustered),
    }
    return Warehouse(spark, out_dir).replace_all(outputs)["city_clusters"]


def stream_late_risk_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every event on the topic with a late-risk model trained on the stored shipments."""
    run = Run(tables.topic(spark, data_dir), Warehouse(spark, out_dir))
    model_path = scoring.train_on_history(
        tables.shipments(spark, data_dir), run.warehouse
    )
    finish(scoring.start_scoring(run, model_path))
    return run.warehouse.read(scoring.SCORES).drop("kafka_timestamp")


def stream_online_late_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period_minutes: int = 60,
    batch_limit: int = DUMP_BATCH_LIMIT,
) -> DataFrame:
    """Score the topic with an online late-risk model that trains on each arrival period after scoring it."""
    warehouse = Warehouse(spark, out_dir)
    with tables.topic(spark, data_dir).in_order(most_messages=batch_limit) as topic:
        finish(
            scoring.start_online_scoring(
                Run(topic, warehouse), period_minutes=period_minutes
            )
        )
    scores = warehouse.read(scoring.ONLINE_SCORES)
    eval_df = scores.filter(
        "lines_learned > 0 AND late_delivery_risk IN (0, 1)"
    ).withColumn("is_late", m.is_late())
    quality.write_metrics(
        warehouse,
        "online_late_risk",
        quality.evaluate_classifier(eval_df, "is_late", "late_probability"),
    )
    return scores
