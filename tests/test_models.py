"""Test model quality on held-out data, absence of label leakage, and handling of invalid values."""

import dataclasses
import math
import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from cargoloom.models import city_profiles, delivery, demand, quality
from cargoloom.plans import predictions
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.sources import tables
from cargoloom.streaming import scoring
from cargoloom.streaming.runner import Run, finish
from tests.builders import (
    TABLE_FIELDS,
    at,
    deliver,
    make_dataframe,
    message,
    shipments,
    make_shipment_rows,
    write_tables,
)
from tests.compare import collect_records, values


def table(df) -> pd.DataFrame:
    return pd.DataFrame(collect_records(df))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture
def realistic(test_data) -> str:
    return str(test_data / "sf0.1")


def test_late_risk_auc_and_calibration_on_held_out_orders(spark, realistic, warehouse):
    scored = table(predictions.late_risk_model(spark, realistic, warehouse.root.path))
    auc = area_under_roc(scored.is_late, scored.late_probability)
    assert auc >= 0.75
    assert scored.late_probability.mean() == pytest.approx(
        scored.is_late.mean(), abs=0.12
    )
    assert values(warehouse.read("late_risk_quality"), "area_under_roc") == [
        pytest.approx(auc, abs=0.001)
    ]


def test_shipping_days_model_beats_baseline_on_held_out_orders(spark, realistic):
    scored = table(predictions.shipping_days_model(spark, realistic))
    mae = (
        scored[["predicted_days", "baseline_days"]]
        .sub(scored.actual_days, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_days <= 0.93 * mae.baseline_days


def test_fraud_auc_on_held_out_orders(spark, realistic):
    scored = table(predictions.suspected_fraud_model(spark, realistic))
    assert scored.order_id.is_unique
    assert area_under_roc(scored.is_suspected, scored.fraud_score) >= 0.77


def test_demand_forecast_beats_baseline_on_held_out_months(spark, realistic):
    forecast = table(predictions.category_demand_forecast(spark, realistic))
    errors = (
        forecast[["forecast_units", "baseline_units"]]
        .sub(forecast.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units <= 0.7 * errors.baseline_units


def test_stream_scoring_auc_on_unseen_shipments(spark, realistic):
    scored = table(predictions.stream_late_risk_scoring(spark, realistic))
    known_ids = set(values(tables.shipments(spark, realistic), "shipment_id"))
    unseen = scored[
        scored.late_delivery_risk.isin([0, 1])
        & scored.shipment_id.notna()
        & ~scored.shipment_id.isin(known_ids)
    ]
    assert (
        area_under_roc(unseen.late_delivery_risk == 1, unseen.late_probability) >= 0.75
    )


def test_online_scoring_auc_after_first_training_period(spark, realistic):
    scored = table(predictions.stream_online_late_risk(spark, realistic))
    after_warmup = scored[
        (scored.lines_learned > 0) & scored.late_delivery_risk.isin([0, 1])
    ]
    assert (
        area_under_roc(
            after_warmup.late_delivery_risk == 1, after_warmup.late_probability
        )
        >= 0.75
    )


def test_city_clusters_have_low_within_cluster_variance(spark, realistic, warehouse):
    cities = table(
        predictions.city_delivery_clusters(spark, realistic, warehouse.root.path)
    )
    features = cities[list(city_profiles.FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(cities.cluster_id).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == cities.cluster_id).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(cities)), cities.cluster_id].sum()
        <= 0.55 * (scaled.to_numpy() ** 2).sum()
    )
    cluster_sizes = values(
        warehouse.read("city_cluster_profiles"), "cluster_id", "cities"
    )
    assert dict(cluster_sizes) == cities.cluster_id.value_counts().to_dict()


def test_cities_with_identical_features_form_one_cluster(spark):
    base_line = {"days_for_shipping_real": 2, "sales": 0.1}
    lines = [
        {**base_line, "customer_city": city}
        for city, count in (("A", 5), ("B", 7), ("C", 4))
        for _ in range(count)
    ]
    lines.append({**base_line, "customer_city": "C", "sales": math.nan})
    clustered_df = city_profiles.cluster_cities(shipments(spark, lines))
    assert values(clustered_df, "city_name", "cluster_id") == [("A", 0), ("B", 0)]


@pytest.mark.parametrize(
    ("plan", "column"),
    [
        (predictions.late_risk_model, "late_probability"),
        (predictions.shipping_days_model, "predicted_days"),
    ],
)
def test_delivery_predictions_ignore_held_out_labels(spark, tmp_path, plan, column):
    def make_labels(days: int) -> dict:
        return {
            "days_for_shipping_real": days,
            "late_delivery_risk": int(days > 2),
            "delivery_status": str(days),
        }

    def get_held_out_predictions(held_out_days: int) -> list[float]:
        train_rows = [
            {
                "order_date": "8/31/2023 23:59",
                "shipping_mode": mode,
                **make_labels(days),
            }
            for mode, days in [("Fast", 1), ("Slow", 5)] * 30
        ]
        held_out_rows = [
            {
                "order_date": "9/1/2023 0:00",
                "shipping_mode": mode,
                "sales": math.inf,
                **make_labels(held_out_days),
            }
            for mode in ("Fast", None, "Unseen", "Slow")
        ]
        invalid_rows = [
            {"order_date": "nan", **make_labels(1)},
            {"order_date": "9/1/2023 0:00", "late_delivery_risk": 2},
        ]
        data_dir = write_tables(
            tmp_path / str(held_out_days),
            shipments=make_shipment_rows(train_rows + held_out_rows + invalid_rows),
        )
        return [
            value for _, value in values(plan(spark, data_dir), "record_id", column)
        ]

    fast, unknown, unseen, slow = baseline = get_held_out_predictions(held_out_days=0)
    assert 0 <= fast < unknown < slow and fast < unseen < slow
    assert get_held_out_predictions(held_out_days=9) == pytest.approx(
        baseline, rel=1e-9
    )


def test_fraud_scores_ignore_held_out_labels_and_duplicate_lines(spark, tmp_path):
    def make_order_line(
        order_id: int, order_date: datetime, payment: str | None, status: str
    ) -> dict:
        fields = {
            "order_id": order_id,
            "order_item_id": order_id,
            "order_date": order_date,
            "payment_type": payment,
            "sales": 10.0,
        }
        return {**fields, "order_status": status}

    def get_fraud_scores(status: str, repeats: int) -> list[tuple]:
        examples = [("CASH", "COMPLETE"), ("TRANSFER", "SUSPECTED_FRAUD")] * 20
        train_rows = [
            make_order_line(order_id, datetime(2023, 8, 31, 23), *example)
            for order_id, example in enumerate(examples, start=10)
        ]
        payments = enumerate(["CASH", None, "TRANSFER"])
        held_out_rows = [
            make_order_line(order_id, datetime(2023, 9, 1), payment, status)
            for order_id, payment in payments
        ]
        data_dir = write_tables(
            tmp_path / status,
            order_lines=[*train_rows, *held_out_rows * repeats, {"order_id": 99}],
        )
        return values(
            predictions.suspected_fraud_model(spark, data_dir),
            "order_id",
            "fraud_score",
        )

    (_, cash), (_, unknown), (_, transfer) = baseline = get_fraud_scores(
        "COMPLETE", repeats=1
    )
    assert 0 <= cash < unknown < transfer <= 1
    assert dict(get_fraud_scores("SUSPECTED_FRAUD", repeats=3)) == pytest.approx(
        dict(baseline), rel=1e-9
    )


@pytest.mark.parametrize(
    "plan",
    [
        predictions.late_risk_model,
        predictions.shipping_days_model,
        predictions.category_demand_forecast,
        predictions.city_delivery_clusters,
        predictions.stream_online_late_risk,
    ],
)
def test_empty_tables_produce_no_predictions(spark, tmp_path, plan):
    assert (
        values(plan(spark, write_tables(tmp_path, **dict.fromkeys(TABLE_FIELDS, []))))
        == []
    )


def test_forecast_follows_trend_and_ignores_orders_after_cutoff(spark):
    def make_order_line(category_id, year, month, units):
        return {
            "category_id": category_id,
            "order_date": datetime(year, month, 1),
            "order_item_quantity": units,
        }

    history = [
        make_order_line(1, year, month, units)
        for year, units in ((2021, 10), (2022, 20))
        for month in range(1, 13)
    ]
    excluded_rows = [
        make_order_line(1, 2020, 1, 0),
        make_order_line(None, 2020, 1, 5),
        make_order_line(2, 2023, 1, 5),
    ]
    history_only, with_future_orders = (
        values(
            demand.forecast_units(
                make_dataframe(spark, "order_lines", lines), date(2023, 1, 1)
            )
        )
        for lines in (
            history,
            [*history, *excluded_rows, make_order_line(1, 2023, 2, 999)],
        )
    )
    expected = [
        (1, date(2023, month, 1), actual_units, 15.0)
        for month, actual_units in ((1, 0), (2, 999), (3, 0))
    ]
    assert [row[:4] for row in with_future_orders] == expected
    assert [row[4] for row in with_future_orders] == pytest.approx(
        [row[4] for row in history_only]
    )
    assert history_only[1][4] == pytest.approx(40, rel=0.02)


def test_area_under_roc_counts_ties_as_half(spark):
    rng = random.Random(10)
    scored = pd.DataFrame({"score": [rng.randrange(9) / 8 for _ in range(500)]})
    scored["outcome"] = [rng.random() < score for score in scored.score]
    actual = values(
        quality.evaluate_classifier(spark.createDataFrame(scored), "outcome", "score"),
        "area_under_roc",
    )
    assert actual == [pytest.approx(area_under_roc(scored.outcome, scored.score))]


def test_online_model_scores_before_training_and_persists_state_across_restarts(
    spark, run
):
    def make_messages(first_offset: int, count: int, day: int, risk: int) -> list[dict]:
        offsets = range(first_offset, first_offset + count)
        return [
            message(offset, at(days=day), shipping_mode="Slow", late_delivery_risk=risk)
            for offset in offsets
        ]

    deliver(run.topic, *make_messages(0, count=8, day=0, risk=1))
    finish(scoring.start_online_scoring(run, half_life_days=1))
    deliver(run.topic, *make_messages(8, count=2, day=1, risk=0))
    deliver(
        run.topic,
        *make_messages(10, count=1, day=1, risk=2),
        *make_messages(11, count=1, day=2, risk=1)
    )
    finish(
        scoring.start_online_scoring(
            Run(run.topic, Warehouse(spark, run.warehouse.root.path)), half_life_days=1
        )
    )
    scores = values(
        run.warehouse.read(scoring.ONLINE_SCORES),
        "kafka_offset",
        "lines_learned",
        "late_probability",
    )
    expected = (
        [(0, 1 / 2)] * 8 + [(4, (4 + 1) / (4 + 2))] * 3 + [(3, (2 + 1) / (3 + 2))]
    )
    assert [score[1:] for score in scores] == [
        pytest.approx(score) for score in expected
    ]


def test_online_scores_are_independent_of_batch_size_and_file_layout(
    spark, realistic, tmp_path
):
    tables.topic(spark, realistic).read().repartition(5).write.parquet(
        str(tmp_path / "shipment_topic.parquet")
    )
    single_batch_df = predictions.stream_online_late_risk(spark, realistic)
    assert values(
        predictions.stream_online_late_risk(spark, str(tmp_path), batch_limit=1100)
    ) == values(single_batch_df)
    scores = table(single_batch_df.where("late_delivery_risk IN (0, 1)"))
    assert (scores.lines_learned == 0).mean() < 0.03
    assert (
        area_under_roc(scores.late_delivery_risk == 1, scores.late_probability) > 0.75
    )


def test_shipping_days_model_fits_origins_with_long_transit_times(spark, tmp_path):
    lines = [
        {
            "order_country": origin,
            "days_for_shipping_real": days,
            "days_for_shipment_scheduled": 4,
            "order_date": order_date,
        }
        for origin, days in (("Pell", 12), ("Quor", 20))
        for order_date in ["1/2/2023 0:00"] * 300 + ["10/2/2023 0:00"]
    ]
    predictions_df = predictions.shipping_days_model(
        spark, write_tables(tmp_path, shipments=make_shipment_rows(lines))
    )
    assert dict(
        values(predictions_df, "actual_days", "predicted_days")
    ) == pytest.approx({12: 12, 20: 20}, abs=0.5)


def test_training_logs_non_convergence(spark, realistic, warehouse, caplog):
    train_df, _ = delivery.split_by_order_day(
        tables.shipments(spark, realistic), predictions.HOLDOUT_START_DATE
    )
    dataclasses.replace(delivery.LATE_RISK_PREDICTOR, max_iterations=2).train(
        train_df, warehouse
    )
    assert "has not converged after 2 iterations" in caplog.text
