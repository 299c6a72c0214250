"""Score streaming events for late-delivery risk with either a pretrained model or an online model."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargoloom.functions.times import HOUR_US, MINUTE_US, period_index
from cargoloom.models import delivery, online
from cargoloom.operators.events import POSITION_COLUMNS, good_events
from cargoloom.session import cut_lineage, run_concurrently
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.streaming.runner import (
    MicroBatch,
    Run,
    append_messages,
    for_new_messages,
)

SCORES = "late_risk_scores"
ONLINE_SCORES = "online_late_risk_scores"
ONLINE_MODEL = "online_late_risk_model"

_SCORE_COLUMNS = (
    *POSITION_COLUMNS,
    "shipment_id",
    "late_delivery_risk",
    "late_probability",
)


def train_on_history(shipments: DataFrame, warehouse: Warehouse) -> str:
    """Train a model for `start_scoring` on all stored shipments and return its path."""
    return delivery.LATE_RISK_PREDICTOR.train(
        shipments.withColumn("order_day", delivery.order_day()), warehouse
    )


def start_scoring(run: Run, model_path: str) -> StreamingQuery:
    """Append each event's late_probability to SCORES, using a saved `delivery.LATE_RISK_PREDICTOR` model."""
    predict = delivery.LATE_RISK_PREDICTOR.load(model_path)
    return append_messages(
        run,
        SCORES,
        lambda messages: predict(_model_inputs(messages)).select(*_SCORE_COLUMNS),
    )


def start_online_scoring(
    run: Run, half_life_days: float = 30.0, period_minutes: int = 60
) -> StreamingQuery:
    """Score each event with a model trained on earlier arrival periods and append the result to ONLINE_SCORES.

    Scores are independent of micro-batch boundaries as long as batches are in arrival order; late events are
    assigned to the current period. Each batch snapshots the model to ONLINE_MODEL, so a restart neither loses
    nor repeats updates. Counts decay exponentially so the model adapts to changes in carrier behavior. The
    score is 0.5 when there is no training data behind it (see lines_learned).
    """
    period_us = period_minutes * MINUTE_US
    decay_factor = 0.5 ** (period_us / (half_life_days * 24 * HOUR_US))

    def score_and_update_model(batch: MicroBatch) -> None:
        current_period = (
            None
            if batch.previous_clock_us is None
            else batch.previous_clock_us // period_us
        )
        period = F.greatest(
            period_index("kafka_timestamp", period_minutes * 60), F.lit(current_period)
        )
        events_df = batch.rows.withColumn("period", period)
        model_df = cut_lineage(
            online.update_model(batch.kept(ONLINE_MODEL), events_df, decay_factor)
        )
        scores_df = online.score(events_df, model_df).select(
            *_SCORE_COLUMNS, "lines_learned"
        )
        save_model = partial(
            batch.keep, ONLINE_MODEL, online.get_latest_state(model_df)
        )
        run_concurrently(
            batch.warehouse.spark,
            [partial(batch.append, ONLINE_SCORES, scores_df), save_model],
        )

    return for_new_messages(
        run, ONLINE_SCORES, score_and_update_model, narrow=_model_inputs
    )


def _model_inputs(messages: DataFrame) -> DataFrame:
    events_df = good_events(
        messages, ("shipment_id", "late_delivery_risk", *delivery.INPUT_FIELDS)
    )
    return events_df.withColumn("order_day", delivery.order_day())
