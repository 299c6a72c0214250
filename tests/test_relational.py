"""Tests for loading the serving tables into a relational database."""

import dataclasses
from contextlib import closing

import pytest

from cargoloom.maintenance.backfill import backfill, load_serving_tables
from cargoloom.operators import batch_tables as t
from cargoloom.sinks.relational import JDBC_SETTINGS, ServingDatabase
from cargoloom.sources import tables
from tests.builders import TICK, at, shipments
from tests.compare import assert_same_rows, collect_records, values

START_US = 1_742_428_800_000_000
SAMPLE_LINE = {
    "shipment_id": "1",
    "shipping_mode": "Same Day",
    "category_name": "Toys",
    "order_city": "O'Avel",
    "customer_city": "📦" * 100,
    "late_delivery_risk": 1,
    "days_for_shipping_real": 3,
    "product_price": 1.25,
    "sales": 2.5,
}


def read_shipment_totals(database) -> list[int]:
    return [
        total
        for _, total in values(
            database.read(t.SHIPMENT_STATS), "stats_timestamp", "total_shipments"
        )
    ]


def execute(database: ServingDatabase, statement: str) -> None:
    with closing(
        database.spark._jvm.java.sql.DriverManager.getConnection(database.url)
    ) as connection:
        connection.createStatement().execute(statement)


def test_serving_tables_round_trip_and_load_idempotently(spark, warehouse, database):
    shipments_df = shipments(
        spark,
        [
            SAMPLE_LINE,
            SAMPLE_LINE,
            {**SAMPLE_LINE, "inserted_at": at(days=40) + TICK, "sales": None},
        ],
    )
    backfilled = backfill(warehouse, shipments_df, t.SERVING_TABLES)
    assert values(load_serving_tables(warehouse, database, backfilled)) == values(
        load_serving_tables(warehouse, database, backfilled)
    )
    for table in t.SERVING_TABLES:
        loaded_df = database.read(table).filter(f"year({table.batch_column}) = 2025")
        assert_same_rows(
            collect_records(loaded_df), collect_records(backfilled[table.name])
        )


def test_database_uses_spark_conf_and_hides_password_in_repr(spark, setting):
    assert ServingDatabase.configured(spark) is None
    # The URL and password are dummy values.
    for key, value in {
        "url": "jdbc:postgresql://db.invalid/serving",
        "password": "made-up",
        "connections": 3,
    }.items():
        setting(f"{JDBC_SETTINGS}{key}", value)
    database = ServingDatabase.configured(spark)
    assert database == ServingDatabase(
        spark, "jdbc:postgresql://db.invalid/serving", {"password": "made-up"}, 3
    )
    assert "made-up" not in repr(database)
