"""Tests for reading, loading and publishing CSV exports. The malformed lines are synthetic."""

import dataclasses
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cargoloom.maintenance import orders
from cargoloom.operators import events
from cargoloom.operators.exports import Exports, rejected_events
from cargoloom.plans import drills, exports
from cargoloom.schemas import ORDER_FIELDS
from cargoloom.sources.exports import CsvFolder
from cargoloom.sources.topics import FolderTopic
from cargoloom.streaming.replay import Publisher, ReplayCounts, warehouse_topic
from tests.builders import export_file, make_dataframe, write_tables
from tests.compare import values


def create_export_lines_df(spark, *files: list[dict]):
    return make_dataframe(
        spark, "export_lines", [line for file in files for line in file]
    )


@pytest.fixture
def inbox(tmp_path) -> Path:
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    (inbox_dir / "a.csv").write_bytes(b"Order Id,Sales\n1,10\n1,10\n2,ten\n")
    (inbox_dir / "b.csv").write_bytes(b"Sales,Order Id\n30,3\n")
    return inbox_dir


def test_line_numbers_and_bytes_are_preserved_across_file_splits(
    spark, tmp_path, setting, join_strategy
):
    files = {
        "large.csv": [f"Bréa ÿ,{i}" * (i % 3) for i in range(3000)],
        "small.csv": ["one", "two"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode("latin-1"))
    setting("spark.sql.files.maxPartitionBytes", 4096)
    expected = [
        tuple(line.values())
        for name, lines in files.items()
        for line in export_file(name, *lines)
    ]
    assert values(CsvFolder(spark, str(tmp_path)).lines()) == expected


def test_each_file_is_parsed_with_its_own_header(spark, join_strategy):
    lines_df = create_export_lines_df(
        spark,
        export_file(
            "a.csv",
            "Order Id,Order City,Sales,Order Item Quantity",
            '1,"Bréa, Old",2.5,3.9',
            "",
            "2,,,1",
        ),
        export_file("b.csv", '"SALES ",Gift Note,order id', "4,x,3", first_line_no=50),
    )
    actual = values(
        Exports(lines_df).events(),
        "shipment_id",
        "order_city",
        "sales",
        "order_item_quantity",
        "reason",
    )
    assert actual == [
        ("1", "Bréa, Old", 2.5, 3, None),
        ("2", None, None, 1, None),
        ("3", "", 4.0, 0, None),
    ]


def test_rejected_line_reports_first_validation_error(spark):
    header = "Sales,Product Price,Order Item Quantity"
    lines_df = create_export_lines_df(
        spark, export_file("a.csv", header, "x,1,,4", "x,$1,", "1,1", header, ",,1")
    )
    assert values(rejected_events(Exports(lines_df).events()).drop("file_name")) == [
        (2, "surplus_cells", None, "x,1,,4"),
        (3, "not_a_number", "product_price", "x,$1,"),
        (4, "missing_integer", "order_item_quantity", "1,1"),
        (5, "not_a_number", "order_item_quantity", header),
    ]


def test_unclosed_quote_is_not_reported_as_surplus_cells(spark):
    lines_df = create_export_lines_df(
        spark, export_file("a.csv", "Order Id,Sales,Order Item Quantity", 'a,1,"7')
    )
    assert values(Exports(lines_df).events(), "reason", "field_name") == [
        ("not_a_number", "order_item_quantity")
    ]


@pytest.mark.parametrize(
    ("plan", "quarantine"),
    [
        (exports.export_rejected_lines, "export_quarantine"),
        (exports.load_order_exports, "order_exports_rejected"),
        (exports.upsert_order_exports, "order_lines_rejected"),
        (exports.replay_exports_to_topic, "rejected_lines"),
        (exports.exports_to_carrier_report, "rejected_lines"),
        (drills.replay_resume_after_stop, "rejected_lines"),
    ],
)
def test_very_wide_line_is_quarantined_without_failing_job(
    spark, tmp_path, warehouse, plan, quarantine
):
    lines = export_file(
        "a.csv", "Order Item Id,Shipping Mode", "," * 25_000, "1,Same Day"
    )
    assert (
        plan(
            spark,
            write_tables(tmp_path, export_lines=lines, order_lines=[]),
            warehouse.root.path,
        ).count()
        == 1
    )
    assert values(warehouse.read(quarantine), "line_no", "reason") == [
        (2, "surplus_cells")
    ]


def test_event_timestamp_is_publish_time(spark):
    start_time = datetime.now(timezone.utc).replace(tzinfo=None)
    timestamps = values(
        Exports(
            create_export_lines_df(spark, export_file("a.csv", "Order Id", *"1" * 50))
        ).events(),
        "event_timestamp",
    )
    [published_at] = map(datetime.fromisoformat, set(timestamps))
    assert start_time <= published_at <= datetime.now(timezone.utc).replace(tzinfo=None)


def test_load_quarantines_lines_with_surplus_cells_and_repeated_headers(
    spark, warehouse
):
    header = "Order Item Id,Customer Zipcode"
    lines_df = create_export_lines_df(
        spark, export_file("a.csv", header, "1,007", header, "2,0,0", "x")
    )
    loaded_df = orders.load_exports(warehouse, lines_df)
    assert values(loaded_df, "line_no", "order_item_id", "customer_zipcode") == [
        (2, 1, "007"),
        (5, None, None),
    ]
    rejected = values(warehouse.read("order_exports_rejected"), "reason", "line_text")
    assert rejected == [("repeated_header", header), ("surplus_cells", "2,0,0")]


def test_upsert_keeps_latest_export_and_is_idempotent(spark, warehouse):
    existing = [
        {"order_item_id": item_id, "sales": sales, "market": "East"}
        for item_id, sales in [(1, 1), (1, 2), (2, 3)]
    ]
    lines_df = create_export_lines_df(
        spark,
        export_file("a.csv", "Order Item Id,Sales", "3,9", "2,9", "1", "1.5,9"),
        export_file("b.csv", "Sales,Order Item Id", "5,2", "4,2"),
    )
    upserted_df = orders.upsert_exports(
        warehouse, make_dataframe(spark, "order_lines", existing), lines_df
    )
    assert values(upserted_df, "order_item_id", "outcome", "sales", "market") == [
        (1, "kept", 2.0, "East"),
        (2, "replaced", 4.0, None),
        (3, "inserted", 9.0, None),
    ]
    assert values(warehouse.read("order_lines_rejected"), "reason") == [
        "missing_cells",
        "no_order_item_id",
    ]
    first_run_rows = values(upserted_df, *ORDER_FIELDS)
    assert (
        values(orders.upsert_exports(warehouse, upserted_df, lines_df), *ORDER_FIELDS)
        == first_run_rows
    )


def test_new_files_are_published_exactly_once(spark, warehouse, inbox):
    source = CsvFolder(spark, str(inbox))
    topic = warehouse_topic(warehouse)
    counts = (
        Publisher(source, topic, warehouse).publish_wave(1)
        + Publisher(source, topic, warehouse).publish_all()
    )
    assert (counts.files, counts.total, counts.sent, counts.errors) == (2, 4, 3, 1)
    (inbox / "0 sorts [first] 5%.csv").write_bytes(b"Order Id\n4\n")
    assert Publisher(source, topic, warehouse).publish_all() == ReplayCounts(
        files=1, total=1
    )
    assert Publisher(source, topic, warehouse).publish_all() == ReplayCounts()
    assert values(events.good_events(topic.read()), "order_id") == ["1", "1", "3", "4"]
    assert len(set(values(topic.read().select(events.origin_from_headers())))) == 4
    assert len(set(values(topic.read(), "kafka_partition", "kafka_offset"))) == 4
    assert set(values(topic.read(), "topic", "kafka_key")) == {("shipments", None)}


@pytest.mark.parametrize("sent_before_failure", [0, 1, 3])
def test_restart_after_publish_failure_sends_only_missing_messages(
    spark, warehouse, inbox, sent_before_failure
):
    @dataclasses.dataclass(frozen=True)
    class FailingTopic(FolderTopic):
        def publish(self, messages):
            if sent_before_failure:
                super().publish(
                    messages.orderBy(F.col("headers")).limit(sent_before_failure)
                )
            raise OSError("connection lost")

    source = CsvFolder(spark, str(inbox))
    topic = warehouse_topic(warehouse)
    with pytest.raises(OSError, match="connection lost"):
        Publisher(source, FailingTopic(spark, topic.path), warehouse).publish_all()
    restarted_publisher = Publisher(source, topic, warehouse)
    restarted_publisher.publish_all()
    assert values(restarted_publisher.audit()) == [
        ("a.csv", 3, 2, 1),
        ("b.csv", 1, 1, 0),
    ]
