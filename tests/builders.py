"""Builders for test input rows. All people, places and products are fictional."""

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cargoloom.schemas import MESSAGE_FIELDS, ORDER_FIELDS, SHIPMENT_FIELDS, json_key
from cargoloom.sources.topics import FolderTopic

START = datetime(2025, 3, 20)
TICK = timedelta(microseconds=1)

TABLE_FIELDS = {
    "shipments": SHIPMENT_FIELDS,
    "shipment_topic": MESSAGE_FIELDS,
    "export_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_bytes": "binary",
    },
    "order_lines": ORDER_FIELDS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**timedelta_kwargs: float) -> datetime:
    """Return START (2025-03-20 00:00 UTC) plus an offset given as timedelta keyword arguments."""
    return START + timedelta(**timedelta_kwargs)


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in TABLE_FIELDS[table].items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table's rows to a Parquet file in `folder` and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(arrow_table(table, rows), folder / f"{table}.parquet")
    return str(folder)


def make_shipment_rows(events: list[dict]) -> list[dict]:
    """Convert events to shipments rows. By default, record ids start at 1 and all rows share one batch timestamp."""
    return [
        {"record_id": record_id, "inserted_at": START, **event}
        for record_id, event in enumerate(events, start=1)
    ]


def shipments(spark: SparkSession, events: list[dict]) -> DataFrame:
    return make_dataframe(spark, "shipments", make_shipment_rows(events))


def payload(**fields) -> bytes:
    return json.dumps(
        {json_key(name): value for name, value in fields.items()}
    ).encode()


def raw_message(
    offset: int, raw_value: bytes | None, arrival: datetime = START, partition: int = 0
) -> dict:
    return {
        "topic": "shipments",
        "kafka_partition": partition,
        "kafka_offset": offset,
        "kafka_timestamp": arrival,
        "raw_value": raw_value,
    }


def message(
    offset: int, arrival: datetime = START, partition: int = 0, **fields
) -> dict:
    return raw_message(offset, payload(**fields), arrival, partition)


def export_file(file_name: str, *lines: str, first_line_no: int = 1) -> list[dict]:
    numbered_lines = enumerate(lines, start=first_line_no)
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "line_bytes": line.encode("latin-1"),
        }
        for line_no, line in numbered_lines
    ]


def scripted_topic(spark: SparkSession, folder: Path) -> FolderTopic:
    """Create a file-backed topic where each `deliver` call produces exactly one micro-batch."""
    folder.mkdir()
    return FolderTopic(spark, str(folder), files_per_batch=1)


def deliver(topic: FolderTopic, *messages: dict) -> None:
    file_index = len(os.listdir(topic.path))
    path = Path(topic.path) / f"{file_index}.parquet"
    pq.write_table(arrow_table("shipment_topic", list(messages)), path)
    mtime = START.timestamp() + file_index
    os.utime(path, (mtime, mtime))
