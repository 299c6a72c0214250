"""The shipment topic, backed by either Kafka or a directory of Parquet files."""

import dataclasses
import math
import re
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoloom.files import Folder
from cargoloom.operators.deliveries import deduplicate_messages
from cargoloom.schemas import (
    ARRIVAL_ORDER,
    MESSAGE_FIELDS_WITH_HEADERS,
    MESSAGE_ID,
    to_ddl,
)
from cargoloom.session import core_count, working_folder

DEFAULT_TOPIC = "shipments"
# Default maximum messages per micro-batch, for a live topic and a sorted topic dump respectively.
BATCH_LIMIT = 1_000
DUMP_BATCH_LIMIT = 50_000_000

_MESSAGES_PER_FILE = 250_000
# Spark output file names contain the task's partition id and a per-task file counter.
_FILE_NUMBERS = re.compile(r"part-(\d+)-.*c(\d+)\.")
# Compressed bytes per core in each micro-batch of a file-backed topic.
_BATCH_BYTES_PER_CORE = 64 * 1024 * 1024
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


class Topic(Protocol):
    """A message topic. `may_repeat` is true if a micro-batch can contain duplicate (partition, offset) pairs.

    `publishes_once` is true if publishing is exactly-once under task retries.
    """

    may_repeat: bool
    publishes_once: bool

    def stream(self) -> DataFrame:
        """Stream all messages from the earliest offset, with the MESSAGE_FIELDS_WITH_HEADERS schema."""

    def read(self, since_us: int | None = None) -> DataFrame:
        """Batch-read the available messages, optionally only those that arrived at or after `since_us`."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish rows of raw_value and headers as messages without keys."""

    def ensure_exists(self) -> None:
        """Ensure the topic is readable even before its first message is published."""

    def in_batches_of(self, most_messages: int) -> AbstractContextManager["Topic"]:
        """Yield a view of the topic with at most `most_messages` per micro-batch, in offset order per partition."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector; `options` are passed through to it."""

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    messages_per_batch: int = BATCH_LIMIT
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    format: str = "kafka"
    may_repeat = False
    publishes_once = False

    def read_options(self) -> dict[str, str]:
        """Return reader options that tolerate offsets lost to retention and split large partitions across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": str(core_count(self.spark)),
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            "includeHeaders": "true",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return writer options that require acknowledgement from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def stream(self) -> DataFrame:
        records_df = (
            self.spark.readStream.format(self.format)
            .options(**self.read_options())
            .load()
        )
        return from_kafka_records(records_df)

    def read(self, since_us: int | None = None) -> DataFrame:
        reader = self.spark.read.format(self.format).options(**self.read_options())
        if since_us is not None:
            reader = reader.options(
                startingTimestamp=since_us // 1000,
                startingOffsetsByTimestampStrategy="latest",
            )
        return from_kafka_records(reader.load())

    def publish(self, messages_df: DataFrame) -> None:
        """Publish at least once. Spark's Kafka writer is not transactional, so task retries can send duplicates."""
        records_df = messages_df.select(F.col("raw_value").alias("value"), "headers")
        records_df.write.format(self.format).options(**self.write_options()).mode(
            "append"
        ).save()

    def ensure_exists(self) -> None:
        """Do nothing; topic creation is left to the brokers or their administrator."""

    def in_batches_of(self, most_messages: int) -> AbstractContextManager["KafkaTopic"]:
        return nullcontext(dataclasses.replace(self, messages_per_batch=most_messages))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the message schema used by the jobs."""
    renames = {
        name: f"kafka_{name}" for name in ("partition", "offset", "timestamp", "key")
    }
    return records_df.withColumnsRenamed({**renames, "value": "raw_value"}).select(
        *MESSAGE_FIELDS_WITH_HEADERS
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files at or under a path. Streams read the files oldest first."""

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC
    files_per_batch: int | None = None
    may_repeat: bool = True
    publishes_once = True

    def stream(self) -> DataFrame:
        if self.files_per_batch:
            rate_limit = {"maxFilesPerTrigger": self.files_per_batch}
        else:
            rate_limit = {
                "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE * core_count(self.spark)
            }
        reader = self.spark.readStream.schema(
            to_ddl(MESSAGE_FIELDS_WITH_HEADERS)
        ).options(**rate_limit)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def read(self, since_us: int | None = None) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(MESSAGE_FIELDS_WITH_HEADERS))
        messages_df = reader.parquet(self.path, recursiveFileLookup=True)
        if since_us is None:
            return messages_df
        return messages_df.filter(
            F.col("kafka_timestamp") >= F.timestamp_micros(F.lit(since_us))
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Publish the messages atomically as one numbered segment. Concurrent publishers are not supported.

        Each write task acts as a topic partition, and each segment has its own offset range.
        """
        folder = Folder(self.spark, self.path)
        segment_id = max(
            (
                int(name.removeprefix("segment-")) + 1
                for name in folder.matching("segment-*")
            ),
            default=0,
        )
        row_index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
        records_df = messages_df.select(
            F.lit(self.name).alias("topic"),
            F.spark_partition_id().alias("kafka_partition"),
            (row_index + (segment_id << _ROW_BITS)).alias("kafka_offset"),
            F.current_timestamp().alias("kafka_timestamp"),
            F.lit(None).cast("binary").alias("kafka_key"),
            "raw_value",
            "headers",
        )
        with folder.draft() as staging_dir:
            records_df.write.parquet(folder.path_of(staging_dir))
            folder.move(staging_dir, f"segment-{segment_id:08d}")

    def ensure_exists(self) -> None:
        Folder(self.spark, self.path).ensure_exists()

    def in_batches_of(
        self, most_messages: int
    ) -> AbstractContextManager["FolderTopic"]:
        return self.in_order(MESSAGE_ID, most_messages)

    @contextmanager
    def in_order(
        self,
        sort_key: Sequence[str] = ARRIVAL_ORDER,
        most_messages: int = DUMP_BATCH_LIMIT,
    ) -> Iterator["FolderTopic"]:
        """Yield a deduplicated, sorted copy of the topic with at most `most_messages` per micro-batch.

        Unlike a live topic, a dump has no ordering guarantee, so it is sorted into evenly sized files
        in shared storage. The files are deleted on success but kept on failure, so that a restarted
        job can replay its unfinished batch.
        """
        files_per_batch = math.ceil(most_messages / _MESSAGES_PER_FILE)
        df = self.read()
        max_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_tasks = min(1 + df.count() // _MESSAGES_PER_FILE, max_tasks)
        sorted_df = (
            deduplicate_messages(df)
            .repartitionByRange(num_tasks, *sort_key)
            .sortWithinPartitions(*sort_key)
        )
        with working_folder(self.spark).until_success("topic") as temp_dir:
            sorted_df.write.option(
                "maxRecordsPerFile", most_messages // files_per_batch
            ).parquet(temp_dir.path)
            # Spark's file source orders files only by modification time, so set it to match the sort order.
            files = sorted(
                temp_dir.matching("part-*"),
                key=lambda name: [*map(int, _FILE_NUMBERS.match(name).groups())],
            )
            for mtime, name in enumerate(files, start=int(time.time()) - len(files)):
                temp_dir.set_modified(name, mtime)
            yield dataclasses.replace(
                self,
                path=temp_dir.path,
                files_per_batch=files_per_batch,
                may_repeat=False,
            )
