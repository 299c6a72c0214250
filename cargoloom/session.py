"""Spark session setup and helpers for shared working storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cargoloom.files import Folder

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single ingest batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Spark's default Parquet timestamp type (INT96) has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Applied while caching or writing a DataFrame, unless already set on the session.
_PLAN_SETTINGS = {
    # Without this, a cached DataFrame keeps every shuffle partition, no matter how few rows it has.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cached data is read only once or twice, so dictionary encoding is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The JVM won't JIT-compile larger methods, such as those Spark would generate for all columns of an export.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library itself works with any session."""
    builder = SparkSession.builder.appName("cargoloom").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def core_count(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is accessible to all executors and survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cargoloom-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/cargoloom/{prefix}-{uuid.uuid4().hex}"


def working_folder(spark: SparkSession) -> Folder:
    """Return the library's working directory under the shared directory."""
    return Folder(spark, f"{shared_folder(spark)}/cargoloom")


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def write_parquet(
    rows: DataFrame, path: str, partition_column: str | None = None
) -> None:
    """Write a DataFrame as Parquet to a new directory."""
    with default_settings(rows.sparkSession, _PLAN_SETTINGS):
        rows.write.parquet(path, partitionBy=partition_column)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame like `cut_lineage`, but as Parquet, so large results benefit from column pruning."""
    path = working_folder(rows.sparkSession).scratch("scratch") + "/rows"
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across writes within the block. Lost partitions are recomputed."""
    with default_settings(rows.sparkSession, _PLAN_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them, then raise the first failure, if any."""
    actions = list(actions)
    if len(actions) == 1:
        return [actions[0]()]

    def run_in_session(action: Callable[[], T]) -> T:
        # Spark resolves registered data sources through the thread's active session, and a new thread has none.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return action()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), action)
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
