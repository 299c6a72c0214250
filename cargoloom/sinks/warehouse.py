"""A warehouse of versioned Parquet tables under one root directory.

    <root>/<table>/<version>/batch=<ts>/      one micro-batch, identified by its timestamp in microseconds
    <root>/<table>/<version>/batch=0/         base data written when the version was created
    <root>/_versions/<commit_id>.json         manifest: the current version of every overwritten table

Tables start at version v0. An overwrite writes new versions alongside the old ones and then commits
a single manifest, so even if a job fails, readers see either all of the old tables or all of the new ones.
Like Spark's streaming checkpoints, this requires a file system with atomic renames.
"""

import json
import threading
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargoloom.files import RETAINED_VERSIONS, Folder, StateStore, VersionRetention
from cargoloom.operators.rows import RowsWithRejects
from cargoloom.session import new_folder, run_concurrently, write_parquet

Tables = Mapping[str, DataFrame | RowsWithRejects]
Versions = Mapping[str, str]

# Batch timestamp of the base data from a full-table write. Sorts before every micro-batch.
UNBATCHED_STAMP = 0

_FIRST_VERSION = "v0"
_KEY_FILE = "_key.json"
# Estimated cost of listing and opening a directory, as the equivalent number of bytes scanned.
_FOLDER_COST_BYTES = 4 * 1024 * 1024
# Serializes commits, because a local file system lets two threads rename to the same destination.
_COMMIT_LOCK = threading.Lock()


def now_us() -> int:
    """Return the current time in microseconds since the epoch."""
    return time.time_ns() // 1000


class Warehouse:
    """Parquet tables under a root directory, which defaults to a new directory in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or new_folder(spark, "warehouse"))
        self._journal = StateStore(self.root.child("_versions"))
        self._schemas: dict[str, StructType] = {}
        self._rotations: dict[str, VersionRetention] = {}

    def path(self, name: str) -> str:
        """Return the full path of an entry under the root."""
        return self.root.path_of(name)

    def versions(self) -> Versions:
        """Return the current table versions. Pass them to `read` for a consistent snapshot across tables."""
        return self._journal.latest()[1]

    def location(self, table: str) -> str:
        """Return the path of a table's current version, for use with any Parquet reader."""
        return self.path(_folder(table, self.versions()))

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.root.exists(_folder(table, self.versions()))

    def read(
        self, table: str, through: int | None = None, versions: Versions | None = None
    ) -> DataFrame:
        """Read a table, optionally up to and including batch `through`. Keyed tables return one row per key."""
        versions = self.versions() if versions is None else versions
        if partition_dfs := self._partition_scans(table, versions):
            return reduce(DataFrame.unionByName, partition_dfs)
        version_dir = _folder(table, versions)
        df = self._scan(version_dir, [version_dir])
        df = (df if through is None else df.filter(F.col("batch") <= through)).drop(
            "batch"
        )
        if not self.root.exists(f"{table}/{_KEY_FILE}"):
            return df
        merge_spec = json.loads(self.root.read_text(f"{table}/{_KEY_FILE}"))
        return df.groupBy(*merge_spec["key"]).agg(
            *map(F.expr, merge_spec["aggregates"])
        )

    def read_batches(self, table: str, timestamps: Iterable[int]) -> DataFrame:
        """Read the given batches as written, without listing the table's other directories."""
        version_dir = _folder(table, self.versions())
        return self._scan(
            version_dir,
            [_batch_folder(version_dir, batch_ts) for batch_ts in timestamps],
        )

    def stamps(self, table: str) -> list[int]:
        """Return a table's batch timestamps in ascending order, or an empty list if it does not exist."""
        names = self.root.matching(f"{_folder(table, self.versions())}/batch=*")
        return sorted(int(name.removeprefix("batch=")) for name in names)

    def declare_key(
        self, table: str, key: Sequence[str], aggregates: Sequence[str]
    ) -> None:
        """Declare a new table's key, so that `read` groups by it and applies the given SQL aggregates."""
        with suppress(FileExistsError):
            self.root.create_text(
                f"{table}/{_KEY_FILE}",
                json.dumps({"key": key, "aggregates": aggregates}),
            )

    def replace(
        self,
        table: str,
        data: DataFrame | RowsWithRejects,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame over the written files.

        `check` validates the staged data and can raise to prevent it from being published.
        """
        with self.root.draft() as staging_dir:
            schemas = self._write(staging_dir, {table: data}, UNBATCHED_STAMP)
            if check:
                check(
                    self.spark.read.parquet(
                        self.path(
                            f"{staging_dir}/{_batch_folder(table, UNBATCHED_STAMP)}"
                        )
                    )
                )
            return self._publish(staging_dir, schemas)[table]

    def replace_all(self, tables: Tables) -> dict[str, DataFrame]:
        """Overwrite several tables in one atomic commit. The writes run concurrently."""
        with self.root.draft() as staging_dir:
            return self._publish(
                staging_dir, self._write(staging_dir, tables, UNBATCHED_STAMP)
            )

    def replace_partitions(
        self, table: str, df: DataFrame, partition_column: str
    ) -> DataFrame:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Each partition is versioned independently. Returns the whole table.
        """
        version = f"v{now_us()}"
        with self.root.draft() as staging_dir:
            write_parquet(df, self.path(staging_dir), partition_column)
            partitions = self.root.matching(f"{staging_dir}/{partition_column}=*")
            self.root.move(staging_dir, f"{table}/{version}")
        self._schemas[f"{table}/{version}"] = df.schema
        self._commit({f"{table}/{partition}": version for partition in partitions})
        return reduce(
            DataFrame.unionByName,
            self._partition_scans(table, self.versions()),
            df.limit(0),
        )

    def put_batch(self, batch_ts: int, tables: Tables) -> dict[str, DataFrame]:
        """Append one batch to each table and return DataFrames over the written files.

        Output from a previous attempt at the same batch is moved to the _retired directory.
        """
        written_dfs = {}
        with self.root.draft() as staging_dir:
            schemas = self._write(staging_dir, tables, batch_ts)
            versions = self.versions()
            for table, schema in schemas.items():
                version_dir = _folder(table, versions)
                batch_dir, self._schemas[version_dir] = (
                    _batch_folder(version_dir, batch_ts),
                    schema,
                )
                if self.root.exists(batch_dir):
                    self.root.move(batch_dir, f"_retired/{now_us()}/{batch_dir}")
                self.root.move(
                    f"{staging_dir}/{_batch_folder(table, batch_ts)}", batch_dir
                )
                written_dfs[table] = self._scan(version_dir, [batch_dir])
        return written_dfs

    def put_version(
        self, batch_ts: int, table: str, df: DataFrame, kept: int = RETAINED_VERSIONS
    ) -> DataFrame:
        """Like `put_batch`, for job state where each batch supersedes the previous one; see `VersionRetention`."""
        written_df = self.put_batch(batch_ts, {table: df})[table]
        directory = _folder(table, self.versions())
        self._rotations.setdefault(directory, VersionRetention(self.root, kept)).add(
            _batch_folder(directory, batch_ts)
        )
        return written_df

    def fold(
        self,
        tables: Iterable[str],
        through: int,
        retention_filter: Column | None = None,
    ) -> None:
        """Compact the batches up to `through` in each table whose new batches cost as much to read as its base data.

        Readers get the same rows from fewer directories, minus those that fail `retention_filter`. A table is
        rewritten only once its read cost has doubled, so the amortized cost per batch does not grow with the table.
        """
        versions, to_compact = self.versions(), {}
        for table in filter(self.has, tables):
            directory = _folder(table, versions)
            batches = self.stamps(table)
            base_bytes = (
                self.root.size(_batch_folder(directory, UNBATCHED_STAMP))
                if UNBATCHED_STAMP in batches
                else 0
            )
            if (
                self.root.size(directory) + len(batches) * _FOLDER_COST_BYTES
                >= 2 * base_bytes
            ):
                df = self.read(table, through, versions)
                to_compact[table] = (
                    df if retention_filter is None else df.filter(retention_filter)
                ).hint("rebalance")
        if to_compact:
            self.replace_all(to_compact)

    def _write(
        self, staging_dir: str, tables: Tables, batch_ts: int
    ) -> dict[str, StructType]:
        """Stage one batch of each table and return the schemas by table name, including reject tables."""

        def get_batch_dir(table: str) -> str:
            return f"{staging_dir}/{_batch_folder(table, batch_ts)}"

        writes, schemas = [], {}
        for table, data in tables.items():
            if isinstance(data, RowsWithRejects):
                writes.append(
                    partial(
                        self._write_sifted,
                        data,
                        get_batch_dir(table),
                        get_batch_dir(data.rejects_name),
                    )
                )
                schemas[table] = schemas[data.rejects_name] = data.rows.schema
            else:
                writes.append(
                    partial(write_parquet, data, self.path(get_batch_dir(table)))
                )
                schemas[table] = data.schema
        run_concurrently(self.spark, writes)
        return schemas

    def _write_sifted(
        self, data: RowsWithRejects, valid_dir: str, rejects_dir: str
    ) -> None:
        flagged_df = data.rows.withColumn(
            "is_rejected", data.is_rejected.eqNullSafe(True)
        )
        with self.root.draft() as staging_dir:
            write_parquet(flagged_df, self.path(staging_dir), "is_rejected")
            for partition, target_dir in (
                ("is_rejected=false", valid_dir),
                ("is_rejected=true", rejects_dir),
            ):
                if self.root.exists(f"{staging_dir}/{partition}"):
                    self.root.move(f"{staging_dir}/{partition}", target_dir)
                else:
                    # Write an empty file so that readers can still infer the schema.
                    write_parquet(data.rows.limit(0), self.path(target_dir))

    def _publish(
        self, staging_dir: str, schemas: Mapping[str, StructType]
    ) -> dict[str, DataFrame]:
        """Commit the staged tables as the current versions and return DataFrames over the written files."""
        versions = dict.fromkeys(schemas, f"v{now_us()}")
        paths = {table: _folder(table, versions) for table in schemas}
        for table, path in paths.items():
            self.root.move(f"{staging_dir}/{table}", path)
            self._schemas[path] = schemas[table]
        self._commit(versions)
        for table, path in paths.items():
            self._rotations.setdefault(table, VersionRetention(self.root)).add(path)
        return {
            table: self._scan(path, [_batch_folder(path, UNBATCHED_STAMP)])
            for table, path in paths.items()
        }

    def _commit(self, updates: Versions) -> None:
        """Merge the updates into the latest manifest and commit it, retrying on conflict with another job."""
        while True:
            with _COMMIT_LOCK, suppress(FileExistsError):
                commit_id, versions = self._journal.latest()
                return self._journal.save(commit_id + 1, {**versions, **updates})

    def _partition_scans(self, table: str, versions: Versions) -> list[DataFrame]:
        paths_by_version: dict[str, list[str]] = {}
        for name, version in versions.items():
            parent_table, _, partition = name.rpartition("/")
            if parent_table == table:
                paths_by_version.setdefault(f"{table}/{version}", []).append(
                    f"{table}/{version}/{partition}"
                )
        return [
            self._scan(base, paths, basePath=self.path(base))
            for base, paths in paths_by_version.items()
        ]

    def _scan(self, version_dir: str, paths: list[str], **options: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schemas[version_dir])
            if version_dir in self._schemas
            else self.spark.read
        )
        return reader.options(**options).parquet(*map(self.path, paths))


def _folder(table: str, versions: Versions) -> str:
    return f"{table}/{versions.get(table, _FIRST_VERSION)}"


def _batch_folder(base_dir: str, batch_ts: int) -> str:
    return f"{base_dir}/batch={batch_ts}"
