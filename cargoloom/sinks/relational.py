"""JDBC sink for the eight serving tables, using SQL compatible with both PostgreSQL and Derby."""

import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoloom.functions.json_text import row_json
from cargoloom.operators.batch_tables import SERVING_TABLES, SHIPMENT_STATS, BatchTable
from cargoloom.operators.skew import Lookup
from cargoloom.session import is_single_process, new_folder, scratch_table
from cargoloom.sinks import layouts
from cargoloom.sinks.layouts import Difference, FoundColumn, Layout, StoredColumn

log = logging.getLogger(__name__)

JDBC_SETTINGS = "spark.cargoloom.jdbc."

_INITIAL_TIME = "1970-01-01 00:00:00"
_JDBC_BATCH_SIZE = 10_000
_DERBY_SHUTDOWN_SQLSTATE = "08006"


@dataclass(frozen=True)
class ServingDatabase:
    """A JDBC serving database. `properties` are Spark JDBC connection properties, such as user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections_per_table: int = 8
    layout: Layout = layouts.full

    @classmethod
    def configured(cls, spark: SparkSession) -> "ServingDatabase | None":
        """Create an instance from spark.cargoloom.jdbc.url, .user, .password, etc. Return None if no URL is set."""
        if spark.conf.get(f"{JDBC_SETTINGS}url", None) is None:
            return None
        settings = {
            key.removeprefix(JDBC_SETTINGS): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_SETTINGS)
        }
        url = settings.pop("url")
        num_connections = settings.pop("connections", cls.connections_per_table)
        layout = layouts.LAYOUTS[settings.pop("layout", "full")]
        return cls(spark, url, settings, int(num_connections), layout)

    def create_tables(self) -> list[Difference]:
        """Create any missing tables and return the schema differences for all serving tables.

        If an existing table is incompatible, roll back and raise a ValueError listing the offending columns.
        A new shipment_stats table is seeded with one row of zeros that predates every batch.
        """
        with self._transaction() as statement:
            for table in SERVING_TABLES:
                if not self._found_columns(statement, table.name):
                    self._create(statement, table)
            diffs = [
                diff
                for table in SERVING_TABLES
                for diff in layouts.diff_schema(
                    table,
                    self.layout(table),
                    self._found_columns(statement, table.name),
                )
            ]
            errors = [
                f"{table}.{column} {finding}"
                for table, column, finding, is_blocking in diffs
                if is_blocking
            ]
            if errors:
                raise ValueError(
                    f"The database lacks the {self.layout.__name__} layout: {'; '.join(errors)}."
                )
        for diff in diffs:
            log.info("%s.%s %s", *diff[:3])
        return diffs

    def refused_rows(self, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
        """Return the rows of the given serving and reject tables that violate the database constraints.

        The result has the columns table_name, violation and row_json.
        """
        violation_dfs = [
            dfs_by_name[name].select(
                F.lit(table.name).alias("table_name"),
                layouts.violation(table, self.layout(table)).alias("violation"),
                row_json(*table.fields).alias("row_json"),
            )
            for table in SERVING_TABLES
            for name in (table.name, table.rejects_name)
            if name in dfs_by_name
        ]
        return reduce(DataFrame.union, violation_dfs).filter("violation IS NOT NULL")

    def load(self, table: BatchTable, df: DataFrame) -> None:
        """Overwrite the batches present in `df`, skipping the invalid rows reported by `refused_rows`.

        Tasks write to a staging table in parallel, then a single transaction replaces the batches,
        making the load atomic and idempotent. Staged rows get an id so that task retries can be
        deduplicated; `df` must be read from files for these ids to be deterministic.
        """
        with self._staged(table, df) as query:
            self._swap_in(
                table,
                query,
                f"IN (SELECT DISTINCT {self._batch_column(table)} FROM ({query}) staged)",
            )

    def append(self, table: BatchTable, df: DataFrame) -> None:
        """Like `load`, but skip batches already in the table, leaving existing rows and ids unchanged."""
        query = f"SELECT DISTINCT {self._batch_column(table)} AS {table.batch_column} FROM {table.name}"
        existing_batches = Lookup(self.fields_from(table, query), [table.batch_column])
        new_df = existing_batches.join(df, spread_by=df.columns, how="left_anti")
        self.load(table, scratch_table(new_df.select(*df.columns)))

    def load_batch(self, table: BatchTable, df: DataFrame, batch_ts: int) -> None:
        """Like `load`, for the batch at `batch_ts`. Any previous attempt is deleted, even if `df` is empty."""
        jdbc_ts = self.spark._jvm.java.sql.Timestamp(batch_ts // 1000)
        jdbc_ts.setNanos(batch_ts % 1_000_000 * 1000)
        with self._staged(table, df) as query:
            self._swap_in(table, query, superseded=f"= '{jdbc_ts.toString()}'")

    def replace(self, table: BatchTable, df: DataFrame) -> None:
        """Like `load`, but overwrite all batches. Only the seed row of zeros is preserved."""
        with self._staged(table, df) as query:
            self._swap_in(table, query, superseded=f"<> '{_INITIAL_TIME}'")

    def written_columns(self, table: BatchTable) -> list[StoredColumn]:
        """Return the database columns that map to a field of the table."""
        return [column for column in self.layout(table) if column.field]

    def read_stored(self, table: BatchTable) -> DataFrame:
        """Read a full table with its database schema, partitioning the read by batch time."""
        batch_column = self._batch_column(table)
        min_ts, max_ts = self._first_row(
            f"SELECT min({batch_column}), max({batch_column}) FROM {table.name}"
        )
        reader = self.spark.read.options(fetchsize=_JDBC_BATCH_SIZE)
        if min_ts is not None:
            bounds = {
                "partitionColumn": batch_column,
                "lowerBound": min_ts,
                "upperBound": max_ts,
            }
            reader = reader.options(numPartitions=self.connections_per_table, **bounds)
        df = reader.jdbc(self.url, table.name, properties=dict(self.properties))
        return df.toDF(*map(str.lower, df.columns))

    def read(self, table: BatchTable) -> DataFrame:
        """Read a table's mapped columns, converted to their warehouse names and types."""
        aliased_columns = [
            F.col(column.name).alias(column.field)
            for column in self.written_columns(table)
        ]
        return _cast_to_table_schema(
            table, self.read_stored(table).select(*aliased_columns)
        )

    def fields_from(self, table: BatchTable, query: str) -> DataFrame:
        """Run a query in the database and return the result. Its columns must be named after the table's fields."""
        reader = self.spark.read.options(
            fetchsize=_JDBC_BATCH_SIZE, pushDownPredicate=False
        )
        return _cast_to_table_schema(
            table,
            reader.jdbc(
                self.url, f"({query}) answer", properties=dict(self.properties)
            ),
        )

    def row_count(self, table_name: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(self._first_row(f"SELECT count(*) FROM {table_name}")[0])

    def _create(self, statement, table: BatchTable) -> None:
        column_defs = [
            f"{column.name} {self._sql_type(column)} {column.constraint}"
            for column in self.layout(table)
        ]
        statement.execute(f"CREATE TABLE {table.name} ({', '.join(column_defs)})")
        statement.execute(
            f"CREATE INDEX {table.name}_batch ON {table.name} ({self._batch_column(table)})"
        )
        if table is SHIPMENT_STATS:
            statement.execute(
                f"INSERT INTO {table.name} ({self._batch_column(table)}) VALUES ('{_INITIAL_TIME}')"
            )

    def _found_columns(self, statement, table_name: str) -> dict[str, FoundColumn]:
        """Return column metadata keyed by lowercase name, or an empty dict if the table does not exist."""
        connection = statement.getConnection()
        columns = {}
        metadata = connection.getMetaData()
        jdbc_types = self.spark._jvm.java.sql.JDBCType
        stored_name = (
            table_name.upper() if metadata.storesUpperCaseIdentifiers() else table_name
        )
        with closing(
            metadata.getColumns(None, connection.getSchema(), stored_name, None)
        ) as result:
            while result.next():
                columns[result.getString("COLUMN_NAME").lower()] = FoundColumn(
                    jdbc_types.valueOf(result.getInt("DATA_TYPE")).getName(),
                    result.getInt("COLUMN_SIZE"),
                    result.getInt("DECIMAL_DIGITS"),
                    result.getString("IS_NULLABLE") != "NO",
                    result.getString("COLUMN_DEF") is not None
                    or result.getString("IS_AUTOINCREMENT") == "YES",
                )
        return columns

    @contextmanager
    def _staged(self, table: BatchTable, df: DataFrame) -> Iterator[str]:
        """Write valid rows to a staging table and yield a query that excludes retry duplicates. Drop it on exit."""
        columns = self.written_columns(table)
        valid_df = (
            table.checked(df)
            .filter(layouts.violation(table, columns).isNull())
            .select(
                F.monotonically_increasing_id().alias("row_no"),
                *map(_storable, columns),
            )
        )
        staging_table = f"stage_{uuid.uuid4().hex}"
        writer = valid_df.write.options(
            numPartitions=self.connections_per_table, batchsize=_JDBC_BATCH_SIZE
        )
        cast_exprs = [
            f'CAST("{column.name}" AS {self._sql_type(column)}) AS {column.name}'
            for column in columns
        ]
        try:
            writer.jdbc(self.url, staging_table, properties=dict(self.properties))
            set_quantifier = (
                "ALL"
                if self.row_count(staging_table) == valid_df.count()
                else "DISTINCT"
            )
            yield f'SELECT {set_quantifier} "row_no", {", ".join(cast_exprs)} FROM {staging_table}'
        finally:
            with self._transaction() as statement:
                if self._found_columns(statement, staging_table):
                    statement.execute(f"DROP TABLE {staging_table}")

    def _swap_in(self, table: BatchTable, staging_query: str, superseded: str) -> None:
        columns = ", ".join(column.name for column in self.written_columns(table))
        with self._transaction() as statement:
            statement.execute(
                f"DELETE FROM {table.name} WHERE {self._batch_column(table)} {superseded}"
            )
            statement.execute(
                f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM ({staging_query}) staged"
            )

    def _batch_column(self, table: BatchTable) -> str:
        return next(
            column.name
            for column in self.layout(table)
            if column.field == table.batch_column
        )

    def _sql_type(self, column: StoredColumn) -> str:
        # Derby measures length in UTF-16 code units, and a character can take up to two.
        return column.sql_type(
            units_per_character=2 if self.url.startswith("jdbc:derby:") else 1
        )

    def _first_row(self, query: str) -> list[str | None]:
        with self._transaction() as statement:
            result = statement.executeQuery(query)
            result.next()
            return [
                result.getString(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.update(self.properties)
        # Drivers added with --jars or --packages can only be loaded by class name.
        driver_class = self.properties.get("driver")
        driver = (
            getattr(jvm, driver_class)()
            if driver_class
            else jvm.java.sql.DriverManager.getDriver(self.url)
        )
        with closing(driver.connect(self.url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()


@contextmanager
def open_serving_database(spark: SparkSession) -> Iterator[ServingDatabase]:
    """Yield the configured database or, in local mode, a new embedded Derby database that is shut down on exit."""
    database = ServingDatabase.configured(spark)
    if database:
        yield database
        return
    derby_uri = urlparse(new_folder(spark, "derby"))
    if not is_single_process(spark) or derby_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"Set {JDBC_SETTINGS}url to a database that all executors can reach."
        )
    java = spark._jvm.java
    os.makedirs(derby_uri.path)
    java.lang.System.setProperty(
        "derby.stream.error.file", f"{derby_uri.path}/derby.log"
    )
    url = f"jdbc:derby:{derby_uri.path}/serving"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield ServingDatabase(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};shutdown=true")
        except Py4JJavaError as exc:
            # Derby reports even a clean shutdown as an exception.
            if exc.java_exception.getSQLState() != _DERBY_SHUTDOWN_SQLSTATE:
                raise


def _storable(column: StoredColumn) -> Column:
    """Cast a field to its column type or, for strings, replace NULs, which make PostgreSQL reject the whole batch."""
    if column.kind == "string":
        return F.replace(
            column.field, F.lit("\0"), F.lit("\N{REPLACEMENT CHARACTER}")
        ).alias(column.name)
    return F.col(column.field).try_cast(column.spark_type).alias(column.name)


def _cast_to_table_schema(table: BatchTable, df: DataFrame) -> DataFrame:
    fields = [name.lower() for name in df.columns]
    return df.toDF(*fields).withColumns(
        {name: F.col(name).cast(table.fields[name].kind) for name in fields}
    )
