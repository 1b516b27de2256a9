"""JDBC database access. Executors transfer the rows; the driver only issues SQL statements."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, lit, pmod, xxhash64

from clickledger.schema import Fields, to_ddl, empty_frame
from clickledger.session import is_local_mode
from clickledger.sinks.writes import write_and_count
from clickledger.sources.files import Location

SETTING_PREFIX = "spark.clickledger.database."
PASSWORD_ENV_VAR = "CLICKLEDGER_DATABASE_PASSWORD"

ROWS_PER_REQUEST = 10_000
MAX_LOAD_ATTEMPTS = 3

# Rows are hashed into buckets, and each transaction loads one range of buckets.
ROWS_PER_TRANSACTION = 100_000
NUM_BUCKETS = 2**30
BUCKET_COLUMN = "load_bucket"

# Append-only progress log for named loads. The highest value for a name is its current progress.
RECEIPTS_TABLE = "clickledger_receipts"

# By default Spark stores strings as LOBs, which some databases can neither compare nor index.
INDEXED_TEXT_TYPE = "VARCHAR(255)"


def _digest(name: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, name).hex


def _build_receipt_insert(name: str, progress: int) -> str:
    return f"INSERT INTO {RECEIPTS_TABLE} VALUES ('{_digest(name)}', {progress})"


@dataclass(frozen=True)
class Database:
    """A JDBC database with its URL, credentials and concurrent connection limit.

    `jdbc_class` specifies the JDBC driver class when the JVM cannot infer it from the URL.
    """

    spark: SparkSession
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Build from the `spark.clickledger.database.*` settings. Return None if no URL is set."""

        def get_setting(name: str) -> str | None:
            return spark.conf.get(SETTING_PREFIX + name, None)

        if get_setting("url") is None:
            return None
        return cls(
            spark,
            url=get_setting("url"),
            user=get_setting("user"),
            password=get_setting("password") or os.environ.get(PASSWORD_ENV_VAR),
            jdbc_class=get_setting("jdbcClass"),
            connections=int(get_setting("connections") or cls.connections),
        )

    def has_table(self, table: str) -> bool:
        """Return whether the table exists. Raise an error if the database is unreachable."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            name = name.lower() if metadata.storesLowerCaseIdentifiers() else name
            schema, _, name = name.rpartition(".")
            return metadata.getTables(
                connection.getCatalog(), schema or None, name, None
            ).next()

    def read(self, table: str, fields: Fields) -> DataFrame:
        """Read the requested columns that exist in the table, ignoring the database's casing.

        The read is range-partitioned on `id`, falling back to `hours`. Dates are transferred as
        strings because JDBC shifts dates that do not exist in its calendar.
        """
        db_columns = self._columns(table)
        columns = [name for name in fields if name in db_columns]

        def build_select_expr(name: str) -> str:
            is_date = fields[name] == "date"
            expr = (
                f"CAST({db_columns[name]} AS CHAR(10))" if is_date else db_columns[name]
            )
            return f"{expr} AS {self._names([name])}"

        options = self._options(
            f"(SELECT {', '.join(map(build_select_expr, columns))} FROM {table}) t"
        )
        if partition_column := next(
            (name for name in ("id", "hours") if name in columns), None
        ):
            options |= {
                "partitionColumn": partition_column,
                "lowerBound": self._number(
                    f"SELECT MIN({db_columns[partition_column]}) FROM {table}"
                )
                or 0,
                "upperBound": self._number(
                    f"SELECT MAX({db_columns[partition_column]}) FROM {table}"
                )
                or 0,
                "numPartitions": self.connections,
            }
        df = self.spark.read.load(format="jdbc", fetchsize=ROWS_PER_REQUEST, **options)
        return df.select(*[col(name).cast(fields[name]) for name in columns])

    def read_if_written(self, table: str, fields: Fields) -> DataFrame:
        """Read a job's output table, or return an empty DataFrame if it does not exist yet."""
        if not self.has_table(table):
            return empty_frame(self.spark, fields)
        return self.read(table, fields)

    def append(
        self, rows: DataFrame, table: str, index_columns: Sequence[str] = ()
    ) -> int:
        """Insert the rows and return the row count. Task retries may insert duplicates.

        A missing table is created with types that allow an index on `index_columns`.
        """
        options = self._options(table) | {"batchsize": ROWS_PER_REQUEST}
        varchar_columns = [
            name
            for name, dtype in rows.dtypes
            if name in index_columns and dtype == "string"
        ]
        if varchar_columns:
            options["createTableColumnTypes"] = to_ddl(
                dict.fromkeys(varchar_columns, INDEXED_TEXT_TYPE)
            )
        # Use repartition because coalesce would also reduce upstream parallelism.
        return write_and_count(
            rows.repartition(self.connections),
            lambda writer: writer.save(format="jdbc", mode="append", **options),
        )

    def create_table(
        self, template_df: DataFrame, table: str, index_columns: Sequence[str] = ()
    ) -> None:
        """Create an empty table from a DataFrame's schema, using the database's native types."""
        self.append(template_df.limit(0), table, index_columns)

    def load(
        self,
        rows: DataFrame,
        table: str,
        load_id: str | None = None,
        match: Sequence[str] = (),
    ) -> int:
        """Insert the rows, upserting on non-null `match` keys if given. Return the row count.

        Tasks write to a staging table in parallel, and the load restarts if a task retry staged
        duplicates. Rows are then copied to the target in transactions of bounded size. With a
        `load_id`, each transaction also records its progress, so an interrupted load resumes and
        a completed one is skipped. Empty input leaves the database unchanged.
        """
        receipt_name = load_id and f"{table}/load/{load_id}"
        if receipt_name and self.noted(receipt_name) == NUM_BUCKETS:
            return rows.count()
        date_columns = [name for name, dtype in rows.dtypes if dtype == "date"]
        # A row must keep its bucket even if a lookup value changes before the load is resumed.
        hash_columns = (
            match or [name for name in rows.columns if name == "id"] or rows.columns
        )
        bucket = pmod(xxhash64(*hash_columns), NUM_BUCKETS)
        date_casts = {
            name: ifnull(col(name).cast("string"), lit("")) for name in date_columns
        }
        staged_df = rows.withColumns(date_casts | {BUCKET_COLUMN: bucket})
        for _ in range(MAX_LOAD_ATTEMPTS):
            with self._staging_table() as staging:
                row_count = self.append(staged_df, staging, [*match, *date_columns])
                if self._number(f"SELECT COUNT(*) FROM {staging}") != row_count:
                    continue
                if row_count:
                    self._move_rows(
                        rows, row_count, staging, table, receipt_name, match
                    )
                return row_count
        raise RuntimeError(
            f"tasks repeated their rows in {MAX_LOAD_ATTEMPTS} loads of {table}"
        )

    def seed(self, rows: DataFrame, table: str, match: Sequence[str] = ()) -> None:
        """Seed a missing table or resume an interrupted seed load. Otherwise do nothing."""
        if not self.has_table(table) or self.noted(f"{table}/load/seed") not in (
            None,
            NUM_BUCKETS,
        ):
            self.load(rows, table, "seed", match)
            self._create_if_missing(rows, table, match)

    def noted(self, name: str) -> int | None:
        """Return the highest progress value recorded for `name`, or None if there is none."""
        if not self.has_table(RECEIPTS_TABLE):
            return None
        return self._number(
            f"SELECT MAX(progress) FROM {RECEIPTS_TABLE} WHERE name = '{_digest(name)}'"
        )

    def note_once(self, name: str, progress: int) -> int:
        """Record progress for `name` if it has none yet, and return the stored value."""
        if not self.has_table(RECEIPTS_TABLE):
            columns = "name CHAR(32) NOT NULL, progress BIGINT NOT NULL"
            self.transact(
                f"CREATE TABLE {RECEIPTS_TABLE} ({columns}, PRIMARY KEY (name, progress))"
            )
        stored_progress = self.noted(name)
        if stored_progress is None:
            self.transact(_build_receipt_insert(name, progress))
        return progress if stored_progress is None else stored_progress

    @contextmanager
    def _staging_table(self) -> Iterator[str]:
        """Yield a unique staging table name, and drop the table on exit if it was created."""
        staging = f"clickledger_stage_{uuid.uuid4().hex[:12]}"
        try:
            yield staging
        finally:
            if self.has_table(staging):
                self.transact(f"DROP TABLE {staging}")

    def _create_if_missing(
        self, template_df: DataFrame, table: str, match: Sequence[str]
    ) -> None:
        if not self.has_table(table):
            self.create_table(template_df, table, match)
            self._create_index(table, match)

    def _create_index(self, table: str, columns: Sequence[str]) -> None:
        if columns:
            name = f"clickledger_index_{uuid.uuid4().hex[:12]}"
            self.transact(f"CREATE INDEX {name} ON {table} ({self._names(columns)})")

    def _move_rows(
        self,
        template_df: DataFrame,
        row_count: int,
        staging: str,
        table: str,
        receipt_name: str | None,
        match: Sequence[str],
    ) -> None:
        resume_bucket = self.note_once(receipt_name, 0) if receipt_name else 0
        self._create_if_missing(template_df, table, match)
        self._create_index(staging, match)
        self._create_index(staging, [BUCKET_COLUMN])
        source = self._columns(staging)
        target = self._columns(table)
        columns = ", ".join(target[name] for name in template_df.columns)
        values = ", ".join(
            f"DATE(NULLIF({source[name]}, ''))" if dtype == "date" else source[name]
            for name, dtype in template_df.dtypes
        )
        join_condition = " AND ".join(
            f"{staging}.{source[name]} = {table}.{target[name]}" for name in match
        )
        step = math.ceil(NUM_BUCKETS / math.ceil(row_count / ROWS_PER_TRANSACTION))
        for start in range(resume_bucket, NUM_BUCKETS, step):
            end = min(start + step, NUM_BUCKETS)
            from_clause = f"FROM {staging} WHERE {source[BUCKET_COLUMN]} BETWEEN {start} AND {end - 1}"
            delete = f"DELETE FROM {table} WHERE EXISTS (SELECT 1 {from_clause} AND {join_condition})"
            insert = f"INSERT INTO {table} ({columns}) SELECT {values} {from_clause}"
            statements = [delete, insert] if match else [insert]
            if receipt_name:
                statements.append(_build_receipt_insert(receipt_name, end))
            self.transact(*statements)

    def _number(self, query: str) -> int | None:
        """Run a scalar query and return its integer result, or None for NULL."""
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            value = result_set.getLong(1)
            return None if result_set.wasNull() else value

    def _columns(self, table: str) -> dict[str, str]:
        """Map lowercase column names to quoted identifiers in the database's casing."""
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            )
            metadata = result_set.getMetaData()
            names = [
                metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())
            ]
        return {name.lower(): self._names([name]) for name in names}

    def _login(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {name: value for name, value in credentials.items() if value is not None}

    def _options(self, table: str) -> dict[str, object]:
        driver_option = {"driver": self.jdbc_class} if self.jdbc_class else {}
        return {"url": self.url, "dbtable": table} | self._login() | driver_option

    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self._login().items():
            properties.setProperty(name, value)
        if self.jdbc_class:
            return closing(
                getattr(jvm, self.jdbc_class)().connect(self.url, properties)
            )
        return closing(jvm.java.sql.DriverManager.getConnection(self.url, properties))

    @cached_property
    def _quote(self) -> str:
        with self._connect() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _names(self, columns: Iterable[str]) -> str:
        return ", ".join(f"{self._quote}{name}{self._quote}" for name in columns)

    def transact(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


@contextmanager
def embedded_database(
    spark: SparkSession, folder: str | None = None
) -> Iterator[Database]:
    """Yield an embedded Derby database (local mode only), persisted in `folder` or in-memory."""
    if not is_local_mode(spark) or (
        folder and not Location(spark, folder).is_mounted()
    ):
        raise RuntimeError(
            f"an embedded database cannot be reached here: set {SETTING_PREFIX}url"
        )
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    if folder:
        db_path = unquote(urlparse(Location(spark, folder).uri).path)
        close_action = "shutdown"
    else:
        db_path = f"memory:{uuid.uuid4().hex}"
        close_action = "drop"
    try:
        yield Database(spark, f"jdbc:derby:{db_path};create=true")
    finally:
        # Derby raises an exception even when the shutdown or drop succeeds.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(
                f"jdbc:derby:{db_path};{close_action}=true"
            )


@contextmanager
def open_database(spark: SparkSession, output: str | None = None) -> Iterator[Database]:
    """Yield the configured database, or an embedded one, persisted under `output` if given."""
    configured_db = Database.from_settings(spark)
    if configured_db:
        yield configured_db
    else:
        with embedded_database(spark, output and f"{output}/database") as database:
            yield database
