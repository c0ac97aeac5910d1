"""Read from and write to relational databases over JDBC."""

import logging
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.errors import ConfigurationError, DatabaseError, VerificationError
from tillroll.sources import folders
from tillroll.workspace import new_scratch_path, is_local_mode

log = logging.getLogger(__name__)

URL_SETTING = "spark.tillroll.jdbc.url"
BATCH_SIZE = 5_000
MAX_CONNECTIONS = 16
MAX_LOAD_ATTEMPTS = 2

# The longest VARCHAR that common databases can index in full.
MAX_INDEXED_VARCHAR_LENGTH = 255

# Dialects whose floating-point types support NaN and infinity.
_DIALECTS_WITH_NON_FINITE = ("postgresql", "h2")

# Without this property, MySQL's connectors send a batch of inserts one row at a time.
_BATCH_REWRITE_OPTION = "rewriteBatchedStatements"

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC connection settings. Kept out of logs and errors because they may contain a password."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = MAX_CONNECTIONS

    @property
    def vendor(self) -> str:
        """The database vendor, parsed from the JDBC URL."""
        return self.url.removeprefix("jdbc:").partition(":")[0]

    def options(self) -> dict[str, str]:
        """Return options for Spark's JDBC source. Timestamps stay timezone-naive."""
        options = {"url": self.url, "preferTimestampNTZ": "true"}
        if (
            self.vendor in ("mysql", "mariadb")
            and _BATCH_REWRITE_OPTION not in self.url
        ):
            options[_BATCH_REWRITE_OPTION] = "true"
        return options | dict(self.properties)

    def comparable(self, text_column: str) -> str:
        """Return SQL for comparing a text column. Derby can't compare CLOBs without a cast."""
        return (
            f"CAST({text_column} AS VARCHAR(32672))"
            if self.vendor == "derby"
            else text_column
        )


class InsertResult(NamedTuple):
    """The number of rows inserted, and how many had a NaN or infinity replaced with null."""

    row_count: int
    nulled_count: int


def get_session_database(spark: SparkSession) -> DatabaseConfig:
    """Return the config for ``spark.tillroll.jdbc.url``, or for a new embedded database if unset.

    An embedded database is only visible within its own process, so a cluster requires the setting.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return DatabaseConfig(url)
    scheme, _, db_dir = folders.qualify_path(
        spark, new_scratch_path(spark, "database")
    ).partition(":")
    if scheme != "file" or not is_local_mode(spark):
        raise ConfigurationError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    Path(db_dir).mkdir(parents=True)
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{db_dir}/derby.log"
    )
    # A bulk insert locks the whole Derby table, so a second connection would block and time out.
    return DatabaseConfig(f"jdbc:derby:{db_dir}/data;create=true", max_connections=1)


@contextmanager
def _open_connection(spark: SparkSession, database: DatabaseConfig) -> Iterator:
    """Yield a JDBC connection for statements that Spark's reader and writer can't execute.

    It is opened through Spark so that a JDBC driver from ``--jars`` or the properties is found.
    """
    jvm_sql = spark._jvm.org.apache.spark.sql
    properties = spark._jvm.PythonUtils.toScalaMap(database.options())
    try:
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            database.url, "unused", properties
        )
        dialect = jvm_sql.jdbc.JdbcDialects.get(database.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
    except Py4JJavaError as error:
        reason = error.java_exception.toString().replace(database.url, "its URL")
        raise DatabaseError(
            f"The {database.vendor} database doesn't answer: {reason}"
        ) from None
    with closing(connection):
        yield connection


def check_connection(spark: SparkSession, database: DatabaseConfig) -> str:
    """Return the database product name and version, or raise ``DatabaseError`` if unreachable."""
    with _open_connection(spark, database) as connection:
        metadata = connection.getMetaData()
        return f"{metadata.getDatabaseProductName()} {metadata.getDatabaseProductVersion()}"


def query_database(
    spark: SparkSession,
    database: DatabaseConfig,
    query: str,
    **partition_options: str | int,
) -> DataFrame:
    """Push ``query`` down to the database. It must use the database's SQL dialect.

    For a large result, pass Spark's ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` to read it over parallel connections.
    """
    check_connection(spark, database)
    subquery = query.strip().removesuffix(";")
    return _read(spark, database, f"({subquery}\n) answer", **partition_options)


def read_table(
    spark: SparkSession,
    database: DatabaseConfig,
    table: str,
    partition_column: str | None = None,
) -> DataFrame:
    """Read a table, over parallel connections if an integer ``partition_column`` is given."""
    unpartitioned_df = _read(spark, database, _validate_identifier(table))
    if partition_column is None:
        return unpartitioned_df
    quoted_column = quote_column_names(spark, database, [partition_column])[
        partition_column
    ]
    bounds_query = (
        f"SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {table}"
    )
    min_value, max_value = query_database(spark, database, bounds_query).first()
    if min_value is None:
        return unpartitioned_df
    return _read(
        spark,
        database,
        table,
        partitionColumn=partition_column,
        lowerBound=min_value,
        upperBound=max_value + 1,
        numPartitions=min(MAX_CONNECTIONS, max_value + 1 - min_value),
    )


def replace_table(
    df: DataFrame,
    database: DatabaseConfig,
    table: str,
    batch_size: int = BATCH_SIZE,
    indexed_columns: Sequence[str] = (),
) -> InsertResult:
    """Drop and recreate ``table``, then insert ``df`` in batches.

    Each task inserts in one transaction, so a failure before the commit writes nothing. A task that
    fails just after committing inserts duplicates when Spark retries it; a row count check detects
    this and the load is retried. NaN and infinity become null if the database can't store them.
    """
    spark = df.sparkSession
    check_connection(spark, database)
    nulled_count = 0
    if database.vendor not in _DIALECTS_WITH_NON_FINITE:
        df, nulled_count = _nullify_non_finite(df)
    level = logging.WARNING if nulled_count else logging.INFO
    log.log(
        level,
        "%s gets null for a NaN or infinite value in %d rows",
        table,
        nulled_count,
    )
    expected_count, column_types = _count_and_column_types(
        df, database, indexed_columns
    )
    writer = df.write.format("jdbc").options(
        **database.options(),
        dbtable=_validate_identifier(table),
        batchsize=batch_size,
        numPartitions=database.max_connections,
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for _ in range(MAX_LOAD_ATTEMPTS):
        writer.mode("overwrite").save()
        actual_count = query_database(
            spark, database, f"SELECT COUNT(*) AS n FROM {table}"
        ).first()[0]
        if actual_count == expected_count:
            return InsertResult(expected_count, nulled_count)
        log.warning(
            "%s holds %s rows instead of %s", table, actual_count, expected_count
        )
    raise VerificationError(
        f"{table} holds {actual_count} rows after loading {expected_count}"
    )


def create_indexes(
    spark: SparkSession, database: DatabaseConfig, table: str, columns: Sequence[str]
) -> dict[str, str]:
    """Try to create an index on each column. Return any database error messages by column."""
    failures = {}
    prefix = _validate_identifier(table).rpartition(".")[2]
    with _open_connection(spark, database) as connection:
        for column in columns:
            target = f"{table} ({_quote_identifier(connection, column)})"
            try:
                with closing(connection.createStatement()) as statement:
                    statement.execute(
                        f"CREATE INDEX {prefix}_by_{_validate_identifier(column)} ON {target}"
                    )
            except Py4JJavaError as error:
                failures[column] = error.java_exception.getMessage()
                log.warning("No index on %s.%s: %s", table, column, failures[column])
    return failures


def quote_column_names(
    spark: SparkSession, database: DatabaseConfig, columns: Sequence[str]
) -> dict[str, str]:
    """Map each column name to its quoted identifier, matching how Spark creates columns."""
    with _open_connection(spark, database) as connection:
        return {column: _quote_identifier(connection, column) for column in columns}


def _quote_identifier(connection, column: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString().strip()
    return f"{quote}{_validate_identifier(column)}{quote}"


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"Not a plain table or column name: {name!r}")
    return name


def _read(
    spark: SparkSession, database: DatabaseConfig, source: str, **options: str | int
) -> DataFrame:
    reader = spark.read.format("jdbc").option("fetchsize", BATCH_SIZE)
    return reader.options(**database.options(), dbtable=source, **options).load()


def _nullify_non_finite(df: DataFrame) -> tuple[DataFrame, int]:
    """Replace NaN and infinity with null. Return the result and the number of affected rows."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    is_finite = {name: F.abs(name) < math.inf for name in float_columns}
    nulled_count = df.filter(
        F.array_contains(F.array(F.lit(True), *is_finite.values()), False)
    ).count()
    finite_or_null = {
        name: F.when(is_finite[name], F.col(name)) for name in float_columns
    }
    return df.withColumns(finite_or_null), nulled_count


def _count_and_column_types(
    df: DataFrame, database: DatabaseConfig, indexed_columns: Sequence[str]
) -> tuple[int, str]:
    """Return the row count and VARCHAR type overrides for the indexed string columns.

    Long text types can't be indexed, but a column keeps that type if a value exceeds the VARCHAR
    limit. In Derby, so does a column with nulls, because Derby rejects Spark's nulls for VARCHAR.
    """
    string_columns = [
        name
        for name, dtype in df.dtypes
        if name in indexed_columns and dtype == "string"
    ]
    null_needs_long_type = F.lit(database.vendor == "derby")
    row_count, *needs_long_type = df.agg(
        F.count("*"),
        *(
            F.bool_or(
                F.coalesce(
                    F.octet_length(name) > MAX_INDEXED_VARCHAR_LENGTH,
                    null_needs_long_type,
                )
            )
            for name in string_columns
        ),
    ).first()
    varchar_columns = [
        name for name, is_long in zip(string_columns, needs_long_type) if not is_long
    ]
    return row_count, ", ".join(
        f"{name} VARCHAR({MAX_INDEXED_VARCHAR_LENGTH})" for name in varchar_columns
    )
