"""JDBC reads and atomic writes.

Spark commits JDBC writes per task. To make a write atomic, rows are loaded into a staging table,
validated by row count and published in one transaction. A failed write leaves the target unchanged.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from faregate.functions.geo import finite_or_null
from faregate.operators.columns import quoted
from faregate.scratch import unique_name
from faregate.session import is_local

URL_SETTING = "spark.faregate.jdbc.url"

_EMBEDDED_URL = "jdbc:derby:memory:faregate;create=true"
_DERBY = "jdbc:derby:"
_MYSQL = ("jdbc:mysql:", "jdbc:mariadb:")


@dataclass(frozen=True)
class Database:
    """A JDBC database client. Failures are raised, never reported as empty results.

    ``options`` are Spark's JDBC options, such as ``user``. ``connections`` limits how many tasks
    connect to the database concurrently.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Atomically create or replace a table with the schema and rows of ``df``."""
        with self.staged(df, table) as staging, self._spare_table(table) as backup:
            renames = (
                {table: backup, staging: table}
                if self.exists(table)
                else {staging: table}
            )
            self.commit(self._renaming(renames))

    def append(self, df: DataFrame, table: str) -> None:
        """Atomically append rows to a table, matching columns by name."""
        with self.staged(df, table) as staging:
            self.commit([self.copying(df.columns, staging, table)])

    def commit(self, statements: Sequence[str]) -> int:
        """Execute statements in one transaction and return the number of affected rows."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                affected_rows = sum(
                    map(connection.createStatement().executeUpdate, statements)
                )
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
        return affected_rows

    @contextmanager
    def staged(self, df: DataFrame, target: str) -> Iterator[str]:
        """Write ``df`` to a staging table in the same schema as ``target``, and drop it on exit.

        Raises on a row count mismatch, caused by missing rows or duplicates from a task retry.
        """
        with self._spare_table(target) as table:
            self.send(df, table)
            if (actual_count := self.row_count(table)) != (
                expected_count := df.count()
            ):
                raise RuntimeError(
                    f"Of {expected_count} rows for {target}, {actual_count} arrived."
                )
            yield table

    def send(self, df: DataFrame, table: str) -> None:
        """Write ``df`` to a new table, committing per task. NaN and infinities become null."""
        double_cols = [
            column.name for column in df.schema if column.dataType == DoubleType()
        ]
        sanitized_df = df.withColumns(
            {name: finite_or_null(F.col(quoted(name))) for name in double_cols}
        )
        options = {
            "batchsize": 10_000,
            "numPartitions": self.connections,
            **self.options,
        }
        sanitized_df.write.options(**options).jdbc(self.url, table)

    def scan(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a full table, in parallel if ``split_by`` names a numeric or date column.

        The first and last partitions are unbounded and the first includes nulls, so every row is
        read exactly once.
        """
        reader = self._reader().option("dbtable", table)
        if split_by:
            column = self.identifier(split_by)
            bounds_query = (
                f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
            )
            lower_bound, upper_bound = self.query(bounds_query).first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=str(lower_bound),
                    upperBound=str(upper_bound),
                    numPartitions=self.connections,
                )
        return reader.load()

    def query(self, statement: str) -> DataFrame:
        """Push a SELECT down to the database and return the result."""
        return self._reader().option("query", statement).load()

    def row_count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(self.query(f"SELECT COUNT(*) AS row_count FROM {table}").first()[0])

    def exists(self, table: str) -> bool:
        """Return whether a table exists, given its unquoted name."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                table = table.upper()
            elif metadata.storesLowerCaseIdentifiers():
                table = table.lower()
            qualifier, _, name = table.rpartition(".")
            namespace = [connection.getCatalog(), connection.getSchema()]
            if qualifier:
                namespace[0 if self.url.startswith(_MYSQL) else 1] = qualifier
            # getTables treats the name as a LIKE pattern, where "_" matches any character.
            tables = metadata.getTables(*namespace, name, None)
            return any(
                tables.getString("TABLE_NAME") == name for _ in iter(tables.next, False)
            )

    def drop(self, table: str) -> None:
        """Drop a table from the database."""
        self.commit([f"DROP TABLE {table}"])

    def identifier(self, name: str) -> str:
        """Quote a column name."""
        quote_char = "`" if self.url.startswith(_MYSQL) else '"'
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def copying(self, columns: Sequence[str], source: str, target: str) -> str:
        """Build an ``INSERT ... SELECT`` that copies all rows from ``source`` to ``target``."""
        column_list = ", ".join(map(self.identifier, columns))
        return (
            f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source}"
        )

    def same_text(self, left: str, right: str) -> str:
        """Build a string equality predicate that is sensitive to case and trailing spaces."""
        if self.url.startswith(_DERBY):
            to_varchar = "CAST({} AS VARCHAR(32672))".format
            return f"LENGTH({left}) = LENGTH({right}) AND {to_varchar(left)} = {to_varchar(right)}"
        return (
            f"BINARY {left} = BINARY {right}"
            if self.url.startswith(_MYSQL)
            else f"{left} = {right}"
        )

    def _renaming(self, renames: Mapping[str, str]) -> list[str]:
        # MySQL and MariaDB implicitly commit DDL, but can rename several tables in one statement.
        if self.url.startswith(_MYSQL):
            return ["RENAME TABLE " + ", ".join(map(" TO ".join, renames.items()))]
        is_derby = self.url.startswith(_DERBY)
        template = (
            "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        return [
            template.format(old, new.rpartition(".")[2]) for old, new in renames.items()
        ]

    @contextmanager
    def _spare_table(self, target: str) -> Iterator[str]:
        """Yield a unique table name in ``target``'s schema; drop the table on exit if it exists."""
        table = "".join(target.rpartition(".")[:2]) + unique_name("faregate")
        try:
            yield table
        finally:
            if self.exists(table):
                self.drop(table)

    def _connect(self) -> closing[JavaObject]:
        properties = getattr(self.spark._jvm, "java.util.Properties")()
        properties.putAll(dict(self.options))
        driver_manager = getattr(self.spark._jvm, "java.sql.DriverManager")
        return closing(driver_manager.getConnection(self.url, properties))

    def _reader(self) -> DataFrameReader:
        options = {
            "url": self.url,
            "fetchsize": 10_000,
            "preferTimestampNTZ": True,
            **self.options,
        }
        return self.spark.read.format("jdbc").options(**options)


def session_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.faregate.jdbc.url``, or an embedded one if unset.

    The embedded database is the Derby bundled with Spark. It needs no server but is visible only
    within its JVM, so it requires a local session. Derby cannot compare the CLOB columns that
    Spark creates, so predicate pushdown is disabled.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(spark, url)
    if not is_local(spark):
        raise RuntimeError(
            f"Executors cannot see an in-process database. Set {URL_SETTING}."
        )
    return Database(spark, _EMBEDDED_URL, {"pushDownPredicate": "false"})


@contextmanager
def scratch_database_table(rows: DataFrame) -> Iterator[tuple[Database, str]]:
    """Write ``rows`` to a scratch table in the session's database, and drop it on exit."""
    database = session_database(rows.sparkSession)
    table = unique_name("faregate")
    database.overwrite(rows, table)
    try:
        yield database, table
    finally:
        database.drop(table)
