"""Execution of user-supplied SQL against a dataset's tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from faregate.schema import TABLE_SCHEMAS
from faregate.sources import files
from faregate.sources.dataset import read_table, table_path


def register_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] | None = None
) -> None:
    """Register a dataset's tables as temporary views. Defaults to all tables present."""
    if names is None:
        names = [
            name
            for name in TABLE_SCHEMAS
            if files.exists(spark, table_path(data_dir, name))
        ]
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def run_statement(
    spark: SparkSession, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL statement with ``:name`` parameter markers. Raises if the statement is invalid.

    Parameters are bound as values, which prevents SQL injection. Positional parameters are
    rejected because PySpark 4.1 binds them in the wrong order when there are more than four.
    """
    if parameters is not None and not isinstance(parameters, Mapping):
        raise TypeError("Pass parameters by name, for markers such as :first_day.")
    return spark.sql(statement, args=dict(parameters or {}))
