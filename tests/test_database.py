"""Tests for JDBC reads and writes, and for running user-supplied SQL."""

import pytest
from pyspark.errors import AnalysisException
from faregate.jobs.statements import register_tables, run_statement
from faregate.scratch import unique_name
from faregate.sources.jdbc import Database, scratch_database_table, session_database
from tests.building import day, make_df, report
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def source(spark):
    df = make_df(
        spark, "ridership", [report(n, n) for n in [*range(-20, 20), None, 0, 0]]
    )
    table_name = unique_name("ridership")
    session_database(spark).overwrite(df, table_name)
    return table_name, df.collect()


@pytest.mark.parametrize(
    ("column", "connections"), [("station_no", 8), ("service_date", 8), ("total", 1)]
)
def test_partitioned_scan_reads_each_row_once(spark, source, column, connections):
    table_name, rows = source
    scan_df = session_database(spark).scan(table_name, split_by=column)
    assert scan_df.selectExpr("spark_partition_id()").distinct().count() == connections
    assert_same_rows(scan_df, rows)


def test_scratch_table_is_dropped_on_context_exit(spark):
    with scratch_database_table(spark.range(3)) as (database, table):
        assert database.row_count(table) == 3
    with pytest.raises(Exception, match=f"(?i){table}"):
        database.row_count(table)


@pytest.mark.parametrize("write", [Database.overwrite, Database.append])
def test_failed_or_duplicated_write_preserves_target_and_leaks_no_tables(
    spark, monkeypatch, write
):
    failing_df = spark.range(40, numPartitions=4).selectExpr(
        "if(id < 35, id, raise_error('lost')) id"
    )
    original_send = Database.send
    with scratch_database_table(spark.range(3)) as (database, table):
        table_count = database.row_count("SYS.SYSTABLES")
        with pytest.raises(Exception, match="lost"):
            write(database, failing_df, table)
        monkeypatch.setattr(
            Database,
            "send",
            lambda self, df, name: original_send(self, df.union(df), name),
        )
        with pytest.raises(RuntimeError, match="10 arrived"):
            write(database, spark.range(5), table)
        assert_same_rows(database.scan(table), [(0,), (1,), (2,)])
        assert database.row_count("SYS.SYSTABLES") == table_count


def test_parameter_binding_prevents_sql_injection(spark, awkward_dir):
    register_tables(spark, awkward_dir)
    statement = "SELECT * FROM places WHERE category = :code"
    assert not run_statement(spark, statement, {"code": "CE7"}).isEmpty()
    # Synthetic SQL injection payload.
    assert run_statement(spark, statement, {"code": "CE7' OR '1' = '1"}).isEmpty()


def test_binds_many_named_parameters_and_rejects_positional_parameters(spark):
    parameters = {f"p{i}": i for i in range(12)}
    statement = "SELECT " + ", ".join(f":{name}" for name in parameters)
    assert list(run_statement(spark, statement, parameters).first()) == list(range(12))
    with pytest.raises(TypeError, match="by name"):
        run_statement(spark, "SELECT ?", [1])


@pytest.mark.parametrize(
    "statement", ["SELEC 1", "SELECT * FROM nowhere", "SELECT :unbound"]
)
def test_invalid_statement_raises(spark, statement):
    with pytest.raises(AnalysisException):
        run_statement(spark, statement)
