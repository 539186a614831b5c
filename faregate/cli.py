"""The command line: one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from faregate.analytics.totals import compute_control_totals
from faregate.jobs import (
    coordinate_upload,
    database_edits,
    delivery_intake,
    maintenance,
    map_build,
    statements,
    summaries,
    yearly_load,
)
from faregate.jobs.database_copy import copy_from_database
from faregate.plans.catalog import all_queries
from faregate.schema import TABLE_SCHEMAS
from faregate.session import build_session
from faregate.sources.exports import read_numbered_lines
from faregate.sources.jdbc import Database
from faregate.sources.tables import StoredTable
from faregate.sources.uploads import manifest_from_request
from faregate.streaming.ingest import ingest_exports
from faregate.streaming.sink import Sink

Arguments = argparse.Namespace


def load_years(spark: SparkSession, args: Arguments) -> None:
    """Replace a table with the cleaned rows of all yearly files in a folder."""
    load = yearly_load.load_years_with_totals if args.totals else yearly_load.load_years
    _show_yearly_totals(load(spark, args.folder, args.table))


def load_with_warnings(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of yearly files, and list every faulty line in <table>_warnings."""
    lines = read_numbered_lines(spark, args.folder)
    warnings = yearly_load.load_with_warnings(
        lines, args.table, f"{args.table}_warnings"
    )
    warnings.groupBy("warning").count().orderBy("warning").show()


def load_new_files(spark: SparkSession, args: Arguments) -> None:
    """Add the yearly files that a table lacks. Safe to stop and to run again."""
    loaded = yearly_load.ResumableLoad(spark, args.folder, args.table).run()
    print(f"Loaded {len(loaded)} files.")


def reload_year(spark: SparkSession, args: Arguments) -> None:
    """Empty one year of a table and load it again from its files."""
    _show_yearly_totals(
        yearly_load.reload_year(StoredTable(spark, args.table), args.folder, args.year)
    )


def drop_year(spark: SparkSession, args: Arguments) -> None:
    """Remove one year and its data from a table."""
    table = StoredTable(spark, args.table)
    table.drop_partition(args.year)
    _show_yearly_totals(table.read())


def watch_exports(spark: SparkSession, args: Arguments) -> None:
    """Append the yearly files that arrive in a folder to a table."""
    sink = Sink(spark, args.table, args.checkpoint, args.every)
    ingest_exports(args.folder, sink).awaitTermination()


def merge_delivery(spark: SparkSession, args: Arguments) -> None:
    """Merge a staged delivery into a table, and keep unusable rows in <table>_rejected."""
    table = StoredTable(spark, args.table)
    maintenance.merge_delivery(
        table, _read_delivery(spark, args), f"{args.table}_rejected"
    )
    _show_yearly_totals(table.read())


def apply_edits(spark: SparkSession, args: Arguments) -> None:
    """Apply a batch of corrections and deletions to a table in one commit."""
    table = StoredTable(spark, args.table)
    maintenance.apply_edits(table, _read_edits(spark, args))
    _show_yearly_totals(table.read())


def take_delivery(spark: SparkSession, args: Arguments) -> None:
    """Merge a delivery, apply its edits, and bring the table <table>_timebands up to date."""
    table = StoredTable(spark, args.table)
    summary = delivery_intake.get_or_create_summary_table(
        table, f"{args.table}_timebands"
    )
    delivery_intake.take_delivery(
        _read_delivery(spark, args), _read_edits(spark, args), table, summary
    )
    _show_yearly_totals(table.read())


def summarize(spark: SparkSession, args: Arguments) -> None:
    """Replace the summary of passengers per station, direction and band."""
    summary = summaries.write_timeband_summary(
        StoredTable(spark, args.table).read(), args.summary
    )
    print(f"{args.summary} has {summary.count()} rows.")


def upload_coordinates(spark: SparkSession, args: Arguments) -> None:
    """Load the coordinate files that a manifest names into a database table."""
    job = coordinate_upload.upload_coordinates
    if args.append:
        job = coordinate_upload.append_coordinates
    report = job(
        args.folder,
        _read_manifest(spark, args),
        _create_database_client(spark, args),
        args.target,
    )
    if not report.loaded:
        raise SystemExit("None of the manifest's files can be loaded.")
    print(f"{args.target} has {report.table_rows} rows.", *report.preview, sep="\n")


def copy_table(spark: SparkSession, args: Arguments) -> None:
    """Copy a ridership table out of a database, over several connections."""
    copied = copy_from_database(
        _create_database_client(spark, args),
        args.source,
        StoredTable(spark, args.table),
    )
    print(f"Copied {copied} rows.")


def commit_edits(spark: SparkSession, args: Arguments) -> None:
    """Apply a batch of corrections and deletions to a database table in one commit."""
    report = database_edits.commit_edits(
        _create_database_client(spark, args), args.target, _read_edits(spark, args)
    )
    if not report.committed:
        raise SystemExit(f"Nothing was changed: {report.error}")


def publish_feed(spark: SparkSession, args: Arguments) -> None:
    """Join a stored summary to the database's coordinates, and write the map's JSON records."""
    summary = StoredTable(spark, args.table).read()
    map_build.publish_map_feed(
        _create_database_client(spark, args), summary, args.output, args.points
    ).show()


def build_map(spark: SparkSession, args: Arguments) -> None:
    """Go from raw ridership and coordinate files to the map's JSON records."""
    map_build.build_map(
        args.exports, args.uploads, _read_manifest(spark, args), args.output
    ).show()


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a statement, with :name markers for parameters, over the tables of a data set."""
    statements.register_tables(spark, args.data_dir)
    _write_or_show(
        statements.run_statement(spark, args.statement, dict(args.param)), args.output
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the ready-made queries over a data set."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("faregate").setLevel(logging.INFO)
    # A stored table must outlive the command, which takes a metastore.
    catalog = "hive" if "table" in args else "in-memory"
    args.run(
        build_session({"spark.sql.catalogImplementation": catalog, **dict(args.conf)}),
        args,
    )


def _build_parser() -> argparse.ArgumentParser:
    pairs = {"action": "append", "default": [], "type": _pair, "metavar": "KEY=VALUE"}
    parser = argparse.ArgumentParser(prog="faregate")
    parser.add_argument("--conf", help="a Spark setting", **pairs)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(run=run)
        for name in positionals:
            sub.add_argument(name)
        return sub

    load = command(load_years, "folder", "table")
    load.add_argument(
        "--totals", action="store_true", help="keep the totals that files state"
    )
    command(load_with_warnings, "folder", "table")
    command(load_new_files, "folder", "table")
    command(reload_year, "folder", "table").add_argument("year", type=int)
    command(drop_year, "table").add_argument("year", type=int)
    watch = command(watch_exports, "folder", "table", "checkpoint")
    watch.add_argument(
        "--every", help='keep running and look this often, as in "1 minute"'
    )
    command(merge_delivery, "delivery", "table")
    command(apply_edits, "edits", "table")
    command(take_delivery, "delivery", "edits", "table")
    command(summarize, "table").add_argument(
        "--summary", default=summaries.TIMEBAND_SUMMARY
    )

    upload = command(upload_coordinates, "folder", "manifest", "jdbc_url")
    upload.add_argument("--table", dest="target", default="coordinate")
    upload.add_argument("--append", action="store_true", help="keep the table's rows")
    feed = command(publish_feed, "table", "jdbc_url", "output")
    feed.add_argument(
        "--points", default="coordinate", help="the database's coordinate table"
    )
    edit = command(commit_edits, "edits", "jdbc_url", "target")
    for sub in (upload, feed, edit, command(copy_table, "jdbc_url", "source", "table")):
        sub.add_argument(
            "--options",
            type=Path,
            help="a JSON file of JDBC options, such as the login",
        )
    command(build_map, "exports", "uploads", "manifest", "output")

    statement = command(sql, "data_dir", "statement")
    statement.add_argument("--param", help="a parameter of the statement", **pairs)
    queries = all_queries()
    named = command(query, "data_dir")
    named.add_argument("name", choices=queries, metavar="name")
    named.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(run)}" for name, run in queries.items()
    )
    for sub in (statement, named):
        sub.add_argument("--output", help="write all rows to this new Parquet folder")
    return parser


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _read_delivery(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["ridership_staging"]).parquet(args.delivery)


def _read_edits(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["ridership_edits"]).parquet(args.edits)


def _read_manifest(spark: SparkSession, args: Arguments) -> DataFrame:
    return manifest_from_request(spark, json.loads(Path(args.manifest).read_bytes()))


def _create_database_client(spark: SparkSession, args: Arguments) -> Database:
    options = json.loads(args.options.read_bytes()) if args.options else {}
    return Database(spark, args.jdbc_url, options)


def _show_yearly_totals(ridership: DataFrame) -> None:
    compute_control_totals(ridership, "file_year").orderBy("file_year").show()


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=False)
