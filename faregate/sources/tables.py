"""Managed Parquet tables in Spark's catalog, with partition-level updates.

Parquet tables do not support UPDATE, DELETE or MERGE, so changes are applied as partition swaps:

1. The new contents of the affected partitions are written to a staging directory. A failure here
   leaves the table unchanged.
2. A single ``ALTER TABLE`` records the swap in the table properties. This is the commit point.
3. The catalog drops the old partitions and registers the new ones, without copying data.

If a run is interrupted during step 3, :meth:`StoredTable.read` still returns the committed rows,
and the next write completes the swap. Concurrent writers are not supported.

A monthly table subpartitions each year by the month of ``service_date``, so that a change rewrites
only the affected months. The month column is hidden from readers and writers.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faregate.operators.columns import quoted, null_safe_join_conditions
from faregate.operators.skew import repartition_for_compute
from faregate.scratch import scratch_database, unique_name
from faregate.session import clone_session, shuffle_partitions
from faregate.sources import files

MONTH_COLUMN = "service_month"

# A top-level partition value, or a (partition value, month) pair.
Partition = int | Sequence[int]

# On-disk bytes rewritten per task. Also caps the row group size so that files are splittable.
TASK_BYTES = 16 << 20
# Each ID block costs a directory, a file and a catalog entry in every write that touches it.
BLOCKS = 64
FINE_BLOCKS = 64 * BLOCKS

_FILES_PER_TASK = 32
_ROW_GROUP_BYTES = "parquet.block.size"
_SWAP_DROP_PROPERTY = "faregate.swap.drop"
_SWAP_ADOPT_PROPERTY = "faregate.swap.adopt"
_PROGRESS_PROPERTY = "faregate.progress"


class _NamedParameters(dict[str, str]):
    """Named parameters for a SQL statement. PySpark 4.1 reorders more than four positional ones."""

    def bind(self, value: str) -> str:
        """Bind a value and return its parameter marker."""
        name = f"value{len(self)}"
        self[name] = value
        return f":{name}"

    def bind_leaf(self, path: str) -> str:
        """Bind the values in a partition path and return its ``PARTITION`` clause."""
        segments = (segment.partition("=") for segment in path.split("/"))
        pairs = (
            f"{quoted(key)} = {self.bind(unquote(value))}" for key, _, value in segments
        )
        return f"PARTITION ({', '.join(pairs)})"


@dataclass(frozen=True)
class StoredTable:
    """A managed table partitioned by a non-null integer column."""

    spark: SparkSession
    name: str
    partition_column: str = "file_year"

    def create(
        self, schema: StructType | str, subdivide_by: Sequence[str] = ()
    ) -> Self:
        """Create the table if it does not exist, optionally with subpartition columns."""
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        columns = ", ".join(
            f"{quoted(f.name)} {f.dataType.simpleString()}" for f in fields
        )
        partition_cols = ", ".join(map(quoted, (self.partition_column, *subdivide_by)))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._sql_name} ({columns}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic', '{_ROW_GROUP_BYTES}' '{TASK_BYTES}') "
            f"PARTITIONED BY ({partition_cols})"
        )
        return self

    def create_monthly(self, schema: StructType) -> Self:
        """Create the table with monthly subpartitions if it does not exist."""
        return self.create(
            f"{schema.toDDL()}, {MONTH_COLUMN} int", subdivide_by=[MONTH_COLUMN]
        )

    def replace(
        self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> Self:
        """Replace the table with a monthly table containing ``df``.

        The rows are first written to a staging table and passed to ``validate``. If either step
        fails, the existing table is unchanged.
        """
        staging_table = StoredTable(
            self.spark, unique_name(self.name), self.partition_column
        )
        try:
            staging_table.create_monthly(df.schema).append(df)
            if validate:
                validate(staging_table.read())
        except Exception:
            staging_table.drop()
            raise
        self.drop()
        staging_table._alter(f"RENAME TO {self._sql_name}")
        return self

    def drop(self) -> None:
        """Drop the table and its data if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._sql_name}")

    def read(
        self,
        partitions: Iterable[Partition] | None = None,
        refresh: bool = True,
        excluding: Sequence[Partition] = (),
    ) -> DataFrame:
        """Return the committed rows, optionally limited to ``partitions`` or ``excluding`` some.

        ``refresh`` relists all files, and can be skipped by a writer that has just read the table.
        """
        if refresh:
            self.spark.catalog.refreshTable(self._sql_name)
        df = self.spark.table(self._sql_name)
        properties = self._properties()
        if _SWAP_ADOPT_PROPERTY in properties:
            swap = json.loads(properties[_SWAP_ADOPT_PROPERTY])
            staged_df = self.spark.read.schema(df.schema).parquet(swap["folder"])
            df = df.filter(~self._within(swap["partitions"])).unionByName(staged_df)
        if excluding:
            df = df.filter(~self._within(excluding))
        return (df if partitions is None else df.filter(self._within(partitions))).drop(
            MONTH_COLUMN
        )

    def read_evenly(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Like :meth:`read`, but with small, even input splits for jobs that process all columns.

        Spark bin-packs the largest files together, which skews the busiest months onto a few tasks.
        """
        split_conf = {
            "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
            "spark.sql.files.openCostInBytes": str(TASK_BYTES // _FILES_PER_TASK),
        }
        session = clone_session(self.spark, split_conf)
        session.catalog.setCurrentDatabase(quoted(self.spark.catalog.currentDatabase()))
        df = StoredTable(session, self.name, self.partition_column).read(
            partitions, refresh=False
        )
        original_session_df = (
            self.spark.table(self._sql_name).drop(MONTH_COLUMN).limit(0)
        )
        return original_session_df.unionByName(df)

    def blocks(self) -> int:
        """Return the block count that a writer should pass to :func:`id_block` for this table.

        A table that already uses ``FINE_BLOCKS`` keeps it. Both counts give the same partition
        for block numbers below ``BLOCKS``.
        """
        if not self.spark.catalog.tableExists(self._sql_name):
            return BLOCKS
        self._finish_swap()
        leaf_paths = self._listed()
        return (
            BLOCKS
            if self._among(leaf_paths, range(BLOCKS)) == leaf_paths
            else FINE_BLOCKS
        )

    def columns(self) -> list[str]:
        """Return the table's column names, with partition columns last."""
        return self.spark.table(self._sql_name).drop(MONTH_COLUMN).columns

    def progress(self) -> str | None:
        """Return the progress marker that an incremental job last committed with its rows."""
        return self._properties().get(_PROGRESS_PROPERTY)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition_column).distinct().collect()]

    def existing(self, partitions: Iterable[int]) -> list[int]:
        """Return the given partitions that exist. For writers, as it completes any pending swap."""
        self._finish_swap()
        leaf_paths = self._listed()
        return [
            partition
            for partition in partitions
            if self._among(leaf_paths, [partition])
        ]

    def leaves_of(self, df: DataFrame) -> list[Partition]:
        """Like :meth:`partitions_of`, but return (partition, month) pairs for a monthly table."""
        if MONTH_COLUMN not in self.spark.table(self._sql_name).columns:
            return self.partitions_of(df)
        return list(
            map(tuple, df.select(self.partition_column, _month()).distinct().collect())
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. Existing rows are not rewritten."""
        self._insert(df, overwrite=False)

    def append_once(self, df: DataFrame) -> None:
        """Idempotently write rows that have dedicated leaf partitions, e.g. per file or batch.

        A retry overwrites those partitions, so it creates no duplicates.
        """
        self._insert(df, overwrite=True)

    def truncate_partition(self, value: int) -> None:
        """Truncate a partition, keeping it in the catalog. No-op if it does not exist."""
        self._finish_swap()
        partition = f"{self._sql_name} {self._partition(value)}"
        if self.spark.sql(f"SHOW PARTITIONS {partition}").collect():
            self.spark.sql(f"TRUNCATE TABLE {partition}")

    def drop_partition(self, value: int) -> None:
        """Drop a partition and its data. No-op if it does not exist."""
        self._finish_swap()
        self._drop([value])

    def update(
        self, assignments: Mapping[str, Column], where: Column | None = None
    ) -> None:
        """Update columns in the rows matching ``where``, or in all rows if it is omitted."""
        unknown_cols = set(map(str.lower, assignments)) - set(
            map(str.lower, self.columns())
        )
        if unknown_cols:
            raise ValueError(f"{self.name} has no columns {sorted(unknown_cols)}")
        condition = F.lit(True) if where is None else where
        updated_cols = {
            name: F.when(condition, value).otherwise(F.col(quoted(name)))
            for name, value in assignments.items()
        }
        may_change_month = "service_date" in map(str.lower, assignments)
        get_partitions = self.partitions_of if may_change_month else self.leaves_of
        partitions = get_partitions(self.read().filter(condition))
        self.swap_partitions(
            partitions, self.read_evenly(partitions).withColumns(updated_cols)
        )

    def delete(self, where: Column) -> None:
        """Delete the rows matching ``where``. Rows for which it evaluates to null are kept."""
        partitions = self.leaves_of(self.read().filter(where))
        remaining_df = self.read_evenly(partitions).filter(~where.eqNullSafe(True))
        self.swap_partitions(partitions, remaining_df)

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> None:
        """Upsert ``changes_df`` into the table, matching on ``keys`` with null-safe equality.

        Keys must be unique and must never move between partitions. If ``keep`` is given, a change
        for which it is false or null deletes the existing row instead.
        """
        partitions = self.partitions_of(changes_df)
        target_df = self.read(partitions)
        unchanged_df = target_df.join(
            changes_df,
            null_safe_join_conditions(target_df, changes_df, keys),
            "left_anti",
        )
        upserts_df = (changes_df if keep is None else changes_df.filter(keep)).select(
            *target_df.columns
        )
        merged_df = unchanged_df.unionByName(upserts_df)
        # Many partitions give enough parallelism. With only a few, large ones must be split.
        if len(partitions) >= shuffle_partitions(self.spark):
            self.swap_partitions(
                partitions, repartition_for_compute(merged_df, self.partition_column)
            )
        else:
            self.swap_partitions(
                partitions, merged_df.hint("rebalance", self.partition_column)
            )

    def swap_partitions(
        self,
        partitions: Sequence[Partition],
        df: DataFrame,
        progress: str | None = None,
    ) -> None:
        """Atomically replace the contents of ``partitions`` with ``df``.

        ``df`` may read from this table. A listed partition with no rows in ``df`` is dropped.
        ``progress`` is saved in the same commit.
        """
        properties = {} if progress is None else {_PROGRESS_PROPERTY: progress}
        if partitions:
            staging_dir = self._stage(partitions, df)
            properties[_SWAP_DROP_PROPERTY] = json.dumps(list(partitions))
            properties[_SWAP_ADOPT_PROPERTY] = json.dumps(
                {"folder": staging_dir, "partitions": list(partitions)}
            )
        if properties:
            self._commit(properties)

    def _stage(self, partitions: Sequence[Partition], df: DataFrame) -> str:
        """Write ``df`` to a new staging directory, invisible to readers, and return its path."""
        metadata = self._describe()
        staging_dir = f"{metadata['location']}/{unique_name('swap')}"
        partition_cols = metadata["partition_columns"]
        aligned_df = self._with_month(df).to(self.spark.table(self._sql_name).schema)
        aligned_df.write.option(_ROW_GROUP_BYTES, TASK_BYTES).partitionBy(
            *partition_cols
        ).parquet(staging_dir)
        leaf_paths = self._leaves(staging_dir, len(partition_cols))
        if unexpected_paths := set(leaf_paths) - set(
            self._among(leaf_paths, partitions)
        ):
            raise ValueError(
                f"Rows would move into other partitions: {sorted(unexpected_paths)}"
            )
        return staging_dir

    def _commit(self, properties: Mapping[str, str]) -> None:
        self._finish_swap()
        params = _NamedParameters()
        pairs = ", ".join(
            f"'{key}' = {params.bind(value)}" for key, value in properties.items()
        )
        self._alter(f"SET TBLPROPERTIES ({pairs})", params)
        self._finish_swap()

    def _finish_swap(self) -> None:
        """Complete a committed swap. Each step unsets its property, so retries are safe."""
        properties = self._properties()
        if _SWAP_DROP_PROPERTY in properties:
            self._drop(json.loads(properties[_SWAP_DROP_PROPERTY]))
            self._alter(f"UNSET TBLPROPERTIES ('{_SWAP_DROP_PROPERTY}')")
        if _SWAP_ADOPT_PROPERTY in properties:
            self._adopt(json.loads(properties[_SWAP_ADOPT_PROPERTY])["folder"])
            self._alter(f"UNSET TBLPROPERTIES ('{_SWAP_ADOPT_PROPERTY}')")

    def _drop(self, partitions: Sequence[Partition]) -> None:
        """Drop partitions at the leaf level, since not every catalog supports partial specs."""
        params = _NamedParameters()
        if leaf_paths := self._among(self._listed(), partitions):
            self._alter(
                f"DROP IF EXISTS {', '.join(map(params.bind_leaf, leaf_paths))}", params
            )

    def _adopt(self, staging_dir: str) -> None:
        """Register the leaf partitions of a staging directory in place."""
        params = _NamedParameters()
        partition_specs = [
            f"{params.bind_leaf(leaf)} LOCATION {params.bind(f'{staging_dir}/{leaf}')}"
            for leaf in self._leaves(
                staging_dir, len(self._describe()["partition_columns"])
            )
        ]
        if partition_specs:
            self._alter(f"ADD IF NOT EXISTS {' '.join(partition_specs)}", params)

    def _among(
        self, leaf_paths: Sequence[str], partitions: Sequence[Partition]
    ) -> list[str]:
        """Filter leaf partition paths to those that belong to any of ``partitions``."""
        paths = {"/".join(self._values(partition, "{}={}")) for partition in partitions}
        return [
            leaf
            for leaf in leaf_paths
            if leaf in paths or leaf.partition("/")[0] in paths
        ]

    def _listed(self) -> list[str]:
        """Return the leaf partition paths registered in the catalog."""
        return [
            row[0]
            for row in self.spark.sql(f"SHOW PARTITIONS {self._sql_name}").collect()
        ]

    def _leaves(self, folder: str, depth: int) -> list[str]:
        """List the leaf partition directories as paths relative to ``folder``."""
        names = files.list_subfolders(self.spark, folder)
        if depth == 1:
            return names
        return [
            f"{n}/{subpath}"
            for n in names
            for subpath in self._leaves(f"{folder}/{n}", depth - 1)
        ]

    def _with_month(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order, deriving the month column if needed."""
        names = self.spark.table(self._sql_name).columns
        return df.select(
            *(_month() if name == MONTH_COLUMN else quoted(name) for name in names)
        )

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        self._finish_swap()
        self._with_month(df).write.insertInto(self._sql_name, overwrite)

    def _alter(self, action: str, params: _NamedParameters | None = None) -> None:
        self.spark.sql(f"ALTER TABLE {self._sql_name} {action}", args=params)

    def _describe(self) -> dict:
        metadata_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._sql_name} AS JSON"
        )
        return json.loads(metadata_df.collect()[0][0])

    def _properties(self) -> dict[str, str]:
        return self._describe().get("table_properties", {})

    def _values(self, partition: Partition, template: str) -> list[str]:
        """Format each of a partition's (column, value) pairs with ``template``."""
        values = partition if isinstance(partition, Sequence) else [partition]
        return list(
            map(
                template.format, (self.partition_column, MONTH_COLUMN), map(int, values)
            )
        )

    def _partition(self, partition: Partition) -> str:
        return f"PARTITION ({', '.join(self._values(partition, '`{}` = {}'))})"

    def _within(self, partitions: Iterable[Partition]) -> Column:
        top_level, months = [], []
        for partition in partitions:
            (months if isinstance(partition, Sequence) else top_level).append(partition)
        partition_col = F.col(self.partition_column)
        if not months:
            return partition_col.isin(top_level)
        in_months = (partition_col.cast("bigint") * 100 + F.col(MONTH_COLUMN)).isin(
            [y * 100 + m for y, m in months]
        )
        return partition_col.isin(top_level) | in_months

    @property
    def _sql_name(self) -> str:
        return ".".join(map(quoted, self.name.split(".")))


def id_block(column: str, block_size: int, num_blocks: int) -> Column:
    """Number each block of ``block_size`` consecutive IDs, modulo ``num_blocks``."""
    return F.expr(f"int(pmod(coalesce({column}, 0) div {block_size}, {num_blocks}))")


def _month() -> Column:
    """Return the month of ``service_date`` (1-12), or 0 if the date is null."""
    return F.coalesce(F.month("service_date"), F.lit(0)).alias(MONTH_COLUMN)


def scratch_table_name(spark: SparkSession, name: str) -> str:
    """Qualify a table name with a new scratch database."""
    return f"{scratch_database(spark)}.{name}"


def create_scratch_table(df: DataFrame, monthly: bool = False) -> StoredTable:
    """Write ``df`` to a table partitioned by year in a new scratch database."""
    spark = df.sparkSession
    table = StoredTable(spark, scratch_table_name(spark, "ridership"))
    (table.create_monthly if monthly else table.create)(df.schema).append(df)
    return table
