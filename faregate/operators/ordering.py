"""Row numbering and running aggregates over ordered data too large for a single task.

A window function sends all rows of a key, or of the whole table, to one task. These operators
instead range-partition the rows into evenly sized slices. Each task processes one slice and
combines its result with the aggregate of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faregate.operators.skew import repartition_for_compute
from faregate.scratch import checkpoint
from faregate.session import unique_column_name

SLICE_COLUMN = "_slice"
COPIES_PER_RUN = 1000

_SERIAL_COLUMN = "_serial"
# Functions that merge the aggregate of preceding slices with that of the current slice.
_AGGREGATE_COMBINERS = {F.sum: lambda a, b: F.coalesce(a + b, a, b), F.max: F.greatest}


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``_slice``, a range partition id that increases in sort order. Ties may span slices.

    Range boundaries are sampled, so the result is checkpointed to keep them consistent across
    downstream reads and task retries.
    """
    return _range_partition(df, order_by, SLICE_COLUMN, _SERIAL_COLUMN)


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], slice_col: str, serial_col: str
) -> DataFrame:
    source_partition_col = unique_column_name(df, "_origin")
    return checkpoint(
        df.withColumn(source_partition_col, F.spark_partition_id())
        .repartitionByRange(*order_by, source_partition_col)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                slice_col: F.spark_partition_id(),
                serial_col: F.monotonically_increasing_id(),
            }
        )
        .drop(source_partition_col)
    )


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str = "row_index",
    start: int = 0,
) -> DataFrame:
    """Add a consecutive row index in sort order. Ties are broken arbitrarily."""
    slice_col = unique_column_name(df, SLICE_COLUMN)
    serial_col = unique_column_name(df, _SERIAL_COLUMN)
    sliced_df = _range_partition(df, order_by, slice_col, serial_col)
    stats = sliced_df.groupBy(slice_col).agg(F.count("*"), F.min(serial_col))
    return sliced_df.withColumn(
        index_col, F.col(serial_col) + _slice_offset(stats, start)
    ).drop(slice_col, serial_col)


def index_duplicate_rows(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a 0-based index like :func:`with_row_index`, optimised for mostly duplicate rows.

    Only distinct rows are sorted. Each is then exploded over its index range, with long ranges
    split across tasks.
    """
    sliced_df = assign_range_slices(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies")), order_by
    )
    stats = sliced_df.groupBy(SLICE_COLUMN).agg(F.sum("_copies"), F.lit(0))
    running_count = F.sum("_copies").over(
        Window.partitionBy(SLICE_COLUMN).orderBy(_SERIAL_COLUMN)
    )
    runs = sliced_df.withColumn(
        "_end", running_count + _slice_offset(stats, 0)
    ).selectExpr(
        "*", f"explode(sequence(_end - _copies, _end - 1, {COPIES_PER_RUN})) AS _first"
    )
    row_index = F.expr(
        f"explode(sequence(_first, least(_first + {COPIES_PER_RUN}, _end) - 1))"
    )
    return repartition_for_compute(runs, "_first").select(
        *df.columns, row_index.alias(index_col)
    )


def _slice_offset(stats: DataFrame, start: int) -> Column:
    """Return the offset that converts a slice's local indices to consecutive global indices.

    ``stats`` has one row per slice: the slice id, its row count and its first local index.
    """
    offsets = {}
    for slice_id, row_count, first_local_index in sorted(stats.collect()):
        offsets[slice_id] = start - first_local_index
        start += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(n, 0)}L" for n in range(max(offsets, default=0) + 1)
    )
    return F.expr(f"array({offsets_sql})[{stats.columns[0]}]")


def with_preceding_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key, or null if there are none.

    ``sliced_df`` must come from :func:`assign_range_slices`, ordered by the non-null ``keys`` and
    then ``order_by``. Each aggregate is ``name: (F.sum or F.max, value)``.
    """

    def preceding_window(
        partition_by: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_by).orderBy(*sort_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    preceding_slices = preceding_window(keys, [SLICE_COLUMN])
    preceding_rows = preceding_window([*keys, SLICE_COLUMN], order_by)
    slice_aggs, carryover_aggs, row_aggs = [], [], {}
    for name, (agg_fn, value) in aggregates.items():
        slice_aggs.append(agg_fn(value).alias(name))
        carryover_aggs.append(agg_fn(name).over(preceding_slices).alias(name))
        row_aggs[name] = _AGGREGATE_COMBINERS[agg_fn](
            F.col("_carried")[name], agg_fn(value).over(preceding_rows)
        )

    # Only keys that span a slice boundary have a carryover, so at most one row per slice is broadcast.
    has_preceding_slice = F.count("*").over(preceding_slices) > 0
    carryover_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(*slice_aggs)
        .select(
            *keys,
            SLICE_COLUMN,
            F.when(has_preceding_slice, F.struct(*carryover_aggs)).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    joined_df = sliced_df.join(F.broadcast(carryover_df), [*keys, SLICE_COLUMN], "left")
    return joined_df.withColumns(row_aggs).drop("_carried")


def preview(
    df: DataFrame, order_by: Sequence[Column | str], rows: int = 20
) -> DataFrame:
    """Return the first rows in sort order, using a per-partition top-N instead of a full sort."""
    return df.orderBy(*order_by).limit(rows)


def first_row(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first row in sort order, or an empty DataFrame if the input is empty."""
    return preview(df, order_by, rows=1)
