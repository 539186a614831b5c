"""Detect late ridership rows, which arrive after a later service date for the same station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregate.analytics.totals import filter_not_null
from faregate.operators.ordering import assign_range_slices, with_preceding_aggregates
from faregate.operators.skew import repartition_for_compute, skew_join
from faregate.schema import STATION_DAY
from faregate.scratch import checkpoint
from faregate.streaming.sink import PARTITION_COLUMN, Sink, cached, is_batch_committed

_LOAD_KEY = ["station_no", "loaded_at"]
_LAST_LOADS_COLUMN = "_last_loads"


def report_late_rows(ridership: DataFrame, sink: Sink) -> StreamingQuery:
    """Append each late row with its station's ``newest_date`` so far, and its ``days_behind``.

    Batches must arrive in ``loaded_at`` order. Rows with the same ``loaded_at`` are never late
    relative to each other, even across batch boundaries. A state table therefore tracks two dates
    per station: the latest within its most recent load, and the latest before that load.
    """
    late_rows_table = sink.table().create(
        "station_no bigint, service_date date, direction string, loaded_at timestamp_ntz, "
        f"newest_date date, days_behind int, {PARTITION_COLUMN} int"
    )
    state_table = sink.table(_LAST_LOADS_COLUMN).create(
        f"station_no bigint, loaded_at timestamp_ntz, within date, before date, {PARTITION_COLUMN} int"
    )

    @cached
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(state_table, batch_id):
            return
        partitions = state_table.partitions_of(batch_df)
        incoming_df = batch_df.selectExpr(
            *_LOAD_KEY,
            "service_date AS within",
            "date(NULL) AS before",
            PARTITION_COLUMN,
        )
        loads_df = checkpoint(
            _latest_dates_per_load(
                state_table.read(partitions).unionByName(incoming_df)
            )
        )
        late_rows_table.append_once(
            skew_join(
                batch_df,
                loads_df.selectExpr(*_LOAD_KEY, "before AS newest_date"),
                _LOAD_KEY,
            )
            .withColumn("days_behind", F.datediff("newest_date", "service_date"))
            .filter("days_behind > 0")
            .withColumn(PARTITION_COLUMN, F.lit(batch_id))
        )
        latest_df = loads_df.groupBy("station_no", PARTITION_COLUMN).agg(
            F.max("loaded_at").alias("loaded_at"),
            F.max_by("within", "loaded_at").alias("within"),
            F.max("before").alias("before"),
        )
        state_table.swap_partitions(
            partitions,
            repartition_for_compute(latest_df, PARTITION_COLUMN),
            progress=str(batch_id),
        )

    valid_df = filter_not_null(ridership, *STATION_DAY).select(
        *STATION_DAY, "direction", "loaded_at"
    )
    partition_expr = sink.part_of("station_no", suffixes=[_LAST_LOADS_COLUMN])
    return sink.start(
        valid_df.withColumn(PARTITION_COLUMN, partition_expr), write_batch
    )


def _latest_dates_per_load(df: DataFrame) -> DataFrame:
    """Return one row per station and load, with the latest date ``within`` it and ``before`` it."""
    loads_df = df.groupBy(*_LOAD_KEY, PARTITION_COLUMN).agg(
        F.max("within").alias("within"), F.max("before").alias("before")
    )
    aggregates = {"earlier": (F.max, F.greatest("within", "before"))}
    running_max_df = with_preceding_aggregates(
        assign_range_slices(loads_df, _LOAD_KEY),
        ["station_no"],
        ["loaded_at"],
        aggregates,
    )
    return running_max_df.withColumn("before", F.greatest("before", "earlier")).select(
        *loads_df.columns
    )
