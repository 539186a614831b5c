"""Track each visitor's map selection from out-of-order actions.

Pressing the selected category again clears it, so a session's selection is its latest category if
that was pressed an odd number of times in a row. A late press can only extend or truncate that
final run, so the only history retained is the run and the press immediately before it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregate.analytics.visitors import ACTION_ORDER, is_marker_click, is_category_press
from faregate.operators.skew import skew_join
from faregate.streaming.sink import PARTITION_COLUMN, Sink, cached, merge_batch

# Concurrent sessions have nearby ids, so a batch touches few partitions.
SESSIONS_PER_PARTITION = 256

_FINAL_RUNS_COLUMN = "_final_runs"
_EVENT_ORDER_TYPE = "struct<acted_at: timestamp_ntz, action_id: bigint>"


def track_map_state(actions: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain each session's ``selected`` category, ``open_place_id`` and activity metrics."""
    final_runs_table = sink.table(_FINAL_RUNS_COLUMN).create(
        f"session_id bigint, category string, moment {_EVENT_ORDER_TYPE}, {PARTITION_COLUMN} int"
    )
    sessions_table = sink.table().create(
        "session_id bigint, selected string, open_place_id bigint, action_count bigint, "
        f"last_acted_at timestamp_ntz, _place_changed {_EVENT_ORDER_TYPE}, {PARTITION_COLUMN} int"
    )

    @cached
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_order = F.struct(*ACTION_ORDER)
        presses = batch_df.filter(is_category_press()).select(
            "session_id", "category", event_order.alias("moment"), PARTITION_COLUMN
        )
        merge_batch(final_runs_table, presses, batch_id, _keep_final_runs)

        selections = _compute_selections(
            final_runs_table.read(sessions_table.partitions_of(batch_df))
        )
        session_updates = batch_df.select(
            "session_id",
            F.when(is_marker_click(), F.col("place_id")).alias("open_place_id"),
            F.lit(1).alias("action_count"),
            F.col("acted_at").alias("last_acted_at"),
            F.when(is_marker_click() | is_category_press(), event_order).alias(
                "_place_changed"
            ),
            PARTITION_COLUMN,
        )
        merge_batch(
            sessions_table,
            session_updates,
            batch_id,
            lambda df: _aggregate_session_states(df, selections),
        )

    # Deduplicate by id so that the state store only has to hold action ids.
    deduplicated_actions = actions.dropDuplicates(["action_id"])
    partition_expr = sink.part_of(
        "session_id", SESSIONS_PER_PARTITION, suffixes=["", _FINAL_RUNS_COLUMN]
    )
    return sink.start(
        deduplicated_actions.withColumn(PARTITION_COLUMN, partition_expr), write_batch
    )


def _keep_final_runs(presses: DataFrame) -> DataFrame:
    """Drop each session's presses before the last press of its second most recent category."""
    recency_window = Window.partitionBy("session_id").orderBy(F.desc("cutoff"))
    cutoffs = (
        presses.groupBy("session_id", "category")
        .agg(F.max("moment").alias("cutoff"))
        .withColumn("recency", F.row_number().over(recency_window))
        .filter("recency = 2")
        .select("session_id", "cutoff")
    )
    presses_with_cutoff = skew_join(presses, cutoffs, ["session_id"], "left")
    return presses_with_cutoff.filter("cutoff IS NULL OR moment >= cutoff").drop(
        "cutoff"
    )


def _compute_selections(final_runs: DataFrame) -> DataFrame:
    return (
        final_runs.groupBy("session_id", "category")
        .agg(F.max("moment").alias("moment"), F.count("*").alias("presses"))
        .groupBy("session_id")
        .agg(F.expr("max_by(if(presses % 2 = 1, category, ''), moment) AS selected"))
    )


def _aggregate_session_states(df: DataFrame, selections: DataFrame) -> DataFrame:
    return (
        df.groupBy("session_id", PARTITION_COLUMN)
        .agg(
            F.max_by("open_place_id", "_place_changed").alias("open_place_id"),
            F.sum("action_count").alias("action_count"),
            F.max("last_acted_at").alias("last_acted_at"),
            F.max("_place_changed").alias("_place_changed"),
        )
        .join(selections, "session_id", "left")
        .fillna({"selected": ""})
    )
