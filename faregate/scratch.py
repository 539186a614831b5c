"""Scratch storage that survives executor loss.

All data is stored under the shared folder configured in ``spark.checkpoint.dir``. If that is
unset, only a local session falls back to a temporary folder.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from faregate.session import session_settings
from faregate.sources import files
from faregate.sources.dataset import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_root(spark: SparkSession) -> str:
    """Return this application's folder inside the shared checkpoint folder."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    checkpoint_dir = sc.getCheckpointDir()
    if shared_dir and not (
        checkpoint_dir and files.contains(spark, shared_dir, checkpoint_dir)
    ):
        sc.setCheckpointDir(shared_dir)
    elif not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(_create_temp_folder(spark, f"file:{tempfile.gettempdir()}"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Return a folder, table or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return the path of a scratch folder that does not exist yet and is deleted on JVM exit."""
    return f"{_create_temp_folder(spark, scratch_root(spark))}/{name}"


def scratch_database(spark: SparkSession) -> str:
    """Create an empty catalog database in scratch space and return its name."""
    name = unique_name("faregate")
    location = scratch_folder(spark, "database")
    spark.sql(f"CREATE DATABASE {name} LOCATION :location", args={"location": location})
    return name


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and return it with its lineage truncated.

    Its shuffle files are no longer needed, so Spark is configured to clean them up immediately.
    """
    scratch_root(df.sparkSession)
    with session_settings(df.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        cleanup_enabled_df = df.select("*")
    return cleanup_enabled_df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet for accurate size statistics and scan pruning.

    Use it between loop iterations. A checkpoint keeps its size estimate, which each join inflates.
    """
    return write_parquet(df, scratch_folder(df.sparkSession, "table"))


def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted on JVM exit, leaving ``parent`` intact."""
    filesystem, folder = files.resolve_path(
        spark, f"{parent}/{unique_name('faregate')}"
    )
    if filesystem.exists(folder) or not filesystem.mkdirs(folder):
        raise OSError(f"Could not create a new folder {folder}")
    filesystem.deleteOnExit(folder)
    return folder.toString()
