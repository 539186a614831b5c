"""SparkSession creation and related utilities."""

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SETTING_LOCKS: dict[str, threading.RLock] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the Spark UI disabled. ``settings`` and the cluster control sizing."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Capturing a call site for every expression doubles the time it takes to build wide plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("faregate")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block and restore the previous values on exit.

    Holds a lock per setting so threads cannot overwrite each other's values. Keep the block short.
    """
    with ExitStack() as locks:
        for key in sorted(settings):
            locks.enter_context(_SETTING_LOCKS.setdefault(key, threading.RLock()))
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the SQL settings of ``spark``, overridden by ``settings``.

    A scan uses the settings of the session that created it, even if another session executes it.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # getOrCreate() records even non-modifiable settings on an existing session; skip those.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before adaptive query execution adjusts it."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a small list, such as request or model data.

    Converting via Arrow produces a local relation: the optimizer has accurate size statistics,
    and reading it does not start a Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
