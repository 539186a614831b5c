"""File utilities for any Hadoop-compatible file system: listing, header reads and renames.

A delivered file is either a single file, named by its path relative to the delivery directory, or
a ``file_name=<name>`` directory of part files that each start with the header. The second form
lets many tasks write one large file in parallel.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FILE_NAME_PARTITION_PATTERN = r".*/file_name=([^/]+)/"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HEADER_READERS = 16
_FILE_HEAD_BYTES = 1 << 16


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its URI scheme."""
    return resolve_path(spark, path)[1].toString().rstrip("/")


def contains(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether ``path`` is under ``folder``."""
    return qualify_path(spark, path).startswith(qualify_path(spark, folder) + "/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a regular file."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories, excluding hidden ones."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    entries = filesystem.listStatus(hadoop_path)
    names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
    filesystem, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def list_delivered_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Map the name of each delivered file under ``folder`` to its part file paths."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    folder_prefix = _prefix_pattern(spark, folder)
    paths_by_file: dict[str, list[str]] = {}
    for uri in sorted(reader.load(escape_glob_paths([folder])).inputFiles()):
        path = unquote(uri)
        name_match = re.match(_FILE_NAME_PARTITION_PATTERN, path)
        name = unquote(name_match[1]) if name_match else re.sub(folder_prefix, "", path)
        paths_by_file.setdefault(name, []).append(path)
    return paths_by_file


def watch_paths(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the ``path`` of each new file under ``folder`` without reading its contents."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
    configured_reader = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return configured_reader.load(*escape_glob_paths([folder])).select("path")


def delivered_file_name(spark: SparkSession, folder: str) -> Column:
    """Return the delivered file name for each row of a file scan under ``folder``."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    relative_path = F.regexp_replace(
        "_metadata.file_path", _prefix_pattern(spark, folder), ""
    )
    return F.coalesce(
        percent_decode(percent_decode(path_partition_value("file_name"))),
        percent_decode(relative_path),
    )


def path_partition_value(key: str) -> Column:
    """Extract the value of a ``key=value`` partition directory from each row's source path."""
    path = F.col("_metadata.file_path")
    value = F.substring_index(F.substring_index(path, f"/{key}=", -1), "/", 1)
    return F.when(path.contains(f"/{key}="), value)


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark reads the paths literally."""
    return [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths]


def read_file_heads(
    spark: SparkSession, paths: Sequence[str], extract: Callable[[bytes], bytes]
) -> list[bytes]:
    """Apply ``extract`` to the first bytes of each file, decompressing if needed.

    Part files in a ``file_name=`` directory share a header, so only one of them is read.
    """
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codecs = codec_factory(spark._jsc.hadoopConfiguration())

    def read_head(path: str) -> bytes:
        filesystem, hadoop_path = resolve_path(spark, path)
        stream = filesystem.open(hadoop_path)
        if (codec := codecs.getCodec(hadoop_path)) is not None:
            stream = codec.createInputStream(stream)
        with closing(stream):
            return extract(bytes(stream.readNBytes(_FILE_HEAD_BYTES)))

    file_keys = [
        (re.match(_FILE_NAME_PARTITION_PATTERN, path) or [path])[0] for path in paths
    ]
    first_parts = dict(zip(reversed(file_keys), reversed(paths), strict=True))
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        heads = dict(
            zip(first_parts, pool.map(read_head, first_parts.values()), strict=True)
        )
    return [heads[file_key] for file_key in file_keys]


def _prefix_pattern(spark: SparkSession, folder: str) -> str:
    """Build a regex that matches the ``folder`` prefix by depth, ignoring URI form and escaping."""
    depth = len(re.findall("/[^/]+", qualify_path(spark, folder)))
    return f"^[^/]+/+(?:[^/]+/){{{depth}}}"
