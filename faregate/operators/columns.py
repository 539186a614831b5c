"""Column selection, renaming and reshaping utilities."""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

from faregate.schema import BAND_LABELS, BANDS


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def null_safe_join_conditions(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Return a null-safe equality condition for each join key."""
    return [left[key].eqNullSafe(right[key]) for key in keys]


def with_prefix(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column name except those in ``keep``."""
    return df.toDF(*(name if name in keep else prefix + name for name in df.columns))


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every column name."""
    return df.toDF(*(name.strip() for name in df.columns))


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Suffix empty or duplicate (case-insensitive) names with their position so they can be stored."""
    result: dict[str, str] = {}
    for position, name in enumerate(names, start=1):
        while not name or name.lower() in result:
            name = f"{name or 'column'}_{position}"
        result[name.lower()] = name
    return list(result.values())


def select_mapped(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Select the source columns of ``(source, target)`` pairs in order, without renaming them."""
    unresolved = [source for source, _ in mapping if df.columns.count(source) != 1]
    if unresolved:
        raise ValueError(f"These sources do not name exactly one column: {unresolved}")
    return df.select(*(quoted(source) for source, _ in mapping))


def rename_mapped(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Select the source columns and rename them in a single step, so names can be swapped."""
    targets = [target for _, target in mapping]
    duplicates = [
        name for name, count in Counter(map(str.lower, targets)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"These targets are used more than once: {duplicates}")
    return select_mapped(df, mapping).toDF(*targets)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_bands(df: DataFrame, id_cols: Sequence[str], **measures: str) -> DataFrame:
    """Unpivot each row into 20 with ``id_cols``, 0-based ``band_no``, label ``band`` and measures.

    Each measure is a SQL expression where ``{band}`` is a placeholder for the band's column name,
    e.g. ``passengers="{band}"``. Rows with null counts are preserved. Aggregating before the
    unpivot rather than after it shuffles 20x fewer rows.
    """
    stack_rows = (
        ", ".join(
            [
                str(band_no),
                f"'{label}'",
                *(m.format(band=band) for m in measures.values()),
            ]
        )
        for band_no, (band, label) in enumerate(zip(BANDS, BAND_LABELS, strict=True))
    )
    aliases = ", ".join(["band_no", "band", *measures])
    return df.selectExpr(
        *id_cols, f"stack({len(BANDS)}, {', '.join(stack_rows)}) AS ({aliases})"
    )
