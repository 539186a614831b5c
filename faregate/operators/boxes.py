"""A hierarchical bounding-box index for viewport, nearest-neighbour and radius queries.

No fixed grid suits these queries, since a cell sized for a suburb holds half a city centre.
Instead, points are sorted along a space-filling curve and grouped into bounding boxes of 16, 256,
4096 points and so on. A query joins each level in turn, from the coarsest down to the points,
pruning or accepting whole boxes as early as possible. Boxes on a level hold equal numbers of
points regardless of density.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.geo import (
    AXES,
    MARGIN_M,
    to_cartesian,
    chord_length_m,
    distance_m,
)
from faregate.operators.columns import union_by_name, with_prefix
from faregate.operators.ordering import with_row_index
from faregate.operators.proximity import NEIGHBOUR_PREFIX
from faregate.operators.skew import repartition_for_compute, skew_join
from faregate.schema import BOUNDS
from faregate.scratch import checkpoint

FANOUT = 16
BROADCAST_BOXES = 100_000

Aggregate = Callable[[str], Column]

_SMALL_DEGREES = 0.001
_DEGREES = ("lat", "lng")
_NEAR_DEGREES = tuple(NEIGHBOUR_PREFIX + name for name in _DEGREES)
_NEAR_AXES = tuple(NEIGHBOUR_PREFIX + axis for axis in AXES)

_MEETS_VIEW = "_low_lat <= north AND _high_lat >= south AND _low_lng <= east AND _high_lng >= west"
_INSIDE_VIEW = "_low_lat >= south AND _high_lat <= north AND _low_lng >= west AND _high_lng <= east"

# Per-axis offsets from a query point to a box's edges and to its representative point.
_TO_NEAREST_EDGE = "greatest(_low_{near} - {own}, {own} - _high_{near}, 0)"
_TO_FARTHEST_EDGE = "greatest({own} - _low_{near}, _high_{near} - {own})"
_TO_NAMED_POINT = "{own} - {near}"


@dataclass(frozen=True)
class _IndexLevel:
    """One index level: boxes of ``size`` points, with IDs below ``span``. Leaves have size 1."""

    boxes: DataFrame
    size: int
    span: int
    groups: int
    group_by: tuple[str, ...]

    def enter(self, queries: DataFrame) -> DataFrame:
        """Join each query to the children of its ``_box``, or to all boxes if it has none yet."""
        boxes = self.boxes.withColumn("_parent", F.expr(f"_box div {FANOUT}"))
        # Groups are contiguous in the sort order, so each adds at most one box beyond the span.
        if self.span + self.groups <= BROADCAST_BOXES:
            boxes = F.broadcast(boxes)
        if "_box" in queries.columns:
            parents = queries.withColumnRenamed("_box", "_parent")
            return parents.join(boxes, [*self.group_by, "_parent"])
        roots = queries.withColumn(
            "_box", F.expr(f"explode(sequence(0L, {self.span - 1}L))")
        )
        return roots.join(boxes, [*self.group_by, "_box"])


def find_points_in_viewports(
    viewports: DataFrame, points: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join viewports to the valid points they contain that also match on the join keys ``on``.

    ``viewports`` has ``south``, ``west``, ``north`` and ``east``. Bounds are inclusive. Viewports
    with null, NaN or inverted bounds match nothing.
    """
    queries = _filter_valid_viewports(viewports)
    for level in _build_index_levels(points, _DEGREES, _DEGREES, on):
        matches = level.enter(queries).filter(_MEETS_VIEW)
        queries = matches.select(*viewports.columns, "_box")
    return matches.select(
        *viewports.columns, *(name for name in points.columns if name not in on)
    )


def aggregate_in_viewports(
    viewports: DataFrame,
    items: DataFrame,
    measures: Sequence[str],
    on: Sequence[str] = (),
) -> DataFrame:
    """Return partial sums of ``measures`` that cover each item intersecting a viewport exactly once.

    An item is a point, or a rectangle from that point to ``far_lat`` and ``far_lng``. A box fully
    contained in a viewport yields one row for all its items, so cost scales with the viewport's
    perimeter rather than its area. Such rows are flagged ``inside``. The remaining rows are
    individual rectangles that cross the viewport boundary.
    """
    queries = _filter_valid_viewports(viewports)
    level_results = []
    for level in _build_index_levels(
        items, _DEGREES, _DEGREES, on, dict.fromkeys(measures, F.sum)
    ):
        matches = (
            level.enter(queries)
            .filter(_MEETS_VIEW)
            .withColumn("inside", F.expr(_INSIDE_VIEW))
        )
        if level.size == 1:
            item_cols = (name for name in items.columns if name not in on)
            level_results.append(
                matches.select(*viewports.columns, "inside", *item_cols)
            )
        else:
            level_results.append(
                matches.filter("inside").select(*viewports.columns, "inside", *measures)
            )
            queries = matches.filter("NOT inside").select(*viewports.columns, "_box")
    return union_by_name(level_results)


def find_nearest_candidates(
    points: DataFrame,
    candidates: DataFrame,
    on: Sequence[str] = (),
    max_distance_m: float = math.inf,
) -> DataFrame:
    """Join each of the distinct ``points`` to its nearest candidate, at any distance by default.

    All ties and near-ties are returned for the caller to resolve. Only candidates that match on
    the join keys ``on`` and lie within ``max_distance_m`` are considered. The result has the
    columns of ``points``, those of ``candidates`` prefixed with ``near_``, and ``distance_m``.
    """
    targets = with_prefix(
        candidates.withColumns(to_cartesian()), NEIGHBOUR_PREFIX, keep=on
    )
    representative_aggs = dict.fromkeys(
        _NEAR_AXES, lambda name: F.min_by(name, "_position")
    )
    # Each box has a representative point. Boxes farther than the closest such point are pruned.
    upper_bound = F.min(_euclidean_norm(_TO_NAMED_POINT)).over(
        Window.partitionBy(*points.columns)
    )
    within_bound = F.col("_at_least") <= F.col("_reach") + MARGIN_M

    initial_cols = to_cartesian() | {"_reach": F.lit(chord_length_m(max_distance_m))}
    queries = repartition_for_compute(points, *points.columns).withColumns(initial_cols)
    query_cols = [*queries.columns, "_box"]
    for level in _build_index_levels(
        targets, _NEAR_DEGREES, _NEAR_AXES, on, representative_aggs
    ):
        matches = (
            level.enter(queries)
            .withColumn("_at_least", _euclidean_norm(_TO_NEAREST_EDGE))
            .filter(within_bound)
            .withColumn("_reach", F.least("_reach", upper_bound))
            .filter(within_bound)
        )
        queries = matches.select(*query_cols)
    neighbour_cols = (
        NEIGHBOUR_PREFIX + name for name in candidates.columns if name not in on
    )
    distance = distance_m(*_DEGREES, *_NEAR_DEGREES)
    matches_in_range = matches.filter(distance <= max_distance_m)
    return matches_in_range.select(
        *points.columns, *neighbour_cols, distance.alias("distance_m")
    )


def sum_weights_within_radii(
    centres: DataFrame,
    points: DataFrame,
    radii: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum the ``weight`` of points near any centre of each ``id``, per radius ``metres`` and group.

    Boxes fully within a radius are aggregated whole. Any two boxes are either disjoint or nested,
    so dropping the nested ones counts each point once even when an ID's circles overlap.
    """
    targets = with_prefix(
        points.withColumns(to_cartesian()), NEIGHBOUR_PREFIX, keep=[*by, "weight"]
    )
    levels = _build_index_levels(targets, _NEAR_DEGREES, _NEAR_AXES)
    overlap_flags = centres.groupBy("id").agg((F.count("*") > 1).alias("may_overlap"))
    matched_boxes = _find_boxes_within_radii(
        skew_join(centres, overlap_flags, ["id"]), radii, levels
    )
    disjoint = matched_boxes.filter("NOT may_overlap").select("id", "metres", "box")
    maybe_nested = checkpoint(
        matched_boxes.filter("may_overlap").select(*disjoint.columns).distinct()
    )

    def explode_enclosing_boxes(position: str) -> Column:
        sizes = (f"{level.size}L" for level in levels)
        boxes = (
            f"struct({n} AS size, {position} div {n} * {n} AS start)" for n in sizes
        )
        return F.expr(f"explode(array({', '.join(boxes)}))")

    nested = (
        maybe_nested.withColumn("outer", explode_enclosing_boxes("box.start"))
        .filter(F.col("outer.size") > F.col("box.size"))
        .join(
            maybe_nested.withColumnRenamed("box", "outer"),
            ["id", "metres", "outer"],
            "left_semi",
        )
    )
    box_weights = (
        levels[-1]
        .boxes.withColumn("box", explode_enclosing_boxes("_box"))
        .groupBy("box", *by)
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        skew_join(
            disjoint.union(
                maybe_nested.join(nested, maybe_nested.columns, "left_anti")
            ),
            box_weights,
            ["box"],
        )
        .groupBy("id", "metres", *by)
        .agg(F.sum("weight").alias("weight"))
    )


def _find_boxes_within_radii(
    centres: DataFrame, radii: Sequence[float], levels: list[_IndexLevel]
) -> DataFrame:
    """Return the largest boxes fully within each radius ``metres`` of each centre."""
    stack_args = ", ".join(
        f"{float(radius_m)}D, {chord_length_m(radius_m)}D" for radius_m in radii
    )
    queries = (
        repartition_for_compute(centres)
        .withColumns(to_cartesian())
        .selectExpr("*", f"stack({len(radii)}, {stack_args}) AS (metres, _reach)")
    )
    query_cols = [*queries.columns, "_box"]
    intersects_circle = _euclidean_norm(_TO_NEAREST_EDGE) <= F.col("_reach") + MARGIN_M
    is_inside = _euclidean_norm(_TO_FARTHEST_EDGE) <= F.col("_reach") - MARGIN_M

    level_results = []
    for level in levels:
        matches = level.enter(queries).filter(intersects_circle)
        if level.size == 1:
            contained = matches.filter(
                distance_m(*_DEGREES, *_NEAR_DEGREES) <= F.col("metres")
            )
        else:
            matches = checkpoint(
                matches.select(*query_cols, is_inside.alias("is_inside"))
            )
            contained = matches.filter("is_inside")
            queries = matches.filter("NOT is_inside").select(*query_cols)
        box_expr = (
            f"struct({level.size}L AS size, _box * {level.size}L AS start) AS box"
        )
        level_results.append(contained.selectExpr(*centres.columns, "metres", box_expr))
    return reduce(DataFrame.union, level_results)


def _euclidean_norm(offset_template: str) -> Column:
    """Return the Euclidean norm of an offset given as a per-axis SQL template."""
    squares = (
        f"pow({offset_template.format(own=axis, near=NEIGHBOUR_PREFIX + axis)}, 2)"
        for axis in AXES
    )
    return F.expr(f"sqrt({' + '.join(squares)})")


def _filter_valid_viewports(viewports: DataFrame) -> DataFrame:
    valid_viewports = viewports.dropna(subset=BOUNDS).filter(
        "south <= north AND west <= east"
    )
    return repartition_for_compute(valid_viewports, *viewports.columns)


def _build_index_levels(
    points: DataFrame,
    lat_lng_cols: Sequence[str],
    axes: Sequence[str],
    group_by: Sequence[str] = (),
    measures: Mapping[str, Aggregate] | None = None,
) -> list[_IndexLevel]:
    """Build the bounding-box levels for ``points`` along ``axes``, from coarsest to finest."""
    upper_cols = {
        axis: f"far_{axis}" if f"far_{axis}" in points.columns else axis
        for axis in axes
    }
    bounds = {f"_low_{a}": F.col(a) for a in axes} | {
        f"_high_{a}": F.col(upper_cols[a]) for a in axes
    }
    # Group rectangles by size class so that a few very large ones do not inflate every box.
    extent = F.greatest(*(F.col(upper_cols[axis]) - F.col(axis) for axis in axes))
    size_class = F.floor(
        F.log(float(FANOUT), F.greatest(extent / _SMALL_DEGREES, F.lit(1)))
    )
    with_sort_keys = points.withColumns(
        {"_size": size_class, "_curve": _z_order(*lat_lng_cols)}
    )
    indexed = with_row_index(
        with_sort_keys, [*group_by, "_size", "_curve"], "_position"
    )
    leaves = indexed.drop("_size", "_curve").withColumns(bounds)
    distinct_groups = F.count_distinct(F.struct(*group_by)) if group_by else F.lit(1)
    num_points, num_groups = leaves.agg(F.count("*"), distinct_groups).first()

    def make_level(boxes: DataFrame, size: int) -> _IndexLevel:
        return _IndexLevel(
            boxes,
            size,
            max(math.ceil(num_points / size), 1),
            num_groups,
            tuple(group_by),
        )

    levels = [make_level(leaves.withColumnRenamed("_position", "_box"), 1)]
    while levels[-1].span > FANOUT:
        size = FANOUT * levels[-1].size
        boxes = leaves.groupBy(*group_by, F.expr(f"_position div {size} AS _box")).agg(
            *(F.min(axis).alias(f"_low_{axis}") for axis in axes),
            *(F.max(upper_cols[axis]).alias(f"_high_{axis}") for axis in axes),
            *(
                aggregate(name).alias(name)
                for name, aggregate in (measures or {}).items()
            ),
        )
        levels.append(make_level(boxes, size))
    return levels[::-1]


def _z_order(lat: str, lng: str) -> Column:
    """Compute a Z-order key by bit interleaving. Parsing binary digits as base 4 spreads the bits."""

    def spread_bits(degrees: str) -> str:
        return f"bigint(conv(bin(floor(({degrees} + 180) / 360 * {2**31 - 1})), 4, 10))"

    return F.expr(f"2 * {spread_bits(lat)} + {spread_bits(lng)}")
