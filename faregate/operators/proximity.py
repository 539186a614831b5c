"""Fixed-radius spatial join, implemented as an equi-join on grid cells."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.functions.geo import (
    AXES,
    MARGIN_M,
    to_cartesian,
    chord_length_m,
    distance_m,
)
from faregate.operators.columns import with_prefix
from faregate.operators.skew import repartition_for_compute, skew_join

NEIGHBOUR_PREFIX = "near_"


def join_within_distance(
    points: DataFrame, neighbours: DataFrame, radius_m: float
) -> DataFrame:
    """Join ``points`` to all ``neighbours`` at a great-circle distance of at most ``radius_m``.

    Both inputs must have valid ``lat`` and ``lng``. The result has the columns of ``points``,
    the columns of ``neighbours`` prefixed with ``near_``, and ``distance_m``.

    Grid cells are cubes twice as wide as the radius, so all matches for a point fall within eight
    cells. ``neighbours`` is replicated to those eight cells and should be the smaller side.
    ``points`` is repartitioned across all tasks, so a dense cell is split even if the other side
    is broadcast. Deduplicate points with identical coordinates before calling this.
    """
    max_chord = chord_length_m(radius_m) + MARGIN_M
    join_keys = [f"_cell_{axis}" for axis in AXES]

    def with_cartesian(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f"_{axis}": value for axis, value in to_cartesian().items()}
        )

    gridded_points = with_cartesian(repartition_for_compute(points)).selectExpr(
        "*", *(f"floor(_{axis} / {2 * max_chord}D) AS _cell_{axis}" for axis in AXES)
    )
    offsets_sql = ", ".join(
        f"struct{offset}" for offset in product((0, 1), repeat=len(AXES))
    )
    replicated_neighbours = (
        with_prefix(with_cartesian(neighbours), NEIGHBOUR_PREFIX)
        .selectExpr("*", f"inline(array({offsets_sql})) AS (_step_x, _step_y, _step_z)")
        .selectExpr(
            "*",
            *(
                f"floor({NEIGHBOUR_PREFIX}_{a} / {2 * max_chord}D - 0.5D) + _step_{a} AS _cell_{a}"
                for a in AXES
            ),
        )
    )
    # Prefilter on chord distance: it is much cheaper than great-circle and prunes most candidates.
    sq_chord_sql = " + ".join(
        f"(_{a} - {NEIGHBOUR_PREFIX}_{a}) * (_{a} - {NEIGHBOUR_PREFIX}_{a})"
        for a in AXES
    )
    distance = distance_m(
        "lat", "lng", f"{NEIGHBOUR_PREFIX}lat", f"{NEIGHBOUR_PREFIX}lng"
    )
    return (
        skew_join(gridded_points, replicated_neighbours, join_keys)
        .filter(
            F.expr(f"{sq_chord_sql} <= {max_chord * max_chord}D")
            & (distance <= radius_m)
        )
        .select(
            *points.columns,
            *(NEIGHBOUR_PREFIX + c for c in neighbours.columns),
            distance.alias("distance_m"),
        )
    )
