"""Exact geospatial radius search that avoids all-pairs comparison in dense areas.

Coordinates are converted to 3D Cartesian points, so the poles and the antimeridian need no special handling, and a
grid index finds the cells that a search circle intersects. Sparse cells are compared point by point. A dense cell
becomes a block with a bounding box. The block is matched as a single row if the circle contains the box, pruned if
they are disjoint, and expanded into its child blocks only if they partially overlap.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.sql import literal
from feedwright.operators.lookup import lookup_join
from feedwright.operators.stack import union_by_name
from feedwright.scratch import snapshot

EARTH_RADIUS_M = 6_371_000
MAX_POINTS_PER_BLOCK = 64

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 3


def compute_neighbourhoods(
    sites: DataFrame,
    radius_m: float,
    with_nearest: bool = False,
    crowd: int = MAX_POINTS_PER_BLOCK,
    common_labels: Sequence[str] = (),
) -> DataFrame:
    """For each site, find the sites within `radius_m` that share a label with it, including the site itself.

    `sites` has a unique `site`, `latitude`, `longitude`, a `weight` and distinct `labels`. Passing
    `common_labels`, most frequent first, reduces the number of blocks without affecting the neighbourhoods.

    Each result row matches a `site` to a block of sites, giving the block's total `weight`, its smallest site id
    `other`, and the `distance_m` to that site. Every neighbour is in exactly one of a site's blocks. The sites in a
    block are neighbours of each other, and a block has several only where more than `crowd` sites are clustered.
    With `with_nearest`, extra rows of weight 0 ensure that the nearest other site appears as `other`.
    """
    chord = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    points = snapshot(_build_grid_points(sites, chord, common_labels))
    *upper_levels, leaf_level = _build_block_levels(points, crowd)

    matches_by_level = []
    probes = _explode_probe_cells(points, chord)
    join_keys = ["cell", "label"]
    for blocks in upper_levels:
        matches = _filter_blocks_by_distance(
            lookup_join(probes, blocks, join_keys, by=["site"], how="inner"), chord
        )
        matches = snapshot(_mark_blocks_to_expand(matches, with_nearest))
        matches_by_level.append(matches)
        probes = matches.where("opened").selectExpr(
            "site",
            *_AXES,
            "earlier",
            "cell",
            "label",
            "path AS parent",
            "other_earlier",
            "counted OR whole AS counted",
        )
        join_keys = ["cell", "label", "parent", "other_earlier"]
    if upper_levels:
        matches_by_level.append(
            _filter_blocks_by_distance(
                lookup_join(probes, leaf_level, join_keys, by=["site"], how="inner"),
                chord,
            )
        )
    else:
        matches_by_level.append(
            _filter_blocks_by_distance(probes.join(leaf_level, join_keys), chord)
        )

    output_filter = f"squared_distance <= {chord**2}D" if with_nearest else "whole"
    columns = (
        "site",
        "other",
        "if(whole AND NOT counted, weight, 0) AS weight",
        f"2 * {EARTH_RADIUS_M} * asin(sqrt(squared_distance) / (2 * {EARTH_RADIUS_M})) AS distance_m",
    )
    return union_by_name(
        matches.where(output_filter).selectExpr(*columns)
        for matches in matches_by_level
    )


def _format_per_axis(template: str) -> list[str]:
    return [template.format(axis=axis) for axis in _AXES]


def _squared_length_sql(template: str) -> str:
    return " + ".join(
        f"({component}) * ({component})" for component in _format_per_axis(template)
    )


def _build_grid_points(
    sites: DataFrame, chord: float, common_labels: Sequence[str]
) -> DataFrame:
    """Return one point per site and label, assigned to a grid whose cells are as wide as the search diameter.

    `earlier` lists the site's preceding labels, so that two sites are matched only on their first shared label.
    """
    common_labels_sql = (
        f"array_intersect(array({', '.join(map(literal, common_labels))}), labels)"
    )
    points = sites.selectExpr(
        "site",
        "weight",
        f"array_union({common_labels_sql}, array_sort(labels)) AS labels",
        f"{EARTH_RADIUS_M} * cos(radians(latitude)) * cos(radians(longitude)) AS x",
        f"{EARTH_RADIUS_M} * cos(radians(latitude)) * sin(radians(longitude)) AS y",
        f"{EARTH_RADIUS_M} * sin(radians(latitude)) AS z",
    )
    return points.selectExpr("*", "posexplode(labels) AS (position, label)").selectExpr(
        "site",
        "weight",
        *_AXES,
        "label",
        "slice(labels, 1, position) AS earlier",
        f"xxhash64({', '.join(_format_per_axis(f'floor({{axis}} / {_cell_width(chord)}D)'))}) AS cell",
        "'' AS parent",
        "'' AS path",
    )


def _cell_width(chord: float) -> float:
    """Return the search diameter plus 1 mm, so that rounding cannot push a neighbour into a third cell."""
    return 2 * chord + 0.001


def _explode_probe_cells(points: DataFrame, chord: float) -> DataFrame:
    """Explode each point into one row for each of the eight cells that its search circle can intersect."""
    cell_coords_sql = ", ".join(
        f"floor({axis} / {_cell_width(chord)}D - 0.5D) + getbit(corner, {bit})"
        for bit, axis in enumerate(_AXES)
    )
    return points.selectExpr("*", "explode(sequence(0, 7)) AS corner").selectExpr(
        "site",
        *_AXES,
        "earlier",
        f"xxhash64({cell_coords_sql}) AS cell",
        "label",
        "false AS counted",
    )


def _build_block_levels(points: DataFrame, crowd: int) -> list[DataFrame]:
    """Return the blocks at each level, recursively subdividing dense grid cells. A single point is also a block."""
    block_keys = ["cell", "label", "path"]
    bbox_exprs = list(
        map(
            F.expr,
            _format_per_axis("min({axis}) AS low_{axis}")
            + _format_per_axis("max({axis}) AS high_{axis}"),
        )
    )
    extent = f"greatest({', '.join(_format_per_axis('high_{axis} - low_{axis}'))})"
    child_index_exprs = _format_per_axis(
        f"least(floor(({{axis}} - low_{{axis}}) / {extent} * {_SPLITS_PER_AXIS}), {_SPLITS_PER_AXIS - 1})"
    )

    levels = []
    while True:
        dense_blocks = (
            points.groupBy(*block_keys)
            .agg(F.expr("count(*) AS crowd"), *bbox_exprs)
            .where(f"crowd > {crowd}")
        )
        if dense_blocks.isEmpty():
            return [*levels, _build_singleton_blocks(points)]
        points_with_bounds = snapshot(
            lookup_join(points, dense_blocks, block_keys, by=["site"])
        )
        dense_points = points_with_bounds.where("crowd IS NOT NULL")
        blocks = dense_points.groupBy(
            *block_keys, "parent", F.col("earlier").alias("other_earlier")
        ).agg(
            F.expr("min(site) AS other"),
            F.expr("sum(weight) AS weight"),
            *map(F.expr, _format_per_axis("min_by({axis}, site) AS other_{axis}")),
            *bbox_exprs,
        )
        levels.append(
            blocks.unionByName(
                _build_singleton_blocks(points_with_bounds.where("crowd IS NULL"))
            )
        )
        child_columns = {
            "parent": F.col("path"),
            "path": F.expr(f"concat(path, {', '.join(child_index_exprs)})"),
        }
        points = (
            dense_points.where(f"{extent} > 0")
            .withColumns(child_columns)
            .select(*points.columns)
        )


def _build_singleton_blocks(points: DataFrame) -> DataFrame:
    coord_exprs = [
        f"{axis} AS {prefix}_{axis}"
        for prefix in ("other", "low", "high")
        for axis in _AXES
    ]
    return points.selectExpr(
        "cell",
        "label",
        "path",
        "parent",
        "earlier AS other_earlier",
        "site AS other",
        "weight",
        *coord_exprs,
    )


def _filter_blocks_by_distance(candidates: DataFrame, chord: float) -> DataFrame:
    """Drop blocks outside the radius, and flag as `whole` those fully inside it whose diagonal is at most `chord`."""
    squared_radius = f"{chord**2}D"
    max_squared_distance = _squared_length_sql(
        "greatest({axis} - low_{axis}, high_{axis} - {axis})"
    )
    squared_diagonal = _squared_length_sql("high_{axis} - low_{axis}")
    return candidates.selectExpr(
        "*",
        f"{_squared_length_sql('greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0)')} AS squared_gap",
        f"{_squared_length_sql('{axis} - other_{axis}')} AS squared_distance",
        f"{max_squared_distance} <= {squared_radius} AND {squared_diagonal} <= {squared_radius} AS whole",
    ).where(
        f"squared_gap <= {squared_radius} AND NOT arrays_overlap(earlier, other_earlier)"
    )


def _mark_blocks_to_expand(matches: DataFrame, with_nearest: bool) -> DataFrame:
    """Flag a block as `opened` if it is not `whole` or, with `with_nearest`, may contain a new nearest neighbour."""
    expand_condition = "NOT whole"
    if with_nearest:
        min_squared_distance = "min(if(other != site, squared_distance, double('Infinity'))) OVER (PARTITION BY site)"
        has_extent = " OR ".join(_format_per_axis("low_{axis} < high_{axis}"))
        expand_condition += (
            f" OR ({has_extent}) AND squared_gap < {min_squared_distance}"
        )
    coord_columns = [
        f"{prefix}_{axis}" for prefix in ("other", "low", "high") for axis in _AXES
    ]
    return matches.withColumn("opened", F.expr(expand_condition)).drop(
        "parent", "squared_gap", *coord_columns
    )
