"""Exact radius and nearest-neighbor searches by great-circle distance.

Locations are 3D Cartesian points, so cell borders, the poles and the antimeridian need no special
handling. Targets are indexed in a grid of cubes, and dense cubes are subdivided recursively. A search
starts at the cubes around each origin and descends one join per level, pruning every cube whose
bounding box cannot contain a result. An origin is thus compared with a few small cubes, even if most
targets lie in one town.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staycast.functions import sphere
from staycast.functions.evaluation import evaluate_once
from staycast.operators.joins import Lookup
from staycast.sources.scratch import materialize

AXES = ("x", "y", "z")
LEAF_SIZE = 128

# Each level divides the cube side by four, down to about _FINEST_SIDE_KM.
_SPLIT_BITS = 2
_FINEST_SIDE_KM = 1e-4

# Added to every bound, so that floating-point error never prunes a cube containing a result.
_MARGIN_KM = 1e-6

# Distances are ranked in whole metres, so targets this much further away can still tie.
_TIE_TOLERANCE_KM = 1e-3

# Large numbers of targets can tie only in cubes smaller than this.
_TIE_SIDE_KM = 0.03


def _position_columns(lat: str, lng: str, prefix: str = "") -> dict[str, Column]:
    return {
        prefix + axis: value
        for axis, value in zip(AXES, sphere.to_cartesian_km(lat, lng))
    }


def grid_cube_key(lat: str, lng: str, side_km: float) -> Column:
    """Return the key of the grid cube with side ``side_km`` that contains the location."""
    return F.struct(
        *(
            F.floor(value / side_km).alias(axis)
            for axis, value in _position_columns(lat, lng).items()
        )
    )


def explode_neighbor_cubes(df: DataFrame, side_km: float, output_col: str) -> DataFrame:
    """Explode each row into the eight grid cubes covering all points within half a side of its ``lat`` and ``lng``."""
    min_corner = [
        F.floor(value / side_km - 0.5).alias(axis)
        for axis, value in _position_columns("lat", "lng").items()
    ]
    cube_fields = ", ".join(
        f"_lowest.{axis} + getbit(_corner, {bit}) AS {axis}"
        for bit, axis in enumerate(AXES)
    )
    corners = evaluate_once(df, _lowest=F.struct(*min_corner)).selectExpr(
        "*", "explode(sequence(0, 7)) AS _corner"
    )
    return corners.withColumn(output_col, F.expr(f"struct({cube_fields})")).drop(
        "_lowest", "_corner"
    )


def clique_side_km(radius_km: float) -> float:
    """Return the side of a cube in which all points are within the radius of each other."""
    return (sphere.chord_km(radius_km) - _MARGIN_KM) / math.sqrt(3)


def _vector_norm_sql(template: str) -> str:
    """Return SQL for the Euclidean norm of the vector given by formatting ``template`` with each axis."""
    components = [f"({template.format(axis)})" for axis in AXES]
    return (
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )


def _chord_to_metres_sql(chord_sql: str) -> str:
    radius = sphere.EARTH_RADIUS_KM
    return f"floor({2000 * radius}D * asin(least(({chord_sql}) / {2 * radius}D, 1D)) + 0.5D)"


_BOX_DISTANCE_SQL = _vector_norm_sql("greatest(_low_{0} - _{0}, _{0} - _high_{0}, 0D)")
_FIRST_TARGET_DISTANCE_SQL = _vector_norm_sql("_first._target_{0} - _{0}")
_TARGET_DISTANCE_SQL = _vector_norm_sql("_target_{0} - _{0}")

_CUBE_KEY_COLUMNS = ["_level", *(f"_cube_{axis}" for axis in AXES)]
_PARENT_CUBE_EXPRS = [
    "_level - 1",
    *(f"shiftright(_cube_{axis}, {_SPLIT_BITS})" for axis in AXES),
]
_BOUND_AGGREGATES = {"low": "min", "high": "max"}

# Per-cube summary: whether it exceeds the leaf size, its first target in tie-break order, and its targets' bounding box.
_SUMMARY_COLUMNS = [
    "_crowded",
    "_first",
    *(f"_{end}_{axis}" for axis in AXES for end in _BOUND_AGGREGATES),
]


class PlaceIndex:
    """Spatial index of targets at ``latitude`` and ``longitude``, queried by origins at ``lat`` and ``lng``.

    Results contain the columns of both and ``distance_km``. Origins should be distinct rows, and for
    :meth:`nearest`, targets at equal coordinates should be merged first. With ``label``, a target
    column, every label is searched separately; an origin that has this column searches only its own label.
    """

    def __init__(
        self,
        targets: DataFrame,
        radius_km: float,
        tie_break: Sequence[str] = ("latitude", "longitude"),
        label: str | None = None,
        leaf_size: int = LEAF_SIZE,
    ):
        self._radius_km = radius_km
        self._reach_km = sphere.chord_km(radius_km) + _MARGIN_KM
        self._tie_break = list(tie_break)
        self._labels = [label] if label else []
        self._target_columns = targets.columns
        self._targets = Lookup.stored(
            targets.withColumns(_position_columns("latitude", "longitude", "_target_"))
        )
        self._cubes = Lookup.stored(self._build_cubes(leaf_size))
        self._cubes_per_level = dict(
            self._cubes.rows.groupBy("_level").count().collect()
        )
        self._depth = max(self._cubes_per_level, default=0)

    def within(self, origins: DataFrame) -> DataFrame:
        """Return every origin-target pair within the radius."""
        return self._measure(
            self._descend(origins, lambda frontier, _: frontier), origins
        )

    def nearest(self, origins: DataFrame, k: int) -> DataFrame:
        """Return each origin's ``k`` nearest targets within the radius, ranked from 1 in ``place``.

        Targets are ordered by distance in whole metres, then by the tie-break. Each cube's first target
        is an actual candidate, so a cube is pruned once ``k`` of those outrank any target it could contain.
        """
        search_window = self._per_search(origins)

        def kth_smallest(key: Column) -> Column:
            if k == 1:
                return F.min(key).over(search_window)
            ordered_window = search_window.orderBy(key).rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return F.nth_value(key, k).over(ordered_window)

        def sort_key(chord_sql: str) -> Column:
            return F.expr(
                f"struct({_chord_to_metres_sql(chord_sql)} AS metres, _first)"
            )

        def prune_cubes(frontier: DataFrame, level: int) -> DataFrame:
            bound = F.least(
                "_bound",
                kth_smallest(F.expr(_FIRST_TARGET_DISTANCE_SQL))
                + (_TIE_TOLERANCE_KM + _MARGIN_KM),
            )
            frontier = frontier.withColumn("_bound", bound).filter(
                f"{_BOX_DISTANCE_SQL} <= _bound"
            )
            if self._side_km(level) > _TIE_SIDE_KM:
                return frontier
            candidate_distance_sql = f"IF({self._first_is_within_radius()}, {_FIRST_TARGET_DISTANCE_SQL} + {_MARGIN_KM}, DOUBLE('inf'))"
            is_dominated = sort_key(
                f"{_BOX_DISTANCE_SQL} - {_MARGIN_KM}"
            ) > kth_smallest(sort_key(candidate_distance_sql))
            return (
                frontier.withColumn("_beaten", is_dominated)
                .filter("_beaten IS NOT TRUE")
                .drop("_beaten")
            )

        distance_window = search_window.orderBy(
            F.expr("floor(distance_km * 1000 + 0.5D)"), *self._tie_break
        )
        candidates = self._measure(self._descend(origins, prune_cubes), origins)
        return candidates.withColumn(
            "place", F.row_number().over(distance_window)
        ).filter(F.col("place") <= k)

    def labels_within(self, origins: DataFrame) -> DataFrame:
        """Pair each origin with each label that has a target within the radius; may return duplicates.

        A search stops early, marked by level -1, once any cube's first target is within the radius.
        """
        is_match = F.expr(self._first_is_within_radius())

        def stop_matched_searches(frontier: DataFrame, _: int) -> DataFrame:
            return (
                frontier.withColumn(
                    "_proven", F.max(is_match).over(self._per_search(origins))
                )
                .filter(is_match | ~F.col("_proven"))
                .withColumn("_level", F.expr("IF(_proven, -1, _level)"))
                .drop("_proven")
            )

        frontier = materialize(self._descend(origins, stop_matched_searches))
        columns = self._search_columns(origins)
        leaf_matches = self._measure(frontier.filter("_level >= 0"), origins)
        return (
            frontier.filter("_level < 0")
            .select(columns)
            .union(leaf_matches.select(columns))
        )

    def _first_is_within_radius(self) -> str:
        return f"{_FIRST_TARGET_DISTANCE_SQL} < {self._reach_km - 2 * _MARGIN_KM!r}D"

    def _search_columns(self, origins: DataFrame) -> list[str]:
        return list(dict.fromkeys([*origins.columns, *self._labels]))

    def _per_search(self, origins: DataFrame) -> WindowSpec:
        return Window.partitionBy(*self._search_columns(origins))

    def _side_km(self, level: int) -> float:
        return 2 * self._reach_km / (1 << _SPLIT_BITS * level)

    def _filed(self, depth: int) -> DataFrame:
        """Return one row per target and level, with the key of its enclosing cube."""
        cube_exprs = [
            f"floor(_target_{axis} / {self._side_km(0)!r}D * shiftleft(1L, {_SPLIT_BITS} * _level)) AS _cube_{axis}"
            for axis in AXES
        ]
        return self._targets.rows.selectExpr(
            "*", f"explode(sequence(0, {depth})) AS _level"
        ).selectExpr("*", *cube_exprs)

    def _build_cubes(self, leaf_size: int) -> DataFrame:
        """Build the root cubes and the children of every dense cube, with their summaries."""
        max_depth = max(
            0, math.ceil(math.log2(self._side_km(0) / _FINEST_SIDE_KM) / _SPLIT_BITS)
        )
        first_target = F.min(
            F.struct(*self._tie_break, *(f"_target_{axis}" for axis in AXES))
        ).alias("_first")
        bounding_box = [
            F.expr(f"{agg_func}(_target_{axis}) AS _{end}_{axis}")
            for axis in AXES
            for end, agg_func in _BOUND_AGGREGATES.items()
        ]
        cubes = (
            self._filed(max_depth)
            .groupBy(*_CUBE_KEY_COLUMNS, *self._labels)
            .agg(F.count("*").alias("_count"), first_target, *bounding_box)
        )
        sibling_window = Window.partitionBy(
            *map(F.expr, _PARENT_CUBE_EXPRS), *self._labels
        )
        extent = sum(
            F.max(f"_high_{axis}").over(sibling_window)
            - F.min(f"_low_{axis}").over(sibling_window)
            for axis in AXES
        )
        return (
            cubes.withColumn(
                "_parent_is_crowded",
                (F.sum("_count").over(sibling_window) > leaf_size) & (extent > 0),
            )
            .filter("_level = 0 OR _parent_is_crowded")
            .withColumn("_crowded", F.col("_count") > leaf_size)
            .select(*_CUBE_KEY_COLUMNS, *self._labels, *_SUMMARY_COLUMNS)
        )

    def _descend(
        self, origins: DataFrame, prune: Callable[[DataFrame, int], DataFrame]
    ) -> DataFrame:
        """Traverse the index, pairing each origin with the leaf cubes within its bound that ``prune`` retains."""
        origin_points = evaluate_once(
            origins, **_position_columns("lat", "lng", "_")
        ).withColumn("_bound", F.lit(self._reach_km))
        neighbor_cubes = explode_neighbor_cubes(
            origin_points, self._side_km(0), "_root"
        ).selectExpr(
            *origin_points.columns,
            "0 AS _level",
            *(f"_root.{axis} AS _cube_{axis}" for axis in AXES),
        )
        label_keys = [name for name in self._labels if name in origins.columns]
        roots = Lookup(self._cubes.rows.filter("_level = 0"), self._level_bytes(0))
        candidate_roots = roots.attach(
            neighbor_cubes, [*_CUBE_KEY_COLUMNS, *label_keys], costly=True
        )
        frontier = prune(candidate_roots.filter(f"{_BOX_DISTANCE_SQL} <= _bound"), 0)
        finished = []
        for level in range(1, self._depth + 1):
            children = self._parts(level)
            if not children.is_small:
                # This join needs a materialized frontier anyway, so exclude searches with no cubes left to split.
                is_active = F.max(F.expr(f"_crowded AND _level = {level - 1}")).over(
                    self._per_search(origins)
                )
                materialized = materialize(frontier.withColumn("_goes_on", is_active))
                finished.append(materialized.filter("NOT _goes_on").drop("_goes_on"))
                frontier = materialized.filter("_goes_on").drop("_goes_on")
            frontier = prune(
                self._split(frontier, children).filter(
                    f"{_BOX_DISTANCE_SQL} <= _bound"
                ),
                level,
            )
        return reduce(DataFrame.unionByName, finished, frontier).drop(*_SUMMARY_COLUMNS)

    def _level_bytes(self, level: int) -> int:
        return (
            self._cubes.size
            * self._cubes_per_level.get(level, 0)
            // max(sum(self._cubes_per_level.values()), 1)
        )

    def _parts(self, level: int) -> Lookup:
        """Return one level's cubes, keyed by parent. The parent key adds less than 50% to the row size."""
        children = self._cubes.rows.filter(f"_level = {level}").selectExpr(
            *(
                f"{expr} AS {name}"
                for expr, name in zip(_PARENT_CUBE_EXPRS, _CUBE_KEY_COLUMNS)
            ),
            *self._labels,
            *(
                f"{name} AS _part{name}"
                for name in (*_CUBE_KEY_COLUMNS, *_SUMMARY_COLUMNS)
            ),
        )
        return Lookup(children, self._level_bytes(level) * 3 // 2)

    def _split(self, frontier: DataFrame, children: Lookup) -> DataFrame:
        """Replace each dense cube with its children."""
        cube_columns = [*_CUBE_KEY_COLUMNS, *_SUMMARY_COLUMNS]
        return children.attach(
            frontier, [*_CUBE_KEY_COLUMNS, *self._labels], "left"
        ).selectExpr(
            *(
                (
                    f"coalesce(_part{name}, {name}) AS {name}"
                    if name in cube_columns
                    else name
                )
                for name in frontier.columns
            )
        )

    def _measure(self, frontier: DataFrame, origins: DataFrame) -> DataFrame:
        """Compute distances to the targets in the frontier's cubes, keeping those within the bound and the radius."""
        # The cube key is smaller than the target row, so adding it at most doubles the size.
        targets_by_cube = Lookup(
            self._filed(self._depth), 2 * (self._depth + 1) * self._targets.size
        )
        distance = sphere.distance_km("lat", "lng", "latitude", "longitude")
        return (
            targets_by_cube.attach(
                frontier, [*_CUBE_KEY_COLUMNS, *self._labels], costly=True
            )
            .filter(f"{_TARGET_DISTANCE_SQL} <= _bound")
            .select(
                *dict.fromkeys([*origins.columns, *self._target_columns]),
                distance.alias("distance_km"),
            )
            .filter(F.col("distance_km") <= self._radius_km)
        )
