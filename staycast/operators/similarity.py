"""Fuzzy name matching between nearby rows, without pairwise comparison in dense areas.

A *pattern* is a name with two wildcards, each matching zero or one character. Names are within edit
distance two if and only if they share a pattern, so names with the same pattern need no comparison.
The first edit between two names follows their common prefix, and the last precedes their common suffix.
So a name needs wildcards only at its *branch points*, the few positions where another name diverges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.operators.joins import Lookup
from staycast.operators.proximity import grid_cube_key, explode_neighbor_cubes
from staycast.session import shuffle_partitions
from staycast.sources.scratch import materialize

MAX_EDITS = 2

# Blocks (grid cubes) with more rows than this are matched by pattern instead of pairwise.
DENSE_BLOCK_THRESHOLD = 256


def group_similar_names_nearby(
    df: DataFrame, radius_km: float, dense_threshold: int = DENSE_BLOCK_THRESHOLD
) -> DataFrame:
    """Return ``group`` and ``id`` rows such that all names in a group are within edit distance two.

    ``df`` has a unique ``id``, a ``name``, ``lat`` and ``lng``, and is read several times. Any two
    rows with similar names within ``radius_km`` share a group; some that are a little further apart do too.
    Pairwise comparison is used only against the few rows of a sparse block.
    """
    side_km = 2 * radius_km
    names_by_cube = df.select(
        "id", "name", grid_cube_key("lat", "lng", side_km).alias("cube")
    )
    cubes = Lookup.stored(
        names_by_cube.groupBy("cube").agg(
            (F.count("*") > dense_threshold).alias("crowded")
        )
    )
    candidates = cubes.attach(
        explode_neighbor_cubes(df.select("id", "name", "lat", "lng"), side_km, "cube"),
        ["cube"],
    )

    sparse_names = (
        cubes.attach(names_by_cube, ["cube"])
        .filter("NOT crowded")
        .selectExpr("cube", "id AS other", "name AS other_name")
    )
    pairs = (
        Lookup.stored(sparse_names)
        .attach(candidates, ["cube"])
        .filter(f"id <> other AND levenshtein(name, other_name, {MAX_EDITS}) >= 0")
        .selectExpr(
            "xxhash64(least(id, other), greatest(id, other)) AS group",
            "explode(array(id, other)) AS id",
        )
        .distinct()
    )
    if cubes.rows.filter("crowded").isEmpty():
        return pairs
    dense_names = candidates.filter("crowded").select("cube", "id", "name")
    patterns = materialize(
        _hash_name_patterns(
            materialize(
                dense_names.repartition(shuffle_partitions(df.sparkSession), "id")
            )
        )
    )
    shared_patterns = (
        patterns.groupBy("group").count().filter("count > 1").select("group")
    )
    return pairs.union(Lookup.stored(shared_patterns).attach(patterns, ["group"]))


def _hash_name_patterns(names: DataFrame) -> DataFrame:
    """Generate each name's patterns within its cube and hash them into ``group``."""
    affixes = (
        names.selectExpr(
            "cube",
            "id",
            "stack(2, true, name, false, reverse(name)) AS (forward, text)",
        )
        .selectExpr("*", "explode(sequence(0, length(text))) AS cut")
        .selectExpr(
            *("cube", "id", "forward", "cut"),
            "xxhash64(cube, forward, left(text, cut)) AS stem",
            "xxhash64(substr(text, cut + 1, 1)) AS next",
        )
    )
    branching_affixes = (
        affixes.groupBy("stem")
        .agg(F.expr("min(next) <> max(next) AS forks"))
        .filter("forks")
        .select("stem")
    )
    branch_points = (
        Lookup.stored(branching_affixes)
        .attach(affixes, ["stem"])
        .groupBy("cube", "id")
        .agg(
            F.expr("collect_list(cut) FILTER (WHERE forward) AS heads"),
            F.expr("collect_list(cut) FILTER (WHERE NOT forward) AS tails"),
        )
    )
    # Identical names match at their full length. For a contiguous deletion, the two wildcards are adjacent.
    prefix_ends_sql = "array_union(coalesce(heads, array()), array(length(name)))"
    suffix_starts_sql = "array_union(sequence(head, head + 2), transform(coalesce(tails, array()), tail -> length(name) - tail))"
    middle_sql = (
        "substr(name, head + first_gap + 1, stop - head - first_gap - last_gap)"
    )
    return (
        names.join(branch_points, ["cube", "id"], "left")
        .selectExpr("*", f"explode({prefix_ends_sql}) AS head")
        .selectExpr("*", f"explode({suffix_starts_sql}) AS stop")
        .selectExpr(
            "*",
            "inline(array((0, 0), (0, 1), (1, 0), (1, 1))) AS (first_gap, last_gap)",
        )
        .filter("head + first_gap + last_gap <= stop AND stop <= length(name)")
        .selectExpr(
            f"xxhash64(cube, left(name, head), {middle_sql}, substr(name, stop + 1)) AS group",
            "id",
        )
        .distinct()
    )
