"""Spatial clustering of hotels to find resort areas and duplicate listings.

Both jobs first group hotels into *cliques*, using grid cubes small enough that all locations in a cube
are neighbors. Edges are then needed only between cliques, and one pair within the radius establishes
an edge, which avoids enumerating all pairs in dense areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions import sphere
from staycast.functions.text import trim_and_lower_ascii
from staycast.operators.components import connected_components
from staycast.operators.joins import Lookup
from staycast.operators.proximity import AXES, PlaceIndex, clique_side_km, grid_cube_key
from staycast.operators.similarity import group_similar_names_nearby
from staycast.sources.archive import read_hotel_directory, located_hotels
from staycast.sources.scratch import materialize

LOCATION_COLUMNS = ["lat", "lng"]


def _as_targets(locations: DataFrame, *columns: str) -> DataFrame:
    return locations.selectExpr("lat AS latitude", "lng AS longitude", *columns)


def _with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``: the lowest clique ID in the connected component of each row's ``clique``."""
    labels = connected_components(edges).withColumnRenamed("node", "clique")
    labeled = Lookup(labels).attach(df, ["clique"], "left")
    return labeled.withColumn("component", F.coalesce("component", "clique"))


def _find_core_points(
    locations: DataFrame, radius_km: float, min_neighbors: int
) -> DataFrame:
    """Return the DBSCAN core points, with ``own_clique`` set to the lowest core hotel ID in their cube.

    If a cube has enough hotels, all of its locations are core points. For other locations, checking the nearest
    ``min_neighbors + 1`` (including the location itself) is exact, since each has at least one hotel.
    """
    location_index = PlaceIndex(_as_targets(locations, "hotels AS found"), radius_km)
    gridded_locations = locations.withColumn(
        "cube", grid_cube_key(*LOCATION_COLUMNS, clique_side_km(radius_km))
    )
    cube_lookup = Lookup(
        gridded_locations.groupBy("cube").agg(
            (F.sum("hotels") > min_neighbors).alias("is_core")
        )
    )
    flagged_by_cube = cube_lookup.attach(gridded_locations, ["cube"])
    flagged_by_knn = (
        location_index.nearest(flagged_by_cube.filter("NOT is_core"), min_neighbors + 1)
        .groupBy(*gridded_locations.columns)
        .agg((F.sum("found") > min_neighbors).alias("is_core"))
    )
    core_points = materialize(
        flagged_by_cube.unionByName(flagged_by_knn).filter("is_core")
    )
    clique_lookup = Lookup(
        core_points.groupBy("cube").agg(F.min("first_id").alias("own_clique")),
        cube_lookup.size,
    )
    return clique_lookup.attach(core_points, ["cube"]).select(
        *LOCATION_COLUMNS, "own_clique"
    )


def cluster_by_density(
    hotels: DataFrame, radius_km: float, min_neighbors: int
) -> DataFrame:
    """Run DBSCAN on (``hotel_id``, ``lat``, ``lng``) rows and return each hotel's ``role`` and ``cluster_id``."""
    locations = materialize(
        hotels.groupBy(*LOCATION_COLUMNS).agg(
            F.count("*").alias("hotels"), F.min("hotel_id").alias("first_id")
        )
    )
    core_points = _find_core_points(locations, radius_km, min_neighbors)

    clique_index = PlaceIndex(
        _as_targets(core_points, "own_clique AS clique"), radius_km, label="clique"
    )
    reachable_cliques = materialize(
        clique_index.labels_within(locations.select(LOCATION_COLUMNS)).join(
            core_points, LOCATION_COLUMNS, "left"
        )
    )
    cluster_lookup = Lookup.stored(
        _with_component(
            reachable_cliques,
            reachable_cliques.selectExpr("own_clique AS a", "clique AS b"),
        )
        .groupBy(
            *LOCATION_COLUMNS,
            F.expr("IF(own_clique IS NULL, 'border', 'core') AS role"),
        )
        .agg(F.min("component").alias("cluster_id"))
    )
    return (
        cluster_lookup.attach(hotels, LOCATION_COLUMNS, "left")
        .select("hotel_id", "role", "cluster_id")
        .fillna({"role": "noise"})
    )


def hotel_density_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0, min_neighbors: int = 3
) -> DataFrame:
    """Cluster hotels into dense resort areas, regardless of cell boundaries and city names.

    A hotel with enough neighbors is a core point. Neighboring core points share a cluster, identified by
    its lowest core hotel ID. Other hotels are border points if they have a core neighbor, and noise otherwise.
    """
    hotels = located_hotels(spark, data_dir).selectExpr(
        "hotel_id", "latitude AS lat", "longitude AS lng"
    )
    return cluster_by_density(hotels, radius_km, min_neighbors)


def find_duplicate_groups(hotels: DataFrame, radius_km: float) -> DataFrame:
    """Assign a duplicate ``group_id`` to each (``hotel_id``, ``name``, ``lat``, ``lng``) row.

    Hotels are linked if they are within the radius and their names have an edit distance of at most two.
    Here a clique is the set of hotels with the same grid cube and name.
    """
    hotels = hotels.withColumn(
        "cube", grid_cube_key(*LOCATION_COLUMNS, clique_side_km(radius_km))
    )
    cliques = materialize(
        hotels.groupBy("cube", "name").agg(
            F.min("hotel_id").alias("id"),
            *(F.min_by(name, "hotel_id").alias(name) for name in LOCATION_COLUMNS),
        )
    )
    members = Lookup(cliques.selectExpr("cube", "name", "id AS clique")).attach(
        hotels, ["cube", "name"]
    )
    members = materialize(members.select("hotel_id", "clique", *LOCATION_COLUMNS))

    # A clique's representative (its lowest-ID hotel) is within the radius of all other members, so the
    # representatives of linked cliques are at most three radii apart.
    name_groups = group_similar_names_nearby(cliques, 3 * sphere.chord_km(radius_km))
    candidates = materialize(
        name_groups.join(cliques, "id").selectExpr("group", "cube", "id AS clique")
    )
    edges = _build_intra_group_edges(
        candidates, members.select("clique", *LOCATION_COLUMNS).distinct(), radius_km
    )
    return _with_component(members, edges).selectExpr(
        "hotel_id", "component AS group_id"
    )


def _build_intra_group_edges(
    candidates: DataFrame, locations: DataFrame, radius_km: float
) -> DataFrame:
    """Build enough edges to connect the cliques in each ``group`` that have locations within the radius of each other.

    A group's cliques in one cube link to the lowest ID, forming a supernode (``team``). Only supernodes are searched.
    """
    supernodes = Lookup.stored(
        candidates.groupBy("group", "cube").agg(
            F.expr("struct(min(clique) AS head, group) AS team")
        )
    )
    clique_to_supernode = Lookup.stored(
        supernodes.attach(candidates, ["group", "cube"]).select("clique", "team")
    )
    supernode_locations = (
        clique_to_supernode.attach(locations, ["clique"], costly=True)
        .select("team", *LOCATION_COLUMNS)
        .distinct()
    )
    # The radius is less than two cube side lengths, so neighbors are at most two cubes apart on each axis.
    proximity_condition = " AND ".join(
        f"abs(cube.{axis} - other_cube.{axis}) <= 2" for axis in AXES
    )
    other_supernodes = supernodes.rows.selectExpr(
        "group", "cube AS other_cube", "team AS other"
    )
    neighbors = (
        supernodes.rows.join(other_supernodes, "group")
        .filter(f"team < other AND {proximity_condition}")
        .select("team", "other")
    )
    neighbors = Lookup.stored(neighbors)
    target_supernodes = Lookup(
        neighbors.rows.select("other").distinct(), neighbors.size
    )
    target_points = target_supernodes.attach(
        _as_targets(supernode_locations, "team AS other"), ["other"], costly=True
    )
    query_points = neighbors.attach(supernode_locations, ["team"], costly=True)
    supernode_edges = PlaceIndex(target_points, radius_km, label="other").labels_within(
        query_points
    )
    return clique_to_supernode.rows.selectExpr("clique AS a", "team.head AS b").union(
        supernode_edges.select("team.head", "other.head")
    )


def duplicate_hotel_groups(
    spark: SparkSession, data_dir: str, radius_km: float = 0.2
) -> DataFrame:
    """Find hotels listed under multiple IDs by transitively linking nearby hotels with similar names.

    Returns every hotel with its group's lowest ID and size. Most groups contain a single hotel.
    """
    normalized_hotels = located_hotels(spark, data_dir).select(
        "hotel_id",
        trim_and_lower_ascii("name").alias("name"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lng"),
    )
    groups = materialize(
        read_hotel_directory(spark, data_dir)
        .join(
            find_duplicate_groups(normalized_hotels.filter("name <> ''"), radius_km),
            "hotel_id",
            "left",
        )
        .selectExpr("hotel_id", "coalesce(group_id, hotel_id) AS group_id")
    )
    group_sizes = Lookup(
        groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    )
    return group_sizes.attach(groups, ["group_id"]).select(
        "hotel_id", "group_id", "group_size"
    )
