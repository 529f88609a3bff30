"""Tests that compare clusters and duplicate groups with an all-pairs reference. All hotels are synthetic."""

import random

from staycast.operators.similarity import DENSE_BLOCK_THRESHOLD
from staycast.plans.groups import duplicate_hotel_groups, hotel_density_clusters
from tests.support import assert_same_rows, expected_result, write_tables


def generate_antimeridian_hotels(
    rng, count, max_offset_degrees, name_factory=lambda: None
):
    """Generate random hotels in a square centered where the equator crosses the antimeridian."""
    return [
        {
            "hotel_id": rng.getrandbits(60),
            "name": name_factory(),
            "latitude": rng.uniform(-max_offset_degrees, max_offset_degrees),
            "longitude": rng.uniform(-max_offset_degrees, max_offset_degrees) % 360
            - 180,
        }
        for _ in range(count)
    ]


def test_clusters_near_density_threshold(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, hotels=generate_antimeridian_hotels(random.Random(1), 900, 0.13)
    )
    expected = expected_result(hotel_density_clusters, data_dir)
    assert set(expected["role"].to_pylist()) == {"core", "border", "noise"}
    assert_same_rows(hotel_density_clusters(spark, data_dir), expected)


def test_finds_duplicates_in_dense_block_and_sparse_neighbors(spark, tmp_path):
    rng = random.Random(1)

    def generate_name():
        return rng.choice(
            ["Inn", "Hotel " + "".join(rng.choices("abcdé", k=rng.randint(5, 7)))]
        )

    hotels = generate_antimeridian_hotels(rng, 400, 0.02, generate_name)
    dense_block = generate_antimeridian_hotels(
        rng, 3 * DENSE_BLOCK_THRESHOLD, 0.001, generate_name
    )
    hotels += [
        hotel | {"latitude": hotel["latitude"] + 0.005, "longitude": 179.995}
        for hotel in dense_block
    ]
    data_dir = write_tables(tmp_path, hotels=hotels)
    assert_same_rows(
        duplicate_hotel_groups(spark, data_dir),
        expected_result(duplicate_hotel_groups, data_dir),
    )
