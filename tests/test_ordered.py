import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from staycast.operators.ordered import (
    approximate_quantiles,
    exact_quantiles,
    with_cumulative_weights,
)
from tests.support import setting

PERCENTS = {"p05": 5, "p50": 50, "p95": 95, "p100": 100}


@pytest.fixture
def groups():
    """Return sorted (value, weight) pairs by key: many tiny groups and a large one with a heavily weighted value."""
    rng = random.Random(1)
    group_sizes = {0: 1, 1: 20_000, **{key: rng.randint(2, 6) for key in range(2, 30)}}
    pairs_by_key = {
        key: [(rng.gauss(0, 1), rng.randint(1, 9)) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    pairs_by_key[1].append((0.9, 30_000))
    return {key: sorted(pairs) for key, pairs in pairs_by_key.items()}


@pytest.fixture
def rows(spark, groups):
    data = [
        (key, value, weight) for key, pairs in groups.items() for value, weight in pairs
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield spark.createDataFrame(data, "key INT, value DOUBLE, copies BIGINT")


def test_cumulative_weights_carry_across_chunks(rows, groups):
    expected = []
    for key, pairs in groups.items():
        values, weights = zip(*pairs)
        cumulative_rows, total_weight = zip(
            values, accumulate(weights), [*values[1:], None]
        ), sum(weights)
        expected += [
            (key, value, cum_weight, total_weight, next_value)
            for value, cum_weight, next_value in cumulative_rows
        ]
    cumulative_df = with_cumulative_weights(rows, ["key"], "value", "copies").drop(
        "copies"
    )
    assert sorted(tuple(row) for row in cumulative_df.collect()) == expected


def test_exact_quantiles(rows, groups):
    for row in exact_quantiles(
        rows, ["key"], "value", F.col("copies"), PERCENTS
    ).collect():
        values = [value for value, weight in groups[row.key] for _ in range(weight)]
        assert row.total == len(values)
        for name, percentile in PERCENTS.items():
            assert row[name] == values[(len(values) * percentile + 99) // 100 - 1]


def test_approximate_quantiles_are_within_error_bound(rows, groups):
    for row in approximate_quantiles(
        rows, ["key"], "value", F.col("copies"), PERCENTS, steps=100
    ).collect():
        values = [value for value, weight in groups[row.key] for _ in range(weight)]
        assert row.total == len(values)
        for name, percentile in PERCENTS.items():
            exact_index = (len(values) * percentile + 99) // 100 - 1
            assert (
                row[name] in values[exact_index : exact_index + len(values) // 100 + 1]
            )
