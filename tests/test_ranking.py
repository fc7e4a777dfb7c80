"""Test distributed order statistics against an in-memory sort."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from wattlas.functions import ranking


@pytest.mark.parametrize("limit", [3, 1_000_000])
def test_values_at_positions_match_sorted_values(spark, monkeypatch, limit):
    # A low limit exercises the code paths that only very large tables would reach.
    monkeypatch.setattr(ranking, "MAX_SORTED_VALUES", limit)
    monkeypatch.setattr(ranking, "MAX_BROADCAST_ROWS", limit)
    rng = random.Random(3)
    groups = {
        "one": [4.0],
        "constant": [2.5] * 50,
        "hot": [0.0] * 700 + [-0.0] * 20 + [rng.gauss(0, 1) for _ in range(1_400)],
        "narrow": [1e6 + rng.random() * 1e-6 for _ in range(2_000)],
        "extreme": [
            rng.choice([-1, 1]) * 10.0 ** rng.uniform(-15, 300) for _ in range(500)
        ],
        "tiny": [
            rng.choice([-1, 1]) * 10.0 ** rng.uniform(-18, -6) for _ in range(500)
        ],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    values = spark.createDataFrame(rows, "name string, value double")
    n = F.col("n")
    positions = F.array(
        n - 1, F.lit(0), F.floor(n / 2), F.floor(n / 2), F.floor(n * 0.9)
    )

    result = ranking.values_at_positions(values, ["name"], positions).collect()

    assert len(result) == len(groups)
    for row in result:
        ordered = sorted(groups[row.name])
        p50 = ordered[len(ordered) // 2]
        p90 = ordered[int(len(ordered) * 0.9)]
        assert (row.n, row.min_value, row.max_value) == (
            len(ordered),
            ordered[0],
            ordered[-1],
        )
        assert row.picked == [ordered[-1], ordered[0], p50, p50, p90]


def test_running_counts_continue_across_partitions(spark):
    rng = random.Random(4)
    values = rng.sample(range(9_000), 6_000)
    rows = [(rng.choice("aaaaaabbc"), value, rng.randint(1, 5)) for value in values]
    df = spark.createDataFrame(rows, "name string, value int, weight int")

    result = sorted(
        ranking.with_running_count(df, ["name"], ["value"], "weight").collect()
    )

    assert [row[:3] for row in result] == sorted(rows)
    for _, group in itertools.groupby(result, key=lambda row: row.name):
        group = list(group)
        *prefix_sums, total = itertools.accumulate(
            (row.weight for row in group), initial=0
        )
        assert [(row.n_before, row.n_total) for row in group] == [
            (n, total) for n in prefix_sums
        ]
