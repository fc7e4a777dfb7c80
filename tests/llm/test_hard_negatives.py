"""Tests that hard negative mining with a secondary sort matches a brute-force reference."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS
from wattlas.llm import hard_negatives

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def create_vectors_df(spark, rows: list[tuple]):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    conflicting_cols = {
        *CONFLICTING_COLUMNS,
        "id",
        "is_anchor",
        "positives",
        "vector",
    } - {"label"}
    return spark.createDataFrame(table).withColumns(
        {name: F.lit(name) for name in conflicting_cols}
    )


def reference_negatives(rows: list[tuple], anchor_ids: range) -> list[tuple]:
    quantized = {
        i: ([math.floor(256 * x) for x in vector], label) for i, vector, label in rows
    }
    results = []
    for anchor_id in (i for i in quantized if i in anchor_ids):
        anchor, label = quantized[anchor_id]
        candidates = [
            i
            for i in quantized
            if i != anchor_id and len(quantized[i][0]) == len(anchor)
        ]
        score = {
            i: sum(x * y for x, y in zip(anchor, quantized[i][0])) for i in candidates
        }
        candidates = [i for i in candidates if -(2**63) <= score[i] < 2**63]
        candidates.sort(key=lambda i: (-score[i], i))
        for p in [i for i in candidates if quantized[i][1] == label][:5]:
            negatives = [
                i
                for i in candidates
                if 30 * score[p] <= 100 * score[i] <= 90 * score[p]
            ]
            negatives = [i for i in negatives if quantized[i][1] != label][:10]
            results += [
                (anchor_id, p, r, i, score[p], score[i])
                for r, i in enumerate(negatives, 1)
            ]
    return sorted(results)


def test_keys_sort_by_anchor_descending_score_kind_and_id():
    numbers = [-(2**63), -1, 0, 255, 256, 2**63 - 1]
    pairs = list(itertools.product(numbers, numbers, [False, True], numbers))

    keys = sorted(hard_negatives.pack_key(*pair) for pair in pairs)

    expected = sorted(pairs, key=lambda pair: (pair[0], -pair[1], *pair[2:]))
    assert list(map(hard_negatives.unpack_key, keys)) == expected


def test_negatives_are_emitted_lazily():
    miner = hard_negatives.HardNegativeMiner(
        n_positives=5, n_negatives=2, percent_range=(30, 90)
    )
    unbounded_negatives = ((7, 95 - i, True, i) for i in itertools.count())
    pairs = itertools.chain([(7, 100, False, -1)], unbounded_negatives)

    emitted = miner.emit_negatives(itertools.starmap(hard_negatives.pack_key, pairs))

    assert list(itertools.islice(emitted, 2)) == [
        (7, -1, 1, 5, 100, 90),
        (7, -1, 2, 6, 100, 89),
    ]


def test_sample_data_matches_brute_force(spark, sample_dir):
    path = f"{sample_dir}/embeddings.parquet"
    rows = list(zip(*pq.read_table(path, columns=SCHEMA.names).to_pydict().values()))

    actual = hard_negatives.mine_negatives(
        spark.read.parquet(path), F.col("vec_id") % 100 == 0
    )

    expected = reference_negatives(rows, range(0, 10**6, 100))
    assert expected
    assert sorted(actual.collect()) == expected


@pytest.mark.parametrize("tile_bytes", [16 << 20, 3000])
def test_handles_ties_and_skew_at_any_tile_size(spark, tile_bytes):
    rng = np.random.default_rng(0)
    # Low-cardinality components produce many scores that are tied, zero or exactly on a boundary.
    points = rng.choice([-1, 0, 0, 1, 3, 9, 10], (300, 3)) / 256
    points[::3] = points[1]
    labels = rng.choice([0, 0, 0, 0, 1, 2, *range(3, 30, 9)], 300)
    rows = [(i - 100, points[i].tolist(), int(labels[i])) for i in range(300)]

    df = create_vectors_df(spark, rows)
    is_anchor = F.col("vec_id") % 4 == 0
    actual = hard_negatives.mine_negatives(
        df, is_anchor, tile_bytes=tile_bytes
    ).collect()

    assert sorted(actual) == reference_negatives(rows, range(-100, 200, 4))
    assert any(
        row.positive_score == 0 and row.negative_id < row.positive_id for row in actual
    )


def test_handles_edge_case_rows(spark):
    huge = 2.0**22 + 1 / 256
    valid = [
        (0, [1.0, 0.0], 0),
        (1, [1.0, 5.0], 0),
        (2, [-1.0, 0.0], 0),
        (3, [0.5, 0.0], 1),
    ]
    valid += [(4, [-0.5, 0.0], 1), (5, [0.5], 1), (6, [], 0), (7, [], 0), (8, [], 1)]
    valid += [
        (10, [huge, 0.0, 0.0], 0),
        (11, [huge, 1.0, 0.0], 0),
        (12, [huge / 2, 0.0, 1.0], 1),
    ]
    valid += [(13, [0.5, 1e300], 1)]
    invalid_vectors = [
        None,
        [0.5, None],
        [0.5, math.nan],
        [0.5, -math.inf],
        [0.5, 1e308],
    ]
    ignored = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    ignored += [
        (None, [0.5, 0.0], 1),
        (30, [0.5, 0.0], None),
        (3, [0.9, 0.0], 0),
        *valid,
    ]

    actual = hard_negatives.mine_negatives(
        create_vectors_df(spark, valid + ignored), F.lit(True)
    ).collect()

    assert sorted(actual) == reference_negatives(valid, range(100))
    assert (10, 11, 1, 12, (2**30 + 1) ** 2, (2**30 + 1) * 2**29) in actual


@pytest.mark.parametrize("tile_bytes", [16 << 20, 600])
def test_large_magnitude_vectors_are_scored_exactly_within_int64_range(
    spark, tile_bytes
):
    rng = np.random.default_rng(1)
    points = rng.uniform(-1, 1, (60, 3)) * rng.choice(
        [1, 1, 1e5, 1e10, 1e13, 1e30], (60, 1)
    )
    rows = [(i, point.tolist(), i % 3) for i, point in enumerate(points)]
    # Catastrophic cancellation: float64 would lose the small term between two huge products.
    rows += [(60, [1e30, 1.0, 1e30, 0.0], 0), (61, [1e30, 1.0, -1e30, 0.0], 0)]
    rows += [(62, [0.0, 0.5, 0.0, 1e38], 1)]

    actual = hard_negatives.mine_negatives(
        create_vectors_df(spark, rows), F.lit(True), tile_bytes=tile_bytes
    )

    actual = sorted(actual.collect())
    assert actual == reference_negatives(rows, range(100))
    assert (60, 61, 1, 62, 256 * 256, 256 * 128) in actual
    assert any(row.positive_score > 2**53 for row in actual)


def test_returns_no_negatives_without_rows_or_anchors(spark):
    assert (
        hard_negatives.mine_negatives(
            create_vectors_df(spark, []), F.lit(True)
        ).collect()
        == []
    )
    assert hard_negatives.mine_negatives(
        create_vectors_df(spark, [(1, [1.0], 0)]), F.lit(None)
    ).isEmpty()
