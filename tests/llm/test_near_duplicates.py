"""Tests that SimHash and embedding near-duplicate detection match all-pairs comparison."""

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.event_log import recorded_work
from tests.llm.corpus import (
    reference_components,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wattlas.llm import near_duplicates


def reference_simhash(text: str | None) -> int:
    lowered = "".join(
        char.lower() if "A" <= char <= "Z" else char for char in text or ""
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(n: int, varying_bits: int) -> np.ndarray:
    """Generate distinct fingerprints, half drawn from one cluster that varies in only a few bits."""
    rng = np.random.default_rng(0)
    flips = rng.integers(0, 2, (n // 2, varying_bits)) << rng.choice(
        64, varying_bits, replace=False
    )
    return np.unique(
        [*(flips.sum(axis=1) ^ -12345), *rng.integers(-(2**63), 2**63, n // 2)]
    )


def reference_close_pairs(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    unsigned = fingerprints.view(np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius, 1)
    )


def embeddings(spark, rows, element_type=pa.float32()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 6])
def test_bit_sliced_comparison_matches_popcount(radius):
    fingerprints = generate_clustered_fingerprints(700, 11)
    sizes = np.array([1, 63, 64, 130, 2, len(fingerprints) - 260])
    ends = np.repeat(np.cumsum(sizes), sizes)

    actual = near_duplicates.find_bit_sliced_pairs(fingerprints, ends, radius)

    expected = [
        (a, b) for a, b in reference_close_pairs(fingerprints, radius) if b < ends[a]
    ]
    assert sorted(zip(*actual)) == expected


def test_bucket_can_span_batches():
    rows = pd.DataFrame({"mask": 1, "key": [0, 1, 1, 1], "node": [-1, 0, 0xFF00, 7]})

    edges = pd.concat(
        near_duplicates.link_buckets(iter([rows[:2], rows[2:3], rows[3:]]), 3)
    )

    assert edges.to_numpy().tolist() == [[0, 7]]


def test_oversized_buckets_are_split_without_losing_pairs(spark):
    fingerprints = generate_clustered_fingerprints(1200, 16)
    nodes = spark.createDataFrame(pa.table({"node": fingerprints}))

    bucketed = near_duplicates.assign_pigeonhole_buckets(
        nodes, radius=3, max_bucket=40
    ).collect()

    assert max(Counter((row.mask, row.key) for row in bucketed).values()) <= 40
    buckets = {node: set() for node in fingerprints}
    for row in bucketed:
        buckets[row.node].add((row.mask, row.key))
    pairs = fingerprints[reference_close_pairs(fingerprints, 3)]
    assert len(pairs) > 1000
    assert all(buckets[a] & buckets[b] for a, b in pairs)


def test_simhash_clusters_match_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    hashes = {row["doc_id"]: reference_simhash(row["text"]) for row in docs}
    adjacency = {
        a: {b for b in hashes if (hashes[a] ^ hashes[b]).bit_count() <= 3}
        for a in hashes
    }
    components = reference_components(adjacency)

    actual = near_duplicates.simhash_duplicates(spark, sample_dir).collect()

    expected = [
        (i, f"{hashes[i]:016x}", components[i], components[i] == i)
        for i in sorted(hashes)
    ]
    assert sorted(actual) == expected


def test_simhash_handles_edge_case_rows(spark):
    long_text = generate_text(1, 30_000)
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one  TWO",
        "É a\u00a0b c d",
        "a b c d",
        long_text,
    ]
    rows = [*enumerate(texts), (8, f"{long_text} x")]
    rows += [(None, "one"), (4, "one  TWO"), (9, "one two")]
    docs = with_conflicting_columns(documents(spark, rows))

    actual = near_duplicates.cluster_by_simhash(docs).collect()
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)

    components = [0, 0, 0, 3, 4, 5, 6, 7, 7, 3, 4, 4]
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == Counter(
        (doc_id, reference_simhash(text), component_id)
        for (doc_id, text), component_id in zip(rows, components)
    )
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("least_noise", [0.02, 0.3])
def test_embedding_clusters_match_brute_force_on_skewed_data(spark, least_noise):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((900, 32))
    noise = np.where(np.arange(300) < 240, least_noise, np.linspace(0.1, 0.5, 300))[
        :, None
    ]
    vectors[:300] = vectors[0] + noise * rng.standard_normal((300, 32))
    vectors[300:340] = vectors[7]
    for step in range(400, 430):
        vectors[step] = vectors[step - 1] + 0.35 * rng.standard_normal(32)
    vectors = vectors.astype(np.float32)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = {
        i: set(np.flatnonzero(row >= 0.9).tolist())
        for i, row in enumerate(unit @ unit.T)
    }
    components = reference_components(adjacency)

    df = embeddings(spark, enumerate(vectors))
    actual = near_duplicates.cluster_by_embedding(
        df, recall=1 - 1e-9, leaf_size=50
    ).collect()

    assert sorted(actual) == [
        (i, len(adjacency[i]) - 1, components[i], components[i] == i) for i in adjacency
    ]


def test_shuffle_volume_scales_near_linearly_with_cluster_size(spark, tmp_path):
    rows_shuffled = []
    for n in 1000, 4000:
        vectors = 1 + 0.001 * np.random.default_rng(3).standard_normal((n, 16))
        with recorded_work(spark, tmp_path / str(n)) as metrics:
            df = embeddings(spark, enumerate(vectors), pa.float64())
            actual = near_duplicates.cluster_by_embedding(df, leaf_size=20).collect()
        assert {row[1:3] for row in actual} == {(n - 1, 0)}
        rows_shuffled.append(sum(map(sum, metrics.rows_shuffled.values())))

    assert rows_shuffled[1] < 8 * rows_shuffled[0]


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    first, orthogonal = np.linalg.qr(rng.standard_normal((3000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosines = np.where(np.arange(3000) < 2000, 0.9001, 0.8999)[:, None]
    second = cosines * first + np.sqrt(1 - cosines**2) * orthogonal

    df = embeddings(spark, enumerate([*first, *second]), pa.float64())
    matched = (
        near_duplicates.cluster_by_embedding(df).where(F.col("n_links") > 0).collect()
    )

    assert all(row.component_id == row.vec_id % 3000 < 2000 for row in matched)
    assert len(matched) >= 0.99 * 4000


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_simhash_is_independent_of_chunk_boundaries(monkeypatch, shingle_words):
    texts = [
        b"",
        b" " * 40,
        b"One",
        b"one \t\n" + b" " * 40 + b"TWO",
        b"x" * 99 + b" y z",
    ]
    texts += [generate_text(seed, seed).encode() for seed in range(30)]
    expected = [near_duplicates.simhash(text, shingle_words) for text in texts]

    monkeypatch.setattr(
        near_duplicates, "TEXT_PART", re.compile(rb".{1,7}\S*", re.DOTALL)
    )

    assert [near_duplicates.simhash(text, shingle_words) for text in texts] == expected


def test_simhash_peak_memory_is_bounded_for_long_text():
    text = generate_text(0, 5000).encode() * 130

    tracemalloc.start()
    near_duplicates.simhash(text, 3)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak < len(text)


def generate_off_centre_vectors(n: int) -> np.ndarray:
    """Generate independent unit vectors with a mean pairwise cosine similarity of 0.7."""
    vectors = np.random.default_rng(4).standard_normal((n, 64)) * math.sqrt(0.3 / 64)
    vectors[:, 0] += math.sqrt(0.7)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_default_recall_on_off_centre_vectors_against_brute_force(spark):
    vectors = generate_off_centre_vectors(6000)
    orthogonal = np.random.default_rng(5).standard_normal((1000, 64))
    orthogonal -= np.vecdot(orthogonal, vectors[:1000])[:, None] * vectors[:1000]
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    vectors = np.vstack(
        [vectors, 0.9001 * vectors[:1000] + math.sqrt(1 - 0.9001**2) * orthogonal]
    )

    df = embeddings(spark, enumerate(vectors), pa.float64())
    actual = [
        row.n_links
        for row in sorted(near_duplicates.cluster_by_embedding(df).collect())
    ]

    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert expected.sum() >= 2000 and (actual <= expected).all()
    assert sum(actual) >= 0.99 * expected.sum()


def test_off_centre_vectors_are_split_evenly():
    vectors = generate_off_centre_vectors(40_000)
    packed = pa.array([vector.tobytes() for vector in vectors[:4096]])
    centres = near_duplicates.fit_centres(packed, "<f8", 0.9)
    _, depth, *_ = near_duplicates.choose_forest_shape(
        len(vectors), 0.9, 0.999, 512, 0.1
    )

    _, leaves = near_duplicates.RandomProjectionForest(
        "<f8", 4, depth, 0.1, 0, centres
    ).descend(vectors)

    _, sizes = np.unique(leaves, return_counts=True)
    assert sizes.max() < 5 * 512
    assert np.average(sizes, weights=sizes) < 1.5 * 512


def test_comparisons_of_off_centre_vectors_scale_subquadratically():
    comparison_counts = []
    for n in 10_000, 40_000:
        vectors = generate_off_centre_vectors(n)
        sample = pa.array([vector.tobytes() for vector in vectors[:4096]])
        forest = near_duplicates.build_forest(sample, "<f8", n, 0.9, 0.999, 512, 0.1, 0)
        leaves = [
            forest.descend(chunk)[1] for chunk in np.array_split(vectors, n // 2000)
        ]
        _, sizes = np.unique(np.concatenate(leaves), return_counts=True)
        comparison_counts.append((sizes * (sizes - 1)).sum())

    assert comparison_counts[1] < 8 * comparison_counts[0]


def test_grouping_leaves_by_branch_reduces_vector_replication():
    vectors = generate_off_centre_vectors(2000)
    packed = pa.array([vector.tobytes() for vector in vectors])
    forest = near_duplicates.build_forest(
        packed, "<f8", 80_000, 0.9, 0.999, 512, 0.1, 0
    )

    assignments = pa.Table.from_batches(
        forest.add_branches([pa.record_batch({"vector": packed})])
    )

    row_ids, leaf_ids = forest.descend(vectors)
    assignments = assignments["branches"].to_pylist()
    for row_id, branches in enumerate(assignments):
        assert sum(branches, []) == sorted(leaf_ids[row_ids == row_id])
        branch_ids = [
            {leaf_id >> forest.branch_bits for leaf_id in leaves} for leaves in branches
        ]
        assert sum(map(len, branch_ids)) == len(set.union(*branch_ids)) == len(branches)
    assert sum(map(len, assignments)) < len(leaf_ids) / 2.5


def test_trees_with_shared_upper_levels_find_pairs_at_threshold():
    rng = np.random.default_rng(6)
    first, orthogonal = np.linalg.qr(rng.standard_normal((4000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    second = 0.9 * first + math.sqrt(1 - 0.9**2) * orthogonal
    sample = pa.array([vector.tobytes() for vector in first])
    forest = near_duplicates.build_forest(sample, "<f8", 10**7, 0.9, 0.99, 512, 0.1, 0)

    leaf_assignments = [
        set(zip(*forest.descend(vectors))) for vectors in (first, second)
    ]

    assert forest.n_forks > 0
    assert (
        len({row for row, _ in leaf_assignments[0] & leaf_assignments[1]})
        >= 0.985 * 4000
    )


def test_handles_edge_case_embeddings(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    rows = [
        *enumerate(invalid * 2),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [2.0, 0.1]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [0.0, 1.0]), (23, [0.0, 1.0])]

    df = with_conflicting_columns(embeddings(spark, rows, pa.float64()))
    actual = near_duplicates.cluster_by_embedding(df).collect()

    expected = [(i, 0, i, True) for i in [*range(12), 22]] + [(23, 1, 23, True)] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    assert Counter(actual) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.cluster_by_simhash(documents(spark, [])).collect() == []
    assert near_duplicates.cluster_by_embedding(embeddings(spark, [])).collect() == []
