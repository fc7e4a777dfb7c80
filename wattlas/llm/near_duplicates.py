"""Cluster near-duplicates: texts by SimHash, and embeddings by cosine similarity.

Both jobs follow the same steps. Exact duplicates collapse into one node, candidate nodes are
grouped into buckets of bounded size, and a task compares each bucket in NumPy. The task emits a
spanning forest instead of all matching pairs, and connected components turn these into clusters.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from wattlas.functions.graph import connected_components, label_local_components
from wattlas.functions.skew import salted_join
from wattlas.llm.batches import bounded_batches, concatenated_ranges, text_bytes
from wattlas.sources.storage import ensure_checkpoint_dir

SHINGLE_SEED = 42
ALL_LANES_MASK = np.uint64(2**64 - 1)
# Texts are fingerprinted in chunks of this many bytes, extended to the next word boundary.
TEXT_PART = re.compile(rb".{1,65536}\S*", re.DOTALL)

# Every node of every tree splits along one of this many random directions.
N_PROJECTIONS = 1024
# Lower bound on the vectors' distance from their centre, as a multiple of the maximum match
# distance. It keeps a group of near-duplicates in one leaf, however concentrated the data is.
MIN_RADIUS = 1.12
# Number of final tree levels handled within one task, which gets about twenty leaves of rows.
SHARED_TOP_DEPTH = 5
# Subtrees that share their upper levels reduce shuffling, but miss the same pairs, so more are
# needed. This caps the subtree count as a multiple of that of a forest without forks.
MAX_SHARED_TOP_OVERHEAD = 1.5
MAX_FORKS = 3

LINKS_SCHEMA = "node long, root long, n_links long"


def assign_class_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each linked ``node`` to the minimum ``first`` of its component, as ``class_first``."""
    members = (
        connected_components(edges)
        .join(nodes.select("node", "first"), "node")
        .checkpoint()
    )
    representatives = (
        members.groupBy("label").agg(F.min("first").alias("class_first")).checkpoint()
    )
    clusters = salted_join(
        members,
        representatives,
        ["label"],
        ["node"],
        lookup_rows=representatives.count(),
    )
    return clusters.select("node", "class_first")


def hash_shingles_to_bits(shingles: Iterable[Iterable[bytes]]) -> np.ndarray:
    """Return a matrix with one row per shingle, holding the 64 bits of its hash."""
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    return np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)


def simhash(text: bytes, shingle_words: int) -> int:
    """Return a text's signed 64-bit SimHash: the bits set in over half of its shingle hashes."""
    words, bit_counts, n_shingles = [], 0, 0
    for chunk in TEXT_PART.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        bits = hash_shingles_to_bits(
            zip(*(words[start:] for start in range(shingle_words)))
        )
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.int32)
        n_shingles = n_shingles + len(bits)
    if not n_shingles:
        bit_counts = hash_shingles_to_bits([words] if words else []).sum(axis=0)
    return np.packbits(bit_counts > n_shingles // 2).view(np.int64).item()


def assign_pigeonhole_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Bucket distinct fingerprints (``node``) so that any two within ``radius`` share a bucket.

    If 64 bits are split into ``radius + 1`` blocks, close fingerprints agree on a whole block
    (Manku, Jain and Das Sarma, WWW 2007). A bucket is a bit ``mask`` and the masked value, ``key``.
    The same argument applies to a bucket's remaining bits, so one that exceeds ``max_bucket`` is
    split recursively, and no pair is missed however large the corpus or a duplicate cluster is.
    """

    def refine_mask(mask: int) -> list[int]:
        free_bits = [bit for bit in np.int64(1) << np.arange(64) if not mask & bit]
        return [
            mask | int(block.sum()) for block in np.array_split(free_bits, radius + 1)
        ]

    spark = fingerprints.sparkSession
    bucket_cols = ["mask", "key"]
    key = F.col("node").bitwiseAND(F.col("mask")).alias("key")
    initial_masks = F.array(*[F.lit(mask).cast("long") for mask in refine_mask(0)])
    bucketed = fingerprints.select(
        "node", F.explode(initial_masks).alias("mask")
    ).select("*", key)
    completed = []
    while True:
        sizes = bucketed.groupBy(*bucket_cols).count()
        oversized = (
            sizes.where(F.col("count") > max_bucket).select(*bucket_cols).checkpoint()
        )
        # There are at most (radius + 1) ** depth masks, regardless of the row count.
        oversized_per_mask = dict(oversized.groupBy("mask").count().collect())
        if not oversized_per_mask:
            return reduce(DataFrame.unionByName, completed, bucketed)

        n_oversized = sum(oversized_per_mask.values())
        completed.append(
            salted_join(
                bucketed, oversized, bucket_cols, ["node"], "left_anti", n_oversized
            )
        )
        refined_masks = spark.createDataFrame(
            [(mask, refine_mask(mask)) for mask in oversized_per_mask],
            "mask long, finer array<long>",
        )
        to_split = oversized.join(F.broadcast(refined_masks), "mask")
        bucketed = (
            salted_join(
                bucketed, to_split, bucket_cols, ["node"], lookup_rows=n_oversized
            )
            .select("node", F.explode("finer").alias("mask"))
            .distinct()
            .select("*", key)
            .checkpoint()
        )


def find_bit_sliced_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs (i < j) of same-bucket fingerprints within Hamming distance ``radius``.

    The fingerprints are bit-sliced: word w of plane b holds bit b of the 64 fingerprints of
    block w, so one XOR compares a query bit with a whole block. The 64 distances are bit-sliced
    counters, initialised to overflow exactly when they exceed the radius. A block is pruned once
    all its lanes have overflowed, which takes about 24 planes for unrelated texts.
    """
    indices = np.arange(len(fingerprints))
    padded = np.pad(fingerprints, (0, -len(indices) % 64)).astype("<i8")
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    planes = np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")

    first_block = (indices + 1) // 64
    n_blocks = np.where(
        bucket_ends > indices + 1, (bucket_ends - 1) // 64 - first_block + 1, 0
    )
    query, block = np.repeat(indices, n_blocks), concatenated_ranges(
        first_block, n_blocks
    )

    # Exclude the query's own lane and all earlier lanes by marking them as overflowed.
    overflow = ((1 << np.maximum(query + 1 - 64 * block, 0)) - 1).astype(np.uint64)
    n_digits = max(radius.bit_length(), 1)
    initial_count = 2**n_digits - 1 - radius
    counter = np.zeros((n_digits, len(query)), np.uint64)
    counter[[digit for digit in range(n_digits) if initial_count >> digit & 1]] = (
        ALL_LANES_MASK
    )

    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[bit, block] ^ bits[query, bit] * ALL_LANES_MASK
            for bit in (plane, plane + 1)
        )
        # A carry-save adder takes two planes at once, and only its carry ripples upwards.
        half_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (counter[0] & half_sum)
        counter[0] ^= half_sum
        for digit in range(1, n_digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        overflow |= carry
        if plane % 8 == 6:
            active = overflow != ALL_LANES_MASK
            query, block, overflow, counter = (
                query[active],
                block[active],
                overflow[active],
                counter[:, active],
            )

    within_radius = np.unpackbits(
        (~overflow).astype("<u8").view(np.uint8), bitorder="little"
    )
    match_idx, lane = np.nonzero(within_radius.reshape(-1, 64))
    neighbour = 64 * block[match_idx] + lane
    in_bucket = neighbour < bucket_ends[query[match_idx]]
    return query[match_idx][in_bucket], neighbour[in_bucket]


def link_buckets(
    batches: Iterator[pd.DataFrame], radius: int
) -> Iterator[pd.DataFrame]:
    """Yield a spanning forest of each bucket's matching pairs. Rows must be sorted by bucket."""

    def build_edges(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows["node"].to_numpy()
        sizes = rows.groupby(["mask", "key"], sort=False).size().to_numpy()
        pairs = find_bit_sliced_pairs(nodes, np.repeat(np.cumsum(sizes), sizes), radius)
        roots = nodes[label_local_components(len(nodes), *pairs)]
        return pd.DataFrame({"a": roots, "b": nodes})[roots != nodes]

    # Buffer the last bucket of each batch, since it may continue in the next one.
    pending = None
    for batch in batches:
        rows = pd.concat([pending, batch])
        in_last = (rows["mask"] == rows["mask"].iat[-1]) & (
            rows["key"] == rows["key"].iat[-1]
        )
        pending = rows[in_last]
        if not in_last.all():
            yield build_edges(rows[~in_last])
    if pending is not None:
        yield build_edges(pending)


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_bucket: int = 2048
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``radius``.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text with fewer words than a
    shingle is one shingle. The search is exact; ``max_bucket`` only bounds the work per task.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the smallest id in the cluster)
    and ``kept`` (true for that document). Null and empty texts have fingerprint zero and are
    matched as usual. Null ids sort last in a cluster, and ``text_hash`` breaks ties between ids.
    Duplicate rows get identical results, and empty input returns no rows. A very long text is
    hashed in full, chunk by chunk, using a few megabytes of extra memory.
    """
    if max_bucket < 2**radius:
        raise ValueError(
            f"Buckets cannot be cut below {2**radius} fingerprints at this radius."
        )
    ensure_checkpoint_dir(docs.sparkSession)

    def fingerprint_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            hashes = [
                simhash(text or b"", shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "node", pa.array(hashes, pa.int64())
            )

    fingerprinted = (
        docs.select(
            F.col("doc_id").cast("long"),
            F.xxhash64("text"),
            F.col("text").cast("binary"),
        )
        .toDF("doc_id", "text_hash", "text")
        .mapInArrow(fingerprint_texts, "doc_id long, text_hash long, node long")
        .checkpoint()
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    nodes = (
        fingerprinted.groupBy("node")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .checkpoint()
    )
    edges = (
        assign_pigeonhole_buckets(nodes, radius, max_bucket)
        .repartition("mask", "key")
        .sortWithinPartitions("mask", "key", "node")
        .mapInPandas(partial(link_buckets, radius=radius), "a long, b long")
    )

    # Most documents are singleton clusters and need no lookup.
    duplicates = (
        nodes.join(assign_class_representatives(nodes, edges), "node", "left")
        .where((F.col("copies") > 1) | F.col("class_first").isNotNull())
        .select("node", F.coalesce("class_first", "first").alias("first"))
        .checkpoint()
    )
    representative = F.coalesce("first", sort_key)
    clustered = salted_join(
        fingerprinted, duplicates, ["node"], ["doc_id"], "left", duplicates.count()
    )
    return clustered.select(
        "doc_id",
        "text_hash",
        F.col("node").alias("fingerprint"),
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster, preserving all columns.

    Rows with the same id and text are deduplicated. All texts without words form one cluster.
    """
    # The lookup only needs dropped documents and kept documents that have exact duplicates.
    affected = (
        cluster_by_simhash(docs, shingle_words, radius)
        .groupBy(F.struct("doc_id", "text_hash").alias("key"), "kept")
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
        .checkpoint()
    )
    n_affected, n_duplicate_keys = affected.agg(
        F.count("*"), F.count_if("kept")
    ).first()

    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    keyed = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    deduplicated = salted_join(
        keyed, affected, ["key"], ["key"], "left_anti", n_affected
    )
    if n_duplicate_keys:
        duplicate_keys = affected.where(F.col("kept"))
        duplicates = salted_join(
            keyed, duplicate_keys, ["key"], ["key"], "left_semi", n_duplicate_keys
        )
        deduplicated = deduplicated.union(duplicates.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return cluster_by_simhash(docs).select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id", "kept"
    )


def choose_forest_shape(
    n_vectors: int, min_cosine: float, recall: float, leaf_size: int, spill: float
) -> tuple[int, int, int, int]:
    """Return the tree count, depth, subtree depth and fork levels needed to reach ``recall``.

    The projection of a unit vector on a Gaussian direction is standard normal for any data. So
    both the fraction of vectors that spill and the probability that a split separates a pair at
    ``min_cosine`` (one on each side of the overlap) can be computed in advance.
    """
    normal = NormalDist()
    depth = max(
        math.ceil(math.log(leaf_size / max(n_vectors, 1), normal.cdf(spill))), 2
    )

    noise_std = max(math.sqrt(1 - min_cosine**2), 0.01)
    step = 0.001
    p_separated = 2 * sum(
        normal.pdf(x) * normal.cdf((-spill - min_cosine * x) / noise_std) * step
        for x in np.arange(spill, 6, step)
    )
    subtree_depth = min(SHARED_TOP_DEPTH, depth - 2)

    def count_required_trees(n_forks: int) -> int:
        p_subtrees_miss = (1 - (1 - p_separated) ** subtree_depth) ** 2**n_forks
        tree_recall = (1 - p_separated) ** (depth - subtree_depth) * (
            1 - p_subtrees_miss
        )
        return math.ceil(math.log(1 - recall, max(1 - tree_recall, 1e-9)))

    feasible_forks = [
        n_forks
        for n_forks in range(MAX_FORKS + 1)
        if count_required_trees(n_forks) * 2**n_forks
        <= MAX_SHARED_TOP_OVERHEAD * count_required_trees(0)
    ]
    n_forks = min(feasible_forks, key=count_required_trees)
    return count_required_trees(n_forks), depth, subtree_depth, n_forks


def unpack_vectors(vectors: pa.Array, component_type: str) -> np.ndarray:
    """Stack equal-length packed vectors as doubles, scaled by powers of two to avoid overflow."""
    data, _ = text_bytes(vectors)
    matrix = data.view(component_type).astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def fit_centres(
    vectors: pa.Array, component_type: str, min_cosine: float
) -> dict[int, tuple[np.ndarray, float]]:
    """Return the centre of the packed vectors and their median distance to it, per dimensionality.

    Embeddings usually share a large mean component. Hyperplanes through the origin would leave
    nearly all of them on one side, while hyperplanes through the centre split them evenly.
    """
    min_radius = min(MIN_RADIUS * math.sqrt(2 - 2 * min_cosine) + 1e-6, 1)
    sizes = pc.binary_length(vectors).to_numpy()
    centres = {}
    for size in np.unique(sizes):
        matrix = unpack_vectors(vectors.filter(sizes == size), component_type)
        unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        # Shrink towards the origin so that a small sample does not produce a spurious mean.
        centre = unit.sum(axis=0) / (len(unit) + 32)
        radius = np.median(np.linalg.norm(unit - centre, axis=1))
        centres[unit.shape[1]] = centre, float(np.clip(radius, min_radius, 1))
    return centres


@dataclass
class RandomProjectionForest:
    """Random-projection trees for vectors packed with the NumPy dtype ``component_type``.

    A tree node splits at a hyperplane through the centre of the data, and a vector within ``spill``
    of it goes to both children. Node k has children 2k and 2k + 1, and its id determines its
    direction, so every task derives the same forest and only the ``centres`` have to be sent.

    The last ``crown_depth`` levels form the bottom subtrees. Above them are ``n_forks`` levels that
    send every vector to both children, so several independent subtrees share the upper levels. The
    leaves under one path through the upper levels form a *branch*, which receives each of its
    vectors only once.
    """

    component_type: str
    n_trees: int
    depth: int
    spill: float
    seed: int
    centres: dict[int, tuple[np.ndarray, float]]
    crown_depth: int = 0
    n_forks: int = 0

    @property
    def branch_bits(self) -> int:
        """The number of low bits in which the leaf ids of one branch differ."""
        return self.n_forks + self.crown_depth

    def descend(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row with every leaf it reaches. A leaf id's high bits hold the dimensionality.

        Vectors and directions are quantised to integers. Their dot products are then exact, so a
        vector follows the same path regardless of its batch.
        """
        n_dims = matrix.shape[1]
        directions = np.random.default_rng(self.seed).standard_normal(
            (n_dims + 1, N_PROJECTIONS)
        )
        centre, radius = self.centres.get(n_dims, (0, 1))
        centred = matrix / np.linalg.norm(matrix, axis=1, keepdims=True) - centre
        # Vectors near the centre would spill at every split, so an extra coordinate moves them
        # out to the typical radius.
        distances = np.linalg.norm(centred, axis=1, keepdims=True)
        extra_coord = np.sqrt(np.maximum(radius**2 - distances**2, 0))
        unit = np.hstack([centred, extra_coord]) / np.maximum(distances, radius)
        projections = np.rint(unit * 2**20) @ np.rint(directions * 2**10) / 2**30

        row_idx = np.repeat(np.arange(len(matrix)), self.n_trees)
        tree_node = np.tile(np.arange(self.n_trees, 2 * self.n_trees), len(matrix))
        upper_spills = [self.spill] * (self.depth - self.crown_depth)
        for spill in (
            upper_spills + [math.inf] * self.n_forks + [self.spill] * self.crown_depth
        ):
            margin = projections[row_idx, pd.util.hash_array(tree_node) % N_PROJECTIONS]
            left, right = margin <= spill, margin > -spill
            row_idx = np.concatenate([row_idx[left], row_idx[right]])
            tree_node = np.concatenate([2 * tree_node[left], 2 * tree_node[right] + 1])
        return row_idx, n_dims << 46 | tree_node

    def add_branches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add a ``branches`` column with the leaves each ``vector`` reaches, grouped by branch."""
        for batch in batches:
            sizes = pc.binary_length(batch["vector"]).to_numpy()
            for size in np.unique(sizes):
                for rows in pa.table(batch.filter(sizes == size)).to_batches(512):
                    row_idx, leaf_ids = self.descend(
                        unpack_vectors(rows["vector"], self.component_type)
                    )
                    order = np.lexsort([leaf_ids, row_idx])
                    group_keys = np.stack(
                        [row_idx[order], leaf_ids[order] >> self.branch_bits]
                    )
                    starts = np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0))
                    leaves = pa.ListArray.from_arrays(
                        np.append(starts, len(leaf_ids)), leaf_ids[order]
                    )
                    offsets = np.searchsorted(
                        group_keys[0, starts], np.arange(len(rows) + 1)
                    )
                    yield rows.append_column(
                        "branches", pa.ListArray.from_arrays(offsets, leaves)
                    )


def build_forest(
    sample: pa.Array,
    component_type: str,
    n_vectors: int,
    min_cosine: float,
    recall: float,
    leaf_size: int,
    spill: float,
    seed: int,
) -> RandomProjectionForest:
    """Build a forest centred on a sample of packed vectors and sized for ``n_vectors``."""
    centres = fit_centres(sample, component_type, min_cosine)
    # Centring widens the angle between a pair at the threshold, so adjust the cosine to match.
    radius = min((radius for _, radius in centres.values()), default=1)
    centred_cosine = 1 - (1 - min_cosine) / radius**2
    n_trees, depth, *subtree_params = choose_forest_shape(
        n_vectors, centred_cosine, recall, leaf_size, spill
    )
    return RandomProjectionForest(
        component_type, n_trees, depth, spill, seed, centres, *subtree_params
    )


def find_pivot_cliques(
    indexed: DataFrame,
    pivots: DataFrame,
    forest: RandomProjectionForest,
    min_cosine: float,
) -> DataFrame:
    """Map each node very close to the ``pivot`` of one of its leaves to that pivot, as ``clique``.

    By the triangle inequality, vectors within half the maximum match angle of one pivot all match
    each other. A very large group of near-duplicates therefore needs one comparison per member.
    """

    @F.arrow_udf("double")
    def cosine_similarity(vectors: pa.Array, pivot_vectors: pa.Array) -> pa.Array:
        sizes = pc.binary_length(vectors).to_numpy()
        cosines = np.empty(len(vectors))
        for size_mask in (sizes == size for size in np.unique(sizes)):
            a, b = (
                unpack_vectors(v.filter(size_mask), forest.component_type)
                for v in (vectors, pivot_vectors)
            )
            cosines[size_mask] = np.vecdot(a, b) / np.sqrt(
                np.vecdot(a, a) * np.vecdot(b, b)
            )
        return pa.array(cosines)

    members = indexed.select(
        "node", "vector", F.explode(F.flatten("branches")).alias("leaf")
    )
    candidates = salted_join(
        members, pivots, ["leaf"], ["node"], lookup_rows=pivots.count()
    )
    candidates = candidates.drop("leaf").distinct().checkpoint()
    pivot_lookup = indexed.select(
        F.col("node").alias("pivot"), F.col("vector").alias("centre")
    )
    return (
        salted_join(candidates, pivot_lookup, ["pivot"], ["node"])
        .where(
            cosine_similarity("vector", "centre")
            >= math.sqrt((1 + min_cosine) / 2) + 1e-9
        )
        .groupBy("node")
        .agg(F.min_by("pivot", F.xxhash64("pivot")).alias("clique"))
    )


def compare_tiles(
    leaf: int,
    low_tile: int,
    high_tile: int,
    members: pa.Table,
    forest: RandomProjectionForest,
    min_cosine: float,
) -> pa.Table:
    """Compare two tiles of a leaf (or one with itself); return matched nodes' roots and link counts.

    A pair usually shares many leaves. It is counted only in the first leaf that both vectors reach,
    so counts can be summed across leaves without materialising the pairs. Pairs within a clique
    are counted separately.
    """
    tile, nodes, copies, clique = (
        members[name].to_numpy() for name in ("tile", "node", "copies", "clique")
    )
    low = np.flatnonzero(tile == low_tile)
    high = np.flatnonzero(tile == high_tile)
    matrix = unpack_vectors(members["vector"].combine_chunks(), forest.component_type)
    norms = np.linalg.norm(matrix, axis=1)

    # A float32 prefilter with a wide tolerance prunes most vectors. Verify the rest in float64.
    unit = (matrix / norms[:, None]).astype(np.float32)
    is_candidate = unit[low] @ unit[high].T >= min_cosine - 0.001
    if low_tile == high_tile:
        np.fill_diagonal(is_candidate, False)
    low = low[is_candidate.any(axis=1)]
    high = high[is_candidate.any(axis=0)]
    is_match = (
        matrix[low] @ matrix[high].T / np.outer(norms[low], norms[high]) >= min_cosine
    )
    is_match &= clique[low, None] != clique[high]
    if low_tile == high_tile:
        is_match &= low[:, None] < high

    if is_match.any():
        vector_idx, leaf_ids = forest.descend(matrix[np.concatenate([low, high])])
        earlier_leaves, leaf_idx = np.unique(
            leaf_ids[leaf_ids < leaf], return_inverse=True
        )
        membership = np.zeros((len(low) + len(high), len(earlier_leaves)), bool)
        membership[vector_idx[leaf_ids < leaf], leaf_idx] = True
        membership = membership[:, membership.sum(axis=0) > 1].astype(np.float32)
        is_match &= membership[: len(low)] @ membership[len(low) :].T == 0

    row, col = np.nonzero(is_match)
    a, b = low[row], high[col]
    n_links = np.bincount(a, copies[b], len(nodes)) + np.bincount(
        b, copies[a], len(nodes)
    )
    roots = nodes[label_local_components(len(nodes), a, b)]
    links = pa.table(
        {"node": nodes, "root": roots, "n_links": n_links.astype(np.int64)}
    )
    return links.filter(n_links > 0)


def compare_branch(
    members: pa.Table, forest: RandomProjectionForest, min_cosine: float
) -> pa.Table:
    """Group the members of a branch by their ``leaves``, and compare each leaf as a single tile."""
    leaf_ids = pc.list_flatten(members["leaves"]).to_numpy()
    row_idx = np.repeat(
        np.arange(len(members)), pc.list_value_length(members["leaves"])
    )
    members = members.drop_columns("leaves").append_column(
        "tile", [np.zeros(len(members), int)]
    )
    members = members.combine_chunks()
    return pa.concat_tables(
        compare_tiles(
            leaf, 0, 0, members.take(row_idx[leaf_ids == leaf]), forest, min_cosine
        )
        for leaf in np.unique(leaf_ids)
    )


def find_links_in_branches(
    indexed: DataFrame,
    pivots: DataFrame,
    n_oversized: int,
    forest: RandomProjectionForest,
    min_cosine: float,
) -> DataFrame:
    """Find links branch by branch, skipping the oversized leaves listed in ``pivots``.

    A branch has a fixed number of leaves, each of bounded size, so it fits in one task.
    """
    oversized = pivots.groupBy(
        F.shiftright("leaf", forest.branch_bits).alias("branch")
    ).agg(F.collect_list("leaf").alias("crowded"))
    branch_members = indexed.select(
        "node", "copies", "clique", "vector", F.explode("branches").alias("leaves")
    ).withColumn("branch", F.shiftright(F.col("leaves")[0], forest.branch_bits))
    return (
        salted_join(
            branch_members, oversized, ["branch"], ["node"], "left", n_oversized
        )
        .withColumn("leaves", F.coalesce(F.array_except("leaves", "crowded"), "leaves"))
        .where(F.size("leaves") > 0)
        .drop("crowded")
        .groupBy("branch")
        .applyInArrow(
            lambda members: compare_branch(members, forest, min_cosine), LINKS_SCHEMA
        )
    )


def find_links_in_leaves(
    indexed: DataFrame,
    forest: RandomProjectionForest,
    min_cosine: float,
    tile_size: int,
) -> DataFrame:
    """Compare the vectors in each leaf; return rows of ``node``, ``root`` and partial ``n_links``.

    An oversized leaf is split into tiles, and each pair of tiles is a separate group. The leaf's
    *core*, the clique around its pivot, gets its own tiles, which need no comparison with each
    other, so a leaf that is all core is skipped. The pivot is the member with the lowest hash, so
    a group of near-duplicates has the same pivot in all trees.
    """
    leaves = F.explode(F.flatten("branches")).alias("leaf")
    pivots = (
        indexed.select("node", leaves)
        .groupBy("leaf")
        .agg(
            F.when(
                F.count("*") > tile_size, F.min_by("node", F.xxhash64("node"))
            ).alias("pivot")
        )
        .dropna()
        .checkpoint()
    )
    # A node outside all cliques gets a unique negative clique id.
    singleton_clique = -1 - F.col("node")
    if not (n_oversized := pivots.count()):
        indexed = indexed.withColumn("clique", singleton_clique)
        return find_links_in_branches(indexed, pivots, n_oversized, forest, min_cosine)

    cliques = find_pivot_cliques(indexed, pivots, forest, min_cosine).checkpoint()
    indexed = salted_join(indexed, cliques, ["node"], ["node"], "left", cliques.count())
    indexed = indexed.withColumn(
        "clique", F.coalesce("clique", singleton_clique)
    ).checkpoint()
    members = indexed.select("node", "copies", "clique", "vector", leaves)

    in_core = F.col("clique").eqNullSafe(F.col("pivot"))
    core_tiles = F.col("core_tiles")
    other_tiles = F.col("other_tiles")
    tile_counts = (
        salted_join(members, pivots, ["leaf"], ["node"], lookup_rows=n_oversized)
        .groupBy("leaf", "pivot")
        .agg(
            F.ceil(F.count_if(in_core) / tile_size).alias("core_tiles"),
            F.ceil(F.count_if(~in_core) / tile_size).alias("other_tiles"),
        )
        .where(other_tiles > 0)
    )
    core_tile, other_tile = (
        F.pmod(F.xxhash64("node"), n) for n in (core_tiles, other_tiles)
    )
    tile = F.when(in_core, other_tiles + core_tile).otherwise(other_tile)
    n_partners = other_tiles + F.when(in_core, 0).otherwise(core_tiles)
    tile_links = (
        salted_join(members, tile_counts, ["leaf"], ["node"], lookup_rows=n_oversized)
        .withColumn("tile", tile)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(
            F.least("tile", "partner").alias("low_tile"),
            F.greatest("tile", "partner").alias("high_tile"),
            "tile",
            *members.columns,
        )
        .groupBy("leaf", "low_tile", "high_tile")
        .applyInArrow(
            lambda key, tiles: compare_tiles(
                *[k.as_py() for k in key], tiles, forest, min_cosine
            ),
            LINKS_SCHEMA,
        )
    )

    clique_members = indexed.where(F.col("clique") >= 0)
    sizes = clique_members.groupBy("clique").agg(F.sum("copies").alias("size"))
    clique_links = salted_join(
        clique_members, sizes, ["clique"], ["node"], lookup_rows=n_oversized
    )
    return (
        find_links_in_branches(indexed, pivots, n_oversized, forest, min_cosine)
        .union(tile_links)
        .union(clique_links.select("node", "clique", F.col("size") - F.col("copies")))
    )


def cluster_by_embedding(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    leaf_size: int = 512,
    spill: float = 0.1,
    seed: int = 0,
    sample_size: int = 4096,
) -> DataFrame:
    """Cluster vectors with cosine similarity >= ``min_cosine``, using a random-projection forest.

    The forest is sized so that a pair exactly at the threshold is found with probability
    ``recall``, which is higher for closer pairs. Every link is verified in double precision. Leaves
    hold about ``leaf_size`` vectors, and larger ones are split without missing a pair. The centre
    of the splits is fitted on ``sample_size`` distinct vectors, sampled by hash; all are indexed.

    Returns one row per row of ``vectors`` (``vec_id``, ``embedding``; other columns are ignored):
    ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    smallest id in the connected component) and ``kept`` (true if that is the row's own id). Vectors
    that are null, empty or zero, or contain a null or non-finite value, never match; nor do vectors
    of different lengths. Duplicate rows match each other, a row with a null id is never kept, and
    empty input returns no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    is_float32 = vectors.schema["embedding"].dataType.elementType == FloatType()
    component_type = "<f4" if is_float32 else "<f8"

    # Each vector is sent to many branches, and Spark shuffles binary far faster than arrays.
    @F.pandas_udf("binary")
    def pack_valid_vectors(embeddings: pd.Series) -> pd.Series:
        arrays = (
            np.asarray([] if row is None else row, component_type) for row in embeddings
        )
        return pd.Series(
            v.tobytes() if v.any() and np.isfinite(v).all() else None for v in arrays
        )

    vec_id = F.col("vec_id").cast("long")
    vector = pack_valid_vectors("embedding").alias("vector")
    rows = (
        vectors.select(vec_id, vector)
        .withColumn("digest", F.sha2("vector", 256))
        .checkpoint()
    )
    nodes = (
        rows.dropna(subset="digest")
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )

    sample = (
        nodes.orderBy("digest").limit(sample_size).select("vector").toArrow()["vector"]
    )
    forest_params = min_cosine, recall, leaf_size, spill, seed
    forest = build_forest(
        sample.combine_chunks(), component_type, nodes.count(), *forest_params
    )
    schema = "node long, copies long, vector binary, branches array<array<long>>"
    indexed = nodes.select("node", "copies", "vector").mapInArrow(
        forest.add_branches, schema
    )
    indexed = indexed.checkpoint()
    links = find_links_in_leaves(
        indexed, forest, min_cosine, tile_size=2 * leaf_size
    ).checkpoint()

    edges = links.select(F.col("root").alias("a"), F.col("node").alias("b"))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    duplicates = (
        nodes.join(
            link_counts.join(assign_class_representatives(nodes, edges), "node"),
            "node",
            "left",
        )
        .select(
            "digest",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("class_first", "first").alias("first"),
        )
        .where(F.col("n_links") > 0)
        .checkpoint()
    )
    component_id = F.coalesce("first", "vec_id")
    return salted_join(
        rows, duplicates, ["digest"], ["vec_id"], "left", duplicates.count()
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and the smallest id in its cluster."""
    return cluster_by_embedding(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
