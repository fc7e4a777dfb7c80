"""Mine hard negatives for contrastive training: other-label rows that score just below a positive.

Each scored pair is encoded as a composite key of anchor, descending score and id. A secondary sort
partitions the keys by anchor and orders them in one shuffle. Each partition is then streamed: a
positive opens a score window, and the negatives that fall within it are emitted. Only an anchor's
open windows are held in memory, never its rows.

Anchors are scored against all rows in tiles of bounded size. Each tile emits only its local top-k
pairs. The global top-k is a subset of these, so the result is exact.
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wattlas.llm.batches import text_bytes
from wattlas.sources.storage import ensure_checkpoint_dir

# Keys sort bytewise: by anchor, by descending score, positives before negatives, then by id.
SORT_KEY_FORMAT = ">QQ?Q"
SIGN_BIT = 1 << 63
ANCHOR_BYTES = 8

# Squared-norm thresholds. At or above the first, scores may overflow a long and need
# arbitrary-precision integers. Below the second, double arithmetic is exact.
OVERSIZE_THRESHOLD = 2.0**62
EXACT_DOUBLE_LIMIT = 2.0**52

# Target number of scores a task holds in memory at once, and of keys sorted per partition.
SCORES_PER_BATCH = 1 << 21
KEYS_PER_PARTITION = 500_000

POSITIVE_SCHEMA = pa.schema(dict.fromkeys(["vec_id", "id", "score"], pa.int64()))
RESULT_SCHEMA = """
    anchor_id long, positive_id long, rank int, negative_id long,
    positive_score long, negative_score long
"""


def pack_key(anchor_id: int, score: int, is_negative: bool, row_id: int) -> bytes:
    """Encode a scored pair as a binary key whose byte order matches the secondary sort order."""
    return struct.pack(
        SORT_KEY_FORMAT,
        anchor_id + SIGN_BIT,
        SIGN_BIT - 1 - score,
        is_negative,
        row_id + SIGN_BIT,
    )


def unpack_key(key: bytes) -> tuple[int, int, bool, int]:
    """Decode a sort key into ``(anchor_id, score, is_negative, row_id)``."""
    anchor, inverted_score, is_negative, row = struct.unpack(SORT_KEY_FORMAT, key)
    return anchor - SIGN_BIT, SIGN_BIT - 1 - inverted_score, is_negative, row - SIGN_BIT


@dataclass
class PendingPositive:
    """A positive whose negatives are still being collected."""

    positive_id: int
    positive_score: int
    lowest: int
    highest: int
    n_taken: int = 0


@dataclass
class HardNegativeMiner:
    """Selects positives and hard negatives using the configured counts and score range."""

    n_positives: int
    n_negatives: int
    percent_range: tuple[int, int]

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive lower and upper score bounds for a positive's negatives."""
        low, high = self.percent_range
        return -(-low * positive_score // 100), high * positive_score // 100

    def best_positives(self, anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return each anchor's top-scoring same-label rows in one tile, excluding itself."""
        records = []
        for anchor, ids, scores, same_label in score_tile(anchors, candidates):
            eligible = same_label & (ids != anchor["vec_id"])
            for idx in select_top_rows(scores, eligible, self.n_positives):
                records.append(
                    {"vec_id": anchor["vec_id"], "id": ids[idx], "score": scores[idx]}
                )
        return pa.Table.from_pylist(records, POSITIVE_SCHEMA)

    def pair_keys(self, anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        """Build sort keys for a tile's ``positives`` and every positive's top negatives in it."""
        keys = []
        for anchor, ids, scores, same_label in score_tile(anchors, candidates):
            pairs = set()
            for positive in anchor["positives"]:
                positive_idx = np.searchsorted(ids, positive["id"])
                if positive["id"] in ids[positive_idx : positive_idx + 1]:
                    pairs.add((positive["score"], False, positive["id"]))
                min_score, max_score = self.window(positive["score"])
                eligible = ~same_label & (scores >= min_score) & (scores <= max_score)
                for idx in select_top_rows(scores, eligible, self.n_negatives):
                    pairs.add((int(scores[idx]), True, int(ids[idx])))
            keys += [pack_key(anchor["vec_id"], *pair) for pair in pairs]
        return pa.table({"key": pa.array(keys, pa.binary())})

    def emit_negatives(self, keys: Iterable[bytes]) -> Iterator[tuple]:
        """Yield ranked negatives for each positive from a stream of sorted keys.

        A window closes once it has ``n_negatives`` or scores drop below its lower bound.
        """
        for anchor_id, pairs in groupby(
            map(unpack_key, keys), key=lambda pair: pair[0]
        ):
            windows = []
            for _, score, is_negative, row_id in pairs:
                windows = [
                    w
                    for w in windows
                    if w.n_taken < self.n_negatives and score >= w.lowest
                ]
                if not is_negative:
                    windows.append(PendingPositive(row_id, score, *self.window(score)))
                    continue
                for w in windows:
                    if score <= w.highest:
                        w.n_taken += 1
                        yield anchor_id, w.positive_id, w.n_taken, row_id, w.positive_score, score


def select_top_rows(scores: np.ndarray, eligible: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the top ``n`` eligible scores, breaking ties by lowest index."""
    indices = np.flatnonzero(eligible)
    if len(indices) > n:
        indices = indices[scores[indices] >= np.partition(scores[indices], -n)[-n]]
    return indices[np.argsort(-scores[indices], kind="stable")[:n]]


def unpack_vectors(rows: pa.Table, n_components: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode equal-length vectors into an integer-valued float64 matrix and an oversize mask."""
    matrix = np.empty((len(rows), n_components))
    is_oversize = rows["squared_norm"].to_numpy() >= OVERSIZE_THRESHOLD
    for dtype, mask in ("<i4", ~is_oversize), ("<f8", is_oversize):
        data, _ = text_bytes(rows["vector"].filter(mask).combine_chunks())
        matrix[mask] = data.view(dtype).reshape(mask.sum(), n_components)
    return matrix, is_oversize


def compute_exact_scores(
    anchors: pa.Table, candidates: pa.Table, n_components: int
) -> Iterator[tuple]:
    """Yield each anchor's scores against all candidates and an indexer for those that fit a long.

    Only pairs with an oversize vector fall back to Python integer arithmetic, so one corrupt row
    does not slow down its whole tile.
    """
    left, left_oversize = unpack_vectors(anchors, n_components)
    right, right_oversize = unpack_vectors(candidates, n_components)
    norms = np.concatenate(
        [table["squared_norm"].to_numpy() for table in (anchors, candidates)]
    )
    use_doubles = (
        norms.max(where=norms < OVERSIZE_THRESHOLD, initial=0) < EXACT_DOUBLE_LIMIT
    )
    dtype = np.float64 if use_doubles else np.int64
    fast_left = np.where(left_oversize[:, None], 0, left).astype(dtype, copy=False)
    fast_right = np.where(right_oversize, 0, right.T).astype(dtype, copy=False)

    to_bigint = np.frompyfunc(int, 1, 1)
    batch_size = max(SCORES_PER_BATCH // len(candidates), 1)
    for start in range(0, len(anchors), batch_size):
        batch_scores = (fast_left[start : start + batch_size] @ fast_right).astype(
            np.int64
        )
        for anchor_idx, scores in enumerate(batch_scores, start):
            fits_long = slice(None)
            needs_bigint = right_oversize | left_oversize[anchor_idx]
            if needs_bigint.any():
                exact = to_bigint(right[needs_bigint]) @ to_bigint(left[anchor_idx])
                fits_long = ~needs_bigint
                fits_long[needs_bigint] = (exact >= -SIGN_BIT) & (exact < SIGN_BIT)
                scores[needs_bigint] = np.where(fits_long[needs_bigint], exact, 0)
            yield scores, fits_long


def score_tile(anchors: pa.Table, candidates: pa.Table) -> Iterator[tuple]:
    """Yield each anchor in a tile with sorted candidate ids, their scores and a same-label mask."""
    for n_components in pc.unique(anchors["n_components"]).to_pylist():
        same_dim = pc.field("n_components") == n_components
        queries = anchors.filter(same_dim)
        targets = candidates.filter(same_dim).sort_by("vec_id")
        if not len(targets):
            continue
        ids = targets["vec_id"].to_numpy()
        labels = targets["label"].combine_chunks().dictionary_encode()
        code_by_label = {
            label: code for code, label in enumerate(labels.dictionary.to_pylist())
        }
        codes = labels.indices.to_numpy()
        scored = compute_exact_scores(queries, targets, n_components)
        for anchor, (scores, fits_long) in zip(
            queries.drop_columns("vector").to_pylist(), scored
        ):
            yield anchor, ids[fits_long], scores[fits_long], codes[
                fits_long
            ] == code_by_label.get(anchor["label"], -1)


def quantise(vectors: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    """Quantise embeddings to packed integer values, drop invalid rows and deduplicate by id."""

    @F.pandas_udf("vector binary, n_components int, squared_norm double")
    def pack_embeddings(embeddings: pd.Series) -> pd.DataFrame:
        packed = []
        with np.errstate(over="ignore", invalid="ignore"):
            for embedding in embeddings:
                quantised = np.floor(scale * np.asarray(embedding, np.float64))
                use_int32 = (squared_norm := quantised @ quantised) < OVERSIZE_THRESHOLD
                vector = quantised.astype("<i4" if use_int32 else "<f8").tobytes()
                is_valid = use_int32 or np.isfinite(quantised).all()
                packed.append(
                    (vector if is_valid else None, len(quantised), squared_norm)
                )
        return pd.DataFrame(packed, columns=["vector", "n_components", "squared_norm"])

    packed_df = vectors.dropna(subset=["vec_id", "label", "embedding"]).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
        F.inline(F.array(pack_embeddings("embedding"))),
    )
    row_struct = F.struct(
        "label", "vector", "n_components", "squared_norm", "is_anchor"
    )
    return (
        packed_df.dropna(subset="vector")
        .groupBy("vec_id")
        .agg(F.max(row_struct).alias("row"))
        .select("vec_id", "row.*")
    )


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: float = 256,
    tile_bytes: int = 16 << 20,
) -> DataFrame:
    """Find hard negatives for the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Anchors are the rows where ``is_anchor`` is true. Each component x is quantised to
    ``floor(scale * x)``, and a row's score is its inner product with the anchor. Rows are ranked by
    descending score, then ascending id. An anchor's positives are the top ``n_positives`` other
    rows with the same label. Each positive gets the top ``n_negatives`` rows with a different label
    that score within ``percent_range`` (inclusive) of its score: close enough to be hard, but not
    so close as to be false negatives. A positive that scores below zero gets none. The output has
    one row per triplet: ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    A row is dropped if its id, label or vector is null, or a scaled component is null or not
    finite. Scores are exact regardless of component magnitude. A pair is skipped only if its score
    overflows a long or its vectors differ in length. Rows are deduplicated by id, keeping the one
    with the greatest label (compared as a string), then the greatest packed vector. Other columns
    are ignored, and empty input produces empty output.

    Every anchor is scored against every row twice, first for positives and then for negatives. Each
    tile holds about ``tile_bytes`` of rows and a quarter as many anchors. Nothing is broadcast.
    """
    if (
        not 0 <= percent_range[0] < percent_range[1] <= 100
        or min(n_positives, n_negatives) < 1
    ):
        raise ValueError(
            "Counts must be positive, and the range must ascend within 0 to 100."
        )
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    miner = HardNegativeMiner(n_positives, n_negatives, percent_range)
    candidates = quantise(vectors, is_anchor, scale).checkpoint()

    # Ids, labels and other fields add about 40 bytes of overhead per vector.
    row_bytes = F.length("vector") + 40
    n_anchors, total_bytes, anchor_bytes = candidates.agg(
        F.count_if("is_anchor"),
        F.sum(row_bytes),
        F.sum(F.when(F.col("is_anchor"), row_bytes)),
    ).first()
    n_blocks = {
        "anchor_block": math.ceil(4 * (anchor_bytes or 1) / tile_bytes),
        "row_block": math.ceil((total_bytes or 1) / tile_bytes),
    }

    def group_by_tile(df: DataFrame, hash_col: str, explode_col: str) -> GroupedData:
        block_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks[hash_col])).cast("int")
        all_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(n_blocks[explode_col] - 1))
        )
        return (
            df.withColumn(hash_col, block_id)
            .withColumn(explode_col, all_block_ids)
            .groupBy(*n_blocks)
        )

    # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
    anchors = candidates.where(F.col("is_anchor")).toDF(*candidates.columns)
    tiled_candidates = group_by_tile(candidates, "row_block", "anchor_block")
    rank_window = Window.partitionBy("vec_id").orderBy(F.desc("score"), "id")
    positives = (
        group_by_tile(anchors, "anchor_block", "row_block")
        .cogroup(tiled_candidates)
        .applyInArrow(
            lambda a, b: miner.best_positives(a, b), "vec_id long, id long, score long"
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where((F.col("place") <= n_positives) & (F.col("score") >= 0))
        .groupBy("vec_id")
        .agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    )
    keys = (
        group_by_tile(
            anchors.join(positives, "vec_id").checkpoint(), "anchor_block", "row_block"
        )
        .cogroup(tiled_candidates)
        .applyInArrow(lambda a, b: miner.pair_keys(a, b), "key binary")
    )

    max_keys = n_anchors * n_positives * (1 + n_negatives * n_blocks["row_block"])
    sorted_rdd = keys.rdd.map(
        lambda row: (bytes(row.key), None)
    ).repartitionAndSortWithinPartitions(
        max(
            math.ceil(max_keys / KEYS_PER_PARTITION),
            spark.sparkContext.defaultParallelism,
        ),
        partitionFunc=lambda key: zlib.crc32(key[:ANCHOR_BYTES]),
    )
    negatives = sorted_rdd.keys().mapPartitions(miner.emit_negatives)
    return spark.createDataFrame(negatives, RESULT_SCHEMA, verifySchema=False)
