"""Filter documents by their perplexity under a language model trained on trusted text.

The model is an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) over UTF-8
bytes, so it needs no vocabulary or script-specific tokeniser. Each n-gram is packed into a long,
most recent byte lowest, so a bit shift extracts its context and a bit mask its suffix.

The corpus is scored in two passes. The first counts n-grams and joins the count tables to compute
the cost of each distinct n-gram. The second sums the costs per document. Texts are shuffled only
for the label join in the first pass, and only if the labels are too large to broadcast.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlas.functions.skew import salted_join
from wattlas.llm.batches import bounded_batches, text_bytes
from wattlas.sources.storage import ensure_checkpoint_dir, new_work_dir

# Sentinel bytes that never occur in UTF-8. One pads and terminates a text. The other replaces words
# in repeated phrases: byte n-grams are too short to detect repetition and would score it as fluent.
BOUNDARY_BYTE = 0xFF
REPETITION_BYTE = 0xFE

# Bytes that are noise in any script: ASCII symbols, digits, controls and the repetition sentinel.
IS_NOISE_BYTE = np.array(
    [byte < 128 and not chr(byte).isalpha() for byte in range(256)]
)
IS_NOISE_BYTE[[ord(" "), REPETITION_BYTE]] = False, True

# Perplexity varies more for short texts, so lengths are bucketed by log2, capped at this value.
MAX_LENGTH_BUCKET = 9

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

# A hot n-gram has a relative frequency of at least 1 / MAX_HOT_GRAMS, so at most this many are hot.
MAX_HOT_GRAMS = 4_000_000

# ``lang`` values treated as unknown: empty, or ISO 639 "undetermined" and "no linguistic content".
UNKNOWN_LANGUAGE_CODES = ["", "und", "zxx"]


def flag_repeated_bigrams(words: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Flag each word that ends the third of three evenly spaced occurrences of a bigram."""
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    bigrams = codes[:-1] << 31 | codes[1:]
    positions = np.argsort(bigrams, kind="stable")
    first = positions[:-2]
    second = positions[1:-1]
    third = positions[2:]
    is_periodic = (third - second == second - first) & (
        bigrams[first] == bigrams[third]
    )
    flags = np.zeros(len(words), bool)
    flags[third[is_periodic & (text_indices[first] == text_indices[third + 1])] + 1] = (
        True
    )
    return flags


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and text terminator, and the n-gram count per text.

    Whitespace is collapsed to single spaces first.
    """
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.fill_null("")))
    words = split.flatten().cast(pa.binary())
    text_indices = split.value_parent_indices().to_numpy()
    words = pc.if_else(
        flag_repeated_bigrams(words, text_indices), bytes([REPETITION_BYTE]), words
    )
    data, offsets = text_bytes(
        pc.binary_join(pa.ListArray.from_arrays(split.offsets, words), b" ")
    )

    symbols = np.pad(np.insert(data, offsets[1:], BOUNDARY_BYTE), (7, 0))
    byte_windows = np.ndarray(len(symbols) - 7, ">i8", symbols, strides=(1,))
    ngrams = byte_windows & (256**order - 1)

    # The first n-grams of a text overlap the previous text. Replace those bytes with padding.
    lengths = np.diff(offsets) + 1
    starts = np.cumsum(lengths) - lengths
    for position in range(order - 1):
        ngrams[starts[lengths > position] + position] |= 256**order - 256 ** (
            position + 1
        )
    return ngrams, lengths


def count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per batch, over all texts and over the training texts only."""
    for batch in bounded_batches(batches):
        ngrams, lengths = extract_byte_ngrams(batch["text"], order)
        is_training = np.repeat(
            batch["learned"].to_numpy(zero_copy_only=False), lengths
        )
        # Sorting in place avoids two copies of the job's largest array.
        ngrams <<= 1
        ngrams |= is_training
        ngrams.sort()
        run_starts = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1]))
        packed_keys = ngrams[run_starts]
        counts = np.diff(run_starts, append=len(ngrams))
        yield pa.record_batch(
            {
                "gram": packed_keys >> 1,
                "in_corpus": counts,
                "count": counts * (packed_keys & 1),
            }
        )


def discount(counts: DataFrame) -> Column:
    """Estimate the three discounts of one order, and return the one that applies to ``count``."""
    count = F.col("count")
    n = counts.agg(*[F.count_if(count == k) for k in (1, 2, 3, 4)]).first()
    discounts = FALLBACK_DISCOUNTS
    if all(n):
        y = n[0] / (n[0] + 2 * n[1])
        estimates = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
        discounts = estimates if min(estimates) > 0 else discounts
    return (
        F.when(count == 1, discounts[0])
        .when(count == 2, discounts[1])
        .otherwise(discounts[2])
    )


def compute_kneser_ney_costs(ngrams: DataFrame, order: int) -> DataFrame:
    """Add ``cost``, the negative log probability of an n-gram's last byte given its context.

    ``ngrams`` holds distinct n-grams (``gram``) with their ``count`` in the training text, which
    is zero for those that only need scoring. Lower orders use continuation counts (the number of
    distinct preceding bytes), except at the start of a text, where no byte can precede.

    Each order is a separate table, partitioned by the joins. The join keys are the context and the
    suffix, each shared by at most 256 n-grams, so these joins cannot have hot keys.
    """
    gram, count = F.col("gram"), F.col("count")
    tables = {order: ngrams}
    for n in range(order - 1, 0, -1):
        is_text_start = F.lit(n > 1) & (
            F.shiftright(gram, 8 * (n - 1)).bitwiseAND(255) == BOUNDARY_BYTE
        )
        tables[n] = (
            tables[n + 1]
            .groupBy(gram.bitwiseAND(256**n - 1).alias("suffix"))
            .agg(
                F.sum(F.when(is_text_start, count).otherwise(F.least(count, F.lit(1))))
            )
            .toDF("gram", "count")
            .checkpoint()
        )

    lower_order = ngrams.sparkSession.range(1).select(
        F.col("id").alias("suffix"), F.lit(1 / 256)
    )
    for n in range(1, order + 1):
        table = tables[n].withColumns(
            {
                "context": F.shiftright(gram, 8),
                "suffix": gram.bitwiseAND(256 ** (n - 1) - 1),
                "discount": F.when(count > 0, discount(tables[n])).otherwise(0.0),
            }
        )
        contexts = (
            table.where(count > 0)
            .groupBy("context")
            .agg(F.sum(count).alias("total"), F.sum("discount").alias("spared"))
        )
        prob = (count - F.col("discount") + F.col("spared") * F.col("backoff")) / F.col(
            "total"
        )
        scored = (
            table.join(contexts, "context", "left")
            .join(lower_order.toDF("suffix", "backoff"), "suffix")
            .withColumn("probability", F.coalesce(prob, "backoff"))
        )
        lower_order = scored.select("gram", "probability")
    return scored.select(*ngrams.columns, (-F.log("probability")).alias("cost"))


def train_model(docs: DataFrame, order: int) -> DataFrame:
    """Train on the rows flagged ``learned``, and persist the ``cost`` of every n-gram in any row."""
    if not 1 <= order <= 7:
        raise ValueError(
            "The order must be from 1 to 7, since an n-gram is packed into a long."
        )
    spark = docs.sparkSession
    work_dir = new_work_dir(spark, "language-model")

    ends_in_repetition = F.col("gram").bitwiseAND(255) == REPETITION_BYTE
    ngrams = (
        docs.select("text", "learned")
        .mapInArrow(
            partial(count_grams, order=order), "gram long, in_corpus long, count long"
        )
        .groupBy("gram")
        .agg(F.sum("in_corpus").alias("in_corpus"), F.sum("count").alias("count"))
        .withColumn("count", F.when(ends_in_repetition, 0).otherwise(F.col("count")))
    )
    ngrams.write.parquet(f"{work_dir}/counts")
    ngrams = spark.read.schema(ngrams.schema).parquet(f"{work_dir}/counts")

    costs = compute_kneser_ney_costs(ngrams, order).drop("count")
    costs.write.parquet(f"{work_dir}/costs")
    return spark.read.schema(costs.schema).parquet(f"{work_dir}/costs")


def compute_perplexities(docs: DataFrame, costs: DataFrame, order: int) -> DataFrame:
    """Replace each row's ``text`` with its ``length``, ``perplexity`` and ``noise`` ratio.

    Hot n-grams would skew a join, so their costs are broadcast and summed map-side. All other
    n-grams are joined with the partitioned cost table.
    """
    spark = docs.sparkSession
    work_dir = new_work_dir(spark, "document-costs")
    corpus_size = costs.agg(F.sum("in_corpus")).first()[0] or 0
    is_hot = F.col("in_corpus") >= max(corpus_size / MAX_HOT_GRAMS, 2)
    hot = costs.where(is_hot).select("gram", "cost").toArrow()
    hot_lookup = spark.sparkContext.broadcast(
        (hot["gram"].to_numpy(), hot["cost"].to_numpy())
    )

    def score_hot_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_ngrams = pd.Index(hot_lookup.value[0])
        hot_costs = np.append(hot_lookup.value[1], 0.0)
        for batch in bounded_batches(batches, max_bytes=1 << 19):
            ngrams, lengths = extract_byte_ngrams(batch["text"], order)
            hot_indices = hot_ngrams.get_indexer(ngrams)
            rare = np.flatnonzero(hot_indices < 0)
            offsets = np.append(0, np.cumsum(lengths))
            metrics = {
                "length": lengths,
                "noise": np.add.reduceat(
                    IS_NOISE_BYTE[ngrams & 255], offsets[:-1], dtype=int
                )
                / lengths,
                "hot_cost": np.add.reduceat(hot_costs[hot_indices], offsets[:-1]),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare, offsets), ngrams[rare]
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols} | metrics
            )

    # Persist each row with a unique id, so that heavily duplicated rows do not become hot keys.
    passthrough_cols = docs.drop("text").columns
    metrics_ddl = "length long, noise double, hot_cost double, rare array<long>"
    partial_scores = docs.mapInArrow(
        score_hot_ngrams, f"{docs.drop('text').schema.toDDL()}, {metrics_ddl}"
    )
    partial_scores = partial_scores.withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    partial_scores.write.parquet(work_dir)
    partial_scores = spark.read.schema(partial_scores.schema).parquet(work_dir)

    rare_costs = (
        partial_scores.select("row_id", F.explode("rare").alias("gram"))
        .join(costs.where(~is_hot), "gram")
        .groupBy("row_id")
        .agg(F.sum("cost").alias("rare_cost"))
    )
    cost = F.col("hot_cost") + F.coalesce("rare_cost", F.lit(0.0))
    return partial_scores.join(rare_costs, "row_id", "left").select(
        *passthrough_cols,
        "length",
        "noise",
        F.exp(cost / F.col("length")).alias("perplexity"),
    )


def with_limits(
    scored: DataFrame, quantile: float, tolerance: float, prior_docs: float
) -> DataFrame:
    """Add the ``max_perplexity`` threshold, calibrated on ``held_out`` rows; null if none applies.

    The log-perplexity quantile of each language and length bucket is shrunk towards that bucket's
    quantile across all languages, with a prior weight of ``prior_docs`` texts. A bucket with no
    held-out text falls back to the nearest bucket, preferring the shorter on a tie.
    """
    length_bucket = F.least(F.length(F.bin("length")) - 1, F.lit(MAX_LENGTH_BUCKET))
    scored = scored.withColumn("length_class", length_bucket)
    held_out = scored.where(F.col("held_out") & F.col("perplexity").isNotNull())
    # An exact percentile buffers every distinct value. Rounding caps those at about ten thousand.
    log_quantile = F.percentile(F.round(F.log("perplexity"), 3), quantile).alias(
        "level"
    )
    by_bucket = dict(held_out.groupBy("length_class").agg(log_quantile).collect())
    if not by_bucket:
        return scored.withColumn("max_perplexity", F.lit(math.inf))
    nearest = [
        min(by_bucket, key=lambda b: (abs(b - bucket), b))
        for bucket in range(MAX_LENGTH_BUCKET + 1)
    ]
    prior = F.lit([by_bucket[bucket] for bucket in nearest])[F.col("length_class")]

    by_language = (
        held_out.dropna(subset="lang")
        .groupBy("lang", "length_class")
        .agg(F.struct(F.count("*").alias("n"), log_quantile).alias("own"))
        .groupBy("lang")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("length_class", "own"))).alias(
                "classes"
            )
        )
        .checkpoint()
    )
    has_language = ~F.lower(F.coalesce("lang", F.lit(""))).isin(UNKNOWN_LANGUAGE_CODES)
    stats = F.when(has_language, F.try_element_at("classes", "length_class"))
    shrunk = (stats["n"] * stats["level"] + prior_docs * prior) / (
        stats["n"] + prior_docs
    )
    has_threshold = ~has_language | F.col("classes").isNotNull()
    threshold = F.when(has_threshold, tolerance * F.exp(F.coalesce(shrunk, prior)))
    salt_cols = [F.spark_partition_id()]
    joined = salted_join(
        scored, by_language, ["lang"], salt_cols, "left", by_language.count()
    )
    return joined.withColumn("max_perplexity", threshold)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 5,
    quantile: float = 0.95,
    tolerance: float = 2.0,
    prior_docs: float = 5,
    max_noise: float = 0.25,
) -> DataFrame:
    """Flag documents whose perplexity is typical for trusted text of their language and length.

    A document is trusted if all its non-null ``labels`` (``doc_id``, ``quality``, ``toxic``) have
    quality 1 and are not toxic. The model is trained on 80% of the trusted texts. The rest are held
    out to calibrate the thresholds: ``tolerance`` times the ``quantile`` of their perplexities, per
    language and length bucket (see ``with_limits``). Few trusted texts are short, so the shorter
    buckets are augmented with excerpts from the middle of each held-out text. Documents themselves
    are always scored in full, and untrusted ones never affect a threshold.

    A language with no held-out text is treated as unseen, so its perplexity is uninformative. Its
    documents are not ``judged``, and are rejected only if more than ``max_noise`` of their bytes
    are symbols, digits or repetition sentinels. Documents tagged with one of
    ``UNKNOWN_LANGUAGE_CODES`` use the cross-language threshold. If there are no held-out documents,
    none is ``judged`` and only blank ones are rejected.

    Return one row per row of ``docs`` (``doc_id``, ``text``, ``lang``; other columns are ignored),
    with ``doc_id``, ``lang``, ``doc_key`` (the id and a hash of the text), ``perplexity``,
    ``max_perplexity``, ``judged`` and ``kept``. The threshold is inclusive. A null or blank text
    has no perplexity and is rejected. A null id is untrusted, a null language is unknown, duplicate
    rows get identical results, and empty input returns no rows. A very long text needs about 60
    bytes of memory per input byte.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    trusted = (
        labels.groupBy("doc_id")
        .agg(((F.min("quality") == 1) & ~F.max("toxic").eqNullSafe(1)).alias("trusted"))
        .where(F.col("trusted"))
        .checkpoint()
    )
    n_trusted = trusted.count()

    def flag_trusted(df: DataFrame) -> DataFrame:
        df = salted_join(
            df, trusted, ["doc_id"], [F.spark_partition_id()], "left", n_trusted
        )
        return df.withColumn(
            "trusted", F.col("trusted").isNotNull() & F.col("has_text")
        )

    keyed = docs.select(
        "doc_id",
        "lang",
        "text",
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_key"),
        F.col("text").rlike(r"\S").eqNullSafe(True).alias("has_text"),
        F.lit(False).alias("is_excerpt"),
    )
    # Assign folds by text hash, so that duplicates of held-out documents cannot leak into training.
    in_held_out_fold = F.pmod("doc_key.text_hash", F.lit(5)) == 0
    middle = F.substr(
        "text", F.shiftright(F.length("text"), 1) + 1, F.lit(2**MAX_LENGTH_BUCKET)
    )
    excerpts = (
        flag_trusted(keyed.where(in_held_out_fold).withColumn("text", middle))
        .where(F.col("trusted"))
        .withColumn(
            "n_chars",
            F.explode(F.lit([2**power for power in range(MAX_LENGTH_BUCKET)])),
        )
        .where(F.col("n_chars") < F.length("text"))
        .withColumns({"text": F.left("text", "n_chars"), "is_excerpt": F.lit(True)})
        .where(F.col("text").rlike(r"\S"))
        .select(*keyed.columns)
        .checkpoint()
    )

    corpus = flag_trusted(keyed).withColumn(
        "learned", F.col("trusted") & ~in_held_out_fold
    )
    scoring_only = excerpts.select("text", F.lit(False))
    costs = train_model(corpus.select("text", "learned").union(scoring_only), order)
    perplexity = F.col("perplexity")
    threshold = F.col("max_perplexity")
    scored = (
        compute_perplexities(keyed.union(excerpts), costs, order)
        .withColumn("perplexity", F.when(F.col("has_text"), perplexity))
        .checkpoint()
    )
    scored = flag_trusted(scored).withColumn(
        "held_out", F.col("trusted") & in_held_out_fold
    )

    passes_filter = F.coalesce(perplexity <= threshold, F.col("noise") <= max_noise)
    return (
        with_limits(scored, quantile, tolerance, prior_docs)
        .where(~F.col("is_excerpt"))
        .select(
            "doc_id",
            "lang",
            "doc_key",
            "perplexity",
            "max_perplexity",
            (threshold < math.inf).eqNullSafe(True).alias("judged"),
            (F.col("has_text") & passes_filter).alias("kept"),
        )
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with all their columns."""
    rejected = evaluate_quality(docs, labels).where(~F.col("kept"))
    rejected = (
        rejected.select(F.struct("doc_key.*", "lang").alias("key"))
        .distinct()
        .checkpoint()
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"), "lang")
    keyed = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    salt_cols = [F.spark_partition_id()]
    accepted = salted_join(
        keyed, rejected, ["key"], salt_cols, "left_anti", rejected.count()
    )
    return accepted.select("row.*")


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity, language-specific threshold and filter decision."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return evaluate_quality(docs, labels).drop("doc_key")
