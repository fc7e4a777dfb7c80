"""Hierarchical language identification: predict a text's family, then the language within it.

Families are easy for almost any model to separate, while closely related languages differ in only
a few spellings. Each pair of languages in a family therefore gets its own linear support vector
machine (SVM), which can focus on those differences. Families are classified with the same
one-vs-one scheme. Features are the hashed byte trigram frequencies of all the letters in a text.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlas.llm.batches import bounded_batches, text_bytes

# ISO 639-1 codes by family. Unlisted languages share one fallback group.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps si tg ur",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}
FAMILY_BY_LANGUAGE = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}
OTHER_FAMILIES = "other"
ALL_FAMILIES = "all"
UNDETERMINED = "und"

FEATURE_BITS = 13
# Each pairwise classifier has 32 kB of weights, so this caps the model at 64 MB.
MAX_PAIRWISE_CLASSIFIERS = 2000

# Excerpt lengths in characters. Training data is augmented with excerpts to handle short texts.
EXCERPT_CHARS = [20, 50, 150]
EXAMPLE_SCHEMA = """
    lang string, lot double, rank int,
    examples array<struct<buckets: array<int>, values: array<float>>>
"""


@dataclass
class OneVsOneClassifier:
    """One-vs-one linear classifier over families, or over the languages of one family."""

    entrants: list[str]
    # One row per class pair, in ``combinations`` order; a positive margin favours the first class.
    weights: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted class and a confidence based on its minimum margin.

        The class with the most pairwise votes is chosen. Ties are broken by the largest minimum
        margin, then by the order of ``entrants``.
        """
        n_classes = len(self.entrants)
        first, second = np.triu_indices(n_classes, 1)
        margins = np.full((len(features), n_classes, n_classes), np.inf)
        margins[:, first, second] = features @ self.weights.T
        margins[:, second, first] = -margins[:, first, second]
        confidence = (1 + np.tanh(2 * margins.min(axis=2))) / 2
        preds = np.argmax((margins > 0).sum(axis=2) + confidence / 2, axis=1)
        return (
            np.array(self.entrants, object)[preds],
            confidence[np.arange(len(preds)), preds],
        )


def extract_trigram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative hashed trigram frequencies.

    Each feature vector has unit L2 norm or is all zeros.
    """
    byte_map = np.arange(256, dtype=np.uint32)
    byte_map[[byte for byte in range(128) if not chr(byte).isalpha()]] = ord(" ")
    data, offsets = text_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    symbols = np.pad(byte_map[data], (0, 2))
    trigrams = symbols[:-2] << 16 | symbols[1:-1] << 8 | symbols[2:]
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS)

    features = np.empty((len(texts), 1 << FEATURE_BITS), np.float32)
    for row, (start, end) in enumerate(
        zip(offsets, np.maximum(offsets[1:] - 2, offsets[:-1]))
    ):
        features[row] = np.bincount(buckets[start:end], minlength=features.shape[1])
    return np.sqrt(features / np.maximum(features.sum(axis=1, keepdims=True), 1))


def training_examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each text with sparse feature vectors for the full text and its centred excerpts."""
    for batch in batches:
        examples = []
        for text in batch.pop("text"):
            excerpts = [
                text[max(len(text) - size, 0) // 2 :][:size] for size in EXCERPT_CHARS
            ]
            vectors = extract_trigram_features(pa.array([text, *excerpts]))
            examples.append(
                [{"buckets": np.flatnonzero(v), "values": v[v > 0]} for v in vectors]
            )
        yield batch.assign(examples=examples)


def fit_svm(
    examples: pd.DataFrame, cost: float = 1.0, tolerance: float = 0.05
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss to the examples of one class pair.

    Uses dual coordinate descent (Hsieh et al., ICML 2008). The dual is strictly convex, so the
    loop always converges to within ``tolerance``.
    """
    examples = examples.sort_values(["sign", "lot", "excerpt"])
    vectors = [
        (buckets.astype(np.intp), sign * values.astype(np.float64))
        for buckets, values, sign in zip(
            examples["buckets"], examples["values"], examples["sign"]
        )
    ]
    weights = np.zeros(1 << FEATURE_BITS)
    duals = [0.0] * len(vectors)
    ridge = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    max_step = np.inf
    while max_step > tolerance:
        max_step = 0.0
        for idx in rng.permutation(len(vectors)).tolist():
            buckets, values = vectors[idx]
            gradient = weights[buckets] @ values - 1 + ridge * duals[idx]
            if step := max(-gradient / (1 + ridge), -duals[idx]):
                duals[idx] += step
                weights[buckets] += step * values
                max_step = max(max_step, abs(step))
    return weights.astype(np.float32)


def train_language_identifier(
    labelled_df: DataFrame, docs_per_class: int = 1000
) -> dict[str, OneVsOneClassifier]:
    """Train a family classifier and per-family language classifiers on ``text`` and ``lang``.

    Each pairwise classifier uses at most ``docs_per_class`` distinct full texts per class, sampled
    by hash; a family's quota is split among its languages. Each pair is trained as a separate task.
    Rows with a null language or no letters are dropped.
    """
    spark = labelled_df.sparkSession
    valid_df = (
        labelled_df.select("lang", "text")
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("lot", F.xxhash64("text") / 2.0**64 + 0.5)
    )
    doc_counts = dict(
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("lot"))
        .take(MAX_PAIRWISE_CLASSIFIERS + 1)
    )
    classes = defaultdict(list)
    for lang in sorted(doc_counts):
        classes[FAMILY_BY_LANGUAGE.get(lang, OTHER_FAMILIES)].append(lang)
    if not classes:
        return {}
    langs_by_family = dict(classes)
    classes[ALL_FAMILIES] = sorted(langs_by_family)

    class_pairs = [
        (group, *pair) for group in classes for pair in combinations(classes[group], 2)
    ]
    if len(class_pairs) > MAX_PAIRWISE_CLASSIFIERS:
        raise ValueError(
            "Too many languages have no family; add their codes to FAMILIES."
        )
    quotas = []
    for pair_id, (group, *pair) in enumerate(class_pairs):
        for sign, label in zip((1, -1), pair):
            langs = langs_by_family[label] if group == ALL_FAMILIES else [label]
            quotas += [
                (lang, pair_id, sign, max(docs_per_class // len(langs), 1))
                for lang in langs
            ]
    quotas = spark.createDataFrame(
        quotas, "lang string, contest int, sign int, quota int"
    )

    # Downsample each language by hash to about twice its quota before any shuffle.
    doc_count = F.map_from_arrays(
        F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
    )[F.col("lang")]
    fitted = (
        valid_df.where(F.col("lot") * doc_count <= 2 * docs_per_class)
        .select("lang", "lot", "text")
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .where(F.col("rank") <= docs_per_class)
        .mapInPandas(training_examples, EXAMPLE_SCHEMA)
        .join(F.broadcast(quotas), "lang")
        .where(F.col("rank") <= F.col("quota"))
        .select(
            "contest",
            "sign",
            "lot",
            F.posexplode("examples").alias("excerpt", "example"),
        )
        .select("contest", "sign", "lot", "excerpt", "example.*")
        .groupBy("contest")
        .applyInPandas(
            lambda key, pdf: pd.DataFrame({"contest": key, "weights": [fit_svm(pdf)]}),
            "contest int, weights array<float>",
        )
        .toArrow()
    )

    weights = np.zeros((len(class_pairs), 1 << FEATURE_BITS), np.float32)
    for pair_id, pair_weights in zip(fitted["contest"].to_pylist(), fitted["weights"]):
        weights[pair_id] = pair_weights.values
    return {
        group: OneVsOneClassifier(
            labels, weights[np.array([group == g for g, *_ in class_pairs], bool)]
        )
        for group, labels in classes.items()
    }


def identify_languages(
    docs: DataFrame, model: dict[str, OneVsOneClassifier]
) -> DataFrame:
    """Predict each document's language from its full ``text``, in one pass without a shuffle.

    Returns one row per input row: ``doc_id``, ``family``, ``lang_pred`` and ``score``, a confidence
    from 0 to 1 that increases with the margins of both stages. A text that is null or has no
    letters is labelled ``und`` with a score of 0, as is every text if the model is empty. Ties are
    broken by label order. Null ids and duplicate rows are preserved, other columns are ignored,
    and empty input produces empty output. A very long text needs about 20 bytes of memory per
    input byte.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Feature vectors are dense, so also cap the number of rows per batch.
        small_batches = (
            chunk for batch in batches for chunk in pa.table(batch).to_batches(256)
        )
        for batch in bounded_batches(small_batches):
            families, langs = np.full((2, len(batch)), UNDETERMINED, object)
            scores = np.zeros(len(batch))
            valid_idx = np.flatnonzero(batch["has_letter"].fill_null(False))
            if model:
                features = extract_trigram_features(batch["text"])
                families[valid_idx], scores[valid_idx] = model[ALL_FAMILIES].play(
                    features[valid_idx]
                )
                for family in set(families[valid_idx]):
                    family_mask = families == family
                    langs[family_mask], confidence = model[family].play(
                        features[family_mask]
                    )
                    scores[family_mask] *= confidence
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "family": families,
                    "lang_pred": langs,
                    "score": scores,
                }
            )

    has_letter = F.col("text").rlike(r"\p{L}").alias("has_letter")
    return docs.select(F.col("doc_id").cast("long"), "text", has_letter).mapInArrow(
        predict_batches, "doc_id long, family string, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of all of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_identifier(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "lang_pred",
        "score",
        "family",
    )
