"""Tests for language identification, including accuracy on held-out texts."""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wattlas.llm import languages


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((200, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    signs = np.sign(points[:, 0] + 0.3 * rng.standard_normal(200))
    columns = {"sign": signs, "lot": range(200), "excerpt": 0, "values": list(points)}

    examples = pd.DataFrame(columns | {"buckets": [np.arange(5)] * 200})
    weights = languages.fit_svm(examples, tolerance=1e-7)[:5]

    hinge_losses = np.maximum(1 - signs * (points @ weights), 0)
    assert weights == pytest.approx(2 * (hinge_losses * signs) @ points, abs=1e-3)


def test_held_out_documents_are_identified(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")

    actual = (
        languages.document_languages(spark, sample_dir).join(docs, "doc_id").collect()
    )

    assert len(actual) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in actual
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert (
        np.mean([row.lang_pred == row.lang for row in actual if row.held_out]) >= 0.99
    )


def reference_identify_language(text: str, model: dict) -> tuple[str, str, float]:
    """Predict family, language and score by naive one-vs-one voting on hashed trigram counts."""
    data = bytes(
        b if b > 127 or chr(b).isalpha() else 32 for b in f" {text.lower()} ".encode()
    )
    trigrams = (
        int.from_bytes(data[start : start + 3]) for start in range(len(data) - 2)
    )
    counts = Counter(
        x * 0x9E3779B1 % 2**32 >> 32 - languages.FEATURE_BITS for x in trigrams
    )

    def predict(classifier: languages.OneVsOneClassifier) -> tuple[str, float]:
        margins = {name: [math.inf] for name in classifier.entrants}
        for (first, second), weights in zip(
            combinations(margins, 2), classifier.weights
        ):
            margin = sum(
                weights[b] * math.sqrt(n / (len(data) - 2)) for b, n in counts.items()
            )
            margins[first].append(margin)
            margins[second].append(-margin)
        predicted = max(
            margins, key=lambda x: (sum(m > 0 for m in margins[x]), min(margins[x]))
        )
        return predicted, (1 + math.tanh(2 * min(margins[predicted]))) / 2

    family, family_score = predict(model["all"])
    lang, lang_score = predict(model[family])
    return family, lang, family_score * lang_score


def test_predictions_match_reference_implementation(spark):
    langs = list(SYLLABLES) * 20
    training = [(i, generate_text(i, lang=lang), lang) for i, lang in enumerate(langs)]
    model = languages.train_language_identifier(documents(spark, training))
    texts = [
        f"{generate_text(500 + i, 1 + i % 9, lang).title()}, {i}!"
        for i, lang in enumerate(langs)
    ]
    texts += [
        f"{generate_text(i, 6, 'es')} {generate_text(i, 6, 'nl')}" for i in range(20)
    ]

    actual = languages.identify_languages(
        documents(spark, list(enumerate(texts))), model
    ).collect()

    assert len(actual) == len(texts)
    for doc_id, *prediction in actual:
        assert prediction == pytest.approx(
            reference_identify_language(texts[doc_id], model), abs=1e-4
        )


@pytest.mark.parametrize(
    ("margins", "winner"), [([0, 0, 0], "de"), ([1, -1, 1], "de"), ([1, -3, 2], "en")]
)
def test_vote_ties_are_broken_by_highest_min_margin_then_name(margins, winner):
    classifier = languages.OneVsOneClassifier(
        ["de", "en", "nl"], np.array(margins, float)[:, None]
    )

    assert classifier.play(np.ones((1, 1)))[0] == [winner]


def test_handles_similar_languages_and_edge_case_rows(spark):
    langs = list(SYLLABLES) * 60
    training = [(i, generate_text(i, lang=lang), lang) for i, lang in enumerate(langs)]
    training += [
        (0, None, "xx"),
        (0, "123", "yy"),
        (0, "words", None),
        (0, "这是中文", "zh"),
    ]
    model = languages.train_language_identifier(
        with_conflicting_columns(documents(spark, training)), 45
    )
    held_out = [
        (i, generate_text(1000 + i, 12, lang).upper(), None)
        for i, lang in enumerate(langs)
    ]
    mostly_dutch = f"{generate_text(1, 2000, 'es')} {generate_text(2, 40_000, 'nl')}"
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (3, "12 ?!"),
        (None, mostly_dutch),
        (4, "中文"),
    ]

    actual = languages.identify_languages(documents(spark, held_out), model).collect()
    actual_edge_cases = languages.identify_languages(
        with_conflicting_columns(documents(spark, edge_cases)), model
    )

    assert model["all"].entrants == ["germanic", "other", "romance"]
    assert model["romance"].entrants == ["es", "fr", "pt"]
    assert np.mean([row.lang_pred == langs[row.doc_id] for row in actual]) >= 0.98
    assert Counter(
        actual_edge_cases.select("doc_id", "lang_pred", F.col("score") > 0).collect()
    ) == {
        (1, "und", False): 1,
        (2, "und", False): 1,
        (3, "und", False): 2,
        (None, "nl", True): 1,
        (4, "zh", True): 1,
    }


@pytest.mark.parametrize(
    ("training", "expected"), [([], "und"), ([(1, "eau", "fr")], "fr")]
)
def test_handles_fewer_than_two_training_languages(spark, training, expected):
    model = languages.train_language_identifier(documents(spark, training))

    assert (
        languages.identify_languages(documents(spark, [(1, "a")]), model).first()[2]
        == expected
    )
    assert languages.identify_languages(documents(spark, []), model).collect() == []
