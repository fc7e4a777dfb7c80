"""Tests for the distributed Kneser-Ney language model and the perplexity quality filter."""

import itertools
import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from wattlas.llm import perplexity


def reference_ngrams(text: str, order: int) -> list[bytes]:
    words = text.encode().split()
    masked_words = words[:1]
    bigram_positions = defaultdict(list)
    for position, bigram in enumerate(itertools.pairwise(words)):
        bigram_positions[bigram].append(position)
        positions = bigram_positions[bigram][-3:]
        is_periodic = (
            len(positions) == 3
            and positions[2] - positions[1] == positions[1] - positions[0]
        )
        masked_words.append(b"\xfe" if is_periodic else bigram[1])
    padded = b"\xff" * (order - 1) + b" ".join(masked_words) + b"\xff"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


class ReferenceKneserNey:
    """Recursive, dictionary-based reference for interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int):
        counts = Counter(
            g for text in texts for g in reference_ngrams(text, order) if g[-1] != 0xFE
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(count_freqs[k] for k in (1, 2, 3, 4)):
                y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimates = [
                    k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n][1:] = (
                    estimates if min(estimates) > 0 else [0.5, 1, 1.5]
                )
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += (
                    count if n > 2 and ngram[1] == 0xFF else 1
                )
            counts = lower_order_counts

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        backoff = self.probability(ngram[1:])
        if not counts:
            return backoff
        count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff) / sum(
            counts.values()
        )


@pytest.mark.parametrize(("order", "max_hot_grams"), [(5, 4_000_000), (3, 300)])
def test_perplexities_match_reference_model(spark, monkeypatch, order, max_hot_grams):
    monkeypatch.setattr(perplexity, "MAX_HOT_GRAMS", max_hot_grams)
    texts = [generate_text(seed, 40, "fr" if seed % 3 else "en") for seed in range(40)]
    texts += [
        "",
        "a",
        "x x",
        "x  x\nx x y",
        "语言 \0 $$$",
        " er ",
        "a b c " * 4,
        "a b " * 5,
    ]
    docs_df = documents(spark, list(enumerate(texts))).withColumns(
        {"doc_key": F.col("doc_id"), "learned": F.col("doc_id") % 2 == 1}
    )

    result_df = perplexity.compute_perplexities(
        docs_df, perplexity.train_model(docs_df, order), order
    )

    model = ReferenceKneserNey(texts[1::2], order)
    assert sum(
        model.probability(b"th" + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)
    losses = [
        [-math.log(model.probability(g)) for g in reference_ngrams(t, order)]
        for t in texts
    ]
    expected = [math.exp(sum(doc_losses) / len(doc_losses)) for doc_losses in losses]
    assert [row.perplexity for row in sorted(result_df.collect())] == pytest.approx(
        expected
    )


def test_quality_filter_agrees_with_held_out_labels(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    is_held_out = F.col("doc_id") % 2 == 0

    result_df = perplexity.evaluate_quality(docs_df, labels_df.filter(~is_held_out))

    held_out_df = result_df.join(labels_df.filter(is_held_out), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99
    assert keep_rates[0] <= 0.05


def test_uses_per_language_thresholds_and_handles_edge_case_rows(spark):
    rows = [
        (i, generate_text(i, lang=lang), lang)
        for i, lang in enumerate(["en", "de"] * 60)
    ]
    # Synthetic low-quality text: symbols, all caps and repeated words.
    low_quality = [
        generate_text(1).replace(" ", "$$$ "),
        generate_text(2).upper(),
        "ther " * 200,
        None,
        "",
        " \n",
    ]
    clean = [
        (None, generate_text(200), "en"),
        (300, generate_text(201), None),
        (301, generate_text(202, 40_000), "xx"),
    ]
    clean += [(302, generate_text(203), "en")] * 2 + [(200, generate_text(204), "en")]
    clean += [(i, generate_text(i, lang="es"), "es") for i in range(400, 410)]
    docs_df = with_conflicting_columns(
        documents(spark, rows + list(enumerate(low_quality, 200)) + clean)
    )
    labels = [(i, 1, None if i % 7 == 0 else 0) for i in range(120)]
    labels += [
        (0, 1, 0),
        (None, 1, 0),
        (200, 1, 0),
        (200, 0, 0),
        (201, None, 0),
        (202, 1, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    actual = perplexity.evaluate_quality(docs_df, labels).collect()

    kept_id_counts = Counter(row.doc_id for row in actual if row.kept)
    assert len(actual) == docs_df.count()
    assert kept_id_counts == Counter(row[0] for row in rows + clean)
    thresholds = {row.doc_id: row.max_perplexity for row in actual}
    assert len({thresholds[0], thresholds[1], thresholds[300]} - {None}) == 3
    assert {row.lang for row in actual if not row.judged} == {"xx", "es"}


def test_thresholds_and_filter_decisions_match_reference(spark):
    rng = random.Random(0)
    languages = ["en"] * 6 + ["de", "de", "fr", "und", None]
    rows = []
    for i in range(500):
        lang = rng.choice(languages)
        text = generate_text(
            i, rng.choice([1, 3, 10, 40, 150]), lang if lang in ("de", "fr") else "en"
        )
        # Uppercase every tenth text to simulate low-quality input.
        rows.append((i, text.upper() if i % 10 == 0 else text, lang))
    trusted_ids = {i for i, _, lang in rows if i % 10 and i % 3 and lang != "fr"}
    docs_df = documents(spark, rows)
    labels = [(i, 1, 0) for i in trusted_ids]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    actual = sorted(perplexity.evaluate_quality(docs_df, labels).collect())

    held_out_ids = {
        row.doc_id for row in actual if row.doc_key.text_hash % 5 == 0
    } & trusted_ids
    model = ReferenceKneserNey(
        [text for i, text, _ in rows if i in trusted_ids - held_out_ids], 5
    )

    def score_text(text: str) -> tuple[int, float]:
        losses = [
            -math.log(model.probability(ngram)) for ngram in reference_ngrams(text, 5)
        ]
        return min(len(losses).bit_length() - 1, 9), sum(losses) / len(losses)

    log_perplexities = defaultdict(list)
    for _, text, lang in (rows[i] for i in held_out_ids):
        second_half = text[len(text) // 2 :]
        excerpts = [
            second_half[: 2**power] for power in range(9) if 2**power < len(second_half)
        ]
        for sample in filter(str.strip, [text, *excerpts]):
            length_bucket, log_perplexity = score_text(sample)
            log_perplexities["all", length_bucket].append(round(log_perplexity, 3))
            log_perplexities[lang, length_bucket].append(round(log_perplexity, 3))
    for (_, text, lang), row in zip(rows, actual, strict=True):
        length_bucket, log_perplexity = score_text(text)
        lang_scores = (
            log_perplexities[lang, length_bucket] if lang in ("en", "de") else []
        )
        weighted_sum = len(lang_scores) * np.quantile(lang_scores or [0], 0.95)
        weighted_sum += 5 * np.quantile(log_perplexities["all", length_bucket], 0.95)
        threshold = (
            None
            if lang == "fr"
            else 2 * math.exp(weighted_sum / (len(lang_scores) + 5))
        )
        assert (row.perplexity, row.max_perplexity) == pytest.approx(
            (math.exp(log_perplexity), threshold)
        )
        assert (row.judged, row.kept) == (
            bool(threshold),
            not threshold or math.exp(log_perplexity) <= threshold,
        )


def test_perplexity_threshold_is_inclusive(spark, monkeypatch):
    def set_threshold_to_perplexity(scored_df, *_):
        return scored_df.withColumn("max_perplexity", F.col("perplexity"))

    monkeypatch.setattr(perplexity, "with_limits", set_threshold_to_perplexity)
    labels_df = spark.createDataFrame(
        [(1, 1, 0)], "doc_id long, quality int, toxic int"
    )

    assert (
        perplexity.evaluate_quality(documents(spark, [(1, "$$$")]), labels_df, order=1)
        .first()
        .kept
    )


def test_rejects_short_noise_repeated_phrases_and_symbols_in_unseen_language(
    spark, sample_dir
):
    # All low-quality text added here is synthetic.
    rng = random.Random(0)
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    high_quality_df = docs_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND lang = 'en' AND n_chars > 900"
    )
    words = high_quality_df.orderBy("doc_id").first().text.split()
    low_quality = [
        ("".join(rng.choices(string.punctuation, k=5)), "en") for _ in range(20)
    ]
    low_quality += [
        (" ".join(words[i : i + n] * 200), "en") for i in range(40) for n in (2, 7)
    ]
    for symbols in [string.punctuation, string.printable[:94]] * 20:
        low_quality.append(("".join(rng.choices(symbols, k=600)), "it"))
    clean = [(" ".join(words[i : i + 2]), "en") for i in range(40)]
    clean += [
        ("Привет, как дела? " + generate_text(i, 9, "pt"), "it") for i in range(5)
    ]
    extra_rows = [(-1 - i, *row) for i, row in enumerate(low_quality + clean)]

    actual = perplexity.evaluate_quality(
        docs_df.union(documents(spark, extra_rows)), labels_df
    ).collect()

    kept_flags = [row.kept for row in sorted(actual, reverse=True) if row.doc_id < 0]
    assert not any(kept_flags[: len(low_quality)])
    assert np.mean(kept_flags[len(low_quality) :]) >= 0.95


@pytest.mark.parametrize("n_docs", [19, 20])
def test_filtering_languages_without_trusted_text_ignores_document_count(spark, n_docs):
    rows = [(i, generate_text(i), "en") for i in range(120)]
    rows += [(200 + i, generate_text(i, lang="es"), "es") for i in range(n_docs)]
    # Synthetic low-quality text: all caps mixed with symbols.
    rows += [
        (300 + i, generate_text(i).upper().replace(" ", "$$$ "), "und")
        for i in range(n_docs)
    ]
    labels = [(i, 1, 0) for i in range(120)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    actual = perplexity.drop_low_quality(documents(spark, rows), labels).collect()

    assert Counter(row.lang for row in actual) == {"en": 120, "es": n_docs}


def test_drops_only_blank_documents_when_no_text_is_trusted(spark):
    docs_df = documents(spark, [(1, "$$$"), (2, None)])
    labels_df = spark.createDataFrame([], "doc_id long, quality int, toxic int")

    assert [
        row.doc_id for row in perplexity.drop_low_quality(docs_df, labels_df).collect()
    ] == [1]


def test_job_evaluates_every_document(spark, sample_dir):
    result_df = perplexity.perplexity_quality(spark, sample_dir)

    rows = result_df.collect()
    assert result_df.columns == [
        "doc_id",
        "lang",
        "perplexity",
        "max_perplexity",
        "judged",
        "kept",
    ]
    assert len(rows) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert all(
        row.judged and row.kept == (row.perplexity <= row.max_perplexity)
        for row in rows
    )
