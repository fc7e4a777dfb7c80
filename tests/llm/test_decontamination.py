"""Tests that retrieval pruning is lossless and verification rejects false positives."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from wattlas.llm import decontamination


@pytest.mark.parametrize("threshold", [800, 2048, 3500])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(decontamination, "POSTINGS_AT_A_TIME", 20_000)
    rng = np.random.default_rng(0)
    items = [rng.zipf(1.3, rng.integers(5, 60)) % 500 for _ in range(1100)]
    term_freq = np.array([np.bincount(item, minlength=500) for item in items])
    length = term_freq.sum(axis=1, keepdims=True)
    idf = np.log(1101 / ((term_freq > 0).sum(axis=0) + 0.5))
    bm25 = (
        idf
        * term_freq
        * 2.2
        / (term_freq + 1.2 * (0.25 + 0.75 * length / length.mean()))
    )
    impacts = np.ceil(4096 * bm25 / bm25.sum(axis=1, keepdims=True))
    noise = rng.zipf(1.3, (len(items), 60)) % 500
    passages = [np.unique([*noise[i], *item[: i % 60]]) for i, item in enumerate(items)]
    scores = np.array([impacts[:, passage].sum(axis=1) for passage in passages])

    offsets = np.append(0, np.cumsum(length))
    terms = np.concatenate(items) + 1
    term_idf = np.append(0, idf)
    index = decontamination.build_index(
        terms, offsets, term_idf, length.mean(), threshold
    )
    queries = np.array(
        [np.pad(passage + 1, (128 - len(passage), 0)) for passage in passages]
    )
    actual = list(decontamination.block_max_wand(index, queries, threshold))

    assert len(actual) > 300
    assert sorted(actual) == [
        (q, i, scores[q, i]) for q, i in np.argwhere(scores >= threshold)
    ]


def test_blocks_of_unrelated_items_are_almost_all_pruned():
    passages = [generate_text(seed, 128) for seed in range(500)]
    items = [generate_text(seed, 35) for seed in range(1000, 41_000)]
    passages[0] = f"{generate_text(0, 90)} {items[0]}"
    vocab, word_ids, offsets = decontamination.split_words(pa.array(passages + items))
    queries = [
        np.unique(words + 1) for words in np.split(word_ids, offsets[1:501])[:500]
    ]
    queries = np.array([np.pad(terms, (0, 128 - len(terms))) for terms in queries])

    for n_items in 1000, 40_000:
        terms = word_ids[offsets[500] : offsets[500 + n_items]] + 1
        idf = np.log(
            (35 * n_items + 1) / (np.bincount(terms, minlength=len(vocab) + 1) + 0.5)
        )
        index = decontamination.build_index(
            terms, 35 * np.arange(n_items + 1), idf, 35, 2048
        )
        candidates = np.vstack(
            list(decontamination.find_candidate_blocks(index, queries))
        ).tolist()

        assert [0, 0] in candidates
        assert (
            len(candidates)
            < 0.002 * len(queries) * n_items / decontamination.ENTRIES_PER_BLOCK
        )


def test_finds_all_verbatim_leaks_without_false_positives(spark, sample_dir):
    docs, items = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )

    actual = decontamination.benchmark_leaks(spark, sample_dir).collect()

    expected = [
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"].casefold() in doc["text"].casefold()
    ]
    assert expected
    assert sorted(row[:2] for row in actual) == sorted(expected)


@pytest.mark.parametrize(
    ("max_shard_words", "max_bytes"), [(500_000, 1 << 27), (150, 1)]
)
def test_finds_edited_and_edge_case_leaks(
    spark, monkeypatch, max_shard_words, max_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(decontamination, "MAX_SHARD_WORDS", max_shard_words)
    question = generate_text(1, 30, "de")
    answer = generate_text(2, 10, "de")
    long_item = generate_text(3, 300, "fr")
    items = [(1, question, answer), (1, question, answer), (2, long_item, None)]
    items += [(3, None, None), (4, "th er", ""), (None, "今天天气怎么样", "很好")]
    items = spark.createDataFrame(items, "item_id long, text string, reply string")
    edited = question.split()
    edited[10] = "changed"
    leaks = [
        (i, f"{generate_text(i, i)} {question} {answer} {generate_text(i + 1)}")
        for i in range(0, 140, 9)
    ]
    leaks += [
        (200, f"{question.upper().replace(' ', ',\n')}? A: {answer}"),
        (201, f"{' '.join(edited)} {generate_text(4, 20)} {answer}"),
        (202, f"{generate_text(5, 40_000)} {question}"),
        (None, f"{question} {answer}"),
    ]
    other_leaks = [
        (300, f"{generate_text(6)} {long_item}"),
        (301, "他问:今天天气怎么样?很好。"),
    ]
    reordered_text = " ".join(sorted(f"{question} {answer}".split()))
    clean_texts = [None, "", answer, reordered_text, generate_text(7, 900, "de")]
    docs = documents(
        spark, [*leaks, leaks[0], *other_leaks, *enumerate(clean_texts, 400)]
    )

    actual = decontamination.find_contamination(
        with_conflicting_columns(docs), items, "reply"
    ).collect()

    assert sorted((r.item_id, r.doc_id) for r in actual if not r.searched) == [
        (3, None),
        (4, None),
    ]
    actual = [row for row in actual if row.searched]
    expected = {(doc_id, 1) for doc_id, _ in leaks} | {(300, 2), (301, None)}
    assert {(row.doc_id, row.item_id) for row in actual} == expected
    assert len(actual) == len(expected)
    overlaps = {
        row.doc_id: (row.question_overlap, row.answer_overlap) for row in actual
    }
    assert [overlaps[i] for i in (200, 201, 202)] == [(1, 1), (29 / 30, 1), (1, 0)]


def test_excerpt_of_long_item_counts_as_contamination(spark):
    words = generate_text(3, 300, "fr").split()
    benchmark = spark.createDataFrame(
        [(1, " ".join(words))], "item_id long, text string"
    )
    leaked_parts = [words[:170], words[65:235], words[130:], words[120:180]]
    clean_parts = [words[:35], sorted(words[:60])]
    texts = [
        f"{generate_text(1)} {' '.join(part)} {generate_text(2)}"
        for part in leaked_parts + clean_parts
    ]

    clean_df = decontamination.drop_contaminated(
        documents(spark, list(enumerate(texts))), benchmark
    )

    assert sorted(row.doc_id for row in clean_df.collect()) == [4, 5]


@pytest.mark.parametrize("max_shard_words", [500_000, 5000])
def test_documents_are_scanned_once_for_large_benchmark(
    spark, monkeypatch, max_shard_words
):
    monkeypatch.setattr(decontamination, "MAX_SHARD_WORDS", max_shard_words)
    items = [(i, generate_text(i, 150, "fr")) for i in range(360)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, items)
    actual = decontamination.find_contamination(
        docs.mapInArrow(count_rows, docs.schema), benchmark
    )

    assert sorted(actual.drop("text_hash").collect()) == [
        (i, i, 1, 1, 1, True) for i, _ in items
    ]
    assert rows_read.value == len(items)


def test_empty_benchmark_drops_no_rows(spark):
    docs = documents(spark, [(1, generate_text(1)), (2, None)])
    benchmark = spark.createDataFrame([], "item_id long, text string")

    assert (
        sorted(decontamination.drop_contaminated(docs, benchmark).collect())
        == docs.collect()
    )
