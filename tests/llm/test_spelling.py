"""Tests that finite-state composition finds the same word pairs as brute-force comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from wattlas.llm import spelling


def first_difference(a: str, b: str) -> int:
    return next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )


def is_one_edit_apart(a: str, b: str) -> bool:
    i = first_difference(a, b)
    return a != b and (a[i + 1 :] in (b[i + 1 :], b[i:]) or a[i:] == b[i + 1 :])


def reference_variants(
    counts: Counter, min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    freqs = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in freqs if is_one_edit_apart(word, other)]
        for word in freqs
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-freqs[w], w), default=None)
        for word in freqs
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if form and freqs[form] >= 2 * freqs[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            w,
            forms.get(w),
            find_root(w),
            freqs[w],
            len(neighbours[w]),
            freqs.get(forms.get(w)),
        )
        for w in freqs
    )


def create_occurrences_df(spark, counts: Counter):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"))


def generate_words(
    seed: int, n_words: int, alphabet: str, max_length: int
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(n_words)
    ]


def test_acceptor_has_one_state_per_distinct_suffix_set():
    vocabularies = [
        sorted(set(generate_words(seed, 150, "abc", 6))) for seed in range(3)
    ]

    acceptor = spelling.build_minimal_acceptor(vocabularies)

    suffix_sets = {
        frozenset(other[i:] for other in words if other.startswith(word[:i]))
        for words in vocabularies
        for word in words
        for i in range(len(word) + 1)
    }
    assert len(acceptor.first_arc) - 1 == len(suffix_sets) + 1


@pytest.mark.parametrize("max_arcs", [1 << 18, 8])
def test_finds_each_one_edit_pair_exactly_once(monkeypatch, max_arcs):
    monkeypatch.setattr(spelling, "MAX_ARCS", max_arcs)
    vocab_a, vocab_b = (
        sorted(set(generate_words(seed, 300, "ab\0😀", 5))) for seed in (1, 2)
    )
    words = vocab_a + vocab_b

    acceptor = spelling.build_minimal_acceptor([vocab_a, vocab_b])
    paths = np.hstack(
        list(spelling.find_one_edit_pairs(acceptor, np.array([0, len(vocab_a)])))
    )

    actual = [
        (*sorted([words[a], words[b]]), edit_position)
        for a, b, edit_position in paths.T
    ]
    pairs = [*itertools.combinations(vocab_a, 2), *itertools.combinations(vocab_b, 2)]
    assert len(actual) > 500
    assert sorted(actual) == sorted(
        (*p, first_difference(*p)) for p in pairs if is_one_edit_apart(*p)
    )


@pytest.mark.parametrize("max_partition_words", [50_000, 25])
def test_variant_groups_match_brute_force(spark, max_partition_words):
    rng = random.Random(3)
    words = generate_words(4, 700, "abé", 7)
    # A third of the words share a long prefix and a long suffix.
    words += [
        f"{'x' * 9}{infix}{'y' * 6}" for infix in generate_words(5, 350, "abxy", 4)
    ]
    counts = Counter({word: rng.choice([2, 3, 3, 6, 12, 25, 50]) for word in words})

    words_df = create_occurrences_df(spark, counts)
    actual = spelling.group_variants(
        words_df, 1, max_partition_words=max_partition_words
    ).collect()

    assert sorted(actual) == reference_variants(counts, min_length=1)
    assert any(row.form and row.form != row.root for row in actual)


def test_partitions_do_not_exceed_max_size(spark):
    words = {f"common{infix}ending" for infix in generate_words(6, 3000, "abcd", 7)}
    vocabulary_df = spark.createDataFrame(
        [(word, 3) for word in words], "word string, n long"
    )

    partitioned_df, _ = spelling.assign_word_partitions(vocabulary_df, 40)

    assert (
        max(Counter(row.partition for row in partitioned_df.collect()).values()) <= 40
    )


def test_handles_edge_case_documents_ties_and_transitive_variants(spark):
    long_word = "ab" * 1500
    chain = " ".join(" ".join(["chain" + "s" * i] * 3 * 2**i) for i in range(6))
    texts = [
        None,
        "",
        "1 2",
        generate_text(1, 20_000)[:3000],
        chain,
        "HOUSE house-House ÉCOLE×",
    ]
    texts += [
        "mouse louse " * 6,
        f"{long_word} {long_word}c {long_word}c",
        "ÉCOLE×" + " four" * 9,
    ]
    texts += texts[-2:] * 2
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )

    actual = spelling.group_variants(
        with_conflicting_columns(spelling.extract_document_words(docs_df))
    ).collect()

    normalised_text = " ".join(texts[2:]).replace("-", " ").lower().replace("é", "É")
    assert sorted(actual) == reference_variants(Counter(normalised_text.split()))
    rows_by_word = {row.word: row for row in actual}
    assert rows_by_word["house"][1:] == ("louse", "louse", 3, 2, 6)
    assert rows_by_word["chain"].root == "chainsssss"
    assert rows_by_word[long_word].form == f"{long_word}c"


def test_empty_or_null_input_returns_no_rows(spark):
    assert (
        spelling.group_variants(
            spelling.extract_document_words(documents(spark, []))
        ).collect()
        == []
    )
    assert (
        spelling.group_variants(
            create_occurrences_df(spark, Counter({None: 5}))
        ).collect()
        == []
    )
