"""Tests for regex- and tagger-based PII detection. All names, addresses and numbers are fake."""

import hashlib
import itertools
import random
import re
import sys
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from wattlas.llm import personal_data

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
REFERENCE_TOKEN_PATTERN = r"\w+\s*|\S\s*|\s+"
REFERENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def generate_labelled_line(seed: int) -> tuple[str, list[tuple]]:
    rng = random.Random(seed)
    name = generate_text(seed + 1, 2, "pt").title()
    kind, title, value = rng.choice(
        [
            ("name", "Dr. ", name),
            ("address", "", f"{rng.randrange(1, 999)} {name} Street"),
            ("phone", "", f"555-{rng.randrange(100, 999)}-{rng.randrange(1000, 9999)}"),
            (None, "", name),
            (None, "", str(rng.randrange(3000))),
        ]
    )
    prefix = f"{generate_text(seed + 2, rng.randrange(1, 8), 'fr')} {title}"
    spans = [(kind, len(prefix), len(prefix + value))] if kind else []
    return f"{prefix}{value} {generate_text(seed + 3, rng.randrange(8))}", spans


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [generate_labelled_line(seed) for seed in range(600)]
    rows += [
        (None, None),
        ("", []),
        ("no spans", None),
        ("odd spans", [None, (None, 0, 3)]),
    ]
    return personal_data.train_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_viterbi_and_forward_backward_match_brute_force():
    tokens, bounds = personal_data.tokenise_lines(["a b\nc d e f g", "h", "i j k"])
    positions, _, steps = personal_data.pack_time_major(tokens, bounds)
    rng = np.random.default_rng(0)
    scores = rng.standard_normal((len(tokens), 3))
    transition = 2 * rng.standard_normal((3, 3))

    labels = personal_data.viterbi(scores[positions], transition, steps)
    marginals, transition_counts = personal_data.compute_expected_counts(
        scores[positions], transition, steps
    )

    expected_labels = []
    expected_marginals = np.zeros_like(scores)
    expected_counts = np.zeros((3, 3))
    for start, end in itertools.pairwise(bounds):
        token_indices = np.arange(start, end)
        paths = np.array(list(itertools.product(range(3), repeat=len(token_indices))))
        path_scores = scores[token_indices, paths].sum(axis=1)
        path_scores += transition[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        expected_labels += paths[path_scores.argmax()].tolist()
        path_probs = (np.exp(path_scores) / np.exp(path_scores).sum())[:, None]
        np.add.at(expected_marginals, (token_indices, paths), path_probs)
        np.add.at(expected_counts, (paths[:, :-1], paths[:, 1:]), path_probs)
    assert labels.tolist() == np.array(expected_labels)[positions].tolist()
    assert marginals == pytest.approx(expected_marginals[positions])
    assert transition_counts == pytest.approx(expected_counts)


@pytest.mark.parametrize("n_labels", [1, 3, 7])
def test_span_prefilter_has_no_false_negatives_with_random_weights(n_labels):
    rng = np.random.default_rng(n_labels)
    tokens, bounds = personal_data.tokenise_lines(
        ["a " * n for n in rng.integers(1, 12, 500)]
    )
    positions, _, steps = personal_data.pack_time_major(tokens, bounds)
    labels, n_pruned = np.empty(len(tokens), int), 0
    for _ in range(100):
        # Round to one decimal so that many paths tie and floating-point error breaks the ties.
        scores = rng.standard_normal((len(tokens), n_labels), np.float32).round(1)
        scores[:, 0] += rng.integers(6)
        scores += rng.choice([0, 100_000])
        transition = rng.standard_normal((n_labels, n_labels), np.float32).round(1)

        is_candidate = personal_data.may_contain_span(scores, transition, bounds)

        labels[positions] = personal_data.viterbi(scores[positions], transition, steps)
        assert not np.maximum.reduceat(labels, bounds[:-1])[~is_candidate].any()
        n_pruned += (~is_candidate).sum()
    assert n_pruned > 1000


def test_viterbi_runs_only_on_candidate_lines(tagger, monkeypatch):
    texts = [generate_labelled_line(seed)[0] for seed in range(1000, 1050)]
    texts += [
        "",
        " \n\n",
        *texts[:5],
        *(generate_text(seed, 100) for seed in range(200)),
    ]
    tokens, bounds = personal_data.tokenise_lines(texts)
    raw_features = personal_data.extract_token_features(tokens.dictionary)
    features = personal_data.encode_features(raw_features, tagger.features)
    positions, windows, steps = personal_data.pack_time_major(tokens, bounds)
    scores = personal_data.compute_emission_scores(tagger, features, windows)
    expected = personal_data.viterbi(scores, tagger.transition, steps)
    monkeypatch.setattr(
        personal_data, "viterbi", viterbi_spy := Mock(wraps=personal_data.viterbi)
    )

    assert any(personal_data.predict_spans(texts, tagger))

    assert len(viterbi_spy.call_args.args[0]) < len(tokens) / 4
    assert (
        personal_data.viterbi_decode(tagger, tokens, bounds)[positions].tolist()
        == expected.tolist()
    )


def test_tokenisation_matches_reference_regex_for_all_characters():
    rng = random.Random(0)
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    texts = ["", "a".join(characters), "", " ", "\n"]
    texts += [
        "".join(rng.choices("ab_9é.😀 \t\r\n\0\xa0", k=n % 9)) for n in range(3000)
    ]

    tokens, bounds = personal_data.tokenise_lines(texts)

    expected = [
        token
        for text in texts
        for token in re.findall(REFERENCE_TOKEN_PATTERN, f"{text}\n")
    ]
    assert tokens.dictionary_decode().to_pylist() == expected
    assert bounds.tolist() == [
        0,
        *(i for i, token in enumerate(expected, 1) if "\n" in token),
    ]


def test_skips_patterns_that_cannot_match(monkeypatch):
    patterns = {
        kind: Mock(wraps=pattern) for kind, pattern in personal_data.PATTERNS.items()
    }
    monkeypatch.setattr(personal_data, "PATTERNS", patterns)

    assert personal_data.find_pattern_spans("since 1999 at 192.0.2.1") == [
        ("ip", 14, 23)
    ]

    assert [kind for kind, pattern in patterns.items() if pattern.finditer.called] == [
        "ip",
        "card",
    ]


def test_linear_time_patterns_match_reference_patterns():
    rng = random.Random(0)
    fragments = [*"a@.._-+ (é", "1.", "25", "300", "0000", "4242", "+1", "b.c", "@x.y"]
    kind_counts = Counter()
    for _ in range(20_000):
        text = "".join(rng.choices(rng.sample(fragments, 6), k=14))
        expected = [
            (kind, *match.span())
            for kind, pattern in REFERENCE_PII_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if personal_data.is_valid(kind, match[0])
        ]
        assert personal_data.find_pattern_spans(text) == expected
        kind_counts.update(kind for kind, _, _ in expected)
    assert min(kind_counts[kind] for kind in REFERENCE_PII_PATTERNS) > 50


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("192.0.2.255 and 0000192.0.2.1", ["ip", "ip"]),
        ("192.0.2.256.1", []),
        ("4242 4242-4242 4242", ["card"]),
        ("4242424242424241, 0000000000000, 4242424242424242 0000", []),
        ("+1 (555) 010-000", ["phone"]),
        ("+1 555 01000, +1234567890123456", []),
    ],
)
def test_pattern_matches_are_validated(text, kinds):
    assert [kind for kind, _, _ in personal_data.find_pattern_spans(text)] == kinds


def test_tagger_detects_spans_in_held_out_lines(spark, tagger):
    held_out = [generate_labelled_line(seed) for seed in range(1000, 1400)]
    docs_df = documents(spark, [(i, text) for i, (text, _) in enumerate(held_out)])

    actual = personal_data.find_personal_data(docs_df, tagger).collect()

    exact_matches = [
        [span[:3] for span in row.spans] == held_out[row.doc_id][1] for row in actual
    ]
    assert np.mean(exact_matches) >= 0.97


def test_masks_edge_case_rows(spark, tagger):
    long_line = generate_text(1, 30_000)
    long_word = "a" * 200_000
    expected_by_text = {
        None: None,
        "": "",
        " \n\n": " \n\n",
        "😀 le Dr. Doas Raque ou\r\nou 555-010-0199 le": "😀 le Dr. <name> ou\r\nou <phone> le",
        "to 192.0.2.1@mail.example now": "to <email> now",
        f"{long_line} +1 555-010-0199": f"{long_line} <phone>",
        f"{long_word} @": f"{long_word} @",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in expected_by_text] * 2)
    )

    actual = personal_data.find_personal_data(docs_df, tagger).collect()

    assert Counter(row.masked for row in actual) == Counter(
        list(expected_by_text.values()) * 2
    )
    assert [("email", 3, 25, True), ("ip", 3, 12, True)] in [
        row.spans for row in actual
    ]


def test_detects_spans_much_longer_than_training_spans(spark, tagger):
    name = f"Wolfe{'schlegelsteinhausen' * 4} Berger{'dorffmeyerhuber' * 4}"
    docs_df = documents(spark, [(1, f"le Dr. {name} ou")])

    assert (
        personal_data.find_personal_data(docs_df, tagger).first().masked
        == "le Dr. <name> ou"
    )


def test_report_counts_and_digests_match_reference_patterns(spark, sample_dir, tagger):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")

    report_df = personal_data.summarise_spans(
        personal_data.find_personal_data(docs_df, tagger)
    )

    for doc, row in zip(
        sorted(docs_df.collect()), sorted(report_df.collect()), strict=True
    ):
        matches = [
            (k, m)
            for k, p in REFERENCE_PII_PATTERNS.items()
            for m in re.finditer(p, doc.text)
        ]
        matches.sort(key=lambda match: match[1].start())
        regex_spans = [
            f"{k}:{m.start()}:{m.end()}"
            for k, m in matches
            if personal_data.is_valid(k, m[0])
        ]
        counts = [
            sum(span.startswith(kind) for span in regex_spans)
            for kind in REFERENCE_PII_PATTERNS
        ]
        assert row[:6] == (
            doc.doc_id,
            *counts,
            hashlib.sha256(",".join(regex_spans).encode()).hexdigest(),
        )
        assert set(regex_spans) <= set(row.spans.split(","))


def test_detects_only_regex_matches_without_training_data(spark):
    untrained = personal_data.train_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
    docs_df = documents(spark, [(1, "Dr. Doas, doas@mail.example")])

    assert (
        personal_data.find_personal_data(docs_df, untrained).first().masked
        == "Dr. Doas, <email>"
    )
    assert (
        personal_data.find_personal_data(documents(spark, []), untrained).collect()
        == []
    )
