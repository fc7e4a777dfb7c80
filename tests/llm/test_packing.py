"""Tests that sequence packing includes every token exactly once with little padding."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from wattlas.llm import packing


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def reference_partition_loads(lengths: list[int], n_windows: int) -> list[int]:
    partitions = [[length] + [0] * (n_windows - 1) for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: max(loads) - min(loads))
        ascending, descending = sorted(partitions.pop()), sorted(
            partitions.pop(), reverse=True
        )
        partitions.append([a + b for a, b in zip(ascending, descending)])
    return sorted(partitions[0])


@pytest.mark.parametrize("n_windows", [1, 2, 5, 30, 80])
def test_partition_by_differencing_matches_reference(n_windows):
    lengths = random.Random(n_windows).sample(range(1, 10**9), 80)

    windows = packing.partition_by_differencing(lengths, n_windows)

    assert sorted(load for load, _ in windows) == reference_partition_loads(
        lengths, n_windows
    )
    assert sorted(piece for _, pieces in windows for piece in pieces) == list(range(80))
    assert all(
        load == sum(lengths[piece] for piece in pieces) for load, pieces in windows
    )


def test_adds_windows_until_none_exceeds_capacity():
    assert sorted(packing.fill_windows([6, 6, 6], 10)) == [[0], [1], [2]]
    assert sorted(packing.fill_windows([7, 6, 4, 3], 10)) == [[0, 3], [1, 2]]
    assert packing.fill_windows([], 10) == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    rng = random.Random(0)
    fragments = [*"  \n\t\r\0\x1c\x85\xa0\u2028\u3000\u180e\u200b'sdé9²語😀!"]
    fragments += ["'ll", "<|endoftext|>", "the"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    texts += [
        f"a{chr(code)}b {chr(code)}1"
        for code in range(0, 0x20000, 7)
        if code >> 11 != 27
    ]
    texts += ["x" * 20_000, " " * 20_000 + "x"]

    ranks = packing.extract_merge_ranks(tokenizer_json)
    actual = packing.TextEncoder(tokenizer_json, ranks).encode(pa.array(texts))

    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert (ranks is not None) == name.startswith("byte")
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_pieces_cover_documents_and_sequences_contiguously(
    spark, sample_dir, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = {
        row["doc_id"]: np.array([*tokenizer.encode(row["text"]).ids, 0], "<u4")
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }

    pieces = packing.packed_pieces(spark, sample_dir).collect()

    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert max(sequence_lengths.values()) == 1024
    assert sequence_lengths.total() >= 0.995 * 1024 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_text(3, 20_000)),
        (4, " a" * 63),
    ]
    rows += [(5, "twice")]
    docs_df = with_conflicting_columns(documents(spark, [*rows, rows[-1]]))

    sequences_df = packing.pack_sequences(
        docs_df, tokenizer_path, capacity=64, separator_id=7
    )

    actual = defaultdict(list)
    for piece in sorted(
        packing.list_pieces(sequences_df).collect(), key=lambda piece: piece.start
    ):
        actual[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = {doc_id: [*tokenizer.encode(text or "").ids, 7] for doc_id, text in rows}
    assert actual == expected | {5: expected[5] * 2}
    assert packing.pack_sequences(documents(spark, []), tokenizer_path).collect() == []
