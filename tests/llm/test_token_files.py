"""Tests for optimal length-limited Huffman coding and lossless token file round trips."""

import itertools
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from wattlas.llm import packing, token_files


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)

    def encode(text: str | None) -> bytes:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 0], "<u4").tobytes()

    return encode


@pytest.mark.parametrize("max_length", [3, 4, 6])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 3, 5, 8, 13], [4] * 6, [1, 900, 1, 30, 2], [9, 1]]
)
def test_code_lengths_are_optimal_within_max_length(counts, max_length):
    lengths = token_files.compute_code_lengths(np.array([0, *counts]), max_length)

    choices = itertools.combinations_with_replacement(
        range(1, max_length + 1), len(counts)
    )
    prefix_codes = [
        choice for choice in choices if sum(2.0**-bits for bits in choice) <= 1
    ]
    min_total_bits = min(
        np.dot(choice, sorted(counts, reverse=True)) for choice in prefix_codes
    )
    assert lengths[0] == 0 and lengths.max() <= max_length
    assert (0.5 ** lengths[1:]).sum() == 1
    assert np.dot(lengths[1:], counts) == min_total_bits


def test_codes_are_canonical_with_deterministic_tie_breaking():
    lengths = token_files.compute_code_lengths(np.array([1, 5, 0, 1, 1]), 3)

    stream, _ = token_files.HuffmanCode(lengths).encode(np.array([0, 1, 3, 4]), 2)

    assert lengths.tolist() == [3, 1, 0, 3, 2]
    assert "".join(map(str, np.unpackbits(stream))).startswith(
        "110" + "0" + "111" + "10"
    )
    with pytest.raises(ValueError, match="5 ids"):
        token_files.compute_code_lengths(np.ones(5, int), 2)


@pytest.mark.parametrize(
    ("n_symbols", "max_length"), [(1, 18), (2, 1), (900, 10), (70_000, 25)]
)
def test_decodes_arbitrary_token_ranges_from_checkpoints(
    monkeypatch, n_symbols, max_length
):
    monkeypatch.setattr(token_files, "CHUNK_TOKENS", 1000)
    rng = np.random.default_rng(0)
    ids = rng.zipf(1.1, 20_011) % n_symbols
    counts = np.bincount(ids) ** 4
    code = token_files.HuffmanCode(token_files.compute_code_lengths(counts, max_length))
    stream, checkpoints = code.encode(ids, 96)
    empty_doc_index = np.zeros(0, token_files.DOCUMENT_DTYPE)

    data = token_files.TokenFile(
        code, 96, checkpoints, empty_doc_index, stream
    ).to_bytes()
    token_file = token_files.TokenFile.from_bytes(data)

    for start, end in [
        (0, len(ids)),
        (96, 192),
        *np.sort(rng.integers(0, len(ids), (5, 2))),
    ]:
        assert token_file.ids(start, end).tolist() == ids[start:end].tolist()
    # Blocks decode independently, so zeroing the preceding bytes must not affect the result.
    token_file.stream = np.where(
        np.arange(len(stream)) < checkpoints[50] // 8, 0, stream
    )
    assert token_file.ids(50 * 96, 51 * 96).tolist() == ids[50 * 96 : 51 * 96].tolist()


def test_encode_by_word_matches_full_text_tokenisation(tokenizer_path, ids_of):
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    ranks = packing.extract_merge_ranks(tokenizer_json)
    encoder = packing.TextEncoder(tokenizer_json, ranks)
    byte_lengths = token_files.get_token_byte_lengths(tokenizer_json, ranks)
    rng = random.Random(0)
    fragments = [
        *"   \n\n\ta'sé×7.<语😀\u00a0\u2003\u0085\U000e0080",
        " the",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)]

    for batch in [texts, ["a" * 600 + " b", None, " "], [None], ["", "a"]]:
        actual = token_files.encode_by_word(
            encoder, byte_lengths, pa.array(batch, pa.string())
        )

        assert [ids.tobytes() + bytes(4) for ids in actual] == list(map(ids_of, batch))


def test_round_trip_preserves_all_documents(spark, sample_dir, ids_of):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )

    actual = token_files.token_round_trip(spark, sample_dir).collect()

    expected, start = [], 0
    for doc in docs:
        ids = ids_of(doc["text"])
        expected.append((doc["doc_id"], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(actual) == expected


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, tokenizer_path, ids_of
):
    rows = [(i, generate_text(i, i % 50, "fr")) for i in range(200, 0, -1)] + [
        (77, generate_text(0, 30))
    ] * 100
    rows += [(None, "last"), (None, None), (0, ""), (-(2**63), "!😀 <|endoftext|>\0")]
    rows += [(2**63 - 1, generate_text(1, 20_000))]
    docs_df = with_conflicting_columns(documents(spark, rows))
    output_dir = tmp_path / "my corpus é%20"

    manifest = token_files.write_token_files(
        docs_df, tokenizer_path, str(output_dir), block_tokens=64, file_tokens=2500
    ).collect()
    actual = (
        token_files.read_token_files(spark, str(output_dir)).orderBy("start").collect()
    )
    filtered_rows = token_files.read_token_files(
        spark, str(output_dir), doc_ids=(0, 77)
    ).collect()

    assert len(manifest) > 8
    assert Counter((row.doc_id, row.token_ids) for row in actual) == Counter(
        (doc_id, ids_of(text)) for doc_id, text in rows
    )
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*sorted_doc_ids, None, None]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert sorted(filtered_rows) == sorted(
        row for row in actual if row.doc_id in range(78)
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs_df, tokenizer_path, str(output_dir))

    # Flip one bit to simulate file corruption.
    data = bytearray((output_dir / manifest[0].file_name).read_bytes())
    data[-9] ^= 1
    (output_dir / manifest[0].file_name).write_bytes(data)
    with pytest.raises(PythonException, match="damaged"):
        token_files.read_token_files(spark, str(output_dir)).collect()


def test_compressed_size_is_close_to_entropy_bound(
    spark, sample_dir, tmp_path, tokenizer_path
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")

    manifest = token_files.write_token_files(
        docs_df, tokenizer_path, f"{tmp_path}/out"
    ).collect()

    rows = token_files.read_token_files(spark, f"{tmp_path}/out").collect()
    ids = np.frombuffer(b"".join(row.token_ids for row in rows), "<u4")
    _, counts = np.unique(ids, return_counts=True)
    entropy_bytes = -np.dot(counts, np.log2(counts / len(ids))) / 8
    assert entropy_bytes < sum(file.n_bytes for file in manifest) < 1.1 * entropy_bytes


def test_empty_input_writes_empty_corpus(spark, tmp_path, tokenizer_path):
    output_dir = str(tmp_path / "corpus")

    assert token_files.write_token_files(
        documents(spark, []), tokenizer_path, output_dir
    ).isEmpty()
    assert token_files.read_token_files(spark, output_dir).collect() == []
