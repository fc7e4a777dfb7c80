"""Store a corpus as token ids in compact binary files that support random access.

Ids are encoded with a single canonical Huffman code, built from corpus-wide counts and
length-limited by package-merge (Larmore and Hirschberg, JACM 1990), so decoding an id takes one
table lookup. The bit offset of every block of ids is stored as a checkpoint. Blocks can therefore
be decoded independently: thousands at once for throughput, or only a few to fetch one document.

A corpus is a folder of ``.tok`` files and a Parquet ``_manifest`` that lists them in order. The
manifest is written last, and readers only open files listed in it. File layout (little-endian):

1. the header (``HEADER_FORMAT``): the magic number, and the sizes and CRC-32 of the sections below;
2. the code length of every id, one byte each, which fully defines a canonical code;
3. the checkpoints, as 64-bit offsets into the bit stream;
4. a ``DOCUMENT_DTYPE`` record for each document;
5. the bit stream, most significant bit first.
"""

import json
import math
import os
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from wattlas.llm.batches import bounded_batches, text_bytes
from wattlas.llm.files import new_file, open_file, resolve_folder
from wattlas.llm.packing import TextEncoder, extract_merge_ranks
from wattlas.sources.storage import create_folder, new_work_dir

MAGIC = b"HUFFTOK1"
# Fields: magic number, number of code lengths, ids per block, block count, document count, CRC-32.
HEADER_FORMAT = "<8sIIQQI"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

# A code plus up to seven preceding bits in its first byte must fit in a 32-bit window.
MAX_CODE_LENGTH = 25
# Number of ids encoded or decoded at a time, which bounds the size of temporary arrays.
CHUNK_TOKENS = 1 << 20

# UTF-8 bytes that start a Latin letter or a multi-byte character, and never start whitespace.
IS_WORD_START_BYTE = np.isin(
    range(256), [*ascii_letters.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

FILE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "n_bytes": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
    }
)


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute each id's code length in an optimal prefix code limited to ``max_length`` bits.

    Each level of package-merge pairs the previous level's items into packages and merges them with
    the ids by weight. The 2n - 2 lowest-weight items of the top level are selected, and an id gets
    one bit for each level at which it is selected. Unused ids get length 0. When counts are tied,
    the smaller id never gets the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 2**max_length:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded in at most {max_length} bits."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]

    weights, is_leaf_by_level = counts[:0], []
    for _ in range(max_length):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        is_leaf_by_level.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(is_leaf_by_level):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, with codes ordered by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.width = int(lengths.max())
        used_ids = np.flatnonzero(lengths)
        used_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # A code covers every ``width``-bit window that has it as a prefix.
        n_windows = 1 << (self.width - lengths[used_ids].astype(np.int64))
        self.left_aligned = np.zeros(len(lengths), np.uint64)
        self.left_aligned[used_ids] = np.cumsum(n_windows) - n_windows
        self.left_aligned <<= np.uint64(64 - self.width)
        # Decoding table: maps each window to its id, with the code length in the low five bits.
        self.table = np.repeat(
            (used_ids << 5 | lengths[used_ids]).astype(np.uint32), n_windows
        )

    def encode(
        self, ids: np.ndarray, block_tokens: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``ids`` and return the bit stream as bytes and the bit offset of each block."""
        words = np.zeros(len(ids) * self.width // 32 + 2, np.uint32)
        checkpoints, n_bits = [], 0
        for chunk_start in range(0, len(ids), CHUNK_TOKENS):
            chunk = ids[chunk_start : chunk_start + CHUNK_TOKENS].astype(np.intp)
            lengths = self.lengths.take(chunk)
            bit_offsets = n_bits + np.cumsum(lengths, dtype=np.int64) - lengths
            checkpoints.append(
                bit_offsets[-chunk_start % block_tokens :: block_tokens].copy()
            )
            n_bits = bit_offsets[-1] + lengths[-1]

            # Codes starting in the same 32-bit word never overlap, and extend at most one word on.
            word_idx = bit_offsets >> 5
            bit_idx = (bit_offsets & 31).view(np.uint64)
            shifted = self.left_aligned.take(chunk) >> bit_idx
            group_starts = np.flatnonzero(
                np.append(True, word_idx[1:] != word_idx[:-1])
            )
            packed = np.bitwise_or.reduceat(shifted, group_starts)
            words[word_idx[0] : word_idx[-1] + 1] |= (packed >> 32).astype(np.uint32)
            words[word_idx[0] + 1 : word_idx[-1] + 2] |= packed.astype(np.uint32)
        stream = words[: (n_bits + 31) // 32].astype(">u4").view(np.uint8)
        return stream, np.concatenate(checkpoints).astype("<i8")

    def decode(
        self, stream: np.ndarray, checkpoints: np.ndarray, block_tokens: int
    ) -> np.ndarray:
        """Decode ``block_tokens`` ids from each checkpoint. A partial last block is padded."""
        ids = np.empty((len(checkpoints), block_tokens), np.uint32)
        blocks_per_chunk = max(4 * CHUNK_TOKENS // block_tokens, 1)
        for first_block in range(0, len(checkpoints), blocks_per_chunk):
            offsets = checkpoints[first_block : first_block + blocks_per_chunk]
            start = offsets[0] // 8
            end = (offsets[-1] + block_tokens * self.width) // 8 + 1
            data = np.pad(
                stream[start:end], (0, end - start + 3 - len(stream[start:end]))
            )
            windows = np.ndarray(end - start, ">u4", data, strides=(1,)).astype(
                np.uint32
            )

            # Vectorised across blocks: each iteration decodes the next id of every block.
            bit_pos = offsets - 8 * start
            entries = np.empty((block_tokens, len(offsets)), np.uint32)
            for step_entries in entries:
                window = windows.take(bit_pos >> 3) << (bit_pos & 7).astype(np.uint32)
                self.table.take(
                    window >> (32 - self.width), out=step_entries, mode="clip"
                )
                bit_pos += step_entries & 31
            ids[first_block : first_block + blocks_per_chunk] = entries.T >> 5
        return ids.ravel()


@dataclass
class TokenFile:
    """In-memory representation of a ``.tok`` file."""

    code: HuffmanCode
    block_tokens: int
    checkpoints: np.ndarray
    documents: np.ndarray
    stream: np.ndarray

    def to_bytes(self) -> bytes:
        sections = self.code.lengths, self.checkpoints, self.documents, self.stream
        body = b"".join(section.tobytes() for section in sections)
        sizes = (
            len(sections[0]),
            self.block_tokens,
            len(self.checkpoints),
            len(self.documents),
        )
        return struct.pack(HEADER_FORMAT, MAGIC, *sizes, zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenFile":
        header = struct.unpack(HEADER_FORMAT, data[:HEADER_BYTES].ljust(HEADER_BYTES))
        magic, n_lengths, block_tokens, n_blocks, n_documents, checksum = header
        body = np.frombuffer(data, np.uint8)[HEADER_BYTES:]
        if magic != MAGIC or zlib.crc32(body) != checksum:
            raise ValueError("This is no token file, or a damaged one.")
        offsets = np.cumsum(
            [n_lengths, 8 * n_blocks, DOCUMENT_DTYPE.itemsize * n_documents]
        )
        lengths, checkpoints, documents, stream = np.split(body, offsets)
        sections = checkpoints.view("<i8"), documents.view(DOCUMENT_DTYPE), stream
        return cls(HuffmanCode(lengths), block_tokens, *sections)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the ids at positions [start, end), decoding only the blocks that contain them."""
        first_block, offset = divmod(start, self.block_tokens)
        checkpoints = self.checkpoints[first_block : math.ceil(end / self.block_tokens)]
        ids = self.code.decode(self.stream, checkpoints, self.block_tokens)
        return ids[offset : offset + end - start]


def get_token_byte_lengths(
    tokenizer_json: str, ranks: dict[bytes, int] | None
) -> np.ndarray | None:
    """Return each token's length in bytes, or None if words cannot be tokenised independently.

    Independent tokenisation requires that the tokenizer always splits at the space before a word.
    """
    added = json.loads(tokenizer_json)["added_tokens"]
    if not ranks or any(
        t["rstrip"] or not re.fullmatch(r"<\S+>", t["content"]) for t in added
    ):
        return None
    token_to_id = ranks | {token["content"].encode(): token["id"] for token in added}
    return np.bincount(list(token_to_id.values()), list(map(len, token_to_id))).astype(
        np.int64
    )


def encode_by_word(
    encoder: TextEncoder, byte_lengths: np.ndarray, texts: pa.Array
) -> list[np.ndarray]:
    """Return the token ids of each text, tokenising each distinct word in the batch only once."""

    def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        buffers = pa.py_buffer(offsets), pa.py_buffer(data)
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)

    data, text_offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: max(len(data) - 1, 0)] = (data[:-1] == ord(" ")) & IS_WORD_START_BYTE[
        data[1:]
    ]
    is_boundary[np.maximum(text_offsets - 1, 0)] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_string_array(data, word_offsets).dictionary_encode()

    # To reduce encoder calls, concatenate distinct words wherever the tokenizer will re-split them.
    data, offsets = text_bytes(words.dictionary)
    starts, padded = offsets[:-1], np.append(data, 0)
    can_concat = (padded[starts] == ord(" ")) & IS_WORD_START_BYTE[padded[starts + 1]]
    can_concat &= (np.diff(offsets) > 1) & (np.arange(len(starts)) % 256 > 0)
    strings = to_string_array(data, np.append(starts[~can_concat], len(data)))
    ids = np.concatenate([np.zeros(0, np.uint32), *encoder.encode(strings)])

    id_offsets = np.searchsorted(np.cumsum(byte_lengths[ids]), offsets, "right")
    ids = pa.LargeListArray.from_arrays(id_offsets, ids).take(words.indices)
    text_starts = ids.offsets.to_numpy()[
        np.searchsorted(word_offsets, text_offsets[1:-1])
    ]
    return np.split(ids.flatten().to_numpy(), text_starts)


def tokenise(
    docs: DataFrame, tokenizer_path: str, end_id: int
) -> tuple[DataFrame, np.dtype]:
    """Tokenise documents and stage their ids in Parquet, packed in the smallest dtype that fits.

    Returns the staged DataFrame and that dtype.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    ranks = extract_merge_ranks(tokenizer_json)
    tokenizer_broadcast = spark.sparkContext.broadcast((tokenizer_json, ranks))
    byte_lengths = get_token_byte_lengths(tokenizer_json, ranks)
    id_type = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        end_bytes = id_type.type(end_id).tobytes()
        for batch in bounded_batches(batches, max_bytes=6 << 20):
            encoder = encoder or TextEncoder(*tokenizer_broadcast.value)
            texts = batch["text"]
            encoded = (
                encoder.encode(texts)
                if byte_lengths is None
                else encode_by_word(encoder, byte_lengths, texts)
            )
            packed_ids = [
                token_ids.astype(id_type).tobytes() + end_bytes for token_ids in encoded
            ]
            yield batch.drop_columns("text").append_column(
                "ids", pa.array(packed_ids, pa.binary())
            )

    work_dir = new_work_dir(spark, "token-ids")
    tokenised = (
        docs.select(
            F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
        )
        .mapInArrow(encode_batches, "doc_id long, text_hash long, ids binary")
        .withColumn("row_id", F.monotonically_increasing_id())
    )
    tokenised.write.option("parquet.block.size", 16 << 20).parquet(work_dir)
    return spark.read.schema(tokenised.schema).parquet(work_dir), id_type


def count_token_ids(tokenised: DataFrame, id_type: np.dtype) -> np.ndarray:
    """Count token ids across all documents, collecting only one total per id to the driver."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, column="ids"):
            counts = np.bincount(text_bytes(batch["ids"])[0].view(id_type))
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    partial_counts = tokenised.select("ids").mapInArrow(count_ids, "id long, n long")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((pc.max(totals["id"]).as_py() or 0) + 1, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    code_lengths: np.ndarray,
    id_type: np.dtype,
    block_tokens: int,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition of documents to token files, yielding a manifest row per file.

    File boundaries depend only on the documents, so task retries are idempotent.
    """

    def group_rows_by_file() -> Iterator[pa.Table]:
        buffer, current_file_idx, token_offset = [], 0, 0
        for batch in bounded_batches(batches, column="ids"):
            sizes = (
                pc.binary_length(batch["ids"]).to_numpy().astype(np.int64)
                // id_type.itemsize
            )
            row_to_file = (token_offset + np.cumsum(sizes) - sizes) // file_tokens
            token_offset += sizes.sum()
            indices, starts, counts = np.unique(
                row_to_file, return_index=True, return_counts=True
            )
            for file_idx, start, n_rows in zip(indices, starts, counts):
                if file_idx != current_file_idx:
                    yield pa.Table.from_batches(buffer)
                    buffer, current_file_idx = [], file_idx
                buffer.append(batch.slice(start, n_rows))
        if buffer:
            yield pa.Table.from_batches(buffer)

    code = HuffmanCode(code_lengths)
    for file_idx, rows in enumerate(group_rows_by_file()):
        id_bytes, offsets = text_bytes(rows["ids"].combine_chunks())
        documents = np.empty(len(rows), DOCUMENT_DTYPE)
        documents["doc_id"] = rows["doc_id"].fill_null(0)
        documents["has_id"] = rows["doc_id"].is_valid()
        documents["n_tokens"] = np.diff(offsets) // id_type.itemsize
        stream, checkpoints = code.encode(id_bytes.view(id_type), block_tokens)
        data = TokenFile(code, block_tokens, checkpoints, documents, stream).to_bytes()

        file_name = f"part-{TaskContext.get().partitionId():09d}-{file_idx:06d}.tok"
        with new_file(folder, file_name) as file:
            file.write(data)
        doc_id_range = pc.min_max(rows["doc_id"]).as_py().values()
        manifest_row = (
            file_name,
            len(rows),
            documents["n_tokens"].sum(),
            len(data),
            *doc_id_range,
        )
        yield pa.record_batch([[value] for value in manifest_row], FILE_SCHEMA)


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    end_id: int = 0,
    max_code_length: int = 18,
    block_tokens: int = 1024,
    file_tokens: int = 1 << 24,
) -> DataFrame:
    """Write tokenised documents to a new folder in ``doc_id`` order, and return the manifest.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated by
    ``end_id``. A file holds whole documents totalling about ``file_tokens`` tokens. The manifest
    records each file's size, its ``doc_id`` range, and ``first_token``, its global token offset.

    Only ``doc_id`` and ``text`` are read. A null or empty text is encoded as just ``end_id``. Null
    ids sort last, ties are broken by a hash of the text, and duplicate rows are preserved. A very
    long text produces a larger file, and a task needs about 30 bytes per token to tokenise it.
    Empty input produces an empty manifest.

    Texts are tokenised once. Their ids are staged, counted, and range-partitioned in one shuffle.
    """
    spark = docs.sparkSession
    folder = resolve_folder(spark, output_dir)
    create_folder(spark, folder)
    tokenised, id_type = tokenise(docs, tokenizer_path, end_id)
    counts = count_token_ids(tokenised, id_type)
    write_partition = partial(
        write_files,
        folder=folder,
        code_lengths=compute_code_lengths(counts, max_code_length),
        id_type=id_type,
        block_tokens=block_tokens,
        file_tokens=file_tokens,
    )

    # The row id lets range partitioning split any number of duplicate rows, which avoids skew.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "row_id"]
    n_partitions = max(math.ceil(counts.sum() / (0.75 * file_tokens)), 1)
    manifest = (
        tokenised.repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "ids")
        .mapInArrow(write_partition, from_arrow_schema(FILE_SCHEMA))
    )
    # The unpartitioned window is cheap because there is only one small row per file.
    first_token = F.sum("n_tokens").over(Window.orderBy("file_name")) - F.col(
        "n_tokens"
    )
    manifest.withColumn("first_token", first_token).write.parquet(
        f"{folder}/_manifest/files"
    )
    return spark.read.parquet(f"{folder}/_manifest/files")


def read_token_files(
    spark: SparkSession, corpus_dir: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read all documents of a corpus, or only those in the inclusive range ``doc_ids``.

    Returns one row per document: ``doc_id``, its global token offset ``start``, ``n_tokens``, and
    ``token_ids`` as little-endian uint32 values. A range read opens only the overlapping files and
    decodes only the blocks it needs. Reading a corrupt file raises an error.
    """
    folder = resolve_folder(spark, corpus_dir)
    manifest = spark.read.parquet(f"{folder}/_manifest/files")
    min_id, max_id = doc_ids or (None, None)
    if doc_ids:
        manifest = manifest.where(
            (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
        )

    def read_file(file_name: str, first_token: int) -> Iterator[pa.RecordBatch]:
        with open_file(f"{folder}/{file_name}") as file:
            token_file = TokenFile.from_bytes(file.read())
        documents = token_file.documents
        starts = np.cumsum(documents["n_tokens"]) - documents["n_tokens"]
        if doc_ids:
            in_range = (documents["doc_id"] >= min_id) & (documents["doc_id"] <= max_id)
            is_selected = documents["has_id"] & in_range
            documents = documents[is_selected]
            starts = starts[is_selected]

        row_to_chunk = starts // (2 * CHUNK_TOKENS)
        for mask in (
            row_to_chunk == chunk_idx for chunk_idx in np.unique(row_to_chunk)
        ):
            chunk = documents[mask]
            offsets = np.append(0, np.cumsum(documents["n_tokens"][mask]))
            ids = np.asarray(
                token_file.ids(starts[mask][0], starts[mask][0] + offsets[-1]), "<u4"
            )
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(chunk["doc_id"].copy(), mask=~chunk["has_id"]),
                    "start": first_token + starts[mask],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pa.Array.from_buffers(
                        pa.binary(), len(chunk), buffers
                    ),
                }
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for manifest_row in batch.to_pylist():
                yield from read_file(**manifest_row)

    return (
        manifest.select("file_name", "first_token")
        .repartitionByRange(max(manifest.count(), 1), "first_token")
        .mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
        )
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    corpus_dir = new_work_dir(spark, "token-files")
    write_token_files(docs, tokenizer_path, corpus_dir)
    return read_token_files(spark, corpus_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
