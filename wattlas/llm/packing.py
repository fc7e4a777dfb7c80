"""Tokenise documents and pack them into training sequences of nearly equal length.

A document first fills as many whole context windows as it can. Its remainder is packed with the
other remainders in the batch by the largest differencing method (Karmarkar and Karp, 1982). A few
megabytes of text are enough to pack well, so each task packs its own partition without a shuffle.
"""

import heapq
import json
import math
import os
import re
from collections.abc import Iterator
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from wattlas.llm.batches import bounded_batches

PIECE_FIELDS = dict.fromkeys(
    ["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64()
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(PIECE_FIELDS)),
    }
)

# Pre-tokenisation pattern that byte-level BPE tokenizers apply before merging.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Regex engines disagree on recently added Unicode characters, and tiktoken handles very long
# runs of one character class poorly.
TOKENIZER_FALLBACK_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]|\S{500}|[\s\pZ]{500}"

# A remainder that is split to fill gaps is halved until at most this many tokens are left.
MIN_FILLER_TOKENS = 16


class Piece(NamedTuple):
    """A contiguous token span of the document at row index ``doc`` of a batch."""

    doc: int
    start: int
    length: int


def extract_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Return merge ranks for a plain byte-level BPE tokenizer with ids in merge order, else None.

    With these ranks, tiktoken produces the same ids as ``tokenizers`` in a quarter of the time.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
    ):
        return None
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        return None

    # The vocabulary stores visible bytes as themselves, and maps the others to U+0100 onwards.
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(256 + remapped.index(b) if b in remapped else b): b for b in range(256)
    }
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    if not vocab.keys() >= char_to_byte.keys() or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged]
    }


class TextEncoder:
    """Encode texts with a ``tokenizers`` definition, using tiktoken as a fast path where safe."""

    def __init__(self, tokenizer_json: str, merge_ranks: dict[bytes, int] | None):
        self.definition = tokenizer_json
        self.loaded = None
        self.shortcut = merge_ranks and tiktoken.Encoding(
            "byte-level",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=merge_ranks,
            special_tokens={},
        )
        added_tokens = [
            re.escape(token["content"])
            for token in json.loads(tokenizer_json)["added_tokens"]
        ]
        self.unusual = "|".join([TOKENIZER_FALLBACK_PATTERN, *added_tokens])

    @property
    def tokenizer(self) -> Tokenizer:
        """Load the tokenizer lazily, since it is large."""
        if self.loaded is None:
            self.loaded = Tokenizer.from_str(self.definition)
            self.loaded.no_truncation()
            self.loaded.no_padding()
        return self.loaded

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        texts = texts.fill_null("")
        fallback_mask = pc.match_substring_regex(texts, self.unusual).to_pylist()
        for text, needs_fallback in zip(texts.to_pylist(), fallback_mask):
            if self.shortcut and not needs_fallback:
                yield self.shortcut.encode_to_numpy(text)
            else:
                yield np.array(
                    self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
                )


def partition_by_differencing(
    lengths: list[int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Balance pieces across ``n_windows`` windows; return each window's load and piece indices.

    Every piece starts as its own partial partition. The two with the largest difference between
    their maximum and minimum load are merged, pairing the fullest windows of one with the emptiest
    of the other, until one is left. A partition is a heap of only its non-empty windows, so a merge
    touches no more windows than the smaller side has.
    """
    partitions = [
        (-length, piece, [(length, [piece])]) for piece, length in enumerate(lengths)
    ]
    max_loads = list(lengths)
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, windows = heapq.heappop(partitions)
        _, other_id, other_windows = heapq.heappop(partitions)
        if len(other_windows) > len(windows):
            windows, other_windows = other_windows, windows

        # The fuller windows of each side pair with the other's empty ones and are unchanged.
        n_paired = max(len(windows) + len(other_windows) - n_windows, 0)
        ascending = [heapq.heappop(windows) for _ in range(n_paired)]
        descending = reversed([heapq.heappop(other_windows) for _ in range(n_paired)])
        max_loads[partition_id] = max(max_loads[partition_id], max_loads[other_id])
        for (load, pieces), (other_load, other_pieces) in zip(ascending, descending):
            other_windows.append((load + other_load, pieces + other_pieces))
            max_loads[partition_id] = max(max_loads[partition_id], load + other_load)
        for window in other_windows:
            heapq.heappush(windows, window)

        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(
            partitions, (min_load - max_loads[partition_id], partition_id, windows)
        )
    return partitions[0][2] if partitions else []


def fill_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack pieces into the fewest windows for which differencing stays within ``capacity``."""
    n_windows = math.ceil(sum(lengths) / capacity)
    while True:
        windows = partition_by_differencing(lengths, n_windows)
        excess = sum(max(load - capacity, 0) for load, _ in windows)
        if not excess:
            return [sorted(pieces) for _, pieces in windows]
        n_windows += math.ceil(excess / capacity)


def split_documents(
    token_counts: np.ndarray, capacity: int, filler_fraction: float
) -> list[Piece]:
    """Split each document into full windows and a remainder.

    Only two or three remainders fit in a window, which is too coarse to balance the loads. So the
    shortest remainders, up to ``filler_fraction`` of all remainder tokens, are repeatedly halved.
    """
    remainders = token_counts % capacity
    shortest_first = np.argsort(remainders, kind="stable")
    is_filler = np.empty(len(remainders), bool)
    is_filler[shortest_first] = (
        np.cumsum(remainders[shortest_first]) <= filler_fraction * remainders.sum()
    )

    pieces = []
    for doc, (end, remainder) in enumerate(
        zip(token_counts.tolist(), remainders.tolist())
    ):
        pieces += [
            Piece(doc, start, capacity) for start in range(0, end - remainder, capacity)
        ]
        while remainder:
            length = (
                remainder // 2
                if is_filler[doc] and remainder > MIN_FILLER_TOKENS
                else remainder
            )
            pieces.append(Piece(doc, end - remainder, length))
            remainder -= length
    return pieces


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    separator_id: int = 0,
    filler_fraction: float = 0.1,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, one row per sequence.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path`` (read only on the
    driver) and followed by ``separator_id``. Every token is in exactly one piece. ``token_ids``
    holds the unpadded sequence as little-endian uint32 values. Each entry in ``pieces`` covers
    ``length`` tokens from ``start`` of a document of ``doc_tokens`` tokens, placed at ``offset``.
    A ``filler_fraction`` of 0 splits only documents that exceed a window, but needs more padding.

    Only ``doc_id`` and ``text`` are read. A null or empty text yields just the separator. Null ids
    and duplicate rows are packed as usual, pieces of equal length are taken in input order, and
    empty input returns no rows. Sequence ids are unique but not consecutive. ``docs`` should be
    a scan or a checkpoint, so that a retried task reads its rows in the same order. A very long
    text is tokenised in full by one task, using memory proportional to its length.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, extract_merge_ranks(tokenizer_json))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, separator = None, np.uint32(separator_id)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for batch in bounded_batches(batches, max_bytes=4 << 20):
            encoder = encoder or TextEncoder(*tokenizer_bc.value)
            doc_ids = batch["doc_id"].to_pylist()
            tokens = [
                np.append(ids, separator) for ids in encoder.encode(batch["text"])
            ]

            pieces = split_documents(
                np.array([len(ids) for ids in tokens]), capacity, filler_fraction
            )
            short_pieces = [piece for piece in pieces if piece.length < capacity]
            windows = [[piece] for piece in pieces if piece.length == capacity]
            for piece_indices in fill_windows(
                [piece.length for piece in short_pieces], capacity
            ):
                windows.append([short_pieces[i] for i in piece_indices])

            sequences = []
            for window in windows:
                token_ids, piece_metadata = b"", []
                for doc, start, length in window:
                    offset = len(token_ids) // 4
                    piece_metadata.append(
                        (doc_ids[doc], start, length, len(tokens[doc]), offset)
                    )
                    token_ids += (
                        tokens[doc][start : start + length].astype("<u4").tobytes()
                    )
                sequences.append((next(sequence_ids), token_ids, piece_metadata))
            yield pa.RecordBatch.from_struct_array(
                pa.array(sequences, pa.struct(SEQUENCE_SCHEMA))
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(pack_partition, from_arrow_schema(SEQUENCE_SCHEMA))


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its source and the CRC-32 of its token ids."""
    piece_tokens = F.substring(
        "token_ids", 4 * F.col("offset") + 1, 4 * F.col("length")
    )
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(piece_tokens).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        piece_tokens.alias("token_ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into windows of 1,024 tokens, and return the position of every piece."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return list_pieces(pack_sequences(docs, tokenizer_path)).drop("token_ids")
