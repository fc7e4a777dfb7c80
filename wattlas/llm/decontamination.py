"""Find the training documents that contain benchmark items.

The items are stored in a BM25 inverted index, which is queried with every passage of every
document. Block-max WAND (Ding and Suel, SIGIR 2011) retrieves all items above a threshold while
pruning almost all others. Each hit is then verified by the n-gram overlap of its question, its
answer and the retrieved entry with the text around the passage. The index is built on the executors
and then broadcast, so documents are never shuffled.
"""

import io
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlas.functions.skew import salted_join
from wattlas.llm.batches import bounded_batches, concatenated_ranges
from wattlas.sources.storage import new_work_dir

K1, B = 1.2, 0.75

# Items are indexed as entries of at most this many words. Passages are sliding windows of twice
# that length with a stride of MAX_WORDS_PER_ENTRY, so a copy of an entry always fits within one.
MAX_WORDS_PER_ENTRY = 64
ENTRIES_PER_BLOCK = 8

# BM25 weights are quantised to integers, scaled so that an entry scores this much against itself.
SCORE_SCALE = 4096

# An entry's lowest-IDF terms are common while their total impact is within this threshold fraction.
COMMON_TERM_SHARE = 0.7

# One task indexes about this many words, producing a shard of roughly 15 MB.
MAX_SHARD_WORDS = 500_000
# A broadcast may exceed this size by one shard. Each broadcast needs a pass over the documents.
MAX_BROADCAST_BYTES = 128 << 20
# Approximate number of postings aggregated per batch, small enough to fit in the CPU cache.
POSTINGS_AT_A_TIME = 1 << 16

# A word counts as overlapping if it is in an n-gram of this length that occurs in both texts.
NGRAM_WORDS = 3

HIT_SCHEMA = """
    doc_id long, text_hash long, item_id long,
    score double, question_overlap double, answer_overlap double, entry_overlap double
"""


@dataclass
class InvertedIndex:
    """An inverted index over item entries. Term 0 is reserved for out-of-vocabulary words."""

    item_of_entry: np.ndarray
    # Entry offsets into the concatenated terms of all items.
    entry_bounds: np.ndarray
    # Concatenated posting lists, packed as term << 32 | entry, sorted and ending in a sentinel.
    postings: np.ndarray
    impacts: np.ndarray
    # The same layout for term << 32 | block, with the term's maximum impact in each block.
    blocks: np.ndarray
    block_max: np.ndarray
    # Rare-term postings, packed as entry << 13 | contribution, and each term's offsets into them.
    # Contributions summing to SCORE_SCALE lift an entry's common-term score to the threshold.
    rare_postings: np.ndarray
    rare_bounds: np.ndarray


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts into lowercase alphanumeric words; each Han or kana character is one word.

    Return the sorted 64-bit hashes of the distinct words, each word's index into those hashes,
    and each text's offsets into those indices. Normalisation is expensive, so it runs only once
    per distinct whitespace-delimited token.
    """
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded_tokens = tokens.flatten().dictionary_encode()
    normalised = pc.utf8_lower(pc.utf8_normalize(encoded_tokens.dictionary, "NFKC"))
    normalised = pc.replace_substring(normalised, "ß", "ss")
    normalised = pc.replace_substring_regex(
        normalised, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    parts = pc.split_pattern_regex(normalised, r"[^\pL\pM\pN]+")

    is_word = pc.not_equal(parts.flatten(), "").to_numpy(zero_copy_only=False)
    words = parts.flatten().filter(is_word).to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(words, categorize=False).view(np.int64)
    unique_hashes, word_codes = np.unique(hashes, return_inverse=True)
    part_bounds = np.append(0, np.cumsum(is_word))[parts.offsets]
    codes = pa.ListArray.from_arrays(part_bounds, word_codes.astype(np.int32))
    codes = codes.take(encoded_tokens.indices)
    return (
        unique_hashes,
        codes.flatten().to_numpy(),
        codes.offsets.to_numpy()[tokens.offsets],
    )


def build_index(
    terms: np.ndarray,
    item_bounds: np.ndarray,
    idf: np.ndarray,
    mean_length: float,
    threshold: int,
) -> InvertedIndex:
    """Build a BM25 index from 1-based term ids, splitting long items into equal-length entries."""
    lengths = np.diff(item_bounds)
    n_chunks = -(-lengths // MAX_WORDS_PER_ENTRY)
    item = np.repeat(np.arange(len(lengths)), n_chunks)
    chunk = concatenated_ranges(0 * n_chunks, n_chunks)
    entry_bounds = np.append(
        item_bounds[item] + lengths[item] * chunk // n_chunks[item], len(terms)
    )

    word_to_entry = np.repeat(np.arange(len(item)), np.diff(entry_bounds))
    occurrences = terms.astype(np.int64) << 32 | word_to_entry
    postings, term_freq = np.unique(occurrences, return_counts=True)
    term, entry = np.divmod(postings, 1 << 32)
    relative_length = np.diff(entry_bounds)[entry] / mean_length
    weight = (
        idf[term]
        * term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * relative_length))
    )
    impacts = np.ceil(SCORE_SCALE * weight / np.bincount(entry, weight)[entry]).astype(
        np.int16
    )
    blocks, block_starts = np.unique(
        term << 32 | entry // ENTRIES_PER_BLOCK, return_index=True
    )

    idf_order = np.lexsort([idf[term], entry])
    entry_totals = np.bincount(entry, impacts)
    cum_impacts = np.empty(len(postings))
    cum_impacts[idf_order] = np.cumsum(impacts[idf_order], dtype=np.int64)
    is_rare = (
        cum_impacts - (np.cumsum(entry_totals) - entry_totals)[entry]
        > COMMON_TERM_SHARE * threshold
    )
    score_gaps = threshold - np.bincount(entry, impacts * ~is_rare)
    contributions = np.ceil(
        np.minimum(impacts / score_gaps[entry], 1) * SCORE_SCALE
    ).astype(np.int64)

    sentinel = np.iinfo(np.int64).max
    return InvertedIndex(
        item_of_entry=item,
        entry_bounds=entry_bounds,
        postings=np.append(postings, sentinel),
        impacts=np.pad(impacts, (0, 1)),
        blocks=np.append(blocks, sentinel),
        block_max=np.pad(np.maximum.reduceat(impacts, block_starts), (0, 1)),
        rare_postings=(entry << 13 | contributions)[is_rare],
        rare_bounds=np.searchsorted(term[is_rare], np.arange(len(idf) + 1)).astype(
            np.int32
        ),
    )


def find_candidate_blocks(
    index: InvertedIndex, queries: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of (query, block) pairs in which an entry may reach the index's threshold.

    An entry cannot reach the threshold on common terms alone, so a query must match rare ones too.
    Only their short posting lists are read, and blocks they do not reference are never visited.
    """
    n_rare = np.diff(index.rare_bounds)
    query, position = np.nonzero((n_rare > 0)[queries])
    terms = queries[query, position]
    batch_ids = np.bincount(query, n_rare[terms]).cumsum() // POSTINGS_AT_A_TIME
    split_points = np.flatnonzero(np.diff(batch_ids[query])) + 1
    candidates = np.empty((0, 2), np.int64)
    for query, terms in zip(
        np.split(query, split_points), np.split(terms, split_points)
    ):
        # Bit-pack (query, entry, contribution) into a single integer sort key.
        packed = index.rare_postings[
            concatenated_ranges(index.rare_bounds[terms], n_rare[terms])
        ]
        packed |= np.repeat(query << 39, n_rare[terms])
        packed.sort()

        # Nearly all pairs share just one term. Prune them unless it contributes SCORE_SCALE alone.
        keep_mask = (packed & SCORE_SCALE) > 0
        same_pair = (packed[1:] ^ packed[:-1]) < (1 << 13)
        keep_mask[1:] |= same_pair
        keep_mask[:-1] |= same_pair
        packed = packed[keep_mask]

        pair_starts = np.flatnonzero(np.diff(packed >> 13, prepend=-1))
        candidate_starts = pair_starts[
            np.add.reduceat(packed & 0x1FFF, pair_starts) >= SCORE_SCALE
        ]
        query, entry = np.divmod(packed[candidate_starts] >> 13, 1 << 26)
        blocks = np.unique(np.column_stack([query, entry // ENTRIES_PER_BLOCK]), axis=0)
        candidates = np.vstack([candidates, blocks])
        *full_batches, candidates = np.split(
            candidates, range(2048, len(candidates), 2048)
        )
        yield from full_batches
    yield candidates


def block_max_wand(
    index: InvertedIndex, queries: np.ndarray, threshold: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (query, entry, score) for every entry that scores at least the index's ``threshold``.

    Each row of ``queries`` holds distinct terms, padded with 0. Blocks whose maximum impacts sum to
    less than the threshold are skipped. In the others, each term has a cursor on its posting list.
    The pivot is the first entry whose cumulative upper bound reaches the threshold, so no earlier
    entry can qualify. It is scored if no cursor is behind it; otherwise the cursors advance to it.
    These steps are vectorised across queries.
    """
    for query, block in (pairs.T for pairs in find_candidate_blocks(index, queries)):
        term_keys = queries[query].astype(np.int64) << 32
        positions = np.searchsorted(index.blocks, term_keys + block[:, None])
        max_impacts = index.block_max[positions] * (
            index.blocks[positions] == term_keys + block[:, None]
        )

        next_entry = block * ENTRIES_PER_BLOCK
        active = max_impacts.sum(axis=1) >= threshold
        while active.any():
            query = query[active]
            block = block[active]
            next_entry = next_entry[active]
            term_keys = term_keys[active]
            max_impacts = max_impacts[active]
            cursors = np.searchsorted(index.postings, term_keys + next_entry[:, None])
            cursor_entries = index.postings[cursors] - term_keys

            order = np.argsort(cursor_entries, axis=1)
            sorted_entries = np.take_along_axis(cursor_entries, order, axis=1)
            upper_bounds = np.cumsum(
                np.take_along_axis(max_impacts, order, axis=1), axis=1
            )
            pivot = sorted_entries[
                np.arange(len(query)), np.argmax(upper_bounds >= threshold, axis=1)
            ]

            block_end = (block + 1) * ENTRIES_PER_BLOCK
            aligned = (sorted_entries[:, 0] == pivot) & (pivot < block_end)
            on_pivot = cursor_entries[aligned] == pivot[aligned, None]
            scores = (index.impacts[cursors[aligned]] * on_pivot).sum(axis=1)
            scored_entries = np.column_stack([query[aligned], pivot[aligned], scores])
            yield from map(tuple, scored_entries[scores >= threshold].tolist())

            next_entry = pivot + aligned
            active = next_entry < block_end


def overlap(item_terms: list[int], text: list[int]) -> float | None:
    """Return the fraction of ``item_terms`` covered by n-grams in ``text``, or None if no terms."""
    if not item_terms:
        return None
    n = min(NGRAM_WORDS, len(item_terms))
    text_ngrams = set(zip(*(text[start:] for start in range(n))))
    matches = [
        ngram in text_ngrams
        for ngram in zip(*(item_terms[start:] for start in range(n)))
    ]
    return np.count_nonzero(np.convolve(matches, np.ones(n))) / len(item_terms)


def index_shard(
    items: pa.Table, weights: pa.Table, mean_length: float, threshold: int
) -> bytes:
    """Index a shard of items using the ``idf`` of each ``word``, and serialise it as NPZ bytes.

    Each shard stores its own vocabulary and item terms, so it can be searched independently.
    """
    weights = weights.sort_by("word")
    item_words = items["words"].combine_chunks()
    vocabulary = weights["word"].to_numpy()
    idf = np.append(0, weights["idf"])
    terms = (np.searchsorted(vocabulary, item_words.flatten()) + 1).astype(np.int32)
    item_bounds = np.append(0, np.cumsum(item_words.value_lengths()))
    np.savez(
        buffer := io.BytesIO(),
        vocabulary=vocabulary,
        terms=terms,
        item_bounds=item_bounds,
        item_ids=items["item_id"].fill_null(0).to_numpy(),
        has_id=items["item_id"].is_valid().to_numpy(),
        question_words=items["question_words"].to_numpy(),
        **vars(build_index(terms, item_bounds, idf, mean_length, threshold)),
    )
    return buffer.getvalue()


def search_documents(
    batches: Iterator[pa.RecordBatch], shards: Broadcast, threshold: int
) -> Iterator[pa.RecordBatch]:
    """Query the index with every passage, and compute each hit's overlap with its context."""
    for batch in bounded_batches(batches):
        unique_hashes, codes, bounds = split_words(batch["text"])
        lengths = np.diff(bounds)
        n_passages = np.maximum((lengths - 1) // MAX_WORDS_PER_ENTRY, lengths > 0)
        doc = np.repeat(np.arange(len(batch)), n_passages)
        starts = bounds[doc] + MAX_WORDS_PER_ENTRY * concatenated_ranges(
            0 * n_passages, n_passages
        )

        # Deduplicate the words of each passage, padding with -1.
        padded = np.pad(codes, (0, 2 * MAX_WORDS_PER_ENTRY))
        passages = np.lib.stride_tricks.sliding_window_view(
            padded, 2 * MAX_WORDS_PER_ENTRY
        )[starts]
        passages[
            np.arange(2 * MAX_WORDS_PER_ENTRY) >= (bounds[doc + 1] - starts)[:, None]
        ] = -1
        passages.sort(axis=1)
        passages[:, 1:][passages[:, 1:] == passages[:, :-1]] = -1

        hits = []
        for shard in shards.value:
            index = InvertedIndex(
                *(shard[name] for name in InvertedIndex.__annotations__)
            )
            positions = np.searchsorted(shard["vocabulary"], unique_hashes)
            in_vocabulary = (
                shard["vocabulary"].take(positions, mode="clip") == unique_hashes
            )
            code_to_term = np.append((positions + 1) * in_vocabulary, 0).astype(
                np.int32
            )

            for passage, entry, score in block_max_wand(
                index, code_to_term[passages], threshold
            ):
                row = doc[passage]
                item = index.item_of_entry[entry]
                item_id = shard["item_ids"][item] if shard["has_id"][item] else None
                item_terms = shard["terms"][
                    slice(*shard["item_bounds"][item : item + 2])
                ].tolist()
                entry_terms = shard["terms"][
                    slice(*index.entry_bounds[entry : entry + 2])
                ].tolist()
                question_length = shard["question_words"][item]
                start = max(starts[passage] - len(item_terms), bounds[row])
                end = min(
                    starts[passage] + 2 * MAX_WORDS_PER_ENTRY + len(item_terms),
                    bounds[row + 1],
                )
                context = code_to_term[codes[start:end]].tolist()
                question_overlap = overlap(item_terms[:question_length], context)
                answer_overlap = overlap(item_terms[question_length:], context)
                entry_overlap = overlap(entry_terms, context)
                hits.append(
                    (
                        row,
                        item_id,
                        min(score / SCORE_SCALE, 1.0),
                        question_overlap,
                        answer_overlap,
                        entry_overlap,
                    )
                )

        if hits:
            (
                rows,
                item_ids,
                scores,
                question_overlaps,
                answer_overlaps,
                entry_overlaps,
            ) = map(list, zip(*hits))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "text_hash": batch["text_hash"].take(rows),
                    "item_id": pa.array(item_ids, pa.int64()),
                    "score": scores,
                    "question_overlap": pa.array(question_overlaps, pa.float64()),
                    "answer_overlap": pa.array(answer_overlaps, pa.float64()),
                    "entry_overlap": pa.array(entry_overlaps, pa.float64()),
                }
            )


def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize each item's ``text`` and ``answer`` into lists of word hashes."""
    for batch in bounded_batches(batches):
        columns = {"item_id": batch["item_id"]}
        for name in "text", "answer":
            unique_hashes, codes, bounds = split_words(batch[name])
            columns[name] = pa.ListArray.from_arrays(bounds, unique_hashes[codes])
        yield pa.record_batch(columns)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    min_score: float = 0.5,
    min_overlap: float = 0.5,
    min_question_only_overlap: float = 0.8,
    min_words: int = 5,
    min_entry_only_overlap: float = 0.8,
) -> DataFrame:
    """Match documents (``doc_id``, ``text``) to the items (``item_id``, ``text``) they contain.

    An item's text is its question. Without an answer in ``answer_column``, it is treated as a
    completion task whose last quarter is the answer. An item is retrieved if a passage reaches
    ``min_score`` times the item's BM25 score against itself. A hit counts as contamination if both
    question and answer overlap reach ``min_overlap``, or if question overlap reaches
    ``min_question_only_overlap``. A long item is retrieved by any of its entries of up to
    ``MAX_WORDS_PER_ENTRY`` words, and an overlap of ``min_entry_only_overlap`` with that entry also
    counts, regardless of item length. Matching ignores case, punctuation and whitespace.

    The result has ``doc_id``, ``text_hash`` and ``item_id``, plus the ``answer_overlap``,
    ``question_overlap`` and ``score`` of the passage with the highest overlap. Clean documents,
    null or empty texts and empty inputs produce no rows, and duplicates are reported once. Null ids
    are preserved, items with identical texts are all reported, and other columns are ignored. Items
    shorter than ``min_words`` are skipped because they would match by chance. Each produces one row
    without a document; only these rows have ``searched`` set to false. A very long text needs about
    30 bytes of memory per word.

    The benchmark is indexed in parallel, in shards of about ``MAX_SHARD_WORDS`` words that share
    global statistics. The documents are scanned once per ``MAX_BROADCAST_BYTES`` of index (about
    four million words), and every Python worker loads each broadcast once.
    """
    spark = docs.sparkSession
    work_dir = new_work_dir(spark, "benchmark-search")
    answer = (F.col(answer_column) if answer_column else F.lit(None)).cast("string")
    n_words = F.size("words")
    completion_start = n_words - F.ceil(n_words / 4)
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text", answer.alias("answer"))
        .mapInArrow(split_items, "item_id long, text array<long>, answer array<long>")
        .withColumn("words", F.concat("text", "answer"))
        .withColumn(
            "question_words",
            F.when(F.size("answer") > 0, F.size("text")).otherwise(completion_start),
        )
        .select("item_id", "words", "question_words")
        .distinct()
        .checkpoint()
    )
    is_searchable = n_words >= max(min_words, 1)
    items, short_items = items.where(is_searchable), items.where(~is_searchable)
    n_items, total_words, n_entries = items.agg(
        F.count("*"), F.sum(n_words), F.sum(F.ceil(n_words / MAX_WORDS_PER_ENTRY))
    ).first()
    idf = (
        items.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(F.log((n_items + 1) / (F.count("*") + 0.5)).alias("idf"))
    )

    n_shards = math.ceil((total_words or 1) / MAX_SHARD_WORDS)
    shard_key = F.pmod(F.xxhash64("item_id", "words"), F.lit(n_shards))
    weights = (
        items.select(shard_key.alias("shard"), F.explode("words").alias("word"))
        .distinct()
        .join(idf, "word")
    )
    threshold = max(math.ceil(min_score * SCORE_SCALE), 1)

    def build_shard_row(
        key: tuple, shard_items: pa.Table, shard_weights: pa.Table
    ) -> pa.Table:
        payload = index_shard(
            shard_items, shard_weights, total_words / n_entries, threshold
        )
        return pa.table(
            {"shard": [key[0].as_py()], "n_bytes": [len(payload)], "arrays": [payload]}
        )

    shards = (
        items.withColumn("shard", shard_key)
        .groupBy("shard")
        .cogroup(weights.groupBy("shard"))
        .applyInArrow(build_shard_row, "shard long, n_bytes long, arrays binary")
    )
    shards.write.option("maxRecordsPerFile", 1).parquet(f"{work_dir}/index")
    shards = spark.read.schema(shards.schema).parquet(f"{work_dir}/index")
    shards_by_hits_dir = defaultdict(list)
    byte_offset = 0
    for shard_id, n_bytes in sorted(shards.select("shard", "n_bytes").collect()):
        shards_by_hits_dir[
            f"{work_dir}/hits-{byte_offset // MAX_BROADCAST_BYTES}"
        ].append(shard_id)
        byte_offset += n_bytes

    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    question_overlap = F.col("question_overlap")
    answer_overlap = F.col("answer_overlap")
    is_contaminated = (
        (F.least(question_overlap, answer_overlap) >= min_overlap)
        | (question_overlap >= min_question_only_overlap)
        | (F.col("entry_overlap") >= min_entry_only_overlap)
    )
    for hits_dir, shard_ids in shards_by_hits_dir.items():
        shard_rows = (
            shards.where(F.col("shard").isin(shard_ids))
            .select("arrays")
            .toLocalIterator()
        )
        broadcast_shards = spark.sparkContext.broadcast(
            [dict(np.load(io.BytesIO(x))) for (x,) in shard_rows]
        )
        search = partial(search_documents, shards=broadcast_shards, threshold=threshold)
        texts.mapInArrow(search, HIT_SCHEMA).where(is_contaminated).write.parquet(
            hits_dir
        )
        broadcast_shards.destroy()

    skipped_items = short_items.select(
        "item_id", F.lit(False).alias("searched")
    ).distinct()
    return (
        spark.read.schema(HIT_SCHEMA)
        .parquet(*shards_by_hits_dir)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.max(F.struct(answer_overlap, question_overlap, "score")).alias("best"))
        .select(
            "doc_id", "text_hash", "item_id", "best.*", F.lit(True).alias("searched")
        )
        .unionByName(skipped_items, allowMissingColumns=True)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    matches = find_contamination(docs, benchmark).where(F.col("searched"))
    contaminated_keys = (
        matches.select(F.struct("doc_id", "text_hash").alias("key"))
        .distinct()
        .checkpoint()
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    salt_columns = [F.spark_partition_id()]
    clean_docs = salted_join(
        keyed_docs,
        contaminated_keys,
        ["key"],
        salt_columns,
        "left_anti",
        contaminated_keys.count(),
    )
    return clean_docs.select("row.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contaminated documents with the matching benchmark item, overlaps and BM25 score."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).drop("text_hash")
