"""Group the spelling variants in a corpus under their most frequent forms.

Two words are neighbours if their edit distance is 1: they differ by one inserted, deleted or
substituted code point. Neighbour pairs are the paths of a finite-state composition: the minimised
acceptor of the vocabulary, a one-edit transducer, and the acceptor again.

A web-scale vocabulary does not fit on one machine, so the composition is partitioned. Each
partition has its own initial state: the state reached by the prefix that all its words share. Spark
assigns words to partitions, splits oversized ones without losing a pair, and aggregates the task
results. Pairs are reduced in the task that enumerates them and are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlas.functions.skew import salted_join
from wattlas.llm.batches import concatenated_ranges
from wattlas.sources.storage import ensure_checkpoint_dir

LATIN_WORD_PATTERN = r"[A-Za-z\u00C0-\u00FF]+"

# A label is a code point plus one. Every word ends in the label END, which leads to state FINAL.
END, FINAL = 0, 0
LABEL_BITS = 21

# States and arcs of the one-edit transducer, for any labels a and b (eps is the empty label):
#
#     SAME     a:a -> SAME                    a:eps -> DROPPED (which stores a)
#     DROPPED  eps:b -> EDITED, if b > a      b:b -> EDITED, if b != a
#     EDITED   a:a -> EDITED
#
# The edit is always at the first difference, and transforms the longer or lexicographically smaller
# word into the other, so each neighbour pair is accepted along exactly one path.
SAME, DROPPED, EDITED = range(3)

# Row indices of a paths array: the acceptor state on each tape, the index of the first word still
# reachable on each tape, the dropped label, and the edit position.
UPPER, LOWER, UPPER_WORD, LOWER_WORD, DROPPED_LABEL, EDIT_AT = range(6)

# Approximate limit on the number of arcs traversed in one step.
MAX_ARCS = 1 << 18


@dataclass
class Acceptor:
    """A minimal deterministic acceptor with one initial state per vocabulary.

    Summing ``skipped`` over the arcs on a word's path gives its rank in its vocabulary.
    """

    initial_states: np.ndarray
    # The arcs of state s are in [first_arc[s], first_arc[s + 1]), sorted by label.
    first_arc: np.ndarray
    # Sorted lookup keys, one per arc: state << LABEL_BITS | label.
    keys: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray

    def arcs_from(self, paths: np.ndarray, tape: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each path repeated once per outgoing arc on ``tape``, and the arc indices."""
        arc_starts = self.first_arc[paths[tape]]
        n_arcs = self.first_arc[paths[tape] + 1] - arc_starts
        return np.repeat(paths, n_arcs, axis=1), concatenated_ranges(arc_starts, n_arcs)

    def follow(self, paths: np.ndarray, tape: int, arcs: np.ndarray) -> np.ndarray:
        """Advance each path along its arc on ``tape``."""
        next_paths = paths.copy()
        next_paths[tape] = self.targets[arcs]
        next_paths[UPPER_WORD if tape == UPPER else LOWER_WORD] += self.skipped[arcs]
        return next_paths

    def copy_label(self, paths: np.ndarray, arcs: np.ndarray) -> np.ndarray:
        """Advance both tapes by each upper arc's label, dropping paths with no lower match."""
        lookup_keys = paths[LOWER] << LABEL_BITS | self.labels[arcs]
        lower_arcs = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        is_match = self.keys[lower_arcs] == lookup_keys
        next_paths = self.follow(paths[:, is_match], UPPER, arcs[is_match])
        return self.follow(next_paths, LOWER, lower_arcs[is_match])


def build_minimal_acceptor(vocabularies: Iterable[list[str]]) -> Acceptor:
    """Build a minimal acceptor from sorted lists of distinct words (Daciuk et al., 2000).

    Once no later word can pass through a state, it is merged with any registered state that has
    the same arcs. All vocabularies therefore share the states of their common suffixes.
    """
    register, initial_states = {(): FINAL}, []
    for words in vocabularies:
        open_states, prev_word = [[]], ""
        for word in [*words, None]:
            prefix_len = 0 if word is None else len(commonprefix([prev_word, word]))
            while len(open_states) > prefix_len + 1:
                state = register.setdefault(tuple(open_states.pop()), len(register))
                open_states[-1].append(
                    (ord(prev_word[len(open_states) - 1]) + 1, state)
                )
            if word is not None:
                open_states += [[] for _ in word[prefix_len:]]
                open_states[-1].append((END, FINAL))
                prev_word = word
        initial_states.append(register.setdefault(tuple(open_states[0]), len(register)))

    # Each state is registered after its successors, so their word counts are already known.
    n_words = []
    for arcs in register:
        n_words.append(sum(n_words[target] for _, target in arcs) or 1)
    labels, targets = np.array([arc for arcs in register for arc in arcs], np.int64).T
    n_arcs = np.array([len(arcs) for arcs in register])
    first_arc = np.append(0, np.cumsum(n_arcs))
    sources = np.repeat(np.arange(len(n_arcs)), n_arcs)
    word_offsets = np.append(0, np.cumsum(np.array(n_words)[targets]))
    rank_offsets = word_offsets[:-1] - word_offsets[first_arc[sources]]
    keys = sources << LABEL_BITS | labels
    return Acceptor(
        np.array(initial_states), first_arc, keys, labels, targets, rank_offsets
    )


def find_one_edit_pairs(
    acceptor: Acceptor, word_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Find word pairs at edit distance 1 within each of the acceptor's vocabularies.

    Yields arrays of three rows: the indices of the two words, starting from each vocabulary's entry
    in ``word_offsets``, and the position of their first difference. The composition of acceptor,
    one-edit transducer and acceptor is never materialised. Only states reachable from the initial
    states are visited, depth-first and in batches of paths.
    """
    start = acceptor.initial_states
    zeros = 0 * word_offsets
    stack = [(SAME, np.stack([start, start, word_offsets, word_offsets, zeros, zeros]))]
    out_degree = np.diff(acceptor.first_arc)
    while stack:
        state, paths = stack.pop()
        if paths.shape[1] > 1 and out_degree[paths[[UPPER, LOWER]]].sum() > MAX_ARCS:
            stack += [(state, half) for half in np.array_split(paths, 2, axis=1)]
            continue

        branches, arcs = acceptor.arcs_from(paths, UPPER)
        labels = acceptor.labels[arcs]
        if state == SAME:
            dropped = acceptor.follow(
                branches[:, labels != END], UPPER, arcs[labels != END]
            )
            dropped[DROPPED_LABEL] = labels[labels != END]
            unedited = dropped.copy()
            unedited[[LOWER, LOWER_WORD]] = unedited[[UPPER, UPPER_WORD]]
            unedited[EDIT_AT] += 1
            successors = [(SAME, unedited), (DROPPED, dropped)]
        elif state == DROPPED:
            is_different = labels != branches[DROPPED_LABEL]
            deletions = acceptor.copy_label(
                branches[:, is_different], arcs[is_different]
            )
            branches, arcs = acceptor.arcs_from(paths, LOWER)
            is_greater = acceptor.labels[arcs] > branches[DROPPED_LABEL]
            substitutions = acceptor.follow(
                branches[:, is_greater], LOWER, arcs[is_greater]
            )
            successors = [(EDITED, np.hstack([deletions, substitutions]))]
        else:
            accepted = paths[:, paths[UPPER] == FINAL]
            if accepted.size:
                yield accepted[[UPPER_WORD, LOWER_WORD, EDIT_AT]]
            successors = [(EDITED, acceptor.copy_label(branches, arcs))]
        stack += [(state, paths) for state, paths in successors if paths.size]


def word_partition_key() -> Column:
    """Compute the partition key from the ``word``, ``length``, ``low`` and ``high`` columns.

    A partition holds the neighbour pairs whose shorter word has that length and whose first
    difference is in [low, high). Such words share their first ``low`` and last ``length - high``
    characters.
    """
    word = F.col("word")
    suffix_len = F.greatest(F.col("length") - F.col("high"), F.lit(0))
    return F.xxhash64(
        "length", "low", "high", F.left(word, F.col("low")), F.right(word, suffix_len)
    )


def assign_word_partitions(
    vocabulary: DataFrame, max_partition_words: int
) -> tuple[DataFrame, int]:
    """Assign words to partitions, and return the assignments and their row count.

    Each neighbour pair belongs to exactly one partition. An oversized partition is split by
    bisecting its range of edit positions. Each half fixes more characters, and at a single position
    only one or two can vary. Partition size is therefore bounded by the larger of
    ``max_partition_words`` and the alphabet size squared, regardless of skew.
    """
    length = F.col("length")
    low = F.col("low")
    high = F.col("high")
    assignments = vocabulary.select(
        "word",
        "n",
        F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length"),
    ).withColumns({"low": F.lit(0), "high": length + 1})
    while True:
        assignments = assignments.withColumn("partition", word_partition_key())
        partition_sizes = (
            assignments.filter(high - low > 1).groupBy("partition").count()
        )
        oversized = partition_sizes.filter(
            F.col("count") > max_partition_words
        ).checkpoint()
        if not (n_oversized := oversized.count()):
            return assignments, assignments.count()

        mid = F.shiftright(low + high, 1)
        halves = F.array(
            F.struct(low, mid.alias("high")), F.struct(mid.alias("low"), high)
        )
        should_split = F.col("count").isNotNull() & (high - low > 1)
        ranges = F.when(should_split, halves).otherwise(F.array(F.struct(low, high)))
        assignments = (
            salted_join(
                assignments, oversized, ["partition"], ["word"], "left", n_oversized
            )
            .select("word", "n", "length", F.inline(ranges))
            .checkpoint()
        )


def near_words(dealt: pa.Table) -> pa.Table:
    """Return each word's neighbour count and most frequent neighbour per partition.

    Words with no neighbours are omitted.
    """
    partitions = defaultdict(list)
    columns = (dealt[name].to_pylist() for name in ("word", "length", "low", "high"))
    for row_idx, (word, length, low, high) in enumerate(zip(*columns)):
        end = len(word) - max(length - high, 0)
        partitions[length, low, high, word[:low], word[end:]].append(
            (word[low:end], row_idx)
        )
    groups = [sorted(members) for members in partitions.values() if len(members) > 1]

    # Words are indexed by partition, then by the infix between the shared prefix and suffix.
    rows = dealt.take(
        np.array([row_idx for members in groups for _, row_idx in members], np.int64)
    )
    is_shorter = pc.utf8_length(rows["word"]).to_numpy() == rows["length"].to_numpy()
    n_positions = rows["high"].to_numpy() - rows["low"].to_numpy()
    ranked_words = rows.select(["n", "word"]).append_column(
        "number", [np.arange(len(rows))]
    )
    ranked_words = ranked_words.sort_by([("n", "descending"), ("word", "ascending")])
    ranks = np.argsort(ranked_words["number"].to_numpy())

    n_neighbours = np.zeros(len(rows), np.int64)
    best_rank = np.full(len(rows), len(rows))
    if groups:
        acceptor = build_minimal_acceptor(
            [infix for infix, _ in members] for members in groups
        )
        word_offsets = np.cumsum([0, *map(len, groups[:-1])])
        for upper, lower, edit_pos in find_one_edit_pairs(acceptor, word_offsets):
            in_partition = is_shorter[lower] & (edit_pos < n_positions[lower])
            pairs = np.stack([upper, lower])[:, in_partition]
            np.add.at(n_neighbours, pairs.ravel(), 1)
            np.minimum.at(best_rank, pairs.ravel(), ranks[pairs[::-1].ravel()])

    forms = ranked_words.take(best_rank[n_neighbours > 0])
    matches = pa.table({"word": rows["word"], "n_near": n_neighbours}).filter(
        n_neighbours > 0
    )
    return matches.append_column("form", forms["word"]).append_column(
        "form_n", forms["n"]
    )


def resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Resolve each ``word``'s chain of ``form`` links to its ``root`` by pointer jumping."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    n_words = roots.count()
    while True:
        next_hops = roots.toDF("root", "further")
        joined = salted_join(
            roots, next_hops, ["root"], ["word"], "left", n_words
        ).checkpoint()
        if joined.dropna(subset="further").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))


def extract_document_words(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Explode each full ``text`` into (``doc_id``, ``word``) rows, with A-Z lower-cased.

    A word is a maximal match of ``pattern``. Null and empty texts produce no rows, null ids and
    duplicate rows are preserved, and other columns are ignored.
    """
    lower_text = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lower_text, F.lit(pattern), 0)
    return docs.select("doc_id", F.explode(words).alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    max_partition_words: int = 50_000,
) -> DataFrame:
    """Group the spelling variants in ``occurrences``, which has one row per ``word`` occurrence.

    Returns one row per word with at least ``min_length`` code points and ``min_count`` occurrences:
    ``word``, its count ``n``, its neighbour count ``n_near``, its ``form`` with count ``form_n``,
    and its ``root``. The form is the most frequent neighbour, with ties broken by code-point order,
    if that is at least ``min_ratio`` times as frequent as the word; otherwise it is null. The root
    is the end of the chain of forms, or the word itself if it has no form.

    The search is exact, and ``max_partition_words`` only bounds the work per task. Null words and
    other columns are ignored, and empty input returns no rows. A very long word takes time linear
    in its length, and only if another word has nearly the same length.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be commoner than its variant, or forms could form a circle."
        )
    ensure_checkpoint_dir(occurrences.sparkSession)
    vocabulary = (
        occurrences.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
        .checkpoint()
    )

    # Bucket small partitions so that each task builds and traverses one reasonably sized acceptor.
    assignments, n_assignments = assign_word_partitions(vocabulary, max_partition_words)
    bucket = F.pmod(
        "partition", F.lit(math.ceil(n_assignments / max_partition_words) or 1)
    )
    most_frequent = F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form"))
    neighbour_stats = (
        assignments.withColumn("bundle", bucket)
        .groupBy("bundle")
        .applyInArrow(near_words, "word string, n_near long, form string, form_n long")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), most_frequent.alias("commonest"))
    )

    form_count = -F.col("commonest.minus_n")
    has_form = form_count >= min_ratio * F.col("n")
    words = (
        vocabulary.join(neighbour_stats, "word", "left")
        .withColumn("form", F.when(has_form, F.col("commonest.form")))
        .withColumn("form_n", F.when(has_form, form_count))
        .drop("commonest")
        .checkpoint()
    )
    return words.join(
        resolve_root_forms(words.dropna(subset="form")), "word", "left"
    ).select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        "form_n",
    )
