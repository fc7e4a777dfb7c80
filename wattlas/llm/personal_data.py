"""Detect and mask personal data (PII) in texts.

Four structured kinds are matched by regex: e-mail addresses, IP addresses, card numbers and
international phone numbers. Unstructured kinds, such as names and street addresses, are tagged by a
linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001) over the shapes
of neighbouring words. The CRF learns whichever kinds appear in a small labelled table.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattlas.llm.batches import bounded_batches, concatenated_ranges, text_bytes

# Regexes for structured PII, in tie-break order for spans with equal starts. The second e-mail
# alternative and the IP look-behind only skip starts that cannot match, which keeps scans linear.
PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
PREFILTER_PATTERN = re.compile(r"[0-9@]")
# A valid match contains one of these characters. Checking for them is far cheaper than a regex scan.
TRIGGER_CHARS = {"email": "@", "ip": string.digits, "card": string.digits, "phone": "+"}

# A token is scored on the features of the tokens at these relative offsets, including its own.
WINDOW_OFFSETS = [-2, -1, 0, 1, 2]

# The score of an invalid BIO transition: continuing a span that has not begun.
IMPOSSIBLE_SCORE = -1000.0

# The number of tokens scored per block, chosen to keep their sums in the CPU cache.
BLOCK_TOKENS = 4096

SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "base": pa.bool_()}
)
RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "spans": pa.list_(SPAN_TYPE), "masked": pa.string()}
)


@dataclass
class CrfTagger:
    """A CRF with BIO labels: 0 is outside, 2k + 1 begins kind k and 2k + 2 is inside it."""

    kinds: list[str]
    features: pa.Array
    # Indexed by window position, feature and label.
    emission: np.ndarray
    # Indexed by label and next label.
    transition: np.ndarray


def is_valid(kind: str, candidate: str) -> bool:
    """Apply the validation that a regex cannot express. Unstructured kinds always pass."""
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    match kind:
        case "email":
            return "@" in candidate
        case "ip":
            octets = [octet.lstrip("0").zfill(3) for octet in candidate.split(".")]
            return len(octets) == 4 and all(
                len(octet) == 3 and octet <= "255" for octet in octets
            )
        case "card":
            luhn_sum = sum(digits[-1::-2]) + sum(
                sum(divmod(2 * d, 10)) for d in digits[-2::-2]
            )
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        case "phone":
            return 10 <= len(digits) <= 15
    return True


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the leftmost non-overlapping matches of each regex that pass validation."""
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if any(char in text for char in TRIGGER_CHARS[kind])
        for match in pattern.finditer(text)
        if PREFILTER_PATTERN.search(match[0]) and is_valid(kind, match[0])
    ]


def extract_token_features(tokens: pa.Array) -> list[pa.Array]:
    """Return each token's shape, short shape, trailing-whitespace feature and lowercased word.

    ``McKay7`` has the shape ``XxXxx9`` and the short shape ``XxXx9``. There are far fewer shapes
    than tokens, so all characters are mapped as one array and only distinct shapes reach Python.
    """
    data, _ = text_bytes(tokens)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    shape_lookup = np.arange(codes.max() + 1, dtype="<u4")
    for code in np.flatnonzero(np.bincount(codes)):
        if (char := chr(code)).isalnum():
            shape_lookup[code] = ord(
                "9" if char.isdigit() else "X" if char.isupper() else "x"
            )
    offsets = 4 * np.append(0, np.cumsum(pc.utf8_length(tokens)))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(shape_lookup[codes])]
    shapes = pa.Array.from_buffers(
        pa.large_binary(), len(tokens), buffers
    ).dictionary_encode()

    shape_features = []
    for raw_shape in (
        shape.decode("utf-32-le") for shape in shapes.dictionary.to_pylist()
    ):
        shape = raw_shape.rstrip()
        short_shape = "".join(char for char, _ in groupby(shape))
        spacing = "tight" if shape == raw_shape else "spaced"
        shape_features.append(
            (f"shape {shape}", f"outline {short_shape}", f"{spacing} {short_shape}")
        )
    words = pc.utf8_lower(pc.utf8_rtrim_whitespace(tokens))
    return [
        *(pa.array(names).take(shapes.indices) for names in zip(*shape_features)),
        words,
    ]


def encode_features(features: list[pa.Array], known: pa.Array) -> np.ndarray:
    """Map token features to ids, and append a padding row for positions outside the line.

    Id 0 is for out-of-vocabulary features, 1 is for padding, and ``known`` features start at 2.
    """
    ids = [pc.index_in(names, known).fill_null(-2).to_numpy() + 2 for names in features]
    return np.vstack([np.column_stack(ids), np.ones(len(ids), np.int64)])


def split_tokens(texts: Sequence[str]) -> pa.Array:
    """Tokenise texts into one flat array. Python loops only over distinct characters, not tokens.

    A token is a word or a single other character, including trailing whitespace, or a text's
    leading whitespace. A newline is appended to each text, so its tokens total one character more
    than the text itself.
    """
    joined = "\n".join([*texts, ""])
    encoded = pa.array(
        np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ).dictionary_encode()
    alphabet = [chr(code) for code in encoded.dictionary.to_pylist()]
    char_ids = encoded.indices.to_numpy()

    is_word_char = np.array([char.isalnum() or char == "_" for char in alphabet])[
        char_ids
    ]
    is_token_start = np.array([not char.isspace() for char in alphabet])[char_ids]
    is_token_start[1:] &= ~(is_word_char[1:] & is_word_char[:-1])
    is_token_start[np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])] = True
    offsets = np.append(np.flatnonzero(is_token_start), len(char_ids))
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, pa.array(alphabet).take(char_ids)), ""
    )


def tokenise_lines(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the tokens of all texts as one flat array, and the line offsets into it."""
    # Tokenising allocates several per-character arrays, so process the texts in chunks.
    chunks = batched(texts, len(texts) // 16 + 1)
    tokens = (
        pa.chunked_array(map(split_tokens, chunks)).dictionary_encode().combine_chunks()
    )
    is_line_end = pc.match_substring(tokens.dictionary, "\n").take(tokens.indices)
    return tokens, np.append(0, np.flatnonzero(is_line_end) + 1)


def build_token_windows(
    tokens: pa.DictionaryArray, line_offsets: np.ndarray
) -> np.ndarray:
    """Return the token ids in each token's context window, padded with -1 outside its line."""
    radius = max(WINDOW_OFFSETS)
    padded = np.insert(tokens.indices.to_numpy(), np.repeat(line_offsets, radius), -1)
    centres = np.flatnonzero(padded >= 0)
    return np.stack([padded[centres + offset] for offset in WINDOW_OFFSETS])


def compute_time_major_order(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[slice]]:
    """Compute the time-major token order: every line's first token, then every second, and so on.

    Lines are sorted longest first, so the active lines always form a prefix and no padding is
    needed. Return each token's original position and the slice for each time step.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    line_indices = longest_first[concatenated_ranges(0 * batch_sizes, batch_sizes)]
    positions = starts[line_indices] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    return positions, [
        slice(*bounds) for bounds in pairwise([0, *np.cumsum(batch_sizes).tolist()])
    ]


def pack_time_major(
    tokens: pa.DictionaryArray, line_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Pack all lines in time-major order; return token positions, windows and time step slices."""
    positions, steps = compute_time_major_order(
        line_offsets[:-1], np.diff(line_offsets)
    )
    return (
        positions,
        build_token_windows(tokens, line_offsets).take(positions, axis=1),
        steps,
    )


def compute_emission_scores(
    tagger: CrfTagger, features: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Score every label for every token, given the feature ids of each distinct token.

    The result is column-major (contiguous per label) to match the decoder's access pattern.
    """
    # Most words are out of vocabulary and differ only in shape, leaving few distinct rows to sum.
    keys = np.ravel_multi_index(features.T, features.max(axis=0) + 1)
    _, unique_indices, inverse = np.unique(keys, return_index=True, return_inverse=True)
    tables = [
        weights[features[unique_indices]].sum(axis=1) for weights in tagger.emission
    ]
    scores = np.empty((windows.shape[1], len(tagger.transition)), np.float32, order="F")
    for start in range(0, len(scores), BLOCK_TOKENS):
        block = slice(start, start + BLOCK_TOKENS)
        row_indices = inverse.take(windows[:, block])
        scores[block] = sum(
            table.take(rows, axis=0) for table, rows in zip(tables, row_indices)
        )
    scores[windows[WINDOW_OFFSETS.index(-1)] < 0, 2::2] = IMPOSSIBLE_SCORE
    return scores


def viterbi(
    scores: np.ndarray, transition: np.ndarray, steps: list[slice]
) -> np.ndarray:
    """Return the labels of the best path through each line, for tokens in time-major order."""
    best = scores.T.copy()
    for prev_step, step in pairwise(steps):
        prev_best = best[:, prev_step][:, : step.stop - step.start]
        best[:, step] += (prev_best[:, None, :] + transition[:, :, None]).max(axis=0)

    # Recomputing each argmax while backtracking is cheaper than storing all backpointers.
    labels = np.empty(len(scores), np.intp)
    next_labels = labels[:0]
    for step in reversed(steps):
        best[:, step][:, : len(next_labels)] += transition[:, next_labels]
        labels[step] = next_labels = best[:, step].argmax(axis=0)
    return labels


def may_contain_span(
    scores: np.ndarray, transition: np.ndarray, line_offsets: np.ndarray
) -> np.ndarray:
    """Return, for each line, whether any path could outscore the all-outside path.

    Such a path needs a run of in-span tokens that scores higher than labelling them outside. Each
    token's best label and best incoming transition give an upper bound on that gain, and prefix
    sums then find the best run.
    """
    starts = line_offsets[:-1]
    lengths = np.diff(line_offsets)
    outside = scores[:, 0] + transition[0, 0]
    entry_gain, extend_gain = np.full((2, len(scores)), IMPOSSIBLE_SCORE, np.float32)
    for label in range(1, len(transition)):
        gain = scores[:, label] - outside
        np.maximum(entry_gain, gain + transition[0, label], out=entry_gain)
        np.maximum(extend_gain, gain + transition[1:, label].max(), out=extend_gain)
    entry_gain[starts] = (
        scores[starts, 1:].max(axis=1, initial=IMPOSSIBLE_SCORE) - scores[starts, 0]
    )
    exit_gain = transition[:, 0].max() - transition[0, 0]

    # Decoding accumulates in float32, so add a per-token margin for rounding error.
    magnitude = np.add.reduceat(np.abs(outside), starts) + abs(IMPOSSIBLE_SCORE)
    cum_gain = np.cumsum(
        extend_gain + np.repeat(4 * np.spacing(magnitude), lengths), dtype=np.float64
    )
    prev_cum_gain = np.append(0, cum_gain[:-1])
    best_run_gain = cum_gain + np.maximum.accumulate(
        entry_gain - extend_gain - prev_cum_gain
    )
    return np.maximum.reduceat(best_run_gain, starts) + exit_gain >= 0


def viterbi_decode(
    tagger: CrfTagger, tokens: pa.DictionaryArray, line_offsets: np.ndarray
) -> np.ndarray:
    """Return each token's best-path label, running Viterbi only on lines that may have a span."""
    features = encode_features(
        extract_token_features(tokens.dictionary), tagger.features
    )
    scores = compute_emission_scores(
        tagger, features, build_token_windows(tokens, line_offsets)
    )
    is_candidate = may_contain_span(scores, tagger.transition, line_offsets)
    positions, steps = compute_time_major_order(
        line_offsets[:-1][is_candidate], np.diff(line_offsets)[is_candidate]
    )
    scores = scores.T.take(positions, axis=1).T
    labels = np.zeros(len(tokens), np.intp)
    labels[positions] = viterbi(scores, tagger.transition, steps)
    return labels


def compute_expected_counts(
    scores: np.ndarray, transition: np.ndarray, steps: list[slice]
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward; return per-token label marginals and expected transition counts."""
    emit = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    trans = np.exp(transition, dtype=np.float64)
    forward = emit / emit.sum(axis=1, keepdims=True)
    backward = np.ones_like(emit)
    for prev_step, step in pairwise(steps):
        forward_msg = forward[prev_step][: step.stop - step.start] @ trans
        emit[step] /= (forward_msg * emit[step]).sum(axis=1, keepdims=True)
        forward[step] = forward_msg * emit[step]

    transition_counts = np.zeros_like(trans)
    for step, prev_step in pairwise(reversed(steps)):
        backward_msg = emit[step] * backward[step]
        backward[prev_step][: len(backward_msg)] = backward_msg @ trans.T
        transition_counts += (
            forward[prev_step][: len(backward_msg)].T @ backward_msg * trans
        )
    return forward * backward, transition_counts


def train_tagger(
    labelled: DataFrame,
    max_examples: int = 3000,
    max_example_chars: int = 1000,
    epochs: int = 60,
    l2_penalty: float = 0.1,
) -> CrfTagger:
    """Fit a tagger to ``text`` and its ``spans`` (kind, start, end) by L2-regularised likelihood.

    Training uses up to ``max_examples`` distinct rows, sampled by hash from those with at most
    ``max_example_chars`` characters. Null spans are treated as empty. With no examples, the tagger
    predicts no spans.
    """
    examples = (
        labelled.select("text", F.array_compact("spans").alias("spans"))
        .where(F.length("text") <= max_example_chars)
        .distinct()
        .orderBy(F.xxhash64("text", "spans"))
        .take(max_examples)
    )
    texts = [text for text, _ in examples] or [""]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    spans = [
        (
            span.kind,
            text_start + span.start,
            text_start + min(span.end, len(example.text)),
        )
        for text_start, example in zip(text_starts, examples)
        for span in example.spans or []
        if None not in tuple(span)
    ]
    kinds = sorted({kind for kind, _, _ in spans})
    n_labels = 2 * len(kinds) + 1

    tokens, line_offsets = tokenise_lines(texts)
    lengths = pc.utf8_length(tokens.dictionary).take(tokens.indices).to_numpy()
    token_starts = np.cumsum(lengths) - lengths
    label_ids = np.zeros(len(tokens), np.intp)
    for kind, start, end in spans:
        first, last = np.searchsorted(token_starts, [start, end])
        label_ids[first:last] = 2 * kinds.index(kind) + 1
        label_ids[np.setdiff1d(np.arange(first + 1, last), line_offsets)] += 1

    # Drop rare features, which would overfit their few examples.
    raw_features = extract_token_features(tokens.dictionary)
    counts = pa.concat_arrays(
        [names.take(tokens.indices) for names in raw_features]
    ).value_counts()
    vocabulary = counts.field("values").filter(
        pc.greater_equal(counts.field("counts"), 5)
    )
    features = encode_features(raw_features, vocabulary)

    positions, windows, steps = pack_time_major(tokens, line_offsets)
    true_labels = np.eye(n_labels)[label_ids[positions]]
    true_transitions = sum(
        true_labels[prev_step][: step.stop - step.start].T @ true_labels[step]
        for prev_step, step in pairwise(steps)
    )
    window_features = features[windows]

    n_features = len(vocabulary) + 2
    emission = np.zeros((len(WINDOW_OFFSETS), n_features, n_labels), np.float32)
    transition = np.zeros((n_labels, n_labels), np.float32)
    for inside in range(2, n_labels, 2):
        transition[: inside - 1, inside] = transition[inside + 1 :, inside] = (
            IMPOSSIBLE_SCORE
        )
    tagger = CrfTagger(kinds, vocabulary, emission, transition)
    parameters = [emission, transition]
    updates = [np.full_like(weights, 0.1) for weights in parameters]
    for _ in range(epochs):
        scores = np.ascontiguousarray(
            compute_emission_scores(tagger, features, windows)
        )
        marginals, expected_transitions = compute_expected_counts(
            scores, transition, steps
        )
        errors = np.repeat((marginals - true_labels).T, len(raw_features), axis=1)
        feature_gradients = [
            [
                np.bincount(ids.ravel(), label_errors, n_features)
                for label_errors in errors
            ]
            for ids in window_features
        ]
        gradients = [
            np.swapaxes(feature_gradients, 1, 2),
            expected_transitions - true_transitions,
        ]
        # Rprop: grow a weight's update while it opposes the gradient; otherwise halve and reverse it.
        for weights, gradient, update in zip(parameters, gradients, updates):
            is_descent = update * (gradient + l2_penalty * weights) < 0
            update[:] = np.clip(update * np.where(is_descent, 1.2, -0.5), -0.5, 0.5)
            weights += update * (weights != IMPOSSIBLE_SCORE)
    return tagger


def predict_spans(
    texts: list[str], tagger: CrfTagger
) -> list[list[tuple[str, int, int]]]:
    """Decode all lines of the texts in one batch, and return each text's spans in code points."""
    tokens, line_offsets = tokenise_lines(texts)
    labels = viterbi_decode(tagger, tokens, line_offsets)

    is_continuation = np.append((labels > 0) & (labels % 2 == 0), False)
    first_tokens = np.flatnonzero((labels > 0) & ~is_continuation[:-1])
    last_tokens = np.flatnonzero((labels > 0) & ~is_continuation[1:])

    lengths = pc.utf8_length(tokens.dictionary).take(tokens.indices).to_numpy()
    token_starts = np.cumsum(lengths) - lengths
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    spans = [[] for _ in texts]
    for first, last in zip(first_tokens, last_tokens):
        row = np.searchsorted(text_starts, token_starts[first], side="right") - 1
        start, last_start = (token_starts[[first, last]] - text_starts[row]).tolist()
        end = last_start + len(tokens[last].as_py().rstrip())
        kind_index = labels[first] // 2
        if end > start:
            spans[row].append((tagger.kinds[kind_index], start, end))
    return spans


def find_personal_data(docs: DataFrame, tagger: CrfTagger) -> DataFrame:
    """Detect and mask PII in the full ``text`` of every row, in one pass without a shuffle.

    Return one row per input row: ``doc_id``, its ``spans`` (kind, start, end, base) as
    end-exclusive code point offsets, and the ``masked`` text, in which a tag such as ``<email>``
    replaces each span. ``base`` flags regex matches, which are always retained. A tagger span is
    added unless it overlaps a regex match or fails validation for its kind. Spans are ordered by
    start, and then by kind as in ``PATTERNS``.

    A null text has no spans and stays null. Null ids and duplicate rows pass through, other columns
    are ignored, and empty input returns no rows. Spans may have any length. Decoding is vectorised
    across lines that may contain a span, so one very long such line takes seconds per megabyte.
    """

    def mask_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            texts = batch["text"].to_pylist()
            predictions = predict_spans([text or "" for text in texts], tagger)
            rows = []
            for doc_id, text, crf_spans in zip(
                batch["doc_id"].to_pylist(), texts, predictions
            ):
                spans = [(*span, True) for span in find_pattern_spans(text or "")]
                in_regex_span = np.zeros(len(text or ""), bool)
                for _, start, end, _ in spans:
                    in_regex_span[start:end] = True
                for kind, start, end in crf_spans:
                    if (
                        is_valid(kind, text[start:end])
                        and not in_regex_span[start:end].any()
                    ):
                        spans.append((kind, start, end, False))
                spans.sort(key=lambda span: span[1])

                parts, cursor = [], 0
                for kind, start, end, _ in spans:
                    parts += (
                        [text[cursor:start], f"<{kind}>"] if start >= cursor else []
                    )
                    cursor = max(cursor, end)
                rows.append((doc_id, spans, text and "".join(parts) + text[cursor:]))
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(RESULT_SCHEMA))
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(mask_batches, from_arrow_schema(RESULT_SCHEMA))


def summarise_spans(detections: DataFrame) -> DataFrame:
    """Summarise the output of ``find_personal_data`` in a report that contains no PII.

    Each row has its count of regex (base) spans per kind, their SHA-256 as ``base_sha256``, and
    all its ``spans``. Both serialise spans as comma-separated ``kind:start:end`` entries.
    """

    def serialise_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.base)
    return detections.select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(serialise_spans(base_spans), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )
