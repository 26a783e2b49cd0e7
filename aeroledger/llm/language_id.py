"""Span-level language identification for mixed-language text.

A word's script restricts its candidates to the languages that used that script in the training data. Candidates are
scored with naive Bayes over character n-grams. Viterbi decoding then labels all words of a text jointly, with a
penalty for each language switch so that a single foreign name is not enough to start a new span.

Training uses all labelled texts, with counts pre-aggregated in each task before the shuffle. N-grams are hashed into a
fixed number of buckets, which bounds the model size per language, and weights are stored sparsely, so any number of
languages is supported. Inference requires no shuffle.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.llm.batches import (
    CHUNK_BYTES,
    BroadcastModel,
    BatchTransform,
    to_list_array,
    to_struct_array,
    chunks,
    extend,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    flatten_text_bytes,
)
from aeroledger.llm.columns import column, text_or_empty
from aeroledger.llm.words import Words

UNDETERMINED = "und"
# Minimum fraction of a language's letters that must be in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.02
# Maximum penalty, in nats, that a single word can contribute against a language that uses its script.
MAX_WORD_EVIDENCE = 6.0

# The main Unicode blocks of each script. All other letters are grouped into one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 1
_NO_LETTER = _NUM_SCRIPTS
_BUCKET_BITS, _LONGEST_GRAM = 16, 4
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Interpolation weight of the background distribution (the mean over all languages) in each n-gram distribution.
_SMOOTHING = 0.01
_EXCLUDED_SCORE = -1e4
# Maximum number of languages a task buffers counts for before flushing them.
_LANGUAGE_BATCH_SIZE = 128


class LanguageModel(NamedTuple):
    """A script-by-language usage mask (`writes`) and sparse log `weights` for each language's n-gram buckets.

    Weights use a CSR layout: consecutive `offsets` delimit a bucket's `weights` and their language indices (`users`).
    """

    languages: list[str]
    writes: np.ndarray
    offsets: np.ndarray
    users: np.ndarray
    weights: np.ndarray

    def evidence(self, ngram_buckets: list[np.ndarray]) -> np.ndarray:
        """Sum the log weights of the given n-gram buckets for each position and language."""
        is_used = np.zeros(_NUM_BUCKETS + 1, bool)
        for buckets in ngram_buckets:
            is_used[buckets] = True
        used_buckets = np.flatnonzero(is_used)
        bucket_to_row = np.cumsum(is_used) - 1
        counts = np.diff(self.offsets)[used_buckets]
        weight_indices = concat_ranges(self.offsets[used_buckets], counts)
        dense_weights = np.full(
            (len(used_buckets), len(self.languages)), np.log(_SMOOTHING), np.float32
        )
        dense_weights[
            offsets_to_parent_indices(lengths_to_offsets(counts)),
            self.users[weight_indices],
        ] = self.weights[weight_indices]
        dense_weights[used_buckets == _NUM_BUCKETS] = 0
        return sum(
            dense_weights.take(bucket_to_row[buckets], axis=0)
            for buckets in ngram_buckets
        )


class _CharFeatures:
    """Per-character script and n-gram features for an array of words, with a space appended to each word."""

    def __init__(self, words: pa.Array) -> None:
        data, offsets = flatten_text_bytes(words)
        joined_text = (
            np.insert(data, offsets[1:], ord(" ")).tobytes().decode(errors="replace")
        )
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.int32)
        self.offsets = np.append(0, np.flatnonzero(code_points == ord(" ")) + 1)

        char_counts = np.bincount(code_points, minlength=1)
        symbol_lookup = np.zeros(len(char_counts), np.uint32)
        script_lookup = np.full(len(char_counts), _NO_LETTER, np.uint8)
        for code_point in np.flatnonzero(char_counts):
            category = unicodedata.category(chr(code_point))[0]
            if category in "LM":
                symbol_lookup[code_point] = ord(chr(code_point).lower()[0])
            if category == "L":
                script_lookup[code_point] = _script_index(code_point)
        self._symbols = symbol_lookup[code_points]
        self.scripts = script_lookup[code_points]

    def buckets(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the bucket of the n-gram ending at each character, or _NUM_BUCKETS if none.

        Characters other than letters and marks are word boundaries, which may appear only at the ends of an n-gram.
        """
        is_word_char = self._symbols != 0
        hashes = np.zeros(len(is_word_char), np.uint32)
        is_valid = is_word_char
        for length in range(1, _LONGEST_GRAM + 1):
            hashes = (np.roll(hashes, 1) + self._symbols + np.uint32(1)) * np.uint32(
                0x9E3779B1
            )
            hashes ^= hashes >> np.uint32(15)
            yield np.where(
                is_valid,
                hashes >> np.uint32(32 - _BUCKET_BITS),
                np.uint32(_NUM_BUCKETS),
            )
            is_valid = (
                is_word_char | np.roll(is_word_char, 1)
                if length == 1
                else np.roll(is_valid & is_word_char, 1)
            )


def train_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Train on all rows with a label other than `und` and at least one letter. Rows are not deduplicated."""
    labelled = docs.select(
        text_or_empty(text_col).alias("text"),
        column(lang_col).cast("string").alias("lang"),
    )
    labelled = labelled.filter(F.col("lang") != UNDETERMINED)
    partial_counts = labelled.mapInArrow(
        _count_features, "lang string, feature long, uses long"
    )
    totals = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    totals = totals.sort_by([("feature", "ascending"), ("lang", "ascending")])

    languages = sorted(totals["lang"].unique().to_pylist())
    language_ids = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    feature_ids = totals["feature"].to_numpy()
    counts = totals["uses"].to_numpy()
    is_ngram = feature_ids < _NUM_BUCKETS
    group_ids = 2 * language_ids + is_ngram
    frequencies = counts / np.bincount(group_ids, counts)[group_ids]

    # Reserve an extra script for non-letter characters and an extra bucket for positions where no n-gram ends.
    script_mask = np.zeros((_NUM_SCRIPTS + 1, len(languages)), bool)
    script_mask[feature_ids[~is_ngram] - _NUM_BUCKETS, language_ids[~is_ngram]] = (
        frequencies[~is_ngram] >= MIN_SCRIPT_SHARE
    )
    buckets = feature_ids[is_ngram]
    frequencies = frequencies[is_ngram]
    background = (
        np.bincount(buckets, frequencies)[buckets] / max(len(languages), 1) + 1e-9
    )
    weights = np.log((1 - _SMOOTHING) * frequencies / background + _SMOOTHING).astype(
        np.float32
    )
    offsets = lengths_to_offsets(np.bincount(buckets, minlength=_NUM_BUCKETS + 1))
    return LanguageModel(
        languages, script_mask, offsets, language_ids[is_ngram], weights
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    switch_penalty: float = 8.0,
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` to every row, based only on its text.

    `spans` lists single-language segments as (`lang`, `start`, `end`), using zero-based, end-exclusive character
    offsets. `lang_pred` is the language whose spans contain the most letters, with ties broken by name. `score` is the
    fraction of all letters in those spans times the probability of that language given their words. Letters in a script
    the language does not use are weighted by MIN_SCRIPT_SHARE in that fraction, so text in an unknown script scores
    near zero. Null texts and texts without letters are labelled `und` with score 0 and no spans, as are all texts if
    the model has no languages.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)
    fields = {
        "lang_pred": "string",
        "score": "double",
        "spans": "array<struct<lang: string, start: long, end: long>>",
    }
    transform = BatchTransform(
        text_col,
        fields,
        lambda texts: _label(texts, broadcast_model.get(), switch_penalty),
    )
    return extend(
        docs, transform, chunk_bytes=CHUNK_BYTES * 4 // max(len(model.languages), 4)
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best label for each word, given a word-by-label score matrix and texts starting at `offsets`.

    If consecutive words share a top label and their combined margin exceeds twice the switch penalty, every optimal
    path assigns them that label. These anchor runs split a text into short, independent segments, so even very long
    texts decode in few steps.
    """
    scores_by_label = np.ascontiguousarray(scores.T)
    labels = scores.argmax(axis=1)
    text_ids = offsets_to_parent_indices(offsets)
    is_top_label = np.arange(len(scores_by_label))[:, None] == labels
    margins = scores_by_label.max(axis=0) - np.where(
        is_top_label, -np.inf, scores_by_label
    ).max(axis=0)
    run_starts = np.flatnonzero(
        np.diff(text_ids * len(scores_by_label) + labels, prepend=-1)
    )
    is_anchor = np.repeat(
        np.add.reduceat(margins, run_starts) > 2 * penalty,
        np.diff(run_starts, append=len(labels)),
    )

    # Include the anchor word on either side of each segment, with its label fixed.
    decode_indices = np.flatnonzero(
        ~(is_anchor & np.roll(is_anchor, 1) & np.roll(is_anchor, -1))
    )
    is_fixed = is_anchor[decode_indices]
    segment_starts = np.flatnonzero(
        (np.diff(text_ids[decode_indices], prepend=-1) > 0)
        | (is_fixed & np.roll(is_fixed, 1))
    )
    masked_scores = np.where(
        is_fixed & ~is_top_label[:, decode_indices],
        -np.inf,
        scores_by_label[:, decode_indices],
    )
    labels[decode_indices] = _decode_best_paths(
        masked_scores, np.append(segment_starts, len(decode_indices)), penalty
    )
    return labels


def _decode_best_paths(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Run Viterbi decoding on a label-by-word score matrix for segments starting at `offsets`.

    All segments are decoded as one batch. Words are packed by position within their segment, longest segment first, so
    each step operates on contiguous columns.
    """
    lengths = np.diff(offsets)
    segment_ids = offsets_to_parent_indices(offsets)
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(active_counts)
    packed_indices = (
        step_offsets[np.arange(len(segment_ids)) - offsets[segment_ids]]
        + np.argsort(np.argsort(-lengths, kind="stable"))[segment_ids]
    )
    path_scores = np.empty(scores.shape, scores.dtype)
    path_scores[:, packed_indices] = scores
    transitions = list(
        zip(
            step_offsets.tolist(), step_offsets[1:].tolist(), active_counts[1:].tolist()
        )
    )

    for prev_start, curr_start, count in transitions:
        prev_scores = path_scores[:, prev_start : prev_start + count]
        path_scores[:, curr_start : curr_start + count] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )
    labels = path_scores.argmax(axis=0)
    should_keep_label = path_scores >= path_scores.max(axis=0) - penalty
    column_indices = np.arange(len(segment_ids))
    for prev_start, curr_start, count in reversed(transitions):
        curr_labels = labels[curr_start : curr_start + count]
        np.copyto(
            labels[prev_start : prev_start + count],
            curr_labels,
            where=should_keep_label[
                curr_labels, column_indices[prev_start : prev_start + count]
            ],
        )
    return labels[packed_indices]


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-gram buckets and scripts per language in a partition. Script feature ids follow the bucket ids."""
    totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS + _NUM_SCRIPTS))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            if language not in totals and len(totals) == _LANGUAGE_BATCH_SIZE:
                yield from _flush_counts(totals)
            for chunk in chunks([batch.filter(pc.equal(batch["lang"], language))]):
                codes, vocabulary = Words(chunk["text"]).encoded()
                features = _CharFeatures(vocabulary)
                char_weights = np.repeat(
                    np.bincount(codes), np.diff(features.offsets)
                ).astype(float)
                for buckets in features.buckets():
                    totals[language][:_NUM_BUCKETS] += np.bincount(
                        buckets, char_weights, _NUM_BUCKETS + 1
                    )[:-1]
                totals[language][_NUM_BUCKETS:] += np.bincount(
                    features.scripts, char_weights, _NUM_SCRIPTS + 1
                )[:-1]
    yield from _flush_counts(totals)


def _flush_counts(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while totals:
        language, counts = totals.popitem()
        feature_ids = np.flatnonzero(counts)
        feature_counts = counts[feature_ids].astype(np.int64)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_ids)),
                "feature": feature_ids,
                "uses": feature_counts,
            }
        )


def _score_words(
    words: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's per-language scores (0 for the best), letter count, and count of letters its candidates cover.

    A word's candidates are the languages whose scripts cover the largest number of its letters.
    """
    features = _CharFeatures(words)

    def sum_by_word(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, features.offsets[:-1], dtype=np.float32)

    covered_counts = sum_by_word(model.writes.take(features.scripts, axis=0))
    is_candidate = covered_counts == covered_counts.max(axis=1, keepdims=True)
    log_likelihoods = (
        sum_by_word(model.evidence(list(features.buckets()))) / _LONGEST_GRAM
    )
    log_likelihoods -= log_likelihoods.max(
        axis=1, keepdims=True, where=is_candidate, initial=-np.inf
    )
    scores = np.where(
        is_candidate, np.maximum(log_likelihoods, -MAX_WORD_EVIDENCE), _EXCLUDED_SCORE
    )
    return (
        scores,
        sum_by_word(features.scripts != _NO_LETTER),
        covered_counts.max(axis=1),
    )


def _label(texts: pa.Array, model: LanguageModel, penalty: float) -> list[pa.Array]:
    language_names = pa.array([*model.languages, UNDETERMINED])
    num_languages = len(model.languages)
    if not num_languages:
        empty_spans = to_struct_array(
            lang=language_names[:0], start=np.arange(0), end=np.arange(0)
        )
        zeros = np.zeros(len(texts) + 1, int)
        return [
            language_names.take(zeros[1:]),
            pa.array(zeros[1:], pa.float64()),
            to_list_array(empty_spans, zeros),
        ]

    words = Words(texts)
    codes, vocabulary = words.encoded()
    scores, letter_counts, covered_counts = _score_words(vocabulary, model)
    alpha_word_indices = np.flatnonzero(letter_counts[codes])
    scores, letter_counts, covered_counts = (
        values.take(codes[alpha_word_indices], axis=0)
        for values in (scores, letter_counts, covered_counts)
    )
    offsets = np.searchsorted(alpha_word_indices, words.offsets)
    labels, text_ids = viterbi(scores, offsets, penalty), offsets_to_parent_indices(
        offsets
    )

    span_first_words = np.flatnonzero(
        np.diff(text_ids * num_languages + labels, prepend=-1)
    )
    span_last_words = np.append(span_first_words, len(labels))[1:] - 1
    text_ids, labels = text_ids[span_first_words], labels[span_first_words]
    letters_by_language = np.zeros((len(texts), num_languages))
    np.add.at(
        letters_by_language,
        (text_ids, labels),
        np.add.reduceat(letter_counts, span_first_words, dtype=float),
    )
    predictions = np.where(
        letters_by_language.any(axis=1),
        letters_by_language.argmax(axis=1),
        num_languages,
    )
    log_likelihoods = np.zeros(letters_by_language.shape)
    matches_prediction = labels == predictions[text_ids]
    np.add.at(
        log_likelihoods,
        text_ids[matches_prediction],
        np.add.reduceat(scores, span_first_words, dtype=float)[matches_prediction],
    )
    probability = 1 / np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    ).sum(axis=1)
    uncovered_counts = np.bincount(
        text_ids[matches_prediction],
        np.add.reduceat(letter_counts - covered_counts, span_first_words, dtype=float)[
            matches_prediction
        ],
        len(texts),
    )
    letter_fraction = (
        letters_by_language.max(axis=1) - (1 - MIN_SCRIPT_SHARE) * uncovered_counts
    ) / np.maximum(letters_by_language.sum(axis=1), 1)

    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
    text_start, start, end = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            words.byte_offsets[text_ids],
            words.starts[alpha_word_indices[span_first_words]],
            words.ends[alpha_word_indices[span_last_words]],
        )
    )
    spans = to_struct_array(
        lang=language_names.take(labels), start=start - text_start, end=end - text_start
    )
    span_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    return [
        language_names.take(predictions),
        pa.array(letter_fraction * probability),
        to_list_array(spans, span_offsets),
    ]


def _script_index(code_point: int) -> int:
    for index, blocks in enumerate(SCRIPT_RANGES.values()):
        if any(first <= code_point <= last for first, last in blocks):
            return index
    return len(SCRIPT_RANGES)
