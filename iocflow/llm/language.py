"""Language identification with span-level labels for multilingual text.

Texts are tokenized into single-script words. A word's script determines its candidate languages,
which are scored on its character n-grams. Viterbi decoding then finds the best label sequence
over all words, with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit

from iocflow.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    list_array,
    map_text,
    find_run_starts,
    split_batches,
    struct_array,
    expand_ragged_indices,
)
from iocflow.llm.columns import to_valid_utf8
from iocflow.llm.shipping import Batches, map_batches
from iocflow.llm.words import TokenizedTexts, distinct, letters

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PREDICTION_SCHEMA = "language string, score double, spans array<struct<start int, end int, language string>>"

# Unicode blocks of the major scripts. All other letters are grouped into one extra script class.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NGRAM_ORDERS = (1, 3)
_NUM_BUCKETS = 1 << 17
_NUM_SCRIPT_CLASSES = len(SCRIPT_RANGES) + 2
# A language uses a script if at least this fraction of its words are in it. Words in any other
# script always score lower for that language than words in a script it uses.
_MIN_SCRIPT_SHARE = 0.02
_WORST_OWN_WORD, _FOREIGN_SCRIPT = -8.0, -100.0
# Scoring allocates a words-by-languages matrix, so slices shrink as languages are added.
_SLICE_CELLS = 16 * SLICE_BYTES


@dataclass(frozen=True)
class Profiles:
    """Per-language n-gram log probabilities (by hash bucket) and script usage flags.

    Each table has one column per entry of ``languages``, ordered by descending frequency.
    """

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> "Profiles":
        """Build profiles from rows of n-gram counts followed by rows of per-script word counts."""
        parts = np.split(counts, [_NUM_BUCKETS])
        ngram_freqs, script_freqs = (
            part / np.maximum(part.sum(axis=0), 1) for part in parts
        )
        smoothed = (
            0.99 * ngram_freqs + 0.01 * ngram_freqs.mean(axis=1, keepdims=True) + 1e-12
        )
        return cls(
            languages,
            np.log(smoothed).astype(np.float32),
            script_freqs >= _MIN_SCRIPT_SHARE,
        )

    def word_scores(self, words: TokenizedTexts) -> np.ndarray:
        """Return log likelihoods by word and language, relative to each word's best candidate."""
        inverse, unique_indices = distinct(words.hashes)
        scores = np.zeros((len(unique_indices), len(self.languages)), np.float32)
        for buckets, sizes in _hash_ngrams(words, unique_indices):
            log_probs = self.log_probabilities.take(buckets, axis=0)
            scores += np.add.reduceat(
                log_probs, sizes_to_offsets(sizes)[:-1], axis=0
            ) / (len(_NGRAM_ORDERS) + 1)
        is_candidate = self.uses_script[words.classes[unique_indices]]
        scores -= scores.max(axis=1, where=is_candidate, initial=-np.inf, keepdims=True)
        scores = np.where(
            is_candidate, np.maximum(scores, _WORST_OWN_WORD), _FOREIGN_SCRIPT
        )
        scores[~is_candidate.any(axis=1)] = 0
        return scores.take(inverse, axis=0)

    def verdicts(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        """Return a ``PREDICTION_SCHEMA`` struct for each text."""
        words = TokenizedTexts(texts.to_pylist(), _build_script_lookup())
        num_languages = len(self.languages)
        scores = self.word_scores(words)
        labels = viterbi_decode(scores, words.counts, switch_penalty)
        first_words = find_run_starts(words.owners, labels)
        last_words = np.append(first_words, len(labels))[1:] - 1
        text_ids = words.owners[first_words]
        span_labels = labels[first_words]

        letter_counts = np.zeros((len(texts), num_languages))
        np.add.at(
            letter_counts,
            (text_ids, span_labels),
            np.add.reduceat(words.ends - words.starts, first_words),
        )
        dominant_labels = letter_counts.argmax(axis=1)
        is_dominant = span_labels == dominant_labels[text_ids]
        logits = np.zeros((len(texts), num_languages))
        np.add.at(
            logits,
            text_ids[is_dominant],
            np.add.reduceat(scores, first_words, axis=0)[is_dominant],
        )
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)

        language_codes = pa.array([*self.languages, UNDETERMINED])
        spans = struct_array(
            start=(words.starts[first_words] - words.origins[text_ids]).astype(
                np.int32
            ),
            end=(words.ends[last_words] - words.origins[text_ids]).astype(np.int32),
            language=language_codes.take(span_labels),
        )
        return struct_array(
            language=language_codes.take(
                np.where(words.counts > 0, dominant_labels, num_languages)
            ),
            score=confidence
            * letter_counts.max(axis=1)
            / np.maximum(letter_counts.sum(axis=1), 1),
            spans=list_array(
                spans, np.searchsorted(text_ids, np.arange(len(texts) + 1))
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier backed by broadcast ``Profiles`` (about 0.5 MB per language)."""

    profiles: Broadcast

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit the model by counting n-grams and scripts in ``text`` where ``lang`` is not null.

        If there are no labeled rows, the model's only language is ``und``.
        """
        labeled_df = docs.where(col("lang").isNotNull()).select(
            "lang", to_valid_utf8().alias("text")
        )
        lang_counts_df = (
            labeled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
        )
        languages = [row.lang for row in lang_counts_df.take(MAX_LANGUAGES + 1)] or [
            UNDETERMINED
        ]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        shape = (_NUM_BUCKETS + _NUM_SCRIPT_CLASSES, len(languages))

        def count_partition(batches: Batches) -> Batches:
            counts = np.zeros(shape, np.int64)
            for batch in split_batches(batches, 2 * SLICE_BYTES):
                _count_ngrams(counts, batch["text"], batch["language"].to_numpy())
            flat_indices = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": flat_indices, "count": counts.ravel()[flat_indices]}
            )

        language_index = (array_position(lit(languages), col("lang")) - 1).alias(
            "language"
        )
        totals = (
            map_batches(
                labeled_df.select("text", language_index),
                count_partition,
                "cell bigint, count bigint",
            )
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(shape, np.float32)
        counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        profiles = Profiles.from_counts(languages, counts)
        return cls(docs.sparkSession.sparkContext.broadcast(profiles))

    def identify(
        self, text: Column | str = "text", switch_penalty: float = 12.0
    ) -> Column:
        """Return a struct column with each text's ``language``, ``score`` and language ``spans``.

        Span offsets are in code points, end exclusive. ``language`` is the one covering the most
        letters, and ``score`` is its fraction of the letters times the probability that those
        words are in that language rather than another.

        Null texts and texts without letters get ``und``, score 0 and no spans. Ties, such as on an
        unknown script, resolve to the language with the most training rows.
        """
        profiles = self.profiles
        max_slice_bytes = _SLICE_CELLS // max(len(profiles.value.languages), 4)
        return map_text(
            text,
            lambda texts: profiles.value.verdicts(texts, switch_penalty),
            PREDICTION_SCHEMA,
            max_slice_bytes,
        )


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximise the sum of ``scores[word, label]`` minus a ``penalty`` per
    switch. ``word_counts`` holds each text's length. Each Viterbi step is vectorised across texts.
    """
    text_ids, steps = expand_ragged_indices(word_counts)
    length_rank = np.argsort(np.argsort(-word_counts, kind="stable"))
    step_offsets = sizes_to_offsets(np.bincount(steps))
    # Row ``step_offsets[s] + r`` corresponds to word s of the r-th longest text.
    word_to_row = step_offsets[steps] + length_rank[text_ids]
    row_to_word = np.empty_like(word_to_row)
    row_to_word[word_to_row] = np.arange(len(word_to_row))

    # Forward pass: score the best path ending in each label, relative to the best path overall.
    path_scores = np.ascontiguousarray(scores.take(row_to_word, axis=0).T)
    previous = np.zeros((scores.shape[1], len(word_counts)), scores.dtype)
    for start, end in zip(step_offsets.tolist(), step_offsets[1:].tolist()):
        current = path_scores[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= current.max(axis=0)
        previous = current

    # Backtrack one span per iteration: keep a label until it trails by more than the penalty.
    text_offsets = sizes_to_offsets(word_counts)
    word_indices = np.arange(len(word_to_row), dtype=np.int32)
    last_switch = np.where(
        (path_scores < -penalty).take(word_to_row, axis=1), word_indices, -1
    )
    np.maximum.accumulate(last_switch, axis=1, out=last_switch)
    span_labels = np.full(len(word_to_row), -1, np.int16)
    first_words = text_offsets[:-1][word_counts > 0]
    last_words = text_offsets[1:][word_counts > 0] - 1
    while len(last_words):
        labels = path_scores[:, word_to_row[last_words]].argmax(axis=0)
        starts = np.maximum(last_switch[labels, last_words] + 1, first_words)
        span_labels[starts] = labels
        first_words, last_words = (
            first_words[starts > first_words],
            starts[starts > first_words] - 1,
        )
    starts = np.flatnonzero(span_labels >= 0)
    return np.repeat(span_labels[starts], np.diff(starts, append=len(word_to_row)))


@cache
def _build_script_lookup() -> np.ndarray:
    """Build a lookup table from code point to script id (from 1 for letters, 0 otherwise)."""
    script_ids = np.full(len(letters()), len(SCRIPT_RANGES) + 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id
    return script_ids * letters()


def _hash_ngrams(
    words: TokenizedTexts, word_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and per-word n-gram counts of the selected words: first for whole
    words, then for each n-gram order. Words are padded with a space on either side.
    """

    def hash_to_buckets(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (words.hash_characters(starts, ends) & (_NUM_BUCKETS - 1)).view(np.int64)

    starts = words.starts[word_indices] - 1
    ends = words.ends[word_indices] + 1
    yield hash_to_buckets(starts, ends), np.ones(len(word_indices), np.int64)
    for order in _NGRAM_ORDERS:
        sizes = ends - starts - order + 1
        word_ids, offsets = expand_ragged_indices(sizes)
        ngram_starts = starts[word_ids] + offsets
        yield hash_to_buckets(ngram_starts, ngram_starts + order), sizes


def _count_ngrams(counts: np.ndarray, texts: pa.Array, text_labels: np.ndarray) -> None:
    words = TokenizedTexts(texts.to_pylist(), _build_script_lookup())
    word_labels = text_labels[words.owners]
    inverse, unique_indices = distinct(words.hashes + word_labels.view(np.uint64))
    word_freqs = np.bincount(inverse)
    labels = word_labels[unique_indices]
    num_languages = counts.shape[1]
    np.add.at(
        counts[_NUM_BUCKETS:], (words.classes[unique_indices], labels), word_freqs
    )
    for buckets, sizes in _hash_ngrams(words, unique_indices):
        flat_indices = buckets * num_languages + np.repeat(labels, sizes)
        np.add.at(counts.ravel(), flat_indices, np.repeat(word_freqs, sizes))
