"""Dense seed matching that generates enough candidates to find every passage, even with edits.

Any alignment that is long and similar enough contains a segment of ``min_words`` to
``2 * min_words`` steps whose edit rate is no higher. Those edits leave a run of matching words
intact, which determines the seed length, and many matching words around it, which distinguishes a
passage from a common phrase.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    flatten,
    lit,
    octet_length,
    size,
    struct,
    xxhash64,
)

from iocflow.llm.batches import (
    binary_array,
    flatten_bytes,
    find_run_starts,
    split_batches,
    expand_ragged_indices,
)
from iocflow.llm.linking import map_tiles
from iocflow.llm.screening import SimilarityBounds, matches_in
from iocflow.llm.shipping import Batches, map_batches
from iocflow.llm.sieve import (
    OFFERS,
    REPEATS,
    SEEKS,
    HashBatches,
    HashFilter,
    find_repeated_hashes,
)
from iocflow.llm.words import SpanHasher, TokenizedTexts, all_but_space
from iocflow.operators.keyed import union_by_name
from iocflow.operators.skew import counted_join, fits_broadcast
from iocflow.sources.files import StoragePath
from iocflow.sources.scratch import materialize

# Bytes of text per chunk, small enough for the working arrays to stay in the CPU cache.
CACHED_BYTES = 1 << 18

_MEMBER_SCHEMA = """
    doc_id bigint, start int, bucket bigint, context bigint, count int, word smallint,
    seeks boolean, follows_open boolean, previous int, credit_before float, credit_after float,
    sides binary
"""
_MATCHES_SCHEMA = "doc_id bigint, source_id bigint, matches array<int>"
_BAND_SEEDS, _RUN_SEEDS = 8_192, 64
# Shuffle budget per wave: one seed per _WORDS_PER_SEED corpus words, but at least _WAVE_SEEDS.
_WORDS_PER_SEED, _WAVE_SEEDS = 12, 1 << 20
# Fixed-point scale for slack. Integer sums keep each text's result independent of preceding texts.
_SAMPLING_BUCKETS = 1_000


@dataclass(frozen=True)
class DenseSeeds(SimilarityBounds):
    """Seed matcher for passages meeting the ``min_words`` and ``min_similarity`` thresholds."""

    def matches(
        self, texts_df: DataFrame, total_words: int, within: StoragePath
    ) -> DataFrame:
        """Return the ``matches`` per ``doc_id`` and earlier ``source_id``, as in ``matches_in``.

        A seed is *open* if it has a word outside the known ``passages`` of its ``text``. Each open
        seed is compared with every earlier occurrence that could belong to a passage, except that
        duplicate contexts are represented by their first occurrence. Frequent seeds are compared
        in tiles.

        Seeds that cannot match are filtered out first. The rest are shuffled in sequential *waves*,
        each limited to about twice the size of the texts, regardless of how many seeds repeat.
        ``total_words`` is an estimate used only to size the Bloom filter and the waves. The result
        is valid as long as ``within`` exists.
        """
        hash_filter, num_seeds, large_buckets_df = find_repeated_hashes(
            texts_df, self._hashes, total_words, within, _BAND_SEEDS
        )
        large_buckets_df = (
            broadcast(large_buckets_df)
            if fits_broadcast(large_buckets_df)
            else large_buckets_df
        )
        num_waves = num_seeds // max(total_words // _WORDS_PER_SEED, _WAVE_SEEDS) + 1
        wave_dfs = []
        for wave in range(num_waves):
            members_df = self._members(texts_df, hash_filter, wave, num_waves)
            nodes_df = counted_join(
                members_df, large_buckets_df, "bucket", "left"
            ).withColumns(
                {"size": coalesce("size", lit(1)), "node": xxhash64("doc_id", "start")}
            )
            matches_df = map_tiles(
                nodes_df, partial(matches_in, self), _MATCHES_SCHEMA, _BAND_SEEDS
            )
            wave_dfs.append(materialize(matches_df, within))
        return (
            union_by_name(wave_dfs)
            .groupBy("doc_id", "source_id")
            .agg(flatten(collect_list("matches")).alias("matches"))
        )

    def copied(self, words: np.ndarray, excerpts: Iterable[bytes]) -> bytes:
        """Compute a text's ``copied`` column: one flag per word, set if the seed starting there
        occurs in an excerpt of an earlier text. All words are given as 32-bit hashes.
        """
        excerpt_words = np.frombuffer(bytes(words.itemsize).join(excerpts), np.uint32)
        text_seeds, excerpt_seeds = (
            SpanHasher(hashes).windows(self.length) for hashes in (words, excerpt_words)
        )
        return (
            pd.Index(text_seeds).isin(excerpt_seeds).tobytes().ljust(len(words), b"\0")
        )

    def _slices(self, batches: Batches) -> Iterator["_Texts"]:
        return (_Texts(self, batch) for batch in split_batches(batches, CACHED_BYTES))

    def _hashes(self, batches: Batches) -> HashBatches:
        return ((chunk.hashes, chunk.roles()) for chunk in self._slices(batches))

    def _members(
        self, texts_df: DataFrame, hash_filter: HashFilter, wave: int, num_waves: int
    ) -> DataFrame:
        """Return the seeds of one wave. Closed seeds are deduplicated by bucket and context."""

        def build_seed_rows(select_closed: bool, batches: Batches) -> Batches:
            for chunk in self._slices(batches):
                passes_filter = hash_filter.passes(chunk.hashes)
                seeds = np.flatnonzero(passes_filter)
                has_closed = np.asarray(chunk.batch["has_closed"])[chunk.owners[seeds]]
                seeds = seeds[(has_closed & ~chunk.is_open[seeds]) == select_closed]
                seeds = seeds[
                    hash_filter.buckets(chunk.hashes[seeds]) % num_waves == wave
                ]
                if len(seeds):
                    yield chunk.describe(seeds, passes_filter, hash_filter)

        # Texts with too few words have no open seeds. Byte length is a cheaper test that catches
        # nearly all of them.
        is_short = octet_length("text") < 16 * self.min_words
        texts_df = texts_df.drop("copied").withColumn(
            "has_closed", (size("passages") > 0) | is_short
        )
        direct_df = map_batches(
            texts_df, partial(build_seed_rows, False), _MEMBER_SCHEMA
        ).drop("context")
        deduplicated_df = (
            map_batches(
                texts_df.where("has_closed"),
                partial(build_seed_rows, True),
                _MEMBER_SCHEMA,
            )
            .groupBy("bucket", "context")
            .agg(F.min(struct(*direct_df.columns)).alias("first"))
        )
        return direct_df.unionByName(deduplicated_df.select("first.*"))


class _Texts:
    """Seeds of a text batch: word positions (``places``), text indices (``owners``), ``hashes``."""

    def __init__(self, likeness: SimilarityBounds, batch: pa.RecordBatch):
        self.likeness, self.batch = likeness, batch
        self.words = words = TokenizedTexts(batch["text"].to_pylist(), all_but_space())
        self.values = words.hashes.astype(np.uint32)
        self.hasher = SpanHasher(self.values)
        positions = words.followed_by(likeness.length - 1)
        self.places = positions[
            (words.counts >= likeness.least_equal)[words.owners[positions]]
        ]
        self.owners = words.owners[self.places]
        self.hashes = self.hasher.windows(likeness.length)[self.places]

    @cached_property
    def is_open(self) -> np.ndarray:
        words = self.words
        passages = self.batch["passages"].flatten()
        is_open = (words.counts >= self.likeness.min_words)[self.owners]
        if not len(passages):
            return is_open
        text_indices, _ = expand_ragged_indices(
            self.batch["passages"].value_lengths().to_numpy()
        )
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
        for field_name, delta in ("start", 1), ("end", -1):
            offsets = (
                words.origins[text_indices] + passages.field(field_name).to_numpy()
            )
            np.add.at(coverage_deltas, np.searchsorted(words.starts, offsets), delta)
        cum_uncovered = np.append(0, np.cumsum(np.cumsum(coverage_deltas) == 0))
        return is_open & (
            cum_uncovered[self.places + self.likeness.length]
            > cum_uncovered[self.places]
        )

    def roles(self) -> np.ndarray:
        """Return each seed's role in the hash filter.

        Copied seeds and duplicates within the same text do not count as match candidates.
        """
        flags, offsets = flatten_bytes(self.batch["copied"])
        is_copied = np.zeros(len(self.values), bool)
        is_copied[np.repeat(np.diff(offsets) > 0, self.words.counts)] = flags
        roles = np.where(
            self.is_open, SEEKS, np.where(is_copied[self.places], REPEATS, OFFERS)
        )
        roles[
            pd.Index(self.hashes.view(np.int64) + 3 * self.owners + roles).duplicated()
        ] = REPEATS
        return roles

    def describe(
        self, seeds: np.ndarray, passes_filter: np.ndarray, hash_filter: HashFilter
    ) -> pa.RecordBatch:
        """Build the ``screening`` input rows for ``seeds``. Seeds in a one-word run share a row."""
        bounds = self.likeness
        words = self.words
        values = self.values
        is_run = (
            np.ptp(
                sliding_window_view(values, bounds.length)[self.places[seeds]], axis=1
            )
            == 0
        )
        adjacency_keys = self.places[seeds] - np.arange(len(seeds))
        run_starts = find_run_starts(
            adjacency_keys, self.hashes[seeds], self.is_open[seeds], self.owners[seeds]
        )
        rows = np.flatnonzero(
            expand_ragged_indices(np.diff(run_starts, append=len(seeds)))[1]
            % _RUN_SEEDS
            == 0
        )
        seeds, is_run, counts = (
            seeds[rows],
            is_run[rows],
            np.diff(rows, append=len(seeds)),
        )
        positions = self.places[seeds]
        text_indices = self.owners[seeds]
        is_open = self.is_open[seeds]
        text_starts = words.bounds[text_indices]
        text_ends = words.bounds[text_indices + 1]

        margin = int(3 * bounds.min_words / bounds.min_similarity)
        hash_before = self.hasher(
            np.maximum(positions - margin, text_starts), positions
        )
        hash_after = self.hasher(
            positions, np.minimum(positions + counts - 1 + margin, text_ends)
        )
        # Encode the preceding word as its XOR with the seed's first word.
        previous = values[positions - 1] * (positions > text_starts) ^ values[positions]

        starts = self._spaced[positions]
        stops = starts + counts - 1 + bounds.length
        may_align, *credits = self._prospects(
            self.is_open & ~passes_filter, starts, stops
        )
        return pa.record_batch(
            {
                "doc_id": self.batch["doc_id"].take(text_indices),
                "start": (positions - text_starts).astype(np.int32),
                "bucket": hash_filter.buckets(self.hashes[seeds]),
                "context": (3 * hash_before + hash_after).view(np.int64) + counts,
                "count": counts.astype(np.int32),
                "word": (self._line[starts] * is_run).astype(np.int16),
                "seeks": is_open & may_align,
                "follows_open": self.is_open[seeds - 1] & (positions > text_starts),
                "previous": previous.view(np.int32),
                "credit_before": credits[0] * (is_open & may_align & ~is_run),
                "credit_after": credits[1] * (is_open & may_align & ~is_run),
                "sides": self._sides(starts, stops, is_run),
            }
        )

    @cached_property
    def _spaced(self) -> np.ndarray:
        """Index of each word in the padded ``_line`` buffer."""
        return np.arange(len(self.values)) + (self.likeness.reach + 1) * (
            self.words.owners + 1
        )

    @cached_property
    def _line(self) -> np.ndarray:
        """One hash byte per word, with each text padded by zeros, which never match a word."""
        buffer = np.zeros(self._spaced[-1] + self.likeness.reach + 2, np.uint8)
        buffer[self._spaced] = self.words.hashes % 255 + 1
        return buffer

    def _sides(
        self, starts: np.ndarray, stops: np.ndarray, is_run: np.ndarray
    ) -> pa.Array:
        """Return the bytes before and after each span of ``_line``, ordered from the span outwards."""
        parts = []
        for mask, width in (~is_run, self.likeness.side), (is_run, self.likeness.reach):
            windows = sliding_window_view(self._line, width)
            sides = np.hstack(
                [windows[starts[mask] - width, ::-1], windows[stops[mask]]]
            )
            parts.append(
                binary_array(sides.ravel(), 2 * width * np.arange(len(sides) + 1))
            )
        order = (
            np.where(is_run, np.cumsum(is_run) + len(parts[0]), np.cumsum(~is_run)) - 1
        )
        return pa.concat_arrays(parts).take(order)

    def _prospects(
        self, is_unmatched: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return whether a passage could cover each span of ``_line``, and its two side credits.

        An unmatched seed occurs in no earlier text, so an edit must break it for any source.
        """
        bounds = self.likeness
        loss = math.floor(_SAMPLING_BUCKETS * bounds.loss(bounds.length))
        gain = math.ceil(_SAMPLING_BUCKETS * (1 - bounds.min_similarity))
        deltas = np.where(self._line > 0, gain, -_SAMPLING_BUCKETS * len(self._line))
        deltas[self._spaced[self.places[is_unmatched]] + bounds.length - 1] -= loss
        # A seed is penalized at its last word, but needs no edit if it starts before the passage.
        slack = np.append(0, np.cumsum(deltas))
        correction = (bounds.length - 1) * loss
        suffix_max = np.maximum.accumulate(slack[::-1])[::-1]

        passage_starts = np.flatnonzero(
            suffix_max[bounds.min_words :] + correction >= slack[: -bounds.min_words]
        )
        passage_ends = (
            np.searchsorted(-suffix_max, correction - slack[passage_starts], "right")
            - 1
        )
        max_ends = np.maximum.accumulate(np.append(0, passage_ends))
        may_align = (
            max_ends[np.searchsorted(passage_starts, stops - bounds.length, "right")]
            > starts
        )

        # An alignment may exhaust the source's side before the target's, by one word per edit.
        lag = min(bounds.edits(bounds.reach), bounds.side)
        gains = slack - np.minimum.accumulate(slack), suffix_max - slack
        credits = (
            sliding_window_view(side_gains, lag + 1)[edges].max(axis=1) + correction
            for side_gains, edges in zip(
                gains, (starts - bounds.side, stops + bounds.side - lag)
            )
        )
        return may_align, *(
            (credit / _SAMPLING_BUCKETS).astype(np.float32) for credit in credits
        )
