"""Filter the seed occurrences in a tile down to the pairs that could belong to a matching passage.

Each occurrence stores one byte per word for its two *sides* (left and right context), ordered from
the seed outwards. The *slack* of an alignment increases by ``1 - min_similarity`` per matching word
and decreases by ``min_similarity`` per edit, so a valid passage has non-negative slack. A side's
*credit* is an upper bound on the slack that the words beyond it could add. Every filter here
overestimates the slack, so there are no false negatives.

Pairs are stored as arrays with one column per pair: the later (target) row, the earlier (source)
row and, for runs, the offset into each. Matched pairs also carry the match length.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from iocflow.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    list_array,
    find_run_starts,
    slice_by_size,
    expand_ragged_indices,
)
from iocflow.llm.chaining import max_allowed_edits
from iocflow.llm.linking import Tiles
from iocflow.llm.shipping import Batches

PairBatches = Iterable[np.ndarray]

_PAIR_BATCH_SIZE = 1 << 13
# Approximate cost of indexing one row, measured in pair comparisons.
_INDEX_COST = 16
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SimilarityBounds:
    """Bounds that hold for any passage meeting the ``min_words`` and ``min_similarity`` thresholds."""

    min_words: int
    min_similarity: float

    @cached_property
    def length(self) -> int:
        """Seed length: the consecutive matching words in every passage, wherever its edits fall."""
        sizes = range(self.min_words, 2 * self.min_words)
        return max(min(size // (self.edits(size) + 1) for size in sizes), 1)

    @property
    def side(self) -> int:
        """Number of words compared on each side of a seed, capped to fit a 64-bit mask."""
        return min(max(self.min_words - self.length, 1), 64)

    @property
    def reach(self) -> int:
        """Number of words on each side of a seed that are searched for passage endpoints."""
        return int(2 * self.min_words / self.min_similarity)

    @property
    def least_equal(self) -> int:
        """Minimum number of matching words in a passage."""
        return self.min_words - self.edits(self.min_words)

    def edits(self, size: int) -> int:
        """Return the maximum number of edits allowed in a passage of ``size`` words."""
        return int(max_allowed_edits(size, self.min_similarity))

    def loss(self, ngram_size: int) -> float:
        """Return the minimum slack lost for each n-gram that an edit breaks."""
        return (
            min(1 / ngram_size, self.min_similarity / (ngram_size - 1))
            if ngram_size > 1
            else 1.0
        )


def matches_in(likeness: SimilarityBounds, tiles: Tiles) -> Batches:
    """Yield rows of ``doc_id``, an earlier ``source_id`` and a subset of their ``matches``.

    Each match is a start position in each document and a length. A negative length marks a near
    miss that is only used as a link during chaining.
    """
    is_run = tiles.rows["word"].to_numpy() > 0
    for matcher_cls, mask in (_SeedTiles, ~is_run), (_RunTiles, is_run):
        if mask.any():
            offsets = sizes_to_offsets(mask)
            subset = Tiles(
                tiles.rows.filter(mask), *(offsets[edge] for edge in tiles[1:])
            )
            yield from matcher_cls(likeness, subset).matches()


class _SeedTiles:
    """Matcher for tiles in which each row is a single seed occurrence."""

    def __init__(self, likeness: SimilarityBounds, tiles: Tiles):
        def get_column(name: str) -> np.ndarray:
            return tiles.rows[name].to_numpy(zero_copy_only=False)

        self.likeness, self.tiles = likeness, tiles
        self.ids = get_column("doc_id")
        self.starts = get_column("start")
        self.counts = get_column("count")
        self.seeks = get_column("seeks")
        self.follows_open = get_column("follows_open")
        self.previous = get_column("previous")
        self.word = get_column("word").astype(np.uint8)
        self.credits = np.stack(
            [get_column("credit_before"), get_column("credit_after")]
        )
        self.sides = flatten_bytes(tiles.rows["sides"])[0].reshape(len(self.ids), 2, -1)

    def matches(self) -> Batches:
        for pairs in _rebatch_pairs(self._matched(), 8 * _PAIR_BATCH_SIZE):
            pairs = pairs[:, np.lexsort(self.ids[pairs[:2]])]
            ids = self.ids[pairs[:2]]
            num_pairs = pairs.shape[1]
            triples = np.column_stack([*self._starts(pairs[:-1]), pairs[-1]])
            group_starts = find_run_starts(*ids)
            matches = list_array(
                triples.astype(np.int32).ravel(), 3 * np.append(group_starts, num_pairs)
            )
            yield pa.record_batch(
                [*ids[:, group_starts], matches], ["doc_id", "source_id", "matches"]
            )

    def _matched(self) -> PairBatches:
        for pairs in _kept(
            _kept(self._pairs(), self._has_enough_in_common), self._aligns
        ):
            yield np.vstack([pairs, np.full(pairs.shape[1], self.likeness.length)])

    def _starts(self, pairs: np.ndarray) -> np.ndarray:
        return self.starts[pairs]

    def _side(
        self, pairs: np.ndarray, member: int, side: int, width: int
    ) -> np.ndarray:
        """Return ``width`` words from one side of each pair's target (0) or source (1) seed."""
        return self.sides[pairs[member], side, :width]

    def _in_order(self, pairs: np.ndarray) -> np.ndarray:
        return pairs.compress(self.ids[pairs[1]] < self.ids[pairs[0]], axis=1)

    def _pairs(self) -> PairBatches:
        """Yield candidate pairs. Consecutive matching words pair only at their first open seed."""
        tiles = self.tiles
        order, rows, range_starts, counts = _find_candidate_ranges(
            tiles, self.previous, self.seeks, self.follows_open
        )
        pair_counts = np.bincount(rows, counts, len(self.ids)).astype(np.int64)
        pairs_per_tile = np.diff(
            sizes_to_offsets(pair_counts)[[tiles.starts, tiles.ends]], axis=0
        )[0]
        for tile in np.flatnonzero(
            pairs_per_tile > _INDEX_COST * (tiles.ends - tiles.starts)
        ):
            start, middle, end = (edge[tile] for edge in tiles[1:])
            for ngram_size in range(min(self.likeness.length, 3), 1, -1):
                if pair_counts[start:end].sum() > _INDEX_COST * (end - start):
                    yield from self._indexed_pairs(
                        start, middle, end, ngram_size, pair_counts[start:end]
                    )
        is_pending = pair_counts[rows] > 0
        yield from map(
            self._in_order,
            _expand_pair_ranges(order, rows, range_starts, counts * is_pending),
        )

    def _indexed_pairs(
        self,
        start: int,
        middle: int,
        end: int,
        ngram_size: int,
        pair_counts: np.ndarray,
    ) -> PairBatches:
        """Yield the pairs in a tile that share a rare n-gram, using an inverted index.

        Only covers rows for which this gives far fewer candidates than their ``pair_counts``. The
        counts of those rows are set to zero in place.

        This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): if a passage leaves k of a
        row's n-grams intact, at least one is not among the k - 1 most frequent. Texts that only
        share a single line are therefore never compared.
        """
        num_rows, width = end - start, self.likeness.side
        sides = self.sides[start:end].astype(np.int64)
        ngrams = sides | np.array([[0], [1 << 8 * ngram_size]])
        for lag in range(1, ngram_size):
            ngrams[:, :, lag:] |= sides[:, :, :-lag] << 8 * lag
        ngrams <<= 1
        ngrams[middle - start :] |= 1
        positions = np.flatnonzero(sides)
        keys = np.sort(ngrams.ravel()[positions] << 32 | positions)
        positions, keys = keys & 0xFFFF_FFFF, keys >> 32
        offsets = np.append(find_run_starts(keys), len(keys))
        keys = keys[offsets[:-1]]
        lower, upper = (
            offsets[keys.searchsorted((keys ^ (middle < end)) + step)]
            for step in (0, 1)
        )
        # Pack the posting list length into the high 32 bits so that the rarest n-grams sort first.
        ranges = np.zeros((num_rows, 2 * width), np.int64)
        ranges.ravel()[positions] = np.repeat(
            upper - lower << 32 | lower, np.diff(offsets)
        )
        min_intact = self._least_whole(self.credits[:, start:end], ngram_size)
        rows = np.flatnonzero((pair_counts > 0) & (min_intact > 0))
        ranges = np.sort(ranges[rows], axis=1)
        is_rare = np.arange(2 * width, 0, -1) >= min_intact[rows, None]
        self_matches = int(middle == end)
        ranges *= is_rare & (ranges >> 32 > self_matches)
        indexed_counts = (ranges >> 32).sum(axis=1) - self_matches * np.count_nonzero(
            ranges, axis=1
        )
        use_index = 2 * indexed_counts < pair_counts[rows]
        rows, ranges = rows[use_index], ranges[use_index]
        pair_counts[rows] = 0
        rows = start + rows[np.nonzero(ranges)[0]]
        ranges = ranges[ranges > 0]
        postings = start + positions // (2 * width)
        for pairs in _expand_pair_ranges(
            postings, rows, ranges & 0xFFFF_FFFF, ranges >> 32
        ):
            target, source = self._in_order(pairs)
            is_first = ~self.follows_open[target] | (
                self.previous[target] != self.previous[source]
            )
            pair_keys = np.sort((target << 32 | source)[is_first])
            yield np.stack(np.divmod(pair_keys[find_run_starts(pair_keys)], 1 << 32))

    def _least_whole(self, credits: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return the minimum number of n-grams ending in a side that a passage leaves intact."""
        bounds = self.likeness
        gain = 1 - bounds.min_similarity
        loss = bounds.loss(ngram_size)
        if gain > loss:
            return np.zeros(credits.shape[1])
        one_side_words = min(bounds.min_words, bounds.length + bounds.side)
        both_sides_words = one_side_words + max(
            bounds.side - bounds.edits(bounds.reach), 0
        )
        min_intact = np.minimum(
            one_side_words - (gain * one_side_words + credits.max(axis=0)) / loss,
            both_sides_words - (gain * both_sides_words + credits.sum(axis=0)) / loss,
        )
        return np.ceil(min_intact - _ROUNDING_TOLERANCE) - bounds.length

    def _has_enough_in_common(self, pairs: np.ndarray) -> np.ndarray:
        """Check whether the sides share enough words for a passage within or extending past them."""
        bounds = self.likeness
        seed_keys = pairs[0] << 32 | self._starts(pairs)[0]
        _, unique_indices, inverse = np.unique(
            seed_keys, return_index=True, return_inverse=True
        )
        lcs_before, lcs_after = (
            _lcs_lengths(
                self._side(pairs[:, unique_indices], 0, side, bounds.side),
                inverse,
                self._side(pairs, 1, side, bounds.side),
            )
            for side in (0, 1)
        )
        fits_within = lcs_before + lcs_after + bounds.length >= bounds.least_equal
        may_extend = np.maximum(lcs_before, lcs_after) >= bounds.side - bounds.edits(
            2 * bounds.min_words
        )
        return fits_within | may_extend

    def _aligns(self, pairs: np.ndarray) -> np.ndarray:
        """Check whether the matching words can also be aligned within the edit budget."""
        bounds, width = self.likeness, self.sides.shape[2]
        edits = [
            _min_edits_to_endpoints(
                bounds, *(self._side(pairs, member, side, width) for member in (0, 1))
            )
            for side in (0, 1)
        ]
        lengths, slack_before, slack_after = _compute_edit_slack(
            bounds, edits, bounds.length, self.credits[:, pairs[0]]
        )
        max_slack_after = np.maximum.accumulate(slack_after[::-1])[::-1]
        min_endpoints = np.searchsorted(
            lengths, bounds.min_words - bounds.length - lengths
        )
        return (slack_before + max_slack_after[min_endpoints]).max(axis=0) >= 0


class _RunTiles(_SeedTiles):
    """Matcher for tiles in which each row is a run of one ``word`` with ``count`` identical seeds.

    Two runs match at every shift, so whole runs are filtered first. Credit is too loose a bound for
    repetitive text, so the sides cover the full ``reach`` instead.
    """

    def _starts(self, pairs: np.ndarray) -> np.ndarray:
        return self.starts[pairs[:2]] + pairs[2:]

    def _side(
        self, pairs: np.ndarray, member: int, side: int, width: int
    ) -> np.ndarray:
        rows = pairs[member]
        offsets = pairs[2 + member]
        reach = self.likeness.reach
        remaining = self.counts[rows] - 1 - offsets if side else offsets
        return self._shifted_sides[rows, side, np.maximum(reach - remaining, 0), :width]

    @cached_property
    def _shifted_sides(self) -> np.ndarray:
        run_words = np.broadcast_to(self.word[:, None, None], self.sides.shape)
        return sliding_window_view(
            np.concatenate([run_words, self.sides], 2), self.likeness.reach, 2
        )

    @cached_property
    def _lacks(self) -> np.ndarray:
        """Lookup table by side, row and byte: 1 if the byte is in neither that side nor the run."""
        is_absent = np.ones((2, len(self.ids), 256), np.uint8)
        rows = np.arange(len(self.ids))
        is_absent[:, rows, self.word] = 0
        for side in 0, 1:
            is_absent[side, rows[:, None], self.sides[:, side]] = 0
        is_absent[:, :, 0] = 1
        return is_absent

    def _matched(self) -> PairBatches:
        """Yield the aligned shifts of each run pair, plus its near misses for chaining to use."""
        ranges = _find_candidate_ranges(
            self.tiles, self.previous, self.seeks, np.zeros_like(self.seeks)
        )
        candidates = map(self._in_order, _expand_pair_ranges(*ranges))
        for width in self.likeness.side, self.likeness.reach:
            for member in 0, 1:
                candidates = _kept(
                    candidates, partial(self._is_surrounded, member, width)
                )
        for run_pairs in _rebatch_pairs(
            _kept(candidates, self._aligns_at_some_shift), _PAIR_BATCH_SIZE // 8
        ):
            pairs = self._shifts(run_pairs)
            pairs = np.hstack(
                [pairs[:, :0], *_kept([pairs], self._has_enough_in_common)]
            )
            is_aligned = np.hstack(
                [np.zeros(0, bool), *map(self._aligns, _rebatch_pairs([pairs]))]
            )
            pair_keys = pairs[0] << 32 | pairs[1]
            length = self.likeness.length
            pairs = np.vstack([pairs, np.where(is_aligned, length, -length)])
            yield pairs[:, np.isin(pair_keys, pair_keys[is_aligned])]

    def _shifts(self, run_pairs: np.ndarray) -> np.ndarray:
        """Return the first seed pair at each shift of two runs, unless an open pair precedes it."""
        target_counts, source_counts = self.counts[run_pairs]
        pair_indices, shift = expand_ragged_indices(target_counts + source_counts - 1)
        shift -= source_counts[pair_indices] - 1
        run_pairs = run_pairs[:, pair_indices]
        offsets = np.maximum([shift, -shift], 0)
        target_prev, source_prev = np.where(offsets > 0, 0, self.previous[run_pairs])
        follows_open = self.follows_open[run_pairs[0]] | (shift > 0)
        return np.vstack([run_pairs, offsets]).compress(
            ~follows_open | (target_prev != source_prev), axis=1
        )

    def _is_surrounded(self, member: int, width: int, pairs: np.ndarray) -> np.ndarray:
        """Check whether enough words around one run also occur around the other, in any order."""
        bounds = self.likeness
        rows = pairs[member]
        lookup_offsets = 256 * pairs[1 - member]
        edits = _make_sentinel_array((2, width + 2, len(rows)), bounds.reach)
        for side in 0, 1:
            edit_count = np.zeros(len(rows), edits.dtype)
            is_absent = self._lacks[side].ravel()
            for num_words, values in enumerate(
                self.sides[rows, side, :width].T, start=1
            ):
                is_edit = is_absent.take(lookup_offsets + values).astype(
                    edits.dtype, copy=False
                )
                edit_count += is_edit
                np.bitwise_or(edit_count, -is_edit, out=edits[side, num_words])
            edits[side, 0], edits[side, -1] = 0, edit_count
        credits = [(1 - bounds.min_similarity) * (bounds.reach - width)] * 2
        run_length = self.counts[rows] + bounds.length - 1
        max_length = run_length + _max_passage_length(
            *_compute_edit_slack(bounds, edits, run_length, credits)
        )
        return max_length >= (bounds.least_equal if member else bounds.min_words)

    def _aligns_at_some_shift(self, pairs: np.ndarray) -> np.ndarray:
        """Check whether the sides align, assuming the most favorable run lengths."""
        bounds, word = self.likeness, self.word[pairs[0]]
        edits = [
            _min_edits_to_endpoints(bounds, *self.sides[pairs, side], word)
            for side in (0, 1)
        ]
        run_length = self.counts[pairs[0]] + bounds.length - 1
        credits = self.credits[:, pairs[0]]
        # The shift is not known yet, so assume that any edit could lengthen the source.
        slack = _compute_edit_slack(
            bounds, edits, run_length, credits, edit_cost=bounds.min_similarity
        )
        return run_length + _max_passage_length(*slack) >= bounds.min_words


def _rebatch_pairs(
    batches: PairBatches, batch_size: int = _PAIR_BATCH_SIZE
) -> Iterator[np.ndarray]:
    """Regroup pairs into batches of ``batch_size``. The last batch may be smaller."""
    buffer, count = [], 0
    for pairs in batches:
        buffer.append(pairs)
        count += pairs.shape[1]
        if count >= batch_size:
            *full_batches, remainder = np.split(
                np.hstack(buffer), range(batch_size, count + 1, batch_size), axis=1
            )
            yield from full_batches
            buffer, count = [remainder], remainder.shape[1]
    if count:
        yield np.hstack(buffer)


def _kept(
    batches: PairBatches, predicate: Callable[[np.ndarray], np.ndarray]
) -> PairBatches:
    return (
        pairs.compress(predicate(pairs), axis=1) for pairs in _rebatch_pairs(batches)
    )


def _expand_pair_ranges(
    order: np.ndarray, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> PairBatches:
    """Pair each row with every row in its range, ``order[start : start + count]``."""
    for chunk in slice_by_size(counts, 4 * _PAIR_BATCH_SIZE):
        range_indices, offsets = expand_ragged_indices(counts[chunk])
        yield np.stack(
            [rows[chunk][range_indices], order[starts[chunk][range_indices] + offsets]]
        )


def _find_candidate_ranges(
    tiles: Tiles, previous: np.ndarray, is_probe: np.ndarray, follows_open: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a sort order of the rows and the candidate ranges in it for each probe row.

    Ranges are given as arrays of row, start and count. A row that follows an open seed skips
    candidates with the same ``previous`` word.
    """
    tile_ids, row_offsets = expand_ragged_indices(tiles.ends - tiles.starts)
    rows = tiles.starts[tile_ids] + row_offsets
    half_ids = 2 * tile_ids + (rows >= tiles.middles[tile_ids])
    order = rows[np.lexsort((previous[rows], half_ids))]
    unique_words, word_ids = np.unique(previous[order], return_inverse=True)
    keys = half_ids * len(unique_words) + word_ids
    probe_base = (half_ids ^ (tiles.middles < tiles.ends)[tile_ids]) * len(unique_words)
    start, skip_start, skip_end, end = (
        np.searchsorted(keys, probe_base + offset)
        for offset in (0, word_ids, word_ids + follows_open[order], len(unique_words))
    )
    rows = np.tile(order, 2)
    range_starts = np.append(start, skip_end)
    counts = np.append(skip_start, end) - range_starts
    has_candidates = is_probe[rows] & (counts > 0)
    return (
        order,
        rows[has_candidates],
        range_starts[has_candidates],
        counts[has_candidates],
    )


def _lcs_lengths(
    targets: np.ndarray, target_indices: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    """Return the longest common subsequence length of each row of ``targets[target_indices]`` and
    the corresponding row of ``sources``, ignoring zeros.

    Uses the bit-parallel algorithm of Crochemore, Iliopoulos, Pinzon and Reid (2001).
    """
    masks = np.zeros(256 * len(targets), np.uint64)
    offsets = 256 * np.arange(len(targets))
    for position, values in enumerate(targets.T):
        masks[offsets + values] |= np.uint64(1 << position)
    masks[offsets] = 0
    offsets = offsets[target_indices]
    unmatched = ~np.zeros(len(target_indices), np.uint64)
    for values in np.ascontiguousarray(sources.T):
        matched = masks.take(offsets + values)
        matched &= unmatched
        remaining = unmatched ^ matched
        unmatched += matched
        unmatched |= remaining
    return np.bitwise_count(~unmatched).astype(np.int64)


def _make_sentinel_array(shape: tuple[int, ...], max_value: int) -> np.ndarray:
    """Return an array with all bits set, in the smallest dtype with headroom above ``max_value``."""
    return ~np.zeros(shape, np.min_scalar_type(max_value + 2))


def _min_edits_to_endpoints(
    bounds: SimilarityBounds,
    targets: np.ndarray,
    sources: np.ndarray,
    run_word: np.ndarray | None = None,
) -> np.ndarray:
    """Return the minimum edits to reach each alignment endpoint, with one column per pair of sides.

    Row n holds the fewest edits that align n target words and end on a match, minus the extra edits
    that a longer source span allows. The last row holds the fewest edits that exhaust either side.
    A pair's ``run_word`` counts as a match before the opposite side begins.
    """
    num_pairs, width = targets.shape
    max_edits = bounds.edits(bounds.reach) if run_word is None else width
    targets = np.ascontiguousarray(targets.T)
    sources = np.ascontiguousarray(sources.T)
    min_edits = _make_sentinel_array((width + 2, num_pairs), width + max_edits)
    min_edits[0], is_padding = 0, targets == 0
    excess = np.arange(width, -width - 1, -1).clip(0)[:, None]
    allowance = np.ceil(excess * (1 - bounds.min_similarity) - 1e-9).astype(
        min_edits.dtype
    ) * (run_word is None)
    # Edit distances on three consecutive antidiagonals, indexed by target words consumed.
    prev2, prev, curr = np.zeros((3, width + 2, num_pairs), min_edits.dtype)
    for diag in range(1, 2 * width + 1):
        low = max(diag - width, (diag - max_edits + 1) // 2, 1)
        high = min(width, (diag + max_edits) // 2, diag - 1) + 1
        shifted = slice(low - 1, high - 1)
        band = slice(low, high)
        mismatch = (
            targets[shifted] != sources[diag - high : diag - low][::-1]
        ) | is_padding[shifted]
        mismatch = mismatch.view(np.uint8).astype(min_edits.dtype, copy=False)
        np.minimum(
            np.minimum(prev[shifted], prev[band]) + 1,
            prev2[shifted] + mismatch,
            out=curr[band],
        )
        net_edits = curr[band] - allowance[width - diag + 2 * low :: 2][: high - low]
        np.minimum(min_edits[band], net_edits | -mismatch, out=min_edits[band])
        curr[low - 1] = curr[high] = width + 1
        if diag <= width and run_word is not None:
            is_edit = (targets[diag - 1] != run_word).astype(min_edits.dtype)
            curr[0], curr[diag] = (
                prev[0] + (sources[diag - 1] != run_word),
                prev[diag - 1] + is_edit,
            )
            np.minimum(min_edits[diag], curr[diag] | -is_edit, out=min_edits[diag])
        elif diag <= min(max_edits, width):
            curr[0] = curr[diag] = diag
        if diag >= max(width, 2 * width - max_edits):
            np.minimum(
                min_edits[-1],
                np.minimum(curr[diag - width], curr[width]),
                out=min_edits[-1],
            )
        prev2, prev, curr = prev, curr, prev2
    return min_edits


def _compute_edit_slack(
    bounds: SimilarityBounds,
    edits: Sequence[np.ndarray],
    match_length: np.ndarray | int,
    credits: Iterable[np.ndarray | float],
    edit_cost: float = 1,
) -> tuple[np.ndarray, ...]:
    """Return the word count to each endpoint, and the slack at the endpoints before and after an
    exact match of ``match_length`` words.

    The slack before the match includes that of the match itself. An alignment that extends past a
    side is treated as long enough for a passage.
    """
    gain = 1 - bounds.min_similarity
    lengths = np.arange(len(edits[0]))
    lengths[-1] -= 1
    slack_before, slack_after = (
        side_edits * np.float32(-edit_cost) for side_edits in edits
    )
    for slack, side_edits, credit in zip((slack_before, slack_after), edits, credits):
        slack -= (side_edits > bounds.edits(bounds.reach)) * np.float32(1e30)
        slack += np.float32(gain * lengths[:, None])
        slack[-1] += credit
    slack_before += np.float32(gain * match_length + _ROUNDING_TOLERANCE)
    lengths[-1] += bounds.min_words
    return lengths, slack_before, slack_after


def _max_passage_length(
    lengths: np.ndarray, slack_before: np.ndarray, slack_after: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the words in both sides, letting each use the other's best slack."""
    lengths = lengths.astype(np.min_scalar_type(lengths[-1]))[:, None]
    return sum(
        ((slack >= -other_slack.max(axis=0)) * lengths).max(axis=0).astype(np.int64)
        for slack, other_slack in (
            (slack_before, slack_after),
            (slack_after, slack_before),
        )
    )
