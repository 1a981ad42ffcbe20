"""Chain the seed matches between two texts and align the texts along a chain.

All positions are word offsets. *text* is the document being searched, and *source* is the document
it may duplicate.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Chain score penalty per word skipped in either text; a matched word scores 1.
GAP_COST = 0.02

# Stop extending once the score drops this many edits below the best score so far.
_X_DROP_EDITS = 4


class Anchor(NamedTuple):
    """An exact match of ``length`` words at ``start`` (text) and ``source_start`` (source)."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """A text span and a source span that differ by at most ``edits`` word substitutions,
    insertions or deletions. End offsets are exclusive.
    """

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def similarity(self) -> float:
        """The fraction of the longer span that needs no edits."""
        max_length = max(self.end - self.start, self.source_end - self.source_start)
        return (max_length - self.edits) / max_length

    def joined(self, other: "Alignment") -> "Alignment":
        """Merge with a later alignment, counting the entire gap between them as edits."""
        gap = other.start - self.end
        source_gap = other.source_start - self.source_end
        gap_edits = max(gap, source_gap, abs(gap - source_gap))
        edits = self.edits + gap_edits + other.edits
        return Alignment(
            self.start, other.end, self.source_start, other.source_end, edits
        )


class PrefixMaxTree:
    """A Fenwick tree that answers prefix-maximum queries in logarithmic time."""

    def __init__(self, size: int, lowest: tuple):
        self._nodes = [lowest] * (size + 1)

    def put(self, index: int, value: tuple) -> None:
        """Record a value at a zero-based index."""
        nodes, node = self._nodes, index + 1
        while node < len(nodes) and nodes[node] < value:
            nodes[node] = value
            node += node & -node

    def before(self, index: int) -> tuple:
        """Return the maximum value recorded strictly before ``index``."""
        nodes = self._nodes
        best = nodes[0]
        while index:
            if nodes[index] > best:
                best = nodes[index]
            index &= index - 1
        return best


def chains(matches: Sequence[tuple[int, int, int]]) -> Iterator[list[Anchor]]:
    """Split the matches between two texts into collinear chains, highest score first.

    The gap cost separates into one term for the preceding anchor and one for the following anchor,
    so one sweep over the text finds each anchor's best predecessor as a prefix maximum over the
    source.
    """
    anchors = _merge_adjacent_matches(matches)
    source_starts = sorted({anchor.source_start for anchor in anchors})
    ranks = [bisect_left(source_starts, anchor.source_start) for anchor in anchors]
    tree = PrefixMaxTree(len(source_starts), (float("-inf"), None))
    scores, predecessors, next_idx = [], [], 0
    for rank, (start, source_start, length) in zip(ranks, anchors):
        while anchors[next_idx].start < start:
            candidate = anchors[next_idx]
            end_sum = candidate.start + candidate.source_start + 2 * candidate.length
            tree.put(ranks[next_idx], (scores[next_idx] + GAP_COST * end_sum, next_idx))
            next_idx += 1
        prefix_max, predecessor = tree.before(rank)
        prefix_score = prefix_max - GAP_COST * (start + source_start)
        scores.append(length + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else None)

    unused = set(range(len(anchors)))
    for idx in sorted(unused, key=lambda idx: -scores[idx]):
        chain = []
        while idx in unused:
            unused.remove(idx)
            chain.append(anchors[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def align_chain(
    text: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    min_similarity: float,
) -> list[Alignment]:
    """Return the alignments along a chain that meet ``min_similarity``, in order.

    Each anchor is extended in both directions while matches outweigh the edit cost. Alignments on
    either side of a gap that stops the extension are merged if the result meets the threshold.
    """
    edit_cost = 1 / max(1 - min_similarity, 1e-9)
    alignments: list[Alignment] = []
    for start, source_start, _ in chain:
        prev_end = alignments[-1].end if alignments else 0
        if start < prev_end or start >= len(text) or source_start >= len(source):
            continue
        left = _extend_alignment(
            text, source, start - 1, source_start - 1, -1, start - prev_end, edit_cost
        )
        right = _extend_alignment(
            text, source, start, source_start, 1, len(text) - start, edit_cost
        )
        current = Alignment(
            start - left.words,
            start + right.words,
            source_start - left.source_words,
            source_start + right.source_words,
            left.edits + right.edits,
        )
        if current.start == current.end:
            continue
        while alignments and alignments[-1].source_end <= current.source_end:
            if (merged := alignments[-1].joined(current)).similarity < min_similarity:
                break
            alignments.pop()
            current = merged
        alignments.append(current)
    return alignments


def find_exact_matches(
    text: Sequence[int], source: Sequence[int], chain: Sequence[Anchor], min_words: int
) -> list[Alignment]:
    """Return the anchors of at least ``min_words`` words, verified word by word.

    ``align_chain`` skips an anchor that starts inside an earlier alignment, even if it ends later.
    """
    return [
        Alignment(start, start + length, source_start, source_start + length, 0)
        for start, source_start, length in chain
        if min_words <= length <= len(text) - start
        and text[start : start + length] == source[source_start : source_start + length]
    ]


def max_allowed_edits(num_words: np.ndarray | int, min_similarity: float) -> np.ndarray:
    """Return the maximum edits for which a span of ``num_words`` still meets ``min_similarity``."""
    return np.floor(num_words * (1 - min_similarity) + 1e-9)


def find_passage_around_anchor(
    text: Sequence[int],
    source: Sequence[int],
    anchor: Anchor,
    min_words: int,
    min_similarity: float,
) -> Alignment | None:
    """Find the best passage around an anchor's exact match that starts and ends on matching words.

    ``align_chain`` stops where edits are dense. This tries all endpoints, for up to twice
    ``min_words``.
    """
    start, source_start, length = anchor
    end = start + length
    source_end = source_start + length
    if end > len(text) or text[start:end] != source[source_start:source_end]:
        return None
    while start and source_start and text[start - 1] == source[source_start - 1]:
        start, source_start = start - 1, source_start - 1
    while (
        end < len(text) and source_end < len(source) and text[end] == source[source_end]
    ):
        end, source_end = end + 1, source_end + 1
    radius = int(2 * min_words / min_similarity)
    max_edits = int(max_allowed_edits(radius, min_similarity))
    left_context = (
        text[max(start - radius, 0) : start][::-1],
        source[max(source_start - radius, 0) : source_start][::-1],
    )
    left = _ends(*left_context, max_edits)
    right = _ends(
        text[end : end + radius], source[source_end : source_end + radius], max_edits
    )
    if left[-1, 0] + end - start + right[-1, 0] < min_words:
        return None
    text_len, source_len, edits = (
        left[:, None, field] + right[:, field] for field in range(3)
    )
    text_len = text_len + (end - start)
    source_len = source_len + (end - start)
    is_valid = (text_len >= min_words) & (
        edits <= max_allowed_edits(np.maximum(text_len, source_len), min_similarity)
    )
    if not is_valid.any():
        return None
    best = np.unravel_index(
        np.where(is_valid, text_len + source_len - 4 * edits, -np.inf).argmax(),
        is_valid.shape,
    )
    best_start, best_source_start = ([start, source_start] - left[best[0], :2]).tolist()
    best_end, best_source_end = ([end, source_end] + right[best[1], :2]).tolist()
    return Alignment(
        best_start, best_end, best_source_start, best_source_end, int(edits[best])
    )


def find_alignable_positions(
    text: np.ndarray, source: np.ndarray, min_words: int, min_similarity: float
) -> np.ndarray:
    """Return the text positions that a passage from the source could cover, ignoring word order.

    A passage consists mostly of words common to both texts. This cheaply prunes most near misses
    between repetitive texts, where alignment would try every relative offset.
    """
    min_matches = min_words - int(max_allowed_edits(min_words, min_similarity))
    candidate_words = source[
        _mark_dense_spans(np.isin(source, text), min_matches, min_similarity)
    ]
    return np.flatnonzero(
        _mark_dense_spans(np.isin(text, candidate_words), min_words, min_similarity)
    )


def _mark_dense_spans(
    is_shared: np.ndarray, min_words: int, min_density: float
) -> np.ndarray:
    """Flag the words in any span of at least ``min_words`` that starts and ends on a shared word
    and whose fraction of shared words is at least ``min_density``.
    """
    shared_pos = np.flatnonzero(is_shared)
    surplus = np.arange(len(shared_pos)) - min_density * shared_pos
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1] + (1 - min_density) + 1e-6
    ends = shared_pos[np.searchsorted(-suffix_max, -surplus, "right") - 1] + 1
    span_ends = np.zeros(len(is_shared), np.int64)
    span_ends[shared_pos] = np.where(ends - shared_pos >= min_words, ends, 0)
    return np.maximum.accumulate(span_ends) > np.arange(len(span_ends))


def _ends(text: Sequence[int], source: Sequence[int], max_edits: int) -> np.ndarray:
    """Return sorted rows of (text words, source words, edit distance) for the empty prefixes and
    for each pair of prefixes within ``max_edits`` that ends where a run of matching words ends.
    """
    if set(text[: max_edits + 1]).isdisjoint(source[: max_edits + 1]):
        return np.zeros((1, 3), np.int64)
    match_matrix = np.array(text)[:, None] == np.array(source)
    positions = np.arange(len(source) + 1)
    rows = [positions]
    for is_match in match_matrix:
        row = rows[-1] + 1
        np.minimum(row[1:], row[:-1] - is_match, out=row[1:])
        if row.min() > max_edits:
            break
        rows.append(np.minimum.accumulate(row - positions) + positions)
    edits = np.array(rows)
    is_end = np.pad(match_matrix[: len(rows) - 1], (1, 0)) & (edits <= max_edits)
    is_end[:-1, :-1] &= ~is_end[1:, 1:]
    is_end[0, 0] = True
    return np.column_stack([*np.nonzero(is_end), edits[is_end]])


class _Extension(NamedTuple):
    words: int
    source_words: int
    edits: int


def _merge_adjacent_matches(matches: Sequence[tuple[int, int, int]]) -> list[Anchor]:
    """Sort the matches and merge those that overlap or are adjacent on the same diagonal."""
    anchors: list[Anchor] = []
    last_by_diagonal: dict[int, int] = {}
    for start, source_start, length in sorted(matches):
        idx = last_by_diagonal.get(start - source_start)
        if idx is None or anchors[idx].start + anchors[idx].length < start:
            last_by_diagonal[start - source_start] = len(anchors)
            anchors.append(Anchor(start, source_start, length))
        else:
            prev_start, prev_source_start, prev_length = anchors[idx]
            anchors[idx] = Anchor(
                prev_start,
                prev_source_start,
                max(prev_length, start + length - prev_start),
            )
    return anchors


def _extend_alignment(
    text: Sequence[int],
    source: Sequence[int],
    start: int,
    source_start: int,
    step: int,
    max_words: int,
    edit_cost: float,
) -> _Extension:
    """Return the best X-drop extension in direction ``step``, covering at most ``max_words`` words.

    For each edit count, ``frontier`` holds the furthest offset reached on every diagonal, so
    matching runs cost one comparison per word (Zhang, Schwartz, Wagner and Miller, 2000).
    """
    max_source_words = len(source) - source_start if step > 0 else source_start + 1
    best, best_score = _Extension(0, 0, 0), 0.0
    frontier, edits = {0: 0}, 0
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, words in frontier.items():
            limit = min(max_words, max_source_words + diagonal)
            if words > limit:
                continue
            pos = start + step * words
            source_pos = source_start + step * (words - diagonal)
            while words < limit and text[pos] == source[source_pos]:
                words = words + 1
                pos = pos + step
                source_pos = source_pos + step
            score = words - diagonal / 2 - edit_cost * edits
            if score > best_score:
                best = _Extension(words, words - diagonal, edits)
                best_score = score
            if score > best_score - _X_DROP_EDITS * edit_cost:
                successors = (
                    (diagonal - 1, words),
                    (diagonal, words + 1),
                    (diagonal + 1, words + 1),
                )
                for next_diagonal, next_words in successors:
                    if next_frontier.get(next_diagonal, -1) < next_words:
                        next_frontier[next_diagonal] = next_words
        frontier, edits = next_frontier, edits + 1
    return best
