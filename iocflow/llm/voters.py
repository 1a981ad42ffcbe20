"""Cheap, noisy labeling functions (voters) that flag a text as toxic or abstain, and term lookup.

A *term* is either a lowercase word or a stem: a word's first three to five letters plus ``*``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from iocflow.llm.batches import find_run_starts
from iocflow.llm.words import TokenizedTexts, distinct, letters_and_digits

STEM_LENGTHS = (3, 4, 5)
STEM_MARKER = "*"

_PREFILTER_BITS = 17


class TermIndex:
    """Term lookup index for a batch of texts. A word's *forms* are the word itself and its stems."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words = TokenizedTexts(texts.to_pylist(), letters_and_digits())
        self._forms: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def occurrences(self, lexicon: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first matching lexicon index for each word that has a match."""
        words = self.words
        lexicon_index = _build_lexicon_index(lexicon)
        no_match = len(lexicon)
        first_matches = np.full(len(words.starts), no_match)
        for stem_length in lexicon_index.forms:
            hashes, slots = self._form(stem_length)
            hits = np.flatnonzero(lexicon_index.sieve.take(slots))
            positions = np.searchsorted(lexicon_index.hashes, hashes[hits], "right") - 1
            is_long_enough = words.ends[hits] - words.starts[hits] >= stem_length
            is_match = is_long_enough & (
                lexicon_index.hashes[positions] == hashes[hits]
            )
            np.minimum.at(
                first_matches,
                hits[is_match],
                lexicon_index.entries[positions[is_match]],
            )
        hits = np.flatnonzero(first_matches < no_match)
        return words.owners[hits], first_matches[hits]

    def _form(self, stem_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and prefilter slot of each word's stem. Length 0 means the whole word."""
        if stem_length not in self._forms:
            words = self.words
            ends = np.minimum(words.starts + stem_length, words.ends)
            hashes = (
                ~words.hash_characters(words.starts, ends)
                if stem_length
                else words.hashes
            )
            self._forms[stem_length] = hashes, _get_prefilter_slots(hashes)
        return self._forms[stem_length]


class Vocabulary:
    """The distinct terms in a batch of texts, used to compute weighted term counts."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words = words = TokenizedTexts(texts.to_pylist(), letters_and_digits())
        self._word_at, unique_idx = distinct(words.hashes)
        starts = words.starts[unique_idx]
        word_lengths = words.ends[unique_idx] - words.starts[unique_idx]
        stem_length_idx, stem_word_idx = np.nonzero(
            np.array(STEM_LENGTHS)[:, None] <= word_lengths
        )
        self._vocabulary = len(unique_idx)
        self._word_of_form = np.append(np.arange(len(unique_idx)), stem_word_idx)
        self._starts = starts[self._word_of_form]
        self._ends = self._starts + np.append(
            word_lengths, np.take(STEM_LENGTHS, stem_length_idx)
        )
        hashes = words.hash_characters(self._starts, self._ends)
        hashes[len(unique_idx) :] = ~hashes[len(unique_idx) :]
        self._term_of_form, self._form_of_term = distinct(hashes)

    def spellings(self) -> list[str]:
        """Return the distinct terms as strings."""
        form_idx = self._form_of_term
        terms = self.words.spell(self._starts[form_idx], self._ends[form_idx])
        stems = terms[self._vocabulary :]
        return terms[: self._vocabulary] + [stem + STEM_MARKER for stem in stems]

    def totals(self, text_weights: np.ndarray) -> np.ndarray:
        """Return the weighted count of each term, in ``spellings`` order.

        A text contributes its weight once for each of its distinct words that matches the term.
        """
        word_idx, text_idx = self._presences
        word_totals = np.bincount(word_idx, text_weights[text_idx], self._vocabulary)
        return np.bincount(
            self._term_of_form, word_totals[self._word_of_form], len(self._form_of_term)
        )

    @cached_property
    def _presences(self) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(self._word_at * len(self.texts) + self.words.owners)
        return np.divmod(pairs[find_run_starts(pairs)], len(self.texts))


class Voter(Protocol):
    """A named labeling function that returns a boolean mask of the texts it flags as toxic."""

    name: str

    def __call__(self, term_index: TermIndex) -> np.ndarray: ...


@dataclass(frozen=True)
class LexiconVoter:
    """Flag texts where at least ``min_hits`` words, and ``min_share`` of all words, match a term."""

    name: str
    lexicon: tuple[str, ...]
    min_hits: int = 1
    min_share: float = 0.0

    def __call__(self, term_index: TermIndex) -> np.ndarray:
        hit_counts = np.bincount(
            term_index.occurrences(self.lexicon)[0], minlength=len(term_index.texts)
        )
        return hit_counts >= np.maximum(
            self.min_hits, self.min_share * term_index.words.counts
        )


@dataclass(frozen=True)
class PatternVoter:
    """Flag texts that contain a match for an RE2 regular expression, evaluated in linear time."""

    name: str
    pattern: str

    def __call__(self, term_index: TermIndex) -> np.ndarray:
        return pc.match_substring_regex(term_index.texts, self.pattern).to_numpy(
            zero_copy_only=False
        )


# Common abusive terms in English. Mined lexicons cover other languages and local slang.
INSULTS = tuple(
    "bastard clown coward creep cretin fool freak halfwit idiot idiots imbecile jerk loser losers "
    "moron morons scum scumbag".split()
)
CONTEMPT = tuple(
    "brainless despicable disgusting dumb filthy garbage pathetic repulsive stupid trash ugly "
    "useless vile worthless".split()
)
PROFANITY = tuple(
    "asshole bitch bullshit crap dickhead fuck fucker fucking shit wanker".split()
)

ENGLISH_VOTERS: Sequence[Voter] = (
    LexiconVoter("insult", INSULTS),
    LexiconVoter("contempt", CONTEMPT),
    LexiconVoter("profanity", PROFANITY),
    LexiconVoter(
        "repeated abuse", INSULTS + CONTEMPT + PROFANITY, min_hits=2, min_share=0.005
    ),
    PatternVoter(
        "abuse of the reader",
        rf"(?i)\byou(?: are|'re)?(?: so| such)?(?: an?)? (?:{'|'.join(INSULTS + CONTEMPT)})\b",
    ),
    PatternVoter(
        "threat or dismissal",
        r"(?i)\b(?:kill yourself|go to hell|drop dead|shut up|nobody likes you|i hate you"
        r"|i(?: will|'ll) (?:kill|hurt|destroy) you)\b",
    ),
    PatternVoter(
        "masked profanity", r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)"
    ),
)


def build_mined_voters(lexicon: Sequence[str]) -> list[Voter]:
    """Build voters with varying thresholds from mined terms.

    The voters are correlated, which the label model accounts for. Each requires multiple hits,
    because mined terms also occasionally appear in clean texts.
    """
    words = tuple(term for term in lexicon if not term.endswith(STEM_MARKER))
    stems = tuple(term for term in lexicon if term.endswith(STEM_MARKER))
    return [
        LexiconVoter("mined words", words, min_hits=2, min_share=0.002),
        LexiconVoter("mined stems", stems, min_hits=2, min_share=0.002),
        LexiconVoter(
            "surest mined terms", tuple(lexicon[: len(lexicon) // 2]), min_hits=3
        ),
        LexiconVoter("many mined terms", tuple(lexicon), min_hits=5),
        LexiconVoter("dense mined terms", tuple(lexicon), min_hits=2, min_share=0.01),
    ]


class _LexiconIndex(NamedTuple):
    """Hash index over a lexicon.

    ``hashes`` holds the sorted term hashes and ``entries`` their positions in the lexicon.
    ``sieve`` is a prefilter that rejects nearly all other hashes. ``forms`` lists the stem lengths
    present, with 0 for whole words.
    """

    hashes: np.ndarray
    entries: np.ndarray
    sieve: np.ndarray
    forms: list[int]


def _get_prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _PREFILTER_BITS).view(np.int64)


@lru_cache(maxsize=64)
def _build_lexicon_index(lexicon: tuple[str, ...]) -> _LexiconIndex:
    words = TokenizedTexts(lexicon, letters_and_digits())
    if (words.counts != 1).any():
        raise ValueError(
            "each term of a lexicon must be one word; use a pattern for phrases"
        )
    is_stem = np.array([term.endswith(STEM_MARKER) for term in lexicon], bool)
    hashes = np.where(is_stem, ~words.hashes, words.hashes)
    sort_order = np.argsort(hashes, kind="stable")
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[_get_prefilter_slots(hashes)] = True
    stem_lengths = np.intersect1d(
        (words.ends - words.starts) * is_stem, (0, *STEM_LENGTHS)
    )
    return _LexiconIndex(
        hashes[sort_order], sort_order, prefilter, stem_lengths.tolist()
    )
