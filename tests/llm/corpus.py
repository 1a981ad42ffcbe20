"""Synthetic text and edge-case rows for testing the training-data operators."""

import random
from itertools import product

DOCUMENT_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "en": "th er an ing ed re on st wh ly".split(),
    "de": "sch ung keit ei ach tz ge \xe4 pf lich".split(),
    "es": "ci\xf3n ado que os ll rr ez ue ja \xf1".split(),
    "ru": "ст ов ни я пр же ка".split(),
}
VOCABULARIES = {
    language: [
        "".join(parts) for size in (2, 3) for parts in product(syllables, repeat=size)
    ]
    for language, syllables in SYLLABLES.items()
}

# Inputs that have caused text-processing bugs before.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "a",
    "Two  Words\n",
    "\0nul\0 \ufeffmark \U0001f600\U0001f468\u200d\U0001f469 e\u0301 İstanbul ΣΑΣ.",
    "no\xa0break\u2003em \u3000wide\x85next \x1cunit 漢字かな مرحبا",
    "it's I'LL 'tis 3.14\xd7\xf7 \xc9\xc8\xdf <|endoftext|> \n\n\nx \n y",
    "x" * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score label node size digest key words word spans term family leads ids bucket source_id"
).split()


def words(seed, count, language="en"):
    return random.Random(seed).choices(VOCABULARIES[language], k=count)


def generate_prose(seed, count, language="en"):
    return " ".join(words(seed, count, language))


def make_edge_case_rows(first_id=9_000):
    """Return rows covering the edge-case texts, a very long text, a duplicate row and null IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_prose("long", 150_000)], first_id)
    )
    duplicate_row = (first_id - 1, generate_prose("repeated", 70))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, generate_prose("nameless", 70)),
        (None, None),
    ]
