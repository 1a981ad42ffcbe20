"""Test benchmark n-gram contamination detection against a brute-force reference scan."""

import random
import re

import pytest

from iocflow.llm.decontamination import detect_contamination, drop_contaminated
from iocflow.settings import BROADCAST_THRESHOLD_BYTES
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support import assert_same_rows, collect_rows

ITEM_SCHEMA = "item_id bigint, text string"
LEAKED_WORDS = words("leak", 25)
BENCHMARK_ITEMS = [
    (2, " ".join(LEAKED_WORDS)),
    (10, " ".join(LEAKED_WORDS[5:17])),
    (10, " ".join(LEAKED_WORDS[5:17])),
    (3, "Just Four words, here"),
    (4, "Lonely"),
    (5, "\xc9t\xe9 chaud"),
    (6, "a b a b a b a b a b a"),
    (None, "item without any id"),
    (7, None),
    (8, " ... "),
]


def _words(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def _reference_scan(doc_id, text):
    doc_words = _words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, _words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        for ngram in (
            item_words[start : start + 10]
            for start in range(max(len(item_words) - 9, 1))
            if item_words
        ):
            for start, word in enumerate(doc_words):
                if word == ngram[0] and doc_words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    item_ids.update([] if item_id is None else [str(item_id)])
    return doc_id, len(doc_words), tuple(sorted(hit_positions)), tuple(sorted(item_ids))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [
        f"{generate_prose(1, 30)} {'_'.join(LEAKED_WORDS).upper()}! {generate_prose(2, 30)} {' '.join(LEAKED_WORDS[:11])}",
        " ".join(LEAKED_WORDS[:9]),
        " ".join(LEAKED_WORDS[15:]),
        " ".join(LEAKED_WORDS[:9] + ["gap"] + LEAKED_WORDS[9:18]),
        " ".join(reversed(LEAKED_WORDS)),
        "just four words",
        "just four words here",
        "so LONELY",
        "lonely\xa0no",
        "\xe9t\xe9 chaud, \xc9T\xe9 CHAUD",
        "an item without any id",
        *(" ".join(rng.choices(["a b", "a b", "a b", "b"], k=20)) for _ in range(20)),
        *[" ".join(LEAKED_WORDS)] * 30,
    ]
    return [*enumerate(texts), (None, "lonely"), (0, "lonely"), *make_edge_case_rows()]


def _collect_matches(result_df):
    return [
        (*row[:2], tuple(row.hit_words), tuple(row.item_ids))
        for row in result_df.collect()
    ]


def test_matches_reference_scan_when_benchmark_needs_two_passes(
    table, rows, as_if_large, configure
):
    configure(BROADCAST_THRESHOLD_BYTES.name, "6000")
    result_df = detect_contamination(table(rows), table(BENCHMARK_ITEMS, ITEM_SCHEMA))
    assert_same_rows(
        _collect_matches(result_df), [_reference_scan(*row) for row in rows]
    )


def test_drops_exactly_the_contaminated_rows(table, rows):
    result_df = drop_contaminated(
        table(rows), table(BENCHMARK_ITEMS, ITEM_SCHEMA), shingle_words=1
    )
    expected = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in rows
        if not _reference_scan(*row)[2]
    ]
    assert_same_rows(result_df.collect(), expected)


def test_finds_no_matches_when_either_table_is_empty(table):
    assert _collect_matches(
        detect_contamination(table([(1, "a b")]), table([], ITEM_SCHEMA))
    ) == [(1, 2, (), ())]
    assert (
        collect_rows(
            detect_contamination(table([]), table(BENCHMARK_ITEMS, ITEM_SCHEMA))
        )
        == []
    )
