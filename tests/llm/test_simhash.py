"""Tests for SimHash fingerprints and connected components against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from iocflow.llm import simhash
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def _reference_simhash(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def _groups(rows):
    """Return each row's fingerprint and the set of fingerprints in its connected component."""
    fingerprints = [_reference_simhash(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 3:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [(fp, frozenset(components[fp])) for fp in fingerprints]


@pytest.fixture(scope="module")
def rows():
    """Return unrelated texts, a chain of single-word edits, many duplicates, and edge cases."""
    rng = random.Random(1)
    mutated = words("drift", 300)
    texts = [generate_prose(i, 40) for i in range(50)] + [
        "Same  TEXT\nagain",
        "same text again",
    ] * 30
    for _ in range(120):
        mutated[rng.randrange(300)] = "changed"
        texts.append(" ".join(mutated))
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, texts[0]),
        (7, generate_prose("same id", 40)),
    ]


def test_components_match_all_pairs_comparison(table, rows, as_if_large):
    groups = _groups(rows)
    assert max(len(group) for _, group in groups) > 20
    memberships = [
        (doc_id, group)
        for (doc_id, _), (_, group) in zip(rows, groups)
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            fp,
            min(
                (member_id for member_id, g in memberships if g == group), default=None
            ),
        )
        for (doc_id, _), (fp, group) in zip(rows, groups)
    ]
    result = simhash.find_near_duplicates(table(rows), band_rows=4).collect()
    assert_same_rows([(row[0], row[1] % 2**64, row[2]) for row in result], expected)


def test_deduplication_keeps_only_first_row_per_component(table, rows, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    first_rows = {}
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    for row, (_, group) in zip(sorted_rows, _groups(sorted_rows)):
        first_rows.setdefault(group, (*row, *CONFLICTING_COLUMN_NAMES))
    deduplicated_df = simhash.drop_near_duplicates(table(rows))
    assert (
        get_physical_plan(deduplicated_df).partition("FileScan")[0].count("Exchange")
        == 1
    )
    assert_same_rows(deduplicated_df.collect(), first_rows.values())


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12, 31])
def test_bit_sliced_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
        for _ in range(300)
    ]
    fingerprints = [rng.choice(centres) ^ mask for mask in masks]
    starts, ends = np.sort(
        np.random.default_rng(radius).integers(0, 301, (2, 300)), axis=0
    )
    batches = simhash.find_pairs_within_radius(
        np.array(fingerprints, np.uint64), np.arange(300), starts, ends, radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i in range(300)
        for j in range(starts[i], ends[i])
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_empty_table_has_no_components(table):
    assert collect_rows(simhash.find_near_duplicates(table([]))) == []


def test_rejects_radius_too_large_for_bucketing(table):
    with pytest.raises(ValueError, match="radius"):
        simhash.drop_near_duplicates(table([]), radius=63)
