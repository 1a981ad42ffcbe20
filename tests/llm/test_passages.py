"""Tests for repeated passage removal, using injected duplicates and reference DP algorithms."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from iocflow.llm import seeding
from iocflow.llm.chaining import (
    GAP_COST,
    Anchor,
    align_chain,
    find_alignable_positions,
    chains,
    find_passage_around_anchor,
)
from iocflow.llm.passages import PassageSearch
from iocflow.sources.scratch import create_scratch_dir
from iocflow.workers import distribute_library
from tests.llm.corpus import make_edge_case_rows, generate_prose, words
from tests.support import assert_same_rows, collect_rows


def _edit_distance(one, other):
    row = list(range(len(other) + 1))
    for i, word in enumerate(one, start=1):
        prev_row, row = row, [i]
        for j, other_word in enumerate(other):
            row.append(
                min(
                    row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (word != other_word)
                )
            )
    return row[-1]


def _mutate_passage(passage, interval, rng):
    """Apply one random substitution, deletion or insertion every `interval` words."""
    edits = (lambda word: ["other"], lambda word: [], lambda word: [word, "more"])
    pieces = [
        rng.choice(edits)(word) if pos % interval == interval // 2 else [word]
        for pos, word in enumerate(passage)
    ]
    return [word for piece in pieces for word in piece]


def _gap_cost(one, later):
    return GAP_COST * (later[0] + later[1] - one[0] - one[1] - 2 * one[2])


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_matches_quadratic_search_optimum(seed):
    rng = random.Random(seed)
    positions = {
        (rng.randrange(0, 900, 10), rng.randrange(0, 900, 10)) for _ in range(80)
    }
    anchors = sorted((*pos, rng.randint(1, 9)) for pos in positions)
    best = {}
    for anchor in anchors:
        predecessors = [p for p in best if p[0] < anchor[0] and p[1] < anchor[1]]
        best[anchor] = anchor[2] + max(
            [0, *(best[p] - _gap_cost(p, anchor) for p in predecessors)]
        )

    first, *others = chains(anchors)
    score = sum(anchor.length for anchor in first) - sum(
        map(_gap_cost, first, first[1:])
    )
    assert score == pytest.approx(max(best.values()))
    assert sorted(anchor for chain in (first, *others) for anchor in chain) == anchors


@pytest.mark.parametrize("every", [2, 3, 6, 9, 30])
@pytest.mark.parametrize("seed", range(4))
def test_alignment_never_overestimates_similarity(seed, every):
    passage = words(seed, 120)
    rng = random.Random(seed)
    source = words("before", 20) + passage + words("after", 20)
    text = (
        words("own", 7)
        + passage[:10]
        + _mutate_passage(passage[10:], every, rng)
        + words("end", 9)
    )
    (match,) = align_chain(text, source, [Anchor(9, 22, 5)], 0.8)
    aligned_spans = (
        text[match.start : match.end],
        source[match.source_start : match.source_end],
    )
    assert _edit_distance(*aligned_spans) <= match.edits
    assert match.similarity >= 0.8
    assert (match.start, match.end - match.start > 100) == (7, every > 5)


@pytest.fixture(scope="module")
def planted():
    """Map each document ID to its input text and the expected text after deduplication."""
    rng, cases = random.Random(0), {}

    def add_case(passage, expect_removed=True):
        prefix, suffix = (
            generate_prose(f"{side} {len(cases)}", rng.randrange(1, 80))
            for side in "ab"
        )
        # Add unique boundary words so that two copies cannot share an extra word by chance.
        prefix = f"{prefix} <{len(cases)}"
        suffix = f"{len(cases)}> {suffix}"
        text = f"{prefix}\n{' '.join(passage)}  {suffix}"
        cases[len(cases)] = text, f"{prefix}\n{suffix}" if expect_removed else text

    shortest = [words(i, 50, "de") for i in range(30)]
    long = words("long", 400, "de")
    too_short = words("short", 49, "de")
    word_run = ["echo"] * 700
    for passage in (*shortest, long, too_short, word_run[:45], word_run[:60]):
        add_case(passage, expect_removed=False)
    for passage in (*shortest, *[shortest[0]] * 40, word_run, long[100:200] * 2):
        add_case(passage)
    add_case([word.upper() for word in long])
    add_case(_mutate_passage(long, 16, rng))
    add_case(long[:200] + words("aside", 25, "es") + long[200:])
    add_case(long[200:] + shortest[1] + long[:200])
    add_case(too_short, expect_removed=False)
    add_case(_mutate_passage(long, 3, rng), expect_removed=False)
    add_case(words("twice", 80, "es") * 2, expect_removed=False)
    return cases | {len(cases): (cases[0][0], "")}


def test_removes_only_injected_duplicate_passages(table, planted, as_if_large):
    rows = [(doc_id, text) for doc_id, (text, _) in planted.items()]
    unchanged = [*make_edge_case_rows(), (None, planted[0][0])]
    result = (
        PassageSearch()
        .remove_repeats(table([*rows[::-1], rows[-1], *unchanged]))
        .collect()
    )
    cleaned = [(doc_id, text) for doc_id, (_, text) in planted.items()]
    assert_same_rows(
        [(r.doc_id, r.text) for r in result], [*cleaned, cleaned[-1], *unchanged]
    )

    for row in result:
        assert row.n_words - row.n_removed_words == len((row.text or "").split())
        for passage in row.passages:
            removed = (
                planted[row.doc_id][0][passage.start : passage.end].lower().split()
            )
            source = planted[passage.source_id][0].split()[passage.source_word :]
            assert passage.source_id < row.doc_id
            assert len(removed) == passage.words
            assert (removed == source[: len(removed)]) == (passage.similarity == 1)


def _make_overlapping_texts(min_words):
    """Build texts from overlapping excerpts of a few passages, some of which are periodic.

    The initial excerpts cover every seed but are one word shorter than `min_words`, so checking
    only the first occurrence of a seed finds no match.
    """
    rng = random.Random(min_words)
    passages = [words("one", 260, "de"), words("other", 260, "ru")]
    passages += [(words(period, period, "es") * 260)[:260] for period in (1, 2, 7, 20)]
    excerpts = [
        passage[i : i + min_words - 1] for passage in passages for i in range(0, 260, 3)
    ]
    for passage in rng.choices(passages, k=90):
        length = min_words + rng.choice([0, 0, 1, 5, 30, 120])
        start = rng.randrange(len(passage) - length)
        excerpts.append(passage[start : start + length])
    return [
        [*(f"a{i}.{pos}" for pos in range(i % 40)), *excerpt, *[f"z{i}"] * (i % 3)]
        for i, excerpt in enumerate(excerpts)
    ]


@pytest.mark.parametrize("min_words", [12, 50])
def test_removes_every_window_seen_in_earlier_text(table, as_if_large, min_words):
    texts = _make_overlapping_texts(min_words)
    seen = set()
    expected = []
    for text in texts:
        windows = [
            tuple(text[pos : pos + min_words])
            for pos in range(len(text) - min_words + 1)
        ]
        starts = [pos for pos, window in enumerate(windows) if window in seen]
        repeated = {start + offset for start in starts for offset in range(min_words)}
        expected.append([word for pos, word in enumerate(text) if pos not in repeated])
        seen.update(windows)

    search = PassageSearch(min_words, min_similarity=1.0)
    result = sorted(
        search.remove_repeats(table(enumerate(map(" ".join, texts)))).collect()
    )
    assert [
        row.doc_id for row in result if row.text.split() != expected[row.doc_id]
    ] == []
    assert len(result) == len(texts)
    assert sum(row.n_removed_words > 0 for row in result) > 50


def _embed_in_unique_context(passages):
    """Build rows that surround each passage with words unique to that document."""
    return [
        (
            i,
            " ".join(
                [
                    *(f"a{i}.{pos}" for pos in range(i % 9)),
                    *passage,
                    *[f"z{i}"] * (i % 3),
                ]
            ),
        )
        for i, passage in enumerate(passages)
    ]


def _is_near_duplicate(copy, passage):
    return len(copy) >= 50 and 5 * _edit_distance(copy, passage) <= max(
        len(copy), len(passage)
    )


def test_removes_every_near_duplicate_found_by_brute_force(table):
    # The passages and their edits are synthetic.
    rng, texts = random.Random(1), []
    for i in range(400):
        passage = words(f"passage {i}", rng.randint(50, 100), "de")
        inner = range(1, len(passage) - 1)
        n_edits = len(passage) // rng.choice([3, 5, 5, 7, 10])
        positions = (
            rng.sample(inner, n_edits)
            if i % 2
            else inner[2 :: len(inner) // n_edits][:n_edits]
        )
        copy = list(passage)
        for pos in sorted(positions, reverse=True):
            copy[pos : pos + 1] = rng.choice(
                [["other"], [], [copy[pos], "more"]][: 1 + i % 3]
            )
        texts += [passage, copy]

    result = sorted(
        PassageSearch().remove_repeats(table(_embed_in_unique_context(texts))).collect()
    )
    expected = [
        i for i in range(1, len(texts), 2) if _is_near_duplicate(texts[i], texts[i - 1])
    ]
    assert len(expected) > 250
    assert len([i for i in expected if result[i].n_removed_words >= 50]) == len(
        expected
    )
    assert not any(row.passages for row in result[::2])
    for row, (_, text) in zip(result, _embed_in_unique_context(texts), strict=True):
        for passage in row.passages:
            removed = text[passage.start : passage.end].split()
            source = texts[passage.source_id][
                passage.source_word - passage.source_id % 9 :
            ]
            ends = [pos + 1 for pos, word in enumerate(source) if word == removed[-1]]
            assert any(_is_near_duplicate(removed, source[:end]) for end in ends)


@pytest.mark.parametrize("every", [8, 40])
def test_near_duplicate_matches_source_despite_earlier_excerpts(
    table, as_if_large, every
):
    # The passage and its edits are synthetic.
    passage = words("quoted", 200, "de")
    excerpts = [passage[max(pos, 0) : pos + 30] for pos in range(-25, 200)]
    excerpts += [passage[pos : pos + 49] for pos in range(0, 200, 3)]
    copy = [
        *passage[:5],
        *_mutate_passage(passage[5:-5], every, random.Random(every)),
        *passage[-5:],
    ]
    rows = _embed_in_unique_context([*excerpts, passage, passage, copy])
    rows[-2] = rows[-2][0], rows[-3][1]
    *excerpt_rows, source_row, _, copy_row = sorted(
        PassageSearch().remove_repeats(table(rows)).collect()
    )
    assert copy_row.n_removed_words == len(copy)
    assert source_row.doc_id in [match.source_id for match in copy_row.passages]
    assert not any(row.passages for row in (*excerpt_rows, source_row))


def test_finds_source_using_only_high_frequency_seeds(table, as_if_large):
    # The texts are synthetic. Each copy changes every fourth word outside the shared line.
    shared_line = words("line", 12, "es")
    texts = [shared_line + words(i, 40, "de") for i in range(2_500)]
    source_ids = range(100, 2_500, 100)
    for i in source_ids:
        mutated = [
            word if pos % 4 else f"x{i}" for pos, word in enumerate(texts[i][12:])
        ]
        texts.append(shared_line + mutated)
    result = sorted(
        PassageSearch().remove_repeats(table(_embed_in_unique_context(texts))).collect()
    )
    removed = [
        (passage.source_id, passage.words) for row in result for passage in row.passages
    ]
    assert removed == [(i, 52) for i in source_ids]


def test_unmatched_seeds_are_filtered_before_joins(table, monkeypatch):
    row_counts = []
    original_join = seeding.counted_join
    monkeypatch.setattr(
        seeding,
        "counted_join",
        lambda df, *args: row_counts.append(df.count()) or original_join(df, *args),
    )
    # The texts are synthetic. The last is a copy of the first with every sixth word changed.
    texts = [[f"w{i}.{pos}" for pos in range(100)] for i in range(300)]
    texts.append(
        [word if pos % 6 != 5 else "other" for pos, word in enumerate(texts[0])]
    )
    modified_df = (
        PassageSearch()
        .remove_repeats(table(_embed_in_unique_context(texts)))
        .where("n_removed_words > 0")
    )
    assert collect_rows(modified_df, "doc_id", "n_removed_words") == [(300, 100)]
    assert max(row_counts) < 300


@pytest.mark.parametrize("similarity", [0.6, 0.8, 1.0])
def test_prefilter_keeps_every_aligned_position(similarity):
    rng = random.Random(similarity)
    lengths = [1, 2, 9, 14]
    n_matches = 0
    for _ in range(150):
        text, source = (
            [
                word
                for word in rng.choices(range(6), k=7)
                for _ in range(rng.choice(lengths))
            ]
            for _ in range(2)
        )
        alignable = set(
            find_alignable_positions(
                np.array(text), np.array(source), 12, similarity
            ).tolist()
        )
        for pos, source_pos in np.argwhere(np.equal.outer(text, source))[::17].tolist():
            anchor = Anchor(pos, source_pos, 1)
            anchor_match = find_passage_around_anchor(
                text, source, anchor, 12, similarity
            )
            for match in filter(
                None, [anchor_match, *align_chain(text, source, [anchor], similarity)]
            ):
                if match.end - match.start >= 12:
                    n_matches += 1
                    assert alignable.issuperset(range(match.start, match.end))
    assert n_matches > 100


@pytest.mark.parametrize(
    ("own", "theirs", "words_kept"), [(49, 90, 0), (90, 39, 0), (50, 40, 50)]
)
def test_prefilter_drops_short_single_word_runs(own, theirs, words_kept):
    text = np.repeat([1, 0, 2], [30, own, 30])
    source = np.repeat([3, 0, 4], [30, theirs, 30])
    assert len(find_alignable_positions(text, source, 50, 0.8)) == words_kept


def test_search_leaves_no_seeds_or_unchanged_texts_on_disk(spark, table):
    # The texts are synthetic. The last is a copy of the first.
    rows = [(i, generate_prose(i % 400, 500, "de")) for i in range(401)]
    # The library is distributed via the same directory once per session, so do it before measuring.
    distribute_library(spark)
    scratch_root = create_scratch_dir(spark).resolve("..")
    _, size_before = scratch_root.extent()
    modified_df = (
        PassageSearch().remove_repeats(table(rows)).where("n_removed_words > 0")
    )
    assert collect_rows(modified_df, "doc_id", "n_removed_words") == [(400, 500)]
    _, size_after = scratch_root.extent()
    assert 0 < size_after - size_before < sum(len(text) for _, text in rows) / 20


def _find_dense_matches(table, texts, min_words, similarity):
    """Return (doc_id, source_id, pos, source_pos) for each seed match, excluding near misses."""
    docs_df = table(enumerate(map(" ".join, texts))).select(
        "doc_id",
        "text",
        array().cast("array<struct<start int, end int>>").alias("passages"),
        lit(b"").alias("copied"),
    )
    scratch_dir = create_scratch_dir(docs_df.sparkSession)
    total_words = sum(map(len, texts))
    matches_df = seeding.DenseSeeds(min_words, similarity).matches(
        docs_df, total_words, scratch_dir
    )
    return {
        (doc_id, source_id, pos, source_pos)
        for doc_id, source_id, flat_anchors in matches_df.collect()
        for pos, source_pos, length in np.reshape(flat_anchors, (-1, 3)).tolist()
        if length > 0
    }


def _make_repetitive_texts(min_words, similarity):
    """Build synthetic texts: prose around a shared line, repeated-word runs, and edited copies."""
    rng = random.Random(min_words)
    shared_line = words("line", min_words // 6, "es")
    texts = []
    for i in range(120):
        body = words(i, 2 * min_words, "de")
        pos = rng.randrange(2 * min_words)
        texts.append(body[:pos] + shared_line + body[pos:])
    for _ in range(12):
        lengths = rng.choices(range(1, min_words * 4 // 5), k=5)
        runs = [[rng.choice("abcdef")] * length for length in lengths]
        texts.append([word for run in runs for word in run])
    for text in texts[::3]:
        copy = list(text)
        for _ in range(round(len(text) * (1 - similarity) * rng.uniform(0.9, 1.6))):
            pos = rng.randrange(len(copy))
            copy[pos : pos + 1] = rng.choice([["other"], [], [copy[pos], "more"]])
        texts.append(copy)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("min_words", "similarity"), [(50, 0.8), (24, 0.7), (80, 0.9)])
def test_matches_every_passage_seed_across_waves_and_tiles(
    table, monkeypatch, min_words, similarity
):
    texts = _make_repetitive_texts(min_words, similarity)
    seed_index = {}
    expected = set()
    seed_length = seeding.DenseSeeds(min_words, similarity).length
    for doc_id, text in enumerate(texts):
        for pos in range(len(text) - seed_length + 1):
            occurrences = seed_index.setdefault(
                tuple(text[pos : pos + seed_length]), []
            )
            for source_id, source_pos in occurrences:
                if source_id < doc_id and not (
                    pos
                    and source_pos
                    and text[pos - 1] == texts[source_id][source_pos - 1]
                ):
                    anchor = Anchor(pos, source_pos, seed_length)
                    if find_passage_around_anchor(
                        text, texts[source_id], anchor, min_words, similarity
                    ):
                        expected.add((doc_id, source_id, pos, source_pos))
            occurrences.append((doc_id, pos))

    calls, map_tiles = [], seeding.map_tiles
    monkeypatch.setattr(
        seeding, "map_tiles", lambda *args: calls.append(1) or map_tiles(*args)
    )
    monkeypatch.setattr(seeding, "_WAVE_SEEDS", 1)
    monkeypatch.setattr(seeding, "_BAND_SEEDS", 100)
    assert expected - _find_dense_matches(table, texts, min_words, similarity) == set()
    assert len(expected) > 100
    assert len(calls) > 1


def test_texts_sharing_only_short_run_or_table_boilerplate_do_not_match(table):
    # The texts are synthetic.
    cells = [
        [word for pos in range(30) for word in ("|", f"c{i}.{pos}")] for i in range(60)
    ]
    shared = [["echo"] * 32] * 60 + [words("line", 13, "es") + row for row in cells]
    texts = [
        [
            *(f"a{i}.{pos}" for pos in range(200)),
            *middle,
            *(f"z{i}.{pos}" for pos in range(200)),
        ]
        for i, middle in enumerate(shared)
    ]
    assert _find_dense_matches(table, texts, 50, 0.8) == set()


def test_empty_table_has_no_passages(table):
    assert collect_rows(PassageSearch().remove_repeats(table([]))) == []
