"""Test the generic operators against brute-force results, with skewed data and both join paths."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from iocflow.operators import graph, ordering, skew, stratify
from iocflow.operators.keyed import first_per_key, last_per_key
from iocflow.operators.streaks import find_streaks
from iocflow.settings import BROADCAST_THRESHOLD_BYTES, HOT_KEY_THRESHOLD_ROWS
from iocflow.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture
def stored(spark):
    return lambda rows, schema: materialize(spark.createDataFrame(list(rows), schema))


@pytest.fixture(params=["broadcast", "salted"])
def join_path(request, configure):
    """Run a test with broadcast joins (small data), then salted joins (large, skewed data)."""
    if request.param == "salted":
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        configure(BROADCAST_THRESHOLD_BYTES.name, "0")
        configure(HOT_KEY_THRESHOLD_ROWS.name, "20")
    return request.param


def test_first_and_last_per_key_keep_whole_rows_and_aggregates_cover_the_group(spark):
    rows = [("a", 2, "late", 5), ("a", 1, None, 7), (None, 3, "x", 1), ("", 4, "y", 1)]
    df = spark.createDataFrame(rows, "key string, at int, note string, n int")
    first_df = first_per_key(df, ["key"], ["at"], n=F.sum("n"))
    assert collect_rows(first_df) == [
        ("", 4, "y", 1),
        ("a", 1, None, 12),
        (None, 3, "x", 1),
    ]
    assert ("a", 2, "late", 5) in collect_rows(last_per_key(df, ["key"], ["at"]))
    assert "partial_min_by" in get_physical_plan(first_df)


@pytest.mark.parametrize("size", [0, 1, 2, 17, 5000])
def test_row_numbers_follow_code_point_order(stored, size):
    rng = random.Random(size)
    letters = [
        "a",
        "B",
        "1",
        " ",
        '"',
        "\\",
        "\xe9",
        "\N{FULLWIDTH TILDE}",
        "\N{GRINNING FACE}",
    ]
    words = ["".join(rng.choices(letters, k=4)) + str(n) for n in range(size)]
    numbered_df = ordering.with_row_number(
        stored(zip(words), "word string"), ["word"], "place"
    )
    assert collect_rows(numbered_df, "place", "word") == list(
        enumerate(sorted(words), start=1)
    )


def test_weighted_row_numbers_produce_ranks(stored):
    weights = [n % 7 + 1 for n in range(900)]
    df = stored(enumerate(weights), "n int, weight bigint")
    ranked_df = ordering.with_row_number(df, ["n"], "rank", weight="weight")
    assert collect_rows(ranked_df, "n", "rank") == list(
        enumerate(accumulate([1, *weights[:-1]]))
    )


def test_slices_stay_balanced_with_skewed_key_and_timestamp(spark):
    df = spark.range(100_000).selectExpr(
        "if(id % 10 = 0, id, 5) AS key", "0 AS at", "id"
    )
    sliced_df = ordering.Slices.of(df, df.columns).assign(df, "slice")
    assert max(collect_column(sliced_df.groupBy("slice").count(), "count")) < 5_000


def test_slice_boundaries_appear_once_in_plan_with_many_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "8000")
    df = spark.range(300_000, numPartitions=2)
    slices = ordering.Slices.of(df, ["id"])
    sliced_df = slices.assign(df, "slice")
    assert sliced_df.agg(F.max("slice")).first()[0] == len(slices.cuts) > 15_000
    assert len(get_physical_plan(sliced_df)) < 15 * len(slices.cuts)


def test_running_max_carries_across_slices(stored):
    rng = random.Random(4)
    values = [n + rng.choice([0] * 200 + [900]) for n in range(3000)]
    result_df = ordering.with_running_max(
        stored(enumerate(values), "n int, v int"), ["n"], "v", "top"
    )
    assert collect_rows(result_df, "n", "top") == list(
        enumerate(accumulate(values, max))
    )


def test_unique_ids_stay_in_a_compact_range(spark):
    df = materialize(spark.range(3000, numPartitions=20))
    ids = collect_column(ordering.with_unique_ids(df, "no", lowest=101), "no")
    assert len(set(ids)) == 3000
    assert ids[0] == 101
    assert ids[-1] < 20_000


@pytest.mark.parametrize("mark_count", [0, 3, 400])
def test_forward_asof_join_matches_each_event_to_next_marker(stored, mark_count):
    rng = random.Random(mark_count)
    events = [(rng.choice([50, rng.randrange(100)]), n) for n in range(1500)]
    markers = [(rng.choice([50, rng.randrange(90)]), n) for n in range(mark_count)]
    schema = "at int, id int"
    joined_df = ordering.asof_join_forward(
        stored(events, schema), stored(markers, schema), "at", "id"
    )
    expected = [
        (ts, n, min((m for m in markers if m[0] >= ts), default=None))
        for ts, n in events
    ]
    assert_same_rows(joined_df.collect(), expected)


def test_last_rows_and_top_n_follow_sort_order(stored):
    df = stored([(n * 3, str(n)) for n in range(100)], "no bigint, text string")
    assert collect_column(ordering.get_last_rows(df, 2, "no"), "text") == ["98", "99"]
    assert ordering.get_last_rows(df, 500, "no").count() == 100
    assert collect_rows(ordering.top(df, 2, "text"), "place", "no") == [(1, 0), (2, 3)]


@pytest.mark.parametrize("change_rate", [0, 0.005, 0.1, 1])
def test_streaks_are_merged_across_slices(stored, change_rate):
    rng, rows, value = random.Random(7), [], 0
    for n in range(4000):
        value = rng.randrange(3) if rng.random() < change_rate else value
        key = rng.choice(["busy", "busy", "warm", f"k{rng.randrange(300)}"])
        rows.append((key, n // 700, n, value))
    expected = []
    for key, key_rows in groupby(sorted(rows), key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        previous_values = [None] + [run[0][3] for run in runs]
        expected += [
            (
                key,
                run[0][3],
                n + 1,
                len(run),
                run[0][1],
                end_times[n],
                previous_values[n],
            )
            for n, run in enumerate(runs)
        ]
    df = stored(rng.sample(rows, len(rows)), "key string, at int, id int, value int")
    assert_same_rows(find_streaks(df, ["key"], "at", "id", "value").collect(), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, join_path, how):
    df = spark.range(3000).selectExpr(
        "nullif(if(id % 3 = 0, 4, id % 500), 9) AS key", "id"
    )
    lookup_df = spark.range(0, 500, 2).selectExpr("id AS key", "string(id) AS name")
    joined_df = skew.lookup_join(df, lookup_df, ["key"], how)
    assert ("_salt" in get_physical_plan(joined_df)) == (join_path == "salted")
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_THRESHOLD_BYTES.name, "0")
    df = spark.range(400_000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, 1, id) AS key"
    )
    joined_df = skew.lookup_join(df, spark.range(400_000).toDF("key"), ["key"])
    assert (
        max(collect_column(joined_df.groupBy(spark_partition_id()).count(), "count"))
        < 100_000
    )


def test_string_length_counts_toward_broadcast_threshold(spark, configure):
    configure(BROADCAST_THRESHOLD_BYTES.name, "10000")
    assert skew.fits_broadcast(spark.range(10).selectExpr("repeat('x', 10) AS text"))
    assert not skew.fits_broadcast(
        spark.range(10).selectExpr("repeat('x', 5000) AS text")
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_finds_frequent_values_when_cardinality_exceeds_tracking_limit(
    spark, configure, adaptive
):
    configure("spark.sql.adaptive.enabled", adaptive)
    value_expr = (
        "CASE WHEN id % 3 = 0 THEN '' WHEN id % 600 = 1 THEN 'rare' ELSE string(id) END"
    )
    df = spark.range(0, 600_000, numPartitions=3).selectExpr(f"{value_expr} AS value")
    estimates = dict(
        collect_rows(skew.find_frequent_values(df, "value", 10), "value", "estimate")
    )
    assert estimates[""] == pytest.approx(200_000, abs=132)
    assert estimates["rare"] == pytest.approx(1_000, abs=132)


def test_prior_aggregates_carry_across_slices_of_hot_key(stored):
    rng = random.Random(4)
    keys = rng.choices(["busy", *"abc"], [20, 1, 1, 1], k=3_000)
    rows = [
        (key, ts, *[rng.choice([None, *range(-ts, ts)])] * 3)
        for ts, key in enumerate(keys)
    ]
    expected, values_by_key = [], defaultdict(list)
    for key, ts, value, *_ in rows:
        prior = values_by_key[key]
        expected.append(
            (key, ts, sum(prior), *(agg(prior, default=None) for agg in (min, max)))
        )
        prior += [] if value is None else [value]
    df = stored(rows, "key string, at int, total int, low int, high int")
    result_df = ordering.with_prior_aggregates(
        df, "key", ["at"], ["total"], ["low"], ["high"]
    )
    assert_same_rows(result_df.collect(), expected)


def _make_memberships():
    """Build (node, group) pairs: a long chain, a large group, a hub and random small groups."""
    rng = random.Random(3)
    chain = [(f"chain{n + step:03}", f"link{n}") for n in range(300) for step in (0, 1)]
    large_group = [(f"n{n}", "crowd") for n in range(150)]
    hub = [
        pair for n in range(60) for pair in (("hub", f"h{n}"), (f"leaf{n}", f"h{n}"))
    ]
    small_groups = [
        (f"n{rng.randrange(900)}", f"g{rng.randrange(600)}") for _ in range(800)
    ]
    return sorted({*chain, *large_group, *hub, *small_groups})


def _compute_distances(memberships, start):
    groups_by_node = defaultdict(list)
    nodes_by_group = defaultdict(list)
    for node, group in memberships:
        groups_by_node[node].append(group)
        nodes_by_group[group].append(node)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in {
            n for group in groups_by_node[node] for n in nodes_by_group[group]
        } - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_match_breadth_first_search(stored, join_path):
    memberships, expected = _make_memberships(), {}
    for root, _ in memberships:
        if root not in expected:
            members = _compute_distances(memberships, root)
            groups = {group for node, group in memberships if node in members}
            expected |= dict.fromkeys(members, (root, len(members), len(groups)))
    result_df = graph.connected_components(
        stored(memberships, "node string, group string")
    )
    assert_same_rows(
        result_df.collect(), [(node, *stats) for node, stats in expected.items()]
    )


def test_nearest_seeds_match_breadth_first_search(stored, join_path):
    memberships = _make_memberships()
    seeds = ["chain100", "chain104", "leaf7", "n3", "n20"]
    paths_by_node = defaultdict(list)
    for seed in seeds:
        for node, hops in _compute_distances(memberships, seed).items():
            paths_by_node[node].append((hops, seed))
    result_df = graph.find_nearest_seeds(
        stored(memberships, "node string, group string"),
        stored(zip([*seeds, "n3", "absent"]), "node string"),
        max_hops=4,
    )
    expected = [
        (node, *min(paths))
        for node, paths in paths_by_node.items()
        if min(paths)[0] <= 4
    ]
    assert_same_rows(result_df.collect(), expected)


def _make_labelled_df(spark, size):
    label_expr = "CASE WHEN id = 0 THEN 4 WHEN id % 50 = 0 THEN 3 WHEN id % 3 = 0 THEN 1 ELSE 0 END"
    return spark.range(size).selectExpr("id * 100 AS row_id", f"{label_expr} AS label")


@pytest.mark.parametrize(
    ("size", "bits"), [(1, 10), (7, 10), (1003, 10), (40_001, 10), (40_001, 3)]
)
def test_stratified_splits_and_folds_have_exact_sizes(spark, monkeypatch, size, bits):
    # Lowering _BITS makes a small table need as many counting passes as a huge one normally does.
    monkeypatch.setattr(stratify, "_BITS", bits)
    df = _make_labelled_df(spark, size)
    strata = stratify.Strata(df, "row_id", "label", seed=42)
    assignments = df.select("label", strata.held_out(5), strata.fold(5)).collect()
    holdout_counts = Counter(
        label for label, is_holdout, _ in assignments if is_holdout
    )
    fold_counts = Counter((label, fold) for label, _, fold in assignments)
    assert holdout_counts.total() == -(-size // 5)
    for label, label_count in Counter(label for label, _, _ in assignments).items():
        assert (
            abs(holdout_counts[label] - label_count * holdout_counts.total() / size)
            <= 1
        )
        fold_sizes = [fold_counts[label, fold] for fold in range(1, 6)]
        assert sum(fold_sizes) == label_count
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_split_depends_on_ids_and_seed_but_not_partitioning(spark):
    def get_holdout_ids(df, seed):
        is_holdout = stratify.Strata(df, "row_id", "label", seed).held_out(5)
        return collect_column(df.where(is_holdout), "row_id")

    df = _make_labelled_df(spark, 2000)
    holdout_ids = get_holdout_ids(df, 42)
    assert holdout_ids == get_holdout_ids(
        df.repartition(3).sortWithinPartitions(desc("row_id")), 42
    )
    assert holdout_ids != get_holdout_ids(df, 43)
    assert 150 < sum(row_id < 100_000 for row_id in holdout_ids) < 250


def test_split_rejects_duplicate_ids(spark):
    df = spark.range(50).selectExpr("1L AS row_id", "0 AS label")
    with pytest.raises(ValueError, match="unique"):
        stratify.Strata(df, "row_id", "label", seed=42).held_out(5)
