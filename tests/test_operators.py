"""Test the generic operators against brute-force results on skewed data where one key has a third of the rows."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.analytics import expected_sql
from playmart.analytics.queries import song_flow_rank
from playmart.functions.text import normalize_text
from playmart.operators import joins, overlap, sequences, sieve
from playmart.operators.components import connected_components
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.frames import create_literal_df
from playmart.operators.itemsets import find_frequent_itemsets
from playmart.operators.numbering import with_dense_ids
from playmart.operators.overlap import top_k_similar_items
from playmart.operators.pagerank import _solve, pagerank
from tests.support import bag, column, run_sql, to_tuples

pytestmark = pytest.mark.usefixtures("scalable_plans")


@pytest.fixture
def rng():
    return random.Random(7)


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows are duplicates with key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 5000 END AS key"
    return spark.range(num_rows, numPartitions=32).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS payload"
    )


def make_members_df(spark, groups):
    return create_literal_df(
        spark,
        [(group_id, item) for group_id, items in enumerate(groups) for item in items],
        "g int, item int",
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_aware_join_matches_plain_join(spark, no_broadcast, how):
    df = make_skewed_df(spark, 20_000)
    lookup_df = spark.range(3000).selectExpr("nullif(id % 2000, 7) AS key", "id")
    assert bag(joins.skew_aware_join(df, lookup_df, ["key"], how)) == bag(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("spread_by", [None, "payload"])
def test_skew_aware_join_spreads_hot_and_null_keys_across_partitions(
    spark, no_broadcast, settings, spread_by
):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", "32")
    joined = joins.skew_aware_join(
        make_skewed_df(spark, 300_000),
        spark.range(5000).toDF("key"),
        ["key"],
        spread_by=spread_by,
    )
    assert (
        max(column(joined.groupBy(F.spark_partition_id()).count(), "count"))
        < 300_000 / 10
    )


def test_dense_ids_are_stable_across_recomputation(spark):
    df = make_skewed_df(spark, 3000).filter("payload < 2000")
    numbered = with_dense_ids(
        df.sortWithinPartitions(F.expr("reflect('java.lang.Math', 'random')")), "n", 10
    )
    assert column(numbered, "n") == list(range(10, 10 + df.count()))
    assert bag(numbered.drop("n")) == bag(df)
    assert bag(numbered.filter("key > 0")) == bag(
        row for row in numbered.collect() if row.key
    )


def test_dense_ids_follow_sort_order_regardless_of_file_splits(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.files.maxRecordsPerFile", "100")
    settings("spark.sql.files.maxPartitionBytes", "1000")
    numbered = with_dense_ids(spark.range(5000).orderBy(F.desc("id")), "n")
    assert bag(numbered) == bag(enumerate(reversed(range(5000))))


def test_splitting_skewed_chunks_bounds_chunk_size_and_preserves_results(spark):
    key_exprs = (
        "if(id % 3 = 0, -1, id % 500) AS k",
        "timestamp_ntz'2025-01-01 00:00:00.000001' AS t",
    )
    df = spark.range(30_000).selectExpr(
        *key_exprs, "array(NULL, double('NaN'), 1.5)[id % 7 % 3] AS x", "id"
    )
    window_args = ["k"], ["t", "x", "id"]
    chunk = sequences.split_skewed_chunks(
        df, *window_args, F.hour("t"), rows_per_chunk=500
    )
    assert max(column(df.groupBy("k", chunk).count(), "count")) < 1000
    window = Window.partitionBy("k").orderBy("t", "x", "id")
    assert bag(sequences.with_lead(df, *window_args, chunk, "id")) == bag(
        df.select("*", F.lead("id").over(window))
    )


def test_chunked_windows_match_native_window_functions(spark, rng):
    data = [
        (rng.choice([0, 0, 1, 2, 3, 4]), t, rng.choice([None, t]))
        for t in rng.sample(range(-900, 900), 400)
    ]
    df = create_literal_df(spark, data, "k int, t int, v int")
    window = Window.partitionBy("k").orderBy("t")
    window_args = ["k"], ["t"], F.floor(F.col("t") / 50)
    assert bag(sequences.with_lead(df, *window_args, "v")) == bag(
        df.select("*", F.lead("v").over(window))
    )
    assert bag(sequences.with_lag(df, *window_args, "v")) == bag(
        df.select("*", F.lag("v").over(window))
    )
    assert bag(sequences.with_row_number(df, *window_args, "n")) == bag(
        df.select("*", F.row_number().over(window))
    )


def test_connected_components_of_chain_star_and_cycle(spark, rng):
    nodes = rng.sample(range(400), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:399]
    edges = [
        *itertools.pairwise(chain),
        *[(star[0], node) for node in star],
        *itertools.pairwise(cycle + cycle),
    ]
    actual = connected_components(
        create_literal_df(spark, [*edges, (nodes[-1],) * 2], "source int, target int")
    )
    assert bag(actual) == bag(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    )


def exact_pagerank(edges):
    node_index = {
        node: n for n, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(len(node_index)) - 0.85 * transition_matrix,
                np.full(len(node_index), 0.15),
            )
            / len(node_index),
        )
    )


@pytest.mark.parametrize("shape", ["one edge", "hub with traps"])
def test_pagerank_converges_to_exact_solution(spark, rng, monkeypatch, shape):
    # Use many tasks, as a large graph would, so that the hub's edges must be split across partitions.
    monkeypatch.setattr("playmart.operators.pagerank.MIN_EDGES_PER_TASK", 1)
    edges = [(0, 1, 1)]
    if shape == "hub with traps":
        edges += [(0, n, 1) for n in range(2, 80)] + [
            (70, 71, 1),
            (71, 70, 1),
            (72, 73, 1),
            (73, 74, 1),
            (74, 72, 1),
        ]
        edges += [
            (n, rng.choice([0, rng.randrange(80)]), rng.randint(1, 9))
            for n in range(1, 60)
            for _ in "ab"
        ]
    scores = pagerank(
        create_literal_df(spark, edges, "source int, target int, weight int")
    )
    assert dict(scores.collect()) == pytest.approx(exact_pagerank(edges), rel=1e-6)


def test_song_flow_rank_matches_exact_pagerank_of_song_transitions(spark, folder):
    expected = exact_pagerank(to_tuples(run_sql(folder, expected_sql.SONG_MOVES)))
    assert dict(song_flow_rank(spark, folder).collect()) == pytest.approx(
        expected, rel=1e-6
    )


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_distance", "pairs_per_bucket"), [(2, 10**6), (2, 30), (1, 30)]
)
def test_edit_distance_join_finds_all_pairs_regardless_of_bucket_size(
    spark, rng, max_distance, pairs_per_bucket
):
    def make_random_rows():
        texts = [
            rng.choice(["", "track "])
            + "".join(rng.choices("aö🎵", k=rng.randrange(7)))
            for _ in range(150)
        ]
        return [(n, rng.choice("xxy"), text) for n, text in enumerate(texts)]

    probes = make_random_rows()
    catalog = make_random_rows()
    actual = edit_distance_join(
        create_literal_df(spark, probes, "probe int, block string, text string"),
        create_literal_df(spark, catalog, "entry int, block string, text string"),
        max_distance,
        pairs_per_bucket,
    )
    pairs = [
        (a[0], b[0], levenshtein(a[2], b[2]))
        for a in probes
        for b in catalog
        if a[1] == b[1]
    ]
    assert set(bag(actual)) == {pair for pair in pairs if pair[2] <= max_distance}


def test_normalize_text_composes_accents_and_collapses_spaces(spark):
    texts = create_literal_df(spark, [("  MÖRK   Öl\t ",), (None,)], "text string")
    assert bag(texts.select(normalize_text(F.col("text")))) == bag(
        [("mörk öl\t",), (None,)]
    )


def brute_force_similar_items(groups, k, min_shared):
    groups_by_item = defaultdict(set)
    for group_id, items in enumerate(groups):
        for item in items:
            groups_by_item[item].add(group_id)
    expected = []
    for item, item_groups in groups_by_item.items():
        scored = [
            (
                other,
                len(item_groups & other_groups),
                len(item_groups & other_groups) / len(item_groups | other_groups),
            )
            for other, other_groups in groups_by_item.items()
        ]
        ranked = sorted(
            (row for row in scored if row[0] != item and row[1] >= min_shared),
            key=lambda r: (-r[2], r[0]),
        )
        expected += [(item, rank, *row) for rank, row in enumerate(ranked[:k], start=1)]
    return bag(expected)


@pytest.mark.parametrize(
    ("block_items", "min_shared"), [(1000, 2), (20, 2), (20, 1), (2, 2), (20, 3)]
)
def test_top_k_similar_items_is_exact_regardless_of_large_group_threshold(
    spark, rng, block_items, min_shared
):
    groups = [
        rng.sample(range(150), size)
        for size in (140, 120, 60, 30, *rng.choices(range(1, 8), k=120))
    ]
    actual = top_k_similar_items(
        make_members_df(spark, groups), ["g"], 4, min_shared, block_items, tile_items=40
    )
    assert bag(actual) == brute_force_similar_items(groups, 4, min_shared)


@pytest.mark.parametrize("count", [40, 100])
def test_partially_overlapping_large_groups_produce_few_candidate_pairs(
    spark, rng, monkeypatch, count
):
    candidates = []

    def spy_on(func):
        def wrapper(*args):
            candidates.append(func(*args))
            return candidates[-1]

        return wrapper

    for name in ("_count_pairs", "_through_long_groups"):
        monkeypatch.setattr(overlap, name, spy_on(getattr(overlap, name)))
    groups = [rng.sample(range(400), 200) for _ in range(count)]
    actual = top_k_similar_items(
        make_members_df(spark, groups), ["g"], 10, 2, block_items=50, tile_items=200
    )
    assert bag(actual) == brute_force_similar_items(groups, 10, 2)
    assert sum(df.count() for df in candidates) <= 400 * 10 * 2


def test_top_k_similar_items_avoids_pair_explosion_for_huge_groups(spark):
    members = spark.range(150_000).selectExpr("id % 3 AS g", "id div 3 AS item")
    top_k = top_k_similar_items(members, ["g"], k=2, min_shared=2)
    assert bag(top_k.groupBy("other", "shared").count()) == bag(
        [(0, 3, 49_999), (1, 3, 49_999), (2, 3, 2)]
    )


@pytest.mark.parametrize("pairs_per_part", [1000, 4])
def test_frequent_itemsets_match_brute_force(spark, rng, pairs_per_part):
    groups = [range(30), *[rng.sample(range(14), rng.randint(1, 8)) for _ in range(90)]]
    counts = Counter(
        s
        for items in groups
        for n in range(1, 5)
        for s in itertools.combinations(sorted(items), n)
    )
    actual = find_frequent_itemsets(
        make_members_df(spark, groups),
        ["g"],
        5,
        max_size=4,
        pairs_per_part=pairs_per_part,
    ).collect()
    assert sorted((tuple(items), n) for items, n in actual) == sorted(
        pair for pair in counts.items() if pair[1] >= 5
    )
    assert max(len(items) for items, _ in actual) == 4


@pytest.mark.parametrize(
    ("words", "most_doubtful"), [(sieve.MAX_WORDS, 300), (1, 5001)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, no_broadcast, monkeypatch, words, most_doubtful
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = create_literal_df(spark, zip([*range(5000), None]), "key int")
    lookup_df = create_literal_df(
        spark, zip([*range(0, 5000, 25), 0, None]), "key bigint"
    )
    candidates, non_matches = map(
        bag, sieve.split_by_possible_match(df, lookup_df, ["key"])
    )
    assert (
        candidates + non_matches == bag(df)
        and bag(lookup_df).keys() <= candidates.keys()
        and len(candidates) <= most_doubtful
    )
    assert bag(joins.selective_semi_join(df, lookup_df, ["key"])) == bag(
        zip(range(0, 5000, 25))
    )


def test_pagerank_uses_one_partition_per_core_when_edges_fit(
    spark, settings, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []

    def solve_spy(edges, *args):
        partition_counts.append(edges.rdd.getNumPartitions())
        return _solve(edges, *args)

    settings("spark.sql.shuffle.partitions", str(3 * num_cores))
    monkeypatch.setattr("playmart.operators.pagerank.MIN_EDGES_PER_TASK", 1)
    monkeypatch.setattr("playmart.operators.pagerank._solve", solve_spy)
    num_nodes = 4 * num_cores
    cycle = spark.range(num_nodes).selectExpr(
        "id AS source", f"(id + 1) % {num_nodes} AS target", "1L AS weight"
    )
    assert dict(pagerank(cycle).collect()) == pytest.approx(
        dict.fromkeys(range(num_nodes), 1 / num_nodes)
    )
    assert partition_counts == [num_cores]
