"""Compare the general-purpose operators with brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from feedmill.operators import graph, itemsets, keyed, quantiles, similarity
from tests.builders import create_df, collect_sorted


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, prev_row[j] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def distances_from(source: int, edges) -> dict[int, int]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.fixture
def edges() -> list[tuple[int, int]]:
    """Build a shuffled 300-node chain, a cycle, a star, a sparse random graph, a self-loop and a duplicate edge."""
    rng = random.Random(1)
    chain_edges = list(itertools.pairwise(rng.sample(range(300), 300)))
    cycle_edges = [(300 + i, 300 + (i + 1) % 15) for i in range(15)]
    star_edges = [(450, leaf) for leaf in range(400, 500)]
    random_edges = [
        (rng.randrange(500, 650), rng.randrange(500, 650)) for _ in range(140)
    ]
    return [
        *chain_edges,
        *cycle_edges,
        *star_edges,
        *random_edges,
        (700, 700),
        (701, 702),
        (702, 701),
    ]


def test_running_windows_span_block_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaab"), position, rng.choice([None, None, 1, 5, -2]))
        for position in rng.sample(range(-50, 400), 150)
    ]
    result_df = keyed.with_running_windows(
        create_df(spark, rows, "key string, place int, value int"),
        ["key"],
        "place",
        expr("place div 10"),
        previous={"earlier": "value"},
        following={"later": "value"},
        totals={"total": "value"},
    )
    expected = []
    for key, position, value in sorted(rows):
        values = sorted((p, v) for k, p, v in rows if k == key and v is not None)
        preceding = [v for p, v in values if p < position]
        following = [v for p, v in values if p > position]
        expected.append(
            (
                key,
                position,
                preceding[-1] if preceding else None,
                following[0] if following else None,
                sum(preceding) + (value or 0),
            )
        )
    assert (
        collect_sorted(result_df, "key", "place", "earlier", "later", "total")
        == expected
    )


def test_as_of_join_uses_latest_version_even_if_value_is_null(spark):
    versions_df = create_df(
        spark,
        [("a", 5, 1), ("a", 50, None), ("a", 70, 3)],
        "key string, time int, price int",
    )
    facts_df = create_df(
        spark,
        [
            ("a", 4),
            ("a", 5),
            ("a", 49),
            ("a", 49),
            ("a", 69),
            ("a", 99),
            ("b", 9),
            (None, 9),
        ],
        "key string, time int",
    )
    actual = collect_sorted(
        keyed.join_as_of(facts_df, versions_df, ["key"], "time", expr("time div 10")),
        "key",
        "time",
        "price",
    )
    assert [price for _, _, price in actual] == [None, None, 1, 1, 1, None, 3, None]


def test_tiled_join_distributes_skewed_key_without_losing_rows(spark):
    left_df = spark.range(300).selectExpr("IF(id < 3, id, 9) AS key", "id AS a")
    right_df = spark.range(200).selectExpr("IF(id < 3, id, 9) AS key", "id AS b")
    pairs = (
        keyed.tiled_join(left_df, right_df, ["key"], tile=40)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(pair[:3] for pair in pairs) == collect_sorted(
        left_df.join(right_df, "key")
    )
    assert max(Counter(pair.task for pair in pairs).values()) < len(pairs) / 3


def test_connected_components(spark, edges):
    components_df = graph.connected_components(
        create_df(spark, edges, "node int, other int")
    )
    expected_components = {
        node: min(distances_from(node, edges)) for node in set(itertools.chain(*edges))
    }
    assert collect_sorted(components_df) == sorted(
        (node, component_id)
        for node, component_id in expected_components.items()
        if node != component_id
    )


def test_nearest_sources_converges_in_few_iterations_on_long_chain(
    spark, edges, monkeypatch
):
    lookup_calls, original_lookup = [], keyed.lookup
    monkeypatch.setattr(
        keyed, "lookup", lambda *args: lookup_calls.append(1) or original_lookup(*args)
    )
    sources = [edges[0][0], 300, 306, 401, 402, 510, 520, 530, 999]
    nearest_df = graph.find_nearest_sources(
        create_df(spark, edges, "node int, other int"),
        create_df(spark, [(s,) for s in sources], "node int"),
    )

    source_distances = defaultdict(list)
    for source in sources:
        for node, distance in distances_from(source, edges).items():
            source_distances[node].append((distance, source))
    assert collect_sorted(nearest_df) == sorted(
        (node, *min(candidates)) for node, candidates in source_distances.items()
    )
    assert len(lookup_calls) <= 12


@pytest.mark.parametrize("bucket_limit", [2, 1000])
def test_similarity_join_finds_all_pairs_within_edit_distance(spark, bucket_limit):
    rng = random.Random(3)
    texts = {
        (
            rng.randrange(2),
            "".join(rng.choices("ab😀", k=rng.randint(1, 7)))
            + rng.choice(["", "@mail.test", "@mall.test"]),
        )
        for _ in range(350)
    }
    expected = [
        (group_a, a, b, distance)
        for (group_a, a), (group_b, b) in itertools.combinations(sorted(texts), 2)
        if group_a == group_b and (distance := edit_distance(a, b)) <= 2
    ]
    assert (
        collect_sorted(
            similarity.find_similar_pairs(
                create_df(spark, texts, "family int, text string"), 2, bucket_limit
            )
        )
        == expected
    )


@pytest.mark.parametrize(("min_support", "tile"), [(3, 3), (3, 32), (2, 4), (5, 2)])
def test_frequent_pairs_counts_baskets_of_every_size(spark, min_support, tile):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(60), rng.choice([1, 2, 3, 5, 8, 40])) for _ in range(45)
    ]
    baskets += [
        *rng.choices(baskets, k=12),
        list(range(100, 150)),
        *[list(range(200, 240))] * 3,
    ]
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )
    expected = sorted(
        (a, b, support, item_counts[a], item_counts[b], len(baskets))
        for (a, b), support in pair_counts.items()
        if support >= min_support
    )

    pairs_df = itemsets.find_frequent_pairs(
        create_df(spark, [(basket,) for basket in baskets], "items array<int>"),
        min_support,
        tile,
    )
    assert (
        collect_sorted(
            pairs_df,
            "item_a",
            "item_b",
            "support",
            "support_a",
            "support_b",
            "all_baskets",
        )
        == expected
    )


def test_oversized_basket_does_not_cause_pair_explosion(spark):
    # Enumerating every pair in the oversized basket would produce 1.25 billion rows.
    small_baskets_df = spark.range(150_000).selectExpr("array(id % 50000) AS items")
    baskets_df = small_baskets_df.union(
        spark.sql("VALUES (sequence(0L, 49999L)), (array(1L, 2L)), (array(1L, 2L, 3L))")
    )
    assert collect_sorted(
        itemsets.find_frequent_pairs(baskets_df, 3), "item_a", "item_b", "support"
    ) == [(1, 2, 3)]


@pytest.mark.parametrize("percent", [0, 50, 95, 100])
def test_exact_percentile(spark, percent):
    rng = random.Random(5)
    groups = {
        "single": [3.0],
        "equal": [2.0] * 30,
        "narrow": [1 + rng.random() * 1e-6 for _ in range(41)],
        "signed": [0.0, -0.0, 5e-324, -1e300, *(rng.gauss(0, 10) for _ in range(200))],
    }
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, seconds double",
    )
    actual = quantiles.exact_percentile(df, ["key"], "seconds", percent).collect()
    assert {row.key: row.n for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    assert all(
        math.isclose(
            row.percentile, np.percentile(groups[row.key], percent), rel_tol=1e-12
        )
        for row in actual
    )
