"""Tests that compare the generic operators with brute-force reference implementations."""

import logging
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tests.support import to_multiset, create_df
from tieout.operators import columns, joins
from tieout.operators.edits import join_one_edit_apart
from tieout.operators.graph import find_chain_ends, connected_components
from tieout.operators.membership import filter_definitely_absent
from tieout.operators.ordering import keep_first, number_rows
from tieout.operators.proximity import (
    find_two_smallest_labels,
    find_nearest_unbounded,
    find_nearest_points,
)
from tieout.operators.running import sessionize
from tieout.operators.sampling import stratified_sample
from tieout.operators.sums import two_part_sums

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = create_df(spark, "a int, b int", [])
    assert columns.normalize_column_names(
        df.toDF("\ufeff reference_no ", "x.y")
    ).columns == ["REFERENCE_NO", "X.Y"]
    with pytest.raises(ValueError, match="AMOUNT"):
        columns.normalize_column_names(df.toDF("amount", "Amount "))


def test_copy_columns_skips_missing_column_with_warning(spark, caplog):
    with caplog.at_level(logging.WARNING):
        actual_df = columns.copy_columns(
            create_df(spark, "a int", [(1,)]), {"b": "a", "c": "absent"}
        )
    assert actual_df.first().asDict() == {"a": 1, "b": 1}
    assert "absent" in caplog.text


def test_existence_joins_are_null_safe_and_do_not_duplicate_rows(spark):
    left_df = create_df(spark, "key string", [("a",), ("a",), ("b",), (None,), ("",)])
    right_df = create_df(spark, "key string", [("a",), ("a",), (None,), (None,)])
    expected = [("a", True), ("a", True), ("b", False), (None, True), ("", False)]
    assert to_multiset(
        joins.mark_presence(left_df, right_df, ["key"], "found")
    ) == to_multiset(expected)
    assert to_multiset(joins.anti_join(left_df, right_df, ["key"])) == to_multiset(
        [("b",), ("",)]
    )


def test_joins_ids_as_strings(spark):
    string_ids_df = create_df(spark, "id string", [("7",), ("007",), ("x7",), ("7 ",)])
    assert to_multiset(
        joins.join_as_text(create_df(spark, "id long", [(7,)]), string_ids_df, "id")
    ) == to_multiset([("7",)])


def test_keep_first_breaks_ties_by_remaining_columns(spark):
    df = create_df(
        spark,
        "key string, time int, note string",
        [("a", 2, "y"), ("a", 2, None), ("a", 1, "x"), (None, 1, "z")],
    )
    assert to_multiset(keep_first(df, ["key"], [-col("time")])) == to_multiset(
        [("a", 2, None), (None, 1, "z")]
    )


@pytest.mark.parametrize(
    "within, max_broadcast", [([], 1000), (["group"], 1000), (["group"], 2)]
)
def test_number_rows_matches_window_row_number_and_preserves_order(
    spark, configure, within, max_broadcast
):
    configure({**NO_PARTITION_COALESCING, "spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    records = [
        (rng.choice(["hot"] * 5 + ["a", "b", None]), rng.choice([0, 0, 0, 1, None]), n)
        for n in range(2000)
    ]
    df = create_df(spark, "group string, time int, id int", records)
    order_by = [desc("time"), col("id")]
    expected_df = df.select(
        row_number()
        .over(Window.partitionBy(*within).orderBy(*order_by))
        .alias("row_no"),
        "*",
    )
    numbered_df = number_rows(df, order_by, within, max_broadcast=max_broadcast)
    assert numbered_df.collect() == expected_df.orderBy(*within, "row_no").collect()
    assert (
        max(
            size
            for _, size in numbered_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1000
    )


@pytest.mark.parametrize("radius, span", [(1, 30), (5, 40), (10, 2000)])
def test_proximity_search_matches_brute_force(spark, radius, span):
    rng = random.Random(radius)
    points = [
        (rng.choice("ab"), rng.randint(-span, span), f"p{rng.random()}")
        for _ in range(150)
    ]
    probes = [(rng.choice("abc"), rng.randint(-span, span)) for _ in range(200)]
    expected_nearest, expected_labels = [], []
    for key, probe_pos in probes:
        neighbors = sorted(
            (abs(pos - probe_pos), label, pos)
            for point_key, pos, label in points
            if point_key == key
        )
        if neighbors := [point for point in neighbors if point[0] <= radius]:
            preceding, following = (
                min(
                    (p for p in neighbors if (p[2] - probe_pos) * direction >= 0),
                    default=None,
                )
                for direction in (-1, 1)
            )
            expected_nearest.append(
                (key, probe_pos, len(neighbors), preceding, following)
            )
            expected_labels.append(
                (
                    key,
                    probe_pos,
                    len(neighbors),
                    sorted(point[1] for point in neighbors)[:2],
                )
            )

    input_dfs = create_df(spark, "key string, at long", probes), create_df(
        spark, "key string, at long, label string", points
    )
    assert to_multiset(find_nearest_points(*input_dfs, ["key"], radius)) == to_multiset(
        expected_nearest
    )
    assert to_multiset(
        find_two_smallest_labels(*input_dfs, ["key"], radius)
    ) == to_multiset(expected_labels)


@pytest.mark.parametrize("block_rows", [1000, 60])
def test_find_nearest_unbounded_handles_small_and_large_groups(spark, block_rows):
    rng, keys = random.Random(3), [*"aaaaaabc", None]
    probes, points = (
        [(rng.choice(keys), rng.randint(-40, 40), f"{n:02}") for n in range(90)]
        for _ in range(2)
    )
    probes += [*probes[:5], ("alone", 0, "x")]
    expected = []
    for (key, probe_pos, probe_label), direction in product(probes, (1, -1)):
        candidates = [
            (abs(pos - probe_pos), label, pos)
            for point_key, pos, label in points
            if point_key == key and (pos - probe_pos) * direction >= 0
        ]
        expected += [
            (key, probe_pos, probe_label, point[1:]) for point in sorted(candidates)[:1]
        ]
    input_dfs = (
        create_df(spark, "key string, at long, label string", rows)
        for rows in (probes, points)
    )
    assert to_multiset(
        find_nearest_unbounded(*input_dfs, ["key"], 7, block_rows)
    ) == to_multiset(expected)


@pytest.mark.parametrize("block_rows", [1000, 40])
def test_sessionize_splits_on_gaps_above_threshold_in_small_and_large_groups(
    spark, block_rows
):
    rng = random.Random(4)
    events = [
        (rng.choice([*"aaaab", None]), rng.randint(-100, 100)) for _ in range(100)
    ]

    def count_gaps_up_to(key, end_pos):
        return sum(
            b - a > 3
            for a, b in pairwise(
                sorted(
                    pos
                    for event_key, pos in events
                    if event_key == key and pos <= end_pos
                )
            )
        )

    sessions_df = sessionize(
        create_df(spark, "key string, at long", events), ["key"], 3, block_rows
    )
    assert to_multiset(sessions_df) == to_multiset(
        (*event, count_gaps_up_to(*event)) for event in events
    )


@pytest.mark.parametrize("shard_size", [1000, 4])
def test_two_part_sums_finds_each_sum_once(spark, shard_size):
    rng = random.Random(2)
    totals, parts = (
        [(rng.choice("aaab"), Decimal(rng.randint(1, 120)) / 4) for _ in range(90)]
        for _ in range(2)
    )
    expected = {
        (key, a + b, a, b)
        for (key, a), (other_key, b) in product(parts, parts)
        if key == other_key and a <= b and (key, a + b) in totals
    }
    input_dfs = (
        create_df(spark, "key string, amount decimal(38,2)", rows)
        for rows in (totals, parts)
    )
    assert to_multiset(two_part_sums(*input_dfs, ["key"], shard_size)) == to_multiset(
        expected
    )


def test_two_part_sums_covers_every_total_in_full_shard(spark):
    totals = range(2, 1200, 3)
    parts = [n * n for n in range(1, 401)]
    expected = [
        ("a", a + b, a, b)
        for a, b in product(parts, parts)
        if a <= b and a + b in totals
    ]
    amounts = ([("a", Decimal(n)) for n in numbers] for numbers in (totals, parts))
    input_dfs = (
        create_df(spark, "key string, amount decimal(38,2)", rows) for rows in amounts
    )
    assert to_multiset(two_part_sums(*input_dfs, ["key"])) == to_multiset(expected)


def test_two_part_sums_are_exact_beyond_64_bits(spark):
    large, cent = Decimal(10) ** 20, Decimal("0.01")
    amounts = (
        [("a", large + cent), ("a", large + 2 * cent)],
        [("a", large), ("a", cent)],
    )
    input_dfs = (
        create_df(spark, "key string, amount decimal(38,2)", rows) for rows in amounts
    )
    assert to_multiset(two_part_sums(*input_dfs, ["key"])) == to_multiset(
        [("a", large + cent, cent, large)]
    )


def _generate_typos(word, alphabet):
    splits = [(word[:index], word[index:]) for index in range(len(word) + 1)]
    edits = {head + char + tail: "INSERT" for head, tail in splits for char in alphabet}
    edits |= {head + tail[1:]: "DELETE" for head, tail in splits[:-1]}
    edits |= {
        head + char + tail[1:]: "REPLACE"
        for head, tail in splits[:-1]
        for char in alphabet
    }
    edits |= {head + tail[1] + tail[0] + tail[2:]: "SWAP" for head, tail in splits[:-2]}
    return {typo: edit_type for typo, edit_type in edits.items() if typo != word}


def test_join_one_edit_apart_matches_brute_force(spark):
    rng, alphabet = random.Random(3), "aA\U0001f600"
    queries, targets = (
        {"".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(120)}
        for _ in range(2)
    )
    for length in (63, 64, 65, 66, 128, 129, 300):
        long_word = "".join(rng.choices(alphabet, k=length))
        targets.add(long_word)
        queries |= {
            *_generate_typos(long_word, alphabet),
            long_word[1:] + "a",
            long_word[2:],
        }
    expected = [
        (typo, word, edit_type)
        for word in targets
        for typo, edit_type in _generate_typos(word, alphabet).items()
        if typo in queries
    ]
    input_dfs = create_df(spark, "typed string", zip(queries)), create_df(
        spark, "meant string", zip(targets)
    )
    assert to_multiset(
        join_one_edit_apart(*input_dfs, "typed", "meant")
    ) == to_multiset(expected)


def test_join_one_edit_apart_handles_very_long_strings(spark):
    target = "a" * 100_000
    input_dfs = create_df(
        spark, "typed string", [(target + "a",), (target + "bb",)]
    ), create_df(spark, "meant string", [(target,)])
    assert to_multiset(
        join_one_edit_apart(*input_dfs, "typed", "meant")
    ) == to_multiset([(target + "a", target, "INSERT")])


def _generate_forwarding_edges():
    """Return a successor map with a long chain of consecutive node IDs, a hub, a cycle with a tail and random edges."""
    rng = random.Random(4)
    edges = {f"chain{n:03d}": f"chain{n + 1:03d}" for n in range(70)}
    edges |= {f"spoke{n}": "chain064" for n in range(80)}
    edges |= {f"loop{n}": f"loop{n + 1 if n < 11 else 4}" for n in range(12)}
    return edges | {f"r{n}": f"r{(n + rng.randint(1, 119)) % 120}" for n in range(80)}


@pytest.mark.parametrize("block_rows", [0, 10_000])
def test_connected_components_matches_brute_force(spark, block_rows):
    expected = []
    for edge in map(set, _generate_forwarding_edges().items()):
        expected = [component for component in expected if not component & edge] + [
            edge.union(*(c for c in expected if c & edge))
        ]
    nodes_by_component = defaultdict(list)
    for node, component_id in connected_components(
        create_df(
            spark, "source string, target string", _generate_forwarding_edges().items()
        ),
        block_rows,
    ).collect():
        nodes_by_component[component_id].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("block_rows", [0, 100, 10_000])
def test_find_chain_ends_matches_sequential_traversal(spark, block_rows):
    edges = _generate_forwarding_edges()

    def traverse_chain(node):
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None, None

    chain_ends_df = find_chain_ends(
        create_df(spark, "node string, next string", edges.items()), block_rows
    )
    assert to_multiset(chain_ends_df) == to_multiset(
        (node, edges[node], *traverse_chain(node)) for node in edges
    )


@pytest.mark.parametrize("max_broadcast", [0, 10**6])
def test_filter_definitely_absent_returns_most_absent_keys_and_no_present_keys(
    spark, max_broadcast
):
    keys_df = spark.range(60_000).select("id", concat(lit("k"), "id").alias("key"))
    absent_df = filter_definitely_absent(
        keys_df, keys_df.filter("id < 50000"), "key", 50_000, max_broadcast
    )
    min_id, count = absent_df.agg(F.min("id"), F.count("*")).first()
    assert min_id >= 50_000 and count >= 9_950


def test_stratified_sample_selects_smallest_hashes_per_stratum(spark):
    sizes = {"a": 1, "b": 50, "c": 51, None: 40_000}
    df = create_df(
        spark,
        "stratum string, key string",
        [
            (stratum, f"{stratum}{n}")
            for stratum in sizes
            for n in range(sizes[stratum])
        ],
    )
    sample = stratified_sample(df, ["stratum"], "key", 50, seed=1).collect()
    assert Counter((row.stratum, row.stratum_size) for row in sample) == {
        item: math.ceil(item[1] / 50) for item in sizes.items()
    }
    smallest_hash_rows = (
        df.filter(isnull("stratum"))
        .orderBy(xxhash64(lit(1), "key"))
        .limit(800)
        .collect()
    )
    assert {row.key for row in sample if row.stratum is None} == {
        row.key for row in smallest_hash_rows
    }
