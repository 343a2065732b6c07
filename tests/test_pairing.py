"""Tests for one-to-one matching and netting sets."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import MID_AUGUST, to_multiset, create_df, fetch_sql_rows
from tieout.matching.jobs import many_to_many_netting, one_to_one_break_matching
from tieout.matching.netting import find_netting_sets
from tieout.operators.blocks import solve_blocks
from tieout.operators.pairing import pair_closest_first, pair_block


def match_candidates_greedily(candidates):
    """Select ``(left, right, ..., gap)`` candidates by ascending absolute gap, matching each item at most once."""
    matched_ids, matches = set(), []
    for pair in sorted(candidates, key=lambda pair: (abs(pair[-1]), pair[0], pair[1])):
        if not matched_ids & {pair[0], pair[1]}:
            matched_ids |= {pair[0], pair[1]}
            matches.append(pair)
    return matches


def greedy_pairs(items, radius):
    left_items, right_items = (
        [(pos, label) for pos, is_left, label, *_ in items if is_left == side]
        for side in (True, False)
    )
    return match_candidates_greedily(
        (left, right, a - b)
        for a, left in left_items
        for b, right in right_items
        if abs(a - b) <= radius
    )


ITEMS = st.lists(
    st.tuples(
        st.integers(0, 14),
        st.booleans(),
        st.text("abcd", min_size=1, max_size=4),
        st.integers(0, 5).map(lambda n: n == 0),
    ),
    max_size=30,
    unique_by=lambda item: item[2],
)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(ITEMS, st.integers(0, 8))
def test_pair_block_returns_all_greedy_pairs_for_complete_block_and_subset_for_partial(
    items, radius
):
    expected = set(greedy_pairs(items, radius))
    assert (
        set(pair_block(sorted((*item[:3], False) for item in items), radius))
        == expected
    )
    assert set(pair_block(sorted(items), radius)) <= expected


DISTRIBUTIONS = {
    "scattered": lambda rng, n: (rng.randint(0, 3000), rng.random() < 0.4),
    "two crowded instants": lambda rng, n: (n % 2 * 5, n % 2 == 0),
    "one crowded instant": lambda rng, n: (0, n % 3 == 0),
    "tied crowds": lambda rng, n: (n % 3 if n < 60 else 1000 * n, n % 3 == 1),
    "one side after the other": lambda rng, n: (n, n < 100),
    "even ladder": lambda rng, n: (n, n % 2 == 0),
}


def test_pairing_matches_greedy_reference_for_groups_exceeding_block_size(spark):
    items = {}
    for distribution, generate_item in DISTRIBUTIONS.items():
        rng = random.Random(distribution)
        items[distribution] = [
            (*generate_item(rng, n), f"{rng.random():.9f}") for n in range(200)
        ]
    items["fits in a block"] = [(0, True, "a"), (1, False, "b")]
    records = [
        (distribution, *item) for distribution in items for item in items[distribution]
    ]
    df = create_df(
        spark, "shape string, at long, is_left boolean, label string", records
    )
    expected = [
        (distribution, *pair)
        for distribution in items
        for pair in greedy_pairs(items[distribution], 150)
    ]
    assert to_multiset(
        pair_closest_first(df, ["shape"], 150, block_rows=32)
    ) == to_multiset(expected)


def test_only_many_to_many_sessions_use_python_solver(spark, monkeypatch):
    simple_items = [
        (0, True, "a"),
        (3, False, "c"),
        (-3, False, "b"),
        (100, False, "d"),
        (105, True, "e"),
        (111, True, "f"),
    ]
    competing_items = [
        (200, True, "g"),
        (201, False, "h"),
        (202, True, "i"),
        (207, False, "j"),
    ]
    solver_labels = []

    def spy_solve_blocks(input_df, *args):
        solver_labels.extend(row.label for row in input_df.collect())
        return solve_blocks(input_df, *args)

    monkeypatch.setattr("tieout.operators.pairing.solve_blocks", spy_solve_blocks)
    df = create_df(
        spark,
        "key int, at long, is_left boolean, label string",
        [(1, *item) for item in simple_items + competing_items],
    )
    assert to_multiset(pair_closest_first(df, ["key"], 5).drop("key")) == to_multiset(
        greedy_pairs(simple_items + competing_items, 5)
    )
    assert sorted(solver_labels) == list("ghij")


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_matches_breaks_closest_first(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = match_candidates_greedily(
        fetch_sql_rows(data_dir, "FROM candidate_pairs")
    )
    assert to_multiset(one_to_one_break_matching(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_netting_sets_are_disjoint_two_sided_and_balanced(spark, request, data):
    data_dir = request.getfixturevalue(data)
    breaks = set(
        fetch_sql_rows(data_dir, "SELECT reference_no, status, net_amount FROM breaks")
    )
    members = many_to_many_netting(spark, data_dir).collect()
    netting_sets = defaultdict(list)
    assert len({member.reference_no for member in members}) == len(members)
    assert bool(members) == bool(breaks)
    for member in members:
        assert (member.reference_no, member.status, member.net_amount) in breaks
        netting_sets[member.set_id].append(member)
    for set_id, group in netting_sets.items():
        gl_amounts, downstream_amounts = (
            [m.net_amount for m in group if m.status == status]
            for status in ("GL_ONLY", "DOWNSTREAM_ONLY")
        )
        assert (
            gl_amounts
            and downstream_amounts
            and sum(gl_amounts) == sum(downstream_amounts)
        )
        assert {(m.gl_breaks, m.downstream_breaks, m.set_amount) for m in group} == {
            (len(gl_amounts), len(downstream_amounts), sum(gl_amounts))
        }
        assert set_id == min(member.reference_no for member in group)


@pytest.mark.parametrize("block_rows", [1000, 10])
def test_netting_finds_synthetic_settlements(spark, block_rows):
    breaks_by_rule = {
        "PAIR": [(0, "D", 11), (1, "G", 11)],
        "none": [
            (2, "G", 1000),
            (3, "G", 2000),
            (4, "G", 4000),
            (5, "G", 8000),
            (6, "G", -8000),
        ],
        "RUN": [
            (60, "D", 30),
            (61, "D", 45),
            (62, "D", 25),
            (63, "G", 60),
            (64, "G", 40),
        ],
        "SPLIT": [(30, "D", 90), (31, "G", 35), (33, "G", 55)],
        "noise": [(32, "G", 16000)],
        "DAY": [(1440 + 20 * n, "D", 7) for n in range(12)] + [(1440 + 600, "G", 84)],
    }
    rows = [
        (
            f"{rule}{n}",
            "GL_ONLY" if side == "G" else "DOWNSTREAM_ONLY",
            "001",
            MID_AUGUST + timedelta(minutes=minute),
            Decimal(net_amount),
        )
        for rule, specs in breaks_by_rule.items()
        for n, (minute, side, net_amount) in enumerate(specs)
    ]
    schema = """reference_no string, status string, branch_code string, occurred_at timestamp_ntz,
                net_amount decimal(38,2)"""
    members_df = find_netting_sets(
        create_df(spark, schema, rows), timedelta(minutes=10), block_rows
    )
    expected = [
        (f"{rule}{n}", rule)
        for rule in ("PAIR", "RUN", "SPLIT", "DAY")
        for n in range(len(breaks_by_rule[rule]))
    ]
    assert to_multiset(members_df.select("reference_no", "rule")) == to_multiset(
        expected
    )
