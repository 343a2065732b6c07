"""Tests that netting finds synthetic settlements regardless of the surrounding breaks."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from functools import partial

from tests.support import MID_AUGUST, to_multiset, create_df
from tieout.matching import amounts, netting
from tieout.matching.jobs import merchant_settlements
from tieout.matching.netting import find_netting_sets
from tieout.operators.blocks import BLOCK_ROWS
from tieout.session import run_concurrently

BREAK_SCHEMA = """reference_no string, status string, branch_code string, occurred_at timestamp_ntz,
            net_amount decimal(38,2), account string, wording string"""
STATUSES = {"G": "GL_ONLY", "D": "DOWNSTREAM_ONLY"}


def make_break_rows(prefix, specs, account=None, wording=None):
    return [
        (
            f"{prefix}-{n:03}",
            STATUSES[side],
            "001",
            MID_AUGUST + timedelta(minutes=minute),
            Decimal(net_amount),
            account,
            wording,
        )
        for n, (minute, side, net_amount) in enumerate(specs)
    ]


def netted(spark, rows, **options):
    return find_netting_sets(
        create_df(spark, BREAK_SCHEMA, rows), timedelta(minutes=10), **options
    ).collect()


def collect_netting_sets(members):
    netting_sets = defaultdict(list)
    for member in members:
        netting_sets[member.set_id].append(member)
    assert len({member.reference_no for member in members}) == len(members)
    for group in netting_sets.values():
        gl_amounts, downstream_amounts = (
            [m.net_amount for m in group if m.status == status]
            for status in STATUSES.values()
        )
        assert (
            gl_amounts
            and downstream_amounts
            and sum(gl_amounts) == sum(downstream_amounts)
        )
    return netting_sets


def test_netting_is_independent_of_block_size(spark):
    long_run = make_break_rows(
        "long", [*((n, "D", 1000 + n) for n in range(100)), (100, "G", 104_950)]
    )
    repeating = make_break_rows(
        "again",
        [
            (200 + n, *[("G", 40), ("D", 7), ("D", 11), ("D", 22)][n % 4])
            for n in range(40)
        ],
    )
    rng = random.Random(0)
    random_breaks = make_break_rows(
        "busy",
        [(2000 + 3 * n, rng.choice("GD"), rng.randint(1, 30)) for n in range(90)],
    )
    rows = (
        make_break_rows("stray", [(-1, "G", 3)]) + long_run + repeating + random_breaks
    )
    baseline, *other_results = run_concurrently(
        spark,
        *(partial(netted, spark, rows, block_rows=n) for n in (8, 32, BLOCK_ROWS)),
    )
    assert all(to_multiset(result) == to_multiset(baseline) for result in other_results)
    sizes = {
        set_id: len(group)
        for set_id, group in collect_netting_sets(baseline).items()
        if not set_id.startswith("busy")
    }
    assert sizes == {"long-000": 101, **{f"again-{n:03}": 4 for n in range(0, 40, 4)}}


def test_finds_settlements_with_shared_attributes_among_unrelated_breaks(spark):
    settlements = [
        make_break_rows(
            "two", [(0, "G", 70), (90, "D", 30), (300, "D", 40)], account="17"
        ),
        make_break_rows(
            "five",
            [(5, "G", 515), *((60 * n, "D", 100 + n) for n in range(1, 6))],
            "18",
            "rent",
        ),
        make_break_rows(
            "both",
            [(7, "G", 9), (70, "D", 13), (99, "G", 8), (200, "G", 12), (2900, "D", 16)],
            wording="fees",
        ),
    ]
    unrelated = make_break_rows(
        "other", [(7 * n, "GD"[n % 2], 1000 * 2**n + 1) for n in range(45)]
    )
    unbalanced = make_break_rows(
        "short", [(-90, "D", 50), (-60, "G", 49)], account="17"
    )
    members = netted(
        spark, sum(settlements, unrelated + unbalanced), evidence=["account", "wording"]
    )
    expected = [(rows[0][0], "SHARED", row[0]) for rows in settlements for row in rows]
    assert to_multiset(member[:3] for member in members) == to_multiset(expected)


def test_split_matching_falls_back_to_unmatched_parts_on_either_side(spark):
    competing = make_break_rows(
        "crowd", [(0, "D", 10)] * 30 + [(2, "G", 3)] * 30 + [(4, "G", 7)] * 30
    )
    mirrored = make_break_rows(
        "mirror", [(100, "G", 90), (102, "D", 35), (104, "D", 55)]
    )
    unrelated = make_break_rows(
        "other", [(minute, "G", 1000 + minute) for minute in (1, 3, 101, 103)]
    )
    members = netted(spark, competing + mirrored + unrelated)
    assert to_multiset((m.reference_no, m.rule) for m in members) == to_multiset(
        (row[0], "SPLIT") for row in competing + mirrored
    )
    assert len(collect_netting_sets(members)) == 31


def test_settles_most_merchant_breaks(spark, sample_dir, empty_dir):
    members_df, empty_df = run_concurrently(
        spark,
        *(partial(merchant_settlements, spark, d) for d in (sample_dir, empty_dir)),
    )
    sizes = [
        len(group) for group in collect_netting_sets(members_df.collect()).values()
    ]
    assert sum(sizes) > 1500 and max(sizes) > 300 and empty_df.collect() == []


def test_only_groups_exceeding_block_size_use_distributed_sort(spark, monkeypatch):
    sorted_row_counts = []

    def spy_number_rows(rows, *args, number_rows=netting.number_rows, **options):
        sorted_row_counts.append(rows.count())
        return number_rows(rows, *args, **options)

    monkeypatch.setattr(netting, "number_rows", spy_number_rows)
    large_settlement = make_break_rows(
        "bulk", [*((n, "D", 5) for n in range(20)), (20, "G", 100)], wording="fees"
    )
    small_settlement = make_break_rows(
        "small", [(30, "G", 70), (31, "D", 30), (32, "D", 40)], "17", "fees"
    )
    members = netted(
        spark,
        large_settlement + small_settlement,
        evidence=["account", "wording"],
        block_rows=8,
    )
    assert to_multiset((m.set_id, m.rule) for m in members) == {
        ("bulk-000", "SHARED"): 21,
        ("small-000", "SHARED"): 3,
    }
    assert sorted_row_counts == [24]


def test_two_part_sums_runs_once_across_split_matching_passes(spark, monkeypatch):
    calls = []

    def spy_two_part_sums(*args, two_part_sums=amounts.two_part_sums):
        calls.append(args)
        return two_part_sums(*args)

    monkeypatch.setattr(amounts, "two_part_sums", spy_two_part_sums)
    competing = make_break_rows(
        "rival", [(0, "D", -10)] * 2 + [(2, "G", -3)] * 2 + [(4, "G", -7)] * 2
    )
    members = netted(
        spark, competing + make_break_rows("other", [(1, "G", 1001), (3, "G", 1003)])
    )
    assert to_multiset((m.reference_no, m.rule) for m in members) == to_multiset(
        (row[0], "SPLIT") for row in competing
    )
    assert len(collect_netting_sets(members)) == 2 and len(calls) == 1
