"""Find sets of breaks from both sides that net to exactly zero, such as bulk settlements.

With many breaks, some subset almost always nets to zero by chance, so there is no unconstrained subset-sum search.
Instead, each rule requires additional evidence and runs on the breaks that earlier rules left unmatched:

``SHARED``
    any number of breaks that net to zero and are consecutive among those with the same account, forwarded
    reference or other evidence, ignoring unrelated breaks in between;
``PAIR``
    two breaks with the same branch and amount within the tolerance, closest first;
``RUN``
    any number of consecutive breaks at a branch that net to zero, with no gap between them longer than the
    tolerance;
``SPLIT``
    one break and two from the opposite side at the same branch within the tolerance, ignoring breaks in between;
``DAY``
    all remaining breaks for a branch and day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    last,
    least,
    lit,
    md5,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    substr,
    unhex,
    when,
    zeroifnull,
)

from tieout.controls.breaks import is_ledger_break
from tieout.functions.amounts import total
from tieout.functions.dates import to_micros, floor_div
from tieout.matching.amounts import (
    AMOUNT_JOIN_KEYS,
    timeline_columns,
    find_splits_on_timeline,
    find_split_amounts,
)
from tieout.operators.blocks import BLOCK_ROWS, dispatch_by_key_size
from tieout.operators.joins import lookup_join, anti_join
from tieout.operators.ordering import number_rows
from tieout.operators.pairing import pair_closest_first
from tieout.operators.running import add_preceding_aggregates, sessionize
from tieout.sources.scratch import write_scratch_table_with_metrics, write_scratch_table


def _balance_delta() -> Column:
    return when(col("is_left"), col("net_amount")).otherwise(-col("net_amount"))


def _find_zero_sum_ranges(numbered: DataFrame, block_rows: int) -> DataFrame:
    """Find two-sided ranges [``start``, ``end``) between successive occurrences of a running balance per ``thread``."""
    ledger_flag = col("is_left").cast("long")
    aggregates = {"balance": (F.sum, col("change")), "booked": (F.sum, ledger_flag)}
    running_totals = add_preceding_aggregates(
        numbered, [], col("place"), block_rows, **aggregates
    )
    next_state = struct(
        (col("place") + 1).alias("place"),
        *((col(name) + delta).alias(name) for name, (_, delta) in aggregates.items()),
    )
    balances = write_scratch_table(
        running_totals.select(
            "thread", inline(array(struct("place", *aggregates), next_state))
        ).distinct()
    )

    balance_keys = ["thread", "balance"]
    occurrence = struct("place", "booked")
    with_previous = dispatch_by_key_size(
        balances,
        balance_keys,
        lambda small_df: small_df.withColumn(
            "last",
            lag(occurrence).over(Window.partitionBy(*balance_keys).orderBy("place")),
        ),
        lambda skewed_df: add_preceding_aggregates(
            skewed_df, balance_keys, col("place"), block_rows, last=(F.max, occurrence)
        ),
        block_rows,
    )
    has_both_sides = (col("booked") - col("last.booked")).between(
        1, col("place") - col("last.place") - 1
    )
    return with_previous.filter(has_both_sides).select(
        col("last.place").alias("start"), col("place").alias("end"), "balance"
    )


def _find_runs_across_blocks(
    steps: DataFrame, thread: Sequence[str], block_rows: int
) -> DataFrame:
    """Find zero-sum runs without a window over an entire ``thread`` key. Each run is identified by its start index."""
    steps = steps.withColumn("thread", struct(*thread)).drop(*thread)
    numbered = number_rows(steps, ["thread", "at", "label"], name="place")
    runs = write_scratch_table(_find_zero_sum_ranges(numbered, block_rows))
    end = col("end")
    runs = add_preceding_aggregates(runs, [], end, block_rows, last_end=(F.max, end))
    leading_run = when(col("start") >= zeroifnull("last_end"), struct("end", "balance"))
    runs = add_preceding_aggregates(
        runs, [], end, block_rows, leader=(F.max, leading_run)
    )
    selected_runs = runs.filter(
        greatest(leading_run, "leader")["balance"] == col("balance")
    )

    blocks = selected_runs.withColumn(
        "first", explode(sequence("start", end - 1, lit(block_rows)))
    ).repartition("first")
    positions = sequence("first", least(end, col("first") + block_rows) - 1)
    members = blocks.select("start", explode(positions).alias("place")).join(
        numbered, "place"
    )
    return members.select(
        "thread.*",
        "label",
        concat(lit("from "), col("start").cast("string")).alias("group"),
    )


def _find_runs_within_partitions(steps: DataFrame, thread: Sequence[str]) -> DataFrame:
    """Find zero-sum runs in a single shuffle. Each run is detected at, and identified by, its last break."""
    partition_window = Window.partitionBy(*thread)
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    position, start, balance = map(col, ("place", "start", "balance"))
    aggregates = {
        "place": row_number(),
        "balance": F.sum("change"),
        "booked": count_if("is_left"),
    }
    time_window = cumulative_window.orderBy("at", "label")
    balances = steps.select(
        *thread,
        "label",
        *(expr.over(time_window).alias(name) for name, expr in aggregates.items()),
    )

    def lag_at_same_balance(column_name: str) -> Column:
        balance_window = Window.partitionBy(*thread, "balance").orderBy("place")
        return coalesce(lag(column_name).over(balance_window), when(balance == 0, 0))

    candidate_runs = balances.withColumns(
        {
            "start": lag_at_same_balance("place"),
            "booked": col("booked") - lag_at_same_balance("booked"),
        }
    )
    runs = candidate_runs.withColumn(
        "start", when(col("booked").between(1, position - start - 1), start)
    )
    preceding_window = partition_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    runs = runs.withColumn(
        "last_end", F.max(when(start.isNotNull(), position)).over(preceding_window)
    )
    leading_balance = when(start >= zeroifnull("last_end"), balance)
    runs = runs.withColumn(
        "leader",
        last(leading_balance, ignorenulls=True).over(
            cumulative_window.orderBy("place")
        ),
    )

    selected_run = when(
        start.isNotNull() & (col("leader") == balance), struct("start", "label")
    )
    members = runs.withColumn(
        "run",
        last(selected_run, ignorenulls=True).over(
            cumulative_window.orderBy(position.desc())
        ),
    )
    group_id = concat(lit("until "), "run.label").alias("group")
    return members.filter(col("run.start") < position).select(
        *thread, "label", group_id
    )


def _find_zero_sum_runs(
    df: DataFrame, thread: Sequence[str], block_rows: int
) -> DataFrame:
    """Find disjoint zero-sum runs of consecutive breaks, of any length, partitioned by the ``thread`` columns.

    When runs overlap, keep the one that ends first, along with later runs at the same running balance.
    """
    steps = df.select(
        *thread, "at", "label", "is_left", _balance_delta().alias("change")
    )
    small_key_transform = partial(_find_runs_within_partitions, thread=thread)
    skewed_key_transform = partial(
        _find_runs_across_blocks, thread=thread, block_rows=block_rows
    )
    return dispatch_by_key_size(
        steps, thread, small_key_transform, skewed_key_transform, block_rows
    )


def _net_by_shared_evidence(
    line: DataFrame, evidence: Sequence[str], block_rows: int
) -> DataFrame:
    """Find zero-sum runs per evidence value, dropping any run that shares a break with one from an earlier column."""
    evidence_values = line.select(
        "*", posexplode(array(*evidence)).alias("kind", "clue")
    ).filter(col("clue") != "")
    runs = _find_zero_sum_runs(
        evidence_values.withColumn("clue", unhex(md5("clue"))),
        ["clue", "kind"],
        block_rows,
    )
    assignments = write_scratch_table(
        runs.select("label", "kind", concat_ws(" ", "kind", "group").alias("group"))
    )
    ranked = assignments.withColumn(
        "first_kind", F.min("kind").over(Window.partitionBy("label"))
    )
    return anti_join(
        assignments, ranked.filter(col("kind") > col("first_kind")), ["group"]
    )


def _resolve_group_conflicts(assignments: DataFrame) -> DataFrame:
    """Assign each break to its candidate group with the lowest ID, and drop any group that loses a member."""
    resolved = assignments.groupBy("label").agg(F.min("group").alias("group"))
    incomplete_groups = (
        assignments.join(resolved, ["label", "group"], "left_anti")
        .select("group")
        .distinct()
    )
    return lookup_join(resolved, incomplete_groups, ["group"], "left_anti")


def _net_pairs(line: DataFrame, radius: int) -> DataFrame:
    pairs = pair_closest_first(line, AMOUNT_JOIN_KEYS, radius)
    return pairs.select(
        explode(array("left", "right")).alias("label"), col("left").alias("group")
    )


def _runs(line: DataFrame, radius: int, block_rows: int) -> DataFrame:
    sessionized = write_scratch_table(sessionize(line, ["branch_code"], radius))
    return _find_zero_sum_runs(sessionized, ["stretch", "branch_code"], block_rows)


def _union_swapped_sides(line: DataFrame) -> DataFrame:
    """Copy each break to the opposite side under a separate branch key, so one search covers totals on both sides."""
    return line.withColumn("mirrored", explode(lit([False, True]))).withColumns(
        {
            "branch_code": struct("branch_code", "mirrored"),
            "is_left": col("is_left") != col("mirrored"),
        }
    )


def _find_split_candidates(
    line: DataFrame, split_amounts: DataFrame, radius: int
) -> DataFrame:
    """Match breaks on either side (``group``) to the lowest-keyed pair of opposite-side ``pieces`` that sum to them."""
    splits = find_splits_on_timeline(_union_swapped_sides(line), split_amounts, radius)
    pieces = array("first_gl_reference", "second_gl_reference").alias("pieces")
    return splits.select(col("downstream_reference").alias("group"), pieces)


def _assign_pieces_by_label(
    offers: DataFrame, line: DataFrame, radius: int
) -> DataFrame:
    return offers.select(
        "group", explode(array_append("pieces", col("group"))).alias("label")
    )


def _assign_pieces_by_amount(
    offers: DataFrame, line: DataFrame, radius: int
) -> DataFrame:
    """Assign any pieces with the candidate amounts, so that many equal totals do not contend for the same pair."""
    totals = line.select(col("label").alias("group"), "at")
    required_pieces = offers.select(
        "group", posexplode("pieces").alias("turn", "label")
    ).join(line.drop("at"), "label")
    required_pieces = required_pieces.join(totals, "group").withColumn(
        "label", concat("turn", "group")
    )
    available_pieces = line.withColumn("label", concat(lit("-"), "label"))
    pairing_input = required_pieces.unionByName(
        available_pieces, allowMissingColumns=True
    ).select(
        *AMOUNT_JOIN_KEYS,
        "at",
        "label",
        col("is_left").alias("in_ledger"),
        isnotnull("group").alias("is_left"),
    )
    pairs = pair_closest_first(
        write_scratch_table(pairing_input), [*AMOUNT_JOIN_KEYS, "in_ledger"], radius
    )
    pieces = collect_list(substr("right", lit(2))).alias("pieces")
    complete_groups = (
        pairs.groupBy(substr("left", lit(2)).alias("group"))
        .agg(pieces)
        .filter(size("pieces") == 2)
    )
    return write_scratch_table(_assign_pieces_by_label(complete_groups, line, radius))


def _net_splits(line: DataFrame, radius: int) -> DataFrame:
    """Match splits, retrying conflicting totals on the remaining breaks. Every other pass matches the lowest-keyed one.

    Removing breaks cannot create new sums, so sums are computed once and each pass reads only the amounts they contain.
    """
    split_amounts = find_split_amounts(_union_swapped_sides(line), radius)
    signed_amounts = (
        when(col("is_credit"), amount).otherwise(-amount)
        for amount in map(col, ("total", "amount"))
    )
    candidate_amounts = split_amounts.select(
        "branch_code.branch_code", explode(array(*signed_amounts)).alias("net_amount")
    )
    line = write_scratch_table(
        lookup_join(line, candidate_amounts.distinct(), AMOUNT_JOIN_KEYS, "left_semi")
    )
    matched_dfs = []
    for assign_pieces in cycle([_assign_pieces_by_label, _assign_pieces_by_amount]):
        candidates, candidate_metrics = write_scratch_table_with_metrics(
            _find_split_candidates(line, split_amounts, radius), totals=count("*")
        )
        members, member_metrics = write_scratch_table_with_metrics(
            _resolve_group_conflicts(assign_pieces(candidates, line, radius)),
            breaks=count("*"),
        )
        matched_dfs.append(members)
        if member_metrics["breaks"] == 3 * candidate_metrics["totals"]:
            return reduce(DataFrame.unionByName, matched_dfs)
        line = write_scratch_table(line.join(members, "label", "left_anti"))


def _net_by_day(line: DataFrame) -> DataFrame:
    with_day = line.withColumn(
        "day", floor_div(col("at"), to_micros(timedelta(days=1)))
    )
    is_netting_set = (
        (F.sum(_balance_delta()) == 0) & bool_or("is_left") & ~bool_and("is_left")
    )
    branch_days = with_day.groupBy("branch_code", "day").agg(
        is_netting_set.alias("cancels"), F.min("label").alias("group")
    )
    return lookup_join(with_day, branch_days.filter("cancels"), ["branch_code", "day"])


def find_netting_sets(
    breaks: DataFrame,
    tolerance: timedelta,
    block_rows: int = BLOCK_ROWS,
    evidence: Sequence[str] = (),
) -> DataFrame:
    """Return one row per netted break. Sets are disjoint, and each is identified by its smallest key.

    ``evidence`` lists string columns of ``breaks``, highest priority first. ``block_rows`` limits the rows per window
    and does not affect the result.
    """
    radius = to_micros(tolerance)
    breaks = write_scratch_table(breaks)
    rules = (
        {
            "SHARED": partial(
                _net_by_shared_evidence, evidence=evidence, block_rows=block_rows
            )
        }
        if evidence
        else {}
    )
    rules |= {
        "PAIR": partial(_net_pairs, radius=radius),
        "RUN": partial(_runs, radius=radius, block_rows=block_rows),
        "SPLIT": partial(_net_splits, radius=radius),
        "DAY": _net_by_day,
    }
    unmatched = breaks.select(*timeline_columns(), *evidence).filter(
        "net_amount != 0 AND at IS NOT NULL"
    )
    matched_dfs = []
    for name, rule in rules.items():
        if name != "SHARED":
            unmatched = write_scratch_table(
                unmatched.drop(*evidence).dropna(subset="branch_code")
            )
        matches = rule(unmatched).select(
            "label", col("group").cast("string"), lit(name).alias("rule")
        )
        matched_dfs.append(write_scratch_table(matches))
        unmatched = unmatched.join(matched_dfs[-1], "label", "left_anti")

    members = breaks.join(
        reduce(DataFrame.unionByName, matched_dfs), col("reference_no") == col("label")
    )
    set_summaries = members.groupBy("rule", "group").agg(
        F.min("reference_no").alias("set_id"),
        count_if(is_ledger_break()).alias("gl_breaks"),
        count_if(~is_ledger_break()).alias("downstream_breaks"),
        total(col("net_amount"), is_ledger_break()).alias("set_amount"),
    )
    output_columns = (
        "set_id",
        "rule",
        "reference_no",
        "status",
        "branch_code",
        "occurred_at",
        "net_amount",
    )
    return lookup_join(members, set_summaries, ["rule", "group"]).select(
        *output_columns, "gl_breaks", "downstream_breaks", "set_amount"
    )
