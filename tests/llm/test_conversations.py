"""Test conversation repair. All chat turns and their defects are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tests.llm.plain import compute_expected_repair, sha256, group_and_sort_rows
from tests.support import to_multiset, create_df
from tieout.llm import conversations
from tieout.llm.conversations import repair_conversations, transcript_digests
from tieout.llm.turn_grammar import (
    ROLE_INITIALS,
    MUST_GO,
    START,
    TRUNCATED,
    EditCosts,
    TurnGrammar,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def enumerate_edit_scripts(codes, costs):
    """Yield the cost and audit string of every valid edit script with up to two insertions per gap."""
    inserts = [
        (len(roles) * costs.insert, "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [inserts]
    for code in codes:
        penalty = costs.truncated * bool(code & TRUNCATED)
        keep_options = [
            (penalty, "K", f"?{ROLE_INITIALS}"[code & 3]),
            *((penalty + costs.rerole, "R", role) for role in "ua"),
        ]
        choices += [
            [(costs.delete, "D", ""), *([] if code & MUST_GO else keep_options)],
            inserts,
        ]
    for step_costs, edits, roles in (zip(*script) for script in product(*choices)):
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(step_costs), "".join(edits)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=2, insert=1, truncated=0)]
)
def test_edit_script_has_minimum_cost_with_lexicographic_tie_break(costs):
    grammar = TurnGrammar(costs)
    turn_codes = [0, 1, 2, 3, 1 | TRUNCATED, 2 | TRUNCATED, 3 | MUST_GO]
    for codes in [
        *product(turn_codes),
        *product(turn_codes, turn_codes),
        *random.Random(0).sample([*product(turn_codes, repeat=3)], 12),
    ]:
        *moves, last_move = grammar.trace(codes, grammar.ending, START)
        moves.append(grammar.closed(last_move))
        actual = sum(move.cost for move in moves), "".join(move.edits for move in moves)
        assert actual == min(enumerate_edit_scripts(codes, costs)), codes


def assert_matches_unchunked_repair(spark, rows, **settings):
    repair = repair_conversations(
        create_df(spark, TURN_SCHEMA, rows).repartition(3), **settings
    )
    digests = dict(transcript_digests(repair.turns).collect())
    assert to_multiset(repair.digests) == to_multiset(digests.items())
    actual = [
        (*audit, digests.get(audit.conv_id, sha256("")))
        for audit in repair.audits.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (conv_id, *compute_expected_repair(turns))
        for conv_id, turns in group_and_sort_rows(rows).items()
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the block length and the number of pending chunks for each repair pass."""
    calls = []

    def record_pass(chunks, run, block_chunks, original_pass=conversations._pass):
        calls.append(
            (block_chunks, chunks.filter("offered IS DISTINCT FROM assumed").count())
        )
        return original_pass(chunks, run, block_chunks)

    monkeypatch.setattr(conversations, "_pass", record_pass)
    return calls


def test_chunked_repair_matches_reference_on_malformed_conversations(spark, passes):
    rng = random.Random(1)
    roles = [*["user", "assistant"] * 5, "system", "tool", "agent", "User", "", None]
    texts = [*["{}."] * 9, "{}? \n", "{} é", "{}. ", "Again!", "", " \t", None]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 9 + [turn + 2, None]),
            rng.choice(roles),
            text and text.format(turn),
        )
        for conv_id, length in [
            (None, 9),
            (-1, 900),
            *((n, 1 + n % 11) for n in range(150)),
        ]
        for turn, text in enumerate(rng.choices(texts, k=length))
    ]
    assert_matches_unchunked_repair(
        spark,
        [*rows, *rows[:40], (2**62, 0, "user", "long " * 200_000 + "!")],
        chunk_turns=7,
    )
    (_, n_speculative), (_, n_recomputed), *_ = passes
    assert 0 < n_recomputed < n_speculative


def test_long_range_dependencies_converge_in_few_passes(spark, passes):
    single_role_turns = [(1, turn, "user", f"{turn}.") for turn in range(801)]
    duplicate_turns = [(2, 0, "user", "Hello?")] * 400 + [(2, 1, "assistant", "Yes.")]
    assert_matches_unchunked_repair(
        spark, single_role_turns + duplicate_turns, chunk_turns=3
    )
    assert len(passes) <= 8 and max(block_chunks for block_chunks, _ in passes) >= 256


def test_repair_matches_reference_above_broadcast_limit(spark):
    rows = [
        (conv_id, turn, "user", f"{turn % 30}.")
        for conv_id in (None, 1)
        for turn in range(40)
    ]
    assert_matches_unchunked_repair(
        spark, [*rows, (2, 0, "assistant", "Short")], chunk_turns=2, max_broadcast=1
    )


def test_short_conversation_texts_are_shuffled_once(spark):
    repair = repair_conversations(
        create_df(spark, TURN_SCHEMA, [(n // 4, n, "user", f"{n}.") for n in range(40)])
    )
    assert len(repair.digests.collect()) == 10
    final_plan = (
        repair.digests._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("Exchange ") == 1


def test_repairs_known_example_with_conflicting_column_names(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello."),
        ("user", "Why?"),
    ]
    turns = create_df(
        spark, TURN_SCHEMA, [(7, 2 * turn, *row) for turn, row in enumerate(messages)]
    )
    conflicting_columns = dict.fromkeys(
        ("row_no", "identity", "chunk", "edit", "cost", "place"), lit("x")
    )
    repair = repair_conversations(turns.withColumns(conflicting_columns))
    assert repair.audits.collect() == [(7, 4, 0, 1, 0, 3, 10, "KKDIKR")]
    assert repair.turns.orderBy("place").select(
        "edit", "turn", "role", "text"
    ).collect() == [
        ("K", 0, "system", "Be brief."),
        ("K", 2, "user", "Hi."),
        ("I", None, "assistant", ""),
        ("K", 6, "user", "Hello."),
        ("R", 8, "assistant", "Why?"),
    ]


def test_empty_input_returns_empty_results(spark):
    repair = repair_conversations(create_df(spark, TURN_SCHEMA, []))
    assert [df.collect() for df in (*repair, transcript_digests(repair.turns))] == [
        []
    ] * 5
