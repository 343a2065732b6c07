"""Repair the turn structure of conversations using rank-convergence parallel Viterbi (Maleki et al. 2014).

Turns are globally ordered by a range sort that excludes the full text, then split into chunks of bounded length. All
chunks are solved in parallel from a speculative cost vector that assumes the conversation ends with the chunk. The
effect of the initial vector decays quickly, so the vector passed to the preceding chunk is usually already correct.
Fix-up passes recompute only the chunks whose assumed vector differs from the incoming one by more than a constant. The
converged vectors are then used to trace the edits, with each chunk's entry state propagated forward in the same way.

Some sequences always depend on the initial vector, such as a long run of one role, where only its parity matters. Each
pass therefore lets a task propagate corrections through a larger block of chunks, which keeps the number of passes
logarithmic in the worst case.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import count, groupby, islice
from operator import itemgetter, or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_zip,
    arrow_udf,
    asc_nulls_first,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    inline,
    lag,
    left,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    substr,
    to_json,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tieout.llm.texts import WHITE_SPACE
from tieout.llm.turn_grammar import (
    INITIAL_MASK,
    ROLE_INITIALS,
    MUST_GO,
    START,
    TRUNCATED,
    EditCosts,
    TurnGrammar,
    CostVector,
)
from tieout.operators.joins import lookup_join
from tieout.operators.ordering import number_rows
from tieout.sources.schemas import TEXT, schema_of
from tieout.sources.scratch import (
    write_scratch_table_with_metrics,
    write_scratch_table,
    workspace,
)

CHUNK_TURNS = 256
DEFECT_TYPES = ("blank", "duplicate", "truncated")
MAX_BROADCAST_IDS = 100_000

_VALID_ROLE_TRANSITIONS = {
    tuple(ROLE_INITIALS.index(initial) + 1 for initial in pair)
    for pair in ("su", "ua", "au")
}
_NO_TURN = -1
_TIEBREAK_CHARS = 32
_BLOCK_GROWTH = 16
_SHORT_CONVERSATION_CHUNKS = 16
_TERMINAL_PUNCTUATION = ".!?"
_DIGESTS_PER_BATCH = 10_000
_EDIT_STEP_TYPE = pa.struct(
    {
        "edits": pa.string(),
        "cost": pa.int64(),
        "roles": pa.list_(pa.string()),
        "illegal": pa.bool_(),
    }
)

_Materializer = Callable[[DataFrame], DataFrame]


class RepairResult(NamedTuple):
    """The output of ``repair_conversations``.

    ``turns`` holds the repaired ``role`` and ``text``, sequenced by ``place`` within each ``conv_id``, along with the
    ``edit`` that produced the row and the original ``turn`` (null for insertions). ``edits`` has one row per input row,
    and ``audits`` one per conversation. ``digests`` holds the ``transcript_digests`` of the turns, computed without
    reshuffling the text of short conversations.
    """

    turns: DataFrame
    edits: DataFrame
    audits: DataFrame
    digests: DataFrame


def _turn_digest() -> Column:
    """Return a SHA-256 digest of ``conv_id``, ``role`` and ``text``, used as the deduplication and join key."""
    key_prefix = to_json(struct("conv_id", "role"))
    return unhex(sha2(concat_ws("", key_prefix, "text"), 256)).alias("identity")


def _encode_turns(turns: DataFrame, store: _Materializer) -> DataFrame:
    """Drop each turn's text and add its global ``row_no``, first matching ``fault`` and grammar ``code``."""
    last_char = right(
        rtrim(coalesce("text", lit("")), lit(WHITE_SPACE.decode())), lit(1)
    )
    # Trimming scans the whole text, so skip it in the common case where the text ends in terminal punctuation.
    is_terminated = reduce(
        or_, (col("text").endswith(mark) for mark in _TERMINAL_PUNCTUATION)
    )
    text_defect = (
        when(is_terminated, None)
        .when(last_char == "", "blank")
        .when(~last_char.isin(*_TERMINAL_PUNCTUATION), "truncated")
        .alias("flaw")
    )
    tiebreaker = left("text", lit(_TIEBREAK_CHARS)).alias("tie")
    row_id = monotonically_increasing_id().alias("copy")
    turn_metadata = store(
        turns.select(
            "conv_id", "turn", "role", tiebreaker, _turn_digest(), text_defect, row_id
        )
    )
    numbered = number_rows(
        turn_metadata, ["conv_id", "turn", "role", "tie", "identity", "copy"]
    )

    occurrences = numbered.groupBy("identity").agg(
        F.min("row_no").alias("first_row"), F.count("*").alias("uses")
    )
    duplicate_keys = occurrences.where("uses > 1").drop("uses")
    is_duplicate = (col("row_no") > col("first_row")) & ~col("flaw").eqNullSafe("blank")
    defect = when(is_duplicate, "duplicate").otherwise(col("flaw"))
    role_code = zeroifnull(
        array_position(lit(list(ROLE_INITIALS)), left("role", lit(1)))
    )
    code = role_code + when(defect == "truncated", TRUNCATED).when(
        defect.isNotNull(), MUST_GO
    ).otherwise(0)
    return lookup_join(numbered, duplicate_keys, ["identity"], "left").withColumns(
        {"fault": defect, "code": code.cast("byte")}
    )


def _split_into_chunks(encoded_turns: DataFrame, chunk_turns: int) -> DataFrame:
    """Split conversations where ``row_no`` is a multiple of ``chunk_turns``. Only ``at_cut`` chunks can have neighbours."""
    turn = struct("row_no", "turn", "role", "identity", "fault", "code")
    chunks = encoded_turns.groupBy(
        "conv_id", expr(f"row_no div {chunk_turns}").alias("chunk")
    ).agg(
        sort_array(collect_list(turn)).alias("turns"),
        bool_or((col("row_no") % chunk_turns).isin(0, chunk_turns - 1)).alias("at_cut"),
    )
    return chunks.withColumn("codes", col("turns.code"))


def _pass(
    chunks: DataFrame, run: Callable[[dict, CostVector], CostVector], block_chunks: int
) -> DataFrame:
    """Recompute each chunk whose ``offered`` input has changed. Within a block, results propagate immediately.

    Each task streams its blocks in ``step`` order, so it holds only one batch of chunks regardless of block size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_block, prev_result = None, None
        for batch in batches:
            rows = batch.to_pylist()
            for chunk in rows:
                block = chunk["conv_id"], chunk["chunk"] // block_chunks
                incoming = prev_result if block == prev_block else chunk["offered"]
                if incoming != chunk["assumed"]:
                    chunk.update(
                        assumed=incoming, result=list(run(chunk, tuple(incoming)))
                    )
                prev_block, prev_result = block, chunk["result"]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    blocks = chunks.repartition("conv_id", expr(f"chunk div {block_chunks}"))
    return (
        blocks.sortWithinPartitions("conv_id", "step")
        .mapInArrow(process_partition, chunks.schema)
        .drop("offered")
    )


def _propagate_until_converged(
    chunks: DataFrame,
    run: Callable[[dict, CostVector], CostVector],
    initial_vector: CostVector,
    direction: int,
    store: _Materializer,
) -> DataFrame:
    """Propagate each chunk's ``result`` in ``direction`` and return the converged input vectors as ``assumed``.

    Every chunk starts from ``initial_vector``, which is already correct for chunks with no upstream neighbour.
    """
    initial_col = lit(list(initial_vector)).cast("array<long>")
    null_col = lit(None).cast("array<long>")
    step = col("chunk") * direction
    pending = chunks.withColumns(
        {"step": step, "offered": initial_col, "assumed": null_col, "result": null_col}
    )
    for pass_no in count():
        results = store(_pass(pending, run, _BLOCK_GROWTH**pass_no))
        incoming = results.select(
            "conv_id", (col("step") + 1).alias("step"), col("result").alias("offered")
        )
        pending = lookup_join(
            results, incoming, ["conv_id", "step"], "left"
        ).withColumn("offered", nvl("offered", initial_col))
        if pending.where("offered != assumed").isEmpty():
            return results.select("conv_id", "chunk", "assumed")


def _resolve_chunk_boundaries(
    chunks: DataFrame, grammar: TurnGrammar, store: _Materializer
) -> DataFrame:
    """Add the converged cost vector ``after`` each chunk and its ``entry``: the incoming state and previous role code."""
    join_keys = ["conv_id", "chunk"]
    initial_entry = (START, _NO_TURN)

    def backward(chunk: dict, costs_after: CostVector) -> CostVector:
        return grammar.costs_before(chunk["codes"], costs_after)

    def forward(chunk: dict, entry: CostVector) -> CostVector:
        moves = grammar.trace(chunk["codes"], tuple(chunk["after"]), entry[0])
        return moves[-1].state, chunk["codes"][-1] & INITIAL_MASK

    boundary_chunks = chunks.where("at_cut").select(*join_keys, "codes")
    for name, run, initial_vector, direction in (
        ("after", backward, grammar.ending, -1),
        ("entry", forward, initial_entry, 1),
    ):
        boundary_chunks = lookup_join(
            boundary_chunks,
            _propagate_until_converged(
                boundary_chunks, run, initial_vector, direction, store
            ),
            join_keys,
        ).withColumnRenamed("assumed", name)
    defaults = {
        "after": nvl("after", lit(list(grammar.ending))),
        "entry": nvl("entry", lit(list(initial_entry))),
    }
    successor_flags = chunks.where("at_cut").selectExpr(
        "conv_id", "chunk - 1 AS chunk", "true AS goes_on"
    )
    return lookup_join(
        chunks,
        lookup_join(boundary_chunks.drop("codes"), successor_flags, join_keys, "left"),
        join_keys,
        "left",
    ).withColumns(defaults)


def _backtrack_edits(resolved_chunks: DataFrame, grammar: TurnGrammar) -> DataFrame:
    """Trace the minimum-cost path through each chunk and return one row per turn with its edits."""

    def trace_chunk(
        codes: list[int],
        costs_after: list[int],
        entry: list[int],
        has_successor: bool | None,
    ) -> list[tuple]:
        moves = grammar.trace(codes, tuple(costs_after), entry[0])
        role_codes = [code & INITIAL_MASK for code in codes]
        if not has_successor:
            moves[-1] = grammar.closed(moves[-1])
        return [
            (
                move.edits,
                move.cost,
                move.roles,
                prev_role != _NO_TURN
                and (prev_role, role) not in _VALID_ROLE_TRANSITIONS,
            )
            for move, prev_role, role in zip(moves, [entry[1], *role_codes], role_codes)
        ]

    @arrow_udf(
        "array<struct<edits: string, cost: long, roles: array<string>, illegal: boolean>>"
    )
    def trace(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(trace_chunk, *(column.to_pylist() for column in columns)),
            pa.list_(_EDIT_STEP_TYPE),
        )

    moves = trace("codes", "after", "entry", "goes_on").alias("moves")
    return resolved_chunks.select("conv_id", inline(arrays_zip("turns", moves))).select(
        "conv_id", "turns.*", "moves.*"
    )


def _aggregate_audits(edits: DataFrame, chunk_turns: int) -> DataFrame:
    """Aggregate edits by chunk, then by conversation. Each audit string, one letter per edit, must fit in a single row."""

    def concat_edits(order_by: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(order_by, "edits")))["edits"], ""
        )

    chunk_totals = edits.groupBy(
        "conv_id", expr(f"row_no div {chunk_turns}").alias("chunk")
    ).agg(
        *(count_if(col("fault") == defect).alias(defect) for defect in DEFECT_TYPES),
        count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        concat_edits("row_no").alias("edits"),
    )
    sums = [F.sum(name).alias(name) for name in (*DEFECT_TYPES, "illegal", "cost")]
    turn_numbers = edits.select("conv_id", col("turn").cast("decimal(20)")).distinct()
    gap_count = (
        zeroifnull(F.max("turn") - F.min("turn") + 1 - F.count("turn"))
        .try_cast("long")
        .alias("gaps")
    )
    totals = chunk_totals.groupBy("conv_id").agg(
        *sums, concat_edits("chunk").alias("audit")
    )
    return lookup_join(
        turn_numbers.groupBy("conv_id").agg(gap_count), totals, ["conv_id"]
    )


def _steps(edits: DataFrame) -> DataFrame:
    """Explode edits into repaired turns without text. Non-null identities are unique, since duplicates are deleted."""
    edit = substr("edits", col("step") + 1, lit(1))
    steps = edits.select("*", posexplode("roles").alias("step", "new_role")).where(
        edit != "D"
    )
    return steps.select(
        "conv_id",
        struct("row_no", "step").alias("place"),
        edit.alias("edit"),
        coalesce("new_role", "role").alias("role"),
        *(when(edit != "I", col(name)).alias(name) for name in ("turn", "identity")),
    )


def _join_turns_by_digest(steps: DataFrame, turns: DataFrame) -> DataFrame:
    """Join text to steps on the turn digest, which spreads long conversations across partitions to avoid skew."""
    texts = turns.select(_turn_digest(), "text").dropDuplicates(["identity"])
    inserted = steps.where("edit = 'I'").withColumn("text", lit(""))
    return steps.join(texts, "identity").unionByName(inserted).drop("identity")


def _join_turns_by_conversation(steps: DataFrame, turns: DataFrame) -> DataFrame:
    """Attach text to steps, partitioning by ``conv_id`` so that later per-conversation operations avoid a shuffle."""
    combined = steps.unionByName(
        turns.select("conv_id", _turn_digest(), "text"), allowMissingColumns=True
    )
    text_first_window = Window.partitionBy("conv_id", "identity").orderBy(
        asc_nulls_first("edit")
    )
    text = when(col("edit") == "I", "").otherwise(lag("text").over(text_first_window))
    return (
        combined.repartition("conv_id")
        .withColumn("text", text)
        .where("edit IS NOT NULL")
        .drop("identity")
    )


def _build_repaired_parts(
    edits: DataFrame, turns: DataFrame, chunks: DataFrame, max_broadcast: int
) -> list[DataFrame]:
    """Return the repaired turns as DataFrames with disjoint sets of conversations.

    Short conversations are partitioned by ``conv_id`` and long ones by turn digest. Separating them requires broadcasting
    the long conversations' IDs. If there are more than ``max_broadcast``, all conversations are joined by digest.
    """
    chunk_counts = chunks.where("at_cut").groupBy("conv_id").count()
    long_conv_ids = chunk_counts.where(
        col("count") > _SHORT_CONVERSATION_CHUNKS
    ).select("conv_id")
    (long_conv_ids, metrics), steps = write_scratch_table_with_metrics(
        long_conv_ids, ids=F.count("*")
    ), _steps(edits)
    if not metrics["ids"]:
        return [_join_turns_by_conversation(steps, turns)]
    if metrics["ids"] > max_broadcast:
        return [_join_turns_by_digest(steps, turns)]
    return [
        join_turns(
            *(
                lookup_join(df, broadcast(long_conv_ids), ["conv_id"], how)
                for df in (steps, turns)
            )
        )
        for join_turns, how in (
            (_join_turns_by_conversation, "left_anti"),
            (_join_turns_by_digest, "left_semi"),
        )
    ]


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    chunk_turns: int = CHUNK_TURNS,
    max_broadcast: int = MAX_BROADCAST_IDS,
) -> RepairResult:
    """Apply the minimum-cost edits that make each conversation valid.

    A valid conversation is either empty or an optional system turn followed by complete user-assistant exchanges.

    The input needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Roles are matched by their
    first letter. Each row is assigned its first matching defect: ``blank`` (null or only whitespace), ``duplicate``
    (same role and text earlier in the conversation) or ``truncated`` (not ending in ``.``, ``!`` or ``?``). The edits
    are Keep, Rerole, Delete (required for blanks and duplicates) and Insert (adds an empty turn). ``audit`` concatenates
    their initials in order, and cost ties go to the first audit in ASCII order. ``illegal`` counts invalid role
    transitions, and ``gaps`` counts missing turn numbers.

    A null ``conv_id`` is treated as a regular conversation, a null role is unknown, and null turns sort first. Ties on
    ``turn`` are broken by role, then text prefix, then full-text digest; a repeated row is a duplicate.
    Empty input gives empty results. ``chunk_turns`` and ``max_broadcast`` do not affect the results.
    """
    grammar = TurnGrammar(costs)
    turns = turns.select("conv_id", "turn", "role", "text")
    with workspace(turns.sparkSession) as store:
        chunks = store(_split_into_chunks(_encode_turns(turns, store), chunk_turns))
        edits = write_scratch_table(
            _backtrack_edits(_resolve_chunk_boundaries(chunks, grammar, store), grammar)
        )
        parts = _build_repaired_parts(edits, turns, chunks, max_broadcast)
    row_edits = edits.select(
        "conv_id", "row_no", "turn", "role", "fault", "illegal", "edits", "cost"
    )
    repaired, digests = (
        reduce(DataFrame.unionByName, dfs)
        for dfs in (parts, map(transcript_digests, parts))
    )
    return RepairResult(
        repaired, row_edits, _aggregate_audits(edits, chunk_turns), digests
    )


def _hash_joined_lines(lines: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for index, line in enumerate(lines):
        digest.update(b"\n" + line if index else line)
    return digest.hexdigest()


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """Compute ``repaired_sha256`` over the ``role:text`` lines of each conversation in ``RepairResult.turns``.

    SHA-256 is sequential, so each conversation is hashed by a single task, which streams the turns one batch at a time.
    """
    schema = schema_of(
        conv_id=repaired.schema["conv_id"].dataType, repaired_sha256=TEXT
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            line
            for batch in batches
            for line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist())
        )
        digests = (
            (conv_id, _hash_joined_lines(map(itemgetter(1), group)))
            for conv_id, group in groupby(lines, itemgetter(0))
        )
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(
                [list(values) for values in zip(*rows)], schema=arrow_schema
            )

    lines = repaired.select(
        "conv_id", "place", concat_ws(":", "role", "text").cast("binary").alias("line")
    )
    sorted_lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return sorted_lines.drop("place").mapInArrow(hash_partition, schema)
