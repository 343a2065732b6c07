"""Connected components and chain resolution in O(log n) iterations, where n is the length of the longest path.

Each iteration is written to shared storage to truncate its lineage and survive executor loss.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tieout.operators.blocks import BLOCK_ROWS, solve_as_one_block
from tieout.sources.schemas import INTEGER, TEXT, schema_of
from tieout.sources.scratch import write_scratch_table_with_metrics, write_scratch_table

_CHAIN_END_SCHEMA = schema_of(node=TEXT, end=TEXT, hops=INTEGER)


def _union_find(
    edges: list[tuple[Hashable, Hashable]],
) -> Iterator[tuple[Hashable, Hashable]]:
    """Return each node paired with the root of its component."""
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for source, target in edges:
        parents[find_root(source)] = find_root(target)
    return ((node, find_root(node)) for node in parents)


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    lookup_df = leaders.select(
        F.col("node").alias(node_col), F.col("leader").alias("_leader")
    )
    return (
        df.join(lookup_df, node_col, "left")
        .withColumn(node_col, coalesce("_leader", node_col))
        .drop("_leader")
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the smallest hash among itself and its neighbours.

    Comparing hashes instead of names lets a chain of consecutive names shrink by a constant factor.
    """
    min_endpoint = least(
        *(
            struct(xxhash64(col, lit(seed)).alias("hash"), F.col(col).alias("name"))
            for col in edges.columns
        )
    )
    candidates = edges.select(
        explode(array("source", "target")).alias("node"), min_endpoint.alias("first")
    )
    return candidates.groupBy("node").agg(F.min("first")["name"].alias("leader"))


def connected_components(edges: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Label each ``node`` of the undirected ``source``-``target`` edges with its component ID (``leader``).

    The graph is contracted until at most ``block_rows`` edges remain, then a single task runs union-find on them.
    Neighbours are only ever aggregated, so the cost of a high-degree node is linear in its edge count.
    """
    edges = edges.select("source", "target")
    levels = []
    for seed in count():
        levels.append(write_scratch_table(_choose_leaders(edges, seed)))
        contracted_df = _replace_with_leaders(
            _replace_with_leaders(edges, "source", levels[-1]), "target", levels[-1]
        )
        remaining_edges = contracted_df.filter(
            F.col("source") != F.col("target")
        ).select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        edges, metrics = write_scratch_table_with_metrics(
            remaining_edges.distinct(), edges=F.count("*")
        )
        if metrics["edges"] <= block_rows:
            break

    node_type = edges.schema["source"].dataType
    leaders = solve_as_one_block(
        edges, _union_find, schema_of(node=node_type, leader=node_type)
    )
    for level in reversed(levels):
        leaders = _replace_with_leaders(level, "leader", leaders)
    return leaders.select("node", "leader")


def _propagate_chain_ends(
    steps: list[tuple[str, str, int, bool]],
) -> Iterator[tuple[str, str, int]]:
    """Propagate each chain end back to its unresolved nodes. Nodes in or leading into a cycle are never visited."""
    predecessors = defaultdict(list)
    for node, target, hops, is_resolved in steps:
        predecessors[target].append((node, hops, is_resolved))
    stack = [(end, end, 0) for end in predecessors.keys() - {step[0] for step in steps}]
    while stack:
        target, end, distance = stack.pop()
        for node, hops, is_resolved in predecessors.pop(target, []):
            stack.append((node, end, distance + hops))
            if not is_resolved:
                yield stack[-1]


def _jump_pointers(unresolved_df: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, advancing each unresolved node to its target's current target."""
    pointers = resolved_df.unionByName(unresolved_df).select(
        F.col("node").alias("end"), struct("end", "hops", "ended").alias("onward")
    )
    return unresolved_df.join(pointers, "end", "left").select(
        "node",
        coalesce("onward.end", "end").alias("end"),
        (F.col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        coalesce("onward.ended", lit(True)).alias("ended"),
    )


def find_chain_ends(links: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Follow each ``node``'s single ``next`` link to its terminal node (``end``), counting the ``hops``.

    Both are null for nodes in or leading into a cycle. Each iteration doubles the distance covered until at most
    ``block_rows`` nodes are unresolved, then a single task resolves the rest. An unfinished acyclic chain resolves
    at least one node per iteration, so an iteration that resolves none means only cycles remain.
    """
    unresolved_df = links.select(
        "node",
        F.col("next").alias("end"),
        lit(1).cast("long").alias("hops"),
        lit(False).alias("ended"),
    )
    resolved_df = unresolved_df.limit(0)

    while True:
        pointers, metrics = write_scratch_table_with_metrics(
            _jump_pointers(unresolved_df, resolved_df),
            ended=count_if("ended"),
            going=count_if(~F.col("ended")),
        )
        resolved_df = resolved_df.unionByName(pointers.filter("ended"))
        unresolved_df = pointers.filter(~F.col("ended"))
        ends = resolved_df.select(*_CHAIN_END_SCHEMA.names)
        if not metrics["ended"] or not metrics["going"]:
            break
        if metrics["going"] <= block_rows:
            targets = resolved_df.join(
                unresolved_df.select(F.col("end").alias("node")), "node", "left_semi"
            )
            ends = ends.unionByName(
                solve_as_one_block(
                    unresolved_df.unionByName(targets),
                    _propagate_chain_ends,
                    _CHAIN_END_SCHEMA,
                )
            )
            break
    return links.join(ends, "node", "left")
