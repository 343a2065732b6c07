"""A Merkle manifest of a corpus: a root hash that commits to every document, with an inclusion proof for each.

Each source has a Merkle tree over its documents, and a top-level tree combines their roots (subroots). Trees are built
in bounded blocks, several levels per pass, so neither the size nor the number of sources is limited.

Proofs are generated as one multiproof per partition of leaves. Each partition finds the minimal set of missing nodes,
fetches them in a single join, computes the shared internal nodes, and expands each leaf's proof locally. A full
partition needs only a few nodes per level, and proofs are never shuffled.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    sha2,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from tieout.llm.multiproof import combine_digests, expand_proofs, missing_nodes
from tieout.operators.blocks import solve_blocks
from tieout.operators.joins import lookup_join, mark_presence
from tieout.operators.ordering import keep_first, number_rows
from tieout.sources.files import STRICT_READ_OPTIONS, Folder
from tieout.sources.schemas import INTEGER, TEXT, schema_of
from tieout.sources.scratch import new_scratch_folder, write_scratch_table, workspace

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 6
PARTITION_LEAVES = 1024

# Source trees are numbered from 1. The subroot of tree n is leaf n - 1 of the top-level tree.
_TOP_TREE_ID = 0
_SUMMARY_FILE = "manifest.json"
_NODE_SCHEMA = schema_of(position=INTEGER, level=INTEGER, width=INTEGER, digest=TEXT)
_COORDINATE_SCHEMA = schema_of(tree=INTEGER, level=INTEGER, position=INTEGER)
_PROOF_SCHEMA = schema_of(
    subroot=TEXT, root=TEXT, proof=ArrayType(schema_of(before=TEXT, after=TEXT))
)

_Store = Callable[[DataFrame], DataFrame]


def leaf_digest(fields: Sequence[Column | str] = DOCUMENT_FIELDS) -> Column:
    """Return the hex SHA-256 of the concatenated fields, each as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    string_cols = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    parts = (
        part
        for col in string_cols
        for part in (nvl(concat(octet_length(col), lit(":")), lit("-")), col)
    )
    return sha2(concat_ws("", *parts), 256)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Compute the Merkle root from a leaf and its proof. It matches the manifest's root only for the recorded leaf."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated bottom-up and left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _compute_ancestors(
    block: list[tuple[int, int, int, str]], arity: int, levels: int
) -> Iterator[tuple[int, int, int, str]]:
    """Yield the ancestors of an aligned block of nodes for up to ``levels`` levels, stopping at the root."""
    (first_position, base_level, width, _), digests = block[0], [
        digest for *_, digest in block
    ]
    for level in range(base_level + 1, base_level + levels + 1):
        if width > 1:
            digests = [
                combine_digests(digests[start : start + arity])
                for start in range(0, len(digests), arity)
            ]
            first_position, width = first_position // arity, -(-width // arity)
            yield from (
                (position, level, width, digest)
                for position, digest in enumerate(digests, first_position)
            )


def _leaves_to_nodes(leaves: DataFrame) -> DataFrame:
    return leaves.selectExpr(
        "tree", "position", "0L AS level", "width", "leaf AS digest"
    )


def _build_merkle_trees(
    leaves: DataFrame, arity: int, block_levels: int, materialize: _Store
) -> DataFrame:
    """Build all nodes of the trees over ``leaves``. ``width`` is the node count of a level, so it is 1 for a root."""
    layers = [_leaves_to_nodes(leaves)]
    for level in count(0, block_levels):
        frontier_df = layers[-1].where(f"level = {level} AND width > 1")
        if frontier_df.isEmpty():
            return reduce(DataFrame.unionByName, layers)
        blocks_df = frontier_df.withColumn(
            "block", expr(f"position div {arity**block_levels}")
        )
        ancestors_df = solve_blocks(
            blocks_df,
            ["tree", "block"],
            _NODE_SCHEMA.names,
            _compute_ancestors,
            _NODE_SCHEMA,
            arity,
            block_levels,
        )
        layers.append(materialize(ancestors_df.drop("block")))


def _find_missing_proof_nodes(
    leaves: list[tuple[int, int, int]], n_sources: int, arity: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the coordinates of the nodes a partition must fetch from the source trees and the top-level tree."""
    for (tree, width), tree_leaves in groupby(leaves, itemgetter(0, 1)):
        yield from (
            (tree, *node)
            for node in missing_nodes(
                [position for *_, position in tree_leaves], width, arity
            )
        )
    yield from (
        (_TOP_TREE_ID, *node)
        for node in missing_nodes({tree - 1 for tree, *_ in leaves}, n_sources, arity)
    )


def _build_partition_proofs(
    leaves: pa.Table, fetched_nodes: pa.Table, n_sources: int, arity: int
) -> pa.Table:
    """Append the ``subroot``, ``root`` and ``proof`` columns to one partition's leaves."""

    def iter_rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
        return zip(*(table[column].to_pylist() for column in columns))

    leaves_by_tree = defaultdict(dict)
    nodes_by_tree = defaultdict(dict)
    for tree, position, digest in iter_rows(leaves, "tree", "position", "leaf"):
        leaves_by_tree[tree][position] = digest
    for tree, level, position, digest in iter_rows(
        fetched_nodes, *_COORDINATE_SCHEMA.names, "digest"
    ):
        nodes_by_tree[tree][level, position] = digest

    subroots, source_proofs = {}, {}
    for tree, width in dict(iter_rows(leaves, "tree", "width")).items():
        subroots[tree - 1], source_proofs[tree] = expand_proofs(
            leaves_by_tree[tree], nodes_by_tree[tree], width, arity
        )
    root, top_proofs = expand_proofs(
        subroots, nodes_by_tree[_TOP_TREE_ID], n_sources, arity
    )
    coordinates = iter_rows(leaves, "tree", "position")
    proof_rows = [
        (subroots[tree - 1], root, source_proofs[tree][position] + top_proofs[tree - 1])
        for tree, position in coordinates
    ]
    for field, values in zip(_PROOF_SCHEMA, zip(*proof_rows)):
        leaves = leaves.append_column(
            field.name, pa.array(values, to_arrow_type(field.dataType))
        )
    return leaves


class Manifest:
    """A persisted manifest. ``root`` is ``None`` for an empty corpus.

    ``leaves`` holds each document's ``doc_id``, ``source``, ``leaf`` digest and tree position. ``sources`` holds each
    source's ``documents`` count and ``subroot``. ``nodes`` holds every node of every tree.
    """

    def __init__(self, spark: SparkSession, folder: str):
        summary = json.loads(Folder(spark, folder).read_text(_SUMMARY_FILE))
        self.folder = folder
        self.root = summary["root"]
        self.fields = summary["fields"]
        self._shape = summary["sources"], summary["arity"]
        self.leaves, self.sources, internal_nodes_df = (
            _read_manifest_table(spark, folder, name)
            for name in ("leaves", "sources", "nodes")
        )
        self.nodes = _leaves_to_nodes(self.leaves).unionByName(internal_nodes_df)

    def missing_nodes(
        self, leaves: DataFrame, leaves_per_partition: int = PARTITION_LEAVES
    ) -> DataFrame:
        """Return the multiproof for a subset of ``self.leaves``: the nodes that each ``partition`` cannot derive."""
        partitioned_df = _with_partition(leaves, leaves_per_partition)
        coordinates_df = solve_blocks(
            partitioned_df,
            ["partition"],
            ["tree", "width", "position"],
            _find_missing_proof_nodes,
            _COORDINATE_SCHEMA,
            *self._shape,
        )
        return coordinates_df.join(self.nodes.drop("width"), _COORDINATE_SCHEMA.names)

    def prove(
        self, leaves: DataFrame, leaves_per_partition: int = PARTITION_LEAVES
    ) -> DataFrame:
        """Add ``subroot``, ``root`` and a ``proof`` for ``compute_root_from_proof`` to any subset of ``self.leaves``.

        A proof has one step per level, holding the sibling digests ``before`` and ``after`` the leaf's ancestor.
        ``leaves_per_partition`` limits how many proofs a task holds at a time and does not affect the result.
        """
        shape = self._shape

        def build_proofs(
            partition_leaves: pa.Table, fetched_nodes: pa.Table
        ) -> pa.Table:
            return _build_partition_proofs(
                partition_leaves.drop_columns("partition"), fetched_nodes, *shape
            )

        by_partition = _with_partition(leaves, leaves_per_partition).groupBy(
            "partition"
        )
        cogrouped = by_partition.cogroup(
            self.missing_nodes(leaves, leaves_per_partition).groupBy("partition")
        )
        return cogrouped.applyInArrow(
            build_proofs, schema_of(leaves.schema, _PROOF_SCHEMA)
        )

    def verify(
        self,
        leaves: DataFrame,
        digest_col: Column | str = "leaf",
        root: str | None = None,
    ) -> DataFrame:
        """Generate a proof for each leaf and use it to recompute the root from ``digest_col``.

        A leaf is ``verified`` if its ``folded_root`` equals the trusted ``root``, which defaults to the manifest's.
        """
        recomputed_df = self.prove(leaves).withColumn(
            "folded_root", compute_root_from_proof(digest_col)
        )
        return recomputed_df.withColumn(
            "verified",
            F.col("folded_root").eqNullSafe(self.root if root is None else root),
        )


def verify_documents(
    manifest: Manifest, docs_df: DataFrame, root: str | None = None
) -> DataFrame:
    """Verify any subset of a corpus, returning ``source``, ``doc_id``, ``leaf`` and ``verified`` for each row.

    Only ``root`` needs to be trusted, so store it outside the manifest's folder. A tampered row then fails even if the
    manifest was altered to match, and rows whose proofs include a tampered node may also fail. Rows are hashed on the
    manifest's fields, duplicate rows share one proof, and empty input returns an empty result.
    """
    digests_df = write_scratch_table(
        docs_df.select("source", "doc_id", leaf_digest(manifest.fields).alias("leaf"))
    )
    unique_leaves_df = keep_first(manifest.leaves, ["leaf"], [F.col("leaf_no")])
    matched_df = write_scratch_table(
        unique_leaves_df.join(digests_df.select("leaf").distinct(), "leaf")
    )
    return mark_presence(
        digests_df,
        manifest.verify(matched_df, root=root).where("verified"),
        ["leaf"],
        "verified",
    )


def find_changed_documents(manifest: Manifest, docs_df: DataFrame) -> DataFrame:
    """Return each ``source`` and ``doc_id`` that differs from the manifest, labelled ADDED, REMOVED or ALTERED.

    Rows are compared as multisets, so an extra duplicate is an addition. Only digests are shuffled, after partial
    aggregation within each task. An unchanged corpus returns no rows. The manifest's leaves are not verified.
    """
    actual_df = docs_df.select(
        "source",
        "doc_id",
        leaf_digest(manifest.fields).alias("leaf"),
        lit(1).alias("sign"),
    )
    expected_df = manifest.leaves.select(
        "source", "doc_id", "leaf", lit(-1).alias("sign")
    )
    net_counts_df = (
        actual_df.unionByName(expected_df)
        .groupBy("source", "doc_id", "leaf")
        .agg(F.sum("sign").alias("surplus"))
    )
    change_type = (
        when(F.min("surplus") > 0, "ADDED")
        .when(F.max("surplus") < 0, "REMOVED")
        .otherwise("ALTERED")
    )
    return (
        net_counts_df.where("surplus != 0")
        .groupBy("source", "doc_id")
        .agg(change_type.alias("change"))
    )


def _with_partition(leaves: DataFrame, leaves_per_partition: int) -> DataFrame:
    return leaves.withColumn("partition", expr(f"leaf_no div {leaves_per_partition}"))


def _read_manifest_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(f"{folder}/{name}")


def write_manifest(
    docs_df: DataFrame,
    folder: str | None = None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    note: Column | None = None,
    arity: int = 3,
    block_levels: int = BLOCK_LEVELS,
) -> Manifest:
    """Hash the ``fields`` of every row and write the manifest to a new folder, by default in the shared scratch area.

    Leaves are ordered by ``source`` (nulls first, then byte order), ``doc_id`` (nulls first) and digest. Duplicate rows
    produce duplicate leaves, a single leaf is its own root, and other columns are ignored. An optional ``note`` is
    stored with each leaf but not hashed. Texts are read once and never shuffled. The summary file is written last as a
    commit marker, so an incomplete manifest cannot be opened.
    """
    if arity < 2:
        raise ValueError(f"a node needs room for at least 2 children, not {arity}")
    spark = docs_df.sparkSession
    folder = folder or new_scratch_folder(spark, "manifest")

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}", mode="errorifexists")
        return _read_manifest_table(spark, folder, name)

    with workspace(spark) as materialize:
        note_cols = [] if note is None else [note.alias("note")]
        hashed_df = docs_df.select(
            "doc_id", "source", leaf_digest(fields).alias("leaf"), *note_cols
        )
        with_ids_df = materialize(
            hashed_df.withColumn("copy", monotonically_increasing_id())
        )
        numbered_df = number_rows(
            with_ids_df, ["source", "doc_id", "leaf", "copy"], name="leaf_no"
        ).drop("copy")
        source_ranges_df = numbered_df.groupBy("source").agg(
            F.min("leaf_no").alias("first"), F.count("*").alias("width")
        )
        trees_df = materialize(number_rows(source_ranges_df, ["source"], name="tree"))
        leaves_df = lookup_join(numbered_df, trees_df, ["source"]).withColumn(
            "position", F.col("leaf_no") - F.col("first")
        )
        source_nodes_df = _build_merkle_trees(
            write_and_reload("leaves", leaves_df.drop("first")),
            arity,
            block_levels,
            materialize,
        )

        subroots_df = source_nodes_df.where("width = 1").selectExpr(
            "tree", "digest AS subroot"
        )
        sources_df = write_and_reload(
            "sources",
            trees_df.selectExpr("tree", "source", "width AS documents").join(
                subroots_df, "tree"
            ),
        )
        n_sources = sources_df.count()
        top_leaves_df = sources_df.selectExpr(
            f"{_TOP_TREE_ID}L AS tree",
            "tree - 1 AS position",
            f"{n_sources}L AS width",
            "subroot AS leaf",
        )
        nodes_df = write_and_reload(
            "nodes",
            source_nodes_df.where("level > 0").unionByName(
                _build_merkle_trees(top_leaves_df, arity, block_levels, materialize)
            ),
        )
    root = nodes_df.where(f"tree = {_TOP_TREE_ID} AND width = 1").first()
    summary = {
        "root": root and root.digest,
        "sources": n_sources,
        "arity": arity,
        "fields": list(fields),
    }
    Folder(spark, folder).create_text(_SUMMARY_FILE, json.dumps(summary))
    return Manifest(spark, folder)
