import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, sha2

from tests.llm.plain import (
    DOCUMENT_SCHEMA,
    compute_expected_proofs,
    prose,
    sha256,
    build_merkle_tree,
)
from tests.support import to_multiset, create_df
from tieout.llm.manifest import (
    find_changed_documents,
    compute_root_from_proof,
    proof_digest,
    verify_documents,
    write_manifest,
)
from tieout.llm.multiproof import expand_proofs, missing_nodes

SOURCE_SIZES = {
    "hot": 250,
    None: 10,
    "": 1,
    "Z": 2,
    "a": 3,
    "é": 4,
    "Ａ": 9,
    "😀": 28,
    **{f"s{n}": 1 for n in range(30)},
}
SOURCES = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
ROWS = [
    *(
        (n * 37 % 1000 - 500, prose(n, 3), "kl", source, n)
        for n, source in enumerate(SOURCES)
    ),
    (None, None, None, None, None),
    *[(2**62, "-", "", "hot", -1)] * 3,
    (2**62, "😀\n" * 300_000, None, "hot", None),
]


def collect_proofs(manifest, leaves_df, partition_leaves):
    proofs_df = manifest.prove(leaves_df, partition_leaves)
    root_cols = compute_root_from_proof("leaf").alias(
        "genuine"
    ), compute_root_from_proof(sha2("leaf", 256)).alias("forged")
    rows = proofs_df.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(), *root_cols
    ).collect()
    assert all(row.genuine == manifest.root != row.forged for row in rows)
    return to_multiset(row[:5] for row in rows)


@settings(deadline=None)
@given(st.integers(1, 90), st.integers(2, 4), st.data())
def test_multiproof_fetches_exactly_the_required_nodes(width, arity, data):
    levels = [[sha256(str(n)) for n in range(width)]]
    while len(levels[-1]) > 1:
        levels.append(
            [
                sha256("".join(levels[-1][n : n + arity]))
                for n in range(0, len(levels[-1]), arity)
            ]
        )
    leaves = {
        position: levels[0][position]
        for position in data.draw(st.sets(st.integers(0, width - 1), min_size=1))
    }
    required_nodes = list(missing_nodes(leaves, width, arity))
    root, proofs = expand_proofs(
        leaves,
        {node: levels[node[0]][node[1]] for node in required_nodes},
        width,
        arity,
    )

    expected_root, siblings = build_merkle_tree(levels[0], arity)
    assert root == expected_root
    assert {n: "".join(map("".join, proof)) for n, proof in proofs.items()} == {
        n: siblings[n] for n in leaves
    }
    covered = [
        n
        for level, position in required_nodes
        for n in range(width)
        if n // arity**level == position
    ]
    assert sorted([*covered, *leaves]) == list(range(width))


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    docs = create_df(spark, DOCUMENT_SCHEMA, ROWS).withColumns(
        dict.fromkeys(("leaf", "tree", "position", "root"), lit("x"))
    )
    return write_manifest(
        docs.repartition(3), str(tmp_path_factory.mktemp("manifest")), block_levels=2
    )


@pytest.mark.parametrize("partition_leaves", [7, 1024])
def test_proofs_match_reference_merkle_trees(manifest, partition_leaves):
    assert collect_proofs(manifest, manifest.leaves, partition_leaves) == to_multiset(
        compute_expected_proofs(ROWS)
    )


def test_proves_sparse_subset_of_documents(manifest):
    expected = (
        proof
        for proof in compute_expected_proofs(ROWS)
        if proof[0] is not None and proof[0] % 11 == 0
    )
    assert collect_proofs(
        manifest, manifest.leaves.filter("doc_id % 11 = 0"), 100
    ) == to_multiset(expected)


def test_full_partitions_fetch_only_boundary_nodes(manifest):
    assert manifest.missing_nodes(manifest.leaves, 1024).count() == 0
    assert 0 < manifest.missing_nodes(manifest.leaves, 100).count() < len(ROWS) / 5


def test_detects_added_removed_and_altered_documents(spark, manifest):
    assert (
        find_changed_documents(
            manifest, create_df(spark, DOCUMENT_SCHEMA, ROWS[::-1])
        ).collect()
        == []
    )
    updated_rows = [
        (-500, "reworded", *ROWS[0][2:]),
        *ROWS[2:],
        (None, None, None, None, None),
    ]
    expected = [
        ("hot", -500, "ALTERED"),
        ("hot", ROWS[1][0], "REMOVED"),
        (None, None, "ADDED"),
    ]
    assert to_multiset(
        find_changed_documents(
            manifest, create_df(spark, DOCUMENT_SCHEMA, updated_rows)
        )
    ) == to_multiset(expected)


def test_forged_manifest_fails_verification_against_trusted_root(spark):
    # The forged document is synthetic test data.
    docs = create_df(
        spark, DOCUMENT_SCHEMA, [(ROWS[0][0], "forged", *ROWS[0][2:]), *ROWS[1:20]]
    ).withColumn("verified", lit(1))
    forged_manifest = write_manifest(docs)
    trusted_root = compute_expected_proofs(ROWS[:20])[0][3]
    assert [
        row.verified for row in verify_documents(forged_manifest, docs).collect()
    ] == [True] * 20
    assert [
        row.verified
        for row in verify_documents(forged_manifest, docs, trusted_root).collect()
    ] == [False] * 20
