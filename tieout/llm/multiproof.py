"""Octopus multiproofs (Aumasson and Endignoux 2018) for a subset of the leaves of a Merkle tree of any arity.

Level 0 holds the leaves. Each group of ``arity`` siblings (the last may be smaller) is hashed into a parent on the next
level, until only the root remains. Proofs for neighbouring leaves consist mostly of each other's ancestors, which can
be derived, so only the siblings bordering the known nodes need to be fetched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator, Mapping

# One step of a proof: the concatenated digests of a node's left siblings and of its right siblings.
ProofStep = tuple[str, str]


def combine_digests(digests: Iterable[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _sibling_ranges_by_level(
    positions: Collection[int], width: int, arity: int
) -> Iterator[dict[int, range]]:
    """Yield, bottom-up, the sibling ranges containing the given leaves or their ancestors, keyed by parent position."""
    while width > 1:
        positions = {
            parent: range(parent * arity, min((parent + 1) * arity, width))
            for parent in {position // arity for position in positions}
        }
        yield positions
        width = -(-width // arity)


def missing_nodes(
    positions: Collection[int], width: int, arity: int
) -> Iterator[tuple[int, int]]:
    """Yield the level and position of each proof node that cannot be derived from the given leaves."""
    known_positions = set(positions)
    for level, sibling_ranges in enumerate(
        _sibling_ranges_by_level(positions, width, arity)
    ):
        yield from (
            (level, position)
            for siblings in sibling_ranges.values()
            for position in siblings
            if position not in known_positions
        )
        known_positions = sibling_ranges.keys()


def expand_proofs(
    leaves: Mapping[int, str],
    fetched_nodes: Mapping[tuple[int, int], str],
    width: int,
    arity: int,
) -> tuple[str, dict[int, list[ProofStep]]]:
    """Compute the root and per-leaf proofs from the leaves, keyed by position, and their ``missing_nodes``.

    Each internal node is hashed once, and each proof step is built once and shared by its descendant leaves.
    """
    known_nodes, steps_by_level = leaves, []
    for level, sibling_ranges in enumerate(
        _sibling_ranges_by_level(leaves, width, arity)
    ):
        parents, steps = {}, {}
        for parent, siblings in sibling_ranges.items():
            digests = [
                (
                    known_nodes[position]
                    if position in known_nodes
                    else fetched_nodes[level, position]
                )
                for position in siblings
            ]
            parents[parent] = combine_digests(digests)
            for i, position in enumerate(siblings):
                if position in known_nodes:
                    steps[position] = "".join(digests[:i]), "".join(digests[i + 1 :])
        known_nodes = parents
        steps_by_level.append(steps)

    proofs: dict[int, list[ProofStep]] = {0: []}
    for steps in reversed(steps_by_level):
        proofs = {
            position: [step, *proofs[position // arity]]
            for position, step in steps.items()
        }
    return known_nodes[0], proofs
