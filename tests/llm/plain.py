"""Naive reference implementations of the corpus operators, and helpers for building small test tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise, product

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def get_word_ngrams(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def prose(seed: int, count: int, syllables: str = "ka lo mi ne su ta ri vé") -> str:
    """Generate a text of ``count`` synthetic words from random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def get_shingles(text: str | None) -> frozenset[tuple[str, ...]]:
    words = tokenize_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(get_word_ngrams(words, min(5, len(words))) if words else ())


def compute_expected_components(
    texts: dict[int, str | None], threshold_pct: int
) -> dict[int, int]:
    """Map each document to the smallest id in its connected component, using exact Jaccard similarity.

    Only pairs that share at least one shingle are compared.
    """
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    components = {doc_id: {doc_id} for doc_id in texts}
    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if (
                100 * overlap
                >= threshold_pct
                * (len(shingles) + len(shingle_sets[other_id]) - overlap)
                and other_id not in components[doc_id]
            ):
                merged = components[doc_id] | components[other_id]
                components.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {doc_id: min(component) for doc_id, component in components.items()}


def remove_repeated_ngrams(
    rows: Sequence[tuple[int | None, str | None]], width: int
) -> list[tuple]:
    """Remove n-grams that also occur in a document with a smaller id.

    Return each row's id, word count, removed word count and remaining words joined by spaces.
    """
    min_doc_ids: dict[tuple[str, ...], int] = {}
    for doc_id, text in rows:
        for ngram in (
            get_word_ngrams(tokenize_words(text), width) if doc_id is not None else ()
        ):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = []
    for doc_id, text in rows:
        words, removed_indices = tokenize_words(text), set()
        for start, ngram in enumerate(get_word_ngrams(words, width)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_indices.update(range(start, start + width))
        remaining_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results.append((doc_id, len(words), len(removed_indices), remaining_text))
    return results


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = get_word_ngrams(words, 5)
    counts = Counter(ngrams)
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def find_rule_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_expected_repair(
    turns: Sequence[tuple[int | None, str | None, str | None]],
) -> tuple:
    """Compute the expected repair of one conversation from its ordered turns.

    Return the gap count, three fault counts, illegal transition count, edit cost, audit string and transcript digest.
    """
    faults, seen = [], set()
    for _, role, text in turns:
        last = "".join(tokenize_words(text))[-1:]
        checks = {
            "blank": not last,
            "duplicate": (role, text) in seen,
            "truncated": last not in ".!?",
        }
        faults.append(
            next((fault for fault, applies in checks.items() if applies), None)
        )
        seen.add((role, text))

    # Dynamic programming: the best (cost, audit, lines) for the remaining turns, keyed by the previous role's initial.
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {}
    for index in reversed(range(len(turns) + 1)):
        candidates = {
            last: [(0, "", ())] if index == len(turns) and last in ("", "a") else []
            for last in transitions
        }

        def add_candidate(last, cost, edit, role, text, suffix_repairs):
            if role is None or role[:1] in [*transitions[last]]:
                suffix_cost, audit, lines = suffix_repairs[
                    last if role is None else role[0]
                ]
                candidates[last].append(
                    (
                        cost + suffix_cost,
                        edit + audit,
                        (f"{role}:{text}",) * bool(role) + lines,
                    )
                )

        for last in transitions if index < len(turns) else ():
            _, role, text = turns[index]
            add_candidate(last, 4, "D", None, None, best)
            if faults[index] in (None, "truncated"):
                for cost, edit, new_role in (
                    (0, "K", role or "?"),
                    (3, "R", "user"),
                    (3, "R", "assistant"),
                ):
                    add_candidate(
                        last, cost + 3 * bool(faults[index]), edit, new_role, text, best
                    )
        for _ in range(4):
            best = {
                last: min(repairs, default=(math.inf, "", ()))
                for last, repairs in candidates.items()
            }
            for last, role in product(transitions, ("user", "assistant")):
                add_candidate(last, 3, "I", role, "", best)

    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        prev + curr not in ("su", "ua", "au")
        for prev, curr in pairwise((t[1] or "?")[0] for t in turns)
    )
    cost, audit, lines = best[""]
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return n_gaps, *fault_counts, n_illegal, cost, audit, sha256("\n".join(lines))


def group_and_sort_rows(rows: Iterable[tuple]) -> dict[object, list[tuple]]:
    """Sort rows with nulls first, then group the remaining columns by the first column."""
    grouped = defaultdict(list)
    for key, *values in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    ):
        grouped[key].append(tuple(values))
    return grouped


def compute_leaf_hash(doc_id, text, lang, source, n_chars) -> str:
    values = (doc_id, source, lang, n_chars, text)
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[str]]:
    """Return the Merkle root and each leaf's sibling hashes, concatenated from the bottom up."""
    positions, siblings = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf, pos in enumerate(positions):
            siblings[leaf] += "".join(
                node for i, node in enumerate(groups[pos // arity]) if i != pos % arity
            )
        nodes, positions = [sha256("".join(group)) for group in groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], siblings


def compute_expected_proofs(rows: Sequence[tuple], arity: int = 3) -> list[tuple]:
    """Return the id, leaf hash, subroot, root and sibling digest for each ``DOCUMENT_SCHEMA`` row."""
    leaves_by_source = group_and_sort_rows(
        (row[3], row[0], compute_leaf_hash(*row)) for row in rows
    )
    subtrees = [
        build_merkle_tree([leaf for _, leaf in leaves], arity)
        for leaves in leaves_by_source.values()
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (doc_id, leaf, subroot, root, sha256(leaf_proof + subroot_proof))
        for leaves, (subroot, leaf_proofs), subroot_proof in zip(
            leaves_by_source.values(), subtrees, subroot_proofs
        )
        for (doc_id, leaf), leaf_proof in zip(leaves, leaf_proofs)
    ]
