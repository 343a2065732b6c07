"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken 2003).

Each n-gram of ``gram`` code points is hashed, and the minimum of each sliding window of ``window`` hashes is selected,
taking the rightmost on ties. Two texts that share a passage of ``gram + window - 1`` code points are guaranteed to
share a hash from that passage, and the hash's positions locate the passage in each text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    lit,
    size,
    transform,
    try_divide,
)

from tieout.llm.arrays import (
    run_start_mask,
    find_sorted,
    sizes_to_offsets,
    rolling_hashes,
    window_minima,
)
from tieout.llm.frames import map_texts
from tieout.llm.texts import make_list_array, make_struct_array

GRAM_SIZE = 20
WINDOW_SIZE = 31


def _winnow(text: str, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
    hashes = rolling_hashes(code_points, min(gram, len(code_points)))
    min_hashes, positions = window_minima(hashes, max(1, min(window, len(hashes))))
    is_new_position = run_start_mask(positions)
    return min_hashes[is_new_position], positions[is_new_position]


def fingerprint(
    text: Column | str, gram: int = GRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Return a text's selected 56-bit ``hashes`` and the zero-based code point ``positions`` where their n-grams start.

    A text shorter than an n-gram or a window is treated as a single n-gram or window, so only null and empty texts
    have an empty fingerprint. Identical texts have identical fingerprints.
    """

    def winnow_batch(texts: pa.Array) -> pa.Array:
        hashes, positions = zip(
            *(_winnow(text or "", gram, window) for text in texts.to_pylist())
        )
        offsets = sizes_to_offsets([len(text_hashes) for text_hashes in hashes])
        return make_struct_array(
            hashes=make_list_array(np.concatenate(hashes).astype(np.int64), offsets),
            positions=make_list_array(
                np.concatenate(positions).astype(np.int32), offsets
            ),
        )

    return map_texts(winnow_batch, "hashes array<long>, positions array<int>", text)


def fingerprint_documents(
    docs: DataFrame, gram: int = GRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Add the ``fingerprint`` of each row's text without a shuffle, regardless of IDs or duplicate rows."""
    return docs.withColumn("fingerprint", fingerprint("text", gram, window))


def jaccard_similarity(one: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' distinct hashes, or 1.0 if both are empty."""
    intersection_size = size(array_intersect(one["hashes"], other["hashes"]))
    return coalesce(
        try_divide(
            intersection_size, size(array_union(one["hashes"], other["hashes"]))
        ),
        lit(1.0),
    )


def _match_fingerprints(
    one: pa.StructScalar, other: pa.StructScalar
) -> tuple[np.ndarray, np.ndarray]:
    if not (one.is_valid and other.is_valid):
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    other_hashes, first_indices = np.unique(
        other["hashes"].values.to_numpy(), return_index=True
    )
    indices, is_match = find_sorted(other_hashes, one["hashes"].values.to_numpy())
    return (
        one["positions"].values.to_numpy()[is_match],
        other["positions"].values.to_numpy()[first_indices[indices[is_match]]],
    )


def find_matching_positions(one: Column, other: Column) -> Column:
    """Return each ``position`` in ``one`` whose hash occurs in ``other``, with the first matching ``other_position``.

    Hashes are sorted and searched, so the cost depends only on fingerprint size. A null fingerprint has no matches.
    """

    @arrow_udf("array<struct<position: int, other_position: int>>")
    def match_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        positions, other_positions = zip(
            *map(_match_fingerprints, left_batch, right_batch)
        )
        pairs = make_struct_array(
            position=np.concatenate(positions),
            other_position=np.concatenate(other_positions),
        )
        return make_list_array(
            pairs, sizes_to_offsets([len(matches) for matches in positions])
        )

    return match_batch(one, other)


def format_fingerprint(fingerprint_col: Column) -> Column:
    """Format a fingerprint's hashes as space-separated hexadecimal values, in text order."""
    return array_join(
        transform(fingerprint_col["hashes"], lambda value: F.hex(value)), " "
    )
