"""Represent Arrow text batches as flat UTF-8 buffers, so NumPy operations are vectorised across documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.arrays import run_start_mask, hash_spans, sizes_to_offsets

CHUNK_BYTES = 1 << 19
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_WORD_KINDS = bytes(byte not in WHITE_SPACE for byte in range(256))
_TOKEN_KINDS = bytes(
    (
        0
        if byte in WHITE_SPACE
        else 0xFF if byte > 0x7F or chr(byte).isalnum() else byte + 1
    )
    for byte in range(256)
)


class Spans(NamedTuple):
    """Byte spans in a batch. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def stretches(self, run_starts: np.ndarray, sizes: np.ndarray | int) -> list[bytes]:
        """Return the bytes covered by each run of consecutive spans."""
        data = self.data
        bounds = zip(
            self.starts[run_starts].tolist(), self.ends[run_starts + sizes - 1].tolist()
        )
        return [data[start:end] for start, end in bounds]

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's spans with a single space, optionally filtered by ``mask``."""
        span_idx = np.arange(len(self.starts)) if mask is None else np.flatnonzero(mask)
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        lists = pa.LargeListArray.from_arrays(
            np.searchsorted(span_idx, self.offsets), spans_and_gaps.take(2 * span_idx)
        )
        return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )


class TextBatch(NamedTuple):
    """Texts concatenated into one buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBatch:
        """Build a batch from an Arrow array, treating nulls as empty strings."""
        filled = strings.cast(pa.large_binary()).fill_null(b"")
        offsets = sizes_to_offsets(pc.binary_length(filled).to_numpy())
        if not offsets[-1]:
            return cls(b"", offsets)
        _, offset_buffer, data = filled.buffers()
        return cls(
            data.slice(
                np.frombuffer(offset_buffer, np.int64)[filled.offset], offsets[-1]
            ).to_pybytes(),
            offsets,
        )

    def lowered(self) -> TextBatch:
        """Return the batch with ASCII letters lowercased."""
        return TextBatch(self.data.lower(), self.offsets)

    def classified(self, lookup_table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(lookup_table), np.uint8)

    def words(self) -> Spans:
        """Split the texts on ASCII whitespace."""
        return self._runs(self.classified(_WORD_KINDS))

    def tokens(self) -> Spans:
        """Split into runs of letters, digits and non-ASCII characters, and runs of one other non-whitespace character."""
        return self._runs(self.classified(_TOKEN_KINDS))

    def _runs(self, byte_classes: np.ndarray) -> Spans:
        is_boundary = np.append(run_start_mask(byte_classes), True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        non_space_idx = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[non_space_idx]
        return Spans(
            self.data,
            starts,
            boundaries[non_space_idx + 1],
            np.searchsorted(starts, self.offsets),
        )


def iter_chunk_slices(
    strings: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split an array into slices of about ``chunk_bytes`` to bound task memory. Individual texts are never split."""
    byte_offsets = sizes_to_offsets(pc.binary_length(strings).fill_null(0).to_numpy())[
        :-1
    ]
    chunk_starts = np.flatnonzero(
        run_start_mask(byte_offsets // chunk_bytes)
    ).tolist() or [0]
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(strings)]))


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
