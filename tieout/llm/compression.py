"""Score text quality by comparing compression under two Zstandard dictionaries, trained on good and bad text.

A compressor quickly adapts to its input and stops relying on the dictionary, so texts are compressed in short pieces.
This gives the end of a long text the same weight as its start.

Highly repetitive text compresses to almost nothing with either dictionary, so the size difference is uninformative.
Calibration therefore also uses density: the ratio of compressed size to original size.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from tieout.llm.frames import bounded_sample, map_texts, with_fields
from tieout.llm.texts import TextBatch, make_struct_array
from tieout.sources.scratch import workspace

PIECE_BYTES = 1024

_CHUNK_BYTES = 1 << 23
_LEVEL = 3
_SEGMENT_BYTES = 64
_DMER_BYTES = 6
_MIN_TRAINING_BYTES = 16 * PIECE_BYTES
_CALIBRATION_SAMPLE_INTERVAL = 3
_METRICS_SCHEMA = "advantage double, density double"


class CompressionDictionaries(NamedTuple):
    good: bytes
    bad: bytes

    def measure(self, strings: pa.Array) -> pa.Array:
        """Return ``advantage`` (bad minus good compressed size) and ``density`` (the larger size), per input byte."""
        texts = TextBatch.of(strings)
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                _LEVEL, zstandard.ZstdCompressionDict(dict_data), write_dict_id=False
            ).compress
            for dict_data in self
        )
        sizes = np.zeros((len(strings), 2))
        frame_overhead = len(compress_good(b""))
        for row, (start, end) in enumerate(pairwise(texts.offsets.tolist())):
            pieces = [
                texts.data[offset : min(offset + PIECE_BYTES, end)]
                for offset in range(start, end, PIECE_BYTES)
            ]
            sizes[row] = [
                sum(len(compress(piece)) - frame_overhead for piece in pieces)
                for compress in (compress_good, compress_bad)
            ]
        lengths = np.maximum(np.diff(texts.offsets), 1)
        return make_struct_array(
            advantage=(sizes[:, 1] - sizes[:, 0]) / lengths,
            density=sizes.max(axis=1) / lengths,
        )


class CalibrationCurve(NamedTuple):
    """A non-decreasing piecewise linear curve with knots at ``corners``, clamped outside their range."""

    corners: np.ndarray
    heights: np.ndarray

    def at(self, values: np.ndarray) -> np.ndarray:
        return np.interp(values, self.corners, self.heights)


class CompressionClassifier(NamedTuple):
    """A quality classifier: ``chance`` maps advantage to P(good), and ``discount`` scales it based on density."""

    dictionaries: CompressionDictionaries
    chance: CalibrationCurve
    discount: CalibrationCurve

    def score(self, strings: pa.Array) -> pa.Array:
        advantage, density = (
            column.to_numpy() for column in self.dictionaries.measure(strings).flatten()
        )
        score = self.chance.at(advantage) * self.discount.at(density)
        return make_struct_array(advantage=advantage, density=density, score=score)


def _build_dictionary(examples: DataFrame, size: int, max_pieces: int) -> bytes:
    """Train a dictionary on at most ``max_pieces`` pieces, sampled from all parts of the example texts."""
    data = col("text").cast("binary")
    starts = sequence(lit(1), length(data), lit(PIECE_BYTES))
    piece_col = explode(
        transform(starts, lambda start: substring(data, start, PIECE_BYTES))
    ).alias("piece")
    sampled = bounded_sample(
        examples.filter("text != ''").select(piece_col), max_pieces, "piece"
    )
    pieces = sampled.toArrow()["piece"].to_pylist()
    if not pieces:
        return b""
    # The trainer rejects small inputs. Repeating all pieces equally preserves the ranking of their segments.
    samples = pieces * math.ceil(_MIN_TRAINING_BYTES / sum(map(len, pieces)))
    return zstandard.train_dictionary(
        size, samples, k=_SEGMENT_BYTES, d=_DMER_BYTES, level=_LEVEL
    ).as_bytes()


def calibrate(scores: np.ndarray, is_good: np.ndarray) -> CalibrationCurve:
    """Fit an isotonic calibration curve using the pool adjacent violators algorithm.

    A logistic curve fits poorly, because bad text ranges from strongly negative scores to repetitive text that neither
    dictionary helps. Platt's label smoothing prevents overconfidence on small samples.
    """
    if not len(scores):
        return CalibrationCurve(np.zeros(1), np.full(1, 0.5))
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    values, inverse, counts = np.unique(scores, return_inverse=True, return_counts=True)
    totals = np.bincount(
        inverse, np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    )
    pools = []
    for value, total, count in zip(values, totals, counts):
        low = value
        while pools and pools[-1][2] / pools[-1][3] >= total / count:
            low, _, prev_total, prev_count = pools.pop()
            total = total + prev_total
            count = count + prev_count
        pools.append((low, value, total, count))
    table = np.array(pools)
    return CalibrationCurve(
        table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2)
    )


def _fit_density_discount(
    densities: np.ndarray, is_good: np.ndarray
) -> CalibrationCurve:
    """Fit P(good) by density, normalised by its maximum. Zero density maps to 0 if any example is bad."""
    if is_good.all():
        return CalibrationCurve(np.zeros(1), np.ones(1))
    knots, probs = calibrate(densities[densities > 0], is_good[densities > 0])
    return CalibrationCurve(np.append(0, knots), np.append(0, probs / probs[-1]))


def train_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    max_pieces: int = 4_000,
    dictionary_bytes: int = 1 << 16,
) -> CompressionClassifier:
    """Train a classifier from ``labels``, which maps ``doc_id`` to ``label`` (1 = good, 0 = bad). Nulls are ignored.

    A deterministic sample of at most ``max_examples`` labels is broadcast-joined to the documents. Two thirds form the
    training set, which supplies at most ``max_pieces`` pieces per dictionary. The rest is held out for calibration;
    splitting by text hash keeps duplicates from leaking between the two sets.
    A class with no examples gets an empty dictionary. With no labels at all, every score is 0.5.
    """
    sampled_labels = bounded_sample(
        labels.select("doc_id", "label").dropna(), max_examples, "doc_id"
    )
    with workspace(docs.sparkSession) as store:
        labelled = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = store(
            labelled.select("doc_id", "text", (col("label") == 1).alias("is_good"))
        )
        is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_SAMPLE_INTERVAL)) == 0
        dictionaries = CompressionDictionaries(
            good=_build_dictionary(
                examples.filter(~is_holdout & col("is_good")),
                dictionary_bytes,
                max_pieces,
            ),
            bad=_build_dictionary(
                examples.filter(~is_holdout & ~col("is_good")),
                dictionary_bytes,
                max_pieces,
            ),
        )
        metrics_col = map_texts(
            dictionaries.measure, _METRICS_SCHEMA, chunk_bytes=_CHUNK_BYTES
        ).alias("measures")
        holdout_metrics = examples.filter(is_holdout).select(
            metrics_col, "is_good", "doc_id"
        )
        calibration_set = bounded_sample(
            holdout_metrics, max_examples, "doc_id"
        ).select("measures.*", "is_good")
        advantages, densities, is_good = (
            column.to_numpy() for column in calibration_set.toArrow().columns
        )
    return CompressionClassifier(
        dictionaries,
        calibrate(advantages, is_good),
        _fit_density_discount(densities, is_good),
    )


def score_quality(
    docs: DataFrame, classifier: CompressionClassifier, threshold: float = 0.3
) -> DataFrame:
    """Add ``advantage``, ``density``, ``score`` (P(good)) and ``predicted`` columns, computed over the full text.

    ``predicted`` is 1 when the score is at least ``threshold``. Null or empty text has zero density and scores 0, unless
    the classifier has seen no bad text. Each row is scored independently from its text, without a shuffle.
    """
    scored = with_fields(
        docs,
        map_texts(
            classifier.score,
            f"{_METRICS_SCHEMA}, score double",
            chunk_bytes=_CHUNK_BYTES,
        ),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
