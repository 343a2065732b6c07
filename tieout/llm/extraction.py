"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

Each block is labelled as article content or as boilerplate before, within or after the article. Separate boilerplate
labels let the transitions learn that a page has one article, so trailing prose, such as reader comments, is excluded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tieout.llm.arrays import sizes_to_offsets
from tieout.llm.crf import LabelledSequences, CRFModel, decode, fit_crf
from tieout.llm.frames import bounded_sample, map_texts
from tieout.llm.html_blocks import Page
from tieout.llm.html_features import extract_block_features

_LABELS = _BEFORE, _ARTICLE, _AMID, _AFTER = range(4)
_MIN_FEATURE_COUNT = 3


def _encode_features(
    block_features: list[list[str]], feature_ids: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened IDs of known features and per-block offsets. Every block gets the bias feature, ID 0."""
    encoded = [
        [0, *filter(None, map(feature_ids.get, features))]
        for features in block_features
    ]
    return np.fromiter(chain.from_iterable(encoded), np.int64), sizes_to_offsets(
        [len(features) for features in encoded]
    )


class Extractor(NamedTuple):
    feature_numbers: dict[str, int]
    field: CRFModel

    def main_texts(self, html_array: pa.Array) -> pa.Array:
        pages = [Page(html or "") for html in html_array.to_pylist()]
        offsets = sizes_to_offsets([len(page.blocks) for page in pages])
        features = _encode_features(
            [block for page in pages for block in extract_block_features(page)],
            self.feature_numbers,
        )
        is_article = (
            decode(self.field.scores(*features), self.field.transitions, offsets)
            == _ARTICLE
        )
        articles = (
            compress(page.blocks, is_article[start:end])
            for page, (start, end) in zip(pages, pairwise(offsets))
        )
        return pa.array(
            ["\n".join(block.text for block in article) for article in articles],
            pa.string(),
        )


def _label_blocks(page: Page, main_text: str) -> Iterator[int]:
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    total = sum(block.text in lines for block in page.blocks)
    seen = 0
    for block in page.blocks:
        seen += block.text in lines
        yield (
            _ARTICLE
            if block.text in lines
            else _BEFORE if not seen else _AMID if seen < total else _AFTER
        )


def train_extractor(
    labelled_df: DataFrame, max_pages: int = 1_500, epochs: int = 6
) -> Extractor:
    """Train an extractor on a deterministic sample of at most ``max_pages`` rows of ``html`` and ``main_text``.

    A block is labelled as article content if it matches a line of the main text. Rows with a null in either column
    are dropped. An extractor trained on no pages always returns empty text.
    """
    sample_df = bounded_sample(
        labelled_df.select("html", "main_text").dropna(), max_pages, "html"
    )
    block_features, labels, block_counts = [], [], []
    for html, main_text in sample_df.collect():
        page = Page(html)
        block_features += extract_block_features(page)
        labels += _label_blocks(page, main_text)
        block_counts.append(len(page.blocks))
    vocabulary = (
        name
        for name, count in Counter(chain.from_iterable(block_features)).items()
        if count >= _MIN_FEATURE_COUNT
    )
    feature_ids = {
        name: feature_id for feature_id, name in enumerate(vocabulary, start=1)
    }
    examples = LabelledSequences(
        *_encode_features(block_features, feature_ids),
        np.array(labels, np.int64),
        sizes_to_offsets(block_counts),
    )
    return Extractor(
        feature_ids, fit_crf(examples, len(feature_ids) + 1, len(_LABELS), epochs)
    )


def extract_main_text(pages_df: DataFrame, extractor: Extractor) -> DataFrame:
    """Add the article from each full ``html`` page as ``text``, and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. ``<br>`` also ends a block. Null pages, empty pages and pages without an article yield an empty
    string. Unmatched tags are ignored, and an unclosed ``<svg>``, ``<select>`` or ``<datalist>`` ends with its parent.
    Label ties are broken in the order before, article, amid, after. Rows are processed independently, without a
    shuffle, so duplicate rows get identical results.
    """
    extracted_df = pages_df.withColumn(
        "text", map_texts(extractor.main_texts, "string", "html")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))
