"""Build training batches from raw documents: identify languages, drop near-duplicates, redact secrets, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns. An empty table passes through every stage and produces no batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.llm.frames import read_table, storage_order_key
from tieout.llm.language import filter_identified_languages, train_language_model
from tieout.llm.mixing import Mixture
from tieout.llm.near_duplicates import drop_near_duplicates
from tieout.llm.packing import pack_in_order
from tieout.llm.secret_scan import redact_secrets, train_secret_tagger
from tieout.llm.tokenizing import Vocabulary, tokenize_documents
from tieout.sources.scratch import write_scratch_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on rows labelled with ``lang``, predict it for all rows, and drop those in no known language.

    Null texts and texts without letters are also dropped.
    """
    return filter_identified_languages(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group linked by 80% of their five-word shingles, and a repeated row once.

    Rows without words or without an id belong to no group and stay.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a marker and recompute ``n_chars``. All rows are retained and null texts stay null."""
    return redact_secrets(docs, train_secret_tagger(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document at most twice according to the mixture weights, and return them in schedule order.

    Null is treated as a separate source. Texts without words are never sampled.
    """
    return Mixture(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicates, and pack them into batches in order, skipping texts without tokens."""
    return pack_in_order(
        tokenize_documents(
            docs, Vocabulary(), carried=[storage_order_key(docs).alias("place")]
        ),
        "place",
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir))
    return docs
