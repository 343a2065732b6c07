"""Test every operator and stage on nulls, very long texts, duplicate rows, column name conflicts and empty tables."""

import os

import duckdb
import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from tests.llm.plain import DOCUMENT_SCHEMA, prose
from tests.support import to_multiset, create_df
from tieout.llm.compression import score_quality, train_compression_classifier
from tieout.llm.language import identify_languages, train_language_model
from tieout.llm.quality_rules import apply_quality_rules, learn_log_ratios
from tieout.llm.secret_scan import find_secrets, train_secret_tagger
from tieout.llm.substrings import remove_repeated_passages
from tieout.llm.winnowing import fingerprint_documents
from tieout.session import run_concurrently
from tieout.sources.scratch import write_scratch_table

ROWS = [
    (None, None, None, None, None),
    (None, prose(0, 30), "kl", "a", 1),
    (1, "", "kl", None, 0),
    *[(2, prose(2, 30), "kl", "a", None)] * 2,
    (2, prose(3, 30), None, "a", None),
    (3, prose(4, 200_000), "kl", "b", None),
    (4, "ka" * 200_000, "kl", "b", None),
    (5, "\x00\ufeff😀 \r\n", "", "", -1),
]
CONFLICTING_COLUMNS = "row key new score kept size draw node bucket content spans secrets n_words fingerprint label a.b".split()

ROW_WISE_OPERATORS = {
    "language": lambda docs: identify_languages(docs, train_language_model(docs)),
    "fingerprints": fingerprint_documents,
    "rules": lambda docs: apply_quality_rules(docs, learn_log_ratios(docs, docs)),
    "secrets": lambda docs: find_secrets(
        docs, train_secret_tagger(docs, n_examples=200)
    ),
    "classifier": lambda docs: score_quality(
        docs,
        train_compression_classifier(
            docs, docs.selectExpr("doc_id", "doc_id % 2 AS label")
        ),
    ),
    "passages": remove_repeated_passages,
}


@pytest.fixture(scope="module")
def awkward(spark):
    extra_columns = {
        name: create_map(lit("k"), lit(name)) for name in CONFLICTING_COLUMNS
    }
    return write_scratch_table(
        create_df(spark, DOCUMENT_SCHEMA, ROWS).withColumns(extra_columns)
    )


def run_on_full_and_empty_input(spark, operator, docs):
    empty_df = write_scratch_table(docs.limit(0))
    rows, empty_result = run_concurrently(
        spark, lambda: operator(docs).collect(), lambda: operator(empty_df).collect()
    )
    assert empty_result == []
    return rows


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_operator_preserves_input_rows_and_columns(spark, awkward, name):
    rows = run_on_full_and_empty_input(spark, ROW_WISE_OPERATORS[name], awkward)
    assert to_multiset(row[:5] for row in rows) == to_multiset(ROWS)
    assert len(rows[0]) == len(rows[0].asDict()) and set(CONFLICTING_COLUMNS) <= set(
        rows[0].asDict()
    )
    assert all(
        row["a.b"] == {"k": "a.b"} and row["row"] == {"k": "row"} for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, awkward, name, stage):
    rows = run_on_full_and_empty_input(
        spark, lambda docs: stage(spark, docs, ""), awkward
    )
    dropped_ids = {"language_id": {1, 5}, "source_mix": {1}}.get(name, set())
    assert {row.doc_id for row in rows} == {row[0] for row in ROWS} - dropped_ids
    assert name == "packing" or list(rows[0].asDict()) == awkward.columns
