"""Tests for query plan properties that affect scalability but are not visible in the results."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64
from tieout.controls.jobs import largest_breaks
from tieout.operators.joins import mark_presence
from tieout.operators.membership import BLOOM_FILTER_THRESHOLD_KEY
from tieout.operators.proximity import find_nearest_unbounded
from tieout.operators.sums import AMOUNTS_PER_SHARD, shard_amounts
from tieout.plans import entries, extracts
from tieout.plans.jobs import (
    downstream_extract,
    downstream_to_gl,
    gl_to_downstream,
    mismatch_summary,
)
from tieout.scope import DEFAULT_SCOPE
from tieout.sources.tables import ParquetTables
from tieout.streaming.monitors import prepare_micro_batch, build_micro_batch_entries

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Scale the AQE byte thresholds down to the size of the sample data.
LOW_SKEW_THRESHOLDS = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_comparison_pushes_down_filters_prunes_columns_and_stays_in_jvm(
    spark, configure, sample_dir
):
    configure({**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(mismatch_summary(spark, sample_dir))
    pushed_filters, read_schemas = (
        " ".join(re.findall(rf"{section}: (.*?)(?:ReadSchema|\n)", plan))
        for section in ("PushedFilters", "ReadSchema")
    )
    for predicate in (
        "LessThan(journal_date",
        "EqualTo(fl_account",
        "In(product_id",
        "LessThanOrEqual(request_datetime",
    ):
        assert predicate in pushed_filters
    assert not re.search("description|amount|branch_code", read_schemas)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )


def walk_expression(expression, ancestors=()):
    """Yield each node of an expression tree with its ancestors as (node name, child index) pairs."""
    yield expression, ancestors
    children = expression.children()
    for index in range(children.size()):
        yield from walk_expression(
            children.apply(index), (*ancestors, (expression.nodeName(), index))
        )


def test_payload_is_parsed_once_with_one_shared_guarded_fallback(spark, sample_dir):
    summary_df = mismatch_summary(spark, sample_dir)
    plan_nodes = (
        node
        for node, _ in walk_expression(summary_df._jdf.queryExecution().optimizedPlan())
    )
    (generator,) = (
        node.generator()
        for node in plan_nodes
        if "from_json" in node.simpleString(1000)
    )
    json_parses = [
        (
            node.dataType().catalogString(),
            sum(
                node_name == "CaseWhen" and index > 0 for node_name, index in ancestors
            ),
        )
        for node, ancestors in walk_expression(generator)
        if node.nodeName() == "JsonToStructs"
    ]
    (primary_schema,) = (
        schema for schema, guard_count in json_parses if not guard_count
    )
    (fallback_schema,) = (
        schema
        for schema, guard_count in json_parses
        if guard_count and schema.startswith("struct")
    )
    assert all(
        f"{name}:" in primary_schema and f"{name}:" in fallback_schema
        for name in extracts.PAYLOAD_MEMBERS
    )
    # One guard checks that the payload is an object, the other that an extracted field may have been rounded.
    assert dict(json_parses)[fallback_schema] == 2


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(largest_breaks(spark, sample_dir)),
    )


def test_postings_join_period_requests_before_accounts(spark, configure, sample_dir):
    configure(NO_BROADCAST)
    plan = get_executed_plan(
        extracts.downstream_rows(ParquetTables(spark, sample_dir), DEFAULT_SCOPE)
    )
    assert re.findall(r"Join \[([a-z_]+)#", plan) == ["account_id", "event_id"]


def test_out_of_period_lines_and_postings_are_filtered_before_shuffle(spark, configure):
    configure({**NO_BROADCAST, BLOOM_FILTER_THRESHOLD_KEY: "0"})
    five_years_df = spark.range(180_000).selectExpr(
        "string(id + 5000000) AS id",
        "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(int(id / 100)) AS time",
    )
    requests_df = five_years_df.toDF("event_id", "request_datetime")
    tables = {
        "journal": five_years_df.toDF("journal_no", "journal_date"),
        "journalitem": five_years_df.selectExpr(
            "id AS fl_journal", f"'{DEFAULT_SCOPE.account}' AS fl_account"
        ),
        "gl_posting": five_years_df.selectExpr("id AS event_id"),
    }
    postings_df = extracts.prefilter_period_postings(
        tables,
        DEFAULT_SCOPE,
        extracts.filter_period_requests(requests_df, DEFAULT_SCOPE),
    )
    for filtered_df in (
        extracts.prefilter_period_lines(tables, DEFAULT_SCOPE),
        postings_df,
    ):
        assert 3_100 <= filtered_df.count() <= 5_000
        assert re.findall(
            r"Exchange hashpartitioning\((\w+)", get_executed_plan(filtered_df)
        ) == ["_groupingexpression"]


def test_sum_search_for_hot_key_is_sharded_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "64"})
    amounts_df = spark.range(8000).selectExpr(
        "id DIV 8000 AS key", "id DIV 2 + 1 AS cents", "id % 2 = 0 AS is_total"
    )
    partition_ids = [
        row[0]
        for row in shard_amounts(amounts_df, ["key"], AMOUNTS_PER_SHARD)
        .select(spark_partition_id())
        .collect()
    ]
    assert len(partition_ids) == 45 and len(set(partition_ids)) > 20


def test_nearest_point_search_uses_one_shuffle_for_small_groups(spark, configure):
    configure(NO_BROADCAST)
    points_df = spark.range(1000).selectExpr(
        "id % 100 AS key", "id AS at", "string(id) AS label"
    )
    assert (
        get_executed_plan(
            find_nearest_unbounded(points_df, points_df, ["key"], 10)
        ).count("Exchange")
        == 1
    )


def entries_of_one_delivery(tables, scope):
    totals_df = entries.aggregate_journal_totals(
        extracts.filter_account_lines(tables, scope)
    )
    return build_micro_batch_entries(
        prepare_micro_batch(tables, scope), tables, totals_df, scope
    )


SKEWED_JOINS = {
    "bulk journal": ("journalitem", "fl_journal", extracts.ledger_rows),
    "repeated header": ("journal", "journal_no", entries.journal_entries),
    "pooled account": ("gl_posting", "account_id", extracts.downstream_rows),
    "bulk event": ("gl_posting", "event_id", extracts.downstream_rows),
    "bulk event in a delivery": ("gl_posting", "event_id", entries_of_one_delivery),
    "repeated header in a delivery": ("journal", "journal_no", entries_of_one_delivery),
    "placeholder reference": (
        "journal",
        "reference_no",
        lambda tables, scope: mark_presence(
            tables["journal"],
            entries.build_posting_entries(tables, scope),
            ["reference_no"],
            "x",
        ),
    ),
}


@pytest.mark.parametrize("case", SKEWED_JOINS)
def test_aqe_splits_skewed_join_partitions(spark, configure, sample_dir, case):
    configure(LOW_SKEW_THRESHOLDS)
    table_name, join_key, build_join = SKEWED_JOINS[case]
    tables = dict(ParquetTables(spark, sample_dir))
    df = tables[table_name]
    skewed_key = when(
        xxhash64(*df.columns) % 3 != 0, df.dropna().first()[join_key]
    ).otherwise(col(join_key))
    joined_df = build_join(
        {**tables, table_name: df.withColumn(join_key, skewed_key).repartition(4)},
        DEFAULT_SCOPE.all_dates(),
    )
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)
