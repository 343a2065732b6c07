"""Build the two numbered reconciliation reports and their summary metrics.

``downstream_to_gl`` lists every downstream key as matched or missing from the ledger; ``gl_to_downstream`` lists
only the ledger keys that are missing downstream. Each key belongs to exactly one report, so both are built
as a single DataFrame with a ``report`` column.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, struct, when
from pyspark.sql.types import StringType

from tieout.functions.dates import (
    format_display_date,
    descending_time_key,
    try_parse_time,
)
from tieout.functions.text import (
    NULL_TOKENS,
    null_if_missing,
    padded_branch,
    reference_key,
)
from tieout.operators.columns import has_column, normalize_column_names, require_columns
from tieout.operators.joins import lookup_join
from tieout.operators.ordering import number_rows
from tieout.plans.comparison import (
    MISMATCH_COLUMNS,
    find_mismatched_keys,
    match_status,
    filter_unmatched,
)
from tieout.plans.entries import build_entries, is_ledger_entry
from tieout.plans.extracts import downstream_rows, journals_on_account, ledger_rows
from tieout.scope import Period, Scope
from tieout.session import built_once, build_concurrently
from tieout.sources.delimited import FILE_ORDER_COLUMN
from tieout.sources.schemas import INTEGER, TEXT, schema_of
from tieout.sources.scratch import write_scratch_table
from tieout.sources.tables import Tables
from tieout.terms import (
    DOWNSTREAM,
    DOWNSTREAM_TO_GL_REPORT,
    GL,
    GL_ONLY,
    GL_TO_DOWNSTREAM_REPORT,
    MATCHED,
    MISMATCHES,
    NO_MISMATCHES,
    REPORT_NAMES,
    SKIPPED_EMPTY_DOWNSTREAM,
)

REPORT_SCHEMA = schema_of(
    row_no=INTEGER,
    reference_no=TEXT,
    reference_no_fwd=TEXT,
    branch_code=TEXT,
    description=TEXT,
    status=TEXT,
)
COMBINED_REPORTS_SCHEMA = schema_of(schema_of(report=TEXT), REPORT_SCHEMA)

# Mapping of report column to extract column, per side.
SOURCE_COLUMNS = {
    GL: {
        "reference_no": "REFERENCE_NO",
        "reference_no_fwd": "REFERENCE_NO_FWD",
        "branch_code": "BRANCH_CODE",
        "description": "DESCRIPTION",
    },
    DOWNSTREAM: {
        "reference_no": "NOMOR_REFERENSI",
        "reference_no_fwd": "NOMOR_REFERENSI_FWD",
        "branch_code": "BRANCH_CODE",
        "description": "KETERANGAN",
    },
}

# Defaults for columns absent from the extract. Missing values in existing columns stay null.
MISSING_COLUMN_DEFAULTS = {
    "reference_no_fwd": "",
    "branch_code": "000",
    "description": "-",
}

# Reports are ordered by the sort key of each reference's first row. The other side's sort key is always null.
REPORT_ORDER = ("downstream_place", "gl_place", "reference_no")

CLEANERS = {
    "reference_no": reference_key,
    "reference_no_fwd": null_if_missing,
    "branch_code": padded_branch,
    "description": null_if_missing,
}


@built_once
def _cleaned(name: str, source: str, missing_words: tuple[str, ...]) -> Column:
    return CLEANERS[name](col(source).cast("string"), missing_words)


def _row_order(extract_df: DataFrame, side: str) -> Column:
    """Build the sort key: file order if available, otherwise requests newest first and journals oldest first."""

    def col_or_empty(name: str) -> Column:
        return col(name) if has_column(extract_df, name) else lit("")

    def as_timestamp(name: str) -> Column:
        is_typed = (
            has_column(extract_df, name)
            and extract_df.schema[name].dataType != StringType()
        )
        return (
            col(name).cast("timestamp_ntz")
            if is_typed
            else try_parse_time(col_or_empty(name))
        )

    if has_column(extract_df, FILE_ORDER_COLUMN):
        return col(FILE_ORDER_COLUMN.upper())
    if has_column(extract_df, "RECORD_NO"):
        return struct(col_or_empty("FILE_NAME"), col("RECORD_NO").cast("long"))
    if side == GL:
        return struct(as_timestamp("JOURNALDATE"), col_or_empty("JOURNAL_NO"))
    return descending_time_key(as_timestamp("REQUEST_DATETIME"))


def validate_extract(
    extract_df: DataFrame, side: str, per: Sequence[str] = ()
) -> DataFrame:
    """Normalize an extract's column names. Raises if names collide or the reference or a ``per`` column is missing."""
    required_cols = [SOURCE_COLUMNS[side]["reference_no"], *per]
    return require_columns(
        normalize_column_names(extract_df), required_cols, f"the {side} extract"
    )


def build_report_rows(
    extract_df: DataFrame,
    side: str,
    per: Sequence[str] = (),
    missing_words: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Validate one side's extract and map it to the report columns, adding the sort key as ``place``.

    Column name matching ignores case and surrounding whitespace. Only the reference and ``per`` columns are required.
    """
    extract_df, column_mapping = (
        validate_extract(extract_df, side, per),
        SOURCE_COLUMNS[side],
    )

    def clean_or_default(name: str) -> Column:
        if not has_column(extract_df, column_mapping[name]):
            return lit(MISSING_COLUMN_DEFAULTS[name])
        return _cleaned(name, column_mapping[name], tuple(missing_words))

    return extract_df.select(
        *(col(name).alias(name) for name in per),
        *(clean_or_default(name).alias(name) for name in column_mapping),
        lit(side).alias("side"),
        _row_order(extract_df, side).alias("place"),
    )


def _union_report_rows(ledger_df: DataFrame, downstream_df: DataFrame) -> DataFrame:
    """Union both sides' ``build_report_rows`` output. The sort keys differ in type, so each gets its own column."""
    return ledger_df.withColumnRenamed("place", "gl_place").unionByName(
        downstream_df.withColumnRenamed("place", "downstream_place"),
        allowMissingColumns=True,
    )


def deduplicate_report_rows(df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to one row per key and assign its report and match status.

    ``df`` contains both sides' report rows, each with ``side`` and either ``gl_place`` or ``downstream_place``.
    """
    detail_cols = list(MISSING_COLUMN_DEFAULTS)
    # Downstream rows sort first, so a single min() picks the first downstream row, or else the first ledger row.
    first_row = F.min(
        struct(
            is_ledger_entry().alias("from_gl"),
            "downstream_place",
            "gl_place",
            *detail_cols,
        )
    )
    per_key_df = df.groupBy("reference_no", *per).agg(
        first_row.alias("first"), bool_or(is_ledger_entry()).alias("in_gl")
    )
    return per_key_df.select(
        *per,
        when(col("first.from_gl"), GL_TO_DOWNSTREAM_REPORT)
        .otherwise(DOWNSTREAM_TO_GL_REPORT)
        .alias("report"),
        "reference_no",
        *(f"first.{name}" for name in (*detail_cols, "downstream_place", "gl_place")),
        match_status(col("in_gl"), ~col("first.from_gl")).alias("status"),
    )


def number_reports(deduplicated_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Number the ``deduplicate_report_rows`` output 1..n within each report, sorted by report and row number."""
    numbered_df = number_rows(deduplicated_df, REPORT_ORDER, within=[*per, "report"])
    return numbered_df.select(*per, *COMBINED_REPORTS_SCHEMA.names)


def period_report_rows(
    tables: Tables, scope: Scope, described: Collection[str] = REPORT_NAMES
) -> DataFrame:
    """Build the unnumbered rows of a period's two reports directly from the source tables.

    The description is the widest column and the last tie-breaker, so it is only included for the reports in
    ``described``. Omitting it does not affect any other column.
    """
    read_ledger = (
        ledger_rows if GL_TO_DOWNSTREAM_REPORT in described else journals_on_account
    )
    cols_to_drop = [] if DOWNSTREAM_TO_GL_REPORT in described else ["keterangan"]
    side_dfs = build_concurrently(
        lambda: build_report_rows(read_ledger(tables, scope), GL),
        lambda: build_report_rows(
            downstream_rows(tables, scope).drop(*cols_to_drop), DOWNSTREAM
        ),
    )
    return deduplicate_report_rows(_union_report_rows(*side_dfs))


def compare_extracts(
    ledger_df: DataFrame,
    downstream_df: DataFrame,
    per: Sequence[str] = (),
    missing_words: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Compare two extracts, typed or all-string, and return both reports. Either extract may be empty.

    If ``per`` is given, for example ``["batch_id"]``, each group is compared and numbered independently.
    """
    side_dfs = build_concurrently(
        lambda: build_report_rows(ledger_df, GL, per, missing_words),
        lambda: build_report_rows(downstream_df, DOWNSTREAM, per, missing_words),
    )
    return number_reports(
        deduplicate_report_rows(_union_report_rows(*side_dfs), per), per
    )


def _filter_ledger_only_rows(
    ledger_df: DataFrame, mismatches_df: DataFrame
) -> DataFrame:
    return lookup_join(
        ledger_df,
        mismatches_df.filter(col("status") == GL_ONLY),
        ["reference_no"],
        "left_semi",
    )


def compare_stored_extracts(
    ledger_df: DataFrame, downstream_df: DataFrame
) -> DataFrame:
    """Run a two-pass variant of ``compare_extracts`` for extracts that are cheap to scan twice.

    The first pass compares keys only, so just the few ledger lines that appear in a report need sorting.
    """
    ledger_df = build_report_rows(ledger_df, GL)
    downstream_df = build_report_rows(downstream_df, DOWNSTREAM)
    mismatches_df = write_scratch_table(
        find_mismatched_keys(
            _union_report_rows(ledger_df, downstream_df).withColumn("row_count", lit(1))
        )
    )
    deduplicated_df = deduplicate_report_rows(
        _union_report_rows(
            _filter_ledger_only_rows(ledger_df, mismatches_df), downstream_df
        )
    ).drop("status")
    return number_reports(
        lookup_join(deduplicated_df, mismatches_df, ["reference_no"], "left").fillna(
            {"status": MATCHED}
        )
    )


def ledger_only_report_rows(tables: Tables, scope: Scope) -> DataFrame:
    """Build unnumbered ``gl_to_downstream`` rows by finding the ledger-only keys, then fetching only their lines."""
    mismatches_df = write_scratch_table(
        find_mismatched_keys(build_entries(tables, scope))
    )
    raw_reference = col("reference_no")
    keyed_journals_df = tables["journal"].withColumns(
        {"raw_reference": raw_reference, "reference_no": reference_key(raw_reference)}
    )
    unmatched_journals_df = _filter_ledger_only_rows(
        keyed_journals_df, mismatches_df
    ).withColumn("reference_no", col("raw_reference"))
    lines_df = build_report_rows(
        ledger_rows(
            {"journal": unmatched_journals_df, "journalitem": tables["journalitem"]},
            scope,
        ),
        GL,
    )
    return deduplicate_report_rows(
        lines_df.withColumns({"gl_place": col("place"), "downstream_place": lit(0)})
    )


def select_report(reports_df: DataFrame, name: str) -> DataFrame:
    """Return the rows of the named report, preserving their order."""
    return reports_df.filter(col("report") == name).select(*REPORT_SCHEMA.names)


def build_mismatch_list(reports_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the unmatched keys of both reports in report order, with downstream-only keys first."""
    return filter_unmatched(reports_df).select(*per, *MISMATCH_COLUMNS)


def report_sizes() -> list[Column]:
    """Return aggregates for each report's row count and the mismatch count. Expects one ``status`` per key."""
    status = col("status")
    return [
        count_if(status != GL_ONLY).alias("downstream_report_rows"),
        count_if(status == GL_ONLY).alias("gl_report_rows"),
        count_if(status != MATCHED).alias("mismatches"),
    ]


def extract_count_aggregates() -> list[Column]:
    """Return aggregates for each extract's row count, computed over the ``aggregate_key_presence`` output."""
    return [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("gl_rows", "downstream_rows")
    ]


def is_compared() -> Column:
    """Return whether a run has downstream rows to compare.

    An empty downstream extract indicates a failure rather than a reconciliation break for every ledger key.
    """
    return col("downstream_rows") > 0


def run_outcome() -> Column:
    """Derive a run's outcome from ``downstream_rows`` and ``mismatches``."""
    return (
        when(~is_compared(), SKIPPED_EMPTY_DOWNSTREAM)
        .when(col("mismatches") == 0, NO_MISMATCHES)
        .otherwise(MISMATCHES)
    )


def summarize_run(
    counts_df: DataFrame, batch_id: str, period: Period | None
) -> DataFrame:
    """Summarize a completed run from one row of ``extract_count_aggregates`` and ``report_sizes``."""
    key_count_cols = ("downstream_report_rows", "gl_report_rows", "mismatches")
    return counts_df.select(
        lit(batch_id).alias("batch_id"),
        format_display_date(
            lit(period and period.start.isoformat()).cast("date")
        ).alias("period_start"),
        format_display_date(lit(period and period.end.isoformat()).cast("date")).alias(
            "period_end"
        ),
        col("gl_rows").cast("long"),
        col("downstream_rows").cast("long"),
        *(when(is_compared(), col(name)).alias(name) for name in key_count_cols),
        run_outcome().alias("outcome"),
    )
