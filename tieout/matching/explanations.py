"""Classify each break by its most likely cause."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, get, lit

from tieout.controls.breaks import (
    BREAK_COLUMNS,
    find_breaks_with_history,
    find_timing_differences,
)
from tieout.matching.amounts import find_keys_with_candidate
from tieout.matching.references import (
    match_forwarded_references,
    find_mistyped_pairs,
    match_loose_keys,
)
from tieout.plans.entries import in_period
from tieout.scope import Scope
from tieout.sources.scratch import write_scratch_table

UNEXPLAINED = "UNEXPLAINED"


def explain_breaks(history: DataFrame, scope: Scope, tolerance: timedelta) -> DataFrame:
    """Return each break in the period with the first matching rule as its ``explanation``.

    ``history`` holds the entries for all dates and is read twice, so it should be materialized. Each rule is evaluated
    independently against all breaks, so the two breaks in a pair may get different explanations.
    """
    breaks = write_scratch_table(find_breaks_with_history(history, scope))
    pair_references = explode(array("gl_reference", "downstream_reference")).alias(
        "reference_no"
    )
    matches_by_rule = {
        "CUTOFF": find_timing_differences(breaks),
        "LOOSE_KEY": match_loose_keys(breaks),
        "MISTYPED": find_mistyped_pairs(breaks).select(pair_references),
        "FORWARDED": match_forwarded_references(
            breaks, history.filter(in_period(scope))
        ),
        "AMOUNT_TIME": find_keys_with_candidate(breaks, tolerance),
    }
    ranked_matches = (
        df.select("reference_no", lit(rank).alias("rank"))
        for rank, df in enumerate(matches_by_rule.values())
    )
    best_ranks = (
        reduce(DataFrame.unionByName, ranked_matches)
        .groupBy("reference_no")
        .agg(F.min("rank").alias("rank"))
    )
    explanation = coalesce(get(lit(list(matches_by_rule)), "rank"), lit(UNEXPLAINED))
    return breaks.join(best_ranks, "reference_no", "left").select(
        *BREAK_COLUMNS, explanation.alias("explanation")
    )
