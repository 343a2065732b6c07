"""Lookup tables for micro-batch joins, stored so that cost scales with a batch's keys rather than the full history.

Each table is copied once into the live table's folder, clustered by its join key. A restarted stream appends only
the source files added since the previous run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tieout.plans import entries, extracts
from tieout.scope import Scope
from tieout.session import run_concurrently
from tieout.sources.tables import Tables
from tieout.streaming.feeds import StreamSources


class PostingLookup:
    """Lookup of postings by ``event_id`` and of the reconciled products' accounts by ``account_id``."""

    def __init__(self, sources: StreamSources, location: str, scope: Scope):
        def filter_accounts(accounts_df: DataFrame) -> DataFrame:
            return extracts.filter_product_accounts(
                {"account_created": accounts_df}, scope
            )

        self._postings, self._accounts = run_concurrently(
            sources.spark,
            partial(sources.clustered, "gl_posting", location, "event_id"),
            partial(
                sources.clustered,
                "account_created",
                location,
                "account_id",
                filter_accounts,
            ),
        )

    def tables_for(self, requests_df: DataFrame) -> Tables:
        """Return pruned reads of both tables that include every row the parsed requests join to."""
        postings_df = self._postings.read_around(requests_df).drop("version")
        accounts_df = self._accounts.read_around(
            extracts.join_requests(postings_df, requests_df)
        ).drop("version")
        return {"gl_posting": postings_df, "account_created": accounts_df}


class LineLookup:
    """Lookup of line totals per journal on the reconciled account. Late-arriving lines are aggregated separately."""

    def __init__(self, sources: StreamSources, location: str, scope: Scope):
        def aggregate_lines(lines_df: DataFrame) -> DataFrame:
            return entries.aggregate_journal_totals(
                extracts.filter_account_lines({"journalitem": lines_df}, scope)
            )

        self._totals = sources.clustered(
            "journalitem", location, "journal_no", aggregate_lines
        )

    def totals_for(self, headers_df: DataFrame) -> DataFrame:
        """Return a pruned read of the totals that includes every row for the given journals."""
        return self._totals.read_around(headers_df).drop("version")
