"""The scope of a reconciliation run: a period, a ledger account and the downstream products that post to it."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column

from tieout.functions.dates import DATE_PATTERN, is_in_date_range


def _parse_date(text: str) -> date:
    if not re.fullmatch(DATE_PATTERN, text):
        raise ValueError(f"{text!r} is not a date of the form YYYY-MM-DD")
    try:
        return date(*map(int, text.split("-")))
    except ValueError as error:
        raise ValueError(f"{text!r} is not a date that exists") from error


@dataclass(frozen=True)
class Period:
    """A timezone-naive date range with both bounds at midnight."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if type(self.start) is not date or type(self.end) is not date:
            raise TypeError("a period is made of two dates; use Period.parse for text")
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        """Parse a period from two ``YYYY-MM-DD`` strings. Single-digit months and days are accepted."""
        return cls(_parse_date(start), _parse_date(end))


@dataclass(frozen=True)
class Scope:
    """Filters that select the rows to extract from both systems. With no period, any non-null date is in scope.

    The period end is always exclusive for the ledger. It is inclusive downstream by default, so a request made
    exactly at the end is reported as a mismatch; set ``downstream_end_included=False`` to align the two.
    """

    period: Period | None
    account: str
    products: tuple[str, ...]
    downstream_end_included: bool = True

    def __post_init__(self) -> None:
        if isinstance(self.products, str) or not self.products:
            raise ValueError("products must be a non-empty sequence of product ids")

    def all_dates(self) -> Scope:
        """Return a copy of this scope without the period filter."""
        return replace(self, period=None)

    def required_period(self) -> Period:
        """Return the period, raising ``ValueError`` if it is not set."""
        if self.period is None:
            raise ValueError("this job needs a scope with a period")
        return self.period

    def covers_booking(self, timestamp: Column) -> Column:
        """Return whether a journal booked at this timestamp is in scope."""
        return self._covers(timestamp, end_included=False)

    def covers_request(self, timestamp: Column) -> Column:
        """Return whether a request made at this timestamp is in scope."""
        return self._covers(timestamp, self.downstream_end_included)

    def describe(self) -> dict:
        """Serialize the scope to a dict, to be stored as metadata alongside its extracts."""
        return {
            "period": self.period
            and [self.period.start.isoformat(), self.period.end.isoformat()],
            "account": self.account,
            "products": sorted(self.products),
            "downstream_end_included": self.downstream_end_included,
        }

    @classmethod
    def from_description(cls, description: dict) -> Scope:
        """Deserialize a scope from the output of ``describe``."""
        period = description["period"] and Period.parse(*description["period"])
        return cls(
            period,
            description["account"],
            tuple(description["products"]),
            description["downstream_end_included"],
        )

    def _covers(self, timestamp: Column, end_included: bool) -> Column:
        if self.period is None:
            return timestamp.isNotNull()
        return is_in_date_range(
            timestamp, self.period.start, self.period.end, end_included
        )


# Default period, control account and products for jobs run without an explicit scope.
DEFAULT_SCOPE = Scope(
    Period.parse("2024-08-01", "2024-09-01"), "2112003", ("product_a", "product_b")
)
