"""Column expressions for monetary amounts: debit/credit splitting, exact totals and string parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_substr, translate, when

from tieout.functions.text import strip

AMOUNT = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

# The direction codes of a downstream posting.
DEBIT = "D"
CREDIT = "C"

_NUMBER_PATTERN = r"[+-]?+(\d++\.?+\d*+|\.\d++)"
_EXPONENT_PATTERN = r"([eE][+-]?\d++)?"


def amount_in_direction(
    amount: Column, direction: Column, target_direction: str
) -> Column:
    """Return the amount if ``direction`` exactly matches ``target_direction``, otherwise null (not zero)."""
    return when(direction == target_direction, amount)


def zero_if_null(amount: Column) -> Column:
    """Replace a null amount with zero without widening its type."""
    return coalesce(amount, lit(0).cast(AMOUNT))


def total(amount: Column, condition: Column | None = None) -> Column:
    """Return the exact sum of the amounts, optionally filtered by ``condition``, or zero if there are none."""
    return zero_if_null(
        F.sum(amount if condition is None else when(condition, amount))
    ).cast(TOTAL_TYPE)


def _normalize_decimal_separator(text: Column) -> Column:
    return translate(text, ",.", ".")


def try_parse_comma_amount(text: Column) -> Column:
    """Parse a decimal-comma amount such as ``1.234,56``, returning null if it is invalid.

    The format is never inferred: every dot is a thousands separator, so ``1234.56`` parses as 123456.
    """
    number = regexp_substr(
        strip(_normalize_decimal_separator(text)),
        lit(rf"\A{_NUMBER_PATTERN}{_EXPONENT_PATTERN}\z"),
    )
    # Check the magnitude as a double first; rescaling extreme exponents as decimals could exhaust executor resources.
    magnitude = F.abs(number.try_cast("double"))
    return when(magnitude < 1e-3, lit(0).cast(AMOUNT)).when(
        magnitude < 1e17, number.try_cast(AMOUNT)
    )


def try_parse_amount(text: Column) -> Column:
    """Parse ``1234.56``, or ``1.234,56`` if the text contains a comma. Return null for exponents and other text."""
    normalized = when(text.contains(","), _normalize_decimal_separator(text)).otherwise(
        text
    )
    return regexp_substr(normalized, lit(rf"\A{_NUMBER_PATTERN}\z")).try_cast(AMOUNT)
