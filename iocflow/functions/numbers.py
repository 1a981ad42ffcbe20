"""Numeric column expressions that handle unparseable, null and non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, try_divide, when

_DECIMAL_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*\z"
)
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]++\s*\z"


def finite(number: Column | str) -> Column:
    """Replace NaN and infinities with null, since they would corrupt sums and rankings."""
    number = col(number) if isinstance(number, str) else number
    return when(F.abs(number) < float("inf"), number)


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None).cast("double"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; return null for any other input."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_integer(text: Column) -> Column:
    """Check whether a string is an integer of any length; return null for null input."""
    return text.rlike(_INTEGER_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse an integer string of up to 38 digits as a decimal; return null for any other input."""
    return when(is_integer(text), text.try_cast("decimal(38, 0)"))


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return null_to_zero(try_divide(numerator, denominator))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows that match ``condition``; return 0 if none match."""
    amount = col(amount) if isinstance(amount, str) else amount
    return null_to_zero(F.sum(when(condition, amount)))
