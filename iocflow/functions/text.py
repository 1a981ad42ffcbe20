"""Column expressions for strings and string arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    collect_set,
    lit,
    sort_array,
    split,
)

# Characters with the Unicode White_Space property. Spark's trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def coalesce_text(text: Column | str, default: str = "") -> Column:
    """Replace null strings with ``default``."""
    return coalesce(text, lit(default))


def is_filled(text: Column | str) -> Column:
    """Return true where the string is neither null nor empty."""
    return coalesce_text(text) != ""


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def split_lines(text: Column | str) -> Column:
    """Split file content into lines on LF, CRLF or CR."""
    return split(text, r"\r\n|\n|\r")


def joined(items: Column, separator: str = ", ") -> Column:
    """Concatenate the non-null array elements in order. A null array yields an empty string."""
    return coalesce_text(array_join(items, separator))


def concat_distinct_sorted(column: Column | str) -> Column:
    """Aggregate a group's distinct values into a comma-separated string, in code point order.

    Intended for low-cardinality columns, such as feed names or indicator types.
    """
    return array_join(sort_array(collect_set(column)), ",")
