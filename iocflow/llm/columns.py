"""Column expressions and small DataFrame transformations shared by several operators."""

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    xxhash64,
)


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def text_digest(text: Column | str = "text") -> Column:
    """Return a content hash shared by exact duplicates. Unlike ids, it's never null or ambiguous."""
    return substring(sha2(to_valid_utf8(text), 256), 1, 32)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping other values and conflicting labels."""
    label = col("label").cast("double")
    return (
        labels.where(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
        .where(col("label").isin(0, 1))
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample the first ``max_rows`` rows by a seeded hash of the unique ``key``, or all if fewer.

    Rows are pre-filtered so that the task applying the limit reads little more than ``max_rows``.
    """
    uniform_hash = xxhash64(lit(seed), key) / 2.0**64 + 0.5
    fraction = (max_rows + 6 * math.sqrt(max_rows) + 6) / max(df.count(), 1)
    return df.where(uniform_hash <= fraction).orderBy(uniform_hash, key).limit(max_rows)
