"""Base class and shared helpers for threat feeds.

Feed data passes through three schemas: the landed *response* with its nested JSON body, the
feed-specific *flat record*, and the *unified record* that all feeds share. Every step is a narrow
transformation, so the same code works for batch and streaming DataFrames.
"""

from abc import ABC, abstractmethod
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode_outer, when

from iocflow.functions.binding import once
from iocflow.functions.json_text import parse_json_object
from iocflow.functions.numbers import finite, null_to_zero
from iocflow.schema import RECORD_SCHEMA, Schema

Columns = dict[str, Column]

# The only failure reason that is not a feed error: the feed has no data for the requested item.
NOT_FOUND = "not_found"


class Feed(ABC):
    """An indicator source that defines how to flatten its responses and normalize its records."""

    name: str
    responses_table: str
    # How often the streaming job polls for new responses.
    cadence: timedelta
    # DDL schema of the response body fields to parse.
    body_fields: str
    flat_schema: Schema
    # The flat field that holds the indicator.
    key_field: str
    # Columns holding a record's 1-based position in the response body.
    positions: tuple[str, ...] = ("entry_no",)
    # Numeric flat fields that may arrive as strings in a message. An unparseable score defaults
    # to 0, while an unparseable count causes the message to be rejected.
    text_scores: tuple[str, ...] = ()
    text_counts: tuple[str, ...] = ()
    # HTTP status codes that map to a specific failure reason.
    status_reasons: dict[int, str] = {429: "rate_limited"}

    @property
    def topic(self) -> str:
        """Name of the raw topic for this feed's flat records."""
        return f"threat.raw.{self.name}"

    @abstractmethod
    def entries(self, parsed_df: DataFrame) -> DataFrame:
        """Explode ``document`` into ``entry``, its position columns and an ``is_record`` flag.

        A response without entries keeps one row, so failures can be counted in the same pass.
        """

    @abstractmethod
    def flat_columns(self, entry: Column) -> Columns:
        """Return the flat record's column expressions for an entry."""

    @abstractmethod
    def score(self, flat: Columns) -> Column:
        """Return the severity score of a flat record, from 0 to 10."""

    @abstractmethod
    def unified_columns(self, flat: Columns, score: Column) -> Columns:
        """Map a flat record and its score to the columns of the unified schema."""

    def parse(self, responses_df: DataFrame, fields: str | None = None) -> DataFrame:
        """Parse the body into ``document``, or set ``failure`` to the reason it is unusable.

        Pass ``fields`` to parse a subset of the body schema; an empty string only validates it.
        """
        body = parse_json_object("body", self.body_fields if fields is None else fields)
        document = once(when(col("http_status") == 200, body))
        return responses_df.withColumn("document", document).withColumn(
            "failure", self._failure
        )

    def flatten(self, responses_df: DataFrame) -> DataFrame:
        """Return all rows of ``entries`` with the flat columns added."""
        return self.entries(self.parse(responses_df)).withColumns(self._flat_record)

    def extract(self, responses_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Extract flat records and their positions from valid responses, keeping duplicates."""
        records_df = self.flatten(responses_df).where("is_record")
        return records_df.select(
            "response_id", *self.positions, *self.flat_schema, *extra_cols
        )

    def unify(self, flat_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Normalize flat records to the unified schema, with ``extra_cols`` first."""
        return flat_df.select(*extra_cols, *self._unified_record)

    @cached_property
    def _failure(self) -> Column:
        status = col("http_status")
        reason = when(status.isNull(), "no_answer")
        for code, name in self.status_reasons.items():
            reason = reason.when(status == code, name)
        return reason.when(status != 200, "http_error").when(
            col("document").isNull(), "bad_body"
        )

    @cached_property
    def _flat_record(self) -> Columns:
        return self.flat_columns(col("entry"))

    @cached_property
    def _unified_record(self) -> list[Column]:
        flat = {name: col(name) for name in self.flat_schema}
        unified = self.unified_columns(flat, self.score(flat))
        return [unified[name].alias(name) for name in RECORD_SCHEMA]


def explode_with_position(
    df: DataFrame, array_col: str, position_col: str, item_col: str
) -> DataFrame:
    """Explode an array with 1-based positions; a null or empty array yields one row of nulls."""
    exploded_df = df.select(
        "*", posexplode_outer(array_col).alias(position_col, item_col)
    )
    return exploded_df.withColumn(position_col, col(position_col) + 1)


def clean_score(score: Column) -> Column:
    """Round a score to two decimals, replacing null and non-finite values with 0."""
    return null_to_zero(F.round(finite(score), 2))
