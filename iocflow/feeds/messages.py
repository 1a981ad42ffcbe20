"""Serialize flat records to raw topic messages and deserialize them into unified records."""

from collections.abc import Collection, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, when

from iocflow.feeds import FEEDS
from iocflow.feeds.base import Feed
from iocflow.functions.binding import let, once
from iocflow.functions.json_text import to_json_object, parse_json_object
from iocflow.functions.numbers import is_integer, parse_decimal, parse_integer
from iocflow.schema import RECORD_SCHEMA, to_ddl

RAW_TOPICS = tuple(feed.topic for feed in FEEDS)


def to_messages(
    feed: Feed, flat_df: DataFrame, key_column: str | None = None
) -> DataFrame:
    """Serialize each flat record as ``topic``, JSON ``payload`` and an optional ``message_key``."""
    key = col(key_column) if key_column else lit(None)
    return flat_df.select(
        lit(feed.topic).alias("topic"),
        nullif(key.cast("string"), lit("")).alias("message_key"),
        to_json_object(*feed.flat_schema).alias("payload"),
    )


def decode(
    messages_df: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    fields: Collection[str] = RECORD_SCHEMA,
) -> DataFrame:
    """Add a rejection ``reason`` (null if valid) and the unified ``fields`` to each message.

    The reasons are ``unknown_topic``, ``bad_payload`` and ``bad_count``. For rejected messages,
    ``source`` is the only meaningful field. All topics are handled in one pass, and each payload
    is parsed once, with its topic's schema. The optimizer can't prune unused fields, so request
    only the ones you need.
    """
    fields = tuple(fields)
    topic_cases = [
        when(col("topic") == feed.topic, _decoded(feed, fields)) for feed in feeds
    ]
    decoded = col("_decoded")
    reason = when(decoded.isNull(), "unknown_topic").otherwise(decoded["reason"])
    return messages_df.withColumn("_decoded", once(coalesce(*topic_cases))).select(
        *messages_df.columns,
        reason.alias("reason"),
        *(f"_decoded.{name}" for name in fields),
    )


def normalize_messages(
    messages_df: DataFrame,
    *extra_cols: str,
    feeds: Sequence[Feed] = FEEDS,
    fields: Collection[str] = RECORD_SCHEMA,
) -> DataFrame:
    """Return the unified record of each valid message, with the message's ``extra_cols`` first."""
    filtered_df = messages_df.where(col("topic").isin([feed.topic for feed in feeds]))
    return (
        decode(filtered_df, feeds, fields)
        .where(col("reason").isNull())
        .select(*extra_cols, *fields)
    )


def rejected(messages_df: DataFrame) -> DataFrame:
    """Return the invalid messages with their original columns and the rejection ``reason``."""
    return decode(messages_df, fields=()).where(col("reason").isNotNull())


@cache
def _decoded(feed: Feed, fields: tuple[str, ...]) -> Column:
    """Decode a feed's payload into a struct of the rejection ``reason`` and the unified fields.

    This is deliberately a single expression: with chained projections, codegen for the four feeds
    together would produce a method too large for the JVM to compile.
    """
    parsers = dict.fromkeys(feed.text_scores, parse_decimal)
    parsers |= dict.fromkeys(feed.text_counts, parse_integer)

    def normalize_payload(payload: Column, numbers: Column) -> Column:
        reason = when(payload.isNull(), "bad_payload")
        for count_field in feed.text_counts:
            reason = reason.when(~is_integer(payload[count_field]), "bad_count")
        flat = {
            name: (numbers if name in parsers else payload)[name]
            for name in feed.flat_schema
        }

        def build_record(score: Column) -> Column:
            record = feed.unified_columns(flat, score)
            return struct(
                reason.alias("reason"), *(record[name].alias(name) for name in fields)
            )

        return let(feed.score(flat), build_record)

    def parse_numbers_and_normalize(payload: Column) -> Column:
        numeric_cols = [
            parser(payload[name]).alias(name) for name, parser in parsers.items()
        ]
        return let(
            struct(*numeric_cols), lambda numbers: normalize_payload(payload, numbers)
        )

    payload_ddl = to_ddl({**feed.flat_schema, **dict.fromkeys(parsers, "string")})
    return let(parse_json_object("payload", payload_ddl), parse_numbers_and_normalize)
