"""Detect benchmark contamination in documents with a prefix-filtered set join in pure Spark SQL.

A *window* is a run of words from a benchmark item, represented as a set of shingles. A document
that contains the window contains all of its shingles, so the join only needs a prefix of length
one: the shingle that is rarest in the corpus. Candidates are pruned by length and position bounds,
then verified word by word.

The corpus is scanned twice, to count shingles and to probe, and is never shuffled. Windows are
broadcast in size-bounded batches; a benchmark too large for one broadcast takes additional passes.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from iocflow.functions.numbers import null_to_zero
from iocflow.llm.columns import temp_column_name, text_digest, to_valid_utf8
from iocflow.operators.keyed import union_by_name
from iocflow.operators.skew import (
    find_hot_keys,
    lookup_join,
    salted_join,
    estimate_memory_bytes,
)
from iocflow.settings import BROADCAST_THRESHOLD_BYTES
from iocflow.sources.scratch import materialize

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``hit_words`` (zero-based word positions covered
    by a matching window) and the ``item_ids`` of those windows, sorted as strings.

    ``benchmark`` has columns ``item_id`` and ``text``. An item shorter than ``window_words`` forms
    a single window. Null text has no words, in either input. An item with a null id counts toward
    ``hit_words`` but isn't listed, and duplicate ids are listed once. ``shingle_words`` does not
    affect the result.
    """
    windows = _build_benchmark_windows(benchmark, window_words)
    word_counts, matches = _find_window_matches(docs, windows, shingle_words)
    hit_range = sequence("start", col("start") + col("length") - 1)
    hit_words = (
        matches.select("digest", explode(hit_range).alias("place"))
        .groupBy("digest")
        .agg(sort_array(collect_set("place")).alias("hit_words"))
    )
    doc_windows = matches.select("digest", "window_id").distinct()
    window_items = windows.select("window_id", "item_id")
    hit_items = (
        salted_join(
            doc_windows,
            window_items,
            ["window_id"],
            find_hot_keys(matches, "window_id", matches.count()),
        )
        .groupBy("digest")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    hits = materialize(hit_words.join(hit_items, "digest"))
    return lookup_join(word_counts, hits, ["digest"], "left").select(
        "doc_id",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Return the rows for which ``detect_contamination`` finds no matches."""
    _, matches = _find_window_matches(
        docs, _build_benchmark_windows(benchmark, window_words), shingle_words
    )
    join_key = temp_column_name()
    contaminated = materialize(matches.select(col("digest").alias(join_key)).distinct())
    return lookup_join(
        docs.withColumn(join_key, text_digest()), contaminated, [join_key], "anti"
    ).drop(join_key)


def _words() -> Column:
    # Translating and splitting is three times as fast as a regular expression.
    old = ascii_uppercase + _SEPARATORS
    new = ascii_lowercase + " " * len(_SEPARATORS)
    return array_remove(split(translate(to_valid_utf8(), old, new), " "), "").alias(
        "words"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split items into sliding windows: distinct rows of ``item_id``, ``words``, ``window_id``."""
    items = benchmark.select(col("item_id").cast("string"), _words()).where(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = items.withColumn("start", explode(starts)).select(
        "item_id", F.slice("words", "start", window_words).alias("words")
    )
    window_id = text_digest(array_join("words", " "))
    return materialize(windows.distinct().withColumn("window_id", window_id))


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: word counts per row (``doc_id``, ``digest``, ``n_words``) and every
    window match in a text (``digest``, ``start``, ``length``, ``window_id``).
    """
    texts = docs.select("doc_id", text_digest().alias("digest"), _words())
    span = least(size("words"), lit(shingle_words)).alias("span")
    windows = materialize(windows.select("window_id", "words", span).distinct())
    spans = sorted(span for (span,) in windows.select("span").distinct().collect()) or [
        1
    ]
    num_passes = (
        math.ceil(
            estimate_memory_bytes(windows)
            / BROADCAST_THRESHOLD_BYTES.of(docs.sparkSession)
        )
        or 1
    )
    pass_id = pmod(xxhash64("window_id"), lit(num_passes))
    is_hit = isnotnull("window_id")
    first, *rest = (
        _probe_broadcast_windows(texts, windows.where(pass_id == i), spans)
        for i in range(num_passes)
    )
    results = materialize(union_by_name([first, *(df.where(is_hit) for df in rest)]))
    return results.where(~is_hit).select("doc_id", "digest", "n_words"), results.where(
        is_hit
    )


def _probe_broadcast_windows(
    texts: DataFrame, windows: DataFrame, spans: list[int]
) -> DataFrame:
    """Return the matches for a broadcastable batch of windows, plus one sentinel row per text."""
    text_shingles = _hash_shingles(texts, spans)
    fits_window = (col("shingle_span") == col("span")) & (
        col("place") + col("span") <= size("words")
    )
    window_shingles = _hash_shingles(windows, spans).where(fits_window)
    distinct_shingles = broadcast(window_shingles.select("shingle").distinct())
    counts = (
        text_shingles.join(distinct_shingles, "shingle", "semi")
        .groupBy("shingle")
        .count()
    )

    # Skip windows whose rarest shingle never occurs in the corpus, since they can't match.
    rarity = struct(
        null_to_zero("count").alias("count"), "shingle", col("place").alias("offset")
    )
    prefixes = materialize(
        window_shingles.join(counts, "shingle", "left")
        .groupBy("window_id", col("words").alias("window"))
        .agg(F.min(rarity).alias("rarest"))
        .where(col("rarest.count") > 0)
        .select(
            "window_id",
            "window",
            col("rarest.shingle").alias("prefix"),
            "rarest.offset",
        )
    )
    start = col("place") - col("offset")
    length = size("window")
    n_words = size("words")
    is_in_bounds = (length <= n_words) & start.between(0, n_words - length)
    is_contained = when(
        is_in_bounds, F.slice("words", start + 1, length) == col("window")
    )
    is_sentinel = (col("place") == n_words) & (col("shingle_span") == spans[0])
    return (
        text_shingles.join(
            broadcast(prefixes), expr("shingle = prefix") & is_contained, "left"
        )
        .where(isnotnull("window_id") | is_sentinel)
        .withColumns(
            {"n_words": n_words.cast("bigint"), "start": start, "length": length}
        )
        .select("doc_id", "digest", "n_words", "start", "length", "window_id")
    )


def _hash_shingles(df: DataFrame, spans: list[int]) -> DataFrame:
    """Emit a ``shingle`` hash per ``shingle_span`` and ``place``, up to one past the last word."""

    def hash_shingle(span: int) -> Column:
        words = (get("words", col("place") + offset) for offset in range(span))
        hashed = xxhash64(lit(span), *words)
        return struct(lit(span).alias("shingle_span"), hashed.alias("shingle"))

    exploded = df.withColumn("place", explode(sequence(lit(0), size("words"))))
    return exploded.select("*", inline(array(*map(hash_shingle, spans))))
