"""Detect and redact PII, and the terms that disclose it, using only Spark SQL.

Regular expressions detect the *entities*: email addresses, IP addresses, card numbers and phone
numbers. Masking them is not enough if a remaining term, such as a surname, almost always co-occurs
with one of them. Corpus statistics are therefore used to measure how much of an entity's
information content each term discloses (Sanchez and Batet, "C-sanitized: a privacy model for
document redaction and sanitization", 2016)::

    disclosure = PMI(entity, term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

The score is 1 for a term that implies the entity and 0 for an independent one. In documents that
contain the entity, a term that reaches the threshold is generalised to its prefix, or fully
redacted if the prefix could still disclose too much.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    explode,
    first,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from iocflow.functions.binding import let, once
from iocflow.functions.numbers import null_to_zero
from iocflow.llm.columns import temp_column_name, text_digest, to_valid_utf8
from iocflow.operators.skew import counted_join, lookup_join
from iocflow.sources.scratch import materialize

ENTITY_KINDS = ("email", "ip", "card", "phone")
TERM_KIND = "term"

# Possessive quantifiers and lookbehinds keep matching linear in time and avoid stack overflows.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_VALID_OCTETS_PATTERN = r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|\z)){4}\z"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_GENERALISED_LETTERS = 2
_REDACTION_MASK = "[REDACTED]"


def detect_pii(
    docs: DataFrame, threshold: float = 0.9, min_texts: int = 3
) -> DataFrame:
    """Return ``doc_id``, the detected PII ``spans`` and the masked ``text`` for each row.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``mask``.
    Spans are ordered by kind (entities first), then by start. A term is masked if its disclosure
    score reaches ``threshold`` and it co-occurs with the entity in at least ``min_texts`` distinct
    texts; duplicates do not count towards that minimum. A null text has no spans and stays null.
    """
    df, spans_col = _with_pii_spans(docs.select("doc_id", "text"), threshold, min_texts)
    return df.select(
        "doc_id",
        col(spans_col).alias("spans"),
        _apply_masks(col(spans_col)).alias("text"),
    )


def redact_pii(
    docs: DataFrame,
    threshold: float = 0.9,
    min_texts: int = 3,
    length_column: str | None = None,
) -> DataFrame:
    """Mask ``text`` as in ``detect_pii``, preserving all rows and columns.

    If ``length_column`` is given, it is set to the new length in code points for each masked text.
    """
    df, spans_col = _with_pii_spans(docs, threshold, min_texts)
    df = df.withColumn("text", _apply_masks(col(spans_col)))
    if length_column:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        updated_length = when(size(spans_col) > 0, length).otherwise(col(length_column))
        df = df.withColumn(length_column, updated_length)
    return df.drop(spans_col)


def entities(text: Column) -> Column:
    """Extract PII entities as structs of ``kind``, ``start``, ``end`` and normalised ``value``.

    For each kind, the leftmost non-overlapping matches are extracted and invalid ones are dropped.
    IP octets must be at most 255, card numbers must have 13 to 19 digits and pass the Luhn check,
    and phone numbers must have 9 to 15 digits.
    """

    def extract_kind(
        kind: str,
        pattern: str,
        normalise: Callable[[Column], Column],
        is_valid: Callable[[Column], Column],
    ) -> Column:
        candidates = transform(
            _matches(text, pattern),
            lambda match: match.withField("value", normalise(match["value"])).withField(
                "kind", lit(kind)
            ),
        )
        return F.filter(candidates, lambda match: is_valid(match["value"]))

    def extract_digits(value: Column) -> Column:
        return regexp_replace(value, "[^0-9]", "")

    emails = extract_kind("email", _EMAIL_PATTERN, lower, isnotnull)
    numeric_entities = concat(
        extract_kind(
            "ip", _IP_PATTERN, lower, lambda value: value.rlike(_VALID_OCTETS_PATTERN)
        ),
        extract_kind("card", _CARD_PATTERN, extract_digits, _is_card_number),
        extract_kind(
            "phone",
            _PHONE_PATTERN,
            extract_digits,
            lambda value: F.length(value).between(9, 15),
        ),
    )
    return concat(
        when(text.contains("@"), emails).otherwise(array()),
        when(text.rlike("[0-9]"), numeric_entities).otherwise(array()),
    )


def _with_pii_spans(
    docs: DataFrame, threshold: float, min_texts: int
) -> tuple[DataFrame, str]:
    """Add a temporary column of PII spans, and return the DataFrame and that column's name."""
    join_key = temp_column_name()
    terms_col = temp_column_name()
    spans_col = temp_column_name()
    disclosure_spans = _find_disclosure_spans(docs, threshold, min_texts).toDF(
        join_key, terms_col
    )
    entity_spans = transform(
        let(to_valid_utf8(), entities),
        lambda e: _build_span(
            e["kind"], e, concat(lit("["), upper(e["kind"]), lit("]"))
        ),
    )
    df = lookup_join(
        docs.withColumn(join_key, text_digest()), disclosure_spans, [join_key], "left"
    )
    all_spans = concat(entity_spans, coalesce(terms_col, array()))
    return (
        df.withColumn(spans_col, once(all_spans)).drop(join_key, terms_col),
        spans_col,
    )


def _find_disclosure_spans(
    docs: DataFrame, threshold: float, min_texts: int
) -> DataFrame:
    """Return the ``spans`` of entity-disclosing terms for each text ``digest`` that has any."""
    entity_values = array_distinct(let(to_valid_utf8(), entities)["value"])
    pii_texts = materialize(
        docs.select("text", once(entity_values).alias("entities"))
        .where(size("entities") > 0)
        .groupBy(text_digest().alias("digest"))
        .agg(
            F.count("*").alias("copies"),
            first(to_valid_utf8()).alias("text"),
            first("entities").alias("entities"),
        )
    )
    masks = materialize(_build_term_masks(docs, pii_texts, threshold, min_texts))
    words = (
        pii_texts.join(masks, "digest", "semi")
        .select("digest", explode(_matches(col("text"), _TERM_PATTERN)).alias("word"))
        .withColumn("term", lower("word.value"))
    )
    span = _build_span(lit(TERM_KIND), col("word"), col("mask"))
    return materialize(
        words.join(masks, ["digest", "term"])
        .groupBy("digest")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def _build_term_masks(
    docs: DataFrame, pii_texts: DataFrame, threshold: float, min_texts: int
) -> DataFrame:
    """Return a ``mask`` for each text ``digest`` and ``term`` that discloses an entity in that text."""
    n_docs = lit(docs.count())
    doc_frequencies = materialize(
        docs.select(_explode_terms(to_valid_utf8()))
        .groupBy("term")
        .agg(F.count("*").alias("size"))
        .where(col("size") >= min_texts)
    )
    subjects = _group_entities_into_subjects(pii_texts, min_texts)
    subject_terms = pii_texts.join(subjects, "digest").select(
        "digest", "copies", "subject", "subject_docs", _explode_terms(col("text"))
    )
    cooccurrences = (
        subject_terms.groupBy("subject", "subject_docs", "term")
        .agg(F.sum("copies").alias("shared_docs"), F.count("*").alias("shared_texts"))
        .where(col("shared_texts") >= min_texts)
    )
    pmi_threshold = threshold * log(n_docs / col("subject_docs"))
    pmi = log(col("shared_docs") / col("size") * n_docs / col("subject_docs"))
    pair_key = concat_ws(" ", "subject", "term").alias("pair")
    disclosing_pairs = materialize(
        counted_join(cooccurrences, doc_frequencies, "term")
        .where((pmi > 0) & (pmi >= pmi_threshold))
        .select(
            pair_key,
            pmi_threshold.alias("tolerated"),
            col("shared_texts").alias("size"),
        )
    )
    stem = substring("term", 1, _GENERALISED_LETTERS).alias("stem")
    disclosing_terms = (
        counted_join(
            subject_terms.select("digest", "term", pair_key), disclosing_pairs, "pair"
        )
        .groupBy("digest", "term")
        .agg(F.min("tolerated").alias("tolerated"))
        .select("*", stem)
    )
    # A stem's PMI is bounded by its information content, and its document frequency is at least
    # that of its most frequent term.
    stem_frequencies = materialize(
        doc_frequencies.groupBy(stem).agg(F.max("size").alias("size"))
    )
    is_safe_stem = log(n_docs / col("size")) < col("tolerated")
    can_generalise = is_safe_stem & (F.length("term") > _GENERALISED_LETTERS)
    mask = when(can_generalise, concat("stem", lit("*"))).otherwise(_REDACTION_MASK)
    return counted_join(disclosing_terms, stem_frequencies, "stem").select(
        "digest", "term", mask.alias("mask")
    )


def _group_entities_into_subjects(pii_texts: DataFrame, min_texts: int) -> DataFrame:
    """Return rows of ``digest``, ``subject`` and the subject's document count, ``subject_docs``.

    A subject groups all entities that occur in exactly the same texts and so have identical
    statistics. This avoids a row explosion when, for example, a directory with thousands of
    addresses is joined with its terms.
    """
    mentions = pii_texts.select("digest", "copies", explode("entities").alias("entity"))
    frequent_entities = materialize(
        mentions.groupBy("entity")
        .agg(
            bit_xor(xxhash64("digest")).alias("subject"),
            F.sum("copies").alias("subject_docs"),
            F.count("*").alias("size"),
        )
        .where(col("size") >= min_texts)
    )
    subjects = counted_join(mentions, frequent_entities, "entity")
    return materialize(subjects.select("digest", "subject", "subject_docs").distinct())


def _explode_terms(text: Column) -> Column:
    words = regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)
    return explode(array_distinct(words)).alias("term")


def _build_span(kind: Column, match: Column, mask: Column) -> Column:
    start = match["start"].alias("start")
    end = match["end"].alias("end")
    return struct(kind.alias("kind"), start, end, mask.alias("mask"))


def _matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each regex match. Spark does not return their
    offsets, so these are computed as a cumulative sum of the match and gap lengths.
    """

    def build_match(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = zip_with(
            values, _running(lengths, size(values), operator.add), build_match
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _running(values: Column, count: Column, combine: Callable[..., Column]) -> Column:
    """Compute the running sum or maximum of ``count`` non-negative values with a prefix scan.

    The stride doubles on each pass; appending one element at a time would take quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, null_to_zero(get(acc, i - stride)))
        )

    return aggregate(sequence(lit(0), log2(count + 1).cast("int")), values, scan_step)


def _is_card_number(digits: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    values = transform(regexp_extract_all(reverse(digits), lit("[0-9]"), 0), luhn_value)
    checksum = aggregate(values, lit(0), lambda acc, x: acc + x)
    return when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def _apply_masks(spans: Column) -> Column:
    """Replace each span in the ``text`` column with its mask. Overlapping spans are merged and use
    the mask of the earliest span, with ties going to the longest.
    """

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
        segment = substring(utf32, 4 * start + 1, 4 * (end - start))
        return decode(concat(unhex(lit("0000FEFF")), segment), "UTF-32")

    def replace_spans(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = null_to_zero(get(max_ends, index - 1))
            segment = concat(slice_utf32(utf32, prev_end, span["start"]), span["mask"])
            return when(span["start"] >= prev_end, segment)

        suffix = slice_utf32(
            utf32, element_at(max_ends, -1), (F.length(utf32) / 4).cast("int")
        )
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def sort_key(span: Column) -> Column:
        start, end, mask = (span[name].alias(name) for name in ("start", "end", "mask"))
        return struct(start, -span["end"], span["kind"] == TERM_KIND, end, mask)

    # UTF-32 is fixed-width and allows constant-time indexing; UTF-8 must be scanned from the start.
    masked_text = let(
        encode(to_valid_utf8(), "UTF-32"),
        lambda utf32: let(
            sort_array(transform(spans, sort_key)),
            lambda sorted_spans: let(
                _running(sorted_spans["end"], size(sorted_spans), greatest),
                lambda max_ends: replace_spans(utf32, sorted_spans, max_ends),
            ),
        ),
    )
    return when(size(spans) > 0, masked_text).otherwise(col("text"))
