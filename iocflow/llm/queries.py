"""Queries that run each operator with its production parameters on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Each query returns one row per
input row, with long values replaced by digests so that runs are cheap to compare.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    try_element_at,
)

from iocflow.llm import pii
from iocflow.llm.byte_bpe import ByteBpe
from iocflow.llm.decontamination import detect_contamination
from iocflow.llm.embeddings import find_near_duplicate_vectors
from iocflow.llm.language import LanguageModel
from iocflow.llm.passages import PassageSearch
from iocflow.llm.quality import QualityModel
from iocflow.llm.simhash import find_near_duplicates
from iocflow.llm.token_files import read_token_files, write_token_files
from iocflow.llm.tokenizing import Encoder, get_tokenizer_path
from iocflow.llm.toxicity import ToxicityModel
from iocflow.sources.scratch import create_scratch_dir
from iocflow.sources.tables import get_table_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 2


class Fold(NamedTuple):
    """A holdout split of the documents where ``crc32(doc_id) % folds == remainder``."""

    folds: int
    remainder: int

    def held_out(self) -> Column:
        """Return whether each row is in this fold. Rows with a null ``doc_id`` are never held out."""
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return (checksum % self.folds).eqNullSafe(self.remainder).alias("held_out")


# Each model's holdout fold is excluded from training so that it can be used to measure accuracy.
QUALITY_FOLD = Fold(3, 1)
TOXICITY_FOLD = Fold(5, 0)
LANGUAGE_FOLD = Fold(4, 2)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory using its stored schema."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def load_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, fold: Fold
) -> DataFrame:
    """Load ``doc_id`` and ``label`` for the labelled documents outside the holdout fold."""
    labels = read(spark, data_dir, "labels").where(~fold.held_out())
    return labels.select("doc_id", col(label_column).alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using the byte-level CNN."""
    docs = read(spark, data_dir, "documents")
    model = QualityModel.fit(
        docs, load_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    )
    return _predict_labels(docs, model.score(), QUALITY_FOLD)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest ID among its near duplicates."""
    components = find_near_duplicates(read(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passages each document repeats from earlier ones, and its deduplicated text."""
    result = PassageSearch().remove_repeats(read(spark, data_dir, "documents"))
    return result.select(
        "doc_id",
        "n_words",
        "n_removed_words",
        size("passages").cast("bigint").alias("n_passages"),
        (size("passages") > 0).alias("repeats"),
        sort_array(array_distinct("passages.source_id")).alias("source_ids"),
        _format_spans("passages", "start", "end", "source_id").alias("passages"),
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, using the weakly supervised classifier."""
    docs = read(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        docs, load_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    )
    return _predict_labels(docs, model.score(), TOXICITY_FOLD)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's entity counts by kind, entity span digest, PII spans and masked text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    fields = ("kind", "start", "end")
    return pii.detect_pii(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.ENTITY_KINDS
        ),
        sha2(_format_spans(filter_spans(*pii.ENTITY_KINDS), *fields), 256).alias(
            "base_sha256"
        ),
        _format_spans("spans", *fields).alias("spans"),
        "text",
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and its per-language spans."""
    docs = read(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.where(~LANGUAGE_FOLD.held_out()))
    return docs.select(
        "doc_id", LANGUAGE_FOLD.held_out(), model.identify().alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.language").alias("lang_pred"),
        "found.score",
        _format_spans("found.spans", "language", "start", "end").alias("spans"),
    )


def huffman_token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum.

    Without ``out_dir``, the files go to a scratch directory that lasts until the application ends.
    """
    path = out_dir or create_scratch_dir(spark).path
    encoder = Encoder.from_file(spark, get_tokenizer_path(WORD_TOKENIZER_FILE))
    write_token_files(read(spark, data_dir, "documents"), encoder, path, EOD_TOKEN_ID)
    tokens = read_token_files(spark, path, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate vectors at cosine similarity >= 0.95, returning degree, component and ``kept``."""
    components = find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))
    return components.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matched items."""
    overlap = detect_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token IDs and of their decoded bytes."""
    return byte_bpe_tokens(read(spark, data_dir, "documents")).drop("ids")


def byte_bpe_tokens(docs: DataFrame) -> DataFrame:
    """Return each row's token count, round-trip digests, covered character count and token ``ids``."""
    tokenizer = ByteBpe.from_file(
        docs.sparkSession, get_tokenizer_path(BYTE_RANKS_FILE)
    )
    return tokenizer.encode(docs, round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        coalesce(try_element_at("ends", lit(-1)), lit(0))
        .cast("bigint")
        .alias("n_chars"),
        "ids",
    )


def _predict_labels(docs: DataFrame, score: Column, fold: Fold) -> DataFrame:
    scored = docs.select("doc_id", fold.held_out(), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _format_spans(spans: Column | str, *fields: str) -> Column:
    """Serialise spans as a comma-separated string, with each span's fields joined by colons."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")
