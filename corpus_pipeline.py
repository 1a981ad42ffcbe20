"""Pipeline from raw documents to training tokens: filter toxic text, remove near-duplicates and
benchmark contamination, redact PII, and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the input columns, including extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from iocflow.llm.decontamination import drop_contaminated
from iocflow.llm.pii import redact_pii
from iocflow.llm.queries import (
    TOXICITY_FOLD,
    byte_bpe_tokens,
    read,
    load_training_labels,
)
from iocflow.llm.simhash import drop_near_duplicates
from iocflow.llm.toxicity import ToxicityModel, drop_toxic
from iocflow.session import build_session
from iocflow.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and drop the rows it predicts to be toxic.

    Predictions depend only on the text, so duplicates are kept or dropped together. Null and empty
    texts contain no toxic terms.
    """
    labels = load_training_labels(spark, sf_dir, "toxic", TOXICITY_FOLD)
    return drop_toxic(docs, ToxicityModel.fit(docs, labels))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of SimHashes within Hamming distance 3.

    Null and empty texts form one group, and exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain all of a shorter item.

    Null and empty texts are kept. Duplicates are kept or dropped together.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the words that disclose it. All rows are kept, and null texts stay null.

    If the ``n_chars`` column is present, it is updated to match the redacted text.
    """
    return redact_pii(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's byte-level BPE token ``ids``, with digests of the ids and the decoded text.

    Null and empty texts produce no ids.
    """
    return byte_bpe_tokens(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_text),
    ("pii", without_personal_data),
    ("byte_bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Intermediate results are materialized as
    Parquet on shared storage, so losing an executor never recomputes an earlier stage.
    """
    docs = read(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument("--out", required=True, help="a new folder for the tokens")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.out)
