"""Tests for the built-in queries on the sample tables: held-out accuracy and output digests."""

import hashlib
import re
import statistics
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from iocflow.llm import __main__ as command_line
from iocflow.llm import queries, queries_sql
from iocflow.llm.token_files import read_token_files
from iocflow.llm.tokenizing import get_tokenizer_path
from tests.support import (
    assert_same_rows,
    collect_column,
    connect_duckdb,
    get_physical_plan,
)

EXPECTED_SCHEMAS = {
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.personal_data_spans: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, "
    "n_phone bigint, base_sha256 string, spans string",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.simhash_components: "doc_id bigint, fingerprint string, component_id bigint",
    queries.repeated_passages: "doc_id bigint, n_words bigint, n_removed_words bigint",
    queries.language_labels: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.huffman_token_files: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.embedding_components: "vec_id bigint, n_links bigint, component_id bigint, "
    "kept boolean",
    queries.benchmark_overlap: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, "
    "items_sha256 string, contaminated boolean",
    queries.byte_bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, "
    "decoded_sha256 string",
}


@pytest.fixture(scope="module")
def answers(spark, sample_dir):
    """Map each query to its result DataFrame and its rows sorted by ID.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """

    def run_query(query):
        result_df = query(spark, sample_dir)
        return result_df, sorted(result_df.collect())

    with ThreadPoolExecutor(max_workers=5) as pool:
        return dict(zip(EXPECTED_SCHEMAS, pool.map(run_query, EXPECTED_SCHEMAS)))


@pytest.fixture(scope="module")
def documents(sample_dir):
    """Return the sample documents joined with their labels and sorted by ID."""
    docs = pq.read_table(Path(sample_dir, "documents.parquet"))
    labels = pq.read_table(Path(sample_dir, "labels.parquet"))
    return docs.join(labels, "doc_id").sort_by("doc_id").to_pylist()


@pytest.fixture
def beside_documents(answers, documents):
    return lambda query: list(zip(answers[query][1], documents, strict=True))


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_schema_and_physical_plan(answers, query):
    result_df, _ = answers[query]
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
        EXPECTED_SCHEMAS[query]
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    if query in (queries.personal_data_spans, queries.benchmark_overlap):
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


@pytest.mark.parametrize(
    ("query", "fold", "truth", "guess"),
    [
        (queries.quality_scores, queries.QUALITY_FOLD, "quality", "predicted"),
        (queries.toxicity_scores, queries.TOXICITY_FOLD, "toxic", "predicted"),
        (queries.language_labels, queries.LANGUAGE_FOLD, "lang", "lang_pred"),
    ],
)
def test_per_class_recall_on_held_out_rows(beside_documents, query, fold, truth, guess):
    hits_by_class = {}
    for row, doc in beside_documents(query):
        assert row.held_out == (
            zlib.crc32(b"%d" % doc["doc_id"]) % fold.folds == fold.remainder
        )
        assert 0 <= row.score <= 1
        if row.held_out and doc[truth] is not None:
            hits_by_class.setdefault(doc[truth], []).append(row[guess] == doc[truth])
    assert len(hits_by_class) >= 2
    assert min(map(statistics.fmean, hits_by_class.values())) >= 0.93


def test_training_labels_exclude_held_out_fold(spark, sample_dir):
    labels_df = queries.load_training_labels(
        spark, sample_dir, "toxic", queries.Fold(5, 0)
    )
    folds = {
        zlib.crc32(b"%d" % doc_id) % 5 for doc_id in collect_column(labels_df, "doc_id")
    }
    assert folds == {1, 2, 3, 4}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.embedding_components, queries_sql.EMBEDDING_COMPONENTS),
    ],
    ids=["benchmark", "embeddings"],
)
def test_query_matches_reference_sql(answers, sample_dir, query, statement):
    assert_same_rows(
        answers[query][1], connect_duckdb(sample_dir).sql(statement).fetchall()
    )


def test_duplicates_share_component_and_repeated_text_is_removed(beside_documents):
    components, seen = {}, set()
    for row, doc in beside_documents(queries.simhash_components):
        assert re.fullmatch("[0-9a-f]{16}", row.fingerprint)
        assert components.setdefault(doc["text"], row.component_id) == row.component_id
        assert row.component_id <= row.doc_id
    for row, doc in beside_documents(queries.repeated_passages):
        assert row.repeats == (row.text != doc["text"])
        if doc["text"] in seen and row.n_words >= 50:
            assert row.n_removed_words == row.n_words
        seen.add(doc["text"])


def test_pii_is_counted_listed_and_redacted(beside_documents):
    for row, doc in beside_documents(queries.personal_data_spans):
        entities = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ]
        assert len(entities) == row.n_email + row.n_ip + row.n_card + row.n_phone
        assert row.base_sha256 == _sha256(",".join(entities))
        assert (row.n_email, row.text.count("@")) == (doc["text"].count("@"), 0)


def test_token_digests(beside_documents, documents):
    tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    )
    encoded_docs = [
        [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2]
        for doc in documents
    ]
    assert [row[1:] for row, _ in beside_documents(queries.huffman_token_files)] == [
        (start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for start, token_ids in zip(
            accumulate(map(len, encoded_docs), initial=0), encoded_docs
        )
    ]
    for row, doc in beside_documents(queries.byte_bpe_round_trip):
        assert (row.decoded_sha256, row.n_chars) == (
            _sha256(doc["text"]),
            len(doc["text"]),
        )


def test_cli_persists_token_files(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    index_dir = str(tmp_path / "index")
    tokens_dir = str(tmp_path / "tokens")
    command_line.main(
        [
            "huffman_token_files",
            "--data",
            tiny_dir,
            "--out",
            index_dir,
            "--files",
            tokens_dir,
        ]
    )
    starts = collect_column(read_token_files(spark, tokens_dir), "start")
    assert starts == collect_column(spark.read.parquet(index_dir), "start") != []
