"""End-to-end tests for the corpus pipeline. All toxic content and PII are synthetic."""

import hashlib

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows, collect_rows


def _write_data_dir(table, data_dir, docs=(), labels=(), benchmark_items=()):
    table(docs, folder=data_dir / "documents.parquet")
    table(labels, "doc_id bigint, toxic int", data_dir / "labels.parquet")
    table(
        benchmark_items, "item_id bigint, text string", data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_applies_every_stage_and_preserves_columns(spark, table, tmp_path, monkeypatch):
    clean = [(i, generate_prose(i, 60)) for i in range(100)]
    toxic = [
        (i, f"{generate_prose(i, 40)} stupid idiot, you moron") for i in range(100, 120)
    ]
    duplicates = [(i + 200, text.upper()) for i, text in clean[:10]]
    benchmark_item = generate_prose("item", 15)
    others = [
        (300, f"{generate_prose(300, 30)} {benchmark_item}"),
        (301, "write to ann@mail.example today"),
    ]
    docs = [*clean, *toxic, *duplicates, *others, *make_edge_case_rows()]
    labels = [(i, int(i >= 100)) for i in range(0, 120, 2)]

    stage_dfs = []
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_dfs.append(materialize(df)) or stage_dfs[-1],
    )
    tokens_df = corpus_pipeline.run(
        spark, _write_data_dir(table, tmp_path, docs, labels, [(1, benchmark_item)])
    )

    # Deduplication keeps only the first null or blank text and one copy of the duplicated row.
    edge_cases = {
        row
        for row in make_edge_case_rows()
        if row[0] == 9_000 or (row[1] or "").strip()
    }
    expected = [*clean, (301, "write to [EMAIL] today"), *edge_cases]
    assert_same_rows(
        tokens_df.select("doc_id", "decoded_sha256").collect(),
        [
            (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
            for doc_id, text in expected
        ],
    )
    assert [df.columns for df in stage_dfs] == [
        ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    ] * 4
    expected_counts = [
        len(docs) - len(toxic),
        len(expected) + 1,
        len(expected),
        len(expected),
    ]
    assert [df.count() for df in stage_dfs] == expected_counts


def test_empty_tables_produce_no_tokens(spark, table, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, _write_data_dir(table, tmp_path))) == []
    )
