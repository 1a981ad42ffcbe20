"""Test storage paths, the threat store, the run ledger, text files and topics."""

import json
import os
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from iocflow.schema import HISTORY_SCHEMA, RUN_SUMMARY_SCHEMA, UNIFIED_SCHEMA
from iocflow.sources.files import (
    FixedPathTable,
    StoragePath,
    VersionedPath,
    create_small_df,
)
from iocflow.sources.scratch import materialize, get_shared_dir
from iocflow.sources.tables import read_records
from iocflow.sources.text_files import read_log, write_text
from iocflow.sources.topics import KafkaBroker
from tests.support import (
    NOON,
    collect_column,
    to_local_path,
    make_unwritable,
    collect_rows,
    read_part_files,
    threat,
)

FIRST_SAVE_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)
SECOND_SAVE_TIME = FIRST_SAVE_TIME + timedelta(days=1)


@pytest.fixture
def batch(spark):
    return lambda *values: create_small_df(
        spark, UNIFIED_SCHEMA, [threat(value) for value in values]
    )


def test_write_once_is_atomic_and_idempotent(spark, workspace):
    table = workspace.table("numbers")

    def write_and_fail(path):
        spark.range(3).write.parquet(path)
        raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        table.write_once(write_and_fail)
    assert list(to_local_path(table).parent.iterdir()) == []
    table.write_once(spark.range(1).write.parquet)
    table.write_once(spark.range(9).write.parquet)
    assert collect_rows(table.read_parquet({"id": "bigint"})) == [(0,)]


def test_version_is_visible_only_after_commit(spark, workspace):
    table = VersionedPath(workspace.table("numbers"))
    with table.replacing() as version:
        spark.range(1).write.parquet(version.path)
    first_version_df = table.read_parquet({"id": "bigint"})
    with pytest.raises(OSError), table.replacing() as version:
        spark.range(2).write.parquet(version.path)
        raise OSError("stopped")
    assert read_records(spark, table.folder.path).count() == 1
    with table.replacing() as version:
        spark.range(3).write.parquet(version.path)
    assert (
        first_version_df.count(),
        read_records(spark, table.folder.path).count(),
    ) == (1, 3)


@pytest.mark.parametrize(("renames", "rows_in_force"), [(0, 1), (1, 1), (2, 2)])
def test_interrupted_swap_leaves_a_complete_table(
    spark, workspace, monkeypatch, renames, rows_in_force
):
    table = FixedPathTable(workspace.table("numbers"))
    original_adopt = StoragePath.adopt
    completed = []

    def replace_table(row_count):
        with table.replacing() as staging_dir:
            spark.range(row_count).write.parquet(staging_dir.path)

    def adopt_or_fail(folder, staged):
        if len(completed) == renames:
            raise OSError("stopped")
        completed.append(original_adopt(folder, staged))

    replace_table(1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoragePath, "adopt", adopt_or_fail)
        replace_table(2)
    assert read_records(spark, table.folder.path).count() == rows_in_force
    assert spark.read.parquet(table.folder.path).count() == rows_in_force
    replace_table(3)
    assert spark.read.parquet(table.folder.path).count() == 3
    superseded_counts = [
        spark.read.parquet(version.path).count() for version in table.superseded()
    ]
    assert superseded_counts == ([1, 2] if renames else [1])


def test_workspace_can_be_moved(spark, workspace, batch, tmp_path):
    workspace.store.save(batch("a"))
    new_root = to_local_path(workspace.root).rename(tmp_path / "moved here")
    assert read_records(spark, str(new_root / "threats" / "latest")).count() == 1


def test_read_records_accepts_json_array(spark, tmp_path):
    records = [threat("a", severity_score=7), threat("b", severity_score=None)]
    (tmp_path / "export.json").write_text(json.dumps(records, indent=2))
    df = read_records(spark, str(tmp_path / "export.json"))
    assert dict(df.dtypes) == UNIFIED_SCHEMA
    assert collect_rows(df, "indicator_value", "severity_score") == [
        ("a", 7.0),
        ("b", None),
    ]


def test_scratch_tables_are_written_to_session_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(str(to_local_path(get_shared_dir(spark))) in path for path in files)


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_save_appends_snapshots_and_history_and_overwrites_latest(workspace, batch):
    store = workspace.store
    first_report = store.save(batch("a", "b"), FIRST_SAVE_TIME)
    store.save(batch("b"), SECOND_SAVE_TIME)
    assert (first_report.total_saved, first_report.run_timestamp) == (
        2,
        "20250401_000000_000000",
    )
    assert '"first_seen":null' in read_part_files(
        StoragePath(workspace.spark, first_report.json_path)
    )
    assert collect_column(
        workspace.spark.read.parquet(store.latest_path), "indicator_value"
    ) == ["b"]
    assert pq.read_table(store.latest_path).column_names == list(UNIFIED_SCHEMA)
    stored_dfs = [store.history(), store.parquet_snapshots(), store.json_snapshots()]
    assert [collect_column(df, "indicator_value") for df in stored_dfs] == [
        ["a", "b", "b"]
    ] * 3
    ids_and_times = collect_rows(store.history(), "row_id", "run_at")
    assert [run_at.day for _, run_at in ids_and_times] == [1, 1, 2]
    assert len(dict(ids_and_times)) == 3


def test_save_is_idempotent(workspace, batch):
    for _ in range(2):
        assert workspace.store.save(batch("a"), FIRST_SAVE_TIME).total_saved == 1
    assert workspace.store.history().count() == 1


def test_empty_batch_writes_nothing(workspace, batch):
    assert workspace.store.save(batch()).total_saved == 0
    assert not workspace.root.exists()


def test_snapshots_and_latest_are_saved_when_history_write_fails(
    workspace, batch, tables
):
    make_unwritable(workspace.root / "threats" / "history")
    assert workspace.store.save(batch("a"), FIRST_SAVE_TIME).history_error
    timestamped_df = tables.add("threats", [threat("b")]).withColumn(
        "stamp", lit("20250402")
    )
    assert workspace.store.save_many(timestamped_df)[0].history_error
    assert collect_column(workspace.store.json_snapshots(), "indicator_value") == [
        "a",
        "b",
    ]
    assert collect_column(workspace.store.latest(), "indicator_value") == ["b"]


def test_save_many_returns_one_report_per_timestamp(spark, workspace, tables):
    df = tables.add("threats", [threat("2"), threat("1"), threat("2")])
    reports = workspace.store.save_many(df.withColumn("stamp", col("indicator_value")))
    assert [(report.run_timestamp, report.total_saved) for report in reports] == [
        ("1", 1),
        ("2", 2),
    ]
    assert [spark.read.parquet(report.parquet_path).count() for report in reports] == [
        1,
        2,
    ]
    assert collect_rows(workspace.store.history(), *HISTORY_SCHEMA) == collect_rows(df)


def test_ledger_numbers_entries_and_retains_last_thirty(spark, workspace):
    ledger = workspace.ledger
    ledger.replace(
        create_small_df(
            spark, RUN_SUMMARY_SCHEMA, [{"entry_no": n} for n in range(1, 41)]
        )
    )
    ledger.record(
        {"errors": [{"source": "otx"}], "firewall": {"by_source": {"nvd": 4}}}
    )
    assert collect_column(ledger.read(), "entry_no") == list(range(12, 42))
    latest_entry = ledger.read().where("entry_no = 41").first()
    assert (latest_entry.errors[0].source, latest_entry.firewall.by_source) == (
        "otx",
        {"nvd": 4},
    )


@pytest.mark.parametrize("damaged", ["_current.json", "*/part-*"])
def test_corrupt_ledger_is_treated_as_empty(workspace, damaged):
    workspace.ledger.record({"status": "lost"})
    for file in to_local_path(workspace.root / "ledger").glob(damaged):
        file.write_text("made-up damage {")
    workspace.ledger.record({"status": "success"})
    assert collect_rows(workspace.ledger.read(), "entry_no", "status") == [
        (1, "success")
    ]


def test_write_text_orders_lines_across_part_files(spark, workspace):
    body_df = (
        spark.range(1000)
        .repartition(7)
        .selectExpr("-id AS sort_key", "string(id) AS line")
    )
    output_path = workspace.table("list.txt")
    write_text(output_path, ["# head", ""], body_df, 1000, ["end"], lines_per_part=90)
    assert len(list(to_local_path(output_path).glob("part-*"))) == 12
    assert read_part_files(output_path).splitlines() == [
        "# head",
        "",
        *map(str, range(999, -1, -1)),
        "end",
    ]


def test_log_lines_are_numbered_across_splits_and_files(workspace, configure):
    configure("spark.sql.files.maxPartitionBytes", "500")
    lines = [f"line {n}" for n in range(400)]
    log_dir = to_local_path(workspace.alert_log.create())
    (log_dir / "a.json").write_text("\n".join(lines[:390]))
    (log_dir / "b.json").write_text("\n".join(lines[390:]))
    assert collect_rows(read_log(workspace.alert_log)) == list(
        enumerate(lines, start=1)
    )
    assert collect_rows(read_log(workspace.alert_log, last=12)) == list(
        enumerate(lines[-12:], start=1)
    )


def test_log_tail_reads_only_newest_files(workspace):
    log_dir = to_local_path((workspace.logs / "odd name").create())
    for i in range(40):
        file = log_dir / f"{i * 7 % 40} [x].json"
        file.write_text(f"{i}a\n{i}b\n")
        os.utime(file, (i, i))
    tail_df = read_log(StoragePath(workspace.spark, str(log_dir)), last=5)
    assert collect_rows(tail_df) == list(
        enumerate(["37b", "38a", "38b", "39a", "39b"], start=1)
    )
    assert len(tail_df.inputFiles()) == 4


def test_file_based_topics_ignore_replayed_deliveries(spark, workspace):
    rows = [("one", "k", "{}"), ("one", None, "{}"), ("one.more", None, "[]")]
    messages_df = spark.createDataFrame(
        rows, "topic string, message_key string, payload string"
    )
    for delivery_id in ("first", "first", "second"):
        assert workspace.topics.publish(messages_df, delivery_id) == {
            "one": 2,
            "one.more": 1,
        }
    workspace.topics.mark(["one"])()
    workspace.topics.publish(messages_df, "second")
    assert (workspace.root / "topics" / "one").children() == []
    received_df = workspace.topics.read(["one", "unused"])
    assert collect_column(received_df, "message_key") == ["k", "k", None, None]
    assert len(set(collect_column(received_df, "message_id"))) == 4


def test_messages_round_trip_through_kafka_connector_schema(spark):
    message = ("one", "k\xe9y", '{"a": "\xe9"}')
    outgoing_df = spark.createDataFrame(
        [message], "topic string, message_key string, payload string"
    )
    kafka_source_df = KafkaBroker.to_kafka(outgoing_df).selectExpr(
        "topic",
        "binary(key) AS key",
        "binary(value) AS value",
        "3 AS partition",
        "12L AS offset",
        "TIMESTAMP '2025-04-01 12:00:00Z' AS timestamp",
    )
    received_df = KafkaBroker.from_kafka(kafka_source_df)
    assert collect_rows(received_df, "topic", "message_key", "payload", "sent_at") == [
        (*message, NOON)
    ]
