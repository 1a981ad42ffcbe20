"""Test streaming across micro-batches, restarts and replays. Corrupt input is synthetic."""

import json
import re
import threading
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from shutil import copyfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from iocflow.model.scoring import score
from iocflow.settings import MAX_BYTES_PER_TRIGGER
from iocflow.sources.store import ThreatStore
from iocflow.sources.tables import read_table, stream_table
from iocflow.sources.topics import NORMALIZED_TOPIC
from iocflow.streaming.dedup import make_deduplicating_handler
from iocflow.streaming.feed_streams import FeedStreams, count_stored_and_alerted
from iocflow.streaming.flusher import Flusher, parse_flush_number
from iocflow.streaming.merged_table import UpsertTable
from tests.support import (
    NOON,
    make_abuse_response,
    collect_column,
    make_cve_response,
    delete_last_commit,
    get_physical_plan,
    collect_rows,
    threat,
)

HOUR = timedelta(hours=1)
SHORT_INTERVAL = timedelta(milliseconds=100)


def _copy_files_sequentially(source_dir, tables, table_name):
    """Copy a table's files into the test directory, yielding after each file."""
    target_dir = Path(tables.path, f"{table_name}.parquet")
    target_dir.mkdir()
    for file in sorted(Path(source_dir, target_dir.name).iterdir()):
        yield copyfile(file, target_dir / file.name)


def _wait_for(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.mark.parametrize("broadcast_bytes", ["1", "1000000"])
def test_dedup_shuffles_full_rows_only_for_duplicate_ids(
    spark, workspace, configure, monkeypatch, broadcast_bytes
):
    configure("spark.iocflow.join.broadcastBytes", broadcast_bytes)
    id_col = explode(lit([*range(100), 7, 7, 8, None, None])).alias("message_id")
    batch_df = spark.range(1).select(id_col, lit(NOON).alias("sent_at"))
    batch_df = batch_df.withColumn("content", 2 * col("message_id"))
    output_rows = []
    dedup_input_counts = []
    drop_duplicates = type(batch_df).dropDuplicates

    def spy_drop_duplicates(df, keys):
        dedup_input_counts.append(df.count())
        return drop_duplicates(df, keys)

    def capture_batch(df, _):
        assert df.columns == batch_df.columns
        output_rows.extend(collect_rows(df, "message_id", "content"))

    monkeypatch.setattr(type(batch_df), "dropDuplicates", spy_drop_duplicates)
    make_deduplicating_handler(capture_batch, workspace.seen_messages("test"))(
        batch_df, "first"
    )
    assert output_rows == [*((i, 2 * i) for i in range(100)), (None, None)]
    assert dedup_input_counts == [7]


def test_late_duplicate_lookup_reads_only_its_date_partition(spark, workspace):
    output_ids, partitions_read = [], []

    def capture_batch(batch_df, _):
        assert "Arrow" not in get_physical_plan(batch_df)
        output_ids.append(collect_column(batch_df, "message_id"))
        partitions_read.append(
            set(re.findall(r"day=([0-9-]+)", " ".join(batch_df.inputFiles())))
        )

    def process_batch(batch_name, *ids):
        sent_at_expr = (
            f"TIMESTAMP_NTZ '{NOON}' + make_dt_interval(message_id DIV 10) AS sent_at"
        )
        batch_df = spark.range(1).select(explode(lit(list(ids))).alias("message_id"))
        make_deduplicating_handler(capture_batch, workspace.seen_messages("test"))(
            batch_df.selectExpr("*", sent_at_expr), batch_name
        )

    process_batch("first", 1, 1, 2, 10, 20)
    process_batch("second", 90)
    for _ in range(2):
        process_batch("replayed", 2, 3, 91)
    assert output_ids == [[1, 2, 10, 20], [90], [3, 91], [3, 91]]
    assert partitions_read == [set(), set(), *[{"2025-04-01", "2025-04-10"}] * 2]


def test_upsert_table_compacts_parts(spark, tables, workspace, configure):
    configure(MAX_BYTES_PER_TRIGGER.name, "1")
    for i in range(7):
        tables.add("threats", [threat("all", run_id=i), threat(str(i % 2), run_id=1)])
    table = UpsertTable(
        workspace.table("sums"),
        lambda df: df.groupBy("indicator_value").agg(F.sum("run_id").alias("run_id")),
        fan_in=2,
    )
    changes_df = stream_table(spark, tables.path, "threats").select(
        "indicator_value", "run_id"
    )
    table.fed_by(changes_df, workspace.position("sums")).drain()
    assert collect_rows(table.read()) == [("0", 4), ("1", 3), ("all", 21)]
    active_parts = {Path(file).parent.name for file in table.read().inputFiles()}
    obsolete_parts = {part.name for part in table.merged_away()}
    assert (len(active_parts), len(obsolete_parts), active_parts & obsolete_parts) == (
        3,
        8,
        set(),
    )


@pytest.fixture
def flusher(workspace):
    return Flusher(workspace.store, workspace.position("flusher"), size=4)


@pytest.fixture
def deliver(spark, tables, flusher):
    """Return a function that appends records to the source table and runs the flusher on them."""

    def append_and_drain(count):
        tables.add("threats", [threat("x")] * count)
        flusher.fed_by(stream_table(spark, tables.path, "threats")).drain()

    return append_and_drain


def _get_flush_sizes(workspace):
    flush_numbers_df = workspace.store.history().select(
        parse_flush_number("stamp").alias("flush_no")
    )
    return dict(Counter(collect_column(flush_numbers_df, "flush_no")))


def test_records_stay_buffered_until_flush_threshold_across_crashes(
    workspace, flusher, deliver
):
    for count in (1, 2, 0, 2, 9, 3):
        deliver(count)
        delete_last_commit(workspace.position("flusher") / "query")
    assert _get_flush_sizes(workspace) == {1: 5, 2: 9}
    for _ in range(2):
        flusher.flush_remainder()
    assert _get_flush_sizes(workspace) == {1: 5, 2: 9, 3: 3}
    assert (
        workspace.store.latest().count(),
        workspace.store.json_snapshots().count(),
    ) == (3, 17)


@pytest.mark.parametrize("in_a_batch", [True, False])
def test_interrupted_flush_completes_on_restart(
    workspace, flusher, deliver, monkeypatch, in_a_batch
):
    def fail_write(*_):
        raise OSError("stopped")

    deliver(3)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(ThreatStore, "append_history", fail_write)
        deliver(2) if in_a_batch else flusher.flush_remainder()
    deliver(4)
    assert _get_flush_sizes(workspace) == {1: 5 if in_a_batch else 3, 2: 4}
    assert (
        workspace.store.parquet_snapshots().count() == workspace.store.history().count()
    )


def test_continuous_mode_retries_failed_feed_and_resumes_after_shutdown(
    spark, tables, workspace
):
    intervals = {"abuseipdb": SHORT_INTERVAL, "nvd": 2 * SHORT_INTERVAL}
    tables.add("abuse_responses", [make_abuse_response([("a", 100)])])
    tables.add("cve_responses", [make_cve_response({"id": "CVE-1"})])
    (file,) = Path(tables.path, "cve_responses.parquet").iterdir()
    original_bytes = file.read_bytes()
    file.write_bytes(bytes(len(original_bytes)))

    streams = FeedStreams(tables.path, workspace, intervals)
    stop_event = threading.Event()
    streams.start(intervals, SHORT_INTERVAL)
    with ThreadPoolExecutor() as pool:
        supervisor_future = pool.submit(streams.supervise, stop_event)
        try:
            _wait_for(lambda: "nvd" in streams.errors)
            file.write_bytes(original_bytes)
            _wait_for(lambda: workspace.topics.read([NORMALIZED_TOPIC]).count() == 2)
            streams.tidy()
            assert (workspace.root / "topics" / NORMALIZED_TOPIC).children() == []
        finally:
            stop_event.set()
            supervisor_future.result()
            streams.stop()
    assert spark.streams.active == []

    tables.add("abuse_responses", [make_abuse_response([("a", 95)])])
    FeedStreams(tables.path, workspace, intervals).run_once()
    assert collect_rows(count_stored_and_alerted(workspace)) == [
        ("abuseipdb", "critical", 2, 1, 2),
        ("nvd", "info", 1, 1, 0),
    ]
