"""Tests for batch job outputs, fault tolerance and recovery.

The malformed response bodies and corrupt files are synthetic.
"""

import json
import os
import statistics
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pytest

from iocflow.analytics.dashboard import Filters, Search
from iocflow.analytics.runs import get_latest_runs
from iocflow.clock import utc_now
from iocflow.feeds import PULSES, VERDICTS
from iocflow.jobs import quarantine, scheduled
from iocflow.jobs.archive import archive_history, read_archive
from iocflow.jobs.batch import run_batch
from iocflow.jobs.current_state import CurrentState
from iocflow.jobs.dashboard import refresh_dashboard
from iocflow.jobs.landing import land_files
from iocflow.schema import HISTORY_SCHEMA, RECORD_SCHEMA, RECORD_KEY_COLUMNS
from iocflow.sources.files import StoragePath, VersionedPath, create_small_df
from iocflow.sources.store import ThreatStore
from iocflow.sources.tables import read_table
from tests.support import (
    NOON,
    make_abuse_response,
    assert_same_rows,
    collect_column,
    make_cve_response,
    to_local_path,
    make_unwritable,
    response,
    collect_rows,
    read_part_files,
    threat,
)


@pytest.fixture
def landing(tables):
    reports = make_abuse_response(
        [("240.0.0.1", 20), ("240.0.0.2", 100), ("240.0.0.3", 50)]
    )
    tables.add("abuse_responses", [reports, response(None, http_status=429)])
    return tables


def _get_failed_stages(summary):
    return [error["source"] for error in summary["errors"]]


def test_land_files_loads_responses_once_per_run_oldest_first(spark, tables, tmp_path):
    input_dir = StoragePath(spark, str(tmp_path / "saved")).create()
    bodies = {
        "b.json": '{\n "data": {"id": "\xe9.example", "type": "domain"}\n}',
        "a.json": "<p>",
    }
    for mtime, (name, body) in enumerate(bodies.items()):
        (to_local_path(input_dir) / name).write_bytes(body.encode())
        os.utime(to_local_path(input_dir) / name, (mtime, mtime))

    assert [
        land_files(PULSES, input_dir, tables.path, run_id) for run_id in (7, 7, 8)
    ] == [2, 0, 2]
    pages = read_table(spark, tables.path, "pulse_responses")
    page_keys = collect_rows(pages, "response_id", "run_id", "page_no")
    assert page_keys == [(1, 7, 1), (2, 7, 2), (3, 8, 1), (4, 8, 2)]
    land_files(VERDICTS, input_dir, tables.path, 7)
    assert collect_rows(read_table(spark, tables.path, "verdict_responses")) == [
        (1, 7, datetime(1970, 1, 1), "\xe9.example", "domain", 200, bodies["b.json"]),
        (2, 7, datetime(1970, 1, 1, second=1), "", "unknown", 200, "<p>"),
    ]


def test_batch_run_tolerates_missing_and_corrupt_feeds(landing, workspace):
    landing.damage("cve_responses")
    landing.add("verdict_responses", [response(None, http_status=404)])
    summary = run_batch(landing.path, workspace).summary
    assert _get_failed_stages(summary) == ["abuseipdb", "otx", "nvd"]
    assert summary["errors"][0]["message"] == "rate_limited in 1 of 2 responses"

    snapshot = read_part_files(
        StoragePath(workspace.spark, summary["files"]["json_path"])
    )
    records = list(map(json.loads, snapshot.splitlines()))
    assert [record["severity_score"] for record in records] == [10, 5, 2]
    (timestamp,) = {record["pipeline_timestamp"] for record in records}
    assert utc_now() - datetime.fromisoformat(timestamp) < timedelta(minutes=5)
    assert workspace.store.history().count() == 3

    (entry,) = workspace.ledger.read().collect()
    assert (entry.status, entry.stats.total_records, entry.stats.avg_score) == (
        "success",
        3,
        5.67,
    )
    assert (entry.ml, entry.firewall, workspace.firewall.current()) == (
        None,
        None,
        None,
    )


def test_empty_run_preserves_latest_table(landing, workspace):
    landing.add("cve_responses", [make_cve_response()])
    for source in ("abuseipdb", "nvd"):
        run_batch(landing.path, workspace, [source], use_model=False)
    assert workspace.store.latest().count() == 3
    assert collect_rows(
        workspace.ledger.read(), "sources_run", "files.total_saved"
    ) == [
        (["abuseipdb"], 3),
        (["nvd"], None),
    ]


def test_write_failure_fails_run(landing, workspace):
    make_unwritable(workspace.root / "threats" / "snapshots")
    with pytest.raises(Exception, match="snapshots"):
        run_batch(landing.path, workspace, ["abuseipdb"])
    assert collect_column(workspace.ledger.read(), "status") == ["failed"]


def test_canonical_types_maps_verdict_ip_address_to_ip(tables, workspace):
    verdict_response = response(
        {"data": {"id": "240.0.0.1"}}, indicator_type="ip_address"
    )
    tables.add("verdict_responses", [verdict_response])
    run_batch(
        tables.path, workspace, ["virustotal"], use_model=False, canonical_types=True
    )
    assert collect_column(workspace.store.latest(), "indicator_type") == ["ip"]


def test_catch_up_resumes_without_losing_or_duplicating_runs(
    tables, workspace, monkeypatch
):
    def add_abuse_response(run_id, *addresses, **columns):
        reports = [(address, 90) for address in addresses]
        tables.add(
            "abuse_responses", [make_abuse_response(reports, run_id=run_id, **columns)]
        )

    def fail_write(*_):
        raise OSError("stopped")

    add_abuse_response(2, "a", "b", "a")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ThreatStore, "replace_latest", fail_write)
        scheduled.catch_up(tables.path, workspace)
    add_abuse_response(3, "a")
    add_abuse_response(4, "c", http_status=503)
    assert scheduled.catch_up(tables.path, workspace).runs == 3
    add_abuse_response(1, "late")
    assert scheduled.catch_up(tables.path, workspace).runs == 1

    history_rows = collect_rows(workspace.store.history(), "run_id", "indicator_value")
    assert history_rows == [(1, "late"), (2, "a"), (2, "b"), (3, "a")]
    assert len(set(collect_column(workspace.store.history(), "row_id"))) == 4
    for snapshots in (
        workspace.store.parquet_snapshots(),
        workspace.store.json_snapshots(),
    ):
        assert snapshots.count() == 4
    assert collect_column(workspace.store.latest(), "indicator_value") == ["a"]
    summaries = collect_rows(
        scheduled.read_finished_runs(workspace), "run_id", "total_records", "errors"
    )
    assert summaries == [
        (1, 1, []),
        (2, 2, []),
        (3, 1, []),
        (4, 0, [("abuseipdb", "http_error")]),
    ]


def test_catch_up_backfills_recovered_feed_and_late_response(tables, workspace):
    tables.add("abuse_responses", [make_abuse_response([("a", 90), ("b", 10)])])
    tables.add("cve_responses", [make_cve_response({"id": "CVE-1"})])
    tables.damage("cve_responses")
    report = scheduled.catch_up(tables.path, workspace)
    assert (report.runs, list(report.unreadable)) == (1, ["nvd"])
    entries = collect_rows(
        workspace.ledger.read(), "stats.total_records", "errors.source"
    )
    assert entries == [(2, ["nvd"])]

    Path(tables.path, "cve_responses.parquet", "damaged.parquet").unlink()
    tables.add("abuse_responses", [make_abuse_response([("b", 100), ("c", 100)])])
    assert scheduled.catch_up(tables.path, workspace) == scheduled.CatchUpReport(runs=1)
    expected = [("CVE-1", "info"), ("a", "critical"), ("b", "low"), ("c", "critical")]
    for stored_df in (workspace.store.history(), workspace.store.latest()):
        assert collect_rows(stored_df, "indicator_value", "severity") == expected
    summaries = collect_rows(
        scheduled.read_finished_runs(workspace),
        "sources_run",
        "total_records",
        "errors",
    )
    assert summaries == [(["abuseipdb", "nvd"], 4, [])]
    assert collect_column(workspace.ledger.read(), "stats.by_source") == [
        [("abuseipdb", 3), ("nvd", 1)]
    ]
    assert collect_column(get_latest_runs(workspace.ledger.read()), "status") == [
        "success"
    ]


def test_merge_is_idempotent_and_atomic(spark, workspace):
    state = CurrentState(workspace.table("state"))
    state.start_from(
        create_small_df(
            spark, RECORD_SCHEMA, [threat("a", "low"), threat("b", "low", tags="x")]
        )
    )
    updates_df = create_small_df(spark, RECORD_SCHEMA, [threat("b"), threat("c")])
    expected = [
        ("otx", "a", "low", None),
        ("otx", "b", "high", None),
        ("otx", "c", "high", None),
    ]
    for _ in range(2):
        state.merge(updates_df)
        assert (
            collect_rows(state.records(), *RECORD_KEY_COLUMNS, "severity", "tags")
            == expected
        )
    with pytest.raises(Exception, match="stopped"):
        state.merge(
            updates_df.selectExpr(
                "* EXCEPT (tags)", "string(raise_error('stopped')) AS tags"
            )
        )
    assert (
        collect_rows(state.records(), *RECORD_KEY_COLUMNS, "severity", "tags")
        == expected
    )


def test_archive_keeps_first_duplicate_and_partitions_by_date(tables, workspace):
    null_nan_row = threat(None, severity_score=float("nan"))
    history = tables.add(
        "threats",
        [null_nan_row, threat("a", run_at=NOON + timedelta(days=1)), null_nan_row],
    )
    assert archive_history(history, workspace.archive) == [
        date(2025, 4, 1),
        date(2025, 4, 2),
    ]
    archived = read_archive(workspace.archive)
    assert_same_rows(
        archived.select(*HISTORY_SCHEMA).collect(),
        history.where("row_id < 3").collect(),
    )
    assert collect_rows(archived, "row_id", "copies") == [(1, 2), (2, 1)]

    second_day_files = {
        file for file in archived.inputFiles() if "run_date=2025-04-02" in file
    }
    assert archive_history(history, workspace.archive) == []
    assert archive_history(
        tables.add("threats", [null_nan_row]), workspace.archive
    ) == [date(2025, 4, 1)]
    rewritten = read_archive(workspace.archive)
    assert collect_rows(rewritten, "row_id", "copies") == [(1, 3), (2, 1)]
    assert (
        set(archived.inputFiles()) & set(rewritten.inputFiles())
        == second_day_files
        != set()
    )


def test_quarantine_stores_response_bodies_and_failure_counts(landing, workspace):
    landing.add("cve_responses", [response("<html>"), response("{}")])
    quarantined_df = quarantine.quarantine_responses(landing.path, workspace)
    assert collect_rows(quarantined_df, "source", "body") == [
        ("abuseipdb", None),
        ("nvd", "<html>"),
    ]
    output_dir = VersionedPath(workspace.table("quarantined_responses")).current()
    assert output_dir.read_note(quarantine.COUNTS_FILE) == [
        {"source": "abuseipdb", "reason": "rate_limited", "count": 1},
        {"source": "nvd", "reason": "bad_body", "count": 1},
    ]


def test_dashboard_refresh_applies_filters_and_writes_all_tables(
    spark, tables, workspace
):
    rows = [threat(value, indicator_type="domain") for value in ("a.example", "b.test")]
    refresh_dashboard(
        tables.add("threats", [*rows, threat("c.example"), threat("d.example", "low")]),
        tables.add("alert_lines", [{"line_text": "{}"}]),
        tables.add("run_summaries"),
        workspace.dashboard,
        Filters(severities=["high"]),
        Search("EXAMPLE$", "domain"),
    )

    def read_output(name):
        return spark.read.parquet((workspace.dashboard.current() / name).path)

    assert collect_rows(read_output("kpis"), "total_threats", "filtered_delta") == [
        (3, -1)
    ]
    assert collect_rows(read_output("chart_source"), "label", "records") == [("otx", 3)]
    assert collect_rows(read_output("matches"), "indicator_value", "total_matches") == [
        ("a.example", 1)
    ]
    assert [
        read_output(name).count() for name in ("alerts", "runs", "chart_country")
    ] == [1, 0, 0]
