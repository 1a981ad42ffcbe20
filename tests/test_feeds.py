"""Tests for feed flattening and normalization, using synthetic responses and messages."""

import json
import random
import re
from datetime import timedelta

import pytest

from iocflow.analytics import feed_reports
from iocflow.feeds import (
    ABUSE,
    CVES,
    FEEDS,
    PULSES,
    VERDICTS,
    select_feeds,
    messages,
    unify,
)
from iocflow.plans import feeds as queries
from iocflow.schema import RECORD_SCHEMA, SOURCES
from iocflow.sources.tables import read_table
from tests.support import (
    NOON,
    make_abuse_response,
    assert_same_rows,
    collect_column,
    make_cve_response,
    message,
    get_physical_plan,
    response,
    collect_rows,
)


def _normalize_payloads(tables, source, payloads, *columns):
    raw_messages = tables.add(
        "raw_messages", [message(source, payload) for payload in payloads]
    )
    records = messages.normalize_messages(raw_messages, "message_id")
    return [
        row[1:]
        for row in collect_rows(records, "message_id", *(columns or RECORD_SCHEMA))
    ]


def _make_pulse_page(run_id, page_no, pulses=1, more="more", **columns):
    pulse = {
        "id": "p",
        "indicators": [{"type": "URL"}, {"type": "email"}, {"type": "IPv4"}],
    }
    body = {"results": [pulse] * pulses, "next": more}
    return response(body, run_id=run_id, page_no=page_no, **columns)


def test_select_feeds_filters_by_name_in_default_order():
    assert tuple(feed.name for feed in select_feeds()) == SOURCES
    assert select_feeds(["nvd", "abuseipdb", "nvd"]) == (ABUSE, CVES)
    with pytest.raises(ValueError, match="sandbox"):
        select_feeds(["nvd", "sandbox"])


def test_normalizes_all_abuse_record_fields(tables):
    payload = {
        "ip_address": " 10.0.0.1",
        "confidence_score": "89.996",
        "total_reports": 3,
    }
    assert _normalize_payloads(tables, "abuseipdb", [payload]) == [
        (
            *(
                "abuse_ 10.0.0.1",
                "abuseipdb",
                "ip",
                " 10.0.0.1",
                "suspicious",
                "critical",
                9.0,
            ),
            *("", "malicious-ip", "Reported 3 times. ISP: N/A", None, ""),
        )
    ]


def test_invalid_confidence_scores_zero_and_high_confidence_is_not_clamped(tables):
    payloads = [
        {"confidence_score": value}
        for value in ("n/a", float("nan"), None, "1e999", 130)
    ]
    scores = _normalize_payloads(
        tables, "abuseipdb", payloads, "severity_score", "severity"
    )
    assert scores == [(0.0, "info")] * 4 + [(13.0, "critical")]


def test_highest_priority_keyword_determines_threat_type(tables):
    expected = {
        "APT, Phishing, MALWARE": "malware",
        "botnet, spearphish": "phishing",
        "ransomware, botnet": "botnet",
        "apt, ransomware": "malware",
        "adapter": "apt",
        None: "suspicious",
    }
    actual = _normalize_payloads(
        tables, "otx", [{"tags": tags} for tags in expected], "threat_type"
    )
    assert actual == list(zip(expected.values()))


def test_pulse_record_id_truncates_indicator_to_twenty_code_points(tables):
    emoji = "\N{GRINNING FACE}"
    payload = {"indicator": emoji * 25, "pulse_id": "p1", "indicator_type": "Domain"}
    actual = _normalize_payloads(
        tables, "otx", [payload], "record_id", "indicator_type"
    )
    assert actual == [("otx_p1_" + emoji * 20, "unknown")]


def test_verdict_scores_round_half_to_even(tables):
    counts = [(1, 15), (3, 13), (1, 399), (6, "0"), (5, 0), (0, 0), (4, -9)]
    payloads = [
        {"malicious_count": malicious, "harmless_count": harmless}
        for malicious, harmless in counts
    ]
    actual = _normalize_payloads(
        tables, "virustotal", payloads, "severity_score", "threat_type"
    )
    scores, threat_types = zip(*actual, strict=True)
    assert scores == (0.62, 1.88, 0.02, 10.0, 10.0, 0.0, 0.0)
    assert threat_types[3:5] == ("malware", "suspicious")


def test_cve_severity_label_takes_precedence_over_score(tables):
    expected = {
        "low": "low",
        "NONE": "info",
        None: "info",
        "": "critical",
        " LOW": "critical",
    }
    payloads = [{"cvss_score": 9.8, "cvss_severity": label} for label in expected]
    assert _normalize_payloads(tables, "nvd", payloads, "severity") == list(
        zip(expected.values())
    )


def test_decode_accepts_message_or_reports_first_rejection_reason(tables):
    # The malformed payloads are synthetic.
    raw_messages = tables.add(
        "raw_messages",
        [
            message("nvd.retry", "{"),
            message("nvd", '{"cve_id": "a"}{"cve_id": "b"}'),
            message("otx", None),
            message("virustotal", {"undetected_count": "many"}),
            message("virustotal", {"undetected_count": "12", "surprise": []}),
        ],
    )
    reasons = collect_rows(messages.decode(raw_messages), "message_id", "reason")
    expected = ["unknown_topic", "bad_payload", "bad_payload", "bad_count", None]
    assert reasons == list(enumerate(expected, start=1))


def test_pulse_positions_count_skipped_entries(tables):
    pulse = {
        "tags": ["a", None, "", "a"],
        "indicators": [{"type": "email"}, None, {"type": "URL", "indicator": "u"}],
    }
    responses = tables.add(
        "pulse_responses", [response({"results": [{}, None, pulse]})]
    )
    assert collect_rows(PULSES.extract(responses)) == [
        (1, 3, 3, "u", "URL", "unknown", "", "a, , a", "", "")
    ]


def test_verdict_requires_non_empty_data_object(tables):
    bodies = [
        {},
        {"data": None},
        {"data": {}},
        {"data": {"type": "x"}},
        {"data": {"id": None}},
    ]
    request = {"indicator": "a.example", "indicator_type": "domain"}
    responses = tables.add(
        "verdict_responses", [response(body, **request) for body in bodies]
    )
    actual = collect_rows(
        VERDICTS.extract(responses), "response_id", "indicator", "malicious_count"
    )
    assert actual == [(4, "", 0), (5, "", 0)]


def test_cve_extraction_keeps_one_metric_all_weaknesses_and_three_products(tables):
    matches = [{"vulnerable": n != 1, "criteria": f"cpe{n}"} for n in range(6)]
    cve = {
        "descriptions": [
            {"lang": "es", "value": "no"},
            {"lang": "en", "value": "e" * 400},
        ],
        "metrics": {
            "cvssMetricV31": [],
            "cvssMetricV30": [
                {"baseSeverity": "", "cvssData": {"baseSeverity": "LOW"}}
            ],
            "cvssMetricV2": [{"baseSeverity": "HIGH", "cvssData": {"baseScore": 10}}],
        },
        "weaknesses": [{"description": [{"value": "CWE-287"}]}, {}] * 2,
        "configurations": [{}, {"nodes": [{}, {"cpeMatch": matches}]}],
    }
    responses = tables.add("cve_responses", [make_cve_response(cve, None)])
    assert [row[6:] for row in collect_rows(CVES.extract(responses))] == [
        ("e" * 300, None, "LOW", "CWE-287, CWE-287", "cpe0 | cpe2 | cpe3"),
        ("No description available", None, None, "", ""),
    ]


def test_type_mismatch_does_not_affect_other_responses(tables):
    bodies = [{"data": "soon"}, {"data": [{"ipAddress": "a", "totalReports": "many"}]}]
    valid_response = make_abuse_response([("b", 50)])
    responses = tables.add("abuse_responses", [*map(response, bodies), valid_response])
    assert "b" in collect_column(ABUSE.extract(responses), "ip_address")
    assert collect_column(ABUSE.parse(responses), "failure") == [None] * 3


def _corrupt_types(content, rng):
    """Return the JSON content with some values randomly replaced by values of arbitrary types."""
    if rng.random() < 0.1:
        return rng.choice(
            [7, 1.5, 1e99, True, "", "x", [], [1, [2], {}], {}, {"data": [None]}]
        )
    if isinstance(content, dict):
        return {key: _corrupt_types(value, rng) for key, value in content.items()}
    return (
        [_corrupt_types(item, rng) for item in content]
        if isinstance(content, list)
        else content
    )


@pytest.mark.parametrize("feed", FEEDS, ids=SOURCES)
def test_type_mismatches_do_not_fail_response_or_job(spark, tiny_dir, tables, feed):
    valid_df = feed.parse(read_table(spark, tiny_dir, feed.responses_table)).where(
        "failure IS NULL"
    )
    bodies = list(map(json.loads, collect_column(valid_df, "body")))
    rng = random.Random(1)
    corrupted_bodies = [
        _corrupt_types(body, rng) for body in rng.choices(bodies, k=400)
    ]
    responses = [response(body) for body in corrupted_bodies if isinstance(body, dict)]
    ingested = unify.ingest_responses(
        feed, tables.add(feed.responses_table, responses)
    ).collect()
    assert {row.failure for row in ingested} == {None}


@pytest.mark.parametrize("feed", FEEDS, ids=SOURCES)
def test_direct_normalization_matches_message_round_trip(spark, odd_dir, feed):
    flat_df = feed.extract(read_table(spark, odd_dir, feed.responses_table))
    direct_df = feed.unify(flat_df)
    assert dict(direct_df.dtypes) == RECORD_SCHEMA
    assert dict(flat_df.select(*feed.flat_schema).dtypes) == feed.flat_schema
    round_trip_df = messages.normalize_messages(messages.to_messages(feed, flat_df))
    assert_same_rows(round_trip_df.collect(), direct_df.collect())


def test_deduplication_keeps_first_record_and_equal_scores_share_rank(spark, tables):
    tables.add(
        "raw_messages",
        [
            message(
                "abuseipdb", {"ip_address": "x", "confidence_score": 100}, message_id=9
            ),
            message(
                "abuseipdb", {"ip_address": "x", "confidence_score": 0.7}, message_id=2
            ),
            message("nvd", {"cve_id": "x", "cvss_score": 0.07}, message_id=3),
            message("otx", {"indicator": "x"}, message_id=4),
            message("nvd", {}, message_id=5),
        ],
    )
    actual = queries.unify_first_wins(spark, tables.path).collect()
    assert [row.score_rank for row in actual] == [1, 2, 2, 4]
    assert {row.message_id for row in actual} == {2, 3, 4, 5}


def test_ingestion_returns_deduplicated_records_and_failures(tables):
    responses = tables.add(
        "abuse_responses",
        [
            make_abuse_response([("a", 10), ("b", 20), ("a", 30)], response_id=5),
            make_abuse_response([("b", 40)], response_id=4),
            make_abuse_response([("c", 50)], response_id=1, http_status=503),
            response("<html>", response_id=2),
        ],
    )
    ingested = unify.ingest_responses(ABUSE, responses)
    records = unify.select_unified_records(ingested, "copies")
    assert collect_rows(records, "indicator_value", "severity_score", "copies") == [
        ("a", 1.0, 2),
        ("b", 4.0, 2),
    ]
    assert collect_column(ingested, "failure") == ["bad_body", "http_error", None, None]


def test_pagination_ends_at_first_stop_condition(tables):
    pages = [
        *(_make_pulse_page(1, page_no) for page_no in (1, 2, 3, 4)),
        *(
            _make_pulse_page(2, 1, pulses=2, more=""),
            _make_pulse_page(2, 2, http_status=503),
        ),
        *(
            _make_pulse_page(3, 1),
            _make_pulse_page(3, 2, pulses=0),
            _make_pulse_page(3, 2),
            _make_pulse_page(3, 3),
        ),
        *(_make_pulse_page(4, 1), _make_pulse_page(4, 2, http_status=429)),
        *(_make_pulse_page(5, 1), _make_pulse_page(5, 3)),
        _make_pulse_page(6, 4),
    ]
    assert collect_rows(
        feed_reports.summarize_pagination(tables.add("pulse_responses", pages))
    ) == [
        (1, "budget", 3, 3, 6),
        (2, "last_page", 1, 2, 4),
        (3, "empty_page", 1, 1, 2),
        (4, "failed", 0, 0, 0),
        (5, "missing_page", 1, 1, 2),
        (6, "missing_page", 0, 0, 0),
    ]


def test_abusive_ip_ranking_uses_only_latest_report(tables):
    older = make_abuse_response([("fell", 100), ("rose", 10)])
    newer = make_abuse_response(
        [("fell", 89.999), ("rose", 95), ("rose", 90), ("odd", float("nan"))]
    )
    ranked_df = feed_reports.rank_abusive_ips(
        tables.add("abuse_responses", [older, newer])
    )
    assert collect_rows(ranked_df, "ip_address", "place", "confidence_score") == [
        ("rose", 1, 90.0)
    ]


def test_cve_modification_window_bounds_are_inclusive(tables):
    week = timedelta(days=7)
    one_ms = timedelta(milliseconds=1)
    times = {"a": NOON - week - one_ms, "b": NOON - week, "c": NOON, "d": NOON + one_ms}
    cves = [
        {"id": k, "lastModified": t.isoformat("T", "milliseconds")}
        for k, t in times.items()
    ]
    responses = tables.add("cve_responses", [make_cve_response(*cves)])
    assert collect_column(
        feed_reports.get_recently_modified_cves(responses), "cve_id"
    ) == ["b", "c"]
    assert collect_column(
        feed_reports.get_recently_modified_cves(responses, count=1), "cve_id"
    ) == ["c"]


def test_cve_counts_once_per_product_in_large_cpe_list(tables):
    matches = [
        {"vulnerable": True, "criteria": f"cpe:2.3:a:v:{n // 2}:{n}"}
        for n in range(80_000)
    ]
    matches += [{"vulnerable": True}, {"vulnerable": True, "criteria": "cpe:2.3:a:v"}]
    cve = {"id": "CVE-1", "configurations": [{"nodes": [{"cpeMatch": matches}]}]}
    exposure_df = feed_reports.summarize_product_exposure(
        tables.add("cve_responses", [make_cve_response(cve)])
    )
    assert collect_rows(exposure_df.groupBy("vendor", "cves").count()) == [
        ("v", 1, 40_000)
    ]


@pytest.mark.parametrize("within", [[], ["run_id"]])
def test_ingestion_uses_indicator_value_as_leading_sort_key(tables, within):
    reports = make_abuse_response(
        [("240.0.0.2", 100), ("240.0.0.1", 50), ("240.0.0.2", 10)]
    )
    ingested = unify.ingest_responses(
        ABUSE, tables.add("abuse_responses", [reports]), within
    )
    assert set(re.findall(r"Sort \[(\w+)#", get_physical_plan(ingested))) == {
        "indicator_value"
    }
    assert collect_rows(ingested, "indicator_value", "severity_score", "copies") == [
        ("240.0.0.1", 5.0, 1),
        ("240.0.0.2", 10.0, 2),
    ]
