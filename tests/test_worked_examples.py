"""Test named queries on small hand-written inputs against manually computed results.

The malformed lines and payloads are synthetic.
"""

import json
from datetime import timedelta

from iocflow.plans import dashboard, feeds, firewall, history
from tests.support import (
    NOON,
    make_abuse_response,
    make_cve_response,
    message,
    response,
    collect_rows,
    threat,
)


def _hours_after_noon(hours):
    return NOON + timedelta(hours=hours)


def _make_log_lines(*entries):
    return [
        {"line_text": entry if isinstance(entry, str) else json.dumps(entry)}
        for entry in entries
    ]


def _make_alert(value, hours=0):
    return {
        "indicator_value": value,
        "alert_timestamp": _hours_after_noon(hours).isoformat(),
    }


def _make_scored_record(value, flag, **columns):
    return threat(value, block_recommended=flag, **columns)


def _make_pulse_response(indicators_by_id, **columns):
    results = [
        {
            "id": pulse_id,
            "name": pulse_id,
            "indicators": [{"type": "domain", "indicator": v} for v in indicators],
        }
        for pulse_id, indicators in indicators_by_id.items()
    ]
    return response({"results": results}, **columns)


def _make_verdict_response(value, malicious_count, **columns):
    data = {
        "id": value,
        "attributes": {"last_analysis_stats": {"malicious": malicious_count}},
    }
    return response(
        {"data": data}, **{"indicator": value, "indicator_type": "domain"} | columns
    )


def _make_run_summary(errors=(), **counts_by_source):
    source_stats = [
        {"name": name, "records": count} for name, count in counts_by_source.items()
    ]
    error_entries = [{"source": source, "message": text} for source, text in errors]
    return {
        "sources_run": ["otx", "nvd", "otx"],
        "errors": error_entries,
        "stats": {"by_source": source_stats},
    }


def test_lifetime_ends_at_latest_run_not_last_row(spark, tables):
    latest = threat(
        "a", "low", severity_score=2.0, run_id=2, run_at=_hours_after_noon(5)
    )
    late_arrival = threat("a", "critical", severity_score=9.5)
    tables.add(
        "threats",
        [
            latest,
            late_arrival,
            late_arrival | {"severity_score": float("nan")},
            threat(None),
        ],
    )
    result_df = history.indicator_lifetimes(spark, tables.path)
    assert collect_rows(result_df) == [
        ("otx", "a", 3, 2, NOON, _hours_after_noon(5), 9.5, "low")
    ]


def test_trailing_week_window_uses_calendar_days(spark, tables):
    samples = [
        (0, "critical", 9.0),
        (0, "high", 8.0),
        (6, "low", None),
        (7, "high", 7.0),
    ]
    rows = [
        threat("a", severity, severity_score=score, run_at=_hours_after_noon(24 * day))
        for day, severity, score in samples
    ]
    tables.add("threats", rows)
    actual = [
        row[2:] for row in collect_rows(history.daily_threat_trend(spark, tables.path))
    ]
    assert actual == [(2, 1, 1, 8.5, 2), (1, 0, 0, None, 3), (1, 0, 1, 7.0, 2)]


def test_corroboration_compares_latest_score_per_feed(spark, tables):
    corroborated = [
        threat("a", severity_score=3.0, run_at=_hours_after_noon(1)),
        threat("a", severity_score=9.9),
    ]
    corroborated.append(threat("a", source="nvd", severity_score=7.0))
    tables.add(
        "threats",
        [*corroborated, threat("b"), threat("b"), threat(""), threat("", source="nvd")],
    )
    result_df = history.cross_source_corroboration(spark, tables.path)
    assert collect_rows(result_df) == [("a", 2, "nvd,otx", 3, 3.0, 7.0)]


def test_lead_times_count_ties_as_first_for_both_feeds(spark, tables):
    later_rows = [
        threat("a", source="nvd", run_at=_hours_after_noon(hours)) for hours in (6, 50)
    ]
    tables.add("threats", [*map(threat, "abc"), *later_rows, threat("b", source="nvd")])
    result_df = history.feed_lead_times(spark, tables.path)
    assert collect_rows(result_df) == [("nvd", 0, 2, 1, 3.0), ("otx", 1, 2, 2, 0.0)]


def test_variants_normalize_case_whitespace_and_defanging_but_not_paths(spark, tables):
    values = ["a.example", "A[.]example", "A[.]example", " a.example\xa0"]
    tables.add("threats", map(threat, [*values, "b.example/X", "b.example/x"]))
    result_df = history.indicator_variants(spark, tables.path)
    assert collect_rows(result_df) == [("a.example", 3, 4, "A[.]example")]


def test_reliability_counts_each_feed_once_per_run(spark, tables):
    multi_error_run = _make_run_summary(
        [("otx", "slow"), ("otx", "down"), ("other", "down")], nvd=5
    )
    tables.add(
        "run_summaries",
        [
            multi_error_run,
            _make_run_summary([("otx", "slow")]),
            _make_run_summary(otx=7, nvd=1),
            _make_run_summary(),
            {},
        ],
    )
    result_df = dashboard.feed_reliability(spark, tables.path)
    assert collect_rows(result_df) == [
        ("nvd", 4, 0, 0.0, 6, None),
        ("otx", 4, 2, 0.5, 7, "slow"),
    ]


def test_volume_anomaly_baseline_uses_last_thirty_deliveries(spark, tables):
    early_runs = [_make_run_summary(otx=count) for count in (9, 900, 9, 12, 12, 37, 3)]
    later_runs = [
        _make_run_summary([("otx", "down")]),
        *[_make_run_summary(otx=12)] * 1_000,
        *[_make_run_summary(otx=100)] * 17,
    ]
    tables.add("run_summaries", early_runs + later_runs)
    assert collect_rows(dashboard.feed_volume_anomalies(spark, tables.path)) == [
        (6, "otx", 37, 12.0, "more"),
        (7, "otx", 3, 12.0, "fewer"),
        *((entry_no, "otx", 100, 12.0, "more") for entry_no in range(1_009, 1_024)),
    ]


def test_apply_summary_follows_log_order(spark, tables):
    success_entry = {
        "backend": "hosts",
        "status": "success",
        "ips": 2,
        "domains": 3,
        "applied_at": "later",
    }
    tables.add(
        "apply_lines",
        _make_log_lines(
            success_entry,
            success_entry | {"ips": None, "applied_at": "earlier"},
            "{",
            {},
        ),
    )
    assert collect_rows(dashboard.apply_log_summary(spark, tables.path)) == [
        ("hosts", "success", 2, 2, 6, 2, "earlier"),
        ("unknown", "n/a", 1, 0, 0, 4, "never"),
    ]


def test_alert_context_uses_strictly_earlier_history(spark, tables):
    tables.add(
        "alert_lines",
        _make_log_lines(
            _make_alert("a"),
            _make_alert("a", 24),
            _make_alert("a", 25),
            _make_alert(""),
            {},
        ),
    )
    later_rows = [
        threat("a", "low", run_at=_hours_after_noon(24), source="nvd"),
        threat("a", None, run_at=_hours_after_noon(24)),
    ]
    earlier_rows = [
        threat("a"),
        threat("a", source=None),
        threat("", run_at=_hours_after_noon(-1)),
    ]
    tables.add("threats", later_rows + earlier_rows)
    assert collect_rows(dashboard.alert_history_context(spark, tables.path)) == [
        (1, "a", NOON, 0, 0, 0, 0, None, None),
        (2, "a", _hours_after_noon(24), 2, 2, 2, 1, NOON, "high"),
        (3, "a", _hours_after_noon(25), 4, 2, 2, 2, NOON, None),
        (4, "", NOON, 0, 0, 0, 0, None, None),
    ]


def test_watchlist_lookup_returns_latest_verdict_per_watched_indicator(spark, tables):
    verdicts = [
        _make_verdict_response("a", 9, fetched_at=_hours_after_noon(1)),
        _make_verdict_response("a", 1),
        _make_verdict_response("unwatched", 1),
    ]
    ignored_responses = [
        _make_verdict_response("a", 2, indicator_type="ip_address"),
        _make_verdict_response("b", 1, http_status=404),
    ]
    tables.add("verdict_responses", verdicts + ignored_responses)
    tables.add(
        "watchlist", [{"indicator": name, "indicator_type": "domain"} for name in "aab"]
    )
    result_df = feeds.watchlist_lookup(spark, tables.path)
    assert collect_rows(result_df) == [
        ("a", "domain", 2, 1, _hours_after_noon(1), 9, 0, 0, 0, 0)
    ]


def test_dossier_uses_last_record_per_feed_including_nulls(spark, tables):
    first_response = make_abuse_response([("a", 50)], fetched_at=_hours_after_noon(9))
    tables.add(
        "abuse_responses",
        [first_response, make_abuse_response([("a", 70), ("a", None)])],
    )
    tables.add(
        "verdict_responses",
        [
            _make_verdict_response("b", 1),
            _make_verdict_response("b", 4),
            _make_verdict_response("", 1),
        ],
    )
    tables.add(
        "pulse_responses",
        [
            _make_pulse_response({"z": "aa", "": "a"}),
            _make_pulse_response({"z": "a", "y": "a"}),
        ],
    )
    assert collect_rows(feeds.indicator_dossier(spark, tables.path)) == [
        ("a", *[None] * 8, "y", 2, _hours_after_noon(9)),
        ("b", *[None] * 5, 4, 0, "", None, 0, NOON),
    ]


def test_campaigns_connect_pulses_in_chain_and_hub_graphs(spark, tables):
    chain = {
        f"chain{i * 77 % 300:03}": [f"link{i}", f"link{i + 1}"] for i in range(300)
    }
    spokes = {f"hub{i:03}": [f"spoke{i}"] for i in range(200)}
    hub = {"hub999": [f"spoke{i}" for i in range(200)], "lone": ["own"]}
    tables.add("pulse_responses", [_make_pulse_response(chain | spokes | hub)])
    assert collect_rows(feeds.pulse_campaigns(spark, tables.path)) == [
        *((pulse_id, "chain000", 300, 301) for pulse_id in sorted(chain)),
        *((pulse_id, "hub000", 201, 200) for pulse_id in [*spokes, "hub999"]),
        ("lone", "lone", 1, 1),
    ]


def test_nan_score_is_excluded_from_severe_count_and_max(spark, tables):
    def make_cve(number, score):
        nodes = [
            {"cpeMatch": [{"vulnerable": True, "criteria": "cpe:2.3:a:acme:tool:1"}]}
        ]
        metrics = {"cvssMetricV31": [{"cvssData": {"baseScore": score}}]}
        return {
            "id": f"CVE-{number}",
            "metrics": metrics,
            "configurations": [{"nodes": nodes}],
        }

    tables.add(
        "cve_responses",
        [
            make_cve_response(
                make_cve(1, float("nan")), make_cve(2, 3.0), make_cve(3, None)
            )
        ],
    )
    result_df = feeds.cve_product_exposure(spark, tables.path)
    assert collect_rows(result_df) == [("acme", "tool", 3, 0, 1, 3.0)]


def test_quarantines_forged_end_marker_but_not_huge_counts(spark, tables):
    forged_payload = '{"ip_address":"240.0.0.1"},{"_end_of_json_text":""}]} <html>'
    huge_count_messages = [
        message("virustotal", {"harmless_count": "9" * digits}) for digits in (20, 50)
    ]
    tables.add(
        "raw_messages", [message("abuseipdb", forged_payload), *huge_count_messages]
    )
    result_df = feeds.message_quarantine(spark, tables.path)
    assert collect_rows(result_df, "message_id", "reason") == [(1, "bad_payload")]


def test_field_census_counts_null_fields_as_present_and_skips_malformed_payloads(
    spark, tables
):
    payloads = [{"a": 1, "b": {"nested": 1}}, {"a": None}, {}, '{"a": ']
    messages = [
        message("x", payload, sent_at=_hours_after_noon(i))
        for i, payload in enumerate(payloads)
    ]
    tables.add("raw_messages", messages)
    actual = [
        row[1:] for row in collect_rows(feeds.message_field_census(spark, tables.path))
    ]
    assert actual == [("a", 2, 1, NOON, _hours_after_noon(1)), ("b", 1, 2, NOON, NOON)]


def test_lateness_is_measured_against_all_topics(spark, tables):
    events = [
        (1, "a", 30),
        (2, "b", 29),
        (3, "b", 0),
        (3, "b", 0),
        (4, "b", 28),
        (5, "a", 31),
    ]
    rows = [
        message(topic, {}, message_id=message_id, sent_at=_hours_after_noon(hours))
        for message_id, topic, hours in events
    ]
    tables.add("raw_messages", rows)
    actual = [
        row[1:] for row in collect_rows(feeds.message_lateness(spark, tables.path))
    ]
    assert actual == [(2, 0, 0, 0, 0.0), (3, 3, 2, 1, 30.0)]


def test_blocklist_delta_compares_against_last_non_null_export(spark, tables):
    blocklists = ["240.0.0.3", "# list\r\n 240.0.0.1 \r\n240.0.0.2\n", None]
    tables.add("rule_exports", [{"block_ips_text": text} for text in blocklists])
    flags = {
        "240.0.0.1\t": True,
        "240.0.0.2": False,
        "240.0.0.3": True,
        "a.example": True,
    }
    tables.add("scored_threats", map(_make_scored_record, flags, flags.values()))
    result_df = firewall.blocklist_delta(spark, tables.path)
    assert collect_rows(result_df) == [
        ("240.0.0.1", "keep"),
        ("240.0.0.2", "remove"),
        ("240.0.0.3", "add"),
    ]


def test_subnet_rollup_counts_normalized_addresses(spark, tables):
    flags = {
        "240.0.1.1": True,
        " 240.0.01.001": True,
        "240.0.1.2": None,
        "240.0.1.256": True,
    }
    flags["240.0.2.1"] = False
    tables.add("scored_threats", map(_make_scored_record, flags, flags.values()))
    assert collect_rows(firewall.block_subnet_rollup(spark, tables.path)) == [
        ("240.0.1.0/24", 1, 2, 2)
    ]


def test_alert_is_unblocked_unless_any_indicator_variant_is_flagged(spark, tables):
    indicators = ["A.example", "b.example", "B.example ", "240.0.0.1", "CVE-1"]
    tables.add("alert_lines", _make_log_lines(*map(_make_alert, indicators)))
    flags = {" a.example": True, "a.example": False, "b.example": None}
    tables.add("scored_threats", map(_make_scored_record, flags, flags.values()))
    assert collect_rows(firewall.unblocked_alerts(spark, tables.path)) == [
        ("240.0.0.1", "ip", 1, 4, "not_scored"),
        ("b.example", "domain", 2, 3, "not_flagged"),
    ]


def test_listed_before_uses_only_blocklist_active_at_alert_time(spark, tables):
    listed_ip, relisted_ip, delisted_ip, immediate_ip = (
        f"240.0.0.{i}" for i in range(4)
    )
    alerts = [
        _make_alert(listed_ip),
        _make_alert(relisted_ip, 9),
        _make_alert(relisted_ip),
        _make_alert(delisted_ip),
        _make_alert(immediate_ip, 3),
    ]
    tables.add("alert_lines", _make_log_lines(*alerts))
    blocklists = {
        -9: f"{listed_ip}\n{relisted_ip}\n{delisted_ip}",
        3: immediate_ip,
        -2: listed_ip,
        -1: None,
        6: relisted_ip,
        8: relisted_ip,
    }
    exports = [
        {"written_at": _hours_after_noon(hours), "block_ips_text": text}
        for hours, text in blocklists.items()
    ]
    tables.add("rule_exports", exports)
    assert collect_rows(firewall.alert_time_to_block(spark, tables.path)) == [
        (listed_ip, NOON, _hours_after_noon(-2), "listed_before", None),
        (relisted_ip, NOON, _hours_after_noon(6), "listed_after", 6.0),
        (delisted_ip, NOON, None, "never_listed", None),
        (immediate_ip, _hours_after_noon(3), _hours_after_noon(3), "listed_after", 0.0),
    ]
