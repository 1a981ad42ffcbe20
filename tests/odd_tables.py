"""Small fuzzed tables with nulls, duplicates, ties, whitespace, malformed JSON and boundary values.

All data, including the deliberately corrupted text, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from iocflow.schema import INDICATOR_TYPES, SEVERITIES, SOURCES, THREAT_TYPES

NAN, INFINITY = float("nan"), float("inf")

# Generated timestamps span the spring DST transition in the test session's time zone.
START = datetime(2025, 3, 7, 2, 30)

VALUES = [
    *["203.0.113.77"] * 12,
    *[f"240.1.2.{octet}" for octet in (0, 1, 2, 3, 9, 10, 255)],
    *[
        "240.1.3.0",
        "240.001.02.3",
        "240.1.2.256",
        " 240.1.2.9",
        "240.1.2.9\n",
        "240.1.2.9\xa0",
    ],
    *["240.1.2.9:80", "2001:db8::1", "١.2.3.4", 'http://a.example/?q="\\'],
    *[
        "a.example",
        "A.Example",
        "www.a.example",
        "\u3000b.test\t",
        "a_b.example",
        "a.example.",
    ],
    *["b\xfccher.example", "CVE-2024-1", "cve-2024-2", "", "None", "\U0001f600" * 25],
    "x." * 3000 + "example",
]
TEXTS = ["", "NA", "plain", "line\nbreak  ", 'a "quote" \\', "\U0001f600" * 600, "1e5"]
TAGS = [
    "",
    "Malware, phish",
    "adapter",
    "ransomware,APT",
    " c2 ,C2,,\tc2",
    "botnet",
    "\xc9t\xe9",
]
SCORES = [0.0, 0.01, 3.99, 4.0, 5.0, 6.99, 7.0, 8.73, 8.99, 9.0, 10.0, -0.5, 13.0]
TIMES = [
    *["2025-03-07T02:30:00", "2025-03-09T02:30:00.5", "2025-03-08T23:59:59.999999"],
    *["2025-03-07T02:30:00.000", "2025-02-28T02:30:00.000", "2025-03-09T02:15:00.123"],
    *[
        "2025-02-30T00:00:00.000",
        "2025-03-07T02:30:00.1234567",
        "2025-03-07T02:30:00\n",
    ],
    *["2025-03-07 02:30:00", "2025-03-07T02:30:00Z", "2025-03-06T04:30:00+02:00"],
    *["2025-03-06T21:00:00-05:30", "1741314600", "17413146000", "0", "None", ""],
]
MALFORMED_JSON = [
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "42",
    '"text"',
    "<html>",
    "{} {}",
    "{}]",
    "{'a': 1}",
]


class _FuzzGenerator(random.Random):
    def value(self, choices):
        """Return a random choice, or None with 8% probability."""
        return None if self.random() < 0.08 else self.choice(choices)

    def fields(self, **choices):
        """Return a random dict in which any field may be null or missing."""
        return {
            key: self.value(values)
            for key, values in choices.items()
            if self.random() > 0.05
        }

    def some(self, factory, max_size=4):
        return [factory() for _ in range(self.randint(0, max_size))]

    def time(self):
        return START + timedelta(
            hours=self.choice([0, 0, 6, 12, 13, 24, 48, 49, 120, 170])
        )

    def json(self, content):
        text = json.dumps(content, ensure_ascii=self.random() < 0.5)
        corruption_roll = self.random()
        if corruption_roll < 0.05:
            return text[: self.randrange(len(text))]
        return self.choice(MALFORMED_JSON) if corruption_roll < 0.1 else text


def write_fuzzed_tables(tables, seed=1):
    """Write fuzzed rows to every table, shuffled and split across two files."""
    draw = _FuzzGenerator(seed)
    table_specs = {
        "abuse_responses": (60, "response_id", _random_abuse_response),
        "pulse_responses": (90, "response_id", _random_pulse_response),
        "verdict_responses": (90, "response_id", _random_verdict_response),
        "cve_responses": (60, "response_id", _random_cve_response),
        "watchlist": (12, None, _random_lookup),
        "raw_messages": (400, "message_id", _random_message),
        "threats": (600, "row_id", _random_history_row),
        "scored_threats": (300, None, _random_scored_row),
        "rule_exports": (25, "export_id", _random_export),
        "alert_lines": (150, "line_no", _random_alert_line),
        "apply_lines": (150, "line_no", _random_apply_line),
        "run_summaries": (60, "entry_no", _random_run_summary),
    }
    for name, (num_rows, id_column, make_row) in table_specs.items():
        rows = [
            make_row(draw) | ({id_column: 7 * n} if id_column else {})
            for n in range(num_rows)
        ]
        if name in ("watchlist", "raw_messages", "scored_threats"):
            rows += draw.choices(rows, k=num_rows // 10)
        draw.shuffle(rows)
        tables.add(name, rows[::2])
        tables.add(name, rows[1::2])


def _random_response(draw, body):
    return {
        "run_id": draw.randint(1, 25),
        "fetched_at": draw.time(),
        "http_status": draw.choice([200] * 30 + [None, 404, 429, 503]),
        "body": None if draw.random() < 0.02 else draw.json(body),
    }


def _random_abuse_response(draw):
    def make_report():
        return draw.fields(
            ipAddress=VALUES,
            abuseConfidenceScore=[0, 39.994, 40, 87.3, 89.996, 90, 100, 130, NAN],
            countryCode=["US", "NA", ""],
            isp=TEXTS,
            totalReports=[0, 5, 2**40],
            lastReportedAt=TIMES,
            unknown=[{"data": [1]}],
        )

    return _random_response(draw, draw.fields(data=[draw.some(make_report, 8)]))


def _random_pulse_response(draw):
    def make_indicator():
        types = [
            "IPv4",
            "domain",
            "URL",
            "FileHash-MD5",
            "FileHash-SHA256",
            "Domain",
            "email",
        ]
        values = VALUES[11:] + [f"{n}.example" for n in range(300)]
        return draw.fields(type=types, indicator=values, description=TEXTS)

    def make_pulse():
        return draw.fields(
            id=["", *(f"p{n}" for n in range(80))],
            name=TEXTS,
            modified=TIMES,
            tags=[draw.some(lambda: draw.value(TAGS))],
            indicators=[draw.some(make_indicator, 6)],
        )

    body = draw.fields(next=["more"] * 6 + [""], results=[draw.some(make_pulse)])
    return _random_response(draw, body) | {"page_no": draw.choice([1, 1, 2, 2, 3, 4])}


def _random_lookup(draw):
    return {
        "indicator": draw.choice(VALUES),
        "indicator_type": draw.choice(["ip_address", "domain"]),
    }


def _random_verdict_response(draw):
    counts = dict.fromkeys(
        ["malicious", "suspicious", "harmless", "undetected"], [0, 1, 5, 6, 9]
    )
    attributes = draw.fields(
        last_analysis_stats=[draw.fields(**counts)],
        reputation=[-3, 0],
        country=["DE", ""],
        as_owner=TEXTS,
        tags=[draw.some(lambda: draw.value(TAGS))],
        last_analysis_date=[0, 1741314600],
    )
    data = [draw.fields(id=VALUES, attributes=[attributes])] * 8 + [
        {},
        {"other": 1},
        {"id": None},
    ]
    return _random_response(draw, draw.fields(data=data)) | _random_lookup(draw)


def _random_cve_response(draw):
    severities = ["CRITICAL", "High", "NONE", " LOW", "moderate", ""]

    def make_array_choices(**choices):
        return [draw.some(lambda: draw.fields(**choices), 3)]

    def make_metrics():
        cvss_data = draw.fields(baseScore=SCORES, baseSeverity=severities)
        return make_array_choices(baseSeverity=severities, cvssData=[cvss_data])

    def make_cve():
        criteria = [
            "cpe:2.3:a:v:p:1",
            "cpe:2.3:a:v:p:2",
            "cpe:2.3:a:V:q",
            "cpe:2.3:a:v",
            "::::",
        ]
        matches = make_array_choices(vulnerable=[True, True, False], criteria=criteria)
        return draw.fields(
            id=["", *(f"CVE-2024-{n}" for n in range(20))],
            published=TIMES,
            lastModified=TIMES[3:9],
            vulnStatus=["Analyzed"],
            descriptions=make_array_choices(lang=["en", "EN", "es"], value=TEXTS),
            metrics=[
                draw.fields(cvssMetricV31=make_metrics(), cvssMetricV2=make_metrics())
            ],
            weaknesses=make_array_choices(
                description=make_array_choices(value=["CWE-1", "CWE-2"])
            ),
            configurations=make_array_choices(
                nodes=make_array_choices(cpeMatch=matches)
            ),
        )

    entries = draw.some(lambda: draw.fields(cve=[make_cve()]))
    return _random_response(draw, draw.fields(vulnerabilities=[entries]))


def _random_message(draw):
    scores = [
        0,
        4,
        8.73,
        87.3,
        100,
        "7",
        "69.996",
        "1e1",
        "n/a",
        "",
        "NaN",
        "7d",
        NAN,
        -1,
    ]
    counts = [0, 1, 3, 6, 15, "9", -20] * 4 + ["many", "1.5", ""]
    payloads = {
        "abuseipdb": draw.fields(
            ip_address=VALUES, confidence_score=scores, isp=TEXTS, total_reports=[0, 12]
        ),
        "otx": draw.fields(
            indicator=VALUES,
            indicator_type=["IPv4", "URL", "url"],
            pulse_id=["p"],
            tags=TAGS,
        ),
        "virustotal": draw.fields(
            indicator=VALUES,
            malicious_count=counts,
            harmless_count=counts,
            last_analysis_date=[7],
        ),
        "nvd": draw.fields(
            cve_id=VALUES,
            cvss_score=scores,
            cvss_severity=["high", "NONE", " HIGH", ""],
            description=TEXTS,
            Tags=[{"nested": 1}],
        ),
        "OTX": {"indicator": "a.example"},
    }
    source = draw.choice([*SOURCES * 5, "OTX"])
    return {
        "topic": f"threat.raw.{source}",
        "sent_at": draw.time(),
        "payload": draw.value([draw.json(payloads[source])]),
    }


def _random_record(draw, scores=(*SCORES, NAN, INFINITY, -INFINITY)):
    return {"record_id": f"id{draw.randint(1, 400)}"} | draw.fields(
        source=[*SOURCES * 3, "sandbox", "unknown"],
        indicator_type=[*INDICATOR_TYPES, "ip_address", "unknown"],
        indicator_value=VALUES,
        threat_type=[*THREAT_TYPES, "Malware"],
        severity=[*SEVERITIES, "critical", "critical", "HIGH", " high"],
        severity_score=scores,
        country=["", " ", "us", "NA", *"US CN RU DE NL FR GB KR BR IN UA IR".split()],
        tags=TAGS,
        description=TEXTS,
        first_seen=TIMES,
        last_seen=TIMES,
        pipeline_timestamp=TIMES,
    )


def _random_history_row(draw):
    return _random_record(draw) | {"run_id": draw.randint(1, 9), "run_at": draw.time()}


def _random_scored_row(draw):
    return _random_record(draw) | draw.fields(
        predicted_severity=[*SEVERITIES[1:], "HIGH"],
        predicted_score=[8.0, 9.5],
        confidence=[0.0, 0.1, 0.3, 0.57, 0.699, 0.7, 0.9, 1.0, 1.2, NAN],
        block_recommended=[True, False, False],
    )


def _random_export(draw):
    rules = draw.some(lambda: draw.fields(indicator_value=VALUES), 40)
    header = draw.fields(
        generated_at=TIMES, total_rules=[3], domains_blocked=[2], rules=[rules]
    )
    lines = [
        "# list",
        "",
        " ",
        " # indented",
        "by hand",
        "198.51.100.1",
        *VALUES[10:24],
    ]
    text = "".join(line + draw.choice(["\n", "\r\n", "\r"]) for line in lines)
    return {
        "rules_json": draw.value([draw.json(header)]),
        "block_ips_text": draw.value([text]),
    }


def _random_alert_line(draw):
    record = _random_record(draw, [*SCORES, NAN]) | draw.fields(
        alert_timestamp=TIMES[:10]
    )
    if draw.random() < 0.1:
        record["indicator_value"] = draw.choice(["Unscored.example ", "198.51.100.2"])
    return {"line_text": draw.json(record)}


def _random_apply_line(draw):
    log_entry = draw.fields(
        status=["success", "success", "failed", "Success"],
        applied_at=[
            time + zone for time in TIMES[2:9] for zone in ("+00:00", "+00:00", "Z")
        ],
        backend=["iptables", "hosts"],
        ips=[0, 3],
        domains=[0, 2**33],
    )
    return {"line_text": draw.json(log_entry)}


def _random_run_summary(draw):
    def make_source_count():
        return draw.fields(name=SOURCES, records=[0, 5, 70])

    return draw.fields(
        status=["success", "failed"],
        run_start=TIMES,
        duration_seconds=[0.0, 4.54, NAN],
        sources_run=[draw.some(lambda: draw.value([*SOURCES, "OTX"]), 5)],
        errors=[
            draw.some(
                lambda: draw.fields(source=SOURCES, message=["429", "Timeout", ""])
            )
        ],
        stats=[
            draw.fields(
                total_records=[0, 150], by_source=[draw.some(make_source_count)]
            )
        ],
    )
