"""Tests for the contents of generated firewall files and the plans and reports built from them."""

import json
import random
import shutil
from ipaddress import IPv4Address, collapse_addresses

import pytest

from iocflow.firewall import apply, coverage, hazards, monitor, rendering, update
from iocflow.plans import firewall as queries
from iocflow.sources.files import StoragePath, VersionedPath
from tests.support import to_local_path, collect_rows, read_part_files, threat


def _make_flagged_threats(*values):
    return [
        threat(value, predicted_severity="high", block_recommended=True)
        for value in values
    ]


def _read_entries(path):
    return [
        line
        for line in read_part_files(path).split("\n")
        if line and not line.startswith("#")
    ]


@pytest.fixture
def scored(tables):
    blocked = _make_flagged_threats(
        "240.0.0.9", "240.0.0.10", "240.0.0.9", "b.example", "A.example", "CVE-1"
    )
    unflagged_critical = threat(
        "240.0.0.1", predicted_severity="critical", block_recommended=False
    )
    return tables.add(
        "scored_threats", [*blocked, unflagged_critical, threat("240.0.0.2")]
    )


def test_update_writes_all_files(scored, workspace):
    report = update.update_firewall(scored, workspace.firewall)
    output_dir = workspace.firewall.current()
    generated_at = report.generated_at
    assert read_part_files(output_dir / rendering.ADDRESS_LIST_FILE) == (
        f"# Address block list, generated {generated_at}\n# Total: 2 IPs\n\n240.0.0.10\n240.0.0.9\n"
    )
    assert read_part_files(output_dir / rendering.DOMAIN_LIST_FILE) == (
        f"# Domain block list, generated {generated_at}\n# Total: 2 domains\n\nA.example\nb.example\n"
    )
    assert _read_entries(output_dir / rendering.HOSTS_FILE) == [
        *("0.0.0.0  A.example", "0.0.0.0  www.A.example"),
        *("0.0.0.0  b.example", "0.0.0.0  www.b.example"),
    ]
    assert read_part_files(output_dir / rendering.IPSET_SCRIPT_FILE).startswith(
        "#!/bin/bash\n"
    )
    assert (
        _read_entries(output_dir / rendering.IPSET_SCRIPT_FILE)[3]
        == "ipset add threat_blocklist 240.0.0.10"
    )
    totals = {
        "generated_at": generated_at,
        "total_rules": 6,
        "ips_blocked": 2,
        "domains_blocked": 2,
    }
    assert output_dir.read_note(update.RULES_HEADER_FILE) == totals | {
        "rules_folder": "firewall_rules"
    }
    assert (
        collect_rows(update.read_rules(workspace.firewall), "generated_at")
        == [(generated_at,)] * 6
    )
    saved_report = output_dir.read_note(update.REPORT_FILE)
    assert (saved_report["status"], saved_report["by_severity"]) == (
        "success",
        {"high": 6},
    )


@pytest.mark.parametrize(
    ("query", "table", "file", "columns"),
    [
        (
            queries.block_ip_list,
            "address_list",
            rendering.ADDRESS_LIST_FILE,
            ["place", "ip"],
        ),
        (
            queries.block_domain_list,
            "domain_list",
            rendering.DOMAIN_LIST_FILE,
            ["place", "domain"],
        ),
        (
            queries.ipset_script,
            "ipset_script",
            rendering.IPSET_SCRIPT_FILE,
            ["command_no", "command"],
        ),
        (
            queries.hosts_sinkhole,
            "hosts_file",
            rendering.HOSTS_FILE,
            ["entry_no", "entry"],
        ),
    ],
)
def test_file_body_matches_returned_rows(
    spark, odd_dir, workspace, query, table, file, columns
):
    rows = collect_rows(query(spark, odd_dir, workspace.root.path), *columns)
    content = read_part_files(VersionedPath(workspace.table(table)).current() / file)
    assert content.partition("\n\n")[2] == "".join(f"{line}\n" for _, line in rows)


def test_failed_empty_and_dry_run_updates_preserve_existing_files(scored, workspace):
    update.update_firewall(scored, workspace.firewall)
    before = workspace.firewall.current(), workspace.root.extent()
    reports = [
        update.update_firewall(scored.drop("block_recommended"), workspace.firewall),
        update.update_firewall(
            scored.where("NOT block_recommended"), workspace.firewall
        ),
        update.update_firewall(scored, workspace.firewall, dry_run=True),
    ]
    outcomes = [(report.status, report.total_blocked) for report in reports]
    assert outcomes == [("failed", 0), ("no_action", 0), ("dry_run", 6)]
    assert reports[0].reason == "missing predictions"
    assert (workspace.firewall.current(), workspace.root.extent()) == before


def test_ipset_script_is_generated_when_flagged_threats_have_no_ips(spark, tables):
    tables.add("scored_threats", _make_flagged_threats("CVE-1"))
    commands = collect_rows(queries.ipset_script(spark, tables.path))
    assert [command_no for command_no, _ in commands] == [1, 2, 3, 4, 5, 6]
    assert commands[-1][1] == 'echo "0 IPs blocked."'


def test_strict_update_normalizes_or_drops_unsafe_indicators(tables, workspace):
    expected = {
        "240.0.0.256": "impossible_address",
        "172.31.255.255": "own_network",
        "100.64.0.1": "own_network",
        " 010.0.0.1": "own_network",
        "x" * 64 + ".example": "name_too_long",
        "240.0.0.01": "leading_zeros",
        "\nA.example": "padded",
    }
    scored = tables.add(
        "scored_threats",
        _make_flagged_threats(*expected, "172.32.0.0", "240.0.0.1", " CVE-1"),
    )
    assert (
        dict(
            collect_rows(
                hazards.find_blocklist_hazards(scored), "indicator_value", "hazard"
            )
        )
        == expected
    )
    report = update.update_firewall(scored, workspace.firewall, strict=True)
    output_dir = workspace.firewall.current()
    assert _read_entries(output_dir / rendering.ADDRESS_LIST_FILE) == [
        "100.64.0.1",
        "172.32.0.0",
        "240.0.0.1",
    ]
    assert _read_entries(output_dir / rendering.DOMAIN_LIST_FILE) == [
        "a.example",
        "x" * 64 + ".example",
    ]
    assert (
        report.total_blocked,
        output_dir.read_note(update.REPORT_FILE)["rules_left_out"],
    ) == (7, 3)
    assert ("CVE-1",) in collect_rows(
        update.read_rules(workspace.firewall), "indicator_value"
    )

    private_ip_df = scored.where("indicator_value = '172.31.255.255'")
    assert (
        update.update_firewall(private_ip_df, workspace.firewall, strict=True).status
        == "no_action"
    )
    assert workspace.firewall.current() == output_dir


def test_apply_rules_loads_all_rules_from_path_or_reports_failure(
    scored, workspace, tmp_path
):
    def apply_from_path(path):
        report = apply.apply_rules(
            apply.RulesFile.at(StoragePath(workspace.spark, str(path))), log
        )
        return report.reason or (report.ips, report.domains)

    log = workspace.apply_log
    update.update_firewall(scored, workspace.firewall)
    copied_dir = shutil.copytree(
        to_local_path(workspace.firewall.current()), tmp_path / "handed over"
    )
    assert (
        apply_from_path(copied_dir / update.RULES_HEADER_FILE)
        == apply_from_path(copied_dir)
        == (3, 2)
    )
    assert (
        apply_from_path(shutil.copy(copied_dir / update.RULES_HEADER_FILE, tmp_path))
        == "rules incomplete"
    )
    standalone_file = tmp_path / "whole.json"
    assert apply_from_path(standalone_file) == "rules file missing"
    standalone_file.write_text('{"rules": [{"indicator_value": "a.example"}]}')
    assert apply_from_path(standalone_file) == (0, 1)
    # The truncated JSON document is synthetic.
    standalone_file.write_text('{"rules": [')
    assert apply_from_path(standalone_file) == "rules file unreadable"
    assert len(read_part_files(log).splitlines()) == 3


def test_collapse_to_cidrs_returns_minimal_cover(tables):
    rng = random.Random(2)
    ip_ints = {*range(5), *range(70_003, 71_500), *range(2**32 - 9, 2**32)}
    ip_ints |= {2**31 + rng.randrange(-300, 300) for _ in range(900)}
    addresses = list(map(IPv4Address, ip_ints))
    scored = tables.add(
        "scored_threats",
        _make_flagged_threats(*map(str, addresses), "0.0.0.04", "0.0.0.256"),
    )
    expected = [
        (str(network), network.num_addresses)
        for network in collapse_addresses(addresses)
    ]
    assert collect_rows(coverage.collapse_to_cidrs(scored)) == sorted(expected)


def test_churn_skips_null_blocklists_but_includes_empty_ones(tables):
    blocklists = ["a\nb\n b ", None, "# list\r\nb\r\nc", "", "a"]
    exports = tables.add(
        "rule_exports", [{"block_ips_text": text} for text in blocklists]
    )
    assert collect_rows(coverage.compute_export_churn(exports)) == [
        (1, 2, 2, 0),
        (3, 2, 1, 1),
        (4, 0, 0, 2),
        (5, 1, 1, 0),
    ]


def test_apply_log_excludes_malformed_documents(spark, tables, workspace):
    ips = [f"240.0.0.{n}" for n in range(12, 0, -1)]
    document = json.dumps({"rules": [{"indicator_value": ip} for ip in ips]}, indent=2)
    # The truncated JSON document is synthetic.
    tables.add(
        "rule_exports", [{"rules_json": document}, {"rules_json": document[:-1]}]
    )
    assert collect_rows(
        queries.firewall_apply_plan(spark, tables.path, workspace.root.path)
    ) == [
        (1, "dry_run", 12, 0, ",".join(ips[:10]), "", 2),
        (2, "failed", None, None, None, None, None),
    ]
    (log_entry,) = map(json.loads, read_part_files(workspace.apply_log).splitlines())
    assert log_entry.pop("applied_at").endswith("+00:00")
    assert log_entry == {
        "status": "dry_run",
        "ips": 12,
        "domains": 0,
        "backend": "dry_run",
    }


def test_log_plans_rejects_unknown_backend(scored, workspace):
    with pytest.raises(ValueError, match="nftables"):
        apply.log_plans(
            apply.build_plan_from_rules(scored), workspace.apply_log, "nftables"
        )
    assert not workspace.apply_log.exists()


def test_monitor_status_reflects_job_outputs(spark, tables, scored, workspace):
    initial_state = [(0, 0, 0, "never", 0, "", "never", "n/a")]
    assert (
        collect_rows(queries.firewall_monitor_state(spark, tables.path))
        == initial_state
    )
    assert collect_rows(monitor.get_status_from_workspace(workspace)) == initial_state

    report = update.update_firewall(scored, workspace.firewall)
    plan = apply.build_plan_from_rules(update.read_rules(workspace.firewall))
    assert collect_rows(
        apply.log_plans(plan, workspace.apply_log), "ips", "domains"
    ) == [(3, 2)]
    state = monitor.get_status_from_workspace(workspace).first()
    assert state[:4] == (2, 2, 6, report.generated_at)
    assert state.last_apply_status == "dry_run"
