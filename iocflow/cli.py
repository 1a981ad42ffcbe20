"""Command-line interface with one subcommand per job. Prints reports as JSON, tables as text."""

import argparse
import inspect
import json
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import time, timedelta
from typing import Any

from pyspark.sql import DataFrame

from iocflow.analytics import history
from iocflow.analytics.dashboard import ANY_TYPE, Filters, Search
from iocflow.analytics.logs import ALERT_TAIL_LINES
from iocflow.clock import utc_now
from iocflow.feeds import select_feeds
from iocflow.firewall import apply, monitor, update
from iocflow.jobs import housekeeping, nightly
from iocflow.jobs.archive import archive_history, read_archive
from iocflow.jobs.batch import run_batch
from iocflow.jobs.dashboard import refresh_dashboard
from iocflow.jobs.landing import land_files
from iocflow.jobs.scheduled import catch_up
from iocflow.model import training
from iocflow.model.forest import MAX_TRAINING_ROWS
from iocflow.model.scoring import replace_scored_table, score_table
from iocflow.plans import get_named_queries
from iocflow.schema import SEVERITIES, SOURCES
from iocflow.session import build_session
from iocflow.sources.files import StoragePath
from iocflow.sources.tables import read_records
from iocflow.sources.text_files import read_log
from iocflow.sources.topics import KafkaBroker, MessageBroker
from iocflow.streaming.extras import OPTIONAL_CONSUMERS
from iocflow.streaming.feed_streams import FeedStreams, count_stored_and_alerted
from iocflow.streaming.flusher import FLUSH_SIZE
from iocflow.streaming.rollups import ROLLUPS
from iocflow.streaming.stages import publish_landed_records
from iocflow.workspace import Workspace

CommandResult = dict[str, Any] | DataFrame


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("iocflow").setLevel(logging.INFO)
    try:
        result = options.command(options)
    except FileNotFoundError as error:
        result = {"status": "failed", "reason": str(error)}
    if not isinstance(result, DataFrame):
        print(json.dumps(result, indent=2))
        return int(result.get("status") == "failed")
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.show, truncate=60)
    return 0


def _land(options: argparse.Namespace) -> CommandResult:
    """Load a feed's responses, one JSON file each, into its landing table."""
    (feed,), input_path = select_feeds([options.source]), StoragePath(
        build_session(), options.answers
    )
    return {"responses": land_files(feed, input_path, options.landing, options.run_id)}


def _run(options: argparse.Namespace) -> CommandResult:
    """Ingest, normalize, store and score the landed responses, and update the firewall files."""
    return run_batch(
        options.landing,
        _workspace(options),
        options.sources,
        use_model=not options.skip_ml,
        use_firewall=not options.skip_firewall,
        strict=options.strict,
        canonical_types=options.canonical_types,
    ).summary


def _catch_up(options: argparse.Namespace) -> CommandResult:
    """Process each pending collection run separately."""
    return asdict(catch_up(options.landing, _workspace(options)))


def _nightly(options: argparse.Namespace) -> CommandResult:
    """Run the full pipeline for each day that is due and incomplete, oldest first."""
    runs = nightly.run_nights(
        options.landing,
        _workspace(options),
        options.at,
        utc_now(),
        strict=options.strict,
    )
    return {
        "status": "failed" if "failed" in runs.values() else "success",
        "runs": runs,
    }


def _archive(options: argparse.Namespace) -> CommandResult:
    """Compact the changed days of history for faster reads, dropping replayed rows."""
    workspace = _workspace(options)
    days = archive_history(workspace.store.history(), workspace.archive)
    return {
        "rewritten": list(map(str, days)),
        "records": read_archive(workspace.archive).count(),
    }


def _superseded(options: argparse.Namespace) -> CommandResult:
    """List obsolete directories that no job will read again. Nothing is deleted."""
    folders = housekeeping.superseded(_workspace(options), options.keep)
    return {"folders": [folder.path for folder in folders]}


def _train(options: argparse.Namespace) -> CommandResult:
    """Train, evaluate and save the severity classifier."""
    workspace = _workspace(options)
    data_path = options.data or workspace.store.latest_path
    limits = {
        "min_records": options.min_records,
        "max_training_rows": options.max_training_rows,
    }
    report = training.train(
        data_path, workspace.models, cross_validate=not options.skip_cv, **limits
    )
    return asdict(report)


def _score(options: argparse.Namespace) -> CommandResult:
    """Score a table of unified records with the latest or a specified model."""
    workspace = _workspace(options)
    data_path = options.data or workspace.store.latest_path
    if options.keep:
        return replace_scored_table(data_path, workspace, options.model)
    return score_table(data_path, workspace.models, options.out, options.model)


def _firewall(options: argparse.Namespace) -> CommandResult:
    """Write block lists, script, hosts file and rules for scored records."""
    workspace = _workspace(options)
    data_path = options.data or workspace.scored.folder.path
    flags = {"dry_run": options.dry_run, "strict": options.strict}
    return asdict(update.update_from_table(data_path, workspace.firewall, **flags))


def _apply(options: argparse.Namespace) -> CommandResult:
    """Plan and log what applying the rules would block. No host is changed."""
    workspace = _workspace(options)
    path = (
        StoragePath(workspace.spark, options.rules)
        if options.rules
        else workspace.firewall.folder
    )
    return asdict(
        apply.apply_rules(
            apply.RulesFile.at(path), workspace.apply_log, options.backend
        )
    )


def _monitor(options: argparse.Namespace) -> CommandResult:
    """Summarize the block list, the rules and the most recent log entries."""
    status = monitor.get_status_from_workspace(_workspace(options)).first()
    return {"summary_at": utc_now().isoformat(), **status.asDict()}


def _dashboard(options: argparse.Namespace) -> CommandResult:
    """Refresh the dashboard tables."""
    workspace = _workspace(options)
    tables = refresh_dashboard(
        read_records(workspace.spark, options.data or workspace.store.latest_path),
        read_log(workspace.alert_log, last=ALERT_TAIL_LINES),
        workspace.ledger.read(),
        workspace.dashboard,
        Filters(options.severities, options.sources or SOURCES),
        Search(options.search, options.type),
    )
    return {"output_dir": workspace.dashboard.current().path, "tables": list(tables)}


def _publish(options: argparse.Namespace) -> CommandResult:
    """Publish the landed records to their raw topics in one batch."""
    workspace = _workspace(options)
    feeds = select_feeds(options.sources)
    broker = _topics(options, workspace)
    return publish_landed_records(
        workspace.spark, options.landing, broker, feeds, options.keyed
    )


def _stream(options: argparse.Namespace) -> CommandResult:
    """Publish, normalize, store and alert, once or until SIGINT or SIGTERM."""
    workspace = _workspace(options)
    broker = _topics(options, workspace)
    streams = FeedStreams(
        options.landing,
        workspace,
        options.sources,
        broker,
        options.flush_size,
        options.extras,
    )
    if options.run_once:
        streams.run_once()
    else:
        stop_event = threading.Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        try:
            streams.start(dict(options.cadence))
            streams.supervise(stop_event)
        finally:
            streams.stop(flush=stop_event.is_set())
    return {"status": "success", "errors": streams.errors}


def _reconcile(options: argparse.Namespace) -> CommandResult:
    """Compare the history record count with the alert log line count."""
    return count_stored_and_alerted(_workspace(options))


def _rollup(options: argparse.Namespace) -> CommandResult:
    """Read a rollup table maintained by the streaming job."""
    return ROLLUPS[options.name].read(_workspace(options))


def _sql(options: argparse.Namespace) -> CommandResult:
    """Run a SQL query against the workspace's threats (history) and archive views."""
    workspace = _workspace(options)
    read_archive(workspace.archive).createOrReplaceTempView("archive")
    return history.query_history(workspace.store.history(), options.question)


def _query(options: argparse.Namespace) -> CommandResult:
    """Run a named query on a directory of input tables."""
    query = get_named_queries()[options.name]
    needs_out_dir = "out_dir" in inspect.signature(query).parameters
    return query(
        build_session(), options.data, *([options.workspace] if needs_out_dir else [])
    )


def _list(options: argparse.Namespace) -> CommandResult:
    """List the named queries."""
    return {
        name: query.__doc__.partition("\n")[0]
        for name, query in get_named_queries().items()
    }


def _workspace(options: argparse.Namespace) -> Workspace:
    return Workspace.at(build_session(), options.workspace)


def _topics(options: argparse.Namespace, workspace: Workspace) -> MessageBroker:
    return (
        KafkaBroker(workspace.spark, options.brokers)
        if options.brokers
        else workspace.topics
    )


def _parse_cadence(text: str) -> tuple[str, timedelta]:
    source, _, seconds = text.partition("=")
    (feed,) = select_feeds([source])
    return feed.name, timedelta(seconds=float(seconds))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="iocflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def make_option(*flags: str, **kwargs: Any) -> argparse.ArgumentParser:
        parent_parser = argparse.ArgumentParser(add_help=False)
        parent_parser.add_argument(*flags, **kwargs)
        return parent_parser

    def make_flag(flag: str, help_text: str) -> argparse.ArgumentParser:
        return make_option(flag, action="store_true", help=help_text)

    def add_command(
        name: str,
        handler: Callable[..., CommandResult],
        *options: argparse.ArgumentParser
    ) -> None:
        help_kwargs = {"help": handler.__doc__, "description": handler.__doc__}
        subparsers.add_parser(name, parents=options, **help_kwargs).set_defaults(
            command=handler
        )

    workspace = make_option(
        "--workspace", required=True, help="the folder that the jobs write to"
    )
    landing = make_option(
        "--landing", required=True, help="the folder of the response tables"
    )
    sources = make_option("--sources", nargs="+", choices=SOURCES, help="default: all")
    data = make_option(
        "--data", help="a Parquet table or .json export to read instead of the latest"
    )
    brokers = make_option(
        "--brokers", help="Kafka servers; default: topics are workspace folders"
    )
    out = make_option(
        "--out", help="write the resulting table to this new Parquet folder"
    )
    show = make_option(
        "--show", type=int, default=20, help="rows to print when nothing is written"
    )
    strict = make_flag(
        "--strict", "mend or leave out values that a firewall shouldn't load"
    )

    add_command(
        "land",
        _land,
        make_option("source", choices=SOURCES),
        make_option("answers", help="a JSON file, or a folder of them"),
        landing,
        make_option(
            "--run-id",
            type=int,
            required=True,
            help="the collection run; the feeds share it",
        ),
    )
    add_command(
        "run",
        _run,
        workspace,
        landing,
        sources,
        make_flag("--skip-ml", "neither score nor update the firewall files"),
        make_flag("--skip-firewall", "don't update the firewall files"),
        make_flag("--canonical-types", "store the indicator type ip_address as ip"),
        strict,
    )
    add_command("catch-up", _catch_up, workspace, landing)
    at = make_option(
        "--at",
        type=time.fromisoformat,
        default=nightly.DUE_AT,
        help="UTC; default 02:00",
    )
    add_command("nightly", _nightly, workspace, landing, at, strict)
    add_command("archive", _archive, workspace)
    keep = make_option(
        "--keep", type=int, default=1, help="replaced versions of each table to spare"
    )
    add_command("superseded", _superseded, workspace, keep)
    add_command(
        "train",
        _train,
        workspace,
        data,
        make_option("--min-records", type=int, default=training.MIN_RECORDS),
        make_option("--max-training-rows", type=int, default=MAX_TRAINING_ROWS),
        make_flag("--skip-cv", "don't cross-validate"),
    )
    destination = argparse.ArgumentParser(add_help=False)
    output_group = destination.add_mutually_exclusive_group()
    output_group.add_argument(
        "--out", help="write the scored records to this new Parquet folder"
    )
    output_group.add_argument(
        "--keep", action="store_true", help="keep them for the firewall update"
    )
    model = make_option("--model", help="a model's stamp or path; default: the latest")
    add_command("score", _score, workspace, data, model, destination)
    dry_run = make_flag("--dry-run", "report, but don't write")
    add_command("firewall", _firewall, workspace, data, dry_run, strict)
    add_command(
        "apply",
        _apply,
        workspace,
        make_option(
            "--rules", help="a rules file, or its folder, instead of the workspace's"
        ),
        make_option("--backend", choices=apply.BACKENDS, default="dry_run"),
    )
    add_command("monitor", _monitor, workspace)
    add_command(
        "dashboard",
        _dashboard,
        workspace,
        data,
        sources,
        make_option("--severities", nargs="+", choices=SEVERITIES, default=SEVERITIES),
        make_option("--search", help="a regular expression to find in the indicators"),
        make_option("--type", default=ANY_TYPE, help="the indicator type to search in"),
    )
    keyed = make_flag("--keyed", "key the messages by their indicator")
    add_command("publish", _publish, workspace, landing, sources, brokers, keyed)
    add_command(
        "stream",
        _stream,
        workspace,
        landing,
        sources,
        brokers,
        make_flag("--run-once", "stop when everything that has landed is handled"),
        make_option("--flush-size", type=int, default=FLUSH_SIZE),
        make_option(
            "--cadence",
            nargs="+",
            type=_parse_cadence,
            default=[],
            metavar="SOURCE=SECONDS",
        ),
        make_option(
            "--extras",
            nargs="+",
            choices=OPTIONAL_CONSUMERS,
            default=[],
            help="further consumers to run",
        ),
    )
    add_command("reconcile", _reconcile, workspace, out, show)
    add_command(
        "rollup", _rollup, workspace, make_option("name", choices=ROLLUPS), out, show
    )
    sql_query = make_option("question", nargs="?", default=history.CRITICAL_THREATS_SQL)
    add_command("sql", _sql, workspace, sql_query, out, show)
    add_command(
        "query",
        _query,
        make_option("name", choices=get_named_queries(), metavar="NAME"),
        make_option("--data", required=True, help="the folder of the input tables"),
        make_option("--workspace", help="where a query that writes keeps its files"),
        out,
        show,
    )
    add_command("list", _list)
    return parser
