"""Refresh the small serving tables, so the dashboard never has to scan the large source tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from iocflow.analytics import dashboard
from iocflow.analytics.logs import get_latest_alerts
from iocflow.analytics.runs import get_latest_runs
from iocflow.session import run_concurrently
from iocflow.sources.files import StoragePath, VersionedPath
from iocflow.sources.scratch import materialize


def refresh_dashboard(
    records_df: DataFrame,
    alert_lines_df: DataFrame,
    run_summaries_df: DataFrame,
    output: VersionedPath,
    filters: dashboard.Filters = dashboard.DEFAULT_FILTERS,
    search: dashboard.Search = dashboard.DEFAULT_SEARCH,
) -> dict[str, DataFrame]:
    """Atomically replace all dashboard tables and return the stored tables, keyed by name.

    The tables are ``kpis``, ``matches``, ``alerts``, ``runs`` and one ``chart_<panel>`` per panel.
    """
    counts_df = materialize(dashboard.aggregate_panel_counts(records_df))
    chart_df = dashboard.build_chart_data(counts_df, filters)
    tables = {
        **{
            f"chart_{panel}": chart_df.where(col("panel") == panel)
            for panel in dashboard.PANELS
        },
        "kpis": dashboard.compute_kpis(counts_df, filters),
        "matches": dashboard.search(records_df, [search], filters).drop("search_no"),
        "alerts": get_latest_alerts(alert_lines_df),
        "runs": get_latest_runs(run_summaries_df),
    }
    with output.replacing() as version:
        write_tasks = [
            partial(_write_and_reload, df, version / name)
            for name, df in tables.items()
        ]
        stored_dfs = run_concurrently(records_df.sparkSession, write_tasks)
    return dict(zip(tables, stored_dfs, strict=True))


def _write_and_reload(rows: DataFrame, table: StoragePath) -> DataFrame:
    rows.write.parquet(table.path)
    return table.read_parquet(dict(rows.dtypes))
