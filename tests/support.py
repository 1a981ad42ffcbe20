"""Test helpers for building small input tables and comparing results."""

import json
import math
import uuid
from collections import Counter
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from iocflow.schema import to_ddl
from iocflow.sources.tables import TABLE_SCHEMAS, read_table

NOON = datetime(2025, 4, 1, 12)

# Default values for non-nullable columns; tests can override them per row.
_COLUMN_DEFAULTS = {
    "run_id": 1,
    "page_no": 1,
    "record_id": "record",
    "http_status": 200,
    **dict.fromkeys(["fetched_at", "sent_at", "run_at", "written_at"], NOON),
}


class InputTables:
    """A directory of test input tables. Each ``add`` call appends one Parquet file."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.path = str(folder)
        self._ids = count(1)
        Path(folder).mkdir(parents=True, exist_ok=True)

    def add(self, table_name, rows=()):
        """Append the rows, generating any missing IDs, and return the full table."""
        first_column = next(iter(TABLE_SCHEMAS[table_name]))
        has_id = TABLE_SCHEMAS[table_name][first_column] == "bigint"
        records = [
            _COLUMN_DEFAULTS | ({first_column: next(self._ids)} if has_id else {}) | row
            for row in rows
        ]
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table_name])))
        folder = Path(self.path, f"{table_name}.parquet")
        folder.mkdir(exist_ok=True)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_path = folder / f"_{uuid.uuid4().hex}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
        temp_path.rename(folder / temp_path.name[1:])
        return read_table(self.spark, self.path, table_name)

    def damage(self, table_name):
        """Add a corrupt Parquet file to the table."""
        self.add(table_name)
        Path(self.path, f"{table_name}.parquet", "damaged.parquet").write_text(
            "made-up damage"
        )

    def with_all(self):
        """Ensure every table exists, even if empty."""
        for table_name in TABLE_SCHEMAS:
            self.add(table_name)
        return self


def response(body, **columns):
    return {
        "body": body if isinstance(body, str | None) else json.dumps(body),
        **columns,
    }


def make_abuse_response(ip_scores, **columns):
    """Build an AbuseIPDB response row from (IP address, confidence score) pairs."""
    data = [{"ipAddress": ip, "abuseConfidenceScore": score} for ip, score in ip_scores]
    return response({"data": data}, **columns)


def make_cve_response(*cves, **columns):
    return response({"vulnerabilities": [{"cve": cve} for cve in cves]}, **columns)


def message(source, payload, **columns):
    text = payload if isinstance(payload, str | None) else json.dumps(payload)
    return {"topic": f"threat.raw.{source}", "payload": text, **columns}


def threat(value, severity="high", **columns):
    return {"source": "otx", "indicator_value": value, "severity": severity, **columns}


def collect_rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def collect_column(df, column):
    return [value for (value,) in collect_rows(df, column)]


def assert_same_rows(actual, expected):
    """Assert rows match in any order, counting duplicates. Floats use nine significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.9g}")
        return value

    actual, expected = (
        Counter(tuple(map(normalize, r)) for r in rows) for rows in (actual, expected)
    )
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"surplus rows {extra[:3]}, missing rows {missing[:3]}"


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
            path.stem
        )
    return connection


def to_local_path(folder):
    return Path(folder.path.removeprefix("file:"))


def make_unwritable(folder):
    """Create a regular file at the directory's path so that writes to it fail."""
    to_local_path(folder).parent.mkdir(parents=True, exist_ok=True)
    to_local_path(folder).write_text("in the way")


def read_part_files(folder):
    """Return the concatenated text of a directory's part files, in filename order."""
    parts = sorted(to_local_path(folder).glob("part-*"))
    return "".join(part.read_bytes().decode() for part in parts)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def delete_last_commit(checkpoint):
    """Delete the checkpoint's last commit to simulate a crash between processing and committing."""
    commits_dir = to_local_path(checkpoint) / "commits"
    last_batch = max(
        (path.name for path in commits_dir.iterdir() if path.name.isdigit()), key=int
    )
    for name in (last_batch, f".{last_batch}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
