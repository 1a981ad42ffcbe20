"""Fixtures for creating Parquet document tables and simulating large, skewed data."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from iocflow.settings import BROADCAST_THRESHOLD_BYTES, HOT_KEY_THRESHOLD_ROWS
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Return a factory that writes rows to two Parquet files and reads them as a DataFrame.

    It adds extra columns whose names collide with the operators' internal columns.
    """
    base_dir = tmp_path_factory.mktemp("corpora")

    def create_table(rows, schema=DOCUMENT_SCHEMA, folder=None):
        schema = to_arrow_schema(StructType.fromDDL(schema))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for name in CONFLICTING_COLUMN_NAMES:
            if name not in schema.names:
                arrow_table = arrow_table.append_column(
                    name, pa.repeat(name, len(arrow_table))
                )
        folder = folder or base_dir / uuid.uuid4().hex
        folder.mkdir(parents=True)
        midpoint = len(arrow_table) // 2
        pq.write_table(arrow_table[:midpoint], folder / "first.parquet")
        pq.write_table(arrow_table[midpoint:], folder / "second.parquet")
        return spark.read.parquet(str(folder))

    return create_table


@pytest.fixture
def as_if_large(configure):
    """Simulate large, skewed data with low broadcast and hot-key thresholds and small Arrow batches."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    configure(BROADCAST_THRESHOLD_BYTES.name, "1")
    configure(HOT_KEY_THRESHOLD_ROWS.name, "5")
