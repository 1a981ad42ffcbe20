"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from iocflow.sources.files import StoragePath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> StoragePath:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if path is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="iocflow-"))
        path = sc.getCheckpointDir()
    return StoragePath(spark, path)


def create_scratch_dir(spark: SparkSession) -> StoragePath:
    """Return a unique path in the shared directory that is deleted when the application exits."""
    return _create_scratch_dir_in(get_shared_dir(spark)) / uuid.uuid4().hex


def materialize(rows: DataFrame, within: StoragePath | None = None) -> DataFrame:
    """Write the DataFrame to Parquet on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from
    column pruning, and Spark chooses join strategies from the table's actual size. The data is kept
    until the application exits or, if ``within`` is given, for the lifetime of that directory.
    """
    spark = rows.sparkSession
    table_dir = within / uuid.uuid4().hex if within else create_scratch_dir(spark)
    rows.write.parquet(table_dir.path)
    return spark.read.schema(rows.schema).parquet(table_dir.path)


@cache
def _create_scratch_dir_in(shared: StoragePath) -> StoragePath:
    return shared.create_temporary("iocflow-scratch")
