"""Spark session setup for the CLI and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings don't affect results, so the library also works in an externally created session.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Query plans expose indicator values, so the Spark UI is opt-in.
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates several hundred classes, and a stream reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(app_name: str = "iocflow") -> SparkSession:
    """Get or create the Spark session. Settings passed to ``spark-submit`` take precedence."""
    # This also connects to the JVM, without which SparkConf can't see the submitted settings.
    SparkContext.setSystemProperty("spark.app.name", app_name)
    conf = SparkConf()
    for key, value in SESSION_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent actions concurrently so straggler tasks don't leave the cluster idle.

    Results are returned in input order. All actions finish before any exception is raised.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
