"""Order-preserving text I/O: writing sorted lists and reading logs with line numbers.

Each output is a directory of part files. Concatenate them in name order (``cat part-*`` or
``hadoop fs -getmerge``) to get the full text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    unix_micros,
)

from iocflow.operators.keyed import union_by_name
from iocflow.operators.ordering import with_row_number, top
from iocflow.schema import LOG_LINE_SCHEMA
from iocflow.sources.files import StoragePath, create_empty_df
from iocflow.sources.scratch import materialize
from iocflow.sources.tables import escape_glob

LINES_PER_PART = 1_000_000


def write_text(
    target: StoragePath,
    header: Sequence[str],
    body_df: DataFrame,
    body_row_count: int,
    footer: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write the header, the body's ``line`` column ordered by ``sort_key``, and the footer.

    Range partitions of about ``lines_per_part`` rows are sorted and written in parallel.
    """

    def create_literal_df(lines: Sequence[str]) -> DataFrame:
        return body_df.sparkSession.range(len(lines[:1])).select(
            lit("\n".join(lines)).alias("line")
        )

    sections = (
        create_literal_df(header),
        body_df.select("sort_key", "line"),
        create_literal_df(footer),
    )
    text_df = union_by_name(
        df.withColumn("section", lit(i)) for i, df in enumerate(sections)
    )
    partitioned_df = text_df.repartitionByRange(
        body_row_count // lines_per_part + 1, "section", "sort_key"
    )
    target.write_once(
        partitioned_df.sortWithinPartitions("section", "sort_key")
        .select("line")
        .write.text
    )


def read_lines(source: StoragePath, whole: bool = False) -> DataFrame:
    """Read one unordered ``line_text`` row per line (per file if ``whole``); empty if missing."""
    if not source.exists():
        return create_empty_df(source.spark, {"line_text": "string"})
    return source.spark.read.text(source.path, wholetext=whole).toDF("line_text")


def read_log(source: StoragePath, last: int | None = None) -> DataFrame:
    """Read a log file or directory as ``line_no`` and ``line_text``. A missing log reads as empty.

    Files are ordered oldest first. If ``last`` is set, only that many trailing lines are returned
    and numbered, and only the most recent files are opened.
    """
    if not source.exists():
        return create_empty_df(source.spark, LOG_LINE_SCHEMA)
    paths = _list_latest_files(source, last) if last else None
    lines_df = source.spark.read.text(paths or source.path).select(
        unix_micros("_metadata.file_modification_time").alias("written"),
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("in_block"),
        col("value").alias("line_text"),
    )
    sort_cols = ["written", "file_name", "file_block_start", "in_block"]
    if last is None:
        return with_row_number(materialize(lines_df), sort_cols, "line_no").select(
            *LOG_LINE_SCHEMA
        )
    tail_df = lines_df.orderBy(*map(desc, sort_cols)).limit(last)
    numbered_df = top(tail_df, last, *sort_cols)
    return numbered_df.select(col("place").cast("bigint").alias("line_no"), "line_text")


def _list_latest_files(source: StoragePath, min_lines: int) -> list[str]:
    """List enough of the most recent files to cover ``min_lines``, or all if the log is shorter."""
    files_df = source.spark.read.format("binaryFile").load(source.path)
    sorted_df = files_df.orderBy(desc("modificationTime"), desc("path")).select("path")
    file_limit = 1
    while True:
        paths = [escape_glob(path) for (path,) in sorted_df.take(file_limit)]
        if (
            len(paths) < file_limit
            or source.spark.read.text(paths).limit(min_lines).count() == min_lines
        ):
            return paths
        file_limit *= 4
