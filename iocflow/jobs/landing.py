"""Load the JSON response files saved by a collector into a feed's responses table."""

from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, get_json_object, lit

from iocflow.feeds.base import Feed
from iocflow.functions.text import coalesce_text
from iocflow.functions.times import to_utc_ntz
from iocflow.operators.ordering import with_row_number
from iocflow.sources.files import StoragePath
from iocflow.sources.scratch import materialize
from iocflow.sources.tables import TABLE_SCHEMAS, get_table_path


def land_files(
    feed: Feed, input_dir: StoragePath, landing_dir: str, run_id: int
) -> int:
    """Append each file in ``input_dir`` as one response of a collection run and return the count.

    Response IDs and page numbers follow file modification time, oldest first. For lookups, the
    indicator is inferred from the response body. A run that is already in the table is skipped.
    """
    if not input_dir.exists():
        raise FileNotFoundError(f"no answers at {input_dir.path}")
    schema = TABLE_SCHEMAS[feed.responses_table]
    table = StoragePath(
        input_dir.spark, get_table_path(landing_dir, feed.responses_table)
    )
    is_current_run = col("run_id") == run_id
    table_stats_df = table.read_parquet(schema).agg(
        F.max("response_id"), bool_or(is_current_run)
    )
    max_response_id, run_exists = table_stats_df.first()
    if run_exists:
        return 0

    files_df = input_dir.spark.read.text(input_dir.path, wholetext=True).select(
        to_utc_ntz(col("_metadata.file_modification_time")).alias("fetched_at"),
        "_metadata.file_path",
        col("value").alias("body"),
    )
    bodies_df = materialize(files_df)
    responses_df = with_row_number(
        bodies_df, ["fetched_at", "file_path"], "place"
    ).withColumns(
        {
            "response_id": col("place") + (max_response_id or 0),
            "run_id": lit(run_id).cast("bigint"),
            "http_status": lit(200),
            "page_no": col("place").cast("int"),
            "indicator": coalesce_text(get_json_object("body", "$.data.id")),
            "indicator_type": coalesce_text(
                get_json_object("body", "$.data.type"), "unknown"
            ),
        }
    )
    responses_df.select(*schema).write.mode("append").parquet(table.path)
    return bodies_df.count()
