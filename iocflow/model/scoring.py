"""Batch scoring: predict each record's severity with a saved model and recommend blocks."""

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, when

from iocflow.functions.severity import is_severe, label_to_severity
from iocflow.model import evaluation
from iocflow.model.forest import SeverityModel
from iocflow.schema import PREDICTION_SCHEMA, HIGH_SEVERITIES, SEVERITIES
from iocflow.sources.files import StoragePath, create_empty_df
from iocflow.sources.tables import read_records
from iocflow.workspace import Workspace

logger = logging.getLogger(__name__)

# The score reported for each predicted severity.
PREDICTED_SCORES = {
    "info": 0.5,
    "low": 3.0,
    "medium": 5.5,
    "high": 8.0,
    "critical": 9.5,
}


def score(model: SeverityModel, records: DataFrame) -> DataFrame:
    """Append the four prediction columns to unified records, in one scan with no shuffle."""
    severity = label_to_severity("predicted_label")
    scores = lit([PREDICTED_SCORES[name] for name in SEVERITIES])
    return model.predict(records).select(
        *(name for name in records.columns if name not in PREDICTION_SCHEMA),
        severity.alias("predicted_severity"),
        get(scores, "predicted_label").alias("predicted_score"),
        "confidence",
        severity.isin(*HIGH_SEVERITIES).alias("block_recommended"),
    )


def compare_models(
    records: DataFrame, old_model: SeverityModel | None, new_model: SeverityModel | None
) -> DataFrame:
    """Append each model's severity and confidence, and the ``block_change`` from old to new.

    The change is ``added``, ``lifted`` or ``none``. Columns that need a missing model are null.
    """
    for prefix, model in (("old", old_model), ("new", new_model)):
        null_predictions = {
            "predicted_label": lit(None).cast("int"),
            "confidence": lit(None),
        }
        predicted_df = (
            model.predict(records) if model else records.withColumns(null_predictions)
        )
        records = predicted_df.select(
            *records.columns,
            label_to_severity("predicted_label").alias(f"{prefix}_severity"),
            col("confidence").cast("double").alias(f"{prefix}_confidence"),
        )
    was_blocked = is_severe("old_severity")
    is_blocked = is_severe("new_severity")
    change = (
        when(was_blocked == is_blocked, "none")
        .when(was_blocked < is_blocked, "added")
        .when(was_blocked > is_blocked, "lifted")
    )
    return records.withColumn("block_change", change)


def score_table(
    data_path: str,
    models_dir: StoragePath,
    out_path: str | None = None,
    version: str | None = None,
) -> dict[str, Any]:
    """Score the table at ``data_path`` with model ``version`` (default: latest); return a summary.

    If ``out_path`` is given, the scored rows are written there as Parquet; it must not exist yet.
    Raises ``ModelNotFoundError`` if there is no model, unless the table is empty.
    """
    spark = models_dir.spark
    records = read_records(spark, data_path)
    if records.isEmpty():
        scored_df = create_empty_df(spark, dict(records.dtypes) | PREDICTION_SCHEMA)
    else:
        scored_df = score(SeverityModel.load(models_dir, version), records)
    if out_path is not None:
        scored_df.write.parquet(out_path)
        scored_df = spark.read.schema(scored_df.schema).parquet(out_path)
    summary = evaluation.summary(scored_df).first().asDict()
    logger.info("scored %s: %s", data_path, summary)
    return summary


def replace_scored_table(
    data_path: str, workspace: Workspace, version: str | None = None
) -> dict[str, Any]:
    """Run ``score_table`` and publish the result as the table that the firewall update reads."""
    with workspace.scored.replacing() as staging_dir:
        return score_table(data_path, workspace.models, staging_dir.path, version)
