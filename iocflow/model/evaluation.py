"""Model evaluation metrics. Classification metrics are computed from *outcomes*: ``label``,
``predicted_label`` and the number of ``rows`` with that pair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    try_divide,
)

from iocflow.functions.numbers import finite, safe_divide, sum_if
from iocflow.functions.severity import is_severe, severity_to_label, label_to_severity
from iocflow.schema import HIGH_SEVERITIES, SEVERITIES

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def get_prediction_outcomes(scored_df: DataFrame) -> DataFrame:
    """Return one outcome row for each record with a valid predicted severity."""
    return scored_df.where(col("predicted_severity").isin(*SEVERITIES)).select(
        severity_to_label().alias("label"),
        severity_to_label("predicted_severity").alias("predicted_label"),
        lit(1).alias("rows"),
    )


def accuracy() -> Column:
    """Return an aggregate over outcomes for the fraction of rows predicted correctly."""
    return safe_divide(
        sum_if(col("label") == col("predicted_label"), "rows"), F.sum("rows")
    )


def block_error_aggregates() -> list[Column]:
    """Return aggregates over outcomes that count false negative and false positive blocks."""
    should_block, is_blocked = (
        label_to_severity(n).isin(*HIGH_SEVERITIES)
        for n in ("label", "predicted_label")
    )
    return [
        sum_if(should_block & ~is_blocked, "rows").alias("missed_blocks"),
        sum_if(is_blocked & ~should_block, "rows").alias("wrong_blocks"),
    ]


def compute_confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Return each (true, predicted) severity pair's record count and share of its true class."""
    true_class_total = F.sum("rows").over(Window.partitionBy("label"))
    return _aggregate_class_pairs(outcomes).select(
        label_to_severity("label").alias("true_severity"),
        label_to_severity("predicted_label").alias("predicted_severity"),
        col("rows").alias("records"),
        safe_divide("rows", true_class_total).alias("true_share"),
    )


def compute_class_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted means, and accuracy."""
    is_actual = col("label") == col("of")
    is_predicted = col("predicted_label") == col("of")
    true_positives = sum_if(is_actual & is_predicted, "rows")
    support = sum_if(is_actual, "rows")
    predicted_count = sum_if(is_predicted, "rows")
    class_metrics = (
        _aggregate_class_pairs(outcomes)
        .withColumn("of", explode(lit(list(range(len(SEVERITIES))))))
        .groupBy("of")
        .agg(
            safe_divide(true_positives, predicted_count).alias("precision_score"),
            safe_divide(true_positives, support).alias("recall_score"),
            safe_divide(2 * true_positives, support + predicted_count).alias(
                "f1_score"
            ),
            support.alias("support"),
            accuracy().alias("accuracy"),
        )
    )
    # Each class contributes to three report rows, each computed as a weighted mean.
    report_weights = create_map(
        *(label_to_severity("of"), lit(1)),
        *(lit("macro avg"), lit(1)),
        *(lit("weighted avg"), col("support")),
    )
    weight = col("weight")
    return (
        class_metrics.select("*", explode(report_weights).alias("class_name", "weight"))
        .groupBy("class_name")
        .agg(
            *(
                safe_divide(F.sum(weight * col(name)), F.sum(weight)).alias(name)
                for name in _METRIC_COLUMNS
            ),
            F.sum("support").alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def summary(scored_df: DataFrame) -> DataFrame:
    """Return one row with the per-class prediction counts, flagged count and mean confidence."""
    total = count("*")
    flagged = count_if("block_recommended")
    return scored_df.agg(
        total.alias("total"),
        *(
            count_if(col("predicted_severity") == n).alias(f"{n}_count")
            for n in SEVERITIES
        ),
        flagged.alias("flagged"),
        F.round(try_divide(100 * flagged, total), 1).alias("flagged_percent"),
        F.round(avg(finite("confidence")), 3).alias("avg_confidence"),
    )


def compute_calibration(scored_df: DataFrame) -> DataFrame:
    """Compute the accuracy and false positive block count per confidence bin of width 0.1."""
    confidence = col("confidence")
    flagged = col("block_recommended")
    # Comparing against each bin edge is exact, whereas 0.8999999999999999 * 10 rounds to 9.
    confidence_bin = sum((confidence >= edge / 10).cast("int") for edge in range(1, 10))
    is_correct = col("predicted_severity").eqNullSafe(col("severity"))
    return (
        scored_df.where(
            col("predicted_severity").isNotNull() & confidence.between(0, 1)
        )
        .groupBy(confidence_bin.alias("band"))
        .agg(
            count("*").alias("records"),
            avg(confidence).alias("avg_confidence"),
            avg(is_correct.cast("int")).alias("agreement"),
            count_if(flagged).alias("flagged"),
            count_if(flagged & ~is_severe().eqNullSafe(True)).alias("wrongly_flagged"),
        )
    )


def _aggregate_class_pairs(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcomes to exactly one row per class pair, zero-filling missing pairs."""
    num_classes = len(SEVERITIES)
    zero_counts = outcomes.sparkSession.range(
        num_classes**2, numPartitions=1
    ).selectExpr(
        f"int(id DIV {num_classes}) AS label",
        f"int(id % {num_classes}) AS predicted_label",
        "0 AS rows",
    )
    return (
        outcomes.select(*zero_counts.columns)
        .union(zero_counts)
        .groupBy("label", "predicted_label")
        .agg(F.sum("rows").alias("rows"))
    )
