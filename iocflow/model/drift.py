"""Feature drift detection between incoming records and the model's training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    least,
    lit,
    ln,
    posexplode,
    when,
)

from iocflow.model.features import FEATURE_NAMES, FEATURES
from iocflow.operators.keyed import union_by_name

# Conventional thresholds for the population stability index (PSI).
_PSI_SHIFT_THRESHOLD = 0.1
_PSI_DRIFT_THRESHOLD = 0.25

# Added to every count so that a bin present in only one dataset doesn't make the PSI infinite.
_SMOOTHING = 0.5

# Binning for the continuous features. Scores use bins of width 0.1 plus a separate bin for zero, so
# no bin spans two severity bands. Description lengths use bins of 20 characters.
_BIN_EXPRESSIONS = {
    "severity_score": "if({0} > 0, floor(least({0}, 10.1D) * 10 + 1e-9) + 1, 0)",
    "desc_length": "floor({0} * 25 + 1e-9)",
}


def compute_feature_psi(training_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute each feature's population stability index between two tables of unified records.

    The ``verdict`` is ``stable``, ``shifted`` or ``drifted``; ``drifted`` calls for retraining.
    Records are pre-aggregated by bin combination, so only the distinct combinations are exploded
    into 41 features. Returns no rows if either table is empty.
    """
    datasets = {"trained": training_df, "arriving": incoming_df}
    bin_cols = [
        expr(_BIN_EXPRESSIONS.get(name, "{0}").format(f"({sql})"))
        for name, sql in FEATURES.items()
    ]
    combination_counts = union_by_name(
        df.groupBy(array(*bin_cols).alias("bins")).agg(count("*").alias(dataset))
        for dataset, df in datasets.items()
    )
    bin_counts = (
        combination_counts.fillna(0)
        .select(*datasets, posexplode("bins").alias("place", "bin"))
        .groupBy("place", "bin")
        .agg(*(F.sum(dataset).alias(dataset) for dataset in datasets))
    )

    def compute_proportion(dataset: str) -> Column:
        smoothed = col(dataset) + _SMOOTHING
        return smoothed / F.sum(smoothed).over(Window.partitionBy("place"))

    expected, actual = map(compute_proportion, datasets)
    psi = col("stability_index")
    verdict = when(psi >= _PSI_DRIFT_THRESHOLD, "drifted").when(
        psi >= _PSI_SHIFT_THRESHOLD, "shifted"
    )
    return (
        bin_counts.withColumn("part", (actual - expected) * ln(actual / expected))
        .groupBy(get(lit(list(FEATURE_NAMES)), "place").alias("feature"))
        .agg(
            F.round(F.sum("part"), 6).alias("stability_index"),
            least(*map(F.sum, datasets)).alias("smaller_side"),
        )
        .where(col("smaller_side") > 0)
        .select("feature", psi, verdict.otherwise("stable").alias("verdict"))
    )
