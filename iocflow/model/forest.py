"""Training, inference and persistence for the class-weighted random forest."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    size,
    struct,
    xxhash64,
)

from iocflow.model.features import (
    FEATURE_NAMES,
    pack_features,
    unpacked_rows,
    unpack_feature_vector,
)
from iocflow.model.growing import train_forest
from iocflow.model.stored import StoredForest
from iocflow.model.trees import ForestParams
from iocflow.schema import SEVERITIES
from iocflow.settings import PER_ROW_FIT_THRESHOLD
from iocflow.sources.files import StoragePath, VersionedPath
from iocflow.sources.scratch import materialize, create_scratch_dir

SEED = 42
MAX_TRAINING_ROWS = 10_000_000

# A node becomes a leaf when none of its sampled features can split it. Most features here are
# sparse flags, so the usual square-root feature subset produces trees that are too shallow.
_FOREST_PARAMS = ForestParams(
    trees=200, max_depth=15, min_leaf_rows=2, features_one_in=3, seed=SEED
)


class ModelNotFoundError(FileNotFoundError):
    """Raised when the requested severity model doesn't exist or none has been trained yet."""


def compute_class_weights(counts_df: DataFrame) -> DataFrame:
    """Sum ``rows`` into ``records`` per ``label``, and compute the balanced class ``weight`` that
    gives every label the same total weight."""
    label_counts = counts_df.groupBy("label").agg(F.sum("rows").alias("records"))
    totals = label_counts.agg(
        collect_list(struct("label", "records")).alias("labels"),
        F.sum("records").alias("total"),
    )
    weight = col("total") / (col("records") * size("labels"))
    return totals.select("*", inline("labels")).select(
        "label", "records", weight.alias("weight")
    )


@dataclass(frozen=True)
class SeverityModel:
    """A fitted random forest and the names of its input features."""

    forest: StoredForest
    features: Sequence[str]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str] = FEATURE_NAMES,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> SeverityModel:
        """Fit on a materialized table of examples with ``row_id``, ``label`` and ``features``.

        Larger inputs are downsampled to about ``max_training_rows`` using a seeded hash of the row
        id. The sample is stratified with an equal quota per label; rare labels keep all their rows.
        """
        counts = dict(examples.groupBy("label").count().collect())
        quotas = _allocate_sample_quotas(counts, max_training_rows)
        sample_size = sum(quotas.values())
        uniform_hash = (
            xxhash64(lit("training rows"), lit(SEED), "row_id") / 2.0**64 + 0.5
        )
        sample_fraction = _lookup_by_label(
            {label: quotas[label] / counts[label] for label in counts}
        )
        weights = {
            label: sample_size / (len(quotas) * quota)
            for label, quota in quotas.items()
        }
        sample_df = examples.where(uniform_hash <= sample_fraction)
        if sample_size <= PER_ROW_FIT_THRESHOLD.of(examples.sparkSession):
            return cls(
                _fit_with_spark_ml(
                    sample_df.withColumn("weight", _lookup_by_label(weights)),
                    sample_size,
                ),
                features,
            )
        return cls(
            train_forest(
                _tally(sample_df, features),
                _to_label_ordered_list(weights),
                _FOREST_PARAMS,
            ),
            features,
        )

    @staticmethod
    def load(models_dir: StoragePath, version: str | None = None) -> SeverityModel:
        """Load the model at ``version`` (a timestamp or a path), defaulting to the latest."""
        saved = (
            models_dir.resolve(version)
            if version
            else VersionedPath(models_dir / "latest").current()
        )
        if saved is None:
            raise ModelNotFoundError(f"no trained model in {models_dir.path}")
        if not (saved / "features.json").exists():
            raise ModelNotFoundError(f"no model at {saved.path}")
        return _read(saved)

    def save(self, models_dir: StoragePath, timestamp: str) -> StoragePath:
        """Save the model under ``timestamp``, mark it as the latest, and return its path."""
        version_dir = models_dir / timestamp
        self.forest.save((version_dir / "forest").path)
        version_dir.write_note("features.json", list(self.features))
        VersionedPath(models_dir / "latest").point_to(version_dir)
        return version_dir

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature with its impurity-based importance, most important first."""
        scores = self.forest.importances(len(self.features))
        return sorted(
            zip(self.features, scores, strict=True), key=lambda pair: -pair[1]
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and its ``confidence`` to unified records."""
        return self._with_packed_votes(records, pack_features(self.features))

    def vote(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and its ``confidence`` to rows with precomputed ``features``."""
        if "packed" in examples.columns:
            return self._with_packed_votes(examples, col("packed"))
        return _with_prediction(examples, self.forest.vote(vector_to_array("features")))

    def _with_packed_votes(self, df: DataFrame, packed: Column) -> DataFrame:
        # The bitmask is passed to the UDF as a double, which represents up to 53 flags exactly.
        prediction = self.forest.vote(
            array("_packed.*"), partial(unpacked_rows, names=self.features)
        )
        return _with_prediction(df.withColumn("_packed", packed), prediction).drop(
            "_packed"
        )


def _with_prediction(df: DataFrame, prediction: Column) -> DataFrame:
    return df.withColumn("_vote", prediction).select(
        *df.columns,
        col("_vote.label").alias("predicted_label"),
        F.round("_vote.probability", 3).alias("confidence"),
    )


def _tally(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the ``rows`` per distinct ``features`` and ``label``, and materialize the counts."""
    row_count = count("*").alias("rows")
    if "packed" not in examples.columns:
        return materialize(examples.groupBy("features", "label").agg(row_count))
    # Repartition because packed rows are so small that Spark would unpack them all in one task.
    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    counts_df = materialize(
        examples.groupBy("packed", "label").agg(row_count).repartition(num_partitions)
    )
    return counts_df.select(
        unpack_feature_vector(features).alias("features"), "label", "rows"
    )


def _fit_with_spark_ml(examples: DataFrame, num_rows: int) -> StoredForest:
    """Fit a forest with Spark ML on about ``num_rows`` examples, each with a ``weight``."""
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(SEVERITIES)}}
    label = col("label").cast("double").alias("label", metadata=label_metadata)
    # Each partition adds histograms to merge, so the partition count scales with sqrt(num_rows).
    # Deterministic partitioning keeps the fit reproducible, even if a lost partition is recomputed.
    training_df = (
        examples.repartition(math.isqrt(num_rows) // 28 + 1, "row_id")
        .sortWithinPartitions("row_id")
        .select("features", label, "weight")
    )
    estimator = RandomForestClassifier(
        **_FOREST_PARAMS.of_forest, cacheNodeIds=True, checkpointInterval=50
    )
    model_dir = create_scratch_dir(examples.sparkSession)
    estimator.fit(training_df).save(model_dir.path)
    return StoredForest(model_dir, training_df.withColumn("rows", lit(1)))


# Cached because saved versions are immutable and consecutive runs score with the same one.
@lru_cache(maxsize=1)
def _read(saved: StoragePath) -> SeverityModel:
    return SeverityModel(
        StoredForest(saved / "forest"), saved.read_note("features.json")
    )


def _allocate_sample_quotas(counts: dict[int, int], budget: int) -> dict[int, int]:
    """Split a row budget evenly across labels, redistributing the unused quota of rare labels."""
    quotas = {}
    for label in sorted(counts, key=lambda label: (counts[label], label)):
        fair_share = (budget - sum(quotas.values())) // (len(counts) - len(quotas))
        quotas[label] = min(counts[label], max(fair_share, 1))
    return quotas


def _to_label_ordered_list(values: dict[int, float]) -> list[float]:
    return [values.get(label, 0.0) for label in range(len(SEVERITIES))]


def _lookup_by_label(values: dict[int, float]) -> Column:
    return get(lit(_to_label_ordered_list(values)), "label")
