"""Test StoredForest predictions against the native Spark ML model."""

import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array_max, col, expr

from iocflow.model.stored import StoredForest
from tests.support import assert_same_rows


def test_predictions_match_spark_ml_without_loading_native_model(
    spark, workspace, monkeypatch
):
    features_col = expr("array(double(id % 7), double(id % 11), double(id % 2))")
    label_col = expr("double((id % 7 + pmod(hash(id), 2)) % 3)").alias("label")
    df = spark.range(600, numPartitions=2).withColumn(
        "features", array_to_vector(features_col)
    )
    model = RandomForestClassifier(numTrees=9, seed=1).fit(
        df.select("features", label_col)
    )
    model.save(workspace.models.path)
    max_probability = array_max(vector_to_array("probability"))
    expected_df = model.transform(df).select(
        "id", col("prediction").cast("int"), max_probability
    )

    monkeypatch.setattr(RandomForestClassificationModel, "load", None)
    predictions_df = df.select(
        "id", StoredForest(workspace.models).vote(features_col).alias("vote")
    )
    assert_same_rows(
        predictions_df.select("id", "vote.*").collect(), expected_df.collect()
    )


def test_duplicate_feature_vectors_are_scored_once_per_task(
    spark, workspace, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    features_col = expr("array(double(id % 7))")
    label_col = expr("double(id % 7 > 2)").alias("label")
    df = spark.range(700, numPartitions=1)
    classifier = RandomForestClassifier(numTrees=3, seed=1)
    model = classifier.fit(
        df.select(array_to_vector(features_col).alias("features"), label_col)
    )
    model.save(workspace.models.path)
    scored_count = spark.sparkContext.accumulator(0)

    def count_scored_rows(features):
        scored_count.add(len(features))
        return features

    predictions_df = df.select(
        "id",
        StoredForest(workspace.models).vote(features_col, count_scored_rows)["label"],
    )
    assert_same_rows(
        predictions_df.collect(), [(i, int(i % 7 > 2)) for i in range(700)]
    )
    assert scored_count.value == 7
