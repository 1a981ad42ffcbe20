"""Tests for the severity classifier: scoring, evaluation metrics and feature drift."""

import math
import statistics

import pytest
from pyspark.sql.functions import lit

from iocflow.model import drift, evaluation, features
from iocflow.model.forest import ModelNotFoundError, SeverityModel
from iocflow.model.scoring import score, score_table
from iocflow.schema import HISTORY_SCHEMA, PREDICTION_SCHEMA
from iocflow.sources.tables import read_table, get_table_path
from tests.support import collect_rows, threat


def _describe_trees(model):
    return model.forest.toDebugString.partition("\n")[2]


def test_scoring_requires_model_unless_table_is_empty(spark, tables, workspace):
    input_path = get_table_path(tables.path, "threats")
    output_path = workspace.table("scored").path
    tables.add("threats")
    assert score_table(input_path, workspace.models, output_path)["total"] == 0
    assert spark.read.parquet(output_path).columns == [
        *HISTORY_SCHEMA,
        *PREDICTION_SCHEMA,
    ]
    tables.add("threats", [threat("x")])
    with pytest.raises(ModelNotFoundError):
        score_table(input_path, workspace.models)


def test_missing_class_counts_as_zero_in_macro_average(spark):
    counts = [(1, 1, 1), (1, 0, 1), (2, 2, 66), (2, 3, 1), (3, 3, 8), (4, 4, 20)]
    confusion_df = spark.createDataFrame(
        counts, "label int, predicted_label int, rows int"
    )
    report = {
        name: metrics
        for name, *metrics in evaluation.compute_class_metrics(confusion_df).collect()
    }
    assert report["info"][:4] == [0, 0, 0, 0]
    expected = [0.777778, 0.697015, 0.720065, 97, 0.979381]
    assert report["macro avg"] == pytest.approx(expected, abs=1e-6)
    assert report["weighted avg"][0] == pytest.approx(0.990836, abs=1e-6)


def test_psi_flags_only_drifted_features(spark, tiny_dir):
    history = read_table(spark, tiny_dir, "threats")
    psi_df = drift.compute_feature_psi(
        history, history.withColumn("description", lit(""))
    )
    assert collect_rows(psi_df.where("stability_index > 0"), "feature", "verdict") == [
        ("desc_length", "drifted")
    ]


@pytest.fixture
def votes_cast(monkeypatch):
    """Record the input row count of each call to `SeverityModel.vote`."""
    row_counts, original_vote = [], SeverityModel.vote

    def count_and_vote(model, rows):
        row_counts.append(rows.count())
        return original_vote(model, rows)

    monkeypatch.setattr(SeverityModel, "vote", count_and_vote)
    return row_counts
