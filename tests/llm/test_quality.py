"""Tests for the CNN quality classifier: gradients, input coverage, and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from iocflow.llm import quality
from iocflow.llm.quality import CHUNK_BYTES, OVERLAP_BYTES, QualityModel
from tests.llm.corpus import make_edge_case_rows, generate_prose, words
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id bigint, label int"


def _make_text(doc_id):
    """Return clean prose for odd IDs and deliberately corrupted prose for even IDs."""
    tokens = words(doc_id, 20 + doc_id % 90)
    corrupted = ["### ".join(tokens), "!! ".join(tokens).upper(), " | ".join(tokens)]
    return " ".join(tokens) if doc_id % 2 else corrupted[doc_id % 3]


@pytest.fixture(scope="module")
def docs(table):
    return table([*((i, _make_text(i)) for i in range(300)), *make_edge_case_rows()])


@pytest.fixture(scope="module")
def labels(table):
    invalid = [
        (None, 1),
        (9_000, None),
        (9_001, 7),
        (9_002, 0),
        (9_002, 1),
        (12_345, 0),
    ]
    return table(
        [*((i, i % 2) for i in range(200)), (1, 1), (8_999, 1), *invalid], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return QualityModel.fit(docs, labels, max_training_rows=120, steps=60)


def test_classifies_held_out_texts_and_scores_edge_cases(docs, model):
    scores = collect_rows(docs.select("doc_id", model.score()))
    assert len(scores) == docs.count()
    assert all(0 <= score <= 1 for _, score in scores)
    assert [round(score) for _, score in scores[200:300]] == [0, 1] * 50
    assert dict(scores)[9_000] == dict(scores)[9_001]


def test_fit_is_independent_of_partitioning(docs, labels, model):
    refitted = QualityModel.fit(
        docs.repartition(5), labels, max_training_rows=120, steps=60
    )
    assert all(
        (refitted.weights[name] == values).all()
        for name, values in model.weights.items()
    )


def test_fit_samples_every_chunk_of_long_text(table, monkeypatch):
    texts = [generate_prose(0, 900).upper(), generate_prose(1, 900)]
    seen = set()
    gradients = QualityModel.gradients

    def gradients_spy(network, chunks, targets):
        seen.update(map(bytes, chunks))
        return gradients(network, chunks, targets)

    monkeypatch.setattr(QualityModel, "gradients", gradients_spy)
    QualityModel.fit(
        table(enumerate(texts)), table([(0, 0), (1, 1)], LABEL_SCHEMA), steps=30
    )
    assert seen == set(map(bytes, quality.chunk_texts(pa.array(texts))[0]))
    assert len(seen) > 100


def test_start_and_end_of_long_text_are_weighted_equally(model):
    good, bad = generate_prose(0, 20_000), "### ".join(words(1, 60_000))
    good_only, bad_first, bad_last = model.probabilities(
        pa.array([good, bad + good, good + bad])
    )
    assert good_only > 0.9
    assert bad_first == pytest.approx(bad_last, abs=0.01)
    assert bad_last < 0.5


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 240, 241, 1_000])
def test_overlapping_chunks_cover_every_byte(size):
    text = generate_prose(size, 400)[:size]
    chunks, (_, n_chunks, _) = quality.chunk_texts(pa.array(["before", text, "after"]))
    decoded = [bytes(chunk).rstrip(b"\xff").decode() for chunk in chunks[1:-1]]
    stride = CHUNK_BYTES - OVERLAP_BYTES
    assert decoded == [text[i * stride :][:CHUNK_BYTES] for i in range(n_chunks)]
    assert (n_chunks - 1) * stride + len(decoded[-1]) == size


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.2, values.shape) for name, values in model.weights.items()
    }
    network = QualityModel(weights)
    targets = np.array([0.0, 1.0])
    texts = pa.array([_make_text(60)[:200], _make_text(61)[:200]])

    def compute_loss():
        return -np.log(np.abs(1 - targets - network.probabilities(texts))).mean()

    for name, gradient in network.gradients(
        quality.chunk_texts(texts)[0], targets
    ).items():
        direction = rng.normal(0, 1e-7, gradient.shape)
        loss_before = compute_loss()
        weights[name] += direction
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_falls_back_to_class_prior_when_a_class_is_missing(table, docs):
    untrained = QualityModel.fit(table([]), table([], LABEL_SCHEMA))
    single_class = QualityModel.fit(docs, table([(1, 1)], LABEL_SCHEMA))
    texts = pa.array(["", "text"])
    assert untrained.probabilities(texts) == pytest.approx([0.5, 0.5])
    assert single_class.probabilities(texts) == pytest.approx([0.75, 0.75])
    assert collect_rows(table([]).select(untrained.score())) == []
