"""Tests for language identification: Viterbi versus brute force, spans, and edge cases."""

from itertools import pairwise, product

import numpy as np
import pytest

from iocflow.llm.language import LanguageModel, viterbi_decode
from tests.llm.corpus import SYLLABLES, make_edge_case_rows, generate_prose
from tests.support import collect_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identify(table):
    rows = [
        (generate_prose(i, 60, language), language)
        for language in SYLLABLES
        for i in range(20)
    ]
    edge_cases = [(None, "es"), ("", "es"), (generate_prose(0, 9_000, "de"), None)]
    model = LanguageModel.fit(table(rows + edge_cases, LABELLED_SCHEMA))

    def predict(*texts):
        predictions_df = table(enumerate(texts)).select("doc_id", model.identify())
        return [prediction for _, prediction in sorted(predictions_df.collect())]

    return predict


@pytest.mark.parametrize("penalty", [0, 0.4, 1.5, 100])
def test_viterbi_matches_brute_force_optimum(penalty):
    counts = np.array([3, 0, 7, 1, 7, 5, 0, 2, 6])
    scores = np.random.default_rng(0).normal(size=(counts.sum(), 3))
    labels = viterbi_decode(scores, counts, penalty)

    def score_path(doc_scores, path):
        switches = sum(prev != curr for prev, curr in pairwise(path))
        return (
            sum(row[label] for row, label in zip(doc_scores, path)) - penalty * switches
        )

    for doc_scores, path in zip(
        *(np.split(array, counts.cumsum()) for array in (scores, labels))
    ):
        best = max(
            score_path(doc_scores, p) for p in product(range(3), repeat=len(doc_scores))
        )
        assert score_path(doc_scores, path) == pytest.approx(best)


def test_identifies_unseen_texts_case_insensitively(identify):
    cases = [(language, seed) for language in SYLLABLES for seed in range(100, 125)]
    predictions = identify(
        *(generate_prose(seed, 4, language).title() for language, seed in cases)
    )
    assert [pred.language for pred in predictions] == [
        language for language, _ in cases
    ]
    assert min(pred.score for pred in predictions) > 0.99


def test_splits_mixed_text_into_spans_ignoring_isolated_word(identify):
    german = f"{generate_prose(1, 30, 'de')} {generate_prose(2, 1, 'en')} {generate_prose(3, 30, 'de')}"
    parts = [
        ("es", generate_prose(4, 12, "es")),
        ("de", german),
        ("ru", generate_prose(5, 1, "ru")),
    ]
    text = "\U0001f600 " + ", 42 ".join(part for _, part in parts) + "!"
    (prediction,) = identify(text)
    assert [
        (span.language, text[span.start : span.end]) for span in prediction.spans
    ] == parts
    n_letters = [sum(map(str.isalpha, value)) for value in (german, text)]
    assert (prediction.language, prediction.score) == (
        "de",
        pytest.approx(n_letters[0] / n_letters[1]),
    )


def test_long_text_is_classified_without_truncation(identify):
    (prediction,) = identify(
        f"{generate_prose(0, 20_000, 'en')} {generate_prose(0, 30_000, 'es')}"
    )
    assert (prediction.language, len(prediction.spans)) == ("es", 2)


def test_only_texts_without_letters_are_undetermined(identify):
    texts = [
        *(text for _, text in make_edge_case_rows()),
        "12 ٣ \xb2 \u0301 \U0001f600",
    ]
    for text, prediction in zip(texts, identify(*texts), strict=True):
        if any(map(str.isalpha, text or "")):
            assert prediction.language in SYLLABLES
            assert 0 < prediction.score <= 1
        else:
            assert prediction == ("und", 0, [])
    assert identify(None, "") == [("und", 0, [])] * 2


def test_unknown_script_falls_back_to_most_frequent_language(identify):
    (prediction,) = identify("สว")
    assert (prediction.language, prediction.score) == ("es", pytest.approx(0.25))


def test_model_without_training_data_predicts_undetermined(table):
    model = LanguageModel.fit(table([], LABELLED_SCHEMA))
    assert table([(1, "words")]).select(model.identify()).first()[0].language == "und"
    assert collect_rows(table([]).select(model.identify())) == []
