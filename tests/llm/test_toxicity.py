"""Tests for voters, the label model and the toxicity classifier. All abusive text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from iocflow.llm.label_model import LabelModel
from iocflow.llm.toxicity import ToxicityModel, drop_toxic
from iocflow.llm.voters import ENGLISH_VOTERS, LexiconVoter, TermIndex
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support import assert_same_rows, collect_rows

LABEL_SCHEMA = "doc_id bigint, label int"
TOXIC_WORDS = {
    "en": ["idiot", "moron", "stupid", "worthless", "blorf"],
    "de": ["zorkel", "zorkig", "zorkum", "gnurp"],
}


def _make_text(doc_id):
    """Generate a text that is toxic for every fifth ID and German for odd IDs."""
    language = ("en", "de")[doc_id % 2]
    rng = random.Random(doc_id)
    tokens = words(doc_id, rng.randrange(20, 150), language)
    tokens += rng.choices(TOXIC_WORDS[language], k=4 if doc_id % 5 == 0 else 0)
    return " ".join(rng.sample(tokens, len(tokens)))


def test_each_voter_detects_its_abuse_category():
    expected = {
        "What an IDIOT.": {"insult"},
        "you're a stupid loser": {
            "insult",
            "contempt",
            "repeated abuse",
            "abuse of the reader",
        },
        "Oh, shut up, sh*t happens": {"threat or dismissal", "masked profanity"},
        "Idiomatic shitake in Scunthorpe": set(),
        "": set(),
    }
    terms = TermIndex(pa.array(list(expected)))
    actual = [
        {voter.name for voter in ENGLISH_VOTERS if voter(terms)[i]} for i in range(5)
    ]
    assert actual == list(expected.values())
    assert LexiconVoter("stem", ("idio*",))(terms).tolist() == [
        True,
        False,
        False,
        True,
        False,
    ]
    with pytest.raises(ValueError, match="one word"):
        LexiconVoter("phrase", ("two words",))(terms)


def test_lexicon_lookup_returns_first_match_without_building_vocabulary(monkeypatch):
    texts = [words(i, 300, "de") for i in range(20)]
    patterns = (
        word[: 3 + i % 3] + "*" if i % 2 else word for i, word in enumerate(texts[0])
    )
    lexicon = tuple(dict.fromkeys(patterns))
    expected = []
    for doc_idx, text in enumerate(texts):
        for word in text:
            forms = {
                word,
                *(word[:size] + "*" for size in (3, 4, 5) if size <= len(word)),
            }
            expected += [
                (doc_idx, i) for i, term in enumerate(lexicon) if term in forms
            ][:1]

    monkeypatch.setattr("iocflow.llm.voters.distinct", None)
    actual = TermIndex(pa.array([" ".join(text) for text in texts])).occurrences(
        lexicon
    )
    assert list(zip(*actual)) == expected


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.3
    rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.7, 0.6], [0.02, 0.05, 0.05, 0.02, 0.15]
    )
    votes = (rng.random(rates.shape) < rates).astype(int)
    correlated_votes = votes[:, 4] ^ (rng.random(len(votes)) < 0.02)
    votes = np.column_stack([votes, correlated_votes])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))

    assert model.accuracies == pytest.approx(
        [y_true[col == 1].mean() for col in votes.T], abs=0.04
    )
    assert model.correlations[4, 5] > 0.9
    assert abs(model.correlations[0, 1]) < 0.05
    correlated, independent = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated < 0.1 < 0.9 < independent


def test_learns_new_language_from_labels_despite_duplicate_toxic_docs(
    table, as_if_large
):
    toxic_text = f"{generate_prose('rant', 400)} {'idiot moron ' * 5}"
    duplicates = [(i, toxic_text) for i in range(1_000, 1_300)]
    rows = [
        *((i, _make_text(i)) for i in range(600)),
        *duplicates,
        *make_edge_case_rows(),
    ]
    labels = [
        *((i, int(i % 5 == 0)) for i in range(300)),
        *((i, 1) for i, _ in duplicates),
    ]
    docs = table(rows)
    model = ToxicityModel.fit(
        docs, table([*labels, (None, 1), (9_000, None), (9_001, 0)], LABEL_SCHEMA)
    )

    clean = [*((i, _make_text(i)) for i in range(600) if i % 5), *make_edge_case_rows()]
    assert_same_rows(
        drop_toxic(docs, model).collect(),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in clean],
    )
    unseen = [
        "zorkos und zorkas zorkis",
        generate_prose(0, 100_000) + " idiot moron" * 20,
    ]
    assert drop_toxic(table(enumerate(unseen)), model).isEmpty()


def test_mines_terms_from_distinct_docs_with_shared_footer(table, as_if_large):
    footer = generate_prose("footer", 40)
    slang = [f"{letter}ux{letter}" for letter in "bcdfghjklm"]
    rows = [
        (
            i,
            f"{generate_prose(i, 30)} {slang[i // 10 % 10] if i % 10 == 0 else ''} {footer}",
        )
        for i in range(600)
    ]
    labels = table(
        [(doc_id, int(doc_id % 10 == 0)) for doc_id, _ in rows], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(table(rows), labels)
    (mined_terms,) = (
        voter.lexicon for voter in model.voters if voter.name == "mined words"
    )
    assert set(slang) <= set(mined_terms)


def test_classifier_learns_out_of_lexicon_words_without_labels(table):
    docs = table([(i, _make_text(i)) for i in range(0, 1_200, 2)])
    model = ToxicityModel.fit(docs, table([], LABEL_SCHEMA))
    test_docs = table(
        enumerate([generate_prose(1, 40) + " blorf" * 4, generate_prose(1, 40), None])
    )
    assert collect_rows(drop_toxic(test_docs, model), "doc_id") == [(1,), (2,)]


def test_keeps_all_docs_when_corpus_has_no_toxicity(table):
    for rows in ([(None, "words")], [(1, None), (2, "")]):
        docs = table(rows)
        assert drop_toxic(
            docs, ToxicityModel.fit(docs, table([], LABEL_SCHEMA))
        ).count() == len(rows)
