"""A toxicity classifier trained with weak supervision.

1. Lexicons mined from labeled documents supplement the hand-written voters (labeling functions).
2. Every voter is applied to every document. A generative label model estimates voter accuracies and
   correlations from the vote pattern counts.
3. A logistic regression over terms is trained on the posterior labels of both labeled and unlabeled
   documents. It generalizes to words that no voter covers and is the only model used for scoring.

Exact and near duplicates form a cluster (the ``family`` column) whose members split a total sample
weight of 1 equally. Otherwise, one heavily duplicated toxic text would make all its words look toxic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, struct, when

from iocflow.llm.batches import (
    SLICE_BYTES,
    list_array,
    map_text,
    split_batches,
    struct_array,
)
from iocflow.llm.columns import bounded_sample, get_valid_labels, to_valid_utf8
from iocflow.llm.fitting import Weights, optimize_adam, prior_logit, sigmoid
from iocflow.llm.label_model import LabelModel
from iocflow.llm.shipping import Batches, map_batches, map_values
from iocflow.llm.voters import (
    ENGLISH_VOTERS,
    TermIndex,
    Vocabulary,
    Voter,
    build_mined_voters,
)
from iocflow.llm.words import SpanHasher, TokenizedTexts, letters_and_digits
from iocflow.operators.skew import counted_join, lookup_join
from iocflow.sources.scratch import materialize

# Capped because the label model stores a count for every observed vote pattern.
MAX_VOTERS = 20

# Minimum precision and log-likelihood ratio (against the base rate) for a term to count as toxic.
# About 1 in 30,000 terms reaches this ratio by chance.
_MIN_PRECISION, _MIN_EVIDENCE = 0.7, 8.0
_POOLED, _WORDS_PER_TERM_WHEN_DENSE = 2, 100
_POOLED_PENALTY, _TERM_PENALTY = 0.02, 1.0
_TRAINING_STEPS = 400
# Bytes of text per batch, small enough for the working arrays to fit in the CPU cache.
_LOOKUP_BYTES = 1 << 18
# Each odd multiplier defines a different permutation of the shingle hashes.
_MINHASH_MULTIPLIERS = (1, 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier (``terms``, ``weights``) with the voters and label model used to train it."""

    terms: tuple[str, ...]
    weights: Weights
    voters: Sequence[Voter]
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        voters: Sequence[Voter] = ENGLISH_VOTERS,
        max_training_rows: int = 50_000,
        max_terms: int = 5_000,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Fit the model. ``labels`` assigns a ``label`` of 0 or 1 to some or none of the documents.

        Term mining uses every labeled document, and the label model uses every document. Only the
        regression is fitted on a seeded sample of at most ``max_training_rows``, using the
        ``max_terms`` most predictive terms. Rows with a null id contribute votes but are not
        sampled. If no toxicity is found, all texts get the same score, below 0.5.
        """
        docs = docs.select("doc_id", "text")
        labels = materialize(get_valid_labels(labels))
        labeled_df = lookup_join(docs, labels, ["doc_id"])
        families_df = materialize(
            labeled_df.select("doc_id", "label", _family().alias("family"))
        )
        mined_terms = _mine_toxic_terms(
            _join_texts(docs, _with_family_weights(families_df)), max_terms
        )
        voters = [*voters, *build_mined_voters(mined_terms)]
        if len(voters) > MAX_VOTERS:
            raise ValueError(f"at most {MAX_VOTERS} voters, the mined ones included")

        votes_df = docs.select("doc_id", _build_votes_column(voters).alias("ballot"))
        votes_df = materialize(votes_df.select("doc_id", "ballot.*"))
        label_model = _fit_label_model(votes_df, labels, len(voters))

        def compute_posterior(vote_patterns: pa.Array) -> pa.Array:
            return pa.array(
                label_model.posterior(_unpack_votes(vote_patterns, len(voters)))
            )

        candidates_df = materialize(_with_family_weights(votes_df))
        sample_df = bounded_sample(candidates_df, "doc_id", max_training_rows, seed)
        soft_label = map_values("votes", compute_posterior, "double").alias("label")
        examples_df = _join_texts(docs, sample_df.select("doc_id", "share", soft_label))
        terms = _mine_toxic_terms(examples_df, max_terms)
        return cls(
            terms, _fit_logistic_regression(examples_df, terms), voters, label_model
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts match no terms."""
        terms, weights = self.terms, self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _compute_logits(
                        weights, len(texts), *_extract_features(texts, terms)
                    )
                )
            )

        return map_text(text, score_batch, "double", _LOOKUP_BYTES)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below the threshold."""
    return docs.where(model.score() < threshold)


def _compute_family_keys(words: TokenizedTexts) -> np.ndarray:
    """Compute a MinHash key from each text's three-word shingles. Shorter texts are one shingle.

    The key combines several permutations, since a common shingle can easily be the minimum in one.
    """
    hasher = SpanHasher(words.hashes)
    text_starts = words.bounds[:-1]
    first_shingle_hashes = hasher(
        text_starts, np.minimum(text_starts + 3, words.bounds[1:])
    )
    shingle_starts = words.followed_by(2)
    text_idx = words.owners[shingle_starts]
    shingle_hashes = hasher.windows(3)[shingle_starts]
    keys = np.zeros(len(text_starts), np.uint64)
    for multiplier in map(np.uint64, _MINHASH_MULTIPLIERS):
        min_hashes = first_shingle_hashes * multiplier
        np.minimum.at(min_hashes, text_idx, shingle_hashes * multiplier)
        keys = keys * multiplier + min_hashes
    return keys.view(np.int64)


def _family() -> Column:
    def compute_batch_keys(texts: pa.Array) -> pa.Array:
        return pa.array(
            _compute_family_keys(
                TokenizedTexts(texts.to_pylist(), letters_and_digits())
            )
        )

    return map_text("text", compute_batch_keys, "bigint", _LOOKUP_BYTES)


def _build_votes_column(voters: Sequence[Voter]) -> Column:
    """Build a struct column of each text's ``family`` key and ``votes`` (one bit per voter)."""

    def apply_voters(texts: pa.Array) -> pa.Array:
        term_index = TermIndex(texts)
        votes = sum(
            voter(term_index).astype(np.int32) << bit
            for bit, voter in enumerate(voters)
        )
        return struct_array(family=_compute_family_keys(term_index.words), votes=votes)

    return map_text("text", apply_voters, "family bigint, votes int", _LOOKUP_BYTES)


def _unpack_votes(vote_patterns: pa.Array, num_voters: int) -> np.ndarray:
    return vote_patterns.to_numpy()[:, None] >> np.arange(num_voters) & 1


def _fit_label_model(
    votes_df: DataFrame, labels: DataFrame, num_voters: int
) -> LabelModel:
    counts_df = (
        lookup_join(votes_df, labels, ["doc_id"], "left")
        .groupBy("votes", "label")
        .count()
    )
    pattern_counts = counts_df.toArrow().sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    votes = _unpack_votes(pattern_counts["votes"], num_voters)
    return LabelModel.fit(
        votes, pattern_counts["count"].to_numpy(), pattern_counts["label"].to_numpy()
    )


def _with_family_weights(df: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id`` and add its sample weight, ``share`` (1 / family size)."""
    first_row = F.min(struct(*df.columns)).alias("first")
    df = (
        df.where(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(first_row)
        .select("first.*")
    )
    family_sizes_df = materialize(df.groupBy("family").agg(count("*").alias("size")))
    weighted_df = counted_join(df, family_sizes_df, "family").withColumn(
        "share", 1 / col("size")
    )
    return weighted_df.drop("family", "size")


def _join_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup_join(docs, materialize(labels), ["doc_id"]).withColumn(
        "text", to_valid_utf8()
    )


def _mine_toxic_terms(examples_df: DataFrame, max_terms: int) -> tuple[str, ...]:
    """Return the terms associated with a high ``label``, by descending log-likelihood ratio."""

    def count_terms(batches: Batches) -> Batches:
        for batch in split_batches(batches, 2 * SLICE_BYTES):
            vocabulary = Vocabulary(batch["text"])
            sample_weights = batch["share"].to_numpy()
            toxic_weights = sample_weights * batch["label"].to_numpy()
            # The empty term is a sentinel whose row holds the totals over all texts.
            yield pa.record_batch(
                {
                    "term": ["", *vocabulary.spellings()],
                    "toxic": np.append(
                        toxic_weights.sum(), vocabulary.totals(toxic_weights)
                    ),
                    "clean": np.append(
                        (sample_weights - toxic_weights).sum(),
                        vocabulary.totals(sample_weights - toxic_weights),
                    ),
                }
            )

    toxic = col("toxic")
    clean = col("clean")
    is_total = col("term") == ""
    precision = toxic / (toxic + clean)
    texts_df = examples_df.select("text", "label", "share")
    counts_df = materialize(
        map_batches(texts_df, count_terms, "term string, toxic double, clean double")
        .groupBy("term")
        .agg(*(F.round(F.sum(name), 6).alias(name) for name in ("toxic", "clean")))
        .where(is_total | ((precision >= _MIN_PRECISION) & (toxic > 1)))
    )
    totals = counts_df.where(is_total).first() or {"toxic": 0, "clean": 0}
    base_rate = (totals["toxic"] + 0.5) / (totals["toxic"] + totals["clean"] + 1)
    log_likelihood_ratio = toxic * log(precision / base_rate) + when(
        clean > 0, clean * log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    toxic_terms_df = counts_df.where(
        ~is_total & (precision > base_rate) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    return tuple(
        row.term
        for row in toxic_terms_df.orderBy(log_likelihood_ratio.desc(), "term").take(
            max_terms
        )
    )


def _extract_features(
    texts: pa.Array, lexicon: tuple[str, ...]
) -> tuple[np.ndarray, ...]:
    """Return sparse features as sorted ``(text_idx, feature_idx, values)`` arrays (COO format).

    The first two features are the density and log count of all terms pooled together, which lets
    rare terms benefit from a shared weight. Each remaining feature is the log count of one term.
    """
    term_index = TermIndex(texts)
    text_idx, lexicon_idx = term_index.occurrences(lexicon)
    num_features = _POOLED + len(lexicon)
    flat_indices = [
        text_idx * num_features + feature_idx
        for feature_idx in (*range(_POOLED), _POOLED + lexicon_idx)
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    text_idx, feature_idx = np.divmod(flat_indices, num_features)
    density = np.tanh(
        counts / (1 + term_index.words.counts[text_idx] / _WORDS_PER_TERM_WHEN_DENSE)
    )
    return text_idx, feature_idx, np.where(feature_idx == 0, density, np.log1p(counts))


def _compute_logits(
    weights: Weights,
    num_texts: int,
    text_idx: np.ndarray,
    feature_idx: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    return (
        np.bincount(text_idx, weights["features"][feature_idx] * values, num_texts)
        + weights["bias"]
    )


def _fit_logistic_regression(examples_df: DataFrame, terms: tuple[str, ...]) -> Weights:
    """Fit an L2-regularized logistic regression to soft labels and return its weights."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        text_idx, feature_idx, values = _extract_features(texts, terms)
        entries = struct_array(
            feature=feature_idx.astype(np.int32), value=values.astype(np.float32)
        )
        return list_array(entries, np.searchsorted(text_idx, np.arange(len(texts) + 1)))

    sparse_vectors = map_text(
        "text", featurize_batch, "array<struct<feature int, value float>>"
    ).alias("cells")
    training_table = (
        examples_df.select("doc_id", "label", "share", sparse_vectors)
        .groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in ("label", "share", "cells")))
        .toArrow()
        .sort_by("doc_id")
    )
    sparse_vectors = training_table["cells"].combine_chunks()
    feature_idx, values = (
        field.to_numpy() for field in sparse_vectors.flatten().flatten()
    )
    features = sparse_vectors.value_parent_indices().to_numpy(), feature_idx, values
    targets = training_table["label"].to_numpy()
    sample_weights = training_table["share"].to_numpy()
    return _fit_weights(features, targets, sample_weights, _POOLED + len(terms))


def _fit_weights(
    features: tuple[np.ndarray, ...],
    targets: np.ndarray,
    sample_weights: np.ndarray,
    num_features: int,
) -> Weights:
    text_idx, feature_idx, values = features
    # Add one clean pseudo-example so that texts default to clean in the absence of evidence.
    bias = prior_logit(np.append(targets, 0), np.append(sample_weights, 1))
    weights = {"features": np.zeros(num_features), "bias": np.array([bias])}
    penalties = np.where(
        np.arange(num_features) < _POOLED, _POOLED_PENALTY, _TERM_PENALTY
    )

    def compute_gradients() -> Weights:
        errors = sample_weights * (
            sigmoid(_compute_logits(weights, len(targets), *features)) - targets
        )
        feature_gradients = np.bincount(
            feature_idx, errors[text_idx] * values, num_features
        )
        return {
            "features": feature_gradients + penalties * weights["features"],
            "bias": errors.sum(),
        }

    if len(feature_idx):
        optimize_adam(weights, compute_gradients, _TRAINING_STEPS, rate=0.3)
    return weights
