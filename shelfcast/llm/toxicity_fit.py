"""Fit a toxicity model's lexicon, term weights and coefficients from labelled documents."""

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import character_kinds, map_text_batches
from shelfcast.llm.columns import let, text_or_empty, map_sliding_windows, words
from shelfcast.llm.lexicon import MAX_EDITS, Lexicon, default_max_edits
from shelfcast.llm.toxicity import (
    ToxicityModel,
    Words,
    build_features,
    sigmoid,
    score_toxicity,
)
from shelfcast.sources.storage import materialise

# Common English insults, treated as abusive unless the labels indicate otherwise.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
    "stupid",
)

# Prior log odds of being abusive for an arbitrary word, a seed term and a misspelled term.
_WORD_ODDS = -5.5
_SEED_ODDS = 4.0
_MISSPELLING_ODDS = 1.5
# Minimum log odds to enter the lexicon, even at low weight. Only likely terms are fuzzy-matched.
_MIN_LOG_ODDS = -3.5
# Factor by which an abusive word raises the odds that its document is toxic.
_ODDS_RATIO = 70
# Coefficients used when there are no labels. The fit is also regularized towards them.
_DEFAULT_COEFFICIENTS = np.array([-4.0, 3.0, 2.0])
_SKETCH_SIZE = 8
_MAX_ORDINARY_WORDS = 100_000


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_examples: int = 20_000,
    max_terms: int = 1000,
) -> ToxicityModel:
    """Fit a model on the full text of documents with a ``toxic`` label (0 or 1) in ``labels``.

    Trains on a hash-based sample of at most ``max_examples`` ids. The lexicon consists of
    ``seed_terms`` and the ``max_terms`` words most predictive of toxicity. Words that resemble a
    term but occur in non-toxic documents are added to the ``ordinary`` allowlist.

    Label rows with nulls are ignored. An id with multiple labels is toxic if any label is, and an
    id with multiple texts uses the lexicographic maximum. Without labels, the lexicon contains only
    the seed terms.
    """
    sample = _deduplicate_examples(
        materialise(_sample_labelled_docs(docs, labels, max_examples))
    )
    n_toxic, n_examples = sample.agg(F.count_if("toxic"), F.count("*")).first()
    toxic_rate = (n_toxic + 1) / (n_examples + 10)
    # A document's vote is its label's contribution to the log odds that a word in it is abusive.
    non_toxic_vote = -math.log(1 - toxic_rate + _ODDS_RATIO * toxic_rate)
    sample = sample.withColumn(
        "vote", non_toxic_vote + F.col("toxic").cast("int") * math.log(_ODDS_RATIO)
    )

    seeds = [term.lower() for term in seed_terms]
    log_odds = dict.fromkeys(seeds, _SEED_ODDS) | _select_candidate_terms(
        sample, seeds, max_terms
    )
    lexicon = Lexicon(
        list(log_odds),
        [default_max_edits(term) * (log_odds[term] > 0) for term in log_odds],
    )
    zero_weights = np.zeros((len(log_odds), MAX_EDITS + 1))
    initial_model = ToxicityModel(
        lexicon, zero_weights, pa.array([], pa.string()), _DEFAULT_COEFFICIENTS
    )
    matches = (
        score_toxicity(sample, initial_model)
        .select("doc_id", "toxic", "vote", "n_words", F.inline_outer("matches"))
        .groupBy("doc_id", "toxic", "vote", "n_words", "word", "term", "edits")
        .agg(F.round(F.sum("context"), 6).alias("context"))
    )
    matches = (
        matches.toArrow().to_pandas().sort_values(["doc_id", "word"], ignore_index=True)
    )
    priors = pd.Series(
        [_SEED_ODDS if term in seeds else _WORD_ODDS for term in log_odds],
        log_odds,
        float,
    )
    return _calibrate_model(initial_model, matches, priors)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    shingles = let(
        words(F.col("text")),
        lambda tokens: map_sliding_windows(
            tokens, 5, lambda ngram, _: F.xxhash64(*ngram)
        ),
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn(
            "sketch", F.slice(F.sort_array(F.array_distinct(shingles)), 1, _SKETCH_SIZE)
        )
    )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop examples that share at least half of their MinHash sketch with lower-id examples.

    Otherwise, every rare word in a heavily duplicated toxic text would appear to be abusive.
    """
    sketch_hashes = sample.select("doc_id", F.explode("sketch").alias("mark"))
    first_doc_by_hash = sketch_hashes.groupBy("mark").agg(
        F.min("doc_id").alias("owner")
    )
    duplicates = (
        sketch_hashes.join(F.broadcast(first_doc_by_hash), "mark")
        .groupBy("doc_id")
        .agg(F.expr("2 * count_if(owner != doc_id) >= count(*)").alias("is_copy"))
        .where("is_copy")
    )
    return sample.join(
        F.broadcast(materialise(duplicates.repartition(1))), "doc_id", "anti"
    )


def _select_candidate_terms(
    sample: DataFrame, seeds: list[str], max_terms: int
) -> dict[str, float]:
    """Return the words with the highest log odds of being abusive, in descending order."""
    char_kinds = character_kinds()

    def tokenize(texts: pa.Array) -> pa.Array:
        tokens = Words.of(texts, char_kinds)
        return pa.ListArray.from_arrays(tokens.first_word, tokens.words)

    prior = F.when(F.col("word").isin(seeds), _SEED_ODDS).otherwise(_WORD_ODDS)
    distinct_words = F.array_distinct(map_text_batches(tokenize, "array<string>"))
    ranked_terms = (
        sample.select("vote", F.explode(distinct_words).alias("word"))
        .groupBy("word")
        .agg(F.round(prior + F.sum("vote"), 6).alias("odds"))
        .where(F.col("odds") >= _MIN_LOG_ODDS)
        .orderBy(F.desc("odds"), "word")
    )
    return dict(ranked_terms.limit(max_terms).collect())


def _calibrate_model(
    model: ToxicityModel, matches: pd.DataFrame, priors: pd.Series
) -> ToxicityModel:
    """Estimate term weights from the examples' votes, then fit the regression coefficients.

    ``matches`` has one row per example and matched word, or a single row with a null word if the
    example has no matches. Evidence is computed leave-one-out: each example's own vote is excluded
    so that it is scored like unseen text.
    """
    examples = matches.groupby("doc_id")[["toxic", "n_words"]].first()
    matches = matches.dropna()
    is_false_positive = ((matches.edits > 0) & ~matches.toxic).astype(int)
    false_positive_counts = is_false_positive.groupby(matches.word).sum()
    allowlist = (
        false_positive_counts[false_positive_counts > 0]
        .nlargest(_MAX_ORDINARY_WORDS)
        .index
    )
    matches = matches[matches.word.map(false_positive_counts) == is_false_positive]

    term_idx = priors.index.get_indexer(matches.term)
    edits = matches.edits.to_numpy(int)
    log_odds = np.full(model.weights.shape, _MISSPELLING_ODDS)
    log_odds[:, 0] = priors
    np.add.at(log_odds, (term_idx, edits), matches.vote.to_numpy())
    # A misspelling is abusive only if its term is, so the term's probability caps its weight.
    max_weights = np.where(np.arange(MAX_EDITS + 1) > 0, sigmoid(log_odds[:, :1]), 1)
    weight = (
        matches.context
        * max_weights[term_idx, edits]
        * sigmoid(log_odds[term_idx, edits] - matches.vote)
    )
    evidence = (
        weight.groupby(matches.doc_id).sum().reindex(examples.index, fill_value=0)
    )
    features = build_features(
        evidence.to_numpy(float), examples.n_words.to_numpy(float)
    )
    return replace(
        model,
        weights=max_weights * sigmoid(log_odds),
        ordinary=pa.array(list(allowlist), pa.string()),
        coefficients=_fit_logistic_regression(features, examples.toxic.to_numpy(float)),
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method with backtracking line search."""

    def loss(coefficients: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients))
        return (
            log_losses.sum() + np.square(coefficients - _DEFAULT_COEFFICIENTS).sum() / 2
        )

    coefficients, step = _DEFAULT_COEFFICIENTS, np.ones(1)
    while np.abs(step).max() > 1e-6:
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + coefficients - _DEFAULT_COEFFICIENTS
        hessian = features.T * (probs * (1 - probs)) @ features + np.eye(len(gradient))
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
    return coefficients
