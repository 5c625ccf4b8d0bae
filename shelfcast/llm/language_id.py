"""Language identification using string kernels and kernel ridge regression.

The kernel counts the distinct character n-grams (n = 1 to 3) shared by two texts, normalised so
that self-similarity is 1. This is the blended presence kernel of Ionescu, Popescu and Cahill
(2016). Each text is compared only with a small set of landmark texts (the Nyström method).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    LETTER,
    MARK,
    character_kinds,
    code_points,
    distinct,
    map_text_batches,
)
from shelfcast.llm.columns import with_struct_fields, literal_table
from shelfcast.sources.storage import materialise

UNDETERMINED = "und"

_POINT_BITS = 21
_MATMUL_BATCH_SIZE = 128


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` has one row per landmark n-gram in ``ngrams`` and one column per language. It is the
    precomputed product of the landmarks' presence matrix and their regression coefficients, so
    scoring needs one matrix multiplication instead of two.
    """

    languages: tuple[str, ...]
    ngrams: np.ndarray
    weights: np.ndarray


def fit_language_model(
    examples: DataFrame,
    max_examples: int = 10_000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a one-vs-rest classifier for ``lang`` on full texts.

    Training uses a hash-based sample of at most ``max_examples`` distinct texts. Both the sample
    and the ``n_landmarks`` landmarks are balanced across languages. Each language needs a landmark,
    so only the ``n_landmarks`` most frequent are learned. Rows with a null ``lang`` or no letters
    are ignored; if no rows remain, the model is empty.
    """
    sample = materialise(_balanced_sample(examples, max_examples, n_landmarks))
    if not (landmark_ranks := sample.select("rank").orderBy("rank").take(n_landmarks)):
        return LanguageModel((), np.zeros(0, np.int64), np.zeros((0, 0)))
    char_kinds = character_kinds()

    def extract_ngram_sets(texts: pa.Array) -> list[np.ndarray]:
        return [extract_ngrams(text, char_kinds) for text in texts.to_pylist()]

    ngrams_col = map_text_batches(
        lambda texts: pa.array(extract_ngram_sets(texts)), "array<bigint>"
    )
    landmarks = _collect_sorted(
        sample.filter(F.col("rank") <= landmark_ranks[-1].rank), ngrams_col
    )
    ngram_sets = list(landmarks["value"][:n_landmarks].to_numpy())
    vocabulary = distinct(np.concatenate(ngram_sets))
    presence = np.column_stack(
        [np.isin(vocabulary, ngrams, assume_unique=True) for ngrams in ngram_sets]
    )
    scale = 1 / np.sqrt(np.maximum(presence.sum(axis=0), 1))

    def compute_kernel(texts: pa.Array) -> pa.Array:
        kernel = (
            _project_ngrams(extract_ngram_sets(texts), vocabulary, presence) * scale
        )
        return pa.FixedSizeListArray.from_arrays(
            kernel.astype(np.float32).ravel(), len(scale)
        )

    train = _collect_sorted(
        sample,
        map_text_batches(compute_kernel, "array<float>", max_rows=_MATMUL_BATCH_SIZE),
    )
    languages, labels = np.unique(train["lang"].to_numpy(), return_inverse=True)

    # Orthonormalising the landmarks reduces kernel regression to ordinary ridge regression.
    eigenvalues, eigenvectors = np.linalg.eigh(
        _project_ngrams(ngram_sets, vocabulary, presence) * scale
    )
    basis = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = (
        train["value"].combine_chunks().flatten().to_numpy().reshape(len(train), -1)
        @ basis
    )
    gram = features.T @ features + ridge * np.eye(basis.shape[1])
    coefficients = basis @ np.linalg.solve(
        gram, features.T @ np.eye(len(languages))[labels]
    )
    return LanguageModel(
        tuple(languages), vocabulary, presence @ (scale[:, None] * coefficients)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` to every row, based only on the row's full ``text``.

    The score is the top language's regression output, clipped to [0, 1]; it is low for text unlike
    the training data. Ties go to the language that sorts first. Null texts and texts without
    letters get ``und`` and 0, as do all texts if the model is empty. Duplicate rows are scored
    independently. Empty input produces empty output. Existing columns are preserved unless an added
    column has the same name.
    """
    char_kinds = character_kinds()
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> pa.Array:
        ngram_sets = [extract_ngrams(text, char_kinds) for text in texts.to_pylist()]
        best_idx = np.full(len(ngram_sets), -1)
        score = np.zeros(len(ngram_sets))
        if model.languages:
            # Round away floating-point noise from the summation order, which varies with the batch.
            outputs = _project_ngrams(ngram_sets, model.ngrams, model.weights).round(6)
            best_idx = np.where(
                [len(ngrams) > 0 for ngrams in ngram_sets], outputs.argmax(axis=1), -1
            )
            score = outputs.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [labels[best_idx], score], ["lang_pred", "score"]
        )

    result = map_text_batches(
        predict, "lang_pred string, score double", max_rows=_MATMUL_BATCH_SIZE
    )
    return with_struct_fields(docs, result)


def extract_ngrams(text: str, char_kinds: np.ndarray) -> np.ndarray:
    """Return a text's distinct n-grams as packed integers, or an empty array if it has no letters.

    The text is lowercased and normalised to a single space before, between and after its words.
    """
    points = code_points(f" {text.lower()} ")
    kinds = char_kinds.take(points)
    is_word_char = kinds == LETTER
    if not is_word_char.any():
        return np.zeros(0, np.int64)
    is_word_char |= kinds == MARK
    normalised = np.where(is_word_char, points, ord(" "))[1:][
        is_word_char[1:] | is_word_char[:-1]
    ]
    padded = np.concatenate([[ord(" ")], normalised, [0, 0]])
    trigrams = distinct(
        (padded[:-2] << _POINT_BITS | padded[1:-1]) << _POINT_BITS | padded[2:]
    )
    # Every unigram and bigram is a prefix of one of these trigrams.
    prefixes = [trigrams >> bits << bits for bits in (0, _POINT_BITS, 2 * _POINT_BITS)]
    return distinct(np.concatenate(prefixes))


def _project_ngrams(
    ngram_sets: list[np.ndarray], vocabulary: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Multiply L2-normalised presence vectors by ``weights``, which has one row per vocabulary entry."""
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    all_ngrams = np.concatenate(ngram_sets)
    vocab_idx = np.searchsorted(vocabulary, all_ngrams).clip(max=len(vocabulary) - 1)
    in_vocab = vocabulary[vocab_idx] == all_ngrams
    row_idx = np.repeat(np.arange(len(ngram_sets)), sizes)[in_vocab]
    vocab_idx = vocab_idx[in_vocab]
    is_used = np.bincount(vocab_idx, minlength=len(vocabulary)) > 0
    presence = np.zeros(
        (len(ngram_sets), is_used.sum()), np.result_type(weights, np.float32)
    )
    presence[row_idx, np.cumsum(is_used)[vocab_idx] - 1] = 1
    return presence @ weights[is_used] / np.sqrt(np.maximum(sizes, 1))[:, None]


def _collect_sorted(sample: DataFrame, value: Column) -> pa.Table:
    """Collect the sample's ``rank``, ``lang`` and ``value`` in an order independent of partitioning."""
    table = sample.select("rank", "lang", value.alias("value")).toArrow()
    return table.sort_by([("rank", "ascending"), ("lang", "ascending")])


def _balanced_sample(
    examples: DataFrame, max_examples: int, max_languages: int
) -> DataFrame:
    """Return a balanced ``lang, text, rank`` sample, downsampling each language by hash before ranking."""
    valid = (
        examples.select("lang", "text").dropna().filter(F.col("text").rlike(r"\p{L}"))
    )
    sizes = valid.groupBy("lang").agg(F.approx_count_distinct("text").alias("size"))
    top_languages = sizes.orderBy(F.desc("size"), "lang").limit(max_languages).collect()
    quota = max_examples // max(len(top_languages), 1)
    rates = [
        {"lang": lang, "rate": (1.2 * quota + 20) / max(size, 1)}
        for lang, size in top_languages
    ]
    rates = literal_table(examples.sparkSession, rates, "lang string, rate double")
    sample_key = F.xxhash64(F.lit("sample"), "text") / 2.0**64 + 0.5
    return (
        valid.join(F.broadcast(rates), "lang")
        .filter(sample_key <= F.col("rate"))
        .select("lang", F.make_valid_utf8("text").alias("text"))
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text")),
        )
        .filter(F.col("rank") <= quota)
    )
