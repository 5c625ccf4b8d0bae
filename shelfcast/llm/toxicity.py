"""Toxicity scoring using fuzzy lexicon matches weighted by their context."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    LETTER,
    NUMBER,
    character_kinds,
    code_points,
    offsets,
    map_text_batches,
)
from shelfcast.llm.columns import with_struct_fields
from shelfcast.llm.lexicon import Lexicon

# Reported-speech and second-person cue words in English, French, German and Spanish.
REPORTED_SPEECH_WORDS = (
    "said says wrote called quote quoted word term insult slur "
    "dit écrit traité mot sagte schrieb nannte wort dijo escribió llamó palabra"
).split()
SECOND_PERSON_WORDS = (
    "you your yourself tu toi vous bist dich dir tú eres usted".split()
)
# Weight multipliers for matches in quotes, in reported speech, or (if neither) aimed at someone.
QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 1.5

_QUOTATION_MARKS = '"“”„«»'
# A run of these characters between two letters is treated as obfuscated letters.
_MASK_CHARS = "*@$"
# Smoothing added to the word count, so a weak match in a short text does not inflate density.
_SHORT_TEXT_WORDS = 20

_SCORE_SCHEMA = (
    "score double, n_words bigint, matches array<struct<"
    "start bigint, word string, term string, edits int, context double, weight double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with ``weights`` for each term at edit distances 0, 1 and 2.

    ``ordinary`` is an allowlist of words that resemble a term but never match. ``coefficients`` map
    the output of ``build_features`` to the log odds that a text is toxic. ``window`` is the number
    of context words on each side of a match.
    """

    lexicon: Lexicon
    weights: np.ndarray
    ordinary: pa.Array
    coefficients: np.ndarray
    window: int = 5


class Words(NamedTuple):
    """Lowercased words and offsets for a batch of concatenated, newline-terminated texts."""

    words: pa.Array
    starts: np.ndarray
    first_word: np.ndarray
    first_point: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_kinds: np.ndarray) -> "Words":
        """Tokenize into runs of letters, marks and digits. Lowercasing preserves offsets."""
        codepoints = code_points("\n".join(pc.utf8_lower(texts).to_pylist()) + "\n")
        kind = char_kinds.take(codepoints)
        is_word_char = (kind >= LETTER) & (kind <= NUMBER)
        mask_idx = _find_char_positions(codepoints, _MASK_CHARS)
        before = np.setdiff1d(mask_idx - 1, mask_idx)
        after = np.setdiff1d(mask_idx + 1, mask_idx)
        is_word_char[mask_idx] = np.repeat(
            is_word_char[before] & is_word_char[after], after - before - 1
        )
        starts = np.flatnonzero(is_word_char & ~np.roll(is_word_char, 1))
        normalized = (
            np.where(is_word_char, codepoints, np.uint32(ord(" ")))
            .tobytes()
            .decode("utf-32-le")
        )
        words = pc.ascii_split_whitespace(normalized.strip(" ")).values[: len(starts)]
        text_offsets = offsets(pc.utf8_length(texts).to_numpy() + 1)
        return cls(
            words,
            starts,
            np.searchsorted(starts, text_offsets),
            text_offsets,
            codepoints,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``predicted``, ``n_words`` and ``matches`` to every row, without a shuffle.

    ``score`` is the probability that the text is toxic, and ``predicted`` is 1 if it is at least
    0.5. Each match contains the ``word``, its ``start`` character offset, the lexicon ``term``, the
    edit distance (``edits``), the ``context`` multiplier (below 1 if quoted or reported, above 1 if
    aimed at someone) and the ``weight`` it contributes to the evidence.

    Results depend only on the full ``text``. Null or empty text has no matches and scores the same
    as any other text without matches. Duplicate rows are scored separately. Empty input produces
    empty output. Existing columns are preserved unless an output column has the same name.
    """
    char_kinds = character_kinds()
    scored = with_struct_fields(
        docs,
        map_text_batches(
            lambda texts: _score_batch(Words.of(texts, char_kinds), model),
            _SCORE_SCHEMA,
        ),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build one feature row per text: intercept, log-scaled evidence and square-root density."""
    density = evidence / (n_words + _SHORT_TEXT_WORDS)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.sqrt(100 * density)]
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _score_batch(tokens: Words, model: ToxicityModel) -> pa.StructArray:
    encoded = tokens.words.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    term_idx, edits = model.lexicon.match_disguised(vocabulary)
    match_idx = np.flatnonzero(
        ((term_idx >= 0) & ~_is_in(vocabulary, model.ordinary))[word_ids]
    )
    term_idx = term_idx[word_ids[match_idx]]
    edits = edits[word_ids[match_idx]]
    text_idx = np.searchsorted(tokens.first_word, match_idx, "right") - 1

    windows = match_idx[:, None] + np.arange(-model.window, model.window + 1)
    windows = word_ids[
        windows.clip(
            tokens.first_word[text_idx, None], tokens.first_word[text_idx + 1, None] - 1
        )
    ]
    is_reported = _is_in(vocabulary, pa.array(REPORTED_SPEECH_WORDS))[windows].any(
        axis=1
    )
    is_addressed = _is_in(vocabulary, pa.array(SECOND_PERSON_WORDS))[windows].any(
        axis=1
    )
    is_quoted = _in_quotation(tokens.points, tokens.starts[match_idx])
    context_factor = np.where(is_quoted, QUOTED, 1) * np.where(is_reported, REPORTED, 1)
    context_factor[is_addressed & ~is_quoted & ~is_reported] = ADDRESSED

    weight = model.weights[term_idx, edits] * context_factor
    n_words = np.diff(tokens.first_word)
    evidence = np.bincount(text_idx, weight, minlength=len(n_words))
    matches = {
        "start": tokens.starts[match_idx] - tokens.first_point[text_idx],
        "word": tokens.words.take(match_idx),
        "term": model.lexicon.terms.take(term_idx),
        "edits": edits,
        "context": context_factor,
        "weight": weight,
    }
    matches = pa.StructArray.from_arrays(matches.values(), list(matches))
    columns = [
        sigmoid(build_features(evidence, n_words) @ model.coefficients).round(6),
        n_words,
        pa.ListArray.from_arrays(
            np.searchsorted(match_idx, tokens.first_word), matches
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["score", "n_words", "matches"])


def _in_quotation(codepoints: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position is inside quotation marks on its line or in a "> " blockquote."""
    quotes = _find_char_positions(codepoints, _QUOTATION_MARKS)
    newlines = np.append(-1, _find_char_positions(codepoints, "\n"))
    line_idx = np.searchsorted(newlines, positions)
    start_rank, position_rank, end_rank = (
        np.searchsorted(quotes, x)
        for x in (newlines[line_idx - 1], positions, newlines[line_idx])
    )
    first_char, second_char = (
        codepoints[newlines[line_idx - 1] + offset] for offset in (1, 2)
    )
    is_blockquote = (first_char == ord(">")) & (second_char == ord(" "))
    return is_blockquote | ((position_rank - start_rank) % 2 == 1) & (
        end_rank > position_rank
    )


def _find_char_positions(codepoints: np.ndarray, characters: str) -> np.ndarray:
    return np.flatnonzero(
        np.logical_or.reduce([codepoints == ord(char) for char in characters])
    )


def _is_in(words: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(words, value_set).to_numpy(zero_copy_only=False)
