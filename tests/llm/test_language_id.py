"""Tests for string kernel language identification: reference parity and held-out accuracy."""

import re

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    normalize_rows,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, read_table, to_pandas

SCHEMA = "text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ba ko mi tu re sa lo",
    "bb": "sch ung ö ei ber ko",
    "cc": "да не ко ми то",
}
EXAMPLES = [
    (generate_text(n, 8 + 9 * n, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(6)
]


def ngram_similarity(left, right):
    def ngrams(text):
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return {
            normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized))
        }

    return (
        len(ngrams(left) & ngrams(right))
        / (len(ngrams(left)) * len(ngrams(right))) ** 0.5
    )


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [(None, "aa"), ("unlabelled", None), ("123", "dd"), EXAMPLES[0]]
    return fit_language_model(
        with_extra_columns(create_df(spark, EXAMPLES + ignored_rows, SCHEMA), "rank")
    )


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(spark, model):
    texts = [
        generate_text(99, 30, syllables).title() + ", 42!"
        for syllables in SYLLABLES.values()
    ]
    gram = np.array(
        [
            [ngram_similarity(left, right) for left, _ in EXAMPLES]
            for right, _ in EXAMPLES
        ]
    )
    targets = np.array(
        [[label == lang for lang in SYLLABLES] for _, label in EXAMPLES], float
    )
    coefficients = np.linalg.solve(gram + 0.01 * np.eye(len(gram)), targets)
    scores = [
        [ngram_similarity(text, example) for example, _ in EXAMPLES] for text in texts
    ] @ coefficients
    predictions_df = identify_languages(
        create_documents_df(spark, list(enumerate(texts))), model
    )
    rows = predictions_df.orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == list(SYLLABLES)
    assert [row.score for row in rows] == pytest.approx(
        scores.max(axis=1).clip(0, 1), abs=1e-4
    )


def test_text_without_letters_is_undetermined_and_unseen_script_scores_low(
    spark, model
):
    digit_prefixed_text = "1 " * 300_000 + generate_text(5, 50, SYLLABLES["cc"])
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "12 + 3 = 🙂"),
        (2, "全く別の言葉で書かれた文章です"),
        (3, digit_prefixed_text),
    ]
    docs_df = with_extra_columns(create_documents_df(spark, rows), "score", "lang")
    predictions = identify_languages(docs_df, model).drop("text").collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert normalize_rows(undetermined) == normalize_rows(
        (doc_id, 0.0) for doc_id in (900, 901, 902, None, 1)
    )
    by_id = {row.doc_id: row for row in predictions}
    assert by_id[2].score < 0.1 and by_id[3].lang_pred == "cc"


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_model = fit_language_model(create_df(spark, [], SCHEMA))
    assert identify_languages(
        create_documents_df(spark, [(1, "ba ko")]), empty_model
    ).first()[2:] == ("und", 0)
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    predictions = to_pandas(queries.language_id(spark, corpus_dir))
    held_out = predictions[predictions.held_out].merge(
        read_table(corpus_dir, "documents")
    )
    assert len(held_out) > 150 and (held_out.lang_pred == held_out.lang).mean() > 0.98
