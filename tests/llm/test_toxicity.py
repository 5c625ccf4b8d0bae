"""Tests for toxicity scoring: fuzzy term matching, quotation handling and held-out accuracy.

The insults in this module are synthetic test data.
"""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.lexicon import Lexicon
from shelfcast.llm.toxicity import score_toxicity
from shelfcast.llm.toxicity_fit import fit_toxicity
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, read_table, to_pandas

LABELS_SCHEMA = "doc_id bigint, toxic int"
WORD_STRATEGY = st.text("abé", min_size=1, max_size=7)


def levenshtein(source, target):
    row = range(len(target) + 1)
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for index, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[index + 1] + 1,
                    prev_row[index] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def untaught(spark):
    return fit_toxicity(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )


def score_texts(spark, model, *texts):
    docs = create_documents_df(spark, list(enumerate(texts)))
    return score_toxicity(docs, model).orderBy("doc_id").collect()


@settings(deadline=None)
@given(
    st.dictionaries(WORD_STRATEGY, st.integers(0, 2)),
    st.lists(st.text("abéz", min_size=1)),
)
def test_automata_match_reference_levenshtein(terms, words):
    actual = Lexicon(list(terms), list(terms.values())).match(
        pa.array(words, pa.string())
    )
    for word, term_index, edits in zip(words, *actual):
        distances = [
            (levenshtein(word, term), n, terms[term]) for n, term in enumerate(terms)
        ]
        candidates = [
            (distance, n)
            for distance, n, max_edits in distances
            if distance <= max_edits
        ]
        assert (
            (edits, term_index) == min(candidates) if candidates else term_index == -1
        )


def test_matches_long_terms():
    lexicon = Lexicon(["a" * 29, "b" * 40], [2, 2])
    term_indices, _ = lexicon.match(pa.array(["a" * 31, "a" * 32, "b" * 40, "b" * 39]))
    assert term_indices.tolist() == [0, -1, 1, -1]


def test_obfuscation_counts_as_single_edit():
    lexicon = Lexicon(["idiot", "asshole", "imbecile", "toe"], [1, 1, 2, 0])
    no_match = (-1, 3)
    expected = {
        "idiot": (0, 0),
        "1d10t": (0, 1),
        "1di" + "o" * 100_000 + "t": (0, 1),
        "a$$$$h0le": (1, 1),
        "1mb3c1l": (2, 2),
        "t0e": (3, 1),
        "1d10m": no_match,
        "703": no_match,
    }
    assert (
        dict(zip(expected, zip(*lexicon.match_disguised(pa.array(list(expected))))))
        == expected
    )
    assert Lexicon([], []).match_disguised(pa.array(["1d10t"]))[0].tolist() == [-1]


def test_flags_obfuscated_abuse_unless_quoted_in_reply(spark, untaught):
    abuse = "you stuuuupid 1d10t"
    texts = abuse, f"> {abuse}\nPlease stay polite.", f"> Good morning\n{abuse}"
    assert [row.predicted for row in score_texts(spark, untaught, *texts)] == [1, 0, 1]


def test_tokens_include_symbols_only_between_letters(spark, untaught):
    (row,) = score_texts(spark, untaught, "**idiot** $$ a$$hole @moron*")
    assert [match.word for match in row.matches] == ["idiot", "a$$hole", "moron"]


def test_flags_misspelled_abuse_but_not_quoted_abuse(spark, untaught):
    abuse, quotation, unclosed, clean = score_texts(
        spark,
        untaught,
        "É, you STUPYD id*ot!",
        'The witness said "you stupid idiot" was shouted.',
        'A 5" nail, you stupid idiot\nand a 6" one',
        "A studio for idols",
    )
    assert [match[:4] for match in abuse.matches] == [
        (7, "stupyd", "stupid", 1),
        (14, "id*ot", "idiot", 1),
    ]
    assert [row.predicted for row in (abuse, quotation, unclosed, clean)] == [
        1,
        0,
        1,
        0,
    ]
    assert all(match.context < 1 for match in quotation.matches)


def test_context_does_not_leak_across_documents(spark, untaught):
    docs = create_df(
        spark,
        [(1, 'you said "'), (2, "idiot"), (3, '" you')],
        "doc_id int, text string",
    )
    matches = [
        row.matches for row in score_toxicity(docs.coalesce(1), untaught).collect()
    ]
    assert [match.context for doc_matches in matches for match in doc_matches] == [1]


def test_learns_new_terms_and_benign_near_matches_from_labels(spark):
    rows = [
        (n, generate_text(n, 60) + (" zorblax " * 3 if n % 5 == 0 else " idiom"))
        for n in range(100)
    ]
    # Near-duplicates of one toxic document that also contains a rare, benign word.
    rows += [
        (5 * n, f"{generate_text(7777, 200)} quixotic zorblax {n}")
        for n in range(20, 70)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
    ]
    model = fit_toxicity(
        create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS),
        create_df(spark, labels * 2, LABELS_SCHEMA),
    )
    texts = (
        "zorblax zorblax",
        "zorblux zorbblax",
        "idiom idiom idiom",
        "quixotic quixotic",
    )
    assert [row.predicted for row in score_texts(spark, model, *texts)] == [1, 1, 0, 0]


def test_edge_case_rows_are_not_flagged_and_long_texts_are_not_truncated(
    spark, untaught
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_text(1, 500_000) + " you stupid moron, you idiot"),
    ]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "score", "matches", "word"
    )
    actual = score_toxicity(docs, untaught).drop("text").collect()
    assert len(actual) == len(rows) and all(0 < row.score < 1 for row in actual)
    assert [(row.doc_id, row.word) for row in actual if row.predicted] == [(1, "extra")]
    assert score_toxicity(create_documents_df(spark, []), untaught).collect() == []


def test_held_out_recall_and_false_positive_rate(spark, corpus_dir):
    # Use sf0.1 because the smaller corpus has only six held-out toxic documents.
    data_dir = str(Path(corpus_dir).with_name("sf0.1"))
    rows = to_pandas(queries.toxicity(spark, data_dir)).merge(
        read_table(data_dir, "labels")
    )
    held_out = rows[rows.held_out]
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.9
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.01
