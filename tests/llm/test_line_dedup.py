"""Tests that repeated line windows are removed, keeping only the first occurrence."""

import random

import pytest

from shelfcast.llm import queries
from shelfcast.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    normalize_rows,
    create_documents_df,
    with_extra_columns,
)
from tests.support import read_table


def reference_line_dedup(rows, width=3):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank = [index for index, line in enumerate(lines) if line.strip()]
        removed = set()
        for start in range(len(non_blank) - width + 1):
            indices = non_blank[start : start + width]
            window = tuple(lines[index].strip() for index in indices)
            if window in seen:
                removed.update(indices)
            seen.add(window)
        for prev_index, next_index in zip(non_blank, non_blank[1:]):
            if {prev_index, next_index} <= removed:
                removed.update(range(prev_index, next_index))
        remaining = [line for index, line in enumerate(lines) if index not in removed]
        results.append((doc_id, "\n".join(remaining), len(removed)))
    return results


def test_overlapping_windows_merge_into_one_span(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\n\n b\r\nc\nd\ny\na\nb\nz\nb\nc\nd"),
        (3, "a\nb\nc\nd"),
    ]
    first, second, third = (
        remove_repeated_lines(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert (first.text, first.removed_spans) == ("a\nb\nc\nd", [])
    assert (second.text, second.removed_spans) == ("x\ny\na\nb\nz", [(1, 5), (10, 12)])
    assert (second.n_lines, second.n_removed_lines, third.text) == (13, 8, "")


@pytest.mark.parametrize("width", [1, 3])
def test_matches_reference_on_random_texts(spark, width):
    rng = random.Random(width)
    lines = ["", " ", "a", "a ", "b", "c", "ab", "d", "e"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(20)))) for n in range(80)]
    result = remove_repeated_lines(create_documents_df(spark, rows), width)
    actual = result.select("doc_id", "text", "n_removed_lines").collect()
    assert normalize_rows(actual) == normalize_rows(reference_line_dedup(rows, width))


def test_matches_reference_on_corpus(spark, corpus_dir):
    docs = read_table(corpus_dir, "documents")
    actual = queries.line_dedup(spark, corpus_dir).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert normalize_rows(actual.collect()) == normalize_rows(
        reference_line_dedup(zip(docs.doc_id.tolist(), docs.text))
    )


def test_removes_duplicate_span_at_end_of_long_text(spark):
    half = "\n".join(map(str, range(50_000)))
    row = remove_repeated_lines(
        create_documents_df(spark, [(1, f"{half}\n{half}")])
    ).first()
    assert (row.text, row.removed_spans) == (half, [(50_000, 99_999)])


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [(None, "a\nb\nc"), (7, "a\nb\nc"), (7, "a\nb\nc")]
    actual = (
        remove_repeated_lines(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert normalize_rows(actual) == normalize_rows([(None, ""), *rows[1:]])


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), "row", "firsts", "N_LINES"
    )
    rows = remove_repeated_lines(docs).collect()
    assert normalize_rows((row.doc_id, row.text) for row in rows) == normalize_rows(
        EDGE_CASE_DOCUMENTS
    )
    assert {(row.row, row.firsts, row.n_removed_lines) for row in rows} == {
        ("extra", "extra", 0)
    }
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
