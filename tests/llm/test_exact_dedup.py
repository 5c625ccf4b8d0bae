"""Tests that streaming deduplication stays exact across batches, crashes and hash collisions."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.exact_dedup import (
    DedupStream,
    drop_exact_duplicates,
    mark_exact_duplicates,
    sha256,
)
from shelfcast.sources.storage import AtomicFolder
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    normalize_rows,
    create_documents_df,
    run_text_sql,
    with_extra_columns,
)
from tests.support import arrow_table, assert_same_rows, inject_failure

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


def length_as_digest(text):
    return F.length(text).cast("string").cast("binary")


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_text_sql(corpus_dir, queries.EXACT_DEDUP_SQL)
    assert_same_rows(queries.exact_dedup(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("digest", "writes_before_crash"), [(sha256, 1), (length_as_digest, 2)]
)
def test_deduplicates_across_batches_after_crash_recovery(
    spark, tmp_path, monkeypatch, digest, writes_before_crash
):
    source = tmp_path / "new documents"
    source.mkdir()
    stream = DedupStream(spark, str(source), str(tmp_path / "dedup"), digest)
    first_batch = [(5, "cat"), (9, "dog"), (2, "dog"), (3, "horse"), (4, "Cat")]
    second_batch = [
        (7, "cat"),
        (1, "dog"),
        (8, "mouse"),
        *((100 + n, "hot") for n in range(2500)),
    ]
    pq.write_table(arrow_table(first_batch, DOCUMENTS_SCHEMA), source / "z 50%.parquet")
    stream.catch_up()
    assert normalize_rows(
        stream.verdicts().select(RESULT_COLUMNS).collect()
    ) == normalize_rows(reference_exact_dedup(first_batch))

    pq.write_table(arrow_table(second_batch, DOCUMENTS_SCHEMA), source / "a.parquet")
    inject_failure(
        monkeypatch, AtomicFolder, "publish", writes_before_crash, after=True
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        stream.catch_up()
    stream.catch_up()
    assert normalize_rows(
        stream.verdicts().select(RESULT_COLUMNS).collect()
    ) == normalize_rows(reference_exact_dedup(first_batch + second_batch))
    assert "RocksDB" in (tmp_path / "dedup/checkpoints/state/offsets/0").read_text()


def test_detects_modified_source_file(spark, tmp_path):
    source = tmp_path / "documents"
    source.mkdir()
    stream = DedupStream(spark, str(source), str(tmp_path / "dedup"))
    pq.write_table(
        arrow_table([(1, "cat")], DOCUMENTS_SCHEMA), source / "first.parquet"
    )
    stream.catch_up()
    pq.write_table(
        arrow_table([(1, "dog")], DOCUMENTS_SCHEMA), source / "first.parquet"
    )
    pq.write_table(
        arrow_table([(2, "cat")], DOCUMENTS_SCHEMA), source / "second.parquet"
    )
    with pytest.raises(StreamingQueryException, match="first.parquet has changed"):
        stream.catch_up()


@pytest.mark.usefixtures("in_one_pass_or_several")
def test_keeps_one_row_per_text_with_edge_cases_and_extra_columns(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, EDGE_CASE_DOCUMENTS[-1][1]),
        (2, EDGE_CASE_DOCUMENTS[-1][1] + "."),
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, rows), "locator", "_metadata", "digest", "kept"
    )
    actual = mark_exact_duplicates(docs_df).collect()
    assert normalize_rows(
        [row[name] for name in RESULT_COLUMNS] for row in actual
    ) == normalize_rows(reference_exact_dedup(rows))
    assert {(row.locator, row["_metadata"], row.digest) for row in actual} == {
        ("extra",) * 3
    }


def test_drops_duplicates_without_shuffling_rows(spark, plan_of):
    rows = [*EDGE_CASE_DOCUMENTS, *((n, "hot") for n in range(500))]
    docs_df = with_extra_columns(
        create_documents_df(spark, rows), "locator", "page", "listed", "kept"
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and "Exchange hash" not in plan_of(
        deduped_df
    )
    expected_ids = [
        [doc_id] for doc_id, _, _, is_kept in reference_exact_dedup(rows) if is_kept
    ]
    assert normalize_rows(deduped_df.select("doc_id").collect()) == normalize_rows(
        expected_ids
    )


def test_parquet_input_is_not_copied_to_scratch(spark, tmp_path):
    path = str(tmp_path / "documents")
    create_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumn(
        "odd", F.col("doc_id") % 2
    ).write.parquet(path, partitionBy="odd")
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.glob("*/documents"))
    marked_df = mark_exact_duplicates(spark.read.parquet(path))
    assert normalize_rows(marked_df.select(RESULT_COLUMNS).collect()) == normalize_rows(
        reference_exact_dedup(EDGE_CASE_DOCUMENTS)
    )
    assert set(scratch_dir.glob("*/documents")) == paths_before


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).collect() == []
