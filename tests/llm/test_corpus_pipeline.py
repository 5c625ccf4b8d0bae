"""Tests for the output and edge-case handling of each corpus pipeline stage."""

import pytest

import corpus_pipeline
from shelfcast.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_DOCUMENTS, generate_text, with_extra_columns
from tests.support import create_df, read_table, to_pandas

STAGES = dict(corpus_pipeline.STAGES)
LONG_TEXT = generate_text(1, 3000)
ROWS = [
    (1, LONG_TEXT, "en", "src0", 1),
    (2, LONG_TEXT, "en", "src15", None),
    (3, LONG_TEXT + " more", None, None, 3),
    (4, "12345 ???", "en", "src0", 4),
    *((doc_id, text, "en", None, None) for doc_id, text in EDGE_CASE_DOCUMENTS),
]


def doc_ids_after_stage(spark, stage_name):
    docs_df = with_extra_columns(
        create_df(spark, ROWS, SCHEMAS["documents"]), "score", "kept", "row"
    )
    result_df = STAGES[stage_name](spark, docs_df, "unused")
    assert result_df.columns == corpus_pipeline.COLUMNS
    return [row.doc_id for row in result_df.select("doc_id").collect()]


def test_language_id_drops_undetermined_documents(spark):
    ids = doc_ids_after_stage(spark, "language_id")
    assert {1, 2, 3, 907} <= set(ids) and not {4, 900, 901, 902} & set(ids)
    assert ids.count(905) == 2


def test_exact_dedup_keeps_highest_doc_id(spark):
    ids = doc_ids_after_stage(spark, "exact_dedup")
    assert [ids.count(doc_id) for doc_id in (1, 2, 3, 900, 901, 905, 906)] == [
        0,
        1,
        1,
        0,
        1,
        1,
        2,
    ]


def test_simhash_dedup_keeps_lowest_doc_id(spark):
    ids = doc_ids_after_stage(spark, "simhash_dedup")
    assert [ids.count(doc_id) for doc_id in (1, 2, 3, 900, 901, 905, 906)] == [
        1,
        0,
        0,
        1,
        0,
        1,
        2,
    ]


def test_source_mixing_samples_without_replacement_and_skips_empty_text(spark):
    ids = doc_ids_after_stage(spark, "source_mixing")
    assert [ids.count(doc_id) for doc_id in (1, 2, 3, 900, 901, 902, 907)] == [
        1,
        1,
        1,
        0,
        0,
        0,
        1,
    ]


def test_byte_bpe_tokenises_every_row_losslessly(spark):
    docs_df = with_extra_columns(
        create_df(spark, ROWS, SCHEMAS["documents"]), "token_ids"
    )
    rows = STAGES["byte_bpe"](spark, docs_df, "unused").collect()
    assert len(rows) == len(ROWS) and all(row.lossless for row in rows)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, name):
    assert (
        STAGES[name](
            spark, create_df(spark, [], SCHEMAS["documents"]), "unused"
        ).collect()
        == []
    )


def test_pipeline_deduplicates_mixes_and_tokenises_corpus(spark, corpus_dir, configure):
    user_conf = dict.fromkeys(corpus_pipeline.SMALL_BATCH_CONF, "123456789")
    configure(user_conf)
    docs_pdf = read_table(corpus_dir, "documents")
    result = to_pandas(corpus_pipeline.run(spark, corpus_dir)).merge(docs_pdf)
    assert 0.5 * len(docs_pdf) < len(result) < 0.9 * len(docs_pdf)
    assert (
        result.text.is_unique and result.lossless.all() and (result.n_tokens > 0).all()
    )
    assert user_conf.items() <= spark.conf.getAll.items()
