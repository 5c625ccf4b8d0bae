"""Tests that the vectorised BPE encoder matches tiktoken and round-trips text."""

import base64
import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import bpe, queries
from shelfcast.llm.tables import load_standard_vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    normalize_rows,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import read_table


def reference_encoder(vocab_file):
    lines = Path(os.environ["TOKENIZER_DIR"], vocab_file).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        vocab_file, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def agrees(request):
    vocabulary = bpe.Vocabulary.read(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    reference_encode = reference_encoder(request.param)

    def assert_matches_reference(texts):
        ids = vocabulary.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [reference_encode(text) for text in texts]
        assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]

    return assert_matches_reference


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aab 's\n\x1c\x85\u00a001=é漢")))
def test_encoding_matches_tiktoken_for_arbitrary_text(agrees, texts):
    agrees(texts)


def test_merges_pieces_of_any_length_with_leftmost_tie_break(agrees):
    runs = [
        char * length for char in "a= é" for length in (*range(1, 70), 512, 513, 4001)
    ]
    agrees([*runs, generate_text(1, 5000).replace(" ", ""), "<|endoftext|>"])


def test_edge_case_documents_round_trip(spark):
    vocabulary = load_standard_vocabulary()
    docs_df = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), "token_ids", "decoded"
    )
    rows = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert normalize_rows(
        (row.doc_id, row.decoded.decode()) for row in rows
    ) == normalize_rows(expected)
    assert (
        bpe.encode_and_verify(create_documents_df(spark, []), vocabulary).collect()
        == []
    )


def test_unknown_ids_decode_to_null():
    ids = pa.array(
        [[64], [], None, [64, None], [-1], [64, 10**6]], pa.list_(pa.int32())
    )
    assert load_standard_vocabulary().decode(ids).to_pylist() == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_corpus_checksums_match_tiktoken(spark, corpus_dir):
    encode = reference_encoder("byte_bpe_50k.tiktoken")
    docs_pdf = read_table(corpus_dir, "documents")

    def build_expected_row(doc_id, text):
        ids = encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value).hexdigest() for value in payloads),
        )

    actual = queries.byte_bpe(spark, corpus_dir).collect()
    assert normalize_rows(actual) == normalize_rows(
        map(build_expected_row, docs_pdf.doc_id.tolist(), docs_pdf.text)
    )
