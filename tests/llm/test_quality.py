"""Tests for quality counts and likelihood-ratio scoring of low-quality versus trusted text."""

import math
import random
import struct
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from shelfcast.llm import queries
from shelfcast.llm.quality import fit_log_ratios, score_quality
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    normalize_rows,
    create_documents_df,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.support import read_table, to_pandas

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def reference_buckets(text, n_buckets):
    words = [word.encode() for word in split_words(text)]
    unigram_hashes = [xxh64_intdigest(word, 42) for word in words]
    bigram_hashes = [
        xxh64_intdigest(word, prev_hash)
        for prev_hash, word in zip(unigram_hashes, words[1:])
    ]
    return [
        struct.unpack("q", struct.pack("Q", h))[0] % n_buckets
        for h in unigram_hashes + bigram_hashes
    ]


def test_counts_match_reference(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a b c x a b c\n \n \nsame\nsame\nsame \n#*$%&|<>"),
        (2, "a a a a"),
        (3, "la " * 100_000),
        (4, " ".join(map(str, [*range(38), *range(13), "x"]))),
        (5, " ".join(map(str, [*range(38), *range(13)]))),
    ]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "kept", "n_words", "bucket"
    )
    actual = (
        score_quality(docs, [0.0]).select("doc_id", *COUNT_COLUMNS, "bucket").collect()
    )
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, *reference_counts(text), "extra") for doc_id, text in rows
    )


def test_repeat_counts_match_reference_for_overlapping_trigrams(spark):
    rng = random.Random(0)
    texts = ["a b a b", "a a a b b b"]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(14))) for _ in range(500)]
    scored_df = score_quality(
        create_documents_df(spark, list(enumerate(texts))), [0.0]
    ).orderBy("doc_id")
    actual = [row.n_repeat_words for row in scored_df.collect()]
    assert actual[:2] == [0, 0] and actual == [
        reference_counts(text)[4] for text in texts
    ]


def test_score_is_mean_multinomial_log_ratio(spark):
    trusted = [(n, generate_text(n, 300)) for n in range(20)]
    raw = [
        *trusted,
        (20, generate_text(20, 300)),
        (21, generate_text(21, 300, "$$ ## !! || %%")),
        (22, None),
    ]
    n_buckets = 1000
    ratios = fit_log_ratios(
        create_documents_df(spark, trusted), create_documents_df(spark, raw), n_buckets
    )
    trusted_counts, raw_counts = (
        Counter(
            bucket for _, text in rows for bucket in reference_buckets(text, n_buckets)
        )
        for rows in (trusted, raw)
    )

    def log_ratio(bucket):
        smoothing = 10 / trusted_counts.total()
        raw_freq = raw_counts[bucket] / raw_counts.total() + smoothing
        trusted_freq = trusted_counts[bucket] / trusted_counts.total() + smoothing
        return math.log(trusted_freq / raw_freq)

    for row in score_quality(create_documents_df(spark, raw), ratios).collect():
        buckets = reference_buckets(row.text, n_buckets)
        assert row.log_ratio == pytest.approx(
            sum(map(log_ratio, buckets)) / max(len(buckets), 1), abs=1e-6
        )
        assert row.kept == (row.doc_id <= 20)


def test_falls_back_to_count_rules_without_trusted_text(spark):
    empty_df = create_documents_df(spark, [])
    docs = create_documents_df(spark, [(1, generate_text(1, 80)), (2, "short")])
    ratios = fit_log_ratios(empty_df, docs, 64)
    assert set(ratios) == set(fit_log_ratios(empty_df, empty_df, 64)) == {0}
    assert [
        row.doc_id for row in score_quality(docs, ratios).where("kept").collect()
    ] == [1]
    assert score_quality(empty_df, ratios).collect() == []


def test_keeps_high_quality_corpus_documents_without_python_udfs(
    spark, corpus_dir, plan_of
):
    result = queries.quality_rules(spark, corpus_dir)
    plan = plan_of(result)
    assert not any(operator in plan for operator in ("Python", "Exchange", "from_json"))
    rows = to_pandas(result).merge(read_table(corpus_dir, "documents"))
    assert rows[COUNT_COLUMNS].values.tolist() == [
        list(reference_counts(text)) for text in rows.text
    ]
    candidates = rows[~rows.base_failed].merge(
        read_table(corpus_dir, "labels"), how="left"
    )
    assert candidates[candidates.quality == 1].kept.all()
    assert candidates[candidates.quality == 0].kept.mean() < 0.2
    assert (
        candidates[candidates.quality.isna() & (candidates.n_symbols == 0)].kept.mean()
        > 0.95
    )
