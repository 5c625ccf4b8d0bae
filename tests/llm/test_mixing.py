"""Tests for weighted budget allocation, shortfall redistribution and seeded per-leaf sampling."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.mixing import OTHER, Domain, allocate_budget, mix_sources
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    normalize_rows,
    with_extra_columns,
    split_words,
)
from tests.support import create_df, to_pandas

SCHEMA = "doc_id bigint, text string, lang string, source string"
RECIPE = {
    "web": Domain(1, {"en": 1, OTHER: 1}, {"crawl": 3, OTHER: 1}),
    "books": Domain(1, {"en": 1}, {"library": 1, "scans": 0}),
}
CRAWL = ("web", "en", "crawl")
BLOGS = ("web", "en", OTHER)
FOREIGN = ("web", OTHER, "crawl")
BOOKS = ("books", "en", "library")
LEAVES = [CRAWL, BLOGS, FOREIGN, BOOKS]


@pytest.mark.parametrize(
    ("capacity", "quotas"),
    [
        ([999, 999, 999, 999], [150, 50, 200, 400]),
        ([30, 999, 999, 999], [30, 170, 200, 400]),
        ([30, 70, 999, 999], [30, 70, 300, 400]),
        ([30, 70, 50, 999], [30, 70, 50, 650]),
        ([30, 70, 50, 10], [30, 70, 50, 10]),
    ],
    ids=["plenty", "to sources", "to languages", "to domains", "everything"],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(capacity, quotas):
    assert allocate_budget(RECIPE, dict(zip(LEAVES, capacity)), 800) == dict(
        zip(LEAVES, quotas)
    )


@given(st.lists(st.integers(0, 50), min_size=4, max_size=4), st.integers(0, 220))
def test_quotas_sum_to_budget_capped_by_capacity(capacity, budget):
    quotas = allocate_budget(RECIPE, dict(zip(LEAVES, capacity)), budget)
    assert sum(quotas.values()) == min(budget, sum(capacity))
    assert all(0 <= quotas[leaf] <= size for leaf, size in zip(LEAVES, capacity))


def test_samples_shortest_epoch_prefix_that_fills_each_leaf_quota(spark):
    strata = (
        [("en", "crawl")] * 9000 + [("en", None)] * 300 + [("en", "library")] * 2000
    )
    strata += [(None, "crawl")] * 9 + [("en", "scans"), ("fr", "library")]
    docs = create_df(
        spark,
        [(n, "w " * (1 + n % 9), *stratum) for n, stratum in enumerate(strata)],
        SCHEMA,
    )
    entries_by_leaf = defaultdict(list)
    for row in mix_sources(docs, RECIPE, budget=10**9, max_epochs=3).collect():
        entries_by_leaf[tuple(row.leaf)].append(
            (row.epoch, row.sort_key, row.doc_id, row.n_tokens)
        )
    assert [len(entries_by_leaf[leaf]) for leaf in LEAVES] == [27_000, 900, 27, 6000]

    capacity = {
        leaf: sum(entry[-1] for entry in entries)
        for leaf, entries in entries_by_leaf.items()
    }
    expected = []
    for leaf, remaining_quota in allocate_budget(RECIPE, capacity, 30_000).items():
        for epoch, _, doc_id, n_tokens in sorted(entries_by_leaf[leaf]):
            if remaining_quota > 0:
                expected.append((doc_id, epoch))
            remaining_quota -= n_tokens
    mixed = mix_sources(docs.repartition(5), RECIPE, budget=30_000, max_epochs=3)
    assert normalize_rows(mixed.select("doc_id", "epoch").collect()) == normalize_rows(
        expected
    )
    reseeded = mix_sources(docs, RECIPE, budget=30_000, max_epochs=3, seed=1)
    assert normalize_rows(
        reseeded.select("doc_id", "epoch").collect()
    ) != normalize_rows(expected)


def test_samples_non_empty_edge_case_rows_and_preserves_extra_columns(spark):
    docs = create_df(spark, [(*row, None, None) for row in EDGE_CASE_DOCUMENTS], SCHEMA)
    rows = mix_sources(
        with_extra_columns(docs, "leaf", "cutoff", "row"), RECIPE
    ).collect()
    assert normalize_rows(
        (row.doc_id, row.n_tokens, row.cutoff) for row in rows
    ) == normalize_rows(
        (doc_id, len(split_words(text)), "extra")
        for doc_id, text in EDGE_CASE_DOCUMENTS
        if split_words(text)
    )
    assert mix_sources(docs, RECIPE, budget=0).collect() == []
    assert mix_sources(create_df(spark, [], SCHEMA), RECIPE).collect() == []


def test_rejects_source_in_multiple_domains(spark):
    with pytest.raises(ValueError, match="crawl"):
        mix_sources(
            create_df(spark, [], SCHEMA), RECIPE | {"more": Domain(1, {}, {"crawl": 1})}
        )


def test_corpus_mix_matches_weights_without_shuffle(spark, corpus_dir, plan_of):
    result = queries.source_mixing(spark, corpus_dir)
    assert "Exchange hashpartitioning" not in plan_of(result)
    rows = to_pandas(result)
    shares = rows.groupby("domain").n_tokens.sum() / rows.n_tokens.sum()
    assert shares.to_dict() == pytest.approx(
        {"web": 0.45, "news": 0.25, "books": 0.3}, abs=0.03
    )
    assert max(Counter(rows.doc_id).values()) == 2
