"""Shared fixtures for the text operator tests."""

import pytest

from shelfcast.llm import locators


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def corpus_dir(chain_dir):
    """Return the corpus path: 1,000 documents in four languages, labels, pages and conversations."""
    return chain_dir


@pytest.fixture(params=[True, False], ids=["one pass", "several passes"])
def in_one_pass_or_several(request, monkeypatch):
    if not request.param:
        monkeypatch.setattr(locators, "_BITMAPS_PER_PASS", 1)


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan
