"""Tests that the CLI writes query results."""

from shelfcast.llm.__main__ import main
from tests.support import read_table


def test_writes_one_example_per_reply(spark, corpus_dir, tmp_path):
    main(["chat_examples", corpus_dir, str(tmp_path / "examples")])
    n_replies = (read_table(corpus_dir, "conversations").role == "assistant").sum()
    assert spark.read.parquet(str(tmp_path / "examples")).count() == n_replies
