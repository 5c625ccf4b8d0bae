"""Tests that the longest URL rule applies and the Bloom filter cascade is exact for all input hosts."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.bloom import Cascade
from shelfcast.llm.tables import URL_RULES
from shelfcast.llm.url_filter import classify_urls
from tests.llm.support import normalize_rows, run_text_sql, with_extra_columns
from tests.support import assert_same_rows, create_df

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "http://A.Example.NET/en/x?y#z",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("x://bad.org/fr/1", "bad.org", "/fr/1", "org/fr/", "allow"),
    ("x://www.BAD.org/de/", "www.bad.org", "/de/", None, "block"),
    ("x://me@bad.org.:80#a", "me@bad.org.:80", "", None, "block"),
    ("x://bad.org@good.org", "bad.org@good.org", "", None, "allow"),
    ("x://notbad.org/a://bad.org", "notbad.org", "/a://bad.org", None, "allow"),
    ("x://É.com/a\nb", "É.com", "/a\nb", None, "allow"),
    (f"x://{'a.' * 50_000}bad.org", f"{'a.' * 50_000}bad.org", "", None, "block"),
    ("bad.org/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def column(spark, name, values):
    return create_df(spark, [(value,) for value in values], f"{name} string")


def test_classifies_edge_case_urls(spark):
    pages = with_extra_columns(
        column(spark, "url", [case[0] for case in CASES]), "host", "key"
    )
    blocklist = column(spark, "domain", ["Bad.org", "bad.org", "", None, "unseen.com"])
    classified_df = classify_urls(pages, blocklist, URL_RULES)
    actual = classified_df.select(
        "url", "host", "path", "rule", "verdict", "key"
    ).collect()
    assert normalize_rows(actual) == normalize_rows((*case, "extra") for case in CASES)


def test_later_cascade_levels_eliminate_false_positives(spark):
    keys = spark.range(40_000).select(F.col("id").cast("string").alias("key"), "id")
    is_member = F.col("id") % 4 == 0
    cascade = Cascade.of(keys.filter(is_member), keys.filter(~is_member))
    assert len(cascade.levels) > 2
    assert (
        keys.filter(cascade.levels[0].may_hold(F.col("key")) != is_member).count() > 0
    )
    assert keys.filter(cascade.holds(F.col("key")) != is_member).count() == 0


def test_blocklist_exceeding_cascade_capacity_is_checked_in_multiple_passes(spark):
    pages = column(spark, "url", [f"http://www.site{n}.com/" for n in range(300)])
    blocklist = column(spark, "domain", [f"site{n}.com" for n in range(0, 600, 3)])
    blocked = classify_urls(pages, blocklist, keys_per_cascade=50).filter(
        "verdict = 'block'"
    )
    assert {row.host for row in blocked.collect()} == {
        f"www.site{n}.com" for n in range(0, 300, 3)
    }


@pytest.mark.parametrize(
    ("urls", "domains"), [([], ["bad.org"]), (["http://bad.org/"], [])]
)
def test_empty_tables_block_nothing(spark, urls, domains):
    classified_df = classify_urls(
        column(spark, "url", urls), column(spark, "domain", domains)
    )
    assert [row.verdict for row in classified_df.collect()] == ["allow"] * len(urls)


def test_query_matches_reference_sql_without_join(spark, corpus_dir, plan_of):
    result = queries.url_filter(spark, corpus_dir)
    plan = plan_of(result)
    assert not any(operator in plan for operator in ("Join", "Exchange", "Python"))
    expected = run_text_sql(corpus_dir, queries.URL_VERDICTS_SQL)
    assert expected.listed.any()
    assert_same_rows(result, expected)
