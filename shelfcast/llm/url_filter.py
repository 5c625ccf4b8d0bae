"""Classify pages by URL using explicit allow/block rules, falling back to a domain blocklist."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.bloom import Cascade
from shelfcast.llm.columns import let, flatten_row_and_result
from shelfcast.sources.storage import materialise

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Maximum number of labels in a domain name.
_MAX_LABELS = 127


class Rule(NamedTuple):
    """Allow or block URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    keys_per_cascade: int = 1_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` based on each row's ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``. The
    longest matching rule sets the verdict, with ties broken by rule order. If no rule matches,
    ``rule`` is null and the page is blocked if it is ``listed``: its host, without user info, port
    or trailing dot, equals a ``domain`` in ``blocklist`` or is a subdomain of one.

    The blocklist is compiled into a Bloom filter cascade over all domains in ``pages``. Lookups are
    therefore exact and need no join or shuffle of the pages, regardless of host skew. Each cascade
    holds at most roughly ``keys_per_cascade`` blocklisted domains, which limits the data sent to
    tasks. If the pages contain more, they are checked in multiple passes.

    URLs that are null or lack ``://`` get an empty host and path and are allowed. Duplicate rows
    are preserved. Null, empty and duplicate blocklist entries have no effect. URLs are never
    truncated. Empty input produces empty output. Existing columns are preserved unless an added
    column has the same name.
    """
    url = F.coalesce("url", F.lit(""))
    parsed = pages.select(
        F.struct("*").alias("row"),
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.lit(False).alias("listed"),
    )
    lookup_keys = materialise(_domain_lookup_keys(parsed, blocklist))
    n_passes = -(-lookup_keys.filter("listed").count() // keys_per_cascade)
    for pass_index in range(n_passes):
        in_pass = F.col("listed") & (
            F.pmod(F.xxhash64("key"), F.lit(n_passes)) == pass_index
        )
        cascade = Cascade.of(lookup_keys.filter(in_pass), lookup_keys.filter(~in_pass))
        is_match = F.exists(_domain_suffixes(F.col("host")), cascade.holds)
        parsed = materialise(parsed) if pass_index else parsed
        parsed = parsed.withColumn("listed", F.col("listed") | is_match)

    blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    result = F.struct(
        "host",
        "path",
        F.col("ruling.rule").alias("rule"),
        "listed",
        F.coalesce("ruling.verdict", blocklist_verdict).alias("verdict"),
    )
    return flatten_row_and_result(
        parsed.withColumn("ruling", _longest_matching_rule(rules)), result
    )


def _domain_lookup_keys(parsed: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return ``key, listed`` for each distinct domain suffix of the page hosts."""
    page_keys = parsed.select(
        F.explode(_domain_suffixes(F.col("host"))).alias("key"), "listed"
    )
    blocklist_keys = blocklist.select(
        _ascii_lower(F.btrim("domain", F.lit(". "))).alias("key"),
        F.lit(True).alias("listed"),
    )
    return (
        page_keys.unionByName(blocklist_keys.filter(F.col("key") != ""))
        .groupBy("key")
        .agg(
            F.bool_or("listed").alias("listed"),
            F.bool_or(~F.col("listed")).alias("asked"),
        )
        .filter("asked")
        .drop("asked")
    )


def _domain_suffixes(host: Column) -> Column:
    """Return an array of the hostname and all its parent domains."""

    def build_suffixes(hostname: Column) -> Column:
        depth = F.least(F.size(F.split(hostname, r"\.")), F.lit(_MAX_LABELS))
        return F.transform(
            F.sequence(F.lit(1), depth),
            lambda n_labels: F.call_function(
                "substring_index", hostname, F.lit("."), -n_labels
            ),
        )

    return let(
        F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", ""),
        build_suffixes,
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return a ``rule, verdict`` struct for the longest matching rule, or null if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    candidates = (
        F.when(
            dotted_host.endswith(_ascii_lower(F.lit("." + host)))
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule string, verdict string>")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
