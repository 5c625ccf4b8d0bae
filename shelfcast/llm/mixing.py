"""Mix sources to target weights by allocating token budgets over a domain-language-source tree."""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.columns import (
    WORD_PATTERN,
    literal_table,
    text_or_empty,
    flatten_row_and_result,
)
from shelfcast.sources.storage import materialise

# Wildcard for any language or source not listed in the recipe, including null.
OTHER = "*"

# Number of sort key bits resolved per radix selection pass.
_RADIX_BITS = 8
_PLAN_SCHEMA = (
    "leaf array<string>, leaf_quota bigint, last_epoch int, rest bigint, cutoff bigint"
)

Node = tuple[str, ...]


@dataclass(frozen=True)
class Domain:
    """Mixing weights for a domain, its languages, and its sources within each language.

    Weights are relative to those of sibling nodes.
    """

    weight: float
    languages: Mapping[str, float]
    sources: Mapping[str, float]


def mix_sources(
    docs: DataFrame,
    recipe: Mapping[str, Domain],
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    token_count: Column | None = None,
) -> DataFrame:
    """Sample ``budget`` tokens (default: ``budget_share`` of the total) using the recipe's weights.

    ``source`` and ``lang`` assign each row to a leaf of the recipe, and ``allocate_budget`` gives
    each leaf a quota of up to ``max_epochs`` times its token count. A leaf is sampled epoch by
    epoch, each in its own seeded order, up to and including the document that reaches the quota. A
    row is returned once per zero-based ``epoch`` that samples it, with its ``sort_key`` in that
    epoch, ``n_tokens``, ``leaf`` (domain, language, source) and ``leaf_quota``.

    ``token_count`` defaults to the word count of the full text. Rows with no tokens, such as null
    and empty texts, and rows with no weight in the recipe are never sampled. The sort key hashes
    ``doc_id``, which may be null, and ``text``, so rows that match on both are sampled together.

    Texts are not shuffled and no leaf is sorted. Only one row per leaf is collected and broadcast,
    so that data is bounded by the size of the recipe. Empty input produces empty output. Existing
    columns are preserved unless an added column has the same name.
    """
    token_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if token_count is None
        else token_count
    )
    keyed = docs.select(
        F.struct("*").alias("row"),
        _leaf_key(recipe).alias("leaf"),
        F.xxhash64("doc_id", "text").alias("identity"),
        F.explode(F.array(token_count.cast("long"))).alias("n_tokens"),
    ).filter(F.col("n_tokens") > 0)
    doc_sizes = materialise(keyed.drop("row"))
    totals = doc_sizes.groupBy("leaf").agg(F.sum("n_tokens")).collect()
    if budget is None:
        budget = round(budget_share * sum(total for _, total in totals))
    leaf_tokens = {tuple(leaf): total for leaf, total in totals if leaf}
    quotas = allocate_budget(
        recipe,
        {leaf: max_epochs * total for leaf, total in leaf_tokens.items()},
        budget,
    )

    plan = []
    for leaf, quota in quotas.items():
        last_epoch, remainder = divmod(quota, leaf_tokens[leaf])
        plan.append(
            {
                "leaf": leaf,
                "leaf_quota": quota,
                "last_epoch": last_epoch,
                "rest": remainder,
            }
        )
    sampled = (
        _join_plan(keyed, _with_cutoffs(plan, doc_sizes, seed))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
        .withColumn("sort_key", _sort_key(seed, "epoch"))
        .filter("epoch < last_epoch OR sort_key <= cutoff")
    )
    return flatten_row_and_result(
        sampled, F.struct("epoch", "sort_key", "n_tokens", "leaf", "leaf_quota")
    )


def allocate_budget(
    recipe: Mapping[str, Domain], capacity: Mapping[Node, int], budget: int
) -> dict[Node, int]:
    """Split ``budget`` across the leaves (domain, language, source), capping each at its ``capacity``.

    Each node divides its quota among its children by weight. Any excess over a child's capacity is
    redistributed to its siblings first, and to its ancestors' siblings only once those are full.
    The quotas sum to the budget or the total capacity, whichever is smaller.
    """

    def get_weights(leaf: Node) -> tuple[float, float, float]:
        domain = recipe[leaf[0]]
        return (
            domain.weight,
            domain.languages.get(leaf[1], 0),
            domain.sources.get(leaf[2], 0),
        )

    eligible = {
        leaf: size for leaf, size in capacity.items() if min(get_weights(leaf)) > 0
    }
    quotas = {(): budget}
    for depth in range(3):
        child_capacities, weights = defaultdict(Counter), {}
        for leaf, size in eligible.items():
            child_capacities[leaf[:depth]][leaf[: depth + 1]] += size
            weights[leaf[: depth + 1]] = Fraction(str(get_weights(leaf)[depth]))
        for parent, children in child_capacities.items():
            remaining = quotas[parent]
            weight_sum = sum(weights[child] for child in children)
            # Allocate in order of capacity per unit weight, so unused quota goes to later children.
            for _, child in sorted(
                (size / weights[node], node) for node, size in children.items()
            ):
                quotas[child] = min(
                    children[child], math.ceil(remaining * weights[child] / weight_sum)
                )
                remaining = remaining - quotas[child]
                weight_sum = weight_sum - weights[child]
    return {leaf: quotas[leaf] for leaf in sorted(eligible)}


def _leaf_key(recipe: Mapping[str, Domain]) -> Column:
    """Return a row's (domain, language, source) key in the recipe, or null if no domain matches."""
    source_counts = Counter(
        source for domain in recipe.values() for source in domain.sources
    )
    if duplicate_sources := [
        source for source, count in source_counts.items() if count > 1
    ]:
        raise ValueError(f"sources in more than one domain: {duplicate_sources}")

    def value_or_other(column: str, known_values: Mapping) -> Column:
        return F.when(F.col(column).isin(list(known_values)), F.col(column)).otherwise(
            OTHER
        )

    source = value_or_other("source", source_counts)
    leaves = (
        F.when(
            source.isin(list(domain.sources)),
            F.array(F.lit(name), value_or_other("lang", domain.languages), source),
        )
        for name, domain in recipe.items()
    )
    return F.coalesce(*leaves, F.lit(None).cast("array<string>"))


def _with_cutoffs(plan: list[dict], doc_sizes: DataFrame, seed: int) -> list[dict]:
    """Add each leaf's ``cutoff``: the sort key at which its last epoch reaches ``rest`` tokens.

    Uses radix selection. Each pass sums tokens by the next digit of the key, within the range found
    by the previous pass, so a task handles at most 256 sums per leaf regardless of the leaf's size.
    """
    key = _sort_key(seed, "last_epoch")
    in_range = F.lit(True)
    preceding_tokens = F.sum("held").over(
        Window.partitionBy("leaf").orderBy("cutoff")
    ) - F.col("held")
    shift, has_large_bucket = 64, True
    while shift:
        shift = shift - _RADIX_BITS if has_large_bucket else 0
        cutoff_buckets = (
            _join_plan(doc_sizes, plan)
            .filter(in_range)
            .groupBy("leaf", "rest", F.shiftright(key, shift).alias("cutoff"))
            .agg(F.sum("n_tokens").alias("held"), F.count("*").alias("n_rows"))
            .withColumn("rest", F.col("rest") - preceding_tokens)
            .filter("rest BETWEEN 1 AND held")
            .collect()
        )
        updates = {
            tuple(row.leaf): {"cutoff": row.cutoff, "rest": row.rest}
            for row in cutoff_buckets
        }
        plan = [entry | updates.get(entry["leaf"], {}) for entry in plan]
        in_range = F.shiftright(key, shift) == F.col("cutoff")
        has_large_bucket = any(row.n_rows > 1 << _RADIX_BITS for row in cutoff_buckets)
    return plan


def _join_plan(df: DataFrame, plan: list[dict]) -> DataFrame:
    return df.join(
        F.broadcast(literal_table(df.sparkSession, plan, _PLAN_SCHEMA)), "leaf"
    )


def _sort_key(seed: int, epoch_column: str) -> Column:
    return F.xxhash64(F.lit(seed), epoch_column, "identity")
