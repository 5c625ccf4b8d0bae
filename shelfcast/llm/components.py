"""Connected components for graphs of arbitrary size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.skew import salted_lookup
from shelfcast.sources.storage import materialise

_ROWS_PER_SHARD = 10_000


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return ``node, root`` for each node in the edge list ``one, other``, with one root per component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node is mapped to its minimum-hash neighbour, which removes a constant
    fraction of the nodes even from a long chain. Once at most ``edges_per_task`` edges remain, they
    are processed in a single task. Every iteration is materialised to shared storage, so losing an
    executor only requires recomputing its own partitions.
    """
    mappings = []
    edges = materialise(edges)
    while edges.count() > edges_per_task:
        mappings.append(materialise(_min_hash_neighbours(edges, seed=len(mappings))))
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "one", "other", mappings[-1]),
            "other",
            "one",
            mappings[-1],
        )
        endpoints = F.least("one", "other").alias("one"), F.greatest(
            "one", "other"
        ).alias("other")
        edges = materialise(
            relabelled.filter("one != other").select(*endpoints).distinct()
        )
    roots = materialise(
        edges.repartition(1).mapInArrow(
            _compute_local_components, "node bigint, root bigint"
        )
    )
    for mapping in reversed(mappings):
        roots = materialise(_relabel_nodes(mapping, "root", "node", roots))
    return roots


def union_sets(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find over the edges. ``parents`` maps each index to the smallest index in its set."""
    while (unmerged := parents[src] != parents[dst]).any():
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = F.explode(F.array("one", "other"))
    return (
        edges.withColumn("node", endpoints)
        .withColumn("root", endpoints)
        .groupBy("node")
        .agg(F.min_by("root", F.xxhash64(F.lit(seed), "root")).alias("root"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, salt_column: str, mapping: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its root in ``mapping``, leaving unmapped nodes unchanged."""
    targets = mapping.select(F.col("node").alias(column), F.col("root").alias("target"))
    joined = salted_lookup(df, targets, [column], salt_column, _ROWS_PER_SHARD)
    return joined.withColumn(column, F.coalesce("target", column)).select(df.columns)


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.column_stack([batch["one"], batch["other"]]) for batch in batches
    ]:
        nodes, edges = np.unique(np.concatenate(endpoints), return_inverse=True)
        parents = union_sets(np.arange(len(nodes)), *edges.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "root": nodes[parents]})
