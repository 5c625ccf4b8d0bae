"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints within a small Hamming distance match on entire bit blocks (Manku, Jain and Das Sarma,
2007). Trees are sharded by these blocks, so each lookup searches only a few small trees and still
finds every neighbour. Identical fingerprints are deduplicated before the search.
"""

from collections.abc import Iterator
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import map_text_batches
from shelfcast.llm.bk_tree import Forest
from shelfcast.llm.columns import array_literal, literal_table, document_key
from shelfcast.llm.components import connected_components, union_sets
from shelfcast.llm.locators import attach_locators, exclude_by_locators
from shelfcast.operators.skew import broadcast_if_small, salted_lookup
from shelfcast.session import shuffle_partitions
from shelfcast.sources.storage import materialise

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_ROWS_PER_SHARD = 1000
_MAX_BROADCAST_SHARDS = 100_000
# Masks are chosen so that a tree holds at most roughly this many unrelated fingerprints.
_FALSE_CANDIDATES_PER_TREE = 64
_MAX_MASKS = 64


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text`` by strict bitwise majority of shingle XXH64 hashes.

    Shingles are sliding windows of ``shingle_words`` words, ASCII-lowercased and joined by spaces.
    Shorter texts form a single shingle. Text that is null or has no words hashes to 0.
    """

    def hash_text(text: bytes) -> int:
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
        bit_counts = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, dtype=np.uint16)
            )
        return np.packbits(2 * bit_counts > len(words) - width + 1).view("<i8")[0]

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(map(hash_text, texts.cast(pa.binary()).to_pylist()), np.int64)
        )

    return map_text_batches(hash_batch, "bigint")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, component_size`` for every row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. The full text is hashed. Null
    and empty texts have fingerprint 0, which is linked like any other. Duplicate rows are counted
    separately. ``component_id`` is null only if every id in the component is null. Empty input
    produces empty output, and other columns are not read.
    """
    return _assign_components(docs, document_key(), shingle_words, max_distance).select(
        "doc_id",
        "fingerprint",
        F.when(~F.col("leader.anonymous"), F.col("leader.id")).alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group: the one with the smallest id.

    Null ids sort last. Ties are broken by text hash, then by file and row position. All columns are
    preserved. Text is never shuffled: rows are filtered directly from the source Parquet files or,
    failing that, from a copy written to shared scratch storage.
    """
    _, located_docs = attach_locators(docs)
    texts = located_docs.select("row.doc_id", "row.text", "locator")
    key = document_key().withField("locator", F.col("locator"))
    duplicates = _assign_components(texts, key, shingle_words, max_distance).filter(
        "document != leader"
    )
    return exclude_by_locators(
        located_docs, duplicates.select("document.locator")
    ).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    shard_size: int = 4096,
    max_broadcast_nodes: int = 2_000_000,
    max_parts: int = 16,
) -> DataFrame:
    """Return edges ``one, other`` that connect all fingerprints within ``max_distance`` bits.

    ``fingerprint`` must be unique. Not every matching pair is listed: each search emits one edge
    per fingerprint it connects, so a dense cluster yields no more edges than members.

    Executors build one forest per shard of about ``shard_size`` nodes and probe it locally with
    those nodes. Skewed shards are split into parts, and each part's forest is broadcast so that
    later parts can probe it too. These forests take 16 bytes per node; above
    ``max_broadcast_nodes`` nodes in total, a shuffle join is used instead, with the same result.
    Shards with more than ``max_parts`` parts are resharded on additional bits to avoid quadratic
    work on large clusters.
    """
    shards = shard_fingerprints(fingerprints, max_distance, shard_size, max_parts)
    forests = materialise(_build_forests(shards))
    shared_forests = forests.filter("part < n_parts - 1")
    cross_part_probes = forests.filter("part > 0").selectExpr(
        "mask",
        "shard",
        "part AS home",
        "explode(sequence(0, part - 1)) AS part",
        "nodes AS probes",
    )
    join_keys = ["mask", "shard", "part"]
    n_partitions = shuffle_partitions(fingerprints.sparkSession)
    searches = forests.withColumn("probes", F.col("nodes"))
    if n_shared_nodes := shared_forests.agg(F.sum(F.size("nodes"))).first()[0]:
        if n_shared_nodes <= max_broadcast_nodes:
            cross_part_searches = cross_part_probes.repartition(
                n_partitions, *join_keys, "home"
            ).join(F.broadcast(shared_forests), join_keys)
        else:
            cross_part_searches = cross_part_probes.join(
                shared_forests, join_keys
            ).repartition(n_partitions, *join_keys, "home")
        searches = searches.unionByName(cross_part_searches.drop("home"))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask, *arrays in zip(*batch.columns):
                nodes, edges, probes = (array.values.to_numpy() for array in arrays)
                yield _search_forest(
                    Forest(nodes, edges, mask.as_py()), probes, max_distance
                )

    search_inputs = searches.select("mask", "nodes", "edges", "probes")
    return search_inputs.mapInArrow(search_batches, "one bigint, other bigint")


def shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int, max_parts: int
) -> DataFrame:
    """Assign fingerprints to shards so that any two within ``max_distance`` share a shard.

    Returns ``mask, shard, n_parts, fingerprint``. Shards exceeding ``max_parts`` are recursively
    resharded with ``refine_mask`` until they fit or the mask cannot be extended. Only masks are
    collected to the driver, and their count is bounded by a function of ``max_distance``.
    """
    spark = fingerprints.sparkSession
    n_fingerprints = fingerprints.count()
    tree_key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    shard = F.pmod(F.xxhash64(tree_key), F.lit(n_fingerprints // shard_size + 1))
    needs_reshard = (F.col("n_parts") > max_parts) & (
        64 - F.bit_count("mask") > max_distance
    )

    def assign_shards(df: DataFrame, masks: Column) -> DataFrame:
        entries = df.select("fingerprint", F.explode(masks).alias("mask"))
        return entries.withColumn("shard", shard)

    def rebalance(entries: DataFrame) -> DataFrame:
        skewed_shards = materialise(
            entries.groupBy("mask", "shard")
            .agg(F.ceil(F.count("*") / shard_size).alias("n_parts"))
            .filter(F.col("n_parts") > 2)
        )
        part_counts = broadcast_if_small(skewed_shards, _MAX_BROADCAST_SHARDS)
        sized_entries = entries.join(part_counts, ["mask", "shard"], "left").fillna(
            {"n_parts": 1}
        )
        if not (
            coarse_masks := skewed_shards.filter(needs_reshard)
            .select("mask")
            .distinct()
            .collect()
        ):
            return sized_entries
        refinements = [
            {"mask": mask, "finer": refine_mask(mask, max_distance)}
            for (mask,) in coarse_masks
        ]
        refinements = F.broadcast(
            literal_table(spark, refinements, "mask bigint, finer array<bigint>")
        )
        resharded = assign_shards(
            sized_entries.filter(needs_reshard).join(refinements, "mask"),
            F.col("finer"),
        )
        return sized_entries.filter(~needs_reshard).unionByName(
            rebalance(materialise(resharded.distinct()))
        )

    initial_masks = array_literal(
        block_masks(max_distance, n_fingerprints), "array<bigint>"
    )
    return rebalance(assign_shards(fingerprints, initial_masks))


def block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    The 64 bits are split round-robin into blocks, and each mask omits ``max_distance`` blocks. More
    blocks mean more masks but smaller trees, so the block count grows with ``n_fingerprints``.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    masks = []
    for n_blocks in count(max_distance + 1):
        blocks = [
            sum(1 << bit for bit in range(n, 64, n_blocks)) for n in range(n_blocks)
        ]
        candidate_masks = [
            sum(subset) for subset in combinations(blocks, n_blocks - max_distance)
        ]
        if len(candidate_masks) > _MAX_MASKS:
            break
        masks = candidate_masks
        if n_fingerprints <= _FALSE_CANDIDATES_PER_TREE << min(
            mask.bit_count() for mask in masks
        ):
            break
    return _to_signed(masks)


def refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return extensions of ``mask`` such that near duplicates matching under it match under one.

    The unmasked bits are split round-robin into ``max_distance + 1`` blocks, so at least one block
    must be identical.
    """
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    n_blocks = max_distance + 1
    return _to_signed(
        [mask % 2**64 + sum(free_bits[n::n_blocks]) for n in range(n_blocks)]
    )


def _to_signed(masks: list[int]) -> list[int]:
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_components(
    docs: DataFrame, key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, fingerprint, component ``leader`` and component size."""
    columns = key.alias("document"), fingerprint(shingle_words).alias("fingerprint")
    fingerprints = materialise(docs.select("doc_id", *columns))
    components = _summarize_components(fingerprints, max_distance)
    return salted_lookup(
        fingerprints, components, ["fingerprint"], "document", _ROWS_PER_SHARD
    )


def _summarize_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    unique_fingerprints = materialise(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("first"), F.count("*").alias("n")
        )
    )
    roots = connected_components(link_fingerprints(unique_fingerprints, max_distance))
    members = materialise(
        unique_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
    )
    linked = members.filter(F.col("root").isNotNull())
    component_stats = linked.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("n").alias("component_size")
    )
    isolated = members.filter(F.col("root").isNull()).withColumns(
        {"leader": F.col("first"), "component_size": F.col("n")}
    )
    return (
        salted_lookup(linked, component_stats, ["root"], "fingerprint", _ROWS_PER_SHARD)
        .unionByName(isolated)
        .select("fingerprint", "leader", "component_size")
    )


def _build_forests(shards: DataFrame) -> DataFrame:
    """Build a BK-tree forest for each ``part`` of each shard."""
    part = F.pmod(F.xxhash64(F.lit("part"), "fingerprint"), F.col("n_parts"))

    def build_edges(node_lists: pa.Array, masks: pa.Array) -> pa.Array:
        forests = map(
            Forest.of,
            (nodes.values.to_numpy() for nodes in node_lists),
            masks.to_pylist(),
        )
        return pa.array([forest.edges for forest in forests], pa.list_(pa.int64()))

    return (
        shards.groupBy("mask", "shard", "n_parts", part.alias("part"))
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("nodes"))
        .withColumn("edges", F.arrow_udf(build_edges, "array<bigint>")("nodes", "mask"))
    )


def _search_forest(
    forest: Forest, probes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Search the forest and link each matched fingerprint to the smallest in its component."""
    fingerprints, inverse = np.unique(
        np.concatenate([probes, forest.nodes]), return_inverse=True
    )
    parents = np.arange(len(fingerprints))
    for probe_idx, node_idx in forest.search(probes, max_distance):
        parents = union_sets(
            parents, inverse[probe_idx], inverse[len(probes) + node_idx]
        )
    is_non_root = fingerprints != fingerprints[parents]
    return pa.record_batch(
        {"one": fingerprints[parents][is_non_root], "other": fingerprints[is_non_root]}
    )
