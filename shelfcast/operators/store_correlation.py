"""Pairwise correlation of each item's demand across stores."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.blocks import sum_in_blocks
from shelfcast.operators.history import complete_rows
from shelfcast.operators.numeric import from_blocks
from shelfcast.operators.skew import broadcast_if_small
from shelfcast.sources.storage import materialise

SCHEMA = (
    "item bigint, store_a bigint, store_b bigint, n_days bigint, correlation double"
)
_MAX_BROADCAST_ITEMS = 2_000_000


def correlate_stores(sales: DataFrame, stores_per_tile: int = 64) -> DataFrame:
    """Compute the Pearson correlation of sales on common days for each item and store pair.

    A self-join would multiply the history by the number of stores. Instead, stores are hashed into
    tiles, and each task compares two tiles of one item as a store-by-day matrix. The matrix size
    is independent of how many stores sell the item, and only final coefficients are emitted. The
    tile count is chosen per item, so items that fit in one tile are not replicated.
    """
    n_tiles = F.ceil(F.count_distinct("store") / stores_per_tile).alias("n_tiles")
    multi_tile_items = materialise(
        sales.groupBy("item").agg(n_tiles).filter("n_tiles > 1")
    )
    return (
        sum_in_blocks(complete_rows(sales))
        .join(
            broadcast_if_small(multi_tile_items, _MAX_BROADCAST_ITEMS), "item", "left"
        )
        .fillna({"n_tiles": 1})
        .withColumn("tile", F.pmod(F.hash("store"), "n_tiles"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .selectExpr(
            "*",
            "least(tile, partner) AS low_tile",
            "greatest(tile, partner) AS high_tile",
        )
        .drop("n_tiles", "partner")
        .groupBy("item", "low_tile", "high_tile")
        .applyInArrow(_correlate_tiles, SCHEMA)
    )


def _correlate_tiles(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
    item, low_tile, high_tile = (part.as_py() for part in key)
    stores, first_block_idx, store_idx = np.unique(
        blocks["store"].to_numpy(), return_index=True, return_inverse=True
    )
    tiles = blocks["tile"].to_numpy()[first_block_idx]
    n_days, sum_squares, cross_products = _pairwise_moments(
        *_as_matrix(blocks, store_idx)
    )
    pair_mask = (tiles[:, None] != tiles) | (low_tile == high_tile)
    a, b = np.nonzero(np.triu(pair_mask & (n_days > 0), 1))
    denominator = np.sqrt(sum_squares[a, b] * sum_squares[b, a])
    coefficient = np.clip(
        cross_products[a, b] / np.where(denominator > 0, denominator, 1), -1, 1
    )
    return pa.table(
        {
            "item": np.full(len(a), item),
            "store_a": stores[a],
            "store_b": stores[b],
            "n_days": n_days[a, b].astype(np.int64),
            "correlation": pa.array(coefficient, mask=denominator == 0),
        }
    )


def _as_matrix(
    blocks: pa.Table, store_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a store-by-day sales matrix (0 where missing) and a mask of observed entries."""
    history = from_blocks(
        *(blocks[name].combine_chunks() for name in ("start", "seen", "y"))
    )
    unique_days, day_idx = np.unique(history.days, return_inverse=True)
    indices = np.repeat(store_idx, history.lengths()), day_idx
    y = np.zeros((store_idx.max() + 1, len(unique_days)))
    observed = np.zeros(y.shape, dtype=bool)
    y[indices], observed[indices] = history.y, True
    return y, observed


def _pairwise_moments(y: np.ndarray, observed: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return pairwise day counts, centered sums of squares and centered cross products.

    Entry [a, b] covers the days common to stores a and b; its sum of squares is for store a.
    """
    n_days = observed @ observed.T.astype(float)
    means = y @ observed.T / np.maximum(n_days, 1)
    sum_squares = np.empty_like(means)
    cross_products = np.empty_like(means)
    for a in range(len(y)):
        deviations = (y[a] - means[a][:, None]) * (observed[a] & observed)
        sum_squares[a] = np.einsum("bd,bd->b", deviations, deviations)
        cross_products[a] = np.einsum("bd,bd->b", deviations, y - means[:, a][:, None])
    return n_days, sum_squares, cross_products
