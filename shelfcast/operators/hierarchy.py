"""The planning hierarchy: series roll up to item, store and chain level.

A *node* is identified by its ``level``, store and item. Keys aggregated away at that level are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS

LEVEL_KEYS = {
    "series": ["store", "item"],
    "item": ["item"],
    "store": ["store"],
    "chain": [],
}
ALL_LEVELS = list(LEVEL_KEYS)
TOTAL_LEVELS = ["item", "store", "chain"]
NODE_KEYS = ["level", *SERIES_KEYS]


def expand_to_levels(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Replicate series rows for each of ``levels``, setting the ``NODE_KEYS`` for that level."""

    def mask_key(key: str) -> Column:
        levels_with_key = [level for level in levels if key in LEVEL_KEYS[level]]
        return F.when(F.col("level").isin(levels_with_key), F.col(key))

    expanded = df.withColumn("level", F.explode(F.lit(list(levels))))
    return expanded.withColumns({key: mask_key(key) for key in SERIES_KEYS})
