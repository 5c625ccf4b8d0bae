"""Handing texts to numpy inside a task, a bounded slice at a time."""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.llm.columns import text_or_empty

LETTER, MARK, NUMBER = b"LMN"


def map_text_batches(
    function: Callable[[pa.Array], pa.Array],
    data_type: str,
    max_bytes: int = 2 << 20,
    max_rows: int = 4096,
) -> Column:
    """A column that ``function`` computes from slices of ``text``, one value for each text.

    A null text arrives as the empty one, and invalid UTF-8 as U+FFFD. No text is cut: one beyond
    ``max_bytes`` is a slice of its own, so memory follows the longest text and not the table.
    """
    result_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(result_type)

    def in_slices(texts: pa.Array) -> pa.Array:
        parts = []
        for part in _iter_slices(texts, max_bytes, max_rows):
            parts.append(function(part).cast(arrow_type))
            # A worker outlives its task, and would otherwise sit on this memory while idle.
            pa.default_memory_pool().release_unused()
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    return F.arrow_udf(in_slices, result_type)(F.make_valid_utf8(text_or_empty()))


@cache
def character_kinds() -> np.ndarray:
    """The first letter of every code point's Unicode category, such as ``LETTER``."""
    kinds = "".join(
        unicodedata.category(chr(point))[0] for point in range(sys.maxunicode + 1)
    )
    return np.frombuffer(kinds.encode(), np.uint8)


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def concat_values(values: pa.Array) -> str | bytes:
    """All strings, or all bytes, of an array as one."""
    one_list = pa.ListArray.from_arrays([0, len(values)], values)
    return pc.binary_join(one_list, pa.scalar("", values.type))[0].as_py()


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every number in the ranges from ``starts`` up to ``ends``: its range, and the number."""
    lengths = ends - starts
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) + (ends - np.cumsum(lengths))[owner]


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order. On short arrays this is far quicker than ``np.unique``."""
    values = np.sort(values)
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    return values[fresh]


def _iter_slices(texts: pa.Array, max_bytes: int, max_rows: int) -> Iterator[pa.Array]:
    bounds = offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1 - start
        )
        length = int(np.clip(fitting, 1, max_rows))
        yield texts.slice(start, length)
        start += length
