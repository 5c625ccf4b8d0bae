"""Convert blocks to NumPy arrays on the executors, for the few steps that SQL cannot express.

Dates are represented as days since the Unix epoch, and null y values as NaN.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfcast.operators.blocks import FORTNIGHT

_SLOTS = np.arange(FORTNIGHT.days)
# Decoded days and Python model objects use several times the memory of their Arrow batch.
SERIES_BATCH_SIZE = 256


class Histories(NamedTuple):
    """Concatenated histories, where history ``i`` is the slice ``bounds[i]:bounds[i + 1]``."""

    days: np.ndarray
    y: np.ndarray | None
    bounds: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of days in each history."""
        return np.diff(self.bounds)

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the ``(days, y)`` arrays of each history."""
        return (
            (self.days[start:end], self.y[start:end])
            for start, end in pairwise(self.bounds)
        )


def from_blocks(
    start: pa.Array, seen: pa.Array, y: pa.ListArray | None = None
) -> Histories:
    """Decode the columns of a batch of fortnight blocks into one history per block."""
    is_present = (seen.to_numpy()[:, None] & 1 << _SLOTS) != 0
    days = (start.view(pa.int32()).to_numpy()[:, None] + _SLOTS)[is_present]
    if y is not None:
        y = (
            y.flatten()
            .to_numpy(zero_copy_only=False)[is_present.ravel()]
            .astype(float, copy=False)
        )
    return Histories(days, y, _bounds(is_present.sum(axis=1)))


def from_packed(blocks: pa.ListArray) -> Histories:
    """Decode the ``blocks`` of a batch of packed series into one history per series."""
    days, y, bounds = from_blocks(*blocks.flatten().flatten())
    return Histories(days, y, bounds[_bounds(blocks.value_lengths().to_numpy())])


def make_series_udf(
    series_fn: Callable[..., dict], schema: str
) -> Callable[..., Column]:
    """Wrap a per-series numeric function as an Arrow UDF over packed blocks.

    ``series_fn`` receives the days in ascending order, their y values and the values of any extra
    columns, and returns the fields of ``schema``. Series arrive in Arrow batches, which Spark
    limits by rows and bytes, and are decoded in chunks using ``apply_in_slices``.
    """
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def process_slice(blocks: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        inputs = zip(
            from_packed(blocks).each(),
            *(column.to_pylist() for column in extra_columns)
        )
        return pa.array(
            [series_fn(*history, *values) for history, *values in inputs], arrow_type
        )

    def process_batch(blocks: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        return apply_in_slices(process_slice, blocks, *extra_columns)

    return F.arrow_udf(process_batch, result_type)


def apply_in_slices(slice_fn: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply ``slice_fn`` to ``SERIES_BATCH_SIZE`` rows at a time and concatenate the results."""
    offsets = range(0, max(len(columns[0]), 1), SERIES_BATCH_SIZE)
    slices = (
        [column.slice(offset, SERIES_BATCH_SIZE) for column in columns]
        for offset in offsets
    )
    return pa.concat_arrays([slice_fn(*sliced_columns) for sliced_columns in slices])


def _bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])
