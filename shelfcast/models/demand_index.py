"""A like-for-like daily demand index that controls for assortment changes.

Sales are modelled as ``size[series] * index[day]``, fitted to match the observed totals of every
series and every day. The number of sizes grows with the data, so they exist only inside tasks.
The driver holds just one index value per calendar day, which it broadcasts for every pass over
the series.

When long series connect the days, iterative proportional fitting converges in a few passes. When
short series only link neighbouring days, it would take thousands. Once convergence slows, the
solver therefore also aggregates the pairwise couplings between days and takes Newton steps.
"""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.blocks import demand_blocks
from shelfcast.operators.numeric import from_packed
from shelfcast.operators.packed import pack_blocks, unpack
from shelfcast.operators.series import series_blocks
from shelfcast.sources.storage import cached, materialise

# Number of past iterations used for Anderson acceleration.
_MEMORY = 50
# Switch to Newton steps when a pass leaves more than this fraction of the error.
_SLOW = 0.6
# Maximum change in a log index per Newton step, reached after consecutive successful steps.
_REACH = 32.0
# Maximum total cells in the block-diagonal coupling matrix. A single block covers up to eleven
# years; for longer calendars, Anderson acceleration compensates for the omitted cross-block terms.
_COUPLING_CELLS = 1 << 24
_SERIES_PER_PRODUCT = 1024
# Maximum model size: the number of days in the years 1 to 9999.
_MAX_DAYS = 3_652_059
_SERIES_DAYS_PER_TASK = 500_000


class _PassResult(NamedTuple):
    """Aggregates from one pass over the series for a candidate ``log_index``."""

    log_index: np.ndarray
    modelled: np.ndarray
    misfit: float
    lowest_linked_group: np.ndarray


class _SeriesShares(NamedTuple):
    """A flattened batch of series: day indices (``places``) and each day's share of its series."""

    places: np.ndarray
    owner: np.ndarray
    starts: np.ndarray
    shares: np.ndarray
    sales: np.ndarray
    log_exposure: np.ndarray


def like_for_like_index(sales: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Return ``n_series``, ``sales`` and ``demand_index`` for each day with positive sales.

    The index averages 1 within each connected component of days linked by shared series. Iteration
    stops when fitted sales match every day's observed sales within the relative ``tolerance``.
    """
    if tolerance < 1e-12:
        raise ValueError(
            "rounding keeps the sums from matching more closely than 1e-12"
        )
    demand = pack_blocks(demand_blocks(series_blocks(sales))).selectExpr(
        "blocks",
        "arrays_zip(blocks.start, blocks.seen) AS days",
        "aggregate(flatten(blocks.y), 0D, (so_far, y) -> so_far + greatest(y, 0)) AS sales",
    )
    with cached(demand):
        agg_exprs = F.count("*").alias("n_series"), F.sum("y").alias("sales")
        totals = materialise(
            unpack(demand.select("blocks")).groupBy("ds").agg(*agg_exprs)
        )
        # Series with sales on the same days can be merged without changing the fit.
        series = materialise(demand.groupBy("days").agg(F.sum("sales").alias("sales")))
    calendar = totals.limit(_MAX_DAYS + 1).toArrow().sort_by("ds")
    if len(calendar) > _MAX_DAYS:
        raise ValueError(f"the sales lie on more than {_MAX_DAYS} different days")
    days = calendar["ds"].cast(pa.int32()).to_numpy()
    daily_sales = calendar["sales"].to_numpy().astype(float)
    # Each task emits results for the whole calendar on every pass, so use a few large partitions.
    n_tasks = 1 + int(calendar["n_series"].to_numpy().sum()) // _SERIES_DAYS_PER_TASK
    series = series.coalesce(
        min(n_tasks, 2 * sales.sparkSession.sparkContext.defaultParallelism)
    )
    index = _fit_index(series, days, daily_sales, tolerance) if len(days) else []
    model = pa.table(
        {"ds": calendar["ds"], "demand_index": pa.array(index, pa.float64())}
    )
    return totals.join(F.broadcast(sales.sparkSession.createDataFrame(model)), "ds")


def _fit_index(
    series: DataFrame, days: np.ndarray, sales: np.ndarray, tolerance: float
) -> np.ndarray:
    """Fit the daily index by minimizing the convex loss (``misfit``)."""
    groups = np.arange(len(days))
    log_index = np.zeros(len(days))
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_MEMORY)
    best = None
    min_error = np.inf
    use_newton = False
    max_step = 2.0
    while True:
        result = _run_pass(series, days, sales, log_index, groups)
        groups_stable = np.array_equal(result.lowest_linked_group, groups)
        groups = _merge_groups(groups, result.lowest_linked_group)
        if best and not result.misfit <= best.misfit + 1e-12:
            # Backtrack: neither proportional scaling nor a small Newton step increases the loss.
            log_index = best.log_index + np.log(sales / best.modelled)
            max_step = max(max_step / 8, 0.25)
            best = None
            history.clear()
            continue
        best = result
        step = np.log(sales / result.modelled)
        error = np.abs(step).max()
        if groups_stable and error < tolerance:
            group_max = np.full(len(days), -np.inf)
            np.maximum.at(group_max, groups, log_index)
            index = np.exp(log_index + step - group_max[groups])
            return (
                index * np.bincount(groups)[groups] / np.bincount(groups, index)[groups]
            )
        if not use_newton and error > max(_SLOW * min_error, tolerance):
            use_newton = True
            history = deque(maxlen=1 if len(days) ** 2 <= _COUPLING_CELLS else _MEMORY)
        min_error = min(min_error, error)
        if use_newton:
            step = _newton_step(series, days, sales, result, max_step)
            max_step = min(2 * max_step, _REACH)
        history.append((log_index, step))
        log_index = _anderson_extrapolate(*np.stack(history, axis=1), np.sqrt(sales))


def _anderson_extrapolate(
    iterates: np.ndarray, steps: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Apply Anderson acceleration: combine updated iterates to minimize the weighted residual."""
    differences = np.diff(steps * weights, axis=0)
    norms = np.linalg.norm(differences, axis=1, keepdims=True) + np.finfo(float).tiny
    coeffs = np.linalg.lstsq((differences / norms).T, steps[-1] * weights, rcond=1e-10)[
        0
    ]
    return (
        iterates[-1]
        + steps[-1]
        - (coeffs / norms.ravel()) @ np.diff(iterates + steps, axis=0)
    )


def _merge_groups(groups: np.ndarray, lowest_linked: np.ndarray) -> np.ndarray:
    """Merge each group of days into the lowest-numbered group that shares a series with it."""
    parents = groups.copy()
    np.minimum.at(parents, groups, lowest_linked)
    while not np.array_equal(parents, parents[parents]):
        parents = parents[parents]
    return parents


def _run_pass(
    series: DataFrame,
    days: np.ndarray,
    sales: np.ndarray,
    log_index: np.ndarray,
    groups: np.ndarray,
) -> _PassResult:
    def sum_by_day(batches: Iterator[_SeriesShares]) -> dict[str, np.ndarray]:
        modelled = np.zeros(len(days))
        loss = 0.0
        linked = groups.copy()
        for batch in batches:
            modelled += np.bincount(
                batch.places, batch.sales[batch.owner] * batch.shares, len(days)
            )
            loss += batch.sales @ batch.log_exposure
            min_group = np.minimum.reduceat(groups[batch.places], batch.starts)
            np.minimum.at(linked, batch.places, min_group[batch.owner])
        cells = np.arange(len(days))
        losses = np.full(len(days), loss / len(days))
        return {
            "cell": cells,
            "modelled": modelled,
            "misfit": losses,
            "linked": linked * 1.0,
        }

    sums = _aggregate_partitions(
        series, days, log_index, sum_by_day, modelled="sum", misfit="sum", linked="min"
    )
    loss = (sums["misfit"].sum() - sales @ log_index) / sales.sum()
    return _PassResult(
        log_index, sums["modelled"].clip(1e-100), loss, sums["linked"].astype(int)
    )


def _newton_step(
    series: DataFrame,
    days: np.ndarray,
    sales: np.ndarray,
    current: _PassResult,
    max_step: float,
) -> np.ndarray:
    """Solve for a Newton step, with a Hessian in which each series couples its days by share.

    Each day is damped by its own residual, so no log index changes by more than ``max_step``.
    """
    block_size = min(len(days), _COUPLING_CELLS // len(days))
    day_idx = np.arange(len(days))

    def sum_couplings(batches: Iterator[_SeriesShares]) -> dict[str, np.ndarray]:
        couplings = np.zeros((len(days), block_size))
        for batch in batches:
            weights, blocks = (
                np.sqrt(batch.sales)[batch.owner] * batch.shares,
                batch.places // block_size,
            )
            for in_block in (blocks == block for block in np.unique(blocks)):
                positions, col_idx = np.unique(
                    batch.places[in_block], return_inverse=True
                )
                weight_matrix = np.zeros((len(batch.sales), len(positions)))
                weight_matrix[batch.owner[in_block], col_idx] = weights[in_block]
                couplings[np.ix_(positions, positions % block_size)] += (
                    weight_matrix.T @ weight_matrix
                )
        # Each block is symmetric, so emit only its lower triangle.
        cells = np.flatnonzero(
            couplings * (np.arange(block_size) <= day_idx[:, None] % block_size)
        )
        return {"cell": cells, "coupling": couplings.flat[cells]}

    sums = _aggregate_partitions(
        series, days, current.log_index, sum_couplings, coupling="sum"
    )
    hessian = np.zeros((len(days), block_size))
    hessian.flat[sums["cell"]] = -sums["coupling"]
    residuals = sales - current.modelled
    # The scale of each group of days is unidentified; a tiny ridge term keeps it fixed.
    hessian[day_idx, day_idx % block_size] += (
        current.modelled + np.abs(residuals) / max_step + 1e-12 * sales
    )
    steps = []
    for block_rows in np.split(day_idx, day_idx[block_size::block_size]):
        lower = hessian[block_rows, : len(block_rows)]
        steps.append(
            np.linalg.solve(lower + np.tril(lower, -1).T, residuals[block_rows])
        )
    return np.concatenate(steps)


def _aggregate_partitions(
    series: DataFrame,
    days: np.ndarray,
    log_index: np.ndarray,
    partition_fn: Callable[[Iterator[_SeriesShares]], dict[str, np.ndarray]],
    **agg_funcs: str,
) -> dict[str, np.ndarray]:
    """Run ``partition_fn`` on each partition and merge results by ``cell`` using ``agg_funcs``."""

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            _compute_shares(batch.slice(start, _SERIES_PER_PRODUCT), days, log_index)
            for batch in batches
            for start in range(0, len(batch), _SERIES_PER_PRODUCT)
        )
        yield from pa.table(partition_fn(chunks)).to_batches(max_chunksize=1 << 16)

    partial_aggs = series.mapInArrow(
        run_partition, ", ".join(["cell bigint", *(f"{n} double" for n in agg_funcs)])
    )
    agg_exprs = [
        F.expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items()
    ]
    merged = partial_aggs.groupBy("cell").agg(*agg_exprs).toArrow().sort_by("cell")
    return {name: merged[name].to_numpy() for name in merged.column_names}


def _compute_shares(
    batch: pa.RecordBatch, days: np.ndarray, log_index: np.ndarray
) -> _SeriesShares:
    histories = from_packed(batch["days"])
    day_idx = np.searchsorted(days, histories.days)
    starts = histories.bounds[:-1]
    series_idx = np.repeat(np.arange(len(batch)), histories.lengths())
    # Subtract each series' maximum (log-sum-exp) to avoid overflow on long chains of linked series.
    series_max = np.maximum.reduceat(log_index[day_idx], starts)
    index = np.exp(log_index[day_idx] - series_max[series_idx])
    exposure = np.add.reduceat(index, starts)
    shares = index / exposure[series_idx]
    sales = batch["sales"].to_numpy()
    return _SeriesShares(
        day_idx, series_idx, starts, shares, sales, series_max + np.log(exposure)
    )
