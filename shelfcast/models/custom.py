"""Apply a user-defined forecasting rule to every series."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.columns import HORIZON_DAYS, SERIES_KEYS
from shelfcast.functions.dates import validate_horizon
from shelfcast.operators.numeric import from_packed

# A rule takes one series' history (``ds`` and ``y``, in date order) and the days to predict.
# It returns a pandas DataFrame indexed by day.
ForecastRule = Callable[[pd.DataFrame, pd.DatetimeIndex], pd.DataFrame]

SAME_WEEKDAY_SCHEMA = "yhat float, yhat_upper float, yhat_lower float"
_LABEL_SCHEMA = "ds date, store bigint, item bigint, y float"


def forecast_with_rule(
    series: DataFrame,
    rule: ForecastRule,
    schema: StructType | str,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Apply ``rule`` to each packed series, for its observed days and the next ``horizon`` days.

    ``schema`` declares the rule's output columns, which follow ``ds, store, item, y``. The result
    has exactly one row per series and day; days that the rule omits get nulls. Numbers are rounded
    to fit a declared float type; any other value that does not fit its type raises an error.
    """
    validate_horizon(horizon)
    label_schema = StructType.fromDDL(_LABEL_SCHEMA)
    rule_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    if conflicts := set(rule_schema.names) & set(label_schema.names):
        raise ValueError(
            f"the rule cannot declare {sorted(conflicts)}: they are added for it"
        )
    result_schema = StructType([*label_schema, *rule_schema])
    arrow_schema = to_arrow_schema(result_schema)

    def run_rule(
        keys: list[pa.Scalar], history_days: np.ndarray, y: np.ndarray
    ) -> pa.RecordBatch:
        dates = np.append(
            history_days, history_days[-1] + 1 + np.arange(horizon)
        ).astype("datetime64[D]")
        actuals = np.append(y, np.full(horizon, np.nan))
        days = pd.DatetimeIndex(dates.astype("datetime64[s]"))
        predictions = rule(pd.DataFrame({"ds": days[: len(y)], "y": y}), days).reindex(
            days
        )
        columns = [dates, *(np.full(len(days), key.as_py()) for key in keys), actuals]
        columns += [predictions[name] for name in rule_schema.names]
        arrays = [
            pa.array(
                column, dtype, from_pandas=True, safe=not pa.types.is_floating(dtype)
            )
            for column, dtype in zip(columns, arrow_schema.types)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            histories = from_packed(batch["blocks"]).each()
            for *keys, (history_days, y) in zip(
                batch["store"], batch["item"], histories
            ):
                yield run_rule(keys, history_days, y)

    return series.select(*SERIES_KEYS, "blocks").mapInArrow(
        run_partition, result_schema
    )


def same_weekday_rule(
    history: pd.DataFrame, days: pd.DatetimeIndex, depth: int = 4
) -> pd.DataFrame:
    """Return the mean, max and min of the previous ``depth`` observations on the same weekday."""
    history_days = pd.DatetimeIndex(history["ds"])
    history_weekdays = history_days.weekday.to_numpy()
    target_weekdays = days.weekday.to_numpy()
    y = history["y"].to_numpy(float)
    lags = np.empty((depth, len(days)))
    for weekday in range(7):
        history_mask = history_weekdays == weekday
        target_mask = target_weekdays == weekday
        n_earlier = np.searchsorted(
            history_days.values[history_mask], days.values[target_mask]
        )
        padded = np.concatenate([np.full(depth, np.nan), y[history_mask]])
        lags[:, target_mask] = padded[n_earlier + np.arange(depth)[:, None]]
    count = np.isfinite(lags).sum(axis=0)
    return pd.DataFrame(
        {
            "yhat": np.nansum(lags, axis=0) / np.where(count > 0, count, np.nan),
            "yhat_upper": np.fmax.reduce(lags),
            "yhat_lower": np.fmin.reduce(lags),
        },
        index=days,
    )
