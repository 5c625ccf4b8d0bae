"""Linear trend times weekly and yearly Fourier seasonality, fitted per series in closed form."""

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.columns import HORIZON_DAYS, SERIES_DAY_KEYS
from shelfcast.models.waves import (
    YEARLY_TYPE,
    fourier_basis,
    weekdays,
    yearly_effect,
    yearly_fields,
    yearly_fourier_basis,
)
from shelfcast.operators.numeric import make_series_udf
from shelfcast.operators.packed import days_ahead, unpack

_WEEKLY_BASIS = fourier_basis(np.arange(7), period=7, harmonics=3)
_MODEL_SCHEMA = (
    f"last_level double, slope double, weekly array<double>, yearly {YEARLY_TYPE}"
)


def forecast(series: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return ``trend`` and ``yhat = trend * (1 + season)`` for each series' next ``horizon`` days.

    The trend is the least-squares line. The 26 seasonal Fourier terms are fitted jointly, with a
    ridge penalty of about one observation's weight that keeps short and sparse series solvable.
    """
    fitted = series.withColumn(
        "model", make_series_udf(_fit_series, _MODEL_SCHEMA)("blocks")
    )
    return unpack(fitted, days_ahead(horizon)).selectExpr(
        *SERIES_DAY_KEYS,
        "model.last_level + model.slope * datediff(ds, last_day) AS trend",
        f"trend * (1 + model.weekly[dayofweek(ds) - 1] + {yearly_effect()}) AS yhat",
    )


def _fit_series(days: np.ndarray, y: np.ndarray) -> dict:
    t = days - days.mean()
    slope = t @ (y - y.mean()) / (t @ t) if len(days) > 1 else 0.0
    trend = y.mean() + slope * t
    design = (
        np.concatenate(
            [_WEEKLY_BASIS.take(weekdays(days), axis=1), yearly_fourier_basis(days)]
        )
        * trend
    )
    ridge = (1 + np.mean(trend**2)) * np.eye(len(design))
    weights = np.linalg.solve(design @ design.T + ridge, design @ (y - trend))
    weekly, yearly = np.split(weights, [len(_WEEKLY_BASIS)])
    seasonality = {"weekly": weekly @ _WEEKLY_BASIS, "yearly": yearly_fields(yearly)}
    return {"last_level": trend[-1], "slope": slope, **seasonality}
