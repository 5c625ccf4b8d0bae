"""The main model: a piecewise linear trend with weekly and yearly seasonality per series.

Fitting produces a ``model`` struct for each packed series. Predictions are native column
expressions on that struct, so a saved model can score any date without Python UDFs or sales data.
"""

from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    HORIZON_DAYS,
    PREDICTION_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from shelfcast.models.seasonal_fit import MODEL_SCHEMA, Holidays, Settings, fit_series
from shelfcast.models.waves import yearly_effect
from shelfcast.operators.holidays import is_broadcastable, with_holidays
from shelfcast.operators.numeric import make_series_udf
from shelfcast.operators.packed import days_ahead, unpack

DEFAULTS = Settings()
NO_HOLIDAYS = Holidays.of([])
COMPONENTS = ["trend", "weekly", "yearly", "multiplicative_terms", "additive_terms"]

# Unroll the sum for up to this many holidays per day, so Spark can use code generation.
_MAX_INLINED_TERMS = 4

# Scoring expressions over ``ds``, ``model`` and ``holiday``. Each may reference earlier aliases.
_FORMULAS = {
    "place": "datediff(ds, model.first_day) div model.stretch_days",
    "stretch": "model.stretches[least(greatest(place, 0), size(model.stretches) - 1)]",
    "slope": "if(ds < stretch.knot, stretch.slope_before, stretch.slope_after)",
    "trend": "stretch.level + slope * datediff(ds, stretch.knot)",
    "weekly": "model.weekly[dayofweek(ds) - 1]",
    "yearly": yearly_effect(),
    "terms": "weekly + yearly + holiday",
    "multiplicative_terms": "if(model.multiplicative, terms, 0D)",
    "additive_terms": "if(model.multiplicative, 0D, terms)",
    "yhat": "trend * (1 + multiplicative_terms) + additive_terms",
    "holiday_effect": "if(model.multiplicative AND holiday != 0, holiday * trend, holiday)",
    # Outside the training range, slope error and new changepoints add trend uncertainty.
    "days_outside": "greatest(datediff(ds, model.last_day), datediff(model.first_day, ds), 0)",
    "stray": "days_outside * sqrt(pow(model.slope_margin, 2) + model.drift * days_outside / 3)",
    "noise": "model.noise_margin * sqrt(abs(yhat) + model.noise_floor)",
    "margin": "sqrt(pow(noise, 2) + pow(stray * (1 + multiplicative_terms), 2))",
    "yhat_upper": "yhat + margin",
    "yhat_lower": "yhat - margin",
    "trend_margin": "hypot(model.level_margin, stray)",
    "weekly_margin": "model.weekly_margins[dayofweek(ds) - 1]",
    "yearly_margin": "model.yearly_margins[month(ds) - 1]",
    "terms_margin": "hypot(weekly_margin, yearly_margin)",
    "multiplicative_terms_margin": "if(model.multiplicative, terms_margin, 0D)",
    "additive_terms_margin": "if(model.multiplicative, 0D, terms_margin)",
}
_RESULT_COLUMNS = [
    *COMPONENTS,
    *(f"{name}_margin" for name in COMPONENTS),
    "holiday_effect",
    *PREDICTION_COLUMNS,
]


def fit_days(
    blocks: Column | str,
    settings: Settings = DEFAULTS,
    holidays: Holidays = NO_HOLIDAYS,
) -> Column:
    """Fit a model to the given blocks of a packed series. Requires at least one non-null y."""
    return make_series_udf(partial(fit_series, settings, holidays), MODEL_SCHEMA)(
        blocks
    )


def fit(
    series: DataFrame, settings: Settings = DEFAULTS, calendar: DataFrame | None = None
) -> DataFrame:
    """Add a fitted ``model`` column to each packed series, dropping series with no non-null y.

    With a holiday ``calendar``, each model also gets one effect per holiday name in its history.
    Predict with the same calendar, or with one that extends it.
    """
    trainable = series.filter("exists(blocks, block -> array_max(block.y) IS NOT NULL)")
    if calendar is None:
        return trainable.withColumn("model", fit_days("blocks", settings))
    holiday_columns = F.unix_date("ds").alias("day"), "holidays"
    if is_broadcastable(calendar):
        holidays = Holidays.of(calendar.select(*holiday_columns).collect())
        return trainable.withColumn("model", fit_days("blocks", settings, holidays))

    def fit_with_holidays(
        days: np.ndarray, y: np.ndarray, entries: list[dict] | None
    ) -> dict:
        return fit_series(
            settings, Holidays.of(entry.values() for entry in entries or []), days, y
        )

    series_holidays = (
        unpack(trainable)
        .join(calendar, "ds")
        .groupBy(*SERIES_KEYS)
        .agg(F.collect_list(F.struct(*holiday_columns)).alias("own_holidays"))
    )
    model = make_series_udf(fit_with_holidays, MODEL_SCHEMA)("blocks", "own_holidays")
    return trainable.join(series_holidays, SERIES_KEYS, "left").select(
        *series.columns, model.alias("model")
    )


def predict(df: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Add predictions, ``COMPONENTS`` and their margins to a DataFrame with ``ds`` and ``model``.

    ``yhat = trend * (1 + multiplicative_terms) + additive_terms``, unclipped. Its interval combines
    observation noise and trend uncertainty. ``holiday_effect`` is the contribution, in units, of
    the date's holidays in ``calendar``; holidays not seen in training contribute zero.
    """
    if conflicts := set(df.columns) & {"holiday", *_FORMULAS}:
        raise ValueError(
            f"the rows to predict cannot have the columns {sorted(conflicts)}"
        )
    formulas = {"holiday": "0D"} | _FORMULAS
    if calendar is not None:
        df, formulas["holiday"] = with_holidays(df, calendar), _holiday_effect_sql(
            calendar
        )
    scored = df.selectExpr("*", *[f"{sql} AS {name}" for name, sql in formulas.items()])
    return scored.selectExpr(*df.columns, *_RESULT_COLUMNS)


def forecast(
    fitted: DataFrame, horizon: int = HORIZON_DAYS, calendar: DataFrame | None = None
) -> DataFrame:
    """Return y, components and predictions for the history and ``horizon`` future days.

    With a ``calendar``, the result also includes ``is_holiday`` and ``holiday_effect``.
    """
    scored = predict(_history_and_horizon(fitted, horizon), calendar)
    holiday_columns = [] if calendar is None else ["is_holiday", "holiday_effect"]
    return scored.select(
        *SERIES_DAY_KEYS, "y", *COMPONENTS, *holiday_columns, *PREDICTION_COLUMNS
    )


def forecast_ahead(
    fitted: DataFrame, horizon: int = HORIZON_DAYS, calendar: DataFrame | None = None
) -> DataFrame:
    """Predict only the ``horizon`` future days, keeping the other columns of ``fitted``."""
    return predict(unpack(fitted, days_ahead(horizon)), calendar)


def forecast_with_uncertainty(
    fitted: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return the ``forecast`` output with lower and upper bounds for every component.

    Seasonal bounds reflect estimation uncertainty. Trend bounds widen over the horizon,
    assuming the slope may keep changing as much as it did historically.
    """
    component_exprs = chain.from_iterable(map(_with_bounds, COMPONENTS))
    scored = predict(_history_and_horizon(fitted, horizon))
    return scored.selectExpr(
        *SERIES_DAY_KEYS, "y", *component_exprs, "yhat", "yhat_lower", "yhat_upper"
    )


def season_curves(fitted: DataFrame) -> DataFrame:
    """Return each series' seasonal profiles: an ``effect`` with bounds for each ``position``.

    Positions are 0 (Sunday) to 6 for "weekly", and days of the year 1 to 365 for "yearly".
    """
    # Any non-leap year covers the yearly profile; 2017 also starts on a Sunday.
    year = fitted.selectExpr(
        "*", "explode(sequence(DATE '2017-01-01', DATE '2017-12-31')) AS ds"
    )
    unpivot_expr = """stack(2,
        'weekly', dayofyear(ds) - 1, weekly, weekly_margin,
        'yearly', dayofyear(ds), yearly, yearly_margin
    ) AS (season, position, effect, effect_margin)"""
    return (
        predict(year)
        .selectExpr(*SERIES_KEYS, unpivot_expr)
        .filter("season = 'yearly' OR position < 7")
        .selectExpr(*SERIES_KEYS, "season", "position", *_with_bounds("effect"))
    )


def trend_changepoints(fitted: DataFrame) -> DataFrame:
    """Return each series' changepoint dates, with the slopes before and after in units per day."""
    return (
        fitted.select(*SERIES_KEYS, F.inline(F.array_distinct("model.stretches")))
        .select(
            *SERIES_KEYS, F.col("knot").alias("bend_day"), "slope_before", "slope_after"
        )
        .withColumn("slope_change", F.col("slope_after") - F.col("slope_before"))
        .filter(F.col("slope_change") != 0)
    )


def count_unconverged(fitted: DataFrame) -> int:
    """Count the models that did not converge."""
    return fitted.filter("NOT model.converged").count()


def _holiday_effect_sql(calendar: DataFrame) -> str:
    """Build a SQL expression that sums the effects of a row's ``holidays``."""
    effect_sql = "coalesce(model.holidays[{}], 0D)".format
    max_per_day = calendar.agg(F.max(F.size("holidays"))).first()[0] or 1
    if max_per_day <= _MAX_INLINED_TERMS:
        sum_sql = " + ".join(
            effect_sql(f"get(holidays, {index})") for index in range(max_per_day)
        )
    else:
        sum_sql = (
            f"aggregate(holidays, 0D, (so_far, name) -> so_far + {effect_sql('name')})"
        )
    return f"if(is_holiday, {sum_sql}, 0D)"


def _history_and_horizon(fitted: DataFrame, horizon: int) -> DataFrame:
    return unpack(fitted, F.concat("blocks", days_ahead(horizon)))


def _with_bounds(name: str) -> list[str]:
    margin = f"{name}_margin"
    return [
        name,
        f"{name} - {margin} AS {name}_lower",
        f"{name} + {margin} AS {name}_upper",
    ]
