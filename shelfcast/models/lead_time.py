"""Quantiles of each series' total demand over an order's lead time.

Daily prediction intervals cannot be summed: noise partly cancels over a span, but promotions and
trend errors do not. The margin is therefore estimated from residuals over whole historical spans.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS
from shelfcast.models.seasonal import DEFAULTS, fit_days, predict
from shelfcast.models.seasonal_fit import Settings
from shelfcast.operators.packed import days_before, days_from, unpack

SPANS = (7, 28, 90)
# Coverage of the interval between the 5% and 95% quantiles.
_INTERVAL_WIDTH = 0.9


def lead_time_demand(
    series: DataFrame,
    cutoff: date,
    spans: Sequence[int] = SPANS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast ``p05, p50, p95`` of demand over each span from ``cutoff``, using only earlier data.

    ``actual`` is the span's observed sales, or null if any day is missing. The margin is the larger
    of the empirical margin from past spans and the margin assuming independent daily errors,
    combined in quadrature with the trend margin.
    """
    if min(spans) < 1:
        raise ValueError("a span needs at least one day")
    fitted = series.filter(F.col("first_day") < cutoff).withColumn(
        "model",
        fit_days(
            days_before(cutoff), replace(settings, interval_width=_INTERVAL_WIDTH)
        ),
    )
    predictions = predict(
        unpack(fitted, F.concat(days_before(cutoff), days_from(cutoff, max(spans))))
    )
    # Span 0 is the forecast window; negative indices split the history into tumbling windows.
    span_index = F.floor(F.datediff("ds", F.lit(cutoff)) / F.col("span_days"))
    by_span = (
        predictions.select(
            *SERIES_KEYS, "ds", "y", "yhat", "yhat_upper", "trend_margin"
        )
        .withColumn("span_days", F.explode(F.lit(sorted(set(spans)))))
        .filter(span_index <= 0)
        .groupBy(*SERIES_KEYS, "span_days", span_index.alias("number"))
        .agg(
            F.count("y").alias("n_days"),
            *(F.sum(name).alias(name) for name in ("y", "yhat", "trend_margin")),
            F.expr("sqrt(sum(pow(yhat_upper - yhat, 2))) AS noise"),
        )
    )
    scaled_residual = F.expr("if(number < 0, try_divide(abs(y - yhat), noise), NULL)")
    metric_cols = "n_days", "y", "yhat", "trend_margin", "noise"
    forecast_aggs = [F.max_by(name, "number").alias(name) for name in metric_cols]
    noise_scale = F.greatest(F.percentile(scaled_residual, _INTERVAL_WIDTH), F.lit(1.0))
    margin = F.hypot(F.col("stretch") * F.col("noise"), F.col("trend_margin"))
    quantile_offsets = {"p05": -margin, "p50": 0, "p95": margin}
    return (
        by_span.groupBy(*SERIES_KEYS, "span_days")
        .agg(noise_scale.alias("stretch"), *forecast_aggs)
        .select(
            *SERIES_KEYS,
            "span_days",
            F.expr("if(n_days = span_days, y, NULL) AS actual"),
            *(
                F.greatest(F.col("yhat") + offset, F.lit(0)).alias(name)
                for name, offset in quantile_offsets.items()
            ),
        )
    )
