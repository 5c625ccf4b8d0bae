"""Column expressions for forecast error metrics and basic statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERROR = "(y - CAST(yhat AS double))"
_IN_INTERVAL = "(CAST(y AS double) BETWEEN yhat_lower AND yhat_upper)"
_MAE = f"avg(abs({_ERROR}))"
_MSE = f"avg({_ERROR} * {_ERROR})"
_METRICS = {
    "bias": f"avg({_ERROR})",
    "mae": _MAE,
    "mse": _MSE,
    # Enforce RMSE >= MAE, which floating-point rounding could violate when all errors are equal.
    "rmse": f"greatest(sqrt({_MSE}), {_MAE})",
    "coverage": f"avg(CAST({_IN_INTERVAL} AS int))",
}


def forecast_error() -> Column:
    """Return actual minus predicted, which is positive when the forecast was too low."""
    return F.expr(_ERROR)


def is_within_interval() -> Column:
    """Return whether the actual value lies within the prediction interval, bounds included."""
    return F.expr(_IN_INTERVAL)


def error_metrics(*names: str) -> list[Column]:
    """Return the named aggregates of ``y`` against ``yhat``: bias, mae, mse, rmse or coverage."""
    return [F.expr(f"{_METRICS[name]} AS {name}") for name in names]


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)


def correlation(left: Column | str, right: Column | str) -> Column:
    """Aggregate the Pearson correlation of non-null pairs, or null if either column is constant.

    Both columns must be null on the same rows. Constant columns are detected with min and max,
    because a variance merged across partitions may not be exactly zero.
    """
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    std_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        both_vary, clamp(F.try_divide(F.covar_pop(left, right), std_product), -1.0, 1.0)
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def array_sum(values: Column | str) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column | str) -> Column:
    """Return the mean of a numeric array, or null if it is empty."""
    return F.try_divide(array_sum(values), F.size(values))


def median_of_sorted(values: Column) -> Column:
    """Return the exact median of a sorted, non-empty array.

    For an even-length array, this is the mean of the two middle values.
    """
    size = F.size(values)
    return (values[F.shiftright(size - 1, 1)] + values[F.shiftright(size, 1)]) / 2


def least_squares_slope(
    n: Column, t: Column, y: Column, tt: Column, ty: Column
) -> Column:
    """Return the OLS slope from a count and the sums of t, y, t*t and t*y, or 0 for one point."""
    return F.when(n > 1, (n * ty - t * y) / (n * tt - t * t)).otherwise(0.0)
