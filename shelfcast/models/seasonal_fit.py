"""Estimate the piecewise linear trend and seasonality of a single series.

This follows the decomposable model of Taylor and Letham, "Forecasting at Scale" (2018): a
piecewise linear trend with a Laplace prior on its slope changes, and seasonal terms with normal
priors. The MAP estimate is found with a few reweighted Gauss-Newton iterations. Noise is assumed
to grow with the level, as in count data, and to be heavy-tailed, which makes the fit robust to
bulk orders and data entry errors. Statistically insignificant changepoints are pruned during
fitting.

Sales are normalised by the series' typical magnitude, so all priors are relative to that scale.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal, NamedTuple, get_args

import numpy as np

from shelfcast.models.waves import (
    YEAR_DAYS,
    YEARLY_HARMONICS,
    YEARLY_TYPE,
    weekdays,
    yearly_fields,
    yearly_fourier_basis,
)

# ``stretches`` holds segments of ``stretch_days`` days starting at ``first_day``, each with one
# trend knot, so scoring can look up a date's slope by integer division. Margins are interval
# half-widths; ``drift`` is the increase in the squared slope margin per day ahead. ``holidays``
# maps each holiday name seen in training to its effect. ``converged`` is false if the fit reached
# the iteration limit without converging.
MODEL_SCHEMA = f"""
    first_day date, last_day date, multiplicative boolean, stretch_days int,
    stretches array<struct<knot: date, level: double, slope_before: double, slope_after: double>>,
    weekly array<double>, yearly {YEARLY_TYPE},
    holidays map<string, double>, converged boolean,
    noise_margin double, noise_floor double, level_margin double, slope_margin double,
    drift double, weekly_margins array<double>, yearly_margins array<double>
"""

SeasonalityMode = Literal["multiplicative", "additive"]

_MIN_STRETCH_DAYS = 28
# Prior standard deviations. Tighter priors on higher harmonics keep yearly seasonality smooth.
_YEARLY_GROWTH_SD = 0.15
_WEEKDAY_SD = 0.2
_HARMONIC_SD = np.tile(0.15 / np.arange(1, YEARLY_HARMONICS + 1) ** 1.5, 2)
_HOLIDAY_SD = 0.5
# An observation with a residual of this many standard deviations gets half weight.
_OUTLIER_SDS = 5.0
_NOISE_FLOOR = 0.1
_MIN_NOISE_SD = 1e-3
# Step size thresholds, relative to the noise, for changepoint pruning and convergence respectively.
_ROUGH_TOLERANCE = 0.5
_TOLERANCE = 0.05
_MAX_STEPS = 30
# Minimum absolute z-score to keep a changepoint when one, two, or more than two remain.
_BEND_SDS = (1.5, 2.0, 3.5)
_MID_MONTH_WAVES = yearly_fourier_basis(np.linspace(15, 349, 12).astype(int))


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for the seasonal model.

    Up to ``max_bends`` candidate changepoints are spread over the first ``bend_range`` fraction of
    the history. They are at least four weeks apart, so a short series has fewer. ``bend_scale`` is
    the typical change in yearly growth at a changepoint; larger values give a more flexible trend.
    """

    seasonality_mode: SeasonalityMode = "multiplicative"
    weekly_seasonality: bool = True
    yearly_seasonality: bool = True
    max_bends: int = 25
    bend_range: float = 0.8
    bend_scale: float = 0.01
    interval_width: float = 0.95

    def __post_init__(self):
        if self.seasonality_mode not in get_args(SeasonalityMode):
            raise ValueError(f"unknown seasonality mode {self.seasonality_mode!r}")
        if not (0 < self.interval_width < 1 and 0 < self.bend_range <= 1):
            raise ValueError("interval_width and bend_range must lie between 0 and 1")
        if self.max_bends < 0 or self.bend_scale <= 0:
            raise ValueError(
                "max_bends cannot be negative and bend_scale must be positive"
            )


class Holidays(NamedTuple):
    """A dictionary-encoded calendar: holiday ``names[numbers[i]]`` applies on ``days[i]``."""

    names: np.ndarray
    numbers: np.ndarray
    days: np.ndarray

    @classmethod
    def of(cls, names_by_day: Iterable[tuple[int, Sequence[str]]]) -> "Holidays":
        """Build a calendar from (epoch day, holiday names) pairs."""
        pairs = [(day, name) for day, names in names_by_day for name in names]
        days, names = np.array(pairs, object).reshape(-1, 2).T
        return cls(*np.unique(names, return_inverse=True), days.astype(int))

    def on(self, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the holiday names found in the ascending ``days``, and an indicator row each."""
        day_indices = np.searchsorted(days[:-1], self.days)
        matched = days[day_indices] == self.days
        name_indices, row_indices = np.unique(
            self.numbers[matched], return_inverse=True
        )
        indicators = np.zeros((len(name_indices), len(days)))
        indicators[row_indices, day_indices[matched]] = 1
        return self.names[name_indices], indicators


class _Posterior(NamedTuple):
    """Fitted basis weights, their covariance, and the noise margin at unit level."""

    weights: np.ndarray
    covariance: np.ndarray
    noise: float
    converged: bool


def fit_series(
    settings: Settings, holidays: Holidays, days: np.ndarray, y: np.ndarray
) -> dict:
    """Fit one series and return its ``MODEL_SCHEMA`` fields.

    ``days`` must be in ascending order, and ``y`` must have at least one non-NaN value.
    """
    observed = ~np.isnan(y)
    days, y = days[observed], y[observed]
    y_scale = _quantile(np.abs(y), 0.75) or np.abs(y).max() or 1.0
    multiplicative = settings.seasonality_mode == "multiplicative"

    segment_days, knots, knot_indices = _place_knots(days, settings)
    # Centre weekday effects on the observed days, since some stores never open on Sundays.
    contrasts = (
        np.eye(7) - (np.bincount(weekdays(days), minlength=7) / len(days))[:, None]
    )
    contrasts *= settings.weekly_seasonality
    holiday_names, holiday_indicators = holidays.on(days)
    components = [
        (
            _trend_basis(days, knots),
            np.r_[np.inf, _YEARLY_GROWTH_SD, np.zeros(len(knots) - 1)],
        ),
        (contrasts.take(weekdays(days), axis=1), np.full(7, _WEEKDAY_SD)),
        (yearly_fourier_basis(days) * settings.yearly_seasonality, _HARMONIC_SD),
        (holiday_indicators, np.full(len(holiday_names), _HOLIDAY_SD)),
    ]
    basis, prior_sd = map(np.concatenate, zip(*components))
    end_offsets = np.cumsum([len(sd) for _, sd in components])
    trend, weekly, yearly, holiday = map(slice, [0, *end_offsets], end_offsets)

    posterior = _fit_posterior(basis, prior_sd, trend.stop, y / y_scale, settings)
    weights = posterior.weights
    covariance = posterior.covariance

    z = NormalDist().inv_cdf(0.5 + settings.interval_width / 2)
    effect_scale = 1.0 if multiplicative else y_scale

    def margins(component: slice, x: np.ndarray) -> np.ndarray:
        return z * np.sqrt(
            np.abs((x * (covariance[component, component] @ x)).sum(axis=0))
        )

    levels = y_scale * weights[trend] @ _trend_basis(knots, knots)
    slope_deltas = y_scale / YEAR_DAYS * weights[trend][1:]
    slopes = np.cumsum(slope_deltas).tolist()
    segments = list(zip(knots.tolist(), levels.tolist(), slopes[:1] + slopes, slopes))
    x_last, x_next = _trend_basis(days[-1] + np.arange(2), knots).T
    end_margins = y_scale * margins(trend, np.column_stack([x_last, x_next - x_last]))
    return {
        "first_day": int(days[0]),
        "last_day": int(days[-1]),
        "multiplicative": multiplicative,
        "stretch_days": segment_days,
        "stretches": [segments[index] for index in knot_indices],
        "weekly": effect_scale * weights[weekly] @ contrasts,
        "yearly": yearly_fields(effect_scale * weights[yearly]),
        "holidays": list(zip(holiday_names, effect_scale * weights[holiday])),
        "converged": posterior.converged,
        "noise_margin": posterior.noise * np.sqrt(y_scale),
        "noise_floor": _NOISE_FLOOR * y_scale,
        "level_margin": end_margins[0],
        "slope_margin": end_margins[1],
        "drift": z
        * z
        * (slope_deltas[1:] @ slope_deltas[1:])
        / max(days[-1] - days[0], 1),
        "weekly_margins": effect_scale * margins(weekly, contrasts),
        "yearly_margins": effect_scale
        * margins(yearly, _MID_MONTH_WAVES * settings.yearly_seasonality),
    }


def _place_knots(
    days: np.ndarray, settings: Settings
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the segment length, the distinct knots, and each segment's knot index.

    A segment's knot is the first observed day on or after its start, so segments that fall in a
    data gap share the next knot.
    """
    span_days = int(days[max(int(settings.bend_range * len(days)) - 1, 0)] - days[0])
    n_changepoints = min(settings.max_bends, span_days // _MIN_STRETCH_DAYS)
    segment_days = span_days // n_changepoints if n_changepoints else 1
    starts = days[0] + segment_days * np.arange(n_changepoints + 1)
    return segment_days, *np.unique(
        days[np.searchsorted(days, starts)], return_inverse=True
    )


def _trend_basis(days: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build the hinge basis: an intercept row, then years since each knot, clipped at zero."""
    basis = np.ones((len(knots) + 1, len(days)))
    np.subtract(days / YEAR_DAYS, knots[:, None] / YEAR_DAYS, out=basis[1:])
    return np.maximum(basis, 0, out=basis)


def _fit_posterior(
    basis: np.ndarray,
    prior_sd: np.ndarray,
    n_trend: int,
    y: np.ndarray,
    settings: Settings,
) -> _Posterior:
    n, n_features = len(y), len(basis)
    # A negative index keeps these slices valid after changepoint rows are pruned.
    trend_end = n_trend - n_features
    trend = slice(trend_end)
    seasonal = slice(trend_end, None)
    changepoints = slice(2, trend_end)
    active_rows, weights = np.arange(n_features), np.zeros(n_features)
    weights[0] = _quantile(y, 0.5)
    prior_variance = prior_sd**2
    prior_variance[changepoints] = 2 * settings.bend_scale**2
    jacobian = np.empty_like(basis)

    def linearise() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return residuals and the trend and seasonal derivatives, divided by the noise scale."""
        level = weights[trend] @ basis[trend]
        effect = weights[seasonal] @ basis[seasonal]
        if settings.seasonality_mode == "multiplicative":
            fitted = level * (1 + effect)
            d_trend = 1 + effect
            d_seasonal = level
        else:
            fitted, d_trend, d_seasonal = level + effect, 1, 1
        noise_scale = np.sqrt(np.abs(fitted) + _NOISE_FLOOR)
        return (
            (y - fitted) / noise_scale,
            d_trend / noise_scale,
            d_seasonal / noise_scale,
        )

    residuals, d_trend, d_seasonal = linearise()
    initial_variance = _robust_sd(residuals) ** 2
    for _ in range(_MAX_STEPS):
        # Add the initial variance as a pseudo-observation so short series do not appear noise-free.
        variance = (n * _robust_sd(residuals) ** 2 + initial_variance) / (n + 1)
        robust_weights = 1 / np.sqrt(1 + residuals**2 / (_OUTLIER_SDS**2 * variance))
        np.multiply(basis[trend], robust_weights * d_trend, out=jacobian[trend])
        np.multiply(
            basis[seasonal], robust_weights * d_seasonal, out=jacobian[seasonal]
        )
        penalty = variance / prior_variance
        covariance = variance * np.linalg.inv(jacobian @ jacobian.T + np.diag(penalty))
        gradient = (
            jacobian @ (robust_weights * residuals) - penalty * weights
        ) / variance
        step = covariance @ gradient
        weights += step
        step_size = np.sqrt(abs(step @ gradient) / n)
        converged = bool(step_size < _TOLERANCE)
        if (
            step_size < _ROUGH_TOLERANCE
            and not (
                mask := _prune_changepoints(weights, covariance, changepoints)
            ).all()
        ):
            active_rows, basis, weights = active_rows[mask], basis[mask], weights[mask]
            prior_variance = prior_variance[mask]
            covariance = covariance[np.ix_(mask, mask)]
            jacobian = jacobian[: len(active_rows)]
            converged = False
        residuals, d_trend, d_seasonal = linearise()
        effective_dof = len(weights) - (np.diag(covariance) / prior_variance).sum()
        if converged:
            break
        # Approximate the Laplace prior with a normal whose variance scales with the slope change.
        prior_variance[changepoints] = settings.bend_scale * (
            np.abs(weights[changepoints]) + 1e-4
        )

    dof_correction = np.sqrt((n + effective_dof) / max(n - effective_dof, 1))
    noise = _quantile(np.abs(residuals), settings.interval_width) * dof_correction
    selection = np.eye(n_features)[active_rows]
    return _Posterior(
        weights @ selection, selection.T @ covariance @ selection, noise, converged
    )


def _prune_changepoints(
    weights: np.ndarray, covariance: np.ndarray, bends: slice
) -> np.ndarray:
    """Prune insignificant changepoints by backward elimination and return a mask of rows to keep.

    After each removal, the remaining ``weights`` and their ``covariance`` are adjusted in place.
    """
    pruned = np.zeros(len(weights), bool)
    deltas = weights[bends]
    variances = covariance.diagonal()[bends]
    for n_remaining in range(len(deltas), 0, -1):
        z_squared = np.where(
            pruned[bends], np.inf, deltas * deltas / (variances + pruned[bends])
        )
        least_significant = z_squared.argmin()
        if z_squared[least_significant] >= _BEND_SDS[:n_remaining][-1] ** 2:
            break
        row = bends.start + least_significant
        gain = covariance[row] / covariance[row, row]
        weights -= gain * weights[row]
        covariance -= gain[:, None] * covariance[row]
        pruned[row] = True
    return ~pruned


def _robust_sd(residuals: np.ndarray) -> float:
    """Estimate the standard deviation from the 80th percentile of the absolute residuals.

    That percentile is 1.28 standard deviations for normal noise. It is zero for a series with
    mostly zero sales, which would disable the priors, so the estimate is floored at the root mean
    square of the absolute residuals clipped to one.
    """
    abs_errors = np.abs(residuals)
    clipped = np.minimum(abs_errors, 1)
    return max(
        _quantile(abs_errors, 0.8) / 1.28,
        np.sqrt(clipped @ clipped / len(abs_errors)),
        _MIN_NOISE_SD,
    )


def _quantile(values: np.ndarray, fraction: float) -> float:
    index = int(fraction * len(values))
    return np.partition(values, index)[index]
