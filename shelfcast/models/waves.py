"""Fourier seasonality: basis functions for fitting and Spark SQL expressions for scoring."""

import math

import numpy as np

YEAR_DAYS = 365.25
YEARLY_HARMONICS = 10
_HARMONICS = range(1, YEARLY_HARMONICS + 1)
# Struct fields avoid array bounds checks, keeping generated scoring code small enough to compile.
YEARLY_TYPE = (
    f"struct<{', '.join(f'height_{k}: double, phase_{k}: double' for k in _HARMONICS)}>"
)
# Four years: the smallest whole number of days after which the yearly basis repeats exactly.
_LEAP_CYCLE_DAYS = 1461
# Epoch days count from 1970-01-01, which was a Thursday.
_EPOCH_WEEKDAY = 4


def weekdays(days: np.ndarray) -> np.ndarray:
    """Return the weekday of each epoch day, with Sunday as 0."""
    return (days + _EPOCH_WEEKDAY) % 7


def fourier_basis(days: np.ndarray, period: float, harmonics: int) -> np.ndarray:
    """Build a Fourier basis over ``days``: one cosine row per harmonic, then the sine rows."""
    phasor = np.exp(2j * np.pi / period * days)
    powers = np.cumprod(np.broadcast_to(phasor, (harmonics, len(days))), axis=0)
    return np.concatenate([powers.real, powers.imag])


_LEAP_CYCLE_BASIS = fourier_basis(
    np.arange(_LEAP_CYCLE_DAYS), YEAR_DAYS, YEARLY_HARMONICS
)


def yearly_fourier_basis(days: np.ndarray) -> np.ndarray:
    """Look up the precomputed yearly Fourier basis for the given epoch days."""
    return _LEAP_CYCLE_BASIS.take(days % _LEAP_CYCLE_DAYS, axis=1)


def yearly_fields(weights: np.ndarray) -> tuple[float, ...]:
    """Convert ``yearly_fourier_basis`` weights to the amplitudes and phases of ``YEARLY_TYPE``."""
    cosines, sines = weights.reshape(2, -1)
    return tuple(
        np.ravel([np.hypot(cosines, sines), np.arctan2(sines, cosines)], order="F")
    )


def yearly_effect() -> str:
    """Build a SQL expression that evaluates yearly seasonality at ``ds`` from ``model.yearly``."""
    angle = f"pmod(unix_date(ds), {_LEAP_CYCLE_DAYS}) * {2 * math.pi / YEAR_DAYS!r}D"
    return " + ".join(
        f"model.yearly.height_{k} * cos({k} * ({angle}) - model.yearly.phase_{k})"
        for k in _HARMONICS
    )
