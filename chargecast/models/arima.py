"""Per-series ARIMA with automatic order selection, run inside ``applyInPandas``.

Spark groups the training target by series and ships each series (bounded by
its time span: a year of hours is 8,760 values) to one Python task. The fit is
small NumPy code:

* differencing order ``d`` (0-2) from a KPSS level-stationarity test
  (Kwiatkowski et al., 1992) at the 5% level;
* for each ``p, q`` in 0..3, coefficients by two-stage least squares
  (Hannan and Rissanen, 1982): a long autoregression estimates the
  innovations, then ``y_t`` is regressed on its own lags and lagged
  innovations;
* of the stable fits, all judged on the same rows, the one with the lowest
  corrected AIC wins (Hyndman and Khandakar, 2008); twice differenced series
  have no constant;
* forecasts are multi-step (future innovations zero) and integrated back.

Series that are too short or constant forecast their last value, flagged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

MAX_P = 3
MAX_Q = 3
MAX_D = 2
MIN_ROWS = 30
# Fits with a root this close to the unit circle, or outside, are rejected: their forecasts can explode.
MAX_ROOT = 0.999
# 5% critical value of the KPSS level-stationarity statistic.
KPSS_CRITICAL_5PCT = 0.463


def kpss_statistic(y: np.ndarray) -> float:
    """KPSS level statistic with a Newey-West long-run variance (lag ``4 (n/100)^0.25``)."""
    n = len(y)
    e = y - y.mean()
    s = np.cumsum(e)
    lags = int(4 * (n / 100.0) ** 0.25)
    lr = float(e @ e) / n
    for k in range(1, lags + 1):
        w = 1.0 - k / (lags + 1.0)
        lr += 2.0 * w * float(e[k:] @ e[:-k]) / n
    if lr <= 0:
        return 0.0
    return float(s @ s) / (n * n * lr)


def choose_d(y: np.ndarray) -> int:
    d = 0
    z = y.copy()
    while d < MAX_D and len(z) > MIN_ROWS and np.ptp(z) > 0 and kpss_statistic(z) > KPSS_CRITICAL_5PCT:
        z = np.diff(z)
        d += 1
    return d


def _lagmat(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    """Columns x[t-1], ..., x[t-lags] for t = start .. len(x)-1."""
    return np.column_stack([x[start - k: len(x) - k] for k in range(1, lags + 1)]) if lags else np.empty(
        (len(x) - start, 0))


def innovations(z: np.ndarray) -> tuple[np.ndarray, int]:
    """Residuals of a long autoregression and the first row that has one; zeros for short series."""
    n = len(z)
    m = int(np.ceil(np.log(n) ** 2))
    resid = np.zeros(n)
    if n <= 2 * m + MAX_P + MAX_Q + 5:
        return resid, 0
    x = np.column_stack([np.ones(n - m), _lagmat(z, m, m)])
    beta, *_ = np.linalg.lstsq(x, z[m:], rcond=None)
    resid[m:] = z[m:] - x @ beta
    return resid, m


def stable(coef: np.ndarray, p: int) -> bool:
    """Whether the autoregressive part is stationary and the moving-average part invertible."""
    parts = (np.r_[1.0, -coef[1:1 + p]], np.r_[1.0, coef[1 + p:]])
    return all(np.all(np.abs(np.roots(part)) < MAX_ROOT) for part in parts)


def fit_arma(z: np.ndarray, resid: np.ndarray, start: int, p: int, q: int,
             constant: bool = True) -> tuple[np.ndarray, float] | None:
    """Least-squares fit of ARMA(p, q) on the rows from ``start`` on: (coefficients, corrected AIC).

    Information criteria compare only over equal rows, so every order of a series gets the same
    ``start``. None for unstable fits and for too few rows.
    """
    nobs = len(z) - start
    k = p + q + 1 + constant
    if nobs <= k + 2:
        return None
    x = np.column_stack([np.ones(nobs) if constant else np.zeros(nobs), _lagmat(z, p, start), _lagmat(resid, q, start)])
    coef, *_ = np.linalg.lstsq(x, z[start:], rcond=None)
    e = z[start:] - x @ coef
    sigma2 = float(e @ e) / nobs
    if not np.isfinite(sigma2) or sigma2 <= 0 or not stable(coef, p):
        return None
    return coef, float(nobs * np.log(sigma2) + 2 * k + 2 * k * (k + 1) / (nobs - k - 1))


def arma_residuals(z: np.ndarray, coef: np.ndarray, p: int, q: int) -> np.ndarray:
    """What the model missed at every step, given all values before it."""
    n = len(z)
    resid = np.zeros(n)
    start = max(p, q)
    for t in range(start, n):
        pred = coef[0] + sum(coef[1 + i] * z[t - 1 - i] for i in range(p)) + sum(
            coef[1 + p + j] * resid[t - 1 - j] for j in range(q))
        resid[t] = z[t] - pred
    return resid


def forecast_arma(z: np.ndarray, coef: np.ndarray, p: int, q: int, steps: int, resid: np.ndarray | None = None) -> np.ndarray:
    """Multi-step forecast of the (differenced) series; future innovations are zero."""
    hist, errs = list(z[-MAX_P:]), list((arma_residuals(z, coef, p, q) if resid is None else resid)[-MAX_Q:])
    out = []
    for _ in range(steps):
        pred = coef[0] + sum(coef[1 + i] * hist[-1 - i] for i in range(p)) + sum(
            coef[1 + p + j] * errs[-1 - j] for j in range(q))
        out.append(pred)
        hist.append(pred)
        errs.append(0.0)
    return np.asarray(out)


def integrate(y: np.ndarray, dz: np.ndarray, d: int) -> np.ndarray:
    """Undo ``d`` differences of forecasts ``dz`` given the original history ``y``."""
    if d == 0:
        return dz
    levels = [y]
    for _ in range(d - 1):
        levels.append(np.diff(levels[-1]))
    out = dz
    for lvl in reversed(levels):
        out = lvl[-1] + np.cumsum(out)
    return out


def fit_arima(y: np.ndarray) -> tuple[int, int, int, np.ndarray | None]:
    """Choose and fit a model: (p, d, q, coefficients); None for coefficients when nothing fits."""
    if len(y) < MIN_ROWS or np.ptp(y) == 0 or not np.all(np.isfinite(y)):
        return 0, 0, 0, None
    d = choose_d(y)
    z = np.diff(y, n=d) if d else y
    best = None
    resid, burn_in = innovations(z)
    start = burn_in + max(MAX_P, MAX_Q)
    for p in range(MAX_P + 1):
        for q in range(MAX_Q + 1 if burn_in else 1):
            fit = fit_arma(z, resid, start, p, q, constant=d < 2)
            if fit is not None and (best is None or fit[1] < best[0]):
                best = (fit[1], p, q, fit[0])
    if best is None:
        return 0, d, 0, None
    _, p, q, coef = best
    return p, d, q, coef


def continue_series(y: np.ndarray, p: int, d: int, q: int, coef: np.ndarray | None, steps: int) -> np.ndarray | None:
    """The ``steps`` values after ``y`` by a fitted model; None without one or when they aren't finite."""
    if coef is None or len(y) <= d + max(p, q):
        return None
    forecast = integrate(y, forecast_arma(np.diff(y, n=d) if d else y, np.asarray(coef), p, q, steps), d)
    return forecast if np.all(np.isfinite(forecast)) else None


def last_value(y: np.ndarray, steps: int) -> np.ndarray:
    return np.full(steps, y[-1] if len(y) else np.nan)


def auto_arima(y: np.ndarray, steps: int) -> tuple[np.ndarray, int, int, int, bool, np.ndarray | None]:
    """Forecast ``steps`` values; returns (forecast, p, d, q, fallback, coefficients)."""
    y = np.asarray(y, dtype=float)
    if steps <= 0:
        return np.empty(0), 0, 0, 0, False, None
    p, d, q, coef = fit_arima(y)
    forecast = continue_series(y, p, d, q, coef, steps)
    if forecast is None:
        return last_value(y, steps), p, d, q, True, None
    return forecast, p, d, q, False, coef


ARIMA_SCHEMA = ("series_id string, timestamp timestamp_ntz, label double, prediction double, step int, "
                "p int, d int, q int, fallback boolean, coef array<double>")


def arima_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """One series: fit on the ``train`` rows' label in time order, forecast every ``test`` row."""
    pdf = pdf.sort_values("timestamp")
    train = pdf[pdf["split"] == "train"]
    test = pdf[pdf["split"] == "test"]
    fc, p, d, q, fallback, coef = auto_arima(train["label"].to_numpy(dtype=float), len(test))
    return pd.DataFrame({
        "series_id": test["series_id"].to_numpy(),
        "timestamp": test["timestamp"].to_numpy(),
        "label": test["label"].to_numpy(dtype=float),
        "prediction": fc.astype(float),
        "step": np.arange(1, len(test) + 1, dtype="int32"),
        "p": np.full(len(test), p, dtype="int32"),
        "d": np.full(len(test), d, dtype="int32"),
        "q": np.full(len(test), q, dtype="int32"),
        "fallback": np.full(len(test), fallback, dtype=bool),
        "coef": [coef] * len(test),
    })


def day_starts(pdf: pd.DataFrame) -> pd.DataFrame:
    """One series with its saved model on every row: the 24 values from each row with ``starts`` on.

    Each forecast sees the values before its start alone. What the model missed at a step depends on no
    later value, so one pass over the series serves all starts.
    """
    pdf = pdf.sort_values("timestamp")
    y, saved = pdf["label"].to_numpy(dtype=float), pdf.iloc[0]
    p, d, q, coef = int(saved["p"]), int(saved["d"]), int(saved["q"]), saved["coef"]
    starts = np.flatnonzero(pdf["starts"].to_numpy(dtype=bool))
    if coef is not None:
        z = np.diff(y, n=d) if d else y
        resid = arma_residuals(z, np.asarray(coef), p, q)
    out = []
    for at in starts:
        forecast = None
        if coef is not None and at > d + max(p, q):
            forecast = integrate(y[:at], forecast_arma(z[:at - d], np.asarray(coef), p, q, 24, resid[:at - d]), d)
        out.append(forecast if forecast is not None and np.isfinite(forecast).all() else last_value(y[:at], 24))
    # Without any start the column would hold numbers, not lists.
    return pd.DataFrame({"request_id": pdf["request_id"].to_numpy()[starts], "preds": pd.Series(out, dtype=object)})


def next_day(pdf: pd.DataFrame) -> pd.DataFrame:
    """One series with its saved model (p, d, q, coef) on every row: the 24 values after its last ``label``,
    and the hour of the day of the first one."""
    pdf = pdf.sort_values("timestamp")
    y, saved = pdf["label"].to_numpy(dtype=float), pdf.iloc[0]
    forecast = continue_series(y, int(saved["p"]), int(saved["d"]), int(saved["q"]), saved["coef"], 24)
    first = (pdf["timestamp"].iloc[-1] + pd.Timedelta(hours=1)).hour
    return pd.DataFrame({"series_id": [saved["series_id"]], "first_hour": [first],
                         "preds": [last_value(y, 24) if forecast is None else forecast]})
