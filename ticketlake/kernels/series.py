"""Per-series regression kernels run inside grouped Spark tasks.

* ``ridge``: standardised ridge regression with an unpenalised intercept.
* ``SeasonalModel``: piecewise-linear trend times (1 + yearly + weekly Fourier
  terms + a standardised regressor), fitted by alternating penalised least
  squares (the decomposable model of Taylor & Letham, 2018, with Gaussian
  instead of Laplace priors).
* ``arimax_111``: ARIMA(1,1,1) with one exogenous regressor, fitted by the
  two-stage Hannan-Rissanen regression and forecast several steps ahead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def standardize_fit(X: np.ndarray):
    mean = X.mean(axis=0)
    sd = X.std(axis=0)
    sd = np.where(sd > 0, sd, 1.0)
    return mean, sd


def ridge(X: np.ndarray, y: np.ndarray, alpha: float = 1.0):
    """Weights minimising sum (y - b - w.z)^2 + alpha |w|^2 on standardised z.

    Returns (mean, sd, intercept, weights); with centred z the intercept is the
    mean of y.
    """
    mean, sd = standardize_fit(X)
    Z = (X - mean) / sd
    b = float(y.mean())
    A = Z.T @ Z + alpha * np.eye(Z.shape[1])
    w = np.linalg.solve(A, Z.T @ (y - b))
    return mean, sd, b, w


def ridge_predict(model, X: np.ndarray) -> np.ndarray:
    mean, sd, b, w = model
    return b + ((X - mean) / sd) @ w


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    t = days / period * 2 * np.pi
    cols = []
    for k in range(1, order + 1):
        cols += [np.sin(k * t), np.cos(k * t)]
    return np.column_stack(cols) if cols else np.empty((len(days), 0))


@dataclass
class SeasonalModel:
    """Trend x (1 + seasonality + regressor) model of one series."""

    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior: float = 0.05
    seasonality_prior: float = 10.0
    yearly_order: int = 10
    weekly_order: int = 3
    iterations: int = 8

    def _design(self, days: np.ndarray, reg: np.ndarray):
        yearly = _fourier(days, 365.25, self.yearly_order)
        weekly = _fourier(days, 7.0, self.weekly_order)
        r = ((reg - self.reg_mean) / self.reg_sd)[:, None]
        return np.column_stack([yearly, weekly, r])

    def _trend_design(self, days: np.ndarray):
        t = (days - self.t0) / self.t_scale
        hinge = np.maximum(t[:, None] - self.cps[None, :], 0.0)
        return np.column_stack([np.ones_like(t), t, hinge])

    def fit(self, days: np.ndarray, y: np.ndarray, reg: np.ndarray) -> "SeasonalModel":
        days = np.asarray(days, dtype=np.float64)
        y = np.asarray(y, dtype=np.float64)
        reg = np.nan_to_num(np.asarray(reg, dtype=np.float64))
        self.y_scale = float(np.abs(y).max()) or 1.0
        ys = y / self.y_scale
        self.t0 = float(days.min())
        self.t_scale = float(days.max() - days.min()) or 1.0
        n_cp = min(self.n_changepoints, max(len(days) - 1, 0))
        hist = np.sort((days - self.t0) / self.t_scale)
        top = hist[: max(1, int(np.floor(len(hist) * self.changepoint_range)))]
        self.cps = np.quantile(top, np.linspace(0, 1, n_cp + 2)[1:-1]) if n_cp else np.empty(0)
        self.reg_mean = float(reg.mean())
        self.reg_sd = float(reg.std()) or 1.0
        T = self._trend_design(days)
        S = self._design(days, reg)
        trend_pen = np.r_[0.0, 0.0, np.full(len(self.cps), 1.0 / (2 * self.changepoint_prior**2))]
        seas_pen = np.full(S.shape[1], 1.0 / (2 * self.seasonality_prior**2))
        self.beta = np.zeros(S.shape[1])
        mult = np.ones(len(ys))
        for _ in range(self.iterations):
            target = ys / np.where(np.abs(mult) > 1e-6, mult, 1e-6)
            Tw = T * mult[:, None]
            self.theta = np.linalg.solve(Tw.T @ Tw + np.diag(trend_pen) + 1e-9 * np.eye(T.shape[1]), Tw.T @ ys)
            trend = T @ self.theta
            Sw = S * trend[:, None]
            resid = ys - trend
            self.beta = np.linalg.solve(Sw.T @ Sw + np.diag(seas_pen) + 1e-9 * np.eye(S.shape[1]), Sw.T @ resid)
            mult = 1.0 + S @ self.beta
            del target
        return self

    def predict(self, days: np.ndarray, reg: np.ndarray) -> np.ndarray:
        days = np.asarray(days, dtype=np.float64)
        reg = np.nan_to_num(np.asarray(reg, dtype=np.float64))
        trend = self._trend_design(days) @ self.theta
        return self.y_scale * trend * (1.0 + self._design(days, reg) @ self.beta)


def _ols(A: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(A, b, rcond=None)[0]


def arimax_111(y: np.ndarray, x: np.ndarray, x_future: np.ndarray) -> np.ndarray:
    """Multi-step forecast of an ARIMA(1,1,1) with regressor ``x`` (no constant).

    Differences both series, estimates the innovations with a long AR
    regression, regresses the differenced series on its lag, the lagged
    innovation and the differenced regressor, then recurses forward with
    future innovations set to zero. Predictions are floored at 0.
    """
    y = np.asarray(y, dtype=np.float64)
    x = np.nan_to_num(np.asarray(x, dtype=np.float64))
    xf = np.nan_to_num(np.asarray(x_future, dtype=np.float64))
    h = len(xf)
    if len(y) < 4:
        return np.full(h, max(float(y[-1]) if len(y) else 0.0, 0.0))
    dy, dx = np.diff(y), np.diff(x)
    scale = float(np.abs(dy).std()) or 1.0
    xscale = float(np.abs(dx).std()) or 1.0
    dys, dxs = dy / scale, dx / xscale
    p = int(min(10, max(1, len(dys) // 4)))
    if len(dys) > p + 2:
        rows = np.column_stack([dys[p - k - 1 : len(dys) - k - 1] for k in range(p)] + [dxs[p:]])
        coef = _ols(rows, dys[p:])
        e = np.zeros(len(dys))
        e[p:] = dys[p:] - rows @ coef
    else:
        e = np.zeros(len(dys))
    A = np.column_stack([dys[:-1], e[:-1], dxs[1:]])
    phi, theta, beta = _ols(A, dys[1:]) if len(dys) > 3 else (0.0, 0.0, 0.0)
    phi, theta = float(np.clip(phi, -0.99, 0.99)), float(np.clip(theta, -0.99, 0.99))
    resid = np.zeros(len(dys))
    for t in range(1, len(dys)):
        resid[t] = dys[t] - phi * dys[t - 1] - theta * resid[t - 1] - beta * dxs[t]
    last_y, last_dy, last_e, last_x = y[-1], dys[-1], resid[-1], x[-1]
    out = np.empty(h)
    for i in range(h):
        dxf = (xf[i] - last_x) / xscale
        step = phi * last_dy + theta * last_e + beta * dxf
        last_y = last_y + step * scale
        out[i] = last_y
        last_dy, last_e, last_x = step, 0.0, xf[i]
    return np.maximum(out, 0.0)
