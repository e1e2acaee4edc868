"""Augmented Dickey-Fuller test with a constant and the lag chosen by AIC."""

from __future__ import annotations

import math

import numpy as np

# MacKinnon (1994) response surface for the p-value of the ADF t-statistic with a
# constant, and MacKinnon (2010) critical-value polynomials c0 + c1/n + c2/n^2 + c3/n^3
# for 1 %, 5 % and 10 %.
ADF_TAU_MIN, ADF_TAU_MAX, ADF_TAU_STAR = -18.83, 2.74, -1.61
ADF_SMALLP = (2.1659, 1.4412, 0.038269)
ADF_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)
ADF_CRIT = {
    "1%": (-3.43035, -6.5393, -16.786, -79.433),
    "5%": (-2.86154, -2.8903, -4.234, -40.040),
    "10%": (-2.56677, -1.5384, -2.809, 0.0),
}


def _norm_cdf(z: float) -> float:
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def adf_pvalue(tau: float) -> float:
    if tau > ADF_TAU_MAX:
        return 1.0
    if tau < ADF_TAU_MIN:
        return 0.0
    if tau <= ADF_TAU_STAR:
        c = ADF_SMALLP
        return _norm_cdf(c[0] + c[1] * tau + c[2] * tau * tau)
    c = ADF_LARGEP
    return _norm_cdf(c[0] + c[1] * tau + c[2] * tau ** 2 + c[3] * tau ** 3)


def adf_critical(n: int) -> dict:
    return {k: c[0] + c[1] / n + c[2] / n ** 2 + c[3] / n ** 3 for k, c in ADF_CRIT.items()}


def _ols(yv: np.ndarray, xm: np.ndarray):
    beta, *_ = np.linalg.lstsq(xm, yv, rcond=None)
    resid = yv - xm @ beta
    return beta, float(resid @ resid)


def _adf_design(y: np.ndarray, k: int, start: int):
    dy = np.diff(y)
    rows = np.arange(start, len(dy))
    cols = [np.ones(len(rows)), y[rows]]
    for j in range(1, k + 1):
        cols.append(dy[rows - j])
    return dy[rows], np.column_stack(cols)


def adf(y: np.ndarray):
    """ADF test with a constant. Returns ``(stat, pvalue, lags, nobs, crit)`` or None
    when the series is too short."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    maxlag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    if maxlag < 0:
        return None
    best_k, best_aic = 0, None
    for k in range(maxlag + 1):
        yv, xm = _adf_design(y, k, maxlag)
        if len(yv) <= xm.shape[1]:
            continue
        _, ssr = _ols(yv, xm)
        nobs = len(yv)
        llf = -nobs / 2.0 * (math.log(2 * math.pi * max(ssr, 1e-300) / nobs) + 1)
        aic = -2 * llf + 2 * xm.shape[1]
        if best_aic is None or aic < best_aic:
            best_k, best_aic = k, aic
    yv, xm = _adf_design(y, best_k, best_k)
    nobs, npar = xm.shape
    if nobs <= npar:
        return None
    beta, ssr = _ols(yv, xm)
    sigma2 = ssr / (nobs - npar)
    cov = sigma2 * np.linalg.pinv(xm.T @ xm)
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    stat = beta[1] / se if se and se == se else float("nan")
    return stat, adf_pvalue(stat), best_k, nobs, adf_critical(nobs)
