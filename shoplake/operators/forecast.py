"""Seasonal forecasts of monthly series.

Each series (a category, or the total) is at most a few dozen monthly
points, so it is fitted in one pandas call per series: a least-squares model
with a linear trend and one effect per calendar month, the regression form of
a seasonal ARIMA's deterministic part. Spark distributes the series.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORECAST_SCHEMA = ("series string, month_start date, sales double, fitted double, "
                   "forecast double, is_forecast boolean")


def _design(t: np.ndarray, months: np.ndarray) -> np.ndarray:
    cols = [np.ones_like(t, dtype=float), t.astype(float)]
    for m in range(2, 13):
        cols.append((months == m).astype(float))
    return np.column_stack(cols)


def fit_series(pdf: pd.DataFrame, horizon: int) -> pd.DataFrame:
    """Fit one series and append ``horizon`` forecast months."""
    pdf = pdf.sort_values("month_start").reset_index(drop=True)
    starts = pd.to_datetime(pdf["month_start"])
    t = (starts.dt.year * 12 + starts.dt.month).to_numpy()
    t = t - t.min()
    months = starts.dt.month.to_numpy()
    y = pdf["sales"].to_numpy(dtype=float)
    x = _design(t, months)
    # A series may be too short to tell month effects from the trend; the smallest effects that fit are taken.
    smallest = 1e-5 * np.eye(x.shape[1])[2:]
    coef, *_ = np.linalg.lstsq(np.vstack([x, smallest]), np.append(y, np.zeros(len(smallest))), rcond=None)
    last = starts.iloc[-1]
    future = pd.date_range(last + pd.offsets.MonthBegin(1), periods=horizon, freq="MS")
    tf = (future.year * 12 + future.month).to_numpy() - (starts.dt.year * 12 + starts.dt.month).min()
    fx = _design(tf, future.month.to_numpy())
    hist = pd.DataFrame({"series": pdf["series"], "month_start": starts.dt.date, "sales": y,
                         "fitted": x @ coef, "forecast": np.nan, "is_forecast": False})
    ahead = pd.DataFrame({"series": pdf["series"].iloc[0], "month_start": future.date,
                          "sales": np.nan, "fitted": np.nan, "forecast": fx @ coef,
                          "is_forecast": True})
    return pd.concat([hist, ahead], ignore_index=True)


def seasonal_forecast(monthly: DataFrame, horizon: int = 6) -> DataFrame:
    """Fitted values and forecasts per series of ``(series, month_start, sales)``."""
    return monthly.groupBy("series").applyInPandas(lambda pdf: fit_series(pdf, horizon),
                                                   FORECAST_SCHEMA)
