"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v).tz_localize(None) if v.tzinfo is None else pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


def same_rows(spark_df, duck_df) -> bool:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    return rows(got) == rows(duck_df)
