"""Helpers shared by the tests: building topic logs and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import pandas as pd

LOG_SCHEMA = ("offset bigint, partition int, topic string, timestamp timestamp, "
              "key binary, value binary")

BASE_TIME = dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def log_rows(topic: str, values: list, keys: list | None = None, partition: int = 0,
             start: dt.datetime = BASE_TIME, step_seconds: int = 1) -> list[tuple]:
    """Topic-log rows with offsets 0.. and timestamps ``step_seconds`` apart."""
    rows = []
    for i, v in enumerate(values):
        k = keys[i] if keys else None
        rows.append((i, partition, topic, start + dt.timedelta(seconds=i * step_seconds),
                     None if k is None else k.encode(),
                     None if v is None else (v if isinstance(v, bytes) else
                                             (v if isinstance(v, str) else json.dumps(v)).encode())))
    return rows


def write_log(spark, rows: list[tuple], folder: str, name: str) -> None:
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(path)


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    elif isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime.combine(v, dt.time())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _is_missing(x) -> bool:
    if isinstance(x, (list, tuple)) or hasattr(x, "tolist"):
        return False
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def pandas_rows(pdf: pd.DataFrame) -> Counter:
    return Counter(tuple(norm(None if _is_missing(x) else x) for x in r)
                   for r in pdf.itertuples(index=False))
