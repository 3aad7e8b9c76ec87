"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from rillet.plans import feeds, market, oracle, published, retail, text

from helpers import pandas_rows, spark_rows

TABLES = ["purchase_topic", "ticker_topic", "trade_topic", "text_topic", "customer_directory",
          "companies", "click_topic", "news_topic"]
JOBS = {**{n: getattr(feeds, n) for n in oracle.names() if hasattr(feeds, n)},
        **{n: getattr(retail, n) for n in oracle.names() if hasattr(retail, n)},
        **{n: getattr(published, n) for n in oracle.names() if hasattr(published, n)},
        **{n: getattr(market, n) for n in oracle.names() if hasattr(market, n)},
        **{n: getattr(text, n) for n in oracle.names() if hasattr(text, n)}}


def test_every_statement_has_a_job():
    assert sorted(JOBS) == oracle.names()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def duck(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", oracle.names())
def test_job_matches_reference_sql(spark, duck, name):
    folder, con = duck
    got = JOBS[name](spark, folder)
    want = con.execute(oracle.statement(name)).fetchdf()
    if name in ("daily_purchase_trends", "store_visits"):
        # The last digits of a sum of doubles depend on the order of its rows.
        got, want = got.withColumn("amount", F.round("amount", 6)), want.round({"amount": 6})
    assert list(want.columns) == got.columns
    assert spark_rows(got) == pandas_rows(want)
