"""The command-line entry runs a named job and writes Parquet."""

from __future__ import annotations

import os

import pytest

from rillet.__main__ import find_job, main
from rillet.plans import market


def test_find_job():
    assert find_job("top_symbols_by_industry") is market.top_symbols_by_industry
    assert find_job("no_such_job") is None
    assert find_job("_pattern_rows") is None


def test_main_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "quotes")
    assert main(["ticker_quotes_from_companies", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == market.ticker_quotes_from_companies(
        spark, os.path.join(data_root, "sf0.001")).count()


def test_main_rejects_unknown_job(tmp_path):
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere", str(tmp_path / "x")])
