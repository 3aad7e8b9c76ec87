"""Cross-job properties: running totals end at the balances, routed branches are disjoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rillet.plans import retail

from helpers import spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_running_total_equals_balance(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    m = retail.masked_purchases(spark, tables, with_time=True)
    rewards = retail.reward_rows(m, "rewards").join(
        m.select("partition", "offset", "timestamp"), ["partition", "offset"])
    last = (rewards.withColumn("_rn", F.row_number().over(
        Window.partitionBy("customerId").orderBy(F.col("timestamp").desc(),
                                                 F.col("partition").desc(),
                                                 F.col("offset").desc())))
            .filter("_rn = 1").select("customerId", "totalRewardPoints"))
    balances = retail.reward_balance_upsert(spark, tables).select("customerId", "totalRewardPoints")
    assert spark_rows(last) == spark_rows(balances)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_department_branches_are_disjoint(spark, data_root, folder):
    routed = retail.routed_purchase_stream(spark, os.path.join(data_root, folder))
    both = (routed.filter(F.col("sink").isin("coffee3", "electronics3"))
            .groupBy("partition", "offset").count().filter("count > 1"))
    assert both.count() == 0


def _instants(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "timestamp"
            else F.col(f.name) for f in df.schema.fields]
    return spark_rows(df.select(*cols))


@pytest.mark.parametrize("job", [retail.coffee_electronics_pairs, retail.purchase_correlation_stream,
                                 retail.running_reward_stream])
def test_results_do_not_depend_on_session_zone(spark, data_root, job):
    tables = os.path.join(data_root, "sf0.001")
    utc = _instants(job(spark, tables))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = _instants(job(spark, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tokyo == utc
