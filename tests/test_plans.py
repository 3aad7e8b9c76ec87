"""Physical plans: no cross products or Python in batch jobs, filters and pruning reach the scan."""

from __future__ import annotations

import os

import pytest

from rillet.plans import market, retail, text

JOBS = {
    **{n: getattr(retail, n) for n in [
        "masked_purchase_stream", "pattern_reward_stream", "routed_purchase_stream",
        "running_reward_stream", "reward_balance_upsert", "purchase_correlation_stream",
        "coffee_electronics_pairs", "purchase_left_outer_correlation",
        "purchase_full_outer_correlation", "partition_purchases_by_customer",
        "security_employee_purchases", "purchases_with_client_names", "card_format_check",
        "observe_purchase_metrics", "quarantined_purchases"]},
    **{n: getattr(market, n) for n in [
        "decode_trade_log", "share_volume_by_symbol", "trade_reduce_by_symbol",
        "share_volume_by_industry", "top_symbols_by_industry", "trades_with_company_names",
        "ticker_latest_upsert", "ticker_stream_vs_table"]},
    **{n: getattr(text, n) for n in ["uppercase_text_stream", "console_lines_to_topics"]},
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cross_products_or_python(spark, tables, name):
    plan = physical_plan(JOBS[name](spark, tables))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan, f"{name} plans {node}"


def test_topic_filter_and_pruning_reach_the_scan(spark, tables):
    df = retail.partition_purchases_by_customer(spark, tables)
    plan = physical_plan(df)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,transactions)]" in plan
    # The record key is never read by the purchase jobs.
    assert "ReadSchema: struct<offset:bigint,partition:int,topic:string,value:binary,_tmp_metadata_row_index:bigint>" in plan


def test_interval_join_is_an_equi_join_on_time_buckets(spark, tables):
    plan = physical_plan(retail.coffee_electronics_pairs(spark, tables))
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan
    assert "_lbucket" in plan and "_rbucket" in plan


def test_enrichment_joins_carry_no_broadcast_hint(spark, tables):
    for job in (market.trades_with_company_names, retail.purchases_with_client_names):
        logical = job(spark, tables)._jdf.queryExecution().logical().toString()
        # The only hint is on the records to leave out as copies, whose number was checked.
        assert logical.lower().count("strategy=broadcast") == 1


def test_correlation_stream_emits_all_topics_in_one_pass(spark, tables):
    plan = retail.purchase_correlation_stream(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    union = next(line for line in plan.splitlines() if "Union" in line)
    assert plan.count("\n" + " " * union.index("Union") + ":- ") + 1 == 2


def test_purchases_that_cannot_pair_travel_without_their_fields(spark):
    rows = [("Coffee", "a", "latte", 1.0, 1), ("ELECTRONICS", None, "tv", 2.0, 2), ("Toys", "b", "kite", 3.0, 3),
            (None, "c", "pen", 4.0, 4)]
    m = spark.createDataFrame(rows, "department string, customerId string, itemPurchased string, price double, day int")
    got = [tuple(row) for row in retail.only_sides_filled(m).orderBy("day").collect()]
    assert got == [*rows[:2], (None, None, None, None, 3), (None, None, None, None, 4)]
