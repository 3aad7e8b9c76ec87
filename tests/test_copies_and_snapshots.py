"""Copies of records are found by id alone, and keyed tables are read from their last snapshot."""

from __future__ import annotations

import os

import pytest

from rillet.plans import retail
from rillet.sources.topic_log import decoded_once
from rillet.streaming.state import changelog_writer, compact_changelog, read_changelog, read_changelog_table

from helpers import LOG_SCHEMA, log_rows, spark_rows
from test_plans import physical_plan


@pytest.mark.parametrize("most", [0, 2, 100])
def test_one_row_per_record(spark, tmp_path, most):
    # Made-up records; three of them lie in both files, one of these twice in the second.
    rows = log_rows("t", ["a", "b", None, "d", "d"])
    for part in (rows, [rows[1], rows[2], rows[2], rows[4]]):
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    found = decoded_once(log, lambda df: df.select("topic", "partition", "offset", "value"), most)
    assert sorted((r.offset, r.value and bytes(r.value)) for r in found.collect()) == [
        (0, b"a"), (1, b"b"), (2, None), (3, b"d"), (4, b"d")]


def test_masked_purchases_are_not_shuffled(spark, data_root):
    plan = physical_plan(retail.masked_purchase_stream(spark, os.path.join(data_root, "sf0.001")))
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_tables_read_their_last_snapshot(spark, tmp_path):
    path, write = str(tmp_path / "table"), changelog_writer(str(tmp_path / "table"), "key", every=3)
    want = {}
    for batch_id in range(8):
        rows = [(f"k{batch_id % 4}", batch_id, batch_id == 5), ("always", 10 * batch_id, False)]
        want.update({k: (v, gone) for k, v, gone in rows})
        # The seventh batch is written twice, as after a failure.
        for _ in range(1 + (batch_id == 6)):
            write(spark.createDataFrame(rows, "key string, value int, gone boolean"), batch_id)
    live = {(k, v) for k, (v, gone) in want.items() if not gone}
    table = read_changelog_table(spark, path, "key", ["value"], deleted="gone")
    assert set(map(tuple, table.collect())) == live
    assert all("epoch=2" in f for f in table.inputFiles()) or "epoch#" in physical_plan(table)
    assert read_changelog(spark, path, "key").count() == 16
    compact_changelog(spark, path, "key", str(tmp_path / "small"))
    small = read_changelog_table(spark, str(tmp_path / "small"), "key", ["value"], deleted="gone")
    assert spark_rows(small) == spark_rows(table)
