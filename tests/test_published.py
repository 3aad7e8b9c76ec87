"""Published purchase records decode back to the masked purchases."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rillet.operators.retail import PURCHASE_COLUMNS, decode_purchases
from rillet.plans import retail

from helpers import spark_rows


def test_published_values_round_trip(spark, data_root):
    tables = os.path.join(data_root, "odd")
    published = retail.published_masked_purchases(spark, tables)
    assert published.filter(F.col("key").isNotNull()).count() == 0
    as_log = published.select("topic", "partition", "offset", F.lit(None).cast("timestamp").alias("timestamp"),
                              F.col("key").cast("binary").alias("key"),
                              F.col("value").cast("binary").alias("value"))
    decoded = decode_purchases(as_log).select("partition", "offset", *PURCHASE_COLUMNS)
    assert spark_rows(decoded) == spark_rows(retail.masked_purchase_stream(spark, tables))


def test_published_json_leaves_out_nulls_and_formats_dates(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    value = retail.published_masked_purchases(spark, tables).orderBy("partition", "offset").first().value
    assert '"purchaseDate":"' in value and (" AM\"" in value or " PM\"" in value)
    assert "null" not in value


def test_topic_log_sink_round_trip(spark, data_root, tmp_path):
    from rillet.sources.sinks import write_topic_log
    from rillet.sources.topic_log import read_topic_log

    tables = os.path.join(data_root, "sf0.001")
    records = retail.published_masked_purchases(spark, tables).select(
        "topic", "partition", "offset", F.current_timestamp().alias("timestamp"),
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    path = str(tmp_path / "log")
    write_topic_log(records, path)
    back = read_topic_log(spark, path, ["ccmasked"])
    decoded = decode_purchases(back).select("partition", "offset", *PURCHASE_COLUMNS)
    assert spark_rows(decoded) == spark_rows(retail.masked_purchase_stream(spark, tables))


def test_published_dates_do_not_depend_on_session_zone(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    utc = retail.published_masked_purchases(spark, tables).orderBy("partition", "offset").first().value
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = retail.published_masked_purchases(spark, tables).orderBy("partition", "offset").first().value
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tokyo == utc
