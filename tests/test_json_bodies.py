"""Bodies that are almost JSON. All bodies are made up for the test."""

import pytest
from pyspark.sql import functions as F

from loomcast.functions import json_fields as J
from loomcast.operators import delivery, trends

LOG = "partition int, offset long, timestamp timestamp, value binary"


@pytest.mark.parametrize("body, problem", [
    ('{"a": 1}', None), (' {"a": 1}\n', None), ('{"a": 1} garbage', "not_json"), ('{"a": 1}{"a": 2}', "not_json"),
    ('{"a": 1}, {"a": 2}', "not_json"), ('{"a": 1}]', "not_json"), ("", "not_json"), ("[1]", "not_object"),
    ("null", "not_object"), ("1, 2", "not_json"), (None, "null_value"),
])
def test_a_body_is_exactly_one_value(spark, body, problem):
    df = spark.createDataFrame([(body,)], "body string").select(F.col("body").cast("binary").alias("value"))
    df = df.select("value", J.parse_body_once("value").alias("doc"))
    assert df.select(J.body_problem("value", "doc")).first()[0] == problem


def test_numbers_keep_their_text_and_numeric_text_has_no_line_end(spark):
    body = '{"order_id": "o", "product_id": "p", "category": 12.0, "price": "12.5\\n", "timestamp": "2025-03-03T00:00:00"}'
    log = spark.createDataFrame([(0, 0, None, body)], "partition int, offset long, timestamp timestamp, value string")
    row = trends.read_orders_leniently(log.withColumn("value", F.col("value").cast("binary"))).first()
    assert (row.category, row.price) == ("12.0", 0.0)


def test_rate_of_a_topic_between_two_ticks(spark):
    rows = [("short", 0, 0, "2025-03-03 00:00:01"), ("long", 0, 0, "2025-03-03 00:00:01"), ("long", 0, 1, "2025-03-03 00:02:00")]
    logs = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp string").withColumn(
        "timestamp", F.col("timestamp").cast("timestamp"))
    assert {r.topic for r in delivery.message_rate_ewma(logs).collect()} == {"long"}
