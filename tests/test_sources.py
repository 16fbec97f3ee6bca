"""Source options and log reads."""

from __future__ import annotations

import json
import os

import pytest

from tidemark.sources.logs import LOG_PARTITIONS_CONF, kafka_options, read_log
from tidemark.schemas import MESSAGE_LOG


def test_kafka_options_subscribe_and_assign():
    sub = kafka_options("broker:9092", topic="iot-sensor")
    assert sub["subscribe"] == "iot-sensor" and sub["startingOffsets"] == "earliest"
    assert sub["kafkaConsumer.pollTimeoutMs"] == "256"
    assigned = kafka_options("broker:9092", assign={"stock-prices": [0, 1]})
    assert json.loads(assigned["assign"]) == {"stock-prices": [0, 1]} and "subscribe" not in assigned
    with pytest.raises(ValueError):
        kafka_options("broker:9092")


def test_log_read_keeps_declared_schema_and_spreads_on_request(spark, data_root):
    path = os.path.join(data_root, "sf0.001", "sensor_messages.parquet")
    df = read_log(spark, path, spread_to=5)
    assert df.schema == MESSAGE_LOG
    assert df.rdd.getNumPartitions() == 5
    assert df.count() == spark.read.parquet(path).count()


def test_a_session_setting_spreads_every_log(spark, data_root):
    path = os.path.join(data_root, "sf0.001", "sensor_messages.parquet")
    assert read_log(spark, path).rdd.getNumPartitions() == spark.read.parquet(path).rdd.getNumPartitions()
    spark.conf.set(LOG_PARTITIONS_CONF, "6")
    try:
        spread = read_log(spark, path)
        assert spread.rdd.getNumPartitions() == 6
        assert read_log(spark, path, spread_to=3).rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset(LOG_PARTITIONS_CONF)
    assert spread.exceptAll(spark.read.parquet(path)).count() == 0


def test_payload_text_and_landing_take_any_of_the_logs(spark, data_root):
    from tidemark.plans import sensor, streams

    data_dir = os.path.join(data_root, "sf0.001")
    for table in ("order_messages", "price_messages"):
        raw = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
        text = sensor.message_payload_text(spark, data_dir, table=table)
        assert text.count() == raw.count()
        assert text.filter("payload is null").count() == raw.filter("value is null").count()
        landed = streams.topic_stream_land(spark, data_dir, table=table)
        assert landed.exceptAll(raw).count() == 0 and raw.exceptAll(landed).count() == 0
