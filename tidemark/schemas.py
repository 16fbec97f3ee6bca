"""Declared schemas of every record the jobs read or write.

Schemas are declared, never inferred, except for the delimited registry scan
whose columns are only known from its header.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The columns of a topic read from a partitioned message log, in that source's order.
MESSAGE_LOG = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A record ready to publish to a topic.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
    ]
)

# One line of a landed text file.
LANDED_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Messages as received from the publish/subscribe feed, before they enter a topic.
FEED_LANDING = T.StructType(
    [
        T.StructField("timetoken", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# A typed sensor reading.
SENSOR_READING = T.StructType(
    [
        T.StructField("sensor_uuid", T.StringType()),
        T.StructField("photosensor", T.DoubleType()),
        T.StructField("radiation_level", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("ambient_temperature", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# The declared schema of a market order payload.
MARKET_ORDER = T.StructType(
    [
        T.StructField("bid_price", T.DoubleType()),
        T.StructField("order_quantity", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("trade_type", T.StringType()),
    ]
)

# A stock price record.
STOCK_PRICE = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

SENSOR_KEY = ["sensor_uuid", "start_time", "end_time"]
MARKET_KEY = ["symbol", "trade_type", "start_time", "end_time"]

# Rows of the keyed sensor table.
SENSOR_RESULT = T.StructType(
    [
        T.StructField("sensor_uuid", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("temp_avg", T.DecimalType(38, 18)),
        T.StructField("humidity_avg", T.DecimalType(38, 18)),
        T.StructField("max_radiation_level", T.IntegerType()),
    ]
)

# Rows of the keyed market table.
MARKET_RESULT = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_type", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("avg_bid_price", T.DoubleType()),
        T.StructField("max_bid_price", T.DoubleType()),
        T.StructField("min_bid_price", T.DoubleType()),
        T.StructField("avg_order_qty", T.DoubleType()),
        T.StructField("max_order_qty", T.LongType()),
        T.StructField("min_order_qty", T.LongType()),
    ]
)

# Default topic names.
SENSOR_TOPIC = "iot-sensor"
ORDER_TOPIC = "market-orders"
PRICE_TOPIC = "stock-prices"
