"""Lenient market order decode with a declared schema.

Each order is parsed once, and its fields are taken from the parsed value by
the declared order schema. Whatever cannot be read becomes null instead of
failing the job: an absent or null field, a value that does not fit its type
(a quoted number, a fraction in the quantity), and for text that is not one
JSON object all five fields. Strings are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.event_time import epoch_seconds_to_instant
from tidemark.functions.json_fields import NUMBER_TYPES, compute_once, read_object
from tidemark.functions.text import first_reason, payload_text
from tidemark.schemas import MARKET_ORDER

ORDER_FIELDS = [f.name for f in MARKET_ORDER.fields]

# Grouping fields of the market rollup and the reason given when each is missing.
KEY_REJECT_REASONS = (("symbol", "no_symbol"), ("trade_type", "no_trade_type"), ("timestamp", "no_time"))


def _order_field(value: Column, field: T.StructField) -> Column:
    """The value of one field of a parsed order, or null where its JSON type is not the declared one."""
    kind = F.schema_of_variant(value)
    if field.dataType == T.StringType():
        fits = kind == "STRING"
    elif field.dataType == T.LongType():
        fits = kind == "BIGINT"
    else:
        fits = kind.rlike(NUMBER_TYPES)
    return F.when(fits, F.try_variant_get(value, "$", field.dataType.simpleString())).alias(field.name)


def decode_orders(
    df: DataFrame, payload: str | Column = "payload", keep: list[str] | tuple[str, ...] = ("partition", "offset")
) -> DataFrame:
    """Leniently decode order payload text: ``keep`` columns then the five order fields."""
    col = F.col(payload) if isinstance(payload, str) else payload
    parsed = read_object(df, col, keep, ORDER_FIELDS)
    return compute_once(parsed, keep, *[_order_field(F.col("_object").getField(f.name), f) for f in MARKET_ORDER.fields])


def decode_order_messages(log: DataFrame) -> DataFrame:
    """Decode an order message log: partition, offset and the five order fields."""
    return decode_orders(log.select("partition", "offset", payload_text("value").alias("payload")))


def order_key_reason() -> Column:
    """First missing grouping field of a decoded order, or null when all are present."""
    return first_reason(*((F.col(name).isNull(), reason) for name, reason in KEY_REJECT_REASONS))


def usable_orders(orders: DataFrame) -> DataFrame:
    """Orders with symbol, trade_type and timestamp present, with their event_time."""
    cond = F.col("symbol").isNotNull() & F.col("trade_type").isNotNull() & F.col("timestamp").isNotNull()
    return orders.filter(cond).withColumn("event_time", epoch_seconds_to_instant("timestamp"))


def order_key_rejects(orders: DataFrame, keep: list[str] | tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decoded orders the rollup leaves out, with the first missing field as reason."""
    reason = order_key_reason()
    return orders.select(*keep, reason.alias("reason")).filter(F.col("reason").isNotNull())


def partly_read(df: DataFrame) -> DataFrame:
    """Orders with at least one unreadable field: partition, offset, lost_fields (in wire order) and the raw value."""
    keep = ["partition", "offset", "value"]
    lost = F.array_compact(F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name in ORDER_FIELDS]))
    found = decode_orders(df, keep=keep).select("partition", "offset", lost.alias("lost_fields"), "value")
    return found.where(F.size("lost_fields") > 0)
