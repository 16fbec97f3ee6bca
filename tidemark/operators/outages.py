"""Spans in which a sensor sent nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_outages(readings: DataFrame, newest: Column, longest_gap: int = 900) -> DataFrame:
    """Per sensor, the event times more than ``longest_gap`` seconds apart with nothing in between.

    A sensor whose last event is that far before ``newest`` is still silent:
    ``resumed_at`` and ``silent_seconds`` are null. Two events in one span of
    ``longest_gap`` seconds are never too far apart, so only the first and
    last of each span matter. They are combined before the shuffle, which
    leaves even the busiest sensor a row for each span.
    """
    span = F.floor(F.unix_seconds("event_time") / longest_gap)
    ends = readings.where("event_time is not null").groupBy("sensor_uuid", span.alias("span"))
    ends = ends.agg(F.min("event_time").alias("first"), F.max("event_time").alias("last_seen"))
    following = F.lead("first").over(Window.partitionBy("sensor_uuid").orderBy("span"))
    gaps = ends.select("sensor_uuid", "last_seen", following.alias("resumed_at"))
    silence = F.unix_micros(F.coalesce("resumed_at", newest)) - F.unix_micros("last_seen")
    seconds = F.unix_seconds("resumed_at") - F.unix_seconds("last_seen")
    return gaps.where(silence > longest_gap * 1_000_000).withColumn("silent_seconds", seconds)
