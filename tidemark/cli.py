"""Command line: run one job over a folder of tables and write or show its result.

    python -m tidemark sensor_window_stats /data/tables --out /data/out/stats
    python -m tidemark registry_csv_preview /data/tables --show 10
    python -m tidemark --list

The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings (master, ``spark.checkpoint.dir``, shuffle
partitions) apply unchanged.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import archive, audits, feed, keyed, lines, market, prices, registry, sensor, streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "message_payload_text": sensor.message_payload_text,
    "sensor_decode": sensor.sensor_decode,
    "sensor_decode_rejects": sensor.sensor_decode_rejects,
    "sensor_decode_quarantine": sensor.sensor_decode_quarantine,
    "sensor_decode_fail_fast": streams.sensor_decode_fail_fast,
    "sensor_encode": sensor.sensor_encode,
    "sensor_codec_roundtrip": sensor.sensor_codec_roundtrip,
    "sensor_window_stats": sensor.sensor_window_stats,
    "sensor_late_repair": sensor.sensor_late_repair,
    "sensor_outages": sensor.sensor_outages,
    "sensor_resend_report": sensor.sensor_resend_report,
    "sensor_archive": archive.sensor_archive,
    "sensor_temperature_alerts": archive.sensor_temperature_alerts,
    "site_climate_report": archive.site_climate_report,
    "sensor_table_audit": audits.sensor_table_audit,
    "watermark_delay_report": audits.watermark_delay_report,
    "topic_log_audit": audits.topic_log_audit,
    "sliding_window_membership": sensor.sliding_window_membership,
    "sensor_window_closed": sensor.sensor_window_closed,
    "sensor_result_conform": sensor.sensor_result_conform,
    "order_decode": market.order_decode,
    "order_key_rejects": market.order_key_rejects,
    "event_time_from_epoch": market.event_time_from_epoch,
    "market_window_stats": market.market_window_stats,
    "market_price_bars": market.market_price_bars,
    "market_decode_quarantine": market.market_decode_quarantine,
    "market_late_orders": market.market_late_orders,
    "market_window_closed": market.market_window_closed,
    "sensor_averages_latest": keyed.sensor_averages_latest,
    "market_order_agg_latest": keyed.market_order_agg_latest,
    "sensor_averages_layout": keyed.sensor_averages_layout,
    "market_order_agg_layout": keyed.market_order_agg_layout,
    "sensor_averages_upsert": keyed.sensor_averages_upsert,
    "market_order_agg_upsert": keyed.market_order_agg_upsert,
    "sensor_batch_retry": keyed.sensor_batch_retry,
    "market_batch_retry": keyed.market_batch_retry,
    "sensor_rollup_backfill": keyed.sensor_rollup_backfill,
    "market_rollup_backfill": keyed.market_rollup_backfill,
    "price_csv_scan": prices.price_csv_scan,
    "price_csv_clean": prices.price_csv_clean,
    "price_csv_rejects": prices.price_csv_rejects,
    "price_file_gate": prices.price_file_gate,
    "price_wide_to_long": prices.price_wide_to_long,
    "price_encode": prices.price_encode,
    "price_publish": prices.price_publish,
    "price_publish_incremental": prices.price_publish_incremental,
    "price_publish_order": prices.price_publish_order,
    "price_publish_readback": prices.price_publish_readback,
    "price_route": prices.price_route,
    "price_partition_read": prices.price_partition_read,
    "price_decode_strict": prices.price_decode_strict,
    "price_decode_rejects": prices.price_decode_rejects,
    "price_daily_change": prices.price_daily_change,
    "reading_lines_parse": lines.reading_lines_parse,
    "reading_lines_rejects": lines.reading_lines_rejects,
    "sensor_tumbling_avg": lines.sensor_tumbling_avg,
    "registry_csv_scan": registry.registry_csv_scan,
    "registry_schema_inference": registry.registry_schema_inference,
    "registry_csv_preview": registry.registry_csv_preview,
    "registry_csv_head_sorted": registry.registry_csv_head_sorted,
    "registry_latest": registry.registry_latest,
    "sensor_registry_join": registry.sensor_registry_join,
    "feed_relay": feed.feed_relay,
    "feed_to_sensor_table": feed.feed_to_sensor_table,
    "feed_to_market_table": feed.feed_to_market_table,
    "sensor_rollup_stream": streams.sensor_rollup_stream,
    "market_rollup_stream": streams.market_rollup_stream,
    "market_live_table": streams.market_live_table,
    "feed_relay_stream": streams.feed_relay_stream,
    "sensor_decode_quarantine_stream": streams.sensor_decode_quarantine_stream,
    "sensor_batch_sorted": streams.sensor_batch_sorted,
    "live_sensor_averages": streams.live_sensor_averages,
    "live_view_latest": streams.live_view_latest,
    "live_view_versions": streams.live_view_versions,
    "topic_stream_land": streams.topic_stream_land,
    "triggered_query_schedule": streams.triggered_query_schedule,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description="Run one tidemark job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in JOBS.items():
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
