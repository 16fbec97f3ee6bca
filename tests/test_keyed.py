"""Keyed tables: last write wins, idempotent retries, merges, layouts and positions."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tidemark.operators.keyed import latest_versions, merge_latest
from tidemark.operators.positions import ordered_positions
from tidemark.schemas import MARKET_KEY, MARKET_RESULT
from tidemark.sinks import keyed_table

T0 = dt.datetime(2024, 3, 4, 10, 0)
T1 = dt.datetime(2024, 3, 4, 10, 15)


def _market(spark, rows):
    return spark.createDataFrame(rows, MARKET_RESULT)


def _row(symbol, trade_type, price):
    return (symbol, trade_type, T0, T1, price, price, price, 1.0, 1, 1)


def test_retry_changes_nothing_and_later_batch_wins(spark):
    table = tempfile.mkdtemp(prefix="keyed-") + "/market"
    first = _market(spark, [_row("SYM1", "limit", 1.0), _row("SYM1", "LIMIT", 2.0), _row("SYM2", "stop", 3.0)])
    keyed_table.write_batch(first, table, 0)
    keyed_table.write_batch(_market(spark, [_row("SYM1", "limit", 9.0)]), table, 1)
    before = keyed_table.read_latest(spark, table, MARKET_RESULT, MARKET_KEY).collect()
    keyed_table.write_batch(_market(spark, [_row("SYM1", "limit", 9.0)]), table, 1)
    after = keyed_table.read_latest(spark, table, MARKET_RESULT, MARKET_KEY).collect()
    assert sorted(before) == sorted(after)
    prices = {(r["symbol"], r["trade_type"]): r["avg_bid_price"] for r in after}
    assert prices == {("SYM1", "limit"): 9.0, ("SYM1", "LIMIT"): 2.0, ("SYM2", "stop"): 3.0}
    assert keyed_table.read_versions(spark, table, MARKET_RESULT).count() == 4


def test_latest_keeps_a_null_of_the_newest_version(spark):
    versions = spark.createDataFrame(
        [("k", 1.0, 0), ("k", None, 1), ("k", None, 1), ("j", 5.0, 3)], "key string, v double, batch_id long"
    )
    got = {r["key"]: (r["v"], r["batch_id"]) for r in latest_versions(versions, ["key"], ["v"]).collect()}
    assert got == {"k": (None, 1), "j": (5.0, 3)}


def test_merge_replaces_keeps_and_is_idempotent(spark):
    existing = spark.createDataFrame(
        [("a", 1.0, 0), ("a", 2.0, 1), ("b", 3.0, 0)], "key string, v double, batch_id long"
    )
    fresh = spark.createDataFrame([("a", 10.0), ("c", 30.0)], "key string, v double")
    merged = merge_latest(existing, fresh, ["key"], ["v"])
    assert {r["key"]: r["v"] for r in merged.collect()} == {"a": 10.0, "b": 3.0, "c": 30.0}
    again = merge_latest(merged.withColumn("batch_id", F.lit(5)), fresh, ["key"], ["v"])
    assert sorted(again.collect()) == sorted(merged.collect())


def test_positions_match_row_number_even_for_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        rows.append((group, rnd.randrange(10**9), i))
    df = spark.createDataFrame(rows, "g string, t long, id long")
    got = ordered_positions(df, ["g"], [F.col("t").desc(), F.col("id")], num_partitions=7).toPandas()
    expected = pd.DataFrame(rows, columns=["g", "t", "id"])
    expected["g"] = expected["g"].fillna("<null>")
    expected = expected.sort_values(["g", "t", "id"], ascending=[True, False, True])
    expected["position"] = expected.groupby("g").cumcount() + 1
    got["g"] = got["g"].fillna("<null>")
    merged = got.merge(expected, on=["g", "t", "id"], suffixes=("", "_want"))
    assert len(merged) == len(rows)
    assert (merged["position"] == merged["position_want"]).all()


def test_positions_with_ties_are_consecutive(spark):
    df = spark.createDataFrame([(p, 1) for p in [0] * 50 + [1] * 20], "p int, t int")
    got = ordered_positions(df, ["p"], [F.col("t")], base=0, num_partitions=4).toPandas()
    for _, part in got.groupby("p"):
        assert sorted(part["position"]) == list(range(len(part)))


def test_successive_merges_get_new_batch_ids(spark):
    table = tempfile.mkdtemp(prefix="keyed-") + "/market"
    base = _market(spark, [_row("SYM1", "limit", 1.0)]).withColumn("batch_id", F.lit(4).cast("long"))
    first = keyed_table.upsert(spark, _market(spark, [_row("SYM1", "limit", 2.0)]), table, MARKET_RESULT, MARKET_KEY, base=base)
    second = keyed_table.upsert(spark, _market(spark, [_row("SYM2", "stop", 3.0)]), table, MARKET_RESULT, MARKET_KEY, base=base)
    assert (first, second) == (5, 6)
    latest = keyed_table.read_latest(spark, table, MARKET_RESULT, MARKET_KEY, base=base).collect()
    assert {(r["symbol"], r["avg_bid_price"]) for r in latest} == {("SYM1", 2.0), ("SYM2", 3.0)}


def test_compaction_keeps_latest_and_later_batches_still_win(spark):
    root = tempfile.mkdtemp(prefix="compact-")
    table, compacted = f"{root}/t", f"{root}/c"
    keyed_table.write_batch(_market(spark, [_row("SYM1", "limit", 1.0), _row("SYM2", "stop", 2.0)]), table, 0)
    keyed_table.write_batch(_market(spark, [_row("SYM1", "limit", 3.0)]), table, 1)
    keyed_table.compact(spark, table, compacted, MARKET_RESULT, MARKET_KEY)
    versions = keyed_table.read_versions(spark, compacted, MARKET_RESULT)
    assert versions.count() == 2
    before = sorted(keyed_table.read_latest(spark, table, MARKET_RESULT, MARKET_KEY).collect())
    assert sorted(keyed_table.read_latest(spark, compacted, MARKET_RESULT, MARKET_KEY).collect()) == before
    keyed_table.write_batch(_market(spark, [_row("SYM2", "stop", 9.0)]), compacted, 2)
    prices = {r["symbol"]: r["avg_bid_price"] for r in keyed_table.read_latest(spark, compacted, MARKET_RESULT, MARKET_KEY).collect()}
    assert prices == {"SYM1": 3.0, "SYM2": 9.0}
