"""Allow and block rules for urls, matched by a sort-merge sweep over host and path prefixes.

A rule names a host, which stands for its subdomains too, and the start of a path. Hosts are
written with their labels reversed, so a rule's key is a prefix of the keys it covers: an
interval in sorted order. A url is looked up once for each host that it is a subdomain of.
Rules and look-ups are range-partitioned and sorted together; the sweep keeps the rules that
are open at the current key on a stack, nested ones on top, so the longest fitting rule is
always the top one. Rules that are open where a partition starts are prefixes of its first
key; they are looked up for all partitions in one small join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table, shared_root

#: Host, start of the path, verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_parts(url: str) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a url column; both empty if it is null or has no `://`."""
    place = F.locate("://", F.col(url))
    rest = F.when(place > 0, F.substring(F.col(url), place + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _reversed(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """`urls` with `host`, `path`, `rule` (host and path of the longest fitting rule, or null) and `verdict`.

    `rules` has `host`, `path` and `verdict`. Urls that fit no rule get `default`, as do nulls and
    texts that are no urls. Of two rules with the same host and path the blocking one holds.
    Existing columns of the added names are replaced; repeated rows are judged each.
    """
    shared_root(urls.sparkSession)
    urls = urls.drop("host", "path", "rule", "verdict")
    host, path = url_parts(url_col)
    # Each distinct url once, under every host it belongs to.
    looked = urls.select(F.col(url_col).alias("url")).distinct().select("url", host.alias("host"), path.alias("path"))
    labels = looked.where("host != ''").select("url", "path", _reversed(F.col("host")).alias("labels"))
    each = F.explode(F.transform(F.sequence(F.lit(1), F.size("labels")), lambda n: F.slice("labels", 1, n)))
    probes = labels.select("url", "path", each.alias("labels"))
    key = F.concat(F.array_join("labels", "."), "path").cast("binary").alias("key")
    probes = probes.select(key, F.lit(1).alias("kind"), "url", F.lit(None).cast("string").alias("verdict"))
    rule_key = F.concat(F.array_join(_reversed(F.col("host")), "."), "path").cast("binary").alias("key")
    kept = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    kept = kept.select(rule_key, F.lit(0).alias("kind"), F.concat("host", "path").alias("url"), "verdict")
    ranged = kept.union(probes).repartitionByRange("key", "kind", "url").sortWithinPartitions("key", "kind", "url")
    ranged = ranged.withColumn("task", F.spark_partition_id()).checkpoint()

    # At most one row per partition and prefix of its first key.
    firsts = ranged.groupBy("task").agg(F.min("key").alias("first"))
    prefixes = firsts.select("task", F.explode(F.expr("transform(sequence(1, length(first)), n -> substring(first, 1, n))")).alias("key"))
    open_rules = defaultdict(list)
    for row in prefixes.join(kept, "key").orderBy("key").collect():
        open_rules[row.task].append((bytes(row.key), row.url, row.verdict))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[bytes, str, str]] = []
        task = None
        for batch in batches:
            found = []
            rows = zip(*(batch.column(c).to_pylist() for c in ("key", "kind", "url", "verdict", "task")), strict=True)
            for key, kind, url, verdict, at in rows:
                if at != task:
                    task, stack = at, list(open_rules.get(at, ()))
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if kind == 0:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, url, verdict))
                elif stack:
                    found.append((url, *stack[-1][1:]))
            if found:
                yield pa.record_batch([pa.array(x, pa.string()) for x in zip(*found, strict=True)], ["_url", "rule", "verdict"])

    fits = ranged.mapInArrow(sweep, "_url string, rule string, verdict string")
    longest = fits.groupBy("_url").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
    judged = urls.join(longest, F.col(url_col) == F.col("_url"), "left")
    return judged.select(
        *(urls[c] for c in urls.columns),
        host.alias("host"),
        path.alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every page's url."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, RULES)).drop("url")
