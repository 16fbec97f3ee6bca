"""Mixing of sources to target weights by balanced sampling.

Each source gets a share of all words by its weight, but at most a given number of times its
own size; what exceeds that is shared again among the others. A document is then taken the
whole number of times that its source's ratio of target to size holds, and once more with
the fraction that is left as its probability.

Those extra copies are drawn by the cube method: three undecided documents at a time, their
probabilities move along the one direction that changes neither the expected number of
documents nor of words, until one of them is decided. Only two stay open at the end. The
landing rounds them and turns over at most three decisions, those that bring the words
nearest to their goal. Large sources are walked in blocks,
and what the blocks leave open is walked together.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import sorted_groups
from tidemark.operators.positions import ordered_positions
from tidemark.session import read_table, shared_root

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK = 2_000  # documents that one task walks in a row
SURE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """`source`, `source_size`, `documents`, `target` from (`source`, `size`); sources by code point weigh `weights` in turn."""
    shared_root(sizes.sparkSession)
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    order = [F.col("source").isNull(), F.col("source")]
    table = ordered_positions(table.withColumn("_all", F.lit(0)), ["_all"], order, "_place", base=0)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_place") % len(weights) + 1).cast("int"))
    table = table.withColumn("_weight", weight.cast("double")).drop("_all", "_place").checkpoint()
    cap = F.col("source_size") * most
    total, share = table.agg(F.sum("source_size"), F.sum("_weight")).first()
    level, capped = (total or 0) / (share or 1), 0
    while total:
        full = cap <= F.lit(level) * F.col("_weight")
        n, held, open_weight = table.agg(
            F.count_if(full), F.sum(F.when(full, cap).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("_weight")))
        ).first()
        if n == capped:
            break
        level, capped = (total - held) / open_weight, n
    return table.withColumn("target", F.least(cap.cast("double"), F.lit(level) * F.col("_weight"))).drop("_weight")


def walk(sizes: list[int], chances: list[float], rng: random.Random, land: bool) -> list[float]:
    """Move probabilities to 0 or 1, keeping their sum and the expected size; two stay open unless `land`."""
    p = list(chances)
    active: list[int] = []
    for i in range(len(p)):
        active.append(i)
        while len(active) == 3:
            a, b, c = active
            step = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
            step = step if any(step) else (1, -1, 0)
            ahead = min((1 - p[j] if s > 0 else p[j]) / abs(s) for j, s in zip(active, step, strict=True) if s)
            back = min((p[j] if s > 0 else 1 - p[j]) / abs(s) for j, s in zip(active, step, strict=True) if s)
            move = ahead if rng.random() * (ahead + back) < back else -back
            for j, s in zip(active, step, strict=True):
                p[j] += move * s
            active = [j for j in active if SURE < p[j] < 1 - SURE]
    if land:
        for j in active:
            p[j] = float(p[j] >= 0.5)
        active = []
        # A long document may have stayed open: turn over the decisions that bring the words nearest to their goal.
        over = sum(size * (x - chance) for size, x, chance in zip(sizes, p, chances, strict=True))
        for _ in range(3):
            turned = [over + (size if x < 0.5 else -size) for size, x in zip(sizes, p, strict=True)]
            j = min(range(len(p)), key=lambda j: abs(turned[j]))
            if abs(turned[j]) >= abs(over):
                break
            p[j], over = 1 - round(p[j]), turned[j]
    return [p[j] if j in active else float(round(p[j])) for j in range(len(p))]


def _walk_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, "part"):
        rng = random.Random(group["part"][0].as_py())
        chances = walk(group["size"].to_pylist(), group["chance"].to_pylist(), rng, group["blocks"][0].as_py() == 1)
        at = group.schema.get_field_index("chance")
        yield from group.set_column(at, "chance", pa.array(chances, pa.float64())).to_batches()


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, block: int = BLOCK
) -> DataFrame:
    """`doc_id`, `source`, `size` (words), `source_size`, `target` and `copies`, how often the mix takes the text.

    `documents` has `doc_id`, `source` and `text`; rows that repeat a `doc_id`, or have none, are drawn each. A null source is a source of its own,
    the last. Null, empty and blank texts have size 0, and no copies. Reruns over the same rows
    take the same documents. Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    # A row's number is stored with it, so it stays the same; only rows that are alike could trade theirs in a rerun.
    row = F.monotonically_increasing_id().alias("row")
    sizes = documents.select(row, F.col("doc_id").cast("long").alias("doc_id"), "source", words.alias("size")).checkpoint()
    targets = source_targets(sizes, weights, most)
    named = targets.withColumnRenamed("source", "_source")
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("copies", F.floor(ratio + SURE)).withColumn("chance", F.greatest(ratio - F.col("copies"), F.lit(0.0)))
    undecided = (F.col("size") > 0) & (F.col("chance") > SURE) & (F.col("chance") < 1 - SURE)
    open_rows = rows.where(undecided).select("row", "doc_id", "source", "size", "chance", F.ceil(F.col("documents") / block).alias("blocks"))
    columns = "row long, doc_id long, source string, size long, chance double, blocks long, part long"
    drawn = None
    while True:
        part = F.xxhash64("source", F.pmod(F.xxhash64(F.coalesce("doc_id", "size")), "blocks"))
        dealt = open_rows.withColumn("part", part).repartition("part")
        dealt = dealt.sortWithinPartitions("part", F.desc("size"), "doc_id").mapInArrow(_walk_blocks, columns).checkpoint()
        still = (F.col("chance") > 0) & (F.col("chance") < 1)
        done = dealt.where(~still).select("row", F.col("chance").alias("extra"))
        drawn = done if drawn is None else drawn.union(done)
        open_rows = dealt.where(still).withColumn("blocks", F.ceil(F.col("blocks") * 3 / block)).drop("part")
        if open_rows.isEmpty():
            break
    mixed = rows.join(drawn, "row", "left")
    copies = F.when(F.col("size") > 0, F.col("copies") + F.coalesce("extra", F.lit(0.0))).otherwise(0).cast("long")
    return mixed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
