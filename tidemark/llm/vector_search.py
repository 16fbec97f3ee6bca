"""Nearest neighbours by a navigable small-world graph per shard.

Equal vectors are one point. Points are dealt into shards of bounded size, and each shard's
hierarchical graph is built in one task and stored as flat arrays: per layer the points and
a fixed number of neighbours each. Queries, in blocks, search every shard's graph; the
results are scored exactly on the original vectors and merged. Points are inserted and
queries searched many at a time, so the work is array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import sorted_groups
from tidemark.session import read_table, shared_root

SHARD = 10_000  # points
QUERIES = 500  # queries of a block
LINKS = 24  # neighbours of a point
BREADTH = 64  # candidates that an insertion keeps
SEARCH_BREADTH = 256  # and a query
LAYER = 16  # a layer has this many times the points of the one above


def _beam(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of all queries at once: the nearest points found and their squared distances."""
    n = len(queries)
    row = np.arange(n)
    seen = np.zeros((n, len(links) + 1), bool)
    seen[:, -1] = True  # stands for no neighbour
    found = np.full((n, breadth), -1)
    distance = np.full((n, breadth), np.inf, np.float32)
    opened = np.ones((n, breadth), bool)
    found[:, 0], opened[:, 0], seen[row, entry] = entry, False, True
    distance[:, 0] = ((points[entry] - queries) ** 2).sum(1)
    while True:
        nearest = np.where(opened, np.inf, distance).argmin(1)
        active = np.flatnonzero(~opened[row, nearest])
        if not len(active):
            return np.where(np.isinf(distance), -1, found), distance
        opened[active, nearest[active]] = True
        near = links[found[active, nearest[active]]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        far = ((points[near] - queries[active, None]) ** 2).sum(2)
        all_far = np.concatenate([distance[active], np.where(fresh, far, np.inf)], 1)
        keep = np.argpartition(all_far, breadth - 1, axis=1)[:, :breadth]
        kept = np.take_along_axis(all_far, keep, 1)
        distance[active] = kept
        found[active] = np.take_along_axis(np.concatenate([found[active], near], 1), keep, 1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], ~fresh], 1), keep, 1) | np.isinf(kept)


def _diverse(points: np.ndarray, near: np.ndarray, distance: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` of each row's candidates, nearest first, each nearer to the point than to those chosen before."""
    order = np.argsort(distance, axis=1)
    near, distance = np.take_along_axis(near, order, 1), np.take_along_axis(distance, order, 1)
    vectors = points[near]
    squares = (vectors**2).sum(2)
    between = squares[:, :, None] + squares[:, None] - 2 * vectors @ vectors.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        clear = (~chosen | (between[:, c] > distance[:, c, None])).all(1)
        chosen[:, c] = clear & (chosen.sum(1) < count) & np.isfinite(distance[:, c])
    # Places left are filled with the nearest of the others.
    rank = np.where(chosen, 0, 1) * near.shape[1] + np.arange(near.shape[1])
    rank = np.where(np.isfinite(distance), rank, 3 * near.shape[1])
    take = np.argsort(rank, axis=1)[:, :count]
    out = np.full((len(near), count), -1)
    out[:, : take.shape[1]] = np.where(np.take_along_axis(np.isfinite(distance), take, 1), np.take_along_axis(near, take, 1), -1)
    return out


def build_graph(points: np.ndarray) -> list[np.ndarray]:
    """Neighbours per layer, the top first. Layer l holds the first len(layer) points; -1 is no neighbour."""
    sizes = [len(points)]
    while sizes[-1] > LAYER * LINKS:
        sizes.append(sizes[-1] // LAYER)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1)
        done = 0
        while done < size:
            some = np.arange(done, min(size, max(2 * done, LINKS * 4), done + 1000))
            # Candidates: those the graph so far leads to, and the nearest inserted with them.
            own = points[some]
            squares = (own**2).sum(1)
            far = np.maximum(squares[:, None] + squares - 2 * own @ own.T, 0)
            np.fill_diagonal(far, np.inf)
            keep = np.argsort(far, axis=1)[:, :LINKS]
            near, distance = some[keep], np.take_along_axis(far, keep, 1)
            if done:
                entry = _descend(points, layers, own)
                entry[entry >= done] = 0  # not in this layer yet
                more, more_far = _beam(points, links[:done], own, entry, BREADTH)
                near, distance = np.concatenate([near, more], 1), np.concatenate([distance, more_far], 1)
            links[some, : LINKS // 2] = _diverse(points, near, distance, LINKS // 2)
            # Links go both ways; a point with too many keeps a diverse choice.
            source, target = np.repeat(some, LINKS), links[some].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            changed, first, counts = np.unique(target, return_index=True, return_counts=True)
            for a in range(0, len(changed), 500):
                ids, n = changed[a : a + 500], counts[a : a + 500]
                new = np.full((len(ids), n.max()), -1)
                column = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                new[np.repeat(np.arange(len(ids)), n), column] = source[first[a] : first[a] + n.sum()]
                new[(new[:, :, None] == links[ids][:, None]).any(2)] = -1
                both = np.concatenate([links[ids], new], 1)
                far = np.where(both >= 0, ((points[both] - points[ids, None]) ** 2).sum(2), np.inf)
                nearest = np.argsort(far, axis=1)[:, : 3 * LINKS]
                links[ids] = _diverse(points, np.take_along_axis(both, nearest, 1), np.take_along_axis(far, nearest, 1), LINKS)
            done = some[-1] + 1
        layers.append(links)
    return layers


def _descend(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    entry = np.zeros(len(queries), np.int64)
    for links in layers:
        found, distance = _beam(points, links, queries, entry, 4)
        entry = found[np.arange(len(queries)), distance.argmin(1)]
    return entry


def search_graph(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, breadth: int = SEARCH_BREADTH) -> np.ndarray:
    """The nearest points found for each query; -1 where there are fewer."""
    found = [
        _beam(points, layers[-1], some, _descend(points, layers[:-1], some), breadth)[0]
        for some in np.array_split(queries, max(1, len(queries) // 200))
    ]
    return np.concatenate(found)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, shard: int = SHARD) -> DataFrame:
    """`query_id`, `rank`, `vec_id`, `score`: each query's `k` nearest by Euclidean distance, ties to smaller ids.

    Both tables have `vec_id` and `embedding`; a query's own id is no candidate. Vectors that are
    null, empty or zero, or hold nulls or values that aren't finite, take no part, nor do rows with
    a null id. All vectors have one length. Repeated rows count once. Other columns are ignored.
    """
    shared_root(vectors.sparkSession)

    def sound(df: DataFrame) -> DataFrame:
        v = F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("v")
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = df.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), v)
        return rows.where(F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))).distinct()

    # Of equal vectors the k + 1 smallest ids can be among a query's nearest; Spark keeps so many before the shuffle.
    place = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    points = sound(vectors).withColumn("_place", place).where(F.col("_place") <= k + 1)
    points = points.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    shards = max(1, -(-points.count() // shard))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "shard"):
            exact = np.array(group["v"].combine_chunks().flatten()).reshape(len(group), -1)
            layers = build_graph((exact / np.abs(exact).max()).astype(np.float32))
            ids = group["ids"].to_pylist()
            yield pa.record_batch(
                [
                    pa.array([group["shard"][0].as_py()], pa.int64()),
                    pa.array([exact.tobytes()]),
                    pa.array([[layer.astype(np.int32).tobytes() for layer in layers]]),
                    pa.array([ids], pa.list_(pa.list_(pa.int64()))),
                ],
                ["shard", "points", "layers", "ids"],
            )

    dealt = points.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)))
    # In random order, since the upper layers take a shard's first points and should cover all of it.
    dealt = dealt.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit("order"), "v"), "v")
    columns = "shard long, points binary, layers array<binary>, ids array<array<long>>"
    graphs = dealt.mapInArrow(build, columns).checkpoint()

    asked = sound(queries)
    blocks = max(1, -(-asked.count() // QUERIES))
    asked = asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "v")).alias("queries")
    )
    every = F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))
    asked = asked.withColumn("shard", F.explode(every))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids = batch.column("ids")[i].as_py()
                exact = np.frombuffer(batch.column("points")[i].as_buffer()).reshape(len(ids), -1)
                layers = [np.frombuffer(b, np.int32).reshape(-1, LINKS) for b in batch.column("layers")[i].as_py()]
                some = batch.column("queries")[i].values
                query_ids = some.field("vec_id").to_pylist()
                sought = np.array(some.field("v").flatten()).reshape(len(query_ids), -1)
                # Brought to at most 1, so that squares of large values stay within 32 bits.
                size = max(np.abs(exact).max(), np.abs(sought).max())
                points, wanted = ((x / size).astype(np.float32) for x in (exact, sought))
                near = search_graph(points, layers, wanted, max(SEARCH_BREADTH, 2 * k))
                out = []
                for query, vector, found in zip(query_ids, sought, near, strict=True):
                    found = found[found >= 0]
                    scores = np.sqrt(((exact[found] - vector) ** 2).sum(1)).tolist()
                    best = sorted((s, v) for s, p in zip(scores, found, strict=True) for v in ids[p] if v != query)
                    out += [(query, v, s) for s, v in best[:k]]
                if out:
                    yield pa.record_batch([pa.array(x) for x in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    # Graphs are large though few, so they never go through the driver to be broadcast.
    found = graphs.hint("merge").join(asked, "shard").mapInArrow(search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))
    ranked = best.select("query_id", F.posexplode("best").alias("place", "near"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), F.col("near.score").alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
