"""Near-duplicate documents by a chosen-path set similarity join.

Two documents are linked if the Jaccard similarity of their sets of word shingles reaches a
threshold. Documents with equal sets are one set first. Then several independent trees split
the sets: a node's members branch by the value of a minwise token that the node's own path
selects, so two sets stay together with a probability equal to their similarity. Small nodes
are compared exhaustively. Every tree is another chance for a pair: with 12 trees a pair at
the threshold of 0.8 is missed with a probability of about 1e-8 where one split parts the
corpus, and each deeper split branches twice to hold that up.

A node that keeps most of its parent's members, or that one component mostly fills, holds near
copies of one another or pages of one template, which no token parts. It is dealt into blocks at random, anew in
each of the first trees, which soon joins copies into components. Then only sets that share one of their rarest
shingles can still be linked: a set has too few others for the threshold without them. That leaves pages apart
that have just their template in common. Around each component, the sets outside it are compared with all others
so found, block by block. So no task ever holds more than two blocks, and no pairs are
written, only links that join components.

Estimates from the signatures only choose what to compare; every link is confirmed on the
full shingle sets of the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.words import mix, sorted_groups, split_words, text_chunks
from tidemark.session import read_table, shared_root

TOKENS = 64  # minwise tokens of a signature
TREES = 12
FIRST_TREES = 3  # these join most copies, so that the others need only look at what is still apart
NODE_SIZE = 400  # members that are compared exhaustively
#: Estimated similarity below the threshold at which two sets aren't compared: seven standard deviations,
#: so that a pair at a threshold of 0.8 is passed over with a probability of about 1e-9.
MARGIN = 0.35
#: Shingles whose order by frequency every task knows, the most common ones: 6 MB. Of N shingles in all, no other
#: one is in more than N / RANKED sets.
RANKED = 500_000

_RNG = np.random.Generator(np.random.PCG64(11))
_FACTORS = _RNG.integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class ShingleSets:
    """Distinct shingles of consecutive documents, sorted within each: document d has first[d] to first[d + 1]."""

    hashes: np.ndarray
    first: np.ndarray


def shingle_sets(texts: pa.Array, size: int) -> ShingleSets:
    """Word shingles after lower-casing A-Z; a text of fewer words has its whole sequence as one."""
    words = split_words(texts, lower=True)
    counts = np.diff(words.first)
    hashes, inside = words.windows(size)
    for short in range(1, size):
        of_short = np.flatnonzero(counts == short)
        if len(of_short):
            whole, _ = words.windows(short)
            hashes[words.first[of_short]] = whole[words.first[of_short]]
            inside[words.first[of_short]] = True
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    hashes, first = hashes[inside], np.concatenate([[0], np.cumsum(per_text)])
    for low, high in zip(first, first[1:], strict=False):
        hashes[low:high].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][per_text > 0]] = True
    return ShingleSets(hashes[new], np.concatenate([[0], np.cumsum(new)])[first])


_SIGNED = pa.schema(
    [("doc_id", pa.int64()), ("n", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64())]
    + [("tokens", pa.list_(pa.int32())), ("sketch", pa.binary())]
)


def _signatures(size: int):
    """Per document: size and 128-bit identity of its set, its minwise tokens and their low bytes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_chunks(batch.column("text")):
                sets = shingle_sets(batch.column("text").slice(low, high - low), size)
                counts = np.diff(sets.first)
                full = counts > 0
                at = sets.first[:-1][full]
                tokens = np.zeros((len(counts), TOKENS), np.uint32)
                sums = np.zeros((2, len(counts)), np.uint64)
                if len(at):
                    for i, factor in enumerate(_FACTORS):
                        values = ((sets.hashes * factor) >> np.uint64(32)).astype(np.uint32)
                        tokens[full, i] = np.minimum.reduceat(values, at)
                    sums[0, full] = np.add.reduceat(sets.hashes, at)
                    sums[1, full] = np.add.reduceat(mix(sets.hashes + np.uint64(1)), at)
                offsets = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * TOKENS)
                sketches = tokens.astype(np.uint8).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array(counts)]
                    + [pa.array(s.view(np.int64)) for s in sums]
                    + [pa.ListArray.from_arrays(offsets, pa.array(tokens.view(np.int32).ravel()))]
                    + [pa.array([sketches[i : i + TOKENS] for i in range(0, len(sketches), TOKENS)], pa.binary())],
                    schema=_SIGNED,
                )

    return sign


def _token(path: str, salt: int):
    """The minwise token that a path selects."""
    return F.element_at("tokens", (F.pmod(F.xxhash64(path, F.lit(salt)), F.lit(TOKENS)) + 1).cast("int"))


def _tree_nodes(sets: DataFrame, first: int, trees: int) -> DataFrame:
    """`node`, `block`, `doc_id`, `component`, `tight` of the leaves that hold several components.

    `sets` has `doc_id`, `tokens` and the `component` known so far. Leaves of near copies
    (`tight`) have random blocks; others are one block.
    """
    total = sets.count()
    rows = sets.select("doc_id", "component", F.posexplode(F.slice("tokens", first + 1, trees)).alias("tree", "token"))
    rows = rows.select("doc_id", "component", F.xxhash64("tree", "token").alias("node"), F.lit(total).alias("above"))
    leaves = None
    while True:
        sizes = rows.groupBy("node", "component").count().groupBy("node")
        sizes = sizes.agg(F.sum("count").alias("members"), F.max("count").alias("largest"))
        rows = rows.join(sizes.where("largest < members"), "node").checkpoint()
        copies = (F.col("members") * 2 > F.col("above")) | (F.col("largest") * 2 > F.col("members"))
        tight = (F.col("members") > NODE_SIZE) & copies
        blocks = F.when(tight, F.ceil(F.col("members") / NODE_SIZE)).otherwise(1)
        block = F.pmod(F.xxhash64("doc_id", "node"), blocks).alias("block")
        done = rows.where((F.col("members") <= NODE_SIZE) | tight)
        done = done.select("node", block, "doc_id", "component", tight.alias("tight"))
        leaves = done if leaves is None else leaves.union(done)
        rows = rows.where((F.col("members") > NODE_SIZE) & ~tight)
        if rows.isEmpty():
            return leaves
        children = F.explode(F.array(*(F.xxhash64("node", F.lit(i), _token("node", i)) for i in range(2))))
        rows = rows.join(sets.select("doc_id", "tokens"), "doc_id")
        rows = rows.select("doc_id", "component", children.alias("node"), F.col("members").alias("above")).checkpoint()


def _clusters(similar: np.ndarray) -> list[np.ndarray]:
    """Connected groups of two or more under a symmetric boolean matrix."""
    left, out = np.ones(len(similar), bool), []
    for start in range(len(similar)):
        if left[start]:
            group = np.zeros(len(similar), bool)
            edge = np.array([start])
            while len(edge):
                group[edge] = True
                edge = np.flatnonzero(similar[edge].any(0) & ~group)
            left &= ~group
            if group.sum() > 1:
                out.append(np.flatnonzero(group))
    return out


def _candidates(members: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Groups worth comparing in full, from (`part`, `doc_id`): `group` and `doc_id`, each group once."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = []
        for part in sorted_groups(batches, "part"):
            ids = part["doc_id"].to_numpy()
            sketch = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint8).reshape(len(ids), TOKENS)
            similar = np.zeros((len(ids), len(ids)), bool)
            for i in range(len(ids)):
                similar[i] = (sketch == sketch[i]).mean(1) >= threshold - MARGIN
            lists += [np.unique(ids[group]) for group in _clusters(similar)]
            if len(lists) >= 1000:
                yield pa.record_batch({"members": pa.array(lists, pa.list_(pa.int64()))})
                lists = []
        yield pa.record_batch({"members": pa.array(lists, pa.list_(pa.int64()))})

    dealt = members.join(sketches, "doc_id").repartition("part").sortWithinPartitions("part")
    lists = dealt.select("part", "doc_id", "sketch").mapInArrow(compare, "members array<long>").distinct()
    return lists.select(F.xxhash64("members").alias("group"), F.explode("members").alias("doc_id"))


def _common(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all pairs, as products of 0/1 matrices of `columns` shingles each."""
    owner = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    owner, hashes = owner[order], hashes[order]
    column = np.cumsum(np.concatenate([[False], hashes[1:] != hashes[:-1]]))
    # A shingle of one set only is in no intersection.
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.concatenate([[False], column[1:] != column[:-1]])) if len(column) else column
    common = np.zeros((len(sets), len(sets)))
    for base in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        low, high = np.searchsorted(column, [base, base + columns])
        holds = np.zeros((len(sets), columns), np.float32)
        holds[owner[low:high], column[low:high] - base] = 1
        common += holds @ holds.T
    return common


def _confirmed(groups: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links `a`, `b` that join each group's components, confirmed on the full shingle sets."""
    percent = round(threshold * 100)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "group"):
            column = group["text"].combine_chunks()
            column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
            sets = []
            for low, high in text_chunks(column):
                part = shingle_sets(column.slice(low, high - low), size)
                sets += [part.hashes[a:b].copy() for a, b in zip(part.first, part.first[1:], strict=False)]
            common, counts = _common(sets), np.array([len(own) for own in sets])
            ids = group["doc_id"].to_numpy()
            for linked in _clusters(100 * common >= percent * (counts[:, None] + counts - common)):
                ends = [np.full(len(linked) - 1, ids[linked[0]]), ids[linked[1:]]]
                yield pa.record_batch([pa.array(x, pa.int64()) for x in ends], ["a", "b"])

    texts = texts.join(groups.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    dealt = groups.join(texts, "doc_id").repartition("group").sortWithinPartitions("group")
    return dealt.select("group", "doc_id", "text").mapInArrow(compare, "a long, b long")


def _rarest_shingles(members: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """`node`, `doc_id`, `component`: the rarest shingles of `members`, as far as several components may share them.

    With shingles in one order for all, two sets that reach the threshold share one among the first
    `n - ceil(threshold * n) + 1` of each. Those of one component come first and lead nowhere, then the
    rarest, so that few sets share them. Every task has the order of the most common ones at hand, so only
    a set's first shingles are ever dealt out.
    """
    percent = round(threshold * 100)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_chunks(batch.column("text")):
                sets = shingle_sets(batch.column("text").slice(low, high - low), size)
                first = pa.array(sets.first.astype(np.int32))
                columns = [batch.column(name).slice(low, high - low) for name in ("doc_id", "component")]
                columns.append(pa.ListArray.from_arrays(first, pa.array(sets.hashes.view(np.int64))))
                yield pa.record_batch(columns, ["doc_id", "component", "nodes"])

    texts = texts.join(members.select("doc_id", "component").distinct(), "doc_id").dropDuplicates(["doc_id"])
    sets = texts.select("doc_id", "component", "text")
    sets = sets.mapInArrow(shingle, "doc_id long, component long, nodes array<long>").checkpoint()
    common = sets.select("component", F.explode("nodes").alias("node")).groupBy("node")
    common = common.agg(F.count("*").alias("sets"), F.min("component").alias("low"), F.max("component").alias("high"))
    common = common.where("low < high").orderBy(F.desc("sets"), "node").limit(RANKED).select("node").toArrow()
    ranked = common.column("node").to_numpy()
    by_value = np.argsort(ranked)
    # The most common one has the highest rank; those without a rank have 0.
    ranks = sets.sparkSession.sparkContext.broadcast((ranked[by_value], (len(ranked) - by_value).astype(np.int32)))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, rank_of = ranks.value
        for batch in batches:
            nodes = batch.column("nodes")
            counts, hashes = nodes.value_lengths().to_numpy(), nodes.flatten().to_numpy()
            at = np.minimum(np.searchsorted(values, hashes), max(0, len(values) - 1))
            rank = np.where(values[at] == hashes, rank_of[at], 0) if len(values) else np.zeros(len(hashes), np.int32)
            owner = np.repeat(np.arange(len(counts)), counts)
            order = np.lexsort((hashes, rank, owner))
            place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
            places = counts - (percent * counts + 99) // 100 + 1
            # With fewer shingles than there are ranks, all that several components share have one.
            first = order[(place < places[owner]) & ((rank[order] > 0) | (len(values) == RANKED))]
            columns = [pa.array(hashes[first])] + [batch.column(c).take(pa.array(owner[first])) for c in ("doc_id", "component")]
            yield pa.record_batch(columns, ["node", "doc_id", "component"])

    return sets.mapInArrow(rarest, "node long, doc_id long, component long").checkpoint()


def _outsiders(nodes: DataFrame) -> DataFrame:
    """`part`, `doc_id`: for `nodes` (`node`, `doc_id`, `component`), each block with the members outside the main component.

    Nodes of one component lead nowhere. Nodes around the same component are one node here, so no pair meets twice.
    """
    main = nodes.groupBy("node", "component").count().groupBy("node")
    main = main.agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components"))
    members = nodes.join(main.where("components > 1"), "node").select("main", "doc_id", "component").distinct()
    blocks = members.groupBy("main").agg(F.ceil(F.count("*") / NODE_SIZE).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id", "main"), "blocks")
    members = members.join(blocks, "main").withColumn("block", block).checkpoint()
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    outside = members.where("component != main")
    meets = outside.select("main", every, F.col("block").alias("by"), "doc_id")
    part = F.xxhash64("main", "block", "by").alias("part")
    parts = outside.select("main", "blocks", F.col("block").alias("by")).distinct().select("main", every, "by")
    whole = parts.join(members, ["main", "block"]).select(part, "doc_id")
    return meets.select(part, "doc_id").union(whole).distinct()


@contextmanager
def _shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Inside, a shuffle's files go when its job ends, as what is needed later has been checkpointed by then."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def near_duplicates(documents: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` of every row of `documents` (`doc_id`, `text`).

    `size` is the number of words of a shingle. The component is the smallest `doc_id` that
    links lead to. Texts that are null or have no words have empty sets and are their own
    components. Rows that repeat a `doc_id` should repeat its text; each is returned. A null
    `doc_id` keeps its row and links nothing. Other columns are ignored.
    """
    with _shuffles_released(documents.sparkSession):
        return _grouped(documents, size, threshold)


def _grouped(documents: DataFrame, size: int, threshold: float) -> DataFrame:
    spark = documents.sparkSession
    shared_root(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    columns = "doc_id long, n long, set_a long, set_b long, tokens array<int>, sketch binary"
    signed = texts.mapInArrow(_signatures(size), columns).checkpoint()
    full = signed.where("n > 0 and doc_id is not null")
    # One document, the smallest, stands for all those with the same set.
    sets = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"))
    sets = sets.join(full.dropDuplicates(["doc_id"]).select("doc_id", "tokens", "sketch"), "doc_id").checkpoint()
    sketches = sets.select("doc_id", "sketch")

    part = F.xxhash64("node", "block").alias("part")
    leaves = _tree_nodes(sets.withColumn("component", F.col("doc_id")), 0, FIRST_TREES)
    compared = _candidates(leaves.select(part, "doc_id"), sketches, threshold).checkpoint()
    links = _confirmed(compared, texts, size, threshold).checkpoint()
    labels = connected_components(links).checkpoint()

    # The other trees follow only nodes that still hold several components.
    labelled = sets.drop("sketch").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id")).checkpoint()
    leaves = _tree_nodes(labelled, FIRST_TREES, TREES - FIRST_TREES)
    rare = _rarest_shingles(leaves.where("tight"), texts, size, threshold)
    parts = leaves.where("not tight").select(part, "doc_id").union(_outsiders(rare))
    groups = _candidates(parts, sketches, threshold).join(compared.select("group").distinct(), "group", "left_anti").checkpoint()
    mixed = groups.join(labelled.select("doc_id", "component"), "doc_id").groupBy("group")
    mixed = mixed.agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    more = _confirmed(groups.join(mixed.select("group"), "group"), texts, size, threshold).checkpoint()
    if not more.isEmpty():
        stars = labels.select(F.col("node").alias("a"), F.col("component").alias("b"))
        labels = connected_components(stars.union(more)).checkpoint()

    stands = sets.select("doc_id").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    by_set = full.select("doc_id", "set_a", "set_b").join(stands, "doc_id")
    by_set = by_set.select("set_a", "set_b", F.coalesce("component", "doc_id").alias("component_id")).distinct()
    rows = signed.select("doc_id", F.col("n").alias("n_shingles"), "set_a", "set_b")
    rows = rows.join(by_set, ["set_a", "set_b"], "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies on four-word shingles, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), size=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
