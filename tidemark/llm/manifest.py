"""Merkle manifest of a dataset: digests that prove a row's place in it.

Rows are leaves of one hash tree per group, in order, and the groups' roots are leaves of a
tree above them. The trees are stored by content: a record leads from a digest to the text of
its children's digests, which is the very text that the digest was taken of. Records are kept
in pages of several levels each, so a tree of billions of leaves is a few joins deep.

A proof is found from the root down: a leaf's rank, written in digits to the base of the
fan-out, says which child to follow, and the children not followed are collected on the way.
All leaves share the way down to their page. The collected segments, reversed, lead from the
leaf to the root, so anyone who holds a row, its segments and the root can check the row.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.positions import ordered_positions
from tidemark.session import read_table, shared_root

FANOUT = 2
PAGE_LEVELS = 9  # levels of a page: up to FANOUT**PAGE_LEVELS leaves
DIGEST = 64  # characters

_STEPS = "array<struct<before: string, after: string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values: `-` for a null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _raise_pages(fanout: int, levels: int):
    """Per page: its digest and its records. A tree's only page ends at the root, others at their full height."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops, records = [], []
            for row, last in zip(batch.column("digests"), batch.column("last").to_pylist(), strict=True):
                nodes, children, height = row.as_py(), {}, 0
                while len(nodes) > 1 or (last and height < levels):
                    texts = ["".join(nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
                    nodes = [digest(t) for t in texts]
                    children.update(zip(nodes, texts, strict=True))
                    height += 1
                tops.append(nodes[0])
                records.append(list(children.items()))
            yield pa.record_batch(
                [*batch.select(["tree", "page", "last"]), pa.array(tops, pa.string())]
                + [pa.array(records, pa.map_(pa.string(), pa.string()))],
                ["tree", "page", "last", "digest", "children"],
            )

    return grow


def grow_trees(leaves: DataFrame, fanout: int = FANOUT, levels: int = PAGE_LEVELS) -> DataFrame:
    """Pages of the trees over `leaves` (`tree` string, `rank` long from 0, `digest`), from the leaves up.

    A page has `tree`, `height` in pages, `page`, its `digest`, `children` by digest, and `last`,
    the number of the last page beside it; the page where that is 0 holds the tree's root.
    """
    shared_root(leaves.sparkSession)
    rows, pages, height = leaves, None, 0
    while True:
        page = F.floor(F.col("rank") / F.lit(fanout**levels)).alias("page")
        members = F.sort_array(F.collect_list(F.struct("rank", "digest")))
        grouped = rows.groupBy("tree", page).agg(F.transform(members, lambda m: m["digest"]).alias("digests"))
        grouped = grouped.join(rows.groupBy("tree").agg(F.floor(F.max("rank") / fanout**levels).alias("last")), "tree")
        columns = "tree string, page long, last long, digest string, children map<string, string>"
        grown = grouped.mapInArrow(_raise_pages(fanout, levels), columns).withColumn("height", F.lit(height)).checkpoint()
        pages = grown if pages is None else pages.union(grown)
        rows = grown.where("last > 0").select("tree", F.col("page").alias("rank"), "digest")
        if rows.isEmpty():
            return pages
        height += 1


def _walk(children: dict[str, str], top: str) -> list[tuple[str, list[tuple[str, str]]]]:
    """Every leaf below `top` with the siblings met on the way, as text before and after the child followed."""
    found = [(top, [])]
    while found and found[0][0] in children:
        below = []
        for node, steps in found:
            text = children[node]
            for at in range(0, len(text), DIGEST):
                below.append((text[at : at + DIGEST], [*steps, (text[:at], text[at + DIGEST :])]))
        found = below
    return found


def _descend(size: int):
    """From pages with the `steps` that led there, to those of all their leaves, with rank."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                leaves = _walk(dict(row["children"]), row["digest"])
                before = [(s["before"], s["after"]) for s in row["steps"]]
                steps = [[{"before": a, "after": b} for a, b in before + more] for _, more in leaves]
                yield pa.record_batch(
                    [
                        pa.array([row["tree"]] * len(leaves), pa.string()),
                        pa.array(range(row["page"] * size, row["page"] * size + len(leaves)), pa.int64()),
                        pa.array([leaf for leaf, _ in leaves]),
                        pa.array(steps, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))),
                    ],
                    ["tree", "rank", "digest", "steps"],
                )

    return walk


def ways_to_pages(pages: DataFrame, starts: DataFrame, size: int) -> DataFrame:
    """The lowest pages (`tree`, `page`, `digest`) with the `steps` from the root, for roots with theirs in `starts`."""
    top = pages.agg(F.max("height")).first()[0] or 0
    roots = pages.where("last = 0").select("tree", "height", "page", "digest").join(starts, ["tree", "digest"])
    ways = roots.where(F.col("height") == top)
    for height in range(top, 0, -1):
        met = ways.join(pages.where(F.col("height") == height).select("tree", "page", "digest", "children"), ["tree", "page", "digest"])
        below = met.select("tree", "page", "digest", "children", "steps").mapInArrow(
            _descend(size), f"tree string, rank long, digest string, steps {_STEPS}"
        )
        below = below.withColumnRenamed("rank", "page").checkpoint()
        ways = below.unionByName(roots.where(F.col("height") == height - 1).select("tree", "page", "digest", "steps"))
    return ways.select("tree", "page", "digest", "steps")


def _follow(children: dict[str, str], top: str, height: int, place: int, fanout: int) -> tuple[str, list[tuple[str, str]]]:
    """The leaf at `place` below `top` by the digits of `place`, with the children not followed on the way."""
    node, steps = top, []
    for level in range(height - 1, -1, -1):
        text, at = children[node], place // fanout**level % fanout * DIGEST
        steps.append((text[:at], text[at + DIGEST :]))
        node = text[at : at + DIGEST]
    return node, steps


def _check_members(fanout: int):
    """Per requested row: its leaf in the tree, the digest of its proof, and the root that its shown leaf folds to."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                children, node, height = dict(row["children"]), row["digest"], 0
                while node in children:
                    node, height = children[node][:DIGEST], height + 1
                above = [(s["before"], s["after"]) for s in reversed(row["steps"])]
                out = []
                for asked in row["asked"]:
                    leaf, steps = _follow(children, row["digest"], height, asked["place"], fanout)
                    way = steps[::-1] + above
                    folded = asked["shown"]
                    for before, after in way:
                        folded = digest(before + folded + after)
                    proof = digest("".join(before + after for before, after in way))
                    out.append((asked["id"], leaf, row["subroot"], proof, folded))
                yield pa.record_batch(
                    [pa.array(x, t) for x, t in zip(zip(*out, strict=True), [pa.int64()] + [pa.string()] * 4, strict=True)],
                    ["id", "leaf", "subroot", "proof", "folded_root"],
                )

    return check


def prove_rows(rows: DataFrame, fanout: int = FANOUT, levels: int = PAGE_LEVELS) -> DataFrame:
    """`id`, `leaf`, `subroot`, `root`, `proof`, `folded_root` and `verified` of every row.

    `rows` has `group` (string), `id` (long), `leaf`, the row's digest when the manifest was
    made, and `shown`, its digest now. Leaves stand in order of `id`, then `leaf`; groups in
    order of their UTF-8 bytes; nulls come first in both. `proof` is the digest of all the siblings, from
    the leaf up; `verified` tells whether the shown leaf still folds to the root. Repeated rows
    are leaves of their own. No rows give no rows. Other columns are ignored.
    """
    size = fanout**levels
    # A prefix keeps the null group apart, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("")).alias("tree")
    rows = rows.select(tree, F.col("id").cast("long").alias("id"), "leaf", "shown")
    ranked = ordered_positions(rows, ["tree"], [F.col("id"), F.col("leaf"), F.col("shown")], "rank", base=0).checkpoint()
    pages = grow_trees(ranked.select("tree", "rank", F.col("leaf").alias("digest")), fanout, levels)
    subroots = pages.where("last = 0").select(F.col("tree").alias("name"), "digest", F.lit("").alias("tree"))
    subroots = ordered_positions(subroots, ["tree"], [F.col("name")], "rank", base=0).checkpoint()

    # The tree above the groups, and the way from its root to each of theirs.
    above = grow_trees(subroots.select("tree", "rank", "digest"), fanout, levels)
    root = above.where("last = 0").select("tree", F.col("digest").alias("root"))
    starts = root.select("tree", F.col("root").alias("digest"), F.array().cast(_STEPS).alias("steps"))
    ways = ways_to_pages(above, starts, size)
    lowest = above.where("height = 0").select("tree", "page", "digest", "children")
    ways = ways.join(lowest, ["tree", "page", "digest"]).select("tree", "page", "digest", "children", "steps")
    ways = ways.mapInArrow(_descend(size), f"tree string, rank long, digest string, steps {_STEPS}")
    starts = ways.select("rank", "digest", "steps").join(subroots.select("rank", "name"), "rank")
    starts = starts.select(F.col("name").alias("tree"), "digest", "steps").checkpoint()

    asked = F.struct((F.col("rank") % size).cast("int").alias("place"), "id", "shown")
    asked = ranked.groupBy("tree", F.floor(F.col("rank") / size).alias("page")).agg(F.collect_list(asked).alias("asked"))
    lowest = pages.where("height = 0").select("tree", "page", "digest", "children")
    met = ways_to_pages(pages, starts, size).join(lowest, ["tree", "page", "digest"]).join(asked, ["tree", "page"])
    met = met.join(subroots.select(F.col("name").alias("tree"), F.col("digest").alias("subroot")), "tree")
    met = met.select("digest", "children", "steps", "asked", "subroot")
    checked = met.mapInArrow(_check_members(fanout), "id long, leaf string, subroot string, proof string, folded_root string")
    checked = checked.withColumn("root", root.select("root").scalar())
    return checked.select("id", "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof in the manifest of the corpus, one tree per language, checked after tampering.

    Of every seventh document, by the checksum of its id, the character count is shown one too
    high, which the manifest has to notice.
    """
    documents = read_table(spark, data_dir, "documents")

    def leaf(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    shown = F.when(tampered, leaf(F.col("n_chars") + 1)).otherwise(leaf(F.col("n_chars")))
    rows = documents.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("id"), leaf(F.col("n_chars")).alias("leaf"), shown.alias("shown")
    )
    proofs = prove_rows(rows)
    return proofs.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", "verified"
    )
