"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

Components are scaled to integers and all of the work on them is exact, so codes, errors and
codebooks are the same on every machine and however the rows are spread. The inner products
that the distances need are matrix products of floating-point numbers, which are fast: each
integer is split into two limbs of 16 bits, so that every product sums to less than 2**53 and
is exact, and the limbs' products are put together as 64-bit integers.

The codebooks are learned where the vectors are. A round brings back only the sums and counts
of each entry, whose number doesn't depend on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table, shared_root

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LIMB = 16  # bits
ROWS = 8192  # vectors that are compared at once


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`a @ b` of stacked matrices of integers within 32 bits, exact modulo 2**64, by products of float64."""
    out = np.int64(0)
    for shift_a, limb_a in ((0, a & 0xFFFF), (LIMB, a >> LIMB)):
        for shift_b, limb_b in ((0, b & 0xFFFF), (LIMB, b >> LIMB)):
            product = limb_a.astype(np.float64) @ limb_b.astype(np.float64)
            out = out + (product.astype(np.int64) << np.int64(shift_a + shift_b))
    return out


def nearest_entries(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per part and vector the first of the nearest entries, and its squared distance.

    `vectors` are integers (vector, component), `books` (part, entry, component).
    """
    parts = vectors.reshape(len(vectors), len(books), -1).transpose(1, 0, 2)
    far = (parts**2).sum(2)[:, :, None] + (books**2).sum(2)[:, None] - 2 * exact_products(parts, books.transpose(0, 2, 1))
    nearest = far.argmin(2)
    return nearest, np.take_along_axis(far, nearest[:, :, None], 2)[:, :, 0]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for low in range(0, len(batch), ROWS):
            some = batch.slice(low, ROWS)
            yield some, some.column("v").flatten().to_numpy().reshape(len(some), -1)


def _entry_sums(vectors: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many parts each entry is nearest to, and the sums of their components."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for _, v in _blocks(batches):
            nearest, _ = nearest_entries(v, books)
            for part in range(parts):
                counts[part] += np.bincount(nearest[part], minlength=entries)
                np.add.at(sums[part], nearest[part], v[:, part * width : (part + 1) * width])
        part, entry = np.nonzero(counts)
        rows = pa.array(list(sums[part, entry]), pa.list_(pa.int64()))
        yield pa.record_batch([pa.array(part * entries + entry), pa.array(counts[part, entry]), rows], ["entry", "n", "sums"])

    partial = vectors.select("v").mapInArrow(add, "entry long, n long, sums array<long>")
    wide = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"sum_{i}") for i in range(width)]
    counts, sums = np.zeros(parts * entries, object), np.zeros((parts * entries, width), object)
    for row in partial.groupBy("entry").agg(F.sum("n"), *wide).collect():
        counts[row[0]], sums[row[0]] = row[1], [int(x) for x in row[2:]]
    return counts.reshape(parts, entries), sums.reshape(books.shape)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for the integer vectors `v`, started from those of the smallest ids.

    Each round replaces every entry by the mean, rounded down, of the parts nearest to it; an
    entry that no part is nearest to stays.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).select("v").collect()
    books = np.array([r.v for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        counts, sums = _entry_sums(vectors, books)
        used = counts > 0
        books = books.copy()
        books[used] = (sums[used] // counts[used][:, None]).astype(np.int64)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """`vec_id`, `label`, `code`, two hex digits for each part, and `error`, the squared distance to what the code stands for."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, v in _blocks(batches):
            nearest, far = nearest_entries(v, books)
            codes = [row.tobytes().hex() for row in nearest.T.astype(np.uint8)]
            yield pa.record_batch([*some.select(["vec_id", "label"]), pa.array(codes), pa.array(far.sum(0))], ["vec_id", "label", "code", "error"])

    columns = vectors.select("vec_id", "label").schema.add("code", "string").add("error", "long")
    return vectors.select("vec_id", "label", "v").mapInArrow(assign, columns)


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """Codes of the rows of `vectors` (`vec_id`, `embedding`, `label`), as `encode` returns them, and the codebooks.

    Components are multiplied by `scale` and rounded down. Vectors that are null or empty, or
    hold nulls or values that aren't finite, have no row. Repeated rows have a row each and
    weigh as often. All vectors have one length, a multiple of `parts`; vectors of several lengths, or so large that
    an error might exceed a 64-bit integer, are refused. With fewer vectors than `entries` the codebooks are as
    short; without any there are no rows. Other columns are ignored.
    """
    shared_root(vectors.sparkSession)
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits for each part, so a codebook has 1 to 256 entries")
    exact = F.transform("embedding", lambda x: x.cast("double") * scale)
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", exact.alias("x")).where(F.coalesce(finite & (F.size("x") > 0), F.lit(False)))
    largest = F.array_max(F.transform("x", F.abs))
    sizes = rows.agg(F.min(F.size("x")), F.max(F.size("x")), F.max(largest)).first()
    if sizes[0] is None:
        return rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    if sizes[0] != sizes[1] or sizes[0] % parts:
        raise ValueError(f"vectors have {sizes[0]} to {sizes[1]} components; all need one length, a multiple of {parts}")
    if sizes[0] * (2 * sizes[2] + 2) ** 2 >= 2**63:
        raise ValueError(f"a component of {sizes[2] / scale:g} is too large for exact 64-bit errors at scale {scale}")
    whole = rows.select("vec_id", "label", F.transform("x", lambda x: F.floor(x)).alias("v")).checkpoint()
    books = learn_codebooks(whole, parts, entries, rounds)
    return encode(whole, books), books


def codebook_digest(books: np.ndarray) -> str:
    """Digest of all entries' components in order, as decimal numbers parted by commas."""
    return sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every sound embedding, with the error of its label and a digest of the codebooks."""
    coded, books = compress(read_table(spark, data_dir, "embeddings"))
    coded = coded.checkpoint()
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    coded = coded.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
