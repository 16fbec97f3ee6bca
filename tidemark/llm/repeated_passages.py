"""Removal of passages that repeat across documents, with a sketch that spares unique text the shuffle.

A window is a run of consecutive words. A word is removed if a window covering it also
starts in a document with a smaller id.

1. Every window is counted in a count-min sketch by its anchor, the smallest hash among the
   half-length runs inside it: windows that are equal have equal anchors, and neighbouring
   windows mostly share one, which makes the sketch an order of magnitude smaller. Each
   partition counts its own cells; the cells are then summed. A sum never falls short of the
   number of documents that hold a window.
2. Only windows whose cells all count two or more are grouped exactly, by a 96-bit hash of
   their words. No repeated window is lost; a fuller sketch only lets more unique ones pass.

The sketch's size is a parameter, not a function of the data, so what the driver and the
executors hold of it (one bit a cell) is bounded.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import Words, mix, split_words, text_chunks
from tidemark.session import read_table

CELLS = 2**26  # a row of the sketch; four times the corpus's words over the window is ample
ROWS = 2


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` consecutive values."""
    have = 1
    while have * 2 <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    rest = width - have
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a window starts, and the anchor of each."""
    half = (window + 1) // 2
    _, inside = words.windows(window)
    starts = np.flatnonzero(inside)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    runs = words.windows(half)[0][: len(inside) - half + 1]
    return starts, sliding_min(runs, window - half + 1)[starts]


def _cells(anchors: np.ndarray, cells: int) -> list[np.ndarray]:
    return [(mix(anchors + np.uint64(r + 1)) & np.uint64(cells - 1)).astype(np.int64) + r * cells for r in range(ROWS)]


def repeated_cells(documents: DataFrame, window: int, cells: int = CELLS) -> np.ndarray:
    """The merged sketch as bits: which cells count two or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_chunks(batch.column(0)):
                words = split_words(batch.column(0).slice(low, high - low))
                starts, anchors = _windows(words, window)
                document = np.searchsorted(words.first, starts, side="right").astype(np.uint64)
                _, once = np.unique(mix(anchors ^ mix(document)), return_index=True)
                for found in _cells(anchors[once], cells):
                    found, n = np.unique(found, return_counts=True)
                    yield pa.record_batch([pa.array(found), pa.array(n)], ["cell", "n"])

    counts = documents.select("text").mapInArrow(count, "cell long, n long")
    repeated = counts.groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    bits = repeated.groupBy(F.shiftright("cell", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits")
    )
    table = bits.toArrow()
    out = np.zeros(cells * ROWS // 64, np.int64)
    out[table["at"].to_numpy()] = table["bits"].to_numpy()
    return out.view(np.uint64)


def repeated_windows(documents: DataFrame, window: int, cells: int = CELLS) -> DataFrame:
    """`doc_id`, `at`: word positions where a window starts that also starts in a document with a smaller id."""
    sketch = documents.sparkSession.sparkContext.broadcast(repeated_cells(documents, window, cells))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in batches:
            for low, high in text_chunks(batch.column("text")):
                words = split_words(batch.column("text").slice(low, high - low))
                starts, anchors = _windows(words, window)
                passed = np.ones(len(starts), bool)
                for cell in _cells(anchors, cells):
                    passed &= (bits[cell >> 6] >> (cell & 63).astype(np.uint64)) & np.uint64(1) == 1
                starts = starts[passed]
                document = np.searchsorted(words.first, starts, side="right") - 1
                one = words.windows(window)[0][starts]
                words.hashes = mix(words.hashes + np.uint64(1))
                two = words.windows(window)[0][starts]
                ids = batch.column("doc_id").slice(low, high - low).take(pa.array(document))
                at = (starts - words.first[document]).astype(np.int32)
                columns = [pa.array(one.view(np.int64)), pa.array((two >> np.uint64(32)).astype(np.uint32).view(np.int32)), ids, pa.array(at)]
                yield pa.record_batch(columns, ["one", "two", "doc_id", "at"])

    known = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    windows = known.mapInArrow(look_up, "one long, two int, doc_id long, at int")
    first = windows.groupBy("one", "two").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = first.where("first < last").drop("last")
    return windows.join(first, ["one", "two"]).where("doc_id > first").select("doc_id", "at")


def drop_repeated_passages(documents: DataFrame, window: int = 50, cells: int = CELLS) -> DataFrame:
    """`doc_id`, `text`, `n_words`, `n_removed`: the words left of each text, joined by one blank.

    All windows are judged on the input, not on what is left. Null and empty texts have no
    words and give an empty text; shorter texts than a window stay whole, as do rows with a
    null `doc_id`. Rows that repeat a `doc_id` should repeat its text; each is returned. Other
    columns are ignored.
    """
    starts = repeated_windows(documents, window, cells).groupBy("doc_id").agg(F.collect_set("at").alias("starts"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                some, texts, counts, removed = batch.slice(low, 500), [], [], []
                for text, at in zip(some.column("text"), some.column("starts"), strict=True):
                    words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                    counts.append(len(words))
                    if at.is_valid:
                        change = np.zeros(len(words) + 1, np.int64)
                        at = at.values.to_numpy()
                        np.add.at(change, at, 1)
                        np.add.at(change, at + window, -1)
                        words = list(itertools.compress(words, np.cumsum(change[:-1]) == 0))
                    removed.append(counts[-1] - len(words))
                    texts.append(b" ".join(words))
                kept = pa.array(texts, pa.binary()).cast(pa.string())
                yield pa.record_batch(
                    [some.column("doc_id"), kept, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(starts, "doc_id", "left")
    return texts.mapInArrow(keep, "doc_id long, text string, n_words long, n_removed long")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those removed as repeats of 50-word passages, and a digest of the rest."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
