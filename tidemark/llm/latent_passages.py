"""Latent semantic space of a corpus's passages, from a distributed randomised SVD.

A passage is a window of words, described by its word counts times their inverse passage
frequency. Words fall into a fixed number of features by their hash, so the model has the same
size for every corpus. Two passes over the texts fit it:

1. Passages that hold each word are counted.
2. With A the matrix of all passages, scaled to unit length, and R a random matrix of a few
   columns, every task adds up its share of A'AR. The sum gives the leading singular vectors of A.

Passages are projected on these vectors and each coordinate is divided by its singular value.
Otherwise the few directions that part languages or topics would decide every comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Words, split_words, text_chunks

STEP = 24  # words between passages; a passage has twice as many
FEATURES = 1 << 13
COUNTERS = 1 << 16  # words are counted more finely than they are described
DIMENSIONS = 64
SLICES = 32  # parts of the sum that are added up separately
PIECE = 1024  # passages handled at once
FREQUENT = 32  # occurrences in a piece that make a word's sum a matrix product


def _blocks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, number and first word of each run of STEP words."""
    n = -(-np.diff(words.first) // STEP)
    document = np.repeat(np.arange(len(n)), n)
    number = np.arange(len(document)) - np.repeat(np.cumsum(n) - n, n)
    return document, number, words.first[document] + number * STEP


@dataclass
class _Piece:
    """Consecutive passages. Each joins two runs of words, or has the last run of its document alone."""

    document: np.ndarray
    number: np.ndarray
    joined: np.ndarray  # whether the run after each passage's first belongs to it
    feature: np.ndarray  # of each word, a row for each run
    weight: np.ndarray  # zero where a run is shorter

    def project(self, table: np.ndarray) -> np.ndarray:
        """Sum of the table's rows over the weighted words of each passage."""
        rows = table.take(self.feature, axis=0)
        runs = np.matmul(self.weight[:, None, :], rows)[:, 0]
        passages = runs[: len(self.document)].copy()
        passages[: len(self.joined)] += runs[1:] * self.joined[:, None]
        return passages

    def spread(self, passages: np.ndarray, total: np.ndarray) -> None:
        """Add each passage's vector, weighted, to the features of its words."""
        runs = np.zeros((len(self.feature), passages.shape[1]), np.float32)
        runs[: len(passages)] = passages
        runs[1:] += passages[: len(self.joined)] * self.joined[:, None]
        held = self.weight.ravel() > 0
        feature, weight = self.feature.ravel()[held], self.weight.ravel()[held]
        run = np.repeat(np.arange(len(runs)), STEP)[held]
        frequent = np.flatnonzero(np.bincount(feature, minlength=FEATURES) >= FREQUENT)
        place = np.full(FEATURES, -1)
        place[frequent] = np.arange(len(frequent))
        often = place[feature] >= 0
        cell = place[feature[often]] * len(runs) + run[often]
        matrix = np.bincount(cell, weight[often], len(frequent) * len(runs)).astype(np.float32)
        total[frequent] += matrix.reshape(len(frequent), len(runs)) @ runs
        feature, weight, run = feature[~often], weight[~often], run[~often]
        order = np.argsort(feature, kind="stable")
        used, first, n = np.unique(feature[order], return_index=True, return_counts=True)
        for i in range(n.max(initial=0)):  # the i-th occurrence of every other word
            at = order[first[n > i] + i]
            total[used[n > i]] += runs[run[at]] * weight[at, None]


def _pieces(words: Words, weights: np.ndarray) -> Iterator[_Piece]:
    document, number, start = _blocks(words)
    end = np.append(start[1:], len(words.hashes))
    for low in range(0, len(document), PIECE):
        high = min(low + PIECE, len(document))
        stop = min(high + 1, len(document))
        at = start[low:stop, None] + np.arange(STEP)
        inside = at < end[low:stop, None]
        hashes = words.hashes[np.minimum(at, len(words.hashes) - 1)]
        weight = np.where(inside, weights[hashes % np.uint64(COUNTERS)], np.float32(0))
        joined = document[low + 1 : stop] == document[low : stop - 1]
        feature = (hashes % np.uint64(FEATURES)).astype(np.int64)
        yield _Piece(document[low:high], number[low:high], joined, feature, weight)


def passage_counts(texts: DataFrame) -> np.ndarray:
    """Number of runs of STEP words that hold a word of each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for low, high in text_chunks(batch.column(0)):
                words = split_words(batch.column(0).slice(low, high - low), lower=True)
                start = np.append(_blocks(words)[2], len(words.hashes))
                run = np.repeat(np.arange(len(start) - 1), np.diff(start))
                key = np.sort(run * COUNTERS + (words.hashes % np.uint64(COUNTERS)).astype(np.int64))
                totals += np.bincount(key[np.diff(key, prepend=-1) > 0] % COUNTERS, minlength=COUNTERS)
        held = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(held), pa.array(totals[held])], ["counter", "n"])

    table = texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(COUNTERS, np.int64)
    found[table["counter"].to_numpy()] = table["n"].to_numpy()
    return found


@dataclass
class LatentSpace:
    """Weights of words and the latent coordinates of each feature."""

    weights: np.ndarray
    basis: np.ndarray

    def passages(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Document, number and unit vector of every passage, a piece at a time."""
        for piece in _pieces(words, self.weights):
            vectors = piece.project(self.basis)
            yield piece.document, piece.number, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-20)

    def middles(self, words: Words) -> np.ndarray:
        """Unit vector of the passage in the middle of each text; zero for a text without words."""
        middle = np.maximum(np.diff(words.first) - STEP, 0) // (2 * STEP)
        out = np.zeros((len(middle), self.basis.shape[1]), np.float32)
        for document, number, vectors in self.passages(words):
            at = number == middle[document]
            out[document[at]] = vectors[at]
        return out

    def near(self, words: Words, queries: np.ndarray, least: float) -> np.ndarray:
        """Document, query and passage number of all passages with at least this cosine to a query."""
        found = [np.zeros((0, 3), np.int64)]
        for document, number, vectors in self.passages(words):
            passage, query = np.nonzero(vectors @ queries.T >= least)
            found.append(np.stack([document[passage], query, number[passage]], 1))
        return np.concatenate(found)


def fit_latent_space(texts: DataFrame, counts: np.ndarray) -> LatentSpace:
    """The latent space of all passages of `texts`, with `counts` from `passage_counts`."""
    weights = np.log1p(counts.sum() / STEP / np.maximum(counts, 1)).astype(np.float32)
    rng = np.random.default_rng(11)
    random = (rng.standard_normal((FEATURES, DIMENSIONS)) / DIMENSIONS**0.5).astype(np.float32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, DIMENSIONS), np.float32)
        for batch in batches:
            for low, high in text_chunks(batch.column(0)):
                words = split_words(batch.column(0).slice(low, high - low), lower=True)
                for piece in _pieces(words, weights):
                    passages = piece.project(random)
                    # The random projection keeps lengths, so it also tells how long each passage is.
                    passages /= np.maximum(np.square(passages).sum(axis=1, keepdims=True), 1e-20)
                    piece.spread(passages, total)
        parts = [part.tobytes() for part in np.split(total, SLICES)]
        yield pa.record_batch([pa.array(range(SLICES)), pa.array(parts, pa.binary())], ["slice", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, part in zip(batch.column("slice").to_pylist(), batch.column("part"), strict=True):
                totals[key] = totals.get(key, 0) + np.frombuffer(part.as_buffer(), np.float32).astype(np.float64)
        parts = [total.tobytes() for total in totals.values()]
        yield pa.record_batch([pa.array(list(totals), pa.int64()), pa.array(parts, pa.binary())], ["slice", "part"])

    shape = "slice long, part binary"
    rows = texts.select("text").mapInArrow(multiply, shape).repartition(SLICES, "slice").mapInArrow(add, shape).collect()
    product = np.zeros((SLICES, FEATURES // SLICES * DIMENSIONS))
    for row in rows:  # SLICES rows of a fixed size
        product[row["slice"]] = np.frombuffer(row["part"])
    return LatentSpace(weights, _whitened(product.reshape(FEATURES, DIMENSIONS), random.astype(float)))


def _whitened(product: np.ndarray, random: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of A, each over its singular value, from A'AR and R."""
    inner = random.T @ product
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    held = values > max(values[-1], 0) * 1e-7
    if not held.any():
        return np.zeros((len(product), 1), np.float32)
    left, singular, _ = np.linalg.svd(product @ (vectors[:, held] / np.sqrt(values[held])), full_matrices=False)
    return (left / np.maximum(singular, singular[0] * 1e-6)).astype(np.float32)
