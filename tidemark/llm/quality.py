"""Document quality by attention over passages.

A document is a bag of passages and only the bag has a label. Every passage is encoded from
its characters and the share of words that repeat the one before; gated attention learns which passages tell a good document from a bad one,
and the score is read from the attention-weighted mean. Features and scores are computed
where the documents are; only the passages of a bounded sample of labelled documents reach
the driver, which fits the model's few thousand numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import split_words, text_chunks
from tidemark.session import read_table

PASSAGE_BYTES = 1024
FEATURES = 257  # bytes, and repeated words
HIDDEN = 24
SAMPLE = 4000  # labelled documents that the model is fitted on, at most
THRESHOLD = 0.7

Model = dict[str, np.ndarray]


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a string column, and the first passage of each text (one at least)."""
    words = split_words(texts)
    sizes = np.diff(words.offsets)
    first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-sizes // PASSAGE_BYTES)))])

    def passage_of(document: np.ndarray, at: np.ndarray) -> np.ndarray:
        return first[document] + (at - words.offsets[document]) // PASSAGE_BYTES

    passage = passage_of(np.repeat(np.arange(len(sizes)), sizes), np.arange(len(words.data)))
    counts = np.bincount(passage * 256 + words.data, minlength=first[-1] * 256).reshape(-1, 256)
    shares = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    passage = passage_of(np.repeat(np.arange(len(sizes)), np.diff(words.first)), words.start)
    again = np.append(False, words.hashes[1:] == words.hashes[:-1])[: len(passage)]
    repeated = np.bincount(passage, again, first[-1]) / np.maximum(np.bincount(passage, minlength=first[-1]), 1)
    return np.column_stack([shares, repeated]).astype(np.float32), first


def _forward(m: Model, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    hidden = np.tanh(x @ m["encode"])
    tanh, gate = np.tanh(hidden @ m["value"]), 1 / (1 + np.exp(-hidden @ m["gate"]))
    weight = np.exp(tanh * gate @ m["attend"])  # bounded: both factors lie within -1 and 1
    bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
    weight /= np.add.reduceat(weight, first[:-1])[bag]
    mean = np.add.reduceat(weight[:, None] * hidden, first[:-1])
    return hidden, tanh, gate, weight, bag, mean, 1 / (1 + np.exp(-(mean @ m["score"] + m["bias"])))


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, seed: int = 1) -> Model:
    """Gradient descent on the cross-entropy of the bags' labels."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "value": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,)}
    m = {k: rng.normal(0, shape[0] ** -0.5, shape) for k, shape in (shapes | {"score": (HIDDEN,)}).items()}
    m |= {"encode": m["encode"] * 8, "bias": np.zeros(1)}
    one, two = ({k: np.zeros_like(v) for k, v in m.items()} for _ in range(2))
    step = 0
    for _ in range(epochs if len(bags) else 0):
        order = rng.permutation(len(bags))
        for some in np.array_split(order, max(1, len(bags) // 128)):
            x = np.concatenate([bags[i] for i in some])
            first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in some])])
            hidden, tanh, gate, weight, bag, mean, score = _forward(m, x, first)
            error = (score - labels[some]) / len(some)
            d_mean = (error[:, None] * m["score"])[bag]
            d_weight = (d_mean * hidden).sum(1)
            d_logit = weight * (d_weight - np.add.reduceat(weight * d_weight, first[:-1])[bag])
            d_both = d_logit[:, None] * m["attend"]
            d_tanh, d_gate = d_both * gate * (1 - tanh**2), d_both * tanh * gate * (1 - gate)
            d_hidden = weight[:, None] * d_mean + d_tanh @ m["value"].T + d_gate @ m["gate"].T
            slopes = {
                "encode": x.T @ (d_hidden * (1 - hidden**2)),
                "value": hidden.T @ d_tanh,
                "gate": hidden.T @ d_gate,
                "attend": (tanh * gate).T @ d_logit,
                "score": mean.T @ error,
                "bias": error.sum(keepdims=True),
            }
            step += 1
            for k, slope in slopes.items():
                one[k] += 0.1 * (slope - one[k])
                two[k] += 0.001 * (slope**2 - two[k])
                m[k] -= 0.01 * (one[k] / (1 - 0.9**step)) / (np.sqrt(two[k] / (1 - 0.999**step)) + 1e-8)
    return m


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most `sample` labelled documents, chosen by a hash of `doc_id`.

    `labels` has `doc_id` and `label` (0 or 1); rows with nulls are left out. Without any
    labelled document every score is 0.5 or near it.
    """
    chosen = labels.where("doc_id is not null and label is not null").select("doc_id", "label")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_chunks(batch.column("text")):
                x, first = passages(batch.column("text").slice(low, high - low))
                bags = [x[a:b].astype(np.float32).tobytes() for a, b in zip(first, first[1:], strict=False)]
                yield pa.record_batch([*batch.select(["doc_id", "label"]).slice(low, high - low), pa.array(bags)], ["doc_id", "label", "bag"])

    # At most `sample` short rows, so sending them to every executor is safe.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    kinds = rows.select("doc_id", "label").schema.add("bag", "binary")
    table = rows.mapInArrow(encode, kinds).toArrow().sort_by("doc_id")
    bags = [np.frombuffer(b.as_buffer(), np.float32).reshape(-1, FEATURES) for b in table["bag"]]
    return fit(bags, table["label"].to_numpy().astype(float))


def score_quality(documents: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """`documents` with `score`, 0 to 1, of every whole text; null and empty texts score as one blank passage.

    Repeated rows are scored each; an existing column `score` is replaced.
    """
    documents = documents.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_chunks(batch.column(text_col)):
                some = batch.slice(low, high - low)
                yield some.append_column("score", pa.array(_forward(model, *passages(some.column(text_col)))[-1]))

    return documents.mapInArrow(score, documents.withColumn("score", F.lit(0.0)).schema)


def held_out(doc_id: str):
    """Rows kept from training: a quarter, by the checksum of the id's digits."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def trained_on_labels(spark: SparkSession, documents: DataFrame, data_dir: str) -> Model:
    """The model that learns `labels.quality` from the rows that aren't held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id"))
    return train(documents, labels.select("doc_id", F.col("quality").cast("double").alias("label")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, whether it was held out of training, and the decision."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(documents, trained_on_labels(spark, documents, data_dir))
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
