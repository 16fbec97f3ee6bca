"""Language of texts by a bidirectional gated recurrent network over their bytes.

A text is read in spans of some tens of bytes, forwards and backwards. At every position the
two states together label the byte with a probability for each language, and the mean over all
positions of the whole text is the text's. The network is small, as four languages need little
and every byte of the corpus passes through it; it is trained here by backpropagation through
time, on spans of a bounded sample of documents of each language.

Arrays have the state first and the spans last, so that all spans take a step together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import text_chunks
from tidemark.session import read_table

SPAN = 64  # bytes
HIDDEN = 8  # numbers of a direction's state
PAD = 256  # stands for the place after a text's last byte
SPANS = 2048  # that take a step together
SAMPLE = 1000  # documents of a language that the network is trained on, about
PIECES = 8  # spans of each of them, at most
STEPS = 500
UNKNOWN = "und"

Network = dict[str, np.ndarray]


def spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in rows of `SPAN`, the last row of a text padded, and each text's first row."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    sizes = np.diff(offsets)
    first = np.concatenate([[0], np.cumsum(-(-sizes // SPAN))])
    out = np.full(first[-1] * SPAN, PAD, np.int16)
    out[np.arange(len(data)) + np.repeat(first[:-1] * SPAN - (offsets[:-1] - offsets[0]), sizes)] = data
    return out.reshape(-1, SPAN), first


def _read(net: Network, way: str, symbols: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (position, state, span) after each position of `symbols` (position, span), in reading order.

    `keep` receives what backpropagation needs.
    """
    enter, turn = net[f"{way}_enter"], net[f"{way}_turn"]
    h = np.zeros((HIDDEN, symbols.shape[1]), np.float32)
    states = np.empty((len(symbols), *h.shape), np.float32)
    for t, some in enumerate(symbols):
        inner = enter.take(some, 1)
        turned = turn @ h
        gates = inner[: 2 * HIDDEN]
        gates += turned[: 2 * HIDDEN]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5  # the logistic function of twice the input
        update, reset = gates[:HIDDEN], gates[HIDDEN:]
        new = inner[2 * HIDDEN :]
        new += reset * turned[2 * HIDDEN :]
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((h, update, reset, turned[2 * HIDDEN :], new))
        h = np.add(h, update * (new - h), out=states[t])
    return states


def _label(net: Network, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Probability of each language at every position: (position, language, span)."""
    odds = net["label"][:, :HIDDEN] @ forward
    odds += net["label"][:, HIDDEN:] @ backward
    odds += net["bias"][:, None]
    odds -= odds.max(1, keepdims=True)
    np.exp(odds, out=odds)
    odds /= odds.sum(1, keepdims=True)
    return odds


def pooled(net: Network, texts: pa.Array) -> np.ndarray:
    """Probability of each language (text, language): the mean over all positions, zeros without any."""
    rows, first = spans(texts)
    sums = np.zeros((len(rows), len(net["bias"])))
    for low in range(0, len(rows), SPANS):
        symbols = np.ascontiguousarray(rows[low : low + SPANS].T)
        forward, backward = _read(net, "forward", symbols), _read(net, "backward", symbols[::-1])[::-1]
        odds = _label(net, forward, backward)
        if (symbols[-1] == PAD).any():
            odds *= (symbols != PAD)[:, None]
        sums[low : low + SPANS] = odds.sum(0).T
    total = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums, 0)])
    total = total[first[1:]] - total[first[:-1]]
    return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def _back(net: Network, way: str, symbols: np.ndarray, keep: list, d_states: np.ndarray, slopes: Network) -> None:
    """Backpropagation through time of one direction."""
    turn = net[f"{way}_turn"]
    d_turn, d_enter = np.zeros_like(turn), np.empty((len(symbols), 3 * HIDDEN, symbols.shape[1]), np.float32)
    d_h = np.zeros(d_states.shape[1:], np.float32)
    for t in range(len(symbols) - 1, -1, -1):
        h, update, reset, turned, new = keep[t]
        d_h = d_h + d_states[t]
        d_new = d_h * update * (1 - new**2)
        d_update = d_h * (new - h) * 2 * update * (1 - update)
        d_reset = d_new * turned * 2 * reset * (1 - reset)
        d_enter[t] = np.concatenate([d_update, d_reset, d_new])
        d_turned = np.concatenate([d_update, d_reset, d_new * reset])
        d_turn += d_turned @ h.T
        d_h = d_h * (1 - update) + turn.T @ d_turned
    flat = d_enter.transpose(1, 0, 2).reshape(3 * HIDDEN, -1)
    slopes[f"{way}_enter"] = np.stack([np.bincount(symbols.ravel(), row, PAD + 1) for row in flat]).astype(np.float32)
    slopes[f"{way}_turn"] = d_turn


def slopes_and_loss(net: Network, rows: np.ndarray, languages: np.ndarray) -> tuple[Network, float]:
    """Gradient and value of the mean cross-entropy over all positions of `rows` (span, position)."""
    symbols = np.ascontiguousarray(rows.T)
    kept: dict[str, list] = {"forward": [], "backward": []}
    forward = _read(net, "forward", symbols, kept["forward"])
    backward = _read(net, "backward", symbols[::-1], kept["backward"])[::-1]
    odds = _label(net, forward, backward)
    real = symbols != PAD
    count = max(1, real.sum())
    right = odds[:, languages, np.arange(len(languages))]
    loss = float(-(np.log(right + 1e-9) * real).sum() / count)
    odds[:, languages, np.arange(len(languages))] -= 1
    odds *= real[:, None] / np.float32(count)
    slopes = {"bias": odds.sum((0, 2))}
    slopes["label"] = np.concatenate([(odds @ s.transpose(0, 2, 1)).sum(0) for s in (forward, backward)], 1)
    _back(net, "forward", symbols, kept["forward"], net["label"][:, :HIDDEN].T @ odds, slopes)
    _back(net, "backward", symbols[::-1], kept["backward"], (net["label"][:, HIDDEN:].T @ odds)[::-1], slopes)
    return slopes, loss


def new_network(languages: int, seed: int = 1) -> Network:
    rng = np.random.default_rng(seed)
    shapes = {"label": (languages, 2 * HIDDEN), "bias": (languages,)}
    for way in ("forward", "backward"):
        shapes |= {f"{way}_enter": (3 * HIDDEN, PAD + 1), f"{way}_turn": (3 * HIDDEN, HIDDEN)}
    return {k: (rng.normal(0, 0.3, shape)).astype(np.float32) for k, shape in shapes.items()}


def fit(rows: np.ndarray, languages: np.ndarray, count: int, steps: int = STEPS, seed: int = 1) -> Network:
    """Train on `rows` (span, position) whose `languages` are numbers below `count`, each language as often as the others."""
    rng = np.random.default_rng(seed)
    net = new_network(count, seed)
    one, two = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    of = [np.flatnonzero(languages == i) for i in range(count)]
    for step in range(1, steps + 1):
        some = np.concatenate([rng.choice(own, max(1, 256 // count)) for own in of])
        slopes, _ = slopes_and_loss(net, rows[some], languages[some])
        size = np.sqrt(sum(float((s**2).sum()) for s in slopes.values()))
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for k, slope in slopes.items():
            slope = slope / max(1.0, size)
            one[k] += 0.1 * (slope - one[k])
            two[k] += 0.01 * (slope**2 - two[k])
            net[k] -= (rate * (one[k] / (1 - 0.9**step)) / (np.sqrt(two[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return net


def train(documents: DataFrame, sample: int = SAMPLE, steps: int = STEPS) -> tuple[Network, list[str]]:
    """Learn the languages of `documents` (`doc_id`, `text`, `lang`): the network and the languages' names.

    Of each language about `sample` documents are used, chosen by a hash of their id, and at most
    `PIECES` spans of each, spread evenly over the text. Rows without language or text are left
    out, and an id counts once. Without any row there is no language to predict.
    """
    known = documents.where("lang is not null and length(text) > 0")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return new_network(0), []
    shares = F.create_map(*(F.lit(x) for name, count in counts.items() for x in (name, sample / count)))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_chunks(batch.column("text")):
                rows, first = spans(batch.column("text").slice(low, high - low))
                some = [np.unique(np.linspace(a, b - 1, PIECES).astype(int)) for a, b in zip(first, first[1:], strict=False)]
                pieces = pa.array([rows[s].tobytes() for s in some])
                yield pa.record_batch([*batch.select(["doc_id", "lang"]).slice(low, high - low), pieces], ["doc_id", "lang", "rows"])

    chosen = known.where(place < shares[F.col("lang")]).select("doc_id", "lang", "text")
    cuts = chosen.mapInArrow(cut, chosen.select("doc_id", "lang").schema.add("rows", "binary"))
    # Ordered by id, so that training doesn't depend on how the rows are spread.
    table = cuts.groupBy("doc_id").agg(F.min(F.struct("lang", "rows")).alias("one")).select("doc_id", "one.*").toArrow().sort_by("doc_id")
    names = sorted(set(table["lang"].to_pylist()))
    if not names:
        return new_network(0), names
    rows = [np.frombuffer(r.as_buffer(), np.int16).reshape(-1, SPAN) for r in table["rows"]]
    languages = np.repeat([names.index(x) for x in table["lang"].to_pylist()], [len(r) for r in rows])
    return fit(np.concatenate(rows), languages, len(names), steps), names


def identify(documents: DataFrame, net: Network, names: list[str]) -> DataFrame:
    """`documents` with `lang_pred` and its `score`, the probability pooled over the whole `text`.

    A text that is null or has no letter is `und` with a score of 0, as is every text where no
    language was learned. Each of repeated rows has its result. Columns `lang_pred` and `score` are replaced.
    """
    documents = documents.drop("lang_pred", "score").withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_chunks(batch.column("text")):
                some = batch.slice(low, high - low)
                letters = some.column("_letters").to_numpy(zero_copy_only=False) & bool(names)
                best, scores = np.full(len(some), UNKNOWN, object), np.zeros(len(some))
                if letters.any():
                    odds = pooled(net, some.column("text").filter(pa.array(letters)))
                    best[letters], scores[letters] = np.array(names, object)[odds.argmax(1)], odds.max(1)
                some = some.drop_columns(["_letters"])
                yield some.append_column("lang_pred", pa.array(best, pa.string())).append_column("score", pa.array(scores))

    kept = documents.drop("_letters").schema.add("lang_pred", "string").add("score", "double")
    return documents.mapInArrow(predict, kept)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out of training, as a fifth of them are."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    net, names = train(documents.where(~held_out))
    return identify(documents.select("doc_id", "text"), net, names).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
