"""Benchmark items that leaked into documents, paraphrases included.

1. Passages of all documents are placed in a latent semantic space, from a distributed
   randomised SVD of their weighted word counts. Those near an item are candidates.
2. An item leaked if enough of its words stand in order in one window of a document. So many of
   its words may be missing there and no more; of any larger selection of its words, the window
   holds the rest at least. Each item is also looked up by such a selection, its rarest words,
   which ordinary text seldom brings together. So no leak is lost that the space places too far
   away, as it does with an item of a few words among many others.
3. A candidate is confirmed by the longest common subsequence of the item's words and the
   window. If that covers nearly all of the item, it leaked. If it covers only the larger part,
   as in a paraphrase, the item's answer must be there too.

The space is fitted once. Items are then handled in blocks of a fixed number, so the index that
goes to the executors is bounded however large the benchmark is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.latent_passages import COUNTERS, STEP, LatentSpace, fit_latent_space, passage_counts
from tidemark.llm.words import Words, split_words, text_chunks
from tidemark.session import read_table

BLOCK_ITEMS = 2000
NEAR = 0.45  # cosine to an item that makes a passage a candidate; it is searched with as many words around it as the item has
COPIED = 0.8  # share of an item's words, in order, that proves a copy
PARAPHRASED = 0.6  # share that needs the answer as well


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence, a bit for each word of `a`."""
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    ones = (1 << len(a)) - 1
    state = ones
    for word in b:
        if hit := state & places.get(word, 0):
            state = ((state + hit) | (state - hit)) & ones
    return len(a) - state.bit_count()


def answer_of(text: str) -> str:
    """An item's last sentence, which holds its answer where none is given."""
    return re.split(r"(?<=[.?!])\s+", text.strip())[-1]


def _places(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in a sorted vocabulary, or its length for those it lacks."""
    at = np.searchsorted(vocabulary, hashes)
    at[at == len(vocabulary)] = 0
    return np.where(vocabulary[at] == hashes, at, len(vocabulary))


class _Index:
    """The rarest words of each item, and how many of them any leak of the item holds."""

    def __init__(self, items: list[np.ndarray], counts: np.ndarray) -> None:
        vocabulary = np.unique(np.concatenate(items))
        self.sizes = np.array([len(words) for words in items])
        self.least = np.zeros(len(items), np.int64)
        pairs = []
        for item, words in enumerate(items):
            needed = next(n for n in range(1, len(words) + 1) if n / len(words) >= PARAPHRASED)
            self.least[item] = -(-needed // 3)
            places = np.searchsorted(vocabulary, words)
            rarest = places[np.argsort(counts[words % np.uint64(COUNTERS)], kind="stable")][: len(words) - needed + self.least[item]]
            pairs.append(np.unique(rarest) * len(items) + item)
        word, self.items = np.divmod(np.sort(np.concatenate(pairs)), len(items))
        used, first = np.unique(word, return_index=True)
        self.vocabulary = vocabulary[used]
        self.first = np.append(first, [len(word), len(word)])  # words the index lacks have no items

    def candidates(self, words: Words) -> np.ndarray:
        """Document, item and number of each window that holds enough of the item's rarest words."""
        place = _places(self.vocabulary, words.hashes)
        at = np.flatnonzero(place < len(self.vocabulary))
        first, n = self.first[place[at]], np.diff(self.first)[place[at]]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        key = np.sort(self.items[np.repeat(first, n) + within] * len(words.hashes) + np.repeat(at, n))
        item, at = np.divmod(key, max(len(words.hashes), 1))
        last = np.arange(len(key)) + self.least[item] - 1
        fits = np.flatnonzero(last < len(key))
        fits = fits[item[last[fits]] == item[fits]]
        fits = fits[at[last[fits]] - at[fits] < 2 * STEP + 2 * (self.sizes[item[fits]] // 2)]
        item, low, high = item[fits], at[fits], at[last[fits]]
        document = np.searchsorted(words.first, low, side="right") - 1
        start, stop = words.first[document], words.first[document + 1]
        around = self.sizes[item] // 2
        # Windows by number: the first that reaches the last of the words, to the last that begins before the first.
        begin = np.maximum((high - start - 2 * STEP - around) // STEP + 1, 0)
        end = np.minimum((low - start + around) // STEP, (stop - start - 1) // STEP)
        n = np.where(high < stop, np.maximum(end - begin + 1, 0), 0)
        number = np.repeat(begin, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.stack([np.repeat(document, n), np.repeat(item, n), number], 1)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`doc_id`, `item_id`, `common` (share of the item's words found in order) for every leak.

    `documents` has `doc_id` and `text`; `benchmark` has `item_id`, `text` and, if given, `answer`.
    Words are compared with A-Z in lower case. Null, empty and blank texts on either side match
    nothing; repeated rows give one leak. An empty benchmark or corpus gives no rows. Other
    columns are ignored.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where(F.col("text").rlike(r"[^\x20\x09-\x0D]") & F.col("item_id").isNotNull())
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text", answer.alias("answer")).dropDuplicates()
    blocks = -(-items.count() // BLOCK_ITEMS)
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    leaks = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, common double")
    if blocks:
        counts = passage_counts(documents)
        space = fit_latent_space(documents, counts)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        leaks = leaks.union(_block_leaks(documents, part, counts, space))
    return leaks.groupBy("doc_id", "item_id").agg(F.max("common").alias("common"))


def _block_leaks(documents: DataFrame, items: DataFrame, counts: np.ndarray, space: LatentSpace) -> DataFrame:
    rows = items.orderBy("item_id", "text").toArrow()  # about BLOCK_ITEMS
    if not len(rows):
        return documents.sparkSession.createDataFrame([], "doc_id long, item_id long, common double")
    texts = rows["text"].combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    own = split_words(texts, lower=True)
    item_hashes = [own.hashes[a:b] for a, b in zip(own.first, own.first[1:], strict=False)]
    index = _Index(item_hashes, counts)
    queries = space.middles(own)
    item_words = [hashes.tolist() for hashes in item_hashes]
    answers = [a or answer_of(t) for a, t in zip(rows["answer"].to_pylist(), texts.to_pylist(), strict=True)]
    answers = split_words(pa.array(answers, pa.string()), lower=True)
    answer_words = [answers.hashes[a:b].tolist() for a, b in zip(answers.first, answers.first[1:], strict=False)]
    ids = rows["item_id"].to_numpy()

    def leaked(item: int, near: list) -> float:
        words, answer = item_words[item], answer_words[item]
        if sum(map(set(near).__contains__, words)) / len(words) < PARAPHRASED:  # in order, there are no more
            return 0.0
        common = common_words(words, near) / len(words)
        if common >= COPIED or common >= PARAPHRASED and common_words(answer, near) >= COPIED * len(answer):
            return common
        return 0.0

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_chunks(batch.column("text")):
                words = split_words(batch.column("text").slice(low, high - low), lower=True)
                best: dict[tuple[int, int], float] = {}
                windows = np.concatenate([space.near(words, queries, NEAR), index.candidates(words)])
                for of, item, number in np.unique(windows, axis=0).tolist():
                    first, around = int(words.first[of]), len(item_words[item]) // 2
                    start = max(first, first + number * STEP - around)
                    stop = min(int(words.first[of + 1]), first + (number + 2) * STEP + around)
                    if common := leaked(item, words.hashes[start:stop].tolist()):
                        best[of, item] = max(common, best.get((of, item), 0))
                if best:
                    of, item = np.array(list(best)).T
                    found = [batch.column("doc_id").take(pa.array(low + of)), pa.array(ids[item]), pa.array(list(best.values()))]
                    yield pa.record_batch(found, ["doc_id", "item_id", "common"])

    return documents.mapInArrow(search, "doc_id long, item_id long, common double")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
