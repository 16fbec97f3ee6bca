import random

import numpy as np
import pyarrow as pa

from tidemark.llm.decontamination import NEAR
from tidemark.llm.latent_passages import COUNTERS, STEP, fit_latent_space, passage_counts
from tidemark.llm.words import split_words

# All texts below are made up for these tests.


def zipf_words(rng, n, vocabulary=30_000):
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(n)]


def test_passages_near_planted_items_are_found(spark):
    rng = random.Random(4)
    items = [zipf_words(rng, rng.randint(20, 120)) for _ in range(2000)]
    # One word in ten is replaced.
    copies = [[w if rng.random() < 0.9 else "other" for w in item] for item in items]
    texts = [" ".join([*zipf_words(rng, rng.randint(0, 90)), *copy, *zipf_words(rng, 60)]) for copy in copies]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    space = fit_latent_space(df, passage_counts(df))
    queries = space.middles(split_words(pa.array([" ".join(item) for item in items]), lower=True))
    found = space.near(split_words(pa.array(texts), lower=True), queries, NEAR)
    pairs = {(d, q) for d, q, _ in found.tolist()}
    assert sum((i, i) in pairs for i in range(2000)) >= 0.95 * 2000
    assert len(pairs) < 0.005 * 2000 * 2000  # few others


def test_counts_hold_each_run_of_words_once(spark):
    texts = ["a " * 3 * STEP + "b", "A b", None, "", " \n"]
    counts = passage_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    a, b = (int(h % COUNTERS) for h in split_words(pa.array(["a b"])).hashes.tolist())
    assert (counts[a], counts[b], counts.sum()) == (4, 2, 6)


def test_texts_without_words_have_no_passages(spark):
    df = spark.createDataFrame([(None,), ("",)], "text string")
    for texts in (df, df.limit(0)):
        space = fit_latent_space(texts, passage_counts(texts))
        words = split_words(pa.array([None, "", "some words"]))
        assert np.isfinite(space.middles(words)).all() and len(space.near(words, space.middles(words), NEAR)) == 0
