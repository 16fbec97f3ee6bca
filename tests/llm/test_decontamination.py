import itertools
import random

from tidemark.llm.decontamination import find_leaks

# All items and documents below are made up for these tests.


def zipf_words(rng, n, vocabulary=30_000):
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(n)]


def found(spark, documents, items):
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}


def test_every_copy_is_found_for_a_benchmark_of_2000_items(spark):
    rng = random.Random(4)
    items = [(i, " ".join(zipf_words(rng, 38))) for i in range(2000)]
    documents = [(i, " ".join([*zipf_words(rng, rng.randint(0, 90)), text, *zipf_words(rng, 60)])) for i, text in items]
    assert found(spark, documents, items) >= {(i, i) for i, _ in items}


def test_a_short_item_of_common_words_is_found_among_rare_ones(spark):
    rng = random.Random(5)
    common = [f"c{i}" for i in range(40)]
    items = [(i, " ".join(rng.sample(common, 12))) for i in range(20)]
    rare = itertools.count()
    documents = [(i, " ".join([*(f"r{next(rare)}" for _ in range(50)), text, *(f"r{next(rare)}" for _ in range(50))])) for i, text in items]
    documents += [(100 + i, " ".join(w for c in rng.sample(common, 30) for w in (c, *(f"r{next(rare)}" for _ in range(20))))) for i in range(2000)]
    assert found(spark, documents, items) == {(i, i) for i, _ in items}


def test_copies_and_paraphrases_of_any_length(spark):
    rng = random.Random(6)
    items, documents = [], [(None, "a"), (-1, None), (-2, ""), (-3, " \n")]
    for i, size in enumerate((1, 2, 5, 12, 40, 150, 700)):
        words = [f"i{i}x{j}" for j in range(size)]
        items += [(i, " ".join(words))] * 2
        documents += [(i, " ".join([*zipf_words(rng, 100), *words, *zipf_words(rng, 100)]))] * 2
    # Two of five words are replaced; the last sentence, the answer, is kept.
    question, answer = [f"q{j}" for j in range(30)], ["so", "it", "is", "nine."]
    items.append((50, " ".join([*question, "why?", *answer])))
    changed = [w if j % 5 > 1 else "other" for j, w in enumerate(question)]
    documents.append((50, " ".join([*zipf_words(rng, 77), *changed, "why?", *answer])))
    documents.append((51, " ".join([*zipf_words(rng, 77), *changed, "why?", "unknown"])))
    items += [(60, None), (61, " ")]
    assert found(spark, documents, items) == {(i, i) for i in (*range(7), 50)}
    assert found(spark, documents, []) == set() == found(spark, [], items)
