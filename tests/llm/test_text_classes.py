"""Quality, licenses and benchmark leaks on small made-up texts."""

import random

from pyspark.sql import functions as F

from tidemark.llm.decontamination import common_words, find_leaks
from tidemark.llm.licenses import NOTICES, find_notices
from tidemark.llm.quality import held_out, score_quality, train


def prose(rng, n):
    return " ".join("".join(rng.choice("abdeginorst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_quality_on_held_out_documents(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        text, bad = prose(rng, rng.randint(20, 400)), i % 3 == 0
        rows.append((i, text.replace(" ", "$$$ " if i % 2 else " | ") if bad else text, float(not bad)))
    df = spark.createDataFrame(rows, "doc_id long, text string, label double")
    model = train(df.drop("label"), df.where(~held_out("doc_id")).select("doc_id", "label"))
    scored = score_quality(df, model).where(held_out("doc_id")).collect()
    assert len(scored) > 100
    assert sum((r.score >= 0.7) == (r.label == 1) for r in scored) >= 0.97 * len(scored)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "a" * 3_000_000, "x")], "doc_id long, text string, score string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    nothing = train(df.limit(0), df.limit(0))
    assert score_quality(odd, nothing).count() == 4 and score_quality(odd.limit(0), model).count() == 0


def test_every_notice_is_found_wherever_it_stands(spark):
    rng = random.Random(2)
    rows, expected = [], set()
    for i in range(400):
        name, notice = rng.choice(NOTICES)
        words = notice.upper().split()
        if i % 4:
            expected.add((i, name))
        else:  # no longer the notice: every third word is another
            words = [prose(rng, 1) if k % 3 == 0 else w for k, w in enumerate(words)]
        rows.append((i, " ".join([prose(rng, rng.randint(0, 60)), *words, prose(rng, rng.randint(0, 60))])))
    rows += [(900, None), (901, ""), (902, "MIT License."), (1, rows[1][1])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in find_notices(df).collect()} == expected
    assert find_notices(df.limit(0)).count() == 0


def test_copied_and_paraphrased_items_are_leaks(spark):
    rng = random.Random(3)
    items = [(i, prose(rng, rng.randint(15, 50)) + ". The answer is " + prose(rng, 3) + ".") for i in range(60)]
    items += [(100, None), (101, " "), (1, items[1][1])]
    rows, expected = [], set()
    for i in range(300):
        text = prose(rng, rng.randint(0, 300))
        if i % 3 == 0:
            item, leak = rng.choice(items[:60])
            words = leak.split()
            if i % 2:  # a quarter of the question's words are others
                for j in rng.sample(range(len(words) - 6), (len(words) - 6) // 4):
                    words[j] = prose(rng, 1)
            text += " " + " ".join(words) + " " + prose(rng, rng.randint(0, 200))
            expected.add((i, item))
        rows.append((i, text, "x"))
    rows += [(900, None, "x"), (901, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    assert {(r.doc_id, r.item_id) for r in find_leaks(df, benchmark).collect()} == expected
    assert find_leaks(df, benchmark.limit(0)).count() == 0 and find_leaks(df.limit(0), benchmark).count() == 0


def test_common_words():
    assert common_words(list("abcbdab"), list("bdcaba")) == 4 and common_words([], ["a"]) == 0
