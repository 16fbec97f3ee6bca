import random
import re

from pyspark.sql import functions as F

from tidemark.llm.repeated_passages import drop_repeated_passages


def brute_force(rows, window):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i : i + window]), d)
    out = {}
    for d, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < d:
                gone |= set(range(i, i + window))
        out[d] = (" ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone))
    return out


def test_kept_words_equal_brute_force(spark):
    rng = random.Random(4)
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(5, 40))] for _ in range(12)]
    rows = [(1000, None), (1001, ""), (1002, "a"), (1003, "x " * 300), (1004, "x\n" * 90)]
    for d in range(150):
        words = [w for _ in range(rng.randint(0, 5)) for w in rng.choice(passages)]
        rows.append((d, rng.choice([" ", "\n ", "\t"]).join(words) + rng.choice(["", " É", " "])))
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    for window, cells in ((8, 2**16), (9, 2**16), (8, 64)):
        found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_passages(df, window, cells).collect()}
        assert found == brute_force(rows, window)
    assert drop_repeated_passages(df.limit(0), 8, 64).count() == 0
