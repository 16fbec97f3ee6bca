import random

from tidemark.llm.source_mix import mix_sources, source_targets, walk


def test_walk_keeps_documents_and_words_and_decides_all():
    rng = random.Random(1)
    for _ in range(50):
        sizes = sorted((rng.randint(1, 5000) for _ in range(rng.randint(1, 300))), reverse=True)
        chance = rng.random()
        taken = walk(sizes, [chance] * len(sizes), random.Random(2), land=True)
        assert set(taken) <= {0.0, 1.0}
        assert abs(sum(taken) - chance * len(sizes)) <= 5
        assert abs(sum(s * t for s, t in zip(sizes, taken)) - chance * sum(sizes)) <= max(sizes) / 2


def test_targets_are_shared_again_above_the_cap(spark):
    df = spark.createDataFrame([("a", 10), ("b", 100), ("c", 90), (None, 0)], "source string, size long")
    targets = {r.source: round(r.target, 6) for r in source_targets(df).collect()}
    # a stops at 30, the source without a name (weight 5) has nothing; b and c share 170 as 2 to 1.
    assert targets == {"a": 30.0, "b": round(170 * 2 / 3, 6), "c": round(170 / 3, 6), None: 0.0}


def test_taken_words_come_near_the_targets(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", None]), "w " * rng.randint(0, 60)) for i in range(3000)]
    rows += [(5000, "a", None), (5001, None, " \n")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mix_sources(df, block=200).collect()
    again = mix_sources(df.repartition(5), block=200).collect()
    assert {r.doc_id: r.copies for r in mixed} == {r.doc_id: r.copies for r in again}
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 3 for r in mixed)
    for source in ("a", "b", "c", None):
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 60
    assert mix_sources(df.limit(0)).count() == 0


def test_repeated_rows_and_rows_without_an_id_are_drawn_each(spark):
    rows = [(i % 7, "a", "w " * (5 + i % 7)) for i in range(40)] + [(None, "b", "w " * 9)] * 30 + [(50, "b", "w " * 40_000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size) for r in mixed) == sorted((i is None, i or 0, t.count("w")) for i, _, t in rows)
    own = [r for r in mixed if r.source == "a"]
    assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 12
