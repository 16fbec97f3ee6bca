import math

import numpy as np
import pytest

from tidemark.llm.vector_codes import codebook_digest, compress, exact_products


def plain_codes(rows, parts, entries, rounds):
    """The same codes with Python's integers, one vector at a time; `rows` are (vec_id, vector)."""
    whole = [(i, [math.floor(4096 * float(x)) for x in v]) for i, v in rows]
    width = len(whole[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v in sorted(whole)[:entries]] for p in range(parts)]

    def nearest(v, p):
        return min((sum((a - b) ** 2 for a, b in zip(cut(v, p), e)), n) for n, e in enumerate(books[p]))

    for _ in range(rounds):
        chosen = [[nearest(v, p)[1] for _, v in whole] for p in range(parts)]
        for p in range(parts):
            for n in range(len(books[p])):
                own = [cut(v, p) for (_, v), c in zip(whole, chosen[p]) if c == n]
                if own:
                    books[p][n] = [sum(x) // len(own) for x in zip(*own)]
    out = []
    for i, v in whole:
        best = [nearest(v, p) for p in range(parts)]
        out.append((i, "".join(f"{n:02x}" for _, n in best), sum(far for far, _ in best)))
    return out, books


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**31), 2**31, (2, 30, 5)), rng.integers(-(2**31), 2**31, (2, 5, 7))
    exact = a.astype(object) @ b.astype(object)
    assert (exact_products(a, b) == (exact.astype(object) + 2**63) % 2**64 - 2**63).all()


@pytest.mark.parametrize("spread", [0.2, 3000.0])
def test_codes_match_plain_integers(spark, spread):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=16) * spread).astype(np.float32).tolist()) for i in range(400)]
    rows += [(400 + i, rows[i % 3][1]) for i in range(60)] + [rows[7], (500, [0.0] * 16)]
    odd = [None, [], [None] + [1.0] * 15, [float("nan")] * 16, [float("-inf")] * 16]
    table = [(i, v, i % 3 or None, "x") for i, v in rows] + [(-1 - i, v, 1, "x") for i, v in enumerate(odd)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, label int, code string").repartition(5)
    coded, books = compress(df, parts=4, entries=6, rounds=3)
    expected, plain = plain_codes(rows, 4, 6, 3)
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == sorted(expected)
    assert books.tolist() == plain
    assert codebook_digest(np.array([[[-1, 2]], [[3, 4]]])) == codebook_digest(np.array([-1, 2, 3, 4]))


def test_few_vectors_none_and_refused_ones(spark):
    columns = "vec_id long, embedding array<double>, label int"
    few = spark.createDataFrame([(2, [1.0, 2.0], 1), (1, [0.0, 0.5], None), (None, [1.0, 2.0], 1)], columns)
    coded, books = compress(few, parts=2)
    assert {(r.vec_id, r.code, r.error) for r in coded.collect()} == {(1, "0000", 0), (2, "0101", 0), (None, "0101", 0)}
    assert books.shape == (2, 3, 1)
    assert compress(few.limit(0), parts=2)[0].count() == 0
    for wrong in ([1.0], [1e15, 0.0]):
        with pytest.raises(ValueError):
            compress(few.union(spark.createDataFrame([(5, wrong, 1)], columns)), parts=2)
