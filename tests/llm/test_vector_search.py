import numpy as np

from tidemark.llm.vector_search import build_graph, nearest_vectors, search_graph


def test_recall_against_brute_force():
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(20, 24))[rng.integers(0, 20, 3000)] + 0.4 * rng.normal(size=(3000, 24))).astype(np.float32)
    layers = build_graph(points)
    found = search_graph(points, layers, points[:200])
    exact = np.argsort(((points[:200, None] - points) ** 2).sum(2), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, exact)]) >= 0.95


def test_ties_copies_and_unsound_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).round(1).tolist()) for i in range(300)]
    rows += [(i, [1.0, 1.0, 0.0, 0.0]) for i in range(300, 400)] + [(300, [1.0, 1.0, 0.0, 0.0])]
    odd = [None, [], [0.0] * 4, [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_vectors(df, df.where("vec_id % 20 = 0 or vec_id >= 1000"), k=10, shard=90).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    exact = {i: np.array(v, np.float32).astype(float) for i, v in rows[:400]}
    assert set(found) == set(range(0, 400, 20))
    same = 0
    for query, near in found.items():
        best = sorted((float(np.sqrt(((v - exact[query]) ** 2).sum())), i) for i, v in exact.items() if i != query)[:10]
        assert [r for r, _, _ in sorted(near)] == list(range(1, 11))
        same += len({i for _, i in best} & {i for _, i, _ in near})
        if query >= 300:
            assert [(i, s) for _, i, s in sorted(near)] == [(i, s) for s, i in best]
    assert same >= 0.95 * 10 * len(found)
    assert nearest_vectors(df.limit(0), df).count() == 0
    few = df.where("vec_id < 4")
    assert nearest_vectors(few, few).count() == 12


def found_share(spark, points: np.ndarray, shard: int) -> float:
    """Share of the true ten neighbours that the search finds for every fortieth point."""
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found: dict[int, set[int]] = {}
    for r in nearest_vectors(df, df.where("vec_id % 40 = 0"), shard=shard).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    right = 0
    for query in range(0, len(points), 40):
        far = ((points - points[query]) ** 2).sum(1)
        far[query] = np.inf
        right += len(set(np.argsort(far)[:10].tolist()) & found[query])
    return right / len(range(0, len(points), 40)) / 10


def test_neighbours_are_found_in_separated_clusters(spark):
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(400, 16)) * 10, 20, 0) + 0.05 * rng.normal(size=(8000, 16))
    assert found_share(spark, points, 8000) >= 0.95


def test_very_large_vectors_keep_all_their_neighbours(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=4) * 1e20).tolist()) for i in range(30)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert nearest_vectors(df, df.where("vec_id < 3")).count() == 30


def test_graphs_are_not_broadcast(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(50)], "vec_id long, embedding array<double>")
    assert "Broadcast" not in nearest_vectors(df, df)._jdf.queryExecution().executedPlan().toString()
