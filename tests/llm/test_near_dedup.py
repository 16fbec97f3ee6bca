import random
import re

from tidemark.llm import near_dedup
from tidemark.llm.components import connected_components
from tidemark.llm.near_dedup import near_duplicates


def brute_force(rows, size):
    """component of each doc_id, from all pairs of shingle sets."""
    sets = {}
    for doc_id, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label = {d: d for d in sets}
    ids = sorted(sets)
    changed = True
    links = [
        (a, b)
        for i, a in enumerate(ids)
        for b in ids[i + 1 :]
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {d: (len(sets[d]), label[d]) for d in ids}


def found(df, size):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, size).collect()}


def random_rows(seed, groups, copies, edits):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(groups):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(20, 90))]
        for _ in range(rng.randint(1, copies)):
            words = list(base)
            for _ in range(rng.randint(0, edits)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), rng.choice([" ", "\n", " \t"]).join(words)))
    return rows


def test_components_equal_brute_force(spark):
    rows = random_rows(1, 60, 6, 3)
    rows += [(9001, None), (9002, ""), (9003, " \n"), (9004, "One two"), (9005, "one TWO"), (9006, "one"), (9007, "one two é")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(df, 4) == brute_force(rows, 4)


def test_groups_larger_than_a_node(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SIZE", 8)
    rows = random_rows(2, 4, 80, 3)
    assert found(spark.createDataFrame(rows, "doc_id long, text string"), 4) == brute_force(rows, 4)


def test_pages_of_one_template_are_not_all_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SIZE", 20)
    candidates, seen = near_dedup._candidates, []
    monkeypatch.setattr(near_dedup, "_candidates", lambda parts, *rest: seen.append(parts.count()) or candidates(parts, *rest))
    template = " ".join(f"t{i}" for i in range(60))
    rows = [(i, template + "".join(f" p{i}w{j}" for j in range(20))) for i in range(400)]
    rows += [(1000 + i, f"{rows[i][1]} end") for i in range(0, 400, 50)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string"), 4) == brute_force(rows, 4)
    # Every block of 20 beside each of the others would be about 400 * 20 rows.
    assert seen[1] <= 2 * len(rows)


def template_rows(words):
    """Near copies of one page, and pages that share most of it with them and with each other."""
    page = [f"t{i}" for i in range(words)]
    rows = [(i, " ".join([*page, f"copy{i}"])) for i in range(150)]
    rows += [(200 + i, " ".join(page[: words * 2 // 3] + [f"p{i}w{j}" for j in range(words // 3)])) for i in range(40)]
    return rows + [(300 + i, f"{rows[150 + i][1]} end") for i in range(0, 40, 8)]


def test_common_shingles_are_not_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SIZE", 20)
    rows, written = template_rows(300), []
    df = spark.createDataFrame(rows, "doc_id long, text string")
    checkpoint = type(df).checkpoint

    def counted(frame, *options):
        kept = checkpoint(frame, *options)
        written.append(kept.count())
        return kept

    monkeypatch.setattr(type(df), "checkpoint", counted)
    assert found(df, 4) == brute_force(rows, 4)
    # A row for each shingle of each page would be 300 * len(rows), a row for each tree and branch 24 * len(rows).
    assert max(written) <= 60 * len(rows)


def test_more_shared_shingles_than_ranks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SIZE", 20)
    monkeypatch.setattr(near_dedup, "RANKED", 7)
    rows = template_rows(60)
    assert found(spark.createDataFrame(rows, "doc_id long, text string"), 4) == brute_force(rows, 4)


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, "a b c d e f", 5), (1, "a b c d e f", 5), (None, "a b c d e f", 5)], "doc_id long, text string, n long")
    rows = sorted(((r.doc_id, r.component_id) for r in near_duplicates(df).collect()), key=str)
    assert rows == [(1, 1), (1, 1), (None, 1)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 99), (99, 100), (50, 50), (None, 3)]
    df = spark.createDataFrame(links, "a long, b long")
    labels = {r.node: r.component for r in connected_components(df).collect()}
    assert labels == {i: 1 for i in range(1, 41)} | {99: 99, 100: 99}
