from hashlib import sha256

import pytest

from tidemark.llm.manifest import prove_rows, row_digest


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, per leaf, its siblings from the leaf up, level by level."""
    nodes, members = leaves, [[i] for i in range(len(leaves))]
    ways = [[] for _ in leaves]
    while len(nodes) > 1:
        above, below = [], []
        for i in range(0, len(nodes), fanout):
            run = nodes[i : i + fanout]
            for at in range(len(run)):
                for leaf in members[i + at]:
                    ways[leaf].append(("".join(run[:at]), "".join(run[at + 1 :])))
            above.append(h("".join(run)))
            below.append(sum(members[i : i + fanout], []))
        nodes, members = above, below
    return nodes[0], ways


def expected(rows, fanout):
    groups = {}
    for group, i, leaf, shown in rows:
        groups.setdefault(group, []).append((i is not None, i or 0, leaf, shown, i))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    ordered = [sorted(groups[g]) for g in names]
    trees = [tree([leaf for _, _, leaf, _, _ in members], fanout) for members in ordered]
    root, above = tree([top for top, _ in trees], fanout)
    out = []
    for members, (top, ways), upper in zip(ordered, trees, above):
        for (_, _, leaf, shown, i), way in zip(members, ways):
            folded = shown
            for before, after in way + upper:
                folded = h(before + folded + after)
            out.append((i, leaf, top, root, h("".join(a + b for a, b in way + upper)), folded, folded == root))
    return out


@pytest.mark.parametrize("fanout, levels", [(2, 2), (2, 9), (3, 1)])
def test_proofs_match_a_tree_built_in_memory(spark, fanout, levels):
    rows = [("en", i, h(f"en{i}"), h(f"en{i}") if i % 7 else h("changed")) for i in range(75)]
    rows += [("dé", i, h(f"d{i}"), h(f"d{i}")) for i in range(8)] + [("", 3, h("x"), h("x")), (None, 1, h("y"), h("z"))]
    rows += [(None, 2, h("w"), h("w")), ("en", 5, h("en5"), h("en5")), ("en", 5, h("en5"), h("en5")), ("en", None, h("n"), h("n"))]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "group string, id long, leaf string, shown string, digest string")
    found = [tuple(r) for r in prove_rows(df, fanout, levels).collect()]
    assert sorted(found, key=repr) == sorted(expected(rows, fanout), key=repr)
    assert {r[0] for r in found if not r[6]} == {i for _, i, leaf, shown in rows if leaf != shown}


def test_one_row_and_none(spark):
    df = spark.createDataFrame([("a", 1, h("1"), h("1"))], "group string, id long, leaf string, shown string")
    assert [tuple(r) for r in prove_rows(df).collect()] == [(1, h("1"), h("1"), h("1"), h(""), h("1"), True)]
    assert prove_rows(df.limit(0)).count() == 0


def test_digest_of_a_row_tells_nulls_from_texts(spark):
    long_text = "é" * 200_000
    df = spark.createDataFrame([(7, None, "-"), (8, "", long_text)], "a long, b string, c string")
    found = [r[0] for r in df.select(row_digest(df.a, df.b, df.c)).collect()]
    assert found == [h("1:7-1:-"), h(f"1:80:400000:{long_text}")]
