import random

import numpy as np
import pyarrow as pa

from tidemark.llm.language import PAD, SPAN, identify, new_network, pooled, slopes_and_loss, spans, train

# Syllables of two made-up languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "é"], "bb": ["sch", "lon", "ti", "ber", "ka"]}


def text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_slopes_are_those_of_the_loss():
    rng = np.random.default_rng(2)
    net = {k: v.astype(np.float64) for k, v in new_network(3).items()}
    rows, languages = rng.integers(97, 105, (6, 10)).astype(np.int16), np.array([0, 1, 2, 0, 1, 2])
    rows[4, 7:] = PAD
    slopes, _ = slopes_and_loss(net, rows, languages)
    for name, value in net.items():
        for _ in range(6):
            at = tuple(rng.integers(0, n) for n in value.shape)
            if name.endswith("enter"):
                at = (at[0], rng.choice(rows.ravel()))
            losses = []
            for change in (1e-2, -2e-2):
                value[at] += change
                losses.append(slopes_and_loss(net, rows, languages)[1])
            value[at] += 1e-2
            assert abs((losses[0] - losses[1]) / 2e-2 - slopes[name][at]) < 2e-4


def test_every_byte_is_read():
    texts = pa.array(["a" * (SPAN + 1), None, "", "é"])
    rows, first = spans(texts.slice(0))
    assert first.tolist() == [0, 2, 2, 2, 3]
    assert (rows != PAD).sum() == SPAN + 1 + 2
    assert spans(texts.slice(3))[0][0, :3].tolist() == [*"é".encode(), PAD]
    one = np.full(SPAN, "x")
    net = new_network(2)
    parts = pooled(net, pa.array(["".join(one), "".join(one) + "yz" * (SPAN // 2)]))
    assert np.allclose(parts.sum(1), 1) and not np.allclose(parts[0], parts[1])


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, lang, rng.randint(3, 60)), lang, "x") for i in range(600) for lang in [rng.choice(["aa", "bb"])]]
    rows += [(700, None, "aa", "x"), (701, "", "bb", "x"), (702, text(rng, "bb", 30), None, "x"), (703, text(rng, "aa", 30_000), "aa", "x")]
    rows += [(704, "12 -- 34\n", "aa", "x"), rows[0], (None, text(rng, "aa", 20), "aa", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    net, names = train(df.where("doc_id % 3 > 0"), sample=150, steps=150)
    assert names == ["aa", "bb"]
    found = identify(df, net, names)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    found = found.collect()
    assert len(found) == len(rows)
    known = [r for r in found if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 3 == 0]
    assert np.mean([r.lang == r.lang_pred for r in known]) > 0.97
    by_id = {r.doc_id: r for r in found}
    for i in (700, 701, 704):
        assert (by_id[i].lang_pred, by_id[i].score) == ("und", 0)
    assert (by_id[702].lang_pred, by_id[703].lang_pred, by_id[None].lang_pred) == ("bb", "aa", "aa")
    assert all(0 <= r.score <= 1 for r in found)


def test_without_rows_or_languages(spark):
    df = spark.createDataFrame([(1, "ka to")], "doc_id long, text string")
    net, names = train(df.withColumn("lang", df.text.substr(9, 0)).limit(0))
    assert names == []
    assert [(r.lang_pred, r.score) for r in identify(df, net, names).collect()] == [("und", 0)]
    assert identify(df.limit(0), net, names).count() == 0
