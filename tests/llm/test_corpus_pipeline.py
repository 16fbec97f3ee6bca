from collections import Counter

from corpus_pipeline import STAGES, drop_leaks, hide_secrets, keep_first_copies, keep_good, mix, run

COLUMNS = "doc_id long, text string, source string"


def text_of(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def counts(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_near_copies_leave_one_row_of_each_document(spark):
    a, b, c = map(text_of, "abc")
    rows = [(1, a, "s"), (1, a, "s"), (2, a + " end", "s"), (3, None, "s"), (3, None, "s"), (4, "", "s")]
    rows += [(None, a, "s"), (None, b, "s"), (None, b, "s"), (None, b + " end", "t"), (None, c, "t"), (None, None, "s")]
    left = counts(keep_first_copies(spark, spark.createDataFrame(rows, COLUMNS), ""))
    assert sum(n for (_, text), n in left.items() if text in (b, b + " end")) == 1
    assert {k: n for k, n in left.items() if k[1] not in (b, b + " end")} == dict.fromkeys(
        [(1, a), (3, None), (4, ""), (None, c), (None, None)], 1
    )


def test_leaks_go_from_documents_without_an_id_too(spark, tmp_path):
    spark.createDataFrame([(7, text_of("q"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak, clean = f"x {text_of('q')} y", text_of("a")
    rows = [(1, leak, "s"), (1, leak, "s"), (None, leak, "s"), (2, clean, "s"), (None, clean, "s"), (None, None, "s")]
    left = counts(drop_leaks(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path)))
    assert left == {(2, clean): 1, (None, clean): 1, (None, None): 1}


def test_mix_takes_repeated_rows_once_and_rows_without_an_id(spark):
    a, b, c = map(text_of, "abc")
    rows = [(1, a, "s")] * 3 + [(None, b, "s")] * 2 + [(None, c, "s"), (2, None, "s")]
    mixed = mix(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert mixed.columns == ["doc_id", "text", "source", "copies"]
    assert {(r.doc_id, r.text, r.copies) for r in mixed.collect()} == {(1, a, 1), (None, b, 1), (None, c, 1)}
    assert mixed.count() == 3


def tables(spark, folder, documents):
    """A folder with the documents, a quality label for each and one benchmark item, all made up."""
    labels = [(i, int("$$$" not in (text or "")), 0) for i, text, *_ in documents if i is not None]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long, score string, secrets int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(7, text_of("q"))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_all_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    # Good texts are words with numbers, bad ones are full of dollar signs; the password is made up.
    good = [(i, text_of(f"g{i}x", 60), "en", "s", 1, "mine", 5) for i in range(120)]
    bad = [(i, text_of("$$$ $$", 60), "en", "s", 1, "mine", 5) for i in range(200, 260)]
    secret = (300, text_of("h", 50) + " password = abcdefgh12345", "en", "s", 1, "mine", 5)
    more = [(301, good[0][1], "en", "s", 1, "mine", 5), (302, "x " + text_of("q"), "en", "s", 1, "mine", 5)]
    docs = tables(spark, tmp_path, [*good, *bad, secret, *more, (303, "long" * 200_000, None, None, None, None, None)])
    kept = keep_good(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.where("score = 'mine'").collect()}
    assert {r[0] for r in good} <= ids and not ids & {r[0] for r in bad}
    hidden = {r.doc_id: r for r in hide_secrets(spark, docs, str(tmp_path)).collect()}
    assert "abcdefgh12345" not in hidden[300].text and hidden[300].n_chars == len(hidden[300].text)
    assert hidden[1].text == good[1][1] and {r.secrets for r in hidden.values()} == {5, None}
    final = run(spark, str(tmp_path))
    assert final.columns == [*docs.columns, "copies"]
    ids = {r.doc_id for r in final.collect()}
    assert {r[0] for r in good} | {300} <= ids and not ids & ({301, 302} | {r[0] for r in bad})


def test_stages_take_an_empty_table(spark, tmp_path):
    docs = tables(spark, tmp_path, [(1, "a b", "en", "s", 3, "x", 1)]).limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
