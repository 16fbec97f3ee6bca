import os
import random

import pytest

from tidemark.llm.token_counts import count_long, count_tokens, document_token_counts, load_model


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_spliced_chunks_count_as_the_whole_text(model):
    processor = load_model(model)
    rng = random.Random(5)
    parts = ["a", "b ", " ", "the", "ing ", "é", "😀", "▁", "\n", "  ", "\x00", "<s>", "漢", "x" * 40]
    for _ in range(1500):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 120)))
        chunk, overlap = rng.choice([(10, 3), (30, 10), (60, 5)])
        assert count_long(processor, text, chunk, overlap) == len(processor.encode(text))


def test_odd_rows(spark, model):
    rows = [(1, None, "n"), (2, "", "n"), (3, "two words", "n"), (3, "two words", "n"), (4, "long text " * 5000, "n")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    counts = sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(df, model).collect())
    whole = len(load_model(model).encode("long text " * 5000))
    two = len(load_model(model).encode("two words"))
    assert counts == [(1, 0, 0), (2, 0, 0), (3, 9, two), (3, 9, two), (4, 50000, whole)]
    assert count_tokens(df.limit(0), model).count() == 0


def test_documents_match_the_tokenizer(spark, model, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in document_token_counts(spark, folder).collect():
        n = len(load_model(model).encode(texts[row.doc_id] or ""))
        assert (row.n_tokens, row.over_limit) == (n, n > 4096)
