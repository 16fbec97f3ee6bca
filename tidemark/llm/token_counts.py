"""Token counts of whole texts under a byte-pair vocabulary, huge texts in overlapping chunks.

A tokenizer's time and memory peak on its longest input. Texts longer than a chunk are
therefore encoded in overlapping chunks with character offsets, and two neighbours are
spliced at a boundary that is provably the same in the whole text: just before a blank
that follows something else. No piece of the vocabulary holds a blank after another
character (checked when the model is loaded), so no merge ever crosses such a place and
the tokens on either side don't depend on each other. If an overlap holds no such place,
it is widened until it does or until the text ends, so every count is exact.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table

CHUNK_CHARS = 20_000
OVERLAP_CHARS = 500
BLANK = "▁"  # how the vocabulary writes a blank; the character itself reads as one too


@cache
def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    processor = sentencepiece.SentencePieceProcessor()
    processor.LoadFromSerializedProto(model)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
        raise ValueError("the vocabulary has pieces that span words, so no boundary is provably stable")
    return processor


def stable_boundary(text: str, low: int, high: int) -> int | None:
    """A position in (low, high) that no token of the whole text spans, the last one first."""
    blanks = (" ", BLANK)
    for at in range(high - 1, low, -1):
        if text[at] in blanks and text[at - 1] not in blanks:
            return at
    return None


def token_starts(processor: sentencepiece.SentencePieceProcessor, text: str) -> np.ndarray:
    """Character position at which each token starts."""
    offsets = processor.encode(text, return_type="offset_mapping")["offsets"]
    return np.array([begin for begin, _ in offsets], np.int64)


def count_long(
    processor: sentencepiece.SentencePieceProcessor, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> int:
    """Tokens of the whole text, from overlapping chunks spliced at stable boundaries."""
    total, begin, joint = 0, 0, 0  # tokens before `joint` are counted; the chunk starts at `begin` <= joint
    while True:
        end, wide = begin + chunk, overlap
        splice = None
        while end < len(text) and (splice := stable_boundary(text, max(joint, end - wide), end)) is None:
            end, wide = end + wide, 2 * wide
        if splice is None:
            return total + int((token_starts(processor, text[begin:]) >= joint - begin).sum())
        starts = token_starts(processor, text[begin:end]) + begin
        total += int(((starts >= joint) & (starts < splice)).sum())
        # The next chunk starts before the splice: its first tokens may differ, those after it can't.
        begin, joint = max(joint, splice - overlap), splice


def count_tokens(
    texts: DataFrame, model: bytes, text_col: str = "text", chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> DataFrame:
    """`texts` without `text_col`, with `n_bytes` (UTF-8) and `n_tokens` of the whole text.

    `model` is a serialized SentencePiece model; no begin, end or other special tokens are
    added, and their strings inside a text are ordinary text. Null and empty texts have no
    bytes and no tokens. Repeated rows are counted each. Other columns pass through; one
    already called `n_bytes` or `n_tokens` is replaced.
    """
    kept = texts.drop("n_bytes", "n_tokens")
    kept = kept.withColumn("n_bytes", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"))
    schema = kept.drop(text_col).withColumn("n_tokens", F.lit(0).cast("long")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load_model(model)
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            column = batch.column(text_col)
            for low in range(0, len(batch), 256):
                some = [text or "" for text in column.slice(low, 256).to_pylist()]
                short = [i for i, text in enumerate(some) if len(text) <= chunk]
                for i, ids in zip(short, processor.encode([some[i] for i in short], num_threads=1), strict=True):
                    counts[low + i] = len(ids)
                for i, text in enumerate(some):
                    if len(text) > chunk:
                        counts[low + i] = count_long(processor, text, chunk, overlap)
            rest = batch.drop_columns([text_col])
            yield rest.append_column("n_tokens", pa.array(counts))

    return kept.mapInArrow(count, schema)


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, model).withColumn("over_limit", F.col("n_tokens") > limit)
