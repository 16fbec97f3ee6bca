"""Preparation of a training corpus: five stages over a documents table.

Documents of low quality, near copies and documents with benchmark leaks go, secrets are
masked, and what is left is mixed to the sources' target weights. Every stage is written to
the shared folder and read again by the next, so a lost executor costs no earlier stage.
All stages but the last return the columns they are given; the last adds how often the mix
takes each document. Rows that repeat a `doc_id` are one document, of which near copies and mix
keep one row. A row without a `doc_id` is a document of its own, unless an equal row stands for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.near_dedup import near_duplicates
from tidemark.llm.quality import THRESHOLD, score_quality, trained_on_labels
from tidemark.llm.secret_scan import mask_secrets
from tidemark.llm.source_mix import mix_sources
from tidemark.session import fresh_dir, read_table, shared_root


def document_key(docs: DataFrame) -> Column:
    """The `doc_id`, or for a row without one a hash of the row, above all usual ids."""
    own = F.shiftrightunsigned(F.xxhash64(*docs.columns), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), own)


def one_row_each(docs: DataFrame) -> DataFrame:
    """One row of each document, the smallest, with its key as `_key`."""
    shared_root(docs.sparkSession)
    keyed = docs.withColumn("_key", document_key(docs))
    repeated = keyed.groupBy("_key").count().where("count > 1").select("_key").checkpoint()
    if repeated.isEmpty():
        return keyed
    smallest = F.min(F.struct(*docs.columns)).alias("_row")
    again = keyed.join(repeated, "_key", "left_semi").groupBy("_key").agg(smallest).select("_row.*", "_key")
    return keyed.join(repeated, "_key", "left_anti").unionByName(again)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = trained_on_labels(spark, docs, sf_dir)
    # The rows go through as one column each, apart from the score.
    scored = score_quality(docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("_text")), model, "_text")
    return scored.where(F.col("score") >= THRESHOLD).select("row.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    rows = one_row_each(docs)
    copies = near_duplicates(rows.select(F.col("_key").alias("doc_id"), "text")).where("doc_id != component_id")
    return rows.join(copies.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = docs.withColumn("_key", document_key(docs))
    leaks = find_leaks(rows.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and `n_chars` counted anew where a text changed."""
    masked = mask_secrets(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    changed = F.col("text") != F.col("row.text")
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("row.n_chars"))
    new = {"text": F.col("text"), "n_chars": n_chars.cast(docs.schema["n_chars"].dataType)}
    return masked.select(*[new.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with `copies`."""
    docs = docs.drop("copies")
    rows = one_row_each(docs)
    taken = mix_sources(rows.select(F.col("_key").alias("doc_id"), "source", "text")).where("copies > 0")
    return rows.join(taken.select(F.col("doc_id").alias("_key"), "copies"), "_key").select(*docs.columns, "copies")


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_first_copies),
    ("benchmark leaks", drop_leaks),
    ("secrets", hide_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
