"""The corpus pipeline: from raw documents to packed training sequences.

Documents that the quality classifier rejects go; one document of each group of
near copies stays; sources are mixed to their target weights, which repeats or
drops documents; what is left is packed into sequences of at most 1024 tokens.
Every stage takes the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import packing, quality, source_mixing, text_dedup
from devpulse.llm.tables import materialize, read_table
from devpulse.llm.token_records import new_folder
from devpulse.llm.tokens import default_tokenizer, tokenizer_text


def new_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column already."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, calls good."""
    weights = quality.train_quality_model(read_table(spark, sf_dir, "labels", "doc_id", "quality"), docs)
    score = new_name(docs, "score")
    return quality.score_documents(docs, weights, score).where(F.col(score) >= 0.5).drop(score)


def with_row_key(docs: DataFrame, key: str) -> DataFrame:
    """Add ``key``, unique for each row: ``doc_id``, or the row's place in its order if ids are repeated or NULL."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(key, F.col("doc_id"))
    place = F.monotonically_increasing_id()
    ordered = docs.withColumn(key, place).orderBy(F.col("doc_id").asc_nulls_last(), key)
    return materialize(ordered.withColumn(key, place))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80% alike.

    Rows that share a ``doc_id`` or have none count as documents of their own.
    """
    key = new_name(docs, "row_key")
    keyed = with_row_key(docs, key)
    found = text_dedup.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    kept = found.where("kept").select(F.col("doc_id").alias(key))
    return keyed.join(kept, key, "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; rows that share a ``doc_id`` or have none are taken one by one."""
    key, copies = new_name(docs, "row_key"), new_name(docs, "copies")
    keyed = with_row_key(docs, key)
    mixed = source_mixing.mix_sources(keyed.select(F.col(key).alias("doc_id"), "text", "source"))
    taken = mixed.where("copies > 0").select(F.col("doc_id").alias(key), F.expr("sequence(1, copies)").alias(copies))
    return keyed.join(taken, key).select(*docs.columns, F.explode(copies).alias(copies)).drop(copies)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document piece in a training sequence."""
    return packing.pack_sequences(packing.token_pieces(docs, tokenizer_text(default_tokenizer("byte_bpe_50k.json"))))


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to shared storage and read back."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
