"""Corpus jobs: each reads its table, applies one operator and returns compact digests of the full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (chat_format, html_text, language, merkle, packing, quality, sharding, source_mixing, text_dedup, token_records,
               vector_dedup, vector_search, word_runs)
from .tables import materialize, read_table
from .tokens import default_tokenizer, tokenizer_text


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as one example per assistant turn and digest what reads back."""
    return chat_format.transcript_digests(chat_format.prefix_target_examples(conversations))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens of the byte-level vocabulary."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    pieces = packing.token_pieces(documents, tokenizer_text(default_tokenizer("byte_bpe_50k.json")))
    return packing.pack_sequences(pieces)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into eight shards of near equal bytes, equal texts together."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    return sharding.shard_documents(documents, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take 150% of all words, sources weighted 3, 1, 2 in turn, no document more than twice."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    return source_mixing.mix_sources(documents).drop("copies")


def recorded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records in id order and read the files back."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    folder = token_records.new_folder(spark, "token-records")
    index = token_records.write_token_records(documents, folder, tokenizer_text(default_tokenizer("word_bpe_49k.json")))
    return token_records.read_token_records(index, folder)


def scored_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; a third of the ids, by checksum, is held out from training."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality").where(~held_out)
    scored = quality.score_documents(documents, quality.train_quality_model(labels, documents))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of four-word shingles are at least 80% alike."""
    return text_dedup.near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"), width=4)


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages", "page_id", "url", "html"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every row whose id is divisible by 50, among all rows."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all vectors of equal label whose cosine is at least 0.93."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))


def checked_manifest(documents: DataFrame) -> DataFrame:
    """Build the manifest of documents, a tree per language, and hold the texts ``received`` against it.

    Each row carries its leaf, the roots, a digest of its proof, and the root
    that follows from the received text; it is ``verified`` if that is the
    manifest's.
    """
    spark = documents.sparkSession

    def leaf(text):
        return merkle.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))

    rows = materialize(documents.select(
        "doc_id", "lang", leaf("text").alias("leaf"),
        F.when(~F.col("received").eqNullSafe(F.col("text")), leaf("received")).alias("received_leaf")))
    proven = merkle.manifest(rows, "lang", token_records.new_folder(spark, "manifest"))
    folded = merkle.folded_root(F.coalesce("received_leaf", "leaf"), F.col("steps"))
    return proven.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("steps")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: their number, the longest one, and digests of all runs and of the rest."""
    found = word_runs.periodic_runs(documents.select("doc_id", "text"))
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.withColumn("_longest", F.array_max(ranked))
    return longest.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.expr("_longest.length * 1000 div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document; a quarter of the ids, by checksum, is held out from training."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train_language_model(documents.where(~held_out))
    found = language.identify_languages(documents.select("doc_id", "text"), model)
    main = F.get("languages", F.lit(0))
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce(main["lang"], F.lit("und")).alias("lang_pred"),
                        F.coalesce(main["share"], F.lit(0.0)).alias("score"), "languages")
