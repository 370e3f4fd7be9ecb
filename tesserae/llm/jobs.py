"""The operators applied to the workspace tables, each to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm import compression_rules, fuzzy_lines, languages, mixing, near_duplicates, nearest_vectors, pieces, sharding, toxicity, weak_labels
from tesserae.llm.words import fold
from tesserae.sources.files import read_table


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 8 shards of near equal bytes, equal texts side by side."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    dealt = sharding.shard(docs, F.col("text_hash"), F.col("size"), shards=8)
    return dealt.select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word, symbol and repetition counts and its compression verdict."""
    judged = compression_rules.with_verdict(read_table(spark, tables_dir, "documents"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "ratio", "bad_chunks")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often, and into which of 8 shards, the mix of all sources takes every document."""
    planned = mixing.planned(read_table(spark, tables_dir, "documents"))
    return planned.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    return encoded(read_table(spark, tables_dir, "documents"), model_file)


def encoded(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, piece ids and decoded text of ``docs``.

    The model is ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names, unless a file is given.
    """
    model = pieces.read_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = docs.select("doc_id", pieces.encode(F.col("text"), model).alias("piece_ids"))
    return ids.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), pieces.decode(F.col("piece_ids"), model).alias("decoded"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language and all languages of every document. Each fourth of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = languages.learn(docs.where(fold(F.col("doc_id"), 4) != 2))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.detect(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The model learned from the labels of four fifths of the ids."""
    labels = read_table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return toxicity.learn(read_table(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document. Each fifth of the ids is held out from learning."""
    found = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        toxicity.score(F.col("text"), toxicity_model(spark, tables_dir)).alias("found"),
    )
    return found.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.toxic_words", "found.spans")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from rules that vote on all of them."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", weak_labels.score(F.col("text"), weak_labels.learn(docs)).alias("found")).select("doc_id", "found.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one that stays."""
    found = near_duplicates.grouped(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "class_id", "class_size", "first")


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated and nearly repeated lines."""
    found = fuzzy_lines.deduplicated(read_table(spark, tables_dir, "documents"))
    return found.select("row.doc_id", "text", F.col("removed").alias("n_removed"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings to every hundredth one, found among all."""
    return nearest_vectors.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
