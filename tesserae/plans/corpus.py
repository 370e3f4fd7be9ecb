"""Jobs over the training corpus (``corpus_lines``): bigrams, hashed features, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..operators import features as ft
from ..operators import relational
from ..session import spread
from ..sources import files


def corpus(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """The corpus with only ``cols`` (default all), spread over the cluster."""
    lines = files.read_table(spark, base_dir, "corpus_lines")
    return spread(lines.select(*cols) if cols else lines)


def language_of(source_file: str = "source_file"):
    """The second path segment of ``corpus/<language>/<file>``, exactly as written."""
    return F.split(F.col(source_file), "/", -1).getItem(1)


def char_bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, bigrams``: each line's overlapping code-point pairs in order."""
    return corpus(spark, base_dir, "line_id", "text").select("line_id", tx.char_bigrams("text").alias("bigrams"))


def poly31_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, bucket, tf`` for the ``poly31`` scheme with 1,000 buckets."""
    lines = corpus(spark, base_dir, "line_id", "text")
    return ft.hashed_term_counts(lines, "line_id", "text", ft.POLY31)


def murmur3_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, bucket, tf`` for the ``murmur3`` scheme with 1,000 buckets."""
    lines = corpus(spark, base_dir, "line_id", "text")
    return ft.hashed_term_counts(lines, "line_id", "text", ft.MURMUR3)


def normalized_term_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, bucket, weight``: ``poly31`` counts scaled to unit length per line."""
    lines = corpus(spark, base_dir, "line_id", "text")
    return ft.normalized_term_weights(lines, "line_id", "text", ft.POLY31)


def corpus_bigram_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """``bigram, occurrences, lines`` over the whole corpus.

    Each line's bigrams are counted inside the row first (sort, then runs),
    so the shuffle by bigram carries one partial row per bigram and task
    even for the most common bigrams.
    """
    lines = corpus(spark, base_dir, "text")
    sorted_bg = lines.select(F.sort_array(tx.char_bigrams("text")).alias("_s"))
    runs = sorted_bg.select(F.array_distinct("_s").alias("_b"),
                            tx.run_lengths(tx.run_starts("_s"), F.size("_s")).alias("_n"))
    pairs = runs.select(F.inline(F.arrays_zip(F.col("_b").alias("bigram"),
                                              F.col("_n").alias("n"))))
    return pairs.groupBy("bigram").agg(F.sum("n").alias("occurrences"),
                                       F.count(F.lit(1)).alias("lines"))


def corpus_language_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``language, lines, characters, bigrams``: how much text, and how many
    distinct bigrams, the corpus has in each language.

    Bigrams are made distinct per line and per task before the shuffle.
    """
    lines = corpus(spark, base_dir, "source_file", "text").withColumn("language", language_of())
    sizes = lines.groupBy("language").agg(F.count(F.lit(1)).alias("lines"),
                                          F.sum(F.length("text")).alias("characters"))
    bigrams = (lines.select("language", F.explode(F.array_distinct(tx.char_bigrams("text"))).alias("bigram"))
               .distinct().groupBy("language").agg(F.count(F.lit(1)).alias("bigrams")))
    return (sizes.join(bigrams.withColumnRenamed("language", "_of"),
                       F.col("language").eqNullSafe(F.col("_of")), "left")
            .select("language", "lines", "characters",
                    F.coalesce("bigrams", F.lit(0)).cast("long").alias("bigrams")))


def corpus_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``text, occurrences, files`` for every exact text found on two or more lines."""
    lines = files.read_table(spark, base_dir, "corpus_lines").select("text", "source_file")
    per_file = lines.groupBy("text", "source_file").agg(F.count(F.lit(1)).alias("_n"))
    return (per_file.groupBy("text")
            .agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("files"))
            .where(F.col("occurrences") >= 2))


def keyed_sample_corpus(spark: SparkSession, base_dir: str, fraction: float = 0.1) -> DataFrame:
    """``line_id, text`` for a partitioning-proof 10% sample keyed on ``line_id``."""
    return relational.keyed_sample(files.read_table(spark, base_dir, "corpus_lines").select("line_id", "text"),
                                   "line_id", fraction)


def bernoulli_sample_corpus(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                            seed: int = 42) -> DataFrame:
    """``line_id, text``: each line kept independently with probability ``fraction``."""
    return relational.bernoulli_sample(files.read_table(spark, base_dir, "corpus_lines").select("line_id", "text"),
                                       fraction, seed)


def corpus_text_scan(spark: SparkSession, path: str) -> DataFrame:
    """``text``: every line of every text file under ``path`` (see :func:`files.text_scan`)."""
    return files.text_scan(spark, path)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables, stating what the jobs above return.

def _poly31(source: str, key: str) -> str:
    from .chat import poly31_counts_duckdb_cte
    return poly31_counts_duckdb_cte(source, key)


CHAR_BIGRAMS_SQL = """
SELECT line_id,
       CASE WHEN length(text) = 1 THEN [text]
            ELSE list_transform(range(1, length(text)), lambda i: substring(text, i, 2)) END
       AS bigrams
FROM corpus_lines"""
POLY31_TERM_COUNTS_SQL = ("WITH " + _poly31("corpus_lines", "line_id")
                          + "SELECT line_id, bucket, tf FROM tf")
NORMALIZED_TERM_WEIGHTS_SQL = ("WITH " + _poly31("corpus_lines", "line_id") + """
SELECT line_id, bucket, tf / sqrt(sum(tf * tf) OVER (PARTITION BY line_id)) AS weight FROM tf""")
CORPUS_BIGRAM_TOTALS_SQL = """
WITH b AS (SELECT line_id, unnest(CASE WHEN length(text) = 1 THEN [text]
                   ELSE list_transform(range(1, length(text)), lambda i: substring(text, i, 2))
                   END) AS bigram
           FROM corpus_lines)
SELECT bigram, count(*)::BIGINT AS occurrences, count(DISTINCT line_id)::BIGINT AS lines
FROM b GROUP BY bigram"""
CORPUS_DUPLICATE_LINES_SQL = """
SELECT text, count(*)::BIGINT AS occurrences, count(DISTINCT source_file)::BIGINT AS files
FROM corpus_lines GROUP BY text HAVING count(*) >= 2"""
KEYED_SAMPLE_CORPUS_SQL = """
SELECT line_id, text FROM corpus_lines
WHERE ('0x' || left(md5(line_id::VARCHAR), 8))::BIGINT / 4294967296.0 < 0.1"""

CORPUS_LANGUAGE_LINES_SQL = r"""
WITH l AS (SELECT string_split(source_file, '/')[2] AS language, text FROM corpus_lines),
b AS (SELECT DISTINCT language, substr(text, i::BIGINT, 2) AS bigram
      FROM l, unnest(range(1, greatest(length(text), 2))) r(i) WHERE length(text) > 0)
SELECT language, count(*)::BIGINT AS lines, sum(length(text))::BIGINT AS characters,
       (SELECT count(*) FROM b WHERE b.language = l.language)::BIGINT AS bigrams
FROM l GROUP BY language"""
