"""File sources: Parquet tables, headered CSV, plain-text corpora and JSON-array files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def csv_scan(spark: SparkSession, path: str, header: bool = True, infer_schema: bool = True,
             schema: T.StructType | str | None = None, **options: str) -> DataFrame:
    """Read CSV files: column names from the header, types from the values.

    Inference costs an extra pass over the data; pass ``schema`` to skip it
    on large inputs. Empty fields read as null.
    """
    reader = spark.read.option("header", header).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(path)


BYTE_ORDER_MARK = "\ufeff"
_COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def text_scan(spark: SparkSession, path: str, keep_path: bool = False) -> DataFrame:
    """One row per line of every text file under ``path``: ``text`` (and ``path``).

    Lines end at ``\\n``; a ``\\r`` right before it is dropped too, so CRLF
    files read like LF files, while a ``\\r`` inside a line is kept. Empty
    lines and repeats are kept. Large files are read by several tasks, each of
    which takes a range of bytes.

    The line reader drops a byte-order mark at the start of a file. Such a file
    has more bytes than its lines account for, and its first line gets the
    mark back. Compressed files stay without it.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"),
        F.col("_metadata.file_size").alias("size"), F.col("_metadata.file_block_start").alias("start"))
    placed = lines.withColumn("at", F.when(F.col("start") == 0, F.monotonically_increasing_id()))
    files = placed.groupBy("path", "size").agg(F.sum(F.octet_length("line") + 1).alias("bytes"), F.min_by("line", "at").alias("line"))
    # A last line without its newline accounts for one byte too many.
    marked = files.where((F.col("size") - F.col("bytes") >= 2) & ~F.col("path").rlike(_COMPRESSED)).select("path", "line").persist()
    if not marked.isEmpty():
        # The order of lines is open, so any line equal to the first one may carry the mark.
        alike = lines.join(marked, ["path", "line"]).groupBy("path", "line").agg(F.count("*").alias("n"))
        copies = F.transform(F.sequence(F.lit(1), "n"), lambda i: F.when(i == 1, F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line")))
        lines = lines.join(marked, ["path", "line"], "left_anti").select("path", "line").union(alike.select("path", F.explode(copies)))
    out = lines.select("path", F.regexp_replace("line", "\r\\z", "").alias("text"))
    return out if keep_path else out.select("text")


JSON_CORRUPT = "_corrupt_record"


def json_array_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files that each hold one JSON array of records (or one bare object).

    Returns the records with ``schema``'s columns plus ``file_path`` and
    ``_corrupt_record``; a file that cannot be parsed gives one row whose
    ``_corrupt_record`` holds its text. Each file is parsed by one task, as
    a multi-line document cannot be split.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(JSON_CORRUPT, T.StringType())])
    df = (spark.read.schema(full).option("multiLine", True).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", JSON_CORRUPT)
          .option("recursiveFileLookup", True).json(path))
    return df.select(*[F.col(f"`{f.name}`") for f in schema.fields],
                     F.col("_metadata.file_path").alias("file_path"), JSON_CORRUPT)
