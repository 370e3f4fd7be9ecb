"""Micro-batch sinks for ``foreachBatch``.

Every sink is a function ``(batch_df, batch_id) -> None``. Output for a
batch goes to a folder named after the batch id, which is the same when a
batch is replayed after a failure; what an earlier attempt left there is
replaced. A replay always runs in full, as Spark must compute the batch again to
commit the state of aggregations. That makes every sink idempotent, which
together with a replayable source and a checkpoint gives exactly-once output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BatchFn = Callable[[DataFrame, int], None]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs_path(spark, path)
    return bool(fs.exists(p))


def batch_dir(prefix: str, batch_id: int) -> str:
    return f"{prefix}-{batch_id}"


def batch_text_sink(prefix: str, value_col: str = "value") -> BatchFn:
    """Write each batch's ``value_col`` to ``<prefix>-<batch_id>/``, one record per line.

    A batch with no rows still gives a readable, empty folder.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        target = batch_dir(prefix, batch_id)
        df.select(F.col(value_col).cast("string").alias("value")).write.mode(
            "overwrite").option("lineSep", "\n").text(target)
    return sink


def batch_preview_sink(n: int = 10, emit: Callable[[int, list], None] | None = None) -> BatchFn:
    """Show up to ``n`` records of every batch (printed unless ``emit`` is given)."""
    def default_emit(batch_id: int, rows: list) -> None:
        print(f"-------- batch {batch_id}: first {len(rows)} records")
        for r in rows:
            print(tuple(r) if len(r) > 1 else r[0])

    out = emit or default_emit

    def sink(df: DataFrame, batch_id: int) -> None:
        out(batch_id, df.limit(n).collect())
    return sink


PREDICTION_FORMATS = ("text", "json", "parquet")


def prediction_line(text_col: str = "text", cluster_col: str = "cluster"):
    """``(text,cluster)``: the text unescaped and the cluster in decimal."""
    return F.concat(F.lit("("), F.col(text_col), F.lit(","),
                    F.col(cluster_col).cast("string"), F.lit(")"))


def prediction_lines(df: DataFrame, text_col: str = "text", cluster_col: str = "cluster") -> DataFrame:
    """One column ``line`` holding :func:`prediction_line` of each row."""
    return df.select(prediction_line(text_col, cluster_col).alias("line"))


def prediction_sink(prefix: str, fmt: str = "text", text_col: str = "text",
                    cluster_col: str = "cluster") -> BatchFn:
    """Write each batch's predictions under ``<prefix>-<batch_id>``.

    ``text`` writes ``(text,cluster)`` lines (a text with newlines spans
    several lines); ``json`` and ``parquet`` keep ``text`` and ``cluster`` as
    columns and read back losslessly.
    """
    if fmt not in PREDICTION_FORMATS:
        raise ValueError(f"unknown prediction format {fmt!r}")

    def sink(df: DataFrame, batch_id: int) -> None:
        target = batch_dir(prefix, batch_id)
        if fmt == "text":
            prediction_lines(df, text_col, cluster_col).write.mode("overwrite").text(target)
        else:
            df.select(text_col, cluster_col).write.mode("overwrite").format(fmt).save(target)
    return sink


def update_log_sink(path: str) -> BatchFn:
    """Append each batch of an ``update``-mode aggregation to ``<path>/batch=<id>``.

    The current value of a key is its row from the highest batch; see
    :func:`tesserae.streaming.pipelines.latest_rows`.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        target = f"{path}/batch={batch_id}"
        df.write.mode("overwrite").parquet(target)
    return sink


def fan_out(*sinks: BatchFn) -> BatchFn:
    """Run several sinks on one batch, computing the batch once."""
    def sink(df: DataFrame, batch_id: int) -> None:
        if len(sinks) == 1:
            sinks[0](df, batch_id)
            return
        cached = df.persist()
        try:
            for s in sinks:
                s(cached, batch_id)
        finally:
            cached.unpersist()
    return sink
