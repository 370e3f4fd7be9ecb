"""Streaming jobs over a landing directory of chat event files.

Each job takes the landing directory and a work folder (for checkpoints and
outputs), runs the stream over everything that has landed (``availableNow``:
all pending files, then stop; ``max_files_per_trigger`` bounds a micro-batch) and returns the
job's output read back as a DataFrame. Run against the same work folder again,
a job resumes from its checkpoint and processes only new files; pass
``available_now=False`` to keep a job running on a fixed trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import clustering as cl
from ..operators import events as evo
from ..sources.events import event_stream
from ..streaming import pipelines as pl
from ..streaming import sinks as sk

RECEIVED_SCHEMA = T.StructType([
    T.StructField("recv_id", T.LongType()),
    T.StructField("value", T.StringType()),
])


def finish(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def chat_event_stream_read(spark: SparkSession, landing: str, work: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """``value``: every landed line once, unparsed, stored by a checkpointed file sink."""
    stream = event_stream(spark, landing, max_files_per_trigger)
    out = f"{work}/lines"
    query = (stream.select("value").writeStream.format("parquet")
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start(out))
    finish(query)
    return spark.read.schema("value string").parquet(out)


def chat_archive_stream(spark: SparkSession, landing: str, work: str, prefix: str | None = None,
                        max_files_per_trigger: int | None = None,
                        emit=None) -> DataFrame:
    """Archive the landed feed batch by batch; ``batch_id, value`` read back from the archive."""
    prefix = prefix or f"{work}/archive/batch"
    stream = event_stream(spark, landing, max_files_per_trigger)
    finish(pl.archive_stream(stream, f"{work}/checkpoint", prefix, available_now=True,
                             emit=emit))
    return pl.read_archive(spark, prefix)


def _prediction_table_sink(prefix: str) -> sk.BatchFn:
    """Lossless companion of the text predictions: ``line, text, cluster`` as Parquet."""
    def sink(df: DataFrame, batch_id: int) -> None:
        target = sk.batch_dir(prefix, batch_id)
        (df.select(sk.prediction_line("text", "cluster").alias("line"), "text", "cluster")
         .write.mode("overwrite").parquet(target))
    return sink


def chat_live_scoring(spark: SparkSession, landing: str, model_path: str, work: str,
                      fmt: str = "parquet", max_files_per_trigger: int | None = None,
                      emit=None) -> DataFrame:
    """Label every landed message with the model stored at ``model_path``;
    ``text, cluster`` read back from the per-batch prediction folders."""
    model = cl.model_load(spark, model_path)
    prefix = f"{work}/predictions/batch"
    stream = event_stream(spark, landing, max_files_per_trigger)
    finish(pl.score_stream(stream, model, f"{work}/checkpoint", prefix, fmt=fmt,
                           available_now=True, emit=emit))
    return spark.read.format(fmt).schema("text string, cluster int").load(f"{prefix}-*")


def prediction_text_lines(spark: SparkSession, landing: str, model_path: str, work: str,
                          max_files_per_trigger: int | None = None, emit=None) -> DataFrame:
    """Write predictions as ``(text,cluster)`` text lines per batch, plus a lossless
    Parquet copy of each line; ``line`` read back from the Parquet copy."""
    model = cl.model_load(spark, model_path)
    text_prefix = f"{work}/predictions/batch"
    table_prefix = f"{work}/prediction-lines/batch"
    stream = event_stream(spark, landing, max_files_per_trigger)
    scored = pl.scored_messages(stream, model)
    sink = sk.fan_out(sk.batch_preview_sink(10, emit), sk.prediction_sink(text_prefix, "text"),
                      _prediction_table_sink(table_prefix))
    for prefix in (text_prefix, table_prefix):
        pl.guard_output(spark, f"{work}/checkpoint", f"{prefix}-*")
    finish(pl._start(scored, sink, f"{work}/checkpoint", None, True))
    return spark.read.schema("line string, text string, cluster int").parquet(
        f"{table_prefix}-*").select("line")


def _run_totals(spark: SparkSession, agg: DataFrame, work: str, keys: list[str],
                schema: str) -> DataFrame:
    log = f"{work}/updates"
    finish(pl.running_aggregate(agg, log, f"{work}/checkpoint", available_now=True))
    return pl.latest_rows(spark, log, keys, schema)


def stream_cluster_counts(spark: SparkSession, landing: str, model_path: str, work: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """``cluster, messages``: running message counts per cluster of a stored model."""
    model = cl.model_load(spark, model_path)
    stream = event_stream(spark, landing, max_files_per_trigger)
    return _run_totals(spark, pl.cluster_totals(stream, model), work, ["cluster"],
                       "cluster int, messages long")


def stream_event_type_counts(spark: SparkSession, landing: str, work: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """``event_type, events``: running counts of valid objects by exact type."""
    stream = event_stream(spark, landing, max_files_per_trigger)
    return _run_totals(spark, pl.event_type_totals(stream), work, ["event_type"],
                       "event_type string, events long")


def stream_channel_minute_counts(spark: SparkSession, landing: str, work: str,
                                 max_files_per_trigger: int | None = None,
                                 lateness: str | None = None) -> DataFrame:
    """``channel, minute, messages``: running counts by the message's own minute."""
    stream = event_stream(spark, landing, max_files_per_trigger)
    return _run_totals(spark, pl.channel_minute_totals(stream, lateness), work,
                       ["channel", "minute"], "channel string, minute timestamp, messages long")


def stream_user_sessions(spark: SparkSession, landing: str, work: str, silence: str = "30 minutes",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """``user, started_at, ended_at, messages``: each user's messages between silences.

    Every batch writes all sessions, because a late message may join two that
    earlier batches gave.
    """
    stream = event_stream(spark, landing, max_files_per_trigger)
    log = f"{work}/updates"
    finish(pl.running_aggregate(pl.user_sessions(stream, silence), log, f"{work}/checkpoint",
                                available_now=True, output_mode="complete"))
    return pl.last_batch(spark, log, "user string, started_at timestamp, ended_at timestamp, messages long")


def stream_message_dedup(spark: SparkSession, landing: str, work: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """``recv_id, channel, ts, text``: the first arrival of each message identity.

    The landing files carry the receive sequence with each raw line
    (``recv_id, value``), which defines arrival order. The stream remembers a
    digest and the smallest ``recv_id`` of each identity; the texts are read
    from the landing files afterwards.
    """
    stream = event_stream(spark, landing, max_files_per_trigger, fmt="parquet",
                          schema=RECEIVED_SCHEMA)
    first = _run_totals(spark, pl.first_arrivals(stream), work, ["identity"],
                        "identity string, recv_id long")
    landed = spark.read.schema(RECEIVED_SCHEMA).parquet(landing)
    messages = evo.messages(landed, keep=("recv_id",), fields=("channel", "ts", "text"))
    return messages.join(first.select("recv_id"), "recv_id", "left_semi")


def train_then_score_stream(spark: SparkSession, training: DataFrame, landing: str, work: str,
                            k: int = 4, seed: int = 42, max_files_per_trigger: int | None = None,
                            emit=None) -> DataFrame:
    """Train on ``training.text``, save the model, then label the landed feed with it.

    The model is saved (and read back) before the stream starts; returns
    ``text, cluster`` from the stored predictions.
    """
    model_path = f"{work}/model"
    cl.train_or_load(spark, training, model_path, k=k, seed=seed)
    return chat_live_scoring(spark, landing, model_path, f"{work}/scoring",
                             max_files_per_trigger=max_files_per_trigger, emit=emit)
