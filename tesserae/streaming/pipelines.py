"""Structured Streaming jobs over a feed of raw chat events.

Every job needs a checkpoint folder; the source offsets (and, for the
aggregating jobs, the keyed state) live there, so a stopped job restarts where
it left off and neither loses nor repeats records. Jobs accept any streaming
DataFrame with a ``value`` column (see :func:`tesserae.sources.events.event_stream`).

Aggregating jobs run in ``update`` mode: each micro-batch writes only the
keys whose totals changed to an update log, and :func:`latest_rows` reads the
current totals back. State lives in Spark's state store, partitioned by key
like any aggregation, and is pre-aggregated per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import events as ev
from ..operators import events as evo
from ..operators.clustering import CentreModel, with_clusters
from . import sinks as sk

DEFAULT_TRIGGER = "5 seconds"


def checkpoint_is_fresh(spark: SparkSession, checkpoint: str) -> bool:
    """True when ``checkpoint`` has no committed offsets yet."""
    fs, p, jvm = sk._fs_path(spark, f"{checkpoint}/offsets")
    if not fs.exists(p):
        return True
    return len(fs.listStatus(p)) == 0


def guard_output(spark: SparkSession, checkpoint: str, pattern: str) -> None:
    """Refuse a new checkpoint while folders matching ``pattern`` hold older output."""
    fs, p, _ = sk._fs_path(spark, pattern)
    if checkpoint_is_fresh(spark, checkpoint) and fs.globStatus(p):
        raise ValueError(f"{pattern} already holds output but the checkpoint {checkpoint} "
                         "is new; batch ids would restart at 0 and mix with old output")


def _start(df: DataFrame, fn: sk.BatchFn, checkpoint: str, trigger: str | None,
           available_now: bool, output_mode: str = "append",
           query_name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def archive_stream(stream: DataFrame, checkpoint: str, prefix: str | None = None,
                   trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                   preview_rows: int = 10,
                   emit: Callable[[int, list], None] | None = None) -> StreamingQuery:
    """Cut raw events into micro-batches, preview each, and store each unparsed.

    With ``prefix`` every batch that runs is written to
    ``<prefix>-<batch_id>/`` (an empty batch gives an empty folder); without
    it, batches are only previewed and nothing is written. Nothing is parsed,
    filtered or deduplicated. Starting a new checkpoint over a prefix that
    already holds output is refused.
    """
    spark = stream.sparkSession
    if prefix:
        guard_output(spark, checkpoint, f"{prefix}-*")
    outputs = [sk.batch_preview_sink(preview_rows, emit)]
    if prefix:
        outputs.append(sk.batch_text_sink(prefix))
    return _start(stream.select("value"), sk.fan_out(*outputs), checkpoint, trigger,
                  available_now)


def read_archive(spark: SparkSession, prefix: str) -> DataFrame:
    """All archived batches under ``<prefix>-*``: ``batch_id, value``, one row per stored line."""
    files = (spark.read.option("lineSep", "\n").text(f"{prefix}-*")
             .select(F.col("_metadata.file_path").alias("_f"), "value"))
    bid = F.regexp_extract("_f", r"-(\d+)/[^/]*$", 1).cast("long")
    return files.select(bid.alias("batch_id"), "value")


def scored_messages(stream: DataFrame, model: CentreModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Message events of a raw feed with the nearest centre: ``keep..., text, cluster``.

    Corrupt lines and other events give no row, so a bad line never fails a
    batch. Works on batch and streaming DataFrames alike.
    """
    msgs = evo.messages(stream, keep=keep, fields=("text",))
    return with_clusters(msgs, model, "text").select(*keep, "text", "cluster")


def score_stream(stream: DataFrame, model: CentreModel, checkpoint: str,
                 prefix: str | None = None, fmt: str = "text",
                 trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                 preview_rows: int = 10,
                 emit: Callable[[int, list], None] | None = None) -> StreamingQuery:
    """Label each live message with a fixed model, preview, and optionally store.

    With ``prefix`` each batch's predictions go to ``<prefix>-<batch_id>`` in
    ``fmt`` (``text`` lines ``(text,cluster)``, or lossless ``json`` /
    ``parquet``). The model is compiled into the query and never updated.
    """
    spark = stream.sparkSession
    if prefix:
        guard_output(spark, checkpoint, f"{prefix}-*")
    outputs = [sk.batch_preview_sink(preview_rows, emit)]
    if prefix:
        outputs.append(sk.prediction_sink(prefix, fmt))
    return _start(scored_messages(stream, model), sk.fan_out(*outputs), checkpoint,
                  trigger, available_now)


def running_aggregate(agg: DataFrame, log_path: str, checkpoint: str,
                      trigger: str | None = DEFAULT_TRIGGER,
                      available_now: bool = False, output_mode: str = "update") -> StreamingQuery:
    """Run a streaming aggregation into an update log at ``log_path``.

    In ``complete`` mode each batch holds all rows and not only the changed ones. Starting a new checkpoint over a log that is in use is refused.
    """
    guard_output(agg.sparkSession, checkpoint, f"{log_path}/batch=*")
    return _start(agg, sk.update_log_sink(log_path), checkpoint, trigger, available_now,
                  output_mode=output_mode)


def latest_rows(spark: SparkSession, log_path: str, key_cols: list[str],
                schema: str | None = None) -> DataFrame:
    """Current rows of an update log: for each key, its row from the highest batch."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch long")
    log = reader.parquet(log_path)
    value_cols = [c for c in log.columns if c not in key_cols and c != "batch"]
    # max_by is combined per task before the shuffle, so a key updated in
    # every batch costs one row per task, not one row per batch.
    latest = log.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), "batch").alias("_latest"))
    return latest.select(*key_cols, *[F.col("_latest")[c].alias(c) for c in value_cols])


def last_batch(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    """The rows that the latest batch of a ``complete`` aggregation wrote."""
    log = spark.read.schema(schema + ", batch long").parquet(log_path)
    newest = log.agg(F.max("batch")).first()[0]
    return log.where(F.col("batch") == F.lit(newest)).drop("batch")


def event_type_totals(stream: DataFrame) -> DataFrame:
    """Streaming counts of valid JSON objects by exact type: ``event_type, events``."""
    return evo.event_type_counts(stream)


def cluster_totals(stream: DataFrame, model: CentreModel) -> DataFrame:
    """Streaming counts of messages per nearest centre: ``cluster, messages``."""
    return (scored_messages(stream, model).groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("messages")))


def channel_minute_totals(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Streaming message counts per channel and minute of the message's own ``ts``.

    Late messages update the minute they belong to. Without ``lateness`` no
    line is ever dropped and state keeps every (channel, minute); with it,
    a watermark of that delay bounds the state and drops lines older than it.
    """
    msgs = evo.messages(stream, fields=("channel", "ts"))
    timed = msgs.select("channel", ev.epoch_seconds_to_timestamp("ts").alias("event_time"))
    timed = timed.where(F.col("channel").isNotNull() & F.col("event_time").isNotNull())
    if lateness:
        timed = timed.withWatermark("event_time", lateness)
    return (timed.groupBy("channel", F.date_trunc("minute", "event_time").alias("minute"))
            .agg(F.count(F.lit(1)).alias("messages")))


def user_sessions(stream: DataFrame, silence: str = "30 minutes") -> DataFrame:
    """Streaming sessions of each user: ``user, started_at, ended_at, messages``.

    Messages belong together while each follows the one before by at most
    ``silence``, by their own ``ts`` and over all channels. State keeps every
    session, so a late message can still extend one or join two.
    """
    msgs = evo.messages(stream, fields=("user", "ts"))
    timed = msgs.select("user", ev.epoch_seconds_to_timestamp("ts").alias("sent_at")).where("user IS NOT NULL AND sent_at IS NOT NULL")
    found = timed.groupBy("user", F.session_window("sent_at", silence)).agg(
        F.min("sent_at").alias("started_at"), F.max("sent_at").alias("ended_at"), F.count(F.lit(1)).alias("messages"))
    return found.drop("session_window")


def first_arrivals(stream: DataFrame, order_col: str = "recv_id") -> DataFrame:
    """Streaming first arrival of each message identity (its ``channel`` and ``ts``).

    Gives a digest of each identity and its smallest ``order_col``, whatever
    the batching; state holds no text. Messages lacking a channel or ts are
    each their own identity, so all are kept.
    """
    msgs = evo.messages(stream, keep=(order_col,), fields=("channel", "ts"))
    identity = F.when(F.col("channel").isNotNull() & F.col("ts").isNotNull(),
                      F.to_json(F.struct("channel", "ts"))).otherwise(
        F.concat(F.lit("#"), F.col(order_col).cast("string")))
    return msgs.groupBy(F.md5(identity).alias("identity")).agg(F.min(order_col).alias(order_col))
