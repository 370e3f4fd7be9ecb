"""The chat feed as a typed table, split by day, that further loads add to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import events as ev
from ..operators import events
from ..session import path_exists, scratch_path
from .chat import chat

HISTORY_COLUMNS = ("recv_id", "day", "happened_at", "type", "subtype", "channel", "user", "text")


def history_rows(feed: DataFrame) -> DataFrame:
    """The typed rows of a feed's valid events, with a ``line_key`` that redeliveries share.

    An event that tells when it happened is the same if its whole line is. Other
    equal lines may be separate events, so each of them has a key of its own. Of
    the rows with one key only the first to arrive stays.
    """
    parsed = events.with_parsed(feed, keep=("recv_id", "arrived_at", "source_key")).where(F.col("_p").isNotNull())
    event = F.col("_p")
    timed = parsed.withColumn("happened_at", ev.epoch_seconds_to_timestamp(F.coalesce(event["ts"], event["event_ts"])))
    key = F.when(F.col("happened_at").isNotNull(), F.sha2("value", 256)).otherwise(F.col("recv_id").cast("string"))
    typed = timed.select(
        "recv_id", F.to_date("arrived_at").alias("day"), "happened_at", event["type"].alias("type"), event["subtype"].alias("subtype"),
        F.col("source_key").alias("channel"), event["user"].alias("user"), event["text"].alias("text"), key.alias("line_key"))
    # Spark keeps one row of each key per task before the shuffle, so a line that is sent again and again stays cheap.
    arrival = F.row_number().over(Window.partitionBy("line_key").orderBy("recv_id"))
    return typed.withColumn("arrival", arrival).where("arrival = 1").drop("arrival")


def append_new(rows: DataFrame, path: str, key: str, split_by: str) -> DataFrame:
    """Add to the table at ``path`` those ``rows`` whose ``key`` it doesn't have yet, and return all of it."""
    table = rows.sparkSession.read.schema(rows.schema)
    if path_exists(rows.sparkSession, path):
        rows = rows.join(table.parquet(path).select(key), key, "left_anti")
    # Rows of a day are gathered into few files; a large day is still written by several tasks.
    rows.hint("rebalance", split_by).write.partitionBy(split_by).mode("append").parquet(path)
    return table.parquet(path)


def load_history(feed: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Add the events of ``feed`` to the history at ``table_path`` and its corrupt lines to ``quarantine_path``.

    Loading the same lines again changes nothing, also after a load that broke
    off. Feeds are to be loaded in the order in which they arrived.
    """
    bad = events.corrupt_events(feed.select("recv_id", "landing_file", "arrived_at", "value"))
    append_new(bad.withColumn("day", F.to_date("arrived_at")), quarantine_path, "recv_id", "day")
    return append_new(history_rows(feed), table_path, "line_key", "day").select(*HISTORY_COLUMNS)


def chat_history_table(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Load the whole feed into a history table (a new one, unless a path is given) and return it."""
    path = table_path or scratch_path(spark, "history")
    feed = chat(spark, base_dir, "recv_id", "landing_file", "arrived_at", "source_key", "value")
    return load_history(feed, path, f"{path}-quarantine")


# ---------------------------------------------------------------- reference SQL

CHAT_HISTORY_TABLE_SQL = r"""
WITH parsed AS (
  SELECT recv_id, arrived_at::DATE AS day, source_key AS channel, value,
         value->>'type' AS type, value->>'subtype' AS subtype, value->>'user' AS "user", value->>'text' AS text,
         make_timestamp((TRY_CAST(coalesce(value->>'ts', value->>'event_ts') AS DECIMAL(24,6)) * 1000000)::BIGINT) AS happened_at
  FROM chat_events WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
SELECT recv_id, day, happened_at, type, subtype, channel, "user", text FROM parsed
QUALIFY happened_at IS NULL OR row_number() OVER (PARTITION BY value ORDER BY recv_id) = 1"""
