"""The chat's messages as they stand now, after all edits and deletions in the feed."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import events as ev
from ..operators import events
from ..session import scratch_path
from .chat import chat

# Both are read as JSON text; the edited message is parsed on its own.
NESTED_FIELDS = T.StructType([T.StructField("message", T.StringType()), T.StructField("deleted_ts", T.StringType())])


def message_changes(feed: DataFrame) -> DataFrame:
    """What the lines of ``feed`` (``recv_id, value``) say about each message.

    One row per ``channel`` and ``ts``: whether a line deletes the message, and
    the ``version`` that counts, null if there is only a deletion. An edit
    counts before the post, a later edit before an earlier one, and among equal
    ones the first to arrive.
    """
    event = F.col("_p")
    parsed = events.with_parsed(feed, keep=("recv_id",), extra=NESTED_FIELDS).where(event["type"] == ev.MESSAGE_TYPE)
    inner = F.from_json(event["message"], "ts string, text string, user string")
    edits = F.coalesce(event["subtype"] == "message_changed", F.lit(False))
    deletes = F.coalesce(event["subtype"] == "message_deleted", F.lit(False))

    def field(name: str) -> Column:
        return F.when(edits, ev.written(inner[name])).otherwise(event[name])

    lines = parsed.select(
        event["channel"].alias("channel"),
        F.when(deletes, event["deleted_ts"]).otherwise(field("ts")).alias("ts"),
        deletes.alias("deleted"),
        F.when(~deletes, F.struct(
            edits.alias("edited"),
            F.when(edits, event["ts"].try_cast("decimal(38,12)")).alias("edited_at"),
            (-F.col("recv_id")).alias("earliness"),
            field("text").alias("text"),
            field("user").alias("user"))).alias("version"))
    known = lines.where("channel IS NOT NULL AND ts IS NOT NULL AND (deleted OR version.text IS NOT NULL)")
    return merged_changes(known)


def merged_changes(changes: DataFrame) -> DataFrame:
    """One row per message out of any number. Order and repeats make no difference."""
    return changes.groupBy("channel", "ts").agg(F.max("deleted").alias("deleted"), F.max("version").alias("version"))


def update_messages(feed: DataFrame, path: str) -> DataFrame:
    """Apply the lines of ``feed`` to the messages kept under ``path`` and return the current ones.

    Each load adds its changes to ``<path>/changes`` and writes the messages as
    they stand then to a new folder beside it. Loads may come in any order, and
    a repeated or broken-off load does no harm.
    """
    changes = message_changes(feed)
    changes.write.mode("append").parquet(f"{path}/changes")
    known = merged_changes(feed.sparkSession.read.schema(changes.schema).parquet(f"{path}/changes"))
    current = known.where("NOT deleted").select("channel", "ts", "version.user", "version.text", "version.edited")
    table = f"{path}/current-{uuid.uuid4().hex[:12]}"
    current.write.parquet(table)
    return feed.sparkSession.read.schema(current.schema).parquet(table)


def chat_current_messages(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """``channel, ts, user, text, edited`` of every message that was not deleted, after the whole feed."""
    return update_messages(chat(spark, base_dir, "recv_id", "value"), path or scratch_path(spark, "messages"))


# ---------------------------------------------------------------- reference SQL

CHAT_CURRENT_MESSAGES_SQL = """
WITH lines AS (
  SELECT recv_id, value->>'channel' AS channel, value->>'ts' AS sent_at, coalesce(value->>'subtype', '') AS subtype, value
  FROM chat_events
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' AND value->>'type' = 'message' ELSE false END),
versions AS (
  SELECT recv_id, channel, sent_at, subtype = 'message_changed' AS edited,
         CASE WHEN edited THEN value->'message'->>'ts' ELSE sent_at END AS ts,
         CASE WHEN edited THEN value->'message'->>'user' ELSE value->>'user' END AS "user",
         CASE WHEN edited THEN value->'message'->>'text' ELSE value->>'text' END AS text
  FROM lines WHERE subtype <> 'message_deleted')
SELECT channel, ts, "user", text, edited FROM versions v
WHERE channel IS NOT NULL AND ts IS NOT NULL AND text IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM lines d WHERE d.subtype = 'message_deleted' AND d.channel = v.channel AND d.value->>'deleted_ts' = v.ts)
QUALIFY row_number() OVER (PARTITION BY channel, ts
  ORDER BY edited DESC, CASE WHEN edited THEN TRY_CAST(sent_at AS DECIMAL(38,12)) END DESC NULLS LAST, recv_id) = 1"""
