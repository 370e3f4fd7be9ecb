"""Batch jobs over the stored chat feed (``chat_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx, events, features as ft, relational
from ..operators.clustering import assign_clusters, models_from_table
from ..functions import events as ev
from ..session import scratch_path, spread
from ..sources import files


def chat(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """The feed with only ``cols`` (default all), spread over the cluster for parsing."""
    feed = files.read_table(spark, base_dir, "chat_events")
    return spread(feed.select(*cols) if cols else feed)


def parse_chat_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """``recv_id, type, text, corrupt`` for every line of the feed."""
    return events.parse_events(chat(spark, base_dir, "recv_id", "value"), keep=("recv_id",),
                               fields=("type", "text"))


def chat_message_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``recv_id, text`` of every message event, text unchanged."""
    return events.messages(chat(spark, base_dir, "recv_id", "value"), keep=("recv_id",),
                           fields=("text",))


def quarantine_corrupt_events(spark: SparkSession, feed: DataFrame, out_path: str) -> DataFrame:
    """Write the corrupt lines of ``feed`` to their own table at ``out_path`` and return it."""
    bad = events.corrupt_events(feed.select("recv_id", "landing_file", "arrived_at", "value"))
    bad.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def corrupt_event_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """``recv_id, landing_file, arrived_at, value`` of lines that are not one JSON object.

    The lines are written to a quarantine table under the session's shared
    folder; a bad line never fails the job.
    """
    return quarantine_corrupt_events(spark, chat(spark, base_dir),
                                     scratch_path(spark, "quarantine"))


def event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``event_type, events``: valid JSON objects per exact type (null when missing)."""
    return events.event_type_counts(chat(spark, base_dir, "value"))


def chat_message_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """``hits, total, share``: message lines out of all lines."""
    feed = events.with_parsed(chat(spark, base_dir, "value"))
    return relational.predicate_share(feed, ev.is_message("_p"))


def channel_message_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``channel, messages``: message lines per channel (null channel is one group).

    A hot channel is combined per task before the shuffle, so it costs one
    row per task however large it is.
    """
    msgs = events.messages(chat(spark, base_dir, "value"), fields=("channel",))
    return msgs.groupBy("channel").agg(F.count(F.lit(1)).alias("messages"))


def approx_distinct_message_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """``users``: estimated distinct posters of messages (HyperLogLog++, ~1% error)."""
    msgs = events.messages(chat(spark, base_dir, "value"), fields=("user",))
    return approx.approx_distinct(msgs, "user", alias="users")


def message_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``recv_id, bucket, tf``: ``poly31`` bigram counts of every message."""
    msgs = events.messages(chat(spark, base_dir, "recv_id", "value"), keep=("recv_id",),
                           fields=("text",))
    return ft.hashed_term_counts(msgs, "recv_id", "text", ft.POLY31)


def assign_clusters_messages(spark: SparkSession, base_dir: str, model_id: int = 1) -> DataFrame:
    """``recv_id, cluster``: every stored message labelled with a stored model."""
    centres = files.read_table(spark, base_dir, "model_centers")
    model = models_from_table(centres.where(F.col("model_id") == model_id))[model_id]
    msgs = events.messages(chat(spark, base_dir, "recv_id", "value"), keep=("recv_id",),
                           fields=("text",))
    return assign_clusters(msgs, model, "text", keep=("recv_id",))


def _micros(col: str):
    # Feed timestamps carry no zone. They are UTC, whatever the session's zone is.
    return F.unix_micros(F.concat(F.col(col).cast("timestamp_ntz").cast("string"), F.lit("Z")).cast("timestamp"))


def redelivered_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``recv_id, first_recv_id, delay_seconds`` for every non-blank line whose exact
    value already arrived under a smaller receive id.

    Lines are keyed by the SHA-256 digest of their value, so the two shuffles
    move a 64-character key instead of raw lines of any length. The first
    arrival per key is a partial aggregate (a value repeated very often costs
    one row per task), joined back on the key; adaptive execution splits a
    join key that is much larger than the rest.
    """
    feed = (files.read_table(spark, base_dir, "chat_events")
            .select("recv_id", "arrived_at", "value").where(~ev.is_blank("value"))
            .select("recv_id", "arrived_at", F.sha2("value", 256).alias("_key")))
    firsts = (feed.groupBy("_key").agg(F.min(F.struct("recv_id", "arrived_at")).alias("_first"),
                                       F.count(F.lit(1)).alias("_n"))
              .where("_n > 1"))
    joined = feed.join(firsts, "_key").where(F.col("recv_id") > F.col("_first.recv_id"))
    delay = _micros("arrived_at") - _micros("_first.arrived_at")
    return joined.select("recv_id", F.col("_first.recv_id").alias("first_recv_id"),
                         (delay / F.lit(1e6)).alias("delay_seconds"))


def message_lateness(spark: SparkSession, base_dir: str, late_after_seconds: int = 300) -> DataFrame:
    """``channel, day, messages, late, max_delay_seconds`` per channel and UTC day of
    the message's own ``ts``: how many messages arrived, how many arrived more
    than ``late_after_seconds`` after their ts, and the largest delay. Sizes the
    lateness bound of streaming aggregations."""
    msgs = events.messages(chat(spark, base_dir, "arrived_at", "value"), keep=("arrived_at",),
                           fields=("channel", "ts"))
    timed = msgs.select("channel", "arrived_at",
                        ev.epoch_seconds_to_timestamp("ts").alias("event_time"))
    timed = timed.where(F.col("channel").isNotNull() & F.col("event_time").isNotNull())
    delay = (_micros("arrived_at") - F.unix_micros("event_time")) / F.lit(1e6)
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int"))
    return (timed.groupBy("channel", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(delay > late_after_seconds).cast("long").alias("late"),
                 F.max(delay).alias("max_delay_seconds")))

# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables, stating what the jobs above return; tests
# compare the jobs with it.

EVENTS_DUCKDB_CTE = r"""
ev AS (
  SELECT *, regexp_matches(value, '^\s*$') AS blank,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
  FROM chat_events),
pe AS (
  SELECT *, CASE WHEN ok THEN value->>'type' END AS type,
            CASE WHEN ok THEN value->>'text' END AS text,
            CASE WHEN ok THEN value->>'channel' END AS channel,
            CASE WHEN ok THEN value->>'user' END AS poster,
            CASE WHEN ok THEN value->>'ts' END AS ts
  FROM ev),
msg AS (SELECT * FROM pe WHERE ok AND type = 'message' AND text IS NOT NULL)
"""

PARSE_CHAT_EVENTS_SQL = "WITH " + EVENTS_DUCKDB_CTE + """
SELECT recv_id, type, text, (NOT blank AND NOT ok) AS corrupt FROM pe"""

CHAT_MESSAGE_TEXTS_SQL = "WITH " + EVENTS_DUCKDB_CTE + "SELECT recv_id, text FROM msg"

CORRUPT_EVENT_QUARANTINE_SQL = "WITH " + EVENTS_DUCKDB_CTE + """
SELECT recv_id, landing_file, arrived_at, value FROM pe WHERE NOT blank AND NOT ok"""

EVENT_TYPE_COUNTS_SQL = "WITH " + EVENTS_DUCKDB_CTE + """
SELECT CASE WHEN json_type(value, '$.type') = 'VARCHAR' THEN type END AS event_type,
       count(*)::BIGINT AS events
FROM pe WHERE ok GROUP BY 1"""

CHAT_MESSAGE_SHARE_SQL = "WITH " + EVENTS_DUCKDB_CTE + """
SELECT count_if(ok AND type = 'message' AND text IS NOT NULL)::BIGINT AS hits,
       count(*)::BIGINT AS total,
       CASE WHEN count(*) > 0
            THEN count_if(ok AND type = 'message' AND text IS NOT NULL)::DOUBLE / count(*)
       END AS share
FROM pe"""

CHANNEL_MESSAGE_COUNTS_SQL = "WITH " + EVENTS_DUCKDB_CTE + """
SELECT channel, count(*)::BIGINT AS messages FROM msg GROUP BY channel"""


def poly31_counts_duckdb_cte(source: str, key: str, name: str = "tf") -> str:
    """CTEs ``<name>_units, <name>_b, <name>`` giving ``key, bucket, tf`` for ``source(key, text)``."""
    return f"""
{name}_units AS (
  SELECT {key}, flatten(list_transform(string_split(text, ''), lambda c:
      CASE WHEN unicode(c) < 65536 THEN [unicode(c)]
           ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
      END)) AS u
  FROM {source} WHERE length(text) > 0),
{name}_b AS (
  SELECT {key}, CASE WHEN len(u) = 1 THEN [u[1] % 1000]
                 ELSE list_transform(range(1, len(u)), lambda i: (31 * u[i] + u[i + 1]) % 1000)
                 END AS bs
  FROM {name}_units),
{name} AS (
  SELECT {key}, bucket::INT AS bucket, count(*)::BIGINT AS tf
  FROM (SELECT {key}, unnest(bs) AS bucket FROM {name}_b) GROUP BY {key}, bucket)
"""


def nearest_centre_duckdb_cte(source: str, key: str, model_id: int) -> str:
    """CTEs ending in ``labels(key, cluster)``: nearest raw-count centre of model
    ``model_id`` for every row of ``source(key, text)``; ties to the lowest id."""
    return poly31_counts_duckdb_cte(source, key) + f""",
cen AS (SELECT DISTINCT cluster, center FROM model_centers WHERE model_id = {model_id}),
cw AS (SELECT cluster, unnest(range(0, len(center))) AS bucket, unnest(center) AS w FROM cen),
cn AS (SELECT cluster, list_sum(list_transform(center, lambda x: x * x)) AS n2 FROM cen),
dots AS (SELECT tf.{key}, cw.cluster, sum(tf.tf * cw.w) AS dot
         FROM tf JOIN cw ON tf.bucket = cw.bucket GROUP BY tf.{key}, cw.cluster),
x2 AS (SELECT {key}, sum(tf * tf) AS x2 FROM tf GROUP BY {key}),
dist AS (SELECT s.{key}, cn.cluster,
                coalesce(x2.x2, 0) + cn.n2 - 2 * coalesce(dots.dot, 0) AS d
         FROM {source} s CROSS JOIN cn
         LEFT JOIN dots ON dots.{key} = s.{key} AND dots.cluster = cn.cluster
         LEFT JOIN x2 ON x2.{key} = s.{key}),
labels AS (SELECT {key}, cluster, d FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY d, cluster) AS rn FROM dist)
  WHERE rn = 1)
"""


MESSAGE_TERM_COUNTS_SQL = ("WITH " + EVENTS_DUCKDB_CTE + ","
                           + poly31_counts_duckdb_cte("msg", "recv_id")
                           + "SELECT recv_id, bucket, tf FROM tf")

ASSIGN_CLUSTERS_MESSAGES_SQL = ("WITH " + EVENTS_DUCKDB_CTE + ","
                                + nearest_centre_duckdb_cte("msg", "recv_id", 1)
                                + "SELECT recv_id, cluster::INT AS cluster FROM labels")

REDELIVERED_LINES_SQL = r"""
WITH f AS (SELECT value, min(recv_id) AS first_recv_id, arg_min(arrived_at, recv_id) AS first_at
           FROM chat_events WHERE NOT regexp_matches(value, '^\s*$') GROUP BY value)
SELECT c.recv_id, f.first_recv_id,
       (epoch_us(c.arrived_at) - epoch_us(f.first_at)) / 1e6 AS delay_seconds
FROM chat_events c JOIN f USING (value)
WHERE c.recv_id > f.first_recv_id"""

MESSAGE_LATENESS_SQL = "WITH " + EVENTS_DUCKDB_CTE + """,
m AS (SELECT channel, arrived_at,
             make_timestamp((TRY_CAST(ts AS DECIMAL(24,6)) * 1000000)::BIGINT) AS t FROM msg)
SELECT channel, t::DATE AS day, count(*)::BIGINT AS messages,
       count_if((epoch_us(arrived_at) - epoch_us(t)) / 1e6 > 300)::BIGINT AS late,
       max((epoch_us(arrived_at) - epoch_us(t)) / 1e6) AS max_delay_seconds
FROM m WHERE channel IS NOT NULL AND t IS NOT NULL GROUP BY channel, day"""
