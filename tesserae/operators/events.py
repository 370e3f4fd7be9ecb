"""Operators over raw chat events: parse, filter, extract, quarantine, count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import events as ev


def with_parsed(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = (),
                parsed_col: str = "_p", extra: T.StructType | None = None) -> DataFrame:
    """``keep..., value, <parsed_col>``: each line parsed exactly once.

    The parsed struct comes out of a one-row generator, which later filters
    cannot be pushed below. Without it the optimizer would copy ``from_json``
    into every filter on a parsed field (parsing each line twice) and push
    those filters under a preceding repartition. ``extra`` names further
    top-level fields to read.
    """
    cols = list(dict.fromkeys((*keep, value_col)))
    packed = F.array(F.struct(*[F.col(c) for c in cols],
                              ev.parse_event(value_col, extra).alias(parsed_col)))
    return df.select(F.inline(packed))


def parse_events(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = (),
                 fields: tuple[str, ...] = ev.EVENT_FIELDS) -> DataFrame:
    """One row per input row: ``keep..., <fields>..., corrupt``.

    ``corrupt`` is true for a non-blank line that is not one JSON object;
    blank lines give ``corrupt = false`` and null fields.
    """
    parsed = with_parsed(df, value_col, keep)
    return parsed.select(
        *keep,
        *[F.when(~ev.is_corrupt(value_col, "_p"), F.col("_p")[f]).alias(f) for f in fields],
        ev.is_corrupt(value_col, "_p").alias("corrupt"))


def messages(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = (),
             fields: tuple[str, ...] = ("text",), event_type: str = ev.MESSAGE_TYPE) -> DataFrame:
    """Message events only: ``keep..., fields...``.

    A message is a line that parses as one JSON object whose top-level
    ``type`` equals ``event_type`` exactly and whose ``text`` is present and
    not null; a numeric text becomes its JSON text. Edits with a nested text,
    deletions, other types and corrupt or blank lines give no row.
    """
    parsed = with_parsed(df, value_col, keep)
    return (parsed.where(ev.is_message("_p", event_type))
            .select(*keep, *[F.col("_p")[f].alias(f) for f in fields]))


def corrupt_events(df: DataFrame, value_col: str = "value") -> DataFrame:
    """The rows whose raw line is not blank and not one JSON object, columns unchanged."""
    parsed = with_parsed(df, value_col, tuple(df.columns))
    return parsed.where(ev.is_corrupt(value_col, "_p")).drop("_p")


def event_type_counts(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines per exact event type among valid JSON objects: ``event_type, events``.

    Objects without a type, or with one that is no string, count under a null type; corrupt and blank lines
    are not counted. Partial counts are combined before the shuffle, so a
    dominant type costs one row per task.
    """
    parsed = with_parsed(df, value_col)
    valid = parsed.where(F.col("_p").isNotNull() & ~ev.is_corrupt(value_col, "_p"))
    return (valid.groupBy(F.when(F.col("_p")["named"], F.col("_p")["type"]).alias("event_type"))
            .agg(F.count(F.lit(1)).alias("events")))
