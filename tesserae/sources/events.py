"""Event streams from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 fmt: str = "text", schema: T.StructType | None = None, max_bytes_per_trigger: int | str | None = None) -> DataFrame:
    """An unbounded stream of the files arriving under ``path``.

    With ``fmt="text"`` each line of each landing file is one row
    ``value string``, unparsed (blank and corrupt lines included); lines end
    at ``\\n`` only. Other formats (``parquet``, ``json``) need ``schema``
    and yield its columns, for feeds that land with receive metadata such as
    a receive sequence number. Files are taken oldest first, at most
    ``max_files_per_trigger`` per micro-batch, or as many as
    ``max_bytes_per_trigger`` holds (one at least); only one of the limits can
    be set. The file source records its
    offsets in the query checkpoint, so a restarted query replays exactly
    the files it had not committed.
    """
    reader = spark.readStream.format(fmt).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        if max_files_per_trigger:
            raise ValueError("limit either the files or the bytes of a micro-batch")
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if fmt == "text":
        reader = reader.option("lineSep", "\n")
    elif schema is None:
        raise ValueError(f"format {fmt!r} needs a schema")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
