"""File and database sources."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesserae.sources import events, files


def _write(path: str, name: str, content: bytes) -> None:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "wb") as fh:
        fh.write(content)


def test_text_scan_keeps_bom_blank_lines_and_inner_cr(spark, workdir):
    local = workdir.removeprefix("file:")
    _write(local, "a.txt", "﻿one\r\ntwo\r\n\r\n  \r\n".encode("utf-8"))
    _write(local, "b.txt", b"x\ry\nlast without newline")
    _write(local, "c.txt", b"\n")
    _write(local, "d.txt", b"")
    got = sorted(r["text"] for r in files.text_scan(spark, workdir).collect())
    assert got == sorted(["﻿one", "two", "", "  ", "x\ry", "last without newline", ""])


def test_one_large_text_file_is_read_by_several_tasks(spark, workdir):
    local = workdir.removeprefix("file:")
    lines = ["first", "first", *(f"line {i} é" for i in range(20_000)), "first"]
    _write(local, "large.txt", ("\ufeff" + "\r\n".join(lines)).encode("utf-8"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        found = files.text_scan(spark, workdir, keep_path=True)
        assert spark.read.text(workdir).rdd.getNumPartitions() > 3 and found.rdd.getNumPartitions() > 3
        texts = sorted(r["text"] for r in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert texts == sorted(["\ufefffirst", *lines[1:]])


def test_csv_scan_header_and_inferred_types(spark, workdir):
    local = workdir.removeprefix("file:")
    _write(local, "n.csv", b"Year,First Name,County,Sex,Count\n2013,ANNA, KINGS,F,\n2014,BO,X,M,7\n")
    df = files.csv_scan(spark, workdir)
    assert dict(df.dtypes) == {"Year": "int", "First Name": "string", "County": "string",
                               "Sex": "string", "Count": "int"}
    assert sorted(r["Count"] for r in df.collect() if r["Count"] is not None) == [7]


def test_json_array_scan_flags_unreadable_files(spark, workdir):
    local = workdir.removeprefix("file:")
    _write(local, "ok.json", b'[{"Year": "2013", "First Name": "A"},\n {"Year": 2014}]\n')
    _write(local, "one.json", b'{"Year": "2015"}')
    _write(local, "empty.json", b"[]")
    _write(local, "bad.json", b'[{"Year": "20')
    schema = T.StructType([T.StructField("Year", T.StringType()),
                           T.StructField("First Name", T.StringType())])
    df = files.json_array_scan(spark, workdir, schema)
    good = df.where(F.col(files.JSON_CORRUPT).isNull())
    assert sorted(r["Year"] for r in good.collect()) == ["2013", "2014", "2015"]
    bad = [r["file_path"] for r in df.where(F.col(files.JSON_CORRUPT).isNotNull()).collect()]
    assert len(bad) == 1 and bad[0].endswith("bad.json")


def test_stream_batches_hold_a_limited_number_of_bytes(spark, workdir):
    local = f"{workdir}/landing".removeprefix("file:")
    for i in range(6):
        _write(local, f"{i}.jsonl", b"x" * 999 + b"\n")

    def batches(**limits) -> list[int]:
        sizes = []
        stream = events.event_stream(spark, f"{workdir}/landing", **limits)
        stream.writeStream.foreachBatch(lambda rows, _: sizes.append(rows.count())).option(
            "checkpointLocation", f"{workdir}/{len(os.listdir(local.removesuffix('/landing')))}").trigger(availableNow=True).start().awaitTermination()
        return sizes

    assert batches() == [6]
    assert batches(max_bytes_per_trigger=2000) == [2, 2, 2]
    with pytest.raises(ValueError):
        events.event_stream(spark, workdir, max_files_per_trigger=1, max_bytes_per_trigger=1)
