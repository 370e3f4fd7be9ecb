"""Helpers that the text operators share."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesserae.session import scratch_path

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def packed(df: DataFrame, name: str = "row") -> DataFrame:
    """The rows of ``df`` as one struct column.

    Columns added beside it can't clash with the caller's own columns.
    """
    return df.select(F.struct("*").alias(name))


def row_hash(row: Column) -> Column:
    """A 128-bit id of a whole row, as binary. Equal rows have the same."""
    halves = (F.lpad(F.hex(h), 16, "0") for h in (F.xxhash64(row), F.xxhash64(F.lit(1), row)))
    return F.unhex(F.concat(*halves))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    What follows then starts from files that survive the loss of an executor.
    The files stay until the shared folder is emptied after the job.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """The fold, from 0, that a row with this key belongs to; null for a null key."""
    return F.crc32(key.cast("string")) % folds


class WordMemo(dict):
    """Values by word, each computed when its word is first asked for.

    Most words of a text have been seen before, so a task computes few of
    them. A word seen once is held for a while, and one that comes again in
    that time is held for longer, so rare words don't push out frequent ones.
    At most ``limit`` words are held, which bounds memory and changes no value.
    """

    def __init__(self, compute: Callable, limit: int = 100_000):
        super().__init__()
        self.compute, self.limit, self.once = compute, limit, {}

    def __missing__(self, word):
        if word in self.once:
            if len(self) >= self.limit // 2:
                self.clear()
            value = self[word] = self.once.pop(word)
            return value
        if len(self.once) >= self.limit // 2:
            self.once.clear()
        value = self.once[word] = self.compute(word)
        return value

    def array(self, words: Iterable, dtype=np.float64) -> np.ndarray:
        """The values of all words, in order."""
        return np.fromiter(map(self.__getitem__, words), dtype)


def in_parts(texts: pd.Series, characters: int) -> Iterator[pd.Series]:
    """``texts`` in order, about so many characters at a time. A longer text is a part of its own."""
    part = texts.str.len().fillna(0).cumsum() // characters if len(texts) else texts
    return (some for _, some in texts.groupby(part, sort=False))


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer, picked by a hash of ``key``.

    The same rows come out each time.
    """
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def fitted(sample: DataFrame, order: str, fit: Callable[[pd.DataFrame], dict]) -> dict | None:
    """What ``fit`` learns from a bounded sample, sorted by ``order``; none if it has no rows.

    One task does the work, which spares the driver's memory and is repeated if
    its executor is lost.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if parts := [batch for batch in batches if len(batch)]:
            yield pd.DataFrame({"learned": [pickle.dumps(fit(pd.concat(parts)))]})

    found = sample.repartition(1).sortWithinPartitions(order).mapInPandas(learn, "learned binary").first()
    return found and pickle.loads(found["learned"])
