"""MinHash fingerprints of documents, and groups of documents that they bring together.

A text is the set of its five-word shingles. Each of ``PLACES`` random
permutations of all hashed shingles puts another one first. Two texts agree in a
place with a chance equal to their Jaccard similarity, so the share of equal
places estimates it. Texts that agree in all places of a band are candidates;
their exact similarity decides.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesserae.llm.components import link_members
from tesserae.llm.words import WordMemo, packed, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
PLACES = 128
#: Characters of a fingerprint for each place.
WIDTH = 2
#: 21 bands of 6 places miss a pair of similarity 0.8 about twice in a thousand.
BANDS, BAND_PLACES = 21, 6
#: Shingles permuted at a time, which bounds the memory for a long text.
AT_ONCE = 1024
_random = np.random.default_rng(20)
#: An odd factor and an offset permute the numbers below 2**32.
FACTORS = (_random.integers(0, 1 << 31, PLACES, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
OFFSETS = _random.integers(0, 1 << 32, PLACES, np.uint32)[:, None]


def spread_bits(x: np.ndarray) -> np.ndarray:
    """A well-spread 32-bit number for each 32-bit number, and another one for another."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def shingles(text: str) -> np.ndarray:
    """The hashed shingles of a text, repeats included. A text of fewer words is one shingle."""
    words = np.fromiter(map(crc32, text.encode().split()), np.uint32)
    size = min(SHINGLE_WORDS, len(words))
    total = np.zeros(len(words) - size + 1 if size else 0, np.uint32)
    for i in range(size):
        total = total * np.uint32(0x9E3779B1) + words[i : i + len(total)]
    return spread_bits(total)


def places(found: np.ndarray) -> np.ndarray:
    """For each permutation 12 bits that tell which shingle it puts first."""
    first = np.full(PLACES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(found), AT_ONCE):
        np.minimum(first, (FACTORS * found[start : start + AT_ONCE] + OFFSETS).min(1), out=first)
    return spread_bits(first) >> np.uint32(20)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text: a string with two characters for each place.

    Equal texts have equal fingerprints. All texts without a word have the same
    one, and so has null.
    """

    def sign(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            signed = (places(shingles(t or "")) for t in batch)
            # Three bytes hold two places, which base64 writes as four characters.
            pairs = (p[::2] << np.uint32(12) | p[1::2] for p in signed)
            yield pd.Series([b64encode(p.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes()).decode() for p in pairs], dtype=object)

    return F.pandas_udf(sign, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """The share of places, from 0 to 1, in which two fingerprints agree."""
    starts = F.sequence(F.lit(1), F.lit(PLACES * WIDTH - 1), F.lit(WIDTH))
    same = F.filter(starts, lambda i: F.substring(a, i, F.lit(WIDTH)) == F.substring(b, i, F.lit(WIDTH)))
    return F.size(same) / F.lit(float(PLACES))


def bands(signed: Column) -> Column:
    """One number for each band of a fingerprint."""
    length = BAND_PLACES * WIDTH
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring(signed, i * length + 1, F.lit(length))))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of text ids whose sets of shingles are similar enough."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordMemo(lambda text: np.unique(shingles(text)), limit=200)
        for batch in batches:
            sets = [(known[x], known[y]) for x, y in zip(batch.text_a, batch.text_b)]
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in sets])
            total = np.array([len(x) + len(y) for x, y in sets])
            yield batch.loc[shared >= SIMILARITY * (total - shared), ["a", "b"]]

    left, right = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(left, "a").join(right, "b").mapInPandas(check, "a binary, b binary")


def grouped(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of similar documents of each row of ``docs``: ``key``, ``class_id``.

    ``class_id`` is the smallest key of the group. Equal texts are one group,
    null texts count as empty, and rows may repeat. An empty table gives no rows.
    """
    rows = packed(docs).select(F.col("row")[key].alias("key"), F.coalesce(F.col("row")[text], F.lit("")).alias("text"))
    rows = rows.select("key", F.unhex(F.md5("text")).alias("id"), "text")
    texts = stored(rows.select("id", "text").dropDuplicates(["id"]), "fingerprints-texts")
    signed = stored(texts.select("id", fingerprint(F.col("text")).alias("fingerprint")), "fingerprints")
    members = signed.select("id", F.explode(bands(F.col("fingerprint"))).alias("bucket"))
    roots = link_members(members, lambda pairs: verified(pairs, texts))
    classed = rows.select("key", "id").join(roots.withColumnRenamed("node", "id"), "id", "left").select("key", F.coalesce("root", "id").alias("class"))
    least = classed.groupBy("class").agg(F.min("key").alias("class_id"))
    return classed.join(least, "class").select(F.col("key").alias(key), "class_id")
