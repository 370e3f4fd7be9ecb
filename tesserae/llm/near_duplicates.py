"""Near-duplicate documents by consistent weighted sampling of word shingles.

A text is a set of five-word shingles. Each weighs as often as it occurs, times
the mean inverse document frequency of its words. Improved consistent weighted
sampling picks a shingle for each of ``SAMPLES`` places in such a way that two
texts agree in a place with a chance near their weighted Jaccard similarity.
Texts that agree in all places of a band are candidates; pairs are verified by
their exact similarity, and linked texts form groups. In a large bucket of texts
that are all a little too different, pairs are only compared if they share one of
their rarest shingles, without which they can't be similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesserae.llm.components import link_members
from tesserae.llm.words import WordMemo, packed, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 21 bands of 6 places miss a pair of similarity 0.8 about twice in a thousand.
BANDS, BAND_PLACES = 21, 6
SAMPLES = 128
#: Shingles that compete at a time in the rounds of a short text.
TOGETHER = 1024
#: Document frequencies are counted by hashed word.
WORD_BUCKETS = 1 << 16
#: Words in fewer than one of so many texts all weigh alike.
RARE = 64
#: Shingles are counted in a table of so many places. Below ``FEW`` texts they all count as rare.
PLACES, FEW = 1 << 20, 16


def hashes(words: list[str], memo: WordMemo) -> np.ndarray:
    return np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit number for each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, rarity: np.ndarray, memo: WordMemo) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, hashed, and their weights. A text of fewer words is one shingle."""
    words = hashes(text.split(), memo)
    if not len(words):
        return words, np.empty(0)
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    each, total, weight = rarity[(words % np.uint64(WORD_BUCKETS)).astype(np.int64)], np.zeros(n, np.uint64), np.zeros(n)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
        weight += each[i : i + n]
    found, at, times = np.unique(mixed(total), return_index=True, return_counts=True)
    return found, weight[at] / size * times


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets of shingles."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 0.0


def samples(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sampled shingle, with its weight level, for each of ``SAMPLES`` places.

    In a round each shingle competes for one place. Rounds go on until every
    place has been won, so long texts take one round and short ones many. The
    rounds of a short text are computed several at a time. Shingles that
    compete for a place that was won before are left out.
    """
    won, open_places, log_weight = np.zeros(SAMPLES, np.uint64), np.ones(SAMPLES, bool), np.log(weights)
    rounds, done = max(1, TOGETHER // len(keys)), 0
    while open_places.any():
        turn = np.arange(done + 1, done + rounds + 1, dtype=np.uint64)[:, None]
        seed = mixed(keys + turn * np.uint64(0x9E3779B97F4A7C15))
        turn, shingle = np.nonzero(open_places[(seed >> np.uint64(57)).astype(np.int64)])
        seed = seed[turn, shingle]
        place = (seed >> np.uint64(57)).astype(np.int64)
        uniform = ((mixed(seed + np.arange(1, 6, dtype=np.uint64)[:, None]) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
        rate, cut = -np.log(uniform[0] * uniform[1]), -np.log(uniform[2] * uniform[3])
        level = np.floor(log_weight[shingle] / rate + uniform[4])
        cost = np.log(cut) - rate * (level - uniform[4]) - rate
        # The last to write is the cheapest of the first round that reaches a place.
        order = np.lexsort((-cost, -turn))
        won[place[order]] = mixed(keys[shingle] ^ mixed(level.astype(np.int64).view(np.uint64)))[order]
        open_places[place] = False
        done += rounds
    return won


def bands(won: np.ndarray) -> np.ndarray:
    """One number for each band of places."""
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in won[: BANDS * BAND_PLACES].reshape(BANDS, BAND_PLACES).T:
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + column)
    return total.view(np.int64)


def word_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by hashed word, from 1 (in all texts) to 2 (rare), over all ``texts``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo, total = WordMemo(xxhash.xxh64_intdigest), np.zeros(WORD_BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.text:
                words = hashes(list(set(text.split())), memo)
                total[np.unique(words % np.uint64(WORD_BUCKETS)).astype(np.int64)] += 1
            total[WORD_BUCKETS] += len(batch)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    counts = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(WORD_BUCKETS + 1)
    for r in counts:
        total[r["bucket"]] = r["n"]
    n = max(total[-1], 1)
    return 1 + np.log(n / np.clip(total[:-1], n / RARE, n)) / np.log(RARE)


def candidates(texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The texts (``id``) in each ``bucket`` that holds at least two."""

    def sign(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo = WordMemo(xxhash.xxh64_intdigest)
        for batch in texts:
            found = (shingles(t, rarity, memo) for t in batch)
            yield pd.Series([bands(samples(*x)) if len(x[0]) else np.empty(0, np.int64) for x in found], dtype=object)

    signed = texts.select("id", F.explode(F.pandas_udf(sign, "array<long>")("text")).alias("bucket"))
    signed = stored(signed.distinct(), "near-duplicates-bands")
    several = signed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return stored(signed.join(several, "bucket"), "near-duplicates-buckets")


def common_shingles(texts: DataFrame, rarity: np.ndarray) -> np.ndarray:
    """How many ``texts`` have the shingles of each place of a table, by their last bits; 0 for fewer than ``FEW``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo, total = WordMemo(xxhash.xxh64_intdigest), np.zeros(PLACES, np.int64)
        for batch in batches:
            for text in batch.text:
                total[np.unique(shingles(text, rarity, memo)[0] & np.uint64(PLACES - 1)).astype(np.int64)] += 1
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"place": seen, "n": total[seen]})

    counts = texts.select("text").mapInPandas(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    found, total = counts.where(F.col("n") >= FEW).toPandas(), np.zeros(PLACES, np.int64)
    total[found.place] = found.n
    return total


def possible_pairs(members: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The pairs (``id``, ``other``) of ``members`` in different groups (``of``) that may be similar enough.

    With the shingles of all texts in one order, rare ones first, what two texts
    share starts at their first common shingle. So its weight is at most what
    either text has left from there on. Each text is filed under the shingles
    that leave enough for any partner, and two texts meet if they have enough
    left for each other. A text with too many shingles of its own meets none.
    No pair of ``SIMILARITY`` is left out. The largest group under a shingle
    only meets the others, not itself.
    """
    apart = stored(members.join(texts, "id"), "near-duplicates-apart")
    common = common_shingles(apart, rarity)
    least = SIMILARITY * (1 - 1e-9)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = WordMemo(xxhash.xxh64_intdigest)
        for batch in batches:
            filed = []
            for text in batch.text:
                found, weights = shingles(text, rarity, memo)
                order = np.lexsort((found, common[(found & np.uint64(PLACES - 1)).astype(np.int64)]))
                left = np.cumsum(weights[order][::-1])[::-1]
                enough = left >= least * left[0]
                filed.append((found[order][enough].view(np.int64), left[enough], np.full(enough.sum(), left[0])))
            if filed:
                rows = batch[["id", "of"]].loc[np.repeat(batch.index, [len(f[0]) for f in filed])]
                yield rows.assign(**dict(zip(["shingle", "left", "total"], map(np.concatenate, zip(*filed)))))

    filed = stored(apart.mapInPandas(file, "id binary, of binary, shingle long, left double, total double"), "near-duplicates-shingles")
    groups = filed.groupBy("shingle", "of").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.count("*").alias("groups"), F.max(F.struct("n", "of")).alias("largest"))
    others = filed.join(groups.where("groups > 1"), "shingle").where("of != largest.of")
    return (
        others.alias("x").join(filed.alias("y"), "shingle")
        .where(f"x.of != y.of and least(x.left, y.left) >= {least / (1 + SIMILARITY)}D * (x.total + y.total)")
        .select("x.id", F.col("y.id").alias("other"))
    )


def verified(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The ``pairs`` (a, b) of text ids whose texts are similar enough."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = WordMemo(xxhash.xxh64_intdigest)
        known = WordMemo(lambda text: shingles(text, rarity, memo), limit=200)
        for batch in batches:
            alike = [similarity(known[x], known[y]) >= SIMILARITY for x, y in zip(batch.text_a, batch.text_b)]
            yield batch.loc[alike, ["a", "b"]]

    left, right = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(left, "a").join(right, "b").mapInPandas(check, "a binary, b binary")


def linked_texts(texts: DataFrame) -> DataFrame:
    """The ``root`` of the group of every text ``id`` (``node``) that is similar to another.

    ``texts`` has columns ``id`` and ``text``; repeats do no harm. All
    candidate pairs are either compared or already in one group.
    """
    rarity = word_rarity(texts)
    members = candidates(texts, rarity)
    needed = texts.join(members.select("id").distinct(), "id").groupBy("id").agg(F.first("text").alias("text"))
    needed = stored(needed, "near-duplicates-texts")
    return link_members(members, lambda pairs: verified(pairs, needed, rarity), meet=lambda apart: possible_pairs(apart, needed, rarity))


def text_id(text: Column) -> Column:
    """A 128-bit id of a text."""
    return F.unhex(F.md5(text))


def grouped(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near-duplicates that each row of ``docs`` belongs to.

    Returns ``key``, ``class_id`` (the smallest key of the group),
    ``class_size`` (rows), ``text_id``, ``row_id`` (a hash of the whole row)
    and ``first``: whether the row stays if one of each group does. Rows that
    are equal in all columns are all first or none. Equal texts are one group,
    empty ones too; a row with a null text is a group of its own. An empty
    table gives no rows.
    """
    rows = packed(docs).select(F.col("row")[key].alias("key"), F.col("row")[text].alias("text"), F.xxhash64("row").alias("row_id"))
    rows = rows.withColumn("id", text_id(F.col("text")))
    roots = linked_texts(rows.where("id is not null").select("id", "text"))
    own = F.unhex(F.md5(F.concat_ws(" ", F.lit("row"), "key", "row_id")))
    classed = (
        rows.select("key", "row_id", "id").join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select("key", "row_id", "id", F.coalesce("root", "id", own).alias("class"))
    )
    classed = stored(classed, "near-duplicates-classes")
    sums = classed.groupBy("class").agg(
        F.min("key").alias("class_id"), F.count("*").alias("class_size"),
        F.min(F.struct(F.col("key").isNull().alias("unknown"), "key", "row_id")).alias("first"))
    return classed.join(sums, "class").select(
        F.col("key").alias(key), "class_id", "class_size", F.col("id").alias("text_id"), "row_id",
        (F.col("key").eqNullSafe(F.col("first.key")) & (F.col("row_id") == F.col("first.row_id"))).alias("first"))


def deduplicated(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest key."""
    first = grouped(docs, key, text).where("first").select("row_id").distinct()
    rows = packed(docs).withColumn("row_id", F.xxhash64("row"))
    return rows.join(first, "row_id").dropDuplicates(["row_id"]).select("row.*")
