"""Languages of mixed documents by expectation-maximisation.

Every language has a likelihood for each hashed letter trigram, learned from
labelled documents. A document is taken as a mixture: each word comes from one
of its languages. Expectation-maximisation finds the shares of the languages,
and a penalised likelihood decides how many languages the document really has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: Different texts that the likelihoods of each language are learned from: about so many at most.
TRAINING_TEXTS = 20_000
ROUNDS = 15
#: A further language must raise the log-likelihood by this much for each unit of log(words + 1).
PENALTY = 4.0
UNKNOWN = "und"
RESULT = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letter trigrams of a text, word ends included, and where each word's begin."""
    letters = NOT_LETTERS.sub(" ", text or "").strip().lower()
    if not letters:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    mixed = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(48)).astype(np.int64) % BUCKETS, np.flatnonzero(codes[:-2] == 32)


def count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram counts by language for the rows (lang, text) of one task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.lang, batch.text):
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            total += np.bincount(trigrams(text)[0], minlength=BUCKETS)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})


@dataclass
class LanguageModel:
    """Log-likelihoods by trigram bucket (rows) and language (columns)."""

    names: list[str]
    weights: np.ndarray

    def mixture(self, likely: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares of the languages that explain the words best, and their log-likelihood."""
        shares = np.full(likely.shape[1], 1 / likely.shape[1])
        for _ in range(ROUNDS if len(shares) > 1 else 0):
            part = likely * shares
            shares = (part / part.sum(1, keepdims=True)).mean(0)
        return shares, float(np.log(likely @ shares).sum())

    def languages(self, text: str | None) -> list[tuple[str, float]]:
        """The languages of a text with their shares, largest first; none for a text without letters."""
        # Signs such as ½ or Ⅷ are word characters, but no letters.
        if not self.names or not any(map(str.isalpha, text or "")):
            return []
        buckets, starts = trigrams(text)
        by_word = np.add.reduceat(self.weights[buckets], starts, axis=0)
        likely = np.exp(np.maximum(by_word - by_word.max(1, keepdims=True), -50.0))
        shares = self.mixture(likely)[0]
        order = np.argsort(-shares, kind="stable")
        first = max(range(len(order)), key=lambda i: (np.log(likely[:, i]).sum(), shares[i]))
        order = np.array([first, *order[order != first]])
        chosen, best = np.ones(1), self.mixture(likely[:, order[:1]])[1]
        for size in range(2, len(order) + 1):
            more, total = self.mixture(likely[:, order[:size]])
            if total - best <= PENALTY * np.log(len(starts) + 1):
                break
            chosen, best = more, total
        found = [(self.names[i], float(share)) for i, share in zip(order, chosen)]
        return sorted(found, key=lambda x: (-x[1], x[0]))


def learn(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModel:
    """Learn the languages of labelled ``docs``; rows without a language or text teach nothing.

    A text counts once for each language that it is labelled with. A language
    with more than ``TRAINING_TEXTS`` texts is learned from about so many of
    them, picked by a hash of the text, and any other from all of its texts.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("text", 0.01).alias("texts"))
    place = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sample = rows.join(F.broadcast(sizes), "lang").where(place * F.col("texts") < TRAINING_TEXTS).select("lang", "text").distinct()
    counts = sample.mapInPandas(count_trigrams, "lang string, bucket long, n long")
    table = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(table["lang"].unique())
    total = np.full((BUCKETS, len(names)), 0.5)
    for i, name in enumerate(names):
        own = table[table["lang"] == name]
        total[own["bucket"], i] += own["n"]
    return LanguageModel(names, np.log(total / total.sum(0)).astype(np.float32))


def detect(text: Column, model: LanguageModel) -> Column:
    """The main language of a text, its share of the text as score, and all languages found.

    A null text or one without letters is ``und`` with score 0.
    """

    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [model.languages(t) for t in texts]
        return pd.DataFrame({
            "lang_pred": [f[0][0] if f else UNKNOWN for f in found],
            "score": [min(f[0][1], 1.0) if f else 0.0 for f in found],
            "languages": [[{"lang": a, "share": b} for a, b in f] for f in found],
        })

    return F.pandas_udf(predict, RESULT)(text)
