"""A quality classifier that learns without labels made by hand.

Simple rules look at a document from different sides. Each votes good or bad,
or abstains. Expectation-maximisation over the votes of all documents finds how
far each rule can be trusted, and so how likely each document is good. These
posteriors then train a linear scorer on hashed words, which also judges
documents on which the rules are silent or at odds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesserae.llm.words import WordMemo, bounded_sample, fitted

BUCKETS = 1 << 18
#: Documents that train the scorer, at most, and the most characters that one of them may have.
TRAINING_ROWS = 4_000
TRAINING_CHARS = 50_000
EM_ROUNDS = 100
TRAINING_ROUNDS, RATE = 80, 0.05
RESULT = "score double, kept boolean, votes string, posterior double"


def signals(text: str | None) -> dict[str, float]:
    """What the rules look at, as shares from 0 to 1 (``length`` in words)."""
    text = text or ""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    letters = sum(map(len, re.findall(r"[^\W\d_]+", text)))
    marks = Counter(w[-1] for w in words if not w[-1].isalnum())
    lines = [line for line in text.split("\n") if line.strip()]
    return {
        "length": float(len(words)),
        "letters": letters / max(size - text.count(" "), 1),
        "new words": len(set(words)) / n,
        "stutter": sum(a == b for a, b in zip(words, words[1:])) / n,
        "capitals": sum(w.isupper() and len(w) > 1 for w in words) / n,
        "ended": sum(marks.values()) / n,
        "new lines": len(set(lines)) / max(len(lines), 1),
        "word length": letters / n,
    }


#: Rules: the signal, below or above which value a document looks bad, and from which range it looks good.
RULES = [
    ("length", (8, np.inf), (40, np.inf)),
    ("letters", (0.80, 1.01), (0.90, 1.01)),
    ("new words", (0.25, 1.01), (0.40, 1.01)),
    ("stutter", (0.0, 0.10), (0.0, 0.02)),
    ("capitals", (0.0, 0.30), (0.0, 0.05)),
    ("ended", (0.0, 0.45), (0.02, 0.30)),
    ("new lines", (0.50, 1.01), (0.80, 1.01)),
    ("word length", (2.0, 14.0), (3.0, 9.0)),
]


def votes(found: dict[str, float]) -> str:
    """A character for each rule: ``+`` good, ``-`` bad, ``0`` abstains."""
    def vote(value, fair, good):
        return "-" if not fair[0] <= value <= fair[1] else "+" if good[0] <= value <= good[1] else "0"

    return "".join(vote(found[name], fair, good) for name, fair, good in RULES)


def posteriors(counts: dict[str, int]) -> dict[str, float]:
    """The chance that a document is good, by its votes, from how often all votes occur together.

    Each rule has its own chances of every vote for good and for bad documents.
    They start from trust in the rules and are refined by expectation-maximisation.
    """
    kinds = sorted(counts)
    n = np.array([counts[k] for k in kinds], float)
    cast = np.array([["-0+".index(c) for c in k] for k in kinds])
    one_hot = np.eye(3)[cast]
    good = np.clip(0.9 - 0.4 * (cast == 0).sum(1), 0.05, 0.9)
    for _ in range(EM_ROUNDS):
        share = (n @ good + 1) / (n.sum() + 2)
        # Smoothed counts, by rule and vote, of good and bad documents.
        of_good = np.einsum("k,krv->rv", n * good, one_hot) + [0.1, 1.0, 1.0]
        of_bad = np.einsum("k,krv->rv", n * (1 - good), one_hot) + [1.0, 1.0, 0.1]
        odds = np.log(of_good / of_good.sum(1, keepdims=True)) - np.log(of_bad / of_bad.sum(1, keepdims=True))
        logit = np.einsum("krv,rv->k", one_hot, odds) + np.log(share / (1 - share))
        good = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return dict(zip(kinds, good.tolist()))


class CharacterForms(dict):
    """``A`` for a capital, ``a`` for another letter, ``9`` for a digit and other characters as they are, by code point."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        form = self[code] = "9" if c.isdecimal() else c if not c.isalnum() else "A" if c.isupper() else "a"
        return form


FORMS = CharacterForms()


def shape(word: str) -> str:
    """A word's form: capitals, small letters, digits and the other characters as they are, runs shortened."""
    return re.sub(r"(.)\1+", r"\1\1", word.translate(FORMS))


@lru_cache(maxsize=50_000)
def shape_bucket(form: str) -> int:
    """The bucket of a shape. Few different ones make up most words."""
    return crc32(b"\0" + shape(form).encode()) % BUCKETS


def buckets_of(word: str) -> tuple[int, int]:
    """Hashed features of a word: itself and its shape."""
    return crc32(word.encode()) % BUCKETS, shape_bucket(word.translate(FORMS))


@dataclass
class QualityModel:
    """Posteriors by votes, and the weights of the scorer: hashed words, signals and offset."""

    posterior: dict[str, float]
    weights: np.ndarray
    dense: np.ndarray
    offset: float

    def word_weight(self, word: str) -> float:
        word, form = buckets_of(word)
        return float(self.weights[word] + self.weights[form])


def dense_features(found: dict[str, float]) -> list[float]:
    """The signals on scales of about 1."""
    return [min(np.log1p(v) / 8, 1.5) if k == "length" else v / 10 if k == "word length" else v for k, v in found.items()]


def fit(texts: list[str], posterior: dict[str, float]) -> QualityModel:
    """Train the scorer on texts whose labels are the posteriors of their votes."""
    found = [signals(t) for t in texts]
    goal = np.array([posterior[votes(f)] for f in found])
    dense = np.array([dense_features(f) for f in found]).reshape(len(texts), len(RULES))
    number: dict[str, int] = {}
    docs = [np.fromiter((number.setdefault(w, len(number)) for w in t.split()), np.int32) for t in texts]
    lengths = np.array([len(d) for d in docs], int)
    at = np.concatenate([np.empty(0, np.int32), *docs])
    hashed = np.array([buckets_of(w) for w in number], int).reshape(-1, 2)
    row = np.repeat(np.arange(len(texts)), lengths)
    part = 1 / np.maximum(lengths, 1)[row]
    size = BUCKETS + len(RULES) + 1
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, TRAINING_ROUNDS + 1 if len(texts) else 1):
        by_word = weights[hashed].sum(1)
        logit = np.bincount(row, by_word[at] * part, len(texts)) + dense @ weights[BUCKETS:-1] + weights[-1]
        missing = (goal - 1 / (1 + np.exp(-np.clip(logit, -30, 30)))) / len(texts)
        of_word = np.bincount(at, missing[row] * part, len(number))
        slope = np.concatenate([np.bincount(hashed.ravel(), np.repeat(of_word, 2), BUCKETS), missing @ dense, [missing.sum()]])
        slope -= 1e-6 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += RATE * 4 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
    return QualityModel(posterior, weights[:BUCKETS].astype(np.float32), weights[BUCKETS:-1], float(weights[-1]))


def learn(docs: DataFrame, text: str = "text") -> QualityModel:
    """Learn from the votes on all ``docs``; about ``TRAINING_ROWS`` of them train the scorer."""
    def cast(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: votes(signals(t)), na_action=None)

    texts = docs.select(F.col(text).alias("text"))
    counts = texts.select(F.pandas_udf(cast, "string")("text").alias("votes")).groupBy("votes").count().collect()
    # There are at most 3 to the power of the number of rules different votes.
    posterior = posteriors({r["votes"]: r["count"] for r in counts}) if counts else {}
    sample = bounded_sample(texts.where(F.length("text") <= TRAINING_CHARS), F.col("text"), TRAINING_ROWS)
    found = fitted(sample.distinct(), "text", lambda known: vars(fit(known.text.tolist(), posterior)))
    return QualityModel(**found) if found else fit([], posterior)


def score(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1, decision, votes and their posterior for a whole text.

    A null text is judged like an empty one.
    """

    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weight = WordMemo(model.word_weight)
        for texts in batches:
            rows = []
            for t in texts:
                found, words = signals(t), (t or "").split()
                logit = weight.array(words).sum() / max(len(words), 1) + np.dot(dense_features(found), model.dense) + model.offset
                cast = votes(found)
                value = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
                rows.append((value, bool(value >= 0.5), cast, model.posterior.get(cast)))
            yield pd.DataFrame(rows, columns=["score", "kept", "votes", "posterior"])

    return F.pandas_udf(rate, RESULT)(text)
