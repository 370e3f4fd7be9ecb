"""Toxic spans and document scores from a linear-chain conditional random field.

Each word of a text is tagged toxic or not. Labels mark whole documents, so the
words to learn from are labelled first: in a toxic document, those words that
occur far more often in toxic documents than in others. The field learns
weights of word, beginning and ending, and of the passage from tag to tag.
Forward-backward gives every word's marginal chance to be toxic; a document's
score follows from their sum. Chances are squared before, so that many words that
are hardly suspicious don't make a long document toxic.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesserae.llm.words import WordMemo, bounded_sample, fitted

FEATURES = 1 << 18
#: Labelled documents to learn from, at most, and the most characters that one of them may have.
TRAINING_ROWS = 4_000
TRAINING_CHARS = 50_000
#: Labelled words occur in so many places of toxic documents, and so many times as often as in the others.
LEAST_PLACES, LEAST_ODDS = 8, 15.0
ROUNDS, RATE, DECAY = 60, 0.25, 1e-6
#: Weight of suspicious words that any text may have: the score hardly tells lower weights apart.
HARMLESS = 0.3
#: Words of labelled documents whose chances are held at a time, about.
WORDS_AT_ONCE = 500_000
#: Characters that are scored at a time, about; a longer text is scored alone.
SCORED_AT_ONCE = 500_000
#: Words of which forward-backward takes one from each stretch at a time.
STRETCH = 128
RESULT = "score double, toxic_words double, spans array<struct<start: int, end: int>>"
WORDS = re.compile(r"\S+")


def plain_form(word: str) -> str:
    """A word without case and punctuation."""
    word = word.lower()
    return word if word.isalnum() else re.sub(r"[\W_]+", "", word)


def features(word: str) -> tuple[int, int, int]:
    """Hashed features of a word: itself, its beginning and its ending, without case and punctuation."""
    plain = plain_form(word) or word
    return tuple(crc32(f.encode()) % FEATURES for f in (plain, f"^{plain[:4]}", f"{plain[-4:]}$"))


def scan(gain: np.ndarray, first: np.ndarray, move: np.ndarray, start: float) -> np.ndarray:
    """Odds of state 1 at each place of several chains laid end to end.

    ``gain`` multiplies the odds at a place, ``first`` marks where chains
    begin (with odds ``start``), and ``move[i, j]`` weighs a step from i to j.
    All stretches advance together; they repeat until each begins as its
    predecessor ends.
    """
    n = len(gain)
    columns = -(-n // STRETCH)
    shape = lambda x, fill: np.append(x, np.full(columns * STRETCH - n, fill, x.dtype)).reshape(columns, STRETCH).T.copy()
    gains, firsts = shape(gain, 1.0), shape(first, True)
    out, before = np.empty_like(gains), np.full(columns, start)
    while True:
        odds = before
        for row in range(STRETCH):
            odds = (move[0, 1] + move[1, 1] * odds) / (move[0, 0] + move[1, 0] * odds)
            odds = np.where(firsts[row], start, odds) * gains[row]
            out[row] = odds
        after = np.append(start, odds[:-1])
        if np.allclose(after, before, rtol=1e-9, atol=0):
            return out.T.ravel()[:n]
        before = after


@dataclass
class ToxicityModel:
    """Weights of a two-state chain and of the document score."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES, np.float32))
    bias: float = -4.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    scale: tuple[float, float] = (1.0, -3.0)

    def gain(self, word: str) -> float:
        """Log-odds that a word on its own adds for being toxic."""
        return float(self.weights[list(features(word))].sum()) + self.bias

    def chances(self, gain: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of state 1, and the summed marginals of each step between two tags."""
        gain, move = np.exp(np.clip(gain, -30, 30)), np.exp(self.moves)
        forward = scan(gain, first, move, 1.0)
        last = np.append(first[1:], True)
        # Backwards, a place hands on its own gain with what comes after it.
        behind = scan(gain[::-1], last[::-1], move.T, 1.0)[::-1] / gain
        chance = forward * behind / (1 + forward * behind)
        inside = ~first[1:]
        a, b = forward[:-1][inside], (gain * behind)[1:][inside]
        joint = np.array([[np.ones_like(a), b], [a, a * b]]) * move[:, :, None]
        return chance, (joint / joint.sum((0, 1))).sum(2) if len(a) else np.zeros((2, 2))

    def scored(self, expected: np.ndarray) -> np.ndarray:
        """Document scores from 0 to 1 for sums of squared chances."""
        slope, offset = self.scale
        return 1 / (1 + np.exp(-(slope * np.log(expected + HARMLESS) + offset)))


def labelled_words(words: np.ndarray, first: np.ndarray, label: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Numbers of the words that mark toxic documents, as seen in labelled ones.

    ``words`` holds the documents end to end, ``first`` marks their beginnings
    and ``label`` each word's document; ``docs`` counts clean and toxic ones.
    A word counts once for each word that it follows, so that many near copies
    of one document are no more evidence than the document.
    """
    size = words.max() + 1
    before = np.where(first, size, np.roll(words, 1)).astype(np.int64)
    clean, toxic = (np.bincount(np.unique(before[label == y] * size + words[label == y]) % size, minlength=size) for y in (0, 1))
    several = np.maximum(docs, 1)
    return np.flatnonzero((toxic >= LEAST_PLACES) & (toxic / several[1] >= LEAST_ODDS * (clean + 0.5) / several[0]))


def fit(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit the chain on labelled texts by gradient ascent, then the document score."""
    model = ToxicityModel()
    number: defaultdict[str, int] = defaultdict(lambda: len(number))
    docs = [np.fromiter(map(number.__getitem__, t.split()), np.int32) for t in texts]
    toxic = np.array([y for d, y in zip(docs, toxic) if len(d)], int)
    docs = [d for d in docs if len(d)]
    if not len(toxic) or toxic.min() == toxic.max():
        return model
    lengths = np.array([len(d) for d in docs])
    at, begin = np.concatenate(docs), np.cumsum(lengths) - lengths
    first = np.zeros(len(at), bool)
    first[begin] = True
    label = np.repeat(toxic, lengths)

    plain: defaultdict[str, int] = defaultdict(lambda: len(plain))
    of_plain = np.array([plain[plain_form(w)] for w in number])
    marked = labelled_words(of_plain[at], first, label, np.bincount(toxic))
    marked = marked[marked != plain[""]]
    of_word = np.array([features(w) for w in number])
    tags = np.isin(of_plain, marked)[at] & (label == 1)
    seen_words = np.bincount(at, tags, len(number))
    pairs = np.bincount(2 * tags[:-1][~first[1:]] + tags[1:][~first[1:]], minlength=4).reshape(2, 2)
    # Some documents at a time, so that the chances of all words are never held at once.
    parts = np.split(np.arange(len(at)), begin[np.flatnonzero(np.diff(begin // WORDS_AT_ONCE)) + 1])

    weights, mean, square = np.zeros(FEATURES), np.zeros(FEATURES + 5), np.zeros(FEATURES + 5)
    for step in range(1, ROUNDS + 1):
        gain = weights[of_word].sum(1) + model.bias
        missing, moves = seen_words.copy(), pairs.astype(float)
        for part in parts:
            chance, joint = model.chances(gain[at[part]], first[part])
            missing -= np.bincount(at[part], chance, len(number))
            moves -= joint
        slope = np.bincount(of_word.ravel(), np.repeat(missing, 3), FEATURES) - DECAY * len(at) * weights
        slope = np.concatenate([slope, [missing.sum()], moves.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
        weights += move[:FEATURES]
        model.bias += move[FEATURES]
        model.moves = model.moves + move[FEATURES + 1 :].reshape(2, 2)
    model.weights = weights.astype(np.float32)
    gain = weights[of_word].sum(1) + model.bias
    chance = np.concatenate([model.chances(gain[at[part]], first[part])[0] for part in parts])
    model.scale = fit_scale(np.log(np.add.reduceat(chance**2, begin) + HARMLESS), toxic)
    return model


def fit_scale(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labelled values, by Newton's method."""
    rows, found = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        found += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), rows.T @ (y - p) - 1e-2 * found)
    return max(float(found[0]), 1e-3), float(found[1])


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 0 or 1.

    At most about ``TRAINING_ROWS`` labels are used, of texts up to
    ``TRAINING_CHARS``; equal texts count once. Without labels of both kinds
    the model finds nothing toxic.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    sample = F.broadcast(bounded_sample(known, F.col("key"), TRAINING_ROWS))
    rows = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .where(F.length("text").between(1, TRAINING_CHARS))
        .join(sample, "key")
        .groupBy("text").agg(F.max("label").alias("label"))
    )
    found = fitted(rows, "text", lambda known: vars(fit(known.text.tolist(), known.label.to_numpy())))
    return ToxicityModel(**(found or {}))


def rated(texts: list[str], model: ToxicityModel, gains: WordMemo) -> pd.DataFrame:
    """Scores, weights of toxic words and toxic spans of some texts."""
    docs = [t.split() for t in texts]
    lengths = np.array([len(d) for d in docs], int)
    expected, chances = np.zeros(len(docs)), np.empty(0)
    if lengths.sum():
        gain = np.concatenate([gains.array(d) for d in docs if d])
        first = np.zeros(len(gain), bool)
        begin = (np.cumsum(lengths) - lengths)[lengths > 0]
        first[begin] = True
        chances, _ = model.chances(gain, first)
        expected[lengths > 0] = np.add.reduceat(chances**2, begin)
    spans, end = [], 0
    for t, n in zip(texts, lengths):
        hits = set(np.flatnonzero(chances[end : end + n] >= 0.5).tolist())
        spans.append([{"start": m.start(), "end": m.end()} for i, m in enumerate(WORDS.finditer(t)) if i in hits] if hits else [])
        end += n
    return pd.DataFrame({"score": model.scored(expected), "toxic_words": expected, "spans": spans})


def rated_in_parts(texts: pd.Series, model: ToxicityModel, gains: WordMemo, characters: int = SCORED_AT_ONCE) -> pd.DataFrame:
    """What ``rated`` finds, for so many characters at a time that their words fit in memory."""
    texts = texts.fillna("")
    part = texts.str.len().cumsum() // characters
    found = [rated(some.tolist(), model, gains) for _, some in texts.groupby(part, sort=False)]
    return pd.concat(found or [rated([], model, gains)], ignore_index=True)


def score(text: Column, model: ToxicityModel) -> Column:
    """Score, weight of toxic words and toxic spans (character offsets) of a whole text.

    A null or empty text has no toxic words.
    """

    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        gains = WordMemo(model.gain)
        for texts in batches:
            yield rated_in_parts(texts, model, gains)

    return F.pandas_udf(rate, RESULT)(text)
