"""SentencePiece encoding and decoding as shortest paths through a model.

A model file compiles into a weighted transducer with three parts: the
normaliser, which marks white space with U+2581; the pieces, each an arc that
reads its characters and writes its id; and byte fallback arcs for characters
that no piece covers. Composed with a text, it gives a lattice whose shortest
path in the tropical semiring (weights add along a path, the smallest total
wins) is the encoding.

A unigram model weighs an arc with its piece's negative score. A BPE model
allows exactly those paths on which any two neighbouring pieces are what the
merges make of the two together; other transitions have infinite weight.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tesserae.llm.words import WordMemo, in_parts

MARK = "▁"
UNIGRAM, BPE = 1, 2
MAX_LENGTH = (1 << 31) - 1
#: Characters whose ids a task holds before it hands them on.
ENCODED_AT_ONCE = 1_000_000


class Transducer:
    """The transducer of one serialised SentencePiece model."""

    def __init__(self, model: bytes):
        self.model = model
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.check(spec)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.merges = spec.trainer_spec.model_type == BPE
        self.prefix = spec.normalizer_spec.add_dummy_prefix
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN)
        self.arcs = {p.piece: (i, -p.score) for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        if self.merges:
            self.halves = {p: self.halves_of(p) for p in self.arcs if len(p) > 1}
            self.arcs = {p: a for p, a in self.arcs.items() if len(p) == 1 or self.halves[p]}
        # As in the library, an uncovered character weighs 10 more than the worst piece.
        self.fallback_weight = max((w for _, w in self.arcs.values()), default=0.0) + 10.0
        self.longest = max(map(len, self.arcs), default=1)
        self.states: dict = {}
        for piece in self.arcs:
            state = self.states
            for char in piece:
                state = state.setdefault(char, {})
            state[""] = piece
        self.surface = [self.written(p, kinds) for p in spec.pieces]
        # No piece of several characters holds these, or a mark after another character:
        # every path has a state there, so that texts can be composed part by part.
        several = [p for p in self.arcs if len(p) > 1]
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in several))
        whole = any(re.search(f"[^{MARK}]{MARK}", p) for p in several)
        self.parts = re.compile(r"(?s).+" if whole else f"[{alone}]|{MARK}*[^{MARK}{alone}]+|{MARK}+" if alone else f"{MARK}*[^{MARK}]+|{MARK}+")
        self.joins = WordMemo(self.join, limit=200_000)
        self.paths = WordMemo(self.shortest_path, limit=500_000)

    def __reduce__(self):
        return compiled, (self.model,)

    @staticmethod
    def check(spec) -> None:
        """Refuse models whose normaliser or model type is not compiled here."""
        rules, kinds = spec.normalizer_spec, {p.type for p in spec.pieces}
        if spec.trainer_spec.model_type not in (UNIGRAM, BPE) or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only unigram and BPE models with leading white space are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only the identity normaliser is supported")
        if sentencepiece_model_pb2.ModelProto.SentencePiece.USER_DEFINED in kinds:
            raise ValueError("user-defined pieces are not supported")

    @staticmethod
    def written(piece, kinds) -> bytes:
        """The bytes that a piece stands for."""
        if piece.type == kinds.BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        if piece.type == kinds.UNKNOWN:
            return " ⁇ ".encode()
        return b"" if piece.type == kinds.CONTROL else piece.piece.replace(MARK, " ").encode()

    def halves_of(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that the merges join last to make a piece; none if they never make it."""
        cuts = list(range(len(piece) + 1))
        while len(cuts) > 3:
            merged = [
                (self.arcs[piece[a:b]][1], i)
                for i, (a, b) in enumerate(zip(cuts, cuts[2:]))
                if piece[a:b] in self.arcs
            ]
            if not merged:
                return None
            del cuts[min(merged)[1] + 1]
        return piece[: cuts[1]], piece[cuts[1] :]

    def join(self, pair: tuple[str, str]) -> bool:
        """Whether two neighbouring pieces stay apart when their characters are merged.

        The merges are undone along the border, the latest first (of equal ones
        the right). Two parts that meet there must not have had an earlier merge
        of their own.
        """
        left, right = pair
        if left not in self.arcs or right not in self.arcs:
            return True
        before = float("inf")
        while True:
            if (arc := self.arcs.get(left + right)) and arc[1] < before:
                return False
            rank = [self.arcs[x][1] if len(x) > 1 else -1.0 for x in (left, right)]
            if max(rank) < 0:
                return True
            if rank[0] > rank[1]:
                before, left = rank[0], self.halves[left][1]
            else:
                # An equal merge further left comes first.
                before, right = np.nextafter(rank[1], np.inf), self.halves[right][0]

    def fallback(self, char: str) -> list[int]:
        """The arcs of a character that no piece covers: its bytes, or the unknown piece."""
        return [self.bytes[b] for b in char.encode()] if self.bytes else [self.unknown]

    def arcs_at(self, text: str, at: int) -> list[str]:
        """The pieces that can begin at a place of a text, shortest first."""
        found, state = [text[at]], self.states.get(text[at], {})
        for char in text[at + 1 : at + self.longest]:
            state = state.get(char)
            if state is None:
                break
            if "" in state:
                found.append(state[""])
        return found

    def allowed_path(self, text: str) -> list[str]:
        """The path without infinite weights, of which a BPE lattice has exactly one.

        All other weights are 0, so the search goes depth first, long pieces
        first. Every state has one path from the start too, so a state that was
        left is never entered again.
        """
        if text in self.arcs:
            return [text]
        joins, arcs_at, size = self.joins, self.arcs_at, len(text)
        choices = arcs_at(text, 0)
        path, at, left, open_arcs = [choices.pop()], 0, set(), []
        while (end := at + len(path[-1])) < size:
            open_arcs.append((at, choices))
            at, before, choices = end, path[-1], arcs_at(text, end)
            while True:
                while choices:
                    piece = choices.pop()
                    if joins[before, piece] and at + len(piece) not in left:
                        break
                else:
                    # No path leads on from here: another piece must end elsewhere.
                    left.add(at)
                    at, choices = open_arcs.pop()
                    path.pop()
                    before = path[-1] if path else ""
                    continue
                path.append(piece)
                break
        return path

    def lightest_path(self, text: str) -> list[str]:
        """The path of least total weight in the lattice of a unigram model."""
        best: list[tuple[float, str]] = [(0.0, "")] + [(float("inf"), "")] * len(text)
        for at in range(len(text)):
            for piece in self.arcs_at(text, at):
                total = best[at][0] + (self.arcs[piece][1] if piece in self.arcs else self.fallback_weight)
                if total < best[at + len(piece)][0]:
                    best[at + len(piece)] = total, piece
        path, end = [], len(text)
        while end:
            path.append(best[end][1])
            end -= len(path[-1])
        return path[::-1]

    def shortest_path(self, text: str) -> bytes:
        """Ids, as int32, on the shortest path through the lattice of a normalised part of a text."""
        path = self.allowed_path(text) if self.merges else self.lightest_path(text)
        arcs, ids = self.arcs, []
        for piece in path:
            if piece in arcs:
                ids.append(arcs[piece][0])
            else:
                ids += self.fallback(piece)
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        marked = (MARK if self.prefix and text else "") + text.replace(" ", MARK)
        return np.frombuffer(b"".join(map(self.paths.__getitem__, self.parts.findall(marked))), np.int32)


@lru_cache(maxsize=1)
def compiled(model: bytes) -> Transducer:
    """The transducer of a model. A Python worker keeps it, with the paths found so far, from task to task."""
    return Transducer(model)


def read_model(path: str) -> Transducer:
    """The compiled model of a file, for ``encode`` and ``decode``. It travels with the job."""
    with open(path, "rb") as file:
        return compiled(file.read())


def encode(text: Column, model: Transducer) -> Column:
    """Piece ids of a text: the same as the SentencePiece library gives. Null stays null; an empty text has none."""

    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for some in in_parts(texts, ENCODED_AT_ONCE):
                yield pd.Series([None if t is None else model.encode(t) for t in some], dtype=object)

    return F.pandas_udf(ids, "array<int>")(text)


def decode(ids: Column, model: Transducer) -> Column:
    """The text that piece ids stand for.

    It equals the encoded text, but for U+2581, which comes back as a space.
    """
    # One constant for all pieces: their bytes in hexadecimal, by id.
    surface = F.split(F.lit(",".join(piece.hex() for piece in model.surface)), ",")
    written = F.array_join(F.transform(ids, lambda i: F.element_at(surface, i + 1)), "")
    text = F.make_valid_utf8(F.unhex(written).cast("string"))
    return F.when(text.startswith(" "), F.substring(text, 2, MAX_LENGTH)).otherwise(text) if model.prefix else text
