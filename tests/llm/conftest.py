"""Helpers for tests of the text operators."""

from __future__ import annotations

import random

import pytest

#: Extra columns whose names the operators use inside. They must come through unharmed.
CLASHING = "row string, id long, size long, hash string, place int, bucket long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text[, source]) tuples, with clashing extra columns."""

    def build(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "web", "own", 7, 8, "h", 9, 10) for r in rows]
        return spark.createDataFrame(full, f"doc_id long, text string, source string, {CLASHING}")

    return build


@pytest.fixture(scope="session")
def prose():
    """Makes texts of made-up words; the same seed gives the same text."""

    def make(seed, words, letters="etaoinshrdlu"):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(letters, k=pick.randint(3, 9))) for _ in range(words))

    return make
