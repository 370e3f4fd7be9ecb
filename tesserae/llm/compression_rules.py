"""Quality rules from compression: repetitive and incompressible texts go.

Prose compresses to a share of its size that depends on little but its length.
Text that repeats itself compresses far better, and random strings, keys or
encoded binary data far worse. Whole texts are held against limits for their
length, and fixed chunks against limits of their own, so that a bad passage
shows in a long, otherwise good document.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesserae.llm.words import packed

#: From so many UTF-8 bytes on: lowest and highest share of its size that a text may compress to.
#: Shorter texts than the first say too little to be judged.
BANDS = [
    (128, 0.40, 1.10),
    (256, 0.42, 0.90),
    (512, 0.40, 0.82),
    (1024, 0.38, 0.76),
    (2048, 0.36, 0.72),
    (4096, 0.34, 0.70),
    (8192, 0.32, 0.69),
    (16384, 0.30, 0.68),
]
CHUNK_BYTES = 2048
CHUNK_LIMITS = (0.30, 0.74)
#: A document goes if more than this share of its chunks is outside the limits.
BAD_CHUNKS = 0.25

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MEASURES = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
              ratio double, bad_chunks double, compressible boolean"""


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside windows of ``window`` words that occur at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(window))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total = covered = 0
    for start, key in enumerate(windows):
        if counts[key] > 1:
            total += start + window - max(start, covered)
            covered = start + window
    return total


def duplicate_lines(data: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The counts and compression figures of one text, in the order of ``MEASURES``."""
    data = (text or "").encode()
    words = data.split()
    size = len(data)
    ratio, bad, passes = None, 0.0, True
    if band := next((b for b in reversed(BANDS) if size >= b[0]), None):
        ratio = len(compressor.compress(data)) / size
        chunks = [data[i : i + CHUNK_BYTES] for i in range(0, size - CHUNK_BYTES + 1, CHUNK_BYTES)]
        if chunks and size % CHUNK_BYTES:
            chunks.append(data[-CHUNK_BYTES:])  # The rest, filled up from the chunk before.
        low, high = CHUNK_LIMITS
        outside = sum(not low <= len(compressor.compress(c)) / CHUNK_BYTES <= high for c in chunks)
        bad = outside / len(chunks) if chunks else 0.0
        passes = band[1] <= ratio <= band[2] and bad <= BAD_CHUNKS
    return (
        len(words),
        len(text or "") - (size - len(data.translate(None, WHITE_SPACE))),
        size - len(data.translate(None, SYMBOLS)),
        duplicate_lines(data),
        repeated_words(words),
        ratio,
        bad,
        passes,
    )


def measure_all(texts: pd.Series) -> pd.DataFrame:
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    names = [field.split()[0] for field in MEASURES.split(",")]
    return pd.DataFrame([measure(text, compressor) for text in texts], columns=names)


def with_verdict(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``row`` beside its measures and verdict.

    ``base_failed`` marks texts of fewer than 10 words and texts of which over
    a fifth lies in repeated five-word windows. ``kept`` is true for the others
    whose compression is within the limits. A null text counts as empty and
    fails; repeated rows each get a verdict; an empty table gives no rows.
    """
    measures = F.pandas_udf(measure_all, MEASURES)
    judged = packed(docs).withColumn("measures", measures(F.col("row")[text]))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        judged.select("row", "measures.*")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("compressible"))
    )
