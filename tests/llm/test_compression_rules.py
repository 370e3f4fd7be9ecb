from __future__ import annotations

import base64
import random
import re
from collections import Counter

from tesserae.llm import compression_rules as rules


def counts(text):
    """The base counts, computed the plain way."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def judged(docs):
    return {r["row"]["doc_id"]: r for r in rules.with_verdict(docs).collect()}


def test_counts_equal_a_plain_computation(documents, prose):
    texts = [None, "", " \n\t", "a b c d e a b c d e", "x y z one", "naïve 😀 # $ % <b>|</b>", "same line\nsame line\n\nsame line \n",
             prose(1, 300) + " " + prose(1, 100), "w " * 5000, *(prose(i, i) for i in range(0, 60, 7))]
    found = judged(documents(list(enumerate(texts))))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        want = counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, text
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r["base_failed"] and r["kept"])


def test_prose_stays_while_repetition_and_noise_go(documents, prose):
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"
    pick = random.Random(5)
    noise = " ".join("".join(pick.choices(letters, k=60)) for _ in range(200))
    stutter = " ".join(w for word in prose(3, 300).split() for w in [word] * 4)
    mostly_noise = prose(4, 700) + " " + noise
    found = judged(documents([(1, prose(1, 100)), (2, prose(2, 5000)), (3, noise), (4, stutter), (5, mostly_noise)]))
    assert [found[i]["kept"] for i in range(1, 6)] == [True, True, False, False, False]
    assert judged(documents([])) == {}


def test_noise_after_the_last_full_chunk_counts(documents, prose):
    # Made-up noise that looks like encoded binary data.
    noise = base64.b64encode(random.Random(8).randbytes(1455)).decode()
    start = prose(6, 400)[: rules.CHUNK_BYTES]
    found = judged(documents([(1, start + noise), (2, start + prose(7, 400)[: len(noise)]), (3, start)]))
    assert [found[i]["kept"] for i in (1, 2, 3)] == [False, True, True]
    assert [found[i]["bad_chunks"] for i in (1, 2, 3)] == [0.5, 0, 0]
