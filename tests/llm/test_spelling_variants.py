from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tesserae.llm import spelling_variants as sv


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(times):
    times = {w: n for w, n in times.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in times if one_edit(w, v)] for w in times}
    best = {w: min(vs, key=lambda v: (-times[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if times[v] >= 2 * times[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted(((w, form.get(w), root(w), n, len(near[w]), times.get(form.get(w))) for w, n in times.items()), key=lambda r: r[0])


def found(spark, times):
    words = spark.createDataFrame([(w, n) for w, n in times.items()] + [(None, 4)], "word string, n int")
    return sorted(map(tuple, sv.variants(words.select("word", F.explode(F.sequence(F.lit(1), "n")))).collect()), key=lambda r: r[0])


def test_variants_equal_a_comparison_of_all_pairs(spark):
    pick, times = random.Random(4), Counter()
    for _ in range(40):
        word = "".join(pick.choices("abé", k=pick.randint(4, 9)))
        for _ in range(8):
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", "a", "bb", "é", word[at]]) + word[at + 1 :]
            times[word] += pick.choice([1, 3, 6, 14])
    # Words beyond the trie's depth, and on both sides of it.
    long = "".join(pick.choices("abcdef", k=sv.TRIE_LETTERS))
    times |= {long: 3, long[1:]: 6, long + "x": 12, "x" + long + "x": 30, long[:20] + "y" + long[21:] + "x": 3, "z" * 3000: 3, "z" * 3001: 7, "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12}
    times = Counter({w: n for w, n in times.items() if w})
    assert found(spark, times) == plain_variants(times)


def test_no_words_give_no_variants(spark):
    assert found(spark, {}) == []


def test_words_of_a_text(spark):
    texts = spark.createDataFrame([("Ünder THE bridge-2x É",), ("",), (None,)], "text string")
    assert [r[0] for r in texts.select(sv.words_of(F.col("text"))).collect()] == [["Ünder", "the", "bridge", "x", "É"], [], []]
