from __future__ import annotations

from pyspark.sql import functions as F

from tesserae.llm import fingerprints as fp


def shingles(text):
    words = (text or "").split()
    return set(zip(*(words[i:] for i in range(5)))) or {tuple(words)}


def jaccard(a, b):
    x, y = shingles(a), shingles(b)
    return len(x & y) / len(x | y)


def changed(text, every):
    return " ".join("changed" if n % every == 0 else w for n, w in enumerate(text.split()))


def test_likeness_estimates_the_share_of_common_shingles(spark, prose):
    base = prose(1, 3000)
    others = [base, changed(base, 100), changed(base, 30), changed(base, 10), prose(2, 3000), "", prose(3, 4)]
    rows = spark.createDataFrame([(i, base, o) for i, o in enumerate(others)], "i int, a string, b string")
    signed = rows.select("i", fp.fingerprint(F.col("a")).alias("a"), fp.fingerprint(F.col("b")).alias("b"))
    found = {r["i"]: r for r in signed.select("*", fp.likeness(F.col("a"), F.col("b")).alias("likeness")).collect()}
    for i, other in enumerate(others):
        assert abs(found[i]["likeness"] - jaccard(base, other)) < 0.13
        assert len(found[i]["b"]) == fp.PLACES * fp.WIDTH
    assert found[0]["likeness"] == 1 and found[0]["a"] == found[0]["b"]


def test_texts_without_words_have_one_fingerprint(spark):
    rows = spark.createDataFrame([(None,), ("",), (" \n",), ("one",)], "text string")
    found = [r[0] for r in rows.select(fp.fingerprint(F.col("text"))).collect()]
    assert len(set(found[:3])) == 1 and found[3] != found[0]


def test_groups_are_those_of_similar_texts(documents, prose):
    texts = {}
    for i in range(30):
        base = prose(i, 400)
        texts |= {10 * i: base, 10 * i + 1: changed(base, 200), 10 * i + 2: base, 10 * i + 3: changed(base, 12)}
    texts |= {900: None, 901: "", 902: "few words", 903: "few words", 904: "few others", 905: prose(77, 60_000)}
    found = {r["doc_id"]: r["class_id"] for r in fp.grouped(documents(list(texts.items()))).collect()}
    assert found.keys() == texts.keys()
    for i in range(30):
        assert jaccard(texts[10 * i], texts[10 * i + 1]) > 0.9 > 0.7 > jaccard(texts[10 * i], texts[10 * i + 3])
        assert [found[10 * i + n] for n in range(4)] == [10 * i, 10 * i, 10 * i, 10 * i + 3]
    assert [found[k] for k in range(900, 906)] == [900, 900, 902, 902, 904, 905]
    assert fp.grouped(documents([])).count() == 0
