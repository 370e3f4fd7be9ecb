"""Toxicity, quality and language models on made-up texts, held out from learning."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tesserae.llm import languages, toxicity, weak_labels
from tesserae.llm.words import WordMemo

#: Made-up words that mark toxic texts in these tests.
BAD = ["grobbel", "snarfix", "blortch"]


def with_bad_words(text, seed, n=4):
    pick, words = random.Random(seed), text.split()
    for _ in range(n):
        words.insert(pick.randrange(len(words) + 1), pick.choice(BAD))
    return " ".join(words)


def test_toxic_texts_are_found_with_their_spans(spark, documents, prose):
    texts = [with_bad_words(prose(i, 60), i) if i % 4 == 0 else prose(i, 60) for i in range(400)]
    docs = documents(list(enumerate(texts)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(999, 1), (None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    odd = documents([(1000, None), (1001, ""), (1002, " \n"), (1003, prose(77, 20_000))])
    scored = docs.where("doc_id >= 300").union(odd).select("doc_id", "text", toxicity.score(F.col("text"), model).alias("found"))
    for key, text, found in scored.collect():
        toxic = key < 400 and key % 4 == 0
        assert 0 <= found["score"] <= 1 and (found["score"] >= 0.5) == toxic, key
        marked = [text[s["start"] : s["end"]] for s in found["spans"]]
        assert marked == [w for w in (text or "").split() if w in BAD]


def test_chances_equal_a_sum_over_all_tag_sequences():
    pick = np.random.default_rng(1)
    model = toxicity.ToxicityModel(moves=pick.normal(size=(2, 2)))
    lengths, gain = [1, 7, 4], pick.normal(size=12)
    first = np.zeros(12, bool)
    first[[0, 1, 8]] = True
    found, _ = model.chances(gain, first)
    for begin, n in zip([0, 1, 8], lengths):
        total, marked = 0.0, np.zeros(n)
        for tags in product([0, 1], repeat=n):
            weight = np.exp(gain[begin : begin + n] @ np.array(tags) + sum(model.moves[a, b] for a, b in zip(tags, tags[1:])))
            total, marked = total + weight, marked + weight * np.array(tags)
        assert np.allclose(found[begin : begin + n], marked / total)


def test_scores_do_not_depend_on_how_many_texts_are_held_at_once(prose):
    model = toxicity.ToxicityModel(weights=np.random.default_rng(2).normal(size=toxicity.FEATURES).astype(np.float32), bias=-1.0)
    texts = pd.Series([None, "", *(prose(i, 5 + 40 * (i % 5)) for i in range(60)), " \n", "word"])
    whole = toxicity.rated_in_parts(texts, model, WordMemo(model.gain), 10**9)
    for characters in (1, 700, 5000):
        parts = toxicity.rated_in_parts(texts, model, WordMemo(model.gain), characters)
        assert np.allclose(parts.score, whole.score) and parts.spans.tolist() == whole.spans.tolist()
    assert len(toxicity.rated_in_parts(texts[:0], model, WordMemo(model.gain))) == 0


def test_without_labels_nothing_is_toxic(spark, documents):
    docs = documents([(1, "some text"), (2, None)])
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r[0] < 0.5 for r in docs.select(toxicity.score(F.col("text"), model)["score"]).collect())


def test_quality_is_learned_without_labels(documents, prose):
    good = [(i, ".\n".join(prose(10 * i + j, 12).capitalize() for j in range(8)) + ".") for i in range(150)]
    bad = [(1000 + i, " ".join([prose(i, 1)] * 30) + "\n" + "### $$$ 12 34 " * 20) for i in range(50)]
    docs = documents(good + bad + [(5000, None), (5001, "")])
    model = weak_labels.learn(docs)
    found = {r[0]: r[1] for r in docs.select("doc_id", weak_labels.score(F.col("text"), model)).collect()}
    assert sum(found[i]["kept"] for i, _ in good) >= 0.95 * len(good)
    assert sum(found[i]["kept"] for i, _ in bad) <= 0.05 * len(bad)
    assert found[5000]["score"] == found[5001]["score"] and not found[5000]["kept"]
    empty = documents([])
    assert empty.select(weak_labels.score(F.col("text"), weak_labels.learn(empty))).count() == 0


def test_mixed_documents_show_all_their_languages(spark, prose):
    #: Two made-up languages that differ in their letters' frequencies.
    north, south = (lambda i, n: prose(i, n, "kkttjjorvaa")), (lambda i, n: prose(i, n, "llmmoouuiee"))
    known = [("north", north(i, 50)) for i in range(60)] + [("south", south(i, 50)) for i in range(60)] + [(None, "nothing"), ("north", None)]
    model = languages.learn(spark.createDataFrame(known, "lang string, text string"))
    texts = [north(900, 40), south(901, 40), north(902, 60) + " " + south(903, 30), None, "", "123 !?", north(904, 30_000), "½ ²³ Ⅷ ①"]
    df = spark.createDataFrame(list(enumerate(texts)), "n long, text string").select("n", languages.detect(F.col("text"), model).alias("found"))
    found = {r["n"]: r["found"] for r in df.collect()}
    assert [found[i]["lang_pred"] for i in range(8)] == ["north", "south", "north", "und", "und", "und", "north", "und"]
    assert {x["lang"]: round(x["share"], 1) for x in found[2]["languages"]} == {"north": 0.7, "south": 0.3}
    assert len(found[0]["languages"]) == len(found[1]["languages"]) == 1 and found[3]["score"] == 0


def test_rare_languages_are_learned_and_copies_teach_nothing_new(spark, prose):
    many = spark.range(60_000).select(F.lit("north").alias("lang"), F.concat(F.lit("kat "), F.col("id")).alias("text"))
    rare = spark.createDataFrame([(f"rare{i}", prose(i, 20)) for i in range(12)], "lang string, text string")
    assert languages.learn(many.union(rare)).names == ["north", *sorted(f"rare{i}" for i in range(12))]
    copies = rare.where("lang = 'rare3'").crossJoin(spark.range(500)).select("lang", "text")
    assert (languages.learn(rare.union(copies)).weights == languages.learn(rare).weights).all()


def test_words_of_one_form_are_shaped_once():
    words = {"Plank7": "Aaa9", "Stone3": "Aaa9", "ÉTÉ": "AA", "x²--٣٤٥": "aa--99", "_a_": "_a_"}
    assert {w: weak_labels.shape(w) for w in words} == words
    shaped = weak_labels.shape_bucket.cache_info().misses
    buckets = {weak_labels.buckets_of(w)[1] for w in ("Quill-4821", "Brine-3307", "Flint-9514")}
    assert len(buckets) == 1 and weak_labels.shape_bucket.cache_info().misses <= shaped + 1
