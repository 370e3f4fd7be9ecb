from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash

from tesserae.llm import near_duplicates as nd
from tesserae.llm.words import WordMemo


def shingles(text):
    words = text.split()
    return set(zip(*(words[i:] for i in range(5)))) or {tuple(words)}


def test_groups_equal_a_brute_force_comparison(documents, prose):
    texts = {}
    for i in range(60):
        words = prose(i, 120).split()
        for copy in range(4):
            # Each copy has more changed words than the one before it.
            texts[10 * i + copy] = " ".join("changed" if n % 60 < copy and copy < 3 or (copy == 3 and n % 3 == 0) else w for n, w in enumerate(words))
    found = {r["doc_id"]: r["class_id"] for r in nd.grouped(documents(list(texts.items()))).collect()}
    for i in range(60):
        keys = [10 * i + c for c in range(4)]
        for a in keys:
            for b in keys:
                x, y = shingles(texts[a]), shingles(texts[b])
                alike = len(x & y) / len(x | y)
                if alike >= 0.85:
                    assert found[a] == found[b]
                if a != b and max(len(x & shingles(texts[c])) / len(x | shingles(texts[c])) for c in keys if c != a) < 0.6:
                    assert found[a] != found[b]
    assert all(c // 10 == k // 10 for k, c in found.items())


def test_one_document_of_each_group_stays(documents, prose):
    base = prose(1, 200)
    rows = [(i, base) for i in range(50, 300)] + [(i, base + f" end{i}") for i in range(10, 50)]
    rows += [(1, None), (2, None), (3, ""), (4, ""), (5, "few words"), (6, "few words"), (7, "few others"), (None, prose(2, 50)), (None, prose(2, 50)), (9, prose(3, 30_000))]
    docs = documents(rows)
    kept = nd.deduplicated(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or -1) for r in kept.collect()) == [-1, 1, 2, 3, 5, 7, 9, 10]
    groups = {r["doc_id"]: r for r in nd.grouped(docs).collect()}
    assert groups[299]["class_id"] == 10 and groups[299]["class_size"] == 290
    assert nd.grouped(documents([])).count() == 0 and nd.deduplicated(documents([])).count() == 0


def test_a_large_bucket_of_texts_that_differ_is_not_compared_pair_by_pair(documents, prose, monkeypatch):
    pick, base = random.Random(5), prose(1, 150).split()
    texts = []
    for i in range(300):
        # Made-up variants: most have a few words of their own, and some share theirs with others.
        words = list(base)
        for at in pick.sample(range(150), pick.choice([1, 3, 5, 5, 5, 6])):
            words[at] = f"own{i if i % 4 else i % 40}"
        texts.append(" ".join(words))
    compared, verified = [], nd.verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(nd, "verified", counted)
    found = {r["doc_id"]: r["class_id"] for r in nd.grouped(documents(list(enumerate(texts)))).collect()}
    memo, rarity = WordMemo(xxhash.xxh64_intdigest), nd.word_rarity(documents(list(enumerate(texts))))
    sets = [nd.shingles(text, rarity, memo) for text in texts]
    first = np.arange(300)
    for i, j in combinations(range(300), 2):
        if first[i] != first[j] and nd.similarity(sets[i], sets[j]) >= nd.SIMILARITY:
            first[first == max(first[i], first[j])] = min(first[i], first[j])
    assert found == dict(enumerate(first.tolist()))
    assert 50 < len(set(found.values())) < 290
    assert compared[-1] < 300
