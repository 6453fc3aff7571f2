"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from llm.corpus import documents, odd_rows
from typevote.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(rows, query, size):
    """Every document's score by the formula, in plain Python."""
    texts = [(i, Counter(terms(text))) for i, text, *_ in rows]
    full = sum(1 for _, c in texts if c)
    total = sum(c.total() for _, c in texts)
    holding = Counter(t for _, c in texts for t in c)
    found = []
    for i, c in texts:
        m = 10 + 90 * c.total() * full // max(1, total)
        found.append((-sum(math.floor(1000 * math.log((2 * full + 2) / (2 * holding[t] + 1))) *
                           (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(query)) if c[t]), i is None, i))
    return [(rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(f for f in found if f[0] < 0)[:size])]


def table(n, seed):
    pick = random.Random(seed)
    words = ["The", "of", "a-b", "été", "Ñandú", "x1", "über", *[f"w{i}" for i in range(60)]]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, ", ".join(pick.choices(words, weights, k=pick.choice([0, 1, 3, 9, 40]))), "en", "a") for i in range(n)]
    return rows + [(i + n, text, *rest) for i, text, *rest in rows[:n // 3]]


@pytest.mark.parametrize("stride, share", [(2048, 64), (16, 4), (64, 10 ** 9), (64, 1)])
def test_equals_scores_of_all_documents(spark, monkeypatch, stride, share):
    monkeypatch.setattr(search, "STRIDE", stride)
    monkeypatch.setattr(search, "SHORT_SHARE", share)
    rows = table(500, stride) + odd_rows()
    queries = ["the w3 w40 ÉTÉ", "W1 w2 w59 w58, w57 a b über the of", "nowhere", None, "", "the", "x1 x1 x1", "Ñandú ñandú"]
    items = spark.createDataFrame([(i // 2, q, "z") for i, q in enumerate(queries)], "item_id int, text string, rank string")
    found = search.search(documents(spark, rows).repartition(3), items, size=7).collect()
    expected = [(i // 2, *row) for i, q in enumerate(queries) for row in scored(rows, q, 7)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_groups_of_queries_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_ROWS", 2)
    docs = documents(spark, table(50, 1))
    items = spark.createDataFrame([(None, "w1")] * 3 + [(7, "w2")] * 2, "item_id long, text string")
    assert search.search(docs, items, 3).groupBy("item_id").count().count() == 2
    assert search.search(docs, items, 3).count() == 15
    assert search.search(docs.limit(0), items).count() == search.search(docs, items.limit(0)).count() == 0
