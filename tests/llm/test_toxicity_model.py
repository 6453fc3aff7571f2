"""Spelling models against Kneser-Ney estimates in plain dictionaries. Insults are stand-ins made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from llm.corpus import documents, odd_rows, prose
from typevote.llm import toxicity


def spelt(word):
    """Each letter with the four before it, and the end of the word."""
    padded = "^^^^" + word + "$"
    return [padded[i:i + 5] for i in range(len(word) + 1)]


def words(text):
    return re.findall(r"[^\W\d_]+", (text or "").lower())


def plain_ratio(rows, text):
    n = [Counter(g for y, t in rows if y == c for w in set(words(t)) for g in spelt(w)) for c in (0, 1)]
    known = set(n[0]) | set(n[1])

    def likely(c, gram):
        after = {g: k for g, k in n[c].items() if g[:4] == gram[:4]}
        shared = sum(g[1:] == gram[1:] for g in known) / sum(g[1:4] == gram[1:4] for g in known) if gram in known else 1
        if not after:
            return shared
        return (max(n[c][gram] - 0.75, 0) + sum(min(k, 0.75) for k in after.values()) * shared) / sum(after.values())

    ratios = [sum(math.log(likely(1, g) / likely(0, g)) for g in spelt(w)) for w in words(text)]
    return sum(math.log(1 + 0.01 * (math.exp(r) - 1)) for r in ratios) / (len(ratios) + 20)


def test_ratios_equal_plain_estimates(spark):
    rows = [(int(i % 3 == 0), prose(i, 12, "de" if i % 2 else "en") + (" grubelix Grubelon!" if i % 3 == 0 else " haus")) for i in range(24)]
    table = spark.createDataFrame([*rows, (None, "x"), (2, "y"), (1, None)], "toxic int, text string").repartition(3)
    model = toxicity.count_models(table)
    texts = ["", "12 --", "grubelix", "Grubelum haus", "the unknownword ñandú", prose(1, 12), prose(99, 30) + " grubel grubelix"]
    assert model.text_ratios(texts) == pytest.approx([plain_ratio(rows, t) for t in texts], abs=1e-6)
    assert model.text_ratios(["grubelar"])[0] > 0 > model.text_ratios(["theon"])[0]


def test_rare_insults_are_known_by_their_stem(spark):
    rows = [(i, prose(i, 80) + (f" grub{prose(i + 5000, 1)} grub{prose(i + 9000, 1)}" if i % 5 == 0 else ""), "en", "a") for i in range(1500)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(toxicity.with_labels(documents(spark, rows), labels))
    found = toxicity.with_toxicity(documents(spark, rows[1000:]), model).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in found) >= 0.98 * len(found)
    assert toxicity.with_toxicity(documents(spark, []), model).count() == 0
    twice = toxicity.with_toxicity(documents(spark, odd_rows()), model).where("doc_id = 904 and lang = 'en'").collect()
    assert len(twice) == 2 and twice[0].score == twice[1].score


def test_table_grows_with_the_spellings(spark, monkeypatch):
    assert [toxicity.slot_bits(n) for n in (0, 10**6, 10**7, 10**10)] == [22, 22, 26, 26]
    rows = [(i % 2, prose(i, 60)) for i in range(40)]
    table = spark.createDataFrame(rows, "toxic int, text string")
    monkeypatch.setattr(toxicity, "SLOT_BITS", range(8, 27))
    small, large = toxicity.count_models(table.limit(2)), toxicity.count_models(table)
    assert 256 < len(small.ratios) < len(large.ratios)
    assert (large.ratios == large.ratios).sum() < len(large.ratios) / 2
