"""Held-out accuracy of the trained models; rules, notices, leaks and mixing on small cases."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from llm.corpus import documents, odd_rows, prose
from typevote.llm import contamination, language, licences, mixing, quality, toxicity, urls


def test_language_accuracy(spark):
    rows = [(i, prose(i, 40, lang), lang, "a") for i in range(400) for lang in ["en" if i % 3 else "de"]]
    model = language.fit_language_model(documents(spark, rows[:250]))
    found = language.with_language(documents(spark, rows[250:]), model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    odd = language.with_language(documents(spark, odd_rows()), model).collect()
    assert len(odd) == len(odd_rows())
    assert all((r.lang_pred == "und") == (not (r.text or "").strip()) for r in odd)


def test_language_without_labels(spark):
    assert language.fit_language_model(documents(spark, [])) is None
    assert {r.lang_pred for r in language.with_language(documents(spark, odd_rows()), None).collect()} == {"und"}


def test_toxicity_accuracy(spark):
    # "vile" and "scum" stand for insults in otherwise equal texts.
    def text(i):
        return prose(i, 60) if i % 4 else " vile ".join([prose(i, 20), prose(i + 1, 20), prose(i + 2, 20) + " scum"])

    rows = [(i, text(i), "en", "a") for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(3, 0), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(toxicity.with_labels(documents(spark, rows), labels))
    found = toxicity.with_toxicity(documents(spark, rows[800:] + odd_rows()), model).collect()
    judged = [(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in found if r.doc_id is not None and 900 > r.doc_id or r.doc_id and r.doc_id > 910]
    assert sum(judged) >= 0.97 * len(judged)
    assert len(found) == 400 + len(odd_rows()) and all(0 <= r.score <= 1 for r in found)


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(toxicity.with_labels(documents(spark, odd_rows()), none))
    assert {r.score for r in toxicity.with_toxicity(documents(spark, odd_rows()), model).collect()} == {0.5}


RULES = [urls.Rule("allow", "org", "/"), urls.Rule("block", "a.org", "/x"), urls.Rule("allow", "a.org", "/x/y"),
         urls.Rule("block", "bad.com", "")]


@pytest.mark.parametrize("url, expected", [
    ("http://A.org/x", ("a.org", "/x", "a.org/x", "block")), ("https://b.a.org/x/yz?q#f", ("b.a.org", "/x/yz", "a.org/x/y", "allow")),
    ("http://ba.org/x", ("ba.org", "/x", "org/", "allow")), ("http://a.org?x=://c/d", ("a.org", "", None, "allow")),
    ("ftp://bad.com", ("bad.com", "", "bad.com", "block")), ("http://notbad.com/", ("notbad.com", "/", None, "allow")),
    ("a.org/x", ("", "", None, "allow")), (None, ("", "", None, "allow")), ("", ("", "", None, "allow")),
    ("http://" + "s." * 5000 + "a.org/x" + "/" * 5000, None)])
def test_url_rules(spark, url, expected):
    row = urls.judge_urls(spark, spark.createDataFrame([(1, url, "h")], "id int, url string, host string"), RULES).first()
    assert (row.rule, row.verdict) == ("a.org/x", "block") if expected is None else (row.host, row.path, row.rule, row.verdict) == expected


def test_colliding_hashes_are_told_apart(monkeypatch, tmp_path):
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", lambda key: len(key))
    path = tmp_path / "index"
    path.write_bytes(urls.DigestIndex.pack({b"ab": 1, b"cd": 2, b"ef": 3, b"x": 4}))
    assert urls.DigestIndex(str(path)).find([b"cd", b"ef", b"zz", b"x", b"ab", b""]) == [2, 3, None, 4, 1, None]


def test_benchmark_passages(spark):
    item = prose(7, 40).split()
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    rows = [(1, prose(8, 50) + " " + " ".join(item[5:30]) + " " + prose(9, 50)), (2, prose(10, 200)),
            (3, " ".join(changed)), (4, " ".join(item[:8])), (5, " ".join(item).upper())]
    docs = documents(spark, [(*r, "en", "a") for r in rows] + odd_rows())
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "short item")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contamination.benchmark_overlaps(docs, items).collect()}
    assert set(found) == {(1, 1), (3, 1), (5, 1)}
    assert found[1, 1].at <= 50 and found[1, 1].n_equal >= 25 and found[3, 1].n_equal < found[3, 1].n_words <= 40
    assert contamination.without_benchmark(docs, items).count() == docs.count() - 3
    assert contamination.benchmark_overlaps(docs, items.limit(0)).count() == 0
    assert contamination.benchmark_overlaps(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("words", range(8, 16))
def test_any_allowed_substitutions_leave_a_seed(words):
    masks = [[i for i, c in enumerate(mask) if c == "1"] for mask in contamination.MASKS]
    places = [{at + i for i in mask} for mask in masks for at in range(words - max(mask))]
    assert all(any(place.isdisjoint(changed) for place in places) for changed in combinations(range(words), words // 5))


def test_benchmark_items_without_an_id_of_their_own(spark):
    texts = [prose(i, 30) for i in range(20, 24)]
    docs = documents(spark, [(i, prose(i, 40) + " " + t, "en", "a") for i, t in enumerate(texts)])
    items = spark.createDataFrame(list(zip([None, None, 5, 5], texts)), "item_id long, text string")
    found = contamination.benchmark_overlaps(docs, items).collect()
    assert sorted((r.doc_id, r.item_id or 0) for r in found) == [(0, 0), (1, 0), (2, 5), (3, 5)]
    assert contamination.without_benchmark(docs, items).count() == 0


def test_short_benchmark_items(spark):
    words = prose(30, 7).split()
    texts = [" ".join(words), f"{prose(31, 20)} {' '.join(words).upper()} {prose(32, 20)}", " ".join(words[:6] + ["other"]),
             "Why not", "why or not"]
    docs = documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])
    items = spark.createDataFrame([(1, " ".join(words)), (2, "why not")], "item_id long, text string")
    found = contamination.benchmark_overlaps(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.at, r.n_words, r.n_equal) for r in found} == {(0, 1, 0, 7, 7), (1, 1, 20, 7, 7), (3, 2, 0, 2, 2)}


def test_phrases_that_many_benchmark_items_share(spark):
    opening = prose(50, 8)
    asked = [f"{opening} {prose(100 + i, 20)}" for i in range(300)]
    docs = documents(spark, [(i, f"{prose(i, 30)} {opening} {prose(i + 40, 30)}", "en", "a") for i in range(20)] +
                     [(77, f"{prose(77, 30)} {asked[7]}", "en", "a")])
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    found = contamination.benchmark_overlaps(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.at, r.n_equal) for r in found] == [(77, 7, 30, 28)]


def plain_overlap(text, item, need=15, similarity=0.8):
    """Most equal words of any alignment in which some window of ``need`` words is similar enough."""
    a, b, best = text.lower().split(), item.lower().split(), 0
    need = min(need, len(b))
    for shift in range(need - len(b), len(a) - need + 1):
        equal = [a[i] == b[i - shift] for i in range(max(0, shift), min(len(a), shift + len(b)))]
        good = [i for i in range(len(equal) - need + 1) if sum(equal[i:i + need]) >= need * similarity]
        best = max([best, *[sum(equal[good[0]:good[-1] + need]) for _ in good[:1]]])
    return best


def test_overlaps_equal_a_plain_search(spark):
    pick = random.Random(3)
    asked = [prose(200 + i, pick.choice([8, 11, 14, 15, 16, 25, 60])) for i in range(25)]
    rows = []
    for i in range(120):
        part = pick.choice(asked).split()
        start = pick.randrange(max(1, len(part) - 14))
        part = [w if pick.random() > i % 5 / 12 else "else" for w in part[start:start + pick.randint(12, 40)]]
        rows.append((i, " ".join([prose(i, pick.randrange(1, 20)), *part, prose(i + 500, pick.randrange(1, 20))]), "en", "a"))
    expected = {(r[0], i): n for r in rows for i, item in enumerate(asked) if (n := plain_overlap(r[1], item))}
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    found = contamination.benchmark_overlaps(documents(spark, rows), items).collect()
    assert {(r.doc_id, r.item_id): r.n_equal for r in found} == expected and len(expected) > 30


def test_licence_notices(spark):
    mit = licences.NOTICES[1][1]
    rows = [(1, prose(1, 300) + "\nReleased under the MIT License.\n" + prose(2, 90)), (2, prose(3, 70) + " " + mit.upper()),
            (3, "Released under the Licence"), (4, mit.replace("granted", "given") + " " + prose(4, 9)), (5, mit[:60])]
    docs = documents(spark, [(*r, "en", "a") for r in rows] + odd_rows())
    found = {(r.doc_id, r.licence): r.containment for r in licences.licence_notices(docs, licences.standard_notices(spark)).collect()}
    assert set(found) == {(1, "MIT"), (2, "MIT"), (4, "MIT")} and found[1, "MIT"] == found[2, "MIT"] == 1 > found[4, "MIT"] >= 0.8
    assert licences.licence_notices(docs.limit(0), licences.standard_notices(spark)).count() == 0


def test_similar_licences_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
           "License as published by the Free Software Foundation; either version {} of the License, or any later version. ")
    bsd = [text for name, text in licences.NOTICES if name.startswith("BSD")]
    cases = [(gnu.format("", 2), {"GPL-2.0"}), (gnu.format("Affero ", 3), {"AGPL-3.0"}), (gnu.format("Lesser ", 3), {"LGPL-3.0"}),
             (gnu.format("", 2) + gnu.format("", 3), {"GPL-2.0", "GPL-3.0"}), (bsd[1], {"BSD-2-Clause"}), (bsd[2], {"BSD-3-Clause"}),
             ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
             ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"}),
             ("Released under the MIT License. Licensed under the Apache License, Version 2.0", {"MIT", "Apache-2.0"})]
    docs = documents(spark, [(i, f"{prose(i, 30)} {text} {prose(i + 50, 30)}", "en", "a") for i, (text, _) in enumerate(cases)])
    found = licences.licence_notices(docs, licences.standard_notices(spark)).collect()
    assert [{r.licence for r in found if r.doc_id == i} for i in range(len(cases))] == [expected for _, expected in cases]


def test_quality_statistics_and_outliers(spark):
    rows = [(i, prose(i, 60), "en", "a") for i in range(200)]
    rows += [(300, prose(300, 60).replace(" ", "$ "), "en", "a"), (301, "a b c d e f g h i\n" * 3, None, "b")]
    found = {r.doc_id: r for r in quality.judge_quality(documents(spark, rows + odd_rows())).collect() if r.doc_id is not None}
    assert sum(found[i].kept for i in range(200)) >= 199 and not found[300].kept and not found[300].base_failed
    r = found[301]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (27, 27, 0, 2, 27, True)
    assert found[900].base_failed and found[901].n_words == 0 and found[907].n_repeat_words == 500
    assert quality.judge_quality(documents(spark, rows + odd_rows())).count() == len(rows + odd_rows())
    assert quality.judge_quality(documents(spark, [])).count() == 0


def test_small_groups_are_judged_by_wider_ones(spark):
    rows = [(i, prose(i, 60), "en", f"s{i % 20}") for i in range(200)]
    rows += [(300, prose(300, 60).replace(" ", "$ "), "en", "s1"), (301, prose(301, 60).replace(" ", "$ "), None, "t")]
    found = {r.doc_id: r.kept for r in quality.judge_quality(documents(spark, rows)).collect()}
    assert sum(found[i] for i in range(200)) >= 199 and not found[300] and not found[301]


def test_one_more_text_hardly_moves_a_group(spark):
    wide = [(i, prose(i, 60), "en", f"s{i % 4}") for i in range(240)]
    own = [(1000 + i, prose(1000 + i, 60) + " $" * (i % 5 + 3), "en", "t") for i in range(52)]
    distances = []
    for texts in (48, 49, 50, 51, 52):
        found = quality.judge_quality(documents(spark, wide + own[:texts])).where("doc_id = 1004").first()
        distances.append(found.distance)
    assert all(abs(a - b) < 0.2 * a for a, b in zip(distances, distances[1:]))


def test_targets_stop_at_their_limits(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, source_size long")
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 1.0)], "source string, weight double")
    found = {r.source: r.target for r in mixing.source_targets(sizes, weights, 1.0, 2.0).collect()}
    # 210 in all: "a" stops at 20, and 190 go to "b" and "c" as 2 to 1.
    assert found == {"a": 20, "b": pytest.approx(190 * 2 / 3), "c": pytest.approx(190 / 3), None: 0}


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(i, 10 + i % 50), "en", "abc"[i % 7 % 3]) for i in range(900)] + odd_rows()
    mixed = mixing.mix_sources(documents(spark, rows), (5.0, 2.0, 1.0), 1.5, 2.0)
    found = mixed.collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 2 for r in found)
    for source in {r.source for r in found if r.source != "a"}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 2 * max(r["size"] for r in own)
    again = mixing.mix_sources(documents(spark, rows[::-1]), (5.0, 2.0, 1.0), 1.5, 2.0)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))
    assert mixing.take_copies(mixed).count() == sum(r.copies for r in found)
    assert mixing.mix_sources(documents(spark, []), (1.0,)).count() == 0


def test_documents_without_an_id_stay_apart(spark):
    item, mit = prose(40, 30), licences.NOTICES[1][1]
    rows = [(None, f"{prose(i, 30)} {item} {mit}", "en", "a") for i in (1, 2, 2)]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert contamination.benchmark_overlaps(documents(spark, rows), items).count() == 2
    assert licences.licence_notices(documents(spark, rows), licences.standard_notices(spark)).count() == 2


def test_similarities_that_seeds_cannot_promise_are_refused(spark):
    docs, items = documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    with pytest.raises(ValueError):
        contamination.benchmark_overlaps(docs, items, similarity=0.6)
    with pytest.raises(ValueError):
        licences.licence_notices(docs, licences.standard_notices(spark), containment=0.5)


def test_copies_of_one_size_fill_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART_ROWS", 10)
    rows = [(i, prose(1, 20), "en", "ab"[i % 3 == 0]) for i in range(600)]
    found = mixing.mix_sources(documents(spark, rows), (5.0, 2.0), 1.5, 2.0).collect()
    for source in "ab":
        own = [r for r in found if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 20
