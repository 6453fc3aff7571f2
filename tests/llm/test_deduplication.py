"""SimHash groups, repeated passages and repeated lines against plain versions of their rules."""

from __future__ import annotations

import numpy as np
import pytest

from llm.corpus import documents, odd_rows, prose
from typevote.llm import lines, passages, simhash
from typevote.operators.components import connected_components


def words(text):
    return (text or "").encode().split()


def corpus():
    base = [prose(i, 120) for i in range(6)]
    mixed = [(10 + i, t, "en", "a") for i, t in enumerate(base)]
    mixed += [(30 + i, t.replace("the", "thee", 1), "en", "b") for i, t in enumerate(base)]
    mixed += [(50 + i, prose(90 + i, 30) + " " + base[0][:420] + " " + prose(95 + i, 30), "en", "a") for i in range(5)]
    return mixed + odd_rows()


def test_codeword_keys_meet_up_to_four_bits():
    pick = np.random.default_rng(5)
    one = pick.integers(0, 1 << 63, 500, dtype=np.uint64)
    other = one.copy()
    for i in range(len(other)):
        for bit in pick.choice(64, i % 5, replace=False):
            other[i] ^= np.uint64(1) << np.uint64(bit)

    def keys(values):
        found = [set() for _ in values]
        for rows, key, _ in simhash.codeword_keys(values):
            for row, k in zip(rows.tolist(), key.tolist()):
                found[row].add(k)
        return found

    assert all(a & b for a, b in zip(keys(one), keys(other)))


def test_links_equal_all_close_pairs(spark):
    pick = np.random.default_rng(6)
    centre = pick.integers(0, 1 << 63, 20, dtype=np.uint64)
    values = {int(c) ^ sum(1 << int(b) for b in pick.choice(64, pick.integers(0, 5), replace=False)) for c in centre for _ in range(12)}
    signed = sorted(int(np.uint64(v).view(np.int64)) for v in values)
    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "f long")).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected


def test_keys_are_never_broadcast(spark):
    """A few values give many keys, which would fill the memory of the driver."""
    links = simhash.fingerprint_links(spark.createDataFrame([(1,), (2,)], "f long"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_groups_are_never_broadcast(spark):
    """Fingerprints and their groups grow with the documents, so none may pass through the driver."""
    found = simhash.near_duplicates(documents(spark, corpus()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 140)]


def test_near_duplicate_groups(spark):
    rows = corpus()
    found = [tuple(r) for r in simhash.near_duplicates(documents(spark, rows)).collect()]
    prints = [simhash.fingerprint((t or "").encode(), 4) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(rows))]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = [(r[0], int(np.uint64(p).view(np.int64)), first[g]) for r, p, g in zip(rows, prints, group)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    kept = simhash.without_near_duplicates(documents(spark, rows))
    assert kept.count() == len(set(group)) and kept.columns == documents(spark, rows).columns


def test_more_bits_than_the_keys_can_find(spark):
    with pytest.raises(ValueError):
        simhash.near_duplicates(documents(spark, odd_rows()), max_bits=5)


@pytest.mark.parametrize("hot", [10_000, 0])
def test_repeated_passages(spark, monkeypatch, hot):
    monkeypatch.setattr(passages, "HOT_RUNS", hot)
    monkeypatch.setattr(passages, "HOT_SHARE", 10**9 if not hot else 1_000)
    rows, window = corpus(), 50
    order = [float("inf") if r[0] is None else r[0] for r in rows]
    first = {}
    for rank, (_, text, *_) in zip(order, rows):
        w = words(text)
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            first[key] = min(first.get(key, rank), rank)
    expected = []
    for rank, (doc, text, *_) in zip(order, rows):
        w = words(text)
        gone = {j for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < rank for j in range(i, i + window)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        expected.append((doc, None if text is None else kept, len(w), len(gone)))
    found = passages.remove_repeated_passages(documents(spark, rows), window)
    assert {"rank", "score"} < set(found.columns)
    assert sorted(map(tuple, found.select("doc_id", "text", "n_words", "n_removed").collect()), key=str) == sorted(expected, key=str)
    assert any(r[3] for r in expected)


def test_repeated_lines(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "a\nb\nz"), (4, "l\nl\nl\nl\nl"), (5, "p\n\n\n\nq"), (6, "r\n\n\n\ns"),
            (7, "b\nc\nd"), (8, None), (None, "x\nb\nc\nd\ny"), (9, "")]
    found = lines.remove_repeated_lines(documents(spark, [(*r, "en", "a") for r in rows]))
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in found.collect()} == {
        1: ("a\nb\nc\nd", 0), 2: ("x\ny", 3), 3: ("a\nb\nz", 0), 4: ("l", 4), 5: ("p\n\n\n\nq", 0), 6: ("r\n\n\n\ns", 0),
        7: ("", 3), 8: (None, 0), None: ("", 5), 9: ("", 0)}
    assert lines.remove_repeated_lines(documents(spark, odd_rows())).count() == len(odd_rows())


def test_empty_tables(spark):
    none = documents(spark, [])
    for operator in (simhash.near_duplicates, simhash.without_near_duplicates, passages.remove_repeated_passages,
                     lines.remove_repeated_lines):
        assert operator(none).count() == 0
