"""Personal data: fixed patterns against plain regular expressions, and finds by context. All numbers and names are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from llm.corpus import documents, odd_rows, prose
from typevote.llm import identifiers, queries

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    def right(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in found.split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15}[kind]()

    return [(k, *m.span()) for k, pattern in PLAIN.items() for m in re.finditer(pattern, text) if right(k, m[0])]


@pytest.mark.parametrize("seed", range(4))
def test_fixed_patterns_equal_plain_ones(seed):
    pick = random.Random(seed)
    pieces = ["a", "b.c", "@", ".", "x@y.zz", "4111 1111 1111 1111", "4111-1111-1111-1112", "+", "1", "25", "255", "256", "1.2.3.4",
              " ", "-", "(", ")", "é", "007", "+49 30 1234567", "@b.c", "%", "5555555555554444", "\n"]
    for _ in range(3000):
        text = "".join(pick.choices(pieces, k=pick.randint(1, 12)))
        assert [(identifiers.KINDS[k], a, b) for k, a, b in identifiers.fixed_spans(text)] == plain_spans(text), text


def test_long_texts_take_one_pass():
    for piece in ("a", "1", "@", "a@", "1.", "+1", "+1 ", "(", "1 ", "a@b", ":", "0:", "(at)"):
        text = piece * (200_000 // len(piece))
        identifiers.loose_spans(text, identifiers.fixed_spans(text))


def test_contexts_give_other_spellings_away(spark, workdir):
    rows = [(i, f"{prose(i, 20)} please call +49 30 {1000000 + i} {prose(i + 50, 20)}", "en", "a") for i in range(30)]
    rows += [(100, f"{prose(1, 9)} please call 030 7654321 or", "en", "a"), (101, "Invoice no 20240131 of", "en", "a"),
             (102, "please call 030 7654322. Then office hotline: 030 7654321", "en", "a")]
    rows += [(110 + i, f"order no {20240000 + i}, please", "en", "a") for i in range(30)]
    rows += [(200 + i, f"the +49 30 {2000000 + i} the me{i}@mail.example the 10.0.0.{i}", "en", "a") for i in range(30)]
    rows += [(300, "and the 1234567 people", "en", "a")]
    documents(spark, rows + odd_rows()).write.parquet(f"{workdir}/documents.parquet")
    found = queries.documents_with_personal_data(spark, workdir).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows + odd_rows())
    for i, text, *_ in rows:
        spans = [":".join(map(str, s)) for s in plain_spans(text)]
        assert by_id[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        at = text.find("030 765432")
        more = [f"phone:{at}:{at + 11}"] if i in (100, 102) else []
        assert by_id[i].spans.split(",")[:1] == more if more else by_id[i].spans == ",".join(spans)
    assert by_id[0].n_phone == 1 and by_id[100].n_phone == 0 and by_id[205].n_email == by_id[205].n_ip == 1
    assert by_id[901].spans == "" and queries.documents_with_personal_data(spark, workdir).columns == found[0].__fields__


def test_empty_table_and_columns(spark):
    none = identifiers.personal_data(documents(spark, []))
    assert none.count() == 0 and none.columns == ["doc_id", "lang", "source", "n_chars", "rank", "score", "found"]
