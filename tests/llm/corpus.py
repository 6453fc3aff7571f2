"""Small corpora made up for the tests, with the odd rows that every operator must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, score string"

SYLLABLES = {"en": ["the", "th", "er", "in", "on", "an", "re", "ou"], "de": ["der", "ß", "ch", "ung", "ie", "ä", "st", "be"]}


def prose(seed: int, words: int, lang: str = "en") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank and very long texts, repeated rows and ids."""
    long = prose(1, 30_000)
    return [(None, prose(2, 80), None, None), (None, None, None, None), (900, None, "en", "a"), (901, "", "en", None),
            (902, " \n\t\n", None, "b"), (903, long, "en", "a"), (904, prose(3, 60), "en", "a"), (904, prose(3, 60), "en", "a"),
            (904, prose(4, 60, "de"), "de", "b"), (905, "word", "en", "b"), (906, "äöü ñ\n" * 40, "de", "b"),
            (907, "the " * 500, "en", "a")]


def documents(spark, rows: list[tuple]):
    """A documents table; two more columns have names that operators use themselves."""
    return spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), "x", "y") for r in rows], SCHEMA)
