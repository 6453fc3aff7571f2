"""Language identification by sparse logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typevote.llm.words import letter_codes, limit_batches, mix, text_groups

#: Character n-grams are counted in so many slots.
SLOT_BITS = 16
NGRAMS = (2, 3)

UNKNOWN = "und"

#: Brings TF-IDF values of whole texts near 1.
SCALE = 30.0


def ngram_slots(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every character n-gram, and for each text how many it has.

    Letters are lower-cased and everything between two words counts as one separator.
    A text without letters has no n-grams.
    """
    codes = letter_codes(texts)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    kept = np.flatnonzero((codes > 0) | (np.concatenate(([0], codes[:-1])) > 0))
    codes, owner = codes[kept].astype(np.uint64), owner[kept]
    slots, owners = [], []
    for n in NGRAMS:
        count = max(0, len(codes) - n + 1)
        value = np.full(count, n, np.uint64)
        for i in range(n):
            value = value * np.uint64(0x110001) + codes[i:i + count]
        inside = owner[:count] == owner[n - 1:n - 1 + count]
        slots.append((mix(value[inside]) >> np.uint64(64 - SLOT_BITS)).astype(np.int32))
        owners.append(owner[:count][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(slots)[order], np.bincount(owner, minlength=len(texts))


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  #: by slot and language, inverse document frequencies included
    temperature: float

    def scores(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of each language for each text."""
        logits = np.zeros((len(counts), len(self.languages)))
        starts = np.cumsum(counts) - counts
        some = np.flatnonzero(counts)
        if len(some):
            logits[some] = np.add.reduceat(self.weights[slots], starts[some], axis=0, dtype=np.float64)
            logits[some] /= counts[some, None]
        return _softmax(logits / self.temperature)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        slots, counts = ngram_slots([t or "" for t in texts])
        scores = self.scores(slots, counts)
        best = scores.argmax(1)
        names = [self.languages[i] if n else UNKNOWN for i, n in zip(best.tolist(), counts.tolist())]
        return names, np.where(counts > 0, scores[np.arange(len(texts)), best], 0.0).tolist()


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def _document_frequencies(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slot in how many texts it occurs; the number of texts is in slot -1."""
    total, documents = np.zeros(1 << SLOT_BITS, np.int64), 0
    for part in parts:
        for a, b, column in text_groups(part.column(0)):
            slots, counts = ngram_slots(column.to_pylist())
            documents += b - a
            for found in np.split(slots, np.cumsum(counts)[:-1]):
                seen = np.zeros(1 << SLOT_BITS, bool)
                seen[found] = True
                total += seen
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(total[some], documents))],
                                     ["slot", "documents"])


def _sparse_rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text its different slots, and which share of its n-grams each has."""
    for part in parts:
        for a, b, column in text_groups(part.column(1)):
            slots, counts = ngram_slots(column.to_pylist())
            found = [np.unique(own, return_counts=True) for own in np.split(slots, np.cumsum(counts)[:-1])]
            ends = pa.array(np.cumsum([0, *[len(s) for s, _ in found]]), pa.int32())
            shares = np.concatenate([(n / max(1, n.sum())).astype(np.float32) for _, n in found])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).slice(a, b - a), pa.ListArray.from_arrays(ends, pa.array(np.concatenate([s for s, _ in found]))),
                 pa.ListArray.from_arrays(ends, pa.array(shares))], ["lang", "slots", "shares"])


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 3, rate: float = 0.5,
             l1: float = 0.01, l2: float = 0.01) -> np.ndarray:
    """Multinomial weights by follow-the-regularised-leader with an elastic-net penalty.

    ``rows`` are (slots, values, class). Slots whose gradients never outweigh ``l1`` stay at zero.
    """
    z, n = np.zeros((2, 1 << SLOT_BITS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((0.1 + np.sqrt(n)) / rate + l2), 0.0)

    order = np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slots, values, label = rows[i]
            w = weights(z[slots], n[slots])
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n[slots] + gradient ** 2
            z[slots] += gradient - (np.sqrt(grown) - np.sqrt(n[slots])) / rate * w
            n[slots] = grown
    return weights(z, n)


def fit_language_model(labelled: DataFrame, sample_rows: int = 4000) -> LanguageModel | None:
    """Learn to tell languages from the columns ``text`` and ``lang``; None when no row has both.

    Document frequencies come from all rows. The weights are fitted on at most about
    ``sample_rows`` different texts, as many of each language, picked by a hash; a fifth of them
    is left out to set the temperature that makes scores match how often they are
    right.
    """
    limit_batches(labelled)
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    languages = tuple(sorted(counts))
    table = rows.select("text").mapInArrow(_document_frequencies, "slot long, documents long").groupBy("slot").agg(
        F.sum("documents").alias("n")).toArrow()
    slots, found = table["slot"].to_numpy(), table["n"].to_numpy()
    frequency = np.zeros(1 << SLOT_BITS)
    frequency[slots[slots >= 0]] = found[slots >= 0]
    idf = np.log((1 + found[slots < 0].sum()) / (1 + frequency)) + 1

    share = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, min(1.0, sample_rows / len(languages) / counts[lang]))])
    # Equal texts are drawn together and count once, so a frequent text takes no more room than another.
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.where(draw < share[F.col("lang")]).groupBy("lang", F.xxhash64("text").alias("digest")).agg(
        F.any_value("text").alias("text")).select("lang", "text").mapInArrow(
        _sparse_rows, "lang string, slots array<int>, shares array<float>").toArrow().combine_chunks()
    # Each text's numbers stay views of three flat arrays.
    slots, values = (sample[c].combine_chunks().flatten().to_numpy() for c in ("slots", "shares"))
    ends = np.cumsum([0, *pc.list_value_length(sample["slots"]).to_pylist()]).tolist()
    values = values * (idf * SCALE).astype(np.float32)[slots]
    data = [(slots[a:b], values[a:b], languages.index(lang)) for lang, a, b in zip(sample["lang"].to_pylist(), ends, ends[1:]) if a < b]
    data.sort(key=lambda row: (row[2], len(row[0]), row[1].sum()))
    weights = fit_ftrl([row for i, row in enumerate(data) if i % 5], len(languages))
    kept = [(values @ weights[s], label) for s, values, label in data[::5]]
    return LanguageModel(languages, (weights * idf[:, None] * SCALE).astype(np.float32), _temperature(kept))


def _temperature(rows: list[tuple[np.ndarray, int]]) -> float:
    """The divisor of the logits under which the true classes are likeliest.

    One label in a hundred counts as possibly wrong, so that scores do not reach 1
    where the few rows seen here are all right.
    """
    if not rows:
        return 1.0
    logits, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])

    def loss(t: float) -> float:
        scores = np.log(_softmax(logits / t) + 1e-12)
        return -(0.99 * scores[np.arange(len(labels)), labels] + 0.01 * scores.mean(1)).mean()

    return float(min(np.geomspace(0.05, 20, 60), key=loss))


def with_language(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, its calibrated probability), in place of columns of these names.

    A text that is null or has no letter gets ``und`` and score 0, as does every text
    when there is no model.
    """
    limit_batches(documents)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(column: pa.Array) -> pa.Array:
        names, scores = [UNKNOWN] * len(column), [0.0] * len(column)
        for a, b, part in text_groups(column) if model else ():
            names[a:b], scores[a:b] = model.predict(part.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    names = [c for c in documents.columns if c not in ("lang_pred", "score")]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), predicted(F.col(text)).alias("p"))
    return rows.select(*[F.col(f"row.`{c}`") for c in names], F.col("p.lang").alias("lang_pred"),
                       F.col("p.score").alias("score"))
