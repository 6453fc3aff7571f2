"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models spell words letter by letter, so a rare insult is known by the stem or
ending that it shares with others. A toxic text is ordinary for the most part: each of
its words counts as drawn from the toxic model now and then only, and else from the
ordinary one. So words that neither model expects say next to nothing, and a few
insults decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typevote.llm.words import letter_codes, limit_batches, mix, text_groups
from typevote.operators.joins import join_dimension
from typevote.sources.store import stage_table

#: A letter is judged by the four before it in its word.
LETTERS = 5
LETTER_BITS = 12

#: The models fill a table that grows with the spellings they know, from 2^22 slots (16 MiB) to 2^26 (256 MiB).
SLOT_BITS = range(22, 27)

#: Share of a toxic text's words that come from the toxic model.
TOXIC_WORDS = 0.01

#: Neutral words that every text is taken to have besides its own, so that a few words decide little.
NEUTRAL_WORDS = 20

DISCOUNT = 0.75
WRONG_LABELS = 0.05
CLASSES = 2  #: 0 ordinary, 1 toxic


def spelt_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every letter of every word with the letters before it, as one number; each word's first, and each text's first word.

    Words are runs of letters, in lower case, and end in a letter of their own (1).
    Before a word there are zeros. The last letter is in the lowest ``LETTER_BITS``.
    """
    codes = letter_codes(texts)
    ends = np.cumsum([len(t) + 1 for t in texts])
    kept = (codes > 0) | (np.concatenate(([0], codes[:-1])) > 0)
    letters = np.where(codes > 0, codes % 4093 + 2, 1)[kept].astype(np.int64)
    starts = np.concatenate(([0], np.flatnonzero(letters == 1) + 1))
    place = np.arange(len(letters)) - np.repeat(starts[:-1], np.diff(starts))
    grams = letters.copy()
    for back in range(1, LETTERS):
        grams[back:] |= np.where(place[back:] >= back, letters[:-back], 0) << (LETTER_BITS * back)
    words = np.concatenate(([0], np.cumsum(letters == 1)))
    bounds = words[np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], ends))]]
    return grams, starts[:-1], bounds


def different_words(grams: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each word is the first of its kind in its text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)).astype(np.uint64)
    spelling = np.add.reduceat(mix(grams.astype(np.uint64)), starts) if len(starts) else text
    first = np.zeros(len(starts), bool)
    first[np.unique(mix(spelling ^ mix(text + np.uint64(1))), return_index=True)[1]] = True
    return first


def _count_batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a letter follows the ones before it in each class, over the different words of each text."""
    for part in parts:
        labels = part.column(0).to_numpy()
        for a, b, column in text_groups(part.column(1)):
            grams, starts, bounds = spelt_words([t or "" for t in column.to_pylist()])
            label = np.where(different_words(grams, starts, bounds), np.repeat(labels[a:b], np.diff(bounds)), -1)
            label = np.repeat(label, np.diff(np.append(starts, len(grams))))
            for own in range(CLASSES):
                found, count = np.unique(grams[label == own], return_counts=True)
                counts = [count if c == own else np.zeros_like(count) for c in range(CLASSES)]
                yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, counts)], ["gram", "n0", "n1"])


def slots(grams: np.ndarray, bits: int) -> np.ndarray:
    return (mix(grams.astype(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


def context_slots(grams: np.ndarray, bits: int) -> np.ndarray:
    """Slots of what precedes the last letter."""
    return slots(grams >> LETTER_BITS | 1 << 62, bits)


def slot_bits(spellings: int) -> int:
    """Width of a table with at least four slots for each spelling, as far as ``SLOT_BITS`` goes."""
    return min(max((4 * spellings).bit_length(), SLOT_BITS[0]), SLOT_BITS[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios of toxic to ordinary spelling, and how a text's mean ratio becomes a score."""

    ratios: np.ndarray  #: by slot; NaN where no spelling falls
    slope: float = 0.0
    offset: float = 0.0

    def word_ratios(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log-likelihood ratio of each word: of its letters where known, else of what the letters before leave to unknown ones."""
        if not len(starts):
            return np.zeros(0)
        bits = len(self.ratios).bit_length() - 1
        ratio = self.ratios[slots(grams, bits)]
        unknown = np.flatnonzero(np.isnan(ratio))
        ratio[unknown] = np.nan_to_num(self.ratios[context_slots(grams[unknown], bits)])
        return np.add.reduceat(ratio, starts, dtype=np.float64)

    def text_ratios(self, texts: list[str]) -> np.ndarray:
        """Mean log-likelihood ratio of each text's words; 0 for a text without words."""
        grams, starts, bounds = spelt_words(texts)
        words = np.log1p(TOXIC_WORDS * np.expm1(np.minimum(self.word_ratios(grams, starts), 30)))
        total = np.concatenate(([0], np.cumsum(words)))[bounds]
        return np.diff(total) / (np.diff(bounds) + NEUTRAL_WORDS)

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.text_ratios(texts) + self.offset, -500, 500)))

    def column(self, text: str, scaled: bool = True) -> Column:
        """The scores, or the plain ratios, of a column of texts."""
        @F.arrow_udf("double")
        def judged(column: pa.Array) -> pa.Array:
            judge = self.scores if scaled else self.text_ratios
            parts = [judge([t or "" for t in part.to_pylist()]) for _, _, part in text_groups(column)]
            return pa.array(np.concatenate([np.zeros(0), *parts]))

        return judged(F.col(text))


def spelling_ratios(grams: DataFrame) -> DataFrame:
    """``gram, ratio, weight`` from ``gram, n0, n1``; rows of a context alone have ``gram`` null and their ``context``.

    A letter's probability after the ones before it is its discounted share in its
    class. What discounting frees goes by counts that both classes share: after how
    many different letters the same last ones occur.
    """
    bits, low = LETTER_BITS, (1 << LETTER_BITS * (LETTERS - 1)) - 1
    grams = grams.select("*", F.shiftright("gram", bits).alias("context"), F.col("gram").bitwiseAND(F.lit(low)).alias("tail"))
    tails = grams.groupBy("tail").agg(F.count("*").alias("kinds"))
    middles = tails.groupBy(F.shiftright("tail", bits).alias("middle")).agg(F.sum("kinds").alias("all"))
    tails = tails.withColumn("middle", F.shiftright("tail", bits)).join(middles, "middle").select(
        "tail", (F.col("kinds") / F.col("all")).alias("share"))
    contexts = grams.groupBy("context").agg(*[f for c in range(CLASSES) for f in (
        F.sum(f"n{c}").alias(f"t{c}"), F.sum(F.least(F.col(f"n{c}").cast("double"), F.lit(DISCOUNT))).alias(f"d{c}"))])
    contexts = contexts.select("context", "t0", "t1", *[
        F.when(F.col(f"t{c}") > 0, F.col(f"d{c}") / F.col(f"t{c}")).otherwise(1.0).alias(f"free{c}") for c in range(CLASSES)])
    likely = [F.greatest(F.col(f"n{c}") - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"t{c}"), F.lit(1)) +
              F.col(f"free{c}") * F.col("share") for c in range(CLASSES)]
    known = grams.join(tails, "tail").join(contexts, "context").select(
        "gram", "context", F.log(likely[1] / likely[0]).alias("ratio"), (F.col("n0") + F.col("n1")).alias("weight"))
    return known.unionByName(contexts.select(F.lit(None).cast("long").alias("gram"), "context", F.log(
        F.col("free1") / F.col("free0")).alias("ratio"), (F.col("t0") + F.col("t1")).alias("weight")))


def _slot_batches(parts: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for part in parts:
        gram, context = (part.column(i).fill_null(0).to_numpy() for i in range(2))
        slot = np.where(gram > 0, slots(gram, bits), context_slots(context << LETTER_BITS, bits))
        yield pa.RecordBatch.from_arrays([pa.array(slot), part.column(2), part.column(3)], ["slot", "ratio", "weight"])


def count_models(labelled: DataFrame) -> ToxicityModel:
    """Kneser-Ney models of both classes from the columns ``toxic`` (0 or 1) and ``text`` of all given rows.

    Everything counts, however rare. Spellings that fall into one slot share their
    mean ratio, weighted by their counts.
    """
    limit_batches(labelled)
    rows = labelled.select(F.col("toxic").cast("int").alias("toxic"), "text").where("toxic in (0, 1)")
    grams = stage_table(rows.mapInArrow(_count_batches, "gram long, n0 long, n1 long").groupBy("gram").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), "spellings")
    bits = slot_bits(grams.count())
    table = spelling_ratios(grams).mapInArrow(partial(_slot_batches, bits=bits), "slot long, ratio double, weight long").groupBy("slot").agg(
        (F.sum(F.col("ratio") * F.col("weight")) / F.sum("weight")).cast("float").alias("ratio")).toArrow()
    ratios = np.full(1 << bits, np.nan, np.float32)
    ratios[table["slot"].to_numpy()] = table["ratio"].to_numpy()
    return ToxicityModel(ratios)


def fit_toxicity_model(labelled: DataFrame, sample_rows: int = 20_000) -> ToxicityModel:
    """Count both models and fit the scores' scale.

    Seven eighths of the rows (by a hash of the text) are counted, however many there
    are. The scale is fitted on about ``sample_rows`` of the others at most, whose texts the
    counts have not seen. Repeated rows count each time. Without rows of both classes,
    every score is 0.5.
    """
    draw = F.xxhash64("text")
    apart = F.pmod(draw, F.lit(8)) == 0
    model = count_models(labelled.where(~apart))
    known = labelled.where(apart & F.col("toxic").isin(0, 1) & F.col("text").isNotNull()).select("toxic", "text")
    share = min(1.0, sample_rows / max(1, known.count()))
    known = known.where(F.pmod(F.shiftright(draw, 3), F.lit(1 << 20)) < share * (1 << 20))
    table = known.select("toxic", model.column("text", scaled=False).alias("ratio")).toArrow()
    slope, offset = fit_scale(table["ratio"].to_numpy(), table["toxic"].to_numpy().astype(float))
    return replace(model, slope=slope, offset=offset)


def fit_scale(ratio: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best fits labels of which some are wrong.

    A share ``WRONG_LABELS`` of either label may stand anywhere, so stray labels far
    from the middle don't flatten or move the curve. The best of a grid is taken.
    """
    if not len(toxic) or toxic.min() == toxic.max():
        return 0.0, 0.0
    best = (-np.inf, 0.0, 0.0)
    for slope in np.geomspace(1, 64, 13) / (ratio.std() or 1.0):
        for middle in np.linspace(ratio.min(), ratio.max(), 200):
            p = 1 / (1 + np.exp(-np.clip(slope * (ratio - middle), -50, 50)))
            p = WRONG_LABELS + (1 - 2 * WRONG_LABELS) * p
            best = max(best, (float(np.log(np.where(toxic > 0, p, 1 - p)).sum()), slope, middle))
    return float(best[1]), float(-best[1] * best[2])


def with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``toxic, text`` of the labelled documents; of several labels for a document, the highest counts."""
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return join_dimension(documents.select("doc_id", "text"), labels, ["doc_id"]).select("toxic", "text")


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, in place of a column of this name; a null text scores as an empty one."""
    limit_batches(documents)
    return documents.withColumn("score", model.column(text))
