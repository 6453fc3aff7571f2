"""From raw documents to a training mix, in stages that each write their result.

``run`` applies the stages in order. Every stage gets all documents that the one
before kept and returns the columns of ``documents``; the last adds how often its
document is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typevote.llm import contamination, language, lines, mixing, simhash
from typevote.llm.queries import read
from typevote.session import scratch_path

#: Documents whose language is less sure than this go.
LEAST_LANGUAGE_SCORE = 0.5


def columns(docs: DataFrame, *without: str) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns if c not in without]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the corpus names; texts without letters and doubtful ones go."""
    judged = language.with_language(docs, language.fit_language_model(docs))
    kept = judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.select(*columns(docs))


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line passages that occur earlier; documents of which no word is left go."""
    kept = lines.remove_repeated_lines(docs).drop("n_removed_lines").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*columns(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage go."""
    return contamination.without_benchmark(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources weigh 5, 2, 1 in turn and the mix is half as large again as its input."""
    mixed = mixing.mix_sources(docs, weights=(5.0, 2.0, 1.0), share=1.5, max_copies=2.0)
    return mixing.take_copies(mixed).select(*columns(docs, "copy"), "copy")


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each writes Parquet to the shared checkpoint folder."""
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
