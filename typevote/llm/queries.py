"""The operators applied to whole tables of a folder, with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typevote.llm import contamination, identifiers, language, licences, lines, mixing, passages, quality
from typevote.llm import search, simhash, toxicity, urls, whitening
from typevote.sources.store import stage_table


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: 4-word shingles, at most 4 differing bits."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


#: Rules for the pages' hosts and paths.
URL_RULES = (
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, rule and verdict under ``URL_RULES``."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return urls.judge_urls(spark, pages, URL_RULES).drop("url")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after removal of three-line passages that occur earlier."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(documents).select("doc_id", "n_removed_lines", "text")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document for a mix of 150% of all words, weighted 5, 2, 1 by source."""
    documents = read(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(documents, weights=(5.0, 2.0, 1.0), share=1.5, max_copies=2.0)
    return mixed.select("doc_id", "size", "source", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what is left of each document without repeated 50-word passages."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    kept = passages.remove_repeated_passages(documents, window=50)
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def hash_fold(folds: int) -> Column:
    """Which of several folds a document belongs to, by its id's checksum; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learnt from two of three folds."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = hash_fold(3) == 1
    model = language.fit_language_model(documents.where(~held_out))
    return language.with_language(documents.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of four of five folds."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = hash_fold(5) == 0
    labels = read(spark, folder, "labels").where(~held_out)
    model = toxicity.fit_toxicity_model(toxicity.with_labels(documents, labels))
    scored = toxicity.with_toxicity(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that documents hold."""
    return contamination.benchmark_overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that carry a standard licence notice."""
    return licences.licence_notices(read(spark, folder, "documents"), licences.standard_notices(spark))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    return quality.judge_quality(read(spark, folder, "documents")).drop("lang", "source")


WHITENED_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
                   "identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every usable embedding, one row for each.

    Null vectors, those with null or non-finite entries and those of an unusual length
    are left out. ``deviation`` is null where it exceeds 64 bits.
    """
    rows = read(spark, folder, "embeddings").select("vec_id", "embedding")
    length = whitening.usual_length(rows, "embedding")
    rows = rows.where(whitening.usable("embedding") & (F.size("embedding") == F.lit(length)))
    model = whitening.fit_whitening(rows) if length else None
    if model is None:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    whitened = stage_table(whitening.with_whitened(rows, model).drop("embedding"), "whitened")
    explained = F.array(*[F.lit(e) for e in model.explained])
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(explained, "at").alias("explained"),
        F.lit(whitening.identity_error(whitened)).alias("identity_error"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the terms they share."""
    return search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), size=10)


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: numbers and a digest of the fixed patterns' finds, and where all finds are."""
    found = identifiers.personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    fixed = F.filter("found", lambda s: s["fixed"])
    return found.select(
        "doc_id", *[number_of(fixed, kind).alias(f"n_{kind}") for kind in identifiers.KINDS],
        F.sha2(span_list(fixed).cast("binary"), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))


def number_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
