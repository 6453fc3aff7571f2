"""Which rules of a URL list decide which pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typevote.operators.joins import join_dimension
from typevote.sources.store import stage_table

#: Text rules are looked up by their first characters and then compared in full.
FIRST = 3

#: Up to so many text rules are sent to all tasks; host and address rules, of which lists have very many, never are.
MAX_WORDS = 50_000


def url_rule_hits(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``rule_id, pages, hosts``: how many pages each rule decides, and on how many hosts.

    ``rules`` has ``rule_id``, ``kind`` and ``pattern``. A ``domain`` rule fits its host and
    all hosts below it, a ``prefix`` rule addresses (URLs after ``://``) that begin with it,
    a ``word`` rule URLs that hold it; case and spaces around a pattern don't matter. The
    fitting rule with the lowest id decides. Every rule has a row, also one that decides
    nothing, is blank or of another kind; a null URL fits none.

    Equal URLs are judged once. Each is looked up by the parts of it that a rule could
    name, so no page is compared with every rule.
    """
    pattern = F.lower(F.trim("pattern"))
    known = rules.select("rule_id", "kind", pattern.alias("pattern")).where(
        F.col("kind").isin("domain", "prefix", "word") & (F.length("pattern") > 0))
    key = F.when(F.col("kind") == "word", F.substring("pattern", 1, FIRST)).otherwise(F.col("pattern"))
    known = known.groupBy("kind", "pattern").agg(F.min("rule_id").alias("rule_id"))
    known = stage_table(known.withColumn("key", key), "url-rules")
    lengths: dict[str, list[int]] = {}
    for kind, length in known.select("kind", F.length("key")).distinct().collect():
        lengths.setdefault(kind, []).append(length)

    url = F.lower("url").alias("url")
    urls = pages.where("url is not null").groupBy(url).agg(F.count(F.lit(1)).alias("pages"))
    start = F.locate("://", F.col("url"))
    urls = urls.withColumn("address", F.when(start > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise(F.col("url")))
    urls = stage_table(urls.withColumn("host", F.regexp_extract("address", r"^[^/?#:]*", 0)), "urls")

    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.substring("address", 1, n) for n in lengths.get("prefix", [])]).cast("array<string>")
    parts = F.flatten(F.array(*[_parts(n) for n in lengths.get("word", [])]).cast("array<array<string>>"))
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), F.array_distinct(found).alias("keys"))
                     for kind, found in (("domain", domains), ("prefix", starts))])
    named = urls.select("url", F.inline(keys)).select("url", "kind", F.explode("keys").alias("key"))
    named = named.join(known.where("kind <> 'word'").hint("merge"), ["kind", "key"])
    held = urls.select("url", F.explode(F.array_distinct(parts)).alias("key"))
    held = join_dimension(held, known.where("kind = 'word'"), ["key"], max_rows=MAX_WORDS).where(F.contains("url", "pattern"))
    fitting = named.select("url", "rule_id").unionByName(held.select("url", "rule_id"))
    decided = fitting.groupBy("url").agg(F.min("rule_id").alias("rule_id")).join(urls, "url")
    hits = decided.groupBy("rule_id", "host").agg(F.sum("pages").alias("pages")).groupBy("rule_id").agg(
        F.sum("pages").alias("pages"), F.count(F.lit(1)).alias("hosts"))
    return rules.select("rule_id").join(hits, "rule_id", "left").select(
        "rule_id", F.coalesce("pages", F.lit(0)).alias("pages"), F.coalesce("hosts", F.lit(0)).alias("hosts"))


def _parts(length: int) -> Column:
    """All runs of so many characters of a URL, and shorter ones at its end."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length("url"), F.lit(1))), lambda i: F.col("url").substr(i, F.lit(length)))
