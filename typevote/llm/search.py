"""Ranked lexical search of a set of queries over all documents.

Documents are read once: each gives its length and the query terms it holds. Then
every task searches its own documents, block by block, and only each query's best
documents leave it.

Within a block a query's short lists of documents are summed up term by term. The
summed list then counts as one list with one upper bound, and is walked document by
document together with the long lists. Lists whose bounds together cannot lift a
document into the best ones yet are not walked; they are only probed for documents
that the others bring up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from typevote.llm.words import hashed_words, limit_batches, text_bytes, text_groups
from typevote.sources.store import stage_table

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

#: Queries searched for in one reading of the documents, and bytes of text in them. More queries mean more readings.
QUERY_ROWS, QUERY_BYTES = 10_000, 1 << 23

#: Documents that are searched at once; their lists are in memory.
BLOCK_ROWS = 1 << 14

#: A list with at most one document in so many of the block is short.
SHORT_SHARE = 64

#: Documents walked before the bounds are looked at again.
STRIDE = 2048

#: Query terms in documents: number of terms of the document, then position in the vocabulary and frequency of each found.
INDEX_SCHEMA = "id long, n long, terms array<int>, counts array<int>"


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term, and where each text's terms begin; one entry more than texts."""
    words = hashed_words([t.translate(TERM_BYTES) for t in texts])
    return words.hashes, words.bounds


def _index(vocabulary: np.ndarray):
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for a, b, column in text_groups(part.column(1)):
                hashes, bounds = term_hashes(text_bytes(column))
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                found = np.flatnonzero(vocabulary[at] == hashes)
                text = np.searchsorted(bounds, found, side="right") - 1
                pair, count = np.unique(text << 32 | at[found], return_counts=True)
                ends = pa.array(np.searchsorted(pair, np.arange(b - a + 1) << 32), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (pair & 0xFFFFFFFF, count)]
                yield pa.RecordBatch.from_arrays([part.column(0).slice(a, b - a), pa.array(np.diff(bounds)), *lists],
                                                 ["id", "n", "terms", "counts"])
    return batches


@dataclass(frozen=True)
class Queries:
    """Queries as positions in a common sorted vocabulary."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]

    @staticmethod
    def of(texts: list[str | None]) -> Queries:
        hashes, bounds = term_hashes([(t or "").encode() for t in texts])
        vocabulary = np.unique(hashes)
        return Queries(vocabulary, [np.unique(np.searchsorted(vocabulary, own)) for own in np.split(hashes, bounds[1:-1])])


@dataclass(frozen=True)
class Corpus:
    """What scores need to know of all documents."""

    documents: int  #: with at least one term
    terms: int  #: in all documents, with repeats
    weights: np.ndarray  #: by position in the vocabulary

    @staticmethod
    def of(index: DataFrame, vocabulary: int) -> Corpus:
        documents, terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(vocabulary, np.int64)
        for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()]
        return Corpus(documents, terms, np.array(weights, np.int64))

    def parts(self, n: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each term adds to the score of a document with ``n`` terms, as whole numbers."""
        length = 10 + 90 * n * self.documents // max(1, self.terms)
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length))


class Best:
    """The best documents found so far for one query: higher scores first, then smaller ids."""

    def __init__(self, size: int) -> None:
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document needs this score to come in; one that has it may still lose by its id."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.least
        scores, ids = np.append(self.scores, scores[enough]), np.append(self.ids, ids[enough])
        order = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[order], ids[order]


def search_block(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best) -> None:
    """Find a query's best documents of a block, given each term's documents (ascending) and what it adds to each."""
    short = [one for one in lists if len(one[0]) * SHORT_SHARE <= len(ids)]
    walked = [one for one in lists if len(one[0]) * SHORT_SHARE > len(ids)]
    if short:
        rows, place = np.unique(np.concatenate([rows for rows, _ in short]), return_inverse=True)
        summed = np.zeros(len(rows), np.int64)
        np.add.at(summed, place, np.concatenate([added for _, added in short]))
        walked.append((rows, summed))
    walked.sort(key=lambda one: one[1].max())
    bounds = np.cumsum([one[1].max() for one in walked])
    for start in range(0, len(ids), STRIDE):
        # The first lists together stay below what is needed, so no document is worth a look for them alone.
        probed = int(np.searchsorted(bounds, best.least))
        scores = np.zeros(min(STRIDE, len(ids) - start), np.int64)
        for rows, added in walked[probed:]:
            a, b = np.searchsorted(rows, (start, start + STRIDE))
            scores[rows[a:b] - start] += added[a:b]
        alive = np.flatnonzero(scores)
        scores = scores[alive]
        for i in range(probed - 1, -1, -1):
            enough = scores + bounds[i] >= best.least
            alive, scores = alive[enough], scores[enough]
            rows, added = walked[i]
            at = np.minimum(np.searchsorted(rows, alive + start), len(rows) - 1)
            scores = scores + np.where(rows[at] == alive + start, added[at], 0)
        best.add(scores, ids[alive + start])


def _search(queries: Queries, corpus: Corpus, size: int):
    def blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for part in parts:
            held.append(part)
            if sum(p.num_rows for p in held) >= BLOCK_ROWS:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(size) for _ in queries.terms]
        for block in blocks(parts):
            if not block.num_rows:
                continue
            ids, n, terms, counts = (c.combine_chunks() for c in block.columns)
            ids = ids.to_numpy()
            rows = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
            terms, counts = (x.flatten().to_numpy().astype(np.int64) for x in (terms, counts))
            added = corpus.parts(n.to_numpy()[rows], terms, counts)
            order = np.argsort(terms, kind="stable")
            rows, added = rows[order], added[order]
            ends = np.searchsorted(terms[order], np.arange(len(queries.vocabulary) + 1))
            for own, found in zip(queries.terms, best):
                lists = [(rows[ends[t]:ends[t + 1]], added[ends[t]:ends[t + 1]]) for t in own.tolist() if ends[t] < ends[t + 1]]
                if lists:
                    search_block(lists, ids, found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best]), pa.int32()),
             pa.array(np.concatenate([np.zeros(0, np.int64), *[b.ids for b in best]])),
             pa.array(np.concatenate([np.zeros(0, np.int64), *[b.scores for b in best]]))], ["query", "id", "score"])
    return batches


def query_groups(queries: DataFrame) -> Iterator[tuple[list, list[str | None]]]:
    """Ids and texts of the queries, in groups of bounded size."""
    ids, texts, size = [], [], 0
    for row in queries.toLocalIterator():
        if ids and (len(ids) >= QUERY_ROWS or size + len(row[1] or "") > QUERY_BYTES):
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
    if ids:
        yield ids, texts


def search(documents: DataFrame, queries: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` best documents for each query: ``item_id, rank, doc_id, score``.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``;
    other columns are not looked at. A document scores for each different term that it
    shares with the query: more for terms that few documents hold, less for each
    further occurrence and in long documents. Documents with score 0 are left out, so a
    query may have fewer rows, or none (as with a null or empty text). Ties go to the
    smaller id, rows without an id last.

    Each row counts by itself, on either side: a repeated document can take several
    ranks, and a repeated query, or one whose id is null or used twice, gives rows of its own.
    """
    limit_batches(documents)
    last = (1 << 63) - 1
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("id"), "text")
    spark = documents.sparkSession
    item_type, doc_type = queries.schema["item_id"].dataType, documents.schema["doc_id"].dataType
    result = spark.createDataFrame([], StructType([
        StructField("item_id", item_type), StructField("rank", IntegerType()), StructField("doc_id", doc_type),
        StructField("score", LongType())]))
    for ids, group in query_groups(queries.select("item_id", "text")):
        terms = Queries.of(group)
        if not len(terms.vocabulary):
            continue
        index = stage_table(texts.mapInArrow(_index(terms.vocabulary), INDEX_SCHEMA), "search-index")
        found = index.mapInArrow(_search(terms, Corpus.of(index, len(terms.vocabulary)), size), "query int, id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
        names = spark.createDataFrame(list(enumerate(ids)), StructType([
            StructField("query", IntegerType()), StructField("item_id", item_type)]))
        doc_id = F.when(F.col("id") < last, F.col("id")).cast(doc_type)
        result = result.unionByName(found.join(F.broadcast(names), "query").select(
            "item_id", "rank", doc_id.alias("doc_id"), "score"))
    return result
