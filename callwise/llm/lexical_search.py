"""Ranked search by words over documents that are indexed by length.

How much a word counts in a document depends on how often it occurs there and on the document's length
against the average, as the whole number ``m``. Documents with equal ``m`` form a stratum. Within a stratum
the number of occurrences alone decides, so the impact of each number is computed once, and each word's
highest one bounds the score that any document of the stratum can reach. Strata are visited from the highest
bound down, each only for the queries whose best documents so far leave room for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callwise.llm.arrays import ASCII_LOWER, WORD_BYTES, flat, prefix_hash, slices, span_hashes, words
from callwise.llm.tables import stored
from callwise.sources.tables import read_table

#: Queries are answered in rounds of about this much text, which every task holds.
QUERY_BYTES = 8 << 20
SCORES_AT_ONCE = 1 << 21


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term in lower case, and the number of its text."""
    body, offsets = flat(texts)
    starts, ends, owner = words(body, offsets, WORD_BYTES)
    return span_hashes(*prefix_hash(ASCII_LOWER[body]), starts, ends), owner


def postings(docs: DataFrame, doc_id: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts) for every row with a term: its number of terms, and how often those of the
    sorted ``vocabulary`` occur, by their places there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                hashes, owner = terms_of(batch.column("text")[a:b])
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                found, counts = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
                n = np.bincount(owner, minlength=b - a)
                ends = pa.array(np.searchsorted(found, np.arange(b - a + 1) * len(vocabulary)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (found % len(vocabulary), counts)]
                out = pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])
                yield out.filter(pa.array(n > 0))

    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


class BestDocuments:
    """The ``k`` best documents of each query so far; equal scores go to the smaller document id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.doc, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.least = np.ones(queries, dtype=np.int64)

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        query, doc, score = (np.concatenate(x) for x in ((self.query, query), (self.doc, doc), (self.score, score)))
        by = np.lexsort((doc, -score, query))
        query, doc, score = query[by], doc[by], score[by]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.doc, self.score = (x[rank < self.k] for x in (query, doc, score))
        full = rank == self.k - 1
        self.least[query[full]] = score[full]


def visit_strata(batch: pa.RecordBatch, weights: np.ndarray, terms: np.ndarray, owners: np.ndarray, best: BestDocuments) -> None:
    """Takes the documents of one index batch into ``best``.

    ``terms`` are the places of the queries' terms in the vocabulary, ``owners`` their queries, in order."""
    lists, size = batch.column("terms"), len(weights)
    docs, m = np.asarray(batch.column("doc_id")), np.asarray(batch.column("m"))
    owner = np.repeat(np.arange(len(docs)), np.diff(np.asarray(lists.offsets)))
    term, count = np.asarray(lists.flatten()), np.asarray(batch.column("counts").flatten(), dtype=np.int64)
    norms, stratum = np.unique(m, return_inverse=True)
    by = np.lexsort((-count, term, stratum[owner]))
    owner, count = owner[by], count[by]
    key = stratum[owner] * size + term[by]
    kinds, kind = np.unique(stratum[owner] << 32 | count, return_inverse=True)
    times = kinds & 0xFFFFFFFF
    impact = (1_000_000_000 * times // (1000 * times + 8 * norms[kinds >> 32]))[kind]
    firsts = np.append(np.flatnonzero(np.diff(owners, prepend=-1)), len(owners))
    asking = owners[firsts[:-1]]
    starts = np.searchsorted(key, np.arange(len(norms))[:, None] * size + terms)
    stops = np.searchsorted(key, np.arange(len(norms))[:, None] * size + terms, side="right")
    tops = np.where(stops > starts, np.append(impact, 0)[starts] * weights[terms], 0)
    bounds = np.add.reduceat(tops, firsts[:-1], axis=1)
    rows = np.searchsorted(stratum[np.argsort(stratum, kind="stable")], np.arange(len(norms) + 1))
    members = np.argsort(stratum, kind="stable")
    place = np.empty(len(docs), dtype=np.int64)
    place[members] = np.arange(len(docs)) - rows[stratum[members]]
    for s in np.argsort(-bounds.max(axis=1)):
        own = members[rows[s] : rows[s + 1]]
        open_ = np.flatnonzero(bounds[s] >= best.least[asking])
        lengths = stops[s] - starts[s]
        cost = np.cumsum(np.add.reduceat(lengths, firsts[:-1])[open_] + len(own)) // SCORES_AT_ONCE
        for some in np.split(open_, np.flatnonzero(np.diff(cost)) + 1):
            row = np.full(len(firsts) - 1, -1)
            row[some] = np.arange(len(some))
            row = np.repeat(row, np.diff(firsts))
            used = np.flatnonzero((row >= 0) & (lengths > 0))
            many = lengths[used]
            at = np.repeat(starts[s][used] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            scores = np.zeros((len(some), len(own)), dtype=np.int64)
            np.add.at(scores, (np.repeat(row[used], many), place[owner[at]]), impact[at] * np.repeat(weights[terms[used]], many))
            floor = best.least[asking[some]]
            if len(own) > best.k:
                floor = np.maximum(floor, np.partition(scores, len(own) - best.k, axis=1)[:, len(own) - best.k])
            q, d = np.nonzero(scores >= floor[:, None])
            best.add(asking[some][q], docs[own[d]], scores[q, d])


def answers(docs: DataFrame, queries: pa.Table, doc_id: str, text: str, k: int) -> DataFrame:
    """(query_id, doc_id, score): the best documents of each task's share of the index for each of ``queries``."""
    hashes, owner = terms_of(queries["text"].combine_chunks())
    ids = queries["query_id"].combine_chunks()
    vocabulary, term = np.unique(hashes, return_inverse=True)
    schema = f"query_id {docs.sparkSession.createDataFrame(queries.slice(0, 1)).schema['query_id'].dataType.simpleString()}, doc_id long, score long"
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], schema)
    names = ids.dictionary_encode()
    pairs = np.unique(np.asarray(names.indices)[owner].astype(np.int64) * len(vocabulary) + term)
    owners, terms = pairs // len(vocabulary), pairs % len(vocabulary)
    index = stored(postings(docs, doc_id, text, vocabulary), "postings")
    n, total = index.agg(F.count(F.lit(1)), F.sum("n")).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for found, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[found] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
    tasks = max(n // 50_000, min(docs.sparkSession.sparkContext.defaultParallelism, n // 1000)) + 1
    strata = index.withColumn("m", F.expr(f"10 + (90 * n * {n}L) div {total or 1}L")).drop("n")
    strata = strata.repartitionByRange(tasks, "m", "doc_id").sortWithinPartitions("m")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(names.dictionary), k)
        for batch in batches:
            if len(batch):
                visit_strata(batch, weights, terms, owners, best)
        yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(best.query)), pa.array(best.doc), pa.array(best.score)], ["query_id", "doc_id", "score"])

    return strata.mapInArrow(run, schema)


def ranked_documents(
    docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text", k: int = 10
) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` documents that score highest for each query, above 0; equal
    scores go to the smaller document id.

    Terms are runs of letters and digits, those of ASCII in lower case. A query's score adds up its different
    terms, rare ones counting more. Null texts have no terms, and rows without an id take no part. Queries that
    share an id are one query with the terms of all; of repeated documents each takes a rank."""
    asked = queries.where(F.col(query_id).isNotNull()).select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text"))
    rounds = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = None
    for i in range(rounds):
        part = answers(docs, asked.where(F.pmod(F.xxhash64("query_id"), F.lit(rounds)) == i).toArrow(), doc_id, text, k)
        found = part if found is None else found.unionByName(part)
    by = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(by)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that are most like each benchmark item by their words."""
    found = ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")
