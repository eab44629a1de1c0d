"""Ranked lexical search: the best documents for each of many query texts.

Only the queries' own words can score, so each document shrinks to how often it holds
them and to a figure for its length. Documents that agree in both are one class: it is
scored once, and its members take its score. Copies and texts without rare words make
many such classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.words import word_chunks
from skyledger.llm.workspace import Workspace, small_batches
from skyledger.sources.tables import read_table

#: Marks the bytes that no term holds: all of ASCII but digits and letters.
BREAKS = np.zeros(256, bool)
BREAKS[:128] = [not chr(c).isalnum() for c in range(128)]
#: Bytes of query texts, about, that are searched for at a time: what each task keeps.
QUERY_BYTES = 4 << 20


class Queries(NamedTuple):
    """Hashes of all terms, sorted, and for each term the queries that hold it:
    ``query[first[t]:first[t+1]]``, ``times`` each."""

    terms: np.ndarray
    first: np.ndarray
    query: np.ndarray
    times: np.ndarray


def index_queries(texts: list[str | None]) -> Queries:
    hashes, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in word_chunks(pa.array(texts, pa.string()), BREAKS):
        hashes.append(chunk.hashes)
        owner.append(np.repeat(np.arange(chunk.rows.start, chunk.rows.stop), np.diff(chunk.first)))
    terms, term = np.unique(np.concatenate(hashes), return_inverse=True)
    key, times = np.unique(term * len(texts) + np.concatenate(owner), return_counts=True)
    return Queries(terms, np.searchsorted(key, np.arange(len(terms) + 1) * len(texts)), key % max(1, len(texts)), times)


def _term_counts(terms: np.ndarray):
    """Each document's number of terms, and its counts of the queries' ``terms``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(batch.column(1), BREAKS):
                place = np.minimum(np.searchsorted(terms, chunk.hashes), max(0, len(terms) - 1))
                known = np.flatnonzero(terms[place] == chunk.hashes) if len(terms) else place[:0]
                texts = len(chunk.first) - 1
                owner = np.repeat(np.arange(texts), np.diff(chunk.first))[known]
                key, times = np.unique(owner * len(terms) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(key, np.arange(texts + 1) * len(terms)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[chunk.rows], pa.array(np.diff(chunk.first)),
                    pa.ListArray.from_arrays(ends, pa.array((key % max(1, len(terms))).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], ["doc_id", "n", "terms", "times"])
    return run


def class_scores(m: np.ndarray, ends: np.ndarray, terms: np.ndarray, times: np.ndarray,
                 queries: Queries, weights: np.ndarray, n_queries: int) -> np.ndarray:
    """Scores (classes, queries) in exact integers. ``terms`` and ``times`` of class k
    lie between ``ends[k]`` and ``ends[k+1]``."""
    owner = np.repeat(np.arange(len(m)), np.diff(ends))
    times = times.astype(np.int64)
    worth = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * m[owner]))
    size = np.diff(queries.first)[terms]
    at = np.arange(size.sum()) + np.repeat(queries.first[terms] - np.cumsum(size) + size, size)
    cell = np.repeat(owner, size) * n_queries + queries.query[at]
    worth = np.repeat(worth, size) * queries.times[at]
    # Sums of doubles are exact below 2**53, so high and low bits are summed apart.
    high, low = (np.bincount(cell, part, len(m) * n_queries).astype(np.int64) for part in (worth >> 24, worth & 0xFFFFFF))
    return ((high << 24) + low).reshape(len(m), n_queries)


def _best_classes(queries: Queries, weights: np.ndarray, n_queries: int, k: int):
    """Of the classes in a partition, the k best for each query. Among equal scores the
    class with the smallest member comes first, so they hold its k best documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((0, 3), np.int64)  # query, score, smallest member
        members = np.zeros(0, object)
        least = np.zeros(n_queries, np.int64)
        for batch in batches:
            m, terms, times, docs, first = batch.columns
            scores = class_scores(m.to_numpy(), terms.offsets.to_numpy() - terms.offsets[0].as_py(), terms.flatten().to_numpy(),
                                  times.flatten().to_numpy(), queries, weights, n_queries)
            row, query = np.nonzero((scores > 0) & (scores >= least))
            lists = np.empty(len(docs), object)
            lists[:] = [d.values for d in docs]
            best = np.concatenate([best, np.stack([query, scores[row, query], first.to_numpy()[row]], axis=1)])
            members = np.concatenate([members, lists[row]])
            order = np.lexsort((best[:, 2], -best[:, 1], best[:, 0]))
            query = best[order, 0]
            rank = np.arange(len(order)) - np.searchsorted(query, query)
            full = order[rank == k - 1]
            least[best[full, 0]] = best[full, 1]
            best, members = best[order[rank < k]], members[order[rank < k]]
        if len(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(best[:, 0]), pa.array(best[:, 1]), pa.array([d.to_pylist() for d in members], pa.list_(pa.int64()))],
                ["query", "score", "docs"])
    return run


def _search(docs: DataFrame, texts: list[str | None], k: int, ws: Workspace, part: int) -> DataFrame:
    """Rows ``query`` (place in ``texts``), ``rank``, ``doc_id``, ``score``."""
    queries = index_queries(texts)
    counts = ws.stage(docs.mapInArrow(_term_counts(queries.terms), "doc_id long, n long, terms array<int>, times array<int>"),
                      f"counts-{part}")
    n_docs, n_terms = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(queries.terms), np.int64)
    for term, held in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))

    same = ["hash", "m", "terms", "times"]
    sized = (counts.where(F.size("terms") > 0)
             .withColumn("m", F.expr(f"{100 - 25} + (25 * n * {n_docs}L) div {max(1, n_terms)}L"))
             .withColumn("hash", F.xxhash64("m", "terms", "times")))
    # No class needs more than its k smallest members; Spark drops the rest before the shuffle.
    place = F.row_number().over(Window.partitionBy(*same).orderBy(F.col("doc_id").asc_nulls_last()))
    classes = (sized.select(*same, "doc_id", place.alias("place")).where(F.col("place") <= k)
               .groupBy(*same).agg(F.array_sort(F.collect_list(F.struct("place", "doc_id"))).alias("docs"))
               .select("m", "terms", "times", F.col("docs.doc_id").alias("docs"),
                       F.coalesce(F.col("docs")[0]["doc_id"], F.lit(2**63 - 1)).alias("first")))
    best = classes.mapInArrow(_best_classes(queries, weights, len(texts), k), "query long, score long, docs array<long>")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    return (best.select("query", "score", F.explode("docs").alias("doc_id")).withColumn("rank", rank)
            .where(F.col("rank") <= k))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` documents with the highest scores for the text of each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; the
    result has ``item_id``, ``rank``, ``doc_id`` and ``score``. Terms are runs of letters,
    digits and non-ASCII characters, A-Z lower-cased. Frequent terms of a document score
    more, less so in long ones; terms that many documents hold score less. Equal scores
    go by ascending ``doc_id``, and only scores above 0 count.

    Null texts have no terms. Each row of ``docs`` is a document of its own, also where
    ids or whole rows repeat; a null id comes last among equals. Equal rows of ``items``
    are answered once; one id with several texts is answered for each. Empty tables give
    an empty result.

    Items are searched for in groups of about ``query_bytes``, each in one pass over the
    documents, so what a task keeps does not grow with the number of items.
    """
    spark = docs.sparkSession
    small_batches(spark)
    ws = Workspace(spark, "lexical-rank")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", "text").distinct()
    groups = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes
    found = None
    for part in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == part).collect()
        ids = spark.createDataFrame([(k, r.item_id) for k, r in enumerate(rows)],
                                    f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        answers = _search(docs, [r.text for r in rows], k, ws, part).join(F.broadcast(ids), "query")
        answers = answers.select("item_id", "rank", "doc_id", "score")
        found = answers if found is None else found.union(answers)
    return found


def run_lexical_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best of all ``documents`` for each row of ``benchmark``."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
