"""Exact top-k inner products over vectors bucketed by length.

Vectors are dealt by length, so a bucket holds vectors of similar lengths. A query's
k-th best product so far, divided by its own length and the bucket's greatest, is the
least cosine that still counts there. Above 1 the bucket is skipped; when it is high,
the query's largest coordinate rules out most vectors; else only shorter vectors are
ruled out. What is left is verified by its product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.workspace import Workspace
from skyledger.sources.tables import read_table

#: Queries broadcast at a time, vectors in a bucket, and the cosine from which one
#: coordinate prunes better than the length.
QUERIES_AT_ONCE, BUCKET, COORDINATE_FROM = 16_384, 2048, 0.8
#: Queries scored against a bucket at a time: the size of the score matrix.
QUERIES_SCORED = 2048


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The first ``k`` rows of each query by score, ties to the smaller id."""
    found = found.sort_values(["q", "score", "id"], ascending=[True, False, True], ignore_index=True)
    return found[found.groupby("q").cumcount() < k]


def scan_bucket(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray,
                least: np.ndarray, k: int) -> pd.DataFrame:
    """Pairs of one bucket that reach each query's score ``least``, the query's own
    row left out. Rows (q, id, score), q being the place of the query."""
    length, q_length = np.sqrt((x * x).sum(1)), np.sqrt((q * q).sum(1))
    bound = q_length * length.max()
    cosine = np.where(least > 0, least / np.maximum(bound, 1e-300), -1.0)
    single, together = (np.flatnonzero(part) for part in (
        (cosine >= COORDINATE_FROM) & (cosine <= 1 + 1e-9), cosine < COORDINATE_FROM))
    parts = []
    for i in single:
        # A cosine of at least c needs the focus coordinate f of a unit vector to be
        # at least c * q_f - sqrt((1 - c^2) * (1 - q_f^2)).
        f = np.abs(q[i]).argmax()
        focus, c = q[i, f] / q_length[i], min(cosine[i], 1.0)
        low = c * abs(focus) - np.sqrt((1 - c * c) * max(0.0, 1 - focus * focus)) - 1e-9
        near = np.flatnonzero(x[:, f] * np.sign(focus) >= low * length)
        score = x[near] @ q[i]
        hit = (score >= least[i]) & (ids[near] != query_ids[i])
        parts.append((np.full(hit.sum(), i), ids[near][hit], score[hit]))
    for start in range(0, len(together), QUERIES_SCORED):
        group = together[start:start + QUERIES_SCORED]
        floor = np.where(least[group] > 0, least[group] / np.maximum(q_length[group], 1e-300), 0).min()
        long = np.flatnonzero(length >= floor * (1 - 1e-9))
        score = q[group] @ x[long].T
        score[query_ids[group][:, None] == ids[long][None, :]] = -np.inf
        reach = least[group]
        if len(long) > k:
            reach = np.maximum(reach, np.partition(score, -k, axis=1)[:, -k])
        a, b = np.nonzero((score >= reach[:, None]) & np.isfinite(score))
        parts.append((group[a], ids[long][b], score[a, b]))
    q_at, v_id, score = (np.concatenate(c) for c in zip(*parts)) if parts else ([], [], [])
    return pd.DataFrame({"q": np.asarray(q_at, np.int64), "id": np.asarray(v_id, np.int64),
                         "score": np.asarray(score, float)})


def _kth(found: pd.DataFrame, n: int, k: int, least: np.ndarray) -> np.ndarray:
    kept = found[found.groupby("q").cumcount() == k - 1]
    out = least.copy()
    out[kept.q.values] = np.maximum(out[kept.q.values], kept.score.values)
    return out


def _search(shared, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, q, least = shared.value
        found = pd.DataFrame({"q": [], "id": [], "score": []}).astype({"q": "int64", "id": "int64"})
        for batch in batches:
            for start in range(0, len(batch), BUCKET):
                part = batch.iloc[start:start + BUCKET]
                new = scan_bucket(part.id.values, _matrix(part.v, q.shape[1]), query_ids, q, least, k)
                found = best(pd.concat([found, new]), k)
                least = _kth(found, len(q), k, least)
        yield pd.DataFrame({"query_id": query_ids[found.q.values], "vec_id": found.id.values,
                            "score": found.score.values.astype(np.int64)})
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                 vector_col: str = "vector") -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and a query with fewer other rows gets all. Both tables hold integer
    ids and vectors of whole numbers whose products stay below 2**53. Null vectors
    and ones with a null or non-finite component take no part; shorter vectors count
    as filled up with zeros. Each id is asked for once, with the smallest of its vectors if
    it has several; each row that repeats an id can be found. Queries are broadcast in blocks of bounded size, and
    every task returns at most ``k`` rows a query.
    """
    spark = vectors.sparkSession
    ws = Workspace(spark, "top-products")

    def valid(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
            "v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")

    length = F.expr("aggregate(v, double(0), (a, x) -> a + x * x)")
    rows = valid(vectors).withColumn("length", length)
    # Ids part the vectors of one length, so a vector with very many copies fills no single bucket.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = ws.stage(rows.repartitionByRange(parts, F.desc("length"), "id")
                      .sortWithinPartitions(F.desc("length"), "id"), "vectors")
    asked = ws.stage(valid(queries).groupBy("id").agg(F.min("v").alias("v")), "queries")
    width = stored.agg(F.max(F.size("v"))).first()[0] or 0
    longest = stored.orderBy(F.desc("length"), "id").limit(BUCKET).select("id", "v").toPandas()
    blocks, results = -(-asked.count() // QUERIES_AT_ONCE), []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        query_ids, q = part.id.values, _matrix(part.v, max(width, part.v.map(len).max() if len(part) else 0))
        least = np.full(len(q), -np.inf)
        if len(longest) and len(q):
            first = best(scan_bucket(longest.id.values, _matrix(longest.v, q.shape[1]), query_ids, q, least, k), k)
            least = _kth(first, len(q), k, least)
        shared = spark.sparkContext.broadcast((query_ids, q, least))
        results.append(ws.stage(stored.select("id", "v").mapInPandas(
            _search(shared, k), "query_id long, vec_id long, score long"), f"found-{block}"))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, in whole numbers."""
    usable = read_table(spark, data_dir, "embeddings").where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    whole = usable.select("vec_id", F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))
    return top_products(whole, whole.where("vec_id % 50 = 0"), 5)
