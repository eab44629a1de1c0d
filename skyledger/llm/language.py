"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of n-grams per language are summed over all training texts in Spark; the
matrix of log-probabilities has a fixed number of rows and is broadcast. A batch of
texts is scored by adding up the matrix rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.annotate import annotate
from skyledger.llm.workspace import small_batches
from skyledger.sources.tables import read_table

#: Rows of the matrix, lengths of the n-grams, and the language of texts without letters.
BUCKETS, LENGTHS, UNKNOWN = 1 << 15, (1, 2, 3), "und"
#: Overlapping n-grams repeat each other's evidence; a text counts as this many at most.
EVIDENCE = 64
_CHUNK = 1 << 19


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of documents that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def _ngrams(texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Bucket numbers of all n-grams of groups of whole texts, lower-cased and set
    between line ends: first and last text, bucket and text of each n-gram."""
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (size == 0 or size + len(texts[end]) <= _CHUNK):
            size += len(texts[end]) + 1
            end += 1
        parts = [t.lower() + "\n" for t in texts[start:end]]
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), np.uint32)
        owner = np.repeat(np.arange(end - start), [len(p) for p in parts])
        buckets, joined = [], np.zeros(len(codes), np.uint32)
        for k in range(max(LENGTHS)):
            joined = (joined[:len(codes) - k] ^ codes[k:]) * np.uint32(0x9E3779B1)
            joined ^= joined >> np.uint32(15)
            if k + 1 in LENGTHS:
                buckets.append(joined & np.uint32(BUCKETS - 1))
        yield start, end, np.concatenate(buckets), np.concatenate([owner[:len(b)] for b in buckets])
        start = end


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, part in batch.groupby("lang"):
            total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for _, _, buckets, _ in _ngrams(part.text.tolist()):
                total += np.bincount(buckets, minlength=BUCKETS)
    for lang, total in totals.items():
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their n-gram log-probabilities, ``(BUCKETS, languages)``.

    Learns from every row with a text and a language. What reaches the driver is
    at most ``BUCKETS`` counts per language.
    """
    small_batches(docs.sparkSession)
    counts = (docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
              .mapInPandas(_counts, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts.lang.unique())
    matrix = np.full((BUCKETS, len(langs)), 0.5)
    np.add.at(matrix, (counts.bucket.values.astype(int), np.searchsorted(langs, counts.lang)), counts.n.values)
    return langs, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def _predict(langs: list[str], matrix: np.ndarray) -> Callable[[list[str]], tuple[list[str], np.ndarray]]:
    def run(texts: list[str]) -> tuple[list[str], np.ndarray]:
        pred, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        if not langs:
            return pred, score
        for start, end, buckets, owner in _ngrams(texts):
            sums = np.stack([np.bincount(owner, matrix[:, k][buckets], end - start) for k in range(len(langs))], 1)
            n = np.bincount(owner, minlength=end - start)[:, None]
            odds = np.exp((sums - sums.max(axis=1, keepdims=True)) * np.minimum(1, EVIDENCE / n))
            best = odds.argmax(axis=1)
            share = odds.max(axis=1) / odds.sum(axis=1)
            for i in np.flatnonzero(lettered[start:end]):
                pred[start + i], score[start + i] = langs[best[i]], share[i]
        return pred, score
    return run


def add_language(docs: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text",
                 pred_col: str = "lang_pred", score_col: str = "lang_score") -> DataFrame:
    """Add the likeliest language and its probability to every row of ``docs``.

    Only the text is read. A null text or one without any letter gets ``und`` and
    score 0, as do all texts when the model has seen no language. The two new
    columns replace columns of the same name; others stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scorer():
        predict = _predict(*shared.value)

        def score(texts: pa.Array) -> list[pa.Array]:
            pred, share = predict(texts.fill_null("").to_pylist())
            return [pa.array(pred, pa.string()), pa.array(share)]
        return score

    return annotate(docs, text_col, {pred_col: T.StringType(), score_col: T.DoubleType()}, scorer)


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with the model trained on four fifths."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out()))
    return (add_language(docs.select("doc_id", "text"), model, score_col="score")
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
