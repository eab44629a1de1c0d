"""Toxicity scores of whole texts by a recurrent network over overlapping windows.

Each word enters the network with the evidence of the word and of its character
n-grams: how much likelier they are in toxic texts than in others. N-grams at the
start of a word count apart from the same ones inside. A text is as toxic as its most
toxic window.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.annotate import annotate
from skyledger.llm.language import held_out
from skyledger.llm.recurrent import Weights, fit, forward, sigmoid
from skyledger.llm.words import Chunk, mix, word_chunks
from skyledger.sources.tables import read_table

#: Words in a window and between the starts of two; lengths in bytes of character n-grams.
WINDOW, STRIDE, GRAMS = 64, 32, (4, 5)
#: Buckets of hashed words and n-grams, and the weight of the average in a bucket's evidence.
BUCKETS, PRIOR = 1 << 20, 4.0
#: Windows that the network scores at a time.
WINDOWS_AT_ONCE = 1024
#: Most labelled texts that the model learns from, toxic and others.
MOST_TOXIC, MOST_CLEAN = 2000, 4000
#: Most code points that it learns from, in all.
MOST_CHARS = 64 << 20


class Model(NamedTuple):
    """Evidence of each bucket by kind of input, and the network. ``weights`` is None
    where the labels held no two classes; every score is then ``rate``."""

    evidence: np.ndarray
    weights: Weights | None
    rate: float


def input_buckets(chunk: Chunk) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Buckets of the words, and for each n-gram length the buckets of all n-grams
    with the place where each word's begin. A shorter word is one n-gram."""
    size, grams = chunk.ends - chunk.starts, []
    for n in GRAMS:
        count = np.maximum(size - n + 1, 1)
        first = np.cumsum(count) - count
        at = np.arange(count.sum()) + np.repeat(chunk.starts - first, count)
        stop = np.minimum(at + n, np.repeat(chunk.ends, count))
        hashed = (chunk.sums[stop] - chunk.sums[at]) * chunk.inverse[at]
        hashed[first] ^= np.uint64(0x5555555555555555)
        grams.append(((mix(hashed) & np.uint64(BUCKETS - 1)).astype(np.int32), first))
    return (chunk.hashes & np.uint64(BUCKETS - 1)).astype(np.int32), grams


def word_inputs(buckets: tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]], evidence: np.ndarray) -> np.ndarray:
    """One row per word: its own evidence and the highest of its n-grams of each length."""
    words, grams = buckets
    if not len(words):
        return np.zeros((0, 1 + len(GRAMS)), np.float32)
    return np.stack([evidence[0][words], *(np.maximum.reduceat(evidence[k + 1][g], first)
                                           for k, (g, first) in enumerate(grams))], axis=1)


def window_starts(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows, and the text of each. The last window of a text
    ends with it; a text without words has none."""
    size = np.diff(first)
    count = np.where(size > 0, -(-np.maximum(size - WINDOW, 0) // STRIDE) + 1, 0)
    owner = np.repeat(np.arange(len(size)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    last = np.maximum(size - WINDOW, 0)[owner]
    return first[:-1][owner] + np.minimum(place * STRIDE, last), owner


def windows(inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (steps, windows, features) and mask of the windows at ``starts``."""
    at = np.arange(WINDOW)[:, None] + starts
    mask = at < ends
    return inputs[np.minimum(at, len(inputs) - 1)] * mask[:, :, None], mask.astype(np.float32)


def _evidence(toxic: np.ndarray, clean: np.ndarray, rate: float) -> np.ndarray:
    share = (toxic + PRIOR * rate) / (toxic + clean + PRIOR)
    return (np.log(share / (1 - share)) - np.log(rate / (1 - rate))).astype(np.float32)


def train(texts: pd.Series, toxic: pd.Series, seed: int = 0) -> Model:
    """Fit a model to labelled texts.

    The network learns from each text's most suspicious window and, of clean texts,
    one more. While a text is learnt from, it adds nothing to its own evidence.
    """
    y = toxic.values.astype(np.int64)
    rate = float(y.mean()) if len(y) else 0.0
    if rate in (0.0, 1.0):
        return Model(np.zeros((1 + len(GRAMS), BUCKETS), np.float32), None, rate)
    counts = np.zeros((2, 1 + len(GRAMS), BUCKETS), np.float32)
    column = pa.array(texts, pa.string())
    for chunk in word_chunks(column):
        words, grams = input_buckets(chunk)
        bounds = [chunk.first, *(np.append(first, len(g))[chunk.first] for g, first in grams)]
        for kind, values in enumerate((words, *(g for g, _ in grams))):
            for i, row in enumerate(range(chunk.rows.start, chunk.rows.stop)):
                counts[y[row], kind, np.unique(values[bounds[kind][i]:bounds[kind][i + 1]])] += 1
    clean, bad = counts
    apart = (_evidence(bad, np.maximum(clean - 1, 0), rate), _evidence(np.maximum(bad - 1, 0), clean, rate))
    rng, xs, masks, ys = np.random.default_rng(seed), [], [], []
    for chunk in word_chunks(column):
        buckets = input_buckets(chunk)
        starts, owner = window_starts(chunk.first)
        label = y[chunk.rows]
        for kind in (0, 1):
            own = np.flatnonzero(label[owner] == kind)
            if not len(own):
                continue
            inputs = word_inputs(buckets, apart[kind])
            x, mask = windows(inputs, starts[own], chunk.first[1:][owner[own]])
            order = np.lexsort((x.max(axis=0).sum(axis=1), owner[own]))
            pick = order[np.append(np.diff(owner[own][order]) > 0, True)]
            if not kind:
                pick = np.append(pick, rng.choice(len(own), len(pick)))
            xs, masks, ys = [*xs, x[:, pick]], [*masks, mask[:, pick]], [*ys, np.full(len(pick), kind)]
    weights = fit(np.concatenate(xs, axis=1), np.concatenate(masks, axis=1), np.concatenate(ys), seed=seed)
    return Model(_evidence(bad, clean, rate), weights, rate)


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """The highest score among each text's windows; 0 without words."""
    out = np.zeros(len(texts))
    if model.weights is None:
        return out + model.rate
    for chunk in word_chunks(texts):
        inputs = word_inputs(input_buckets(chunk), model.evidence)
        starts, owner = window_starts(chunk.first)
        ends = chunk.first[1:][owner]
        for a in range(0, len(starts), WINDOWS_AT_ONCE):
            part = slice(a, a + WINDOWS_AT_ONCE)
            logits, _ = forward(*windows(inputs, starts[part], ends[part]), model.weights)
            np.maximum.at(out, chunk.rows.start + owner[part], sigmoid(logits))
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Texts and labels to learn from: up to ``MOST_TOXIC`` toxic and ``MOST_CLEAN``
    other documents with the lowest hashes of their ids, held-out ones excluded."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(id_col)).select(id_col, "toxic")
    order = (F.xxhash64(id_col), F.col(id_col))
    picked = known.where("toxic = 1").orderBy(*order).limit(MOST_TOXIC).union(
        known.where("toxic = 0").orderBy(*order).limit(MOST_CLEAN))
    return docs.select(F.col(id_col).alias("id"), "text").where("text is not null").join(
        F.broadcast(picked.withColumnRenamed(id_col, "id")), "id")


def _fit_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    texts, toxic, size = [], [], 0
    for batch in batches:
        for text, label in zip(batch.text, batch.toxic):
            if size + len(text) <= MOST_CHARS:
                size += len(text)
                texts.append(text)
                toxic.append(label)
    model = train(pd.Series(texts, dtype=object), pd.Series(toxic, dtype=np.int64))
    yield pd.DataFrame({"model": [pickle.dumps(model)]})


def fit_model(sample: DataFrame) -> Model:
    """``train`` in one task of an executor; only the model comes back. Texts that would
    take the sample beyond ``MOST_CHARS`` are left out."""
    fitted = sample.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "text").select("text", "toxic")
    row = fitted.mapInPandas(_fit_task, "model binary").first()
    return pickle.loads(row.model) if row else train(pd.Series([], dtype=object), pd.Series([], dtype=np.int64))


def add_toxicity(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add ``score_col``, 0 to 1, from each whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scorer():
        return lambda texts: [pa.array(score_texts(texts, shared.value))]

    return annotate(docs, text_col, {score_col: T.DoubleType()}, scorer)


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_model(labelled_sample(docs, read_table(spark, data_dir, "labels")))
    return add_toxicity(docs, model, score_col="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
