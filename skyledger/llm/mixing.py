"""Mix text sources to target weights by a low-discrepancy schedule.

A source's documents form a shuffled stream. The mix takes it as often as its target
asks for, the last time only in part, cut to the word. The order comes from a line of
slots: slot i belongs to the source into whose share the i-th golden-ratio point falls,
so every stretch of the mix holds the sources in their proportions. What is taken of a
source is dealt evenly over its slots. A source too small to own a slot joins one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.workspace import Workspace, running_total
from skyledger.sources.tables import read_table

#: A slot's size is chosen for about this many slots in the whole mix.
SLOTS = 1 << 20
GOLDEN = (5 ** 0.5 - 1) / 2


def word_count(col: str) -> Column:
    """Words of a text: runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most_repeats: int) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target is above ``most_repeats``
    times its size, and what is cut off there goes to the others by weight."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / total > most_repeats * sizes[i]}
        for i in full or free:
            targets[i] = float(most_repeats * sizes[i]) if full else left * weights[i] / total
        left -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def whole_words(targets: Sequence[float]) -> list[int]:
    """Round targets up or down to words so that their sum holds; whole ones stay."""
    words = [int(t) for t in targets]
    missing = round(sum(targets)) - sum(words)
    for i in sorted(range(len(words)), key=lambda i: words[i] - targets[i])[:missing]:
        words[i] += 1
    return words


def _points(slots: np.ndarray) -> np.ndarray:
    return (slots + 0.5) * GOLDEN % 1


def _owners(shares: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owner = np.searchsorted(shares, _points(batch.id.values), "right").clip(max=len(shares) - 1)
            yield pd.DataFrame({"slot": batch.id, "src": owner})
    return run


def _joined_slots(shares: np.ndarray, sources: Sequence[int], slots: int) -> list[int]:
    """For sources without a slot, the one whose point follows the start of their share."""
    points = _points(np.arange(slots))
    order = np.argsort(points)
    starts = np.concatenate([[0.0], shares])[list(sources)]
    return order[np.searchsorted(points[order], starts) % slots].tolist()


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3,
                id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Two tables: the documents with their targets, and the schedule of the mix.

    The first has ``row``, ``id``, ``size``, ``source_size`` and ``target`` for every
    row of ``docs``; the second ``slot``, ``row``, ``start`` and ``length``: the words
    of a document that a slot takes. Sources sorted by code point, null last, get
    ``weights`` in turn, and share as many words as all documents have; each gets its
    target to the word. No word is taken more than ``most_repeats`` times. Documents without words are never taken.
    Repeated rows are documents of their own. The order of the mix depends only on
    ids and texts' sizes. Totals per source reach the driver.
    """
    spark = docs.sparkSession
    ws = Workspace(spark, "mix")
    sized = ws.stage(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                 F.col(source_col).alias("source"), word_count(text_col).alias("size")), "sizes")
    totals = sorted(sized.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in totals]
    targets = target_sizes(sizes, [w for w, _ in zip(cycle(weights), sizes)], most_repeats)
    words = whole_words(targets)
    total = sum(sizes)
    n_slots = -(-total // max(1, -(-total // SLOTS)))
    shares = np.cumsum(targets) / max(1, total)
    slots = ws.stage(spark.range(n_slots).mapInPandas(_owners(shares), "slot long, src long")
                     .withColumn("one", F.lit(1)).withColumn("order", F.shiftleft("slot", 42)), "slots")
    owned = dict(slots.groupBy("src").count().collect())
    without = [k for k, n in enumerate(words) if n and k not in owned]
    joined = zip(without, _joined_slots(shares, without, n_slots)) if without else []
    ranked = (running_total(slots, ["src"], "order", "slot", "one", "rank").select("src", "slot", "rank")
              .union(spark.createDataFrame([(k, slot, 0) for k, slot in joined], "src long, slot long, rank long")))

    sources = spark.createDataFrame(
        [(k, r[0], r[1], t, n, owned.get(k, 1)) for k, (r, t, n) in enumerate(zip(totals, targets, words))],
        "src long, name string, source_size long, target double, words long, slots long")
    placed = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
    streams = running_total(placed.withColumn("shuffled", F.xxhash64("id", "size")),
                            ["src"], "shuffled", "row", "size", "first")
    # The k-th of a source's slots takes its words from k * words div slots on. Products
    # of words and slots can pass 64 bits.
    slot_of = "(cast({} as decimal(20)) * slots - 1) div words"
    start_of = "{0} * (words div slots) + {0} * (words % slots) div slots"
    pieces = (streams.where("size > 0 and words > 0")
              .withColumn("pass", F.explode(F.expr("sequence(0L, (words - 1) div source_size)")))
              .withColumn("begin", F.col("pass") * F.col("source_size") + F.col("first"))
              .withColumn("end", F.least(F.col("begin") + F.col("size"), "words")).where("begin < end")
              .withColumn("rank", F.explode(F.expr(
                  f"sequence({slot_of.format('begin + 1')}, {slot_of.format('end')})")))
              .join(ranked, ["src", "rank"])
              .withColumn("start", F.greatest(F.expr(start_of.format("rank")) - F.col("begin"), F.lit(0)))
              .withColumn("length", F.least(F.expr(start_of.format("(rank + 1)")), "end") - F.col("begin") - F.col("start"))
              .where("length > 0"))
    return (placed.select("row", "id", "size", "source_size", "target"),
            pieces.select("slot", "row", "start", "length"))


def taken_words(documents: DataFrame, schedule: DataFrame) -> DataFrame:
    """``documents`` with ``taken``: how many words the schedule takes, repeats counted."""
    taken = schedule.groupBy("row").agg(F.sum("length").alias("taken"))
    return (documents.join(taken, "row", "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long")))


def run_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, beside the targets."""
    return (taken_words(*mix_sources(read_table(spark, data_dir, "documents")))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken"))
