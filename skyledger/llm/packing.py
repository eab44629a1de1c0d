"""Pack tokenised documents into training sequences of equal length.

A document longer than a sequence fills whole ones; what remains has a length below
that of a sequence. How many remainders there are of each length is all the plan
needs: for the longest one, bitset subset-sum dynamic programming finds the lengths
that fill its window closest to capacity, and that window is repeated while the
counts last. Where no lengths fill it, a further remainder is cut to fit.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.workspace import Workspace, small_batches
from skyledger.sources.tables import read_table

#: Characters encoded at a time.
CHARS_AT_ONCE = 1 << 19
#: How byte-level pre-tokenisers part a text into words.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_encoding(definition: str) -> tiktoken.Encoding | None:
    """The same vocabulary for ``tiktoken``, which encodes whole texts several times
    faster; None where the definition is no plain byte-level one."""
    parts = json.loads(definition)
    model, words = parts["model"], parts.get("pre_tokenizer") or {}
    added = parts.get("added_tokens", [])
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", [])]
    ids = [model["vocab"][m] for m in merged]
    plain = (model.get("type") == "BPE" and words.get("type") == "ByteLevel" and words.get("use_regex", True)
             and not words.get("add_prefix_space") and not parts.get("normalizer") and ids == sorted(ids)
             and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
             and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip")))
    if not plain:
        return None
    # Visible Latin-1 characters stand for their own byte, those from 256 on for the other bytes.
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(own)))}
    special = {t["content"]: t["id"] for t in added}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        self.fast = byte_level_encoding(definition)
        self.tokenizer = Tokenizer.from_str(definition)

    def encode(self, text: str) -> bytes:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
            except ValueError:  # a run of white space too long for its pattern
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _tokenize(definition: Broadcast[str], length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(definition.value), np.array([end_id], "<u4").tobytes()
        part, seen, whole = TaskContext.get().partitionId(), defaultdict(int), 0
        for batch in batches:
            texts, start = batch.column(1).fill_null("").to_pylist(), 0
            while start < len(texts):
                stop, size = start, 0
                while stop < len(texts) and size < CHARS_AT_ONCE:
                    size += len(texts[stop])
                    stop += 1
                ids = [encoder.encode(t) + end for t in texts[start:stop]]
                rows = []
                for x in ids:
                    full, rest = divmod(len(x) // 4, length)
                    rows.append((len(x) // 4, rest, seen[rest], whole))
                    seen[rest] += 1
                    whole += full
                n, rest, rank, before = (pa.array(c, pa.int64()) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], pa.array(ids, pa.binary()), n, rest, rank, before,
                     pa.array(np.full(stop - start, part, np.int64))],
                    ["id", "ids", "n", "rest", "rank", "whole_before", "part"])
                start = stop
    return run


def fill_window(room: int, counts: dict[int, int]) -> dict[int, int]:
    """How many pieces of which length fill ``room`` closest, within ``counts``.

    Bit t of the bitset says that some choice of the lengths so far adds up to t;
    the bitsets before each length lead back to the choice.
    """
    reach, steps, mask = 1, [], (1 << room + 1) - 1
    for size in sorted((s for s in counts if s <= room), reverse=True):
        steps.append((size, reach))
        left, take = min(counts[size], room // size), 1
        while left:
            take = min(take, left)
            reach |= reach << size * take & mask
            left, take = left - take, take * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for size, before in reversed(steps):
        copies = 0
        while not before >> total & 1:
            total, copies = total - size, copies + 1
        if copies:
            chosen[size] = copies
    return chosen


def plan_windows(counts: dict[int, int], length: int) -> list[tuple[int, ...]]:
    """Where the remainders of each length go.

    Rows ``(rest, low, high, cut, size, place, copies, sequence, offset)``: of the
    remainders of length ``rest``, those ranked ``low`` to ``high - 1`` give the
    ``size`` ids after their first ``cut`` to the windows from ``sequence`` on,
    ``copies`` to each and one after the other from ``offset`` on; ``place`` is the
    position of the first among all that this window pattern takes.
    """
    stock = {size: [(size, 0, n, 0)] for size, n in counts.items() if size and n}
    left = {size: n for size, n in counts.items() if size and n}
    plan, sequence = [], 0

    def take(size: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        left[size] -= n
        while n:
            rest, low, high, cut = stock[size].pop()
            used = min(n, high - low)
            if used < high - low:
                stock[size].append((rest, low + used, high, cut))
            n -= used
            yield rest, low, low + used, cut
        if not left[size]:
            del left[size], stock[size]

    while left:
        first = max(left)
        others = {s: n - (s == first) for s, n in left.items() if n > (s == first)}
        chosen = fill_window(length - first, others)
        chosen[first] = chosen.get(first, 0) + 1
        gap = length - sum(s * n for s, n in chosen.items())
        spare = [s for s, n in left.items() if s > gap and n > chosen.get(s, 0)] if gap else []
        donor = max(spare) if spare else 0
        windows = min(left[s] // (n + (s == donor)) for s, n in chosen.items())
        if donor:
            windows = min(windows, left[donor] // (chosen.get(donor, 0) + 1))
        offset = 0
        for size, copies in chosen.items():
            place = 0
            for rest, low, high, cut in take(size, copies * windows):
                plan.append((rest, low, high, cut, size, place, copies, sequence, offset))
                place += high - low
            offset += size * copies
        if donor:
            place = 0
            for rest, low, high, cut in list(take(donor, windows)):
                plan.append((rest, low, high, cut, gap, place, 1, sequence, offset))
                place += high - low
                stock.setdefault(donor - gap, []).append((rest, low, high, cut + gap))
                left[donor - gap] = left.get(donor - gap, 0) + high - low
        sequence += windows
    return plan


def pack(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` token ids.

    A document is the ids of its text (null counts as empty) and ``end_id``. Columns:
    ``id_col``, ``start`` (ids of the document before the piece), ``ids`` (binary,
    little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.
    Every id lies in exactly one piece, the pieces of a sequence follow each other
    without gaps, and only the last sequence can need padding. Repeated rows are
    packed as often as they occur. At most ``length`` counts reach the driver.
    """
    spark = docs.sparkSession
    ws = Workspace(spark, "packing")
    small_batches(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    kind = docs.schema[id_col].dataType.simpleString()
    tokens = ws.stage(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _tokenize(definition, length, end_id),
        f"id {kind}, ids binary, n long, rest long, rank long, whole_before long, part long"), "tokens")
    numbers = tokens.groupBy("part", "rest").agg(F.count("*").alias("rows"), F.sum(F.expr(f"n div {length}")).alias("whole"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranks = ws.stage(numbers.select("part", "rest", "rows", F.coalesce(
        F.sum("rows").over(earlier.partitionBy("rest").orderBy("part")), F.lit(0)).alias("rank_before")), "ranks")
    wholes = ws.stage(numbers.groupBy("part").agg(F.sum("whole").alias("whole")).select("part", F.coalesce(
        F.sum("whole").over(earlier.orderBy("part")), F.lit(0)).alias("part_before")), "wholes")
    counts = {r.rest: r.n for r in ranks.groupBy("rest").agg(F.sum("rows").alias("n")).collect()}
    plan = plan_windows(counts, length)
    mixed = 1 + max((p[7] + (p[5] + p[2] - p[1] - 1) // p[6] for p in plan), default=-1)
    places = spark.createDataFrame(plan, ", ".join(f"{c} long" for c in (
        "rest", "low", "high", "cut", "size", "place", "copies", "sequence", "offset")))

    def piece(start: str, size: str) -> Column:
        return F.expr(f"substring(ids, cast(4 * ({start}) + 1 as int), cast(4 * ({size}) as int))").alias("ids")

    full = (tokens.where(F.col("n") >= length).join(wholes, "part")
            .select("id", "n", (F.col("part_before") + F.col("whole_before") + mixed).alias("base"),
                    F.posexplode(F.expr(f"transform(sequence(0, n div {length} - 1), "
                                        f"k -> substring(ids, cast(4 * {length} * k + 1 as int), {4 * length}))")))
            .select("id", (F.col("pos") * F.lit(length).cast("long")).alias("start"), F.col("col").alias("ids"),
                    F.col("n").alias("doc_tokens"), (F.col("base") + F.col("pos")).alias("sequence_id"),
                    F.lit(0).cast("long").alias("offset")))
    nth = "place + ranked - low"
    rests = (tokens.where("rest > 0").join(ranks.drop("rows"), ["part", "rest"])
             .withColumn("ranked", F.col("rank") + F.col("rank_before"))
             .join(F.broadcast(places), "rest").where("ranked >= low and ranked < high")
             .select("id", F.expr("n - rest + cut").alias("start"), piece("n - rest + cut", "size"),
                     F.col("n").alias("doc_tokens"),
                     F.expr(f"sequence + ({nth}) div copies").alias("sequence_id"),
                     F.expr(f"offset + ({nth}) % copies * size").alias("offset")))
    return full.union(rests).withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 ids, each piece by its checksum."""
    packed = pack(read_table(spark, data_dir, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", F.expr("cast(octet_length(ids) div 4 as long)").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
