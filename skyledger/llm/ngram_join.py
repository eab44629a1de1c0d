"""Word n-gram Jaccard join: groups of near-duplicate texts.

Two texts link when the Jaccard similarity of their n-gram sets reaches a
threshold. That bounds how many n-grams may differ. Each set is dealt by hash
into more parts than may differ, and every part is folded by XOR into one parity
sketch: a linked pair must agree in a known number of sketches, so sets of like size
that have enough sketches in common with others give the candidates, and no linked
pair is missed. Candidates that hang together are then verified by exact
intersection counts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.words import mix, shingles, word_chunks
from skyledger.llm.workspace import Workspace, join_small, small_batches
from skyledger.sources.tables import read_table

#: Most n-grams and most documents of one block of a candidate group.
BLOCK_SHINGLES, BLOCK_DOCS = 1 << 19, 1024
#: Length of join keys. Keys are most of what is written and shuffled; equal keys of
#: unequal parts only cost a comparison.
KEY_BITS = 40


def size_bands(num: int, den: int, largest: int) -> list[int]:
    """Lower ends of the bands of set sizes, growing by ``(den/num)**2``."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(max(ends[-1] + 1, ends[-1] * den * den // (num * num)))
    return ends


def sketch_keys(tokens: np.ndarray, bands: list[int], num: int, den: int) -> list[tuple[int, np.ndarray]]:
    """Join keys of one set, the sorted distinct hashes ``tokens``: per band that it
    belongs to, the least number of keys shared with any set that it links to, and the keys.

    Band k serves pairs whose smaller set has ``bands[k]`` up to ``bands[k+1]-1``
    members. At most ``most`` members of such a pair differ, and each spoils at most one
    of ``parts`` parts. Parts that have members are keys; where all of them could be
    spoilt, the members themselves are keys too.
    """
    size, keys = len(tokens), []
    if not size:
        return keys
    band = bisect_right(bands, size) - 1
    while band >= 0 and size <= (bands[band + 1] - 1) * den // num:
        most = (bands[band + 1] - 1) * (den - num) // num
        own = min(most, size * (den - num) // num)
        if own:
            parts = most + 1 + -(-most // 4)
            part = ((tokens >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            folded = mix(np.bitwise_xor.reduceat(tokens, first) ^ mix(part[first] + np.uint64((band + 1) << 32)))
            if len(first) <= own:
                folded = np.concatenate([folded, mix(tokens ^ np.uint64(band + 1))])
            keys.append((max(1, len(first) - own), folded))
        band -= 1
    return keys


def _sketches(width: int, num: int, den: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = size_bands(num, den, 1 << 12)
        for batch in batches:
            for chunk in word_chunks(batch.column(1)):
                sets = shingles(chunk, width)
                largest = max(map(len, sets))
                if largest >= bands[-2]:
                    bands = size_bands(num, den, 2 * largest)
                keys = [sketch_keys(s, bands, num, den) for s in sets]
                each = [k for of_set in keys for k in of_set]
                flat = np.concatenate([np.empty(0, np.uint64), *(k for _, k in each)]) >> np.uint64(64 - KEY_BITS)
                by_band = pa.StructArray.from_arrays([
                    pa.array([least for least, _ in each], pa.int32()),
                    pa.ListArray.from_arrays(_ends(k for _, k in each), pa.array(flat.view(np.int64)))], ["least", "keys"])
                both = np.array([_signature(s) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[chunk.rows],
                    pa.array(np.fromiter(map(len, sets), np.int64, len(sets))),
                    pa.array(both[:, 0]), pa.array(both[:, 1]),
                    pa.ListArray.from_arrays(_ends(keys), by_band)],
                    ["id", "n", "set_a", "set_b", "bands"])
    return run


def _ends(lists: Iterable) -> pa.Array:
    return pa.array(np.cumsum([0, *map(len, lists)]).astype(np.int32))


def _signature(tokens: np.ndarray) -> tuple[int, int]:
    """Two 64-bit figures that tell sets apart."""
    if not len(tokens):
        return 0, 0
    return int(np.bitwise_xor.reduce(tokens)), int(mix(tokens + np.uint64(7)).sum(dtype=np.uint64))


def _members(width: int):
    """The sets of texts that have the signature sought: one id may have several texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sought = batch.column(1).to_numpy().view(np.uint64)
            for chunk in word_chunks(batch.column(0)):
                sets = shingles(chunk, width)
                same = pa.array([_signature(s)[0] == int(x) for s, x in zip(sets, sought[chunk.rows])], pa.bool_())
                found = pa.RecordBatch.from_arrays(
                    [pa.array([s.tobytes() for s in sets], pa.binary()), *(c[chunk.rows] for c in batch.columns[2:])],
                    ["members", *batch.schema.names[2:]])
                yield found.filter(same)
    return run


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of 0/1 matrices over the
    members that at least two sets hold."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[place] > 1
    rank = np.cumsum(count > 1) - 1
    owner, column = owner[shared], rank[place[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), np.float64), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        dense = np.zeros((len(sets), width), np.float32)
        dense[owner[a:b], column[a:b] - start] = 1
        total += dense @ dense.T
    return total.astype(np.int64)


def _verify(num: int, den: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node", ignore_index=True)
        sets = [np.frombuffer(m, np.uint64) for m in group.members]
        size = np.array([len(s) for s in sets])
        common = intersections(sets)
        linked = den * common >= num * (size[:, None] + size[None, :] - common)
        np.fill_diagonal(linked, False)
        i, j = group.i.iloc[0], group.j.iloc[0]
        if i != j:
            linked &= group.block.values[:, None] != group.block.values[None, :]
        root = np.arange(len(sets))
        while True:
            lowest = np.minimum(root, np.where(linked, root[None, :], len(sets)).min(axis=1))
            lowest = lowest[lowest]
            if (lowest == root).all():
                break
            root = lowest
        return pd.DataFrame({"node": group.node, "root": group.node.values[root],
                             "links": linked @ group.copies.values})
    return run


def _telling_keys(sets: DataFrame) -> DataFrame:
    """Rows ``(row, key)``: for each set and band, keys of which any two linked sets
    have one in common.

    Linked sets share at least ``least`` keys. Keys that no other set holds count as the
    first ones, then rarer before more common ones; the last ``least - 1`` of a set can
    then be left out. Sets that share fewer keys with all others together drop out, so
    that texts with a few passages in common are not held to be near duplicates.
    """
    held = (sets.select("row", F.posexplode("bands").alias("band", "b"))
            .select("row", "band", "b.least", F.explode("b.keys").alias("key"))
            .withColumn("holders", F.count("*").over(Window.partitionBy("key"))).where("holders > 1"))
    of_set = Window.partitionBy("row", "band")
    return (held.withColumn("place", F.row_number().over(of_set.orderBy("holders", "key")))
            .withColumn("all", F.count("*").over(of_set))
            .where("place <= all - least + 1").select("row", "key"))


def near_duplicates(docs: DataFrame, width: int = 5, num: int = 80, den: int = 100,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id``, ``n_links``.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased; a
    set holds the distinct runs of ``width`` words, or all words of a shorter text
    as one. Documents link at a Jaccard similarity of ``num/den`` or more.
    ``component_id`` is the smallest id that links reach, ``n_links`` the number of
    other rows that one links to. Null texts and texts without words have an empty set
    and link with nothing. Ids must be integers; a missing one counts as the largest.
    Every row is a document, also where rows or ids repeat: equal texts link, whatever
    their ids. Other columns are ignored.

    Equal sets are joined once and counted; large candidate groups are compared
    block by block, so no task holds a whole group.
    """
    spark = docs.sparkSession
    ws = Workspace(spark, "near-duplicates")
    small_batches(spark)
    no_id = F.lit(2**63 - 1)
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), no_id).alias("id"), F.col(text_col).alias("text"))
    sketches = ws.stage(docs.mapInArrow(
        _sketches(width, num, den), "id long, n long, set_a long, set_b long, bands array<struct<least: int, keys: array<long>>>")
        .withColumn("row", F.monotonically_increasing_id()), "sketches")
    base = ws.stage(sketches.drop("bands"), "rows")

    # Each distinct set is a node, named by one of its rows.
    sets = ws.stage(base.where("n > 0").groupBy("set_a", "set_b", "n").agg(
        F.min("row").alias("node"), F.min("id").alias("first"), F.count("*").alias("copies")), "sets")
    copies = base.where("n > 0").select("row", "set_a", "set_b").join(
        sets.where("copies > 1"), ["set_a", "set_b"]).where("row <> node").select("row")
    distinct = join_small(sketches, ws.stage(copies, "copies"), "row", "left_anti")

    shared = ws.stage(_telling_keys(distinct), "shared")
    ws.drop("sketches")
    # A key links every holder to the first one: rows come sorted, so it is known
    # without keeping a group in memory.
    first = "first(a) over (partition by key order by a rows between unbounded preceding and current row)"
    pairs = shared.select(F.col("row").alias("a"), "key").select("a", F.expr(first).alias("b")).where("a <> b")
    groups = ws.stage(connected_components(pairs, ws, "candidates"), "groups")

    held = groups.join(sets, "node")
    sizes = held.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCS)).alias("blocks"))
    bins = max(1, groups.count() // 256)
    placed = (held.join(sizes, "component")
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumn("grp", F.when(F.col("blocks") > 1, F.col("component"))
                          .otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(bins))))
              .select(F.col("first").alias("id"), "set_a", "node", "copies", "grp", "block", "blocks"))
    members = (join_small(docs, ws.stage(placed, "placed"), "id")
               .select("text", "set_a", "node", "copies", "grp", "block", "blocks")
               .mapInArrow(_members(width),
                           "members binary, node long, copies long, grp long, block long, blocks long"))
    checked = ws.stage(
        members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
        .groupBy("grp", "i", "j").applyInPandas(_verify(num, den), "node long, root long, links long"),
        "checked")

    found = ws.stage(connected_components(
        checked.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")), ws, "links"), "found")
    named = found.join(sets.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("component_id"))
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    known = (sets.join(links, "node", "left").join(found.join(named, "component"), "node", "left")
             .select("set_a", "set_b", F.coalesce("component_id", "first").alias("component_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (base.select("id", "n", "set_a", "set_b")
            .join(known, ["set_a", "set_b"], "left")
            .select(F.nullif("id", no_id).alias(id_col), F.col("n").alias("n_shingles"),
                    F.nullif(F.coalesce("component_id", "id"), no_id).alias("component_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("n_links")))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: four-word sets, 85 % similarity."""
    return near_duplicates(read_table(spark, data_dir, "documents"), 4, 85)
