"""Removal of lines that many documents share, such as menus, notices and licences.

Every line becomes a small row of hash, document and position. The rows are
range-partitioned and sorted, so one pass meets all occurrences of a line one after
the other and says which go. What comes back is one compressed bitmap for each
document that loses lines, not its text.

Ranges are cut by hash and document. A line that fills more than one range is cut
too: each task then reports how many documents it saw of its first and last line,
and these few reports are added up afterwards.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.words import SPACE, running_hashes, span_hashes, text_chunks
from skyledger.llm.workspace import Workspace, small_batches
from skyledger.sources.tables import read_table

#: Largest total size of bitmaps, in bytes, that one broadcast may hold.
BROADCAST_BYTES = 32 << 20
_LINE = ["hash", "doc", "version", "place"]
#: Stands for a missing id while lines are compared.
_NO_ID = -2**63


def line_rows(texts: pa.Array, min_chars: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of texts: the rows, and of every line with a key its text within the
    group, its position there and the hash of its key."""
    for rows, data, offsets in text_chunks(texts):
        breaks = np.flatnonzero(data == 10)
        starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        ends = np.sort(np.concatenate([breaks, offsets[1:]]))
        lines = 1 + np.diff(np.searchsorted(breaks, offsets))
        owner = np.repeat(np.arange(len(lines)), lines)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(lines) - lines, lines)
        solid = np.flatnonzero(~SPACE[data])
        first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
        full = np.flatnonzero(last > first)
        a, b = solid[first[full]], solid[last[full] - 1] + 1
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        long = letters[b] - letters[a] >= min_chars
        full, a, b = full[long], a[long], b[long]
        yield rows, owner[full], place[full], span_hashes(*running_hashes(data), a, b)


def _lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, owner, place, hashes in line_rows(batch.column(2), min_chars):
                own = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch.column(0)[rows].take(own),
                     batch.column(1)[rows].take(own), pa.array(place.astype(np.int32))], _LINE)
    return run


class _Open(NamedTuple):
    """The line that a task is reading: its hash, whether it is the task's first, how
    many documents it was seen in, its first and latest row and the rows to drop if
    documents are enough."""

    line: int
    opening: bool
    docs: int
    first: np.ndarray
    last: np.ndarray
    held: np.ndarray


def _repeated(min_docs: int, keep_first: bool):
    """Lines to drop, from rows sorted by ``_LINE``.

    Rows of the result without ``hash`` are decided. Those with one belong to the first
    or last line of a task, which others may hold too: they go if all tasks together saw
    enough documents. A row with ``docs`` reports how many this task saw, and names the
    first occurrence it met.
    """
    def batch_of(rows: np.ndarray, line: int | None = None, docs: int | None = None) -> pa.RecordBatch:
        doc, version, place = rows
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, mask=doc == _NO_ID), pa.array(version.astype(np.int32)), pa.array(place.astype(np.int32)),
             pa.array([line] * len(doc), pa.int64()), pa.array([docs] * len(doc), pa.int64())],
            ["doc", "version", "place", "hash", "docs"])

    def close(it: _Open, at_end: bool) -> Iterator[pa.RecordBatch]:
        if it.opening or at_end:
            yield batch_of(it.held, it.line)
            yield batch_of(it.first, it.line, it.docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        it = None
        for batch in batches:
            if not len(batch):
                continue
            hashes = batch.column(0).to_numpy()
            rows = np.stack([batch.column(1).fill_null(_NO_ID).to_numpy(), batch.column(2).to_numpy().astype(np.int64),
                             batch.column(3).to_numpy().astype(np.int64)])
            cuts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            ends = np.append(cuts[1:], len(hashes))
            new = np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]
            new[cuts] = True
            docs = np.add.reduceat(new.astype(np.int64), cuts)
            droppable = np.ones(len(hashes), bool)
            if keep_first:
                droppable = (rows != rows[:, np.repeat(cuts, ends - cuts)]).any(axis=0)
            # Lines that begin and end within the batch are decided at once.
            inside = docs >= min_docs
            inside[[0, -1]] = False
            yield batch_of(rows[:, np.repeat(inside, ends - cuts) & droppable])
            for k in sorted({0, len(cuts) - 1}):
                part, more = rows[:, cuts[k]:ends[k]], int(docs[k])
                if it is None or it.line != hashes[cuts[k]]:
                    if it:
                        yield from close(it, at_end=False)
                    it = _Open(int(hashes[cuts[k]]), it is None, 0, part[:, :1], part[:, :0], part[:, :0])
                elif (part[:2, 0] == it.last[:2, 0]).all():
                    more -= 1
                if keep_first:
                    part = part[:, (part != it.first).any(axis=0)]
                it = it._replace(docs=it.docs + more, last=rows[:, ends[k] - 1:ends[k]],
                                 held=np.concatenate([it.held, part], axis=1))
                if it.docs >= min_docs:
                    yield batch_of(it.held)
                    it = it._replace(held=part[:, :0])
        if it:
            yield from close(it, at_end=True)
    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for places in batch.column(2):
            places = np.asarray(places.values)
            bits = np.ones(8 * (int(places.max()) // 8 + 1), np.uint8)
            bits[places] = 0
            maps.append(zlib.compress(np.packbits(bits).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(maps, pa.binary())],
                                         ["doc", "version", "keep"])


def keep_bitmaps(docs: DataFrame, min_docs: int = 2, keep_first: bool = True, min_chars: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``doc``, ``version``, ``keep`` for every document that loses lines.

    Lines end at a line feed. A line's key is the line without ASCII white space at both
    ends, A-Z lower-cased; keys of fewer than ``min_chars`` code points are never
    dropped. A key found in at least ``min_docs`` documents loses all its lines, or all
    but its first occurrence, by id and position, with ``keep_first``. With ``min_docs``
    1 that also removes what repeats within one document.

    ``keep`` holds zlib-compressed bits, one for each line, 1 where it stays; lines past
    its end stay too. Rows are told apart by id and ``version``, a hash of the text:
    rows that repeat both count as one document. Ids must be integers or null. Null
    texts and empty tables have no lines to drop. Keys are compared by 64-bit hashes.
    """
    small_batches(docs.sparkSession)
    ws = Workspace(docs.sparkSession, "lines")
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.hash(text_col).alias("version"),
                       F.col(text_col).alias("text"))
    lines = ws.stage(rows.mapInArrow(_lines(min_chars), "hash long, doc long, version int, place int"), "lines")
    found = ws.stage(lines.repartitionByRange("hash", "doc", "version").sortWithinPartitions(*_LINE)
                     .mapInArrow(_repeated(min_docs, keep_first),
                                 "doc long, version int, place int, hash long, docs long"), "found")
    ws.drop("lines")
    # At most two lines of each task are reported.
    occurrence = F.struct(F.col("doc").isNotNull(), "doc", "version", "place")
    shared = (found.where("docs is not null").groupBy("hash")
              .agg(F.sum("docs").alias("all_docs"), F.min(occurrence).alias("first"))
              .where(F.col("all_docs") >= min_docs))
    open_lines = found.where("hash is not null").join(F.broadcast(shared), "hash").where(
        F.col("docs").isNull() | (F.lit(keep_first) & (occurrence != F.col("first"))))
    gone = found.where("hash is null").select("doc", "version", "place").union(
        open_lines.select("doc", "version", "place"))
    return ws.stage(gone.groupBy("doc", "version").agg(F.collect_set("place").alias("places"))
                    .mapInArrow(_bitmaps, "doc long, version int, keep binary"), "bitmaps")


def kept_lines(text: str, keep: bytes | None) -> tuple[list[str], int]:
    """The lines that stay, and the number of all lines."""
    lines = text.split("\n")
    if keep is None:
        return lines, len(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
    gone = set(np.flatnonzero(bits == 0).tolist())
    return [line for k, line in enumerate(lines) if k not in gone], len(lines)


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``keep``; null where all lines stay."""
    size = bitmaps.agg(F.sum(F.length("keep") + 16)).first()[0] or 0
    bitmaps = F.broadcast(bitmaps) if size <= BROADCAST_BYTES else bitmaps
    same = F.col(id_col).cast("long").eqNullSafe(F.col("_b.doc")) & (F.hash(text_col) == F.col("_b.version"))
    return docs.alias("_d").join(bitmaps.alias("_b"), same, "left").select("_d.*", "_b.keep")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, dropped, digest = [], [], []
        for text, keep in zip(batch.column(1), batch.column(2)):
            lines, n = kept_lines(text.as_py() or "", keep.as_py())
            total.append(n)
            dropped.append(n - len(lines))
            digest.append(hashlib.sha256("\n".join(lines).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digest, pa.string())],
            ["doc_id", "n_lines", "n_dropped", "kept_sha256"])


def line_digests(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Per document its number of lines, how many go, and the digest of what stays."""
    return with_bitmaps(docs.select("doc_id", "text"), bitmaps).mapInArrow(
        _digests, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without the lines that at least ten of them share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_digests(docs, keep_bitmaps(docs, min_docs=10, keep_first=False))
