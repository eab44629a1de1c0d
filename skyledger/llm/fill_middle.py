"""Fill-in-the-middle training texts: a document's middle moved to its end.

Texts are cut into prefix, middle and suffix, and these into pieces of bounded size,
each with its place in the new text. One shuffle brings a document's pieces together in
the order of the new text; they stream through, so no task builds a whole text. Sorting
the same partition again by place in the old text restores it without another shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.workspace import small_batches
from skyledger.sources.tables import read_table

#: Marks that begin the prefix, the suffix and the middle, by order in the old text.
PREFIX, MIDDLE, SUFFIX = "<P>", "<M>", "<S>"
_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Order of the parts in each form of the new text.
FORMS = {"plain": (), "psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Most code points in a piece.
PIECE = 1 << 16
#: Place of the row that closes a document, after all its pieces.
_END = 2**62

_PIECES = "row long, doc_id long, place long, piece string, form string, n long, prefix_chars long, middle_chars long"
_FACTS = ["row", "doc_id", "n", "form", "prefix_chars", "middle_chars"]


class Cut(NamedTuple):
    """Form of the new text, and where the middle begins and ends in the old one."""

    form: str
    start: int
    end: int


def cut(doc_id: int | None, text: str, plain: int = 10, spm: int = 20, seed: int = 1) -> Cut:
    """How to transform a text: depends on its id and length alone. ``plain`` per cent
    of texts stay as they are, and all that are empty or hold a mark; ``spm`` per cent
    of the others begin with the suffix."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    h1, h2, h3, h4 = (int.from_bytes(digest[k:k + 4]) for k in range(0, 16, 4))
    if not text or h3 % 100 >= 100 - plain or any(mark in text for mark in _ORDER):
        return Cut("plain", 0, 0)
    ends = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    return Cut("spm" if h4 % 100 < spm else "psm", *ends)


def _pieces(plain: int, spm: int, seed: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                form, a, b = cut(doc_id, text, plain, spm, seed)
                bounds = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, len(text))}
                facts = (form, len(text), *((None, None) if form == "plain" else (a, b - a)))
                place = 0
                for mark in FORMS[form] or ("",):
                    start, end = bounds.get(mark, (0, len(text)))
                    for at in range(start, max(end, start + 1), size):
                        lead = mark if at == start else ""
                        rows.append((row, doc_id, place, lead + text[at:min(at + size, end)], *facts))
                        place += 1
            yield from _batch(rows, _PIECES)
    return run


def _batch(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], list(names))


def fill_middle(docs: DataFrame, plain: int = 10, spm: int = 20, seed: int = 1, size: int = PIECE,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The new texts in pieces of up to ``size`` code points of the old one.

    ``row`` tells documents apart, ``place`` orders the pieces of each; ``texts`` joins
    them. ``form`` is plain (unchanged), psm (prefix, suffix, middle) or spm; ``n`` is
    the number of code points of the old text, ``prefix_chars`` and ``middle_chars`` are
    null for plain ones. Ids must be integers or null. Null texts count as empty and
    stay as they are; repeated rows are documents of their own, transformed alike. Other
    columns are ignored.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(_pieces(plain, spm, seed, size), _PIECES)


def texts(pieces: DataFrame) -> DataFrame:
    """One row per document with its whole new text."""
    ordered = F.array_sort(F.collect_list(F.struct("place", "piece")))
    return pieces.groupBy(*_FACTS).agg(F.array_join(F.transform(ordered, lambda p: p["piece"]), "").alias("text"))


_READ = "row long, doc_id long, back long, piece string, form string, n long, prefix_chars long, middle_chars long, output_sha256 string"


def _read_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each new text, and its pieces without marks, placed as in the old text.
    Which part a piece belongs to is read from the marks, as ``form`` allows for any."""
    now, digest, part, facts = None, None, 0, ()

    def end() -> tuple:
        return (now, facts[0], _END, None, *facts[1:], digest.hexdigest())

    for batch in batches:
        rows = []
        for row, doc_id, place, piece, *more in zip(*(c.to_pylist() for c in batch.columns)):
            if row != now:
                if now is not None:
                    rows.append(end())
                now, digest, part, facts = row, hashlib.sha256(), 0, (doc_id, *more)
            digest.update(piece.encode())
            if more[0] != "plain" and piece[:3] in _ORDER:
                part, piece = _ORDER[piece[:3]], piece[3:]
            rows.append((row, None, (part << 40) + place, piece, None, None, None, None, None))
        yield from _batch(rows, _READ)
    if now is not None:
        yield from _batch([end()], _READ)


_DIGESTS = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, "
            "output_sha256 string, restored_sha256 string")


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = hashlib.sha256()
    for batch in batches:
        rows = []
        for _, doc_id, back, piece, form, n, prefix, middle, output in zip(*(c.to_pylist() for c in batch.columns)):
            if back < _END:
                digest.update(piece.encode())
            else:
                rows.append((doc_id, n, form, prefix, middle, output, digest.hexdigest()))
                digest = hashlib.sha256()
        yield from _batch(rows, _DIGESTS)


def digests(pieces: DataFrame) -> DataFrame:
    """Per document the digests of its new text and of the old one rebuilt from it."""
    return (pieces.repartition("row").sortWithinPartitions("row", "place").mapInArrow(_read_output, _READ)
            .sortWithinPartitions("row", "back").mapInArrow(_restore, _DIGESTS))


def run_fill_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` transformed, with proof that each can be restored."""
    return digests(fill_middle(read_table(spark, data_dir, "documents")))
