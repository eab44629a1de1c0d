"""Shared lines against a plain search. All texts are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.llm.line_dedup import _LINE, _repeated, keep_bitmaps, kept_lines, line_digests, with_bitmaps

SPACES = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def expected(rows, min_docs, keep_first=False, min_chars=1):
    """What stays of each distinct (id, text), by a plain search."""
    places = defaultdict(list)
    distinct = sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0))
    for doc in distinct:
        for k, line in enumerate((doc[1] or "").split("\n")):
            if len(key(line)) >= min_chars:
                places[key(line)].append((doc, k))
    gone = set()
    for found in places.values():
        if len({doc for doc, _ in found}) >= min_docs:
            gone |= set(found[keep_first:])
    return {doc: [line for k, line in enumerate((doc[1] or "").split("\n")) if (doc, k) not in gone] for doc in distinct}


def made_up(n=120):
    rng = random.Random(5)
    shared = ["Contact us", "  CONTACT us\t", "ÄRGER", "ärger", "Home", "", " \t", "All rights reserved", "x"]
    rows = [(k * 7 - 50, "\n".join(rng.choice(shared) if rng.random() < 0.5 else f"own line {rng.randrange(400)}"
                                   for _ in range(rng.randrange(0, 12)))) for k in range(n)]
    return rows + [rows[3], rows[3], (None, "Home\nsolo"), (1000, None), (1001, ""), (1002, "\n" * 40 + "Home\nHome\nend")]


@pytest.mark.parametrize("min_docs,keep_first,min_chars", [(10, False, 1), (2, True, 1), (1, True, 5)])
def test_kept_lines_equal_plain_search(spark, min_docs, keep_first, min_chars):
    rows = made_up()
    docs = spark.createDataFrame([(a, b, "extra") for a, b in rows], "doc_id long, text string, keep string").repartition(5)
    maps = keep_bitmaps(docs, min_docs, keep_first, min_chars)
    want = expected(rows, min_docs, keep_first, min_chars)
    got = with_bitmaps(docs.drop("keep"), maps).collect()
    assert len(got) == len(rows)
    for r in got:
        assert kept_lines(r.text or "", r.keep)[0] == want[(r.doc_id, r.text)]


def test_digests(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = expected(rows, 10)
    texts = dict(rows)
    got = line_digests(docs, keep_bitmaps(docs, 10, False)).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    for r in got:
        kept, lines = want[(r.doc_id, texts[r.doc_id])], (texts[r.doc_id] or "").split("\n")
        assert (r.n_lines, r.n_dropped) == (len(lines), len(lines) - len(kept))
        assert r.kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_digests(docs, keep_bitmaps(docs)).collect() == []


def test_line_over_many_tasks(spark):
    """One line in 500 documents, cut over ten tasks that each see part of it."""
    rows = [(1, k, 0, p) for k in range(500) for p in (2, 5)] + [(0, k, 0, 0) for k in range(3)]
    lines = spark.createDataFrame(rows, "hash long, doc long, version int, place int")
    found = (lines.repartitionByRange(10, "hash", "doc", "version").sortWithinPartitions(*_LINE)
             .mapInArrow(_repeated(120, False), "doc long, version int, place int, hash long, docs long")).collect()
    assert sum(r.docs for r in found if r.docs and r.hash == 1) == 500
    assert len({(r.doc, r.place) for r in found if r.docs is None and r.hash != 0}) == 1000
    assert {r.hash for r in found if r.docs is None} <= {None, 0, 1}
    assert spark.createDataFrame(found).where(F.col("docs").isNotNull()).count() <= 20
