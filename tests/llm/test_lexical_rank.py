"""Ranked search against a plain loop over all documents. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from skyledger.llm.lexical_rank import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, k):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [sum(b.values()) for _, b in bags]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(t for _, b in bags for t in b)
    out = []
    for item_id, text in items:
        scored = []
        for (doc_id, bag), size in zip(bags, sizes):
            score = 0
            for t in terms(text):
                if t in bag:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                    m = 100 - 25 + (25 * size * n) // total
                    score += w * ((1_000_000_000 * bag[t]) // (1000 * bag[t] + 12 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return out


def made_up():
    rng = random.Random(3)
    words = ["Rain", "rain", "snow", "wind", "Ärger", "ärger", "the", "x9", "é", "名前", "storm-front", "a_b"] + [f"w{k}" for k in range(30)]
    docs = [(k * 3 % 401, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 15)))) for k in range(300)]
    docs += [(1000 - k, "rain and snow") for k in range(50)] + [docs[5], docs[5], (None, "rain snow"), (2000, None), (2001, " .,-")]
    items = [(k, " ".join(rng.choice(words) for _ in range(8))) for k in range(12)]
    return docs, items + [(50, "rain rain RAIN snow"), (51, None), (52, ""), (53, "nothingknown"), (-4, "the")]


@pytest.mark.parametrize("query_bytes", [1 << 22, 150])
def test_equals_plain_loop(spark, query_bytes):
    docs, items = made_up()
    d = spark.createDataFrame([(a, b, 1) for a, b in docs], "doc_id long, text string, terms int").repartition(5)
    i = spark.createDataFrame(items + [items[0]], "item_id long, text string")
    got = rank_documents(d, i, 7, query_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected(docs, items, 7)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "rain")], "item_id long, text string")
    assert rank_documents(none, items).collect() == []
    assert rank_documents(none.union(spark.createDataFrame([(1, "rain")])), items.limit(0)).collect() == []
