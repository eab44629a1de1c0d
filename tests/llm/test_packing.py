import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_tokenizer()


def test_window_is_filled_as_closely_as_possible():
    rng = random.Random(0)
    for _ in range(200):
        counts = Counter(rng.choices(range(1, 30), k=rng.randrange(1, 7)))
        sums = {0}
        for size in counts.elements():
            sums |= {s + size for s in sums}
        room = rng.randrange(60)
        chosen = packing.fill_window(room, dict(counts))
        assert sum(s * n for s, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[s] for s, n in chosen.items())


@pytest.mark.parametrize("counts", [{700: 1000}, {5: 3}, {}, {s: s % 7 for s in range(1, 1024)}, {1023: 50, 2: 10}])
def test_plan_places_every_id_once(counts):
    used, filled = defaultdict(list), defaultdict(list)
    for rest, low, high, cut, size, place, copies, sequence, offset in packing.plan_windows(counts, 1024):
        for rank in range(low, high):
            nth = place + rank - low
            used[rest, rank].append((cut, size))
            filled[sequence + nth // copies].append((offset + nth % copies * size, size))
    assert set(used) == {(s, r) for s, n in counts.items() for r in range(n)}
    for pieces, whole in [(p, rest) for (rest, _), p in used.items()] + [(p, None) for p in filled.values()]:
        end = 0
        for start, size in sorted(pieces):
            assert start == end
            end += size
        assert end == whole or whole is None and end <= 1024
    assert sum(sum(s for _, s in p) < 1024 for p in filled.values()) <= 1


def test_packed_ids_equal_the_tokenizer_s(spark, tokenizer_file):
    texts = [None, "", " ", "a  b", "x \n \n y", "  lead", "tail  ", "it's\t\t 12 é  z", "<|endoftext|> a<|endoftext|>",
             "word " * 5000, "one two", "one two", " " * 300_000 + "x", "\n\n \x85 \u200b\x00 we'll"]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").selectExpr("n as doc_id", "text", "'x' ids", "1 n")
    parts = defaultdict(list)
    for r in packing.pack(docs, tokenizer_file, 64).collect():
        parts[r.doc_id].append((r.start, np.frombuffer(r.ids, np.uint32).tolist(), r.doc_tokens))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for i, text in enumerate(texts):
        ids = [x for _, part, _ in sorted(parts[i]) for x in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert {n for *_, n in parts[i]} == {len(ids)}


def test_no_documents(spark, tokenizer_file):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).collect() == []
