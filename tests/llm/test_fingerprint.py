import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm.fingerprint import edit_likeness, fingerprints, near_fingerprints


def test_near_texts_have_near_fingerprints(spark):
    rng = random.Random(0)
    base = [f"w{rng.randrange(999)}" for _ in range(300)]
    edited = [*base[:290], *["new"] * 10]
    other = [f"v{rng.randrange(999)}" for _ in range(300)]
    texts = [" ".join(base), " ".join(base), " ".join(edited), " ".join(other), None, "", "one", "x " * 100_000]
    rows = fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"]).collect()
    bits = {r.doc_id: (r.hi % 2**64) << 64 | r.lo % 2**64 for r in rows}
    differ = [(bits[0] ^ b).bit_count() for _, b in sorted(bits.items())]
    assert differ[1] == 0 and 0 < differ[2] < 30 < 40 < differ[3] and bits[4] == bits[5] and len(bits) == len(texts)


def test_all_pairs_within_the_radius(spark):
    rng, rows = random.Random(1), []
    for i in range(200):
        bits = rows[rng.randrange(i)][1] if i % 2 else rng.getrandbits(128)
        for _ in range(rng.randrange(6)):
            bits ^= 1 << rng.randrange(128)
        rows.append((i, bits))
    signed = [(i, (b >> 64) - (b >> 127 << 64), b % 2**64 - (b >> 63 & 1) * 2**64) for i, b in rows]
    got = near_fingerprints(spark.createDataFrame(signed, "doc_id long, hi long, lo long"), 5).collect()
    first = {}
    for i, b in rows:
        first.setdefault(b, i)
    expected = {(i, j, (a ^ b).bit_count()) for a, i in first.items() for b, j in first.items()
                if i < j and (a ^ b).bit_count() <= 5}
    assert expected and {tuple(r) for r in got} == expected and len(got) == len(expected)


def word_pairs(text):
    """How often each pair of neighbouring words occurs."""
    words = re.split(r"[\x20\x09-\x0D]+", text.lower())
    return Counter(zip(words, words[1:])) if len(words) > 1 else Counter({(words[0], None): 1})


@pytest.mark.parametrize("slices", [(2048, 2048), (3, 2048), (2, 3)])
def test_likeness_to_edited_texts(spark, monkeypatch, slices):
    """One far-off id, repeated rows and ids, a missing id and empty texts."""
    monkeypatch.setattr("skyledger.llm.fingerprint.IDS_PER_SLICE", slices[0])
    monkeypatch.setattr("skyledger.llm.fingerprint.MOST_RANGES", slices[1])
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice("abcdefgh") * 3 for _ in range(rng.randrange(30)))) for i in [*range(5, 40), 10**15]]
    rows += [rows[4], rows[4], (30, "é another text"), (None, "no id"), (41, None), (42, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    key = {r.text: r.h for r in docs.select("text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("h")).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, key[r[1]]))
    want = []
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[:len(text) - half] + (following or "")[:half]
        want.append((str(i), len(text), hashlib.sha256(edited.encode()).hexdigest(), text, edited, following or ""))
    got = edit_likeness(docs).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in got) == sorted(w[:3] for w in want)
    alone = [t for w in want for t in w[3:]]
    prints = {t: f"{r.hi % 2**64:016x}{r.lo % 2**64:016x}" for t, r in zip(alone, sorted(
        fingerprints(spark.createDataFrame(list(enumerate(alone)), "k long, text string"), ["k"]).collect(), key=lambda r: r.k))}

    def likeness(a, b):
        return 1 - (int(prints[a], 16) ^ int(prints[b], 16)).bit_count() / 128

    assert sorted(map(str, map(tuple, got))) == sorted(str((
        None if i == "None" else int(i), n, sha, prints[text], prints[edited], likeness(text, edited), likeness(text, following)))
        for i, n, sha, text, edited, following in want)


def test_votes_are_counted_per_occurrence(spark):
    """A fingerprint computed by hand from the hashes of word pairs."""
    text = "One two one two three one two"
    pairs = word_pairs(text)
    hashes = spark.createDataFrame([(a, b) for a, b in pairs], "w0 string, w1 string").select(
        "w0", "w1", F.xxhash64(F.struct("w0", "w1")).alias("h")).collect()
    votes = [sum(pairs[r.w0, r.w1] for r in hashes if r.h >> bit & 1) for bit in range(64)]
    hi = sum(1 << bit for bit in range(64) if votes[bit] * 2 > sum(pairs.values()))
    row = fingerprints(spark.createDataFrame([(1, text)], "k long, text string"), ["k"]).first()
    assert row.hi % 2**64 == hi


def test_no_documents(spark):
    assert edit_likeness(spark.createDataFrame([], "doc_id long, text string")).collect() == []
