"""Each stage of the corpus pipeline on small tables. All texts are made up for the tests."""

import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, len(text or "")) for i, text, lang, source in rows], SCHEMA)


def made_up_words(seed, n, letters="abcdefgh"):
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list(letters), 5)) for _ in range(n)]


def test_documents_without_language_go(spark):
    a, b = made_up_words(0, 900, "abcde"), made_up_words(1, 900, "vwxyz")
    rows = [(k, " ".join((a if k % 2 else b)[k:k + 30]), None if k == 7 else "aa" if k % 2 else "bb", "s") for k in range(200)]
    odd = [(500, None, "aa", "s"), (501, "", None, "s"), (502, "12 34 --", "aa", "s")]
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, table(spark, rows + odd), "").collect()}
    assert got == {i: "aa" if i % 2 else "bb" for i, *_ in rows}


def test_toxic_documents_go(spark, tmp_path):
    words = made_up_words(2, 300)
    rows = [(k, " ".join(words[k % 250:k % 250 + 40] + ["zzork"] * (k % 4 == 0)), "aa", "s") for k in range(600)]
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    rows += [(1000, None, None, None), (1001, "", "aa", "s")]
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, table(spark, rows), str(tmp_path)).collect()}
    assert kept == {i for i, *_ in rows if i % 4 or i >= 600}


def test_one_of_each_group_stays(spark):
    words = made_up_words(3, 400)
    texts = [" ".join(words[k * 40:k * 40 + 40]) for k in range(8)]
    rows = [(k * 10 + j, texts[k] + " end" * (j > 0), "aa", "s") for k in range(8) for j in range(5)]
    rows += [(100, None, "aa", "s"), (101, None, "aa", "s"), (0, texts[0], "aa", "s")]
    kept = sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), "").collect())
    assert kept == [0, 10, 20, 30, 40, 50, 60, 70, 100, 101]


def test_sources_reach_their_weights(spark):
    rows = [(k, "w " * 50, "aa", "a" if k < 600 else "b") for k in range(1200)] + [(2000, "", "aa", "a")]
    got = Counter(r.source for r in corpus_pipeline.mix(spark, table(spark, rows), "").collect() if r.text)
    assert abs(got["a"] - 1200 * 5 / 7) < 30 and abs(got["b"] - 1200 * 2 / 7) < 30


def test_packed_sequences_hold_every_token(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(k, " ".join(made_up_words(k, 1 + k * 37 % 700)), "aa", "s") for k in range(60)] + [(99, None, None, None)]
    pieces = corpus_pipeline.pack(spark, table(spark, rows), "").collect()
    ends = Counter()
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends[r.doc_id]
        ends[r.doc_id] += len(r.ids) // 4
    assert ends == {r.doc_id: r.doc_tokens for r in pieces} and len(ends) == 61
