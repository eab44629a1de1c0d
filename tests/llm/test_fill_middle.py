"""Transformed texts against whole-string versions. All texts are made up for the tests."""

import hashlib

from skyledger.llm.fill_middle import cut, digests, fill_middle, texts


def expected(doc_id, text):
    text = text or ""
    form, a, b = cut(doc_id, text)
    p, m, s = text[:a], text[a:b], text[b:]
    return {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form], form


def rows():
    made = [(k, f"née {k} 😀\n" * (k % 40)) for k in range(200)]
    return made + [(7, made[7][1]), (7, "another text of the same id"), (None, "no id here"), (300, None), (301, ""),
                   (302, "holds <M> itself"), (303, "<"), (304, "wörter 😀 " * 30_000)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_cut_follows_the_hash():
    """Values worked out by hand from sha256('1:5') = the four first groups of eight digits."""
    digits = hashlib.sha256(b"1:5").hexdigest()
    h1, h2, h3, h4 = (int(digits[k:k + 8], 16) for k in (0, 8, 16, 24))
    form = "plain" if h3 % 100 >= 90 else "spm" if h4 % 100 < 20 else "psm"
    got = cut(5, "x" * 99)
    assert got.form == form
    if form != "plain":
        assert (got.start, got.end) == tuple(sorted((h1 % 100, h2 % 100)))
    assert {cut(k, "some text").form for k in range(100)} == {"plain", "psm", "spm"}


def test_texts_and_digests(spark):
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows()], "doc_id long, text string, piece string").repartition(3)
    pieces = fill_middle(docs, size=1000)
    assert sorted((str(r.doc_id), r.text) for r in texts(pieces).collect()) == sorted(
        (str(a), expected(a, b)[0]) for a, b in rows())
    got = sorted((str(r.doc_id), r.n, r.form, r.output_sha256, r.restored_sha256) for r in digests(pieces).collect())
    assert got == sorted((str(a), len(b or ""), expected(a, b)[1], sha(expected(a, b)[0]), sha(b or "")) for a, b in rows())
    for r in digests(pieces).collect():
        assert (r.prefix_chars is None) == (r.middle_chars is None) == (r.form == "plain")


def test_empty_table(spark):
    assert digests(fill_middle(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
