import numpy as np
import pandas as pd
import pyarrow as pa

from skyledger.llm import language, recurrent, toxicity

SCHEMA = "doc_id long, text string, lang string, lang_pred long"


def made_up_texts(seed, n):
    """Random words of two made-up languages with different letters."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        lang, letters = [("aa", list("abcde")), ("bb", list("cdefö"))][i % 2]
        rows.append((i, " ".join("".join(rng.choice(letters, 5)) for _ in range(rng.integers(2, 40))), lang, 0))
    return rows


def test_language_of_held_out_texts(spark):
    docs = spark.createDataFrame(made_up_texts(0, 400), SCHEMA)
    model = language.train(docs.where(~language.held_out()))
    rows = language.add_language(docs.where(language.held_out()), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert all(0 <= r.lang_score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    model = language.train(spark.createDataFrame(made_up_texts(1, 40), SCHEMA))
    odd = [(1, None, None, 1), (2, "", None, 1), (3, "12 %& 3", None, 1), (4, "abab " * 50_000, None, 1), (4, "é", None, 1)]
    rows = language.add_language(spark.createDataFrame(odd, SCHEMA), model).collect()
    assert [r.lang_pred for r in rows[:4]] == ["und", "und", "und", "aa"] and rows[4].lang_pred != "und"
    empty = spark.createDataFrame([], SCHEMA)
    assert language.add_language(empty, language.train(empty)).collect() == []


def test_network_gradients_equal_differences():
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(5, 4, 3)), np.array([0, 1, 1, 0])
    mask = np.ones((5, 4))
    mask[3:, 0] = 0
    w = recurrent.new_weights(3, 2, dtype=np.float64)

    def loss():
        p = recurrent.sigmoid(recurrent.forward(x, mask, w)[0])
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).sum()

    logits, memory = recurrent.forward(x, mask, w, keep=True)
    grad = recurrent.gradients(x, recurrent.sigmoid(logits) - y, w, memory)
    for name, values in w.items():
        for at in np.ndindex(values.shape):
            values[at] += 1e-5
            up = loss()
            values[at] -= 2e-5
            slope = (up - loss()) / 2e-5
            values[at] += 1e-5
            assert abs(slope - grad[name][at]) < 1e-6, (name, at)


def test_toxic_words_and_stems_are_found_anywhere():
    """The bad word and stem are made up for the test."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefgh"), 4)) for _ in range(300)]

    def texts(n):
        rows = []
        for i in range(n):
            text = list(rng.choice(words, rng.integers(5, 400)))
            if i % 4 == 0:
                text[rng.integers(len(text))] = "zzork" if i % 8 else "qquix" + rng.choice(words)
            rows.append((" ".join(text), int(i % 4 == 0)))
        return pd.DataFrame(rows, columns=["text", "toxic"])

    known, new = texts(600), texts(300)
    scores = toxicity.score_texts(pa.array(new.text), toxicity.train(known.text, known.toxic))
    assert np.mean((scores >= 0.5) == new.toxic) > 0.97


def test_windows_cover_every_word():
    first = np.array([0, 0, 3, 67, 167])
    starts, owner = toxicity.window_starts(first)
    for text in range(4):
        covered = {w for s, o in zip(starts, owner) if o == text
                   for w in range(s, min(s + toxicity.WINDOW, first[text + 1]))}
        assert covered == set(range(first[text], first[text + 1]))


def test_toxicity_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "a", 1), (2, " ", "a", 2), (3, "word " * 30_000, "a", 3)], SCHEMA)
    known = pd.DataFrame({"text": ["bad x", "good y"] * 20, "toxic": [1, 0] * 20})
    rows = toxicity.add_toxicity(docs, toxicity.train(known.text, known.toxic), score_col="lang_pred").collect()
    assert [r.lang_pred for r in rows[:2]] == [0, 0] and 0 <= rows[2].lang_pred <= 1
    one_class = toxicity.train(known.text, known.toxic * 0)
    assert [r.toxicity for r in toxicity.add_toxicity(docs, one_class).collect()] == [0, 0, 0]
