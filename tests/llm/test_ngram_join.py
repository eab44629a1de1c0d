import random

from skyledger.llm.ngram_join import near_duplicates
from skyledger.llm.workspace import Workspace

SCHEMA = "doc_id long, text string, id string, keys string"


def words_of(text):
    out, word = [], ""
    for c in text:
        if c in " \t\n\x0b\x0c\r":
            if word:
                out.append(word)
            word = ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    return out + [word] if word else out


def brute_force(rows, width, num, den):
    """Every pair of rows compared, then links followed from each."""
    sets = []
    for _, text, *_ in rows:
        w = words_of(text or "")
        sets.append({tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    links = [{j for j, other in enumerate(sets) if i != j and own and other
              and den * len(own & other) >= num * len(own | other)} for i, own in enumerate(sets)]
    out = []
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        out.append((row[0], len(sets[i]), min(ids, default=None), len(links[i])))
    return out


def made_up_rows(seed, n):
    """Random texts of 1 to 300 words with copies that differ in a few words."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for i in range(n):
        if i and rng.random() < 0.7:
            words = list(rng.choice(rows)[1].split())
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = rng.choices(vocabulary, k=rng.choice([1, 3, 4, 7, 9, 15, 40, 120, 300]))
        rows.append((1000 - i, " ".join(words), "x", None))
    return rows


def check(spark, rows, width, num, den):
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width, num, den).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, brute_force(rows, width, num, den)))


def test_repeated_rows_and_ids(spark):
    """Copies of whole rows, one id with several texts, and missing ids."""
    rows = made_up_rows(4, 80)
    rows += rows[:10] + rows[:5] + [(rows[k][0], rows[k + 20][1], "", "") for k in range(10)]
    rows += [(None, rows[k][1] + " end", "", "") for k in range(0, 40, 4)] + [(None, "alone with no id", "", "")] * 2
    check(spark, rows, 4, 85, 100)


def test_links_equal_brute_force(spark):
    check(spark, made_up_rows(1, 400), 4, 85, 100)


def test_other_width_and_threshold(spark):
    check(spark, made_up_rows(2, 300), 5, 80, 100)


def test_odd_texts(spark):
    long_text = " ".join(f"v{k}" for k in range(30_000))
    rows = [(1, None, "", ""), (2, "", "", ""), (3, " \t\n", "", ""), (4, "One", "", ""),
            (5, "oNE\n", "", ""), (6, "É a", "", ""), (7, "é a", "", ""), (8, long_text, "", ""),
            (9, long_text + " end", "", ""), (10, "a b c", "", ""), (11, "A b\x0bc", "", "")]
    check(spark, rows, 4, 85, 100)


def test_large_group_is_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr("skyledger.llm.ngram_join.BLOCK_DOCS", 20)
    check(spark, made_up_rows(3, 150), 4, 85, 100)


def test_passages_in_common_make_no_candidates(spark, monkeypatch):
    """Texts that share 40 % of their words with the next one are not compared at all:
    a chain of them would make one group whose comparison grows with its square."""
    compared, stage = [], Workspace.stage

    def counted(self, df, name):
        written = stage(self, df, name)
        if name == "placed":
            compared.append(written.count())
        return written

    monkeypatch.setattr(Workspace, "stage", counted)
    rows = [(k, " ".join(f"w{j}" for j in range(180 * k, 180 * k + 300)), "", "") for k in range(100)]
    check(spark, rows, 5, 80, 100)
    assert compared == [0]


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
