import pytest
from pyspark.sql import functions as F

from skyledger.llm.mixing import mix_sources, target_sizes, taken_words

SCHEMA = "doc_id long, text string, source string, size string, row string"


def test_targets_stop_at_the_cap_and_share_the_rest():
    assert target_sizes([100, 100, 100], [5, 2, 1], 3) == pytest.approx([187.5, 75, 37.5])
    assert target_sizes([10, 100, 100], [5, 2, 1], 3) == pytest.approx([30, 120, 60])
    assert target_sizes([0, 0], [5, 2], 3) == [0, 0]
    assert target_sizes([], [], 3) == []


def mixed(docs):
    return {(r.id, r["size"]): r for r in taken_words(*mix_sources(docs)).collect()}


def test_sources_reach_their_targets(spark):
    """One source holds most rows; one has no name."""
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 90)), ["hot", "hot", "hot", "b", None][i % 5], "x", "y") for i in range(1500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixed(docs)
    sums = {}
    for i, text, source, *_ in rows:
        r = got[i, len(text.split())]
        assert r.taken <= 3 * r["size"]
        total = sums.setdefault(source, [0, r.target, r.source_size, 0])
        total[0] += r.taken
        total[3] += r["size"]
    assert all(abs(taken - target) <= 0.01 * target and size == own for taken, target, size, own in sums.values())
    assert mixed(docs.repartition(5)) .keys() == got.keys()
    assert {k: r.taken for k, r in mixed(docs.repartition(5)).items()} == {k: r.taken for k, r in got.items()}


def test_small_sources_reach_their_targets_beside_a_large_one(spark):
    """Each slot of the mix holds more words than most of the small sources have."""
    large = spark.range(16).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', 1 << 20)").alias("text"),
                                   F.lit("a").alias("source"))
    small = [(100 + i, "w " * (1 + i % 40), f"b{i:03}") for i in range(120)]
    docs = large.union(spark.createDataFrame(small, "doc_id long, text string, source string"))
    weights = [1 << 24] + [(1 + i % 40) * (0.5, 1, 2.5)[i % 3] for i in range(120)]
    documents, schedule = mix_sources(docs, weights)
    rows = taken_words(documents, schedule).where("id >= 100").collect()
    assert len(rows) == 120 and all(abs(r.taken - r.target) < 1 for r in rows)
    assert schedule.agg(F.sum("length")).first()[0] == (16 << 20) + sum(1 + i % 40 for i in range(120))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, "", ""), (2, " \n", "a", "", ""), (3, "x " * 50_000, "a", "", "")], SCHEMA)
    assert {i: r.taken > 0 for (i, _), r in mixed(docs).items()} == {1: False, 2: False, 3: True}
    assert mixed(spark.createDataFrame([], SCHEMA)) == {}
