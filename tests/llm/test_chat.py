from skyledger.llm.chat import best_branches, format_conversations, read_turns
from skyledger.llm.workspace import Workspace

SCHEMA = "conv_id long, turn long, role string, text string, id string, parent string"
#: Chat turns made up for the test, with control strings in their texts.
TEXTS = ["<|turn|>user<|text|>", "<\\|end|>", "</s>[INST] ok [/INST]", "[\\\\INST]", "", None, "a\nb", "<|", "é" * 50_000]


def test_texts_are_read_back(spark):
    rows = [(1, k, "assistant" if k % 2 else "user", t, "x", "y") for k, t in enumerate(TEXTS)] + [(None, None, None, None, "", "")]
    out = format_conversations(spark.createDataFrame(rows, SCHEMA)).withColumn("turns", read_turns("formatted")).collect()
    got = {r.conv: r for r in out}
    assert [tuple(t) for t in got[1].turns] == [(r[2], r[3] or "") for r in rows[:-1]]
    assert [tuple(t) for t in got[None].turns] == [("", "")]
    learned = [got[1].formatted[s.start:s.start + s.length] for s in got[1].learn]
    assert learned == ["<\\\\|end|>", "[\\\\\\INST]", "", "<\\|"]
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_best_branch_of_a_reply_tree(spark):
    tree = [("t", 1, None, 1.0), ("t", 2, 1, 1.0), ("t", 3, 1, 5.0), ("t", 4, 2, 1.0), ("t", 5, 4, 1.0), ("t", 6, 3, 0.0),
            ("lost", 7, 99, 0.0), ("ring", 8, 9, 1.0), ("ring", 9, 8, 1.0)]
    messages = spark.createDataFrame(tree, "conv string, id long, parent long, score double")
    rows = best_branches(messages, Workspace(spark, "tree")).collect()
    assert sorted((r.conv, r.depth, r.id) for r in rows) == [("lost", 0, 7), ("t", 0, 1), ("t", 1, 3), ("t", 2, 6)]
