"""Format reply trees as conversations, with the spans a model learns from.

Messages point to the message they answer. Repeated self-joins double the distance
that every message looks back, so a tree of any depth takes few rounds; they add up
the scores on each branch, and from the end of the best one lead back over its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.workspace import Workspace
from skyledger.sources.tables import read_table

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this and of common other templates, with the backslashes that
#: escaping puts behind their first character.
_CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings by one more backslash; ``unescape`` takes it out."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def best_branches(messages: DataFrame, ws: Workspace) -> DataFrame:
    """Messages on each conversation's best path from a root to a leaf.

    ``messages`` has ``conv``, ``id``, ``parent`` (null at a root) and ``score``.
    Returns ``conv``, ``id`` and ``depth``, 0 at the root. The best branch has the
    highest sum of scores, then the most messages, then the smallest leaf. A message
    that answers a missing one is a root; messages that answer each other in a circle
    have no root and are left out.
    """
    ids = messages.select(F.col("conv").alias("c"), F.col("id").alias("p"))
    known = messages.join(ids, F.col("conv").eqNullSafe(F.col("c")) & (F.col("parent") == F.col("p")), "left")
    links = ws.stage(known.select("conv", "id", F.col("p").alias("back"), F.col("score").cast("double").alias("total"),
                                  F.lit(1).cast("long").alias("steps")), "jump-0")
    rooted, climbing, jumps = links.where("back is null"), links.where("back is not null"), []
    rounds = messages.count().bit_length() + 1
    # Only messages that have not reached their root look further back.
    while len(jumps) <= rounds and climbing.limit(1).count():
        jumps.append(climbing)
        a, b = climbing.alias("a"), rooted.union(climbing).alias("b")
        further = ws.stage(
            a.join(b, F.col("a.conv").eqNullSafe(F.col("b.conv")) & (F.col("a.back") == F.col("b.id")))
            .select("a.conv", "a.id", "b.back", (F.col("a.total") + F.col("b.total")).alias("total"),
                    (F.col("a.steps") + F.col("b.steps")).alias("steps")), f"jump-{len(jumps)}")
        rooted, climbing = rooted.union(further.where("back is null")), further.where("back is not null")
    answered = links.where("back is not null").select("conv", F.col("back").alias("id")).distinct()
    leaves = rooted.alias("r").join(
        answered.alias("p"), F.col("r.conv").eqNullSafe(F.col("p.conv")) & (F.col("r.id") == F.col("p.id")), "left_anti")
    path = leaves.groupBy("conv").agg(F.max_by("id", F.struct("total", "steps", -F.col("id"))).alias("id"))
    for k, jump in enumerate(reversed(jumps)):
        back = path.alias("p").join(jump.alias("j"), F.col("p.conv").eqNullSafe(F.col("j.conv")) & (
            F.col("p.id") == F.col("j.id"))).where("j.back is not null").select("p.conv", F.col("j.back").alias("id"))
        path = ws.stage(path.union(back), f"path-{k}")
    return (path.alias("p").join(rooted.alias("r"), F.col("p.conv").eqNullSafe(F.col("r.conv")) & (
        F.col("p.id") == F.col("r.id"))).select("r.conv", "r.id", (F.col("r.steps") - 1).alias("depth")))


def format_turns(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv``: ``formatted`` and the character spans ``learn``.

    ``turns`` has ``conv``, ``depth``, ``role`` and ``text``; nulls count as empty.
    ``learn`` lists (start, length) of every text of the role ``learn_from``.
    """
    role, body = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    parts = turns.select("conv", F.struct("depth", (F.coalesce("role", F.lit("")) == learn_from).alias("learn"),
                                          F.concat(F.lit(TURN), role, F.lit(BODY)).alias("head"), body.alias("body"))
                         .alias("part"))
    joined = parts.groupBy("conv").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return joined.select(
        "conv", F.expr(f"array_join(transform(parts, p -> concat(p.head, p.body, '{END}')), '')").alias("formatted"),
        F.expr(f"""filter(aggregate(parts,
            named_struct('at', 0L, 'spans', cast(array() as array<struct<start:bigint,length:bigint,learn:boolean>>)),
            (a, p) -> named_struct(
                'at', a.at + length(p.head) + length(p.body) + {len(END)},
                'spans', concat(a.spans, array(named_struct('start', a.at + length(p.head),
                    'length', cast(length(p.body) as bigint), 'learn', p.learn)))),
            a -> a.spans), s -> s.learn)""").alias("learn"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    parts = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), lambda p: F.struct(
        unescape(F.substring_index(p, BODY, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, BODY, -1), END, 1)).alias("text")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) whose rows
    answer each other by turn; rows without a turn come first, and repeated rows are
    turns of their own. Returns ``conv``, ``formatted`` and ``learn``."""
    ws = Workspace(rows.sparkSession, "chat")
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    chain = ws.stage(rows.select(F.col("conv_id").alias("conv"), "turn", "role", "text")
                     .withColumn("id", F.row_number().over(order).cast("long"))
                     .withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1))
                     .withColumn("score", F.lit(1.0)), "messages")
    path = best_branches(chain.select("conv", "id", "parent", "score"), ws)
    turns = chain.alias("m").join(path.alias("p"), F.col("m.conv").eqNullSafe(F.col("p.conv")) & (
        F.col("m.id") == F.col("p.id"))).select("m.conv", "depth", "role", "text")
    return format_turns(turns)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and checksums."""
    turns = read_turns(F.col("formatted"))
    learned = F.array_join(F.transform("learn", lambda s: unescape(
        F.substring("formatted", (s.start + 1).cast("int"), s.length.cast("int")))), "")
    return formatted.withColumn("turns", turns).withColumn("learned", learned).select(
        F.col("conv").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')").cast("binary"), 256)
        .alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
