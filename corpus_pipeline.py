"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it keeps,
with the same columns; the last one returns packed sequences. Stages are written as
Parquet below the shared checkpoint folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import language, mixing, ngram_join, packing, toxicity
from skyledger.llm.workspace import Workspace, join_small
from skyledger.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without text or without a letter. The
    predicted language replaces a missing one."""
    model = language.train(docs.where(~language.held_out()))
    found = language.add_language(docs, model, pred_col="_pred", score_col="_score")
    return (found.where(F.col("_pred") != language.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "_pred")).select(docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the network, trained on the table ``labels``, finds toxic."""
    model = toxicity.fit_model(toxicity.labelled_sample(docs, read_table(spark, sf_dir, "labels")))
    scored = toxicity.add_toxicity(docs, model, score_col="_toxicity")
    return scored.where("_toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates: 80 %
    of the five-word runs in common. Of rows that repeat an id, one stays."""
    ws = Workspace(spark, "keep-one")
    groups = ws.stage(ngram_join.near_duplicates(docs), "groups")
    extra = ws.stage(groups.where("component_id <> doc_id").select("doc_id").distinct(), "extra")
    repeated = ws.stage(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    kept = join_small(docs, extra, "doc_id", "left_anti")
    return (join_small(kept, repeated, "doc_id", "left_anti")
            .union(join_small(kept, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
            .select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document occurs as often as the mix takes its words; a fraction is rounded up
    or down by a hash of the id, so that sums hold. Documents without words stay.
    """
    taken = mixing.taken_words(*mixing.mix_sources(docs))
    share = F.col("taken") / F.col("size") + F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    copies = Workspace(spark, "copies").stage(taken.groupBy(F.col("id").alias("doc_id")).agg(
        F.max(F.when(F.col("size") > 0, F.floor(share)).otherwise(1)).cast("int").alias("_copies")), "copies")
    return (join_small(docs, copies, "doc_id").where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 ids."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language_id", identify_language),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the table ``documents``."""
    ws, docs = Workspace(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = ws.stage(stage(spark, docs, sf_dir), name)
    return docs
