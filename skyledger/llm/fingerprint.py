"""SimHash document fingerprints and the search for all near ones.

Every word shingle votes with its hash on the signed bits of the fingerprint. Two
counters share one long, so a text's votes are plain sums that Spark aggregates
per partition before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.workspace import Workspace, join_small
from skyledger.sources.tables import read_table

#: Bits of a fingerprint; kept as two longs, ``hi`` and ``lo``.
BITS = 128
_LANES = 0x0000000100000001
#: Rows with consecutive ids that one task orders at a time, and most ranges cut by row count.
IDS_PER_SLICE, MOST_RANGES = 2048, 2048
#: Stands for a missing id.
NO_ID = -2**63


def shingle_list(text: Column, width: int = 2) -> Column:
    """The lower-cased words of a text joined with their successors; each shingle
    counts as often as it occurs. A text of fewer words is one shingle."""
    words = F.split(F.lower(text), r"[\x20\x09-\x0D]+")
    rest = F.greatest(F.size(words) - (width - 1), F.lit(1))
    parts = [F.slice(words, F.lit(k + 1), rest) for k in range(width)]
    return F.arrays_zip(*[p.alias(f"w{k}") for k, p in enumerate(parts)])


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text", width: int = 2) -> DataFrame:
    """``keys`` with the fingerprint ``hi``, ``lo`` of each row's text.

    ``keys`` identify the rows. A bit is set where more than half of the
    occurrences vote for it. Equal texts have equal fingerprints; a null text
    counts as an empty one, whose fingerprint is that of the empty word.
    """
    terms = texts.select(*keys, F.explode(
        shingle_list(F.coalesce(F.col(text_col), F.lit("")), width)).alias("_term"))
    hashed = terms.select(*keys, F.xxhash64("_term").alias("_h0"), F.xxhash64(F.lit(1), "_term").alias("_h1"))
    votes = [F.sum(F.shiftrightunsigned(f"_h{half}", bit).bitwiseAND(F.lit(_LANES))).alias(f"_v{half}_{bit}")
             for half in (0, 1) for bit in range(32)]
    counted = hashed.groupBy(*keys).agg(F.count("*").alias("_n"), *votes)

    def packed(half: int) -> Column:
        bits = []
        for bit in range(32):
            both = F.col(f"_v{half}_{bit}")
            for shift, votes_for in ((bit, both.bitwiseAND(F.lit(0xFFFFFFFF))),
                                     (bit + 32, F.shiftrightunsigned(both, 32))):
                bits.append(F.when(votes_for * 2 > F.col("_n"), F.shiftleft(F.lit(1).cast("long"), shift))
                            .otherwise(F.lit(0).cast("long")))
        return reduce(Column.bitwiseOR, bits)

    return counted.select(*keys, packed(0).alias("hi"), packed(1).alias("lo"))


def distance(first: str, second: str) -> Column:
    """Bits in which two fingerprints differ, given the prefixes of their columns."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"{first}{half}").bitwiseXOR(F.col(f"{second}{half}")))
                                   for half in ("hi", "lo")])


def likeness(other: str) -> Column:
    """Share of equal bits between ``hi``, ``lo`` and the fingerprint named ``other``."""
    return 1 - distance("", f"{other}_") / BITS


def as_hex(hi: Column, lo: Column) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in (hi, lo)]))


def near_fingerprints(prints: DataFrame, radius: int, id_col: str = "doc_id") -> DataFrame:
    """All pairs ``(a, b, distance)`` of distinct fingerprints within ``radius`` bits.

    ``prints`` has ``id_col``, ``hi`` and ``lo``. Equal fingerprints are one class,
    named by its smallest id. The bits are cut into ``radius + 1`` blocks; near
    fingerprints agree in at least one, so every block has a table permuted to
    begin with it, and a pair is reported by the first block in which it agrees.
    Larger radii make shorter blocks and more candidates.
    """
    classes = prints.groupBy("hi", "lo").agg(F.min(id_col).alias("id"))
    ends = [BITS * k // (radius + 1) for k in range(radius + 2)]

    def block(k: int, hi: Column, lo: Column) -> Column:
        bits = F.concat(*[F.lpad(F.bin(half), 64, "0") for half in (hi, lo)])
        return F.substring(bits, ends[k] + 1, ends[k + 1] - ends[k])

    blocks = F.array(*[block(k, F.col("hi"), F.col("lo")) for k in range(radius + 1)])
    tables = classes.withColumn("blocks", blocks).select("*", F.posexplode("blocks").alias("k", "prefix"))
    pairs = (tables.alias("a").join(tables.alias("b"), ["k", "prefix"])
             .where("a.id < b.id").where(distance("a.", "b.") <= radius)
             .where(F.expr("array_position(zip_with(a.blocks, b.blocks, (x, y) -> x = y), true) = k + 1")))
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), distance("a.", "b.").alias("distance"))


def sliced(docs: DataFrame) -> DataFrame:
    """Add ``slice``: ranges of ``doc_id`` in order, of about ``IDS_PER_SLICE`` rows each.
    Ranges of equal row count are cut first, and those of very large tables by width."""
    low, high, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    ranges = min(MOST_RANGES, n // IDS_PER_SLICE)
    if ranges < 2:
        return docs.withColumn("slice", F.lit(0).cast("long"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 20 * MOST_RANGES)).first()[0]
    edges = F.array(*[F.lit(c).cast("long") for c in [low, *cuts, high]])
    inner = F.array(*[F.lit(c).cast("long") for c in cuts])
    within = -(-n // (IDS_PER_SLICE * ranges)) if ranges == MOST_RANGES else 1
    docs = docs.withColumn("_range", F.size(F.filter(inner, lambda c: c < F.col("doc_id"))))
    if within == 1:
        return docs.withColumn("slice", F.col("_range").cast("long")).drop("_range")
    start, end = (F.get(edges, F.col("_range") + k).cast("double") for k in (0, 1))
    part = F.floor((F.col("doc_id") - start) / (end - start + 1) * within)
    return docs.withColumn("slice", F.col("_range") * F.lit(within).cast("long") + part).drop("_range")


def with_next(docs: DataFrame, ws: Workspace) -> DataFrame:
    """Every row beside the one with the next larger id, the last beside the first.

    Columns ``slice`` and ``place`` name a row, ``next_slice`` and ``next_place`` the
    following one, whose text is ``next_text``; ``doc_id`` and ``text`` are the row's own.
    Null texts become empty, and a null id comes before all others. Rows that repeat an
    id follow one another by a hash of their texts.

    Slices are ordered on their own; the last row of one takes the first of the next.
    """
    docs = sliced(docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")))
    firsts = docs.groupBy("slice").agg(F.min("doc_id").alias("doc_id"))
    heads = (join_small(docs, ws.stage(firsts, "firsts"), ["slice", "doc_id"]).groupBy("slice")
             .agg(F.min_by("text", F.xxhash64("text")).alias("text")))
    order = Window.orderBy("slice")
    heads = ws.stage(heads, "heads")
    first = F.first(F.struct("slice", "text")).over(order)
    follow = ws.stage(heads.select("slice", F.coalesce(F.lead(F.struct("slice", "text")).over(order), first).alias("head")), "follow")
    inside = Window.partitionBy("slice").orderBy("doc_id", F.xxhash64("text"))
    return (docs.withColumn("place", F.row_number().over(inside)).withColumn("_next", F.lead("text").over(inside))
            .join(follow, "slice")
            .select("slice", "place", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "text",
                    F.when(F.col("_next").isNull(), F.col("head.slice")).otherwise(F.col("slice")).alias("next_slice"),
                    F.when(F.col("_next").isNull(), 1).otherwise(F.col("place") + 1).alias("next_place"),
                    F.coalesce("_next", "head.text").alias("next_text")))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents beside those of edited ones, whose second half is the
    beginning of the next document: how closely fingerprints follow an edit.

    One row per row of ``docs`` (``doc_id``, ``text``), whatever repeats; see
    ``with_next`` for nulls and the order. An empty table gives no rows.
    """
    ws = Workspace(docs.sparkSession, "fingerprints")
    edited = with_next(docs, ws).select(
        "slice", "place", "doc_id", "next_slice", "next_place", F.length("text").cast("long").alias("n_chars"), "text",
        F.expr("concat(left(text, length(text) - length(text) div 2), left(next_text, length(text) div 2))")
        .alias("edited"))
    keys = ["slice", "place", "doc_id", "next_slice", "next_place", "n_chars", "edited_sha256", "version"]
    versions = edited.select(
        *keys[:6], F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("version", "text"))
    both = ws.stage(fingerprints(versions, keys), "prints")
    old, row = both.where("version = 0"), ["slice", "place"]
    new = both.where("version = 1").select(*row, F.col("hi").alias("new_hi"), F.col("lo").alias("new_lo"))
    following = old.select(*[F.col(c).alias(f"next_{c}") for c in (*row, "hi", "lo")])
    return (old.join(new, row).join(following, ["next_slice", "next_place"])
            .select("doc_id", "n_chars", "edited_sha256",
                    as_hex(F.col("hi"), F.col("lo")).alias("fingerprint"),
                    as_hex(F.col("new_hi"), F.col("new_lo")).alias("edited_fingerprint"),
                    likeness("new").alias("near_edited"), likeness("next").alias("near_next")))


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely fingerprints follow an edit of each of the ``documents``."""
    return edit_likeness(read_table(spark, data_dir, "documents"))
