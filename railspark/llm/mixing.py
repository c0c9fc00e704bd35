"""Mix sources to target weights with a limit on repetition.

Targets come from capped water-filling: every source gets words in proportion
to its weight, a source whose share is above its limit is clamped there, and
the excess is shared again by weight until no source is above its limit.
Within a source all documents are taken a whole number of times; the rest of
the target is filled by documents in a seeded random order, the last of them
in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.llm.common import WORD, numbered
from railspark.operators.joins import fits_broadcast
from railspark.workspace import cut_lineage

WEIGHTS = 5, 2, 1

#: Parts of the random order that are summed before single documents are looked at.
BINS = 4096


def with_size(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size`` (words of the text, null has 0) and ``place`` (the seeded random order)."""
    return docs.withColumns(
        {
            "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
            "place": F.xxhash64(F.lit(seed), "doc_id", "text"),
        }
    )


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source_size, weight): shares of ``total`` by weight, clamped.

    The level is the words per unit of weight.  A source is clamped when its
    limit is below the level times its weight; each round shares what the
    clamped sources leave, so the level only rises and then stands.
    """
    limit = F.col("source_size") * max_epochs
    level = -1.0
    while True:
        clamped = limit <= F.col("weight") * level
        left = sources.agg(
            F.sum(F.when(clamped, limit)).alias("clamped"), F.sum(F.when(~clamped, F.col("weight"))).alias("weight")
        ).first()
        if not left.weight:
            return sources.withColumn("target", limit.cast("double"))
        higher = (total - (left.clamped or 0.0)) / left.weight
        if higher <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))
        level = higher


def mixing_plan(
    sized: DataFrame, share: float = 1.5, max_epochs: float = 2.0, weights: tuple[float, ...] = WEIGHTS
) -> DataFrame:
    """One row per source: its size, target, whole repetitions, and where the last one ends.

    ``sized`` needs source, size and place.  Sources in code point order, null
    last, take ``weights`` in turn.  Documents placed before ``cut`` are taken
    once more than ``whole`` times, those at ``cut`` with ``cut_words`` more.
    """
    bins = cut_lineage(
        sized.groupBy("source", F.pmod("place", F.lit(BINS)).alias("bin")).agg(F.sum("size").alias("words"))
    )
    sizes = bins.groupBy("source").agg(F.sum("words").alias("source_size"))
    ranked = numbered(sizes, F.asc_nulls_last("source"))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighted = ranked.withColumn("weight", F.get(cycle, F.pmod("number", F.lit(len(weights))).cast("int")))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    filled = water_fill(cut_lineage(weighted), total * share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = filled.select("source", "source_size", "target", whole.alias("whole")).withColumn(
        "rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    )
    # The part in which the rest runs out, then the place within this part.
    order = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    before = bins.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
    same = F.col("p.source").eqNullSafe(F.col("b.source"))
    last = (
        plan.alias("p")
        .join(before.alias("b"), same & (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("p.source", "bin", "before", "rest")
    )
    order = Window.partitionBy("source").orderBy("place")
    tail = (
        sized.alias("p")
        .join(last.alias("b"), same & (F.pmod("place", F.lit(BINS)) == F.col("bin")))
        .groupBy("p.source", "bin", "place", "before", "rest")
        .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
        .withColumn("before", F.col("before") + F.sum("words").over(order) - F.col("words"))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("source", "bin", F.col("place").alias("cut"), F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("cut_words"))
    )
    joined = plan.alias("p").join(tail.alias("b"), same, "left")
    return joined.select("p.source", "source_size", "target", "whole", F.col("rest") > 0, "bin", "cut", "cut_words").toDF(
        "source", "source_size", "target", "whole", "partial", "cut_bin", "cut", "cut_words"
    )


def with_taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target, ``taken`` (words) and ``copies`` (whole documents, the last part rounded)."""
    plan = cut_lineage(plan.withColumnRenamed("source", "plan_source"))
    side = F.broadcast(plan) if fits_broadcast(plan) else plan
    own_bin = F.pmod("place", F.lit(BINS))
    earlier = (own_bin < F.col("cut_bin")) | (own_bin == F.col("cut_bin")) & (F.col("place") < F.col("cut"))
    more = (
        F.when(~F.col("partial"), 0)
        .when(F.col("cut").isNull() | earlier, F.col("size"))
        .when(F.col("place") == F.col("cut"), F.col("cut_words"))
        .otherwise(0)
    )
    joined = sized.join(side, F.col("source").eqNullSafe(F.col("plan_source")))
    half = (F.col("size") > 0) & (more * 2 >= F.col("size"))
    return joined.withColumns(
        {"taken": (F.col("whole") * F.col("size") + more).cast("long"), "copies": (F.col("whole") + half.cast("int")).cast("int")}
    ).drop("plan_source", "whole", "partial", "cut_bin", "cut", "cut_words")


def mix(docs: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as its source's target asks.

    Only source and text matter; null texts and texts without words have size
    0 and are left out of a source that is not taken whole.
    """
    known = docs.columns
    inner = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    sized = with_size(inner, seed)
    plan = mixing_plan(cut_lineage(sized.select("source", "size", "place")), **settings)
    taken = with_taken(sized, plan)
    return taken.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*(F.col("row")[c].alias(c) for c in known))


def mixed_words(docs: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    sized = cut_lineage(with_size(docs.select("doc_id", "source", "text"), seed).drop("text"))
    return with_taken(sized, mixing_plan(sized, **settings)).select("doc_id", "size", "source_size", "target", "taken")
