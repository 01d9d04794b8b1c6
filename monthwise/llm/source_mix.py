"""Mixing sources to target weights without repeating any source too often.

Capped water-filling: all words are shared out by weight; a source whose share
exceeds its size times the most epochs is clamped there, and what it cannot
give is shared again by weight among the others, until none is above its cap.
Every document of a source is then taken a whole number of times, and some once
more, in a seeded order, until the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.common import numbered, stored, word_count

# Documents that share one slice of a source's seeded order, on average.
SLICE_ROWS = 10_000


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source_size, weight).

    The driver sees three sums a round, never the sources.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * level >= cap
        free = F.when(~full, F.col("weight"))
        total, given, weight, now = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(free),
            F.count(F.when(full, 1))).first()
        if now == clamped or not weight:
            break
        level, clamped = ((total or 0) - (given or 0.0)) / weight, now
    return sources.withColumn("target", F.least(F.col("weight") * level, cap)
                              if weight else cap)


def cycling_weights(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Give sources, by code point and null last, ``weights`` in turn."""
    ranked = numbered(sizes.withColumn("no_source", F.col("source").isNull()),
                      ["no_source", "source"], "place")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.col("place") % len(weights) + 1).cast("int"))
    return ranked.withColumn("weight", turn).drop("no_source", "place")


def plan_mix(docs: DataFrame, weights: DataFrame | None = None, max_epochs: int = 3,
             seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """How often each document is taken, and the plan per source.

    Returns ``sized`` (id, source, draw, size, source_size, target, times), a
    row per document, and ``plan`` (source, source_size, weight, target, whole,
    last_draw, fill_draw). A document is taken ``whole`` times, and once more if
    its ``draw``, a seeded hash of its id and text, is at most ``last_draw`` or
    equals ``fill_draw``.

    ``weights`` (source, weight) gives every source a positive weight; without
    it, sources weigh 1, 2, 3 in turn. Sources missing from it are not taken. A
    null source is a source. Null and blank texts have size 0; they
    are taken as often as others of their source. Rows alike in id and text
    are taken alike.
    """
    # Hash values spread evenly, so slices of the order hold like numbers of rows.
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 52))
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               draw.alias("draw"), word_count(F.col(text_col)).alias("size")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                        F.count("*").alias("source_rows"))
    if weights is None:
        sources = cycling_weights(sizes)
    else:
        given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double"))
        sources = sizes.join(given, sizes["source"].eqNullSafe(given["_source"])).drop("_source")
    sources = water_fill(stored(sources, "sources"), max_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (sources.withColumn("whole", F.floor(rate))
               .withColumn("more", (rate - F.floor(rate)) * F.col("source_size")))

    def with_source(rows: DataFrame, table: DataFrame) -> DataFrame:
        table = table.withColumnRenamed("source", "_source")
        return rows.join(table, rows["source"].eqNullSafe(table["_source"])).drop("_source")

    # The extra round takes documents in the order of their draws for as long
    # as they fit, and then the one whose size comes closest to what is left. Both
    # are sought in the slice of the order where the words run out.
    part = F.floor(F.col("draw") * F.ceil(F.col("source_rows") / SLICE_ROWS) / F.lit(1 << 52))
    sliced = with_source(sized, sources.select("source", "source_rows", "more")).withColumn("part", part)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy("source", "part", "more").agg(F.sum("size").alias("part_size"))
              .withColumn("start", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
              .where(F.col("start") < F.col("more")))
    edge = starts.groupBy("source").agg(F.max_by(F.struct("part", "start"), "part").alias("edge"))
    whole = Window.partitionBy("source")
    until = whole.orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    fits = F.col("end") <= F.col("more")
    cut = (with_source(sliced, edge).where(F.col("part") == F.col("edge.part"))
           .withColumn("end", F.col("edge.start") + F.sum("size").over(until))
           .withColumn("left", F.col("more") - F.coalesce(F.max(F.when(fits, F.col("end"))).over(whole),
                                                          F.col("edge.start")))
           .withColumn("miss", F.when(~fits, F.abs(F.col("left") - F.col("size"))))
           .groupBy("source").agg(
               F.coalesce(F.max(F.when(fits, F.col("draw"))), F.min("draw") - 1).alias("last_draw"),
               F.min(F.when(F.col("miss") < F.col("left"), F.struct("miss", "draw")))["draw"]
               .alias("fill_draw")))
    cut = cut.withColumnRenamed("source", "_source")
    plan = stored(sources.join(cut, sources["source"].eqNullSafe(cut["_source"]), "left").select(
        "source", "source_size", "weight", "target", "whole",
        F.coalesce("last_draw", F.lit(-1)).alias("last_draw"),
        F.coalesce("fill_draw", F.lit(-1)).alias("fill_draw")), "mix_plan")
    return with_source(sized, plan).withColumn("times", _times(F.col("draw"))), plan


def _times(draw: Column) -> Column:
    """How often the plan takes a document with this draw."""
    more = (draw <= F.col("last_draw")) | (draw == F.col("fill_draw"))
    return F.col("whole") + more.cast("long")


def mix_sources(docs: DataFrame, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", **options) -> DataFrame:
    """``docs`` as the mix takes them: a row per repetition, all columns kept."""
    _, plan = plan_mix(docs, seed=seed, id_col=id_col, text_col=text_col,
                       source_col=source_col, **options)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 52))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       F.col(source_col).alias("_source"), draw.alias("_draw"))
    return (rows.join(plan, rows["_source"].eqNullSafe(plan["source"]))
            .withColumn("_times", _times(F.col("_draw"))).where("_times > 0")
            .withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int"))))
            .select("_row.*"))
