"""Shared pieces: words, stored intermediate tables, numbering and linked groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.session import fresh_output_path

# A word is a run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z in lower case.

    ``bytes`` methods know ASCII only, which is the rule wanted here: they
    split at the same six characters as ``WORD_PATTERN``.
    """
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def row_key(*columns: Column) -> Column:
    """128 bits that identify a row by its values; never null."""
    return F.struct(F.xxhash64(F.lit(1), *columns).alias("hi"),
                    F.xxhash64(F.lit(2), *columns).alias("lo"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and continue from the written table.

    Later steps then neither repeat the work nor depend on shuffle files that
    vanish with an executor.
    """
    path = fresh_output_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame) -> DataFrame:
    """``df`` for a join that deals both sides over the tasks.

    For tables that grow with the input. Spark judges a table by its compressed files,
    without what exploding adds, and would gather far larger ones on the driver to send them out.
    """
    return df.hint("merge")


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's place, from 0, in the order of ``order``.

    Rows are dealt by range and counted per range, so no task sees them all.
    ``order`` must tell all rows apart.
    """
    parts = (df.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("_place", F.monotonically_increasing_id()))
    parts = stored(parts, "numbered")
    # The id holds the partition in its upper 31 bits and the row in the lower 33.
    part = F.shiftrightunsigned("_place", 33)
    counts = sorted((r["part"], r["n"]) for r in
                    parts.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    starts, total = {}, 0
    for key, n in counts:
        starts[key] = total
        total += n
    offsets = df.sparkSession.createDataFrame(
        list(starts.items()) or [(0, 0)], "_part long, _start long")
    return (parts.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1))
            .drop("_part", "_start", "_place"))


def linked_groups(links: DataFrame) -> DataFrame:
    """Groups of nodes joined by ``links`` (a, b): rows ``node, root``.

    ``root`` is the smallest node of the group. Each round points the
    neighbours of a node to the smallest of them, first the larger neighbours,
    then the smaller ones, until every group is a star around its root. The
    minimum per node is found before its rows are joined to it, so a node with
    very many links stays spread over tasks.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(dealt(least), "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(dealt(least), "a")
        small = (small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(small.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        edges = stored(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(edges.select("b", "b").distinct()))


def group_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest id per group of linked nodes: rows ``node, component_id``.

    ``nodes`` (node, id) holds every node once; ``links`` (a, b) joins some.
    """
    roots = linked_groups(links)
    linked = nodes.join(dealt(roots), "node")
    groups = linked.join(dealt(linked.groupBy("root").agg(F.min("id").alias("least"))), "root")
    return (nodes.join(dealt(groups.select("node", "least")), "node", "left")
            .select("node", F.coalesce("least", "id").alias("component_id")))
