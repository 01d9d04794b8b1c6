"""Deleting later copies of line runs that repeat within or across texts.

The lines of all texts form a suffix array, sorted as deep as the shortest run
that counts: ranks of one line, then of two, four and so on, each made from
two ranks of half the length. A place whose rank is its own repeats nothing
and leaves the next round. Places that agree on a run of lines with enough
words form one longest-common-prefix interval, named by the two ranks that
cover the run. The first place of an interval stays, the run at every other is
deleted. Runs from every line on and up to every line together cover each
maximal repeated run in full.

Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.common import WORD_PATTERN, numbered, row_key, stored

TEXT = ["hi", "lo"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _full_lines(lines: Column) -> Column:
    """Places of lines that hold a word; blank lines never part a run."""
    return F.filter(F.transform(lines, lambda x, i: F.when(x.rlike(WORD_PATTERN), i)),
                    lambda i: i.isNotNull())


def _ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``keys`` by ``rank``, their place in sorted order; rows with unique keys go."""
    shared = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return (rows.join(numbered(shared, keys, "_rank"), keys).drop(*keys)
            .withColumnRenamed("_rank", "rank"))


def repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Runs of lines to delete: rows ``hi, lo, first, last``, apart within a text.

    ``hi, lo`` is the text's ``row_key``, ``first`` and ``last`` count its lines
    that hold a word.
    """
    lines = _lines(F.col(text_col))
    line = F.struct(F.xxhash64(F.lit(1), "line").alias("a"), F.xxhash64(F.lit(2), "line").alias("b"))
    texts = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("key"),
                        F.col(id_col).alias("id"),
                        F.filter(lines, lambda x: x.rlike(WORD_PATTERN)).alias("lines"))
    rows = stored(texts.select("key.*", "id", F.posexplode("lines").alias("at", "line"))
                  .select("hi", "lo", "id", "at", line.alias("line"),
                          F.regexp_count("line", F.lit(WORD_PATTERN)).alias("words"))
                  .select("hi", "lo", "id", "at", "words", "line.*"), "lines")
    # A row given twice is one text.
    ranks = stored(_ranked(rows, ["a", "b"]).dropDuplicates([*TEXT, "at"]), "line_ranks")

    # The shortest run with enough words from each line on, and up to each line.
    def run(order: Column) -> Column:
        ahead = F.collect_list("words").over(
            Window.partitionBy(*TEXT).orderBy(order).rowsBetween(0, min_words - 1))
        start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))
        got = F.aggregate(ahead, start, lambda had, n: F.when(had["words"] >= min_words, had).otherwise(
            F.struct((had["lines"] + 1).alias("lines"), (had["words"] + n).alias("words"))))
        return F.when(got["words"] >= min_words, got["lines"])

    at = F.col("at")
    runs = (ranks.select(*TEXT, "id", at, run(at.asc()).alias("down"), run(at.desc()).alias("up"))
            .select(*TEXT, "id", F.explode(F.array(
                F.struct(at.alias("at"), F.col("down").alias("n")),
                F.struct((at - F.col("up") + 1).alias("at"), F.col("up").alias("n")))).alias("run"))
            .select(*TEXT, "id", "run.*").where("n is not null").distinct())

    depth, level, levels = 1, ranks.select(*TEXT, "at", "rank"), []
    while True:
        levels.append(level.withColumn("depth", F.lit(depth)))
        if 2 * depth > min_words:
            break
        half = level.select(*TEXT, (at - depth).alias("at"), F.col("rank").alias("next"))
        pairs = level.join(half, [*TEXT, "at"])
        level = stored(_ranked(pairs, ["rank", "next"]), "line_ranks")
        depth *= 2
    table = levels[0]
    for level in levels[1:]:
        table = table.unionByName(level)

    depths = F.array(*[F.lit(1 << level) for level in range(len(levels))])
    runs = runs.withColumn("depth", F.array_max(F.filter(depths, lambda d: d <= F.col("n"))))
    head = table.withColumnRenamed("rank", "head")
    tail = table.withColumnRenamed("rank", "tail").withColumnRenamed("at", "tail_at")
    named = stored(runs.join(head, [*TEXT, "at", "depth"])
                   .withColumn("tail_at", at + F.col("n") - F.col("depth"))
                   .join(tail, [*TEXT, "tail_at", "depth"])
                   .select(*TEXT, "id", "at", "n", "head", "tail"), "line_runs")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", *TEXT, "at")
    interval = ["n", "head", "tail"]
    # Stored, so that the join deals both sides anew and can split a run with very many copies.
    first = stored(named.groupBy(*interval).agg(F.min(place).alias("first"), F.count("*").alias("copies"))
                   .where("copies > 1").drop("copies"), "first_runs")
    later = (named.join(first, interval).where(place != F.col("first"))
             .select(*TEXT, at.alias("first"), (at + F.col("n") - 1).alias("last")))

    order = Window.partitionBy(*TEXT).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (later.withColumn("new", F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(1)))
            .withColumn("part", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*TEXT, "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("part"))


def without_repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id",
                          text_col: str = "text", report: str | None = None) -> DataFrame:
    """``docs`` with the later copies of repeated line runs cut out of their texts.

    A run counts if it holds at least ``min_words`` words. The copy in the text
    with the smallest id stays (null ids come last), within a text the first. A
    text that only repeats others ends up empty; its row stays. Blank lines
    between deleted lines go with them. Null texts stay null. Rows alike in id and
    text count as one text and share its result. All other columns are kept;
    ``report`` names one more for the deleted lines, an array of ``first`` and
    ``last`` line, from 0.
    """
    cuts = (repeated_runs(docs, min_words, id_col, text_col).groupBy(*TEXT)
            .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("_cuts")))
    rows = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("_key"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    rows = rows.select("_key.*", "_row").join(cuts, TEXT, "left")
    text = F.col("_row").getField(text_col)
    # Each in a column of its own, so that a text is split once and not per line.
    rows = rows.withColumn("_lines", F.when(F.col("_cuts").isNotNull(), _lines(text)))
    rows = rows.withColumn("_places", _full_lines(F.col("_lines")))
    rows = rows.withColumn("_cuts", F.transform("_cuts", lambda c: F.struct(
        F.get("_places", c["first"]).alias("first"), F.get("_places", c["last"]).alias("last"))))
    until = F.concat(F.transform("_cuts", lambda c: c["first"]), F.array(F.size("_lines")))
    since = F.concat(F.array(F.lit(0)), F.transform("_cuts", lambda c: c["last"] + 1))
    kept = F.flatten(F.zip_with(since, until, lambda a, b: F.slice("_lines", a + 1, b - a)))
    new = F.when(F.col("_cuts").isNull(), text).otherwise(F.array_join(kept, "\n"))
    columns = [new.alias(c) if c == text_col else F.col("_row").getField(c).alias(c)
               for c in docs.columns]
    if report:
        columns.append(F.coalesce("_cuts", F.array().cast("array<struct<first:int,last:int>>")).alias(report))
    return rows.select(*columns)
