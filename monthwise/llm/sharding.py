"""Splitting a table into contiguous shards of nearly equal size.

Rows are put in order by range. The sizes of each partition are added up, the
totals before it give every partition its start on one global scale, and that
scale is cut at equal targets. Rows cross the network once, to be put in order;
where a shard begins and ends is worked out from their sizes alone.

Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.common import stored

# A row's place holds its partition in the upper 31 bits and its row there in the lower 33.
ROW_BITS = 33


def shard_rows(rows: DataFrame, shards: int, size: Column, order: list[str]) -> DataFrame:
    """``rows`` with ``shard``, from 0 to ``shards - 1``, and ``slot``, the row's place in it from 0.

    Shards follow the ``order`` columns, nulls first, and rows equal there keep
    the order they are read in. A row goes where its middle falls, so a shard
    misses the equal share by no more than half a row at either end. A row larger
    than a share makes its shard larger and may leave the next ones empty; rows
    are never cut. A null ``size`` is 0, and if all sizes are 0 there is only
    shard 0. Repeated rows are rows of their own. Columns already named ``shard``
    or ``slot`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    keys = [f"key_{i}" for i in range(len(order))] + ["read"]
    keyed = rows.select(F.struct(*kept).alias("row"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                        *[F.col(f"`{c}`").alias(k) for c, k in zip(order, keys)],
                        F.monotonically_increasing_id().alias("read"))
    placed = stored(keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .select("row", "size", F.monotonically_increasing_id().alias("place")), "ordered")
    placed = placed.select("row", "size", F.shiftrightunsigned("place", ROW_BITS).alias("part"),
                           F.col("place").bitwiseAND((1 << ROW_BITS) - 1).alias("at"))

    # One row per partition of the ordered table.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"))
    starts = totals.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("start"),
                           F.sum("bytes").over(Window.partitionBy()).alias("total"))
    end = F.col("start") + F.sum("size").over(Window.partitionBy("part").orderBy("at"))
    share = F.when(F.col("total") > 0, (end - F.col("size") / 2) / F.col("total")).otherwise(0.0)
    shard = F.least(F.floor(share * shards), F.lit(shards - 1)).cast("int")
    # One row per shard within a partition: at most as many as partitions and shards together.
    spans = (placed.select("part", "at", "size").join(F.broadcast(starts), "part")
             .select("part", "at", shard.alias("shard"))
             .groupBy("part", "shard").agg(F.min("at").alias("first"), F.count("*").alias("n")))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))

    inside = (F.col("at") >= F.col("first")) & (F.col("at") < F.col("first") + F.col("n"))
    return (placed.alias("p").join(F.broadcast(spans).alias("s"),
                                   (F.col("p.part") == F.col("s.part")) & inside)
            .select("row.*", "shard", (F.col("before") + F.col("at") - F.col("first")).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write ``docs`` as one folder ``shard=N`` per shard, alike in bytes of text.

    Files and the rows in them follow the ids. A null text has no bytes.
    """
    sharded = shard_rows(docs, shards, F.octet_length(F.col(text_col)), [id_col])
    sharded.write.partitionBy("shard").parquet(path)
