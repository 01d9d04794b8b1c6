"""Table layouts that let filters skip most of a table.

Parquet keeps the smallest and greatest value of every column per row group, and
a scan skips the groups that a filter cannot match. How many that are depends on
which rows lie together. An ordinary sort serves its first column only. The
layouts here serve filters on any of several columns, and filters on both ends
of an interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURVE_BITS = 8


def _share(key: Column, cuts: list, bits: int) -> Column:
    """Which of ``2 ** bits`` equal shares of the rows ``key`` falls in, by binary search in ``cuts``."""
    table, steps = F.lit(cuts), F.lit([1 << bit for bit in reversed(range(bits))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        key >= F.get(table, at + step - 1), at + step).otherwise(at))


def along_curve(df: DataFrame, keys: list[Column], name: str, bits: int = CURVE_BITS) -> DataFrame:
    """Add ``name``, each row's place on a space-filling curve over numeric ``keys``.

    Every key is cut into shares of equally many rows, and the bits of the shares'
    numbers take turns, the first key's foremost. Rows near each other in all keys then mostly get
    near places. The cuts come from one pass over the table. Nulls go with the
    smallest values.
    """
    parts = 1 << bits
    found = df.agg(*[F.percentile_approx(key, [i / parts for i in range(1, parts)], 50 * parts).alias(f"k{i}")
                     for i, key in enumerate(keys)]).first()
    shares = [f"{name}_{i}" for i in range(len(keys))]
    for share, key, cuts in zip(shares, keys, found):
        df = df.withColumn(share, _share(key, cuts, bits) if cuts else F.lit(0))
    place = F.lit(0).cast("long")
    for bit in reversed(range(bits)):
        for share in shares:
            place = place * 2 + F.getbit(share, F.lit(bit))
    return df.withColumn(name, place).drop(*shares)


def term_length_class(start: str = "term_start", end: str = "term_end") -> Column:
    """Class of a term's length: twice the days, next class. Reversed and open terms have their own."""
    days = F.date_diff(F.col(end).cast("date"), F.col(start).cast("date"))
    return F.when(days >= 0, F.floor(F.log2(days + 1))).otherwise(-1).cast("int")


def write_in_order(df: DataFrame, path: str, order: list[str], drop: tuple[str, ...] = ()) -> None:
    """Write ``df`` with each file holding one stretch of ``order``, without the columns in ``drop``.

    End ``order`` with a key, so that rows equal in all else can be split over files.
    """
    df.repartitionByRange(*order).sortWithinPartitions(*order).drop(*drop).write.parquet(path)
