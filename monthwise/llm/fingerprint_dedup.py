"""Near-duplicate texts by 64-bit fingerprints that differ in a few bits.

A fingerprint holds, per bit, what most hashes of a text's word runs hold.
Fingerprints within three bits are found through anchor points. Three
differing bits leave one half of the fingerprint with at most one. On 31 bits
of each half the anchors are the words of the Hamming code: every value lies
within one bit of exactly one anchor (covering radius 1). A fingerprint is
looked up under that anchor, and is listed under all anchors within radius plus
threshold, two bits. Whoever lies within one bit is therefore met there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.common import dealt, group_ids, row_key, stored, words

MAX_BITS = 3
HALF_BITS = 31
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint; 0 for a text without a word."""
    found = words(text)
    if not found:
        return 0
    length = min(shingle, len(found))
    ones, total = np.zeros(64, dtype=np.int64), len(found) - length + 1
    for at in range(0, total, CHUNK):
        part = found[at:at + CHUNK + length - 1]
        runs = map(b" ".join, zip(*(part[i:] for i in range(length)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(run, 42) for run in runs), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of_texts(text)


def _anchors(half: Column) -> tuple[Column, Column]:
    """The anchor within one bit of a half, and all anchors within two."""
    # Bit positions count from 1; their exclusive or over the set bits is 0 for an anchor.
    checks = [sum(1 << (p - 1) for p in range(1, HALF_BITS + 1) if p >> b & 1) for b in range(5)]
    off = sum(((F.bit_count(half.bitwiseAND(F.lit(m))) % 2) * (1 << b)
               for b, m in enumerate(checks)), F.lit(0)).cast("int")

    def bit(position: Column) -> Column:
        return F.when(position == 0, F.lit(0).cast("long")).otherwise(
            F.call_function("shiftleft", F.lit(1).cast("long"), position - 1))

    near = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(HALF_BITS)), lambda i: i < i.bitwiseXOR(off)),
        lambda i: half.bitwiseXOR(bit(i)).bitwiseXOR(bit(i.bitwiseXOR(off))))
    return half.bitwiseXOR(bit(off)), F.when(off == 0, F.array(half)).otherwise(near)


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of distinct values of ``print`` that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    mask = F.lit((1 << HALF_BITS) - 1)
    halves = prints.select("print", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("print").bitwiseAND(mask).alias("half")),
        F.struct(F.lit(1).alias("side"),
                 F.shiftrightunsigned("print", 32).bitwiseAND(mask).alias("half")))).alias("h"))
    home, near = _anchors(F.col("h.half"))
    looked = halves.select(F.col("print").alias("a"), "h.side", home.alias("anchor"))
    listed = halves.select(F.col("print").alias("b"), "h.side", F.explode(near).alias("anchor"))
    close = (F.col("a") < F.col("b")) & (
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return (looked.alias("x").join(dealt(listed.alias("y")), (F.col("x.side") == F.col("y.side"))
                                   & (F.col("x.anchor") == F.col("y.anchor")) & close)
            .select("a", "b").distinct())


def print_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows ``print, component_id``: the smallest ``id`` of all linked ``prints`` (print, id)."""
    nodes = prints.groupBy(F.col("print").alias("node")).agg(F.min("id").alias("id"))
    links = close_fingerprints(nodes.withColumnRenamed("node", "print"), max_bits)
    # Stored, so that a join with it deals both sides anew and can split a print with very many copies.
    return stored(group_ids(nodes, links).withColumnRenamed("node", "print"), "groups")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``id_col, fingerprint, component_id``.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``max_bits`` bits. Null, empty and blank texts have fingerprint
    zero and are linked like any other. Rows without an id take part but never
    name a group; a group without any id has a null ``component_id``. Repeated
    rows stay. Other columns are ignored.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"),
                                fingerprints(F.col(text_col), shingle).alias("print")), "prints")
    groups = print_groups(prints, max_bits)
    return prints.join(dealt(groups), "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with exactly one row of each group: that with the smallest id.

    Rows are told apart by id and text, so different texts may share an id. A
    row without an id stays only if its group has no id at all.
    """
    key = row_key(F.col(id_col), F.col(text_col))
    prints = stored(docs.select(
        F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), key.alias("key")).alias("id"),
        fingerprints(F.col(text_col), shingle).alias("print")), "prints")
    keep = print_groups(prints, max_bits).select(F.col("component_id.key").alias("_key")).distinct()
    rows = docs.select(key.alias("_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    return rows.join(dealt(keep), "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")
