"""Stored snapshots that readers see whole or not at all.

A table location holds one folder per version. A version is written in full
by Spark's committer, which writes ``_SUCCESS`` only after every data file is
in place; readers pick the newest version that has it. Publishing never
touches an older version, so a reader that already chose one keeps a
consistent view, and a failed or repeated write leaves no partial table
behind.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def input_state(spark: SparkSession, *paths: str) -> str:
    """A digest of the files below ``paths``: their names, sizes and times.

    A table stored with the state of its inputs is current for as long as the
    inputs still have that state. Spark lists the files, in parallel where there
    are many, and tasks digest them; no content is read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
             .select("path", "length", "modificationTime"))
    # Sums do not depend on the order of the files.
    sums = [F.sum(F.xxhash64(F.lit(seed), *files.columns).cast("decimal(38,0)")) for seed in (1, 2)]
    state = files.coalesce(spark.sparkContext.defaultParallelism).agg(F.count("*"), *sums).first()
    return hashlib.sha1(repr(tuple(map(str, state))).encode()).hexdigest()[:16]


def new_version_name(inputs: str = "") -> str:
    """Version names sort by creation time and end in the state of their inputs."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}" + (f"-{inputs}" if inputs else "")


def current_version(spark: SparkSession, table: str, inputs: str = "") -> str | None:
    """Path of the newest committed version, or None; with ``inputs``, of the
    newest one made from inputs in that state."""
    fs, _ = filesystem(spark, table)
    literal = re.sub(r"([\\{}\[\]*?^])", r"\\\1", table)
    ending = f"-{inputs}" if inputs else ""
    # Found in one call and sorted by name, however many versions there are.
    markers = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        posixpath.join(literal, f"v*{ending}", SUCCESS_MARKER)))
    if not markers:
        return None
    return posixpath.join(table, markers[len(markers) - 1].getPath().getParent().getName())


def publish(df: DataFrame, table: str, *, range_by=(), sort_by=(),
            partition_by=(), inputs: str = "") -> str:
    """Write ``df`` as a new version of ``table`` and return its path.

    ``inputs`` is the state of the tables it was made from (:func:`input_state`).

    ``range_by`` range-partitions the rows so each file covers a contiguous
    key range, and ``sort_by`` orders rows inside each file, so Parquet
    min/max statistics let later filters skip files and row groups.
    """
    path = posixpath.join(table, new_version_name(inputs))
    if range_by:
        df = df.repartitionByRange(*range_by)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """Read the newest committed version of ``table``."""
    path = current_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table}")
    return spark.read.parquet(path)


def write_clustered(df: DataFrame, path: str, range_by, sort_by,
                    partition_by=(), mode: str = "errorifexists") -> None:
    """Lay a table out for selective reads.

    Rows are range-partitioned on ``range_by`` (one contiguous range per
    file) and sorted by ``sort_by`` within each file, so filters on either
    skip most files and row groups through Parquet statistics.
    """
    writer = (df.repartitionByRange(*range_by).sortWithinPartitions(*sort_by)
              .write.mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
