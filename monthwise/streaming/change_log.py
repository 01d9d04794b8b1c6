"""A log of changes that a stream adds to, merged in levels.

Every batch adds one part. As soon as ``fan_in`` neighbouring parts span equally
many batches, they become one, the way digits carry when counting. After ``n``
batches there are at most ``fan_in - 1`` parts per digit of ``n``, and every change
is written again once per digit.

The parts that count are listed in a table of their own, published as a whole
version. So readers see the log as one batch left it, and parts are never
overwritten. Parts merged into others stay until the folder is cleaned up.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from monthwise.sources import snapshot

PARTS = "first long, last long, name string"


@dataclass(frozen=True)
class ChangeLog:
    """The log in ``folder``. ``combine`` turns the changes of several batches into
    fewer that say the same, whatever their order and grouping."""

    folder: str
    combine: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    @property
    def _list(self) -> str:
        return posixpath.join(self.folder, "parts")

    def parts(self, spark: SparkSession) -> list[Row]:
        """What is in the log: rows ``first, last, name``, each for the batches from
        ``first`` up to but not including ``last``."""
        listed = snapshot.current_version(spark, self._list)
        return sorted(spark.read.schema(PARTS).parquet(listed).collect()) if listed else []

    def _changes(self, spark: SparkSession, parts: list[Row]) -> DataFrame:
        return self.combine(spark.read.parquet(*[posixpath.join(self.folder, p.name) for p in parts]))

    def _write(self, changes: DataFrame, first: int, last: int) -> Row:
        name = f"batches-{first}-{last}-{uuid.uuid4().hex[:8]}"
        # Files of the advised size; a small batch makes one.
        changes.hint("rebalance").write.parquet(posixpath.join(self.folder, name))
        return Row(first=first, last=last, name=name)

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Add the changes of batch ``batch_id``; one already in the log changes nothing.

        Batches are numbered from 0 without gaps. Any other number means that the
        log and the stream's checkpoint do not belong together.
        """
        spark = changes.sparkSession
        parts = self.parts(spark)
        known = parts[-1].last if parts else 0
        if batch_id == known - 1:
            return
        if batch_id != known:
            raise ValueError(f"batch {batch_id} cannot follow {known} batches in {self.folder}: "
                             "the log belongs to another checkpoint")
        parts.append(self._write(self.combine(changes), batch_id, batch_id + 1))
        while len(parts) >= self.fan_in:
            newest = parts[-self.fan_in:]
            if len({p.last - p.first for p in newest}) > 1:
                break
            parts[-self.fan_in:] = [self._write(self._changes(spark, newest), newest[0].first, newest[-1].last)]
        snapshot.publish(spark.createDataFrame(parts, PARTS).coalesce(1), self._list)

    def read(self, spark: SparkSession) -> DataFrame:
        """All changes in the log, combined."""
        parts = self.parts(spark)
        if not parts:
            raise FileNotFoundError(f"no changes under {self.folder}")
        return self._changes(spark, parts)
