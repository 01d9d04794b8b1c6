"""Session construction and the shared output location."""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "monthwise.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings every job in this library is written for: adaptive execution
# re-plans joins and partition counts from runtime sizes, splits skewed join
# partitions, and wall-clock timestamps stay zone-free.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def cluster_conf(executor_cores_total: int) -> dict[str, str]:
    """Settings for a large cluster with ``executor_cores_total`` task slots.

    Scans read splits of up to 256 MB; shuffles start with a few partitions
    per slot and adaptive execution coalesces them toward 128 MB, so a
    partition fits comfortably in an executor's memory whatever the input
    size; skewed join partitions above 256 MB are split.
    """
    return {
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.shuffle.partitions": str(max(200, 3 * executor_cores_total)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(app_name: str = "monthwise", master: str | None = None,
                  conf: dict[str, str] | None = None,
                  executor_cores_total: int | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster, leave ``master`` unset and let the launcher decide, and
    pass ``executor_cores_total`` to size partitions (see
    :func:`cluster_conf`).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sizing = cluster_conf(executor_cores_total) if executor_cores_total else {}
    for key, value in {**DEFAULT_CONF, **sizing, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Shared folder where jobs write tables, snapshots and reports.

    ``monthwise.output.dir`` wins; otherwise a ``monthwise`` folder under the
    cluster's ``spark.checkpoint.dir``. Both must name storage every executor
    can reach.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not checkpoint:
        raise RuntimeError(
            f"set {OUTPUT_DIR_CONF} or {CHECKPOINT_DIR_CONF} to a shared folder")
    return posixpath.join(checkpoint.rstrip("/"), "monthwise")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`output_root`."""
    return posixpath.join(output_root(spark), *parts)


def table_location(spark: SparkSession, kind: str, name: str, data_dir: str) -> str:
    """Where a stored table derived from ``data_dir`` lives: one location per
    source folder, so tables built from different folders never mix."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return output_path(spark, kind, f"{name}-{tag}")


def fresh_output_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under :func:`output_root`, one per call."""
    return output_path(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the cluster's checkpoint folder, or at
    one under the output folder where that is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    checkpoint = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    sc.setCheckpointDir(checkpoint or output_path(spark, "checkpoints"))
    return sc.getCheckpointDir()


def cut_lineage(df):
    """Write ``df`` to the cluster's checkpoint folder and continue from it.

    A long chain of shuffles then restarts from the written copy, not from
    the source tables, when executors and their shuffle files are lost.
    Runs a job now; the folder comes from ``spark.checkpoint.dir``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
