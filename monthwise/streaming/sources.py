"""Streaming sources over stored tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from monthwise.sources.snapshot import filesystem
from monthwise.sources.tables import table_path


def stream_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                 file_format: str = "parquet") -> DataFrame:
    """Stream the files of a folder, or a single file, as they arrive.

    A folder is watched for new files. A single file is read through its
    folder with a file-name filter, so its neighbours are ignored.
    """
    fs, jpath = filesystem(spark, path)
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table of a data folder, with the schema of its files."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    return stream_files(spark, path, schema, max_files_per_trigger)
