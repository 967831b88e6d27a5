"""Readers for the recorded harvest tables kept as Parquet.

A data folder holds one table per name (``search_responses``,
``item_responses``, ``result_responses``, ``file_responses``, ``notice_store``,
``item_store``, ``file_store``, ``archive_downloads``), either as
``<name>.parquet`` files or as folders of Parquet parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.session import prepare
from tenderlake.sources.tsv import is_file, path_exists

#: Bytes of input for one micro-batch of a stream.
BATCH_BYTES = 64 << 30

STAGES = ("search", "items", "results", "files")

LOG_TABLES = {
    "search": "search_responses",
    "items": "item_responses",
    "results": "result_responses",
    "files": "file_responses",
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of a named table in a data folder: ``<name>.parquet`` when present, else ``<name>``."""
    base = data_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{base}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one recorded table; a missing or unreadable table raises."""
    prepare(spark)
    return spark.read.parquet(table_path(spark, data_dir, name))


def response_log(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    """The response log of one stage, with a literal ``stage`` column."""
    return read_table(spark, data_dir, LOG_TABLES[stage]).withColumn("stage", F.lit(stage))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a recorded table as a file stream.

    New Parquet files appearing in the table's folder become new micro-batches
    of at most ``BATCH_BYTES`` (one file at least), so that a restarted stream
    repeats one of them and not its whole input. ``max_files_per_trigger``
    bounds them by files instead. A single-file table is read through its
    parent folder with a name filter.
    """
    prepare(spark)
    path = table_path(spark, data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if is_file(spark, path):
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
