"""Headed tab-separated text: import, snapshot and per-batch append.

Every column is read as text (nothing is inferred, so ``NA``, ``001`` and
``" p "`` survive); values are quoted so that tabs, quotes, newlines and
backslashes inside them round-trip. Quoted multi-line files cannot be split,
so convert large imports to Parquet once and work from that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

READ_OPTIONS = {
    "sep": "\t", "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "inferSchema": "false",
    "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    "sep": "\t", "header": "true", "quote": '"', "escape": '"', "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds a path, and the path on it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file rather than a folder."""
    fs, hpath = file_system(spark, path)
    return bool(fs.getFileStatus(hpath).isFile())


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """The sub-folders of a path, sorted; none when the path is absent."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory())


def tsv_scan(spark: SparkSession, path: str, columns: list[str] | None = None, line_no: str | None = None) -> DataFrame:
    """Read a headed TSV with every column as text.

    A missing path gives an empty table (with ``columns`` when given); a file
    that cannot be parsed raises. With ``line_no`` each row is numbered in
    file order at read time, before any shuffle.
    """
    if not path_exists(spark, path):
        cols = columns or []
        schema = ", ".join(f"`{c}` string" for c in cols)
        empty = spark.createDataFrame([], schema or StructType())
        return empty.withColumn(line_no, F.lit(None).cast("bigint")) if line_no else empty
    df = spark.read.options(**READ_OPTIONS).csv(path)
    if line_no:
        # Tasks take the longest files first, so the number starts with the file's place by name.
        # A quoted file is read by one task, where the id's lower 33 bits count rows.
        names = [(name.rsplit("/", 1)[-1], place) for place, name in enumerate(sorted(df.inputFiles()))]
        places = spark.createDataFrame(names, "_file string, _place bigint")
        row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        numbered = df.withColumns({"_row": row, "_file": F.substring_index(F.input_file_name(), "/", -1)})
        number = F.shiftleft("_place", 33) + F.col("_row")
        df = numbered.join(places, "_file", "left").select(*df.columns, number.alias(line_no))
    return df


def tsv_to_parquet(spark: SparkSession, path: str, out: str, line_no: str = "line_no") -> DataFrame:
    """Convert a saved TSV table to Parquet once, numbering its rows in file
    order first, and return the Parquet table.

    A quoted multi-line file is read by one task whatever its size, so large
    imports should be converted once and read as Parquet from then on."""
    tsv_scan(spark, path, line_no=line_no).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def tsv_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed TSV to a folder that must not exist yet.

    Booleans are written as ``True``/``False``. A new folder per snapshot
    means the table being read is never the one being replaced. Each task
    writes its own part file; readers take the folder as one table.
    """
    as_text(df).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text, booleans as ``True``/``False``."""
    return df.select([
        F.when(F.col(f.name), F.lit("True")).when(~F.col(f.name), F.lit("False")).alias(f.name)
        if f.dataType.typeName() == "boolean" else F.col(f.name).cast("string").alias(f.name)
        for f in df.schema.fields
    ])


def tsv_append(df: DataFrame, base: str, batch_id: int | str) -> str:
    """Write one batch into its own folder, replacing it when replayed."""
    path = f"{base.rstrip('/')}/batch={batch_id}"
    tsv_snapshot_overwrite(df, path)
    return path


def tsv_snapshot_overwrite(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed TSV, replacing the folder (used for replayable batches)."""
    as_text(df).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_batches(spark: SparkSession, base: str) -> DataFrame | None:
    """All batch folders of ``base`` unioned by column name; columns missing
    from a batch are null. Each batch is read with its own header."""
    folders = [p for p in list_subfolders(spark, base) if "batch=" in p.rsplit("/", 1)[-1]]
    if not folders:
        return None
    frames = [spark.read.options(**READ_OPTIONS).csv(p).withColumn("batch", F.lit(p.rsplit("=", 1)[-1])) for p in folders]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
