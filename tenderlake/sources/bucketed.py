"""Published tables of which a run writes only the parts that it changes.

Rows lie in buckets by the hash of their key. The manifest of a run names the
folder of every bucket. A bucket whose rows are as in the run before keeps that
run's folder, so a run that adds nothing writes no table, and one new row costs
one bucket. Readers still see all tables of one run together.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlake.sources.publication import Publication

#: Rows of one bucket that are written by one task.
FILE_ROWS = 2_000_000


def _digest(table: DataFrame) -> Column:
    """A hash of a whole row that tells nulls in different columns apart."""
    columns = [F.col(f"`{name}`") for name in table.columns]
    return F.xxhash64(*columns, *(column.isNull() for column in columns))


class BucketedPublication(Publication):
    """Published runs whose tables share unchanged buckets.

    ``keys`` has the key columns of each table. Rows with equal keys, nulls
    included, share a bucket. The number of ``buckets`` is fixed for a folder:
    choose it so that one bucket of the largest table is cheap to write again.
    """

    def __init__(self, spark: SparkSession, base: str, keys: dict[str, list[str]], buckets: int = 64):
        super().__init__(spark, base)
        self.keys, self.buckets = keys, buckets

    def _bucket(self, name: str) -> Column:
        return F.pmod(F.xxhash64(*self.keys[name], *(F.col(key).isNull() for key in self.keys[name])), F.lit(self.buckets)).cast("int")

    def contents(self, name: str, table: DataFrame) -> dict[str, list[int]]:
        """For each bucket that has rows: their number, and two sums over hashes of the rows, whatever their order."""
        rows = table.select(self._bucket(name).alias("bucket"), _digest(table).alias("hash"))
        low, high = F.sum(F.col("hash").bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftright("hash", 32))
        found = rows.groupBy("bucket").agg(F.count("*").alias("rows"), low.alias("low"), high.alias("high")).collect()
        return {str(row["bucket"]): [row["rows"], row["low"], row["high"]] for row in found}

    def publish(self, run_id: int, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Write the buckets that differ from the latest run before, make the run visible and return the numbers of rows.

        The tables must give the same rows each time they are computed. A run
        that is published already stays as it is.
        """
        manifests = self.manifests()
        if run_id in manifests:
            return manifests[run_id]["rows"]
        before = manifests[max(earlier)]["tables"] if (earlier := [run for run in manifests if run < run_id]) else {}
        folder = f"{self.base}/tables/{run_id}-{uuid.uuid4().hex}"

        def part(name: str) -> dict:
            table = tables[name]
            schema, contents = json.loads(table.schema.json()), self.contents(name, table)
            known = before[name] if name in before and before[name]["schema"] == schema else {"contents": {}, "folders": {}}
            same = {bucket for bucket, content in contents.items() if known["contents"].get(bucket) == content}
            changed = sorted(int(bucket) for bucket in contents.keys() - same)
            if changed:
                self._write(name, table, changed, max(contents[str(k)][0] for k in changed), f"{folder}/{name}")
            folders = {bucket: known["folders"][bucket] if bucket in same else f"{folder}/{name}/_in={bucket}" for bucket in contents}
            return {"schema": schema, "contents": contents, "folders": folders}

        with ThreadPoolExecutor(len(tables) or 1) as pool:
            parts = dict(zip(tables, pool.map(part, tables), strict=True))
        rows = {name: sum(content[0] for content in part["contents"].values()) for name, part in parts.items()}
        self._commit(run_id, {"folder": folder, "rows": rows, "tables": parts})
        return rows

    def _write(self, name: str, table: DataFrame, buckets: list[int], most_rows: int, path: str) -> None:
        """Write some buckets, each by as many tasks as its rows need."""
        rows = table.withColumn("_in", self._bucket(name)).where(F.col("_in").isin(buckets))
        share = F.pmod(_digest(table), F.lit(most_rows // FILE_ROWS + 1))
        rows.repartition("_in", share).write.partitionBy("_in").parquet(path)

    def read(self, run_id: int | None = None) -> dict[str, DataFrame]:
        """The tables of one run, the latest published one by default."""
        tables = self._manifest(run_id)["tables"]
        return {name: self._rows(part, part["folders"]) for name, part in tables.items()}

    def _rows(self, part: dict, buckets) -> DataFrame:
        schema, folders = StructType.fromJson(part["schema"]), [part["folders"][bucket] for bucket in sorted(buckets)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def merge(self, run_id: int, changes: dict[str, DataFrame]) -> dict[str, int]:
        """Publish the latest run's tables with some rows added or replaced by key.

        Only buckets with a key among the changes are read and written. Tables
        without changes stay as they are. A row of the changes replaces all rows
        with its key, nulls being equal; repeats among the changes all stay.
        """
        manifests = self.manifests()
        if run_id in manifests:
            return manifests[run_id]["rows"]
        if manifests and max(manifests) > run_id:
            raise ValueError(f"run {max(manifests)} is published already, so run {run_id} can't be merged into it")
        parts = dict(self._manifest(None)["tables"])
        folder = f"{self.base}/tables/{run_id}-{uuid.uuid4().hex}"
        for name, rows in changes.items():
            part = parts[name]
            touched = {str(row[0]) for row in rows.select(self._bucket(name)).distinct().collect()}
            if not touched:
                continue
            old, keys = self._rows(part, touched & part["folders"].keys()), rows.select(*self.keys[name]).distinct()
            kept = old.join(keys, reduce(Column.__and__, (old[key].eqNullSafe(keys[key]) for key in self.keys[name])), "left_anti")
            merged = kept.unionByName(rows).select(*StructType.fromJson(part["schema"]).names)
            contents = self.contents(name, merged)
            changed = sorted(int(bucket) for bucket, content in contents.items() if part["contents"].get(bucket) != content)
            if changed:
                self._write(name, merged, changed, max(contents[str(k)][0] for k in changed), f"{folder}/{name}")
            new = {str(bucket): f"{folder}/{name}/_in={bucket}" for bucket in changed}
            parts[name] = part | {"contents": part["contents"] | contents, "folders": part["folders"] | new}
        rows = {name: sum(content[0] for content in part["contents"].values()) for name, part in parts.items()}
        self._commit(run_id, {"folder": folder, "rows": rows, "tables": parts})
        return rows
