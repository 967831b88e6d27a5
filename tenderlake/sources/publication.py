"""Tables of a run that readers see together.

Every run writes its tables into folders of its own. A manifest, written last,
makes all of them visible at once. A run that stops in between leaves no
manifest, so readers go on with the run before.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tenderlake.sources.tsv import file_system


class Publication:
    """The published runs below a folder that all executors reach."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")

    def manifests(self) -> dict[int, dict]:
        """The manifest of every published run, by run id in ascending order."""
        fs, folder = file_system(self.spark, f"{self.base}/runs")
        found = {}
        for status in fs.listStatus(folder) if fs.exists(folder) else ():
            name = status.getPath().getName()
            if name.endswith(".json"):
                stream = fs.open(status.getPath())
                found[int(name.removesuffix(".json"))] = json.loads(bytes(stream.readAllBytes()))
                stream.close()
        return dict(sorted(found.items()))

    def publish(self, run_id: int, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Write the tables of a run, then make them visible, and return their numbers of rows.

        The rows are counted while they are written. A run that is published
        already stays as it is.
        """
        known = self.manifests().get(run_id)
        if known:
            return known["rows"]
        folder, rows = f"{self.base}/tables/{run_id}-{uuid.uuid4().hex}", {}
        for name, table in tables.items():
            seen = Observation()
            table.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/{name}")
            rows[name] = seen.get.get("rows", 0)
        self._commit(run_id, {"folder": folder, "rows": rows})
        return rows

    def _commit(self, run_id: int, manifest: dict) -> None:
        """Put the manifest in place by a rename, so that it is never read in part."""
        fs, target = file_system(self.spark, f"{self.base}/runs/{run_id}.json")
        _, draft = file_system(self.spark, f"{self.base}/drafts/{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(json.dumps(manifest).encode())
        stream.close()
        fs.mkdirs(target.getParent())
        if not fs.rename(draft, target):
            raise RuntimeError(f"run {run_id} was published by another writer at the same time")

    def _manifest(self, run_id: int | None) -> dict:
        """The manifest of one run, of the latest one by default."""
        found = self.manifests()
        if not found:
            raise LookupError(f"no run is published in {self.base}")
        return found[max(found) if run_id is None else run_id]

    def read(self, run_id: int | None = None) -> dict[str, DataFrame]:
        """The tables of one run, the latest published one by default."""
        manifest = self._manifest(run_id)
        return {name: self.spark.read.parquet(f"{manifest['folder']}/{name}") for name in manifest["rows"]}
