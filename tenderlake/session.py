"""Session settings and the shared work folder used for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_OWN_WORK_ROOT: dict[str, str] = {}
_SHIPPED: set[str] = set()
_RECORDS: list[list[str]] = []
_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Python functions run by executors (archive listing, text folding, HTTP
    fetching) are pickled by reference, so the workers need the package. It is
    zipped once per Spark context and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    folder = tempfile.mkdtemp(prefix="tenderlake-code-")
    archive = os.path.join(folder, "tenderlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(_PACKAGE_DIR):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(_PACKAGE_DIR)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the operators rely on.

    JSON objects with a repeated key keep the last value, as common JSON
    decoders do, instead of being treated as unparsable.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ship_package(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    This is the cluster's ``spark.checkpoint.dir``, a folder every executor
    can reach. A local-mode session without one gets a fresh folder of its
    own; any other session without one is refused, because a folder on one
    machine's disk is not visible to the executors of a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = spark.sparkContext.applicationId
    if key not in _OWN_WORK_ROOT:
        folder = tempfile.mkdtemp(prefix="tenderlake-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
        _OWN_WORK_ROOT[key] = folder
    return _OWN_WORK_ROOT[key]


def new_location(spark: SparkSession, name: str) -> str:
    """A folder path that no earlier write used, under the work root."""
    path = f"{work_root(spark)}/tenderlake/{name}/{uuid.uuid4().hex}"
    for made in _RECORDS:
        made.append(path)
    return path


@contextmanager
def recorded_locations() -> Iterator[list[str]]:
    """A list that fills with the new locations given out meanwhile."""
    made: list[str] = []
    _RECORDS.append(made)
    try:
        yield made
    finally:
        _RECORDS[:] = [record for record in _RECORDS if record is not made]


def discard(spark: SparkSession, locations: list[str]) -> None:
    """Remove folders from :func:`new_location` that nothing reads any more, and empty the list."""
    for path in locations:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    locations.clear()
