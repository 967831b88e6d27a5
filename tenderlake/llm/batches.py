"""Running vectorised functions over Arrow batches of a DataFrame."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tenderlake.session import new_location, ship_package


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package available in the Python workers."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def add_numbers(texts: DataFrame, compute: Callable[[pa.Array], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """Per row of (id, text), the id and the columns that ``compute`` makes of the texts.

    ``schema`` names the columns after the id. The id column keeps its type.
    """
    key = texts.schema[0]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(v if isinstance(v, pa.Array) else pa.array(v) for v in made.values())],
                names=[batch.schema.names[0], *made],
            )

    return map_batches(texts, run, f"`{key.name}` {key.dataType.simpleString()}, {schema}")


def keep_rows(documents: DataFrame, text: str, wanted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text ``wanted`` accepts, with all their columns as they were."""
    at = documents.columns.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted(batch.column(at)), pa.bool_()))

    ship_package(documents.sparkSession)
    return documents.mapInArrow(run, documents.schema)


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by their first column so that no group is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1], "left"))
        if held and keys[0] != held[-1].column(0)[-1].as_py():
            yield pa.Table.from_batches(held)
            held = []
        if last and (held or last):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder below the shared work folder and read them back.

    This cuts the lineage: a lost executor costs its running tasks only.
    """
    spark: SparkSession = rows.sparkSession
    path = new_location(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It deletes them once the driver's JVM has collected their plans, which can
    take half an hour where the driver has little to do. The plan of the last
    job is held until another one has run.
    """
    spark.range(1).count()
    gc.collect()
    spark.sparkContext._jvm.System.gc()
