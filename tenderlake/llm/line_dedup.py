"""Removal of lines that many documents share, with a store of line counts that grows by batches.

The store holds runs of line keys with their document counts, each one dealt out
and sorted by key. A new batch first drops
the keys already known to be common, then adds a run of its own. When a level
has ``FAN_IN`` runs they are compacted into one run of the next level, and keys
that reach the threshold move to the common runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm import tokens
from tenderlake.llm.batches import map_batches, written
from tenderlake.session import new_location

#: Runs of one level that are compacted into one run of the next.
FAN_IN = 4


def line_keys(documents: DataFrame) -> DataFrame:
    """One row per line that is not blank: ``doc_id``, ``text_key``, ``line`` (from 0), ``key``.

    ``key`` is a 64-bit hash of the line without ASCII white space at its ends
    and with A to Z in lower case. ``text_key`` tells apart rows that share an id.
    """
    ids = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, at in tokens.pieces(batch.column(2)):
                feeds = np.flatnonzero(data == 10)
                begin = np.unique(np.concatenate([at[:-1], feeds + 1]))
                # Where texts meet, the place belongs to the last one: the others have a blank line there.
                owner = np.searchsorted(at[:-1], begin, "right") - 1
                line = np.searchsorted(feeds, begin) - np.searchsorted(feeds, at[owner])
                stop = np.append(begin[1:], len(data))
                solid = np.flatnonzero(tokens.looked_up(data, tokens.NOT_SPACE))
                low, high = np.searchsorted(solid, begin), np.searchsorted(solid, stop)
                full = np.flatnonzero(low < high)
                key = tokens.span_hashes(tokens.lowered(data), solid[low[full]], solid[high[full] - 1] + 1)
                take = pa.array(row + owner[full])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), pa.array(line[full].astype(np.int32)), pa.array(key.view(np.int64))],
                    names=["doc_id", "text_key", "line", "key"],
                )

    return map_batches(documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), run, f"doc_id {ids}, text_key bigint, line int, key bigint")


class LineStore:
    """Document counts of line keys over all batches added so far."""

    def __init__(self, spark: SparkSession, least_documents: int = 10):
        self.spark, self.least = spark, least_documents
        self.levels: list[list[str]] = []
        self.common: list[str] = []

    def _save(self, rows: DataFrame, kind: str) -> str:
        """Write a sorted run and return its folder."""
        path = new_location(self.spark, f"line-{kind}")
        rows.repartition("key").sortWithinPartitions("key").write.parquet(path)
        return path

    def add(self, lines: DataFrame) -> None:
        """Count the lines of a batch of documents; a document must not be split over batches."""
        counts = lines.select("doc_id", "text_key", "key").distinct().groupBy("key").agg(F.count("*").alias("documents"))
        if self.common:
            counts = counts.join(self.spark.read.parquet(*self.common), "key", "left_anti")
        self._put(counts, 0)

    def _put(self, counts: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self._save(counts, "counts"))
        if len(self.levels[level]) == FAN_IN:
            merged = self._merge([self.levels[level]])
            self.levels[level] = []
            self._put(merged.where(F.col("documents") < self.least), level + 1)

    def _merge(self, levels: list[list[str]]) -> DataFrame:
        """Sum the counts of runs and put keys at the threshold into a new common run."""
        merged = self.spark.read.parquet(*(run for level in levels for run in level)).groupBy("key").agg(F.sum("documents").alias("documents"))
        self.common.append(self._save(merged.where(F.col("documents") >= self.least).select("key"), "common"))
        return merged

    def common_keys(self) -> DataFrame:
        """Distinct keys of the lines that enough documents have."""
        if any(self.levels):
            merged = self._merge(self.levels)
            self.levels = [[], []]
            self._put(merged.where(F.col("documents") < self.least), 1)
        return self.spark.read.parquet(*self.common).distinct() if self.common else self.spark.createDataFrame([], "key bigint")


def drop_lines(documents: DataFrame, lines: DataFrame, common: DataFrame) -> DataFrame:
    """Remove every line whose key is common and join the others by line feeds.

    Returns ``doc_id``, ``text``, ``n_lines`` (before) and ``n_dropped`` for
    every row. A null or empty text is one empty line, which stays.
    """
    ids = documents.schema["doc_id"].dataType.simpleString()
    found = (
        lines.join(common, "key", "left_semi")
        .groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
        .agg(F.collect_set("line").alias("dropped"))
    )
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    joined = rows.join(found, rows["doc_id"].eqNullSafe(found["found_id"]) & (rows["text_key"] == found["found_key"]), "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, dropped in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                text = text or ""
                n_lines.append(text.count("\n") + 1)
                n_dropped.append(len(dropped or ()))
                if dropped:
                    gone = set(dropped)
                    text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])

    return map_batches(joined.select("doc_id", "text", "dropped"), run, f"doc_id {ids}, text string, n_lines bigint, n_dropped bigint")


def deduplicate(batches: Iterable[DataFrame], least_documents: int = 10) -> DataFrame:
    """Count the lines of all batches of documents, then drop the common ones from all of them."""
    store, documents, lines = None, [], []
    for batch in batches:
        store = store or LineStore(batch.sparkSession, least_documents)
        documents.append(batch)
        lines.append(written(line_keys(batch), "line-keys"))
        store.add(lines[-1])
    return drop_lines(reduce(DataFrame.unionAll, documents), reduce(DataFrame.unionAll, lines), store.common_keys())
