"""Short codes for vectors, learnt and assigned in whole numbers.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry of a codebook for its position. Everything is computed in integers,
so the codes are the same on every cluster and in every order of the rows.

The nearest entry is found without computing most distances. Some entries of the
first codebooks serve as pivots. The distances of every part to the pivots are
computed once and stored with it. In each round the distances between pivots and
entries give lower bounds for all distances of a part (by the triangle
inequality): the entry with the lowest bound is evaluated first, and then only
those entries whose bounds don't exceed what it came to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import map_batches, written

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Scaled components are kept within plus and minus this, so that squared distances fit 64 bits.
LARGEST = 1 << 25
#: Pivots of each part position.
PIVOTS = 12
#: Vectors whose distance bounds are in memory at once.
BLOCK_ROWS = 1024
#: More than the rounding error of a bound, as a share of the distances it comes from.
ROUNDING = 1e-6


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of integer rows, exactly."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart, dtype=np.int64)


@dataclass
class Codebook:
    """Entries for one part position, with its pivots and their distances to the entries."""

    entries: np.ndarray
    pivots: np.ndarray

    def __post_init__(self):
        self.to_pivots = to_pivots(self.entries, self.pivots)

    def nearest(self, parts: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of every part, the lowest of equal ones, and the squared distance.

        ``near`` has the distances of the parts to the pivots.
        """
        bound = np.zeros((len(parts), len(self.entries)), np.float32)
        for k in range(len(self.pivots)):
            np.maximum(bound, np.abs(near[:, k, None] - self.to_pivots[None, :, k]), out=bound)
        first = bound.argmin(1)
        reached = np.sqrt(distances(parts, self.entries[first]).astype(np.float64))
        slack = ROUNDING * (near.max(1) + self.to_pivots.max() + reached)
        row, entry = np.nonzero(bound <= (reached + slack)[:, None])
        exact = distances(parts[row], self.entries[entry])
        least = np.minimum.reduceat(exact, np.searchsorted(row, np.arange(len(parts))))
        hit = np.flatnonzero(exact == least[row])[::-1]
        found = np.empty(len(parts), np.int64)
        found[row[hit]] = entry[hit]  # of repeated rows the last counts, which has the lowest entry
        return found, least


def to_pivots(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every row to every pivot."""
    return np.stack([np.sqrt(distances(rows, pivot[None]).astype(np.float64)) for pivot in pivots], 1).astype(np.float32)


def spread_out(entries: np.ndarray, wanted: int) -> np.ndarray:
    """Entries that are far from each other: each next one is the farthest from those before."""
    chosen, near = [0], distances(entries, entries[:1])
    while len(chosen) < min(wanted, len(entries)):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, distances(entries, entries[chosen[-1:]]))
    return entries[chosen]


def scaled(column: pa.Array) -> np.ndarray:
    """The vectors of a column without nulls as rows of integers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(column), len(values) // max(len(column), 1))


def _blocks(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches with their vectors and pivot distances as arrays of (row, part, ...)."""
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK_ROWS):
            some = batch.slice(low, BLOCK_ROWS)
            shaped = lambda name: some.column(name).flatten().to_numpy().reshape(some.num_rows, parts, -1)
            yield some, shaped("vector").astype(np.int64), shaped("near")


def encode(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """The code of every vector and how far it is from what the code stands for.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. The codebooks start
    as the parts of the vectors with the smallest ids; rows without an id come
    last. In each round every entry becomes the mean, rounded down, of the parts
    nearest to it; unused entries stay. Returns ``vec_id``, ``code`` (two
    hexadecimal digits a part), ``error`` (squared distance), ``label_error``
    (the sum of all errors of the same label, null labels together; null if it
    doesn't fit 64 bits) and ``codebooks_sha256``.

    Left out are null vectors, those with null or non-finite components, and
    those whose length differs from that of the first vector. Rows that repeat
    an id are encoded one by one. Components beyond ``LARGEST / SCALE`` count as
    that. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.select("vec_id", "label", "embedding").where(finite & (F.size("embedding") > 0))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow().column(0).combine_chunks()
    size = len(first[0]) if len(first) else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    width = size // parts
    first = first.filter(pc.equal(pc.list_value_length(first), size))
    start = scaled(first).reshape(-1, parts, width)
    books = [Codebook(start[:, p], spread_out(start[:, p], PIVOTS)) for p in range(parts)] if len(start) else []
    pivots = [book.pivots for book in books]

    def prepare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = scaled(batch.column(2))
                near = np.concatenate([to_pivots(rows[:, p * width : (p + 1) * width], pivots[p]) for p in range(parts)], 1)
                lists = lambda values: pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists(rows.astype(np.int32)), lists(near)], names=["vec_id", "label", "vector", "near"])

    kinds = ", ".join(f"{name} {kept.schema[name].dataType.simpleString()}" for name in ("vec_id", "label"))
    table = written(map_batches(kept.where(F.size("embedding") == size), prepare, f"{kinds}, vector array<int>, near array<float>"), "vectors")
    for _ in range(rounds if books else 0):
        books = _moved(table, books)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.entries.ravel().tolist()).encode()).hexdigest()
    shared = spark.sparkContext.broadcast(books)

    def codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, near in _blocks(batches, parts):
            found = [book.nearest(rows[:, p], near[:, p]) for p, book in enumerate(shared.value)]
            code = [bytes(x).hex() for x in np.stack([x for x, _ in found], 1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(code, pa.string()), pa.array(sum(x for _, x in found))], names=["vec_id", "label", "code", "error"])

    coded = written(map_batches(table, codes, f"{kinds}, code string, error bigint"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["of"])).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def _moved(table: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """The codebooks after one round: every used entry is the mean of the parts nearest to it."""
    parts, (entries, width) = len(books), books[0].entries.shape
    shared = table.sparkSession.sparkContext.broadcast(books)

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, total = np.zeros(parts * entries, np.int64), np.zeros((width, parts * entries), np.int64)
        for _, rows, near in _blocks(batches, parts):
            for p, book in enumerate(shared.value):
                slot = book.nearest(rows[:, p], near[:, p])[0] + p * entries
                members += np.bincount(slot, minlength=len(members))
                for k in range(width):
                    total[k] += np.bincount(slot, rows[:, p, k], len(members)).astype(np.int64)
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, members[used], *total[:, used])], names=["slot", "members", *(f"c{k}" for k in range(width))])

    columns = ["members", *(f"c{k}" for k in range(width))]
    sums = map_batches(table, gather, ", ".join(f"{name} bigint" for name in ["slot", *columns]))
    found = sums.groupBy("slot").agg(*(F.sum(name).alias(name) for name in columns)).toArrow().to_pandas().to_numpy(np.int64)
    new = np.concatenate([book.entries for book in books])
    new[found[:, 0]] = found[:, 2:] // found[:, 1:2]
    return [Codebook(new[p * entries : (p + 1) * entries], book.pivots) for p, book in enumerate(books)]
