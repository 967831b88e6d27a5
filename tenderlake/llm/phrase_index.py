"""Positional inverted index over documents, searched for phrases of benchmark items.

The index is cut by document: each of its rows holds the postings of some
documents, every term with the positions of all its occurrences. A search sends
the test phrases to all rows, so nothing is shuffled and no term, however
common, gathers in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.llm import tokens
from tenderlake.llm.batches import map_batches, written

#: Bytes of text whose postings make one row of the index; a longer document is a row of its own.
SHARD_BYTES = 1 << 20
#: Words of test phrases that are searched for in one pass over the index.
BLOCK_WORDS = 1_000_000

_INDEX = "shard string, doc_ids array<{id}>, first binary, terms binary, at binary, positions binary"


@dataclass
class Phrases:
    """Windows of test items: ``words[start : start + size]`` belongs to item ``item``."""

    items: list[str | None]
    words: np.ndarray
    start: np.ndarray
    size: np.ndarray
    item: np.ndarray


def _word_list(column: pa.Array, piece_bytes: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for row, end, data, at in tokens.pieces(column, piece_bytes):
        words = tokens.split_words(tokens.lowered(data), at, tokens.ALPHANUMERIC)
        yield row, end, tokens.word_hashes(words), words.first


def build(documents: DataFrame) -> DataFrame:
    """Index the whole text of every document and write the index to the shared work folder.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    A to Z in lower case. A null text has no words.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words, first in _word_list(batch.column(1), SHARD_BYTES):
                order = np.argsort(words, kind="stable")
                sorted_words = words[order]
                at = np.flatnonzero(np.concatenate([[True], sorted_words[1:] != sorted_words[:-1]])) if len(words) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": [uuid.uuid4().hex],
                        "doc_ids": pa.ListArray.from_arrays([0, end - row], batch.column(0).slice(row, end - row)),
                        "first": [first.astype(np.int64).tobytes()],
                        "terms": [sorted_words[at].tobytes()],
                        "at": [np.append(at, len(words)).astype(np.int64).tobytes()],
                        "positions": [order.astype(np.uint32).tobytes()],
                    }
                )

    key = documents.schema["doc_id"].dataType.simpleString()
    return written(map_batches(documents.select("doc_id", "text"), run, _INDEX.format(id=key)), "phrase-index")


def _phrases(items: list[tuple[str | None, str | None]], window: int) -> Phrases:
    words, start, size, owner, before = [], [], [], [], 0
    for row, _, hashes, first in _word_list(pa.array([text for _, text in items], pa.string()), 1 << 62):
        counts = np.diff(first)
        n = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
        at = np.concatenate([[0], np.cumsum(n)])
        start.append(before + np.repeat(first[:-1] - at[:-1], n) + np.arange(at[-1]))
        size.append(np.repeat(np.minimum(counts, window), n))
        owner.append(row + tokens.owners(at))
        words.append(hashes)
        before += len(hashes)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return Phrases([i for i, _ in items], join(words, np.uint64), join(start, np.int64), join(size, np.int64), join(owner, np.int64))


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    """The test items in blocks of bounded size, one held by the driver at a time."""
    held, words = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        held.append((item, text))
        words += len(text or "") // 2 + 1
        if words >= BLOCK_WORDS:
            yield _phrases(held, window)
            held, words = [], 0
    yield _phrases(held, window)


def find(terms: np.ndarray, at: np.ndarray, positions: np.ndarray, first: np.ndarray, phrases: Phrases, window: int, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of the phrases in one row of the index: phrase numbers and first word positions.

    Each phrase starts from the postings of its rarest term. The postings of
    its other terms, moved back by their offsets, are intersected with that
    list from the rarest to the commonest. With ``slop``, a term may stand that
    many words before or after its exact place.
    """
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(terms) or not len(phrases.start):
        return nothing
    term = np.minimum(np.searchsorted(terms, phrases.words), len(terms) - 1)
    frequency = np.where(terms[term] == phrases.words, np.diff(at)[term], 0)
    # Places past the end of a short phrase count as found everywhere.
    padded = sliding_window_view(np.append(frequency, np.zeros(window, np.int64)), window)[phrases.start]
    padded = np.where(np.arange(window) < phrases.size[:, None], padded, np.iinfo(np.int64).max)
    phrase = np.flatnonzero(padded.min(1) > 0)
    if not len(phrase):
        return nothing
    order = np.argsort(padded[phrase], 1, kind="stable")
    rarest = term[phrases.start[phrase] + order[:, 0]]
    n = at[rarest + 1] - at[rarest]
    row = np.repeat(np.arange(len(phrase)), n)
    place = np.repeat(at[rarest] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
    begin = positions[place].astype(np.int64) - order[row, 0]
    postings = (np.repeat(np.arange(len(terms)), np.diff(at)) << 32) | positions
    size = phrases.size[phrase]
    document = np.searchsorted(first, begin, "right")
    fits = (begin >= 0) & (begin + size[row] <= first[np.minimum(document, len(first) - 1)])
    row, begin = row[fits], begin[fits]
    for k in range(1, window):
        offset = order[row, k]
        inside = offset < size[row]
        wanted = (term[phrases.start[phrase[row]] + np.where(inside, offset, 0)] << 32) | (begin + np.where(inside, offset, 0))
        next_one = postings[np.minimum(np.searchsorted(postings, wanted - slop), len(postings) - 1)]
        found = ~inside | ((next_one >= wanted - slop) & (next_one <= wanted + slop))
        row, begin = row[found], begin[found]
    return phrase[row], begin


def search(index: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 0) -> DataFrame:
    """Which test items occur in each indexed document, and how many of its words they cover.

    An item (``item_id``, ``text``) occurs if any ``window`` consecutive words
    of it do; a shorter item occurs as a whole, an item without words never.
    ``slop`` above 0 also finds near matches, see ``find``. Returns for every
    document ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence) and
    ``item_ids`` (distinct, in string order; items without an id are left out).
    """
    key = index.schema["doc_ids"].dataType.elementType.simpleString()
    spark = index.sparkSession

    def searcher(shared):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases = shared.value
            for batch in batches:
                for row in range(batch.num_rows):
                    read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
                    first = read("first", np.int64)
                    phrase, begin = find(read("terms", np.uint64), read("at", np.int64), read("positions", np.uint32), first, phrases, window, slop)
                    edges = np.zeros(first[-1] + 1, np.int64)
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, begin + phrases.size[phrase], -1)
                    covered = np.flatnonzero(edges.cumsum()[:-1] > 0)
                    hit_at = np.searchsorted(covered, first)
                    pairs = np.unique(np.stack([np.searchsorted(first, begin, "right") - 1, phrases.item[phrase]]), axis=1)
                    item_at = np.searchsorted(pairs[0], np.arange(len(first)))
                    documents = len(first) - 1
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([batch.column("shard")[row].as_py()] * documents),
                            pa.array(np.arange(documents, dtype=np.int32)),
                            batch.column("doc_ids")[row].values,
                            pa.array(np.diff(first)),
                            pa.ListArray.from_arrays(pa.array(hit_at, pa.int32()), pa.array((covered - np.repeat(first[:-1], np.diff(hit_at))).astype(np.int32))),
                            pa.ListArray.from_arrays(pa.array(item_at, pa.int32()), pa.array([phrases.items[i] for i in pairs[1]], pa.string())),
                        ],
                        names=["shard", "place", "doc_id", "n_words", "hits", "items"],
                    )

        return run

    found = None
    for phrases in _blocks(benchmark, window):
        part = map_batches(index, searcher(spark.sparkContext.broadcast(phrases)), f"shard string, place int, doc_id {key}, n_words bigint, hits array<int>, items array<string>")
        found = part if found is None else found.unionAll(part)
    return (
        found.groupBy("shard", "place")
        .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items"))
        .select(
            "doc_id",
            "n_words",
            F.size(F.array_distinct("hits")).cast("bigint").alias("n_hit"),
            F.array_sort(F.array_distinct(F.array_compact("items"))).alias("item_ids"),
        )
    )


def contaminated(words_per_hit: int = 20) -> Column:
    """Condition on the columns of ``search``: at least one word in ``words_per_hit`` is benchmark text."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))


def keep_clean(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, all their columns unchanged.

    Documents are told apart by their texts, so their ids may be null or repeated.
    """
    key = F.md5(F.col("text").cast("binary"))
    found = search(build(documents.select(key.alias("doc_id"), "text")), benchmark, **options).where(contaminated()).select(F.col("doc_id").alias("found_key")).distinct()
    return documents.join(found, key == F.col("found_key"), "left_anti")
