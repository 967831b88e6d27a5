"""Passages that documents share, found by recompression, and removed from all but the first.

A text is read as a string of words and shortened in rounds. First every run of
one word gets a name, then in each round all neighbouring names of which the
first falls on one side and the second on the other side of a coin are replaced
by a name for the pair. Names are hashes of what they stand for. So every task
names equal runs and pairs alike, without a dictionary that the tasks would
have to share, and equal passages get the same names, except near their ends,
where a name may also depend on words outside.

For each name the words are known that it depends on. A window of words that
holds them all holds the name wherever it occurs. Every window is filed under
the name of its longest such part. Windows whose part occurs in one document
only can't repeat elsewhere and are done with; the others are compared in full.
A window without a long enough part is filed under its own hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.llm import tokens
from tenderlake.llm.batches import free_shuffles, map_batches, written

#: Rounds in which pairs are named. Later names depend on more words than most windows have.
ROUNDS = 4
#: Words that a part must have for windows to be filed under it.
LEAST_WORDS = 3

_RUN, _PAIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_FAR = 1 << 40


def parts(words: np.ndarray, document: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Names of the pairs of each round, their numbers of words, and the first and the end word they depend on.

    ``words`` are hashes, ``document`` says which document each is in.
    """
    begin = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (document[1:] != document[:-1])]))
    size = np.diff(begin, append=len(words))
    name, document = words[begin], document[begin]
    name = np.where(size > 1, tokens.mixed(name + size.astype(np.uint64) * _RUN), name)
    # A run depends on the words next to it, which differ.
    low, high = begin - 1, begin + size + 1
    for level in range(ROUNDS):
        apart = document[1:] != document[:-1]
        low[np.concatenate([[True], apart])] = -_FAR
        high[np.concatenate([apart, [True]])] = _FAR
        first = (tokens.mixed(name + np.uint64(level)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(first[:-1] & ~first[1:] & ~apart)
        # Names that stay single do so because of the one after or before them.
        stays = np.ones(len(name), bool)
        stays[pair] = stays[pair + 1] = False
        after, before = np.flatnonzero(stays[:-1] & first[:-1]), np.flatnonzero(stays[1:] & ~first[1:]) + 1
        new_low, new_high = low.copy(), high.copy()
        for of, other in ((after, after + 1), (before, before - 1), (pair, pair + 1)):
            new_low[of], new_high[of] = np.minimum(low[of], low[other]), np.maximum(high[of], high[other])
        name, size = name.copy(), size.copy()
        name[pair] = tokens.mixed(name[pair] * _PAIR + name[pair + 1])
        size[pair] += size[pair + 1]
        yield name[pair], size[pair], new_low[pair], new_high[pair]
        stays[pair] = True
        name, size, low, high, document = name[stays], size[stays], new_low[stays], new_high[stays], document[stays]


def filed_windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``size`` words: document, place in it, the name each is filed under, and a hash.

    ``hashes`` are those of the words and ``first`` says where each document's
    words begin. The hash is 0 if it is the name itself.
    """
    window, at = tokens.windows(hashes, first, size)
    document = tokens.owners(at)
    place = np.arange(len(window)) - at[document]
    best = np.zeros(len(hashes), np.uint64)
    if len(hashes):
        for name, words, low, high in parts(hashes, tokens.owners(first)):
            fits = np.flatnonzero((words >= LEAST_WORDS) & (high - low <= size))
            rank = (words[fits].astype(np.uint64) << np.uint64(59)) | (name[fits] >> np.uint64(5))
            start, room = high[fits] - size, low[fits] - high[fits] + size + 1
            for k in range(int(room.max(initial=0))):
                inside = room > k
                np.maximum.at(best, np.maximum(start[inside] + k, 0), rank[inside])
    long = np.diff(first)[document] >= size
    document, place, window = document[long], place[long], window[long]
    name = best[first[document] + place]
    return document, place, np.where(name == 0, window, name), np.where(name == 0, np.uint64(0), window)


def _segments(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Neighbouring windows of a document filed under the same name: row, place of the first, name, offsets, hashes."""
    for row, _, data, at in tokens.pieces(column):
        words = tokens.split_words(data, at)
        document, place, name, window = filed_windows(tokens.word_hashes(words), words.first, size)
        if len(name):
            begin = np.flatnonzero(np.concatenate([[True], (name[1:] != name[:-1]) | (document[1:] != document[:-1])]))
            yield document[begin] + row, place[begin], name[begin], np.append(begin, len(name)), window


def shared_names(documents: DataFrame, size: int) -> DataFrame:
    """For every ``doc_id``, the names that other ones also have windows under."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, name, _, _ in _segments(batch.column(1), size):
                yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), batch.column(0).take(pa.array(row))], names=["name", "doc_id"])

    every = Window.partitionBy("name")
    names = map_batches(documents.select("doc_id", "text"), run, f"name bigint, doc_id {documents.schema['doc_id'].dataType.simpleString()}")
    met = names.withColumns({"least": F.min("doc_id").over(every), "most": F.max("doc_id").over(every)}).where("least < most")
    return met.groupBy("doc_id").agg(F.collect_set("name").alias("names"))


def repeated_windows(documents: DataFrame, size: int = 13) -> DataFrame:
    """For every document with windows that also start in one with a smaller id, the places of these windows.

    Returns ``doc_id``, ``text_key`` (the hash of the text) and ``places``. Names
    are compared first, as there are fewer of them than windows. What is filed
    under one name meets in one task, where it is sorted and not held in memory.
    """
    texts = documents.where("doc_id is not null and text is not null")
    shared = written(shared_names(texts, size), "shared-names")
    free_shuffles(documents.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = lambda name, row: tokens.mixed(name + row.astype(np.uint64) * _RUN)
        for batch in batches:
            names = batch.column(3)
            wanted = np.sort(of(names.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(names)), names.value_lengths().to_numpy(zero_copy_only=False))))
            for row, place, name, at, window in _segments(batch.column(2), size):
                own = of(name, row)
                hit = wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own
                n = np.diff(at)
                rows = pa.array(row[hit])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n[hit])]), pa.int32()), pa.array(window[np.repeat(hit, n)].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name[hit].view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place[hit], pa.int32()), lists],
                    names=["name", "doc_id", "text_key", "place", "windows"],
                )

    ids = documents.schema["doc_id"].dataType.simpleString()
    met = texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text").join(shared, "doc_id")
    filed = map_batches(met, run, f"name bigint, doc_id {ids}, text_key bigint, place int, windows array<bigint>").repartition("name")
    each = filed.select("name", "doc_id", "text_key", "place", F.posexplode("windows").alias("next", "window"))
    later = each.withColumn("least", F.min("doc_id").over(Window.partitionBy("name", "window"))).where("least < doc_id")
    return later.groupBy("doc_id", "text_key").agg(F.collect_list(F.col("place") + F.col("next")).alias("places"))


def remove_repeats(documents: DataFrame, size: int = 13) -> DataFrame:
    """Every document without the words of passages that a document with a smaller id also has.

    A passage is ``size`` words or more, compared as they are; words are what
    lies between ASCII white space. All passages are judged before any is
    removed. Returns ``doc_id``, ``text`` (the kept words with single spaces
    between them), ``n_words`` and ``n_removed`` for every row.

    Null, empty and short texts keep what words they have. Rows with the same
    id take nothing from each other, and rows without an id neither lose words
    nor make others lose any. An empty table gives no rows. Other columns are
    not looked at.
    """
    found = written(repeated_windows(documents, size), "repeated-windows").select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "places")
    free_shuffles(documents.sparkSession)
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    joined = rows.join(found, (rows["doc_id"] == found["found_id"]) & (rows["text_key"] == found["found_key"]), "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            places = batch.column(2)
            for k, text in enumerate(batch.column(1)):
                words = (text.as_py() or "").encode().split()  # of bytes, split() knows the ASCII white space only
                n_words.append(len(words))
                if places[k].is_valid:
                    kept = np.ones(len(words), bool)
                    kept[(places[k].values.to_numpy()[:, None] + np.arange(size)).ravel()] = False
                    words = list(compress(words, kept))
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(joined.select("doc_id", "text", "places"), run, f"doc_id {ids}, text string, n_words bigint, n_removed bigint")
