"""Token ids of documents in grammar-compressed files, readable document by document."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm import grammar, tokens
from tenderlake.llm.batches import map_batches
from tenderlake.session import new_location

#: Bytes of text whose ids make one block of a file; a longer document is a block of its own.
BLOCK_BYTES = 1 << 21
#: Different words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 2_000_000
#: What may follow a word without becoming part of it.
STOPS = ".,;:!?*#$%&|"
#: Bytes that are part of a word; the tokenizer itself deals with other white space.
_IN_WORD = (np.arange(256) != 0x20) & (np.arange(256) != 0x0A)
_STOP = np.isin(np.arange(256), list(STOPS.encode()))
_LETTER = tokens.ALPHANUMERIC & (np.arange(256) > 0x39) & (np.arange(256) < 0x80)

_BLOCK = "part int, block int, doc_ids array<{id}>, base int, rules binary, lengths binary, symbols binary, at binary, n_tokens bigint"


class WordEncoder:
    """Encode texts with a tokenizer, each different word only once where that gives the same ids.

    It does if the tokenizer drops white space, ignores case and splits letters
    from stops, which a probe finds out. Otherwise whole texts are encoded.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.size = max(self.tokenizer.get_vocab_size(), end_id + 1)
        self.end_id = end_id
        # Ids that end a word, in vocabularies that mark them.
        mark = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        self.last = np.zeros(self.size, bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if mark and token.endswith(mark)]] = True
        whole, parts = self._ids(["Some wOrds,  and\n(one) more!?"])[0], self._ids(["some", "words", ",", "and", "(one)", "more", "!?"])
        self.by_word = whole == sum(parts, [])
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words and how many each has, encoded many to a text, which is quicker than one by one."""
        flat, counts = [], []
        for low in range(0, len(words), 500):
            some = words[low : low + 500]
            ids = np.array(self._ids([" ".join(some)])[0], np.uint32)
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) != len(some):
                single = self._ids(some)
                ids, ends = np.fromiter(chain.from_iterable(single), np.uint32), np.cumsum([len(x) for x in single])
            flat.append(ids)
            counts.append(np.diff(ends, prepend=0))
        return np.concatenate([np.zeros(0, np.uint32), *flat]), np.concatenate([np.zeros(0, np.int64), *counts])

    def _forget(self) -> None:
        # Known words by ascending hash, and the number of each; number 0 is the end of a text.
        self.known = np.full(1, np.iinfo(np.uint64).max)
        self.number = np.zeros(1, np.int32)
        self.at = np.array([0, 1], np.int32)
        self.flat = np.array([self.end_id], np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of new words, given by ascending hash."""
        # Letters before U+0130 stay single letters in lower case.
        plain = np.fromiter((word.isalpha() and max(word) < "\u0130" for word in words), bool, len(words))
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        flat, counts = self._word_ids([words[k] for k in order[: plain.sum()]])
        other = self._ids([words[k] for k in order[plain.sum() :]])
        number = np.empty(len(words), np.int32)
        number[order] = np.arange(len(words)) + len(self.at) - 1
        place = np.searchsorted(self.known, hashes)
        self.number = np.insert(self.number, place, number)
        self.known = np.insert(self.known, place, hashes)
        self.at = np.concatenate([self.at, np.cumsum([*counts, *map(len, other)], dtype=np.int32) + self.at[-1]])
        self.flat = np.concatenate([self.flat, flat, np.fromiter(chain.from_iterable(other), np.uint32)])

    def _numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each known word, and which words are not known."""
        place = np.searchsorted(self.known, hashes)
        return self.number[place], self.known[place] != hashes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and the offsets of the texts.

        Words are told apart by 64-bit hashes of their bytes in lower case.
        """
        if not self.by_word:
            ids = [[*x, self.end_id] for x in self._ids([text or "" for text in texts.to_pylist()])]
            return np.fromiter(chain.from_iterable(ids), np.uint32), np.cumsum([0, *map(len, ids)])
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        data, text_at = tokens.utf8_bytes(texts)
        found = []
        for row, _, piece, at in tokens.pieces(texts):
            lowered = tokens.lowered(piece)
            start, end, counts = split_stops(tokens.split_words(lowered, at, _IN_WORD))
            found.append((tokens.span_hashes(lowered, start, end), start + text_at[row], end - start, counts))
        if not found:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        hashes, start, size, counts = map(np.concatenate, zip(*found, strict=True))
        number, new = self._numbers(hashes)
        if new.any():
            some, where = np.unique(hashes[new], return_index=True)
            where = np.flatnonzero(new)[where]
            raw = data.tobytes()
            self._learn(some, [raw[a : a + n].decode() for a, n in zip(start[where].tolist(), size[where].tolist(), strict=True)])
            number[new], _ = self._numbers(hashes[new])
        ends = np.cumsum(counts)
        number = np.insert(number, ends, 0)
        begin = self.at[number]
        n = self.at[number + 1] - begin
        total = np.cumsum(n, dtype=np.int64)
        ids = self.flat[np.repeat(begin - total + n, n) + np.arange(total[-1])]
        return ids, np.append(0, total[ends + np.arange(len(ends))])


def split_stops(words: tokens.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the stops off the ends of words that else have ASCII letters only.

    Returns where the parts begin and end, and how many each text has.
    """
    place = np.arange(1, len(words.data) + 1, dtype=np.int32)
    no_stop = np.maximum.accumulate(np.where(tokens.looked_up(words.data, _STOP).view(bool), 0, place)) if len(place) else place
    others = np.append(0, np.cumsum(tokens.looked_up(words.data, ~_LETTER), dtype=np.int32))
    stem_end = np.maximum(no_stop[words.end - 1], words.start)
    cut = (stem_end > words.start) & (stem_end < words.end) & (others[stem_end] == others[words.start])
    parts = 1 + cut
    start, end = np.repeat(words.start, parts), np.repeat(words.end, parts)
    after = np.append(0, np.cumsum(parts))
    stops = after[1:][cut] - 1
    start[stops] = end[stops - 1] = stem_end[cut]
    return start, end, np.diff(after[words.first])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, end_id: int) -> WordEncoder:
    """A worker process keeps its encoder from task to task."""
    return WordEncoder(tokenizer_json, end_id)


def write(documents: DataFrame, tokenizer_file: str, end_id: int, path: str | None = None, order: Column | None = None) -> str:
    """Write the ids of every whole text in ``order`` and return the folder.

    Without an order, documents come in ascending ``doc_id`` order.

    Each document's ids end with ``end_id``; a null text has that id alone.
    Rows without a ``doc_id`` come first. Equal ids are ordered by the hash of
    their texts. The files are Parquet with one row per block of documents:
    ``part`` and ``block`` give the order, the rest is a ``grammar.Packed``.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = _encoder(shared.value, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, end, _, _ in tokens.pieces(batch.column(1), BLOCK_BYTES):
                ids, at = encoder.encode(batch.column(1).slice(row, end - row))
                packed = grammar.pack(ids, at, encoder.size)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part], pa.int32()),
                        "block": pa.array([block], pa.int32()),
                        "doc_ids": pa.ListArray.from_arrays([0, end - row], batch.column(0).slice(row, end - row)),
                        "base": pa.array([packed.base], pa.int32()),
                        "rules": [packed.rules.tobytes()],
                        "lengths": [packed.lengths.astype(np.uint32).tobytes()],
                        "symbols": [packed.symbols.astype(np.uint32 if packed.base + len(packed.rules) > 1 << 16 else np.uint16).tobytes()],
                        "at": [packed.at.tobytes()],
                        "n_tokens": pa.array([len(ids)], pa.int64()),
                    }
                )
                block += 1

    if order is None:
        ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    else:
        ordered = documents.select("doc_id", "text", order.alias("turn")).repartitionByRange("turn").sortWithinPartitions("turn").select("doc_id", "text")
    path = path or new_location(spark, "token-files")
    map_batches(ordered, run, _BLOCK.format(id=documents.schema["doc_id"].dataType.simpleString())).write.parquet(path)
    return path


def _packed(batch: pa.RecordBatch, row: int) -> grammar.Packed:
    read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
    base, rules = batch.column("base")[row].as_py(), read("rules", np.uint32).reshape(-1, 2)
    return grammar.Packed(base, rules, read("lengths", np.uint32), read("symbols", np.uint32 if base + len(rules) > 1 << 16 else np.uint16), read("at", np.int64))


def _read(blocks: DataFrame, columns: str, describe) -> DataFrame:
    """One row per document: its place in the files, its id and what ``describe`` makes of its ids."""
    key = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                packed = _packed(batch, row)
                ids = grammar.unpack(packed, packed.symbols)
                ends = np.concatenate([[0], np.cumsum(np.where(packed.symbols < packed.base, 1, np.append(packed.lengths, 0)[np.maximum(packed.symbols.astype(np.int64) - packed.base, -1)]))])
                at = ends[packed.at]
                n = len(at) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("part")[row].as_py()] * n, pa.int32()), pa.array([batch.column("block")[row].as_py()] * n, pa.int32()), batch.column("doc_ids")[row].values, pa.array(at[:-1]), pa.array(np.diff(at)), describe(ids, at)],
                    names=["part", "block", "doc_id", "offset", "n_tokens", columns.split()[0]],
                )

    return map_batches(blocks, run, f"part int, block int, doc_id {key}, offset bigint, n_tokens bigint, {columns}")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every document in the files."""
    ids = lambda ids, at: pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int64)))
    return _read(spark.read.parquet(path), "ids array<bigint>", ids).select("doc_id", "ids")


def summary(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids stand in the files, how many there are, and their checksum.

    Read back from the files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers).
    """
    blocks = spark.read.parquet(path)
    checksums = lambda ids, at: pa.array([zlib.crc32(ids[a:b].astype("<u4", copy=False)) for a, b in zip(at[:-1], at[1:], strict=True)], pa.int64())
    # Running sums in two steps, so that no task sees more than the parts or one part's blocks.
    sizes = blocks.select("part", "block", "n_tokens")
    before = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = sizes.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("block_start")).join(parts, "part")
    return _read(blocks, "ids_crc32 bigint", checksums).join(starts, ["part", "block"]).select("doc_id", (F.col("part_start") + F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
