"""Alignment of the tokens that two tokenizers make of the same texts.

Where a token of both ends at the same byte, the text falls into groups. The
tokens of a group correspond to each other. In how many documents two ids do so
tells which id of one vocabulary stands for which id of the other.

A stretch of a text gives a fragment: an open beginning, closed groups and an
open end. The beginning may continue a group of the stretch before, and the end
may be continued by the stretch after. Fragments add up to the fragment of the
joined stretch, in whatever order neighbours are put together. So a very long
document is cut into byte ranges for many tasks, and their fragments are added
level by level.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from itertools import accumulate, chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.llm import tokens
from tenderlake.llm.batches import free_shuffles, map_batches, written
from tenderlake.operators.lookup import keyed_join

#: Characters of the longest documents that are aligned whole; longer ones are cut into ranges of so many bytes.
RANGE_BYTES = 1 << 18
#: Neighbouring fragments that are added in one task.
FAN_IN = 8
#: Characters of different words whose groups a worker remembers before it starts anew.
REMEMBERED = 5_000_000
#: Groups with more links than this are counted by their different ids.
LARGE_GROUP = 64
#: Bytes of text worked on at once.
PIECE_BYTES = 1 << 20

#: A space after anything but a space and before a character that is none. A token of both tokenizers begins there.
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
_NEVER = re.compile(r"(?!)")

Ids = tuple[int, ...]


@dataclass(frozen=True)
class Closed:
    """Closed groups: their ids as text, how many there are, and their links with how often each occurs.

    A link is the first tokenizer's id times 2**32 plus the second one's.
    """

    text: str = ""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __add__(self, after: Closed) -> Closed:
        text = f"{self.text};{after.text}" if self.text and after.text else self.text or after.text
        counts = self.n_a + after.n_a, self.n_b + after.n_b, self.n_groups + after.n_groups
        return Closed(text, *counts, *merged(np.concatenate([self.links, after.links]), np.concatenate([self.times, after.times])))


def listed(groups: list[tuple[Ids, Ids]]) -> tuple[str, int, int, int, list[int], list[int]]:
    """The fields of closed groups as plain values; a link may be listed more than once.

    A group links every token of one side with every token of the other.
    """
    texts, links, times, n_a, n_b = [], [], [], 0, 0
    for a, b in groups:
        n_a += len(a)
        n_b += len(b)
        if len(a) == len(b) == 1:
            texts.append(f"{a[0]}|{b[0]}")
            links.append((a[0] << 32) + b[0])
            times.append(1)
            continue
        texts.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
        # Large groups mostly repeat a few ids.
        one, two = (Counter(a), Counter(b)) if len(a) * len(b) > LARGE_GROUP else (None, None)
        if one:
            links += [(x << 32) + y for x in one for y in two]
            times += [n * m for n in one.values() for m in two.values()]
        else:
            links += [(x << 32) + y for x in a for y in b]
            times += [1] * (len(a) * len(b))
    return ";".join(texts), n_a, n_b, len(groups), links, times


def close(groups: list[tuple[Ids, Ids]]) -> Closed:
    """Groups that no neighbouring token can change any more."""
    *counts, links, times = listed(groups)
    return Closed(*counts, *merged(np.array(links, np.int64), np.array(times, np.int64)))


def merged(links: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every different link once, with the sum of its times."""
    order = np.argsort(links)
    links = links[order]
    begin = np.flatnonzero(np.concatenate([[True], links[1:] != links[:-1]]))[: len(links)]
    return links[begin], np.add.reduceat(times[order], begin) if len(begin) else times


@dataclass(frozen=True)
class Fragment:
    """What is known of the groups of a stretch of text.

    ``head`` are the tokens of both tokenizers up to the first common end, or
    all if there is none, which ``ended`` tells. ``tail`` are those after the last one.
    """

    head: tuple[Ids, Ids] = ((), ())
    ended: bool = False
    closed: Closed = Closed()
    tail: tuple[Ids, Ids] = ((), ())
    valid: bool = True

    def __add__(self, after: Fragment) -> Fragment:
        valid = self.valid and after.valid
        joined = tuple(x + y for x, y in zip(self.tail if self.ended else self.head, after.head, strict=True))
        if not self.ended:
            return Fragment(joined, after.ended, after.closed, after.tail, valid)
        if not after.ended:
            return Fragment(self.head, True, self.closed, joined, valid)
        between = close([joined] if joined[0] else [])
        return Fragment(self.head, True, self.closed + between + after.closed, after.tail, valid)


#: What comes before a text: an end without tokens.
START = Fragment(ended=True)


def grouped(a: Ids, a_ends: list[int], b: Ids, b_ends: list[int]) -> tuple[list[tuple[Ids, Ids]], tuple[Ids, Ids]]:
    """The tokens between common ends, and those after the last one."""
    found, ends = [], {end: k for k, end in enumerate(b_ends, 1)}
    i = j = 0
    for k, end in enumerate(a_ends, 1):
        if end in ends:
            found.append((a[i:k], b[j : ends[end]]))
            i, j = k, ends[end]
    return found, (a[i:], b[j:])


def stretch(a: Ids, a_ends: list[int], b: Ids, b_ends: list[int], start: int, end: int) -> Fragment:
    """The fragment of the tokens that end after byte ``start`` and not after byte ``end``."""
    low, high, low_b, high_b = (bisect_right(ends, x) for ends in (a_ends, b_ends) for x in (start, end))
    found, rest = grouped(a[low:high], a_ends[low:high], b[low_b:high_b], b_ends[low_b:high_b])
    return Fragment(found[0], True, close(found[1:]), rest) if found else Fragment(rest)


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(byte): byte for byte in plain} | {chr(0x100 + k): byte for k, byte in enumerate(others)}


class Aligner:
    """Both tokenizers, with the groups of each different word remembered.

    A text is read with a space before it. What lies between two cuts has the
    same tokens wherever it stands, and both tokenizers have an end at each cut.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_str(byte_level_json)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=piece_model)
        value = byte_values()
        self.a_bytes = {number: bytes(value[c] for c in token) for token, number in self.first.get_vocab().items()}
        pieces = [self.second.id_to_piece(k) for k in range(self.second.vocab_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(k) else piece.replace("▁", " ").encode() for k, piece in enumerate(pieces)]
        self.a_sizes = np.array([len(self.a_bytes[k]) for k in range(len(self.a_bytes))])
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        # A vocabulary whose pieces go on after a space needs whole texts.
        self.cut = _NEVER if any("▁" in piece.lstrip("▁") for piece in pieces) else _CUT
        self._forget()

    def _forget(self) -> None:
        self.held = 0
        self.number: dict[str, int] = {}
        self.text: list[str] = []
        self.counts = np.zeros((0, 4), np.int64)
        self.at, self.links, self.times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _tokens(self, words: list[str]) -> Iterator[tuple[bool, Ids, list[int], Ids, list[int]]]:
        """For words with a space before them: whether the tokens spell them, and the ids and ends of both tokenizers."""
        spaced = [f" {word}" for word in words]
        first = self.first.encode_batch_fast(spaced, add_special_tokens=False)
        for word, a, b in zip(spaced, first, self.second.encode(words, num_threads=1), strict=True):
            left, right = [self.a_bytes[i] for i in a.ids], [self.b_bytes[i] for i in b]
            yield b"".join(left) == b"".join(right) == word.encode(), tuple(a.ids), list(accumulate(map(len, left))), tuple(b), list(accumulate(map(len, right)))

    def _remember(self, words: list[str], texts: list[str], counts: np.ndarray, sizes: np.ndarray, links: np.ndarray, times: np.ndarray) -> None:
        self.held += sum(map(len, words))
        self.number.update(zip(words, range(len(self.text), len(self.text) + len(words)), strict=True))
        self.text += texts
        self.counts = np.concatenate([self.counts, counts])
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(sizes, dtype=np.int64)])
        self.links = np.concatenate([self.links, links])
        self.times = np.concatenate([self.times, times])

    def _learn_singly(self, words: list[str]) -> None:
        """Remember words whose tokens don't spell them, or that have large groups."""
        for word, (valid, *found) in zip(words, self._tokens(words), strict=True):
            text, *counts, links, times = listed(grouped(*found)[0] if valid else [])
            self._remember([word], [text], np.array([[not valid, *counts]]), np.array([len(links)]), np.array(links, np.int64), np.array(times, np.int64))

    def _learn(self, words: list[str]) -> None:
        """Remember the groups of new words, all of them at once."""
        found = [x.ids for x in self.first.encode_batch_fast([f" {word}" for word in words], add_special_tokens=False)], self.second.encode(words, num_threads=1)
        sizes = np.array([len(word.encode()) + 1 for word in words])
        n, ids, ends = [], [], []
        odd = np.zeros(len(words), bool)
        spelled = " ".join(["", *words]).encode()
        for side, lengths, spelling in zip(found, (self.a_sizes, self.b_sizes), (self.a_bytes, self.b_bytes), strict=True):
            n.append(np.array([len(x) for x in side]))
            ids.append(np.fromiter(chain.from_iterable(side), np.int64))
            ends.append(np.cumsum(lengths[ids[-1]]))
            at = np.concatenate([[0], ends[-1]])[np.concatenate([[0], np.cumsum(n[-1])])]
            odd |= np.diff(at) != sizes
            if not odd.any() and b"".join(map(spelling.__getitem__, ids[-1].tolist())) != spelled:
                odd |= [b"".join(map(spelling.__getitem__, x)) != f" {word}".encode() for x, word in zip(side, words, strict=True)]
        if not odd.any():
            common = ends[0][ends[1][np.minimum(np.searchsorted(ends[1], ends[0]), len(ends[1]) - 1)] == ends[0]]
            of_token = [np.searchsorted(common, x) for x in ends]
            n_a, n_b = (np.bincount(x, minlength=len(common)) for x in of_token)
            of_group = np.searchsorted(np.cumsum(sizes), common)
            odd[of_group[n_a * n_b > LARGE_GROUP]] = True
        if odd.any():
            self._learn_singly([word for word, x in zip(words, odd, strict=True) if x])
            if not odd.all():
                self._learn([word for word, x in zip(words, odd, strict=True) if not x])
            return
        # Every link of every group: each token of one side with each of the other.
        total = n_a * n_b
        group = np.repeat(np.arange(len(common)), total)
        k = np.arange(len(group)) - np.repeat(np.cumsum(total) - total, total)
        links = (ids[0][(np.cumsum(n_a) - n_a)[group] + k // n_b[group]] << 32) + ids[1][(np.cumsum(n_b) - n_b)[group] + k % n_b[group]]
        # All groups as one text: the tokens of both sides in turn, each with the sign that follows it.
        sign = [np.where(np.diff(x, append=-1) == 0, 0, 1 + side) for side, x in enumerate(of_token)]
        sign[1][np.cumsum(n[1]) - 1] = 3
        order = np.argsort(np.concatenate([2 * of_token[0], 2 * of_token[1] + 1]), kind="stable")
        numbers, signs = np.concatenate(ids)[order].tolist(), np.concatenate(sign)[order].tolist()
        texts = "".join([f"{i}{',|; '[x]}" for i, x in zip(numbers, signs, strict=True)]).split(" ")[:-1]
        counts = np.stack([np.zeros(len(words), np.int64), *n, np.bincount(of_group, minlength=len(words))], 1)
        self._remember(words, texts, counts, np.bincount(of_group, total, len(words)), links, np.ones(len(links), np.int64))

    def closed(self, texts: list[str | None]) -> list[Closed]:
        """The groups of whole texts; none for a text that is null, empty or not spelled by its tokens."""
        if self.held > REMEMBERED:
            self._forget()
        words, first = [], [0]
        for text in texts:
            words += self.cut.split(text) if text else ()
            first.append(len(words))
        number = list(map(self.number.get, words))
        if None in number:
            self._learn(list({word for word, known in zip(words, number, strict=True) if known is None}))
            number = list(map(self.number.get, words))
        place = np.array(number, np.int64)
        made = []
        for low, high in zip(first[:-1], first[1:], strict=True):
            some = place[low:high]
            wrong, *counts = self.counts[some].sum(0).tolist()
            if wrong or low == high:
                made.append(Closed())
                continue
            begin = self.at[some]
            n = self.at[some + 1] - begin
            total = np.cumsum(n)
            pick = np.repeat(begin - total + n, n) + np.arange(total[-1])
            made.append(Closed(";".join(map(self.text.__getitem__, number[low:high])), *counts, *merged(self.links[pick], self.times[pick])))
        return made

    def ranges(self, text: str, size: int = RANGE_BYTES) -> Iterator[tuple[str, int, int]]:
        """Cut a text into byte ranges of about ``size``: the words around each, and which bytes of them it has.

        A range may begin and end within a word. Very long words are not cut.
        """
        words = self.cut.split(text)
        cuts = np.concatenate([[0], np.cumsum([len(word.encode()) + 1 for word in words])])
        start = 0
        while start < cuts[-1]:
            end = min(start + size, int(cuts[-1]))
            high = int(np.searchsorted(cuts, end))
            if cuts[high] - cuts[high - 1] > size // 8:
                end = int(cuts[high])
            low = int(np.searchsorted(cuts, start, "right")) - 1
            yield " ".join(words[low:high]), start - int(cuts[low]), end - int(cuts[low])
            start = end

    def fragment(self, text: str, start: int, end: int) -> Fragment:
        """The fragment of the bytes from ``start`` to ``end`` of some words with a space before them."""
        words = self.cut.split(text)
        cuts = np.concatenate([[0], np.cumsum([len(word.encode()) + 1 for word in words])]).tolist()
        low, high = int(np.searchsorted(cuts, start)), int(np.searchsorted(cuts, end, "right")) - 1
        part = lambda k, a, b: self._part(words[k], a - cuts[k], b - cuts[k])
        if high < low:
            return part(high, start, end)
        before = part(low - 1, start, cuts[low]) if cuts[low] > start else Fragment()
        after = part(high, cuts[high], end) if end > cuts[high] else Fragment()
        if low == high:
            return before + after
        (inner,) = self.closed([" ".join(words[low:high])])
        return before + Fragment(ended=True, closed=inner, valid=inner.n_groups > 0) + after

    def _part(self, word: str, start: int, end: int) -> Fragment:
        ((valid, *found),) = self._tokens([word])
        return stretch(*found, start, end) if valid else Fragment(valid=False)


@lru_cache(maxsize=1)
def _aligner(byte_level_json: str, piece_model: bytes) -> Aligner:
    """A worker process keeps its aligner from task to task."""
    return Aligner(byte_level_json, piece_model)


_NUMBERS = ("n_a", "n_b", "n_groups")
_LINKS = "n_a bigint, n_b bigint, n_groups bigint, links array<bigint>, times array<bigint>"
_FRAGMENT = f"closed string, {_LINKS}, head_a array<int>, head_b array<int>, tail_a array<int>, tail_b array<int>, ended boolean, valid boolean"
_int_lists = pa.list_(pa.int32())


def _numbers(made: list[Closed]) -> dict[str, pa.Array]:
    lists = lambda name: pa.array([getattr(x, name) for x in made], pa.list_(pa.int64()))
    return {name: pa.array([getattr(x, name) for x in made], pa.int64()) for name in _NUMBERS} | {"links": lists("links"), "times": lists("times")}


def _described(made: list[Closed]) -> dict[str, pa.Array]:
    """Columns of whole texts, with the hash of their groups."""
    return {"groups_sha256": pa.array([hashlib.sha256(x.text.encode()).hexdigest() if x.text else "" for x in made], pa.string())} | _numbers(made)


def _to_columns(made: list[Fragment]) -> dict[str, pa.Array]:
    sides = {f"{name}_{side}": pa.array([getattr(x, name)[k] for x in made], _int_lists) for name in ("head", "tail") for k, side in enumerate("ab")}
    flags = {name: pa.array([getattr(x, name) for x in made], pa.bool_()) for name in ("ended", "valid")}
    return {"closed": pa.array([x.closed.text for x in made], pa.string())} | _numbers([x.closed for x in made]) | sides | flags


def _from_rows(rows: pa.Table) -> list[Fragment]:
    ids = lambda row, name: (tuple(row[f"{name}_a"]), tuple(row[f"{name}_b"]))
    closed = lambda row: Closed(row["closed"], *(row[name] for name in _NUMBERS), np.array(row["links"], np.int64), np.array(row["times"], np.int64))
    return [Fragment(ids(row, "head"), row["ended"], closed(row), ids(row, "tail"), row["valid"]) for row in rows.to_pylist()]


def align(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """The groups of every document and the links in them.

    ``documents`` has ``doc_id`` and ``text``; other columns are not looked at.
    Returns a written table with a number for each row (``document``), its
    ``doc_id``, the numbers of tokens of both tokenizers and of groups, a hash of
    the groups' ids, and the different links with how often each occurs.

    Null and empty texts have no tokens, nor have texts that the tokens of one
    tokenizer don't spell. Repeated rows are aligned one by one. An empty table
    gives no rows.
    """
    spark = documents.sparkSession
    with open(byte_level_file, encoding="utf-8") as one, open(piece_file, "rb") as two:
        shared = spark.sparkContext.broadcast((one.read(), two.read()))
    ids = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"
    long = F.coalesce(F.length("text") > RANGE_BYTES, F.lit(False))

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for row, end, _, _ in tokens.pieces(batch.column(2), PIECE_BYTES):
                some = batch.slice(row, end - row)
                made = _described(aligner.closed(some.column(2).to_pylist()))
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), *made.values()], names=["document", "doc_id", *made])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for k in range(batch.num_rows):
                parts = list(aligner.ranges(batch.column(2)[k].as_py()))
                own = [pa.array([batch.column(j)[k].as_py()] * len(parts), batch.column(j).type) for j in (0, 1)]
                text, start, end = zip(*parts, strict=True)
                yield pa.RecordBatch.from_arrays([*own, pa.array(range(len(parts)), pa.int64()), pa.array(text, pa.string()), pa.array(start, pa.int64()), pa.array(end, pa.int64())], names=["document", "doc_id", "place", "part", "start", "end"])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for k in range(batch.num_rows):
                made = _to_columns([aligner.fragment(*(batch.column(name)[k].as_py() for name in ("part", "start", "end")))])
                yield pa.RecordBatch.from_arrays([*(batch.column(j).slice(k, 1) for j in range(3)), *made.values()], names=["document", "doc_id", "place", *made])

    def joined(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        made = _to_columns([reduce(add, _from_rows(rows))])
        return pa.table([*(rows.column(name).slice(0, 1) for name in ("document", "doc_id", "bundle")), *made.values()], names=["document", "doc_id", "place", *made])

    def finished(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [START + x for x in _from_rows(pa.Table.from_batches([batch]))]
            made = _described([x.closed if x.valid else Closed() for x in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made.values()], names=["document", "doc_id", *made])

    schema = f"document bigint, {ids}, groups_sha256 string, {_LINKS}"
    number = F.monotonically_increasing_id()
    short = map_batches(documents.where(~long).select(number.alias("document"), "doc_id", "text"), whole, schema)
    # Long texts have negative numbers.
    ranges = written(map_batches(documents.where(long).select((-1 - number).alias("document"), "doc_id", "text"), cut, f"document bigint, {ids}, place bigint, part string, start bigint, end bigint"), "text-ranges")
    parts = f"document bigint, {ids}, place bigint, {_FRAGMENT}"
    fragments = written(map_batches(ranges.repartition("document", "place"), read, parts), "fragments")
    most = ranges.agg(F.max("place")).first()[0] or 0
    while most:
        bundles = fragments.withColumn("bundle", F.floor(F.col("place") / FAN_IN)).groupBy("document", "bundle")
        fragments, most = written(bundles.applyInArrow(joined, parts), "fragments"), most // FAN_IN
    return written(short.unionAll(map_batches(fragments.drop("place"), finished, schema)), "token-links")


#: Rows of a few numbers each that are few enough to broadcast.
NUMBERS_TO_BROADCAST = 2_000_000


def link_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each ``link`` occurs, and whether no other link of its first id is in more."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("documents"))
    same_id = Window.partitionBy(F.shiftright("link", 32))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(same_id))


def score(aligned: DataFrame) -> DataFrame:
    """Every document of :func:`align` with how common its links are in all of them.

    Adds ``n_links`` (all pairs of tokens that share a group), ``n_best`` (those
    whose ids are linked in more documents than the first id is with any other,
    or in as many) and ``count_sum`` (the documents of all links, summed).
    """
    counts = written(link_counts(aligned), "link-counts")
    free_shuffles(aligned.sparkSession)
    links = aligned.select("document", F.explode(F.arrays_zip("links", "times")).alias("x")).select("document", F.col("x.links").alias("link"), F.col("x.times").alias("times"))
    sums = {"n_links": F.col("times"), "n_best": F.when(F.col("best"), F.col("times")).otherwise(0), "count_sum": F.col("times") * F.col("documents")}
    found = keyed_join(links, counts, ["link"], "inner", max_broadcast_rows=NUMBERS_TO_BROADCAST).groupBy("document").agg(*(F.sum(x).alias(name) for name, x in sums.items()))
    return aligned.drop("links", "times").join(found, "document", "left").fillna(0, [*sums])
