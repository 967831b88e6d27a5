"""Near duplicates by a chosen-path set similarity join.

Every document is a set of word shingles. Documents with equal sets are one
set. A number of independent trees branch the sets by their minwise tokens:
sets that agree in the token chosen at a node go to the same child. Nodes with
few sets are compared exhaustively, larger ones branch again. A tree finds a
pair with about its similarity as probability; all trees together reach the
target recall. Sets in large nodes also meet by every shingle that few of them
hold, because a passage that very many share hides what two of them share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.llm import tokens
from tenderlake.llm.batches import map_batches, whole_groups, written
from tenderlake.llm.components import connected

#: Minwise tokens kept of each set.
SIGNATURE = 64
#: Independent trees. A pair of similarity 0.75 stays apart in all of them once in 65,000 times.
TREES = 8
#: Sets that a node may have, and shingles in all of them, to be compared exhaustively.
NODE_SETS, NODE_SHINGLES = 1_000, 20_000_000
#: How far the estimated similarity of a candidate may lie below the threshold. A pair at 0.75 falls lower about 5 times in a million.
MARGIN = 0.25

_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Shingle hashes of texts, piece by piece: first row, end row, hashes, offsets."""
    for row, end, data, at in tokens.pieces(column):
        found = tokens.split_words(tokens.lowered(data), at)
        yield row, end, *tokens.windows(tokens.word_hashes(found), found.first, words)


def distinct(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the values of each stretch and drop repeats."""
    parts = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    return np.concatenate(parts) if parts else hashes, np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def _signatures(column: pa.Array, words: int) -> dict[str, pa.Array]:
    sizes, keys, minwise = [], [], []
    for _, _, hashes, at in shingles(column, words):
        values, at = distinct(hashes, at)
        full = np.flatnonzero(np.diff(at))
        low = (values >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        least = np.zeros((len(at) - 1, SIGNATURE), np.uint32)
        if len(full):
            for k, seed in enumerate(_SEEDS):
                turned = low * seed
                turned ^= turned >> np.uint32(15)
                turned *= np.uint32(0x2C1B3C6D)
                least[full, k] = np.minimum.reduceat(turned, at[full])
        sizes.append(np.diff(at))
        keys.append(tokens.sums(tokens.mixed(values).view(np.int64), at))
        minwise.append(least)
    join = lambda parts, shape, kind: np.concatenate(parts) if parts else np.zeros(shape, kind)
    minwise = join(minwise, (0, SIGNATURE), np.uint32)
    return {
        "n_shingles": pa.array(join(sizes, 0, np.int64)),
        "set": pa.array(join(keys, 0, np.int64)),
        "minwise": pa.FixedSizeListArray.from_arrays(pa.array(minwise.view(np.int32).ravel()), SIGNATURE).cast(pa.list_(pa.int32())),
    }


def _labels(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Component of each of ``size`` points, as the smallest point in it, from links between them."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        if (label == before).all():
            break
    return label


def _stars(sets: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    """Links from the members of each component to its first one."""
    far = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array(sets[far]), pa.array(sets[label[far]])], names=["a", "b"])


def _alike(similarity: float):
    """Compare the signatures of all sets within each node and link likely candidates."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            node, sets = (table.column(k).to_numpy() for k in (0, 1))
            minwise = table.column(2).combine_chunks().flatten().to_numpy().reshape(-1, SIGNATURE)
            a, b, row, apart = [], [], np.arange(len(node)), 1
            while len(row := row[row + apart < len(node)]) and len(row := row[node[row] == node[row + apart]]):
                near = row[(minwise[row] == minwise[row + apart]).mean(1) >= similarity - MARGIN]
                a.append(near)
                b.append(near + apart)
                apart += 1
            join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
            yield _stars(sets, _labels(join(a), join(b), len(node)))

    return run


def _confirmed(similarity_percent: int, words: int):
    """Compare the full shingle sets of all texts within each group."""

    def links(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = np.diff(at)
        owner = tokens.owners(at)
        order = np.argsort(values, kind="stable")
        new = np.concatenate([[True], values[order][1:] != values[order][:-1]])
        column = np.cumsum(new) - 1
        shared = np.bincount(column)[column] > 1
        owner, column = owner[order][shared], column[shared]
        column = np.cumsum(np.diff(column, prepend=-1) != 0) - 1
        common = np.zeros((len(size), len(size)), np.float32)
        edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + 2_048, 2_048))
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            # One column of ones and zeros for each of up to 2,048 shingles.
            part = np.zeros((len(size), 2_048), np.float32)
            part[owner[low:high], column[low:high] % 2_048] = 1
            common += part @ part.T
        union = size[:, None] + size[None, :] - common
        return np.nonzero(np.triu(100 * common >= similarity_percent * union, 1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            group, sets = (table.column(k).to_numpy() for k in (0, 1))
            parts = [distinct(hashes, at) for _, _, hashes, at in shingles(table.column(2).combine_chunks(), words)]
            values = np.concatenate([p[0] for p in parts])
            at = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))])
            edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if high - low > 1:
                    a, b = links(values[at[low] : at[high]], at[low : high + 1] - at[low])
                    yield _stars(sets[low:high], _labels(a, b, high - low))

    return run


def _in_blocks(large: DataFrame, name: str) -> DataFrame:
    """Cut groups of sets into blocks that all hold the same hubs, a quarter of a node's sets.

    ``large`` has the group's hash in the column ``name``, which then names the
    block, and its numbers of ``sets`` and of ``all`` their shingles. The work
    grows with the size of a group, not with its square.
    """
    blocks = F.greatest(F.ceil(F.col("sets") * 4 / (NODE_SETS * 3)), F.ceil(F.col("all") / NODE_SHINGLES)).cast("bigint")
    hub = F.pmod(F.xxhash64("set", F.lit("hub")), F.ceil(F.col("sets") * 4 / NODE_SETS).cast("bigint")) == 0
    block = F.when(hub, F.sequence(F.lit(0).cast("bigint"), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("set"), blocks)))
    return large.withColumn("block", F.explode(block)).withColumn(name, F.xxhash64(name, "block"))


def _nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Leaves of all trees with two sets or more (``node``, ``set``, ``minwise``), and each ``set`` with a large root child.

    The root of each tree takes a minwise token of its own. A node that is too
    large branches by the token that its path selects, and by a second one in a
    third of all nodes, so that a pair at the threshold has one common child on
    average. From level to level twice as many tokens make one step. Paths of
    many steps lose sets, so the sets of each large child of a root also meet in
    blocks with shared hubs. So do those of a node that no token can split.
    """
    roots = sets.select("set", "n_shingles", F.posexplode(F.slice("minwise", 1, TREES)).alias("tree", "token"))
    rows = roots.select(F.xxhash64("tree", "token").alias("node"), "set", "n_shingles")
    leaves, crowded, step = None, None, 1
    while True:
        sizes = rows.groupBy("node").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("all")).where("sets > 1")
        met = rows.join(sizes, "node")
        rows = written(met if leaves is not None else met.join(sets.select("set", "minwise"), "set"), "nodes")
        small = (F.col("sets") <= NODE_SETS) & (F.col("all") <= NODE_SHINGLES) | (F.col("sets") == 2)
        leaf, large = rows.where(small).select("node", "set", "minwise"), rows.where(~small)
        leaves = leaf if leaves is None else leaves.unionAll(leaf)
        if large.isEmpty():
            return leaves, crowded
        if step == 1:
            crowded = large.select("set").distinct()
        if step == 1 or step > SIGNATURE:
            leaves = leaves.unionAll(_in_blocks(large, "node").select("node", "set", "minwise"))
        if step > SIGNATURE:
            return leaves, crowded

        def chosen(branch: int, step: int = step) -> Column:
            places = (F.pmod(F.hash("node", F.lit(branch), F.lit(k)), F.lit(SIGNATURE)) for k in range(step))
            return F.array(*(F.get("minwise", place) for place in places))

        branches = F.when(F.pmod(F.xxhash64("node"), F.lit(3)) == 0, F.array(chosen(0), chosen(1))).otherwise(F.array(chosen(0)))
        children = large.select("node", "set", "n_shingles", "minwise", F.posexplode(branches).alias("branch", "token"))
        rows = children.select(F.xxhash64("node", "branch", "token").alias("node"), "set", "n_shingles", "minwise")
        step *= 2


def _by_rare_shingles(rows: DataFrame, words: int) -> DataFrame:
    """Nodes of the sets that hold a shingle, for all shingles that few sets hold: ``node``, ``set``.

    ``rows`` has ``set`` and ``text``. Shingles with the same holders make one node.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch.column(0).to_numpy()
            for row, end, hashes, at in shingles(batch.column(1), words):
                values, at = distinct(hashes, at)
                size = np.diff(at)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(np.repeat(sets[row:end], size)), pa.array(np.repeat(size, size))], names=["shingle", "set", "size"])

    held = map_batches(rows, run, "shingle bigint, set bigint, size bigint")
    holders = held.groupBy("shingle").agg(F.count("*").alias("sets"), F.sum("size").alias("all"), F.bit_xor(F.xxhash64("set")).alias("holders"))
    nodes = holders.where(F.col("sets").between(2, NODE_SETS)).groupBy("sets", "all", "holders").agg(F.min("shingle").alias("shingle"))
    met = held.join(nodes, "shingle").select(F.xxhash64("shingle", F.lit("rare")).alias("node"), "set", "sets", "all")
    small = (F.col("all") <= NODE_SHINGLES) | (F.col("sets") == 2)
    return met.where(small).select("node", "set").unionAll(_in_blocks(met.where(~small), "node").select("node", "set"))


def group(documents: DataFrame, similarity_percent: int = 75, words: int = 5) -> DataFrame:
    """Groups of near duplicates over all documents.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is ``similarity_percent`` or more. Links are
    confirmed on the full sets of the whole texts. A shorter text is one
    shingle; a text without words is linked with nothing.

    Returns a row for every document: ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest id that links lead to, and ``kept``, true for
    the document with that id. Rows without an id can make links but are always
    kept; rows that share an id share the verdict if their texts are linked.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = _signatures(batch.column(1), words)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *made.values()], names=["doc_id", "text_key", *made])

    prints = written(map_batches(texts, run, f"doc_id {key}, text_key bigint, n_shingles bigint, set bigint, minwise array<int>"), "signatures")
    full = prints.where("n_shingles > 0")
    sets = written(full.groupBy("set").agg(F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_key")).alias("sample"), F.first("n_shingles").alias("n_shingles"), F.first("minwise").alias("minwise")), "sets")

    # Likely groups first, from signatures alone.
    def with_texts(rows: DataFrame) -> DataFrame:
        """Add the ``text`` of each row's ``sample``."""
        wanted = rows.select("*", F.col("sample.doc_id").alias("sample_id"), F.col("sample.text_key").alias("sample_key")).drop("sample")
        found = wanted.join(texts, (wanted["sample_key"] == texts["text_key"]) & wanted["sample_id"].eqNullSafe(texts["doc_id"]))
        return found.select(*(c for c in rows.columns if c != "sample"), "text")

    leaves, crowded = _nodes(sets)
    if crowded is not None:
        rare = written(_by_rare_shingles(with_texts(crowded.join(sets.select("set", "sample"), "set")), words), "rare")
        leaves = leaves.unionAll(rare.join(sets.select("set", "minwise"), "set").select("node", "set", "minwise"))
    by_group = lambda rows: rows.repartition(rows.columns[0]).sortWithinPartitions(rows.columns[0])
    likely = connected(map_batches(by_group(leaves), _alike(similarity_percent / 100), "a bigint, b bigint"))
    likely = written(likely.unionAll(likely.select("component", "component").distinct()).select(F.col("member").alias("set"), "component").join(sets.select("set", "sample", "n_shingles"), "set"), "candidates")

    # Then the texts of each group meet once. Those of a large group meet in the
    # leaves, and in blocks that share a quarter of a node's sets as hubs: a set
    # that its paths have led away from most others still meets many of them.
    sizes = likely.groupBy("component").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("all"))
    small = (F.col("sets") <= NODE_SETS) & (F.col("all") <= NODE_SHINGLES) | (F.col("sets") == 2)
    sized = likely.join(sizes, "component")
    meetings = sized.where(small).select(F.col("component").alias("meeting"), "set", "sample")
    meetings = meetings.unionAll(leaves.select(F.col("node").alias("meeting"), "set").join(sized.where(~small).select("set", "sample"), "set").select("meeting", "set", "sample"))
    meetings = meetings.unionAll(_in_blocks(sized.where(~small), "component").select(F.col("component").alias("meeting"), "set", "sample"))
    links = connected(map_batches(by_group(with_texts(meetings)), _confirmed(similarity_percent, words), "a bigint, b bigint"))

    # The smallest id of each component.
    linked = links.unionAll(links.select("component", "component").distinct()).select(F.col("member").alias("set"), "component").join(sets.select("set", "least_id"), "set")
    least = linked.groupBy("component").agg(F.min("least_id").alias("linked_id"))
    named = sets.select("set", "least_id").join(linked.join(least, "component").select("set", "linked_id"), "set", "left").select("set", F.coalesce("linked_id", "least_id").alias("found_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("found_id")).otherwise(F.col("doc_id"))
    return prints.join(named, "set", "left").select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one(documents: DataFrame, **options) -> DataFrame:
    """The documents without those that have a near duplicate of smaller id, all columns unchanged.

    Of rows that share an id one is kept; rows without an id come after all others.
    """
    rows = written(documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")), "rows")
    key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("id"), "place")
    gone = group(rows.select(key.alias("doc_id"), "row.text"), **options).where(~F.col("kept")).select(F.col("doc_id.place").alias("gone"))
    return rows.join(gone, rows["place"] == gone["gone"], "left_anti").select("row.*")
