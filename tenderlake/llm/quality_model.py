"""Quality classifier: boosted trees over statistics of each document's whole text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm import boosting, tokens
from tenderlake.llm.batches import add_numbers, keep_rows

#: Kinds of bytes that are counted: each byte belongs to the last kind that lists it.
BYTE_KINDS = {
    "other": bytes(range(256)),
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t",
    "newline": b"\n",
    "stop": b".,;:?",
    "shout": b"!",
    "bar": b"|",
    "symbol": b"#*$%&<>",
    "lead": bytes(range(0xC0, 0x100)),
    "trail": bytes(range(0x80, 0xC0)),
}
_KIND = np.zeros(256, np.uint8)
for _number, _members in enumerate(BYTE_KINDS.values()):
    _KIND[list(_members)] = _number

#: Word windows whose repeats within a text are measured.
REPEATS = (1, 2, 8)
FEATURES = (
    *(f"{kind}_share" for kind in BYTE_KINDS),
    "log_words",
    "word_length",
    "words_per_line",
    "repeated_lines",
    *(f"{what}_{size}" for size in REPEATS for what in ("repeated", "most_common")),
)


def _repeats(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per stretch: the share of values that repeat an earlier one, and the share of the commonest."""
    counts = np.diff(at)
    size = np.maximum(counts, 1)
    if not len(hashes):
        return np.zeros(len(counts)), np.zeros(len(counts))
    key = np.sort((tokens.owners(at).astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    owner = (key[new] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(len(counts), np.int64)
    np.maximum.at(most, owner, np.diff(np.append(new, len(key))))
    return 1 - np.bincount(owner, minlength=len(counts)) / size, most / size


def statistics(column: pa.Array) -> np.ndarray:
    """The features of each text, in the order of ``FEATURES``; a null or empty text has zeros."""
    found = []
    for _, _, data, at in tokens.pieces(column):
        texts, kinds = len(at) - 1, len(BYTE_KINDS)
        length = np.maximum(np.diff(at), 1)
        key = tokens.owners(at) * kinds + tokens.looked_up(data, _KIND)
        shares = np.bincount(key, minlength=texts * kinds).reshape(texts, kinds) / length[:, None]
        words = tokens.split_words(tokens.lowered(data), at)
        hashes = tokens.word_hashes(words)
        lines = tokens.split_words(data, at, np.arange(256) != 10)
        count = words.counts
        columns = [
            *shares.T,
            np.log1p(count),
            tokens.sums(words.end - words.start, words.first) / np.maximum(count, 1),
            count / np.maximum(lines.counts, 1),
            _repeats(tokens.word_hashes(lines), lines.first)[0],
        ]
        for size in REPEATS:
            columns += _repeats(*((hashes, words.first) if size == 1 else tokens.windows(hashes, words.first, size)))
        found.append(np.stack(columns, 1).astype(np.float32))
    return np.concatenate(found) if found else np.zeros((0, len(FEATURES)), np.float32)


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 20_000, **options) -> boosting.BoostedTrees:
    """Fit trees to labelled documents.

    ``labels`` has one row per ``doc_id``; rows without a label are left out.
    At most ``sample_rows`` of them, those with the lowest hash of their id,
    are used, so what reaches the driver is bounded: the statistics of so many
    texts. Without any labelled document the model answers 0.5.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(sample_rows)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    rows = add_numbers(texts, lambda column: {"features": pa.array(list(statistics(column)), pa.list_(pa.float32()))}, "features array<float>").toPandas()
    matrix = np.array(rows["features"].tolist(), np.float32).reshape(len(rows), len(FEATURES))
    order = np.lexsort((*matrix.T, rows["label"].to_numpy()))
    return boosting.fit(matrix[order], rows["label"].to_numpy()[order], **options)


def score(documents: DataFrame, model: boosting.BoostedTrees) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of every document.

    Only the text is looked at. Null and empty texts get the score that the
    model gives to a text without words. Repeated rows are scored each.
    """
    return add_numbers(documents.select("doc_id", "text"), lambda column: {"score": model.probability(statistics(column))}, "score double")


def keep_good(documents: DataFrame, model: boosting.BoostedTrees, least: float = 0.5) -> DataFrame:
    """The documents with a score of ``least`` or more, all their columns unchanged."""
    return keep_rows(documents, "text", lambda column: model.probability(statistics(column)) >= least)
