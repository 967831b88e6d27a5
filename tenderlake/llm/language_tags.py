"""Language of every word by a linear-chain conditional random field.

Words are described by hashed features: the word itself (a lexicon), its
beginning and end (affixes), and letter n-grams. Forward-backward over a text
weighs these against learned transitions, so words of a switched language are
labelled by their neighbours too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.llm import tokens
from tenderlake.llm.batches import add_numbers

BUCKETS = 1 << 17
#: Most words of a training sequence, half of them from one text and half from another.
SEQUENCE = 40


@dataclass
class Tagger:
    """``weights[bucket, label]`` of the features and ``moves[from, to]`` between labels."""

    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray


def features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the features of every word (one row a word), and where each text's words begin."""
    words = tokens.split_words(tokens.lowered(data), at, tokens.ALPHANUMERIC)
    start, end = words.start, words.end
    spans = [(start, end), (start, np.minimum(end, start + 2)), (start, np.minimum(end, start + 3)), (np.maximum(start, end - 2), end), (np.maximum(start, end - 3), end), (np.minimum(start + 2, end), np.minimum(start + 5, end))]
    hashes = [(tokens.span_hashes(words.data, a, b) + np.uint64(k * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(BUCKETS) for k, (a, b) in enumerate(spans)]
    return np.stack(hashes, 1).astype(np.int32), words.first


def forward_backward(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of each label for each word; texts lie between the offsets ``first``.

    All texts take a step at once, the longer ones going on alone.
    """
    if not len(scores):
        return scores
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    running = np.searchsorted(-size, -np.arange(size[0]), "left")
    emit = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, behind = emit.copy(), np.ones_like(emit)
    ahead[begin[: running[0]]] /= ahead[begin[: running[0]]].sum(1, keepdims=True)
    for t in range(1, size[0]):
        word = begin[: running[t]] + t
        value = (ahead[word - 1] @ step) * emit[word]
        ahead[word] = value / value.sum(1, keepdims=True)
    for t in range(size[0] - 1, 0, -1):
        word = begin[: running[t]] + t
        value = (behind[word] * emit[word]) @ step.T
        behind[word - 1] = value / value.sum(1, keepdims=True)
    both = ahead * behind
    return both / both.sum(1, keepdims=True)


def fit(texts: list[str], labels: list[str], rounds: int = 12, rate: float = 0.5) -> Tagger:
    """Maximise the likelihood of labelled word sequences by gradient steps.

    Every word of a text has the text's label. Whole texts are cut into stretches,
    the last or only one of which may be short. Each sequence joins stretches of
    two texts, which is how changes of language are learnt.
    """
    names = sorted(set(labels))
    truth = np.array([names.index(x) for x in labels], np.int64)
    half, words, starts, sizes, owner = SEQUENCE // 2, [], [], [], []
    done = 0
    for row, end, data, at in tokens.pieces(pa.array(texts, pa.string())):
        found, first = features(data, at)
        stretches = -(-np.diff(first) // half)
        of = np.repeat(np.arange(end - row), stretches)
        start = first[of] + half * (np.arange(len(of)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
        words.append(found)
        starts.append(start + done)
        sizes.append(np.minimum(half, first[of + 1] - start))
        owner.append(truth[row:end][of])
        done += len(found)
    model = Tagger(names, np.zeros((BUCKETS, len(names)), np.float32), np.zeros((len(names), len(names)), np.float32))
    if len(names) < 2 or sum(map(len, owner)) < 2:
        return model
    chance = np.random.default_rng(3)
    words, starts, sizes, owner = map(np.concatenate, (words, starts, sizes, owner))
    for _ in range(rounds):
        turn = chance.permutation(len(owner))
        for some in np.array_split(turn[: len(turn) // 2 * 2], max(1, len(turn) // 400)):
            some = some[: len(some) // 2 * 2]
            if not len(some):
                continue
            ends = np.cumsum(sizes[some])
            buckets = words[np.arange(ends[-1]) + np.repeat(starts[some] - ends + sizes[some], sizes[some])]
            gold = np.repeat(owner[some], sizes[some])
            first = np.append(0, ends[1::2])
            found = forward_backward(model.weights[buckets].sum(1), first, model.moves)
            error = (np.eye(len(names), dtype=np.float32)[gold] - found) * rate
            for k in range(len(names)):
                model.weights[:, k] += np.bincount(buckets.ravel(), np.repeat(error[:, k], buckets.shape[1]), BUCKETS).astype(np.float32) / np.sqrt(1 + np.bincount(buckets.ravel(), minlength=BUCKETS))
            inside = np.ones(len(buckets), bool)
            inside[first[:-1]] = False
            real = np.zeros_like(model.moves)
            np.add.at(real, (gold[:-1][inside[1:]], gold[1:][inside[1:]]), 1)
            # Expected moves, from the labels' probabilities at both ends.
            joint = np.einsum("ni,nj->nij", found[:-1][inside[1:]], found[1:][inside[1:]]) * np.exp(model.moves)
            model.moves += rate * (real - (joint / joint.sum((1, 2), keepdims=True)).sum(0)) / len(buckets)
    return model


def tag(model: Tagger, column: pa.Array) -> dict[str, pa.Array]:
    """The main language of each text and the share of its words that it has."""
    scores, first = [np.zeros((0, len(model.labels)), np.float32)], [np.zeros(1, np.int64)]
    for _, _, data, at in tokens.pieces(column):
        buckets, begin = features(data, at)
        scores.append(sum(model.weights[b] for b in buckets.T))
        first.append(begin[1:] + first[-1][-1])
    first = np.concatenate(first)
    found = forward_backward(np.concatenate(scores), first, model.moves)
    share = np.stack([tokens.sums(x, first) for x in found.T], 1) / np.maximum(np.diff(first), 1)[:, None]
    known = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    main = share.argmax(1)
    return {
        "lang_pred": pa.array([model.labels[k] if ok else "und" for k, ok in zip(main, known, strict=True)], pa.string()),
        "score": pa.array(np.where(known, np.clip(share.max(1), 0, 1), 0.0).astype(np.float64)),
    }


def train(documents: DataFrame, sample_rows: int = 1_000) -> Tagger:
    """Learn from at most ``sample_rows`` documents of each ``lang``, those with the lowest hash."""
    rows = documents.where("lang is not null and text is not null").select("text", "lang", F.shiftrightunsigned(F.xxhash64("doc_id", "lang", "text"), 2).alias("turn"))
    # About twice the sample lies below this hash, so that no task sorts a whole language.
    lowest = rows.groupBy("lang").agg((F.lit(2.0**63) * sample_rows / F.count("*")).alias("below"))
    rows = rows.join(F.broadcast(lowest), "lang").where("turn <= below")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("turn", "text"))
    found = rows.withColumn("place", place).where(F.col("place") <= sample_rows).orderBy("turn", "text").select("text", "lang").collect()
    model = fit([row["text"] for row in found], [row["lang"] for row in found])
    return model if model.labels else Tagger(["und"], np.zeros((BUCKETS, 1), np.float32), np.zeros((1, 1), np.float32))


def tag_documents(documents: DataFrame, model: Tagger) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text alone.

    ``lang_pred`` is ``und`` and the score 0 for texts that are null or have no letter.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_numbers(documents.select("doc_id", "text"), lambda column: tag(shared.value, column), "lang_pred string, score double")
