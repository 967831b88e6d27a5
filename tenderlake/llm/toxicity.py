"""Toxicity by a convolutional text classifier, trained in numpy.

Words are embedded by hashed features: the word itself and its beginnings, so
that inflected forms share a value. Filters of several widths slide over the
words, and the strongest answer of each filter in a text feeds a logistic
output. Thresholds are calibrated by language, which is told from the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm import tokens
from tenderlake.llm.batches import add_numbers

#: Bytes of the word beginnings that are features besides the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Hash buckets of each feature.
BUCKETS = 1 << 18
#: Words that the filters look at, and filters of each width.
WIDTHS, FILTERS = (1, 2, 3), 8


@dataclass
class ToxicityModel:
    """``table[f, bucket]`` embeds feature ``f`` of a word; ``tongue[bucket]`` has log rates by language."""

    table: np.ndarray
    tongue: np.ndarray
    filters: list[np.ndarray]
    bias: list[np.ndarray]
    output: np.ndarray
    thresholds: np.ndarray


def _buckets(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of every word, and where each text's words begin."""
    words = tokens.split_words(tokens.lowered(data), at, tokens.ALPHANUMERIC)
    ends = [words.end, *(np.minimum(words.end, words.start + n) for n in BEGINNINGS)]
    return np.stack([tokens.span_hashes(words.data, words.start, end) % np.uint64(BUCKETS) for end in ends]).astype(np.int32), words.first


def _embedded(model: ToxicityModel, buckets: np.ndarray) -> np.ndarray:
    return np.stack([row[b] for row, b in zip(model.table, buckets, strict=True)], 1)


def _answers(model: ToxicityModel, embedded: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest answer of each filter in each text, and the word at which it begins."""
    texts, width = len(first) - 1, max(WIDTHS)
    best, place = np.zeros((texts, len(WIDTHS) * FILTERS), np.float32), np.zeros((texts, len(WIDTHS) * FILTERS), np.int64)
    full = np.flatnonzero(np.diff(first))
    if not len(full):
        return best, place
    padded = np.concatenate([embedded, np.zeros((width, embedded.shape[1]), np.float32)])
    owner = np.append(tokens.owners(first), np.full(width, -1))
    for k, size in enumerate(WIDTHS):
        # Words of the next text count as nothing.
        seen = np.concatenate([padded[j : j + len(embedded)] * (owner[j : j + len(embedded)] == owner[: len(embedded)])[:, None] for j in range(size)], 1)
        answer = seen @ model.filters[k] + model.bias[k]
        part = slice(k * FILTERS, (k + 1) * FILTERS)
        best[full, part] = np.maximum(np.maximum.reduceat(answer, first[full]), 0)
        hit = answer == np.repeat(np.maximum.reduceat(answer, first[full]), np.diff(first)[full], 0)
        place[full, part] = np.stack([np.flatnonzero(h)[np.searchsorted(np.flatnonzero(h), first[full])] for h in hit.T], 1) if model.thresholds.size == 0 else 0
    return best, place


def _logits(model: ToxicityModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Uncalibrated log odds and the number of the likeliest language of each text."""
    odds, tongue = [], []
    for _, _, data, at in tokens.pieces(column):
        buckets, first = _buckets(data, at)
        best, _ = _answers(model, _embedded(model, buckets), first)
        odds.append(best @ model.output[:-1] + model.output[-1])
        tongue.append(np.stack([tokens.sums(rates[buckets[0]], first) for rates in model.tongue.T], 1).argmax(1))
    return (np.concatenate(odds), np.concatenate(tongue)) if odds else (np.zeros(0), np.zeros(0, np.int64))


def probability(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """Calibrated probability that each text is toxic: 0.5 is the threshold of its language."""
    odds, tongue = _logits(model, column)
    return 1 / (1 + np.exp(-np.clip(odds - model.thresholds[tongue], -50, 50)))


def fit(texts: list[str | None], toxic: np.ndarray, languages: list[str], rounds: int = 100, stands_for: np.ndarray | None = None) -> ToxicityModel:
    """Train on labelled texts. Three texts in four teach the embeddings, the rest the filters.

    ``stands_for`` says how many labelled texts each one stands for, one by default.
    """
    toxic = np.asarray(toxic, np.float64)
    counts = np.ones(len(toxic)) if stands_for is None or not len(toxic) else np.asarray(stands_for, np.float64) / np.mean(stands_for)
    buckets, first = [], [np.zeros(1, np.int64)]
    for _, _, data, at in tokens.pieces(pa.array(texts, pa.string())):
        found, begin = _buckets(data, at)
        buckets.append(found)
        first.append(begin[1:] + first[-1][-1])
    buckets = np.concatenate(buckets, 1) if buckets else np.zeros((1 + len(BEGINNINGS), 0), np.int32)
    first = np.concatenate(first)
    owner = tokens.owners(first)
    names = sorted(set(languages))
    language = np.array([names.index(x) for x in languages], np.int64)
    tongue = np.stack([np.bincount(buckets[0][language[owner] == k], minlength=BUCKETS) for k in range(len(names))] or [np.zeros(BUCKETS)], 1)
    tongue = np.log((tongue + 0.5) / (tongue.sum(0) + 0.5 * BUCKETS)).astype(np.float32)

    teaches = np.arange(len(toxic)) % 4 != 0
    table = np.zeros((1 + len(BEGINNINGS), BUCKETS), np.float32)
    for row, bucket in zip(table, buckets, strict=True):
        # Texts with the feature, not occurrences: toxic and other ones.
        pairs = np.unique(owner[teaches[owner]].astype(np.int64) * BUCKETS + bucket[teaches[owner]])
        of, bucket = pairs // BUCKETS, pairs % BUCKETS
        bad, all_ = np.bincount(bucket, (counts * toxic)[of], BUCKETS), np.bincount(bucket, counts[of], BUCKETS)
        share = ((counts * toxic)[teaches].sum() + 1) / (counts[teaches].sum() + 2)
        rate = (bad + 4 * share) / (all_ + 4)
        row[:] = np.where(np.bincount(bucket, minlength=BUCKETS) >= 3, np.log(rate / (1 - rate)) - np.log(share / (1 - share)), 0)

    chance = np.random.default_rng(5)
    model = ToxicityModel(table, tongue, [], [], np.append(np.full(len(WIDTHS) * FILTERS, 0.1), -1.0), np.zeros(0))
    for size in WIDTHS:
        model.filters.append(np.abs(chance.normal(0, 0.3, (size * len(table), FILTERS))).astype(np.float32))
        model.bias.append(np.full(FILTERS, -0.5, np.float32))
    learn = np.flatnonzero(~teaches)
    if len(np.unique(toxic[learn])) == 2:
        mask = ~teaches[owner]
        embedded = _embedded(model, buckets[:, mask])
        begin = np.concatenate([[0], np.cumsum(np.diff(first)[learn])])
        padded = np.concatenate([embedded, np.zeros((max(WIDTHS), embedded.shape[1]), np.float32)])
        full = np.diff(begin) > 0
        moments = None
        for turn in range(1, rounds + 1):
            best, place = _answers(model, embedded, begin)
            odds = best @ model.output[:-1] + model.output[-1]
            error = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - toxic[learn]) * counts[learn] / counts[learn].sum()
            steps = [np.append(error @ best, error.sum()) + 1e-4 * model.output]
            back = np.where((best > 0) & full[:, None], error[:, None] * model.output[:-1], 0)
            for k, size in enumerate(WIDTHS):
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                at = place[:, k * FILTERS : (k + 1) * FILTERS]
                seen = np.concatenate([padded[at + j] * (at + j < begin[1:, None])[..., None] for j in range(size)], 2)
                steps += [np.einsum("df,dfe->ef", part, seen), part.sum(0)]
            weights = [model.output, *(x for pair in zip(model.filters, model.bias, strict=True) for x in pair)]
            moments = moments or [[np.zeros_like(x), np.zeros_like(x)] for x in weights]
            for weight, step, moment in zip(weights, steps, moments, strict=True):
                moment[0] = 0.9 * moment[0] + 0.1 * step
                moment[1] = 0.99 * moment[1] + 0.01 * step**2
                weight -= (0.05 * (moment[0] / (1 - 0.9**turn)) / (np.sqrt(moment[1] / (1 - 0.99**turn)) + 1e-8)).astype(weight.dtype)
    model.thresholds = np.zeros(max(len(names), 1))
    odds, told = _logits(model, pa.array([texts[i] for i in learn], pa.string()))
    for k in range(len(names)):
        own, truth, count = odds[told == k], toxic[learn][told == k], counts[learn][told == k]
        if 5 <= truth.sum() <= len(truth) - 5:
            order = np.argsort(own)
            wrong = np.cumsum(np.append(0, (count * truth)[order])) + np.append(np.cumsum((count * (1 - truth))[order][::-1])[::-1], 0)
            cuts = np.concatenate([[own[order[0]] - 1], (own[order][1:] + own[order][:-1]) / 2, [own[order[-1]] + 1]])
            model.thresholds[k] = np.median(cuts[np.isclose(wrong, wrong.min())])
    return model


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = 3_000) -> ToxicityModel:
    """Fit the classifier to labelled documents, at most ``sample_rows`` toxic and as many others.

    Those with the lowest hash of their id are taken. Each counts as the number
    of labelled documents of its class that it stands for, so that a score means
    the same whatever the number of labels. Their whole texts are what reaches
    the driver. Without labels the model answers below 0.5.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    by_hash = lambda rows: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    chosen = by_hash(known.where("toxic = 1")).unionAll(by_hash(known.where("toxic = 0")))
    labelled = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    rows = documents.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic", F.coalesce("lang", F.lit("")).alias("lang"))
    rows = sorted(rows.toLocalIterator(), key=lambda row: (row["doc_id"] * 2654435761 % 2**32, row["text"] or ""))
    return fit([row["text"] for row in rows], np.array([row["toxic"] for row in rows]), [row["lang"] for row in rows], stands_for=np.array([max(1, labelled[row["toxic"]] / sample_rows) for row in rows]))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document, from its text alone; null and empty texts have one too."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_numbers(documents.select("doc_id", "text"), lambda column: {"score": probability(shared.value, column)}, "score double")
