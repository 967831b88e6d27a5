"""Quality rules as weak supervision, in DataFrame functions only.

Each rule looks at counts of a document's text and votes for good quality, for
bad quality, or abstains. Expectation maximisation over all documents' votes
estimates how often each rule votes which way on good and on bad documents.
These rates turn a document's votes into its probability of being good.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import written

_SPACE = r"[\x20\x09-\x0D]"
#: Words in the windows whose repeats are counted; a power of two.
WINDOW = 8
#: How often a rule is believed to vote which way on good and on bad documents.
BELIEF = {-1: (0.002, 0.12), 0: (0.05, 0.05), 1: (0.948, 0.83)}
#: Weight of this belief against what the documents show.
TRUST = 4


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _from(items: Column, start: int) -> Column:
    return F.slice(items, start, F.greatest(F.size(items), F.lit(1)))


def _windows(words: Column) -> Column:
    """Hashes of all windows of words; windows of twice the size are made of two."""

    def doubled(size: int) -> Callable[[Column], Column]:
        return lambda hashes: F.zip_with(hashes, _from(hashes, size + 1), lambda x, y: F.xxhash64(x, y))

    hashes, size = F.transform(words, lambda word: F.xxhash64(word)), 1
    while size < WINDOW:
        hashes, size = _let(hashes, doubled(size)), 2 * size
    return F.slice(hashes, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))


def _covered(windows: Column) -> Column:
    """How many words the windows cover whose hash occurs twice or more."""

    def starts(placed: Column) -> Column:
        # Sorted by hash, a repeated window has an equal neighbour on one side.
        before = F.concat(F.array(F.lit(None)), placed)
        marked = F.zip_with(placed, before, lambda x, y: F.struct(x["h"].alias("h"), x["i"].alias("i"), F.coalesce(x["h"] == y["h"], F.lit(False)).alias("again")))
        return F.sort_array(F.array_compact(F.zip_with(marked, _from(placed, 2), lambda x, y: F.when(x["again"] | (x["h"] == y["h"]), x["i"]))))

    def total(start: Column) -> Column:
        gaps = F.zip_with(start, _from(start, 2), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda sum_, gap: sum_ + gap)

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(_let(placed, starts), total)


def _words(words: Column) -> Column:
    repeats = _let(_windows(words), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(0))
    return F.struct(F.size(words).cast("bigint").alias("n_words"), repeats.cast("bigint").alias("n_repeat_words"))


def _lines(lines: Column) -> Column:
    return F.struct(F.size(lines).cast("bigint").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"))


def counts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and counts of every whole text; a null text counts as empty.

    ``n_words`` (runs of characters other than ASCII white space),
    ``word_chars``, ``n_symbols``, ``n_lines`` and ``n_dup_lines`` (lines with a
    word, and those equal to an earlier one), ``n_repeat_words`` (words in
    8-word windows found twice or more), ``n_upper`` and ``n_shouts``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    number = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("bigint")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return documents.select(
        "doc_id",
        (F.length(text) - number(_SPACE)).cast("bigint").alias("word_chars"),
        number(r"[#*$%&|<>]").alias("n_symbols"),
        number("[A-Z]").alias("n_upper"),
        number("!").alias("n_shouts"),
        _let(lines, _lines).alias("lines"),
        _let(F.array_remove(F.split(text, _SPACE + "+"), ""), _words).alias("words"),
    ).select("doc_id", "word_chars", "n_symbols", "n_upper", "n_shouts", "lines.*", "words.*")


def rules() -> dict[str, tuple[Column, Column]]:
    """For every rule, when it votes for bad quality and when for good; else it abstains."""
    c = F.col
    length = c("word_chars") / F.greatest(c("n_words"), F.lit(1))
    return {
        "symbols": (c("n_symbols") * 20 > c("word_chars"), c("n_symbols") * 100 <= c("word_chars")),
        "capitals": (c("n_upper") * 2 > c("word_chars"), c("n_upper") * 5 <= c("word_chars")),
        "shouts": (c("n_shouts") * 5 > c("n_words"), c("n_shouts") * 50 <= c("n_words")),
        "repeats": (c("n_repeat_words") * 5 > c("n_words"), c("n_repeat_words") == 0),
        "lines": (c("n_dup_lines") * 3 > c("n_lines"), c("n_dup_lines") == 0),
        "word_length": ((length < 2) | (length > 15), length.between(3, 10)),
        "length": (c("n_words") < 5, c("n_words") >= 50),
    }


def fit(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Estimate the rules from how often each combination of votes occurs.

    Returns the log odds of good quality without votes and, for each rule, what
    each vote (-1, 0, 1) adds to them. Votes alone do not tell which of two kinds
    of documents is the bad one, or that rules look for different faults, so
    every estimated rate is a weighted mean with ``BELIEF``.
    """
    good = [0.1 if -1 in votes else 0.9 for votes, _ in patterns]
    start, added = 0.0, []
    for _ in range(rounds):
        all_good = 1 + sum(n * g for (_, n), g in zip(patterns, good, strict=True))
        all_bad = 1 + sum(n * (1 - g) for (_, n), g in zip(patterns, good, strict=True))
        start, added = math.log(all_good / all_bad), []
        for rule in range(len(patterns[0][0]) if patterns else 0):
            seen = {vote: [TRUST * all_good * good_rate, TRUST * all_bad * bad_rate] for vote, (good_rate, bad_rate) in BELIEF.items()}
            for (votes, n), g in zip(patterns, good, strict=True):
                seen[votes[rule]][0] += n * g
                seen[votes[rule]][1] += n * (1 - g)
            added.append({vote: math.log(a / all_good) - math.log(b / all_bad) for vote, (a, b) in seen.items()})
        odds = (start + sum(weight[vote] for weight, vote in zip(added, votes, strict=True)) for votes, _ in patterns)
        good = [1 / (1 + math.exp(-max(-50.0, min(50.0, x)))) for x in odds]
    return start, added


def judge(documents: DataFrame) -> DataFrame:
    """The counts of every document, ``good``, its probability of good quality, and the verdict.

    ``base_failed`` is true for texts of fewer than 20 words and for those with
    over 30 per cent of their words in repeated windows. ``kept`` is false for
    these and for documents that are more likely bad than good.
    """
    counted = written(counts(documents), "rule-counts")
    votes = [F.when(bad, -1).when(good, 1).otherwise(0) for bad, good in rules().values()]
    # At most one row for each combination of three votes: 3 ** 7.
    patterns = counted.groupBy(F.array(*votes).alias("votes")).count().collect()
    start, added = fit(sorted((tuple(row["votes"]), row["count"]) for row in patterns))
    odds = F.lit(start)
    for vote, weight in zip(votes, added, strict=False):
        odds = odds + F.when(vote == -1, weight[-1]).when(vote == 1, weight[1]).otherwise(weight[0])
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    return counted.select("*", (1 / (1 + F.exp(-odds))).alias("good"), failed.alias("base_failed")).withColumn("kept", ~F.col("base_failed") & (F.col("good") >= 0.5))
