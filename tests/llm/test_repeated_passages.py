"""Removal of repeated passages against a brute-force version."""

import re

import numpy as np
import pytest

from tenderlake.llm import repeated_passages, tokens


def plain(rows, size=13):
    """What stays of (doc_id, text) rows, by comparing all windows."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (key, _), words in zip(rows, split):
        for k in range(len(words) - size + 1 if key is not None else 0):
            window = tuple(words[k : k + size])
            first[window] = min(first.get(window, key), key)
    kept = []
    for (key, _), words in zip(rows, split):
        gone = {k + j for k in range(len(words) - size + 1 if key is not None else 0) if first[tuple(words[k : k + size])] < key for j in range(size)}
        kept.append((key, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return kept


def made(vocabulary, n=150, seed=0):
    """Made-up texts of few different words, with passages of 10 to 60 words copied between them."""
    chance = np.random.default_rng(seed)
    words = [f"w{k}" for k in range(vocabulary)]
    passages = [list(chance.choice(words, chance.integers(10, 60))) for _ in range(20)]
    rows = []
    for key in chance.permutation(n).tolist():
        text = []
        for _ in range(chance.integers(0, 6)):
            text += list(chance.choice(words, chance.integers(0, 40)))
            text += passages[chance.integers(20)] if chance.random() < 0.4 else []
        rows.append((key, " ".join(text)))
    return rows


ODD = [
    (900, None), (901, ""), (902, " \n\t"), (None, "x " * 40), (None, "x " * 40), (903, "x " * 40), (904, "y x " * 30), (905, "x " * 13), (906, "x " * 12),
    (907, "x y " * 25), (908, "a\nb\tc  d " * 9), (908, "a b c d " * 9), (909, "a b c d " * 9), (910, " é a" * 20), (911, " é a" * 20), (912, "x " * 20_000 + "end"),
]


@pytest.mark.parametrize("vocabulary", [2, 5, 40, 5000])
def test_kept_words_equal_brute_force(spark, vocabulary):
    rows = made(vocabulary) + ODD + ODD[-3:]
    table = spark.createDataFrame([(*r, "n", 1) for r in rows], "doc_id long, text string, name string, places int").repartition(7)
    found = [(r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in repeated_passages.remove_repeats(table).collect()]
    order = lambda row: (row[0] is None, row[0] or 0, row[1], row[3])
    assert sorted(found, key=order) == sorted(plain(rows), key=order)


def test_most_windows_share_names_with_their_neighbours():
    hashes = tokens.mixed(np.random.default_rng(0).integers(0, 3000, 20_000).astype(np.uint64))
    _, _, name, window = repeated_passages.filed_windows(hashes, np.array([0, 9_000, 20_000]), 13)
    assert (window != 0).mean() > 0.8
    assert len(np.unique(name)) < 0.45 * len(name)


def test_empty_table(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id string, text string")).count() == 0
