"""Aligned tokens against brute force, and fragments in any order."""

import collections
import hashlib
import os
from functools import reduce
from operator import add

import numpy as np
import pytest

from tenderlake.llm import token_links

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
#: Made-up texts with odd spaces, signs, scripts and strings that tokenizers could take for something else.
TEXTS = [
    None, "", " ", "  \n ", "a", " a", "a ", "a  b", "a\n b", "Tokens, tokenizers; TOKENS!", "<|endoftext|> and </s> <s>x", "x▁y z", "▁", "été naïve Ünïcode", "日本語の文章です 日本語", "🙂🙂 ok 👩‍👩‍👧", "a b   c",
    "é ́x", "don't I'll 'tis ''s", "1234567 89,000.5", "====== ======", "\t\tif (x) {\r\n\t\t}\r\n", "\x00 \x1f\x7f y", "a \x1c b\x85 c", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "the same words, the same words",
]


@pytest.fixture(scope="module")
def aligner():
    with open(FILES[0], encoding="utf-8") as one, open(FILES[1], "rb") as two:
        return token_links.Aligner(one.read(), two.read())


def plain(aligner, text):
    """The groups of a text from the tokens of the whole text."""
    if not text:
        return []
    a = aligner.first.encode(" " + text, add_special_tokens=False).ids
    b = aligner.second.encode(text)
    sides = [(a, [aligner.a_bytes[i] for i in a]), (b, [aligner.b_bytes[i] for i in b])]
    if any(b"".join(parts) != (" " + text).encode() for _, parts in sides):
        return []
    ends = [np.cumsum([len(x) for x in parts]).tolist() for _, parts in sides]
    groups, before = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for i, e in zip(ids, at) if before < e <= end] for (ids, _), at in zip(sides, ends)))
        before = end
    return groups


def as_text(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def made_texts(n=40, seed=0):
    chance = np.random.default_rng(seed)
    some = [x for x in TEXTS if x and "▁" not in x]
    return ["".join(str(chance.choice(some)) + str(chance.choice(["", " ", "\n", "  "])) for _ in range(chance.integers(1, 12))) for _ in range(n)]


def test_groups_equal_those_of_whole_texts(aligner):
    texts = TEXTS + made_texts()
    assert [x.text for x in aligner.closed(texts)] == [as_text(plain(aligner, text)) for text in texts]


@pytest.mark.parametrize("size", [1, 3, 17, 60])
def test_fragments_of_ranges_add_up_in_any_order(aligner, size):
    chance = np.random.default_rng(size)
    for text in [x for x in TEXTS if x] + made_texts(20, 1):
        parts = [aligner.fragment(*x) for x in aligner.ranges(text, size)]
        straight = reduce(add, parts)
        while len(parts) > 1:
            k = int(chance.integers(len(parts) - 1))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        groups = plain(aligner, text)
        for found in (token_links.START + straight, token_links.START + parts[0]):
            assert found.valid == bool(groups)
            if groups:
                assert found.closed.text == as_text(groups) and found.tail == ((), ())


@pytest.mark.parametrize("size", [1 << 18, 50])
def test_scores_equal_brute_force(spark, aligner, monkeypatch, size):
    monkeypatch.setattr(token_links, "RANGE_BYTES", size)
    monkeypatch.setattr(token_links, "FAN_IN", 3)
    texts = TEXTS + made_texts() + ["long " * 200 + "word" * 300 + " end"] * 2
    table = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], "doc_id long, text string, closed string, place int").repartition(5)
    found = token_links.score(token_links.align(table, *FILES)).collect()
    groups = [plain(aligner, text) for text in texts]
    links = [collections.Counter((a, b) for one, two in x for a in one for b in two) for x in groups]
    documents = collections.Counter(link for x in links for link in x)
    highest = collections.defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    assert len(found) == len(texts)
    for row in found:
        x, g = links[row["doc_id"]], groups[row["doc_id"]]
        assert row["groups_sha256"] == (hashlib.sha256(as_text(g).encode()).hexdigest() if g else "")
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g))
        best = sum(n for link, n in x.items() if documents[link] == highest[link[0]])
        assert (row["n_links"], row["n_best"], row["count_sum"]) == (x.total(), best, sum(n * documents[link] for link, n in x.items()))


def test_empty_table(spark):
    assert token_links.score(token_links.align(spark.createDataFrame([], "doc_id string, text string"), *FILES)).count() == 0
