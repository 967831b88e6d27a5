"""The document operators against brute force, exact round trips and held-out labels on small rows."""

import collections
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderlake.llm import grammar, html_text, language_tags, line_dedup, mixing, near_dedup, phrase_index, quality_model, quality_rules, token_files, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string, size long"
WORDS = "river stone maple cloud ember ridge ocean field amber frost cedar delta haven ivory jolly karma lemon magic noble olive".split()


def sentence(seed, n=40):
    chance = np.random.default_rng(seed)
    return " ".join(WORDS[k] + WORDS[j] for k, j in chance.integers(0, len(WORDS), (n, 2)))


def odd_texts():
    """Made-up texts: null, empty, blank, repeated, near copies, non-ASCII and a very long one."""
    base = sentence(1)
    texts = [None, "", " \n\t", "one", "one", base, base, base.upper(), base + " and a new end", sentence(2), "été\nÉté\nété", "A\n a \nb", "\n".join(["same line"] * 12), sentence(3, 30_000)]
    return texts + [f"Common footer \n{sentence(10 + k)}\n common FOOTER" for k in range(11)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, "en", f"s{k % 3}" if k % 4 else None, "x", k) for k, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_common_lines_leave_every_document(documents, nothing):
    key = lambda line: lower(line).strip(" \t\n\x0b\x0c\r")
    texts = odd_texts()
    shared = collections.Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    parts = [documents.where(F.col("doc_id") % 6 == k) for k in range(6)]
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.deduplicate(parts, 10).collect()}
    for k, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or shared[key(x)] < 10]
        assert found[k] == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.deduplicate([nothing], 10).count() == 0


@pytest.mark.parametrize("node_sets", [1_000, 4])
def test_near_duplicates_are_the_exact_components(documents, nothing, monkeypatch, node_sets):
    monkeypatch.setattr(near_dedup, "NODE_SETS", node_sets)
    sets = []
    for text in odd_texts():
        w = words(lower(text))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    least = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    least[a] = min(least[a], least[b])
    found = near_dedup.group(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {k: (len(sets[k]), least[k], least[k] == k) for k in range(len(sets))}
    if node_sets > 4:
        assert near_dedup.keep_one(documents).columns == documents.columns
        assert near_dedup.group(nothing).count() == 0


def test_phrases_are_found_exactly_and_nearby(spark):
    passage = [f"w{k}" for k in range(15)]
    texts = [" ".join(["x", *passage, "y"]), " ".join([*passage[:7], "extra", *passage[7:]]), "short item here", None, ""]
    index = phrase_index.build(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    items = spark.createDataFrame([("a", " ".join(passage)), ("b", "Short, ITEM!"), ("c", None)], "item_id string, text string")
    exact = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in phrase_index.search(index, items).collect()}
    assert exact == {0: (17, 15, ["a"]), 1: (16, 0, []), 2: (3, 2, ["b"]), 3: (0, 0, []), 4: (0, 0, [])}
    near = {r["doc_id"]: r["item_ids"] for r in phrase_index.search(index, items, slop=1).collect()}
    assert near[1] == ["a"]


def test_mix_meets_the_targets(documents, nothing):
    scheduled = mixing.schedule(documents, F.lit(1.0) + F.col("rank"))
    taken = (mixing.words_taken(0) + mixing.words_taken(1)).alias("taken")
    copies = sum((mixing.words_taken(k) > 0).cast("int") for k in (0, 1)).alias("copies")
    rows = scheduled.select("row.doc_id", "row.source", "size", "source_size", "target", taken, copies).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {k: len(words(t)) for k, t in enumerate(odd_texts())}
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) < 1 and own[0]["target"] <= 2 * own[0]["source_size"]
    mixed = mixing.mixture(scheduled)
    assert mixed.columns == documents.columns
    whole = collections.Counter((r["doc_id"], odd_texts()[r["doc_id"]]) for r in rows for _ in range(r["copies"]))
    assert collections.Counter((r["doc_id"], r["text"]) for r in mixed.collect()) == whole
    assert mixing.mixture(mixing.schedule(nothing, F.lit(1.0))).count() == 0


@pytest.mark.parametrize("base", [50, 49_409, 70_000])
def test_grammar_restores_all_ids_and_any_part(base):
    chance = np.random.default_rng(base)
    ids = np.minimum(chance.geometric(0.2, 3_000), base - 1).astype(np.uint32)
    at = np.array([0, 0, 10, 2_000, 3_000])
    packed = grammar.pack(ids, at, base, least=3)
    assert len(packed.symbols) < len(ids) and (grammar.unpack(packed, packed.symbols) == ids).all()
    assert (grammar.unpack_part(packed, 2, 100, 333) == ids[110:343]).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_the_tokenizer_ids(spark, documents, name):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    path = token_files.write(documents, file, end_id=2)
    tokenizer = Tokenizer.from_file(file)
    found = {r["doc_id"]: r["ids"] for r in token_files.read_ids(spark, path).collect()}
    assert found == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for k, t in enumerate(odd_texts())}
    starts = token_files.summary(spark, path).orderBy("doc_id").collect()
    assert [r["start"] for r in starts] == np.cumsum([0, *(r["n_tokens"] for r in starts[:-1])]).tolist()


def test_rule_counts_and_verdicts(documents, nothing):
    for row in quality_rules.judge(documents).collect():
        text = odd_texts()[row["doc_id"]] or ""
        w = words(text)
        seen = collections.Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {j for k in range(len(w) - 7) if seen[tuple(w[k : k + 8])] > 1 for j in range(k, k + 8)}
        full = [x for x in text.split("\n") if words(x)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (len(w), sum(map(len, w)), len(again), len(full) - len(set(full)))
        assert row["base_failed"] == (len(w) < 20 or 100 * len(again) > 30 * len(w))
    assert quality_rules.judge(nothing).count() == 0


def test_page_text_is_the_article():
    article = "<article><h1>A &amp; b</h1><p><b>First\n line<br>goes on<p>Second <i>one</i>.</p></article>"
    page = f"<html><script>var t='<p>x</p>'</script><body><nav><ul><li><a href='/'>Home</a></ul></nav><div class=ad>Buy</div>{article}<footer>&copy;</footer>"
    rows, truth = html_text.examples(page)
    model = html_text.boosting.fit(np.tile(rows, (20, 1)), np.tile(truth, 20), trees=30, depth=3)
    assert html_text.extract(page, model) == "A & b\nFirst line goes on\nSecond one."
    assert html_text.extract(None, model) == html_text.extract("", model) == ""


def test_classifiers_learn_from_labels(spark, nothing):
    # Made-up training texts: odd ids are full of symbols and hold an insult.
    rows = [(k, sentence(k) + (" ### dumbo $$$" * 5 if k % 2 else ""), "en") for k in range(160)] + [(200, None, None), (201, "", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, 1 - k % 2, k % 2) for k in range(120)], "doc_id long, quality int, toxic int")
    good = {r["doc_id"]: r["score"] for r in quality_model.score(documents, quality_model.train(documents, labels)).collect()}
    bad = {r["doc_id"]: r["score"] for r in toxicity.score(documents, toxicity.train(documents, labels)).collect()}
    assert set(good) == set(bad) == {r[0] for r in rows}
    assert all((good[k] >= 0.5) == (k % 2 == 0) for k in range(120, 160))
    assert np.mean([(bad[k] >= 0.5) == (k % 2 == 1) for k in range(120, 160)]) >= 0.95
    empty = quality_model.train(nothing, labels.limit(0))
    assert quality_model.score(nothing, empty).count() == 0


def test_words_of_switched_text_follow_their_neighbours():
    english, french = [" ".join(["the", "house", "is", "red"] * 12)] * 8, [" ".join(["la", "maison", "est", "rouge"] * 12)] * 8
    model = language_tags.fit(english + french, ["en"] * 8 + ["fr"] * 8)
    import pyarrow as pa

    tagged = language_tags.tag(model, pa.array(["the house xyz is red", "la maison est the", None, "123"]))
    assert tagged["lang_pred"].to_pylist() == ["en", "fr", "und", "und"]
    assert 0.5 < tagged["score"][1].as_py() < 1
