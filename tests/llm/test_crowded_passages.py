"""Near duplicates among very many documents with a common passage."""

from tenderlake.llm import near_dedup


def test_pairs_are_found_within_a_crowd_that_shares_a_passage(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SETS", 60)
    # Made-up texts: 140 common words, 17 of the pair and 20 of the document.
    passage = [f"common{k}" for k in range(140)]
    rows = [(k, " ".join([*passage, *(f"pair{k // 2}x{j}" for j in range(17)), *(f"own{k}x{j}" for j in range(20))])) for k in range(600)]
    shingles = [{tuple(w[j : j + 5]) for j in range(len(w) - 4)} for w in (text.split() for _, text in rows[:3])]
    alike = lambda a, b: len(a & b) / len(a | b)
    assert alike(*shingles[:2]) >= 0.75 > alike(*shingles[1:])
    found = near_dedup.group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: k - k % 2 for k in range(600)}
