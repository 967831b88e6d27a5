"""Filters of whole documents for rows whose ids are null or repeated."""

from tenderlake.llm import near_dedup, phrase_index


def test_rows_without_an_id_of_their_own_are_judged_too(spark):
    passage, other = (" ".join(f"{name}{k}" for k in range(30)) for name in ("item", "text"))
    rows = [(None, passage), (None, other), (7, other), (7, other), (7, "something else"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    as_set = lambda found: sorted(map(tuple, found.collect()), key=repr)
    assert as_set(phrase_index.keep_clean(documents, items)) == sorted(rows[1:], key=repr)
    assert as_set(near_dedup.keep_one(documents)) == sorted([rows[0], rows[2], *rows[4:]], key=repr)
