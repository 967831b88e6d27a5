"""Languages of which there are few documents, or only short ones."""

import pyarrow as pa

from tenderlake.llm import language_tags


def test_short_texts_and_ends_of_long_ones_teach_their_language():
    texts = ["the house is red " * 12 + "while birds sing " * 30] * 8 + ["la maison est rouge"] * 40
    model = language_tags.fit(texts, ["en"] * 8 + ["fr"] * 40)
    tagged = language_tags.tag(model, pa.array(["la maison rouge", "birds sing"]))
    assert tagged["lang_pred"].to_pylist() == ["fr", "en"]


def test_every_language_has_a_sample_of_its_own(spark):
    rows = [(k, "the house is red " * 6, "en") for k in range(3_000)] + [(k, "la maison est rouge " * 6, "fr") for k in range(3_000, 3_003)]
    model = language_tags.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=50)
    assert model.labels == ["en", "fr"]
