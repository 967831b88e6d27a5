"""Toxicity scores when only part of the labelled documents is taken for training."""

import numpy as np

from tenderlake.llm import toxicity


def test_scores_mean_the_same_for_samples_of_many_labels(spark):
    # Made-up texts: every toxic document has the word "edgy", and so have twice as many others.
    chance = np.random.default_rng(4)
    filler = lambda: " ".join(f"word{k}" for k in chance.integers(0, 30, 12))
    rows = [(k, filler() + (" edgy" if k % 10 < 3 else ""), "en", int(k % 10 == 0)) for k in range(4_000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    documents = labelled.drop("toxic")
    model = toxicity.train(documents, labelled.select("doc_id", "toxic"), sample_rows=400)
    scores = toxicity.score(documents.where("text like '%edgy'"), model).collect()
    assert np.mean([r["score"] >= 0.5 for r in scores]) < 0.1
