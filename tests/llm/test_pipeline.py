"""The pipeline's stages on a small folder of made-up documents."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tenderlake.llm import mixing, queries
from tenderlake.llm.batches import written
from tenderlake.session import recorded_locations
from tenderlake.sources.tsv import path_exists


def texts(n, seed=0):
    """Made-up prose and junk, some of it copied."""
    chance = np.random.default_rng(seed)
    words = [f"{a}{b}" for a in ("ri", "sto", "ma", "clo", "em") for b in ("ver", "ne", "ple", "ud", "ber", "dge")]
    prose = [" ".join(chance.choice(words, chance.integers(40, 200))) + "." for _ in range(n)]
    return [prose[k // 2] if k % 10 == 1 else "$$ ## " * 30 if k % 7 == 0 else x for k, x in enumerate(prose)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("pipeline"))
    rows = [(k, text, "en", f"s{k % 3}", len(text)) for k, text in enumerate(texts(300))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{base}/documents")
    spark.createDataFrame([(k, int("$" not in r[1]), 0) for k, r in enumerate(rows)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels")
    spark.createDataFrame([("b1", rows[5][1])], "item_id string, text string").write.parquet(f"{base}/benchmark")
    return base


def test_every_stage_takes_effect_and_leaves_no_tables_behind(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        with recorded_locations() as made:
            docs = stage(spark, docs, folder)
            docs = written(docs, f"test-{name}")
        left[name] = made[:-1]
        assert name == "token_files" or docs.columns == columns
        if name == "quality":
            assert docs.where(F.col("text").startswith("$$")).count() == 0
        if name == "near_duplicates":
            assert docs.count() == docs.select("text").distinct().count()
        if name == "decontamination":
            assert docs.where("doc_id = 5").count() == 0 and docs.count() > 100
    for name in list(left)[:-1]:
        assert not any(path_exists(spark, path) for path in left[name])
    assert all(path_exists(spark, path) for path in left["token_files"])


def test_token_files_have_the_order_of_the_mix(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents")
    mix = mixing.mixture(mixing.schedule(documents, queries.source_weight()))
    expected = [r["doc_id"] for r in mix.collect()]
    found = corpus_pipeline.write_token_files(spark, written(mix, "test-mix"), folder).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == expected
    assert expected != sorted(expected) and max(collections.Counter(expected).values()) == 2
