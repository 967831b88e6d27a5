"""From raw documents to token files, in stages that can be run and repeated one by one.

Each stage takes the documents that the one before it kept and returns the ones
it keeps, with their columns unchanged. The last returns what the token files
hold. Every stage is written as Parquet before the next one reads it. So a stage
first removes the tables that the one before it needed for its output.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm import mixing, near_dedup, phrase_index, quality_model, queries, token_files
from tenderlake.llm.batches import free_shuffles, written
from tenderlake.session import discard, recorded_locations
from tenderlake.sources.recorded import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Tables that the output of the latest stage is made of.
_passing: list[str] = []


def after_the_last(stage: Stage) -> Stage:
    """A stage that first frees the disk of what the stage before it no longer needs."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        discard(spark, _passing)
        free_shuffles(spark)
        with recorded_locations() as made:
            kept = stage(spark, docs, sf_dir)
        _passing.extend(made)
        return kept

    return run_stage


@after_the_last
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from all labels."""
    model = quality_model.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality_model.keep_good(docs, model)


@after_the_last
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.keep_one(docs)


@after_the_last
def keep_free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that consist of benchmark text to a twentieth or more."""
    return phrase_index.keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


@after_the_last
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mixing.mixture(mixing.schedule(docs, queries.source_weight()))


def place_in_files() -> Column:
    """The place of a row in the Parquet files it is read from, which have the order in which they were written."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    return F.struct(part, F.col("_metadata.file_name"), F.col("_metadata.row_index"))


@after_the_last
def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids in the order of the mix and return what the files hold for each document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write(docs, tokenizer, end_id=2, order=place_in_files())
    return token_files.summary(spark, files)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_free_of_benchmarks),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    # The token files are what the pipeline is for: nothing removes them.
    _passing.clear()
    return docs
