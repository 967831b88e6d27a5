"""The operators of this package applied to whole tables of a data folder."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm import html_text, language_tags, line_dedup, mixing, near_dedup, phrase_index, quality_model, quality_rules, repeated_passages, token_files, token_links, toxicity, vector_codes
from tenderlake.sources.recorded import read_table

#: Batches in which the files of a table are added to the line store.
LINE_BATCHES = 5
#: Weights of the sources in code point order, repeating.
MIX_WEIGHTS = (3, 1, 2)


def _fold(parts: int) -> Column:
    """A fixed part number of each document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels; part 1 of 3 is held out."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold(3) != 1)
    scored = quality_model.score(documents, quality_model.train(documents, labels))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which ones."""
    index = phrase_index.build(read_table(spark, data_dir, "documents"))
    found = phrase_index.search(index, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        phrase_index.contaminated().alias("contaminated"),
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, write the ids to compressed files, and read back what they hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.summary(spark, token_files.write(read_table(spark, data_dir, "documents"), tokenizer, end_id=2))


def common_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that ten documents or more share; the table's files arrive in batches."""
    documents = read_table(spark, data_dir, "documents")
    files = sorted(map(unquote, documents.inputFiles()))
    size = -(-len(files) // LINE_BATCHES)
    batches = (spark.read.schema(documents.schema).parquet(*files[k : k + size]) for k in range(0, len(files), size))
    kept = line_dedup.deduplicate(batches, least_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_weight() -> Column:
    """Weight of each source by its place in code point order."""
    return F.element_at(F.array(*map(F.lit, MIX_WEIGHTS)), F.col("rank") % len(MIX_WEIGHTS) + 1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weights 3, 1, 2 and so on takes from each document."""
    scheduled = mixing.schedule(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"), source_weight())
    taken = mixing.words_taken(0) + mixing.words_taken(1)
    return scheduled.select("row.doc_id", "size", "source_size", "target", taken.alias("taken"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles are alike by 75 per cent or more."""
    return near_dedup.group(read_table(spark, data_dir, "documents"), similarity_percent=75, words=5)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; part 0 of 5 is held out."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold(5) != 0)
    scored = toxicity.score(documents, toxicity.train(documents, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, learnt from four fifths of the documents; part 0 of 5 is held out."""
    documents = read_table(spark, data_dir, "documents")
    tagged = language_tags.tag_documents(documents, language_tags.train(documents.where(_fold(5) != 0)))
    return tagged.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return html_text.page_texts(pages, html_text.train(pages)).withColumn("n_chars", F.length("text").cast("bigint"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, from codebooks of 256 entries after four rounds."""
    return vector_codes.encode(read_table(spark, data_dir, "embeddings"), parts=4, entries=256, rounds=4)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 13 words or more that a document with a smaller id has too."""
    kept = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"), size=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of tokens that two tokenizers agree on in every document, and how common their links are."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    scored = token_links.score(token_links.align(read_table(spark, data_dir, "documents"), *files))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
