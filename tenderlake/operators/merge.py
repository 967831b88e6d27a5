"""Ordered deduplication and merging of stored and fresh rows.

Every merge is a grouping on the row identity that keeps the first row by an
explicit ordering (``min_by`` over a struct), never an arbitrary one. Stored
rows order before fresh ones, so stored values and flags win.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.flags import parse_flag
from tenderlake.functions import json as J
from tenderlake.functions.keys import NOTICE_KEY, PARENT_KEYS
from tenderlake.operators.records import file_records, stamped_records
from tenderlake.operators.stores import FILE_FLAG, ITEM_FLAG, NOTICE_FLAGS


def first_per_group(df: DataFrame, keys: list[str], order: Column, values: list[str]) -> DataFrame:
    """One row per ``keys`` group (nulls equal) holding the ``values`` of the
    row that is first by ``order``."""
    first = F.min_by(F.struct(*values), order).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def earliest_hits(hits: DataFrame, values: list[str]) -> DataFrame:
    """The earliest hit per notice key by (run_id, request_seq, pos)."""
    order = F.struct("run_id", "request_seq", "pos")
    return first_per_group(hits, [NOTICE_KEY], order, values)


def merge_keep_first(stored: DataFrame, fresh: DataFrame, key: str = NOTICE_KEY,
                     flags: tuple[str, ...] = NOTICE_FLAGS) -> DataFrame:
    """Insert-if-absent: every stored row, plus each fresh key missing from it
    (null keys match null keys) with its flags false and ``source`` 'new'.

    ``fresh`` must already hold one row per key. Stored rows keep their
    values and flags, so merging the same input twice changes nothing. Both
    sides grow with the harvest, so neither is broadcast.
    """
    stored_keys = stored.select(F.col(key).alias("_stored_key")).hint("merge")
    new = fresh.join(stored_keys, fresh[key].eqNullSafe(stored_keys["_stored_key"]), "left_anti")
    new = new.withColumns({f: F.lit(False) for f in flags}).withColumn("source", F.lit("new"))
    return stored.withColumn("source", F.lit("stored")).unionByName(new, allowMissingColumns=True)


def merge_search_into_store(stored_notices: DataFrame, hits: DataFrame, *more: str) -> DataFrame:
    """The notice table after a search sweep, one row per key.

    ``more`` names further columns of the earliest hit to keep, such as
    ``run_id``; they are null for stored notices.
    """
    values = ["orgao_cnpj", "ano", "numero_sequencial", "situacao_nome"]
    fresh = earliest_hits(hits, [*values, *more])
    stored = stored_notices.select(NOTICE_KEY, *values, *NOTICE_FLAGS)
    merged = merge_keep_first(stored, fresh)
    return merged.select(NOTICE_KEY, *values, "source", *NOTICE_FLAGS, *more)


ITEM_IDENTITY = [*PARENT_KEYS, "numeroItem", "descricao", "materialOuServico", "unidadeMedida"]


def fetched_items(item_log: DataFrame) -> DataFrame:
    """Fresh item rows: parent keys from the response row, payload as text."""
    recs = stamped_records(item_log, "items")
    return recs.select(
        "run_id", "request_seq", "pos", *PARENT_KEYS,
        *[J.text("rec", f).alias(f) for f in ITEM_IDENTITY[len(PARENT_KEYS):]],
    )


def items_table(item_store: DataFrame, fresh_items: DataFrame, *since: str) -> DataFrame:
    """Saved items unioned with fetched ones by name, one row per identity
    (the four keys, numeroItem, descricao, materialOuServico, unidadeMedida;
    nulls equal). The saved row with the smallest ``line_no`` wins and keeps
    its results flag; otherwise a fetched row with the flag false.

    ``since`` may name a number of the fetched items, such as their run. Its
    smallest value is kept; it is null for saved items."""
    saved = item_store.select(
        *ITEM_IDENTITY, F.lit("saved").alias("source"), parse_flag(ITEM_FLAG).alias(ITEM_FLAG),
        *[F.lit(None).cast("bigint").alias(c) for c in since],
        F.struct(F.lit(0).alias("s"), F.col("line_no").alias("n")).alias("_ord"),
    )
    fresh = fresh_items.select(
        *ITEM_IDENTITY, F.lit("fetched").alias("source"), F.lit(False).alias(ITEM_FLAG), *since,
        F.struct(F.lit(1).alias("s"), F.coalesce(*since, F.lit(0)).cast("bigint").alias("n")).alias("_ord"),
    )
    both = saved.unionByName(fresh)
    return first_per_group(both, ITEM_IDENTITY, F.col("_ord"), ["source", ITEM_FLAG, *since])


FILE_IDENTITY = [NOTICE_KEY, "url"]


def files_table(file_store: DataFrame, file_log: DataFrame) -> DataFrame:
    """Saved file records unioned with fetched ones, one row per (notice key,
    url). The saved row with the smallest ``line_no`` wins, with its inspection
    flag; otherwise the record of the latest response by (run_id, request_seq)."""
    return files_table_from_records(file_store, file_records(file_log))


def files_table_from_records(file_store: DataFrame, fresh_records: DataFrame) -> DataFrame:
    """:func:`files_table` over already unnested file records (with
    ``run_id, request_seq, pos``)."""
    saved = file_store.select(
        *FILE_IDENTITY, "titulo", F.lit("saved").alias("source"), parse_flag(FILE_FLAG).alias(FILE_FLAG),
        F.struct(F.lit(0).alias("s"), F.col("line_no").alias("a"), F.lit(0).cast("bigint").alias("b"),
                 F.lit(0).alias("c")).alias("_ord"),
    )
    fresh = fresh_records.select(
        *FILE_IDENTITY, "titulo", F.lit("fetched").alias("source"), F.lit(False).alias(FILE_FLAG),
        F.struct(F.lit(1).alias("s"), (-F.col("run_id")).alias("a"), (-F.col("request_seq")).alias("b"),
                 F.col("pos").alias("c")).alias("_ord"),
    )
    both = saved.unionByName(fresh)
    return first_per_group(both, FILE_IDENTITY, F.col("_ord"), ["titulo", "source", FILE_FLAG])


def distinct_records(df: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Rows equal in every column (nulls equal) except the ignored ones made one."""
    return df.dropDuplicates([c for c in df.columns if c not in ignore])


def union_distinct(stored: DataFrame, fresh: DataFrame, identity: list[str], order: str) -> DataFrame:
    """Union by column name (missing columns null) and keep one row per
    identity, the first by ``order``; stored rows should order first."""
    both = stored.unionByName(fresh, allowMissingColumns=True)
    values = [c for c in both.columns if c not in identity]
    return first_per_group(both, identity, F.col(order), values).drop(order)
