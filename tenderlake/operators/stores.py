"""Saved state: the notice, item and file tables of earlier runs.

Saved tables are text, as reloaded from tab-separated files, with ``line_no``
giving each row's position in its file. Flags are read with
:func:`tenderlake.functions.flags.parse_flag`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.flags import parse_flag
from tenderlake.functions.keys import NOTICE_KEY, PARENT_KEYS

NOTICE_FLAGS = ("detalhes_baixados", "documentos_baixados")
ITEM_FLAG = "resultados_verificados"
FILE_FLAG = "verificacao_arquivos"


def keep_last(df: DataFrame, key: str | list[str], order: str = "line_no") -> DataFrame:
    """The row with the largest ``order`` for each key; null keys form one group.

    A hash aggregate with partial aggregation, so a key holding many rows
    is reduced on the map side before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*others), F.col(order)).alias("_last")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others]).select(*df.columns)


def notices(store: DataFrame, *columns: str) -> DataFrame:
    """Last saved row per notice key with the stage flags as booleans.

    Given ``columns``, only these are read and shuffled besides the key and
    ``line_no``; without any, all are.
    """
    if columns:
        store = store.select(*dict.fromkeys([NOTICE_KEY, "line_no", *columns]))
    return keep_last(store, NOTICE_KEY).withColumns({f: parse_flag(f) for f in NOTICE_FLAGS if f in store.columns})


def load_notice_store(store: DataFrame) -> DataFrame:
    """Saved notices, last copy per key, with the main columns and both flags as booleans."""
    cols = [NOTICE_KEY, "orgao_cnpj", "ano", "numero_sequencial", "title", "situacao_nome", "valor_global",
            "line_no", *NOTICE_FLAGS]
    return notices(store, *cols).select(*cols)


def load_item_store(store: DataFrame) -> DataFrame:
    """Every saved item row, repeats included, with the results flag as boolean."""
    return store.select("line_no", *PARENT_KEYS, "numeroItem", "descricao", "valorTotal",
                        parse_flag(ITEM_FLAG).alias(ITEM_FLAG))


def load_file_store(store: DataFrame) -> DataFrame:
    """Every saved file row with the inspected flag as boolean; the stray
    results flag some saved files carry is dropped."""
    return store.select("line_no", NOTICE_KEY, "url", "titulo", parse_flag(FILE_FLAG).alias(FILE_FLAG))


def saved_items(store: DataFrame) -> DataFrame:
    """Distinct saved (notice key, numeroItem) pairs; the flag is set when any
    of the pair's rows has it, and the other keys come from its first row."""
    return store.groupBy(NOTICE_KEY, "numeroItem").agg(
        F.max(parse_flag(ITEM_FLAG)).alias(ITEM_FLAG),
        F.min_by(F.struct("orgao_cnpj", "ano", "numero_sequencial"), F.col("line_no")).alias("_k"),
    ).select(NOTICE_KEY, "_k.orgao_cnpj", "_k.ano", "_k.numero_sequencial", "numeroItem", ITEM_FLAG)


def duplicate_saved_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Groups of saved rows equal in every column but ``line_no``."""
    frames = []
    for name, df in tables.items():
        data_cols = [c for c in df.columns if c != "line_no"]
        frames.append(
            df.groupBy(*data_cols)
            .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(name).alias("table_name"), "first_line_no", "copies")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
