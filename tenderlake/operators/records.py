"""Unnesting response bodies into record tables.

Child records are stamped with the parent keys of the response row they were
fetched for; those keys replace payload fields of the same name. Payload
values become text (see :func:`tenderlake.functions.json.text`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions import json as J
from tenderlake.functions.keys import PARENT_KEYS
from tenderlake.operators.responses import response_records, union_all

ITEM_FIELDS = ("numeroItem", "descricao", "materialOuServico", "valorTotal", "quantidade", "unidadeMedida", "catalogo")
FILE_FIELDS = ("sequencialDocumento", "titulo", "url", "tipoDocumentoNome")
RESULT_TEXT_FIELDS = ("sequencialResultado", "niFornecedor", "tipoPessoa", "nomeRazaoSocialFornecedor")


def search_hits(log: DataFrame, fields: tuple[str, ...] = ("title", "situacao_nome", "document_type"),
                numbers: tuple[str, ...] = ("valor_global",)) -> DataFrame:
    """One row per object hit of every completed search page, copies removed.

    Columns: ``request_id, run_id, request_seq, pos`` (int, from 0 over all
    elements), the four keys (strings as is, integral numbers as digits,
    other values null), then the requested text and number fields.
    """
    recs = response_records(log, "search")
    hits = recs.select(
        "request_id", "run_id", "request_seq", F.col("pos").cast("int").alias("pos"),
        *[J.key_text("rec", k).alias(k) for k in PARENT_KEYS],
        *[J.text("rec", f).alias(f) for f in fields],
        *[J.number("rec", f).alias(f) for f in numbers],
    )
    return hits.distinct()


def unnest_search_hits(log: DataFrame) -> DataFrame:
    """Search hits with their order columns, keys, title, value, status and document type."""
    cols = ["request_id", "run_id", "request_seq", "pos", *PARENT_KEYS, "title", "valor_global",
            "situacao_nome", "document_type"]
    return search_hits(log).select(*cols)


def stamped_records(log: DataFrame, stage: str, parent_cols: tuple[str, ...] = PARENT_KEYS) -> DataFrame:
    """Child records with the response row's parent columns and ordering.

    Columns: ``request_id, run_id, request_seq, pos``, the parent columns
    taken from the response row, and ``rec`` (the record variant).
    """
    recs = response_records(log, stage)
    return recs.select("request_id", "run_id", "request_seq", F.col("pos").cast("int").alias("pos"),
                       *parent_cols, "rec")


def unnest_item_responses(log: DataFrame) -> DataFrame:
    """One row per distinct item record: equal keys and equal payload text
    (every payload field, not only the listed ones) make one row."""
    recs = stamped_records(log, "items")
    rows = recs.select(
        *PARENT_KEYS,
        J.payload_identity("rec", exclude=PARENT_KEYS).alias("_payload"),
        *[J.text("rec", f).alias(f) for f in ITEM_FIELDS],
    )
    return (
        rows.distinct()
        .drop("_payload")
        .withColumn("resultados_verificados", F.lit(False))
    )


def result_rows(log: DataFrame) -> DataFrame:
    """Award results stamped with the notice key and item number, with the
    ordering columns; copies of a request removed, equal results kept."""
    recs = stamped_records(log, "results", ("numero_controle_pncp", "numero_item"))
    rows = recs.select(
        "request_id", "run_id", "request_seq", "pos", "numero_controle_pncp", "numero_item",
        *[J.text("rec", f).alias(f) for f in RESULT_TEXT_FIELDS],
        J.number("rec", "valorTotalHomologado").alias("valorTotalHomologado"),
        J.text("rec", "situacaoCompraItemResultadoNome").alias("situacao"),
    )
    return rows.distinct()


RESULT_COLUMNS = ["numero_controle_pncp", "numero_item", *RESULT_TEXT_FIELDS, "valorTotalHomologado", "situacao"]


def unnest_result_responses(log: DataFrame, *more: str) -> DataFrame:
    """One row per distinct award result; equal payloads of two items stay two rows.

    ``more`` names further columns of the log, such as ``run_id``, to keep and
    to tell results apart by.
    """
    recs = stamped_records(log, "results", ("numero_controle_pncp", "numero_item"))
    rows = recs.select(
        "numero_controle_pncp", "numero_item",
        *[J.text("rec", f).alias(f) for f in RESULT_TEXT_FIELDS],
        J.number("rec", "valorTotalHomologado").alias("valorTotalHomologado"),
        J.text("rec", "situacaoCompraItemResultadoNome").alias("situacao"), *more,
    )
    return rows.distinct()


def file_records(log: DataFrame) -> DataFrame:
    """Attached-file records with ordering columns, copies of a request removed."""
    recs = stamped_records(log, "files")
    rows = recs.select(
        "request_id", "run_id", "request_seq", "pos", *PARENT_KEYS,
        *[J.text("rec", f).alias(f) for f in FILE_FIELDS],
        J.boolean("rec", "statusAtivo").alias("statusAtivo"),
    )
    return rows.distinct()


def unnest_file_responses(log: DataFrame) -> DataFrame:
    """One row per distinct attached-file record, pending archive inspection.

    There is no results flag on file records."""
    recs = stamped_records(log, "files")
    rows = recs.select(
        *PARENT_KEYS,
        *[J.text("rec", f).alias(f) for f in FILE_FIELDS],
        J.boolean("rec", "statusAtivo").alias("statusAtivo"),
    )
    return rows.distinct().withColumn("verificacao_arquivos", F.lit(False))


def nested_fields_as_json(log: DataFrame, fields: tuple[str, ...] = ("orgao_subrogado", "fontes_orcamentarias")) -> DataFrame:
    """Nested hit fields as canonical JSON text; JSON null stays null."""
    recs = response_records(log, "search")
    rows = recs.select(
        "request_id", F.col("pos").cast("int").alias("pos"), J.key_text("rec", "numero_controle_pncp").alias("numero_controle_pncp"),
        *[J.canonical(J.field("rec", f)).alias(f) for f in fields],
    )
    present = None
    for f in fields:
        cond = F.col(f).isNotNull()
        present = cond if present is None else present | cond
    return rows.where(present).distinct()


def search_hit_fields_long(log: DataFrame) -> DataFrame:
    """One (request_id, pos, field, value) row per field present in a hit."""
    recs = response_records(log, "search")
    long = recs.select(
        "request_id", F.col("pos").cast("int").alias("pos"),
        F.explode(J.text_map("rec")).alias("field", "value"),
    )
    return long.distinct()


def payload_field_inventory(logs: dict[str, DataFrame]) -> DataFrame:
    """Per (stage, field): records carrying it, non-null ones and JSON types.

    A record is shuffled as one row with its field names and types. Its fields
    get rows of their own once copies are removed and records with the same
    fields are counted together.
    """
    frames = []
    for stage, log in logs.items():
        recs = response_records(log, stage)
        frames.append(recs.select(F.lit(stage).alias("stage"), "request_id", "pos", J.field_types("rec").alias("fields")))
    # Copies have equal fields; should they differ, the record has the fields of all.
    once = union_all(frames).groupBy("stage", "request_id", "pos").agg(
        F.array_distinct(F.flatten(F.collect_set("fields"))).alias("fields"))
    alike = once.groupBy("stage", "fields").agg(F.count(F.lit(1)).alias("n"))
    return alike.select("stage", "n", F.inline("fields")).groupBy("stage", "field").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("t") != "null", F.col("n"))), F.lit(0)).alias("non_null"),
        F.array_sort(F.collect_set(F.when(F.col("t") != "null", F.col("t")))).alias("json_types"),
    )


def parent_key_conflicts(log: DataFrame) -> DataFrame:
    """Item records whose own key fields disagree with the parent row."""
    recs = stamped_records(log, "items")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(k).alias("field"), F.col(k).alias("parent_value"), J.text("rec", k).alias("payload_value"))
        for k in PARENT_KEYS
    ])).alias("c")
    rows = recs.select("request_id", "pos", pairs).select("request_id", "pos", "c.*")
    return rows.where(
        F.col("payload_value").isNotNull() & ~F.col("parent_value").eqNullSafe(F.col("payload_value"))
    ).distinct()


def widen_records(records: DataFrame, rec_col: str = "rec", keep: list[str] | None = None,
                  columns: list[str] | None = None, max_columns: int = 2000) -> DataFrame:
    """Turn object records with differing keys into one text column per key.

    The columns are the union of keys seen (or ``columns`` when given, which
    skips the discovery pass); absent keys are null. Only the key names reach
    the driver, and at most ``max_columns`` of them. Names equal apart from
    letter case get a numeric suffix so that Spark can tell them apart.
    """
    keep = keep or []
    if columns is None:
        names = (
            records.select(F.explode(F.map_keys(J.text_map(rec_col))).alias("k")).distinct()
            .limit(max_columns + 1).collect()
        )
        columns = sorted(r.k for r in names)
        if len(columns) > max_columns:
            raise ValueError(f"more than {max_columns} distinct record fields")
    taken: set[str] = {c.lower() for c in keep}
    out = []
    for name in columns:
        alias, n = name, 1
        while alias.lower() in taken:
            n += 1
            alias = f"{name}_{n}"
        taken.add(alias.lower())
        out.append(J.text(rec_col, name).alias(alias))
    return records.select(*keep, *out)
