"""Reports over the harvested tables: coverage, backlog, suppliers, awards.

All of them are grouped aggregations with partial (map-side) aggregation, so
a heavy key such as one large agency or one frequent supplier is reduced
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions import json as J
from tenderlake.functions.text import archive_kind, fold_text, parse_number, title_extension
from tenderlake.functions.keys import NOTICE_KEY, PARENT_KEYS
from tenderlake.operators.merge import first_per_group
from tenderlake.operators.records import file_records, stamped_records
from tenderlake.operators.responses import response_records, valid_responses
from tenderlake.operators.stores import NOTICE_FLAGS, notices


def _not_cancelled(df: DataFrame) -> DataFrame:
    return df.where(~F.col("situacao").eqNullSafe(F.lit("Cancelado")))


def supplier_award_totals(results: DataFrame) -> DataFrame:
    """Per supplier id: awards, distinct items, total value and one name.

    ``results`` are distinct award result rows; cancelled ones and rows
    without a supplier id are left out."""
    kept = _not_cancelled(results).where(F.col("niFornecedor").isNotNull())
    return kept.groupBy("niFornecedor").agg(
        F.min(F.upper(F.trim("nomeRazaoSocialFornecedor"))).alias("name"),
        F.count(F.lit(1)).alias("awards"),
        F.countDistinct(NOTICE_KEY, "numero_item").alias("items"),
        F.sum("valorTotalHomologado").alias("total_value"),
    )


def supplier_name_variants(results: DataFrame) -> DataFrame:
    """Supplier ids recorded under two or more raw names."""
    names = (
        results.where(F.col("niFornecedor").isNotNull() & F.col("nomeRazaoSocialFornecedor").isNotNull())
        .select("niFornecedor", F.col("nomeRazaoSocialFornecedor").alias("name"))
        .distinct()
        .withColumn("norm", fold_text("name", nfc=False))
    )
    return (
        names.groupBy("niFornecedor")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.countDistinct("norm").alias("normalized_variants"),
            F.array_sort(F.collect_list("name")).alias("names"),
        )
        .where(F.col("variants") >= 2)
    )


def title_normalization_collisions(notice_store: DataFrame) -> DataFrame:
    """Normal forms of notice titles held by two or more distinct raw titles."""
    kept = notices(notice_store, "title").where(F.col(NOTICE_KEY).isNotNull() & F.col("title").isNotNull())
    titles = kept.select(NOTICE_KEY, "title").withColumn("title_norm", fold_text("title", nfc=True))
    return (
        titles.groupBy("title_norm")
        .agg(F.countDistinct("title").alias("raw_titles"), F.count(F.lit(1)).alias("notices"))
        .where(F.col("raw_titles") >= 2)
    )


def distinct_items(item_log: DataFrame) -> DataFrame:
    """Distinct (agency, notice key, numeroItem as text) of fetched items."""
    recs = stamped_records(item_log, "items")
    return recs.select("orgao_cnpj", NOTICE_KEY, J.text("rec", "numeroItem").alias("numeroItem")).distinct()


def top_agencies_by_items(item_log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` agencies with most distinct fetched items, ties by tax id."""
    per_agency = distinct_items(item_log).groupBy("orgao_cnpj").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct(NOTICE_KEY).alias("notices")
    )
    top = per_agency.orderBy(F.desc("items"), F.asc("orgao_cnpj")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("items"), F.asc("orgao_cnpj"))).cast("int")
    return top.select(rank.alias("rank"), "orgao_cnpj", "items", "notices")


def item_counts_per_notice(item_log: DataFrame) -> DataFrame:
    """Distinct items per notice and whether a first page came back full,
    from one parse of the item responses and one aggregation per notice."""
    ok = item_log.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    parsed = ok.select(NOTICE_KEY, "tamanho_pagina", J.parse("body").alias("_v"))
    usable = parsed.select(NOTICE_KEY, "tamanho_pagina", J.records("_v", "items").alias("_recs")).where(
        F.col("_recs").isNotNull())
    rows = usable.select(
        NOTICE_KEY, F.size("_recs").alias("n"), (F.size("_recs") >= F.col("tamanho_pagina")).alias("full"),
        F.explode_outer("_recs").alias("rec"))
    number = F.when(J.is_object("rec"), J.text("rec", "numeroItem"))
    return rows.groupBy(NOTICE_KEY).agg(
        F.count_distinct(number).alias("items"), F.max("n").cast("bigint").alias("records"),
        F.coalesce(F.max("full"), F.lit(False)).alias("page_full"),
    ).select(NOTICE_KEY, F.col("items").cast("bigint").alias("items"), "records", "page_full")


def item_figures_per_notice(item_log: DataFrame) -> DataFrame:
    """Per notice key, from one parse of the item responses: ``items``, the
    distinct item records (equal keys and payload text count once), and
    ``has_response``, whether any response completed (an empty one too)."""
    ok = item_log.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    parsed = ok.select(*PARENT_KEYS, J.parse("body").alias("_v"))
    recs = J.records("_v", "items")
    usable = F.col("_v").isNotNull() & recs.isNotNull()
    rows = parsed.select(*PARENT_KEYS, usable.alias("done"), F.explode_outer(F.when(usable, recs)).alias("rec"))
    payload = J.payload_identity("rec", exclude=PARENT_KEYS)
    item = F.when(J.is_object("rec"), F.struct("orgao_cnpj", "ano", "numero_sequencial", payload.alias("p")))
    return rows.groupBy(NOTICE_KEY).agg(
        F.count_distinct(item).alias("items"), F.max("done").alias("has_response"))


def new_notices_with_item_counts(notice_store: DataFrame, hits: DataFrame, item_log: DataFrame) -> DataFrame:
    """Notices found by search and absent from the store, with their item
    count (distinct item rows) and whether any item response completed."""
    stored = notice_store.select(NOTICE_KEY).where(F.col(NOTICE_KEY).isNotNull()).distinct()
    new = hits.select(NOTICE_KEY).where(F.col(NOTICE_KEY).isNotNull()).distinct().join(stored, NOTICE_KEY, "left_anti")
    figures = item_figures_per_notice(item_log)
    return new.join(figures, NOTICE_KEY, "left").select(
        NOTICE_KEY, F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("has_response", F.lit(False)).alias("has_response"))


def items_without_results(item_log: DataFrame, result_log: DataFrame) -> DataFrame:
    """Fetched items marked as having a result, for which no completed result
    response holds a record; ``requested`` when an empty one exists."""
    recs = stamped_records(item_log, "items")
    flagged = (
        recs.where(J.is_true("rec", "temResultado"))
        .select(NOTICE_KEY, J.text("rec", "numeroItem").alias("numeroItem")).distinct()
    )
    answered = (
        valid_responses(result_log, "results")
        .groupBy(NOTICE_KEY, F.col("numero_item").alias("numeroItem"))
        .agg(F.max(F.col("n_records") > 0).alias("_has"))
    )
    joined = flagged.join(answered, [NOTICE_KEY, "numeroItem"], "left")
    return joined.where(~F.coalesce("_has", F.lit(False))).select(
        NOTICE_KEY, "numeroItem", F.col("_has").isNotNull().alias("requested")
    )


def notice_award_rollup(item_log: DataFrame, results: DataFrame) -> DataFrame:
    """Per notice: items, awarded items, estimated and awarded totals.

    ``results`` are distinct award result rows; cancelled ones are left out."""
    recs = stamped_records(item_log, "items").select(
        "run_id", "request_seq", "pos", NOTICE_KEY,
        J.text("rec", "numeroItem").alias("numeroItem"), J.number("rec", "valorTotal").alias("valorTotal"),
    )
    items = first_per_group(recs, [NOTICE_KEY, "numeroItem"], F.struct("run_id", "request_seq", "pos"), ["valorTotal"])
    awards = (
        _not_cancelled(results)
        .groupBy(NOTICE_KEY, F.col("numero_item").alias("numeroItem"))
        .agg(F.sum("valorTotalHomologado").alias("_awarded"), F.lit(True).alias("_has"))
    )
    joined = items.join(awards, [NOTICE_KEY, "numeroItem"], "left")
    return joined.groupBy(NOTICE_KEY).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.col("_has")).alias("awarded_items"),
        F.sum("valorTotal").alias("estimated_total"),
        F.sum("_awarded").alias("awarded_total"),
    )


def pending_backlog_by_agency(notice_store: DataFrame) -> DataFrame:
    """Per agency: kept notices and those still waiting for items or file lists."""
    kept = notices(notice_store, "orgao_cnpj", *NOTICE_FLAGS).where(F.col(NOTICE_KEY).isNotNull())
    items_flag, files_flag = NOTICE_FLAGS
    return kept.groupBy("orgao_cnpj").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count(F.when(~F.col(items_flag), F.lit(1))).alias("pending_items"),
        F.count(F.when(~F.col(files_flag), F.lit(1))).alias("pending_files"),
    )


def search_coverage_by_run(search_log: DataFrame, hits: DataFrame, notice_store: DataFrame) -> DataFrame:
    """Per run: requests, failed ones, hits, distinct notices, first-seen notices."""
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200) | F.col("body").isNull()
    requests = (
        search_log.select("run_id", "request_id", failed.alias("_failed")).distinct()
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("_failed"), F.lit(1))).alias("failed"))
    )
    keyed = hits.select("run_id", NOTICE_KEY)
    per_run = keyed.groupBy("run_id").agg(F.count(F.lit(1)).alias("hits"), F.countDistinct(NOTICE_KEY).alias("notices"))
    stored = notice_store.select(NOTICE_KEY).where(F.col(NOTICE_KEY).isNotNull()).distinct()
    first = (
        keyed.where(F.col(NOTICE_KEY).isNotNull()).groupBy(NOTICE_KEY).agg(F.min("run_id").alias("run_id"))
        .join(stored, NOTICE_KEY, "left_anti")
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("first_seen"))
    )
    return requests.join(per_run, "run_id", "left").join(first, "run_id", "left").select(
        "run_id", "requests", "failed",
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("notices", F.lit(0)).cast("bigint").alias("notices"),
        F.coalesce("first_seen", F.lit(0)).cast("bigint").alias("first_seen"),
    )


def approx_distinct_notices_by_run(search_log: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct notices per (run, document type)."""
    recs = response_records(search_log, "search").select(
        "run_id", "tipo_documento", "request_id", "pos", J.key_text("rec", NOTICE_KEY).alias(NOTICE_KEY)
    ).distinct()
    return recs.groupBy("run_id", "tipo_documento").agg(
        F.approx_count_distinct(NOTICE_KEY, rsd).cast("bigint").alias("approx_notices"),
        F.count(F.lit(1)).alias("hits"),
    )


def cents(c):
    """A value rounded to the cent; null when it does not fit a decimal."""
    return F.round(c.try_cast("decimal(38,6)"), 2)


def upstream_edit_report(notice_store: DataFrame, hits: DataFrame) -> DataFrame:
    """Stored notices whose newest search copy has another status or value."""
    stored = notices(notice_store, "situacao_nome", "valor_global").where(F.col(NOTICE_KEY).isNotNull()).select(
        NOTICE_KEY, F.col("situacao_nome").alias("stored_situacao"),
        parse_number("valor_global").alias("stored_valor"),
    )
    latest = hits.where(F.col(NOTICE_KEY).isNotNull()).groupBy(NOTICE_KEY).agg(
        F.max_by(F.struct("situacao_nome", "valor_global"), F.struct("run_id", "request_seq", "pos")).alias("_h")
    ).select(NOTICE_KEY, F.col("_h.situacao_nome").alias("fresh_situacao"), F.col("_h.valor_global").alias("fresh_valor"))
    both = stored.join(latest, NOTICE_KEY)
    differs = ~F.col("stored_situacao").eqNullSafe(F.col("fresh_situacao")) | ~cents(F.col("stored_valor")).eqNullSafe(
        cents(F.col("fresh_valor")))
    return both.where(differs).select(NOTICE_KEY, "stored_situacao", "fresh_situacao", "stored_valor", "fresh_valor")


def file_kind_counts(file_log: DataFrame) -> DataFrame:
    """Fetched file records (one per notice key and url) by title extension."""
    recs = file_records(file_log)
    latest = first_per_group(
        recs, [NOTICE_KEY, "url"], F.struct((-F.col("run_id")).alias("a"), (-F.col("request_seq")).alias("b"), "pos"),
        ["titulo"],
    )
    return latest.groupBy(title_extension("titulo").alias("extension")).agg(
        F.count(F.lit(1)).alias("files"),
        F.countDistinct(NOTICE_KEY).alias("notices"),
        F.count(archive_kind("titulo")).alias("archives"),
    )


def run_summary(counts: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the harvested tables, one row per table name."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in counts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
