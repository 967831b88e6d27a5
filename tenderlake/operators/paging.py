"""Item lists that span several pages of answers.

A page that holds fewer elements than were asked for is the last one of its
notice. A list is complete once every page up to that one was answered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions import json as J
from tenderlake.functions.keys import API_PREFIX, NOTICE_KEY, PARENT_KEYS, URL_PARTS
from tenderlake.operators.responses import response_records, with_status

LIST_FIELDS = ("numeroItem", "descricao", "materialOuServico", "unidadeMedida")


def answered_pages(log: DataFrame) -> DataFrame:
    """Every request of an item page with its outcome, without the body."""
    return with_status(log, "items").select("run_id", "request_id", *PARENT_KEYS, "pagina", "tamanho_pagina", "done", "n_records")


def page_progress(answered: DataFrame) -> DataFrame:
    """One row per notice of :func:`answered_pages`: ``next_page`` (the first page without an
    answer), ``complete``, ``complete_run`` (the first run after which it was),
    ``requested`` (``next_page`` was asked for) and the address parts of the latest request.

    Pages are summed up before they are put in order, so a page requested many
    times counts as one row.
    """
    latest = F.max(F.struct("run_id", "request_id", *URL_PARTS)).alias("latest")
    valid = F.col("done") & (F.col("pagina") >= 1)
    short = F.coalesce(F.col("done") & (F.col("n_records") < F.col("tamanho_pagina")), F.lit(False))
    pages = answered.groupBy(NOTICE_KEY, "pagina").agg(
        F.max(valid).alias("valid"), F.min(F.when(valid, F.col("run_id"))).alias("valid_run"),
        F.max(short).alias("short"), F.min(F.when(short, F.col("run_id"))).alias("short_run"),
        latest,
    )
    so_far = Window.partitionBy(NOTICE_KEY).orderBy("pagina").rowsBetween(Window.unboundedPreceding, 0)
    page = F.col("pagina")
    counted = pages.withColumns({
        "n_valid": F.count(F.when(F.col("valid"), 1)).over(so_far), "reached_run": F.max("valid_run").over(so_far)})
    whole = F.col("valid") & F.col("short") & (F.col("n_valid") == page)
    notices = counted.groupBy(NOTICE_KEY).agg(
        F.coalesce(F.max(F.when(F.col("valid") & (F.col("n_valid") == page), page)), F.lit(0)).alias("unbroken"),
        F.min(F.when(F.col("valid") & F.col("short"), page)).alias("last_page"),
        F.min(F.when(~F.col("valid") & (page >= 1), page)).alias("first_failed"),
        F.min(F.when(whole, F.greatest("reached_run", "short_run"))).alias("complete_run"),
        F.max("latest").alias("latest"),
    )
    next_page = (F.col("unbroken") + 1).cast("int")
    return notices.select(
        NOTICE_KEY, next_page.alias("next_page"),
        F.coalesce(F.col("last_page") <= F.col("unbroken"), F.lit(False)).alias("complete"), "complete_run",
        F.coalesce(F.col("first_failed") == next_page, F.lit(False)).alias("requested"),
        *[F.col(f"latest.{part}").alias(part) for part in URL_PARTS],
    )


def full_item_lists(log: DataFrame) -> DataFrame:
    """The distinct items of all answered pages of each notice, and whether its list is complete.

    A body holds many items, so Spark takes the items for far smaller than they
    are. Both sides are therefore shuffled, whatever their estimated size.
    """
    items = response_records(log, "items").select(
        NOTICE_KEY, *[J.text("rec", f).alias(f) for f in LIST_FIELDS]).distinct()
    lists = page_progress(answered_pages(log)).select(F.col(NOTICE_KEY).alias("_key"), "complete").hint("merge")
    return items.join(lists, items[NOTICE_KEY].eqNullSafe(lists["_key"])).select(NOTICE_KEY, *LIST_FIELDS, "complete")


def next_item_page_requests(log: DataFrame, base_url: str = "", page_size: int = 20) -> DataFrame:
    """The next page to ask for, per notice whose item list still misses one."""
    missing = page_progress(answered_pages(log)).where(~F.col("complete"))
    url = F.concat(
        F.lit(base_url + API_PREFIX), "orgao_cnpj", F.lit("/compras/"), "ano", F.lit("/"), "numero_sequencial",
        F.lit("/itens?pagina="), F.col("next_page").cast("string"), F.lit(f"&tamanhoPagina={page_size}"),
    )
    return missing.select(
        NOTICE_KEY, F.col("next_page").alias("pagina"),
        F.when(F.col("requested"), "failed").otherwise("not_requested").alias("reason"), url.alias("url"),
    )
