"""Saved tables in the forms that search, export and monitoring need."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.keys import NOTICE_KEY, PARENT_KEYS
from tenderlake.functions.text import terms
from tenderlake.operators.archives import archive_requests
from tenderlake.operators.progress import pending_child_requests, pending_results
from tenderlake.operators.stores import notices

#: Fields of the elements of a notice document, by the table they come from.
DOCUMENT_FIELDS = {
    "items": ("numeroItem", "descricao", "quantidade", "unidadeMedida", "valorTotal"),
    "results": ("numeroItem", "sequencialResultado", "niFornecedor", "nomeRazaoSocialFornecedor", "valorTotalHomologado"),
    "files": ("sequencialDocumento", "url", "titulo"),
}


def notice_documents(notice_store: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """One document per saved notice with sorted arrays of its distinct items, results and files."""
    documents = notices(notice_store, "orgao_cnpj", "title", "situacao_nome").drop("line_no")
    for name, fields in DOCUMENT_FIELDS.items():
        rows = children[name].where(F.col(NOTICE_KEY).isNotNull()).select(NOTICE_KEY, *fields).distinct()
        lists = rows.groupBy(NOTICE_KEY).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))
        empty = F.array().cast("array<struct<" + ",".join(f"{f}:string" for f in fields) + ">>")
        documents = documents.join(lists, NOTICE_KEY, "left").withColumn(name, F.coalesce(name, empty))
    return documents.select(NOTICE_KEY, "orgao_cnpj", "title", "situacao_nome", *DOCUMENT_FIELDS)


def notice_term_index(notice_store: DataFrame, file_store: DataFrame) -> DataFrame:
    """The notices that have each word, and whether in their title, description or file titles."""
    kept = notices(notice_store, "title", "description")
    texts = [
        kept.select(NOTICE_KEY, F.lit("title").alias("place"), F.col("title").alias("text")),
        kept.select(NOTICE_KEY, F.lit("description").alias("place"), F.col("description").alias("text")),
        file_store.select(NOTICE_KEY, F.lit("files").alias("place"), F.col("titulo").alias("text")),
    ]
    rows = reduce(DataFrame.unionByName, texts).where(F.col(NOTICE_KEY).isNotNull() & F.col("text").isNotNull())
    return rows.select(NOTICE_KEY, "place", F.explode(terms("text")).alias("term")).groupBy("term", NOTICE_KEY).agg(
        *[F.max(F.col("place") == place).alias(f"in_{place}") for place in ("title", "description", "files")])


def live_request_table(search_grid: DataFrame, notice_store: DataFrame, item_store: DataFrame, file_store: DataFrame) -> DataFrame:
    """Every request that a live run would send first: search pages, items, files, results and archives."""
    nothing = F.lit(None).cast("string")
    first_page = F.lit(1).alias("pagina")
    search = search_grid.select(
        F.lit("search").alias("stage"), *[nothing.alias(k) for k in PARENT_KEYS], nothing.alias("numero_item"), "pagina", "url")
    children = pending_child_requests(notice_store).select("stage", *PARENT_KEYS, nothing.alias("numero_item"), first_page, "url")
    results = pending_results(item_store).select(
        F.lit("results").alias("stage"), *PARENT_KEYS, F.col("numeroItem").alias("numero_item"), first_page, "url")
    archives = archive_requests(file_store).select(
        F.lit("archives").alias("stage"), *PARENT_KEYS, nothing.alias("numero_item"), F.lit(None).cast("int").alias("pagina"), "url")
    return reduce(DataFrame.unionByName, [search, children, results, archives])


def slice_progress_report(slice_log: DataFrame) -> DataFrame:
    """Slices and parents planned and done, per resumable run and stage.

    Every figure of a slice is a maximum over its events, so repeated events and
    restarts count once.
    """
    planned = F.col("event") == "planned"
    slices = slice_log.groupBy("run_id", "stage", "slice_no").agg(
        F.max(planned).alias("planned"),
        F.max(F.col("event") == "saved").alias("done"),
        F.coalesce(F.max_by(F.col("parents"), F.when(planned, F.col("event_id"))), F.lit(0)).alias("parents"),
    ).where("planned")
    done = F.col("done")
    return slices.groupBy("run_id", "stage").agg(
        F.count("*").alias("slices_planned"), F.count_if(done).alias("slices_done"), F.sum("parents").alias("parents_planned"),
        F.sum(F.when(done, F.col("parents")).otherwise(0)).alias("parents_done"),
    ).withColumn("parents_per_slice", F.col("parents_planned") / F.col("slices_planned"))
