"""Parent keys, completeness checks and the child request addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOTICE_KEY = "numero_controle_pncp"
PARENT_KEYS = ("numero_controle_pncp", "orgao_cnpj", "ano", "numero_sequencial")
URL_PARTS = ("orgao_cnpj", "ano", "numero_sequencial")

CHILD_PAGE_QUERY = "pagina=1&tamanhoPagina=20"
API_PREFIX = "/api/pncp/v1/orgaos/"


def is_missing(c: Column | str) -> Column:
    """Null or the empty string; white space and ``0`` count as present."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (c == F.lit(""))


def missing_fields(names: tuple[str, ...] | list[str]) -> Column:
    """The names, in order, of the given columns that are missing."""
    return F.array_compact(F.array(*[F.when(is_missing(n), F.lit(n)) for n in names]))


def complete(names: tuple[str, ...] | list[str]) -> Column:
    """True when none of the named columns is null or empty."""
    cond = F.lit(True)
    for n in names:
        cond = cond & ~is_missing(n)
    return cond


def purchase_path(base_url: str = "") -> Column:
    """Address of a notice (purchase) from its agency, year and sequence number."""
    return F.concat(
        F.lit(base_url + API_PREFIX), F.col("orgao_cnpj"), F.lit("/compras/"),
        F.col("ano"), F.lit("/"), F.col("numero_sequencial"),
    )


def child_url(kind: str, base_url: str = "", page: int = 1, page_size: int = 20) -> Column:
    """Address of page ``page`` of a notice's ``itens`` or ``arquivos``, or of
    an item's ``resultados`` (``kind`` ``items``, ``files`` or ``results``).

    Values are inserted verbatim; a null part gives a null address.
    """
    query = F.lit(f"?pagina={page}&tamanhoPagina={page_size}")
    if kind == "items":
        return F.concat(purchase_path(base_url), F.lit("/itens"), query)
    if kind == "files":
        return F.concat(purchase_path(base_url), F.lit("/arquivos"), query)
    if kind == "results":
        return F.concat(purchase_path(base_url), F.lit("/itens/"), F.col("numeroItem"), F.lit("/resultados"), query)
    raise ValueError(f"unknown child kind {kind!r}")
