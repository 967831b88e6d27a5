"""The incremental harvest as a sequence of Spark stages.

State is four tables: notices, items, results and files. Each row carries
``_ord``, a struct that orders rows for keep-first merging: saved rows first
in file order, then fetched rows in the order they were fetched. Flags are
booleans while working and ``True``/``False`` text once saved.

One run (:func:`harvest`) loads saved state, merges a search sweep into the
notices (insert-if-absent), then expands each stage over its pending parents:
notices → items, items → award results, notices → file records, archive files
→ member listings. A stage's responses come from a *source*:
:class:`RecordedSource` answers from response logs recorded earlier (an
offline replay), :class:`LiveSource` fetches over HTTP and records what it
got before anything reads it. The state after every stage is written to a
new folder and read back, which cuts the lineage and keeps fetches from
running twice.

A parent is marked done only when one of its own responses completed
(``ok`` or ``empty``): failed, malformed and never-answered requests stay
pending for the next run, and parents with an incomplete key are never
requested. Within a run both notice flags are set together after the child
stages, so the wide notice table is rewritten once.

Tables hold the known fields of each record kind plus every other payload
field seen so far (new fields become new columns, older rows hold null
there); rows are identified by the known fields only.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions import json as J
from tenderlake.functions.flags import parse_flag
from tenderlake.functions.keys import NOTICE_KEY, PARENT_KEYS, child_url, complete
from tenderlake.functions.text import archive_kind
from tenderlake.operators import archives as A
from tenderlake.operators.lookup import keyed_join, rows_with_keys
from tenderlake.operators.merge import first_per_group
from tenderlake.operators.records import response_records
from tenderlake.operators.responses import failed_request
from tenderlake.operators.stores import FILE_FLAG, ITEM_FLAG, NOTICE_FLAGS, keep_last
from tenderlake.session import new_location
from tenderlake.sources import fetch as FX
from tenderlake.sources import tsv
from tenderlake.sources.recorded import LOG_TABLES, read_table

NOTICE_FIELDS = (
    *PARENT_KEYS, "orgao_nome", "title", "description", "document_type", "modalidade_licitacao_nome",
    "situacao_nome", "uf", "municipio_nome", "valor_global", "data_publicacao_pncp", "data_atualizacao_pncp",
)
ITEM_FIELDS = (
    *PARENT_KEYS, "numeroItem", "descricao", "materialOuServico", "valorUnitarioEstimado", "valorTotal",
    "quantidade", "unidadeMedida", "situacaoCompraItemNome", "temResultado", "catalogo",
)
RESULT_FIELDS = (
    NOTICE_KEY, "numero_item", "numeroItem", "sequencialResultado", "niFornecedor", "tipoPessoa",
    "nomeRazaoSocialFornecedor", "porteFornecedorNome", "quantidadeHomologada", "valorUnitarioHomologado",
    "valorTotalHomologado", "percentualDesconto", "situacaoCompraItemResultadoNome", "dataResultado",
    "ordemClassificacaoSrp",
)
FILE_FIELDS = (*PARENT_KEYS, "sequencialDocumento", "titulo", "url", "tipoDocumentoNome", "dataPublicacaoPncp")

ORD = "_ord"
STAGE_FLAGS = {"items": NOTICE_FLAGS[0], "files": NOTICE_FLAGS[1], "results": ITEM_FLAG}
# Columns that identify the parent of each child stage in a response log.
LOG_PARENT = {"items": list(PARENT_KEYS), "files": list(PARENT_KEYS), "results": [NOTICE_KEY, "numero_item"]}


def _ord(s: int, a: Column, b: Column, c: Column) -> Column:
    return F.struct(F.lit(s).alias("s"), a.cast("bigint").alias("a"), b.cast("bigint").alias("b"),
                    c.cast("bigint").alias("c"))


def saved_ord() -> Column:
    """Order of a saved row: before every fetched row, in file order."""
    return _ord(0, F.col("line_no"), F.lit(0), F.lit(0))


def fetched_ord(newest_first: bool = False) -> Column:
    """Order of a fetched row: by run, request and position (newest run first if asked)."""
    if newest_first:
        return _ord(1, -F.col("run_id"), -F.col("request_seq"), F.col("pos"))
    return _ord(1, F.col("run_id"), F.col("request_seq"), F.col("pos"))


def missing_as_null(name: str) -> Column:
    """An empty key is as missing as a null one (and a tab-separated file
    cannot tell them apart), so both merge as null."""
    return F.nullif(F.col(name), F.lit(""))


def _text_columns(df: DataFrame, fields: tuple[str, ...]) -> list[Column]:
    """The fields as text columns; fields the table lacks are null."""
    return [(F.col(f).cast("string") if f in df.columns else F.lit(None).cast("string")).alias(f) for f in fields]


CONTROL = ("line_no", ORD, *NOTICE_FLAGS, ITEM_FLAG, FILE_FLAG)


def data_columns(df: DataFrame) -> list[str]:
    """Payload columns of a table: everything but order and flags."""
    return [c for c in df.columns if c not in CONTROL]


def saved_fields(store: DataFrame, base: tuple[str, ...]) -> list[str]:
    """The base fields, then any other saved payload column in saved order
    (flags of other tables, such as a stray results flag on files, are not
    payload)."""
    return [*base, *[c for c in store.columns if c not in base and c not in CONTROL and c != "batch"]]


def record_fields(recs: DataFrame) -> list[str]:
    """Sorted distinct top-level field names of the object records in
    ``rec``, found with a distributed distinct; only names reach the driver."""
    names = recs.select(F.explode(F.map_keys(J.text_map("rec"))).alias("k")).distinct().collect()
    return sorted(r.k for r in names)


def columns_for(columns: list[str], keys: list[str]) -> list[tuple[str, str]]:
    """(payload key, column) for each key: the column of exactly that name
    when there is one, else a new column. Dots and backticks become
    underscores, and a name equal to another column apart from letter case
    gets a numeric suffix, since Spark resolves names without case."""
    exact = set(columns)
    taken = {c.lower() for c in columns}
    out = []
    for key in keys:
        name = key.replace(".", "_").replace("`", "_")
        if name in exact:
            out.append((key, name))
            continue
        alias, n = name, 1
        while alias.lower() in taken:
            n += 1
            alias = f"{name}_{n}"
        taken.add(alias.lower())
        exact.add(alias)
        out.append((key, alias))
    return out


def widened(state_table: DataFrame, recs: DataFrame, base: tuple[str, ...],
            stamped: tuple[str, ...]) -> tuple[list[tuple[str, str]], list[str]]:
    """Payload keys of fresh records mapped to columns, leaving out the
    ``stamped`` columns that come from the response row, and the table's
    payload columns after adding the new ones."""
    cols = data_columns(state_table)
    keys = [k for k in sorted(set(base) | set(record_fields(recs))) if k not in stamped]
    pairs = columns_for(cols, keys)
    return pairs, cols + [c for _, c in pairs if c not in cols] + [c for c in stamped if c not in cols]


@dataclass(frozen=True)
class HarvestState:
    """The four working tables of a harvest, flags as booleans, with ``_ord``."""

    notices: DataFrame
    items: DataFrame
    results: DataFrame
    files: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"notices": self.notices, "items": self.items, "results": self.results, "files": self.files}


def persist(df: DataFrame, name: str) -> DataFrame:
    """Write to a new folder under the work root and read back."""
    spark = df.sparkSession
    path = new_location(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def load_state(notice_store: DataFrame, item_store: DataFrame, file_store: DataFrame,
               results: DataFrame | None = None) -> HarvestState:
    """Saved tables (text, with ``line_no``) as working state.

    Notices keep the last saved row per key; items keep one row per set of
    payload values and files one row per (notice key, url), the first saved
    one in each case. Flags are read as booleans, a missing flag is false.
    """
    spark = notice_store.sparkSession
    n_fields = saved_fields(notice_store, NOTICE_FIELDS)
    text = notice_store.select("line_no", *_text_columns(notice_store, n_fields),
                               *_text_columns(notice_store, NOTICE_FLAGS))
    last = keep_last(text.withColumn(NOTICE_KEY, missing_as_null(NOTICE_KEY)), NOTICE_KEY)
    notices = last.select(*n_fields, *[parse_flag(f).alias(f) for f in NOTICE_FLAGS], saved_ord().alias(ORD))
    i_fields = saved_fields(item_store, ITEM_FIELDS)
    items = item_store.select(*_text_columns(item_store, i_fields), parse_flag(
        item_store[ITEM_FLAG] if ITEM_FLAG in item_store.columns else F.lit(None)).alias(ITEM_FLAG),
        saved_ord().alias(ORD))
    items = first_per_group(items, list(ITEM_FIELDS), F.col(ORD), [*i_fields[len(ITEM_FIELDS):], ITEM_FLAG, ORD])
    f_fields = saved_fields(file_store, FILE_FIELDS)
    files = file_store.select(*_text_columns(file_store, f_fields), parse_flag(
        file_store[FILE_FLAG] if FILE_FLAG in file_store.columns else F.lit(None)).alias(FILE_FLAG),
        saved_ord().alias(ORD))
    files = first_per_group(files, [NOTICE_KEY, "url"], F.col(ORD),
                            [f for f in f_fields if f not in (NOTICE_KEY, "url")] + [FILE_FLAG, ORD])
    if results is None:
        schema = ", ".join(f"`{f}` string" for f in RESULT_FIELDS)
        results = spark.createDataFrame([], schema).withColumn(ORD, _ord(0, F.lit(0), F.lit(0), F.lit(0)))
    return HarvestState(notices, items.select(*i_fields, ITEM_FLAG, ORD), results,
                        files.select(*f_fields, FILE_FLAG, ORD))


def load_saved_state(spark: SparkSession, data_dir: str) -> HarvestState:
    """Working state from the saved tables in a data folder."""
    return load_state(read_table(spark, data_dir, "notice_store"), read_table(spark, data_dir, "item_store"),
                      read_table(spark, data_dir, "file_store"))


# Sources of responses


class RecordedSource:
    """Answers requests with the responses recorded for the same parents.

    ``logs`` maps a stage (``search``, ``items``, ``results``, ``files``) to
    its response log; ``downloads`` is the archive download log. Parents
    without a recorded response get none and stay pending.
    """

    def __init__(self, logs: dict[str, DataFrame], downloads: DataFrame | None = None):
        self.logs = logs
        self.downloads_log = downloads

    def search(self) -> DataFrame:
        return self.logs["search"]

    def responses(self, stage: str, parents: DataFrame) -> DataFrame:
        log = self.logs[stage]
        keys = [NOTICE_KEY, "numero_item"] if stage == "results" else [NOTICE_KEY]
        wanted = parents.select(*[F.col(k if k != "numero_item" else "numeroItem").alias(k) for k in keys])
        return rows_with_keys(log, wanted, keys)

    def listings(self, candidates: DataFrame) -> DataFrame:
        """Member listings of the recorded downloads of the candidates."""
        if self.downloads_log is None:
            raise ValueError("no recorded downloads")
        return A.listing_rows(rows_with_keys(self.downloads_log, candidates, [NOTICE_KEY, "url"])).distinct()


def recorded_source(spark: SparkSession, data_dir: str) -> RecordedSource:
    """A source answering from the recorded response logs and downloads of a data folder."""
    logs = {stage: read_table(spark, data_dir, name) for stage, name in LOG_TABLES.items()}
    return RecordedSource(logs, read_table(spark, data_dir, "archive_downloads"))


class LiveSource:
    """Fetches requests over HTTP (or any transport) and records the answers.

    Every call writes its responses to a new folder before returning them,
    so a response is fetched once however often the plan is evaluated.
    ``run_id`` tags the responses of this run.
    """

    def __init__(self, run_id: int, transport=None, policy: FX.RetryPolicy = FX.RetryPolicy(),
                 base_url: str = FX.DEFAULT_BASE_URL, max_connections: int = 10, page_size: int = 20,
                 search_grid: DataFrame | None = None, download_transport=None):
        self.run_id = run_id
        self.transport = transport
        self.download_transport = download_transport
        self.policy = policy
        self.base_url = base_url
        self.max_connections = max_connections
        self.page_size = page_size
        self.grid = search_grid

    def _fetch(self, requests: DataFrame, stage: str, page: int = 1) -> DataFrame:
        fetched = FX.fetch_json(requests, self.transport, self.policy, self.max_connections)
        ids = F.xxhash64(F.lit(stage), F.lit(self.run_id), F.col("url"))
        tagged = fetched.withColumns({
            "request_id": ids, "run_id": F.lit(self.run_id).cast("bigint"),
            "request_seq": F.col("request_seq") if "request_seq" in requests.columns else ids,
        })
        return FX.record(tagged, f"responses_{stage}_{page}")

    def search(self) -> DataFrame:
        if self.grid is None:
            raise ValueError("a live search needs a request grid")
        return self._fetch(self.grid, "search")

    def responses(self, stage: str, parents: DataFrame) -> DataFrame:
        """All pages of every parent's children, each page for the parents whose
        page before it was full.

        ``last_page`` marks the answer that ends a list: one with fewer records
        than were asked for, or the same body again from an address that has no
        pages. A parent whose next page fails has no such answer and stays pending.
        """
        if stage == "results":
            wanted = parents.select(*PARENT_KEYS, "numeroItem", F.col("numeroItem").alias("numero_item"))
        else:
            wanted = parents.select(*PARENT_KEYS)
        keys = LOG_PARENT[stage]
        wanted = wanted.withColumn("_before", F.lit(None).cast("bigint"))
        pages = []
        for page in count(1):
            url = child_url(stage, self.base_url, page=page, page_size=self.page_size)
            requests = wanted.select("*", url.alias("url")).where(F.col("url").isNotNull())
            got = self._fetch(requests.drop("numeroItem"), stage, page)
            n_records, body = F.size(J.records(J.parse("body"), stage)), F.xxhash64("body")
            last = (n_records < self.page_size) | F.coalesce(body == F.col("_before"), F.lit(False))
            got = got.withColumn("last_page", F.coalesce(last, F.lit(False)))
            pages.append(got.drop("_before"))
            full = got.where((F.col("http_status") == 200) & (n_records >= self.page_size) & ~F.col("last_page"))
            full = full.select(*keys, body.alias("_before"))
            if full.isEmpty():
                return reduce(lambda a, b: a.unionByName(b), pages)
            wanted = wanted.drop("_before").join(full, keys)

    def listings(self, candidates: DataFrame) -> DataFrame:
        """Download the candidates and list their members in the same task."""
        requests = candidates.select(NOTICE_KEY, "url", "titulo", archive_kind("titulo").alias("archive_kind"))
        fetched = FX.fetch_listings(requests.where(F.col("url").isNotNull()), self.download_transport,
                                    max_connections=self.max_connections)
        tagged = fetched.withColumns({
            "download_id": F.xxhash64(F.lit("download"), F.lit(self.run_id), F.col("url")),
            "run_id": F.lit(self.run_id).cast("bigint"),
        })
        return FX.record(tagged, "listings")


# Stages


@dataclass(frozen=True)
class StageOutcome:
    """Small per-stage figures, as Spark tables of one row."""

    stage: str
    parents: DataFrame
    done: DataFrame
    added: DataFrame


def merge_search(state: HarvestState, search_log: DataFrame) -> HarvestState:
    """Insert notices found by search whose key is not stored yet (a null key
    matches a null key); stored notices keep their values and flags. Among
    fetched copies of one key the earliest fetched wins."""
    recs = persist(response_records(search_log, "search").select("run_id", "request_seq", "pos", "rec"),
                   "parsed_search")
    keyed = set(PARENT_KEYS)
    pairs, columns = widened(state.notices, recs, NOTICE_FIELDS, ())
    hits = recs.select(
        fetched_ord().alias(ORD),
        *[(J.key_text("rec", k) if k in keyed else J.text("rec", k)).alias(c) for k, c in pairs],
    )
    hits = hits.withColumn(NOTICE_KEY, missing_as_null(NOTICE_KEY))
    fresh_cols = [c for _, c in pairs]
    first = first_per_group(hits, [NOTICE_KEY], F.col(ORD), [c for c in fresh_cols if c != NOTICE_KEY] + [ORD])
    stored_keys = state.notices.select(F.col(NOTICE_KEY).alias("_k"))
    new = first.join(stored_keys, first[NOTICE_KEY].eqNullSafe(stored_keys["_k"]), "left_anti")
    new = new.select(*fresh_cols, *[F.lit(False).alias(f) for f in NOTICE_FLAGS], ORD)
    merged = state.notices.unionByName(new, allowMissingColumns=True)
    return replace(state, notices=persist(merged.select(*columns, *NOTICE_FLAGS, ORD), "notices"))


def pending_parents(state: HarvestState, stage: str) -> DataFrame:
    """Parents whose stage has not run, with a complete key."""
    flag = STAGE_FLAGS[stage]
    if stage == "results":
        items = state.items.where(~F.col(flag) & complete([*PARENT_KEYS, "numeroItem"]))
        return first_per_group(items, [NOTICE_KEY, "numeroItem"], F.col(ORD),
                               ["orgao_cnpj", "ano", "numero_sequencial"])
    return state.notices.where(~F.col(flag) & complete(PARENT_KEYS)).select(*PARENT_KEYS)


def _mark(parents: DataFrame, done: DataFrame, keys: list[str], flag: str) -> DataFrame:
    hit = done.select(*keys).distinct().withColumn("_hit", F.lit(True))
    joined = keyed_join(parents, hit, keys, "left")
    return joined.withColumn(flag, F.col(flag) | F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit").select(
        *parents.columns)


def parse_responses(responses: DataFrame, stage: str) -> DataFrame:
    """Every response body parsed once, written and read back.

    One row per element of each completed response's records (``rec`` set
    for object elements, null for others) and one row with a null ``rec`` for
    every response without records; ``done`` marks completed responses
    (``ok`` or ``empty``), of lists in several pages only the last one. Children and done parents are both read from this
    table, so the bodies are not parsed a second time.
    """
    keys = LOG_PARENT[stage]
    ordering = ["request_id", "run_id", "request_seq"]
    last = F.col("last_page") if "last_page" in responses.columns else F.lit(True)
    parsed = responses.select(*keys, *ordering, failed_request().alias("_failed"), J.parse("body").alias("_v"),
                              last.alias("_last"))
    recs = J.records("_v", stage)
    usable = ~F.col("_failed") & F.col("_v").isNotNull() & recs.isNotNull()
    rows = parsed.select(*keys, *ordering, (usable & F.col("_last")).alias("done"),
                         F.posexplode_outer(F.when(usable, recs)).alias("pos", "rec"))
    rows = rows.withColumn("rec", F.when(J.is_object("rec"), F.col("rec")))
    return persist(rows, f"parsed_{stage}")


def expand(state: HarvestState, stage: str, responses: DataFrame) -> HarvestState:
    """Apply a child stage's responses: add the children and set the stage
    flag on parents with a completed response."""
    return apply_parsed(state, stage, parse_responses(responses, stage))


def apply_parsed(state: HarvestState, stage: str, parsed: DataFrame,
                 deferred: dict[str, DataFrame] | None = None) -> HarvestState:
    """:func:`expand` over responses already parsed by :func:`parse_responses`.

    Children are stamped with their parent's keys, which replace payload
    fields of the same name; award results also keep the item number. Rows
    already present are not added again (payload compared as text; recorded
    copies of a response collapse the same way), and a saved row always
    beats a fetched one.

    With ``deferred``, the notice flag of the items and files stages is not
    set here: the done keys are kept under the flag's name, and
    :func:`apply_deferred` later sets all such flags in one rewrite of the
    notice table.
    """
    recs = parsed.where(F.col("rec").isNotNull())
    keys = LOG_PARENT[stage]
    done = parsed.where("done").select(*keys)
    flag = STAGE_FLAGS[stage]
    if stage == "items":
        pairs, columns = widened(state.items, recs, ITEM_FIELDS, PARENT_KEYS)
        fresh = recs.select(*PARENT_KEYS, *[J.text("rec", k).alias(c) for k, c in pairs],
                            F.lit(False).alias(ITEM_FLAG), fetched_ord().alias(ORD))
        both = state.items.unionByName(fresh, allowMissingColumns=True)
        values = [c for c in columns if c not in ITEM_FIELDS] + [ITEM_FLAG, ORD]
        items = persist(first_per_group(both, list(ITEM_FIELDS), F.col(ORD), values).select(
            *columns, ITEM_FLAG, ORD), "items")
        return _with_notice_flag(replace(state, items=items), done, flag, deferred)
    if stage == "files":
        pairs, columns = widened(state.files, recs, FILE_FIELDS, PARENT_KEYS)
        fresh = recs.select(*PARENT_KEYS, *[J.text("rec", k).alias(c) for k, c in pairs],
                            F.lit(False).alias(FILE_FLAG), fetched_ord(newest_first=True).alias(ORD))
        both = state.files.unionByName(fresh, allowMissingColumns=True)
        values = [c for c in columns if c not in (NOTICE_KEY, "url")] + [FILE_FLAG, ORD]
        files = persist(first_per_group(both, [NOTICE_KEY, "url"], F.col(ORD), values).select(
            *columns, FILE_FLAG, ORD), "files")
        return _with_notice_flag(replace(state, files=files), done, flag, deferred)
    if stage == "results":
        stamped = (NOTICE_KEY, "numero_item")
        pairs, columns = widened(state.results, recs, RESULT_FIELDS, stamped)
        fresh = recs.select(*stamped, *[J.text("rec", k).alias(c) for k, c in pairs], fetched_ord().alias(ORD))
        both = state.results.unionByName(fresh, allowMissingColumns=True)
        values = [c for c in columns if c not in RESULT_FIELDS] + [ORD]
        results = first_per_group(both, list(RESULT_FIELDS), F.col(ORD), values)
        done_items = done.select(NOTICE_KEY, F.col("numero_item").alias("numeroItem"))
        items = _mark(state.items, done_items, [NOTICE_KEY, "numeroItem"], flag)
        return replace(state, results=persist(results.select(*columns, ORD), "results"),
                       items=persist(items, "items"))
    raise ValueError(f"unknown stage {stage!r}")


def _with_notice_flag(state: HarvestState, done: DataFrame, flag: str,
                      deferred: dict[str, DataFrame] | None) -> HarvestState:
    if deferred is not None:
        deferred[flag] = done
        return state
    return replace(state, notices=persist(_mark(state.notices, done, [NOTICE_KEY], flag), "notices"))


def apply_deferred(state: HarvestState, deferred: dict[str, DataFrame]) -> HarvestState:
    """Set every deferred notice flag in one rewrite of the notice table."""
    if not deferred:
        return state
    notices = state.notices
    for flag, done in deferred.items():
        notices = _mark(notices, done, [NOTICE_KEY], flag)
    deferred.clear()
    return replace(state, notices=persist(notices, "notices"))


def archive_candidates(state: HarvestState) -> DataFrame:
    """File rows whose title names an archive and that were not inspected."""
    return state.files.where(archive_kind("titulo").isNotNull() & ~F.col(FILE_FLAG)).select(NOTICE_KEY, "url",
                                                                                           "titulo")


def inspect_archives(state: HarvestState, listing: DataFrame) -> HarvestState:
    """Write the listings of downloaded archives back: members
    appended to the title and the file marked inspected, also when the
    download failed or the archive is corrupt. Unsupported formats stay
    pending."""
    files = A.apply_inspection(state.files, listing, kinds=A.KINDS)
    return replace(state, files=persist(files.select(*state.files.columns), "files"))


def run_stage(state: HarvestState, stage: str, source,
              deferred: dict[str, DataFrame] | None = None) -> tuple[HarvestState, StageOutcome]:
    """Request a stage's pending parents from ``source`` and apply the answers
    (notice flags kept in ``deferred`` when given, see :func:`apply_parsed`)."""
    if stage == "archives":
        parents = archive_candidates(state)
        before = state.files.where(F.col(FILE_FLAG)).select(NOTICE_KEY, "url")
        new_state = inspect_archives(state, source.listings(parents))
        after = new_state.files.where(F.col(FILE_FLAG)).select(NOTICE_KEY, "url")
        done = after.join(before, [NOTICE_KEY, "url"], "left_anti")
        return new_state, StageOutcome(stage, parents, done, _row_delta(new_state.files, state.files))
    parents = pending_parents(state, stage)
    parsed = parse_responses(source.responses(stage, parents), stage)
    table = {"items": "items", "files": "files", "results": "results"}[stage]
    new_state = apply_parsed(state, stage, parsed, deferred)
    done = parsed.where("done").select(*LOG_PARENT[stage]).distinct()
    return new_state, StageOutcome(stage, parents, done, _row_delta(getattr(new_state, table), getattr(state, table)))


def _row_delta(after: DataFrame, before: DataFrame) -> DataFrame:
    """``v`` = +1 per row after and -1 per row before; its sum is the rows added."""
    return after.select(F.lit(1).alias("v")).unionByName(before.select(F.lit(-1).alias("v")))


FIGURES = ("requested", "completed", "added", "still_pending")


def outcome_row(round_no: int, outcome: StageOutcome, state: HarvestState) -> DataFrame:
    """One row of figures for a stage of a round, from one aggregation over
    the tagged rows of each figure."""
    pending = {
        "items": state.notices.where(~F.col(STAGE_FLAGS["items"])),
        "files": state.notices.where(~F.col(STAGE_FLAGS["files"])),
        "results": state.items.where(~F.col(STAGE_FLAGS["results"])),
        "archives": archive_candidates(state),
    }[outcome.stage]
    parts = [
        outcome.parents.select(F.lit("requested").alias("k"), F.lit(1).alias("v")),
        outcome.done.select(F.lit("completed").alias("k"), F.lit(1).alias("v")),
        outcome.added.select(F.lit("added").alias("k"), F.col("v")),
        pending.select(F.lit("still_pending").alias("k"), F.lit(1).alias("v")),
    ]
    tagged = reduce(lambda a, b: a.unionByName(b), parts)
    sums = [F.coalesce(F.sum(F.when(F.col("k") == k, F.col("v"))), F.lit(0)).cast("bigint").alias(k) for k in FIGURES]
    return tagged.agg(*sums).select(F.lit(round_no).alias("round"), F.lit(outcome.stage).alias("stage"), *FIGURES)


# Saving and reporting


@dataclass(frozen=True)
class SavedRun:
    """Where a run saved its tables: one TSV folder per table."""

    folder: str
    notices: str
    items: str
    files: str
    results: str


def save_state(state: HarvestState, folder: str, batch_id: int | str, results_base: str | None = None) -> SavedRun:
    """Save notices, items and files as headed TSV snapshots (flags as
    ``True``/``False``), each in a folder of its own.

    Without ``results_base`` the whole results table is saved in the run's
    folder. With it, the results table is append-only across runs: only the
    results fetched in this run are added there as batch ``batch_id``
    (replaced if the same batch is saved again), and the table is the union
    of all batches by column name."""
    results = results_base or f"{folder}/results"
    paths = SavedRun(folder, f"{folder}/notices", f"{folder}/items", f"{folder}/files", results)
    tsv.tsv_snapshot(state.notices.drop(ORD), paths.notices)
    tsv.tsv_snapshot(state.items.drop(ORD), paths.items)
    tsv.tsv_snapshot(state.files.drop(ORD), paths.files)
    rows = state.results if results_base is None else state.results.where(F.col(f"{ORD}.s") == 1)
    tsv.tsv_append(rows.drop(ORD), paths.results, batch_id)
    return paths


def summary(state: HarvestState) -> DataFrame:
    """Rows and rows still pending some stage, per table."""
    pending = {
        "notices": ~(F.col(NOTICE_FLAGS[0]) & F.col(NOTICE_FLAGS[1])),
        "items": ~F.col(ITEM_FLAG),
        "results": F.lit(False),
        "files": archive_kind("titulo").isNotNull() & ~F.col(FILE_FLAG),
    }
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.count(F.when(pending[name], F.lit(1))).alias("pending"))
        .select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"), F.col("pending").cast("bigint"))
        for name, df in state.tables().items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


CHILD_STAGES = ("items", "results", "files")


def harvest(state: HarvestState, source, run_id: int, folder: str, search: bool = True,
            archives: bool = True, results_base: str | None = None) -> tuple[HarvestState, SavedRun]:
    """One incremental run over ``source``; returns the final state and where
    it was saved (see :func:`save_state` for ``results_base``)."""
    if search:
        state = merge_search(state, source.search())
    # Results read only the items' flags and files only the file-list flag,
    # so both notice flags can be set together after the three stages.
    deferred: dict[str, DataFrame] = {}
    for stage in CHILD_STAGES:
        state, _ = run_stage(state, stage, source, deferred)
    state = apply_deferred(state, deferred)
    if archives:
        state, _ = run_stage(state, "archives", source)
    return state, save_state(state, folder, run_id, results_base)


def harvest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay one run over the recorded responses: saved state, the search
    sweep, items, results, files and archives; saves the four tables and
    returns their row counts and pending rows, read from what was saved."""
    source = recorded_source(spark, data_dir)
    run_id = source.search().agg(F.max("run_id")).first()[0] or 0
    folder = new_location(spark, "harvest")
    state, _ = harvest(load_saved_state(spark, data_dir), source, run_id, folder)
    return summary(state)


def state_from_saved(spark: SparkSession, saved: SavedRun) -> HarvestState:
    """Working state for the next run from a run saved by :func:`save_state`:
    the TSV tables numbered in file order, then loaded like saved state."""
    results = tsv.read_batches(spark, saved.results)
    if results is not None:
        results = results.select(*_text_columns(results, saved_fields(results, RESULT_FIELDS)),
                                 _ord(0, F.lit(0), F.lit(0), F.lit(0)).alias(ORD))
    return load_state(tsv.tsv_scan(spark, saved.notices, line_no="line_no"),
                      tsv.tsv_scan(spark, saved.items, line_no="line_no"),
                      tsv.tsv_scan(spark, saved.files, line_no="line_no"), results)


def reload_saved(spark: SparkSession, saved: SavedRun) -> HarvestState:
    """A saved run read back from its TSV files as working state."""
    results = tsv.read_batches(spark, saved.results).drop("batch")
    def flags(df: DataFrame, names) -> DataFrame:
        return df.withColumns({n: parse_flag(n) for n in names})
    return HarvestState(
        flags(tsv.tsv_scan(spark, saved.notices), NOTICE_FLAGS),
        flags(tsv.tsv_scan(spark, saved.items), (ITEM_FLAG,)),
        results,
        flags(tsv.tsv_scan(spark, saved.files), (FILE_FLAG,)),
    )


def rounds_until_no_pending(spark: SparkSession, state: HarvestState, source) -> tuple[HarvestState, DataFrame]:
    """Repeat rounds over ``source``, each expanding what the one before
    added, until a round completes no parent and adds no row: then nothing
    is pending or only failures and unanswered requests remain.

    Returns the final state and one row per round and stage: parents
    requested, parents completed, rows added and parents still pending.
    """
    report = new_location(spark, "rounds")
    for round_no in count(1):
        outcomes, deferred = [], {}
        for stage in CHILD_STAGES:
            state, outcome = run_stage(state, stage, source, deferred)
            outcomes.append(outcome)
        state = apply_deferred(state, deferred)
        state, outcome = run_stage(state, "archives", source)
        outcomes.append(outcome)
        # Parents still pending are counted once the round is over.
        figures = reduce(lambda a, b: a.unionByName(b), [outcome_row(round_no, o, state) for o in outcomes])
        figures.write.parquet(f"{report}/round={round_no}")
        changed = spark.read.parquet(f"{report}/round={round_no}").agg(
            F.sum(F.col("completed") + F.col("added"))).first()[0]
        if not changed:
            break
    figures = spark.read.parquet(report).select("round", "stage", "requested", "completed", "added", "still_pending")
    return state, figures


def harvest_until_no_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds over the saved state and the recorded child responses until
    nothing more can be done (:func:`rounds_until_no_pending`)."""
    _, figures = rounds_until_no_pending(spark, load_saved_state(spark, data_dir), recorded_source(spark, data_dir))
    return figures
