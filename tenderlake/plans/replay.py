"""One harvest run answered from recorded responses, with its four tables in full.

The run starts from the saved tables, merges the recorded search sweep, and
expands every notice and item that is still pending: further pages of item lists
come from their own log, and archives missing in one download log from the other.
Nothing is marked as done before its answer is complete, so a notice whose item
list misses a page stays pending.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.functions.keys import NOTICE_KEY, PARENT_KEYS, complete
from tenderlake.functions.text import archive_kind, parse_number
from tenderlake.operators import archives as A
from tenderlake.operators import merge as M
from tenderlake.operators import records as R
from tenderlake.operators import stores as S
from tenderlake.operators.paging import answered_pages, page_progress
from tenderlake.operators.responses import valid_responses
from tenderlake.session import discard, new_location
from tenderlake.sources.bucketed import BucketedPublication
from tenderlake.sources.publication import Publication
from tenderlake.sources.recorded import read_table

ITEM_KEY = [NOTICE_KEY, "numeroItem"]
RESULT_ROW = [NOTICE_KEY, "numeroItem", "sequencialResultado", "niFornecedor", "valorTotalHomologado"]

#: The columns of all four tables in one, in order.
LAYOUT = {
    "table_name": "string", NOTICE_KEY: "string", "source": "string", "situacao_nome": "string", "numeroItem": "string", "descricao": "string",
    "sequencialResultado": "string", "niFornecedor": "string", "valorTotalHomologado": "double", "url": "string", "titulo": "string",
    "detalhes_baixados": "boolean", "documentos_baixados": "boolean", "resultados_verificados": "boolean", "verificacao_arquivos": "boolean",
}
#: Which of them each table fills, besides its name, the notice key and the source.
FILLED = {
    "notices": ("situacao_nome", *S.NOTICE_FLAGS),
    "items": ("numeroItem", "descricao", S.ITEM_FLAG),
    "results": tuple(RESULT_ROW[1:]),
    "files": ("url", "titulo", S.FILE_FLAG),
}
#: Runs of a history whose tables are computed at the same time.
RUNS_AT_ONCE = 4
#: What tells the rows of each table apart, for tables kept in buckets.
TABLE_KEYS = {"notices": [NOTICE_KEY], "items": ITEM_KEY, "results": ITEM_KEY, "files": [NOTICE_KEY, "url"]}


@dataclass(frozen=True)
class Recorded:
    """The saved tables by name, the response logs by stage, and all downloads."""

    saved: dict[str, DataFrame]
    logs: dict[str, DataFrame]
    downloads: DataFrame

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> Recorded:
        """Everything recorded in a data folder; both item logs are one, and so are both download logs."""
        table = lambda name: read_table(spark, data_dir, name)
        saved = {"notices": table("notice_store"), "items": table("item_store"), "results": table("result_store"), "files": table("file_store")}
        logs = {"search": table("search_responses"), "items": table("item_responses").unionByName(table("item_pages"))}
        logs |= {"results": table("result_responses"), "files": table("file_responses")}
        return cls(saved, logs, table("archive_downloads").unionByName(table("archive_backfill")))

    def _run_ids(self) -> DataFrame:
        return reduce(DataFrame.unionAll, (log.select("run_id") for log in [*self.logs.values(), self.downloads]))

    def latest_run(self) -> int:
        """The highest run id of any log."""
        return self._run_ids().agg(F.max("run_id")).first()[0] or 0

    def runs(self) -> list[int]:
        """All run ids in ascending order; a harvest has one a month or so."""
        return [row[0] for row in self._run_ids().where("run_id is not null").distinct().orderBy("run_id").collect()]


def _flagged(parents: DataFrame, done: DataFrame, keys: list[str], flag: str, asked: str) -> DataFrame:
    """Set the flag of those parents that were asked for and whose keys are in ``done``.

    ``<flag>_since`` is the first run that answered; it is null where the flag stays as it was.
    """
    hit = done.groupBy(*keys).agg(F.min("run_id").alias("_run")).withColumn("_hit", F.lit(True)).hint("merge")
    answered = F.col(asked) & F.coalesce(F.col("_hit"), F.lit(False))
    flags = {flag: F.col(flag) | answered, f"{flag}_since": F.when(answered, F.col("_run"))}
    return parents.join(hit, keys, "left").withColumns(flags).drop("_hit", "_run")


def _of_parents(rows: DataFrame, parents: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that were fetched for one of these parents, with the first run that knows both as ``since``.

    There may be too many parents to broadcast. Each has a row of its own.
    """
    found = parents.select(*keys, F.col("since").alias("_found")).hint("merge")
    return rows.join(found, keys).withColumn("since", F.greatest("run_id", "_found")).drop("_found")


def _kept(table: DataFrame, name: str, made: list[str]) -> DataFrame:
    """Write a table that several later steps read, and note its folder."""
    path = new_location(table.sparkSession, f"replay-{name}")
    made.append(path)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def answers(recorded: Recorded, made: list[str]) -> dict[str, DataFrame]:
    """What all answers in the logs hold, and which of them were valid, with the run of each.

    Bodies and archives are read here once. The tables are narrow, so that
    looking up the answers of many parents never moves a body.
    """
    logs = recorded.logs
    valid = lambda stage, *keys: valid_responses(logs[stage], stage).select("run_id", *keys)
    tables = {
        "hits": R.search_hits(logs["search"]),
        "items": M.fetched_items(logs["items"]).select("run_id", *M.ITEM_IDENTITY),
        "item pages": answered_pages(logs["items"]),
        "results": R.unnest_result_responses(logs["results"], "run_id").withColumnRenamed("numero_item", "numeroItem"),
        "answered items": valid("results", NOTICE_KEY, F.col("numero_item").alias("numeroItem")),
        "files": R.file_records(logs["files"]),
        "answered files": valid("files", NOTICE_KEY),
        "archives": A.listing_rows(recorded.downloads),
    }
    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        return dict(zip(tables, pool.map(lambda name: _kept(tables[name], name.replace(" ", "-"), made), tables), strict=True))


def award_results(saved: DataFrame, fetched: DataFrame) -> DataFrame:
    """Saved award results and fetched ones, equal rows once; the saved row wins.

    ``since`` is the smallest one of equal fetched rows, and null for saved rows.
    """
    stored = saved.select(*RESULT_ROW[:-1], parse_number(RESULT_ROW[-1]).alias(RESULT_ROW[-1]), F.lit("saved").alias("source"))
    fetched = fetched.select(*RESULT_ROW, F.lit("fetched").alias("source"), "since")
    source = F.max("source")
    return stored.unionByName(fetched, allowMissingColumns=True).groupBy(*RESULT_ROW).agg(
        source.alias("source"), F.when(source == "fetched", F.min("since")).alias("since"))


def _awaits_inspection() -> Column:
    return F.coalesce(archive_kind("titulo").isNotNull() & ~F.col(S.FILE_FLAG), F.lit(False))


def inspected(files: DataFrame, listing: DataFrame) -> DataFrame:
    """The file table after the archives in it that were not inspected yet have been listed."""
    waits = _awaits_inspection()
    candidates = files.where(waits)
    return A.apply_inspection(candidates, listing).select(*files.columns).unionByName(files.where(~waits))


def grown_tables(saved: dict[str, DataFrame], found: dict[str, DataFrame], made: list[str]) -> dict[str, DataFrame]:
    """Notices, items, award results and fetched file records once all given :func:`answers` are in.

    A parent is expanded if its flag is false and none of its keys is missing.
    Its flag is set by a valid answer, for item lists by all pages up to the last.

    Rows that a run adds stay, and so do flags that it sets. So these tables
    hold those after every earlier run too (see :func:`tables_after`): ``since``
    is the run that added a row and ``<flag>_since`` the one that set a flag,
    both null for what was saved before.
    """
    stored = S.notices(saved["notices"], *PARENT_KEYS, "situacao_nome", *S.NOTICE_FLAGS)
    merged = M.merge_search_into_store(stored, found["hits"], "run_id").withColumnRenamed("run_id", "since")
    merged = merged.withColumns({f"_{flag}": ~F.col(flag) & complete(PARENT_KEYS) for flag in S.NOTICE_FLAGS})
    listed, filed = S.NOTICE_FLAGS
    whole = page_progress(found["item pages"]).where("complete").withColumnRenamed("complete_run", "run_id")
    merged = _flagged(merged, whole, [NOTICE_KEY], listed, f"_{listed}")
    notices = _kept(_flagged(merged, found["answered files"], [NOTICE_KEY], filed, f"_{filed}"), "notices", made)

    fresh = _of_parents(found["items"], notices.where(f"_{listed}"), [NOTICE_KEY])
    items = M.items_table(saved["items"], fresh, "since").withColumn("_asked", ~F.col(S.ITEM_FLAG) & complete([*PARENT_KEYS, "numeroItem"]))
    items = _flagged(items, found["answered items"], ITEM_KEY, S.ITEM_FLAG, "_asked")
    # Items of one number may differ in their text. Their results are asked for once, when the first of them is known.
    asked = F.row_number().over(Window.partitionBy(*ITEM_KEY, "_asked").orderBy(F.col("since").asc_nulls_first()))
    items = _kept(items.withColumn("_asked", F.col("_asked") & (asked == 1)), "items", made)
    return {
        "notices": notices.drop(f"_{listed}", f"_{filed}"),
        "items": items.drop("_asked"),
        "results": award_results(saved["results"], _of_parents(found["results"], items.where("_asked"), ITEM_KEY)),
        "files": _of_parents(found["files"], notices.where(f"_{filed}"), [NOTICE_KEY]),
    }


def _known(table: DataFrame, run_id: int | None) -> DataFrame:
    """The rows and flags of a grown table that one run knows, or all of them."""
    by_then = lambda since: F.lit(True) if run_id is None else F.coalesce(F.col(since) <= run_id, F.lit(True))
    flags = [name.removesuffix("_since") for name in table.columns if name.endswith("_since")]
    known = table.where(by_then("since")).withColumns({flag: F.col(flag) & by_then(f"{flag}_since") for flag in flags})
    return known.drop("since", *(f"{flag}_since" for flag in flags))


def tables_after(saved: dict[str, DataFrame], grown: dict[str, DataFrame], archives: DataFrame, made: list[str],
                 run_id: int | None = None) -> dict[str, DataFrame]:
    """The notice, item, result and file tables after one run, the latest by default, from the :func:`grown_tables`.

    A file's record and its archive may be replaced by those of later runs, so the file table is put together for each run.
    """
    known = {name: _known(table, run_id) for name, table in grown.items()}
    listed = archives if run_id is None else archives.where(F.col("run_id") <= run_id)
    files = _kept(M.files_table_from_records(saved["files"], known["files"]), "files", made)
    return known | {"files": inspected(files, listed)}


def run_tables(recorded: Recorded) -> dict[str, DataFrame]:
    """The four tables after one run over everything recorded (see :func:`grown_tables`)."""
    found = answers(recorded, [])
    return tables_after(recorded.saved, grown_tables(recorded.saved, found, []), found["archives"], [])


def in_one_layout(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of the four tables in one, with the columns that a table lacks as nulls."""
    source = F.when(F.col("source").isin("saved", "stored"), "saved").otherwise("fetched")
    frames = []
    for name, table in tables.items():
        own = {"table_name": F.lit(name), NOTICE_KEY: F.col(NOTICE_KEY), "source": source} | {c: F.col(c) for c in FILLED[name]}
        frames.append(table.select(*(own.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in LAYOUT.items())))
    return reduce(DataFrame.unionAll, frames)


def harvest_run_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four tables after one run over everything recorded, published together and read back."""
    recorded = Recorded.of_folder(spark, data_dir)
    runs = Publication(spark, new_location(spark, "harvest-runs"))
    runs.publish(recorded.latest_run(), run_tables(recorded))
    return in_one_layout(runs.read())


def publish_history(recorded: Recorded, runs: BucketedPublication) -> dict[int, dict[str, int]]:
    """Publish the tables after each recorded run, and return their numbers of rows by run.

    Run 0 has the saved tables before any run. Runs published already are not
    computed again, so a history that stopped goes on with the next run. What
    only grows is computed once for all runs. Some runs are put together at a
    time, but they are published in order.
    """
    known = {run_id: manifest["rows"] for run_id, manifest in runs.manifests().items()}
    missing = [run_id for run_id in [0, *recorded.runs()] if run_id not in known]
    if not missing:
        return dict(sorted(known.items()))
    read: list[str] = []
    found = {name: table.where("run_id is not null") for name, table in answers(recorded, read).items()}
    grown = grown_tables(recorded.saved, found, read)
    grown |= {name: _kept(grown[name], f"grown-{name}", read) for name in ("results", "files")}

    def after(run_id: int) -> tuple[dict[str, DataFrame], list[str]]:
        made: list[str] = []
        tables = tables_after(recorded.saved, grown, found["archives"], made, run_id)
        return tables | {"files": _kept(tables["files"], "inspected", made)}, made

    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        for run_id, (tables, made) in zip(missing, pool.map(after, missing), strict=True):
            known[run_id] = runs.publish(run_id, tables)
            discard(runs.spark, made)
    discard(runs.spark, read)
    return dict(sorted(known.items()))


def pending_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows of each table wait for a request: ``table_name`` and ``pending``, null for results."""
    undone = lambda *flags: reduce(Column.__or__, (~F.coalesce(F.col(flag), F.lit(False)) for flag in flags))
    waits = {"notices": undone(*S.NOTICE_FLAGS), "items": undone(S.ITEM_FLAG), "results": F.lit(None), "files": _awaits_inspection()}
    rows = (tables[name].select(F.lit(name).alias("name"), test.cast("boolean").alias("waits")) for name, test in waits.items())
    count = lambda name: F.count_if(F.col("waits") & (F.col("name") == name)) if name != "results" else F.lit(None).cast("bigint")
    counts = F.array(*(F.struct(F.lit(name).alias("table_name"), count(name).alias("pending")) for name in waits))
    return reduce(DataFrame.unionAll, rows).agg(counts.alias("counts")).select(F.inline("counts"))


def harvest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each recorded run added to the four tables, and what it left to be fetched."""
    runs = BucketedPublication(spark, new_location(spark, "harvest-history"), TABLE_KEYS, buckets=16)
    rows = publish_history(Recorded.of_folder(spark, data_dir), runs)
    found = []
    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        waiting = pool.map(lambda run_id: pending_rows(runs.read(run_id)).collect(), [run_id for run_id in rows if run_id])
        for (run_id, now), earlier, counts in zip(list(rows.items())[1:], rows.values(), waiting):
            found += [(run_id, name, now[name] - earlier[name], now[name], pending) for name, pending in counts]
    return spark.createDataFrame(found, "run_id bigint, table_name string, rows_added bigint, rows_total bigint, pending bigint")
