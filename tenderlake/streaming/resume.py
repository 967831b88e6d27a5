"""Resumable expansion: pending parents worked through in slices.

Each child stage (items, award results, file lists) writes its pending
parents once as a *plan*: parent rows with ``slice = pmod(xxhash64(key), n)``,
one file per slice, so a slice holds about ``slice_rows`` parents. The plan is
then read as a file stream with one file per micro-batch; each micro-batch
looks up the responses of its slice and saves them in a folder named after
the batch id (replaced if the batch is replayed). The stream checkpoint
records which slices are done, so a stopped run started again with the same
:class:`ResumableRun` continues with the next slice.

When every slice of a stage is done, the stage is applied to the state from
all saved responses with the same ordered merges as the one-pass harvest, so
the final tables do not depend on where the run stopped or how often.

With recorded responses, the response log is laid out once by the same slice
hash (``partitionBy('slice')``, without a shuffle), so a micro-batch reads
only its own slice's part of the log instead of scanning the whole log for
every slice.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tenderlake.functions.keys import NOTICE_KEY
from tenderlake.operators.lookup import rows_with_keys
from tenderlake.plans import harvest as H
from tenderlake.session import new_location
from tenderlake.sources.tsv import path_exists
from tenderlake.streaming.ingest import StreamRun, run_stream

SLICE = "slice"
STAGES = ("items", "results", "files")
TABLES = ("notices", "items", "results", "files")


def parent_key(stage: str) -> list[str]:
    """Key columns of a stage's parents in the state tables."""
    return [NOTICE_KEY, "numeroItem"] if stage == "results" else [NOTICE_KEY]


def log_key(stage: str) -> list[str]:
    """The same key columns as named in the stage's response log."""
    return [NOTICE_KEY, "numero_item"] if stage == "results" else [NOTICE_KEY]


def slice_of(cols: list[str], n: int):
    """Slice number of a row: a hash of its key, modulo ``n``."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(n)).cast("int")


@dataclass(frozen=True)
class ResumableRun:
    """The folder holding a resumable run's plans, responses, checkpoints
    and state. Pass the same instance (or folder) again to resume."""

    folder: str

    @classmethod
    def create(cls, spark: SparkSession, name: str = "resumable") -> "ResumableRun":
        return cls(new_location(spark, name))

    def path(self, *parts: str) -> str:
        return "/".join([self.folder, *parts])

    def stream(self, stage: str) -> StreamRun:
        return StreamRun(output=self.path("out", stage), checkpoint=self.path("checkpoint", stage))


class StopAfterSlices(RuntimeError):
    """Raised when a run stops on purpose after a number of slices."""


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _write_plan(spark: SparkSession, run: ResumableRun, stage: str, state: H.HarvestState, slice_rows: int,
                max_slices: int) -> tuple[int, dict[int, int]]:
    """Write the stage's plan once; returns the number of slices and the
    rows of each (at most ``max_slices`` small figures)."""
    plan = run.path("plan", stage)
    sizes = run.path("plan_size", stage)
    if not (_complete(spark, plan) and _complete(spark, sizes)):
        parents = H.persist(H.pending_parents(state, stage), f"pending_{stage}")
        n = max(1, min(max_slices, math.ceil(parents.count() / slice_rows)))
        sliced = H.persist(parents.withColumn(SLICE, slice_of(parent_key(stage), n)), f"sliced_{stage}")
        # All rows of one slice go to one task, and partitionBy gives each
        # slice its own folder, so every plan file holds exactly one slice.
        sliced.repartition(n, SLICE).write.mode("overwrite").partitionBy(SLICE).parquet(plan)
        counts = sliced.groupBy(SLICE).agg(F.count(F.lit(1)).alias("rows")).withColumn("slices", F.lit(n))
        counts.unionByName(spark.range(1).select(F.lit(-1).alias(SLICE), F.lit(0).cast("bigint").alias("rows"),
                                                 F.lit(n).alias("slices"))) \
            .coalesce(1).write.mode("overwrite").parquet(sizes)
    figures = spark.read.parquet(sizes).collect()
    return figures[0]["slices"], {r[SLICE]: r["rows"] for r in figures}


def _layout_log(spark: SparkSession, run: ResumableRun, stage: str, log: DataFrame, n: int) -> str:
    """The response log written once by slice. Each task writes its own rows
    into the slice folders, so nothing is shuffled and a key holding a large
    share of the log does not land in one task."""
    path = run.path("log", stage)
    if not _complete(spark, path):
        (log.withColumn(SLICE, slice_of(log_key(stage), n))
         .write.mode("overwrite").partitionBy(SLICE).parquet(path))
    return path


def _slice_fetcher(spark: SparkSession, run: ResumableRun, stage: str, source, n: int, sizes: dict[int, int]):
    """A function from one micro-batch of plan rows to that slice's responses.

    Recorded responses are read from the slice's own part of the laid-out
    log; a live source fetches (and records) the slice's requests."""
    keys = parent_key(stage)
    lkeys = log_key(stage)
    if not isinstance(source, H.RecordedSource):
        return lambda batch: source.responses(stage, batch.drop(SLICE))
    log_path = _layout_log(spark, run, stage, source.logs[stage], n)

    def fetch(batch: DataFrame) -> DataFrame:
        # At most maxFilesPerTrigger slice numbers: one per plan file.
        slices = [r[SLICE] for r in batch.select(SLICE).distinct().collect()]
        part = spark.read.parquet(log_path).where(F.col(SLICE).isin(slices)).drop(SLICE)
        wanted = batch.select(*[F.col(k).alias(lk) for k, lk in zip(keys, lkeys)])
        return rows_with_keys(part, wanted, lkeys, rows=sum(sizes.get(k, 0) for k in slices))

    return fetch


def _run_slices(spark: SparkSession, run: ResumableRun, stage: str, state: H.HarvestState, source,
                plan_figures: tuple[int, dict[int, int]], budget: dict) -> None:
    plan = run.path("plan", stage)
    fetch = _slice_fetcher(spark, run, stage, source, *plan_figures)
    schema = H.pending_parents(state, stage).schema.add(SLICE, IntegerType())
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(plan)
    out = run.stream(stage)
    limit = budget.get("left")
    if limit is not None and limit <= 0:
        raise StopAfterSlices(f"stopped before stage {stage}")
    handled = {"n": 0}

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Replaced as a whole when the batch is replayed after a restart.
        fetch(batch).write.mode("overwrite").parquet(f"{out.output}/batch_id={batch_id}")
        handled["n"] += 1

    try:
        run_stream(stream, handle, out, stop_after_batches=limit)
    except Exception as exc:
        if limit is not None and "StopRequested" in f"{type(exc).__name__}{exc}":
            budget["left"] = 0
            raise StopAfterSlices(f"stopped in stage {stage}") from None
        raise
    if limit is not None:
        budget["left"] = limit - handled["n"]


def _saved_responses(spark: SparkSession, run: ResumableRun, stage: str) -> DataFrame | None:
    folder = run.stream(stage).output
    if not path_exists(spark, folder):
        return None
    return spark.read.parquet(folder).drop("batch_id")


# The tables each stage changes; the others stay where they were written.
# Notice flags are deferred to the last stage, so the wide notice table is
# rewritten once per run.
CHANGED = {"items": ("items",), "results": ("items", "results"), "files": ("notices", "files")}
DONE_PREFIX = "done:"


def _write_state(spark: SparkSession, run: ResumableRun, stage: str, state: H.HarvestState,
                 manifest: dict[str, str] | None, deferred: dict[str, DataFrame]) -> tuple[H.HarvestState, dict[str, str]]:
    """Save the tables the stage changed (all four the first time), the done
    keys of deferred notice flags, and a manifest of where each lives; the
    manifest, written last, marks the stage as done."""
    written = {k: v for k, v in (manifest or {}).items() if not k.startswith(DONE_PREFIX)}
    for name, df in state.tables().items():
        if manifest is None or name in CHANGED[stage]:
            path = run.path("state", stage, name)
            df.write.mode("overwrite").parquet(path)
            written[name] = path
    for flag, done in deferred.items():
        path = run.path("state", stage, f"done_{flag}")
        done.write.mode("overwrite").parquet(path)
        written[DONE_PREFIX + flag] = path
    spark.createDataFrame(sorted(written.items()), "table_name string, path string").coalesce(1).write.mode(
        "overwrite").parquet(run.path("state", stage, "manifest"))
    return _tables(spark, written), written


def _deferred(spark: SparkSession, manifest: dict[str, str]) -> dict[str, DataFrame]:
    return {k[len(DONE_PREFIX):]: spark.read.parquet(v) for k, v in manifest.items() if k.startswith(DONE_PREFIX)}


def _tables(spark: SparkSession, paths: dict[str, str]) -> H.HarvestState:
    return H.HarvestState(**{name: spark.read.parquet(paths[name]) for name in TABLES})


def _read_state(spark: SparkSession, run: ResumableRun, stage: str) -> dict[str, str] | None:
    """The manifest of a finished stage (four small rows), if there is one."""
    path = run.path("state", stage, "manifest")
    if not _complete(spark, path):
        return None
    return {r.table_name: r.path for r in spark.read.parquet(path).collect()}


def sliced_expansion(spark: SparkSession, state: H.HarvestState, source, run: ResumableRun,
                     slice_rows: int = 2000, stop_after_slices: int | None = None,
                     max_slices: int = 16) -> H.HarvestState:
    """Expand items, results and files in slices of about ``slice_rows``
    parents, at most ``max_slices`` per stage, so the number of micro-batches
    stays bounded however many parents are pending (larger inputs get larger
    slices). Each micro-batch has a fixed scheduling cost, which speaks against
    small ones. ``source`` is a :class:`~tenderlake.plans.harvest.RecordedSource`
    or a :class:`~tenderlake.plans.harvest.LiveSource`.

    ``stop_after_slices`` stops the run (with :class:`StopAfterSlices`) once
    that many slices were handled in this call, as an interruption would;
    calling again with the same ``run`` and state resumes.
    """
    budget = {"left": stop_after_slices}
    manifest, deferred = None, {}
    for stage in STAGES:
        done = _read_state(spark, run, stage)
        if done is not None:
            manifest = done
            state, deferred = _tables(spark, manifest), _deferred(spark, manifest)
            continue
        figures = _write_plan(spark, run, stage, state, slice_rows, max_slices)
        _run_slices(spark, run, stage, state, source, figures, budget)
        responses = _saved_responses(spark, run, stage)
        if responses is not None:
            state = H.apply_parsed(state, stage, H.parse_responses(responses, stage), deferred)
        if stage == STAGES[-1]:
            state = H.apply_deferred(state, deferred)
        state, manifest = _write_state(spark, run, stage, state, manifest, deferred)
    return state


def resume_after_stop(spark: SparkSession, data_dir: str, run: ResumableRun | None = None, slice_rows: int = 2000,
                      stop_after_slices: int | None = None, max_slices: int = 16) -> DataFrame:
    """Expand the saved state over the recorded child responses in slices of
    ``slice_rows`` parents, saving after each slice; returns the row counts
    and pending rows of the four tables. Start again with the same ``run``
    after a stop to resume; the outcome equals an uninterrupted run."""
    run = run or ResumableRun.create(spark)
    source = H.recorded_source(spark, data_dir)
    state = H.load_saved_state(spark, data_dir)
    final = sliced_expansion(spark, state, source, run, slice_rows, stop_after_slices, max_slices)
    return H.summary(final)
