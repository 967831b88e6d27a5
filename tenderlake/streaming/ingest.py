"""Continuous, restartable ingestion with Structured Streaming.

Each job reads a recorded table as a file stream (new Parquet files become
new micro-batches) and, in ``foreachBatch``, writes what the batch adds into
a folder named after the batch id, replacing it when the batch is replayed
after a restart. Progress lives in the checkpoint. When the stream has caught
up, the final table is built from the saved state plus all batch outputs with
the same ordered merges as the batch jobs, so the result does not depend on
how the input was split into micro-batches or how often the job restarted.
No streaming state store is used, so nothing grows without bound.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.keys import NOTICE_KEY
from tenderlake.operators import archives as A
from tenderlake.operators import merge as M
from tenderlake.operators import progress as P
from tenderlake.operators import records as R
from tenderlake.operators import stores as S
from tenderlake.operators.responses import valid_responses, with_parsed_bodies
from tenderlake.session import new_location
from tenderlake.sources.recorded import read_table, stream_table


class StopRequested(RuntimeError):
    """Raised inside a micro-batch to stop a stream on purpose."""


@dataclass
class StreamRun:
    """Where a stream job keeps its batch outputs and its checkpoint.

    Reuse the same instance (or the same two folders) to resume a job.
    """

    output: str
    checkpoint: str

    @classmethod
    def create(cls, spark: SparkSession, name: str) -> "StreamRun":
        base = new_location(spark, name)
        return cls(output=f"{base}/out", checkpoint=f"{base}/checkpoint")

    def part(self, name: str) -> str:
        return f"{self.output}/{name}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Idempotent batch write: the batch's folder is replaced on replay."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_parts(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """All batch outputs of one part; an empty table before the first batch."""
    from tenderlake.sources.tsv import path_exists

    if not path_exists(spark, folder):
        if schema is None:
            raise FileNotFoundError(folder)
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(folder)
    return df.drop("batch_id")


def run_stream(source: DataFrame, handle: Callable[[DataFrame, int], None], run: StreamRun,
               stop_after_batches: int | None = None) -> None:
    """Process everything available now, then return.

    With ``stop_after_batches`` the job stops with :class:`StopRequested`
    once that many new micro-batches were handled and committed, when the
    next one arrives, as an interrupted run would; starting again from the
    same ``run`` resumes from the checkpoint with that next batch.
    """
    seen = {"n": 0}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and seen["n"] >= stop_after_batches:
            raise StopRequested(f"stopped before batch {batch_id}")
        handle(batch, batch_id)
        seen["n"] += 1

    query = (
        source.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception as exc:
        if stop_after_batches is not None and "StopRequested" in str(exc):
            raise StopRequested(str(exc)) from None
        raise


def _source(spark, data_dir, name, max_files_per_trigger):
    return stream_table(spark, data_dir, name, max_files_per_trigger)


# Search pages into the notice store

HIT_SCHEMA = ("numero_controle_pncp string, run_id bigint, request_seq bigint, pos int, orgao_cnpj string, "
              "ano string, numero_sequencial string, situacao_nome string")


def search_merge_batch(run: StreamRun) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: the earliest hit of each notice key in the batch."""
    values = ["run_id", "request_seq", "pos", "orgao_cnpj", "ano", "numero_sequencial", "situacao_nome"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        hits = R.search_hits(batch)
        earliest = M.first_per_group(hits, [NOTICE_KEY], F.struct("run_id", "request_seq", "pos"), values)
        write_batch(earliest, run.part("hits"), batch_id)

    return handle


def finish_search_merge(spark: SparkSession, notice_store: DataFrame, run: StreamRun) -> DataFrame:
    """Merge the earliest hits of all batches into the saved notices."""
    hits = read_parts(spark, run.part("hits"), HIT_SCHEMA)
    merged = M.merge_search_into_store(S.notices(notice_store), hits)
    path = run.part("notices")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_search_merge(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                        max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Merge search pages into the saved notices as response files arrive."""
    run = run or StreamRun.create(spark, "stream_search_merge")
    run_stream(_source(spark, data_dir, "search_responses", max_files_per_trigger), search_merge_batch(run), run,
               stop_after_batches)
    return finish_search_merge(spark, read_table(spark, data_dir, "notice_store"), run)


# Item responses into the item table and notice flags

ITEM_SCHEMA = ("run_id bigint, request_seq bigint, pos int, numero_controle_pncp string, orgao_cnpj string, "
               "ano string, numero_sequencial string, numeroItem string, descricao string, "
               "materialOuServico string, unidadeMedida string")
DONE_SCHEMA = "numero_controle_pncp string"


def item_batch(run: StreamRun) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: fetched item rows and the notices whose item request completed.

    Bodies are parsed once for both. Repeats stay in the outputs, so that a
    batch needs no shuffle: :func:`finish_item_ingest` merges those of all batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = with_parsed_bodies(batch).persist()
        write_batch(M.fetched_items(batch), run.part("items"), batch_id)
        write_batch(valid_responses(batch, "items").select(NOTICE_KEY), run.part("done"), batch_id)
        batch.unpersist()

    return handle


def finish_item_ingest(spark: SparkSession, item_store: DataFrame, notice_store: DataFrame, run: StreamRun) -> DataFrame:
    """Build the item table and the notices' items flag from all batch outputs."""
    fresh = read_parts(spark, run.part("items"), ITEM_SCHEMA)
    done = read_parts(spark, run.part("done"), DONE_SCHEMA).distinct().withColumn("_done", F.lit(True))
    notices = S.notices(notice_store, "detalhes_baixados").select(NOTICE_KEY, "detalhes_baixados")
    flags = P.mark_done(notices, done, [NOTICE_KEY], "detalhes_baixados")
    flags.write.mode("overwrite").parquet(run.part("notice_flags"))
    M.items_table(item_store, fresh).write.mode("overwrite").parquet(run.part("items_table"))
    return spark.read.parquet(run.part("items_table"))


def stream_item_ingest(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                       max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Ingest item responses into the item table; notice flags are written
    beside it (``notice_flags``) for the notices processed."""
    run = run or StreamRun.create(spark, "stream_item_ingest")
    run_stream(_source(spark, data_dir, "item_responses", max_files_per_trigger), item_batch(run), run,
               stop_after_batches)
    return finish_item_ingest(spark, read_table(spark, data_dir, "item_store"),
                              read_table(spark, data_dir, "notice_store"), run)


# Award results

RESULT_SCHEMA = ("numero_controle_pncp string, numero_item string, sequencialResultado string, niFornecedor string, "
                 "tipoPessoa string, nomeRazaoSocialFornecedor string, valorTotalHomologado double, situacao string")
PAIR_SCHEMA = "numero_controle_pncp string, numeroItem string"


def result_batch(run: StreamRun) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: award results and the items whose result request completed."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(R.unnest_result_responses(batch), run.part("results"), batch_id)
        done = valid_responses(batch, "results").select(NOTICE_KEY, F.col("numero_item").alias("numeroItem")).distinct()
        write_batch(done, run.part("done"), batch_id)
        batch.unpersist()

    return handle


def finish_result_ingest(spark: SparkSession, item_store: DataFrame, run: StreamRun) -> DataFrame:
    """Build the results table and the items' results flag from all batch outputs."""
    results = read_parts(spark, run.part("results"), RESULT_SCHEMA).distinct()
    done = read_parts(spark, run.part("done"), PAIR_SCHEMA).distinct().withColumn("_done", F.lit(True))
    items = S.saved_items(item_store).select(NOTICE_KEY, "numeroItem", S.ITEM_FLAG)
    P.mark_done(items, done, [NOTICE_KEY, "numeroItem"], S.ITEM_FLAG).write.mode("overwrite").parquet(
        run.part("item_flags"))
    results.select(*R.RESULT_COLUMNS).write.mode("overwrite").parquet(run.part("results_table"))
    return spark.read.parquet(run.part("results_table"))


def stream_result_ingest(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                         max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Ingest award-result responses; item flags are written beside the
    results (``item_flags``) for the items processed."""
    run = run or StreamRun.create(spark, "stream_result_ingest")
    run_stream(_source(spark, data_dir, "result_responses", max_files_per_trigger), result_batch(run), run,
               stop_after_batches)
    return finish_result_ingest(spark, read_table(spark, data_dir, "item_store"), run)


# File lists

FILE_SCHEMA = ("request_id bigint, run_id bigint, request_seq bigint, pos int, numero_controle_pncp string, "
               "orgao_cnpj string, ano string, numero_sequencial string, sequencialDocumento string, titulo string, "
               "url string, tipoDocumentoNome string, statusAtivo boolean")


def file_batch(run: StreamRun) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: fetched file records and the notices whose file request completed."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(R.file_records(batch), run.part("files"), batch_id)
        write_batch(valid_responses(batch, "files").select(NOTICE_KEY).distinct(), run.part("done"), batch_id)
        batch.unpersist()

    return handle


def finish_file_ingest(spark: SparkSession, file_store: DataFrame, notice_store: DataFrame, run: StreamRun) -> DataFrame:
    """Build the file table and the notices' file-list flag from all batch outputs."""
    fresh = read_parts(spark, run.part("files"), FILE_SCHEMA)
    done = read_parts(spark, run.part("done"), DONE_SCHEMA).distinct().withColumn("_done", F.lit(True))
    notices = S.notices(notice_store, "documentos_baixados").select(NOTICE_KEY, "documentos_baixados")
    P.mark_done(notices, done, [NOTICE_KEY], "documentos_baixados").write.mode("overwrite").parquet(
        run.part("notice_flags"))
    M.files_table_from_records(file_store, fresh).write.mode("overwrite").parquet(run.part("files_table"))
    return spark.read.parquet(run.part("files_table"))


def stream_file_ingest(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                       max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Ingest file-list responses into the file table; notice flags are
    written beside it (``notice_flags``)."""
    run = run or StreamRun.create(spark, "stream_file_ingest")
    run_stream(_source(spark, data_dir, "file_responses", max_files_per_trigger), file_batch(run), run,
               stop_after_batches)
    return finish_file_ingest(spark, read_table(spark, data_dir, "file_store"),
                              read_table(spark, data_dir, "notice_store"), run)


# Archive listing

def archive_batch(run: StreamRun) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: the listing of each download, made next to its bytes."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(A.listing_rows(batch), run.part("listing"), batch_id)

    return handle


def finish_archive_listing(spark: SparkSession, run: StreamRun) -> DataFrame:
    """One listing per download from all batch outputs."""
    listing = read_parts(spark, run.part("listing"), A.LISTING_SCHEMA).distinct()
    out = listing.select("download_id", NOTICE_KEY, "url", "archive_kind", "status", "members")
    out.write.mode("overwrite").parquet(run.part("listing_table"))
    return spark.read.parquet(run.part("listing_table"))


def stream_archive_listing(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                           max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """List archive members as downloads arrive. Listing happens where the
    bytes are read; only listings are written and deduplicated."""
    run = run or StreamRun.create(spark, "stream_archive_listing")
    run_stream(_source(spark, data_dir, "archive_downloads", max_files_per_trigger), archive_batch(run), run,
               stop_after_batches)
    return finish_archive_listing(spark, run)
