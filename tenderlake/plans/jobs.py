"""The harvest's batch jobs, one function of ``(spark, data_dir)`` each.

``data_dir`` holds the recorded tables (see :mod:`tenderlake.sources.recorded`).
Jobs that produce a table write it to a new folder under the session's work
root and return the table read back from there, so the stored inputs are
never modified and later steps do not recompute the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.operators import archives as A
from tenderlake.operators import exports as E
from tenderlake.operators import history as H
from tenderlake.operators import merge as M
from tenderlake.operators import paging as G
from tenderlake.operators import progress as P
from tenderlake.operators import records as R
from tenderlake.operators import reports as X
from tenderlake.operators import responses as Q
from tenderlake.operators import stores as S
from tenderlake.session import new_location
from tenderlake.sources import tsv
from tenderlake.sources.fetch import search_grid
from tenderlake.sources.recorded import STAGES, read_table, response_log


def _logs(spark: SparkSession, data_dir: str, stages=STAGES) -> dict[str, DataFrame]:
    return {s: response_log(spark, data_dir, s) for s in stages}


def _table(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = new_location(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Response logs


def dedupe_response_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per recorded request of the four logs, with how many copies were recorded."""
    return Q.dedupe_response_logs(_logs(spark, data_dir))


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch status of every recorded request (ok, empty, failed, malformed, unexpected_shape)."""
    return Q.classify_responses(_logs(spark, data_dir))


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, attempts and records per stage and fetch status."""
    return Q.fetch_outcomes(_logs(spark, data_dir))


def quarantine_bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes usable responses (partitioned by stage) and the quarantine to
    their own tables and returns the quarantine."""
    good, bad = Q.split_responses(_logs(spark, data_dir))
    good.write.partitionBy("stage").parquet(new_location(spark, "responses"))
    return _written(spark, bad, "quarantine")


def latest_response_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest recorded response per requested address and whether any completed."""
    return Q.latest_response_per_url(_logs(spark, data_dir))


def late_responses_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per stage and run recorded after the run's month ended."""
    return Q.late_responses_by_run(_logs(spark, data_dir))


def retry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and remaining failures per stage and number of attempts."""
    return Q.retry_profile(_logs(spark, data_dir))


# Search pages and notices


def unnest_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per notice hit of every completed search page, in fetch order."""
    return R.unnest_search_hits(_table(spark, data_dir, "search_responses"))


def distinct_search_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per notice key: its earliest hit, how often and in how many runs it was seen."""
    hits = R.search_hits(_table(spark, data_dir, "search_responses"))
    values = ["orgao_cnpj", "ano", "numero_sequencial", "situacao_nome", "valor_global"]
    first = M.first_per_group(
        hits, ["numero_controle_pncp"], F.struct("run_id", "request_seq", "pos"), values)
    counts = hits.groupBy("numero_controle_pncp").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("run_id").alias("runs"))
    return first.join(counts, first["numero_controle_pncp"].eqNullSafe(counts["numero_controle_pncp"])).select(
        first["numero_controle_pncp"], *values, "hits", "runs")


def load_notice_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved notices, last copy per key, with both stage flags as booleans."""
    return S.load_notice_store(_table(spark, data_dir, "notice_store"))


def load_item_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved items as text with the results flag as a boolean."""
    return S.load_item_store(_table(spark, data_dir, "item_store"))


def load_file_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved file records with the inspection flag as a boolean."""
    return S.load_file_store(_table(spark, data_dir, "file_store"))


def merged_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notice table after merging all recorded search hits into the saved notices."""
    stored = S.notices(_table(spark, data_dir, "notice_store"))
    hits = R.search_hits(_table(spark, data_dir, "search_responses"))
    return M.merge_search_into_store(stored, hits)


def merge_search_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-if-absent merge of the search sweep into the notices, written to a new folder."""
    return _written(spark, merged_notices(spark, data_dir), "notices")


def new_notices_with_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices new to the store after the sweep, with their distinct items and whether items were answered."""
    return X.new_notices_with_item_counts(
        _table(spark, data_dir, "notice_store"), R.search_hits(_table(spark, data_dir, "search_responses")),
        _table(spark, data_dir, "item_responses"))


def upstream_edit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored notices whose newest search copy has another status or value."""
    return X.upstream_edit_report(_table(spark, data_dir, "notice_store"),
                                  R.search_hits(_table(spark, data_dir, "search_responses")))


def search_coverage_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: search requests, failures, hits, distinct and first-seen notices."""
    log = _table(spark, data_dir, "search_responses")
    return X.search_coverage_by_run(log, R.search_hits(log), _table(spark, data_dir, "notice_store"))


def approx_distinct_notices_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct notices per run and document type (HyperLogLog)."""
    return X.approx_distinct_notices_by_run(_table(spark, data_dir, "search_responses"))


def nested_fields_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested fields of search hits as canonical JSON text."""
    return R.nested_fields_as_json(_table(spark, data_dir, "search_responses"))


def search_hit_fields_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One field-value row per search hit and field present."""
    return R.search_hit_fields_long(_table(spark, data_dir, "search_responses"))


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage and field: records carrying it, non-null ones and JSON types."""
    return R.payload_field_inventory(_logs(spark, data_dir))


def pending_backlog_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency: saved notices and those still waiting for items or file lists."""
    return X.pending_backlog_by_agency(_table(spark, data_dir, "notice_store"))


def notice_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each notice's status and value over all sweeps."""
    return H.notice_versions(R.search_hits(_table(spark, data_dir, "search_responses")))


def refresh_edited_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved notices brought up to date with the sweeps, edited ones reopened, written to a new folder."""
    hits = R.search_hits(_table(spark, data_dir, "search_responses"))
    return _written(spark, H.refresh_edited_notices(_table(spark, data_dir, "notice_store"), hits), "refreshed_notices")


def notice_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document per saved notice with its items, results and files."""
    children = {name: _table(spark, data_dir, table) for name, table in (
        ("items", "item_store"), ("results", "result_store"), ("files", "file_store"))}
    return E.notice_documents(_table(spark, data_dir, "notice_store"), children)


def notice_term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word index over saved notices and the titles of their files."""
    return E.notice_term_index(_table(spark, data_dir, "notice_store"), _table(spark, data_dir, "file_store"))


def title_normalization_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved notice titles that collide once case, spacing and Unicode form are ignored."""
    return X.title_normalization_collisions(_table(spark, data_dir, "notice_store"))


def reject_incomplete_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved notices that cannot be expanded because a key field is missing."""
    return P.reject_incomplete_parents(_table(spark, data_dir, "notice_store"))


def pending_child_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item and file-list requests for saved notices whose stage has not run."""
    return P.pending_child_requests(_table(spark, data_dir, "notice_store"))


def pending_result_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award-result requests for saved items whose results were not fetched."""
    return P.pending_result_requests(_table(spark, data_dir, "item_store"))


def tsv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the loaded notice table as TSV in a new folder and read it back."""
    loaded = S.load_notice_store(_table(spark, data_dir, "notice_store"))
    path = tsv.tsv_snapshot(loaded, new_location(spark, "notices_tsv"))
    back = tsv.tsv_scan(spark, path)
    return back.select("numero_controle_pncp", "title", "valor_global", "detalhes_baixados")


def duplicate_saved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved rows repeating others exactly, per saved table."""
    return S.duplicate_saved_rows({n: _table(spark, data_dir, n) for n in ("notice_store", "item_store", "file_store")})


# Items


def unnest_item_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct item record of the item responses, stamped with its notice keys."""
    return R.unnest_item_responses(_table(spark, data_dir, "item_responses"))


def items_table_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved items united with fetched ones, one row per item identity."""
    return M.items_table(_table(spark, data_dir, "item_store"), M.fetched_items(_table(spark, data_dir, "item_responses")))


def items_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item table (saved plus fetched), written to a new folder."""
    return _written(spark, items_table_frame(spark, data_dir), "items")


def mark_notices_items_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items-fetched flag of every saved notice after the recorded item responses."""
    return P.mark_notices_done(_table(spark, data_dir, "notice_store"), _table(spark, data_dir, "item_responses"), "items")


def item_counts_per_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items per notice and whether its first page came back full."""
    return X.item_counts_per_notice(_table(spark, data_dir, "item_responses"))


def _item_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """First pages of item lists and the further pages recorded apart from them."""
    return _table(spark, data_dir, "item_responses").unionByName(_table(spark, data_dir, "item_pages"))


def full_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items of all recorded pages per notice, and whether a page is missing."""
    return G.full_item_lists(_item_log(spark, data_dir))


def next_item_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next page to request for notices whose item list misses one."""
    return G.next_item_page_requests(_item_log(spark, data_dir))


def parent_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item records whose own key fields disagree with the notice they were fetched for."""
    return R.parent_key_conflicts(_table(spark, data_dir, "item_responses"))


def top_agencies_by_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten agencies with most distinct fetched items."""
    return X.top_agencies_by_items(_table(spark, data_dir, "item_responses"))


# Results


def unnest_result_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct award result, stamped with notice key and item number."""
    return R.unnest_result_responses(_table(spark, data_dir, "result_responses"))


def append_results(log: DataFrame, base: str) -> DataFrame:
    """Write the award results of each run in a log to a folder of its own below
    ``base``, and return those of all runs, matched by column name.

    A run that is written again replaces what it had left; other runs stay."""
    rows = R.result_rows(log).select("run_id", *R.RESULT_COLUMNS).distinct()
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(base)
    back = log.sparkSession.read.option("mergeSchema", "true").parquet(base)
    # Folder names carry no type: run ids come back as the narrowest number.
    return back.withColumn("run_id", F.col("run_id").cast("bigint"))


def results_append_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One folder of award results per run, replaced when the run is written again, read back by name."""
    results = append_results(_table(spark, data_dir, "result_responses"), new_location(spark, "results"))
    return results.select("run_id", "numero_controle_pncp", "numero_item", "sequencialResultado", "niFornecedor", "valorTotalHomologado")


def mark_items_results_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results-fetched flag of every saved item after the recorded result responses."""
    return P.mark_items_results_done(_table(spark, data_dir, "item_store"), _table(spark, data_dir, "result_responses"))


def supplier_award_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards, items and total value per supplier."""
    return X.supplier_award_totals(R.unnest_result_responses(_table(spark, data_dir, "result_responses")))


def supplier_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers recorded under more than one spelling of their name."""
    return X.supplier_name_variants(R.unnest_result_responses(_table(spark, data_dir, "result_responses")))


def items_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched items flagged as awarded for which no award result was found."""
    return X.items_without_results(_table(spark, data_dir, "item_responses"), _table(spark, data_dir, "result_responses"))


def notice_award_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per notice: items, awarded items, estimated and awarded totals."""
    return X.notice_award_rollup(_table(spark, data_dir, "item_responses"),
                                 R.unnest_result_responses(_table(spark, data_dir, "result_responses")))


# Files and archives


def unnest_file_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct attached-file record, stamped with its notice keys."""
    return R.unnest_file_responses(_table(spark, data_dir, "file_responses"))


def files_table_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved file records united with fetched ones, one row per notice and address."""
    return M.files_table(_table(spark, data_dir, "file_store"), _table(spark, data_dir, "file_responses"))


def files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file table (saved plus fetched), written to a new folder."""
    return _written(spark, files_table_frame(spark, data_dir), "files")


def mark_notices_files_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file-list-fetched flag of every saved notice after the recorded file responses."""
    return P.mark_notices_done(_table(spark, data_dir, "notice_store"), _table(spark, data_dir, "file_responses"), "files")


def file_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched file records counted by title extension."""
    return X.file_kind_counts(_table(spark, data_dir, "file_responses"))


def archive_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved file records that look like archives and were not inspected."""
    return A.archive_candidates(_table(spark, data_dir, "file_store"))


def archive_member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member names of every downloaded archive, with a listing status."""
    listing = A.archive_member_listing(_table(spark, data_dir, "archive_downloads"))
    return listing.select("download_id", "numero_controle_pncp", "url", "archive_kind", "status", "members")


def zip_member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member of every readable ZIP download."""
    return A.zip_member_rows(A.archive_member_listing(_table(spark, data_dir, "archive_downloads")))


def enrich_file_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved file titles and flags after writing the latest ZIP listings back."""
    listing = A.archive_member_listing(_table(spark, data_dir, "archive_downloads"))
    return A.enrich_file_titles(_table(spark, data_dir, "file_store"), listing)


def archive_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive downloads counted by kind and listing status."""
    return A.archive_outcomes(A.archive_member_listing(_table(spark, data_dir, "archive_downloads")))


def member_extension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive members counted by file extension."""
    members = A.zip_member_rows(A.archive_member_listing(_table(spark, data_dir, "archive_downloads")))
    return A.member_extension_counts(members)


# Whole run


def remaining_pending_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parents still pending per stage after all recorded responses, with the reason."""
    return P.remaining_pending_parents(_table(spark, data_dir, "notice_store"), _table(spark, data_dir, "item_store"),
                                       _logs(spark, data_dir, ("items", "results", "files")))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four harvested tables."""
    return X.run_summary({
        "notices": merged_notices(spark, data_dir),
        "items": items_table_frame(spark, data_dir),
        "results": R.unnest_result_responses(_table(spark, data_dir, "result_responses")),
        "files": files_table_frame(spark, data_dir),
    })


def live_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests that a live run would send for the saved state."""
    return E.live_request_table(search_grid(spark, base_url=""), *[
        _table(spark, data_dir, name) for name in ("notice_store", "item_store", "file_store")])


def slice_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices planned and done per resumable run and stage."""
    return E.slice_progress_report(_table(spark, data_dir, "slice_log"))
