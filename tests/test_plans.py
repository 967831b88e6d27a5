"""Physical plans of the batch jobs: no cartesian products or nested-loop
joins, Python only where the job needs it, and log filters pushed into the
Parquet scan."""

import contextlib
import inspect
import io

import pytest

from tenderlake.operators import archives, merge
from tenderlake.operators.lookup import keyed_join
from tenderlake.plans import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")
# Jobs that run Python on purpose: archive listing next to the bytes, and
# Unicode normalisation and case folding, which Spark SQL lacks.
NEEDS_PYTHON = {
    "archive_member_listing", "zip_member_rows", "enrich_file_titles", "archive_outcomes",
    "member_extension_counts", "title_normalization_collisions", "supplier_name_variants",
    "notice_term_index",
}
JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    has_python = any(node in plan for node in PYTHON_NODES)
    assert has_python == (name in NEEDS_PYTHON)


def test_log_filters_reach_the_scan(spark, sf0001):
    plan = plan_text(jobs.unnest_search_hits(spark, sf0001))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200), IsNotNull(body)]" in plan
    assert "ReadSchema: struct<request_id:bigint,run_id:bigint,request_seq:bigint,http_status:int,body:string>" in plan


def test_tables_that_grow_with_the_harvest_are_not_broadcast(spark):
    # Made-up rows, so few that Spark would broadcast them by itself.
    files = spark.range(3).selectExpr("string(id) numero_controle_pncp", "string(id) url", "'a.zip' titulo", "false verificacao_arquivos")
    listing = files.selectExpr("numero_controle_pncp", "url", "'zip' archive_kind", "timestamp_seconds(1) fetched_at", "1L download_id",
                               "'ok' status", "array('b.txt') members")
    key = ["numero_controle_pncp"]
    joined = [archives.apply_inspection(files, listing), merge.merge_keep_first(files.select(*key), files.select(*key)),
              keyed_join(files, listing.select(*key), key, "left_semi", max_broadcast_rows=2)]
    for df in joined:
        plan = plan_text(df)
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert "BroadcastHashJoin" in plan_text(keyed_join(files, listing.select(*key), key, "left_semi", max_broadcast_rows=3))
