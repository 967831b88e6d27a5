"""Inputs that a lenient reader would let through, with the results they must have."""

from datetime import datetime

from pyspark.sql import functions as F

from tenderlake.functions import json
from tenderlake.operators import stores
from tenderlake.operators.responses import run_month_end
from tenderlake.plans import jobs
from tenderlake.sources import tsv


def test_text_after_a_json_value_is_malformed(spark):
    # Made-up bodies, some deliberately corrupted.
    bodies = {'[{"a":1}]': True, '{"items":[]}': True, '[{"a":1}] x': False, '{"items":[]}}': False, "[1],[2]": False, "[1],": False, "": False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", json.parse("body").isNotNull().alias("ok")).collect()
    assert {r["body"]: r["ok"] for r in rows} == bodies


def test_month_end_does_not_depend_on_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        rows = spark.createDataFrame([(202512,), (202602,)], "run_id long").select(F.unix_timestamp(run_month_end(F.col("run_id"))).alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [datetime.utcfromtimestamp(r["t"]) for r in rows] == [datetime(2026, 1, 1), datetime(2026, 3, 1)]


def test_backlog_does_not_read_descriptions(spark, sf0001):
    plan = jobs.pending_child_requests(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "description" not in plan.split("ReadSchema")[1]
    assert "title" in stores.notices(spark.createDataFrame([("k", 1, "t")], "numero_controle_pncp string, line_no long, title string"), "title").columns


def test_appended_results_keep_the_type_of_run_ids(spark, sf0001):
    assert dict(jobs.results_append_by_batch(spark, sf0001).dtypes)["run_id"] == "bigint"


def test_null_fields_are_absent(spark):
    same = spark.createDataFrame([('{"a":1,"b":null}',), ('{"a":1}',)], "body string").select(json.payload_identity(json.parse("body")))
    assert same.distinct().count() == 1


def test_lines_are_numbered_in_the_order_of_files(spark, tmp_path):
    (tmp_path / "t").mkdir()
    for name, rows in (("a", ["1"]), ("b", ["2", "3"] + ["x" * 50] * 40), ("c", ["4"])):
        (tmp_path / "t" / f"{name}.tsv").write_text("\n".join(["k", *rows]) + "\n")
    rows = tsv.tsv_scan(spark, str(tmp_path / "t"), line_no="line_no").where("length(k) = 1").orderBy("line_no").collect()
    assert [r["k"] for r in rows] == ["1", "2", "3", "4"]
    assert tsv.tsv_scan(spark, str(tmp_path / "none"), line_no="line_no").columns == ["line_no"]
