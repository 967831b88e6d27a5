"""Published tables that share unchanged buckets, and the history of recorded runs."""

import glob

import pytest
from pyspark.sql import functions as F

from tenderlake.operators.paging import page_progress
from tenderlake.plans import replay
from tenderlake.session import new_location
from tenderlake.sources.bucketed import BucketedPublication

SCHEMA = "key string, part int, value string"
ROWS = [(f"k{n}", n % 3, "x") for n in range(60)] + [(None, 1, "x"), (None, 1, "x"), (None, None, None), ("", 0, None)]


@pytest.fixture
def runs(spark):
    return BucketedPublication(spark, new_location(spark, "test-buckets"), {"one": ["key", "part"], "two": ["key"]}, buckets=8)


def files(runs):
    return set(glob.glob(f"{runs.base}/tables/**/*.parquet", recursive=True))


def buckets(paths):
    return {path.rsplit("/", 1)[0] for path in paths}


def rows(table):
    return sorted(map(tuple, table.collect()), key=str)


def test_a_run_writes_only_what_it_changes(spark, runs):
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert runs.publish(1, {"one": table(ROWS), "two": table([])}) == {"one": len(ROWS), "two": 0}
    first = files(runs)
    runs.publish(2, {"one": table(ROWS[::-1]), "two": table([])})
    assert files(runs) == first
    more = [*ROWS, ("new", 1, "y")]
    assert runs.publish(3, {"one": table(more), "two": table([])})["one"] == len(more)
    assert len(buckets(files(runs) - first)) == 1
    # A value that moves to another column or a row that goes is a change too.
    less = [*ROWS[1:-1], ("", None, "0")]
    runs.publish(4, {"one": table(less), "two": table(ROWS[:1])})
    for run_id, wanted in {1: ROWS, 2: ROWS, 3: more, 4: less}.items():
        assert rows(runs.read(run_id)["one"]) == sorted(wanted, key=str)
    assert rows(runs.read()["two"]) == ROWS[:1] and runs.read(3)["two"].columns == ["key", "part", "value"]


def test_merged_rows_replace_those_with_their_key(spark, runs):
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    runs.publish(1, {"one": table(ROWS), "two": table(ROWS)})
    first = files(runs)
    assert runs.merge(2, {"one": table([]), "two": table([ROWS[5]])}) == {"one": len(ROWS), "two": len(ROWS)}
    assert files(runs) == first
    assert runs.merge(3, {"one": table([(None, 1, "z")])})["one"] == len(ROWS) - 1
    assert len(buckets(files(runs) - first)) == 1
    wanted = [row for row in ROWS if row[:2] != (None, 1)] + [(None, 1, "z")]
    assert rows(runs.read()["one"]) == sorted(wanted, key=str) and rows(runs.read()["two"]) == sorted(ROWS, key=str)
    with pytest.raises(ValueError, match="run 3"):
        runs.merge(0, {"one": table(ROWS[:1])})


def test_a_stopped_run_leaves_the_run_before(spark, runs):
    table = spark.createDataFrame(ROWS, SCHEMA)
    runs.publish(1, {"one": table, "two": table})
    broken = table.withColumn("value", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        runs.publish(2, {"one": table.limit(3), "two": broken})
    assert list(runs.manifests()) == [1] and runs.read()["one"].count() == len(ROWS)


def test_answers_of_many_parents_are_not_looked_up_through_the_driver(spark, sf0001):
    tables = replay.run_tables(replay.Recorded.of_folder(spark, sf0001))
    plan = tables["results"]._jdf.queryExecution().executedPlan().toString()
    # The fetched results are narrow rows by now, joined with their items by a shuffle.
    assert "SortMergeJoin" in plan and "Broadcast" not in plan and "body" not in plan


def test_history_ends_with_the_tables_of_the_whole_run(spark, sf0001):
    recorded = replay.Recorded.of_folder(spark, sf0001)
    ids = recorded.runs()
    # Two runs are enough here: all but the last month, and everything.
    merged = F.when(F.col("run_id") < ids[-1], ids[0]).otherwise(ids[-1])
    logs = {stage: log.withColumn("run_id", merged) for stage, log in recorded.logs.items()}
    recorded = replay.Recorded(recorded.saved, logs, recorded.downloads.withColumn("run_id", merged))
    runs = BucketedPublication(spark, new_location(spark, "test-history"), replay.TABLE_KEYS, buckets=4)
    known = replay.publish_history(recorded, runs)
    assert list(known) == [0, ids[0], ids[-1]] and replay.publish_history(recorded, runs) == known
    whole = {name: table.count() for name, table in replay.run_tables(recorded).items()}
    assert known[ids[-1]] == whole and all(known[0][name] <= whole[name] for name in whole)
    pending = {row["table_name"]: row["pending"] for row in replay.pending_rows(runs.read()).collect()}
    items = runs.read()["items"]
    assert pending["results"] is None and pending["items"] == items.where(~F.col("resultados_verificados")).count()


def test_each_run_has_the_tables_of_what_was_recorded_by_then(spark, sf0001, monkeypatch):
    recorded = replay.Recorded.of_folder(spark, sf0001)
    # Two runs in which parents and their answers come in any order, some rows twice and some without a run.
    run = F.when(F.hash("fetched_at") % 9 != 0, F.abs(F.hash("fetched_at")) % 2 + 1).cast("bigint")
    mixed = lambda log: log.unionAll(log.where(F.hash("fetched_at") % 5 == 0)).withColumn("run_id", run)
    recorded = replay.Recorded(recorded.saved, {stage: mixed(log) for stage, log in recorded.logs.items()}, mixed(recorded.downloads))
    merged, merge = [], replay.M.items_table
    monkeypatch.setattr(replay.M, "items_table", lambda *tables: merged.append(1) or merge(*tables))
    runs = BucketedPublication(spark, new_location(spark, "test-history"), replay.TABLE_KEYS, buckets=4)
    known = replay.publish_history(recorded, runs)
    # All runs share one merge of the items.
    assert list(known) == [0, 1, 2] and len(merged) == 1
    by_then = lambda log: log.where("run_id <= 1")
    early = replay.Recorded(recorded.saved, {stage: by_then(log) for stage, log in recorded.logs.items()}, by_then(recorded.downloads))
    for name, table in replay.run_tables(early).items():
        assert rows(runs.read(1)[name]) == rows(table), name
    assert known[0]["items"] < known[1]["items"] < known[2]["items"]


def test_an_item_list_is_complete_from_the_run_of_its_last_missing_page(spark):
    # Two elements a page; (notice, page, run, answered, elements).
    pages = [("a", 1, 1, True, 2), ("a", 3, 1, True, 0), ("a", 2, 3, True, 2), ("a", 2, 2, False, None), ("a", 2, 4, True, 1),
             ("b", 1, 5, True, 1), ("b", 1, 2, True, 2), ("b", 0, 1, True, 0), ("b", None, 1, True, 0),
             ("c", 2, 1, True, 0), (None, 1, 7, True, 0)]
    fields = "numero_controle_pncp string, pagina int, run_id bigint, done boolean, n_records bigint"
    answered = spark.createDataFrame(pages, fields).selectExpr(
        "*", "1L as request_id", "2 as tamanho_pagina", "'' as orgao_cnpj", "'' as ano", "'' as numero_sequencial")
    found = {row[0]: row["complete_run"] for row in page_progress(answered).collect()}
    assert found == {"a": 3, "b": 5, "c": None, None: 7}
    for run_id in range(1, 8):
        early = page_progress(answered.where(F.col("run_id") <= run_id)).where("complete").collect()
        assert {row[0] for row in early} == {key for key, run in found.items() if run and run <= run_id}
