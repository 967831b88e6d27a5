"""Whole replayed runs against plain Python, and tables that are published together."""

import collections
import json
import os

import pytest
from pyspark.sql import functions as F

from tenderlake.plans import jobs, replay
from tenderlake.session import new_location
from tenderlake.sources.publication import Publication
from tenderlake.sources.recorded import read_table

KEYS = ["numero_controle_pncp", "orgao_cnpj", "ano", "numero_sequencial"]


@pytest.fixture(scope="module")
def folder(sf001):
    return sf001


@pytest.fixture(scope="module")
def tables(spark, folder):
    found = collections.defaultdict(list)
    for row in replay.harvest_run_tables(spark, folder).collect():
        found[row["table_name"]].append(row)
    return found


def records(row):
    """The elements of a valid answer, else None."""
    try:
        value = json.loads(row["body"]) if row["http_status"] == 200 else None
    except (TypeError, ValueError):
        return None
    value = value.get("items") if isinstance(value, dict) else value
    return value if isinstance(value, list) else None


def log(spark, folder, *names):
    return [row.asDict() for name in names for row in read_table(spark, folder, name).collect()]


def saved_flag(value):
    return (value or "").strip().lower() == "true"


def test_notices_are_done_only_with_whole_item_lists(spark, folder, tables):
    pages, listed = collections.defaultdict(dict), set()
    for row in log(spark, folder, "item_responses", "item_pages"):
        found = records(row)
        if found is not None:
            short = len(found) < row["tamanho_pagina"]
            pages[row[KEYS[0]]][row["pagina"]] = pages[row[KEYS[0]]].get(row["pagina"], False) or short
    for row in log(spark, folder, "file_responses"):
        if records(row) is not None:
            listed.add(row[KEYS[0]])
    last = {}
    for row in sorted(log(spark, folder, "notice_store"), key=lambda r: r["line_no"]):
        last[row[KEYS[0]]] = row
    checked = 0
    for row in tables["notices"]:
        key, saved = row[KEYS[0]], last.get(row[KEYS[0]])
        if row["source"] != "saved" or not all(saved[k] for k in KEYS):
            continue
        known = pages.get(key, {})
        ends = [page for page, short in known.items() if short and page >= 1]
        whole = bool(ends) and all(page in known for page in range(1, min(ends) + 1))
        assert row["detalhes_baixados"] == (saved_flag(saved["detalhes_baixados"]) or whole)
        assert row["documentos_baixados"] == (saved_flag(saved["documentos_baixados"]) or key in listed)
        checked += 1
    assert checked > 50 and len(last) == sum(row["source"] == "saved" for row in tables["notices"])
    assert any(len(x) and not any(x.values()) for x in pages.values())


def test_children_come_from_pending_parents_only(tables, spark, folder):
    done = {row[KEYS[0]] for row in read_table(spark, folder, "notice_store").where(F.lower(F.trim("detalhes_baixados")) == "true").collect()}
    known = {row[KEYS[0]] for row in tables["notices"]}
    last = {row[KEYS[0]]: row for row in sorted(log(spark, folder, "notice_store"), key=lambda r: r["line_no"])}
    done = {key for key in done if saved_flag(last[key]["detalhes_baixados"])}
    fetched = {row[KEYS[0]] for row in tables["items"] if row["source"] == "fetched"}
    assert fetched and fetched <= known and not fetched & done


def test_award_results_are_saved_ones_and_those_of_pending_items(tables, spark, folder):
    columns = ["numero_controle_pncp", "numeroItem", "sequencialResultado", "niFornecedor"]
    stored = {tuple(row[c] for c in columns) for row in log(spark, folder, "result_store")}
    answered = {(row["numero_controle_pncp"], row["numero_item"]) for row in log(spark, folder, "result_responses") if records(row)}
    rows = [tuple(row[c] for c in [*columns, "valorTotalHomologado"]) for row in tables["results"]]
    assert len(rows) == len(set(rows))
    assert stored == {row[:4] for row, full in zip(rows, tables["results"]) if full["source"] == "saved"}
    assert {row[:2] for row, full in zip(rows, tables["results"]) if full["source"] == "fetched"} <= answered


def test_readers_see_the_last_whole_run(spark):
    runs = Publication(spark, new_location(spark, "test-runs"))
    with pytest.raises(LookupError):
        runs.read()
    table = lambda n: spark.range(n).select("id")
    assert runs.publish(1, {"one": table(2), "two": table(0)}) == {"one": 2, "two": 0}
    # The second table of the next run can't be written: the run stops in between.
    broken = table(3).select(F.raise_error(F.concat(F.lit("stopped at "), "id")).alias("id"))
    with pytest.raises(Exception, match="stopped at"):
        runs.publish(2, {"one": table(5), "two": broken})
    assert {name: df.count() for name, df in runs.read().items()} == {"one": 2, "two": 0}
    assert runs.publish(2, {"one": table(5), "two": table(3)}) == {"one": 5, "two": 3}
    assert runs.publish(2, {"one": table(9), "two": table(9)}) == {"one": 5, "two": 3}
    assert {name: df.count() for name, df in runs.read().items()} == {"one": 5, "two": 3}
    assert runs.read(1)["one"].count() == 2 and list(runs.manifests()) == [1, 2]
    assert os.path.isdir(f"{runs.base}/runs")


def test_results_of_a_run_written_again_replace_it(spark, folder):
    results = read_table(spark, folder, "result_responses")
    runs = [r["run_id"] for r in results.select("run_id").distinct().orderBy("run_id").limit(3).collect()]
    base = new_location(spark, "test-results")
    some = lambda *ids: results.where(F.col("run_id").isin(*ids))
    first = sorted(map(str, jobs.append_results(some(*runs[:2]), base).collect()))
    assert sorted(map(str, jobs.append_results(some(runs[0]), base).collect())) == first
    after = jobs.append_results(some(runs[2]), base)
    assert sorted(map(str, after.where(F.col("run_id") != runs[2]).collect())) == first
    assert after.where(F.col("run_id") == runs[2]).count() > 0
