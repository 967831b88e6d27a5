"""Item lists over several pages, notice histories and exports, on small rows made up for the test."""

import json

from tenderlake.operators import exports, history, paging

LOG = ("request_id long, run_id long, numero_controle_pncp string, orgao_cnpj string, ano string, numero_sequencial string, "
       "pagina int, tamanho_pagina int, http_status int, body string")
HITS = "numero_controle_pncp string, run_id long, request_seq long, request_id long, pos int, situacao_nome string, valor_global double"


def page(request, key, number, items, status=200):
    body = None if items is None else json.dumps([{"numeroItem": i, "descricao": f"item {i}"} for i in items])
    return request, 1, key, "c", "2025", key, number, 2, status, body


def item_log(spark):
    return spark.createDataFrame([
        page(1, "whole", 1, [1, 2]), page(2, "whole", 2, [2, 3]), page(3, "whole", 3, []), page(3, "whole", 3, []),
        page(4, "gap", 1, [1, 2]), page(5, "gap", 2, None, 503), page(6, "gap", 3, [5]),
        page(7, "open", 1, [1, 2]), page(8, "none", 1, None, 500),
    ], LOG)


def test_lists_are_complete_only_without_a_missing_page(spark):
    rows = paging.full_item_lists(item_log(spark)).collect()
    assert sorted((r["numero_controle_pncp"], r["numeroItem"], r["complete"]) for r in rows) == [
        ("gap", "1", False), ("gap", "2", False), ("gap", "5", False), ("open", "1", False), ("open", "2", False),
        ("whole", "1", True), ("whole", "2", True), ("whole", "3", True)]


def test_item_lists_are_never_broadcast(spark, tmp_path):
    item_log(spark).write.parquet(f"{tmp_path}/log")
    plan = paging.full_item_lists(spark.read.parquet(f"{tmp_path}/log"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_next_page_is_the_first_one_without_an_answer(spark):
    rows = paging.next_item_page_requests(item_log(spark)).collect()
    assert {r["numero_controle_pncp"]: (r["pagina"], r["reason"]) for r in rows} == {
        "gap": (2, "failed"), "open": (2, "not_requested"), "none": (1, "failed")}
    assert next(r["url"] for r in rows if r["pagina"] == 1) == "/api/pncp/v1/orgaos/c/compras/2025/none/itens?pagina=1&tamanhoPagina=20"


def test_a_state_that_returns_is_a_new_version(spark):
    states = [(1, "open", 5.0), (1, "open", 5.0), (2, "open", 5.0), (2, "held", None), (3, "held", None), (4, "open", 5.0)]
    hits = spark.createDataFrame([("a", run, n, n, 0, name, value) for n, (run, name, value) in enumerate(states)]
                                 + [("b", 1, 9, 9, 0, None, None), (None, 1, 9, 9, 1, "open", 1.0)], HITS)
    assert sorted(map(tuple, history.notice_versions(hits).collect())) == [
        ("a", 1, "open", 5.0, 1, 2, 3, False), ("a", 2, "held", None, 2, 3, 2, False), ("a", 3, "open", 5.0, 4, 4, 1, True),
        ("b", 1, None, None, 1, 1, 1, True)]


def test_edited_notices_are_reopened(spark):
    store = spark.createDataFrame([
        (1, "same", "open", "5.001", "True", "True"), (2, "edited", "open", "5", "True", "True"), (3, "odd", "open", "nan", "True", "True"),
        (4, "unseen", "open", "7", " true ", "no"), (5, None, "open", "1", "True", "True"),
    ], "line_no long, numero_controle_pncp string, situacao_nome string, valor_global string, detalhes_baixados string, documentos_baixados string")
    hits = spark.createDataFrame([
        ("same", 1, 1, 1, 0, "open", 5.0), ("edited", 1, 1, 1, 1, "open", 5.0), ("edited", 2, 1, 2, 0, "held", 5.0),
        ("odd", 1, 1, 1, 2, "open", None), ("new", 1, 1, 1, 3, "open", 3.0), (None, 1, 1, 1, 4, "held", 3.0)], HITS)
    rows = {r["numero_controle_pncp"]: tuple(r)[1:] for r in history.refresh_edited_notices(store, hits).collect()}
    assert rows == {
        "same": ("kept", "open", 5.001, True, True), "edited": ("updated", "held", 5.0, False, False), "odd": ("kept", "open", None, True, True),
        "unseen": ("kept", "open", 7.0, True, False), None: ("kept", "open", 1.0, True, True), "new": ("inserted", "open", 3.0, False, False)}


def test_documents_hold_distinct_sorted_children(spark):
    store = spark.createDataFrame([(1, "a", "c", "old", "s"), (2, "a", "c", "new", "s"), (3, None, "c", "t", "s")],
                                  "line_no long, numero_controle_pncp string, orgao_cnpj string, title string, situacao_nome string")
    children = {}
    for name, fields in exports.DOCUMENT_FIELDS.items():
        schema = ", ".join(f"{c} string" for c in ("numero_controle_pncp", *fields))
        rows = [(key, *[value] * len(fields)) for key, value in (("a", "2"), ("a", "10"), ("a", None), ("a", "2"), (None, "1"), ("gone", "1"))]
        children[name] = spark.createDataFrame(rows if name != "files" else [], schema)
    rows = {r["numero_controle_pncp"]: r for r in exports.notice_documents(store, children).collect()}
    assert set(rows) == {"a", None} and rows["a"]["title"] == "new"
    assert [i["numeroItem"] for i in rows["a"]["items"]] == [None, "10", "2"]
    assert rows["a"]["files"] == [] and rows[None]["items"] == []


def test_terms_ignore_case_and_accents(spark):
    store = spark.createDataFrame([(1, "a", "AQUISIÇÃO de Straße", None)], "line_no long, numero_controle_pncp string, title string, description string")
    files = spark.createDataFrame([("a", "aquisição_2.pdf"), ("b", "x"), (None, "y")], "numero_controle_pncp string, titulo string")
    assert sorted(map(tuple, exports.notice_term_index(store, files).collect())) == [
        ("2", "a", False, False, True), ("aquisicao", "a", True, False, True), ("de", "a", True, False, False), ("pdf", "a", False, False, True),
        ("strasse", "a", True, False, False), ("x", "b", False, False, True)]


def test_slices_count_once_however_often_they_were_planned(spark):
    events = [(1, 0, "planned", 5), (2, 0, "saved", None), (3, 0, "planned", 7), (3, 0, "planned", 7), (4, 1, "planned", None),
              (5, 1, "failed", None), (6, 2, "saved", None)]
    log = spark.createDataFrame([(e, 1, "items", s, event, p) for e, s, event, p in events],
                                "event_id long, run_id long, stage string, slice_no long, event string, parents long")
    assert [tuple(r) for r in exports.slice_progress_report(log).collect()] == [(1, "items", 2, 1, 7, 7, 3.5)]
