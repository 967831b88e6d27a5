"""Edge semantics of the operators, on small tables built here, including
odd rows: null and empty keys, flags saved as text, drifting payloads."""

import json


from tenderlake.functions import json as J
from tenderlake.functions.flags import ensure_flags, normalize_flags, parse_flag
from tenderlake.functions.keys import child_url, complete, missing_fields
from tenderlake.functions.text import archive_kind, title_extension
from tenderlake.operators import merge as M
from tenderlake.operators import records as R
from tenderlake.operators import responses as Q
from tenderlake.operators import stores as S

LOG_SCHEMA = ("request_id bigint, run_id bigint, request_seq bigint, url string, http_status int, attempts int, "
              "body string, numero_controle_pncp string, orgao_cnpj string, ano string, numero_sequencial string")


def log(spark, rows):
    """Response-log rows ``(request_id, http_status, body, key)``."""
    return spark.createDataFrame(
        [(rid, 1, rid, f"u{rid}", status, 1, body, key, "1", "2024", "7") for rid, status, body, key in rows],
        LOG_SCHEMA)


def test_flags_saved_as_text_are_parsed(spark):
    values = ["True", "true ", " TRUE", "False", "false", "nan", None, "", "1", "0"]
    df = spark.createDataFrame([(v,) for v in values], "f string")
    got = [r.b for r in df.select(parse_flag("f").alias("b")).collect()]
    assert got == [True, True, True, False, False, False, False, False, False, False]


def test_missing_flags_are_added_false_and_existing_kept(spark):
    df = spark.createDataFrame([("x", True)], "k string, a boolean")
    out = ensure_flags(df, ["a", "b"]).first()
    assert out.a is True and out.b is False


def test_key_completeness_is_null_or_empty_only(spark):
    df = spark.createDataFrame([("k", "0", " ", "7"), (None, "1", "2", "3"), ("k", "", "2", "3")],
                               "numero_controle_pncp string, orgao_cnpj string, ano string, numero_sequencial string")
    names = ["numero_controle_pncp", "orgao_cnpj", "ano", "numero_sequencial"]
    rows = df.select(complete(names).alias("ok"), missing_fields(names).alias("m")).collect()
    assert [(r.ok, r.m) for r in rows] == [(True, []), (False, ["numero_controle_pncp"]), (False, ["orgao_cnpj"])]


def test_child_urls_propagate_null_parts(spark):
    df = spark.createDataFrame([("1", "2024", "7", "3"), ("1", None, "7", "3")],
                               "orgao_cnpj string, ano string, numero_sequencial string, numeroItem string")
    rows = df.select(child_url("results", "http://h").alias("u")).collect()
    assert rows[0].u == "http://h/api/pncp/v1/orgaos/1/compras/2024/7/itens/3/resultados?pagina=1&tamanhoPagina=20"
    assert rows[1].u is None


def test_response_status_for_every_shape(spark):
    df = log(spark, [
        (1, 200, '[{"a": 1}]', "k"), (2, 200, "[]", "k"), (3, 200, '{"items": [{"a": 1}, 2]}', "k"),
        (4, 200, '{"message": "none"}', "k"), (5, 200, "<html>", "k"), (6, 500, "[]", "k"),
        (7, None, None, "k"), (8, 200, '"text"', "k"), (9, 200, '{"items": [1], "items": []}', "k"),
    ])
    got = {r.request_id: (r.status, r.n_records, r.done) for r in Q.with_status(df, "items").collect()}
    assert got == {
        1: ("ok", 1, True), 2: ("empty", 0, True), 3: ("ok", 2, True), 4: ("unexpected_shape", None, False),
        5: ("malformed", None, False), 6: ("failed", None, False), 7: ("failed", None, False),
        8: ("unexpected_shape", None, False), 9: ("empty", 0, True),
    }
    search = Q.with_status(log(spark, [(1, 200, '[{"a": 1}]', None), (2, 200, '{"items": []}', None)]), "search")
    assert {r.request_id: r.status for r in search.collect()} == {1: "unexpected_shape", 2: "empty"}


def test_children_are_stamped_and_non_objects_dropped(spark):
    body = json.dumps([{"numeroItem": 1, "orgao_cnpj": "99.999", "ano": 1999}, 5, None, {"numeroItem": 2}])
    recs = R.stamped_records(log(spark, [(1, 200, body, "k")]), "items").collect()
    assert [r.pos for r in recs] == [0, 3]
    assert {r.orgao_cnpj for r in recs} == {"1"} and {r.ano for r in recs} == {"2024"}


def test_payload_compared_as_text_and_repeats_collapse(spark):
    a = json.dumps([{"numeroItem": 1, "valor": 1.5, "x": "1"}])
    b = json.dumps([{"numeroItem": "1", "valor": 1.50, "x": 1}])
    items = R.unnest_item_responses(log(spark, [(1, 200, a, "k"), (2, 200, b, "k"), (1, 200, a, "k")]))
    assert items.count() == 1


def test_equal_results_of_two_items_stay_two_rows(spark):
    schema = ("request_id bigint, run_id bigint, request_seq bigint, url string, http_status int, attempts int, "
              "body string, numero_controle_pncp string, numero_item string")
    body = json.dumps([{"niFornecedor": "1", "valorTotalHomologado": 10}])
    df = spark.createDataFrame([(1, 1, 1, "u1", 200, 1, body, "k", "1"), (2, 1, 2, "u2", 200, 1, body, "k", "2")],
                               schema)
    assert R.unnest_result_responses(df).count() == 2


def test_nested_values_become_canonical_json_and_nulls_stay_null(spark):
    body = json.dumps({"items": [
        {"numero_controle_pncp": "a", "orgao_subrogado": {"b": 1, "a": [1, 2]}, "fontes_orcamentarias": None},
        {"numero_controle_pncp": "b", "orgao_subrogado": None, "fontes_orcamentarias": [{"z": 1.50}]},
    ]})
    rows = {r.numero_controle_pncp: r for r in R.nested_fields_as_json(log(spark, [(1, 200, body, None)])).collect()}
    assert rows["a"].orgao_subrogado == '{"a":[1,2],"b":1}' and rows["a"].fontes_orcamentarias is None
    assert rows["b"].orgao_subrogado is None and rows["b"].fontes_orcamentarias == '[{"z":1.5}]'


def test_widen_records_unions_keys_and_renames_case_clashes(spark):
    df = spark.createDataFrame([('{"a": 1, "B": "x"}',), ('{"b": 2, "c": null}',)], "body string")
    recs = df.select(J.parse("body").alias("rec"))
    wide = R.widen_records(recs)
    assert wide.columns == ["B", "a", "b_2", "c"]
    assert sorted(map(tuple, wide.collect()), key=repr) == sorted([("x", "1", None, None), (None, None, "2", None)],
                                                                   key=repr)


def test_keep_last_per_key_and_null_keys_collapse(spark):
    df = spark.createDataFrame([(1, "a", "old"), (2, "a", "new"), (3, None, "x"), (4, None, "y")],
                               "line_no bigint, numero_controle_pncp string, v string")
    got = {r.numero_controle_pncp: r.v for r in S.keep_last(df, "numero_controle_pncp").collect()}
    assert got == {"a": "new", None: "y"}


def test_merge_keeps_stored_rows_and_is_idempotent(spark):
    stored = spark.createDataFrame([("a", "stored", True, False), (None, "nokey", False, False)],
                                   "numero_controle_pncp string, v string, detalhes_baixados boolean, "
                                   "documentos_baixados boolean")
    fresh = spark.createDataFrame([("a", "edited"), ("b", "new"), (None, "other")], "numero_controle_pncp string, v string")
    once = M.merge_keep_first(stored, fresh)
    got = {r.numero_controle_pncp: (r.v, r.detalhes_baixados, r.source) for r in once.collect()}
    assert got == {"a": ("stored", True, "stored"), None: ("nokey", False, "stored"), "b": ("new", False, "new")}
    again = M.merge_keep_first(once.drop("source"), fresh)
    assert again.count() == once.count()
    assert M.merge_keep_first(stored, fresh.limit(0)).count() == stored.count()


def test_archive_suffixes_follow_the_title(spark):
    titles = ["a.zip", "B.ZIP", "c.rar", "d.7zip", "e.7z", "f.zip.pdf", "g", None, "h.Zip"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r.k for r in df.select(archive_kind("t").alias("k")).collect()]
    assert got == ["zip", "zip", "rar", "7zip", None, None, None, None, "zip"]
    ext = [r.e for r in df.select(title_extension("t").alias("e")).collect()]
    assert ext == ["zip", "zip", "rar", "7zip", "7z", "pdf", "", None, "zip"]


def test_items_table_prefers_saved_rows_and_their_flag(spark):
    store = spark.createDataFrame(
        [(5, "k", "1", "2024", "7", "1", "caneta", "M", "UN", "True")],
        "line_no bigint, numero_controle_pncp string, orgao_cnpj string, ano string, numero_sequencial string, "
        "numeroItem string, descricao string, materialOuServico string, unidadeMedida string, "
        "resultados_verificados string")
    body = json.dumps([{"numeroItem": 1, "descricao": "caneta", "materialOuServico": "M", "unidadeMedida": "UN"},
                       {"numeroItem": 2, "descricao": "lápis", "materialOuServico": "M", "unidadeMedida": "UN"}])
    fresh = M.fetched_items(log(spark, [(1, 200, body, "k")]))
    got = {r.numeroItem: (r.source, r.resultados_verificados) for r in M.items_table(store, fresh).collect()}
    assert got == {"1": ("saved", True), "2": ("fetched", False)}


def test_new_payload_keys_get_columns_named_apart():
    from tenderlake.plans.harvest import columns_for

    got = columns_for(["titulo", "url"], ["titulo", "Titulo", "a.b", "novo", "TITULO"])
    assert got == [("titulo", "titulo"), ("Titulo", "Titulo_2"), ("a.b", "a_b"), ("novo", "novo"),
                   ("TITULO", "TITULO_3")]


def test_normalize_flags_reads_text_and_adds_missing(spark):
    df = spark.createDataFrame([("a", "True"), ("b", "nan")], "k string, detalhes_baixados string")
    out = normalize_flags(df, ["detalhes_baixados", "documentos_baixados"])
    assert {r.k: (r.detalhes_baixados, r.documentos_baixados) for r in out.collect()} == {
        "a": (True, False), "b": (False, False)}


def test_distinct_records_ignores_listed_columns_and_nulls_are_equal(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", None, 2), ("k", "x", 3)], "a string, b string, ord int")
    assert M.distinct_records(df, ignore=("ord",)).count() == 2


def test_union_distinct_aligns_by_name_and_keeps_stored_row(spark):
    stored = spark.createDataFrame([("k", "1", "old", 0)], "key string, item string, extra string, ord int")
    fresh = spark.createDataFrame([("1", "k", 1), ("2", "k", 2)], "item string, key string, ord int")
    got = {r.item: r.extra for r in M.union_distinct(stored, fresh, ["key", "item"], "ord").collect()}
    assert got == {"1": "old", "2": None}


def test_fields_are_counted_once_per_record_of_a_request(spark):
    # Made-up answers: copies, a request id with two bodies or none, empty and odd records.
    first = '[{"a": 1, "b": null, "c": {"d": []}}, 7, {}, {"a": "x", "b": [2], "a b": 1.5}]'
    items = [(1, 200, first, "k"), (1, 200, first, "k"), (2, 200, '{"items": [{"a": true}]}', None), (3, 500, first, "k"),
             (4, 200, '[{"a": 1, "b": 2}]', "k"), (4, 200, '[{"a": 1, "b": "y", "e": null}]', "k"), (4, 200, None, "k"),
             (None, 200, '[{"a": null}]', "k"), (None, 200, '[{"a": null}]', "k"), (5, 200, "[", "k"), (6, 200, "[]", "k")]
    logs = {"search": log(spark, [(1, 200, '{"items": [{"a": 1e2}]}', None), (2, 200, '[{"a": 1}]', None)]), "items": log(spark, items)}
    found = R.payload_field_inventory(logs)
    assert {(r.stage, r.field): (r.records, r.non_null, r.json_types) for r in found.collect()} == {
        ("search", "a"): (1, 1, ["number"]), ("items", "a"): (5, 4, ["boolean", "number", "string"]),
        ("items", "b"): (4, 3, ["array", "number", "string"]), ("items", "c"): (1, 1, ["object"]),
        ("items", "a b"): (1, 1, ["number"]), ("items", "e"): (1, 0, []),
    }
    # Copies are removed from whole records, not from a row for each of their fields.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    merges = [line for line in plan.splitlines() if "Aggregate" in line and "request_id#" in line]
    assert merges and not any(" field#" in line for line in merges)
