"""A whole live run against an in-process fake API: search grid, fetching,
merging, child requests, archive download and listing. The notices, items,
results and files below are made up for the test."""

import io
import json
import sys
import tempfile
import zipfile

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tenderlake.plans import harvest as H
from tenderlake.sources import fetch as FX

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE = "http://fake"
PREFIX = f"{BASE}/api/pncp/v1/orgaos/11222333000144/compras/2025"
QUERY = "?pagina=1&tamanhoPagina=20"


def zip_bytes(names):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for n in names:
            zf.writestr(n, b"made-up content")
    return buf.getvalue()


def notice(seq):
    return {"numero_controle_pncp": f"11222333000144-1-{seq:06d}/2025", "orgao_cnpj": "11222333000144",
            "ano": 2025, "numero_sequencial": seq, "title": f"Aquisição {seq}", "situacao_nome": "Divulgada",
            "valor_global": 10.5 * seq, "esfera_nome": "Municipal", "orgao_subrogado": {"b": 1, "a": [2, None]}}


def world():
    """url → (status, body) of the fake API."""
    w = {
        f"{BASE}/api/search/?pagina=1&tam_pagina=2&ordenacao=data&q=&tipos_documento=edital&status=todos":
            (200, json.dumps({"items": [notice(1), notice(2)], "total": 3})),
        f"{BASE}/api/search/?pagina=2&tam_pagina=2&ordenacao=data&q=&tipos_documento=edital&status=todos":
            (200, json.dumps({"items": [notice(3), notice(1)], "total": 3})),
        f"{PREFIX}/1/itens{QUERY}": (200, json.dumps([
            {"numeroItem": 1, "descricao": "Caneta", "temResultado": True},
            {"numeroItem": 2, "descricao": "Lápis", "temResultado": False}])),
        f"{PREFIX}/1/itens/1/resultados{QUERY}": (200, json.dumps(
            {"items": [{"niFornecedor": "99888777000166", "valorTotalHomologado": 7.5}], "totalRegistros": 1})),
        f"{PREFIX}/1/itens/2/resultados{QUERY}": (200, "[]"),
        f"{PREFIX}/1/arquivos{QUERY}": (200, json.dumps([
            {"sequencialDocumento": 1, "titulo": "Edital.zip", "url": f"{PREFIX}/1/arquivos/1"}])),
        f"{PREFIX}/1/arquivos/1": (200, zip_bytes(["edital.pdf", "anexo/planilha.xlsx"])),
        f"{PREFIX}/2/itens{QUERY}": (503, "busy"),
        f"{PREFIX}/2/arquivos{QUERY}": (200, "<html>erro</html>"),
        f"{PREFIX}/3/itens{QUERY}": (200, "[]"),
        f"{PREFIX}/3/arquivos{QUERY}": (200, "[]"),
    }
    return {k: (s, b.encode() if isinstance(b, str) else b) for k, (s, b) in w.items()}


class FakeApi:
    def __init__(self):
        self.pages = world()

    def __call__(self, request, timeout):
        if request["url"] not in self.pages:
            return 404, b'{"message": "not found"}'
        return self.pages[request["url"]]


def empty_state(spark):
    notices = spark.createDataFrame([], "line_no bigint, numero_controle_pncp string")
    items = spark.createDataFrame([], "line_no bigint, numero_controle_pncp string")
    files = spark.createDataFrame([], "line_no bigint, numero_controle_pncp string")
    return H.load_state(notices, items, files)


def test_live_run_from_empty_state(spark):
    grid = FX.search_grid(spark, orders=("data",), doc_types=("edital",), first_page=1, last_page=3, page_size=2,
                          base_url=BASE)
    source = H.LiveSource(run_id=202507, transport=FakeApi(), download_transport=FakeApi(), base_url=BASE,
                          max_connections=4, search_grid=grid, policy=FX.RetryPolicy(retries=0))
    state, saved = H.harvest(empty_state(spark), source, 202507, tempfile.mkdtemp(prefix="live-") + "/run")

    notices = {r.numero_controle_pncp: r for r in state.notices.collect()}
    assert sorted(notices) == [f"11222333000144-1-{s:06d}/2025" for s in (1, 2, 3)]
    n1, n2, n3 = (notices[f"11222333000144-1-{s:06d}/2025"] for s in (1, 2, 3))
    assert (n1.detalhes_baixados, n1.documentos_baixados) == (True, True)
    assert (n2.detalhes_baixados, n2.documentos_baixados) == (False, False)
    assert (n3.detalhes_baixados, n3.documentos_baixados) == (True, True)
    assert n1.ano == "2025" and n1.numero_sequencial == "1"
    assert n1.esfera_nome == "Municipal" and n1.orgao_subrogado == '{"a":[2,null],"b":1}'

    items = {r.numeroItem: r for r in state.items.collect()}
    assert set(items) == {"1", "2"}
    assert items["1"].resultados_verificados and items["2"].resultados_verificados

    results = state.results.collect()
    assert [(r.numero_item, r.niFornecedor, r.valorTotalHomologado) for r in results] == [("1", "99888777000166", "7.5")]

    files = state.files.collect()
    assert len(files) == 1
    assert files[0].titulo == "Edital.zip, edital.pdf,anexo/planilha.xlsx" and files[0].verificacao_arquivos

    back = H.state_from_saved(spark, saved)
    assert back.notices.where(F.col("detalhes_baixados")).count() == 2
    assert back.results.count() == 1


def test_second_live_run_requests_only_pending_parents(spark):
    grid = FX.search_grid(spark, orders=("data",), doc_types=("edital",), first_page=1, last_page=3, page_size=2,
                          base_url=BASE)

    def source(run_id):
        return H.LiveSource(run_id=run_id, transport=FakeApi(), download_transport=FakeApi(), base_url=BASE,
                            max_connections=4, search_grid=grid)

    first, _ = H.harvest(empty_state(spark), source(202507), 202507, tempfile.mkdtemp(prefix="live-") + "/run")
    failed = "11222333000144-1-000002/2025"
    assert [r.numero_controle_pncp for r in H.pending_parents(first, "items").collect()] == [failed]
    assert [r.numero_controle_pncp for r in H.pending_parents(first, "files").collect()] == [failed]
    assert H.pending_parents(first, "results").count() == 0
    second, _ = H.harvest(first, source(202508), 202508, tempfile.mkdtemp(prefix="live-") + "/run")
    for name, df in first.tables().items():
        assert sorted(map(tuple, df.drop(H.ORD).collect()), key=repr) == sorted(
            map(tuple, getattr(second, name).drop(H.ORD).collect()), key=repr), name


class PagedApi(FakeApi):
    """The same made-up API with pages of two records."""

    def __init__(self):
        super().__init__()
        small = "?pagina={}&tamanhoPagina=2"
        self.pages.update({
            f"{PREFIX}/1/itens{small.format(1)}": (200, json.dumps([
                {"numeroItem": 1, "descricao": "Caneta"}, {"numeroItem": 2, "descricao": "Lápis"}]).encode()),
            f"{PREFIX}/1/itens{small.format(2)}": (200, json.dumps([{"numeroItem": 3, "descricao": "Borracha"}]).encode()),
            f"{PREFIX}/3/itens{small.format(1)}": (200, b"[]"),
        })


def test_more_pages_only_for_parents_with_a_full_page(spark):
    grid = FX.search_grid(spark, orders=("data",), doc_types=("edital",), first_page=1, last_page=3, page_size=2,
                          base_url=BASE)
    source = H.LiveSource(run_id=202507, transport=PagedApi(), download_transport=PagedApi(), base_url=BASE,
                          max_connections=4, search_grid=grid, page_size=2)
    state = H.merge_search(empty_state(spark), source.search())
    state, _ = H.run_stage(state, "items", source)
    items = sorted((r.numero_controle_pncp[-11:], r.numeroItem, r.descricao) for r in state.items.collect())
    assert items == [("000001/2025", "1", "Caneta"), ("000001/2025", "2", "Lápis"), ("000001/2025", "3", "Borracha")]


def test_a_notice_stays_pending_until_its_last_page_came(spark):
    api = PagedApi()
    broken = api.pages.pop(f"{PREFIX}/1/itens?pagina=2&tamanhoPagina=2")
    grid = FX.search_grid(spark, orders=("data",), doc_types=("edital",), first_page=1, last_page=3, page_size=2, base_url=BASE)
    source = H.LiveSource(run_id=202507, transport=api, base_url=BASE, max_connections=4, search_grid=grid, page_size=2)
    state, _ = H.run_stage(H.merge_search(empty_state(spark), source.search()), "items", source)
    assert state.items.count() == 2
    assert "11222333000144-1-000001/2025" in [r[0] for r in H.pending_parents(state, "items").collect()]
    api.pages[f"{PREFIX}/1/itens?pagina=2&tamanhoPagina=2"] = broken
    state, _ = H.run_stage(state, "items", source)
    assert state.items.count() == 3
    assert "11222333000144-1-000001/2025" not in [r[0] for r in H.pending_parents(state, "items").collect()]


def test_live_sliced_run_resumes_after_stops(spark):
    from tenderlake.streaming import resume as RS

    grid = FX.search_grid(spark, orders=("data",), doc_types=("edital",), first_page=1, last_page=3, page_size=2,
                          base_url=BASE)
    source = H.LiveSource(run_id=202507, transport=FakeApi(), download_transport=FakeApi(), base_url=BASE,
                          max_connections=4, search_grid=grid)
    start = H.merge_search(empty_state(spark), source.search())
    whole = RS.sliced_expansion(spark, start, source, RS.ResumableRun.create(spark), slice_rows=1)
    run, stops = RS.ResumableRun.create(spark), 0
    while True:
        try:
            resumed = RS.sliced_expansion(spark, start, source, run, slice_rows=1, stop_after_slices=1)
            break
        except RS.StopAfterSlices:
            stops += 1
            assert stops < 50
    assert stops >= 3
    for name, df in whole.tables().items():
        assert sorted(map(tuple, df.drop(H.ORD).collect()), key=repr) == sorted(
            map(tuple, getattr(resumed, name).drop(H.ORD).collect()), key=repr), name


def test_results_appended_across_runs_once_per_batch(spark):
    grid = FX.search_grid(spark, orders=("data",), doc_types=("edital",), first_page=1, last_page=3, page_size=2,
                          base_url=BASE)

    def source(run_id):
        return H.LiveSource(run_id=run_id, transport=FakeApi(), download_transport=FakeApi(), base_url=BASE,
                            max_connections=4, search_grid=grid)

    shared = tempfile.mkdtemp(prefix="results-") + "/results"
    first, saved = H.harvest(empty_state(spark), source(202507), 202507, tempfile.mkdtemp(prefix="r1-") + "/run",
                             results_base=shared)
    loaded = H.state_from_saved(spark, saved)
    assert loaded.results.count() == 1
    second, _ = H.harvest(loaded, source(202508), 202508, tempfile.mkdtemp(prefix="r2-") + "/run",
                          results_base=shared)
    # The second run fetched no new results, so its batch is empty and the
    # shared table still holds the one result once.
    assert H.state_from_saved(spark, saved).results.count() == 1
    H.save_state(second, tempfile.mkdtemp(prefix="r3-") + "/run", 202508, results_base=shared)
    assert H.state_from_saved(spark, saved).results.count() == 1
