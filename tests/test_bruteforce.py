"""Queries without reference SQL, checked against brute-force versions
computed here in plain Python over the same tables."""

import io
import json
import os
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tenderlake.plans import jobs
from tenderlake.streaming import ingest


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def once(rows, key):
    seen = {}
    for r in rows:
        seen.setdefault(r[key], r)
    return list(seen.values())


def search_hits(folder):
    """(request_id, pos, hit) of every object hit of a valid search page."""
    out = []
    for r in once(table(folder, "search_responses"), "request_id"):
        if r["http_status"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("items"), list):
            for pos, hit in enumerate(body["items"]):
                if isinstance(hit, dict):
                    out.append((r, pos, hit))
    return out


def canonical(value):
    """JSON text with sorted keys and no white space; integral numbers as
    digits, other numbers by value."""
    def norm(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        return v
    return json.dumps(norm(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return canonical(v)


@pytest.fixture(scope="module")
def folder(sf001):
    return sf001


def test_approximate_distinct_notices_within_five_percent(spark, folder):
    exact, hits = defaultdict(set), defaultdict(int)
    for r, _, hit in search_hits(folder):
        group = (r["run_id"], r["tipo_documento"])
        hits[group] += 1
        key = hit.get("numero_controle_pncp")
        if key is not None:
            exact[group].add(str(key))
    got = {(r.run_id, r.tipo_documento): r for r in jobs.approx_distinct_notices_by_run(spark, folder).collect()}
    assert set(got) == set(hits)
    for group, n in hits.items():
        assert got[group].hits == n
        assert abs(got[group].approx_notices - len(exact[group])) <= 0.05 * max(1, len(exact[group]))


def test_nested_fields_are_canonical_json(spark, folder):
    want = {}
    for r, pos, hit in search_hits(folder):
        a, b = hit.get("orgao_subrogado"), hit.get("fontes_orcamentarias")
        if a is not None or b is not None:
            want[(r["request_id"], pos)] = (as_text(a) if a is not None else None,
                                            as_text(b) if b is not None else None)
    got = {(r.request_id, r.pos): (r.orgao_subrogado, r.fontes_orcamentarias)
           for r in jobs.nested_fields_as_json(spark, folder).collect()}
    assert got == want


def test_hit_fields_long_has_every_field_of_every_hit(spark, folder):
    want = {(r["request_id"], pos, k): as_text(v) for r, pos, hit in search_hits(folder) for k, v in hit.items()}
    got = {(r.request_id, r.pos, r.field): r.value for r in jobs.search_hit_fields_long(spark, folder).collect()}
    assert got.keys() == want.keys()
    differing = [k for k in want if got[k] != want[k]]
    assert not differing, [(k, got[k], want[k]) for k in differing[:3]]


def listing_by_python(folder):
    out = {}
    for r in once(table(folder, "archive_downloads"), "download_id"):
        title = r["titulo"].lower()
        kind = "zip" if title.endswith(".zip") else "rar" if title.endswith(".rar") else (
            "7zip" if title.endswith(".7zip") else None)
        if r["content"] is None:
            out[r["download_id"]] = (kind, "failed", None)
        elif kind == "zip":
            try:
                names = zipfile.ZipFile(io.BytesIO(r["content"])).namelist()
                out[r["download_id"]] = (kind, "ok" if names else "empty", names)
            except Exception:
                out[r["download_id"]] = (kind, "corrupt", None)
        else:
            out[r["download_id"]] = (kind, None, None)
    return out


def test_archive_listing_matches_zipfile(spark, folder):
    want = listing_by_python(folder)
    got = {r.download_id: (r.archive_kind, r.status, r.members)
           for r in jobs.archive_member_listing(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (kind, status, members) in want.items():
        if status is None:
            assert got[k][0] == kind and got[k][1] in ("unsupported", "corrupt") and got[k][2] is None
        else:
            assert got[k] == (kind, status, members)


def test_member_rows_and_counts_match_zipfile(spark, folder):
    want = listing_by_python(folder)
    rows = jobs.zip_member_rows(spark, folder).collect()
    expected = {(k, i, m) for k, (kind, status, ms) in want.items() if kind == "zip" and status == "ok"
                for i, m in enumerate(ms)}
    assert {(r.download_id, r.pos, r.member) for r in rows} == expected
    assert all(r.is_folder == r.member.endswith("/") for r in rows)
    per_ext = defaultdict(int)
    for _, _, m in expected:
        if not m.endswith("/"):
            last = m.rsplit("/", 1)[-1]
            per_ext[last.rsplit(".", 1)[-1].lower() if "." in last else ""] += 1
    got = {r.extension: r.members for r in jobs.member_extension_counts(spark, folder).collect()}
    assert got == dict(per_ext)


def test_archive_outcomes_count_every_download_once(spark, folder):
    got = jobs.archive_outcomes(spark, folder).collect()
    downloads = once(table(folder, "archive_downloads"), "download_id")
    assert sum(r.downloads for r in got) == len(downloads)
    assert sum(r.bytes for r in got) == sum(len(d["content"]) for d in downloads if d["content"] is not None)


def test_enriched_titles_follow_latest_zip_listing(spark, folder):
    listing = listing_by_python(folder)
    latest = {}
    for d in once(table(folder, "archive_downloads"), "download_id"):
        if listing[d["download_id"]][0] != "zip":
            continue
        key = (d["numero_controle_pncp"], d["url"])
        if key not in latest or (d["fetched_at"], d["download_id"]) > latest[key][0]:
            latest[key] = ((d["fetched_at"], d["download_id"]), listing[d["download_id"]])
    got = {r.line_no: (r.titulo, r.verificacao_arquivos) for r in jobs.enrich_file_titles(spark, folder).collect()}
    store = table(folder, "file_store")
    assert len(got) == len(store)
    for f in store:
        flag = (f["verificacao_arquivos"] or "").strip().lower() == "true"
        title = f["titulo"]
        found = latest.get((f["numero_controle_pncp"], f["url"]))
        if found:
            _, status, members = found[1]
            if status == "ok":
                title = f"{title}, " + ",".join(members)
            flag = flag or status in ("ok", "empty", "corrupt", "failed")
        assert got[f["line_no"]] == (title, flag)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_result_file_and_archive_streams_equal_batch_jobs(spark, folder):
    results = ingest.stream_result_ingest(spark, folder)
    assert rows(results) == rows(jobs.unnest_result_responses(spark, folder))
    files = ingest.stream_file_ingest(spark, folder)
    assert rows(files) == rows(jobs.files_table_frame(spark, folder))
    archives = ingest.stream_archive_listing(spark, folder)
    assert rows(archives) == rows(jobs.archive_member_listing(spark, folder))
