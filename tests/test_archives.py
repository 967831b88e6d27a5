"""Archive listing and write-back over archives built in memory here."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from tenderlake.operators import archives as A

SCHEMA = ("download_id bigint, run_id bigint, numero_controle_pncp string, url string, titulo string, "
          "fetched_at timestamp, content binary")


def zip_bytes(names):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name in names:
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, b"made-up content for the test")
    return buf.getvalue()


def downloads(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, 1, "k1", "u1", "edital.zip", t, zip_bytes(["docs/", "docs/termo, final.pdf", "planilha ção.xlsx"])),
        (2, 1, "k2", "u2", "vazio.ZIP", t, zip_bytes([])),
        (3, 1, "k3", "u3", "ruim.zip", t, b"not a zip at all"),
        (4, 1, "k4", "u4", "falhou.zip", t, None),
        (5, 1, "k5", "u5", "anexo.rar", t, b"Rar!\x1a\x07\x00" + b"junk"),
        (1, 1, "k1", "u1", "edital.zip", t, zip_bytes(["docs/", "docs/termo, final.pdf", "planilha ção.xlsx"])),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_listing_status_per_archive(spark):
    listing = A.archive_member_listing(downloads(spark))
    got = {r.download_id: (r.archive_kind, r.status, r.members) for r in listing.collect()}
    assert got[1] == ("zip", "ok", ["docs/", "docs/termo, final.pdf", "planilha ção.xlsx"])
    assert got[2] == ("zip", "empty", [])
    assert got[3] == ("zip", "corrupt", None)
    assert got[4] == ("zip", "failed", None)
    assert got[5][1] in ("unsupported", "corrupt")
    assert len(got) == 5


def test_member_rows_keep_archive_order_and_mark_folders(spark):
    rows = A.zip_member_rows(A.archive_member_listing(downloads(spark))).orderBy("pos").collect()
    assert [(r.pos, r.member, r.is_folder) for r in rows] == [
        (0, "docs/", True), (1, "docs/termo, final.pdf", False), (2, "planilha ção.xlsx", False)]


def test_write_back_enriches_titles_and_sets_flags(spark):
    files = spark.createDataFrame(
        [("k1", "u1", "edital.zip", False), ("k2", "u2", "vazio.ZIP", False), ("k4", "u4", "falhou.zip", False),
         ("k9", "u9", "outro.zip", False), ("k5", "u5", "anexo.rar", False)],
        "numero_controle_pncp string, url string, titulo string, verificacao_arquivos boolean")
    listing = A.archive_member_listing(downloads(spark))
    out = {r.url: (r.titulo, r.verificacao_arquivos)
           for r in A.apply_inspection(files, listing, kinds=A.KINDS).collect()}
    assert out["u1"] == ("edital.zip, docs/,docs/termo, final.pdf,planilha ção.xlsx", True)
    assert out["u2"] == ("vazio.ZIP", True)
    assert out["u4"] == ("falhou.zip", True)
    assert out["u9"] == ("outro.zip", False)
    if {r.download_id: r.status for r in listing.collect()}[5] == "unsupported":
        assert out["u5"] == ("anexo.rar", False)


def test_enrich_title_without_members_is_unchanged(spark):
    df = spark.createDataFrame([("t.zip", ["a", "b,c"]), ("u.zip", [])], "t string, m array<string>")
    got = [r.x for r in df.select(A.enrich_title(F.col("t"), F.col("m")).alias("x")).collect()]
    assert got == ["t.zip, a,b,c", "u.zip"]
