"""Tab-separated import and export: awkward text survives, batches replace
themselves on replay and are read back by column name."""

import tempfile

from tenderlake.sources import tsv

AWKWARD = [
    ("a", "tab\there", "1"),
    ("b", 'quote " and ""double""', "NA"),
    ("c", "line\nbreak\r\nand more", "001"),
    ("d", "back\\slash\\", " p "),
    ("e", "", None),
    ("f", None, "nan"),
]


def test_round_trip_keeps_text_as_text(spark):
    df = spark.createDataFrame(AWKWARD, "k string, text string, v string")
    path = tempfile.mkdtemp(prefix="tsv-") + "/t"
    tsv.tsv_snapshot(df, path)
    back = {r.k: (r.text, r.v) for r in tsv.tsv_scan(spark, path).collect()}
    for k, text, v in AWKWARD:
        got_text, got_v = back[k]
        assert got_text == text or (text == "" and got_text is None)
        assert got_v == v


def test_booleans_are_written_as_true_false(spark):
    df = spark.createDataFrame([("a", True), ("b", False)], "k string, f boolean")
    path = tempfile.mkdtemp(prefix="tsv-") + "/t"
    tsv.tsv_snapshot(df, path)
    assert {r.k: r.f for r in tsv.tsv_scan(spark, path).collect()} == {"a": "True", "b": "False"}


def test_missing_file_is_an_empty_table(spark):
    df = tsv.tsv_scan(spark, tempfile.mkdtemp(prefix="tsv-") + "/absent", columns=["a", "b"], line_no="line_no")
    assert df.columns == ["a", "b", "line_no"] and df.count() == 0


def test_batches_align_by_name_and_replay_once(spark):
    base = tempfile.mkdtemp(prefix="tsv-") + "/results"
    tsv.tsv_append(spark.createDataFrame([("k", "1")], "a string, b string"), base, 1)
    tsv.tsv_append(spark.createDataFrame([("2", "k2", "x")], "b string, a string, c string"), base, 2)
    tsv.tsv_append(spark.createDataFrame([("2", "k2", "x")], "b string, a string, c string"), base, 2)
    rows = sorted((r.a, r.b, r.c) for r in tsv.read_batches(spark, base).collect())
    assert rows == [("k", "1", None), ("k2", "2", "x")]


def test_conversion_to_parquet_numbers_rows_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    source = folder + "/saved.tsv"
    with open(source, "w", encoding="utf-8") as f:
        f.write('k\tv\n"a"\t"1"\n"b"\t"two\nlines"\n"c"\t""\n')
    table = tsv.tsv_to_parquet(spark, source, folder + "/saved.parquet")
    rows = table.orderBy("line_no").collect()
    assert [(r.k, r.v) for r in rows] == [("a", "1"), ("b", "two\nlines"), ("c", None)]
    assert [r.line_no for r in rows] == sorted(r.line_no for r in rows)
