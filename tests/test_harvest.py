"""Whole-run properties over the recorded tables: a second run over the same
source changes nothing, a stopped and resumed run equals an uninterrupted
one, results do not depend on partitioning, and rounds reach a fixed point."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tenderlake.plans import harvest as H
from tenderlake.plans import jobs
from tenderlake.sources import recorded
from tenderlake.streaming import ingest
from tenderlake.streaming import resume as RS


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def table_rows(state):
    return {name: rows(df.drop(H.ORD)) for name, df in state.tables().items()}


@pytest.fixture(scope="module")
def small(sf0001):
    return sf0001


def test_second_run_over_the_same_source_adds_nothing(spark, small):
    source = H.recorded_source(spark, small)
    first, saved = H.harvest(H.load_saved_state(spark, small), source, 1, tempfile.mkdtemp(prefix="h1-") + "/run")
    second, _ = H.harvest(first, source, 2, tempfile.mkdtemp(prefix="h2-") + "/run")
    assert table_rows(first) == table_rows(second)
    back = H.reload_saved(spark, saved)
    assert {n: df.count() for n, df in back.tables().items()} == {n: df.count() for n, df in first.tables().items()}


def test_next_run_from_saved_tsv_adds_nothing(spark, small):
    source = H.recorded_source(spark, small)
    first, saved = H.harvest(H.load_saved_state(spark, small), source, 1, tempfile.mkdtemp(prefix="h1-") + "/run")
    loaded = H.state_from_saved(spark, saved)
    # Tab-separated text cannot tell an empty value from a null one.
    assert blank_as_null(table_rows(loaded)) == blank_as_null(table_rows(first))
    second, _ = H.harvest(loaded, source, 2, tempfile.mkdtemp(prefix="h2-") + "/run")
    assert table_rows(second) == table_rows(loaded)


def blank_as_null(tables):
    return {n: sorted((tuple(None if v == "" else v for v in r) for r in rs), key=repr) for n, rs in tables.items()}


def test_stages_do_not_depend_on_partitioning(spark, small):
    source = H.recorded_source(spark, small)
    outputs = []
    for n in ("2", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            state = H.load_saved_state(spark, small)
            state, _ = H.run_stage(state, "items", source)
            state, _ = H.run_stage(state, "results", source)
            outputs.append(table_rows(state))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert outputs[0] == outputs[1]


def test_stopped_and_resumed_run_equals_uninterrupted(spark, small):
    whole = rows(RS.resume_after_stop(spark, small, slice_rows=40))
    run = RS.ResumableRun.create(spark)
    stops = 0
    while True:
        try:
            resumed = rows(RS.resume_after_stop(spark, small, run=run, slice_rows=40, stop_after_slices=1))
            break
        except RS.StopAfterSlices:
            stops += 1
            assert stops < 100
    assert stops >= 2
    assert resumed == whole


def test_sliced_run_equals_one_pass(spark, small):
    sliced = rows(RS.resume_after_stop(spark, small, slice_rows=40))
    source = H.recorded_source(spark, small)
    state = H.load_saved_state(spark, small)
    for stage in H.CHILD_STAGES:
        state, _ = H.run_stage(state, stage, source)
    assert sliced == rows(H.summary(state))


def test_rounds_reach_a_fixed_point(spark, small):
    report = H.harvest_until_no_pending(spark, small).collect()
    last = max(r["round"] for r in report)
    assert sum(r.completed + r.added for r in report if r["round"] == last) == 0
    assert sum(r.completed for r in report if r["round"] == 1) > 0


def split_copy(spark, src, names, parts):
    """A copy of the tables in a new folder, each table split into files."""
    folder = tempfile.mkdtemp(prefix="split-")
    for name in names:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        df.repartition(parts, F.col("request_id") if "request_id" in df.columns else F.col("line_no")) \
            .write.parquet(os.path.join(folder, name))
    return folder


def test_item_stream_with_stops_equals_batch(spark, small):
    folder = split_copy(spark, small, ["item_responses", "item_store", "notice_store"], 3)
    run = ingest.StreamRun.create(spark, "test_items")
    with pytest.raises(ingest.StopRequested):
        ingest.stream_item_ingest(spark, folder, run=run, max_files_per_trigger=1, stop_after_batches=1)
    streamed = ingest.stream_item_ingest(spark, folder, run=run, max_files_per_trigger=1)
    assert rows(streamed) == rows(jobs.items_table_frame(spark, folder))
    flags = spark.read.parquet(run.part("notice_flags")).select("numero_controle_pncp", "detalhes_baixados")
    batch = jobs.mark_notices_items_done(spark, folder).select("numero_controle_pncp", "detalhes_baixados")
    assert rows(flags) == rows(batch)


def test_search_stream_equals_batch_merge(spark, small):
    folder = split_copy(spark, small, ["search_responses", "notice_store"], 3)
    run = ingest.StreamRun.create(spark, "test_search")
    with pytest.raises(ingest.StopRequested):
        ingest.stream_search_merge(spark, folder, run=run, max_files_per_trigger=1, stop_after_batches=1)
    streamed = ingest.stream_search_merge(spark, folder, run=run, max_files_per_trigger=1)
    assert rows(streamed) == rows(jobs.merged_notices(spark, folder))


def test_micro_batches_are_bounded_by_bytes_unless_told_otherwise(spark, small, monkeypatch):
    folder = split_copy(spark, small, ["file_responses", "file_store", "notice_store"], 3)
    whole = rows(ingest.stream_file_ingest(spark, folder))
    monkeypatch.setattr(recorded, "BATCH_BYTES", 1)
    run = ingest.StreamRun.create(spark, "test_bytes")
    with pytest.raises(ingest.StopRequested):
        ingest.stream_file_ingest(spark, folder, run=run, stop_after_batches=1)
    assert rows(ingest.stream_file_ingest(spark, folder, run=run)) == whole
