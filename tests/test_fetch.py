"""Request grid, retries, backoff and transports, with in-process fake
transports: no test touches the network."""

import io
import random
import sys

import pytest
from pyspark import cloudpickle

from tenderlake.operators.responses import with_status
from tenderlake.sources import fetch as FX

# The fakes below run inside Spark's Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Scripted:
    """Answers each url with a fixed list of outcomes, one per attempt; an
    exception class in the list is raised instead."""

    def __init__(self, script):
        self.script = script
        self.calls = {}

    def __call__(self, request, timeout):
        url = request["url"]
        n = self.calls.get(url, 0)
        self.calls[url] = n + 1
        outcomes = self.script[url]
        outcome = outcomes[min(n, len(outcomes) - 1)]
        if isinstance(outcome, type) and issubclass(outcome, Exception):
            raise outcome("made-up failure for the test")
        return outcome


def test_grid_is_nested_order_type_page_with_exclusive_last_page(spark):
    grid = FX.search_grid(spark, orders=("relevancia", "data"), doc_types=("edital", "ata"), first_page=1,
                          last_page=4, page_size=50, base_url="http://h")
    rows = grid.orderBy("request_seq").collect()
    assert len(rows) == 2 * 2 * 3
    assert [r.request_seq for r in rows] == list(range(12))
    assert [(r.ordenacao, r.tipo_documento, r.pagina) for r in rows[:4]] == [
        ("relevancia", "edital", 1), ("relevancia", "edital", 2), ("relevancia", "edital", 3),
        ("relevancia", "ata", 1)]
    assert rows[0].url == ("http://h/api/search/?pagina=1&tam_pagina=50&ordenacao=relevancia&q="
                           "&tipos_documento=edital&status=todos")


def test_grid_default_and_empty_range(spark):
    assert FX.search_grid(spark).count() == 120
    assert FX.search_grid(spark, first_page=3, last_page=3).count() == 0


def test_retries_wait_exponentially_with_jitter():
    transport = Scripted({"u": [(503, b"busy"), (503, b"busy"), (200, b"[]")]})
    waits = []
    policy = FX.RetryPolicy(retries=5, backoff_base=1.0, jitter=1.0)
    out = FX.fetch_one({"url": "u"}, transport, policy, waits.append, random.Random(1))
    assert out["http_status"] == 200 and out["attempts"] == 3 and out["body"] == "[]"
    assert 1.0 <= waits[0] < 2.0 and 2.0 <= waits[1] < 3.0
    assert out["waited_s"] == pytest.approx(sum(waits))


def test_no_retry_by_default_and_every_error_status_is_retried():
    out = FX.fetch_one({"url": "u"}, Scripted({"u": [(404, b"{}")]}), FX.RetryPolicy(), FX.no_sleep,
                       random.Random(0))
    assert out["attempts"] == 1 and out["http_status"] == 404 and out["error"] == "http 404"
    out = FX.fetch_one({"url": "u"}, Scripted({"u": [(404, b"{}"), (200, b"[]")]}), FX.RetryPolicy(retries=1),
                       FX.no_sleep, random.Random(0))
    assert out["attempts"] == 2 and out["http_status"] == 200


def test_timeouts_give_no_status_and_malformed_json_is_not_retried():
    out = FX.fetch_one({"url": "u"}, Scripted({"u": [TimeoutError]}), FX.RetryPolicy(retries=2), FX.no_sleep,
                       random.Random(0))
    assert out["http_status"] is None and out["attempts"] == 3 and out["error"].startswith("TimeoutError")
    out = FX.fetch_one({"url": "u"}, Scripted({"u": [(200, b"{not json")]}), FX.RetryPolicy(retries=3),
                       FX.no_sleep, random.Random(0))
    assert out["attempts"] == 1 and out["body"] == "{not json"


def test_fetch_json_on_executors_and_status(spark):
    script = {
        "a": [(200, b'[{"numeroItem": 1}]')],
        "b": [(500, None), (200, b"[]")],
        "c": [ConnectionError],
        "d": [(200, b"<html>erro</html>")],
    }
    requests = spark.createDataFrame([(k,) for k in script], "url string")
    fetched = FX.fetch_json(requests, Scripted(script), FX.RetryPolicy(retries=1), max_connections=4,
                            threads_per_task=2, sleep=FX.no_sleep, seed=3)
    assert fetched.rdd.getNumPartitions() == 2
    status = {r.url: (r.status, r.attempts) for r in with_status(fetched, "items").collect()}
    assert status == {"a": ("ok", 1), "b": ("empty", 2), "c": ("failed", 2), "d": ("malformed", 1)}


def test_fetch_binary_makes_one_attempt(spark):
    script = {"ok": [(200, b"PK\x05\x06" + b"\x00" * 18)], "gone": [(404, b"")], "down": [ConnectionError],
              "big": [(200, b"x" * 100)]}
    requests = spark.createDataFrame([(k,) for k in script], "url string")
    rows = {r.url: r for r in FX.fetch_binary(requests, Scripted(script)).collect()}
    assert rows["ok"].http_status == 200 and len(rows["ok"].content) == 22
    assert rows["gone"].content is None and rows["gone"].error == "http 404"
    assert rows["down"].http_status is None and rows["down"].error.startswith("ConnectionError")
    assert len(rows["big"].content) == 100


def test_recorded_transport_replays_recorded_outcomes():
    t = FX.RecordedTransport()
    assert t({"recorded": True, "recorded_http_status": 200, "recorded_body": "[]"}, 1.0) == (200, b"[]")
    with pytest.raises(TimeoutError):
        t({"recorded": True, "recorded_http_status": float("nan"), "recorded_body": None}, 1.0)
    with pytest.raises(ConnectionError):
        t({"recorded": False}, 1.0)


def test_long_downloads_go_to_disk():
    assert FX.HttpTransport()._read(io.BytesIO(b"12345")) == b"12345"
    with FX.HttpTransport(to_disk=True)._read(io.BytesIO(b"12345")) as body:
        assert body.fileno() and body.read() == b"12345"


def test_fetch_time_is_the_current_instant_in_any_session_zone(spark):
    import datetime as dt

    requests = spark.createDataFrame([("a",)], "url string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = FX.fetch_json(requests, Scripted({"a": [(200, b"[]")]})).selectExpr(
            "unix_timestamp(fetched_at) as t").first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert abs(got - dt.datetime.now(dt.timezone.utc).timestamp()) < 120
