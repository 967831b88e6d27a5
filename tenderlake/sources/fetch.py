"""Request tables and fetching them over HTTP on the executors.

A request is a row with a ``url``. The paged notice search is a grid of
requests (:func:`search_grid`); item, file-list and award-result requests are
built from parent rows with :func:`tenderlake.functions.keys.child_url`.

:func:`fetch_json` and :func:`fetch_binary` look each request row up inside
``mapInPandas``. The transport is any picklable callable
``transport(request: dict, timeout: float) -> (http_status, body_bytes)``
that raises on a network error or timeout. :class:`HttpTransport` is the
default; :class:`RecordedTransport` answers from recorded responses carried on
the request row, so a run can be replayed offline.

Fetching is a side effect inside a lazy plan: every action would fetch again,
and a retried task fetches its rows again. :func:`record` writes the responses
once to a new folder and reads them back, and consumers deduplicate by
``request_id``.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import random
import shutil
import tempfile
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlake.operators.archives import list_members
from tenderlake.session import new_location

# Host of the public procurement portal whose API paths the request builders
# use (``/api/search/`` and ``/api/pncp/v1/orgaos/...``).
DEFAULT_BASE_URL = "https://pncp.gov.br"

# The shipped search settings: three sort orders, two document types, pages
# 1 to 20 (the last page number is exclusive) of 500 hits each.
DEFAULT_ORDERS = ("relevancia", "data", "-data")
DEFAULT_DOC_TYPES = ("edital", "ata")


@dataclass(frozen=True)
class RetryPolicy:
    """When and how long to wait between attempts of one request.

    A request is tried ``retries + 1`` times at most. After failed attempt
    ``k`` it waits ``backoff_base * 2 ** (k - 1)`` seconds plus a uniform
    jitter in ``[0, jitter)``. Any HTTP status other than 200 and any network
    error or timeout counts as a failure; a 200 answer is never retried, even
    when its body is not valid JSON.
    """

    retries: int = 0
    backoff_base: float = 5.0
    jitter: float = 1.0
    timeout: float = 10.0

    def wait(self, attempt: int, rng: random.Random) -> float:
        return self.backoff_base * 2 ** (attempt - 1) + rng.random() * self.jitter


class HttpTransport:
    """Plain HTTP GET with ``urllib``; error statuses return their body.

    With ``to_disk`` a good answer is returned as an open temporary file, which
    is gone once closed, so that a long download needs no memory."""

    def __init__(self, user_agent: str = "tenderlake", accept: str = "application/json", to_disk: bool = False):
        self.headers = {"User-Agent": user_agent, "Accept": accept}
        self.to_disk = to_disk

    def _read(self, stream: BinaryIO) -> bytes | BinaryIO:
        if not self.to_disk:
            return stream.read()
        body = tempfile.TemporaryFile()
        shutil.copyfileobj(stream, body)
        body.seek(0)
        return body

    def __call__(self, request: dict, timeout: float) -> tuple[int | None, bytes | BinaryIO | None]:
        req = urllib.request.Request(request["url"], headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, self._read(resp)
        except urllib.error.HTTPError as err:
            return err.code, err.read()


class RecordedTransport:
    """Answers each request from ``recorded_http_status`` and ``recorded_body``
    columns joined onto the request row.

    A recorded timeout (null status) raises ``TimeoutError``; a request with
    no recording (``recorded`` false) raises ``ConnectionError``. Every attempt
    gets the same answer, so a recorded failure stays a failure.
    """

    def __call__(self, request: dict, timeout: float) -> tuple[int | None, bytes | None]:
        if not request.get("recorded"):
            raise ConnectionError("no recorded response")
        status = request.get("recorded_http_status")
        if status is None or (isinstance(status, float) and math.isnan(status)):
            raise TimeoutError("recorded timeout")
        body = request.get("recorded_body")
        if isinstance(body, str):
            body = body.encode("utf-8")
        return int(status), body


def no_sleep(seconds: float) -> None:
    """Record planned waits without waiting, for replays and tests."""
    return None


def _now() -> dt.datetime:
    """The current instant, zone-aware, so it is stored correctly whatever
    the session time zone."""
    return dt.datetime.now(dt.timezone.utc)


def fetch_one(request: dict, transport: Callable, policy: RetryPolicy, sleep: Callable[[float], None],
              rng: random.Random) -> dict:
    """Fetch one request with retries; returns the outcome columns."""
    attempts, waited = 0, 0.0
    status, body, error = None, None, None
    while True:
        attempts += 1
        try:
            status, body = transport(request, policy.timeout)
            error = None if status == 200 else f"http {status}"
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if status == 200 or attempts > policy.retries:
            break
        pause = policy.wait(attempts, rng)
        waited += pause
        sleep(pause)
    text = body.decode("utf-8", errors="replace") if isinstance(body, (bytes, bytearray)) else body
    return {"http_status": status, "attempts": attempts, "body": text, "error": error,
            "fetched_at": _now(), "waited_s": waited}


JSON_OUTCOME = [
    T.StructField("http_status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("waited_s", T.DoubleType()),
]

BINARY_OUTCOME = [
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]

LISTING_OUTCOME = [f for f in BINARY_OUTCOME if f.name != "content"] + [
    T.StructField("bytes", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("members", T.ArrayType(T.StringType())),
]


def _run_rows(pdf: pd.DataFrame, work: Callable[[dict], dict], threads: int) -> pd.DataFrame:
    rows = pdf.to_dict("records")
    if threads > 1 and len(rows) > 1:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            outcomes = list(pool.map(work, rows))
    else:
        outcomes = [work(r) for r in rows]
    out = pd.DataFrame(outcomes, index=pdf.index)
    return pd.concat([pdf, out], axis=1)


def _batches(worker: Callable[[], Callable[[dict], dict]], threads: int, keep: list[str], outcome: list[T.StructField], rows: int):
    """Work through requests ``rows`` at a time: a task holds no more answers than that.

    ``worker`` is called once per task and returns the function for one request."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        work = worker()
        for pdf in batches:
            for start in range(0, len(pdf), rows):
                res = _run_rows(pdf.iloc[start:start + rows], work, threads)
                out = res[keep + [f.name for f in outcome]]
                out["http_status"] = out["http_status"].astype("Int32")
                if "bytes" in out:
                    out["bytes"] = out["bytes"].astype("Int64")
                yield out

    return run


def _guard_speculation(spark: SparkSession) -> None:
    if spark.sparkContext.getConf().get("spark.speculation", "false").lower() == "true":
        raise RuntimeError("turn spark.speculation off for fetch stages: speculative copies would "
                           "exceed the connection limit and fetch rows twice")


def _fetch_partitions(requests: DataFrame, max_connections: int, threads: int) -> tuple[DataFrame, int]:
    threads = max(1, min(threads, max_connections))
    tasks = max(1, max_connections // threads)
    # Hash placement by url: a retried task fetches the same rows again.
    return requests.repartition(tasks, F.col("url")), threads


def fetch_json(requests: DataFrame, transport: Callable | None = None, policy: RetryPolicy = RetryPolicy(),
               max_connections: int = 10, threads_per_task: int = 2, sleep: Callable[[float], None] = time.sleep,
               seed: int | None = None, rows_per_batch: int = 64) -> DataFrame:
    """Each request row with ``http_status, attempts, body, error, fetched_at,
    waited_s``. At most ``max_connections`` requests are in flight over the
    whole cluster: the rows are placed in ``max_connections //
    threads_per_task`` tasks that each run ``threads_per_task`` threads.
    ``sleep`` is injectable so that tests do not wait."""
    _guard_speculation(requests.sparkSession)
    transport = transport or HttpTransport()
    keep = requests.columns
    schema = T.StructType(list(requests.schema.fields) + JSON_OUTCOME)
    placed, threads = _fetch_partitions(requests, max_connections, threads_per_task)

    def worker() -> Callable[[dict], dict]:
        rng = random.Random(seed)
        return lambda request: fetch_one(request, transport, policy, sleep, rng)

    return placed.mapInPandas(_batches(worker, threads, keep, JSON_OUTCOME, rows_per_batch), schema)


def download_one(request: dict, transport: Callable, timeout: float) -> dict:
    """One attempt, no retry; a body only for a 200 answer."""
    try:
        status, body = transport(request, timeout)
        error = None if status == 200 else f"http {status}"
    except Exception as exc:
        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
    return {"http_status": status, "content": body if status == 200 else None, "error": error, "fetched_at": _now()}


def fetch_binary(requests: DataFrame, transport: Callable | None = None, timeout: float = 30.0,
                 max_connections: int = 10, threads_per_task: int = 2, rows_per_batch: int = 2) -> DataFrame:
    """Download each request row once: ``http_status, content, error,
    fetched_at``. A failure affects only its own row."""
    _guard_speculation(requests.sparkSession)
    transport = transport or HttpTransport(accept="*/*")
    schema = T.StructType(list(requests.schema.fields) + BINARY_OUTCOME)
    placed, threads = _fetch_partitions(requests, max_connections, threads_per_task)
    worker = lambda: lambda request: download_one(request, transport, timeout)
    return placed.mapInPandas(_batches(worker, threads, requests.columns, BINARY_OUTCOME, rows_per_batch), schema)


def list_one(request: dict, transport: Callable, timeout: float) -> dict:
    """Download one archive and list its members; its bytes are dropped here."""
    got = download_one(request, transport, timeout)
    content, size = got.pop("content"), None
    if isinstance(content, (bytes, bytearray)):
        content = io.BytesIO(content)
    if content is not None:
        size = content.seek(0, io.SEEK_END)
        content.seek(0)
    status, members = list_members(request["archive_kind"], content)
    if content is not None:
        content.close()
    return got | {"bytes": size, "status": status, "members": members}


def fetch_listings(requests: DataFrame, transport: Callable | None = None, timeout: float = 30.0,
                   max_connections: int = 10, threads_per_task: int = 2, rows_per_batch: int = 64) -> DataFrame:
    """Download the archive of each request row (with its ``archive_kind``) and
    return its listing: ``http_status, error, fetched_at, bytes, status,
    members``. Archives of any size are listed, since only names leave the task."""
    _guard_speculation(requests.sparkSession)
    transport = transport or HttpTransport(accept="*/*", to_disk=True)
    schema = T.StructType(list(requests.schema.fields) + LISTING_OUTCOME)
    placed, threads = _fetch_partitions(requests, max_connections, threads_per_task)
    worker = lambda: lambda request: list_one(request, transport, timeout)
    return placed.mapInPandas(_batches(worker, threads, requests.columns, LISTING_OUTCOME, rows_per_batch), schema)


def record(df: DataFrame, name: str) -> DataFrame:
    """Write fetched rows once to a new folder and return them read back, so
    later actions reuse the responses instead of fetching again."""
    spark = df.sparkSession
    path = new_location(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def search_grid(spark: SparkSession, orders: tuple[str, ...] = DEFAULT_ORDERS,
                doc_types: tuple[str, ...] = DEFAULT_DOC_TYPES, first_page: int = 1, last_page: int = 21,
                page_size: int = 500, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One search request per sort order × document type × page, numbered by
    ``request_seq`` in that nesting order. Pages run from ``first_page`` up to
    but not including ``last_page``."""
    n_pages = max(0, last_page - first_page)
    pages = spark.range(first_page, max(first_page, last_page), numPartitions=1).select(
        F.col("id").cast("int").alias("pagina"))
    by_order = pages.select("pagina", F.posexplode(F.array(*[F.lit(o) for o in orders])).alias("oi", "ordenacao"))
    grid = by_order.select("pagina", "oi", "ordenacao",
                           F.posexplode(F.array(*[F.lit(t) for t in doc_types])).alias("ti", "tipo_documento"))
    seq = (F.col("oi") * len(doc_types) + F.col("ti")) * n_pages + (F.col("pagina") - first_page)
    url = F.concat(
        F.lit(f"{base_url}/api/search/?pagina="), F.col("pagina").cast("string"),
        F.lit(f"&tam_pagina={page_size}&ordenacao="), F.url_encode("ordenacao"),
        F.lit("&q=&tipos_documento="), F.url_encode("tipo_documento"), F.lit("&status=todos"),
    )
    return grid.select(
        seq.cast("bigint").alias("request_seq"), "ordenacao", "tipo_documento", "pagina",
        F.lit(page_size).alias("tam_pagina"), url.alias("url"),
    )
