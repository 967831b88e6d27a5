"""Response logs: repeated recordings, fetch status and outcome accounting.

A response log has one row per recorded request (``request_id``, ``run_id``,
``request_seq``, ``url``, ``fetched_at``, ``http_status``, ``attempts``,
``body``). Copies of one request share its ``request_id``. Operators project
the few columns they need first and remove copies afterwards, so a shuffle
never carries more than the projected columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from tenderlake.functions import json as J

DONE_STATUSES = ("ok", "empty")
PENDING_STATUSES = ("failed", "malformed")


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; columns missing on one side are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def failed_request() -> Column:
    """True for a request without HTTP 200 or without a body."""
    return F.col("http_status").isNull() | (F.col("http_status") != 200) | F.col("body").isNull()


def with_parsed_bodies(log: DataFrame) -> DataFrame:
    """The log with its bodies as variants, for steps that read a persisted log more than once.

    A body that is not JSON becomes null, so its request counts as failed instead of malformed.
    """
    return log.withColumn("body", J.parse("body"))


def _body(log: DataFrame) -> Column:
    """The bodies of a log as variants, parsed unless they are already."""
    return F.col("body") if isinstance(log.schema["body"].dataType, VariantType) else J.parse("body")


def with_status(log: DataFrame, stage: str) -> DataFrame:
    """Add ``status``, ``n_records`` and ``done`` to each recorded request.

    ``failed``: no HTTP 200 or no body. ``malformed``: the body is not JSON.
    For search pages the records are the ``items`` array of an object; for
    child calls the body itself when it is an array, else the ``items`` array
    of an object. ``ok`` with at least one record, ``empty`` with none,
    ``unexpected_shape`` for any other JSON value. ``done`` for ok and empty.
    """
    parsed = log.withColumn("_v", _body(log))
    parsed = parsed.withColumn("_recs", J.records("_v", stage))
    status = (
        F.when(failed_request(), F.lit("failed"))
        .when(F.col("_v").isNull(), F.lit("malformed"))
        .when(F.col("_recs").isNull(), F.lit("unexpected_shape"))
        .when(F.size("_recs") > 0, F.lit("ok"))
        .otherwise(F.lit("empty"))
    )
    out = parsed.withColumn("status", status)
    out = out.withColumn(
        "n_records", F.when(F.col("status").isin(*DONE_STATUSES), F.size("_recs").cast("bigint"))
    ).withColumn("done", F.col("status").isin(*DONE_STATUSES))
    return out.drop("_v", "_recs")


def valid_responses(log: DataFrame, stage: str) -> DataFrame:
    """Requests that completed (``ok`` or ``empty``), without the body."""
    ok = log.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    return with_status(ok, stage).where("done").drop("body")


def response_records(log: DataFrame, stage: str) -> DataFrame:
    """One row per object record of every completed response.

    Keeps the log's columns except the body, adds ``pos`` (position in the
    records array, counting non-object elements too) and ``rec`` (the record
    as a variant). Copies of a request are still present. Recorded copies of a
    request are equal rows, so ``distinct()`` over projected columns that
    include ``request_id`` and ``pos`` removes them with a hash aggregation
    (a subset ``dropDuplicates`` would aggregate text with ``first`` and fall
    back to sorting).
    """
    ok = log.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    keep = [c for c in ok.columns if c != "body"]
    exploded = ok.select(*keep, F.posexplode(J.records(_body(ok), stage)).alias("pos", "rec"))
    return exploded.where(J.is_object("rec"))


def dedupe_response_logs(logs: dict[str, DataFrame]) -> DataFrame:
    """One row per (stage, request_id) with the number of recorded copies."""
    cols = ["request_id", "run_id", "request_seq", "fetched_at", "http_status", "attempts"]
    frames = [log.select(F.lit(stage).alias("stage"), *cols) for stage, log in logs.items()]
    return (
        union_all(frames)
        .groupBy("stage", "request_id")
        .agg(
            F.first("run_id").alias("run_id"),
            F.first("request_seq").alias("request_seq"),
            F.count(F.lit(1)).alias("copies"),
            F.first("fetched_at").alias("fetched_at"),
            F.first("http_status").alias("http_status"),
            F.first("attempts").alias("attempts"),
        )
    )


def classify_responses(logs: dict[str, DataFrame]) -> DataFrame:
    """Fetch status of every recorded request, one row per (stage, request_id)."""
    frames = []
    for stage, log in logs.items():
        key = F.col("numero_controle_pncp") if stage != "search" else F.lit(None).cast("string")
        frames.append(
            with_status(log, stage).select(
                F.lit(stage).alias("stage"), "request_id", key.alias("numero_controle_pncp"),
                "status", "n_records", "done",
            )
        )
    return union_all(frames).distinct()


def fetch_outcomes(logs: dict[str, DataFrame]) -> DataFrame:
    """Requests, attempts and records per (stage, status)."""
    frames = [
        with_status(log, stage).select(
            F.lit(stage).alias("stage"), "request_id", "status", "attempts", "n_records"
        )
        for stage, log in logs.items()
    ]
    once = union_all(frames).distinct()
    return once.groupBy("stage", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("n_records"))), F.lit(0)).cast("bigint").alias("records"),
    )


def split_responses(logs: dict[str, DataFrame], prefix_chars: int = 200) -> tuple[DataFrame, DataFrame]:
    """Split the logs into usable requests and a quarantine with the reason.

    The usable side keeps every column of the log plus ``stage`` and
    ``status``; the quarantine has ``stage, request_id, run_id, http_status,
    reason, body_prefix``, each request once. The usable side keeps recorded
    copies, which later steps remove from the records, so no body is shuffled.
    """
    good, bad = [], []
    for stage, log in logs.items():
        classified = with_status(log, stage).withColumn("stage", F.lit(stage))
        good.append(classified.where(F.col("done")))
        bad.append(
            classified.where(~F.col("done")).select(
                "stage", "request_id", "run_id", "http_status", F.col("status").alias("reason"),
                F.substring("body", 1, prefix_chars).alias("body_prefix"),
            )
        )
    return union_all(good), union_all(bad).distinct()


def latest_response_per_url(logs: dict[str, DataFrame]) -> DataFrame:
    """Per (stage, url): the latest request by (run_id, request_seq,
    request_id), its status, how many requests there were, and whether any
    completed."""
    frames = [
        with_status(log, stage).select(
            F.lit(stage).alias("stage"), "url", "request_id", "run_id", "request_seq", "status", "done"
        )
        for stage, log in logs.items()
    ]
    once = union_all(frames).distinct()
    order = F.struct("run_id", "request_seq", "request_id")
    latest = F.max_by(F.struct("request_id", "status"), order)
    return (
        once.groupBy("stage", "url")
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("responses"), F.max("done").alias("ever_done"))
        .select("stage", "url", F.col("_l.request_id").alias("request_id"), F.col("_l.status").alias("status"),
                "responses", "ever_done")
    )


def run_month_end(run_id: Column) -> Column:
    """The first instant (UTC) after the month a ``yyyymm`` run id names."""
    # Counted in months before a time zone is involved.
    month = F.floor(run_id / 100) * 12 + run_id % 100
    return F.make_timestamp(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1), F.lit(0),
                            F.lit(0), F.lit(0), F.lit("UTC"))


def late_responses_by_run(logs: dict[str, DataFrame]) -> DataFrame:
    """Per (stage, run): requests, those recorded after the run's month
    ended, and the largest delay in days. Late recordings would be credited
    to the wrong run when a run is replayed."""
    frames = [log.select(F.lit(stage).alias("stage"), "request_id", "run_id", "fetched_at")
              for stage, log in logs.items()]
    once = union_all(frames).distinct()
    end = run_month_end(F.col("run_id"))
    late = F.col("fetched_at") >= end
    delay = (F.unix_timestamp("fetched_at") - F.unix_timestamp(end)) / 86400.0
    return once.groupBy("stage", "run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.max(F.when(late, delay)).alias("max_days_late"),
    )


def retry_profile(logs: dict[str, DataFrame]) -> DataFrame:
    """Per (stage, attempts): requests and how many of them still failed,
    to choose the retry limit and backoff of the fetch stages."""
    frames = [log.select(F.lit(stage).alias("stage"), "request_id", "attempts", failed_request().alias("_failed"))
              for stage, log in logs.items()]
    once = union_all(frames).distinct()
    return once.groupBy("stage", "attempts").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("_failed"), F.lit(1))).alias("failed"),
    )
