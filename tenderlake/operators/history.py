"""How notices change between search sweeps, and bringing saved ones up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions.keys import NOTICE_KEY
from tenderlake.functions.text import parse_number
from tenderlake.operators.reports import cents
from tenderlake.operators.stores import NOTICE_FLAGS, notices

STATE = ("situacao_nome", "valor_global")


def _stretches(rows: DataFrame, within: list[str]) -> DataFrame:
    """Merge neighbouring rows of equal state into one, in the order of ``at``; numbers them as ``version``."""
    ordered = Window.partitionBy(*within).orderBy("at")
    state = F.struct(*STATE)
    starts = rows.withColumns({
        "starts": (~F.lag(state).over(ordered).eqNullSafe(state)).cast("bigint"),
        "last": F.lead("at").over(ordered).isNull(),
    })
    numbered = starts.withColumn("version", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*within, "version").agg(
        F.min("at").alias("at"), *[F.first(c).alias(c) for c in STATE], F.min("first_run_id").alias("first_run_id"),
        F.max("last_run_id").alias("last_run_id"), F.sum("hits").alias("hits"), F.max("last").alias("current"),
    )


def notice_versions(hits: DataFrame) -> DataFrame:
    """Every version of a notice's status and value, with the runs that saw it first and last.

    Hits are merged within each run first, so that a notice found very often is
    spread over as many tasks as it has runs.
    """
    seen = hits.where(F.col(NOTICE_KEY).isNotNull()).select(
        NOTICE_KEY, "run_id", F.struct("run_id", "request_seq", "request_id", "pos").alias("at"), *STATE,
        F.col("run_id").alias("first_run_id"), F.col("run_id").alias("last_run_id"), F.lit(1).cast("bigint").alias("hits"))
    by_run = _stretches(seen, [NOTICE_KEY, "run_id"]).drop("run_id", "version", "current")
    return _stretches(by_run, [NOTICE_KEY]).select(
        NOTICE_KEY, "version", *STATE, "first_run_id", "last_run_id", "hits", "current")


def refresh_edited_notices(notice_store: DataFrame, hits: DataFrame) -> DataFrame:
    """Saved notices with the newest status and value seen upstream.

    ``action`` is ``inserted``, ``updated`` or ``kept``. Inserted and updated
    notices have both flags false, so that their items and files are fetched
    again. Values are compared to the cent.
    """
    stored = notices(notice_store, *STATE, *NOTICE_FLAGS).select(
        NOTICE_KEY, F.struct("situacao_nome", parse_number("valor_global").alias("valor_global"), *NOTICE_FLAGS).alias("old"))
    order = F.struct("run_id", "request_seq", "request_id", "pos")
    fresh = hits.where(F.col(NOTICE_KEY).isNotNull()).groupBy(NOTICE_KEY).agg(F.max_by(F.struct(*STATE), order).alias("new"))
    same = F.col("old.situacao_nome").eqNullSafe(F.col("new.situacao_nome")) & cents(F.col("old.valor_global")).eqNullSafe(
        cents(F.col("new.valor_global")))
    action = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull() | same, "kept").otherwise("updated")
    kept = F.col("action") == "kept"
    return stored.join(fresh, NOTICE_KEY, "full").withColumn("action", action).select(
        NOTICE_KEY, "action", *[F.when(kept, F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in STATE],
        *[(kept & F.col(f"old.{f}")).alias(f) for f in NOTICE_FLAGS])
