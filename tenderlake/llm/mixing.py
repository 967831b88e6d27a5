"""Mixing sources to target weights by weighted fair queueing.

Every source hands out its shuffled documents at a speed set by its weight, and
again from the start when it runs out, up to a number of epochs. A document's
virtual finish time is the number of words its source has handed out by then,
divided by the weight. The mix is all documents in the order of these times, up
to the time at which the budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of one source that are put in order within one task.
STRETCH_ROWS = 5_000
_NOT_SPACE = r"[^\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_NOT_SPACE + "+")), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weight: Column, share: float, epochs: int) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has ``source`` and ``source_size``, one row a source. ``weight``
    may use ``source`` and ``rank``, its place from 0 in code point order, null
    last. The budget is ``share`` of all sizes; no source gives more than
    ``epochs`` times its size, and what it can't give the others do by weight.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sizes.withColumn("rank", F.row_number().over(ordered) - 1).withColumn("weight", weight.cast("double"))
    # Sources run dry in the order of the time they last. If exactly the first
    # k have run dry, the others share what is left of the budget until "end".
    # It rises while more sources than k run dry and falls once fewer do, so
    # the largest value is the time at which the mix ends.
    most = F.col("source_size") * epochs
    by_time = Window.orderBy(F.col("source_size") / F.col("weight"), "rank")
    every = Window.partitionBy()
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    end = (share * F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(earlier), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    )
    timed = ranked.withColumn("end", end).withColumn("end", F.max("end").over(every))
    return timed.select("source", "source_size", "weight", F.least(most.cast("double"), F.col("end") * F.col("weight")).alias("target"))


def schedule(documents: DataFrame, weight: Column, share: float = 1.5, epochs: int = 2, seed: int = 0) -> DataFrame:
    """Give every document its place in its source's queue.

    Returns ``row`` (the document with all its columns), ``size`` in words,
    ``source_size``, ``weight``, ``target`` and ``before``, the words that the
    source hands out before this document in each epoch. The order depends on
    ``seed``, ``doc_id`` and ``text`` alone, so reruns agree. Null sources are
    one source.
    """
    stretches = documents.count() // STRETCH_ROWS + 1
    turn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 2)
    rows = documents.select(
        F.struct("*").alias("row"), F.col("source"), word_count(F.col("text")).alias("size"), turn.alias("turn")
    ).withColumn("stretch", F.floor(F.col("turn") / F.lit(2**62 // stretches + 1)))
    parts = rows.groupBy("source", "stretch").agg(F.sum("size").alias("stretch_size"))
    sizes = parts.groupBy("source").agg(F.sum("stretch_size").alias("source_size"))
    wanted = targets(sizes, weight, share, epochs)
    queue = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("stretch_start", F.coalesce(F.sum("stretch_size").over(queue), F.lit(0))).select(
        F.struct("source").alias("of"), F.col("stretch").alias("in_stretch"), "stretch_start"
    )
    starts = starts.join(wanted.select(F.struct("source").alias("of"), "source_size", "weight", "target"), "of")
    within = Window.partitionBy("of", "stretch").orderBy("turn", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("of", F.struct("source"))
        .join(starts.withColumnRenamed("in_stretch", "stretch"), ["of", "stretch"])
        .withColumn("before", F.col("stretch_start") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .select("row", "size", "source_size", "weight", "target", "before")
    )


def words_taken(epoch: Column | int) -> Column:
    """Words that the mix takes of a scheduled document in an epoch, counted from 0.

    The document at which a source reaches its target is taken in part.
    """
    left = F.floor(F.col("target")) - F.col("source_size") * epoch - F.col("before")
    return F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("bigint")


def mixture(scheduled: DataFrame, epochs: int = 2) -> DataFrame:
    """The mix itself: documents in the order of their virtual finish times, repeated as scheduled.

    All columns are as in the documents. The document at which a source reaches
    its target is in the mix as a whole. Documents without words are not in it.
    """
    copies = scheduled.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))).withColumn("taken", words_taken(F.col("epoch")))
    finish = (F.col("source_size") * F.col("epoch") + F.col("before") + F.col("size")) / F.col("weight")
    return (
        copies.where("taken > 0")
        .select("row", finish.alias("finish"))
        .repartitionByRange("finish")
        .sortWithinPartitions("finish")
        .select("row.*")
    )
