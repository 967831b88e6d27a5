"""Joins of a large table against a table of keys.

The key side is counted first. When it has at most ``max_broadcast_rows``
rows it is broadcast, so the large side is filtered where it is read and
never shuffled; above that bound both sides are shuffled on the keys
(adaptive execution still splits skewed partitions), also if Spark takes the
keys for small: its estimates start from the compressed size of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 100 MB of broadcast, which the driver has to hold, for keys of two strings.
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def keyed_join(big: DataFrame, keys: DataFrame, on: list[str], how: str,
               max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """``big.join(keys, on, how)``, broadcasting ``keys`` only when it has at
    most ``max_broadcast_rows`` rows: ``rows`` when the caller knows an upper
    bound, else counted. ``keys`` should be cheap to compute twice (read from
    a written table) or already small."""
    few = (rows if rows is not None else keys.count()) <= max_broadcast_rows
    return big.join(F.broadcast(keys) if few else keys.hint("merge"), on, how)


def rows_with_keys(big: DataFrame, keys: DataFrame, on: list[str],
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """Rows of ``big`` whose ``on`` values appear in ``keys`` (a semi join
    against the distinct keys); ``rows`` bounds the number of keys if known."""
    return keyed_join(big, keys.select(*on).distinct(), on, "left_semi", max_broadcast_rows, rows)
