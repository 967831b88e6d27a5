"""Progress flags stored as text and read back as booleans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_flag(c: Column | str) -> Column:
    """True only when the text, trimmed, equals ``true`` in any letter case.

    Null, ``nan``, ``False`` and any other text are false, so a flag saved as
    text reads back correctly and a missing flag means the stage has not run.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(F.trim(c.cast("string"))) == F.lit("true"), F.lit(False))


def ensure_flags(df: DataFrame, flags: list[str] | tuple[str, ...]) -> DataFrame:
    """Add each missing control column as false; existing ones stay as they are."""
    missing = {f: F.lit(False) for f in flags if f not in df.columns}
    return df.withColumns(missing) if missing else df


def normalize_flags(df: DataFrame, flags: list[str] | tuple[str, ...]) -> DataFrame:
    """Read the given flag columns as booleans, adding absent ones as false."""
    df = ensure_flags(df, flags)
    return df.withColumns({f: parse_flag(f) for f in flags})


def flag_text(c: Column | str) -> Column:
    """A boolean flag written back as ``True``/``False`` text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c, F.lit("True")).otherwise(F.lit("False"))
