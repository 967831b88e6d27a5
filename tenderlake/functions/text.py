"""Text normalisation and file-name helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# Title suffixes that mark an attached file as an archive, and the kind each
# one selects. '.7z' is deliberately not among them.
ARCHIVE_SUFFIXES = {".zip": "zip", ".rar": "rar", ".7zip": "7zip"}


def _fold(value: str | None, nfc: bool) -> str | None:
    if value is None:
        return None
    if nfc:
        value = unicodedata.normalize("NFC", value)
    return " ".join(value.casefold().split())


def _fold_nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: _fold(v, True), na_action="ignore")


def _fold_plain(s: pd.Series) -> pd.Series:
    return s.map(lambda v: _fold(v, False), na_action="ignore")


def fold_text(c: Column | str, nfc: bool = True) -> Column:
    """Normal form for comparing names and titles: optionally Unicode NFC,
    then case-folded, trimmed, and every inner run of white space as one space."""
    c = F.col(c) if isinstance(c, str) else c
    return pandas_udf(_fold_nfc if nfc else _fold_plain, StringType())(c)


def archive_kind(title: Column | str, suffixes: dict[str, str] | None = None) -> Column:
    """``zip``, ``rar`` or ``7zip`` when the lower-cased title ends in the
    matching suffix; null otherwise (including a null title)."""
    title = F.col(title) if isinstance(title, str) else title
    lowered = F.lower(title)
    expr = None
    for suffix, kind in (suffixes or ARCHIVE_SUFFIXES).items():
        cond = lowered.endswith(suffix)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def title_extension(title: Column | str) -> Column:
    """Lower-cased text after the last dot when that dot is followed by one to
    five letters or digits and nothing else; '' otherwise; null for null."""
    title = F.col(title) if isinstance(title, str) else title
    return F.lower(F.regexp_extract(title, r"\.([\p{L}\p{N}]{1,5})\z", 1))


def member_extension(name: Column | str) -> Column:
    """Lower-cased text after the last dot of a member's last path segment;
    '' when that segment has no dot."""
    name = F.col(name) if isinstance(name, str) else name
    segment = F.substring_index(name, "/", -1)
    return F.when(F.instr(segment, ".") > 0, F.lower(F.substring_index(segment, ".", -1))).otherwise(F.lit(""))


def parse_number(c: Column | str) -> Column:
    """Text as a double; null unless it is a plain number or one with an exponent."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), c.try_cast("double"))


def _terms(value: str) -> list[str]:
    bare = regex.sub(r"\p{M}+", "", unicodedata.normalize("NFD", value)).casefold()
    return sorted(set(regex.findall(r"[\p{L}\p{N}]+", bare)))


def _all_terms(s: pd.Series) -> pd.Series:
    return s.map(_terms, na_action="ignore")


def terms(c: Column | str) -> Column:
    """The distinct words of a text, without accents and case: runs of letters and numbers."""
    return pandas_udf(_all_terms, ArrayType(StringType()))(c)
