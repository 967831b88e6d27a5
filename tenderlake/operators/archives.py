"""Archive inspection: pick candidates, list members, write results back.

Listing runs inside ``mapInPandas`` next to the bytes: each download row is
opened where it was read and only the small listing leaves the task. Repeated
downloads are removed on the listing, so content bytes are never shuffled.
No member is extracted and archives inside archives are not opened.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.flags import parse_flag
from tenderlake.functions.keys import NOTICE_KEY, URL_PARTS, is_missing
from tenderlake.functions.text import archive_kind, member_extension
from tenderlake.operators.stores import FILE_FLAG

# Listing statuses that count as inspected; 'unsupported' (no reader for the
# format) leaves the file pending.
INSPECTED_STATUSES = ("ok", "empty", "corrupt", "failed")

LISTING_SCHEMA = (
    "download_id bigint, run_id bigint, numero_controle_pncp string, url string, titulo string, "
    "fetched_at timestamp, archive_kind string, bytes bigint, status string, members array<string>"
)


def archive_candidates(file_store: DataFrame) -> DataFrame:
    """Saved file records whose title names an archive and that were not inspected."""
    kinds = file_store.select("line_no", NOTICE_KEY, "url", "titulo", archive_kind("titulo").alias("archive_kind"),
                              parse_flag(FILE_FLAG).alias("_inspected"))
    return kinds.where(F.col("archive_kind").isNotNull() & ~F.col("_inspected")).drop("_inspected")


def archive_requests(file_store: DataFrame) -> DataFrame:
    """Downloads still to be made: one row per notice and address, with the keys of its first saved row."""
    pending = file_store.where(archive_kind("titulo").isNotNull() & ~parse_flag(FILE_FLAG) & ~is_missing("url"))
    first = F.min_by(F.struct(*URL_PARTS), F.col("line_no")).alias("_first")
    return pending.groupBy(NOTICE_KEY, "url").agg(first).select(NOTICE_KEY, "_first.*", "url")


def _zip_names(content: BinaryIO) -> list[str]:
    with zipfile.ZipFile(content) as archive:
        return archive.namelist()


def _rar_names(content: BinaryIO) -> list[str]:
    import rarfile

    with rarfile.RarFile(content) as archive:
        return archive.namelist()


def _7z_names(content: BinaryIO) -> list[str]:
    import py7zr

    with py7zr.SevenZipFile(content) as archive:
        return archive.getnames()


_READERS = {"zip": _zip_names, "rar": _rar_names, "7zip": _7z_names}
KINDS = tuple(_READERS)


def list_members(kind: str | None, content: bytes | BinaryIO | None) -> tuple[str, list[str] | None]:
    """Status and member names of one downloaded archive, given as bytes or as an open file.

    ``failed`` without content, ``unsupported`` without a reader for the
    format, ``corrupt`` when the reader rejects the bytes, else ``ok`` (names
    in the archive's own order, folders included) or ``empty``.
    """
    if content is None:
        return "failed", None
    reader = _READERS.get(kind or "")
    if reader is None:
        return "unsupported", None
    try:
        names = reader(io.BytesIO(content) if isinstance(content, (bytes, bytearray)) else content)
    except ImportError:
        return "unsupported", None
    except Exception:
        return "corrupt", None
    return ("ok", list(names)) if names else ("empty", [])


def _listing_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        results = [list_members(k, c) for k, c in zip(pdf["archive_kind"], pdf["content"])]
        out = pdf.drop(columns=["content"])
        out["status"] = [r[0] for r in results]
        out["members"] = [r[1] for r in results]
        yield out


def listing_rows(downloads: DataFrame) -> DataFrame:
    """One listing per download row (copies still present)."""
    prepared = downloads.select(
        "download_id", "run_id", NOTICE_KEY, "url", "titulo", "fetched_at",
        archive_kind("titulo").alias("archive_kind"), F.length("content").cast("bigint").alias("bytes"), "content",
    )
    return prepared.mapInPandas(_listing_batches, LISTING_SCHEMA)


def archive_member_listing(downloads: DataFrame) -> DataFrame:
    """One listing per ``download_id``; repeats are removed after listing."""
    return listing_rows(downloads).distinct()


def zip_member_rows(listing: DataFrame) -> DataFrame:
    """One row per member of every readable ZIP, in the archive's order."""
    readable = listing.where((F.col("archive_kind") == "zip") & (F.col("status") == "ok"))
    return readable.select("download_id", NOTICE_KEY, F.posexplode("members").alias("pos", "member")).select(
        "download_id", NOTICE_KEY, F.col("pos").cast("int").alias("pos"), "member",
        F.col("member").endswith("/").alias("is_folder"),
    )


def enrich_title(title, members):
    """``title, m1,m2`` when there is at least one member; else the title."""
    return F.when(F.size(members) > 0, F.concat(title, F.lit(", "), F.array_join(members, ","))).otherwise(title)


def latest_listing(listing: DataFrame, kinds: tuple[str, ...] = ("zip",)) -> DataFrame:
    """The latest listing per file (notice key, url) by (fetched_at, download_id)."""
    chosen = listing.where(F.col("archive_kind").isin(*kinds))
    order = F.struct("fetched_at", "download_id")
    return chosen.groupBy(NOTICE_KEY, "url").agg(F.max_by(F.struct("status", "members"), order).alias("_l")).select(
        NOTICE_KEY, "url", F.col("_l.status").alias("status"), F.col("_l.members").alias("members")
    )


def apply_inspection(files: DataFrame, listing: DataFrame, flag: str = FILE_FLAG,
                     kinds: tuple[str, ...] = ("zip",)) -> DataFrame:
    """Write listings back into file rows: members appended to the title for
    ``ok`` and the flag set for every inspected status; other rows unchanged.
    Only listings of the given archive kinds are applied.

    ``files`` must hold ``flag`` as a boolean. Member lists can be long, so
    they are never broadcast.
    """
    latest = latest_listing(listing, kinds).hint("merge")
    joined = files.join(latest, on=[NOTICE_KEY, "url"], how="left")
    ok = F.col("status") == "ok"
    return (
        joined.withColumn("titulo", F.when(ok, enrich_title(F.col("titulo"), F.col("members"))).otherwise(F.col("titulo")))
        .withColumn(flag, F.col(flag) | F.coalesce(F.col("status").isin(*INSPECTED_STATUSES), F.lit(False)))
        .drop("status", "members")
    )


def enrich_file_titles(file_store: DataFrame, listing: DataFrame) -> DataFrame:
    """Saved file rows after writing the latest ZIP listings back: title and flag per ``line_no``."""
    files = file_store.select("line_no", NOTICE_KEY, "url", "titulo", parse_flag(FILE_FLAG).alias(FILE_FLAG))
    return apply_inspection(files, listing).select("line_no", "titulo", FILE_FLAG)


def archive_outcomes(listing: DataFrame) -> DataFrame:
    """Downloads, member names and bytes per archive kind and listing status."""
    return listing.groupBy("archive_kind", "status").agg(
        F.count(F.lit(1)).alias("downloads"),
        F.coalesce(F.sum(F.when(F.col("status") == "ok", F.size("members"))), F.lit(0)).cast("bigint").alias("members"),
        F.coalesce(F.sum(F.coalesce(F.col("bytes"), F.lit(0))), F.lit(0)).cast("bigint").alias("bytes"),
    )


def member_extension_counts(members: DataFrame) -> DataFrame:
    """Members of readable ZIPs by extension, folders excluded."""
    files = members.where(~F.col("is_folder"))
    return files.groupBy(member_extension("member").alias("extension")).agg(
        F.count(F.lit(1)).alias("members"),
        F.countDistinct("download_id").alias("archives"),
        F.countDistinct(NOTICE_KEY).alias("notices"),
    )
