"""Each job with a reference query in SQL gives the same rows as DuckDB."""

import os
from pathlib import Path

import pytest

from tenderlake.plans import jobs
from tenderlake.streaming import ingest
from tests.compare import duck, rows_of_duck, rows_of_spark

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name):
    return getattr(jobs, name, None) or getattr(ingest, name)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(duck(sf001), (SQL_DIR / f"{name}.sql").read_text(), columns)
    assert len(got) == len(want)
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, mismatched[:3]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql_on_odd_rows(spark, name):
    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    df = job(name)(spark, odd)
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(duck(odd), (SQL_DIR / f"{name}.sql").read_text(), columns)
    assert len(got) == len(want)
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, mismatched[:3]
