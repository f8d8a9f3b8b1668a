"""Every job with reference SQL returns what DuckDB computes from that SQL."""

import math

import duckdb
import pytest

from deskstat.plans import mailbox_reports, raw_items, staged_reports, table_jobs
from deskstat.plans.sql import available, reference_sql
from tests.conftest import data_dir

TABLES = ("mail_items", "mail_folders", "address_book", "mail_desks", "extracted_mail")
MODULES = (staged_reports, raw_items, mailbox_reports, table_jobs)


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, duck, name):
    folder, con = duck
    want = _rows(con.execute(reference_sql(name)).fetchall())
    got = _rows(tuple(r) for r in _job(name)(spark, folder).collect())
    assert got == want
