"""Each query with a SQL statement in plans/sql returns the same rows as DuckDB running it over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from dealrank.plans import modeling, preparation

SQL_DIR = os.path.join(os.path.dirname(preparation.__file__), "sql")
NAMES = sorted(f[: -len(".sql")] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
TABLES = ("companies", "deals", "board_changes", "registry", "deal_training")


def _plan(name: str):
    for module in (preparation, modeling):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def _rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_statement(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        cols, expected = _duckdb_rows(folder, fh.read())
    df = _plan(name)(spark, folder)
    assert df.columns == cols
    assert _rows(df.collect()) == _rows(expected)
