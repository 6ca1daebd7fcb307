"""Compare a job's rows with its SQL statement evaluated by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


TABLES = ["film_records", "film_comments", "captured_pages", "crawl_items", "poster_files", "robots_rules",
          "stop_words", "sentiment_train"]


def data_dir(sf: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR; a
    test that needs a folder that is not there is skipped."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    if not os.path.isdir(path):
        import pytest

        pytest.skip(f"no {sf} tables under TEST_DATA_DIR")
    return path


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duck_rows(sql: str, root: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def compare(spark, job, name: str, root: str, sql: str) -> tuple[bool, str]:
    df = job(spark, root)
    spark_rows = normalise([tuple(r) for r in df.collect()])
    cols, rows = duck_rows(sql, root)
    duck = normalise(rows)
    if df.columns != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    if spark_rows == duck:
        return True, f"{len(duck)} rows"
    a, b = set(spark_rows), set(duck)
    return False, (f"spark {len(spark_rows)} rows, sql {len(duck)}; only spark: {sorted(a - b, key=repr)[:3]}; "
                   f"only sql: {sorted(b - a, key=repr)[:3]}")
