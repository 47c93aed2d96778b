"""Compare Spark results with DuckDB over the same Parquet tables."""

import datetime as dt
import math

import duckdb

TABLES = (
    "weather_stations", "temperature_readings", "precipitation_readings",
    "regional_stations", "reading_lines", "forecast_requests",
)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(abs(a), abs(b)) + 1e-12
    return a == b


def _key(r):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in r)


def assert_same_rows(df, con, sql, rel=1e-9, ordered=False):
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    want = [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"
