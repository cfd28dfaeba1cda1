from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb


def rows(df, order=None):
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t)) if order is None else out


def duck(folder: str, sql: str, tables=None):
    con = duckdb.connect()
    for name in tables or [f[:-8] for f in os.listdir(folder) if f.endswith(".parquet")]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.0001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalised(rs):
    out = [tuple(norm(v) for v in r) for r in rs]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
