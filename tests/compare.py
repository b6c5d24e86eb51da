"""Row-set comparison of a Spark DataFrame with a DuckDB result."""

import datetime
import math

import duckdb

TABLES = ("card_files", "firmware_registry", "sys_lines", "flt_lines", "spc_lines",
          "loc_lines", "gps_lines", "sst_lines")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits=6):
    return sorted((tuple(norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns, digits=6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i], digits) for i in idx) for r in rel.fetchall()), key=repr)


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return [r for r in a if r not in sb][:limit], [r for r in b if r not in sa][:limit]
