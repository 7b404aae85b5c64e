import math
import os

import duckdb

TABLES = ("archives", "archive_members", "street_records", "outcome_records")
OTHER_TABLES = ("outcome_log", "area_population", "beats")


def duck(store_dir):
    con = duckdb.connect()
    for t in (*TABLES, *(t for t in OTHER_TABLES if os.path.exists(f"{store_dir}/{t}.parquet"))):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{store_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records):
    rows = [tuple(_norm(x) for x in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, con, sql):
    got = rows_of(tuple(r) for r in df.collect())
    exp = rows_of(con.sql(sql).fetchall())
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    assert got == exp, f"first differences: {sorted(set(got) ^ set(exp), key=str)[:4]}"
