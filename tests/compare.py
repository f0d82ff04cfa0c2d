"""Compare a Spark result with rows from DuckDB, ignoring row order."""

import math
from datetime import datetime, timezone

import duckdb


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("ride_history", "ride_feed", "model_store"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [dict(zip(names, r)) for r in cur.fetchall()]


def normal(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    return v


def key_of(row, names):
    return tuple((normal(row[n]) is None, str(normal(row[n]))) for n in names)


def assert_same_rows(spark_df, data_dir, sql, rel=1e-6):
    names, expected = duckdb_rows(data_dir, sql)
    got = [r.asDict() for r in spark_df.collect()]
    assert sorted(spark_df.columns) == sorted(names)
    assert len(got) == len(expected)
    # Sort both sides on every column (floats rounded), so equal rows pair up.
    got.sort(key=lambda r: key_of(r, names))
    expected.sort(key=lambda r: key_of(r, names))
    for g, e in zip(got, expected):
        for n in names:
            a, b = normal(g[n]), normal(e[n])
            if isinstance(g[n], float) and isinstance(e[n], float) and not math.isnan(g[n]):
                assert math.isclose(g[n], e[n], rel_tol=rel, abs_tol=1e-6), (n, g, e)
            else:
                assert a == b, (n, g, e)
