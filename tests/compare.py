"""Order-insensitive comparison of a Spark result with DuckDB rows."""

import glob
import math
import os

import duckdb


def duck_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:26]
    return v


def rows_of(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_rows, other_rows, rel=1e-6):
    a, b = rows_of(spark_rows), rows_of(other_rows)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= rel * max(1.0, abs(u)), (x, y)
            else:
                assert u == v, (x, y)
