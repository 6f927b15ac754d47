import datetime
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB over a folder of extracts, one view per table under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_rows(df, con, sql):
    """The DataFrame and the SQL give the same column names and the same rows as multisets."""
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert [n.lower() for n in names] == [c.lower() for c in df.columns]
    got = multiset(df.collect())
    want = multiset(expected)
    assert got == want, f"only in Spark: {list((got - want).items())[:5]}; only in SQL: {list((want - got).items())[:5]}"
