"""Compare a Spark result with a DuckDB result as bags of rows, with float tolerance."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("datasets", "edge_rows", "type_rows", "held_out_types", "triple_lines", "type_lines",
          "csv_lines", "url_rules", "pages")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return tuple(_norm(v, digits) for v in value.tolist())
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_bag(left: list[tuple], right: list[tuple], digits: int = 6) -> tuple[bool, str]:
    """Equal as multisets after rounding floats; tolerate one-step rounding differences."""
    a = Counter(tuple(_norm(v, digits) for v in row) for row in left)
    b = Counter(tuple(_norm(v, digits) for v in row) for row in right)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    if len(only_a) == len(only_b) and _close_pairs(only_a, only_b, 10 ** -(digits - 1)):
        return True, ""
    return False, f"{len(left)} vs {len(right)} rows; only left {only_a[:5]}; only right {only_b[:5]}"


def _close_pairs(xs: list[tuple], ys: list[tuple], tol: float) -> bool:
    def key(row):
        return tuple(v for v in row if not isinstance(v, float))

    xs = sorted(xs, key=lambda r: repr(key(r)))
    ys = sorted(ys, key=lambda r: repr(key(r)))
    for x, y in zip(xs, ys):
        if key(x) != key(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float) and abs(u - v) > tol:
                return False
    return True
