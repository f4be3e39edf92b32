"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

import roadcast.plans

PLANS_DIR = Path(roadcast.plans.__file__).parent
TABLES = [
    "places", "route_catalog", "road_nodes", "road_edges", "route_paths", "weather_payloads",
    "traffic_payloads", "observations", "trips", "route_requests", "scored_trips",
]


def duckdb_result(base: str, sql_name: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(base) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    sql = (PLANS_DIR / f"{sql_name}.sql").read_text()
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if hasattr(v, "tolist") and not hasattr(v, "item") or isinstance(v, (list, tuple)) or (
            hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0):
        seq = v.tolist() if hasattr(v, "tolist") else list(v)
        return tuple(_norm(x) for x in seq)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        return None if math.isnan(v) else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel=1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    g_rows = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False)]
    e_rows = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)]
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in (r[i] for i in idx))

    g_rows.sort(key=sort_key)
    e_rows.sort(key=sort_key)
    for gr, er in zip(g_rows, e_rows):
        for c, a, b in zip(cols, gr, er):
            if isinstance(a, (datetime.date, pd.Timestamp)) and isinstance(b, (datetime.date, pd.Timestamp)):
                a, b = pd.Timestamp(a).isoformat(), pd.Timestamp(b).isoformat()
            assert _close(a, b, rel=rel), f"column {c}: spark={a!r} duckdb={b!r} row={gr} vs {er}"
