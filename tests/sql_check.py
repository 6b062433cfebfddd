"""Compare a Spark result with the same result computed by DuckDB SQL."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["deed_lines", "energy_certs", "tract_shapes", "tract_income", "tract_housing",
          "bldg_links", "bldg_groups", "index_obs", "rent_refs", "estimates", "applicants",
          "legacy_deeds"]


def run_sql(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = f"{base_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, rel=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        n = 19 if all(hasattr(x, "hour") for x in (a, b)) else 10
        return str(a)[:n] == str(b)[:n]
    return str(a) == str(b)


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], columns: list[str] | None = None,
                rel: float = 1e-6):
    columns = columns or list(expected.columns)
    got = spark_df.select(*columns).toPandas()
    exp = expected[columns]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    def srt(d):
        return d.sort_values(key, na_position="first", kind="mergesort").reset_index(drop=True)

    g, e = srt(got), srt(exp)
    bad = []
    for c in columns:
        for i, (x, y) in enumerate(zip(g[c].tolist(), e[c].tolist())):
            if not _close(_norm(x), _norm(y), rel):
                bad.append((c, i, [g.loc[i, k] for k in key], x, y))
                break
    assert not bad, f"mismatches: {bad[:5]}"
