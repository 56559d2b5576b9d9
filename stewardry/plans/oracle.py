"""Independent SQL statements of what the queries return, for DuckDB over the input tables.

Each ``sql/<query>.sql`` file states one query's result directly in SQL, written from the rules
and not from the Spark code, with the input tables registered as views under their names and
the reference time pinned to the default. Tests compare every job with its statement.

Two shorthands keep the files readable and are expanded here: ``R2(x)`` rounds to two places
with halves away from zero as Spark does (DuckDB rounds the binary double instead), and
``AS_OF`` is the default reference time as a timestamp literal.
"""

from __future__ import annotations

from importlib import resources

from stewardry.functions import presets


def _expand_r2(sql: str) -> str:
    out = []
    i = 0
    while True:
        j = sql.find("R2(", i)
        if j < 0:
            out.append(sql[i:])
            return "".join(out)
        out.append(sql[i:j])
        depth, k = 1, j + 3
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[k], 0)
            k += 1
        inner = _expand_r2(sql[j + 3 : k - 1])
        out.append(f"CAST(ROUND(CAST(CAST(({inner}) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)")
        i = k


def expand(sql: str) -> str:
    return _expand_r2(sql).replace("AS_OF", f"TIMESTAMP '{presets.DEFAULT_AS_OF}'")


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, one per file in ``sql/``."""
    folder = resources.files("stewardry.plans") / "sql"
    return {
        f.name[:-4]: expand(f.read_text())
        for f in sorted(folder.iterdir(), key=lambda p: p.name)
        if f.name.endswith(".sql")
    }
