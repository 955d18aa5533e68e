"""Small in-memory library tables for unit tests."""

from __future__ import annotations

import datetime as dt

from lendlake.sources.tables import SCHEMAS, Library


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def columns(table: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in _split(SCHEMAS[table])]


def _split(ddl: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    return out + [cur]


def library(spark, **tables: list[dict]) -> Library:
    """A Library from lists of dict rows; missing columns are NULL and
    missing tables are empty."""
    frames = {}
    for name, rows in tables.items():
        cols = columns(name)
        frames[name] = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                                             SCHEMAS[name])
    return Library(spark, tables=frames)


def rows(df, order=None) -> list[dict]:
    data = [r.asDict(recursive=True) for r in df.collect()]
    if order:
        data.sort(key=lambda r: tuple((r[k] is None, r[k]) for k in order))
    return data
