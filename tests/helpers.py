"""Comparison of Spark results with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from courtline import schemas

TABLES = (
    "game_log",
    "standings_files",
    "team_aliases",
    "team_list",
    "player_seasons",
    "team_seasons",
    "league_seasons",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql, columns=None):
    """Spark rows and SQL rows are equal as multisets (doubles to 6 decimals)."""
    if columns is not None:
        assert df.columns == columns, df.columns
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]


def games_frame(spark, rows):
    """Games from (league, season, home, away, home points, away points)."""
    full = [
        (f"{i:04d}", lg, f"2{s}", s, None, h, a, 1, 2, hp, ap, int((hp or 0) > (ap or 0)))
        for i, (lg, s, h, a, hp, ap) in enumerate(rows)
    ]
    types = "string, string, string, int, date, string, string, bigint, bigint, int, int, int".split(", ")
    return spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in zip(schemas.GAMES_COLUMNS, types)))
