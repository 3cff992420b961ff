"""Operators on the raw team-game log: versions, validity and feed audits.

The log holds one row per team per game per fetch. A game's team row can be
fetched again later with corrected content; exact copies of rows also occur.
Everything here is an aggregation keyed by game and team, so Spark combines
copies map-side before the shuffle and a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import is_away_row, parse_game_date, season_year


def latest_rows(log: DataFrame) -> DataFrame:
    """Latest version of each (game_id, team_id) row, by greatest fetched_at.

    Rows equal in game_id, team_id and fetched_at are copies, so the pick is
    unique. Implemented as a hash aggregation with partial aggregation, which
    collapses repeated rows before they are shuffled.
    """
    cols = log.columns
    return (
        log.groupBy("game_id", "team_id")
        .agg(F.max_by(F.struct(*cols), F.col("fetched_at")).alias("r"))
        .select(*[F.col("r")[c].alias(c) for c in cols])
    )


def latest_rows_by_game(log: DataFrame) -> DataFrame:
    """The rows of :func:`latest_rows`, placed by game: a later group by game id needs no other shuffle.

    Rows without ``fetched_at`` have no latest version and are left out.
    """
    keys = ["game_id", "team_id"]
    others = [c for c in log.columns if c not in (*keys, "fetched_at")]
    return (
        log.where(F.col("fetched_at").isNotNull())
        .repartition("game_id")
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.col("fetched_at")).alias("r"))
        .select(*keys, *[F.col("r")[c].alias(c) for c in others])
    )


def log_aliases(aliases: DataFrame, applies: tuple[str, ...] = ("log", "both")) -> DataFrame:
    """``(league_id, alias, alias_team)`` for the aliases that apply to one source."""
    return (
        aliases.where(F.col("applies_to").isin(*applies))
        .groupBy("league_id", "alias")
        .agg(F.max("team").alias("alias_team"))
    )


def canonical_names(df: DataFrame, aliases: DataFrame, name_col: str, applies: tuple[str, ...]) -> DataFrame:
    """Replace whole-name matches of old names in ``name_col`` within each league.

    The alias table grows only with the number of leagues; the planner
    broadcasts it when its size is under the broadcast threshold and falls back
    to a shuffle join otherwise.
    """
    a = log_aliases(aliases, applies).withColumnRenamed("alias", name_col)
    return (
        df.join(a, ["league_id", name_col], "left")
        .withColumn(name_col, F.coalesce(F.col("alias_team"), F.col(name_col)))
        .drop("alias_team")
    )


def game_row_shape(rows: DataFrame) -> DataFrame:
    """Per game: rows, home rows and away rows, smallest league and season id."""
    away = is_away_row("matchup")
    return rows.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(~away, 1)).alias("home_rows"),
        F.count(F.when(away, 1)).alias("away_rows"),
        F.min("league_id").alias("league_id"),
        F.min("season_id").alias("season_id"),
    )


def rejected_games(log: DataFrame) -> DataFrame:
    """Games not delivered as exactly one home row and one away row.

    Judged on the latest version of each row, over all season types.
    """
    shape = game_row_shape(latest_rows(log.select("game_id", "team_id", "fetched_at", "matchup", "league_id", "season_id")))
    reason = (
        F.when(F.col("row_count") == 1, "single_row")
        .when(F.col("row_count") > 2, "extra_rows")
        .when(F.col("away_rows") == 2, "no_home_row")
        .when(F.col("home_rows") == 2, "no_away_row")
    )
    return shape.where(
        ~((F.col("row_count") == 2) & (F.col("home_rows") == 1) & (F.col("away_rows") == 1))
    ).select(
        "game_id",
        "league_id",
        "season_id",
        "row_count",
        "home_rows",
        "away_rows",
        reason.alias("reason"),
    )


def score_corrections(log: DataFrame) -> DataFrame:
    """(game_id, team_id) pairs fetched again with different content.

    Shows how many distinct versions there are and the first and latest points.
    """
    distinct_rows = log.distinct()
    return (
        distinct_rows.groupBy("game_id", "team_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.max_by("league_id", "fetched_at").alias("league_id"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.min_by(F.struct("pts"), "fetched_at")["pts"].alias("first_pts"),
            F.max_by(F.struct("pts"), "fetched_at")["pts"].alias("last_pts"),
        )
        .where(F.col("versions") > 1)
        .select(
            "game_id",
            "team_id",
            "league_id",
            "versions",
            "first_fetched_at",
            "last_fetched_at",
            "first_pts",
            "last_pts",
            (~F.col("first_pts").eqNullSafe(F.col("last_pts"))).alias("changed"),
        )
    )


def season_game_counts(log: DataFrame) -> DataFrame:
    """Per league, season id and team: distinct games, raw rows, names used, last fetch."""
    return log.groupBy("league_id", "season_id", "team_id").agg(
        F.countDistinct("game_id").alias("games"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("team_name").alias("names"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def late_arrivals(log: DataFrame, lag_days: float = 2.0) -> DataFrame:
    """How many days after midnight UTC of the game date each row landed, per league and season id."""
    d = parse_game_date("game_date")
    lag = (F.unix_micros("fetched_at") - F.unix_date(d).cast("long") * F.lit(86_400_000_000)) / F.lit(
        86_400_000_000.0
    )
    return (
        log.select("league_id", "season_id", lag.alias("lag"))
        .groupBy("league_id", "season_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("lag").alias("dated_rows"),
            F.count(F.when(F.col("lag") > F.lit(float(lag_days)), 1)).alias("late_rows"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def team_name_history(log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every name a team id used in the log, when, how often, and its alias if any."""
    hist = log.groupBy("league_id", "team_id", "team_name").agg(
        F.min(season_year("season_id")).alias("first_season"),
        F.max(season_year("season_id")).alias("last_season"),
        F.count(F.lit(1)).alias("rows"),
    )
    a = log_aliases(aliases, ("log", "both")).withColumnRenamed("alias", "team_name")
    return hist.join(a, ["league_id", "team_name"], "left").select(
        "league_id",
        "team_id",
        "team_name",
        "first_season",
        "last_season",
        "rows",
        F.col("alias_team").alias("aliased_to"),
    )


def unlisted_team_names(log: DataFrame, aliases: DataFrame, team_list: DataFrame) -> DataFrame:
    """Log names that match no listed team of their league, even after log aliases."""
    per_name = log.groupBy("league_id", "team_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(season_year("season_id")).alias("first_season"),
        F.max(season_year("season_id")).alias("last_season"),
    )
    mapped = (
        canonical_names(per_name, aliases, "team_name", ("log", "both"))
        .groupBy("league_id", "team_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.min("first_season").alias("first_season"),
            F.max("last_season").alias("last_season"),
        )
    )
    listed = team_list.select("league_id", "team_name").distinct()
    return mapped.join(listed, ["league_id", "team_name"], "left_anti").select(
        "league_id", "team_name", "rows", "first_season", "last_season"
    )


REJECTED_GAMES_SQL = """
WITH latest AS (
  SELECT * FROM game_log
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY fetched_at DESC) = 1
), s AS (
  SELECT game_id, min(league_id) AS league_id, min(season_id) AS season_id,
         count(*) AS row_count,
         count(*) FILTER (WHERE strpos(matchup, '@') = 0) AS home_rows,
         count(*) FILTER (WHERE strpos(matchup, '@') > 0) AS away_rows
  FROM latest GROUP BY game_id
)
SELECT game_id, league_id, season_id, row_count, home_rows, away_rows,
       CASE WHEN row_count = 1 THEN 'single_row' WHEN row_count > 2 THEN 'extra_rows'
            WHEN away_rows = 2 THEN 'no_home_row' WHEN home_rows = 2 THEN 'no_away_row' END AS reason
FROM s WHERE NOT (row_count = 2 AND home_rows = 1 AND away_rows = 1)
"""

SCORE_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM game_log),
s AS (
  SELECT game_id, team_id, count(*) AS versions, arg_max(league_id, fetched_at) AS league_id,
         min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
         arg_min_null(pts, fetched_at) AS first_pts, arg_max_null(pts, fetched_at) AS last_pts
  FROM d GROUP BY game_id, team_id
)
SELECT game_id, team_id, league_id, versions, first_fetched_at, last_fetched_at,
       CAST(first_pts AS INTEGER) AS first_pts, CAST(last_pts AS INTEGER) AS last_pts,
       first_pts IS DISTINCT FROM last_pts AS changed
FROM s WHERE versions > 1
"""

SEASON_GAME_COUNTS_SQL = """
SELECT league_id, season_id, team_id, count(DISTINCT game_id) AS games, count(*) AS rows,
       count(DISTINCT team_name) AS names, max(fetched_at) AS last_fetched_at
FROM game_log GROUP BY league_id, season_id, team_id
"""

LATE_ARRIVALS_SQL = """
WITH x AS (
  SELECT league_id, season_id,
         (epoch_us(fetched_at) - epoch_us(CAST(
            CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(game_date AS DATE) END
          AS TIMESTAMP))) / 86400000000.0 AS lag
  FROM game_log
)
SELECT league_id, season_id, count(*) AS rows, count(lag) AS dated_rows,
       count(*) FILTER (WHERE lag > 2) AS late_rows, max(lag) AS max_lag_days
FROM x GROUP BY league_id, season_id
"""

TEAM_NAME_HISTORY_SQL = """
WITH a AS (SELECT league_id, alias, max(team) AS team FROM team_aliases
           WHERE applies_to IN ('log', 'both') GROUP BY league_id, alias)
SELECT l.league_id, l.team_id, l.team_name,
       min(TRY_CAST(right(l.season_id, 4) AS INTEGER)) AS first_season,
       max(TRY_CAST(right(l.season_id, 4) AS INTEGER)) AS last_season,
       count(*) AS rows, any_value(a.team) AS aliased_to
FROM game_log l LEFT JOIN a ON a.league_id = l.league_id AND a.alias = l.team_name
GROUP BY l.league_id, l.team_id, l.team_name
"""

UNLISTED_TEAM_NAMES_SQL = """
WITH a AS (SELECT league_id, alias, max(team) AS team FROM team_aliases
           WHERE applies_to IN ('log', 'both') GROUP BY league_id, alias),
m AS (
  SELECT l.league_id, coalesce(a.team, l.team_name) AS team_name, TRY_CAST(right(l.season_id, 4) AS INTEGER) AS yr
  FROM game_log l LEFT JOIN a ON a.league_id = l.league_id AND a.alias = l.team_name
)
SELECT league_id, team_name, count(*) AS rows, min(yr) AS first_season, max(yr) AS last_season
FROM m
WHERE NOT EXISTS (SELECT 1 FROM team_list t WHERE t.league_id = m.league_id AND t.team_name = m.team_name)
GROUP BY league_id, team_name
"""

CLEAN_LOG_SQL = """
SELECT DISTINCT league_id, season_id, team_id, team_abbreviation, team_name, game_id,
       TRY_CAST(game_date AS DATE) AS game_date, matchup, wl, minutes, pts, fgm, fga, fg_pct, fg3m, fg3a,
       ftm, fta, reb, ast, tov, plus_minus, fetched_at
FROM game_log
WHERE pts IS NOT NULL AND regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(game_date AS DATE) IS NOT NULL
"""

LATEST_LOG_ROWS_SQL = """
SELECT * FROM game_log
QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY fetched_at DESC) = 1
"""
