"""From the team-game log to one oriented row per game, and back to long form.

``prepare_games`` pairs the two team rows of each game by the ``@`` in the
matchup text instead of by arrival order, so no swap is needed and every
column (names, ids, points) is oriented the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import REGULAR_SEASON, is_away_row, parse_game_date, season_year
from courtline.operators.log import canonical_names, latest_rows_by_game

_SIDE_FIELDS = ("league_id", "season_id", "team_name", "team_id", "pts", "game_date")


def _side(away: bool):
    cond = is_away_row("matchup")
    if not away:
        cond = ~cond
    return F.max(F.when(cond, F.struct(*_SIDE_FIELDS)))


def pair_games(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group log rows by game; split into valid games and the ids of rejected ones.

    A game is valid when it has exactly two rows, one home (no ``@``) and one
    away. Returns ``(games, rejected_game_ids)``.
    """
    away = is_away_row("matchup")
    grouped = rows.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(away, 1)).alias("n_away"),
        _side(away=False).alias("h"),
        _side(away=True).alias("a"),
    )
    valid = (F.col("n") == 2) & (F.col("n_away") == 1)
    games = grouped.where(valid).select(
        "game_id",
        F.col("h.league_id").alias("league_id"),
        F.col("h.season_id").alias("season_id"),
        season_year(F.col("h.season_id")).alias("season"),
        F.coalesce(parse_game_date(F.col("h.game_date")), parse_game_date(F.col("a.game_date"))).alias(
            "game_date"
        ),
        F.col("h.team_name").alias("home_team"),
        F.col("a.team_name").alias("away_team"),
        F.col("h.team_id").alias("home_team_id"),
        F.col("a.team_id").alias("away_team_id"),
        F.col("h.pts").alias("home_points"),
        F.col("a.pts").alias("away_points"),
        F.when(F.col("h.pts") > F.col("a.pts"), 1).otherwise(0).alias("home_win"),
    )
    rejected_ids = grouped.where(~valid).select("game_id")
    return games, rejected_ids


def season_rows(
    log: DataFrame,
    aliases: DataFrame,
    first_season: int | None = None,
    last_season: int | None = None,
    season_type: str = REGULAR_SEASON,
    is_latest: bool = False,
) -> DataFrame:
    """Latest version of each team row of one type of season, with canonical names.

    With ``is_latest`` the log has no other versions, as a current-state table.
    """
    rows = log if is_latest else latest_rows_by_game(log)
    cond = F.col("season_id").startswith(season_type)
    year = season_year("season_id")
    if first_season is not None:
        cond = cond & (year >= F.lit(int(first_season)))
    if last_season is not None:
        cond = cond & (year <= F.lit(int(last_season)))
    rows = rows.where(cond)
    return canonical_names(rows, aliases, "team_name", ("log", "both"))


def prepare_games_with_rejects(
    log: DataFrame,
    aliases: DataFrame,
    first_season: int | None = None,
    last_season: int | None = None,
    season_type: str = REGULAR_SEASON,
    is_latest: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """``prepare_games`` plus the ids of the games it rejected."""
    needed = list(_SIDE_FIELDS) + ["game_id", "matchup", "fetched_at"]
    rows = season_rows(log.select(*dict.fromkeys(needed)), aliases, first_season, last_season, season_type, is_latest)
    return pair_games(rows)


def prepare_games(
    log: DataFrame,
    aliases: DataFrame,
    first_season: int | None = None,
    last_season: int | None = None,
    season_type: str = REGULAR_SEASON,
    is_latest: bool = False,
) -> DataFrame:
    """One oriented home/away row per valid game of the regular season, or of another ``season_type``.

    Takes the latest version of every team row, keeps season ids of that type whose
    starting year is within ``[first_season, last_season]`` (either bound
    optional), applies log aliases and pairs the rows by game. ``home_win`` is 1
    only when the home side scored strictly more; ties and missing points give 0.
    ``is_latest`` says that the log holds the latest versions only.
    """
    games, _ = prepare_games_with_rejects(log, aliases, first_season, last_season, season_type, is_latest)
    return games


def team_games(games: DataFrame, carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Each game credited to both sides: one row per team per game with its result.

    ``won`` is 1 for the home row when ``home_win`` is 1 and for the away row
    otherwise, so every game has exactly one winner. Columns named in
    ``carry`` are copied to both rows, so later steps need no join back to
    the games.
    """
    home = F.struct(
        F.col("home_team").alias("team"),
        F.col("home_team_id").alias("team_id"),
        F.col("away_team").alias("opponent"),
        F.lit(True).alias("is_home"),
        F.col("home_points").alias("points"),
        F.col("away_points").alias("opponent_points"),
        F.when(F.col("home_win") == 1, 1).otherwise(0).alias("won"),
    )
    away = F.struct(
        F.col("away_team").alias("team"),
        F.col("away_team_id").alias("team_id"),
        F.col("home_team").alias("opponent"),
        F.lit(False).alias("is_home"),
        F.col("away_points").alias("points"),
        F.col("home_points").alias("opponent_points"),
        F.when(F.col("home_win") == 1, 0).otherwise(1).alias("won"),
    )
    base = ["game_id", "league_id", "season_id", "season", "game_date"]
    extra = [c for c in carry if c not in base]
    return games.select(*base, *extra, F.inline(F.array(home, away)))


PREPARED_GAMES_SQL = """
WITH latest AS (
  SELECT * FROM game_log
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY fetched_at DESC) = 1
), alias AS (
  SELECT league_id, alias, max(team) AS team FROM team_aliases
  WHERE applies_to IN ('log', 'both') GROUP BY league_id, alias
), r AS (
  SELECT l.game_id, l.league_id, l.season_id, l.team_id, l.pts, l.game_date,
         coalesce(a.team, l.team_name) AS team, strpos(l.matchup, '@') > 0 AS away
  FROM latest l LEFT JOIN alias a ON a.league_id = l.league_id AND a.alias = l.team_name
  WHERE starts_with(l.season_id, '2')
), g AS (
  SELECT game_id,
         count(*) AS n, count(*) FILTER (WHERE away) AS n_away,
         max(league_id) FILTER (WHERE NOT away) AS league_id,
         max(season_id) FILTER (WHERE NOT away) AS season_id,
         max(team) FILTER (WHERE NOT away) AS home_team,
         max(team) FILTER (WHERE away) AS away_team,
         max(team_id) FILTER (WHERE NOT away) AS home_team_id,
         max(team_id) FILTER (WHERE away) AS away_team_id,
         max(pts) FILTER (WHERE NOT away) AS home_points,
         max(pts) FILTER (WHERE away) AS away_points,
         max(game_date) FILTER (WHERE NOT away) AS home_date,
         max(game_date) FILTER (WHERE away) AS away_date
  FROM r GROUP BY game_id
)
SELECT game_id, league_id, season_id,
       TRY_CAST(right(season_id, 4) AS INTEGER) AS season,
       coalesce(
         CASE WHEN regexp_full_match(home_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(home_date AS DATE) END,
         CASE WHEN regexp_full_match(away_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(away_date AS DATE) END
       ) AS game_date,
       home_team, away_team, home_team_id, away_team_id,
       CAST(home_points AS INTEGER) AS home_points, CAST(away_points AS INTEGER) AS away_points,
       CASE WHEN home_points > away_points THEN 1 ELSE 0 END AS home_win
FROM g WHERE n = 2 AND n_away = 1
"""

TEAM_GAMES_SQL = f"""
WITH games AS ({PREPARED_GAMES_SQL})
SELECT game_id, league_id, season_id, season, game_date, home_team AS team, home_team_id AS team_id,
       away_team AS opponent, true AS is_home, home_points AS points, away_points AS opponent_points,
       CASE WHEN home_win = 1 THEN 1 ELSE 0 END AS won
FROM games
UNION ALL
SELECT game_id, league_id, season_id, season, game_date, away_team, away_team_id,
       home_team, false, away_points, home_points,
       CASE WHEN home_win = 1 THEN 0 ELSE 1 END
FROM games
"""
