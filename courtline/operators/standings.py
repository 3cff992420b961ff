"""Supplied and derived standings: prior-season rank lookups and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.placing import by_series
from courtline.operators.games import PREPARED_GAMES_SQL, TEAM_GAMES_SQL
from courtline.operators.records import DERIVED_STANDINGS_SQL
from courtline.sources.standings import LOADED_STANDINGS_SQL


def season_ranks(standings: DataFrame) -> DataFrame:
    """One rank per (league_id, season, team): the largest when a team has several."""
    return standings.groupBy("league_id", "season", "team").agg(F.max("rank").alias("rank"))


def with_prior_ranks(games: DataFrame, standings: DataFrame) -> DataFrame:
    """Add ``home_rank``, ``away_rank`` (season - 1, exact name) and ``home_higher_rank``.

    The rank table grows with leagues and seasons, not with games; the planner
    broadcasts it while it is under the broadcast threshold and otherwise joins
    it league season by league season.
    """
    ranks = season_ranks(standings)
    home = ranks.select(
        "league_id",
        (F.col("season") + 1).alias("season"),
        F.col("team").alias("home_team"),
        F.col("rank").alias("home_rank"),
    )
    away = ranks.select(
        "league_id",
        (F.col("season") + 1).alias("season"),
        F.col("team").alias("away_team"),
        F.col("rank").alias("away_rank"),
    )
    out = (
        by_series(games)
        .join(by_series(home), ["league_id", "season", "home_team"], "left")
        .join(by_series(away), ["league_id", "season", "away_team"], "left")
    )
    flag = F.when(
        F.col("home_rank").isNotNull() & F.col("away_rank").isNotNull() & (F.col("home_rank") < F.col("away_rank")),
        1,
    ).otherwise(0)
    return out.withColumn("home_higher_rank", flag)


def prior_season_ranks(games: DataFrame, standings: DataFrame) -> DataFrame:
    """Each game's home and away prior-season ranks, the lookup behind the rank feature."""
    return with_prior_ranks(games, standings).select(
        "game_id",
        "league_id",
        "season",
        (F.col("season") - 1).alias("prior_season"),
        "home_team",
        "away_team",
        "home_rank",
        "away_rank",
        "home_higher_rank",
    )


def schedule_strength(team_games: DataFrame, standings: DataFrame) -> DataFrame:
    """How strong each team's opponents were, per league and season.

    * ``opp_win_pct``: mean over the team's games of the opponent's win
      percentage over the whole season (100 x wins / games, unrounded);
    * ``ranked_games``: games against an opponent with a supplied rank for
      the previous season, and ``opp_prior_rank`` the mean of those ranks
      (null when there is none). A team with several ranks takes the largest.

    Two aggregations around one join: team-season records and prior ranks
    grow with teams and seasons, not with games, and are joined to the long
    form on (league, season, opponent), so no task holds more than one
    opponent's season of games.
    """
    opp_records = team_games.groupBy("league_id", "season", F.col("team").alias("opponent")).agg(
        (F.sum("won") * 100.0 / F.count(F.lit(1))).alias("opp_season_pct")
    )
    ranks = season_ranks(standings).select(
        "league_id",
        (F.col("season") + 1).alias("season"),
        F.col("team").alias("opponent"),
        F.col("rank").alias("opp_rank"),
    )
    keys = ["league_id", "season", "opponent"]
    j = team_games.join(opp_records, keys, "left").join(ranks, keys, "left")
    return j.groupBy("league_id", "season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("opp_season_pct").alias("opp_win_pct"),
        F.count("opp_rank").alias("ranked_games"),
        F.avg("opp_rank").alias("opp_prior_rank"),
    )


def standings_check(standings: DataFrame, derived: DataFrame) -> DataFrame:
    """Full outer match of supplied and derived records per (league, season, team)."""
    supplied = standings.groupBy("league_id", "season", "team").agg(
        F.max_by(F.struct("wins", "losses"), "rank").alias("s")
    )
    d = derived.select(
        "league_id",
        "season",
        "team",
        F.col("wins").alias("derived_wins"),
        F.col("losses").alias("derived_losses"),
        F.lit(True).alias("has_derived"),
    )
    j = supplied.join(d, ["league_id", "season", "team"], "full")
    status = (
        F.when(F.col("s").isNull(), "missing_supplied")
        .when(F.col("has_derived").isNull(), "missing_derived")
        .when(
            (F.col("s.wins") == F.col("derived_wins")) & (F.col("s.losses") == F.col("derived_losses")),
            "match",
        )
        .otherwise("mismatch")
    )
    return j.select(
        "league_id",
        "season",
        "team",
        F.col("s.wins").alias("supplied_wins"),
        F.col("s.losses").alias("supplied_losses"),
        "derived_wins",
        "derived_losses",
        status.alias("status"),
    )


PRIOR_RANKS_CTE = (
    "ranks AS (SELECT league_id, season, team, max(rank) AS rank "
    f"FROM ({LOADED_STANDINGS_SQL}) GROUP BY league_id, season, team)"
)

PRIOR_SEASON_RANKS_SQL = f"""
WITH games AS ({PREPARED_GAMES_SQL}), {PRIOR_RANKS_CTE}
SELECT g.game_id, g.league_id, g.season, g.season - 1 AS prior_season, g.home_team, g.away_team,
       h.rank AS home_rank, a.rank AS away_rank,
       CASE WHEN h.rank IS NOT NULL AND a.rank IS NOT NULL AND h.rank < a.rank THEN 1 ELSE 0 END AS home_higher_rank
FROM games g
LEFT JOIN ranks h ON h.league_id = g.league_id AND h.season = g.season - 1 AND h.team = g.home_team
LEFT JOIN ranks a ON a.league_id = g.league_id AND a.season = g.season - 1 AND a.team = g.away_team
"""

STANDINGS_CHECK_SQL = f"""
WITH s AS (
  SELECT league_id, season, team, arg_max_null(wins, rank) AS wins, arg_max_null(losses, rank) AS losses
  FROM ({LOADED_STANDINGS_SQL}) GROUP BY league_id, season, team
), d AS ({DERIVED_STANDINGS_SQL})
SELECT coalesce(s.league_id, d.league_id) AS league_id, coalesce(s.season, d.season) AS season,
       coalesce(s.team, d.team) AS team,
       s.wins AS supplied_wins, s.losses AS supplied_losses, d.wins AS derived_wins, d.losses AS derived_losses,
       CASE WHEN s.team IS NULL THEN 'missing_supplied' WHEN d.team IS NULL THEN 'missing_derived'
            WHEN s.wins = d.wins AND s.losses = d.losses THEN 'match' ELSE 'mismatch' END AS status
FROM s FULL OUTER JOIN d ON s.league_id = d.league_id AND s.season = d.season AND s.team = d.team
"""

SCHEDULE_STRENGTH_SQL = f"""
WITH tg AS ({TEAM_GAMES_SQL}), {PRIOR_RANKS_CTE},
rec AS (SELECT league_id, season, team, 100.0 * sum(won) / count(*) AS pct FROM tg GROUP BY league_id, season, team)
SELECT tg.league_id, tg.season, tg.team, count(*) AS games, avg(rec.pct) AS opp_win_pct,
       count(r.rank) AS ranked_games, avg(r.rank) AS opp_prior_rank
FROM tg
LEFT JOIN rec ON rec.league_id = tg.league_id AND rec.season = tg.season AND rec.team = tg.opponent
LEFT JOIN ranks r ON r.league_id = tg.league_id AND r.season = tg.season - 1 AND r.team = tg.opponent
GROUP BY tg.league_id, tg.season, tg.team
"""
