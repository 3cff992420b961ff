"""Team strength within a season: ratings from margins, and odds of finishing first.

Both jobs first reduce the games to one row per pairing of a season, so a group
holds at most the pairings of one league's season, however long the history.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.shipping import ship_by_value
from courtline.operators.games import team_games

RUNS = 1000
# Runs and pairings of a season that are played at once.
BLOCK_RUNS = 250
BLOCK_PAIRINGS = 20_000


def solve_ratings(team: np.ndarray, opponent: np.ndarray, games: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """Ratings of teams numbered from 0, from one row per team and opponent, in both directions.

    Solves "games times rating, less the opponents' ratings, is the summed margin"
    for all teams together by conjugate gradients, which need only the rows. All
    margins of teams linked by games cancel, and so does every step, so each such
    group keeps the mean of 0 that it starts with.
    """
    n = int(team.max()) + 1
    played, total = np.bincount(team, games, n), np.bincount(team, margin, n)
    ratings, residual = np.zeros(n), total.astype(float)
    direction, square = residual.copy(), residual @ residual
    for _ in range(20 * n + 100):
        if np.abs(residual).max() <= 1e-10:
            break
        pushed = played * direction - np.bincount(team, games * direction[opponent], n)
        step = square / (direction @ pushed)
        ratings += step * direction
        residual -= step * pushed
        direction *= (residual @ residual) / square
        square = residual @ residual
        direction += residual
    return ratings


def _rate(pairings: pd.DataFrame) -> pd.DataFrame:
    pairings = pairings.sort_values(["team", "opponent"])
    teams, team = np.unique(pairings["team"].to_numpy(str), return_inverse=True)
    games, margin = pairings["games"].to_numpy(float), pairings["margin"].to_numpy(float)
    ratings = solve_ratings(team, np.searchsorted(teams, pairings["opponent"].to_numpy(str)), games, margin)
    played = np.bincount(team, games)
    return pd.DataFrame(
        {
            "league_id": pairings["league_id"].iloc[0],
            "season": pairings["season"].iloc[0],
            "team": teams,
            "games": played.astype("int64"),
            "avg_margin": np.bincount(team, margin) / played,
            "rating": ratings,
        }
    )


def team_ratings(games: DataFrame) -> DataFrame:
    """Each team's strength per season in points: its mean margin, adjusted for its opponents' strength.

    A rating is the mean over the team's games of its margin plus the opponent's
    rating. The ratings of teams linked by games, directly or through others, have
    a mean of 0. Games without points are left out.
    """
    pairings = (
        team_games(games.where(F.col("home_points").isNotNull() & F.col("away_points").isNotNull()))
        .groupBy("league_id", "season", "team", "opponent")
        .agg(F.count(F.lit(1)).alias("games"), F.sum(F.col("points") - F.col("opponent_points")).alias("margin"))
    )
    ship_by_value(sys.modules[__name__])
    return pairings.groupBy("league_id", "season").applyInPandas(
        _rate, "league_id string, season int, team string, games bigint, avg_margin double, rating double"
    )


def win_chances(features: DataFrame) -> DataFrame:
    """Home-win chance per league and ``home_higher_rank``: the share of home wins among all such games."""
    return features.groupBy("league_id", "home_higher_rank").agg(
        F.avg(F.when(F.col("home_win") == 1, 1.0).otherwise(0.0)).alias("chance")
    )


def add_by_team(wins: np.ndarray, team: np.ndarray, more: np.ndarray) -> None:
    """Add every row of ``more`` to its team's row of ``wins``."""
    order = np.argsort(team, kind="stable")
    starts = np.flatnonzero(np.diff(team[order], prepend=-1))
    wins[team[order][starts]] += np.add.reduceat(more[order], starts)


def _play(runs: int):
    def run(pairings: pd.DataFrame) -> pd.DataFrame:
        pairings = pairings.sort_values(["home_team", "away_team", "home_higher_rank"])
        league, season = (pairings[c].iloc[0] for c in ("league_id", "season"))
        names = pairings[["home_team", "away_team"]].to_numpy(str)
        teams, sides = np.unique(names, return_inverse=True)
        home, away = sides.reshape(names.shape).T
        games, chance = (pairings[c].to_numpy()[:, None] for c in ("games", "chance"))
        firsts = np.zeros(len(teams))
        for block, start in enumerate(range(0, runs, BLOCK_RUNS)):
            rng = np.random.default_rng(zlib.crc32(f"{league}/{season}/{block}".encode()))
            wins = np.zeros((len(teams), min(BLOCK_RUNS, runs - start)), np.int64)
            for i in range(0, len(pairings), BLOCK_PAIRINGS):
                part = slice(i, i + BLOCK_PAIRINGS)
                # Games of one pairing have the same chance, so their home wins are drawn at once.
                home_wins = rng.binomial(games[part], chance[part], (len(games[part]), wins.shape[1]))
                add_by_team(wins, home[part], home_wins)
                add_by_team(wins, away[part], games[part] - home_wins)
            first = wins == wins.max(axis=0)
            firsts += (first / first.sum(axis=0)).sum(axis=1)
        return pd.DataFrame({"league_id": league, "season": season, "team": teams, "first_share": firsts / runs})

    return run


def season_odds(features: DataFrame, runs: int = RUNS) -> DataFrame:
    """Expected wins and odds of finishing first, from playing every season ``runs`` times.

    Every game is won by its home team with the chance of :func:`win_chances`. Teams
    tied for first share the run. Draws depend only on league, season and run, so a
    repeated call gives the same odds.
    """
    pairings = (
        features.groupBy("league_id", "season", "home_team", "away_team", "home_higher_rank")
        .agg(F.count(F.lit(1)).alias("games"))
        .join(win_chances(features), ["league_id", "home_higher_rank"])
    )
    sides = F.explode(
        F.array(
            F.struct(F.col("home_team").alias("team"), F.col("chance").alias("p")),
            F.struct(F.col("away_team").alias("team"), (1 - F.col("chance")).alias("p")),
        )
    )
    expected = (
        pairings.select("league_id", "season", "games", sides.alias("side"))
        .groupBy("league_id", "season", F.col("side.team").alias("team"))
        .agg(F.sum("games").alias("games"), F.sum(F.col("games") * F.col("side.p")).alias("expected_wins"))
    )
    ship_by_value(sys.modules[__name__])
    firsts = pairings.groupBy("league_id", "season").applyInPandas(
        _play(runs), "league_id string, season int, team string, first_share double"
    )
    return expected.join(firsts, ["league_id", "season", "team"])
