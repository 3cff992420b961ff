"""Playing out a season that has not begun: each predicted result feeds the features of later games.

A game needs the predictions of its teams' earlier games, so games of linked
teams are predicted one after the other. Teams that no chain of games links are
played out in tasks of their own.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.shipping import ship_by_value
from courtline.operators.features import pair_state_after, team_state_after
from courtline.schemas import FEATURE_COLUMNS

SCHEMA = (
    "game_id string, league_id string, season int, game_date date, home_team string, away_team string, "
    + ", ".join(f"{c} int" for c in FEATURE_COLUMNS)
    + ", home_win_chance double, home_win int"
)


class SavedForest:
    """A forest saved by MLlib, for predicting single games without a Spark job for each."""

    def __init__(self, nodes: pd.DataFrame):
        """``nodes``: one row per node with its tree, place in the tree, split, children and class counts."""
        nodes = nodes.sort_values(["tree", "id"], ignore_index=True)
        self.roots = np.flatnonzero(nodes["id"] == 0)
        start = self.roots[np.searchsorted(self.roots, np.arange(len(nodes)), side="right") - 1]
        self.feature = nodes["feature"].to_numpy()
        self.threshold = nodes["threshold"].to_numpy(float)
        self.left, self.right = start + nodes["left"].to_numpy(), start + nodes["right"].to_numpy()
        counts = np.array([[*c, 0.0][:2] for c in nodes["counts"]], float)
        self.shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1e-300)

    def chance(self, x: np.ndarray) -> float:
        """Chance of label 1: the mean share of that label in the leaves that ``x`` reaches."""
        node = self.roots
        while (inner := self.feature[node] >= 0).any():
            goes_left = x[self.feature[node]] <= self.threshold[node]
            node = np.where(inner, np.where(goes_left, self.left[node], self.right[node]), node)
        votes = self.shares[node].sum(axis=0)
        return float(votes[1] / votes.sum())


def saved_forest(nodes: DataFrame) -> SavedForest:
    """Read a forest from the node table (``data``) of its saved model. The whole forest fits a driver, as when fitted."""
    n, split = F.col("nodeData"), F.col("nodeData.split")
    return SavedForest(
        nodes.select(
            F.col("treeID").alias("tree"),
            n["id"].alias("id"),
            split["featureIndex"].alias("feature"),
            F.coalesce(F.get(split["leftCategoriesOrThreshold"], F.lit(0)), F.lit(0.0)).alias("threshold"),
            n["leftChild"].alias("left"),
            n["rightChild"].alias("right"),
            n["impurityStats"].alias("counts"),
        ).toPandas()
    )


def linked_teams(games: DataFrame) -> DataFrame:
    """``(team, linked)``: the first name among all teams that a chain of games links to a team.

    Every pass brings the name one game further; teams of one schedule are few games apart.
    """
    both = [F.struct(F.col(a).alias("team"), F.col(b).alias("other")) for a, b in (("home_team", "away_team"), ("away_team", "home_team"))]
    edges = games.select(F.inline(F.array(*both))).distinct().checkpoint(eager=True)
    now = edges.groupBy("team").agg(F.least(F.min("other"), F.col("team")).alias("linked")).checkpoint(eager=True)
    while True:
        other = now.select(F.col("team").alias("other"), F.col("linked").alias("theirs"))
        near = edges.join(other, "other").groupBy("team").agg(F.min("theirs").alias("theirs"))
        after = now.join(near, "team").select(
            "team", F.least("linked", "theirs").alias("linked"), (F.col("theirs") < F.col("linked")).alias("moved")
        ).checkpoint(eager=True)
        now = after.drop("moved")
        if after.where("moved").isEmpty():
            return now


def play_out(games: DataFrame, earlier: DataFrame, forest: SavedForest) -> DataFrame:
    """Predict ``games`` of one league's season in id order, knowing only the results of ``earlier`` games.

    ``games`` carry ``home_index``, ``away_index``, ``width`` and ``home_higher_rank``; their results are not read.
    """
    before = (F.col("season") - 1).alias("season")
    g = games.select(
        "game_id", "league_id", "season", "game_date", "home_team", "away_team",
        "home_index", "away_index", "width", "home_higher_rank",
        F.least("home_team", "away_team").alias("pair_low"), F.greatest("home_team", "away_team").alias("pair_high"),
    )
    teams = g.select("league_id", before, F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
    streaks = team_state_after(earlier, teams).select("team", F.coalesce("carry_streak", F.lit(0)).alias("streak"))
    met = pair_state_after(earlier, g.select("league_id", before, "pair_low", "pair_high").distinct())
    rows = (
        g.join(streaks.select(F.col("team").alias("home_team"), F.col("streak").alias("home_before")), "home_team")
        .join(streaks.select(F.col("team").alias("away_team"), F.col("streak").alias("away_before")), "away_team")
        .join(met.select("pair_low", "pair_high", F.col("carry").alias("last_winner")), ["pair_low", "pair_high"])
        .join(linked_teams(g).withColumnRenamed("team", "home_team"), "home_team")
    )
    shared = games.sparkSession.sparkContext.broadcast(forest)

    def play(season: pd.DataFrame) -> pd.DataFrame:
        streak, winner, out = {}, {}, []
        for r in season.sort_values("game_id").itertuples(index=False):
            home, away = streak.get(r.home_team, r.home_before), streak.get(r.away_team, r.away_before)
            pair = (r.pair_low, r.pair_high)
            won_last = winner.get(pair, r.last_winner) == r.home_team
            state = [int(home > 0), int(away > 0), int(home), int(away), int(r.home_higher_rank), int(won_last)]
            x = np.zeros(len(state) + 2 * r.width)
            x[: len(state)] = state
            x[[len(state) + r.home_index, len(state) + r.width + r.away_index]] = 1
            chance = shared.value.chance(x)
            win = int(chance > 0.5)
            streak[r.home_team], streak[r.away_team] = (home + 1, 0) if win else (0, away + 1)
            winner[pair] = r.home_team if win else r.away_team
            out.append((r.game_id, r.league_id, r.season, r.game_date, r.home_team, r.away_team, *state, chance, win))
        return pd.DataFrame(out, columns=[c.split()[0] for c in SCHEMA.split(", ")])

    ship_by_value(sys.modules[__name__])
    return rows.groupBy("linked").applyInPandas(play, SCHEMA)
