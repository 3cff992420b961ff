"""Pre-game features from only what the feed had delivered by game day.

The feed lands results late and corrects them later, so features computed over
the finished log know more than a live forecast could. Here every game's log
rows become versions with the time span in which they were the latest known.
Each team's (and each pair's) results then enter and leave an ordered list as
time passes, and a game reads the list as it was at its own cutoff.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import is_regular_season
from courtline.functions.shipping import ship_by_value
from courtline.operators.games import pair_games
from courtline.operators.log import canonical_names
from courtline.schemas import FEATURE_COLUMNS

CUTOFF_HOUR = 12  # UTC, on the day of the game
_HOUR = 3_600_000_000  # microseconds
# What can happen at one moment, in this order: a game looks back, a result is withdrawn, a result is learned.
LOOK, WITHDRAW, LEARN = 0, 1, 2


def known_games(log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Prepared regular-season games in every version that the log ever gave them.

    A version holds for cutoffs after ``known_from`` up to and including
    ``known_until`` (microseconds; null: until now). Rows fetched again unchanged
    make no version, so a game has as many as it had corrections.
    """
    content = F.struct("league_id", "season_id", "team_name", "pts", "game_date", "matchup")
    rows = (
        log.select("game_id", "team_id", F.unix_micros("fetched_at").alias("since"), content.alias("row"))
        .groupBy("game_id", "team_id", "since")
        .agg(F.max("row").alias("row"))
        .repartition("game_id")  # after copies are gone; the steps up to the versions find their rows in place
    )
    of_row = Window.partitionBy("game_id", "team_id").orderBy("since")
    changes = (
        rows.withColumn("before", F.lag("row").over(of_row))
        .where(~F.col("row").eqNullSafe(F.col("before")))
        .withColumn("until", F.lead("since").over(of_row))
    )
    moments = changes.select("game_id", F.col("since").alias("known_from")).distinct()
    moments = moments.withColumn(
        "known_until", F.lead("known_from").over(Window.partitionBy("game_id").orderBy("known_from"))
    )
    latest = (F.col("since") <= F.col("known_from")) & (F.col("until").isNull() | (F.col("until") > F.col("known_from")))
    # Each version is paired like a game of its own.
    version = F.struct("game_id", "known_from", "known_until").alias("game_id")
    known = moments.join(changes, "game_id").where(latest).select(version, "team_id", "row.*")
    games, _ = pair_games(canonical_names(known.where(is_regular_season()), aliases, "team_name", ("log", "both")))
    return games.select("game_id.*", "league_id", "home_team", "away_team", "home_win")


def _by_key(home: Column, away: Column, pair: Column) -> Column:
    """One row for the home team, the away team and the pair of both, each with its own ``value``."""
    h, a = F.col("home_team"), F.col("away_team")

    def row(is_pair: bool, first: Column, second: Column, value: Column) -> Column:
        return F.struct(
            F.lit(is_pair).alias("is_pair"), first.alias("first"), second.alias("second"), value.cast("int").alias("value")
        )

    return F.inline(
        F.array(
            row(False, h, F.lit(""), home),
            row(False, a, F.lit(""), away),
            row(True, F.least(h, a), F.greatest(h, a), pair),
        )
    )


def look_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Previous result and win streak at every look, from rows in order of key, moment and step.

    Only one key's results are held at a time, as sorted lists of game ids.
    """
    key, played, lost = None, [], []
    for batch in batches:
        out = []
        for league, is_pair, first, second, _, step, game_id, value in batch.itertuples(index=False):
            if (league, is_pair, first, second) != key:
                key, played, lost = (league, is_pair, first, second), [], []
            if step == LOOK:
                n, losses = bisect_left(played, game_id), bisect_left(lost, game_id)
                streak = n - (bisect_right(played, lost[losses - 1]) if losses else 0)
                out.append((game_id, value, int(n > 0), streak))
            else:
                for ids in (played,) if value else (played, lost):
                    if step == LEARN:
                        insort(ids, game_id)
                    else:
                        del ids[bisect_left(ids, game_id)]
        yield pd.DataFrame(out, columns=["game_id", "place", "has_previous", "streak"])


def features_as_known(features: DataFrame, log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Games with a day and their six features from the log rows fetched before noon UTC of that day.

    ``features`` are the games with the features of the finished log; the game
    itself and the rank feature stay as there. ``changed`` counts the features
    that differ.
    """
    games = features.where(F.col("game_date").isNotNull())
    won = F.col("home_win")
    low_won = F.when(won == 1, F.col("home_team") <= F.col("away_team")).otherwise(F.col("away_team") <= F.col("home_team"))
    results = known_games(log, aliases).select(
        "league_id", "game_id", "known_from", "known_until", _by_key(won, 1 - won, low_won)
    )
    moment = F.inline(
        F.array(
            F.struct(F.col("known_from").alias("moment"), F.lit(LEARN).alias("step")),
            F.struct(F.col("known_until").alias("moment"), F.lit(WITHDRAW).alias("step")),
        )
    )
    keys = ["league_id", "is_pair", "first", "second"]
    columns = [*keys, "moment", "step", "game_id", "value"]
    changes = results.select(*keys, "game_id", "value", moment).where("moment IS NOT NULL")
    cutoff = (F.unix_date("game_date").cast("long") * 24 + CUTOFF_HOUR) * _HOUR
    looks = games.select(
        "league_id", "game_id", cutoff.alias("moment"), F.lit(LOOK).alias("step"), _by_key(F.lit(0), F.lit(1), F.lit(2))
    )
    ship_by_value(sys.modules[__name__])
    seen = (
        changes.select(*columns)
        .unionByName(looks.select(*columns))
        .repartition(*keys)
        .sortWithinPartitions(*keys, "moment", "step")
        .mapInPandas(look_back, "game_id string, place int, has_previous int, streak int")
    )

    def at(place: int, value: str) -> Column:
        return F.max(F.when(F.col("place") == place, F.col(value)))

    state = seen.groupBy("game_id").agg(
        at(0, "streak").alias("home"), at(1, "streak").alias("away"), at(2, "has_previous").alias("met"), at(2, "streak").alias("low")
    )
    # A pair's "streak" is that of its first name, so the latest meeting was won by that team if it is above 0.
    last_winner = F.when(F.col("low") > 0, F.least("home_team", "away_team")).otherwise(F.greatest("home_team", "away_team"))
    known = {
        "home_won_previous": F.col("home") > 0,
        "away_won_previous": F.col("away") > 0,
        "home_streak": F.col("home"),
        "away_streak": F.col("away"),
        "home_higher_rank": F.col("home_higher_rank"),
        "home_won_last": (F.col("met") == 1) & (last_winner == F.col("home_team")),
    }
    known = {c: known[c].cast("int") for c in FEATURE_COLUMNS}
    return games.join(state, "game_id").select(
        *["game_id", "league_id", "season", "game_date", "home_team", "away_team", "home_win"],
        *[v.alias(c) for c, v in known.items()],
        sum(((v != F.col(c)).cast("int") for c, v in known.items()), F.lit(0)).alias("changed"),
    )
