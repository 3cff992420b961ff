"""A seven-game, four-team example with hand-worked results.

The teams, scores and standings are made up for the tests. Game 004 is a
tie (an away win); seasons 2017 and 2018 follow each other, so streaks cross
the season boundary.
"""

from __future__ import annotations

import datetime as dt
import os

from courtline import schemas

GAMES = [
    ("001", "22017", "2017-10-17", "A", "B", 100, 90),
    ("002", "22017", "2017-10-17", "C", "D", 88, 95),
    ("003", "22017", "2017-10-18", "B", "A", 97, 99),
    ("004", "22017", "2017-10-18", "D", "C", 101, 101),
    ("005", "22018", "2018-10-16", "C", "D", 105, 96),
    ("006", "22018", "2018-10-16", "A", "B", 110, 100),
    ("007", "22018", "2018-10-17", "A", "C", 90, 92),
]
TEAM_IDS = {"A": 1, "B": 2, "C": 3, "D": 4}
# Standings, best first.
STANDINGS = {2016: ["A", "B", "C", "D"], 2017: ["A", "C", "D", "B"]}

# game_id: (home_win, home_won_previous, away_won_previous, home_streak, away_streak,
#           home_higher_rank, home_won_last, home_won_last as the original code stored it)
EXPECTED_FEATURES = {
    "001": (1, 0, 0, 0, 0, 1, 0, 0),
    "002": (0, 0, 0, 0, 0, 1, 0, 0),
    "003": (0, 0, 1, 0, 1, 0, 0, 1),
    "004": (0, 1, 0, 1, 0, 0, 1, 1),
    "005": (1, 1, 0, 1, 0, 1, 1, 0),
    "006": (1, 1, 0, 2, 0, 1, 1, 1),
    "007": (0, 1, 1, 3, 2, 1, 0, 0),
}

# (season, date): {team: win_pct}; each season is its own series.
EXPECTED_TIMELINE = {
    (2017, "2017-10-17"): {"A": 100.0, "B": 0.0, "C": 0.0, "D": 100.0},
    (2017, "2017-10-18"): {"A": 100.0, "B": 0.0, "C": 50.0, "D": 50.0},
    (2018, "2018-10-16"): {"A": 100.0, "B": 0.0, "C": 100.0, "D": 0.0},
    (2018, "2018-10-17"): {"A": 50.0, "B": 0.0, "C": 100.0, "D": 0.0},
}

# The original view code drops the last run of each series, so only run 1 remains.
EXPECTED_TIMELINE_COMPAT = {
    (2017, 1, "2017-10-17"): {"A": 100.0, "B": 0.0, "C": 0.0, "D": 100.0},
    (2018, 1, "2018-10-16"): {"A": 100.0, "B": 0.0, "C": 100.0, "D": 0.0},
}


def log_rows():
    rows = []
    fetched = dt.datetime(2019, 1, 1, 12, 0, 0)
    for gid, sid, date, home, away, hp, ap in GAMES:
        for team, opp, pts, opp_pts, sep in ((home, away, hp, ap, " vs. "), (away, home, ap, hp, " @ ")):
            wl = "W" if pts > opp_pts else ("L" if pts < opp_pts else "T")
            matchup = f"{team}{sep}{opp}" if sep == " vs. " else f"{team}{sep}{opp}"
            rows.append(
                ("00", sid, TEAM_IDS[team], team, team, gid, date, matchup, wl, 240, pts)
                + (None,) * 11
                + (fetched,)
            )
    return rows


def standings_lines():
    rows = []
    for year, order in STANDINGS.items():
        path = f"rankings/00/r000/{year}.csv"
        rows.append((path, 1, ",,,Place,Place"))
        rows.append((path, 2, "Rk,Team,Overall,Home,Road"))
        for i, team in enumerate(order, start=1):
            rows.append((path, i + 2, f"{i},{team},{50 - i}-{30 + i},1-1,2-2"))
    return rows


def write_tables(spark, folder: str) -> str:
    """Write the example as input tables under ``folder``."""
    spark.createDataFrame(log_rows(), schemas.GAME_LOG).write.parquet(os.path.join(folder, "game_log.parquet"))
    spark.createDataFrame(standings_lines(), schemas.STANDINGS_FILES).write.parquet(
        os.path.join(folder, "standings_files.parquet")
    )
    spark.createDataFrame([], schemas.TEAM_ALIASES).write.parquet(os.path.join(folder, "team_aliases.parquet"))
    teams = [("00", i, t, TEAM_IDS[t], t, None, None) for i, t in enumerate("ABCD", start=1)]
    spark.createDataFrame(teams, schemas.TEAM_LIST).write.parquet(os.path.join(folder, "team_list.parquet"))
    return folder
