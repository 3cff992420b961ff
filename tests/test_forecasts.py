"""Feature variants, fixtures, backtest, export and rosters against plain loops over made-up games."""

import random

import pytest
from pyspark.sql import functions as F

from courtline import schemas
from courtline.operators import features, players
from courtline.operators.games import team_games
from tests.helpers import games_frame

FEATURES = schemas.FEATURE_COLUMNS


def made_up_seasons(seasons, teams="ABCDE", games=14, seed=1):
    rng = random.Random(seed)
    return [
        (league, s, *rng.sample(teams, 2), rng.randint(70, 99), rng.randint(70, 99))
        for league in ("L", "M") for s in seasons for _ in range(games)
    ]


def made_up_standings(spark, seasons, missing=()):
    rows = [(lg, s, t, i) for lg in "LM" for s in seasons for i, t in enumerate("CAEBD", 1) if (lg, s, t) not in missing]
    return spark.createDataFrame(rows, "league_id string, season int, team string, rank int")


def walked(games, ranks, compat=False):
    """The features of games (in order) by a plain loop, as a dict by position."""
    last, streak, met, out = {}, {}, {}, {}
    for i, (lg, s, h, a, hp, ap) in enumerate(games):
        home, away = (lg, h), (lg, a)
        pair, rank = (lg, *sorted((h, a))), [ranks.get((lg, s - 1, t)) for t in (h, a)]
        higher = int(None not in rank and rank[0] < rank[1])
        row = (last.get(home, 0), last.get(away, 0), streak.get(home, 0), streak.get(away, 0), higher, int(met.get(pair) == h))
        out[i] = row
        win = hp > ap
        met[pair] = h if (row[0] if compat else win) else a
        for team, won in ((home, win), (away, not win)):
            last[team], streak[team] = int(won), streak.get(team, 0) + 1 if won else 0
    return out


def ranks_of(standings):
    return {(r.league_id, r.season, r.team): r["rank"] for r in standings.collect()}


def test_compat_features_restart_after_failing_and_missing_seasons(spark):
    rows = made_up_seasons([2010, 2011, 2012, 2013, 2014, 2016, 2017])
    standings = made_up_standings(spark, range(2009, 2018), missing={("L", 2011, "B")})
    got, failed = features.game_features_compat(games_frame(spark, rows).checkpoint(), standings, first_season=2011)
    assert [(r.league_id, r.season) for r in failed.collect()] == [("L", 2012)]
    want = {}
    for league, runs in {"L": [[2011], [2013, 2014], [2016, 2017]], "M": [[2011, 2012, 2013, 2014], [2016, 2017]]}.items():
        for run in runs:
            at = [i for i, r in enumerate(rows) if r[0] == league and r[1] in run]
            found = walked([rows[i] for i in at], ranks_of(standings), compat=True)
            want |= {f"{at[i]:04d}": row for i, row in found.items()}
    assert {r.game_id: tuple(r[c] for c in FEATURES) for r in got.collect()} == want


def test_fixtures_have_the_features_of_a_game_played_next(spark):
    rows = made_up_seasons([2010, 2011, 2012])
    standings = made_up_standings(spark, range(2009, 2013), missing={("L", 2012, "A")})
    got = features.fixture_features(games_frame(spark, rows).checkpoint(), standings).collect()
    met = {(r[0], *p) for r in rows if r[1] == 2012 for p in (r[2:4], r[3:1:-1])}
    assert {(r.league_id, r.home_team, r.away_team) for r in got} == met and len(got) == len(met)
    for r in got:
        appended = rows + [(r.league_id, 2013, r.home_team, r.away_team, 1, 0)]
        assert tuple(r[c] for c in FEATURES) == walked(appended, ranks_of(standings))[len(rows)]


def test_rolling_form_restarts_each_season(spark):
    rows = made_up_seasons([2010, 2011], games=40)
    games = games_frame(spark, rows).withColumns({c: F.lit(0) for c in FEATURES})
    got = {r.game_id: r for r in features.with_rolling_form(games).collect()}
    played = {}
    for i, (lg, s, h, a, hp, ap) in enumerate(rows):
        for side, team, won in (("home", h, hp > ap), ("away", a, hp <= ap)):
            last = played.setdefault((lg, s, team), [])
            form = last[-10:]
            r = got[f"{i:04d}"]
            assert (r[f"{side}_form_games"], r[f"{side}_form_wins"]) == (len(form), sum(form))
            assert r[f"{side}_form_pct"] == pytest.approx(100 * sum(form) / len(form) if form else 0)
            last.append(won)


def test_roster_strength_counts_traded_players_in_full(spark):
    stints = [(1, 10, 2010), (1, 11, 2010), (1, 11, 2011), (1, 12, 2011), (2, 12, 2011), (2, None, 2011), (3, 10, 2010), (3, 12, 2011)]
    p = spark.createDataFrame([(a, "L", s, t) for a, t, s in stints], "player_id bigint, league_id string, season int, team_id bigint")
    ws = spark.createDataFrame(
        [(1, "L", 2010, 10, 1.5), (1, "L", 2010, 11, 2.0), (3, "L", 2010, 10, None), (1, "L", 2011, 11, 9.0)],
        "player_id bigint, league_id string, season int, team_id bigint, ws double",
    )
    t = spark.createDataFrame([(t, "L", s) for t, s in ((10, 2010), (11, 2011), (12, 2011), (13, 2011))],
                              "team_id bigint, league_id string, season int")
    games = team_games(games_frame(spark, [("L", 2011, "A", "B", 9, 8)]).withColumn("home_team_id", F.lit(12)))
    got = {r.team_id: tuple(r[3:]) for r in players.roster_strength(p, t, ws, games).collect()}
    assert got == {10: (2, 0, None, 0, 0), 11: (1, 1, 3.5, 0, 0), 12: (3, 1, 3.5, 1, 1), 13: (0, 0, None, 0, 0)}
