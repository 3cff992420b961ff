"""Features as known on game day, a season played out and playoff forecasts, against plain loops over made-up games."""

import datetime as dt
import os
import random

import pytest

from courtline import schemas
from courtline.operators import as_known, features, season_play
from courtline.operators.games import prepare_games
from tests.helpers import games_frame
from tests.test_forecasts import made_up_seasons, made_up_standings, ranks_of, walked

FEATURES = schemas.FEATURE_COLUMNS


def made_up_log(seed=3):
    """Log rows that land late, are corrected, repeated, moved to the preseason or joined by a stray third team."""
    rng, rows = random.Random(seed), []

    def add(season_id, team, game, day, matchup, points, fetched):
        values = dict(league_id="L", season_id=season_id, team_id=ord(team), team_abbreviation=team, team_name=team,
                      game_id=f"{game:04d}", game_date=str(day), matchup=matchup, pts=points, fetched_at=fetched)
        rows.extend([tuple(values.get(c) for c in schemas.GAME_LOG.names)] * rng.choice((1, 1, 2)))

    for game in range(90):
        season = 2010 + game // 45
        day = dt.date(season, 11, 1) + dt.timedelta(days=game % 45 + rng.choice((0, 0, 0, 9)))
        home, away, third = rng.sample("ABCDE", 3)
        sides = [(home, "x vs. y"), (away, "x @ y")] + [(third, "x @ y")] * (rng.random() < 0.15)
        for team, matchup in sides[rng.random() < 0.05:]:
            fetched = dt.datetime.combine(day, dt.time(12))
            for _ in range(rng.choice((1, 1, 1, 2, 3))):
                fetched += dt.timedelta(hours=rng.choice((0, 12, 24, 60, 400)), seconds=1) - dt.timedelta(seconds=rng.randint(0, 1))
                add(rng.choice([f"2{season}"] * 9 + [f"1{season}"]), team, game, day, matchup, rng.choice((70, 80, 90, None)), fetched)
                fetched += dt.timedelta(hours=1)
    return rows


def prepared(rows):
    """Valid regular-season games of log rows as ``(game_id, season, home, away, home points, away points)``."""
    at = {c: i for i, c in enumerate(schemas.GAME_LOG.names)}
    latest, games = {}, {}
    for r in sorted(rows, key=lambda r: r[at["fetched_at"]]):
        latest[r[at["game_id"]], r[at["team_id"]]] = r
    for (game, _), r in latest.items():
        if r[at["season_id"]][0] == "2":
            games.setdefault(game, []).append(("@" in r[at["matchup"]], r[at["team_name"]], r[at["pts"]], int(r[at["season_id"]][1:])))
    return [
        # Without both scores the home side doesn't win.
        (game, sides[0][3], sides[0][1], sides[1][1], *((0, 0) if None in (sides[0][2], sides[1][2]) else (sides[0][2], sides[1][2])))
        for game, sides in sorted((g, sorted(s, key=str)) for g, s in games.items())
        if [s[0] for s in sides] == [False, True]
    ]


def test_features_know_only_rows_fetched_before_game_day_noon(spark):
    rows = made_up_log()
    log = spark.createDataFrame(rows, schemas.GAME_LOG).repartition(5)
    aliases = spark.createDataFrame([], schemas.TEAM_ALIASES)
    standings = made_up_standings(spark, [2009, 2010])
    final = features.game_features(prepare_games(log, aliases).checkpoint(), standings).checkpoint()
    got = {r.game_id: r for r in as_known.features_as_known(final, log, aliases).collect()}
    whole = {r.game_id: r for r in final.collect()}
    assert set(got) == set(whole) and len(got) > 50
    fetched = schemas.GAME_LOG.names.index("fetched_at")
    for game, r in got.items():
        cutoff = dt.datetime.combine(r.game_date, dt.time(12))
        earlier = [g for g in prepared([x for x in rows if x[fetched] < cutoff]) if g[0] < game]
        walk = [("L", *g[1:]) for g in earlier] + [("L", r.season, r.home_team, r.away_team, 0, 0)]
        want = walked(walk, ranks_of_season(standings, r.season))[len(earlier)]
        assert tuple(r[c] for c in FEATURES) == want, game
        assert r.changed == sum(r[c] != whole[game][c] for c in FEATURES)
    assert any(r.changed for r in got.values())


def ranks_of_season(standings, season, _kept={}):
    if season not in _kept:
        _kept[season] = {k: v for k, v in ranks_of(standings).items() if k[1] == season - 1}
    return _kept[season]


def test_linked_teams_follow_chains_of_games(spark):
    games = spark.createDataFrame([("B", "A"), ("C", "B"), ("D", "C"), ("Z", "Y"), ("X", "Z")], "home_team string, away_team string")
    got = {r.team: r.linked for r in season_play.linked_teams(games).collect()}
    assert got == {**dict.fromkeys("ABCD", "A"), **dict.fromkeys("XYZ", "X")}


def test_playoff_games_follow_their_own_season(spark):
    seasons = [2010, 2011, 2012, 2013]
    rows = [r for r in made_up_seasons(seasons) if r[0] == "L"]
    playoffs = [r for r in made_up_seasons([2010, 2012, 2013], games=9, seed=5) if r[0] == "L"]
    # A team that plays no regular season 2013 still carries its state into those playoffs.
    rows = [r for r in rows if r[1] != 2013 or "E" not in r[2:4]]
    standings = made_up_standings(spark, range(2009, 2014))
    found = features.playoff_features(games_frame(spark, playoffs), games_frame(spark, rows).checkpoint(), standings)
    got = {r.game_id: tuple(r[c] for c in FEATURES) for r in found.collect()}
    assert len(got) == len(playoffs)
    for i, game in enumerate(playoffs):
        before = [r for r in rows if r[1] <= game[1]] + [p for p in playoffs[:i] if p[1] == game[1]]
        assert got[f"{i:04d}"] == walked([*before, game], ranks_of(standings))[len(before)]
