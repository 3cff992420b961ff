"""Ratings against a dense solution and season odds against full enumeration, on made-up leagues."""

import itertools

import numpy as np
import pandas as pd
import pytest

from courtline.operators import strength
from tests.helpers import games_frame


def test_ratings_match_a_dense_solution(spark):
    rng = np.random.default_rng(4)
    # Two groups of teams that never meet, one of them a long chain, and a game without points.
    pairs = [(f"é{a}", f"é{b}") for a, b in itertools.permutations(range(6), 2) if rng.random() < 0.5]
    pairs += [(f"c{i}", f"c{i + 1}") for i in range(40)]
    rows = [("L", 2020, h, a, *map(int, rng.integers(70, 130, 2))) for h, a in pairs for _ in range(2)]
    rows += [("L", 2020, "é0", "c0", None, 90), ("M", 2020, "x", "y", 90, 80)]
    got = {(r.league_id, r.team): r for r in strength.team_ratings(games_frame(spark, rows)).collect()}
    assert (got["M", "x"].rating, got["M", "y"].rating) == (5.0, -5.0)
    teams = sorted({t for p in pairs for t in p})
    at, n = {t: i for i, t in enumerate(teams)}, len(teams)
    matrix, margins = np.zeros((n, n)), np.zeros(n)
    for _, _, h, a, hp, ap in rows[:-2]:
        for t, o, m in ((at[h], at[a], hp - ap), (at[a], at[h], ap - hp)):
            matrix[t, t] += 1
            matrix[t, o] -= 1
            margins[t] += m
    want = np.linalg.pinv(matrix) @ margins
    assert len(got) == n + 2
    for t in teams:
        assert got["L", t].rating == pytest.approx(want[at[t]], abs=1e-6)
        assert got["L", t].games == matrix[at[t], at[t]]
        assert got["L", t].avg_margin == pytest.approx(margins[at[t]] / matrix[at[t], at[t]])


def test_odds_match_every_possible_season(spark):
    rows = [("L", 2020, h, a, 90 if i % 3 else 70, 80) for i, (h, a) in enumerate(itertools.permutations("ABC", 2))]
    rows += [("L", 2020, "A", "B", 90, 80), ("L", 2021, "A", "B", 70, 80), ("M", 2020, "X", "Y", 1, 2)]
    games = games_frame(spark, rows)
    features = games.selectExpr("*", "CAST(home_team < away_team AS int) AS home_higher_rank")
    got = {(r.league_id, r.season, r.team): r for r in strength.season_odds(features).collect()}
    assert got == {(r.league_id, r.season, r.team): r for r in strength.season_odds(features).collect()}
    league = [r for r in rows if r[0] == "L"]
    chance = {}
    for rank in (True, False):
        wins = [hp > ap for _, _, h, a, hp, ap in league if (h < a) == rank]
        chance[rank] = sum(wins) / len(wins)
    season = [r for r in league if r[1] == 2020]
    share, expected = dict.fromkeys("ABC", 0.0), dict.fromkeys("ABC", 0.0)
    for results in itertools.product((0, 1), repeat=len(season)):
        p, wins = 1.0, dict.fromkeys("ABC", 0)
        for (_, _, h, a, _, _), home in zip(season, results):
            p *= chance[h < a] if home else 1 - chance[h < a]
            wins[h if home else a] += 1
        best = [t for t in wins if wins[t] == max(wins.values())]
        for t in wins:
            share[t] += p / len(best) if t in best else 0
            expected[t] += p * wins[t]
    for t in "ABC":
        assert got["L", 2020, t].first_share == pytest.approx(share[t], abs=0.05)
        assert got["L", 2020, t].expected_wins == pytest.approx(expected[t])
    assert sum(r.first_share for k, r in got.items() if k[:2] == ("L", 2020)) == pytest.approx(1)
    assert got["M", 2020, "Y"].first_share == 1.0 and got["M", 2020, "Y"].games == 1


def test_odds_of_a_season_played_in_parts():
    """A season of many pairings is played in parts of bounded size, with the odds of playing it whole."""
    names = [f"T{i}" for i in range(8)]
    pairs = [(h, a) for h in names for a in names if h != a]
    pairings = pd.DataFrame(pairs, columns=["home_team", "away_team"]).assign(
        league_id="L", season=2020, home_higher_rank=1, games=3, chance=0.6
    )
    whole = strength._play(600)(pairings)
    assert whole["first_share"].sum() == pytest.approx(1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(strength, "BLOCK_PAIRINGS", 5)
        assert strength._play(600)(pairings).equals(whole)


def test_no_games(spark):
    nothing = games_frame(spark, [])
    assert strength.team_ratings(nothing).count() == 0
    assert strength.season_odds(nothing.selectExpr("*", "1 AS home_higher_rank")).count() == 0
