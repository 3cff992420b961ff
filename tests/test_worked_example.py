import pytest

from courtline.plans import jobs
from tests import worked


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    return worked.write_tables(spark, str(tmp_path_factory.mktemp("worked")))


COLS = ["home_win", "home_won_previous", "away_won_previous", "home_streak", "away_streak",
        "home_higher_rank", "home_won_last"]


def test_features(spark, example_dir):
    rows = {r["game_id"]: r for r in jobs.features_frame(spark, example_dir).collect()}
    assert set(rows) == set(worked.EXPECTED_FEATURES)
    for gid, exp in worked.EXPECTED_FEATURES.items():
        assert tuple(rows[gid][c] for c in COLS) == exp[:7], gid


def test_features_compat(spark, example_dir):
    rows = {r["game_id"]: r for r in jobs.game_features_compat(spark, example_dir, first_season=2017).collect()}
    for gid, exp in worked.EXPECTED_FEATURES.items():
        assert tuple(rows[gid][c] for c in COLS) == exp[:6] + (exp[7],), gid


def test_features_compat_leaves_out_seasons_without_prior_rank(spark, example_dir):
    """With only the 2017 standings, the 2017 games have no prior-season rank; 2018 starts from empty state."""
    from pyspark.sql import functions as F

    from courtline.operators import features
    games = jobs.games_frame(spark, example_dir)
    st = jobs.standings_frame(spark, example_dir).where(F.col("season") == 2017)
    kept, failed = features.game_features_compat(games, st)
    assert [(r["season"], r["games_without_rank"]) for r in failed.collect()] == [(2017, 4)]
    assert {r["game_id"]: r["home_streak"] for r in kept.collect()} == {"005": 0, "006": 0, "007": 1}


def test_features_do_not_look_ahead(spark, example_dir):
    """Changing the last game's score changes no game's features."""
    from pyspark.sql import functions as F

    from courtline.operators import features
    games = jobs.games_frame(spark, example_dir)
    st = jobs.standings_frame(spark, example_dir)
    flipped = games.withColumn("home_win", F.when(F.col("game_id") == "007", 1).otherwise(F.col("home_win")))
    a = {r["game_id"]: tuple(r[c] for c in COLS[1:]) for r in features.game_features(games, st).collect()}
    b = {r["game_id"]: tuple(r[c] for c in COLS[1:]) for r in features.game_features(flipped, st).collect()}
    assert a == b


def test_timeline(spark, example_dir):
    got = {}
    for r in jobs.actual_timeline(spark, example_dir).collect():
        got.setdefault((r["season"], r["game_date"].isoformat()), {})[r["team"]] = r["win_pct"]
    assert got == worked.EXPECTED_TIMELINE


def test_timeline_compat(spark, example_dir):
    got = {}
    for r in jobs.actual_timeline_compat(spark, example_dir).collect():
        got.setdefault((r["season"], r["run"], r["game_date"].isoformat()), {})[r["team"]] = r["win_pct"]
    assert got == worked.EXPECTED_TIMELINE_COMPAT


def test_current_streaks(spark, example_dir):
    got = {r["team"]: (r["games"], r["wins"], r["last_won"], r["current_streak"])
           for r in jobs.current_streaks(spark, example_dir).collect()}
    assert got == {"A": (4, 3, 0, 0), "B": (3, 0, 0, 0), "C": (4, 3, 1, 3), "D": (3, 1, 0, 0)}


def test_timeline_json(spark, example_dir, scratch_dir):
    got = {r["game_date"].isoformat(): r["json"] for r in jobs.timeline_json(spark, example_dir, out_dir=scratch_dir).collect()}
    assert got["2017-10-18"] == '["2017-10-18", 100.0, 0.0, 50.0, 50.0]'
    assert got["2018-10-17"] == '["2018-10-17", 50.0, 0.0, 100.0, 0.0]'


def test_features_reject_interleaved_season_ids(spark, example_dir):
    """A 2018 game whose id sorts before the 2017 games stops the job."""
    from pyspark.sql import functions as F

    from courtline.operators import features
    games = jobs.games_frame(spark, example_dir)
    st = jobs.standings_frame(spark, example_dir)
    moved = games.withColumn("game_id", F.when(F.col("game_id") == "007", "000").otherwise(F.col("game_id")))
    with pytest.raises(Exception, match="overlap"):
        features.game_features(moved, st).collect()


def test_rolling_form(spark, example_dir):
    """The form restarts each season and counts only earlier games."""
    got = {
        (r["game_id"], r["team"]): (r["form_games"], r["form_wins"], r["form_pct"])
        for r in jobs.rolling_form(spark, example_dir).collect()
    }
    assert got == {
        ("001", "A"): (0, 0, 0.0), ("001", "B"): (0, 0, 0.0),
        ("002", "C"): (0, 0, 0.0), ("002", "D"): (0, 0, 0.0),
        ("003", "B"): (1, 0, 0.0), ("003", "A"): (1, 1, 100.0),
        ("004", "D"): (1, 1, 100.0), ("004", "C"): (1, 0, 0.0),
        ("005", "C"): (0, 0, 0.0), ("005", "D"): (0, 0, 0.0),
        ("006", "A"): (0, 0, 0.0), ("006", "B"): (0, 0, 0.0),
        ("007", "A"): (1, 1, 100.0), ("007", "C"): (1, 1, 100.0),
    }


def test_schedule_strength(spark, example_dir):
    got = {
        (r["season"], r["team"]): (r["games"], r["opp_win_pct"], r["ranked_games"], r["opp_prior_rank"])
        for r in jobs.schedule_strength(spark, example_dir).collect()
    }
    assert got == {
        (2017, "A"): (2, 0.0, 2, 2.0), (2017, "B"): (2, 100.0, 2, 1.0),
        (2017, "C"): (2, 50.0, 2, 4.0), (2017, "D"): (2, 50.0, 2, 3.0),
        (2018, "A"): (2, 50.0, 2, 3.0), (2018, "B"): (1, 50.0, 1, 1.0),
        (2018, "C"): (2, 25.0, 2, 2.0), (2018, "D"): (1, 100.0, 1, 2.0),
    }


def _brute_features(games, key):
    """Walk the games one by one in ``key`` order, keeping each team's and pair's history."""
    out, history, last_winner = {}, {}, {}
    for g in sorted(games, key=key):
        league = g["league_id"]

        def before(team):
            past = history.get((league, team), [])
            streak = 0
            for won in reversed(past):
                if won != 1:
                    break
                streak += 1
            return (past[-1] if past else 0), streak

        hp, hs = before(g["home_team"])
        ap, as_ = before(g["away_team"])
        pair = (league, min(g["home_team"], g["away_team"]), max(g["home_team"], g["away_team"]))
        won_last = 1 if last_winner.get(pair) == g["home_team"] else 0
        out[g["game_id"]] = (hp, ap, hs, as_, won_last)
        hw = 1 if g["home_win"] == 1 else 0
        history.setdefault((league, g["away_team"]), []).append(1 - hw)
        history.setdefault((league, g["home_team"]), []).append(hw)
        last_winner[pair] = g["home_team"] if hw else g["away_team"]
    return out


_ORDER_COLS = ["home_won_previous", "away_won_previous", "home_streak", "away_streak", "home_won_last"]


def _by_id(g):
    return g["game_id"]


def _by_date(g):
    return (g["season"] is not None, g["season"] or 0, g["game_date"] is not None, g["game_date"] or "", g["game_id"])


@pytest.mark.parametrize("order,key", [("id", _by_id), ("date", _by_date)])
def test_feature_orders_match_brute_force(spark, example_dir, order, key):
    """Game 001 renumbered 0035 plays first by date but third by id."""
    from pyspark.sql import functions as F

    from courtline.operators import features
    games = jobs.games_frame(spark, example_dir).withColumn(
        "game_id", F.when(F.col("game_id") == "001", "0035").otherwise(F.col("game_id"))
    )
    st = jobs.standings_frame(spark, example_dir)
    got = {r["game_id"]: tuple(r[c] for c in _ORDER_COLS) for r in features.game_features(games, st, order).collect()}
    want = _brute_features([r.asDict() for r in games.collect()], key)
    assert got == want
    if order == "date":
        assert got["003"][1] == 1 and got["0035"][0] == 0


@pytest.mark.parametrize("order,key", [("id", _by_id), ("date", _by_date)])
def test_feature_orders_match_brute_force_on_odd_rows(spark, odd_dir, order, key):
    games = jobs.games_frame(spark, odd_dir)
    got = {r["game_id"]: tuple(r[c] for c in _ORDER_COLS) for r in jobs.features_frame(spark, odd_dir, order).collect()}
    want = _brute_features([r.asDict() for r in games.collect()], key)
    assert got == want
