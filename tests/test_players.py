import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators import players as P
from courtline.plans import jobs
from tests.helpers import assert_same_rows, duck

CASES = [
    ("offensive_win_shares", P.OFFENSIVE_WIN_SHARES_SQL),
    ("defensive_win_shares", P.DEFENSIVE_WIN_SHARES_SQL),
    ("total_win_shares", P.TOTAL_WIN_SHARES_SQL),
    ("eligible_players", P.ELIGIBLE_PLAYERS_SQL),
    ("stat_correlations", P.STAT_CORRELATIONS_SQL),
    ("collinear_stats", P.COLLINEAR_STATS_SQL),
    ("win_shares_leaders", P.WIN_SHARES_LEADERS_SQL),
    ("player_totals_check", P.PLAYER_TOTALS_CHECK_SQL),
    ("win_shares_vs_team_wins", P.WIN_SHARES_VS_TEAM_WINS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_player_query_matches_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), sql)


def test_approx_player_counts_within_five_percent(spark, odd_dir):
    con = duck(odd_dir)
    exact = dict(
        con.execute("SELECT league_id, count(DISTINCT player_id) FROM player_seasons GROUP BY 1").fetchall()
    )
    rows = {r["league_id"]: r for r in jobs.approx_player_counts(spark, odd_dir).collect()}
    assert set(rows) == set(exact)
    for league, n in exact.items():
        assert abs(rows[league]["players"] - n) <= 0.05 * n


def test_regression_beats_mean_on_held_out_rows(spark, mid_dir, scratch_dir):
    out = jobs.win_shares_regression(spark, mid_dir, out_dir=scratch_dir).collect()
    assert out
    for r in out:
        assert r["train_rows"] + r["test_rows"] == r["rows"]
    biggest = max(out, key=lambda r: r["rows"])
    assert biggest["test_r2"] > 0


def test_a_constant_stat_has_no_correlation(spark):
    rows = [("x", i, float(i)) for i in range(5)]
    eligible = spark.createDataFrame(rows, "league_id string, player_id long, v double").select(
        "league_id", "player_id", F.lit(2020).alias("season"),
        *[(F.lit(1.0) if k == 0 else F.col("v") * k).alias(c) for k, c in enumerate(P.PREDICTORS)],
    )
    shares = eligible.select("player_id", "league_id", "season", F.col(P.PREDICTORS[1]).alias("win_shares"))
    got = {r["stat"]: r["correlation"] for r in P.stat_correlations(eligible, shares).collect()}
    assert got[P.PREDICTORS[0]] is None and abs(got[P.PREDICTORS[1]] - 1) < 1e-9
    assert P.collinear_stats(eligible).where(F.col("stat_a") == P.PREDICTORS[0]).count() == 0


def made_up_players(spark, leagues, seasons, players):
    """Player-seasons with random predictors and win shares, made up for the test."""
    rng = np.random.default_rng(3)
    rows = [
        (p, lg, s, *map(float, rng.normal(size=len(P.PREDICTORS) + 1)))
        for lg in leagues for s in seasons for p in range(players)
    ]
    columns = ", ".join(f"{c} double" for c in [*P.PREDICTORS, "win_shares"])
    return spark.createDataFrame(rows, f"player_id bigint, league_id string, season int, {columns}").checkpoint()


def test_small_leagues_have_training_and_test_rows(spark):
    data = made_up_players(spark, [f"L{i}" for i in range(60)], [2020], 10)
    metrics, _ = P.fit_win_shares_regression(data)
    got = metrics.collect()
    assert len(got) == 60
    assert all(r["test_rows"] >= 1 and r["train_rows"] >= 1 and r["train_rows"] + r["test_rows"] == 10 for r in got)


def test_win_share_forecast_is_the_least_squares_fit_of_earlier_seasons(spark):
    data = made_up_players(spark, "LM", range(2018, 2024), 30)
    shares = data.select("player_id", "league_id", "season", "win_shares").where("player_id % 7 > 0 OR season < 2023")
    forecasts, _ = P.forecast_win_shares(data, shares, 2023)
    rows = {(r["player_id"], r["league_id"], r["season"]): r for r in data.collect()}
    outcome = {tuple(r[:3]): r["win_shares"] for r in shares.collect()}

    def inputs(r):
        return [1.0, *[r[c] for c in P.PREDICTORS], r["win_shares"]]

    pairs = [(inputs(r), outcome[p, lg, s + 1]) for (p, lg, s), r in rows.items() if s < 2022]
    weights, *_ = np.linalg.lstsq(np.array([x for x, _ in pairs]), np.array([y for _, y in pairs]), rcond=None)
    got = forecasts.collect()
    assert len(got) == 60
    for r in got:
        last = rows[r["player_id"], r["league_id"], 2022]
        assert r["last_win_shares"] == last["win_shares"]
        assert r["forecast"] == pytest.approx(float(np.dot(weights, inputs(last))), abs=1e-6)
        assert r["win_shares"] == outcome.get((r["player_id"], r["league_id"], 2023))
    nothing_known, fitted = P.forecast_win_shares(data, shares, 2019)
    assert fitted is None and {r["forecast"] for r in nothing_known.collect()} == {None}
