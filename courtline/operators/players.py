"""Player win shares and the analysis of their predictors.

Win shares credit a team's wins to its players. With marginal points per win
``mpw = 0.32 * league_ppg * team_pace / league_pace``:

* offensive: ``(points_produced - 0.92 * league_ppp * off_possessions) / mpw``
* defensive: ``(minutes / team_minutes) * team_def_possessions
  * (1.08 * league_ppp - def_rating / 100) / mpw``
* total: offensive + defensive.

A stint is one player's season with one team (``team_id`` not null). A
traded player also has a season total row (``team_id`` null, ``TOT``). Team
and league rates come from equi-joins on (team_id, season) and (league_id,
season); both dimension tables grow with teams and leagues, not players.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.shipping import ship_by_value
from courtline.operators.games import TEAM_GAMES_SQL

# Candidate predictors of win shares. Games, assists, free-throw and
# three-point percentages are deliberately not among them.
PREDICTORS = ["mp", "pts_per_game", "trb", "fg_pct", "vorp", "bpm", "per", "efg_pct", "ts_pct"]

MIN_GAMES = 30
MIN_MINUTES_PER_GAME = 25.0


def _dedup(df: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse rows that repeat a key; such rows are copies of each other."""
    return df.dropDuplicates(keys)


def win_shares(players: DataFrame, teams: DataFrame, leagues: DataFrame) -> DataFrame:
    """Offensive, defensive and total win shares of every stint row."""
    stints = players.where(F.col("team_id").isNotNull())
    t = _dedup(teams, ["team_id", "season"]).select(
        "team_id", "season", "team_minutes", "team_def_possessions", "team_pace"
    )
    lg = _dedup(leagues, ["league_id", "season"]).select(
        "league_id", "season", "league_ppp", "league_ppg", "league_pace"
    )
    j = stints.join(t, ["team_id", "season"], "left").join(lg, ["league_id", "season"], "left")
    mpw = F.try_divide(F.lit(0.32) * F.col("league_ppg") * F.col("team_pace"), F.col("league_pace"))
    ows = F.try_divide(
        F.col("points_produced") - F.lit(0.92) * F.col("league_ppp") * F.col("off_possessions"), mpw
    )
    share = F.try_divide(F.col("minutes").cast("double"), F.col("team_minutes"))
    dws = F.try_divide(
        share
        * F.col("team_def_possessions")
        * (F.lit(1.08) * F.col("league_ppp") - F.col("def_rating") / F.lit(100.0)),
        mpw,
    )
    return (
        j.select("player_id", "player_name", "league_id", "season", "team_id", ows.alias("ows"), dws.alias("dws"))
        .withColumn("ws", F.col("ows") + F.col("dws"))
    )


def season_win_shares(ws: DataFrame) -> DataFrame:
    """Win shares per player-season (player, league, season): null if any stint's is null."""
    return ws.groupBy("player_id", "league_id", "season").agg(
        F.when(F.count(F.lit(1)) == F.count("ws"), F.sum("ws")).alias("win_shares"),
        F.first("player_name").alias("player_name"),
    )


def season_rows(players: DataFrame) -> DataFrame:
    """One row per player-season: its total row, else its only stint row.

    Player-seasons with several stints and no total row are left out.
    """
    cols = ["games", "minutes"] + PREDICTORS
    is_total = F.col("team_id").isNull()
    g = players.groupBy("player_id", "league_id", "season").agg(
        F.max(F.when(is_total, F.struct(*cols))).alias("total"),
        F.max(F.when(~is_total, F.struct(*cols))).alias("stint"),
        F.count(F.when(~is_total, 1)).alias("stints"),
    )
    row = F.when(F.col("total").isNotNull(), F.col("total")).when(F.col("stints") == 1, F.col("stint"))
    return g.select("player_id", "league_id", "season", row.alias("r")).where(F.col("r").isNotNull()).select(
        "player_id", "league_id", "season", *[F.col("r")[c].alias(c) for c in cols]
    )


def eligible_players(players: DataFrame) -> DataFrame:
    """Player-seasons with at least 30 games and 25 minutes per game, with their predictors."""
    rows = season_rows(players)
    return rows.where(
        (F.col("games") >= MIN_GAMES)
        & (F.col("games") > 0)
        & (F.col("minutes").cast("double") / F.col("games") >= MIN_MINUTES_PER_GAME)
    )


def _clean_corr(c, n):
    return F.when((n >= 2) & ~F.isnan(c), c)


def _correlation(x: Column, y: Column) -> Column:
    """Pearson correlation of values that are null together; null if either is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def stat_correlations(eligible: DataFrame, season_ws: DataFrame) -> DataFrame:
    """Pearson correlation of each predictor with total win shares, per league.

    The nine predictors are unpivoted to long rows, so one aggregation computes
    every correlation in a single pass.
    """
    j = eligible.join(season_ws.select("player_id", "league_id", "season", "win_shares"),
                      ["player_id", "league_id", "season"], "left")
    long = j.unpivot(["league_id", "win_shares"], PREDICTORS, "stat", "value")
    both = F.col("value").isNotNull() & F.col("win_shares").isNotNull()
    agg = long.groupBy("league_id", "stat").agg(
        F.count(F.when(both, 1)).alias("n"),
        _correlation(F.when(both, F.col("value")), F.when(both, F.col("win_shares"))).alias("c"),
    )
    return agg.select("league_id", "stat", "n", _clean_corr(F.col("c"), F.col("n")).alias("correlation"))


def collinear_stats(eligible: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of predictors whose correlation over eligible player-seasons is at least ``threshold`` in size."""
    pairs = [(a, b) if a < b else (b, a) for i, a in enumerate(PREDICTORS) for b in PREDICTORS[i + 1 :]]
    arr = F.array(
        *[
            F.struct(F.lit(a).alias("stat_a"), F.lit(b).alias("stat_b"), F.col(a).alias("x"), F.col(b).alias("y"))
            for a, b in pairs
        ]
    )
    long = eligible.select("league_id", F.inline(arr)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = long.groupBy("league_id", "stat_a", "stat_b").agg(
        F.count(F.lit(1)).alias("n"), _correlation(F.col("x"), F.col("y")).alias("c")
    )
    corr = _clean_corr(F.col("c"), F.col("n"))
    return agg.select("league_id", "stat_a", "stat_b", "n", corr.alias("correlation")).where(
        F.abs(F.col("correlation")) >= F.lit(float(threshold))
    )


def win_shares_leaders(season_ws: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` player-seasons by win shares in each league and season (ties by player id)."""
    w = Window.partitionBy("league_id", "season").orderBy(F.col("win_shares").desc(), F.col("player_id").asc())
    return (
        season_ws.where(F.col("win_shares").isNotNull())
        .withColumn("place", F.row_number().over(w))
        .where(F.col("place") <= top)
        .select("league_id", "season", "place", "player_id", "player_name", "win_shares")
    )


def approx_player_counts(players: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct players per league (HyperLogLog++, bounded memory)."""
    return players.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("player_id", rsd).alias("players"),
    )


def player_totals_check(players: DataFrame) -> DataFrame:
    """Does each season total row agree with the sum of the player's team stints?"""
    stint = F.col("team_id").isNotNull()
    g = players.groupBy("player_id", "league_id", "season").agg(
        F.count(F.when(stint, 1)).alias("stints"),
        F.count(F.when(~stint, 1)).alias("total_rows"),
        F.sum(F.when(stint, F.col("games"))).alias("stint_games"),
        F.sum(F.when(stint, F.col("minutes"))).alias("stint_minutes"),
        F.sum(F.when(~stint, F.col("games"))).alias("total_games"),
        F.sum(F.when(~stint, F.col("minutes"))).alias("total_minutes"),
    )
    status = (
        F.when(F.col("total_rows") == 0, "no_total")
        .when(F.col("total_rows") > 1, "extra_total")
        .when(
            F.col("stint_games").eqNullSafe(F.col("total_games"))
            & F.col("stint_minutes").eqNullSafe(F.col("total_minutes")),
            "match",
        )
        .otherwise("mismatch")
    )
    return g.where((F.col("total_rows") > 0) | (F.col("stints") > 1)).select(
        "player_id",
        "league_id",
        "season",
        "stints",
        "total_rows",
        F.col("stint_games").cast("long").alias("stint_games"),
        F.col("stint_minutes").cast("long").alias("stint_minutes"),
        F.col("total_games").cast("long").alias("total_games"),
        F.col("total_minutes").cast("long").alias("total_minutes"),
        status.alias("status"),
    )


def team_win_shares_vs_wins(teams: DataFrame, ws: DataFrame, team_games: DataFrame) -> DataFrame:
    """Summed win shares of each team-season's players next to the games and wins it earned."""
    t = _dedup(teams, ["team_id", "season"]).select("team_id", "league_id", "season")
    shares = ws.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("players"), F.sum("ws").alias("win_shares")
    )
    record = team_games.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"), F.sum("won").cast("long").alias("wins")
    )
    return (
        t.join(shares, ["team_id", "season"], "left")
        .join(record, ["team_id", "season"], "left")
        .select(
            "team_id",
            "league_id",
            "season",
            F.coalesce("players", F.lit(0).cast("long")).alias("players"),
            "win_shares",
            F.coalesce("games", F.lit(0).cast("long")).alias("games"),
            F.coalesce("wins", F.lit(0).cast("long")).alias("wins"),
        )
    )


def roster_strength(players: DataFrame, teams: DataFrame, ws: DataFrame, team_games: DataFrame) -> DataFrame:
    """Each team's roster by the win shares that its players earned the season before, next to its wins.

    A player brings along all earlier win shares of the league, for whichever team,
    and counts in full for every team of the season. ``earlier_win_shares`` is null
    where none of the players has any.
    """
    roster = players.where(F.col("team_id").isNotNull()).select("team_id", "league_id", "season", "player_id").distinct()
    earlier = ws.groupBy("player_id", "league_id", (F.col("season") + 1).alias("season")).agg(F.sum("ws").alias("earlier"))
    strength = (
        roster.join(earlier, ["player_id", "league_id", "season"], "left")
        .groupBy("team_id", "season")
        .agg(
            F.countDistinct("player_id").alias("players"),
            F.count("earlier").alias("known_players"),
            F.sum("earlier").alias("earlier_win_shares"),
        )
    )
    none = F.lit(0).cast("long")
    record = team_win_shares_vs_wins(teams, ws, team_games).drop("players", "win_shares")
    return record.join(strength, ["team_id", "season"], "left").select(
        "team_id", "league_id", "season", F.coalesce("players", none).alias("players"),
        F.coalesce("known_players", none).alias("known_players"), "earlier_win_shares", "games", "wins",
    )


# ------------------------------------------------------------------ regression

_K = len(PREDICTORS) + 1  # predictors plus the intercept


def _design(prefix: str = "") -> list:
    return [F.lit(1.0)] + [F.col(prefix + c) for c in PREDICTORS]


def _solve_normal_equations(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least-squares coefficients of one league from its summed normal equations."""
    out = []
    for _, row in pdf.iterrows():
        xtx = np.array(row["xtx"], dtype=float).reshape(_K, _K)
        xty = np.array(row["xty"], dtype=float)
        beta, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
        out.append({"league_id": row["league_id"], "coefficients": beta.tolist()})
    return pd.DataFrame(out, columns=["league_id", "coefficients"])


def fit_win_shares_regression(data: DataFrame, min_rows: int = 10, train_share: float = 0.8, seed: int = 7):
    """Fit a linear model of win shares on the predictors, per league, and test it on held-out rows.

    ``data`` has ``player_id, league_id, season, win_shares`` and the predictors,
    all not null. Rows are split at random but reproducibly by a hash of the
    player-season; a league's lowest hash is always for training and its highest
    for the test, so that neither part is empty. The normal equations ``X'X b = X'y`` of every league are
    summed in one distributed aggregation (an 10x10 matrix per league, however
    many rows it has); each league's small system is solved in a grouped
    pandas function. Returns ``(metrics, coefficients)``.
    """
    h = F.xxhash64("player_id", "league_id", "season", F.lit(seed))
    hashed = data.withColumn("h", h)
    ends = hashed.groupBy("league_id").agg(F.min("h").alias("lowest"), F.max("h").alias("highest"))
    chosen = (F.pmod("h", F.lit(1000)) < F.lit(int(train_share * 1000))) | (F.col("h") == F.col("lowest"))
    d = hashed.join(ends, "league_id").withColumn("is_train", chosen & (F.col("h") < F.col("highest")))
    x = _design()
    xtx = F.array(*[F.sum(a * b) for a in x for b in x])
    xty = F.array(*[F.sum(a * F.col("win_shares")) for a in x])
    sizes = d.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_train"), 1)).alias("train_rows"),
    )
    eq = (
        d.where("is_train")
        .groupBy("league_id")
        .agg(xtx.alias("xtx"), xty.alias("xty"))
        .join(sizes.where(F.col("rows") >= min_rows), "league_id")
    )
    ship_by_value(sys.modules[__name__])
    coef = eq.select("league_id", "xtx", "xty").groupBy("league_id").applyInPandas(
        _solve_normal_equations, "league_id string, coefficients array<double>"
    )
    fitted = d.where(~F.col("is_train")).join(coef, "league_id")
    pred = sum(
        (F.get(F.col("coefficients"), i) * term for i, term in enumerate(x)),
        F.lit(0.0),
    )
    resid = fitted.select("league_id", "win_shares", (F.col("win_shares") - pred).alias("e"))
    err = resid.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("test_rmse"),
        F.sum(F.col("e") * F.col("e")).alias("sse"),
        F.var_pop("win_shares").alias("vp"),
    )
    metrics = (
        sizes.where(F.col("rows") >= min_rows)
        .join(err, "league_id", "left")
        .select(
            "league_id",
            "rows",
            "train_rows",
            F.coalesce("test_rows", F.lit(0).cast("long")).alias("test_rows"),
            "test_rmse",
            (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("vp") * F.col("test_rows"))).alias("test_r2"),
        )
    )
    return metrics, coef


def regression_inputs(eligible: DataFrame, season_ws: DataFrame) -> DataFrame:
    """Eligible player-seasons whose win shares and nine predictors are all present."""
    j = eligible.join(season_ws.select("player_id", "league_id", "season", "win_shares"),
                      ["player_id", "league_id", "season"])
    cond = F.col("win_shares").isNotNull()
    for c in PREDICTORS:
        cond = cond & F.col(c).isNotNull()
    return j.where(cond)


COEFFICIENT_NAMES = ["intercept"] + PREDICTORS


def forecast_win_shares(
    candidates: DataFrame, season_ws: DataFrame, season: int
) -> tuple[DataFrame, LinearRegressionModel | None]:
    """Forecast each player's win shares in ``season`` from the season before, next to what they earned.

    ``candidates`` are the rows of :func:`regression_inputs`. One linear equation for
    all leagues learns from the seasons whose next one was over before the forecast
    season. Inputs are the nine predictors and the season's own win shares. Returns
    the forecasts and the fitted equation; without any row to learn from there is no
    equation and every forecast is null.
    """
    player = ["player_id", "league_id", "season"]
    earned = season_ws.select(
        "player_id", "league_id", (F.col("season") - 1).alias("season"), F.col("win_shares").alias("outcome")
    )
    inputs = [F.col(c).cast("double").alias(c) for c in [*PREDICTORS, "win_shares"]]
    rows = candidates.where(F.col("season") < season).select(*player, *inputs).join(earned, player, "left")
    vectors = VectorAssembler(inputCols=[*PREDICTORS, "win_shares"], outputCol="inputs").transform(rows)
    known = vectors.where((F.col("season") < season - 1) & F.col("outcome").isNotNull())
    coming = vectors.where(F.col("season") == season - 1)
    if known.isEmpty():
        fitted, scored = None, coming.withColumn("forecast", F.lit(None).cast("double"))
    else:
        line = LinearRegression(featuresCol="inputs", labelCol="outcome", predictionCol="forecast", solver="normal")
        fitted = line.fit(known)
        scored = fitted.transform(coming)
    return scored.select(
        "player_id", "league_id", F.lit(season).alias("season"), F.col("win_shares").alias("last_win_shares"),
        "forecast", F.col("outcome").alias("win_shares"),
    ), fitted


_WIN_SHARES_CTE = """
t AS (SELECT * FROM team_seasons QUALIFY row_number() OVER (PARTITION BY team_id, season) = 1),
lg AS (SELECT * FROM league_seasons QUALIFY row_number() OVER (PARTITION BY league_id, season) = 1),
j AS (
  SELECT p.player_id, p.player_name, p.league_id, p.season, p.team_id, p.minutes, p.points_produced,
         p.off_possessions, p.def_rating, t.team_minutes, t.team_def_possessions, lg.league_ppp,
         0.32 * lg.league_ppg * t.team_pace / lg.league_pace AS mpw
  FROM player_seasons p
  LEFT JOIN t ON t.team_id = p.team_id AND t.season = p.season
  LEFT JOIN lg ON lg.league_id = p.league_id AND lg.season = p.season
  WHERE p.team_id IS NOT NULL
),
ws AS (
  SELECT player_id, player_name, league_id, season, team_id,
         (points_produced - 0.92 * league_ppp * off_possessions) / mpw AS ows,
         CAST(minutes AS DOUBLE) / team_minutes * team_def_possessions
           * (1.08 * league_ppp - def_rating / 100.0) / mpw AS dws
  FROM j
)"""

TOTAL_WIN_SHARES_SQL = f"""
WITH {_WIN_SHARES_CTE}
SELECT player_id, league_id, season, team_id, ows, dws, ows + dws AS ws FROM ws
"""

OFFENSIVE_WIN_SHARES_SQL = f"WITH {_WIN_SHARES_CTE} SELECT player_id, league_id, season, team_id, ows FROM ws"

DEFENSIVE_WIN_SHARES_SQL = f"WITH {_WIN_SHARES_CTE} SELECT player_id, league_id, season, team_id, dws FROM ws"

_SEASON_WS_CTE = f"""{_WIN_SHARES_CTE},
sws AS (
  SELECT player_id, league_id, season, any_value(player_name) AS player_name,
         CASE WHEN count(*) = count(ows + dws) THEN sum(ows + dws) END AS win_shares
  FROM ws GROUP BY player_id, league_id, season
)"""

_PREDICTOR_LIST = ", ".join(PREDICTORS)

ELIGIBLE_PLAYERS_SQL = f"""
WITH g AS (
  SELECT player_id, league_id, season,
         count(*) FILTER (WHERE team_id IS NOT NULL) AS stints,
         count(*) FILTER (WHERE team_id IS NULL) AS totals
  FROM player_seasons GROUP BY player_id, league_id, season
),
r AS (
  SELECT p.player_id, p.league_id, p.season, p.games, p.minutes, {", ".join("p." + c for c in PREDICTORS)}
  FROM player_seasons p JOIN g ON g.player_id = p.player_id AND g.league_id = p.league_id AND g.season = p.season
  WHERE (g.totals > 0 AND p.team_id IS NULL) OR (g.totals = 0 AND g.stints = 1)
)
SELECT player_id, league_id, season, games, minutes, {_PREDICTOR_LIST}
FROM r WHERE games >= {MIN_GAMES} AND CAST(minutes AS DOUBLE) / games >= {MIN_MINUTES_PER_GAME}
"""

STAT_CORRELATIONS_SQL = f"""
WITH {_SEASON_WS_CTE},
e AS ({ELIGIBLE_PLAYERS_SQL}),
x AS (SELECT e.*, sws.win_shares FROM e LEFT JOIN sws
      ON sws.player_id = e.player_id AND sws.league_id = e.league_id AND sws.season = e.season),
u AS ({" UNION ALL ".join(f"SELECT league_id, win_shares, '{c}' AS stat, {c} AS v FROM x" for c in PREDICTORS)}),
c AS (
  SELECT league_id, stat, count(*) FILTER (WHERE v IS NOT NULL AND win_shares IS NOT NULL) AS n,
         corr(v, win_shares) AS r
  FROM u GROUP BY league_id, stat
)
SELECT league_id, stat, n, CASE WHEN n >= 2 AND NOT isnan(r) THEN r END AS correlation FROM c
"""

_PAIRS = [(a, b) if a < b else (b, a) for i, a in enumerate(PREDICTORS) for b in PREDICTORS[i + 1 :]]

COLLINEAR_STATS_SQL = (
    f"WITH e AS ({ELIGIBLE_PLAYERS_SQL}),\np AS (\n"
    + "\n  UNION ALL ".join(
        f"SELECT league_id, '{a}' AS stat_a, '{b}' AS stat_b, {a} AS x, {b} AS y FROM e "
        f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
        for a, b in _PAIRS
    )
    + """
),
c AS (SELECT league_id, stat_a, stat_b, count(*) AS n, corr(x, y) AS r FROM p GROUP BY league_id, stat_a, stat_b)
SELECT league_id, stat_a, stat_b, n, r AS correlation FROM c
WHERE n >= 2 AND NOT isnan(r) AND abs(r) >= 0.8
"""
)

WIN_SHARES_LEADERS_SQL = f"""
WITH {_SEASON_WS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, season ORDER BY win_shares DESC, player_id ASC) AS place
  FROM sws WHERE win_shares IS NOT NULL
)
SELECT league_id, season, CAST(place AS INTEGER) AS place, player_id, player_name, win_shares
FROM ranked WHERE place <= 10
"""

PLAYER_TOTALS_CHECK_SQL = """
WITH g AS (
  SELECT player_id, league_id, season,
         count(*) FILTER (WHERE team_id IS NOT NULL) AS stints,
         count(*) FILTER (WHERE team_id IS NULL) AS total_rows,
         CAST(sum(games) FILTER (WHERE team_id IS NOT NULL) AS BIGINT) AS stint_games,
         CAST(sum(minutes) FILTER (WHERE team_id IS NOT NULL) AS BIGINT) AS stint_minutes,
         CAST(sum(games) FILTER (WHERE team_id IS NULL) AS BIGINT) AS total_games,
         CAST(sum(minutes) FILTER (WHERE team_id IS NULL) AS BIGINT) AS total_minutes
  FROM player_seasons GROUP BY player_id, league_id, season
)
SELECT *, CASE WHEN total_rows = 0 THEN 'no_total' WHEN total_rows > 1 THEN 'extra_total'
               WHEN stint_games IS NOT DISTINCT FROM total_games
                    AND stint_minutes IS NOT DISTINCT FROM total_minutes THEN 'match'
               ELSE 'mismatch' END AS status
FROM g WHERE total_rows > 0 OR stints > 1
"""

WIN_SHARES_VS_TEAM_WINS_SQL = f"""
WITH {_WIN_SHARES_CTE},
tg AS ({TEAM_GAMES_SQL}),
rec AS (SELECT team_id, season, count(*) AS games, CAST(sum(won) AS BIGINT) AS wins FROM tg GROUP BY team_id, season),
sh AS (SELECT team_id, season, count(*) AS players, sum(ows + dws) AS win_shares FROM ws GROUP BY team_id, season)
SELECT t.team_id, t.league_id, t.season, coalesce(sh.players, 0) AS players, sh.win_shares,
       coalesce(rec.games, 0) AS games, coalesce(rec.wins, 0) AS wins
FROM t LEFT JOIN sh ON sh.team_id = t.team_id AND sh.season = t.season
LEFT JOIN rec ON rec.team_id = t.team_id AND rec.season = t.season
"""
