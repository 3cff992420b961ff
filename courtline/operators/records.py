"""Season records, streaks, head-to-head tables and league tables from the games.

Inputs are the prepared games (one row per game) or their long form from
:func:`courtline.operators.games.team_games` (one row per team per game).
Totals are plain aggregations with map-side combining; only order-dependent
results (streak runs, running records by day) use windows, and those are
partitioned by team and season, so a task never holds more than one team's
season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import pair_high, pair_low, win_pct
from courtline.operators.games import PREPARED_GAMES_SQL, TEAM_GAMES_SQL


def current_streaks(team_games: DataFrame) -> DataFrame:
    """Record, last result and current winning streak of each team over all history.

    Games are ordered by game id. The streak is the number of wins after the
    team's last loss. Two aggregations and a join on the per-team summary, no
    window: a team's games never have to sit in one sorted partition.
    """
    tg = team_games.select("league_id", "team", "game_id", "won")
    summary = tg.groupBy("league_id", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("won").cast("long").alias("wins"),
        F.max("game_id").alias("last_game_id"),
        F.max_by("won", "game_id").alias("last_won"),
        F.max(F.when(F.col("won") == 0, F.col("game_id"))).alias("last_loss_id"),
    )
    after_loss = (
        tg.join(summary.select("league_id", "team", "last_loss_id"), ["league_id", "team"])
        .where(F.col("last_loss_id").isNull() | (F.col("game_id") > F.col("last_loss_id")))
        .groupBy("league_id", "team")
        .agg(F.count(F.lit(1)).alias("streak"))
    )
    return summary.join(after_loss, ["league_id", "team"], "left").select(
        "league_id",
        "team",
        "games",
        "wins",
        "last_game_id",
        F.col("last_won").cast("int").alias("last_won"),
        F.coalesce(F.col("streak"), F.lit(0)).cast("int").alias("current_streak"),
    )


def longest_win_streaks(team_games: DataFrame) -> DataFrame:
    """Longest run of consecutive wins of each team within each season (game-id order).

    Gaps and islands: each win's run is identified by the number of losses
    before it in the season; the longest run is the largest run size.
    """
    w = Window.partitionBy("league_id", "season", "team").orderBy("game_id")
    marked = team_games.select("league_id", "season", "team", "game_id", "won").withColumn(
        "losses_before", F.sum(1 - F.col("won")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = marked.groupBy("league_id", "season", "team", "losses_before").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("won").alias("run_wins"),
    )
    return runs.groupBy("league_id", "season", "team").agg(
        F.sum("n").cast("long").alias("games"),
        F.sum("run_wins").cast("long").alias("wins"),
        F.max("run_wins").cast("int").alias("longest_streak"),
    )


def head_to_head_records(games: DataFrame) -> DataFrame:
    """Season record between every pair of teams that met, regardless of venue."""
    low = pair_low(F.col("home_team"), F.col("away_team"))
    high = pair_high(F.col("home_team"), F.col("away_team"))
    winner = F.when(F.col("home_win") == 1, F.col("home_team")).otherwise(F.col("away_team"))
    return (
        games.select("league_id", "season", low.alias("team_a"), high.alias("team_b"), winner.alias("winner"))
        .groupBy("league_id", "season", "team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count(F.when(F.col("winner") == F.col("team_a"), 1)).alias("team_a_wins"),
            F.count(F.when(F.col("winner") == F.col("team_b"), 1)).alias("team_b_wins"),
        )
    )


def team_season_summary(team_games: DataFrame) -> DataFrame:
    """Per team and season: record overall, home and road, points and average margin."""
    won = F.col("won") == 1
    home = F.col("is_home")
    margin = F.col("points") - F.col("opponent_points")
    return team_games.groupBy("league_id", "season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(won, 1)).alias("wins"),
        F.count(F.when(~won, 1)).alias("losses"),
        F.count(F.when(won & home, 1)).alias("home_wins"),
        F.count(F.when(~won & home, 1)).alias("home_losses"),
        F.count(F.when(won & ~home, 1)).alias("road_wins"),
        F.count(F.when(~won & ~home, 1)).alias("road_losses"),
        F.coalesce(F.sum("points").cast("long"), F.lit(0).cast("long")).alias("points_for"),
        F.coalesce(F.sum("opponent_points").cast("long"), F.lit(0).cast("long")).alias("points_against"),
        F.avg(margin).alias("avg_margin"),
    )


def home_win_rate(games: DataFrame) -> DataFrame:
    """Share of games won by the home side per league and season (the always-home baseline)."""
    return (
        games.groupBy("league_id", "season")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("home_win").cast("long").alias("home_wins"))
        .withColumn("home_win_pct", F.col("home_wins") * 100.0 / F.col("games"))
    )


def margin_quantiles(games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the final margin per league and season.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches across partitions, so a large league never sorts in one task.
    With the default accuracy the rank error is at most 1/10000 of the count.
    """
    margin = F.abs(F.col("home_points") - F.col("away_points"))
    q = F.percentile_approx(margin, [0.25, 0.5, 0.75], accuracy)
    return (
        games.where(F.col("home_points").isNotNull() & F.col("away_points").isNotNull())
        .groupBy("league_id", "season")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "league_id",
            "season",
            "n",
            F.col("q")[0].cast("int").alias("q25"),
            F.col("q")[1].cast("int").alias("q50"),
            F.col("q")[2].cast("int").alias("q75"),
        )
    )


def derive_standings(team_games: DataFrame) -> DataFrame:
    """Season record and rank of each team from the games (wins desc, then name)."""
    rec = team_games.groupBy("league_id", "season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("won").cast("long").alias("wins"),
    )
    rec = rec.withColumn("losses", F.col("games") - F.col("wins"))
    w = Window.partitionBy("league_id", "season").orderBy(F.col("wins").desc(), F.col("team").asc())
    return rec.withColumn("rank", F.row_number().over(w)).select(
        "league_id", "season", "team", "games", "wins", "losses", "rank"
    )


# Games a team's rolling form looks back over.
FORM_GAMES = 10


def rolling_form(team_games: DataFrame, games_back: int = FORM_GAMES) -> DataFrame:
    """Each team's form going into every game: its record over its previous games of the season.

    ``form_games`` counts the team's games of the same season before this one
    (by game id), at most ``games_back``; ``form_wins`` are the wins among
    them and ``form_pct`` their percentage, 0.0 before the team's first game
    of the season. The form restarts each season, like the standings.

    One window per (league, season, team) with a fixed frame of
    ``games_back`` rows, so a task holds at most one team's season.
    """
    w = (
        Window.partitionBy("league_id", "season", "team")
        .orderBy("game_id", "is_home")
        .rowsBetween(-games_back, -1)
    )
    games = F.count(F.lit(1)).over(w)
    wins = F.coalesce(F.sum("won").over(w), F.lit(0)).cast("long")
    return team_games.select(
        "league_id",
        "season",
        "game_id",
        "game_date",
        "team",
        "is_home",
        "won",
        games.alias("form_games"),
        wins.alias("form_wins"),
        win_pct(wins, games).alias("form_pct"),
    )


def daily_records(team_games: DataFrame) -> DataFrame:
    """Per series (league, season), team and game day: wins and games that day."""
    return (
        team_games.where(F.col("game_date").isNotNull())
        .groupBy("league_id", "season", "team", "game_date")
        .agg(F.sum("won").cast("long").alias("day_wins"), F.count(F.lit(1)).alias("day_games"))
    )


def series_dates(team_games: DataFrame) -> DataFrame:
    """Distinct game days of each series."""
    return team_games.where(F.col("game_date").isNotNull()).select("league_id", "season", "game_date").distinct()


def daily_standings(team_games: DataFrame) -> DataFrame:
    """League table as of every game day of each season: record so far and place.

    Each team that has played appears on every later game day of its series.
    The day grid is an equi-join of the series' days with the series' teams on
    (league_id, season); running totals are a window per team and season.
    """
    daily = daily_records(team_games)
    first_day = daily.groupBy("league_id", "season", "team").agg(F.min("game_date").alias("first_day"))
    grid = (
        series_dates(team_games)
        .join(first_day, ["league_id", "season"])
        .where(F.col("game_date") >= F.col("first_day"))
        .drop("first_day")
    )
    w = (
        Window.partitionBy("league_id", "season", "team")
        .orderBy("game_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run = (
        grid.join(daily, ["league_id", "season", "team", "game_date"], "left")
        .withColumn("wins", F.sum(F.coalesce("day_wins", F.lit(0))).over(w).cast("long"))
        .withColumn("games", F.sum(F.coalesce("day_games", F.lit(0))).over(w).cast("long"))
        .withColumn("losses", F.col("games") - F.col("wins"))
    )
    place = Window.partitionBy("league_id", "season", "game_date").orderBy(
        F.col("wins").desc(), F.col("losses").asc(), F.col("team").asc()
    )
    return run.withColumn("place", F.row_number().over(place)).select(
        "league_id", "season", "game_date", "team", "wins", "losses", "place"
    )


def derive_splits(team_games: DataFrame, team_list: DataFrame) -> DataFrame:
    """Standings splits computed from the games.

    Splits per team and season: Home/Road, the opponent's conference and
    division when listed, Pre/Post the All-Star break (15 February of the next
    year), close games (margin at most 3, ``≤3``) and blowouts (at least 10,
    ``≥10``), and the month of the game.
    """
    listed = team_list.select(
        "league_id",
        F.col("team_name").alias("opponent"),
        F.col("conference").alias("opp_conference"),
        F.col("division").alias("opp_division"),
    ).dropDuplicates(["league_id", "opponent"])
    tg = team_games.join(listed, ["league_id", "opponent"], "left")
    d = F.col("game_date")
    margin = F.abs(F.col("points") - F.col("opponent_points"))
    break_day = F.make_date(F.col("season") + 1, F.lit(2), F.lit(15))
    splits = F.array(
        F.when(F.col("is_home"), F.lit("Home")).otherwise(F.lit("Road")),
        F.col("opp_conference"),
        F.col("opp_division"),
        F.when(d.isNotNull(), F.when(d < break_day, F.lit("Pre")).otherwise(F.lit("Post"))),
        F.when(margin <= 3, F.lit("≤3")),
        F.when(margin >= 10, F.lit("≥10")),
        F.date_format(d, "MMM"),
    )
    return (
        tg.select("league_id", "season", "team", "won", F.explode(splits).alias("split"))
        .where(F.col("split").isNotNull())
        .groupBy("league_id", "season", "team", "split")
        .agg(F.sum("won").cast("long").alias("wins"), F.sum(1 - F.col("won")).cast("long").alias("losses"))
    )


_TG = f"tg AS ({TEAM_GAMES_SQL})"
_GAMES = f"games AS ({PREPARED_GAMES_SQL})"

CURRENT_STREAKS_SQL = f"""
WITH {_TG},
o AS (SELECT *, row_number() OVER (PARTITION BY league_id, team ORDER BY game_id) AS n FROM tg),
s AS (
  SELECT league_id, team, count(*) AS games, sum(won) AS wins, max(n) AS last_n,
         coalesce(max(n) FILTER (WHERE won = 0), 0) AS last_loss_n,
         max(game_id) AS last_game_id, arg_max(won, n) AS last_won
  FROM o GROUP BY league_id, team
)
SELECT league_id, team, games, CAST(wins AS BIGINT) AS wins, last_game_id,
       CAST(last_won AS INTEGER) AS last_won, CAST(last_n - last_loss_n AS INTEGER) AS current_streak
FROM s
"""

LONGEST_WIN_STREAKS_SQL = f"""
WITH {_TG},
o AS (
  SELECT league_id, season, team, won,
         row_number() OVER (PARTITION BY league_id, season, team ORDER BY game_id) AS n
  FROM tg
),
w AS (
  SELECT league_id, season, team,
         n - row_number() OVER (PARTITION BY league_id, season, team ORDER BY n) AS grp
  FROM o WHERE won = 1
),
runs AS (
  SELECT league_id, season, team, max(len) AS longest FROM (
    SELECT league_id, season, team, count(*) AS len FROM w GROUP BY league_id, season, team, grp
  ) GROUP BY league_id, season, team
),
tot AS (SELECT league_id, season, team, count(*) AS games, sum(won) AS wins FROM tg GROUP BY league_id, season, team)
SELECT t.league_id, t.season, t.team, t.games, CAST(t.wins AS BIGINT) AS wins,
       CAST(coalesce(r.longest, 0) AS INTEGER) AS longest_streak
FROM tot t LEFT JOIN runs r ON r.league_id = t.league_id AND r.season = t.season AND r.team = t.team
"""

HEAD_TO_HEAD_RECORDS_SQL = f"""
WITH {_GAMES},
p AS (
  SELECT league_id, season, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
         CASE WHEN home_win = 1 THEN home_team ELSE away_team END AS winner
  FROM games
)
SELECT league_id, season, team_a, team_b, count(*) AS games,
       count(*) FILTER (WHERE winner = team_a) AS team_a_wins,
       count(*) FILTER (WHERE winner = team_b) AS team_b_wins
FROM p GROUP BY league_id, season, team_a, team_b
"""

TEAM_SEASON_SUMMARY_SQL = f"""
WITH {_TG}
SELECT league_id, season, team, count(*) AS games,
       count(*) FILTER (WHERE won = 1) AS wins, count(*) FILTER (WHERE won = 0) AS losses,
       count(*) FILTER (WHERE won = 1 AND is_home) AS home_wins,
       count(*) FILTER (WHERE won = 0 AND is_home) AS home_losses,
       count(*) FILTER (WHERE won = 1 AND NOT is_home) AS road_wins,
       count(*) FILTER (WHERE won = 0 AND NOT is_home) AS road_losses,
       CAST(coalesce(sum(points), 0) AS BIGINT) AS points_for,
       CAST(coalesce(sum(opponent_points), 0) AS BIGINT) AS points_against,
       avg(points - opponent_points) AS avg_margin
FROM tg GROUP BY league_id, season, team
"""

HOME_WIN_RATE_SQL = f"""
WITH {_GAMES}
SELECT league_id, season, count(*) AS games, CAST(sum(home_win) AS BIGINT) AS home_wins,
       100.0 * sum(home_win) / count(*) AS home_win_pct
FROM games GROUP BY league_id, season
"""

DERIVED_STANDINGS_SQL = f"""
WITH {_TG},
r AS (SELECT league_id, season, team, count(*) AS games, CAST(sum(won) AS BIGINT) AS wins FROM tg
      GROUP BY league_id, season, team)
SELECT league_id, season, team, games, wins, games - wins AS losses,
       CAST(row_number() OVER (PARTITION BY league_id, season ORDER BY wins DESC, team ASC) AS INTEGER) AS rank
FROM r
"""

DAILY_STANDINGS_SQL = f"""
WITH {_TG},
daily AS (
  SELECT league_id, season, team, game_date, sum(won) AS dw, count(*) AS dg
  FROM tg WHERE game_date IS NOT NULL GROUP BY league_id, season, team, game_date
),
d AS (SELECT DISTINCT league_id, season, game_date FROM daily),
t AS (SELECT DISTINCT league_id, season, team FROM daily),
grid AS (SELECT d.league_id, d.season, d.game_date, t.team FROM d JOIN t ON d.league_id = t.league_id AND d.season = t.season),
run AS (
  SELECT g.league_id, g.season, g.game_date, g.team,
         sum(coalesce(x.dw, 0)) OVER w AS wins, sum(coalesce(x.dg, 0)) OVER w AS games
  FROM grid g LEFT JOIN daily x
    ON x.league_id = g.league_id AND x.season = g.season AND x.team = g.team AND x.game_date = g.game_date
  WINDOW w AS (PARTITION BY g.league_id, g.season, g.team ORDER BY g.game_date)
)
SELECT league_id, season, game_date, team, CAST(wins AS BIGINT) AS wins, CAST(games - wins AS BIGINT) AS losses,
       CAST(row_number() OVER (PARTITION BY league_id, season, game_date
                               ORDER BY wins DESC, games - wins ASC, team ASC) AS INTEGER) AS place
FROM run WHERE games > 0
"""

DERIVED_SPLITS_SQL = f"""
WITH {_TG},
tl AS (SELECT league_id, team_name, max(conference) AS conference, max(division) AS division
       FROM team_list GROUP BY league_id, team_name),
x AS (
  SELECT tg.*, tl.conference AS oc, tl.division AS od, abs(points - opponent_points) AS margin
  FROM tg LEFT JOIN tl ON tl.league_id = tg.league_id AND tl.team_name = tg.opponent
),
s AS (
  SELECT league_id, season, team, won, CASE WHEN is_home THEN 'Home' ELSE 'Road' END AS split FROM x
  UNION ALL SELECT league_id, season, team, won, oc FROM x WHERE oc IS NOT NULL
  UNION ALL SELECT league_id, season, team, won, od FROM x WHERE od IS NOT NULL
  UNION ALL SELECT league_id, season, team, won,
         CASE WHEN game_date < make_date(season + 1, 2, 15) THEN 'Pre' ELSE 'Post' END
    FROM x WHERE game_date IS NOT NULL
  UNION ALL SELECT league_id, season, team, won, '≤3' FROM x WHERE margin <= 3
  UNION ALL SELECT league_id, season, team, won, '≥10' FROM x WHERE margin >= 10
  UNION ALL SELECT league_id, season, team, won, strftime(game_date, '%b') FROM x WHERE game_date IS NOT NULL
)
SELECT league_id, season, team, split, CAST(sum(won) AS BIGINT) AS wins, CAST(sum(1 - won) AS BIGINT) AS losses
FROM s GROUP BY league_id, season, team, split
"""

RUNNING_RECORD_SQL = f"""
WITH {_TG}
SELECT league_id, season, team, count(*) AS games, CAST(sum(won) AS BIGINT) AS wins,
       CAST(sum(1 - won) AS BIGINT) AS losses
FROM tg GROUP BY league_id, season, team
"""

ROLLING_FORM_SQL = f"""
WITH {_TG},
f AS (
  SELECT *, count(*) OVER w AS form_games, CAST(coalesce(sum(won) OVER w, 0) AS BIGINT) AS form_wins
  FROM tg
  WINDOW w AS (PARTITION BY league_id, season, team ORDER BY game_id, is_home
               ROWS BETWEEN {FORM_GAMES} PRECEDING AND 1 PRECEDING)
)
SELECT league_id, season, game_id, game_date, team, is_home, won, form_games, form_wins,
       CASE WHEN form_games > 0 THEN round_even(100.0 * form_wins / form_games, 2) ELSE 0.0 END AS form_pct
FROM f
"""
