"""Pre-game features of every game, from earlier games and last season's ranks.

Six integer features per game:

* ``home_won_previous`` / ``away_won_previous``: the side won its previous game
  (any venue); 0 with no previous game.
* ``home_streak`` / ``away_streak``: consecutive wins going into the game.
* ``home_higher_rank``: both sides have a rank for the previous season and the
  home rank is better (smaller).
* ``home_won_last``: today's home team won the pair's latest earlier meeting.

"Previous" and "earlier" follow game-id order, as the original code walked
the games; ``order="date"`` follows chronology instead: seasons in order and,
within a season, game day first with game id breaking ties (games without a
day come first). A game's features depend only on games before it in that
order, so they can be computed once over all history and then split into
training and scoring sets without leakage.

The team-state features are window functions over each team's games within
a season, plus the state carried in from earlier seasons, computed by a
window over per-season summaries; the head-to-head feature works the same
way per pair of teams. Window partitions are therefore bounded by one
season of one team, however long the history. No state is kept between rows
in Python.

Whole game rows are shuffled once, by league and season. The windows and the step
back to one row per game find their rows in place, and so do the joins with the
carried state if the job runs inside :func:`courtline.functions.placing.joins_in_place`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.placing import by_series
from courtline.operators.games import PREPARED_GAMES_SQL, team_games
from courtline.operators.records import FORM_GAMES, rolling_form
from courtline.operators.standings import PRIOR_RANKS_CTE, with_prior_ranks
from courtline.schemas import FEATURE_COLUMNS, GAMES_COLUMNS


# How games are ordered within a season: by game id, or by day and then game id.
# Under "date" seasons themselves come in season order.
ORDERS = {"id": ("game_id",), "date": ("game_date", "game_id")}


def order_columns(order: str) -> tuple[str, ...]:
    """The game columns that order games under ``order`` (``"id"`` or ``"date"``)."""
    if order not in ORDERS:
        raise ValueError(f"order must be one of {sorted(ORDERS)}, not {order!r}")
    return ORDERS[order]


def _side_order(order: str) -> tuple[str, ...]:
    # is_home only breaks the tie of a team on both sides of a game
    return (*order_columns(order), "is_home")


def team_rows(games: DataFrame, order: str = "id") -> DataFrame:
    """Long rows with each team's state within its season, before each game."""
    game_cols = list(games.columns)
    tg = team_games(games, carry=game_cols)
    w = Window.partitionBy("league_id", "team", "season").orderBy(*_side_order(order))
    n = F.row_number().over(w)
    last_loss = F.max(F.when(F.col("won") == 0, n)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return tg.select(
        *game_cols,
        "team",
        "is_home",
        "won",
        F.lag("won").over(w).alias("prev_in_season"),
        (n - 1 - F.coalesce(last_loss, F.lit(0))).alias("season_streak"),
        last_loss.isNotNull().alias("lost_in_season"),
    )


def team_blocks(rows: DataFrame, order: str = "id") -> DataFrame:
    """Per (league, team, season): games, wins, last result and trailing wins of the season."""
    last = F.struct(*_side_order(order))
    trailing = F.when(F.col("won") == 1, F.col("season_streak") + 1).otherwise(F.lit(0))
    return rows.groupBy("league_id", "team", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("won").alias("wins"),
        F.max_by("won", last).alias("last_won"),
        F.max_by(trailing, last).alias("trailing"),
    )


def team_carry(blocks: DataFrame) -> DataFrame:
    """State a team brings into each season: its last result and its running win streak.

    The streak entering a season is the trailing run of the latest season
    with a loss plus the games of every fully won season after it. This is a
    window over per-season summaries, a few rows per team.
    """
    by_team = Window.partitionBy("league_id", "team").orderBy("season")
    upto = by_team.rowsBetween(Window.unboundedPreceding, 0)
    before = by_team.rowsBetween(Window.unboundedPreceding, -1)
    b = blocks.withColumn("games_through", F.sum("games").over(upto))
    last_break = F.last(
        F.when(F.col("wins") < F.col("games"), F.struct("trailing", "games_through")), ignorenulls=True
    ).over(before)
    games_before = F.col("games_through") - F.col("games")
    streak = F.when(last_break.isNull(), games_before).otherwise(
        last_break["trailing"] + games_before - last_break["games_through"]
    )
    return b.select(
        "league_id",
        "team",
        "season",
        F.last("last_won", ignorenulls=True).over(before).alias("carry_won"),
        streak.alias("carry_streak"),
    )


def season_id_order(games: DataFrame) -> DataFrame:
    """``(league_id, season, in_order)``: the season's game ids all exceed the previous season's.

    Carrying state from season to season gives game-id order only when the
    ids of a league's seasons do not interleave; this per-season summary
    (one row per league and season) says whether they do.
    """
    s = games.groupBy("league_id", "season").agg(
        F.min("game_id").alias("first_id"), F.max("game_id").alias("last_id")
    )
    w = Window.partitionBy("league_id").orderBy("season")
    in_order = F.coalesce(F.col("first_id") > F.lag("last_id").over(w), F.lit(True))
    return s.select("league_id", "season", in_order.alias("in_order"))


def checked_carry(carry: DataFrame, games: DataFrame, value_cols: list[str], order: str = "id") -> DataFrame:
    """The carried state, failing the job where seasons interleave in the feature order.

    Under ``order="date"`` seasons are ordered by season, so they cannot interleave.
    """
    if order == "date":
        return carry
    keys = [c for c in carry.columns if c not in value_cols]
    j = by_series(carry).join(by_series(season_id_order(games)), ["league_id", "season"], "left")
    ok = F.coalesce(F.col("in_order"), F.lit(True))
    fail = F.raise_error(F.lit("game ids of a season overlap those of an earlier season"))
    return j.select(*keys, *[F.when(ok, F.col(c)).otherwise(fail).alias(c) for c in value_cols])


def with_team_form(
    games: DataFrame,
    earlier_blocks: DataFrame | None = None,
    order: str = "id",
    carry: DataFrame | None = None,
) -> DataFrame:
    """Add both sides' previous result and streak going into each game.

    Two levels: windows per (league, team, season) give the state within a
    season, and :func:`team_carry` over the per-season summaries gives the
    state carried in from earlier seasons (game ids order seasons). The
    summaries of seasons already processed can be passed as
    ``earlier_blocks``, so only the seasons in ``games`` are recomputed; a
    ``carry`` replaces the state from earlier seasons altogether. The two
    sides are then folded back into one row per game.
    """
    game_cols = list(games.columns)
    rows = team_rows(by_series(games), order)
    if carry is None:
        blocks = team_blocks(team_rows(games, order), order)
        if earlier_blocks is not None:
            blocks = earlier_blocks.select(*blocks.columns).unionByName(blocks)
        carry = checked_carry(team_carry(blocks), games, ["carry_won", "carry_streak"], order)
    j = rows.join(by_series(carry), ["league_id", "team", "season"], "left")
    won_previous = F.coalesce(F.col("prev_in_season"), F.col("carry_won"), F.lit(0))
    streak = F.col("season_streak") + F.when(F.col("lost_in_season"), F.lit(0)).otherwise(
        F.coalesce(F.col("carry_streak"), F.lit(0))
    )
    form = j.select(*game_cols, "is_home", won_previous.alias("won_previous"), streak.alias("streak"))
    home = F.col("is_home")
    return form.groupBy(*game_cols).agg(
        F.max(F.when(home, F.col("won_previous"))).alias("home_won_previous"),
        F.max(F.when(~home, F.col("won_previous"))).alias("away_won_previous"),
        F.max(F.when(home, F.col("streak"))).alias("home_streak"),
        F.max(F.when(~home, F.col("streak"))).alias("away_streak"),
    )


def with_last_meeting(
    games: DataFrame,
    winner_from_previous: bool = False,
    order: str = "id",
    carry: DataFrame | None = None,
) -> DataFrame:
    """Add ``home_won_last`` from the latest earlier meeting of the same pair.

    By default a meeting's winner is its real winner. With
    ``winner_from_previous`` the stored winner is the meeting's home team when
    that team had won its own previous game, else its away team, as the
    original row-by-row code recorded it.

    Like the team state, this is a window per (league, pair, season) plus the
    last winner carried in from the pair's latest earlier season;
    :func:`pair_carry` gives the winners carried in, unless ``carry`` does.
    """
    cols = list(games.columns)
    g = pair_rows(by_series(games), winner_from_previous, order)
    if carry is None:
        carry = pair_carry(games, winner_from_previous, order=order)
    prev = F.coalesce(F.col("prev_in_season"), F.col("carry"))
    return (
        g.join(by_series(carry), [*PAIR, "season"], "left")
        .withColumn("home_won_last", F.when(prev == F.col("home_team"), 1).otherwise(0))
        .select(*cols, "home_won_last")
    )


PAIR = ["league_id", "pair_low", "pair_high"]


def pair_carry(
    games: DataFrame,
    winner_from_previous: bool = False,
    earlier_pairs: DataFrame | None = None,
    order: str = "id",
) -> DataFrame:
    """Winner of each pair's last meeting before every season in which it met.

    ``earlier_pairs`` holds the per-season last winners of seasons already processed.
    """
    pairs = pair_blocks(pair_rows(by_series(games), winner_from_previous, order), order)
    if earlier_pairs is not None:
        pairs = earlier_pairs.select(*pairs.columns).unionByName(pairs)
    before = F.lag("last_winner").over(Window.partitionBy(*PAIR).orderBy("season"))
    return checked_carry(pairs.select(*PAIR, "season", before.alias("carry")), games, ["carry"], order)


def pair_rows(games: DataFrame, winner_from_previous: bool = False, order: str = "id") -> DataFrame:
    """Games with their pair key, winner and the pair's previous winner within the season."""
    if winner_from_previous:
        winner = F.when(F.col("home_won_previous") == 1, F.col("home_team")).otherwise(F.col("away_team"))
    else:
        winner = F.when(F.col("home_win") == 1, F.col("home_team")).otherwise(F.col("away_team"))
    g = games.select(
        *games.columns,
        F.least("home_team", "away_team").alias("pair_low"),
        F.greatest("home_team", "away_team").alias("pair_high"),
        winner.alias("winner"),
    )
    in_season = Window.partitionBy("league_id", "pair_low", "pair_high", "season").orderBy(
        *order_columns(order)
    )
    return g.withColumn("prev_in_season", F.lag("winner").over(in_season))


def pair_blocks(g: DataFrame, order: str = "id") -> DataFrame:
    """Per (league, pair, season): the winner of the pair's last meeting that season."""
    return g.groupBy("league_id", "pair_low", "pair_high", "season").agg(
        F.max_by("winner", F.struct(*order_columns(order))).alias("last_winner")
    )


def finish_features(with_form_and_meetings: DataFrame, standings: DataFrame) -> DataFrame:
    """Add the rank feature and put the columns in output order."""
    out = with_prior_ranks(with_form_and_meetings, standings)
    return out.select(*GAMES_COLUMNS, *[F.col(c).cast("int").alias(c) for c in FEATURE_COLUMNS])


def features_with_ranks(games: DataFrame, standings: DataFrame, order: str = "id") -> DataFrame:
    """All feature columns plus the looked-up ``home_rank`` and ``away_rank``."""
    out = with_last_meeting(with_team_form(games, order=order), order=order, carry=pair_carry(games, order=order))
    out = with_prior_ranks(out, standings)
    return out.select(
        *GAMES_COLUMNS,
        *[F.col(c).cast("int").alias(c) for c in FEATURE_COLUMNS],
        "home_rank",
        "away_rank",
    )


def game_features(games: DataFrame, standings: DataFrame, order: str = "id") -> DataFrame:
    """Every game with its six pre-game features, computed once over all history.

    ``order`` is ``"id"`` (game-id order) or ``"date"`` (season, day, then game id).
    """
    return features_with_ranks(games, standings, order).select(*GAMES_COLUMNS, *FEATURE_COLUMNS)


def rankless_seasons(ranked: DataFrame) -> DataFrame:
    """Leagues' seasons with a game that lacks a prior-season rank, and how many such games there are."""
    lacks = F.col("home_rank").isNull() | F.col("away_rank").isNull()
    return ranked.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("games"), F.count(F.when(lacks, 1)).alias("games_without_rank")
    ).where("games_without_rank > 0")


def game_features_compat(
    games: DataFrame,
    standings: DataFrame,
    first_season: int | None = None,
    last_season: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The features as the original row-by-row script computed them, and the seasons where it failed.

    A season of a league fails if any of its games lacks a prior-season rank for
    either team; its games are left out. State starts empty at ``first_season``
    (earlier games are ignored) and again after every season that fails or is
    missing. The head-to-head winner is taken from the meeting's
    ``home_won_previous``.
    """
    g = games
    if first_season is not None:
        g = g.where(F.col("season") >= F.lit(int(first_season)))
    if last_season is not None:
        g = g.where(F.col("season") <= F.lit(int(last_season)))
    ranked = with_prior_ranks(g, standings)
    failed = rankless_seasons(ranked)
    kept = ranked.join(failed, ["league_id", "season"], "left_anti")
    # Consecutive seasons share the difference between the season and its place in the league's list.
    in_league = Window.partitionBy("league_id").orderBy("season")
    runs = kept.select("league_id", "season").distinct().withColumn("run", F.col("season") - F.row_number().over(in_league))
    # Each unbroken row of seasons counts as a league of its own, so no state crosses a gap.
    own = kept.join(runs, ["league_id", "season"]).select(
        F.concat_ws("/", "run", "league_id").alias("league_id"),
        F.col("league_id").alias("league"),
        *[c for c in GAMES_COLUMNS if c != "league_id"],
        "home_higher_rank",
    )
    out = with_last_meeting(with_team_form(own), winner_from_previous=True).drop("league_id")
    out = out.withColumnRenamed("league", "league_id")
    return out.select(*GAMES_COLUMNS, *[F.col(c).cast("int").alias(c) for c in FEATURE_COLUMNS]), failed


def fixture_features(games: DataFrame, standings: DataFrame) -> DataFrame:
    """Next season's fixtures of every league with the features that they have before a game is played.

    The schedule is not known, so every two teams that met in the league's latest
    season meet once at each side's home. All fixtures see the state after the
    latest game; none affects another.
    """
    latest = games.groupBy("league_id").agg(F.max("season").alias("season"))
    met = games.join(latest, ["league_id", "season"]).where(F.col("home_team") != F.col("away_team"))
    sides = F.explode(
        F.array(
            F.struct(F.col("home_team"), F.col("away_team")),
            F.struct(F.col("away_team").alias("home_team"), F.col("home_team").alias("away_team")),
        )
    )
    fixtures = met.select("league_id", (F.col("season") + 1).alias("season"), sides.alias("side")).select(
        "league_id", "season", "side.home_team", "side.away_team"
    ).distinct()

    # A season without games yet takes in what the seasons before it leave.
    blocks = team_blocks(team_rows(games))
    teams = fixtures.select("league_id", "season", F.col("home_team").alias("team")).distinct()
    ahead = blocks.unionByName(teams.select("*", F.lit(0).alias("games"), F.lit(0).alias("wins")), allowMissingColumns=True)
    carry = checked_carry(team_carry(ahead), games, ["carry_won", "carry_streak"])
    pairs = pair_blocks(pair_rows(games)).groupBy("league_id", "pair_low", "pair_high").agg(
        F.max_by("last_winner", "season").alias("last_winner")
    )
    out = with_prior_ranks(fixtures, standings)
    for side in ("home", "away"):
        state = carry.select(
            "league_id", "season", F.col("team").alias(f"{side}_team"),
            F.coalesce("carry_won", F.lit(0)).alias(f"{side}_won_previous"),
            F.coalesce("carry_streak", F.lit(0)).alias(f"{side}_streak"),
        )
        out = out.join(state, ["league_id", "season", f"{side}_team"], "left")
    out = (
        out.withColumn("pair_low", F.least("home_team", "away_team"))
        .withColumn("pair_high", F.greatest("home_team", "away_team"))
        .join(pairs, ["league_id", "pair_low", "pair_high"], "left")
        .withColumn("home_won_last", F.when(F.col("last_winner") == F.col("home_team"), 1).otherwise(0))
    )
    return out.select(
        "league_id", "season", "home_team", "away_team", *[F.col(c).cast("int").alias(c) for c in FEATURE_COLUMNS]
    )


def _after_season(season: str) -> Column:
    """A place between ``season`` and the next one, where seasons themselves lie at even numbers."""
    return 2 * F.col(season) + 1


def team_state_after(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Last result and running win streak after a season, for every ``(league_id, season, team)`` of ``teams``.

    The season need not be one that the team, or anyone, played in.
    """
    blocks = team_blocks(team_rows(games)).withColumn("season", 2 * F.col("season"))
    marks = teams.select(
        "league_id", _after_season("season").alias("season"), "team", F.lit(0).alias("games"), F.lit(0).alias("wins")
    )
    carry = team_carry(blocks.unionByName(marks, allowMissingColumns=True)).where("season % 2 = 1")
    return checked_carry(
        carry.withColumn("season", F.expr("season DIV 2").cast("int")), games, ["carry_won", "carry_streak"]
    )


def pair_state_after(games: DataFrame, pairs: DataFrame) -> DataFrame:
    """Winner of the latest meeting up to a season's end, for every ``(league_id, season, pair_low, pair_high)``."""
    keys = ["league_id", "pair_low", "pair_high"]
    blocks = pair_blocks(pair_rows(games)).withColumn("season", 2 * F.col("season"))
    marks = pairs.select(*keys, _after_season("season").alias("season"))
    before = Window.partitionBy(*keys).orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        blocks.unionByName(marks, allowMissingColumns=True)
        .select(*keys, "season", F.last("last_winner", ignorenulls=True).over(before).alias("carry"))
        .where("season % 2 = 1")
    )
    return checked_carry(carry.withColumn("season", F.expr("season DIV 2").cast("int")), games, ["carry"])


def playoff_features(playoffs: DataFrame, games: DataFrame, standings: DataFrame) -> DataFrame:
    """Playoff games with their six features.

    A playoff game follows all regular-season ``games`` of its own and earlier
    seasons and the earlier playoff games of its own season. Playoffs of other
    seasons don't count.
    """
    sides = F.explode(F.array("home_team", "away_team")).alias("team")
    teams = playoffs.select("league_id", "season", sides).distinct()
    pairs = playoffs.select(
        "league_id",
        "season",
        F.least("home_team", "away_team").alias("pair_low"),
        F.greatest("home_team", "away_team").alias("pair_high"),
    ).distinct()
    form = with_team_form(playoffs, carry=team_state_after(games, teams))
    return finish_features(with_last_meeting(form, carry=pair_state_after(games, pairs)), standings)


FORM_COLUMNS = [f"{side}_form_{what}" for side in ("home", "away") for what in ("games", "wins", "pct")]


def with_rolling_form(features: DataFrame, games_back: int = FORM_GAMES) -> DataFrame:
    """Add both sides' record over their last ``games_back`` games of the season (:func:`records.rolling_form`).

    Percentages are not rounded here, as they are inputs of a model.
    """
    form = rolling_form(team_games(features), games_back)
    pct = F.when(F.col("form_games") > 0, 100.0 * F.col("form_wins") / F.col("form_games")).otherwise(0.0)
    side = F.struct(
        F.col("form_games").cast("int").alias("games"), F.col("form_wins").cast("int").alias("wins"), pct.alias("pct")
    )
    sides = form.groupBy("game_id").agg(
        F.max(F.when(F.col("is_home"), side)).alias("home_form"), F.max(F.when(~F.col("is_home"), side)).alias("away_form")
    )
    return features.join(sides, "game_id").select(
        *features.columns,
        *[F.col(f"{s}_form")[w].alias(f"{s}_form_{w}") for s in ("home", "away") for w in ("games", "wins", "pct")],
    )


FEATURES_WITH_RANKS_SQL = f"""
WITH games AS ({PREPARED_GAMES_SQL}),
tg AS (
  SELECT game_id, league_id, home_team AS team, true AS is_home,
         CASE WHEN home_win = 1 THEN 1 ELSE 0 END AS won FROM games
  UNION ALL
  SELECT game_id, league_id, away_team, false, CASE WHEN home_win = 1 THEN 0 ELSE 1 END FROM games
),
o AS (SELECT *, row_number() OVER (PARTITION BY league_id, team ORDER BY game_id, is_home) AS n FROM tg),
f AS (
  SELECT game_id, is_home,
         coalesce(lag(won) OVER w, 0) AS won_previous,
         n - 1 - coalesce(max(CASE WHEN won = 0 THEN n END)
                          OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS streak
  FROM o WINDOW w AS (PARTITION BY league_id, team ORDER BY game_id, is_home)
),
side AS (
  SELECT game_id,
         max(won_previous) FILTER (WHERE is_home) AS home_won_previous,
         max(won_previous) FILTER (WHERE NOT is_home) AS away_won_previous,
         max(streak) FILTER (WHERE is_home) AS home_streak,
         max(streak) FILTER (WHERE NOT is_home) AS away_streak
  FROM f GROUP BY game_id
),
m AS (
  SELECT g.*, lag(CASE WHEN home_win = 1 THEN home_team ELSE away_team END) OVER (
           PARTITION BY league_id, least(home_team, away_team), greatest(home_team, away_team) ORDER BY game_id
         ) AS prev_winner
  FROM games g
),
{PRIOR_RANKS_CTE}
SELECT m.game_id, m.league_id, m.season_id, m.season, m.game_date, m.home_team, m.away_team,
       m.home_team_id, m.away_team_id, m.home_points, m.away_points, m.home_win,
       CAST(s.home_won_previous AS INTEGER) AS home_won_previous,
       CAST(s.away_won_previous AS INTEGER) AS away_won_previous,
       CAST(s.home_streak AS INTEGER) AS home_streak, CAST(s.away_streak AS INTEGER) AS away_streak,
       CASE WHEN h.rank IS NOT NULL AND a.rank IS NOT NULL AND h.rank < a.rank THEN 1 ELSE 0 END AS home_higher_rank,
       CASE WHEN m.prev_winner = m.home_team THEN 1 ELSE 0 END AS home_won_last,
       h.rank AS home_rank, a.rank AS away_rank
FROM m JOIN side s ON s.game_id = m.game_id
LEFT JOIN ranks h ON h.league_id = m.league_id AND h.season = m.season - 1 AND h.team = m.home_team
LEFT JOIN ranks a ON a.league_id = m.league_id AND a.season = m.season - 1 AND a.team = m.away_team
"""

GAME_FEATURES_SQL = f"""
SELECT * EXCLUDE (home_rank, away_rank) FROM ({FEATURES_WITH_RANKS_SQL})
"""
