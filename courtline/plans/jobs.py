"""End-to-end jobs over a data folder.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``<folder>/<table>.parquet``), runs the operators and returns a lazy
DataFrame. Jobs that persist a table write it below the session's shared
folder (see :func:`courtline.config.table_dir`) and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import config, schemas
from courtline.functions.columns import PLAYOFFS
from courtline.functions.placing import joins_in_place
from courtline.operators import as_known, evaluation, features, model, name_matching, players, records, season_play
from courtline.operators import games as games_ops
from courtline.operators import log as log_ops
from courtline.operators import standings as standings_ops
from courtline.operators import strength
from courtline.operators import timeline as timeline_ops
from courtline.sources import csv_io, landing
from courtline.sources import standings as standings_src
from courtline.sources import tables
from courtline.sources.writing import stored_once, write_partitioned


def _write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the whole table at ``path``; a rerun gives the same table."""
    write_partitioned(df, path, partition_cols)


def _read_back(spark: SparkSession, path: str, schema, columns: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*columns)


# ---------------------------------------------------------------- games


def games_frame(spark: SparkSession, data_dir: str, first_season=None, last_season=None) -> DataFrame:
    """The prepared games of a data folder, computed lazily (nothing written)."""
    return games_ops.prepare_games(
        tables.read_game_log(spark, data_dir),
        tables.read_aliases(spark, data_dir),
        first_season,
        last_season,
    ).select(*schemas.GAMES_COLUMNS)


def games_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared games, computed once and kept in the shared folder.

    For jobs that read the games several times (a day grid and running
    totals, two timelines, the team and pair windows of the features), so
    the log is scanned and deduplicated once instead of once per read.
    """
    return stored_once(games_frame(spark, data_dir), "games")


def prepare_games(
    spark: SparkSession,
    data_dir: str,
    first_season: int | None = None,
    last_season: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Prepare the games table and write it partitioned by league and season.

    Rejected games are quarantined with all their raw log rows, so a later
    fix of the feed can be replayed from them.
    """
    log = tables.read_game_log(spark, data_dir)
    aliases = tables.read_aliases(spark, data_dir)
    games, rejected_ids = games_ops.prepare_games_with_rejects(log, aliases, first_season, last_season)
    out = out_dir or config.table_dir(spark, "games", data_dir, first_season, last_season)
    games_path = os.path.join(out, "games")
    _write_partitioned(games.select(*schemas.GAMES_COLUMNS), games_path, ["league_id", "season"])
    quarantine = landing.rows_of_games(log, rejected_ids)
    # Few rows of many leagues: a folder for each would take one task longer than all the rest.
    quarantine.write.mode("overwrite").parquet(os.path.join(out, "rejected_rows"))
    return _read_back(spark, games_path, schemas.GAMES, schemas.GAMES_COLUMNS)


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the prepared games: one row per team per game."""
    return games_ops.team_games(games_frame(spark, data_dir))


# ---------------------------------------------------------------- log audits


def rejected_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.rejected_games(tables.read_game_log(spark, data_dir))


def score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.score_corrections(tables.read_game_log(spark, data_dir))


def season_game_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.season_game_counts(tables.read_game_log(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, lag_days: float = 2.0) -> DataFrame:
    return log_ops.late_arrivals(tables.read_game_log(spark, data_dir), lag_days)


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.team_name_history(tables.read_game_log(spark, data_dir), tables.read_aliases(spark, data_dir))


def unlisted_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.unlisted_team_names(
        tables.read_game_log(spark, data_dir),
        tables.read_aliases(spark, data_dir),
        tables.read_team_list(spark, data_dir),
    )


# ---------------------------------------------------------------- records


def _team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return games_ops.team_games(games_frame(spark, data_dir))


def current_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.current_streaks(games_ops.team_games(games_once(spark, data_dir)))


def longest_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.longest_win_streaks(_team_games(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.head_to_head_records(games_frame(spark, data_dir))


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.team_season_summary(_team_games(spark, data_dir))


def home_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.home_win_rate(games_frame(spark, data_dir))


def margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.margin_quantiles(games_frame(spark, data_dir))


def derive_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.derive_standings(_team_games(spark, data_dir))


def derive_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.derive_splits(_team_games(spark, data_dir), tables.read_team_list(spark, data_dir))


def daily_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.daily_standings(games_ops.team_games(games_once(spark, data_dir)))


def rolling_form(spark: SparkSession, data_dir: str, games_back: int = records.FORM_GAMES) -> DataFrame:
    """Each team's record over its last ``games_back`` games of the season, before every game."""
    return records.rolling_form(_team_games(spark, data_dir), games_back)


# ---------------------------------------------------------------- standings


def standings_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings_src.load_standings(
        tables.read_standings_files(spark, data_dir), tables.read_aliases(spark, data_dir)
    )


def load_standings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the standings files and write them partitioned by league."""
    out = out_dir or config.table_dir(spark, "standings", data_dir)
    _write_partitioned(standings_frame(spark, data_dir), out, ["league_id"])
    cols = ["league_id", "region", "season", "rank", "team", "wins", "losses"]
    schema = "region string, season int, rank int, team string, wins int, losses int, league_id string"
    return spark.read.schema(schema).parquet(out).select(*cols)


def standings_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings_src.standings_splits(
        tables.read_standings_files(spark, data_dir), tables.read_aliases(spark, data_dir)
    )


def prior_season_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings_ops.prior_season_ranks(games_frame(spark, data_dir), standings_frame(spark, data_dir))


def schedule_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponents' season win percentage and prior-season rank, averaged per team and season."""
    return standings_ops.schedule_strength(
        games_ops.team_games(games_once(spark, data_dir)), standings_frame(spark, data_dir)
    )


def match_standings_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team behind every standings name that no team of its season has, to extend the alias table."""
    return name_matching.match_standings_names(
        games_once(spark, data_dir), tables.read_standings_files(spark, data_dir), tables.read_aliases(spark, data_dir)
    )


def standings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings_ops.standings_check(standings_frame(spark, data_dir), derive_standings(spark, data_dir))


# ---------------------------------------------------------------- features


def features_frame(spark: SparkSession, data_dir: str, order: str = "id") -> DataFrame:
    """Every game with its six pre-game features.

    The team windows, the pair windows and the season-order checks each read
    the games, so the games are checkpointed once rather than prepared again
    for every read.
    """
    return features.game_features(games_once(spark, data_dir), standings_frame(spark, data_dir), order)


def game_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, order: str = "id"
) -> DataFrame:
    """Compute the features once over all history and write them by league and season.

    ``order="date"`` walks each team's games by season, day and game id
    instead of by game id alone.
    """
    out = out_dir or config.table_dir(spark, "features", data_dir, order)
    with joins_in_place(spark):
        _write_partitioned(features_frame(spark, data_dir, order), out, ["league_id", "season"])
    return _read_back(spark, out, schemas.FEATURES, schemas.GAMES_COLUMNS + schemas.FEATURE_COLUMNS)


def rolling_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six features and both sides' form over their last ten games of the season."""
    return features.with_rolling_form(stored_once(features_frame(spark, data_dir), "features"))


def features_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six features from the log rows that had landed by noon of each game's day."""
    return as_known.features_as_known(
        stored_once(features_frame(spark, data_dir), "features"),
        tables.read_game_log(spark, data_dir),
        tables.read_aliases(spark, data_dir),
    )


def _report_failed(failed: DataFrame, out_dir: str) -> None:
    """Keep the seasons that lack a prior-season rank, with their numbers of games, beside the output."""
    failed.write.mode("overwrite").parquet(os.path.join(out_dir, "failed_seasons"))


def game_features_compat(
    spark: SparkSession, data_dir: str, first_season: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Features as the original scripts computed them, for the seasons where all prior-season ranks are known.

    The seasons that are left out are written to ``failed_seasons``.
    """
    out, failed = features.game_features_compat(
        games_once(spark, data_dir), standings_frame(spark, data_dir), first_season=first_season
    )
    _report_failed(failed, out_dir or config.table_dir(spark, "features_compat", data_dir, first_season))
    return stored_once(out, "features_compat")


def rank_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    f = features.features_with_ranks(games_once(spark, data_dir), standings_frame(spark, data_dir))
    return evaluation.rank_rule_accuracy(stored_once(f, "ranked_features"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    f = stored_once(features_frame(spark, data_dir), "features")
    return evaluation.classification_report(f.withColumn("prediction", F.col("home_higher_rank")))


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's strength per season in points, adjusted for its opponents."""
    return strength.team_ratings(games_frame(spark, data_dir))


def season_odds(spark: SparkSession, data_dir: str, runs: int = strength.RUNS) -> DataFrame:
    """Each team's expected wins and odds of finishing first, per season."""
    return strength.season_odds(stored_once(features_frame(spark, data_dir), "features"), runs)


# ---------------------------------------------------------------- timelines


def actual_timeline(spark: SparkSession, data_dir: str, games: DataFrame | None = None) -> DataFrame:
    g = games if games is not None else games_once(spark, data_dir)
    return timeline_ops.timeline(g, tables.read_team_list(spark, data_dir))


def actual_timeline_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline_ops.timeline_compat(games_once(spark, data_dir), tables.read_team_list(spark, data_dir))


def _rank_rule_games(spark: SparkSession, data_dir: str, games: DataFrame | None = None) -> DataFrame:
    """Games whose ``home_win`` is the stand-in forecast "the higher-ranked team wins".

    Stored, since the timeline reads them twice; the games under the
    feature windows are the once-prepared games of :func:`games_once`.
    """
    g = games if games is not None else games_once(spark, data_dir)
    f = features.game_features(g, standings_frame(spark, data_dir))
    return stored_once(f.withColumn("home_win", F.col("home_higher_rank")), "rank_rule_games")


def predicted_timeline(spark: SparkSession, data_dir: str, games: DataFrame | None = None) -> DataFrame:
    return timeline_ops.timeline(
        _rank_rule_games(spark, data_dir, games), tables.read_team_list(spark, data_dir)
    )


def predicted_timeline_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline_ops.timeline_compat(
        _rank_rule_games(spark, data_dir), tables.read_team_list(spark, data_dir)
    )


def timeline_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    games = games_once(spark, data_dir)
    return timeline_ops.timeline_gap(
        actual_timeline(spark, data_dir, games), predicted_timeline(spark, data_dir, games)
    )


def timeline_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the actual timeline as JSON lines, one text file per league and season."""
    out = out_dir or config.table_dir(spark, "timeline_json", data_dir)
    js = timeline_ops.timeline_json(actual_timeline(spark, data_dir))
    # One text file per league and season: a series is one partition of the
    # repartition, sorted by day within it.
    (
        js.repartition("league_id", "season")
        .sortWithinPartitions("game_date")
        .select("league_id", "season", "json")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("league_id", "season")
        .text(out)
    )
    written = spark.read.schema("value string, league_id string, season int").text(out)
    return written.select(
        "league_id",
        "season",
        F.to_date(F.substring("value", 3, 10), "yyyy-MM-dd").alias("game_date"),
        F.col("value").alias("json"),
    )


def pivot_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The actual timeline of every league in wide form, one column per place in its team list."""
    team_list = tables.read_team_list(spark, data_dir)
    return timeline_ops.pivot_timeline(actual_timeline(spark, data_dir), team_list)


# ---------------------------------------------------------------- players


def _player_tables(spark: SparkSession, data_dir: str):
    return (
        tables.read_table(spark, data_dir, "player_seasons"),
        tables.read_table(spark, data_dir, "team_seasons"),
        tables.read_table(spark, data_dir, "league_seasons"),
    )


def total_win_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    p, t, lg = _player_tables(spark, data_dir)
    return players.win_shares(p, t, lg).select("player_id", "league_id", "season", "team_id", "ows", "dws", "ws")


def offensive_win_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_win_shares(spark, data_dir).select("player_id", "league_id", "season", "team_id", "ows")


def defensive_win_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_win_shares(spark, data_dir).select("player_id", "league_id", "season", "team_id", "dws")


def eligible_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.eligible_players(tables.read_table(spark, data_dir, "player_seasons"))


def _season_ws(spark: SparkSession, data_dir: str) -> DataFrame:
    p, t, lg = _player_tables(spark, data_dir)
    return players.season_win_shares(players.win_shares(p, t, lg))


def stat_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.stat_correlations(eligible_players(spark, data_dir), _season_ws(spark, data_dir))


def collinear_stats(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    return players.collinear_stats(eligible_players(spark, data_dir), threshold)


def win_shares_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.win_shares_leaders(_season_ws(spark, data_dir))


def approx_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.approx_player_counts(tables.read_table(spark, data_dir, "player_seasons"))


def player_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.player_totals_check(tables.read_table(spark, data_dir, "player_seasons"))


def win_shares_vs_team_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    p, t, lg = _player_tables(spark, data_dir)
    return players.team_win_shares_vs_wins(t, players.win_shares(p, t, lg), _team_games(spark, data_dir))


def roster_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's roster by its players' win shares of the season before, next to the team's wins."""
    p, t, lg = _player_tables(spark, data_dir)
    return players.roster_strength(p, t, players.win_shares(p, t, lg), _team_games(spark, data_dir))


def win_shares_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and test the per-league linear model of win shares; save its coefficients."""
    data = players.regression_inputs(eligible_players(spark, data_dir), _season_ws(spark, data_dir))
    metrics, coef = players.fit_win_shares_regression(data)
    out = out_dir or config.table_dir(spark, "win_shares_model", data_dir)
    named = coef.select(
        "league_id",
        *[F.get(F.col("coefficients"), i).alias(n) for i, n in enumerate(players.COEFFICIENT_NAMES)],
    )
    named.write.mode("overwrite").parquet(out)
    return metrics


def forecast_win_shares(
    spark: SparkSession, data_dir: str, season: int = 2024, out_dir: str | None = None
) -> DataFrame:
    """Forecast every eligible player's win shares from last season's statistics; save the equation."""
    config.shared_dir(spark)
    shares = _season_ws(spark, data_dir).checkpoint(eager=True)
    candidates = players.regression_inputs(eligible_players(spark, data_dir), shares).checkpoint(eager=True)
    forecasts, fitted = players.forecast_win_shares(candidates, shares, season)
    if fitted is not None:
        fitted.write().overwrite().save(out_dir or config.table_dir(spark, "win_shares_forecast", data_dir, season))
    return forecasts


# ---------------------------------------------------------------- outcome model

DEFAULT_LEAGUE = "00"
DEFAULT_SEASON = 2024


def league_games(spark: SparkSession, data_dir: str, league_id: str, first_season=None, last_season=None):
    """Prepared games of one league. Games never cross leagues, so the league
    filter is applied to the log scan, where Parquet can skip row groups."""
    log = tables.read_game_log(spark, data_dir).where(F.col("league_id") == league_id)
    return games_ops.prepare_games(
        log, tables.read_aliases(spark, data_dir), first_season, last_season
    ).select(*schemas.GAMES_COLUMNS)


def league_standings(spark: SparkSession, data_dir: str, league_id: str) -> DataFrame:
    return standings_frame(spark, data_dir).where(F.col("league_id") == league_id)


def league_features(spark: SparkSession, data_dir: str, league_id: str) -> DataFrame:
    """One league's games with their features."""
    games = league_games_once(spark, data_dir, league_id)
    return stored_once(features.game_features(games, league_standings(spark, data_dir, league_id)), "league_features")


def league_games_once(spark: SparkSession, data_dir: str, league_id: str) -> DataFrame:
    """One league's prepared games, checkpointed for jobs that read them several times."""
    config.shared_dir(spark)
    return league_games(spark, data_dir, league_id).checkpoint(eager=True)


def _model_sets(spark, data_dir, league_id, season):
    """Training and scoring inputs, checkpointed so that the many passes of a
    forest fit read stored rows instead of recomputing the features."""
    config.shared_dir(spark)
    train, score = model.prepared_sets(league_features(spark, data_dir, league_id), league_id, season)
    return train.checkpoint(eager=True), score.checkpoint(eager=True)


_FEATURE_OUTPUT = schemas.GAMES_COLUMNS + schemas.FEATURE_COLUMNS


def encode_teams(
    spark: SparkSession, data_dir: str, league_id: str = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON
) -> DataFrame:
    train, score = model.split_seasons(league_games_once(spark, data_dir, league_id), league_id, season)
    return model.encode_teams(train, score)


def assign_folds(
    spark: SparkSession, data_dir: str, league_id: str = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON
) -> DataFrame:
    train, _ = model.split_seasons(league_games_once(spark, data_dir, league_id), league_id, season)
    return model.assign_folds(train).select("game_id", "league_id", "season", "home_win", "fold")


def train_forest(
    spark: SparkSession,
    data_dir: str,
    league_id: str = DEFAULT_LEAGUE,
    season: int = DEFAULT_SEASON,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit the outcome forest on the training seasons, save it and report its fit."""
    train, _ = _model_sets(spark, data_dir, league_id, season)
    fitted = model.fit_forest(train)
    out = out_dir or config.table_dir(spark, "forest_model", data_dir)
    fitted.write().overwrite().save(os.path.join(out, f"{league_id}_{season}"))
    return model.training_summary(fitted, train, league_id, season)


def _predict(spark, train, score, out_dir):
    fitted = model.fit_forest(train)
    predicted = model.predicted_games(fitted, score, _FEATURE_OUTPUT)
    train.select(*_FEATURE_OUTPUT).write.mode("overwrite").parquet(os.path.join(out_dir, "training"))
    score.select(*_FEATURE_OUTPUT).write.mode("overwrite").parquet(os.path.join(out_dir, "actual"))
    predicted.write.mode("overwrite").parquet(os.path.join(out_dir, "predicted"))
    fitted.write().overwrite().save(os.path.join(out_dir, "model"))
    return _read_back(spark, os.path.join(out_dir, "predicted"), schemas.FEATURES, _FEATURE_OUTPUT)


def predict_season(
    spark: SparkSession,
    data_dir: str,
    league_id: str = DEFAULT_LEAGUE,
    season: int = DEFAULT_SEASON,
    out_dir: str | None = None,
) -> DataFrame:
    """Train on the five earlier seasons, predict season S; write training, actual and predicted tables."""
    train, score = _model_sets(spark, data_dir, league_id, season)
    out = out_dir or config.table_dir(spark, "predict_season", data_dir, league_id, season)
    return _predict(spark, train, score, out)


def forecast_timeline(
    spark: SparkSession,
    data_dir: str,
    league_id: str = DEFAULT_LEAGUE,
    season: int = DEFAULT_SEASON,
    out_dir: str | None = None,
) -> DataFrame:
    """The daily win percentages of a season as the forest predicts it, next to the real ones.

    The predicted series is also written as JSON arrays, one per game day, for a chart.
    """
    out = out_dir or config.table_dir(spark, "forecast_timeline", data_dir, league_id, season)
    predicted = predict_season(spark, data_dir, league_id, season, out_dir=out)
    series = timeline_ops.forecast_timeline(predicted, tables.read_team_list(spark, data_dir))
    timeline_ops.timeline_json(series).select("json").orderBy("json").write.mode("overwrite").text(os.path.join(out, "json"))
    return series


def feature_importance(
    spark: SparkSession, data_dir: str, league_id: str = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON
) -> DataFrame:
    """How much accuracy the season forecast loses when one of its inputs is shuffled among the games."""
    train, score = _model_sets(spark, data_dir, league_id, season)
    return model.feature_importance(model.fit_forest(train), score, league_id, season)


def forecast_fixtures(spark: SparkSession, data_dir: str, league_id: str = DEFAULT_LEAGUE) -> DataFrame:
    """Chances of next season's fixtures, from each team's state after its latest game."""
    games, standings = league_games_once(spark, data_dir, league_id), league_standings(spark, data_dir, league_id)
    fixtures = features.fixture_features(games, standings)
    last = games.agg(F.max("season")).first()[0]
    if last is None:
        raise ValueError(f"league {league_id} has no games")
    train, _ = model.prepared_sets(features.game_features(games, standings), league_id, last + 1)
    train = train.checkpoint(eager=True)
    known = model.with_team_index(fixtures.withColumn("home_win", F.lit(None).cast("int")), model.team_index(train))
    scored = model.fit_forest(train).transform(model.model_inputs(known))
    chance = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select(
        *fixtures.columns, chance.alias("home_win_chance"), (chance > 0.5).cast("int").alias("home_win")
    )


def play_out_season(
    spark: SparkSession,
    data_dir: str,
    league_id: str = DEFAULT_LEAGUE,
    season: int = DEFAULT_SEASON,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast a whole season before its first game, each prediction feeding the features of later games.

    The forest and the games are those of :func:`predict_season`.
    """
    train, score = _model_sets(spark, data_dir, league_id, season)
    path = os.path.join(out_dir or config.table_dir(spark, "play_out_season", data_dir, league_id, season), "model")
    model.fit_forest(train).write().overwrite().save(path)
    forest = season_play.saved_forest(spark.read.parquet(os.path.join(path, "data")))
    earlier = league_games_once(spark, data_dir, league_id).where(F.col("season") < season)
    return season_play.play_out(score, earlier, forest)


def predict_playoffs(
    spark: SparkSession,
    data_dir: str,
    first_season: int = 2008,
    last_season: int = 2017,
    out_dir: str | None = None,
) -> DataFrame:
    """Chances of all later playoff games, from one forest trained on every league's regular seasons in the range."""
    games, standings = games_once(spark, data_dir), standings_frame(spark, data_dir)
    playoffs = games_ops.prepare_games(
        tables.read_game_log(spark, data_dir),
        tables.read_aliases(spark, data_dir),
        first_season=last_season + 1,
        season_type=PLAYOFFS,
    ).select(*schemas.GAMES_COLUMNS).checkpoint(eager=True)
    learned = features.game_features(games, standings).where(F.col("season").between(first_season, last_season))
    with joins_in_place(spark):
        inputs = model.state_inputs(learned).select("features", "label").checkpoint(eager=True)
    fitted = model.fit_forest(inputs)
    fitted.write().overwrite().save(out_dir or config.table_dir(spark, "playoff_forest", data_dir, first_season, last_season))
    inputs = model.state_inputs(features.playoff_features(playoffs, games, standings))
    return model.with_home_win_chance(fitted, inputs).select(
        *_FEATURE_OUTPUT, "home_win_chance", (F.col("home_win_chance") > 0.5).cast("int").alias("predicted_home_win")
    )


def backtest_forecast(spark: SparkSession, data_dir: str, league_id: str = DEFAULT_LEAGUE) -> DataFrame:
    """Accuracy of the season forecast on every season with five before it, with and without rolling form."""
    f = features.with_rolling_form(league_features(spark, data_dir, league_id))
    return model.backtest(spark, f.checkpoint(eager=True), league_id)


def prediction_accuracy(
    spark: SparkSession, data_dir: str, league_id: str = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Accuracy of the season forecast next to the always-pick-home baseline."""
    out = config.table_dir(spark, "prediction_accuracy", data_dir, league_id, season)
    predicted = predict_season(spark, data_dir, league_id, season, out_dir=out)
    actual = _read_back(spark, os.path.join(out, "actual"), schemas.FEATURES, _FEATURE_OUTPUT)
    scored = predicted.select("game_id", F.col("home_win").alias("prediction")).join(
        actual.select("game_id", "league_id", "season", "home_win"), "game_id"
    )
    return evaluation.prediction_accuracy(scored)


def predict_season_compat(
    spark: SparkSession,
    data_dir: str,
    league_id: str = DEFAULT_LEAGUE,
    season: int = DEFAULT_SEASON,
    out_dir: str | None = None,
) -> DataFrame:
    """Season prediction set up as the original script did.

    Training takes seasons S-5 onward with no upper bound (so it includes
    season S), and features are computed from empty state separately for the
    training set and for season S alone. Seasons with a missing prior-season rank
    are left out of training and written to ``failed_seasons``; if season S is one
    of them, the job fails.
    """
    out = out_dir or config.table_dir(spark, "predict_season_compat", data_dir, league_id, season)
    games = league_games_once(spark, data_dir, league_id)
    st = league_standings(spark, data_dir, league_id)
    train_f, failed = features.game_features_compat(games, st, first_season=season - model.TRAINING_SEASONS)
    score_f, _ = features.game_features_compat(games, st, first_season=season, last_season=season)
    _report_failed(failed, out)
    if not failed.where(F.col("season") == season).isEmpty():
        raise ValueError(f"a game of season {season} has no prior-season rank for one of its teams")
    index = model.team_index(train_f)
    train = model.model_inputs(model.with_team_index(train_f, index), training=True).checkpoint(eager=True)
    score = model.model_inputs(model.with_team_index(score_f, index)).checkpoint(eager=True)
    return _predict(spark, train, score, out)


def _content_key(spark: SparkSession, data_dir: str) -> str:
    """Changes with any row of the tables that the outcome model learns from."""
    parts = []
    for name in ("game_log", "standings_files", "team_aliases"):
        rows = tables.read_table(spark, data_dir, name)
        mark = F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_000_007))
        parts.append(tuple(rows.agg(F.count(F.lit(1)), F.sum(mark)).first()))
    return repr(parts)


def _tuned_dir(spark: SparkSession, data_dir: str, league_id: str, season: int) -> str:
    """Where the search over exactly these data is kept."""
    return config.table_dir(spark, "tuned_forest", data_dir, _content_key(spark, data_dir), league_id, season)


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    league_id: str = DEFAULT_LEAGUE,
    season: int = DEFAULT_SEASON,
    out_dir: str | None = None,
) -> DataFrame:
    """Cross-validate the full grid and keep the refitted best forest."""
    train, _ = _model_sets(spark, data_dir, league_id, season)
    table, best = model.tune_forest(spark, train, league_id, season)
    out = out_dir or _tuned_dir(spark, data_dir, league_id, season)
    best.write().overwrite().save(os.path.join(out, "best_model"))
    table.write.mode("overwrite").parquet(os.path.join(out, "grid"))
    return spark.read.parquet(os.path.join(out, "grid")).orderBy("grid_order").drop("grid_order")


def best_params(
    spark: SparkSession, data_dir: str, league_id: str = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON
) -> DataFrame:
    """The best grid point of the stored search, running the search first if there is none."""
    out = _tuned_dir(spark, data_dir, league_id, season)
    grid = os.path.join(out, "grid")
    if not landing.path_exists(spark, os.path.join(grid, "_SUCCESS")):
        tune_forest(spark, data_dir, league_id, season, out_dir=out)
    return model.best_params(spark.read.parquet(grid))


# ---------------------------------------------------------------- landing and export


def ingest_game_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the log files into the clean log table, quarantining invalid rows."""
    out = out_dir or config.table_dir(spark, "game_log", data_dir)
    return landing.ingest_game_log(
        spark,
        tables.table_path(data_dir, "game_log"),
        os.path.join(out, "clean"),
        os.path.join(out, "quarantine"),
    )


def upsert_game_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the fetched log into a current-state table of the latest row per game and team.

    Every run merges into the same stored table of this data folder.
    """
    root = out_dir or config.table_dir(spark, "latest_game_log", data_dir)
    return landing.upsert_game_log(spark, [tables.read_game_log(spark, data_dir)], root)


def export_games_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_season: int | None = None,
    last_season: int | None = None,
) -> DataFrame:
    """Write the prepared games as CSV, one folder per league and season, and read them back.

    A season range exports training and outcome seasons separately.
    """
    out = out_dir or config.table_dir(spark, "games_csv", data_dir, first_season, last_season)
    csv_io.write_games_csv(games_frame(spark, data_dir, first_season, last_season), out, ["league_id", "season"])
    return csv_io.read_games_csv(spark, out, schemas.GAMES, schemas.GAMES_COLUMNS)


def export_training_outcome(
    spark: SparkSession,
    data_dir: str,
    first_season: int = 2008,
    last_season: int = 2017,
    outcome_season: int = 2018,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the games to learn from and the games to predict as two CSV data sets, and read both back."""
    out = out_dir or config.table_dir(spark, "training_outcome", data_dir)
    games = games_once(spark, data_dir)
    ranges = {"training": (first_season, last_season), "outcome": (outcome_season, outcome_season)}
    read = []
    for name, (first, last) in ranges.items():
        path = os.path.join(out, name)
        csv_io.write_whole_csv(games.where(F.col("season").between(first, last)), path)
        read.append(csv_io.read_whole_csv(spark, path, games.schema).select(F.lit(name).alias("dataset"), "*"))
    return read[0].unionByName(read[1])
