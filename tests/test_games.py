import datetime
import os

import pytest

from courtline import schemas
from courtline.operators.games import PREPARED_GAMES_SQL, TEAM_GAMES_SQL, prepare_games
from courtline.operators.log import REJECTED_GAMES_SQL
from courtline.plans import jobs
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_prepare_games_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    df = jobs.games_frame(spark, d)
    assert_same_rows(df, duck(d), PREPARED_GAMES_SQL, schemas.GAMES_COLUMNS)


def test_prepare_games_job_writes_and_reruns(spark, small_dir, scratch_dir):
    first = jobs.prepare_games(spark, small_dir, out_dir=scratch_dir)
    n1 = first.count()
    again = jobs.prepare_games(spark, small_dir, out_dir=scratch_dir)
    assert again.count() == n1
    assert_same_rows(again, duck(small_dir), PREPARED_GAMES_SQL, schemas.GAMES_COLUMNS)


def test_quarantine_has_no_folder_per_league(spark, odd_dir, scratch_dir):
    jobs.prepare_games(spark, odd_dir, out_dir=scratch_dir)
    rejected = os.path.join(scratch_dir, "rejected_rows")
    assert not [f for f in os.listdir(rejected) if os.path.isdir(os.path.join(rejected, f))]
    rows = spark.read.parquet(rejected)
    assert set(rows.columns) == {f.name for f in schemas.GAME_LOG.fields} and rows.count() > 0


def test_team_games_matches_sql(spark, odd_dir):
    assert_same_rows(jobs.team_games(spark, odd_dir), duck(odd_dir), TEAM_GAMES_SQL)


def test_rejected_games_matches_sql(spark, odd_dir):
    df = jobs.rejected_games(spark, odd_dir)
    assert df.count() > 0
    assert_same_rows(df, duck(odd_dir), REJECTED_GAMES_SQL)


def test_games_are_prepared_in_one_shuffle_of_the_log(spark):
    """Two versions of a home row, made up for the test; the later one counts."""
    cols = "game_id string, team_id bigint, league_id string, season_id string, team_name string, pts int, "
    cols += "game_date string, matchup string, fetched_at timestamp"
    day = datetime.datetime(2018, 1, 2)
    rows = [
        ("1", 1, "L", "22017", "A", 90, "2018-01-01", "A vs. B", day),
        ("1", 1, "L", "22017", "A", 99, "2018-01-01", "A vs. B", day + datetime.timedelta(days=1)),
        ("1", 2, "L", "22017", "B", 95, "2018-01-01", "B @ A", day),
    ]
    aliases = spark.range(1).selectExpr("'L' AS league_id", "'C' AS alias", "'D' AS team", "'log' AS applies_to")
    log = spark.createDataFrame(rows, cols)
    games = prepare_games(log, aliases)
    assert [(g.home_points, g.home_win) for g in games.collect()] == [(99, 1)]
    plan = games._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("hashpartitioning(game_id") == 1
    # A current-state table has no older versions to look for.
    latest = prepare_games(log.where("pts <> 90"), aliases, is_latest=True)
    assert latest.collect() == games.collect()
    assert "max_by" not in latest._jdf.queryExecution().executedPlan().toString()
