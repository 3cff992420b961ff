import pytest

from courtline.operators import records as R
from courtline.plans import jobs
from tests.helpers import assert_same_rows, duck

CASES = [
    ("current_streaks", R.CURRENT_STREAKS_SQL),
    ("longest_win_streaks", R.LONGEST_WIN_STREAKS_SQL),
    ("head_to_head_records", R.HEAD_TO_HEAD_RECORDS_SQL),
    ("team_season_summary", R.TEAM_SEASON_SUMMARY_SQL),
    ("home_win_rate", R.HOME_WIN_RATE_SQL),
    ("derive_standings", R.DERIVED_STANDINGS_SQL),
    ("daily_standings", R.DAILY_STANDINGS_SQL),
    ("derive_splits", R.DERIVED_SPLITS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_records_match_sql(spark, odd_dir, name, sql):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, duck(odd_dir), sql)
