"""Each query against SQL that states the same result, run by DuckDB on the same tables."""

import pytest

from courtline.operators import log
from courtline.plans import jobs
from courtline.sources import standings as standings_src
from tests.helpers import assert_same_rows, duck


def test_load_standings_job_matches_sql(spark, odd_dir, scratch_dir):
    df = jobs.load_standings(spark, odd_dir, out_dir=scratch_dir)
    assert_same_rows(df, duck(odd_dir), standings_src.LOADED_STANDINGS_SQL)
