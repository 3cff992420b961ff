import os

import pytest
from pyspark.sql import functions as F

from courtline import schemas
from courtline.operators import log
from courtline.operators.games import PREPARED_GAMES_SQL
from courtline.plans import jobs
from courtline.sources import tables
from courtline.sources.writing import write_partitioned
from tests.helpers import assert_same_rows, duck, rows_of_spark


def test_ingest_matches_sql_and_reruns(spark, odd_dir, scratch_dir):
    first = jobs.ingest_game_log(spark, odd_dir, out_dir=scratch_dir)
    assert_same_rows(first, duck(odd_dir), log.CLEAN_LOG_SQL)
    n_first = first.count()
    again = jobs.ingest_game_log(spark, odd_dir, out_dir=scratch_dir)
    assert again.count() == n_first
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    raw = tables.read_game_log(spark, odd_dir)
    bad = raw.where(F.col("pts").isNull() | F.col("game_date").isNull()).count()
    assert bad > 0
    assert quarantined.count() >= bad


def test_export_csv_round_trip(spark, odd_dir, scratch_dir):
    back = jobs.export_games_csv(spark, odd_dir, out_dir=scratch_dir)
    assert_same_rows(back, duck(odd_dir), PREPARED_GAMES_SQL, schemas.GAMES_COLUMNS)
    names = {r[0] for r in back.select("home_team").collect()}
    assert any("," in n for n in names)
    assert any(not n.isascii() for n in names)
    folders = [d for d in os.listdir(scratch_dir) if d.startswith("league_id=")]
    assert folders and all(
        os.listdir(os.path.join(scratch_dir, f)) for f in folders
    )


def test_margin_quantiles_within_tolerance(spark, mid_dir):
    import math

    games = jobs.games_frame(spark, mid_dir).where("home_points IS NOT NULL AND away_points IS NOT NULL")
    margins = {}
    for r in games.select("league_id", "season", F.abs(F.col("home_points") - F.col("away_points")).alias("m")).collect():
        margins.setdefault((r["league_id"], r["season"]), []).append(r["m"])
    got = {(r["league_id"], r["season"]): r for r in jobs.margin_quantiles(spark, mid_dir).collect()}
    assert set(got) == set(margins)
    for key, values in margins.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row["n"] == n
        tol = max(1, int(0.01 * n))
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            exact = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert positions, (key, name)
            assert min(abs(pos - exact) for pos in positions) <= tol, (key, name)


@pytest.mark.parametrize("name", ["rejected_games"])
def test_rejected_games_cover_every_reason(spark, odd_dir, name):
    reasons = {r[0] for r in jobs.rejected_games(spark, odd_dir).select("reason").distinct().collect()}
    assert {"single_row", "extra_rows"} <= reasons


def test_a_copy_of_a_partitioned_table_is_not_shuffled(spark, tmp_path):
    rows = spark.range(0, 40, 1, 4).withColumn("part", F.col("id") % 2)
    paths = [str(tmp_path / name) for name in ("table", "copy")]
    write_partitioned(rows, paths[0], ["part"])
    stored = spark.read.parquet(paths[0])
    write_partitioned(stored, paths[1], ["part"], replace="touched", in_place=True)
    assert rows_of_spark(spark.read.parquet(paths[1])) == rows_of_spark(stored)
    assert all(len(list((tmp_path / "copy" / f"part={i}").glob("*.parquet"))) == 1 for i in range(2))
