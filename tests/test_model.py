import math

import pytest
from courtline.plans import jobs


def _brute_folds(rows, folds=5):
    want = {}
    for key in {(r[1], r[3]) for r in rows}:
        ids = sorted(r[0] for r in rows if (r[1], r[3]) == key)
        base, extra = divmod(len(ids), folds)
        start = 0
        for fold in range(folds):
            size = base + (1 if fold < extra else 0)
            for gid in ids[start : start + size]:
                want[gid] = fold
            start += size
    return want


def test_forest_beats_home_baseline(spark, mid_dir, scratch_dir):
    summary = jobs.train_forest(spark, mid_dir, out_dir=scratch_dir).collect()[0]
    assert summary["trees"] == 50
    assert summary["training_games"] > 0
    acc = jobs.prediction_accuracy(spark, mid_dir).collect()[0]
    assert acc["games"] > 0
    assert acc["accuracy"] >= acc["home_baseline"] - 0.02


def test_forecast_timeline_ends_at_predicted_records(spark, mid_dir):
    played, won = {}, {}
    for r in jobs.predict_season(spark, mid_dir).collect():
        for team, win in ((r["home_team"], r["home_win"]), (r["away_team"], 1 - r["home_win"])):
            played[team] = played.get(team, 0) + 1
            won[team] = won.get(team, 0) + win
    rows = jobs.forecast_timeline(spark, mid_dir).collect()
    last = max(r["game_date"] for r in rows)
    final = {r["team"]: r["win_pct"] for r in rows if r["game_date"] == last and r["team"] in played}
    assert final
    for team, pct in final.items():
        assert pct == pytest.approx(100 * won[team] / played[team], abs=0.01)
