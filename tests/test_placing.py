"""Whole game rows are shuffled once on the way to their features."""

from __future__ import annotations

from courtline import schemas
from courtline.functions.placing import joins_in_place
from courtline.operators import features


def test_whole_games_are_shuffled_once(spark):
    games = spark.createDataFrame([], schemas.GAMES).select(*schemas.GAMES_COLUMNS)
    standings = spark.createDataFrame([], "league_id string, season int, team string, rank int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with joins_in_place(spark):
            plan = features.game_features(games, standings)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Only whole games carry the points; the narrow rows behind the carried state don't.
    depth = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.split("\n")]
    scans = [i for i, (_, line) in enumerate(depth) if "home_points" in line and "Generate" in line]
    above = depth[: scans[0]]
    level, exchanges = depth[scans[0]][0], 0
    for indent, line in reversed(above):
        if indent < level:
            level = indent
            exchanges += "Exchange" in line
    assert exchanges == 0


def test_the_setting_is_put_back(spark):
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(key, "true")
    with joins_in_place(spark):
        assert spark.conf.get(key) == "false"
    assert spark.conf.get(key) == before
