"""Fixed schemas of the input tables and of the main outputs.

Inputs are always read with these schemas, never inferred, so a malformed
file fails the read instead of silently changing column types.
"""

from pyspark.sql import types as T

GAME_LOG = T.StructType(
    [
        T.StructField("league_id", T.StringType()),
        T.StructField("season_id", T.StringType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("team_abbreviation", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("game_date", T.StringType()),
        T.StructField("matchup", T.StringType()),
        T.StructField("wl", T.StringType()),
        T.StructField("minutes", T.IntegerType()),
        T.StructField("pts", T.IntegerType()),
        T.StructField("fgm", T.IntegerType()),
        T.StructField("fga", T.IntegerType()),
        T.StructField("fg_pct", T.DoubleType()),
        T.StructField("fg3m", T.IntegerType()),
        T.StructField("fg3a", T.IntegerType()),
        T.StructField("ftm", T.IntegerType()),
        T.StructField("fta", T.IntegerType()),
        T.StructField("reb", T.IntegerType()),
        T.StructField("ast", T.IntegerType()),
        T.StructField("tov", T.IntegerType()),
        T.StructField("plus_minus", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# The log after validation: the same columns with game_date typed as a date.
CLEAN_GAME_LOG = T.StructType(
    [T.StructField(f.name, T.DateType() if f.name == "game_date" else f.dataType) for f in GAME_LOG.fields]
)

STANDINGS_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TEAM_ALIASES = T.StructType(
    [
        T.StructField("league_id", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("applies_to", T.StringType()),
    ]
)

TEAM_LIST = T.StructType(
    [
        T.StructField("league_id", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("conference", T.StringType()),
        T.StructField("division", T.StringType()),
    ]
)

PLAYER_SEASONS = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("league_id", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("team_abbreviation", T.StringType()),
        T.StructField("games", T.LongType()),
        T.StructField("minutes", T.LongType()),
    ]
    + [
        T.StructField(name, T.DoubleType())
        for name in (
            "mp",
            "pts_per_game",
            "trb",
            "ast",
            "fg_pct",
            "ft_pct",
            "fg3_pct",
            "efg_pct",
            "ts_pct",
            "per",
            "bpm",
            "vorp",
            "points_produced",
            "off_possessions",
            "def_rating",
        )
    ]
)

TEAM_SEASONS = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("league_id", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("games", T.LongType()),
        T.StructField("team_minutes", T.LongType()),
        T.StructField("team_off_possessions", T.DoubleType()),
        T.StructField("team_def_possessions", T.DoubleType()),
        T.StructField("team_pace", T.DoubleType()),
    ]
)

LEAGUE_SEASONS = T.StructType(
    [
        T.StructField("league_id", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("league_ppp", T.DoubleType()),
        T.StructField("league_ppg", T.DoubleType()),
        T.StructField("league_pace", T.DoubleType()),
    ]
)

INPUTS = {
    "game_log": GAME_LOG,
    "standings_files": STANDINGS_FILES,
    "team_aliases": TEAM_ALIASES,
    "team_list": TEAM_LIST,
    "player_seasons": PLAYER_SEASONS,
    "team_seasons": TEAM_SEASONS,
    "league_seasons": LEAGUE_SEASONS,
}

# Columns of the prepared games table, in output order.
GAMES_COLUMNS = [
    "game_id",
    "league_id",
    "season_id",
    "season",
    "game_date",
    "home_team",
    "away_team",
    "home_team_id",
    "away_team_id",
    "home_points",
    "away_points",
    "home_win",
]

FEATURE_COLUMNS = [
    "home_won_previous",
    "away_won_previous",
    "home_streak",
    "away_streak",
    "home_higher_rank",
    "home_won_last",
]

GAMES = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("league_id", T.StringType()),
        T.StructField("season_id", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_team_id", T.LongType()),
        T.StructField("away_team_id", T.LongType()),
        T.StructField("home_points", T.IntegerType()),
        T.StructField("away_points", T.IntegerType()),
        T.StructField("home_win", T.IntegerType()),
    ]
)

FEATURES = T.StructType(GAMES.fields + [T.StructField(c, T.IntegerType()) for c in FEATURE_COLUMNS])
