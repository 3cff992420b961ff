"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date text is accepted only in this exact form and only if it names a real day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def season_year(season_id: Column | str = "season_id") -> Column:
    """Starting year of a season id: its last four characters as an int."""
    return F.substring(F.col(season_id) if isinstance(season_id, str) else season_id, -4, 4).try_cast(
        "int"
    )


# Season ids start with a digit for the type of season.
REGULAR_SEASON = "2"
PLAYOFFS = "4"


def is_regular_season(season_id: Column | str = "season_id") -> Column:
    """Season ids of the regular season start with the type digit 2."""
    c = F.col(season_id) if isinstance(season_id, str) else season_id
    return c.startswith(REGULAR_SEASON)


def parse_game_date(text: Column | str) -> Column:
    """``YYYY-MM-DD`` text to a date; null for any other form or an impossible day."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_away_row(matchup: Column | str = "matchup") -> Column:
    """A log row is the away side when its matchup text contains ``@``."""
    c = F.col(matchup) if isinstance(matchup, str) else matchup
    return c.contains("@")


def win_pct(wins: Column, games: Column) -> Column:
    """``100 * wins / games`` rounded to two decimals, ties to even (1 of 32 is 3.12).

    0.0 when there are no games.
    """
    return F.when(games > 0, F.bround(wins.cast("double") * 100.0 / games, 2)).otherwise(F.lit(0.0))


def home_side_won(home_win: Column | str = "home_win") -> Column:
    """1 when the home side won; ties and missing points are away wins."""
    c = F.col(home_win) if isinstance(home_win, str) else home_win
    return F.when(c == 1, 1).otherwise(0)


def pair_low(a: Column, b: Column) -> Column:
    """Smaller of two team names, so that a pair has one key whichever side hosts."""
    return F.least(a, b)


def pair_high(a: Column, b: Column) -> Column:
    return F.greatest(a, b)
