"""Which team an unfamiliar name in the standings files stands for, judged by its season record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.games import TEAM_GAMES_SQL, team_games
from courtline.operators.log import log_aliases
from courtline.sources.standings import CELLS_SQL, csv_cells, record_part, standings_lines, team_lines

VENUES = ["Home", "Road"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def written_records(files: DataFrame) -> DataFrame:
    """Team lines with names as written and ``records``: the venue and month cells by column name.

    Empty and missing cells count as no games.
    """
    header = standings_lines(files).where(F.col("line_no") == 2).select("path", csv_cells(F.col("line")).alias("header"))
    columns = F.array_union(F.array(*map(F.lit, VENUES)), F.array_intersect("header", F.array(*map(F.lit, MONTHS))))
    lines = team_lines(files).join(header, "path", "left")

    def record(split):
        cell = F.get(F.col("cells"), (F.array_position("header", split) - 1).cast("int"))
        return F.struct(
            split.alias("split"),
            F.coalesce(record_part(cell, 1), F.lit(0)).alias("wins"),
            F.coalesce(record_part(cell, 2), F.lit(0)).alias("losses"),
        )

    return lines.select(
        "path", "line_no", "league_id", "region", "season",
        F.get(F.col("cells"), 0).try_cast("int").alias("rank"),
        F.get(F.col("cells"), 1).alias("standings_name"),
        F.transform(columns, record).alias("records"),
    )


def match_standings_names(games: DataFrame, files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every standings line whose name no team of that league and season has, with the team closest to its record.

    Candidates are teams that no line names and that played a team named in the
    same file. Their ``distance`` is the summed difference in wins and losses at
    home, on the road and by month; ties go to the first name. ``known_team`` is
    what the alias table says, for comparison; it never influences the match.
    """
    season = ["league_id", "season"]
    lines = written_records(files)
    named = lines.select("path", *season, F.col("standings_name").alias("name"))
    played = team_games(games).select(*season, "team", "opponent", "is_home", "game_date", "won")
    teams = played.select(*season, F.col("team").alias("name")).distinct()
    unfamiliar = lines.join(teams.withColumnRenamed("name", "standings_name"), [*season, "standings_name"], "left_anti")
    free = played.join(named.select(*season, F.col("name").alias("team")), [*season, "team"], "left_anti")

    splits = F.array(F.when(F.col("is_home"), "Home").otherwise("Road"), F.date_format("game_date", "MMM"))
    own = (
        free.select(*season, "team", "won", F.explode(splits).alias("split"))
        .where("split IS NOT NULL")
        .groupBy(*season, "team", "split")
        .agg(F.sum("won").alias("wins"), F.sum(1 - F.col("won")).alias("losses"))
        # At most two venues and twelve months per team.
        .groupBy(*season, "team")
        .agg(F.map_from_entries(F.collect_list(F.struct("split", F.struct("wins", "losses")))).alias("own"))
    )
    met = free.select(*season, "team", F.col("opponent").alias("name")).distinct()
    candidates = met.join(named, [*season, "name"]).select("path", *season, "team").distinct().join(own, [*season, "team"])

    def apart(r):
        mine = F.try_element_at("own", r["split"])
        return sum(F.abs(r[c] - F.coalesce(mine[c], F.lit(0))) for c in ("wins", "losses"))

    distance = F.aggregate(F.transform("records", apart), F.lit(0).cast("long"), lambda a, b: a + b)
    matched = (
        unfamiliar.join(candidates.select("path", "team", "own"), "path")
        .groupBy("path", "line_no")
        .agg(F.min(F.struct(distance.alias("distance"), F.col("team"))).alias("best"))
    )
    known = log_aliases(aliases, ("standings", "both")).select(
        "league_id", F.col("alias").alias("standings_name"), F.col("alias_team").alias("known_team")
    )
    return (
        unfamiliar.join(matched, ["path", "line_no"], "left")
        .join(known, ["league_id", "standings_name"], "left")
        .select("league_id", "region", "season", "rank", "standings_name", "best.team", "best.distance", "known_team")
    )


_MONTH_LIST = ", ".join(f"'{m}'" for m in MONTHS)

MATCHED_STANDINGS_NAMES_SQL = f"""
WITH {CELLS_SQL},
tg AS ({TEAM_GAMES_SQL}),
named AS (SELECT *, cells[2] AS name, TRY_CAST(cells[1] AS INTEGER) AS rank FROM x WHERE line_no > 2),
col AS (
  SELECT path, split, pos FROM (SELECT path, unnest(cells) AS split, generate_subscripts(cells, 1) AS pos FROM x WHERE line_no = 2)
  WHERE split IN ('Home', 'Road', {_MONTH_LIST})
),
u AS (
  SELECT * FROM named WHERE NOT EXISTS (
    SELECT 1 FROM tg WHERE tg.league_id = named.league_id AND tg.season = named.season AND tg.team = named.name)
),
free AS (
  SELECT * FROM tg WHERE NOT EXISTS (
    SELECT 1 FROM named WHERE tg.league_id = named.league_id AND tg.season = named.season AND tg.team = named.name)
),
cand AS (
  SELECT DISTINCT named.path, free.league_id, free.season, free.team FROM free
  JOIN named ON named.league_id = free.league_id AND named.season = free.season AND named.name = free.opponent
),
own AS (
  SELECT league_id, season, team, split, sum(won) AS w, sum(1 - won) AS d FROM (
    SELECT *, CASE WHEN is_home THEN 'Home' ELSE 'Road' END AS split FROM free
    UNION ALL SELECT *, strftime(game_date, '%b') FROM free WHERE game_date IS NOT NULL
  ) GROUP BY league_id, season, team, split
),
dist AS (
  SELECT u.path, u.line_no, c.team,
         sum(abs(coalesce(TRY_CAST(split_part(u.cells[col.pos], '-', 1) AS INTEGER), 0) - coalesce(own.w, 0))
             + abs(coalesce(TRY_CAST(split_part(u.cells[col.pos], '-', 2) AS INTEGER), 0) - coalesce(own.d, 0))) AS distance
  FROM u JOIN cand c ON c.path = u.path JOIN col ON col.path = u.path
  LEFT JOIN own ON own.league_id = c.league_id AND own.season = c.season AND own.team = c.team AND own.split = col.split
  GROUP BY u.path, u.line_no, c.team
),
best AS (
  SELECT * FROM dist QUALIFY row_number() OVER (PARTITION BY path, line_no ORDER BY distance, team) = 1
)
SELECT u.league_id, u.region, u.season, u.rank, u.name AS standings_name, best.team,
       CAST(best.distance AS BIGINT) AS distance, a.team AS known_team
FROM u LEFT JOIN best ON best.path = u.path AND best.line_no = u.line_no
LEFT JOIN a ON a.league_id = u.league_id AND a.alias = u.name
"""
