"""Parsing standings CSV files held as lines.

Each standings file is stored as ``(path, line_no, line)`` rows, with paths
``rankings/<league_id>/<region>/<starting year>.csv``. Line 1 is a banner of
split groups, line 2 the header, then one line per team, best first. Files
differ in their month columns, so cells are always bound by each file's own
header, never by position across files.

The CSV fields are split on commas outside double quotes with one built-in
regular-expression split, which keeps the parse on the JVM and works for any
number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.log import canonical_names

# A comma followed by an even number of double quotes up to the end of the line
# lies outside any quoted field.
CSV_FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
BYTE_ORDER_MARK = "\ufeff"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    no_bom = F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")
    return F.regexp_replace(no_bom, "\r$", "")


def csv_cells(line: Column) -> Column:
    """Split one CSV line into its unquoted fields; an empty field stays ``""``."""
    raw = F.split(line, CSV_FIELD_SEPARATOR, -1)
    return F.transform(
        raw,
        lambda c: F.when(
            c.rlike('^".*"$'), F.regexp_replace(F.regexp_extract(c, '^"(.*)"$', 1), '""', '"')
        ).otherwise(c),
    )


def record_part(cell: Column, part: int) -> Column:
    """Wins (part 1) or losses (part 2) of a ``W-L`` cell; null when empty or malformed."""
    return F.when(
        cell.rlike(r"^[0-9]+-[0-9]+$"), F.regexp_extract(cell, r"^([0-9]+)-([0-9]+)$", part).try_cast("int")
    )


def standings_lines(files: DataFrame) -> DataFrame:
    """Cleaned lines with league, region and season taken from the path."""
    parts = F.split(F.col("path"), "/")
    file_name = F.element_at(parts, -1)
    return files.select(
        "path",
        "line_no",
        F.element_at(parts, -3).alias("league_id"),
        F.element_at(parts, -2).alias("region"),
        F.substring(file_name, 1, 4).try_cast("int").alias("season"),
        clean_line(F.col("line")).alias("line"),
    )


def team_lines(files: DataFrame) -> DataFrame:
    """Team lines (from line 3, empty lines skipped) split into cells."""
    return (
        standings_lines(files)
        .where((F.col("line_no") > 2) & (F.col("line") != ""))
        .withColumn("cells", csv_cells(F.col("line")))
    )


def load_standings(files: DataFrame, aliases: DataFrame) -> DataFrame:
    """One rank and overall record per team line, with canonical team names.

    Only the first three fields (rank, team, overall ``W-L``) are read here.
    Team names are mapped through the aliases that apply to standings.
    """
    lines = team_lines(files).select(
        "league_id",
        "region",
        "season",
        F.get(F.col("cells"), 0).try_cast("int").alias("rank"),
        F.get(F.col("cells"), 1).alias("team"),
        F.get(F.col("cells"), 2).alias("overall"),
    )
    named = canonical_names(lines, aliases, "team", ("standings", "both"))
    return named.select(
        "league_id",
        "region",
        "season",
        "rank",
        "team",
        record_part(F.col("overall"), 1).alias("wins"),
        record_part(F.col("overall"), 2).alias("losses"),
    )


def standings_splits(files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every ``W-L`` split of every team line, by the file's own column names.

    The header (line 2) and banner (line 1) of each file are joined to its team
    lines on the path, so a late-starting season without October keeps its
    December cells under ``Dec``.
    """
    lines = standings_lines(files)
    header = lines.where(F.col("line_no") == 2).select("path", csv_cells(F.col("line")).alias("header"))
    banner = lines.where(F.col("line_no") == 1).select("path", csv_cells(F.col("line")).alias("banner"))
    teams = team_lines(files).join(header, "path").join(banner, "path", "left")
    cells = teams.select(
        "league_id",
        "region",
        "season",
        F.get(F.col("cells"), 1).alias("team"),
        "header",
        "banner",
        F.posexplode("cells").alias("pos", "cell"),
    ).where(F.col("pos") >= 3)
    named = canonical_names(cells, aliases, "team", ("standings", "both"))
    return named.select(
        "league_id",
        "region",
        "season",
        "team",
        F.get(F.col("banner"), F.col("pos")).alias("group_name"),
        F.get(F.col("header"), F.col("pos")).alias("split"),
        record_part(F.col("cell"), 1).alias("wins"),
        record_part(F.col("cell"), 2).alias("losses"),
    )


# The same parse in SQL: strip the byte-order mark and carriage return, split
# on commas outside quotes and unquote each field.
CELLS_SQL = r"""
l AS (
  SELECT path, line_no,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS line,
         string_split(path, '/') AS parts
  FROM standings_files
), x AS (
  SELECT path, line_no, parts[-3] AS league_id, parts[-2] AS region,
         TRY_CAST(left(parts[-1], 4) AS INTEGER) AS season,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS cells
  FROM l WHERE line <> ''
), a AS (
  SELECT league_id, alias, max(team) AS team FROM team_aliases
  WHERE applies_to IN ('standings', 'both') GROUP BY league_id, alias
)"""

LOADED_STANDINGS_SQL = f"""
WITH {CELLS_SQL}
SELECT x.league_id, x.region, x.season, TRY_CAST(cells[1] AS INTEGER) AS rank,
       coalesce(a.team, cells[2]) AS team,
       TRY_CAST(regexp_extract(cells[3], '^([0-9]+)-([0-9]+)$', 1) AS INTEGER) AS wins,
       TRY_CAST(regexp_extract(cells[3], '^([0-9]+)-([0-9]+)$', 2) AS INTEGER) AS losses
FROM x LEFT JOIN a ON a.league_id = x.league_id AND a.alias = cells[2]
WHERE x.line_no > 2
"""

STANDINGS_SPLITS_SQL = f"""
WITH {CELLS_SQL},
h AS (SELECT path, cells AS header FROM x WHERE line_no = 2),
b AS (SELECT path, cells AS banner FROM x WHERE line_no = 1),
t AS (
  SELECT x.league_id, x.region, x.season, x.cells, h.header, b.banner
  FROM x JOIN h ON h.path = x.path LEFT JOIN b ON b.path = x.path
  WHERE x.line_no > 2
),
u AS (SELECT t.*, unnest(range(4, len(cells) + 1)) AS pos FROM t)
SELECT u.league_id, u.region, u.season, coalesce(a.team, cells[2]) AS team,
       banner[pos] AS group_name, header[pos] AS split,
       TRY_CAST(regexp_extract(cells[pos], '^([0-9]+)-([0-9]+)$', 1) AS INTEGER) AS wins,
       TRY_CAST(regexp_extract(cells[pos], '^([0-9]+)-([0-9]+)$', 2) AS INTEGER) AS losses
FROM u LEFT JOIN a ON a.league_id = u.league_id AND a.alias = cells[2]
"""
