"""courtline: match analytics on Spark.

Turns landed team-game logs into clean home/away game tables, pre-game
features, standings, season records, day-by-day win-percentage timelines,
outcome models and player win shares. Every operator is a lazy DataFrame
transformation; the jobs in :mod:`courtline.plans.jobs` wire them to tables.
"""

__version__ = "0.1.0"
