"""Reading the landed input tables.

A data folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``.
Every read uses the fixed schema from :mod:`courtline.schemas`, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtline import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(data_dir, name))


def read_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_log")


def read_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_aliases")


def read_team_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_list")


def read_standings_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "standings_files")
