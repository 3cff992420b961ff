"""Where rows lie on the cluster, so that steps on the same series need one shuffle together."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def by_series(df: DataFrame) -> DataFrame:
    """The rows placed by league and season.

    Windows and groups keyed by these two columns and more then find their rows
    in place, and so do joins inside :func:`joins_in_place` if both sides are
    placed so. A task holds at least one league's season.
    """
    return df.repartition("league_id", "season")


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """What runs inside joins rows where they lie, if both sides lie by the same part of the join's keys.

    Spark's default is to shuffle them anew by all keys, which spreads hot keys
    better, so the session's setting is put back afterwards.
    """
    before = spark.conf.get(_ALL_KEYS, "true")
    spark.conf.set(_ALL_KEYS, "false")
    try:
        yield
    finally:
        spark.conf.set(_ALL_KEYS, before)
