"""Writing partitioned tables.

Every partitioned write goes through a rebalance on the partition columns:
rows of one partition value meet in few tasks, so each partition folder gets
few files instead of one per upstream task, while adaptive execution still
splits a partition value that is much larger than the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtline.config import run_dir
from courtline.functions.placing import joins_in_place


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Like a checkpoint this cuts the lineage and survives the loss of executors, but
    rows are computed once, lie compressed, and each reader takes only its columns.
    """
    path = run_dir(df.sparkSession, name)
    with joins_in_place(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: list[str] | tuple[str, ...],
    replace: str = "all",
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    in_place: bool = False,
) -> None:
    """Write ``df`` to ``path`` partitioned by ``partition_cols``.

    ``replace="all"`` replaces the whole table; ``replace="touched"`` replaces
    only the partitions present in ``df`` and keeps the others. Rows read from a
    table with the same partitions lie together already: with ``in_place`` they are not shuffled.
    """
    cols = list(partition_cols)
    mode = "static" if replace == "all" else "dynamic"
    writer = (
        (df if in_place else df.hint("rebalance", *cols))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .options(**(options or {}))
        .partitionBy(*cols)
    )
    writer.format(fmt).save(path)
