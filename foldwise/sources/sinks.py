"""Writing result tables so that re-runs and restarts are safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write Parquet partitioned by ``partition_cols``, replacing only the partitions present
    in ``df`` (dynamic overwrite). Spark's commit protocol publishes files at job commit, so a
    job stopped part-way leaves nothing half-counted and a re-run gives the same table."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Replace the whole table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(path)
