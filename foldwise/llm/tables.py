"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from foldwise.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder and read back: its lineage ends there, every executor
    can read it, and no later step computes it again."""
    path = work_path(df.sparkSession, name, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
