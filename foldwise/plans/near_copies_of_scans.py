"""Jobs on digit scans that lie close together: neighbours within a scanning batch, and folds that do
not part copies."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.folds import kfold_assign
from foldwise.operators.near_pairs import connected_groups, linked_within, nearest_in_context
from foldwise.session import checkpoint_root, data_tag, work_path
from foldwise.sources import datasets as D
from foldwise.sources.tables import DIGITS, read_table

NEIGHBOURS = 5
# Scans at most this far apart count as copies.
COPY_DISTANCE = 1.0


def knn_join_skewed_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other scans of each scan's own batch, however many scans one batch holds."""
    scans = D.valid_digits(spark, data_dir)
    batch = read_table(spark, data_dir, DIGITS).select(F.col("scan_id").alias("row_id"), "batch_code")
    rows = scans.join(batch, "row_id").select(F.col("batch_code").alias("ctx"), F.col("row_id").alias("id"), "features")
    path = work_path(spark, "batch_neighbours", data_tag(data_dir), uuid.uuid4().hex)
    near = nearest_in_context(rows, NEIGHBOURS, path)
    labels = scans.select(F.col("row_id").cast("long").alias("neighbour_id"), F.col("label").alias("neighbour_label"))
    return near.join(labels, "neighbour_id").select(
        F.col("ctx").alias("batch_code"), F.col("id").alias("scan_id"), "rank", "neighbour_id", "neighbour_label", "distance"
    )


def leak_free_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three folds of whole groups of near copies, so that no test scan has a copy in training."""
    checkpoint_root(spark)
    rows = D.valid_digits(spark, data_dir).select(F.col("row_id").cast("long").alias("id"), "features")
    path = work_path(spark, "scan_copies", data_tag(data_dir), uuid.uuid4().hex)
    groups = connected_groups(linked_within(rows, COPY_DISTANCE, path))
    scans = rows.select("id").join(groups, "id", "left").select("id", F.coalesce("group", "id").alias("group_id"))
    sizes = scans.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return scans.join(kfold_assign(sizes, "group_id", 3), "group_id").select(
        F.col("id").alias("scan_id"), "group_id", "group_size", "fold_id"
    )
