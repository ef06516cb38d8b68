"""Reproducible fold assignment.

Every fold rule needs a rank of rows in some order (a seeded hash, or the id). A plain
``row_number()`` over an unpartitioned window would move the whole table into one task, so
``bucketed_rank`` splits the order into many buckets by a monotone bucket key, counts the
buckets (a tiny table), turns the counts into running offsets, and ranks rows only within
their bucket. The result equals the global rank, and every window partition stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import col_of, fold_hash

HASH_PREFIX = 4  # hex digits of the hash used as bucket key: 65,536 buckets
ID_BUCKETS = 4096  # id-quantile buckets for id-ordered ranks


def bucketed_rank(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    bucket: Column,
    partition_cols: Sequence[str] = (),
    rank_col: str = "_rank",
    size_col: str | None = None,
) -> DataFrame:
    """Add the 1-based rank of each row in ``order_cols`` order within ``partition_cols``.

    ``bucket`` must never decrease along the order. Optionally adds the partition's row count.
    """
    pc = list(partition_cols)
    d = df.withColumn("_bucket", bucket)
    counts = d.groupBy(*pc, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*pc).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("_n").over(Window.partitionBy(*pc)))
    offsets = offsets.drop("_n")
    within = Window.partitionBy(*pc, "_bucket").orderBy(*[col_of(c) for c in order_cols])
    # The rows need a shuffle by bucket anyway. Compressed files look small enough to broadcast, which
    # would take all rows through the driver.
    return (
        d.join(offsets.hint("merge"), on=[*pc, "_bucket"], how="inner")
        .withColumn(rank_col, F.col("_offset") + F.row_number().over(within))
        .drop("_bucket", "_offset")
    )


def hash_rank(
    df: DataFrame,
    id_col: str,
    salt: str | int | Column,
    partition_cols: Sequence[str] = (),
    rank_col: str = "_rank",
    prefix: int = HASH_PREFIX,
) -> DataFrame:
    """Rank rows by the hex md5 of ``'<salt>:<id>'``, ties by id."""
    d = df.withColumn("_hash", fold_hash(id_col, salt))
    out = bucketed_rank(
        d, ["_hash", id_col], F.substring("_hash", 1, prefix), partition_cols, rank_col
    )
    return out.drop("_hash")


def id_rank(
    df: DataFrame,
    id_col: str,
    partition_cols: Sequence[str] = (),
    rank_col: str = "_rank",
    size_col: str | None = None,
    n_buckets: int = ID_BUCKETS,
) -> DataFrame:
    """Rank rows by id within ``partition_cols``, bucketing ids by approximate quantiles.

    Quantile boundaries give buckets of about n / ``n_buckets`` rows however the ids are
    spread (equal-width ranges would put a dense run of ids into one task). The boundaries
    come from one sketch pass (``approxQuantile``); a bucket is monotone in the id, which is
    all the rank needs, so approximate boundaries never change the result.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    splits = sorted(set(df.approxQuantile(id_col, probs, 1.0 / (4 * n_buckets)))) if probs else []
    bucketizer = Bucketizer(
        splits=[-math.inf, *[float(v) for v in splits], math.inf],
        inputCol="_id_double", outputCol="_id_bucket", handleInvalid="keep",
    )
    d = bucketizer.transform(df.withColumn("_id_double", F.col(id_col).cast("double")))
    out = bucketed_rank(d, [id_col], F.col("_id_bucket"), partition_cols, rank_col, size_col)
    return out.drop("_id_double", "_id_bucket")


def contiguous_cut(rank: Column, n: Column, k: int) -> Column:
    """Fold of a 1-based rank when n rows are cut into k consecutive ranges, the first
    n mod k ranges holding one row more."""
    q = F.floor(n / k)
    r = n - q * k
    big = q + 1
    return F.when(rank <= r * big, F.floor((rank - 1) / big)).otherwise(
        r + F.floor((rank - 1 - r * big) / F.greatest(q, F.lit(1)))
    ).cast("int")


def kfold_assign(
    df: DataFrame,
    id_col: str,
    k: int = 3,
    seed: int | str | Column = 3,
    partition_cols: Sequence[str] = (),
    fold_col: str = "fold_id",
) -> DataFrame:
    """Shuffled, seeded, balanced folds: rank by md5('<seed>:<id>'), fold = (rank - 1) mod k.

    The first n mod k folds get the extra rows.
    """
    ranked = hash_rank(df, id_col, seed, partition_cols)
    return ranked.withColumn(fold_col, F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop(
        "_rank"
    )


def nested_folds(
    df: DataFrame,
    id_col: str,
    k_outer: int = 3,
    k_inner: int = 2,
    fold_col: str = "fold_id",
    outer_col: str = "outer_fold",
    inner_col: str = "validation_fold",
) -> DataFrame:
    """For each outer fold f, give every row outside f a validation fold.

    Rows are copied once per outer fold they train in; ranks use a fresh salt ``'<f>:'``.
    """
    expanded = df.withColumn(
        outer_col,
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(k_outer - 1)), lambda f: f != F.col(fold_col))),
    )
    return kfold_assign(
        expanded, id_col, k_inner, seed=F.col(outer_col), partition_cols=[outer_col], fold_col=inner_col
    )


def contiguous_folds(
    df: DataFrame,
    id_col: str,
    k: int = 3,
    partition_cols: Sequence[str] = (),
    fold_col: str = "fold_id",
) -> DataFrame:
    """Unshuffled consecutive folds by id order; fold 0 takes the smallest ids."""
    ranked = id_rank(df, id_col, partition_cols, size_col="_size")
    return ranked.withColumn(fold_col, contiguous_cut(F.col("_rank"), F.col("_size"), k)).drop(
        "_rank", "_size"
    )


def stratified_folds(
    df: DataFrame,
    id_col: str,
    label_col: str,
    k: int = 5,
    partition_cols: Sequence[str] = (),
    fold_col: str = "fold_id",
) -> DataFrame:
    """Unshuffled folds that keep class shares: within each label, rows in id order are cut
    into k consecutive ranges, the first n_c mod k ranges holding one row more."""
    return contiguous_folds(df, id_col, k, [*partition_cols, label_col], fold_col)


def expand_splits(
    df: DataFrame, fold_col: str = "fold_id", k: int = 3, split_col: str = "split_fold"
) -> DataFrame:
    """One copy of each row per split, tagged 'test' in its own fold and 'train' elsewhere."""
    return df.withColumn(split_col, F.explode(F.sequence(F.lit(0), F.lit(k - 1)))).withColumn(
        "set_name", F.when(F.col(split_col) == F.col(fold_col), "test").otherwise("train")
    )


def minibatch_assign(
    df: DataFrame,
    id_col: str,
    epochs: Sequence[int],
    batch_size: int,
    seed: int = 0,
) -> DataFrame:
    """Per epoch, a fresh seeded order of all rows cut into batches of ``batch_size``;
    the last batch keeps the remainder."""
    ep = df.withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
    salt = F.concat(F.lit(f"{seed}-"), F.col("epoch").cast("string"))
    ranked = hash_rank(ep, id_col, salt, partition_cols=["epoch"])
    return ranked.withColumn(
        "batch_id", F.floor((F.col("_rank") - 1) / F.lit(batch_size)).cast("int")
    ).drop("_rank")
