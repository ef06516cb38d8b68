"""Cross-validation contexts: which rows train and which are scored in each fit.

A context is one fit of a cross-validation (an outer fold, or an outer and an inner fold).
Rather than copying whole tables per fold as a single-machine loop would, rows are tagged
with the contexts they take part in, and every downstream aggregate or join groups by the
context columns, so all folds are computed in one Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators import folds as FO
from foldwise.operators.folds import kfold_assign

OUTER_K = 3
OUTER_SEED = 3


def outer_folds(rows: DataFrame, k: int = OUTER_K, seed: int = OUTER_SEED) -> DataFrame:
    """Shuffled outer folds by md5 of '<seed>:<row_id>'."""
    return kfold_assign(rows, "row_id", k=k, seed=seed)


def training_copies(
    rows: DataFrame, fold_col: str = "fold_id", k: int = OUTER_K, ctx_col: str = "ctx"
) -> DataFrame:
    """One copy of each row for every fold it trains for (every fold but its own)."""
    return rows.withColumn(
        ctx_col,
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col(fold_col))),
    )


def label_counts_by_context(
    rows: DataFrame, fold_col: str = "fold_id", k: int = OUTER_K, ctx_col: str = "ctx",
    extra_ctx: Sequence[str] = (),
) -> DataFrame:
    """Label counts of each context's training rows, from per-fold counts (tiny tables)."""
    per_fold = rows.groupBy(*extra_ctx, fold_col, "label").agg(F.count(F.lit(1)).alias("n"))
    return (
        training_copies(per_fold, fold_col, k, ctx_col)
        .groupBy(*extra_ctx, ctx_col, "label")
        .agg(F.sum("n").alias("n"))
    )


def majority_label(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Most frequent label per group, the smallest label on ties."""
    return counts.groupBy(*group_cols).agg(
        F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("prediction")
    )


TEST_CONTEXT = -1  # inner-fold value of the outer test context (fit on the whole training part)


def inner_folds(copies: DataFrame, rule: str, k_inner: int, outer_col: str = "outer") -> DataFrame:
    """Inner folds inside each outer training part (``copies`` holds one row per outer fold the
    row trains in). ``rule``: 'hash' (md5 of '<outer>:<id>'), 'stratified' (per label by id)
    or 'contiguous' (by id)."""
    if rule == "hash":
        return FO.kfold_assign(copies, "row_id", k_inner, seed=F.col(outer_col),
                               partition_cols=[outer_col], fold_col="inner")
    if rule == "stratified":
        return FO.stratified_folds(copies, "row_id", "label", k_inner, [outer_col], "inner")
    if rule == "contiguous":
        return FO.contiguous_folds(copies, "row_id", k_inner, [outer_col], "inner")
    raise ValueError(f"unknown inner fold rule: {rule}")


def search_contexts(rows: DataFrame, rule: str, k_inner: int) -> tuple[DataFrame, DataFrame]:
    """Query and training sides of every fit of a nested cross-validation.

    Contexts are (outer, vfold): vfold 0..k_inner-1 scores inner fold vfold of outer fold
    ``outer`` with a model of the rest of that training part; vfold = TEST_CONTEXT scores
    the outer fold with a model of its whole training part. ``rows`` needs row_id, fold_id,
    features and label; both sides keep those columns plus outer and vfold.
    """
    copies = inner_folds(training_copies(rows, ctx_col="outer"), rule, k_inner).persist()
    inner_q = copies.withColumn("vfold", F.col("inner"))
    inner_t = copies.withColumn(
        "vfold",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(k_inner - 1)), lambda v: v != F.col("inner"))),
    )
    outer_q = rows.withColumn("outer", F.col("fold_id")).withColumn("vfold", F.lit(TEST_CONTEXT))
    outer_t = copies.withColumn("vfold", F.lit(TEST_CONTEXT))
    cols = ["outer", "vfold", "row_id", "fold_id", "features", "label"]
    return (
        inner_q.select(*cols).unionByName(outer_q.select(*cols)),
        inner_t.select(*cols).unionByName(outer_t.select(*cols)),
    )
