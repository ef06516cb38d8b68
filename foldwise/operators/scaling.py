"""Feature statistics and standardisation.

Two kinds of standard deviation are in use: the sample sd (whole-table standardisation) and
the population sd (statistics fitted on a training part and applied to held-out rows).
Statistics of array features are computed per position with ``posexplode`` and a grouped
aggregate, which Spark partially aggregates on each partition, so the shuffle carries only
(context x position) partial sums. The per-position results are folded back into one array
per context (bounded by the feature count) and joined to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the row count, and for every column the count of non-missing values, mean and
    sample sd. NaN counts as missing, as null does."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        x = F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    return df.agg(*aggs)


def per_column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long table of (position from 1, column_name, n, mean, sd, missing) for the columns."""
    wide = column_moments(df, cols)
    items = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("n"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("sd"),
            (F.col("rows") - F.col(f"n{i}")).alias("missing"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*items)))


def zscore(x: Column, mean: Column, sd: Column) -> Column:
    """(x - mean) / sd, null when sd is null or 0 (a constant column has no scale)."""
    return F.when(sd.isNotNull() & (sd != 0), (x - mean) / sd)


def array_stats(
    df: DataFrame, group_cols: Sequence[str] = (), col: str = "features", population: bool = False
) -> DataFrame:
    """Per group: arrays ``mean`` and ``sd`` over the rows, one value per feature position."""
    g = list(group_cols)
    sd = F.stddev_pop("x") if population else F.stddev_samp("x")
    per_pos = df.select(*g, F.posexplode(col).alias("pos", "x")).groupBy(*g, "pos").agg(
        F.avg("x").alias("mean"), sd.alias("sd"), F.count("x").alias("n")
    )
    folded = per_pos.groupBy(*g).agg(
        F.sort_array(F.collect_list(F.struct("pos", "mean", "sd", "n"))).alias("_st")
    )
    return folded.select(
        *g,
        F.transform("_st", lambda s: s["mean"]).alias("mean"),
        F.transform("_st", lambda s: s["sd"]).alias("sd"),
        F.aggregate("_st", F.lit(0).cast("long"), lambda acc, s: F.greatest(acc, s["n"])).alias("n"),
    )


def apply_array_zscore(
    rows: DataFrame,
    stats: DataFrame,
    on: Sequence[str] = (),
    col: str = "features",
    zero_sd_as_one: bool = True,
) -> DataFrame:
    """Standardise ``col`` with the ``mean``/``sd`` arrays of the matching stats row.
    With ``zero_sd_as_one`` a constant feature is only centred (as scikit-learn's scaler does)."""
    s = stats.select(*on, F.col("mean").alias("_mean"), F.col("sd").alias("_sd"))
    joined = rows.join(F.broadcast(s), list(on)) if on else rows.crossJoin(F.broadcast(s))

    def scale(x, i):
        sd = F.get(F.col("_sd"), i)
        if zero_sd_as_one:
            sd = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        return (x - F.get(F.col("_mean"), i)) / sd

    return joined.withColumn(col, F.transform(col, scale)).drop("_mean", "_sd")


def kept_positions(stats: DataFrame) -> DataFrame:
    """Add ``kept``: 0-based positions whose sd is defined and non-zero."""
    return stats.withColumn(
        "kept",
        F.filter(
            F.sequence(F.lit(0), F.size("sd") - 1),
            lambda i: F.get(F.col("sd"), i).isNotNull() & (F.get(F.col("sd"), i) != 0),
        ),
    )


def standardise_dropping_constant(
    rows: DataFrame, stats: DataFrame, on: Sequence[str] = (), col: str = "features"
) -> DataFrame:
    """z-score with the given stats and keep only the positions with a usable sd."""
    s = kept_positions(stats).select(
        *on, F.col("mean").alias("_mean"), F.col("sd").alias("_sd"), F.col("kept").alias("_kept")
    )
    joined = rows.join(F.broadcast(s), list(on)) if on else rows.crossJoin(F.broadcast(s))
    return joined.withColumn(
        col,
        F.transform(
            "_kept",
            lambda i: (F.get(F.col(col), i) - F.get(F.col("_mean"), i)) / F.get(F.col("_sd"), i),
        ),
    ).drop("_mean", "_sd", "_kept")
