"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_hash(id_col: str | Column, salt: str | int | Column) -> Column:
    """Lower-case hex md5 of the text ``'<salt>:'`` followed by the decimal id.

    Ordering rows by this key (ties by id) gives reproducible shuffled folds.
    """
    salt_col = salt if isinstance(salt, Column) else F.lit(str(salt))
    return F.md5(F.concat(salt_col.cast("string"), F.lit(":"), col_of(id_col).cast("string")))


def is_finite(x: str | Column) -> Column:
    c = col_of(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def all_finite(arr: str | Column) -> Column:
    """True when every element of an array is a finite, non-null number."""
    return F.forall(
        col_of(arr),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
    )


def no_null_elements(arr: str | Column) -> Column:
    return F.forall(col_of(arr), lambda x: x.isNotNull())


def signed_label(label: str | Column) -> Column:
    """+1 for the positive class (label 1), -1 for anything else, null included."""
    c = col_of(label)
    return F.when(c.isNotNull() & (c == 1), F.lit(1)).otherwise(F.lit(-1))


def threshold_prediction(score: str | Column) -> Column:
    """1 when the score is strictly above 0, 0 when at or below, null when the score is NaN."""
    s = col_of(score)
    return (
        F.when(s.isNull() | F.isnan(s), F.lit(None).cast("int"))
        .when(s > 0, F.lit(1))
        .otherwise(F.lit(0))
    )


def argmax_first(scores: str | Column) -> Column:
    """Index from 0 of the largest element, the first on ties; null when any element is NaN
    or null (Spark orders NaN above every number, so it is excluded explicitly)."""
    s = col_of(scores)
    bad = F.exists(s, lambda x: x.isNull() | F.isnan(x))
    return F.when(bad | (F.size(s) < 1), F.lit(None).cast("int")).otherwise(
        (F.array_position(s, F.array_max(s)) - 1).cast("int")
    )


def softplus(z: str | Column) -> Column:
    """ln(1 + exp(z)) without overflow: max(z, 0) + ln(1 + exp(-|z|))."""
    c = col_of(z)
    return F.greatest(c, F.lit(0.0)) + F.log1p(F.exp(-F.abs(c)))


def logistic_loss(y_signed: str | Column, score: str | Column) -> Column:
    """ln(1 + exp(-y f)) for y in {-1, +1}, finite for every finite score."""
    return softplus(-col_of(y_signed).cast("double") * col_of(score))


def log_sum_exp(scores: str | Column) -> Column:
    """Stable ln(sum_j exp(s_j)): shift by the largest element first."""
    s = col_of(scores)
    m = F.array_max(s)
    return m + F.log(F.aggregate(s, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def cross_entropy(scores: str | Column, label: str | Column) -> Column:
    """Multiclass cross-entropy ln(sum exp(s)) - s[label] for a 0-based class label."""
    s = col_of(scores)
    return log_sum_exp(s) - F.get(s, col_of(label).cast("int"))


def dot(a: str | Column, b: str | Column) -> Column:
    """Inner product of two equally long numeric arrays."""
    return F.aggregate(
        F.zip_with(col_of(a), col_of(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v
    )


def squared_distance(a: str | Column, b: str | Column) -> Column:
    """Sum of squared element differences (computed directly, not via dot products)."""
    return F.aggregate(
        F.zip_with(col_of(a), col_of(b), lambda x, y: (x - y) * (x - y)),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def norm_text(c: str | Column) -> Column:
    """Trim surrounding white space and lower-case; case and spaces stop mattering."""
    return F.lower(F.trim(col_of(c)))
