"""The five labelled data sets, prepared as ``row_id, label/target, features array<double>``.

Each ``prepare_*`` function keeps every input row and adds ``reason``: null for a valid row,
otherwise why the row belongs in the quarantine. ``valid_*`` keeps the valid rows only.
Validation is a projection, so it runs in the scan's stage and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import norm_text
from foldwise.sources.tables import AIRFOIL, DIGITS, FIRES, HANDWRITING, MAIL, read_table

DIGIT_PIXELS = 256
HANDWRITING_PIXELS = 784
# Feature columns, in table order, of the fire and airfoil data sets.
FIRE_FEATURES = ["X", "Y", "FFMC", "DMC", "DC", "ISI", "temp", "RH", "wind", "rain"]
AIRFOIL_FEATURES = ["frequency_hz", "angle_deg", "chord_m", "velocity_ms", "thickness_m"]


def _first_reason(*checks: tuple[Column, str]) -> Column:
    out = F.lit(None).cast("string")
    for cond, why in reversed(checks):
        out = F.when(cond, F.lit(why)).otherwise(out)
    return out


def _feature_array(cols: list[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def _any_null(cols: list[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def prepare_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit scans: label 0..9 and exactly 256 non-null pixels are required."""
    d = read_table(spark, data_dir, DIGITS)
    px = F.col("pixels")
    return d.select(
        F.col("scan_id").alias("row_id"),
        F.col("label").cast("int").alias("label"),
        px.cast("array<double>").alias("features"),
        _first_reason(
            (F.col("label").isNull(), "null label"),
            (~F.col("label").between(0, 9), "label out of range"),
            (px.isNull() | (F.size(px) != DIGIT_PIXELS), "wrong length"),
            (F.exists(px, lambda x: x.isNull()), "null pixel"),
        ).alias("reason"),
    )


def mail_feature_columns(df: DataFrame) -> list[str]:
    """Every column of mail_messages but the key and the label, in table order."""
    return [c for c in df.columns if c not in ("mail_id", "is_spam")]


def prepare_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail statistics: is_spam must be 0 or 1 and no feature may be null."""
    d = read_table(spark, data_dir, MAIL)
    feats = mail_feature_columns(d)
    return d.select(
        F.col("mail_id").alias("row_id"),
        F.col("is_spam").cast("int").alias("label"),
        _feature_array(feats).alias("features"),
        _first_reason(
            (F.col("is_spam").isNull(), "null label"),
            (~F.col("is_spam").isin(0, 1), "label out of range"),
            (_any_null(feats), "null feature"),
        ).alias("reason"),
    )


def prepare_handwriting(spark: SparkSession, data_dir: str) -> DataFrame:
    """28 x 28 byte images scaled to [0, 1]; a label and 784 pixels are required."""
    d = read_table(spark, data_dir, HANDWRITING)
    px = F.col("pixels")
    return d.select(
        F.col("image_id").alias("row_id"),
        F.col("label").cast("int").alias("label"),
        F.col("split"),
        F.transform(px, lambda v: v.cast("double") / F.lit(255.0)).alias("features"),
        _first_reason(
            (F.col("label").isNull(), "null label"),
            (px.isNull() | (F.size(px) != HANDWRITING_PIXELS), "wrong length"),
            (F.exists(px, lambda x: x.isNull()), "null pixel"),
        ).alias("reason"),
    )


def prepare_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire records: ten numeric features, target ln(area + 1); area -1 means unknown."""
    d = read_table(spark, data_dir, FIRES)
    return d.select(
        F.col("record_id").alias("row_id"),
        norm_text("month").alias("month"),
        norm_text("day").alias("day"),
        _feature_array(FIRE_FEATURES).alias("features"),
        F.when(F.col("area") >= 0, F.log1p("area")).alias("log_area"),
        _first_reason(
            (_any_null(FIRE_FEATURES), "null feature"),
            (F.col("area").isNull(), "null area"),
            (F.col("area") < 0, "negative area"),
        ).alias("reason"),
    )


def prepare_airfoil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airfoil tests: five features and the sound level target, none null."""
    d = read_table(spark, data_dir, AIRFOIL)
    return d.select(
        F.col("test_id").alias("row_id"),
        _feature_array(AIRFOIL_FEATURES).alias("features"),
        F.col("sound_db").cast("double").alias("target"),
        _first_reason(
            (F.col("sound_db").isNull(), "null target"),
            (_any_null(AIRFOIL_FEATURES), "null feature"),
        ).alias("reason"),
    )


def valid(df: DataFrame) -> DataFrame:
    return df.where(F.col("reason").isNull()).drop("reason")


def valid_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid(prepare_digits(spark, data_dir))


def valid_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid(prepare_mail(spark, data_dir))


def valid_handwriting(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid(prepare_handwriting(spark, data_dir))


def valid_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid fire rows with ``target`` = ln(area + 1)."""
    return valid(prepare_fires(spark, data_dir)).withColumnRenamed("log_area", "target")


def valid_airfoil(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid(prepare_airfoil(spark, data_dir))
