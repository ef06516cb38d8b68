"""Reading delimited text: positional columns without a header, or named columns from one.

Both scans let Spark split the files across tasks (plain text splits by byte range; a gzip
file is one task, so it is repartitioned after the read). Type inference costs a full extra
pass over the files; at scale, pass ``schema`` to skip it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _widen_integers(df: DataFrame) -> DataFrame:
    """Integer columns as 64-bit, as the labelled tables expect."""
    return df.select(
        *[
            F.col(f.name).cast("long").alias(f.name)
            if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop every column that holds no value at all, such as the one a trailing separator
    creates. One aggregate pass counts the values of all columns at once."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    keep = [c for c in df.columns if counts[c] > 0]
    return df.select(*keep)


def _repartition_if_compressed(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    # A gzip file cannot be split, so all its rows come from one task; spread them before
    # any further work.
    if path.endswith(".gz"):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def scan_headerless(
    spark: SparkSession,
    path: str,
    sep: str = " ",
    schema: T.StructType | str | None = None,
    drop_empty: bool = True,
) -> DataFrame:
    """Read separated text with no header into positional columns ``_c0, _c1, ...``.

    Types are inferred unless ``schema`` is given; integer columns come out as long. With
    ``drop_empty`` (the default), columns with no value at all are dropped - lines that end
    in the separator otherwise add one empty column.
    """
    reader = spark.read.option("sep", sep).option("header", "false").option("mode", "PERMISSIVE")
    if schema is not None:
        df = reader.schema(schema).csv(path)
    else:
        df = _widen_integers(reader.option("inferSchema", "true").csv(path))
    df = _repartition_if_compressed(spark, df, path)
    return drop_empty_columns(df) if drop_empty else df


def scan_with_header(
    spark: SparkSession,
    path: str,
    sep: str = "\t",
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read separated text whose first line names the columns; types are inferred unless
    ``schema`` is given. Empty fields are null."""
    reader = spark.read.option("sep", sep).option("header", "true").option("mode", "PERMISSIVE")
    if schema is not None:
        df = reader.schema(schema).csv(path)
    else:
        df = reader.option("inferSchema", "true").csv(path)
    return _repartition_if_compressed(spark, df, path)


@dataclass
class LabelledText:
    """How a labelled data set is written: its file or folder, separator, whether each file starts with a
    line of names, and the position of the label (from 0, or from the end if negative)."""

    name: str
    path: str
    sep: str
    header: bool
    label_at: int


def load_labelled(spark: SparkSession, spec: LabelledText) -> DataFrame:
    """One row per line: data_set, label and features, all other numeric columns in file order. Text
    columns, and the empty one after a separator at the end of each line, are dropped; nothing is scaled
    or filtered. A feature without a value is null."""
    read = scan_with_header if spec.header else scan_headerless
    table = read(spark, spec.path, spec.sep)
    label = table.columns[spec.label_at]
    numeric = [f.name for f in table.schema.fields if isinstance(f.dataType, T.NumericType) and f.name != label]
    columns = [F.col(f"`{c}`").cast("double") for c in (label, *numeric)]
    return table.select(F.lit(spec.name).alias("data_set"), columns[0].alias("label"), F.array(*columns[1:]).alias("features"))
