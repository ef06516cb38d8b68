"""Reading the labelled input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIGITS = "digit_scans"
HANDWRITING = "handwriting"
MAIL = "mail_messages"
FIRES = "fire_records"
AIRFOIL = "airfoil_tests"
CANDIDATES = "candidates"
NET_LAYERS = "net_layers"
TRAINING_LOG = "training_log"
FOLD_SCORES = "fold_scores"
MAIL_SCORES = "mail_scores"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the input folder; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


# Files taken into one micro-batch of a table stream; bounds each batch and state commit.
MAX_FILES_PER_TRIGGER = 256


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One table of the input folder read as a file stream: files added to the table arrive
    as new micro-batches. A stream source must be a folder, so a table stored as a single
    file is read through its parent folder with a file-name filter; a table stored as a
    folder of part files is read from that folder."""
    path = table_path(data_dir, name)
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == f"{name}.parquet"
    reader = spark.readStream.schema(batch.schema).option(
        "maxFilesPerTrigger", str(max_files_per_trigger or MAX_FILES_PER_TRIGGER)
    )
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def stream_folders(spark: SparkSession, data_dir: str, name: str, base: str) -> tuple[str, str]:
    """Folders below ``base`` for the output and the checkpoint of a stream over one table.

    They stay the same while files are only added to the table. A stream never reads a path twice, so once
    a file that it may have read was rewritten or removed, new folders make it start afresh. The files
    are listed in ``<base>/inputs`` before a stream reads them."""
    files = spark.read.format("binaryFile").load(table_path(data_dir, name)).select("path", "modificationTime", "length")
    try:
        known = spark.read.parquet(f"{base}/inputs")
    except AnalysisException:  # the first run
        known = spark.createDataFrame([], files.schema).withColumn("version", F.lit(0))
    version = known.agg(F.max("version")).first()[0] or 0
    taken = known.where(F.col("version") == version).drop("version")
    if taken.join(files, files.columns, "left_anti").limit(1).count():
        version, taken = version + 1, taken.limit(0)
    new = files.join(taken, files.columns, "left_anti").withColumn("version", F.lit(version))
    new.write.mode("append").parquet(f"{base}/inputs")
    return f"{base}/staged/version={version}", f"{base}/checkpoint/{version}"
