"""Ingest jobs: validate raw tables, keep invalid rows apart in a quarantine with a reason, and
write the clean tables the learners read.

Each job makes a single pass over its input and writes one table partitioned by ``status``
('clean' or 'quarantine'), so the clean rows and the quarantine always come from the same
read and together hold every input row once. Writes replace the table through Spark's
commit protocol: a job stopped part-way publishes nothing, and running it again yields the
same table without repeated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import all_finite
from foldwise.operators import history as H
from foldwise.operators import metrics as M
from foldwise.session import data_tag, work_path
from foldwise.sources import datasets as D
from foldwise.sources.sinks import write_table
from foldwise.sources.tables import FOLD_SCORES, TRAINING_LOG, read_table, stream_folders, stream_table


def write_with_quarantine(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` (with ``reason``, null for valid rows) partitioned by status and return the
    clean rows read back from the written table."""
    tagged = df.withColumn(
        "status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    )
    write_table(tagged, path, ("status", *partition_cols))
    return spark_of(df).read.parquet(path).where(F.col("status") == "clean").drop("status", "reason")


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows of an ingest job's table, with their reasons."""
    return spark.read.parquet(path).where(F.col("status") == "quarantine").drop("status")


def _out(spark: SparkSession, data_dir: str, job: str, out_path: str | None) -> str:
    return out_path or work_path(spark, "ingest", data_tag(data_dir), job)


def ingest_digit_scans(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean labelled digit features: label 0..9 and 256 non-null pixels; other scans go to the
    quarantine with the first failed check. Near-copy rescans are distinct rows and stay."""
    clean = write_with_quarantine(D.prepare_digits(spark, data_dir),
                                  _out(spark, data_dir, "digit_scans", out_path))
    return clean.select(F.col("row_id").cast("long"), F.col("label").cast("int"),
                        F.col("features").cast("array<double>"))


def ingest_handwriting(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Labelled 784-pixel images scaled to [0, 1]; unlabelled or malformed images are quarantined."""
    clean = write_with_quarantine(D.prepare_handwriting(spark, data_dir),
                                  _out(spark, data_dir, "handwriting", out_path))
    return clean.select(F.col("row_id").cast("long"), F.col("label").cast("int"), "split",
                        F.col("features").cast("array<double>"))


def ingest_mail_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The 57 mail statistics as a feature array with is_spam as label; a missing label or
    feature sends the message to the quarantine. Content copies under new ids are kept."""
    clean = write_with_quarantine(D.prepare_mail(spark, data_dir),
                                  _out(spark, data_dir, "mail_messages", out_path))
    return clean.select(F.col("row_id").cast("long"), F.col("label").cast("int"),
                        F.col("features").cast("array<double>"))


def ingest_fire_records(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Ten numeric fire features, normalised month/day text and ln(area + 1); null features and
    the -1 'unknown area' sentinel go to the quarantine."""
    clean = write_with_quarantine(D.prepare_fires(spark, data_dir),
                                  _out(spark, data_dir, "fire_records", out_path))
    return clean.select(F.col("row_id").cast("long"), "month",
                        F.col("features").cast("array<double>"), F.col("log_area").cast("double"))


def ingest_airfoil_tests(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The five airfoil features and sound level target; a null target or feature is quarantined."""
    clean = write_with_quarantine(D.prepare_airfoil(spark, data_dir),
                                  _out(spark, data_dir, "airfoil_tests", out_path))
    return clean.select(F.col("row_id").cast("long"), F.col("features").cast("array<double>"),
                        F.col("target").cast("double"))


def ingest_fold_scores(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The final score of each (study, fold, algorithm, row): latest scored_at, ties to the
    larger score_id. Kept rows without a label or with a non-finite score are quarantined."""
    latest = M.latest_scores(read_table(spark, data_dir, FOLD_SCORES))
    tagged = latest.withColumn(
        "reason",
        F.when(F.col("label").isNull(), "null label")
        .when(~all_finite("scores"), "non-finite score"),
    )
    clean = write_with_quarantine(tagged, _out(spark, data_dir, "fold_scores", out_path))
    return clean.select(
        F.col("score_id").cast("long"), F.col("study_id").cast("long"), "data_set", "task",
        F.col("fold_id").cast("int"), "algorithm", F.col("row_id").cast("long"),
        F.col("label").cast("double"), F.col("scores").cast("array<double>"),
    )


def ingest_training_log(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean, deduplicated history of the loss log, written partitioned by data set.

    The log is read as a file stream with a checkpoint: each micro-batch is normalised and its
    rows written under its batch id (idempotent, so a retried batch replaces itself), and a
    restart resumes after the last committed input file. The history is then rebuilt from all
    staged rows: null/NaN losses are quarantined, once per entry, copies of an entry collapse, and one row per
    (run, set, epoch) remains - the latest logged_at, ties to the larger entry_id - so the
    result depends neither on file order nor on how often the job was restarted."""
    base = _out(spark, data_dir, "training_log", out_path)
    staged = stage_stream(spark, data_dir, TRAINING_LOG, base, _stage_history)
    rows = H.normalised(staged)
    quarantine = rows.where(F.col("bad_loss")).drop("bad_loss").dropDuplicates(["entry_id"])
    write_table(quarantine.withColumn("reason", F.lit("null or NaN loss")), base + "/quarantine")
    clean = H.latest_per_epoch(rows.where(~F.col("bad_loss")).drop("bad_loss"))
    write_table(clean, base + "/history", ("data_set",))
    out = spark.read.parquet(base + "/history")
    return out.select(
        F.col("entry_id").cast("long"), F.col("run_id").cast("long"), F.col("study_id").cast("long"),
        "data_set", F.col("fold_id").cast("int"), F.col("validation_fold").cast("int"),
        F.col("candidate_id").cast("long"), "set_name", F.col("epoch").cast("int"),
        F.col("loss").cast("double"), F.col("logged_at"),
    )


def _stage_history(batch: DataFrame) -> DataFrame:
    return batch.select(*H.HISTORY_COLUMNS)


def stage_stream(spark: SparkSession, data_dir: str, table: str, base: str, transform) -> DataFrame:
    """Run a checkpointed file stream over one input table until all available input is
    processed, writing each micro-batch under its own id below ``base``; returns the staged rows."""
    stream = stream_table(spark, data_dir, table)
    staged_path, checkpoint = stream_folders(spark, data_dir, table, base)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{staged_path}/batch={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(staged_path).drop("batch")


# ---- DuckDB statements of the same results ----

INGEST_DIGIT_SCANS_SQL = """
SELECT CAST(scan_id AS BIGINT) AS row_id, CAST(label AS INTEGER) AS label,
       CAST(pixels AS DOUBLE[]) AS features
FROM digit_scans
WHERE label BETWEEN 0 AND 9 AND len(pixels) = 256
  AND len(list_filter(pixels, lambda x: x IS NULL)) = 0
"""

INGEST_HANDWRITING_SQL = """
SELECT CAST(image_id AS BIGINT) AS row_id, CAST(label AS INTEGER) AS label, split,
       list_transform(pixels, lambda v: v / 255.0) AS features
FROM handwriting
WHERE label IS NOT NULL AND len(pixels) = 784
  AND len(list_filter(pixels, lambda x: x IS NULL)) = 0
"""

INGEST_AIRFOIL_TESTS_SQL = """
SELECT CAST(test_id AS BIGINT) AS row_id,
       [CAST(frequency_hz AS DOUBLE), angle_deg, chord_m, velocity_ms, thickness_m] AS features,
       CAST(sound_db AS DOUBLE) AS target
FROM airfoil_tests
WHERE frequency_hz IS NOT NULL AND angle_deg IS NOT NULL AND chord_m IS NOT NULL
  AND velocity_ms IS NOT NULL AND thickness_m IS NOT NULL AND sound_db IS NOT NULL
"""

INGEST_FIRE_RECORDS_SQL = """
SELECT CAST(record_id AS BIGINT) AS row_id, lower(trim(month)) AS month,
       [CAST(X AS DOUBLE), Y, FFMC, DMC, DC, ISI, temp, RH, wind, rain] AS features,
       ln(area + 1)::DOUBLE AS log_area
FROM fire_records
WHERE X IS NOT NULL AND Y IS NOT NULL AND FFMC IS NOT NULL AND DMC IS NOT NULL
  AND DC IS NOT NULL AND ISI IS NOT NULL AND temp IS NOT NULL AND RH IS NOT NULL
  AND wind IS NOT NULL AND rain IS NOT NULL AND area >= 0
"""

INGEST_FOLD_SCORES_SQL = """
SELECT CAST(score_id AS BIGINT) AS score_id, CAST(study_id AS BIGINT) AS study_id, data_set, task,
       CAST(fold_id AS INTEGER) AS fold_id, algorithm, CAST(row_id AS BIGINT) AS row_id,
       CAST(label AS DOUBLE) AS label, scores
FROM (SELECT *, row_number() OVER (PARTITION BY study_id, fold_id, algorithm, row_id
                                   ORDER BY scored_at DESC, score_id DESC) AS rn FROM fold_scores)
WHERE rn = 1 AND label IS NOT NULL
  AND len(list_filter(scores, lambda x: x IS NULL OR NOT isfinite(x))) = 0
"""

INGEST_TRAINING_LOG_SQL = """
WITH norm AS (
  SELECT entry_id, run_id, study_id, data_set, fold_id, validation_fold, candidate_id,
         lower(trim(set_name)) AS set_name, epoch, loss, logged_at
  FROM training_log WHERE loss IS NOT NULL AND NOT lower(CAST(loss AS VARCHAR)) LIKE '%nan'
)
SELECT CAST(entry_id AS BIGINT) AS entry_id, CAST(run_id AS BIGINT) AS run_id,
       CAST(study_id AS BIGINT) AS study_id, data_set, CAST(fold_id AS INTEGER) AS fold_id,
       CAST(validation_fold AS INTEGER) AS validation_fold,
       CAST(candidate_id AS BIGINT) AS candidate_id, set_name, CAST(epoch AS INTEGER) AS epoch,
       CAST(loss AS DOUBLE) AS loss, logged_at
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, set_name, epoch
                                   ORDER BY logged_at DESC, entry_id DESC) AS rn FROM norm)
WHERE rn = 1
"""

# Word shares, character shares and capital-run lengths of mail_messages, in table order.
_MAIL_FEATURES = (
    [f"w{i:02d}" for i in range(1, 49)] + [f"c{i}" for i in range(1, 7)]
    + ["cap_run_avg", "cap_run_max", "cap_run_total"]
)

INGEST_MAIL_FEATURES_SQL = f"""
SELECT CAST(mail_id AS BIGINT) AS row_id, CAST(is_spam AS INTEGER) AS label,
       [{", ".join(f"CAST({c} AS DOUBLE)" for c in _MAIL_FEATURES)}] AS features
FROM mail_messages
WHERE is_spam IN (0, 1) AND {" AND ".join(f"{c} IS NOT NULL" for c in _MAIL_FEATURES)}
"""
