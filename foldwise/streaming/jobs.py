"""Structured Streaming jobs that keep results current while logs and scores arrive.

Both read their table as a file stream, keep per-key state (checkpointed, so a restart resumes
without counting a row twice), and write every micro-batch's output under its batch id with
``foreachBatch`` - a retried batch overwrites its own output, so the sink is idempotent. The
final answer is a plain batch query over that output. State lives in RocksDB on local disk rather
than in executor memory, unless the session names another state store.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from foldwise.functions.columns import norm_text
from foldwise.operators import metrics as M
from foldwise.session import data_tag, work_path
from foldwise.sources.tables import FOLD_SCORES, TRAINING_LOG, stream_folders, stream_table


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run_stream(frame: DataFrame, staged: str, checkpoint: str) -> None:

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{staged}/batch={batch_id}")

    conf = frame.sparkSession.conf
    chosen = STATE_STORE in conf.getAll
    if not chosen:
        conf.set(STATE_STORE, ROCKSDB)
    try:
        q = (
            frame.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if not chosen:
            conf.unset(STATE_STORE)
    q.awaitTermination()


def _file_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_table(spark, data_dir, table)


# ---- best validation epoch per run ----

BEST_EPOCH_OUT = "run_id long, study_id long, best_epoch int, min_loss double, n_epochs long"
BEST_EPOCH_STATE = "study_id long, epochs string"


def _best_epoch_update(key, pdfs, state):
    """State per run: for each epoch the (logged_at, entry_id, loss) of its latest entry.
    Bounded by the run's epoch count. A repeated entry replaces itself, changing nothing."""
    (run_id,) = key
    study_id, epochs = None, {}
    if state.exists:
        study_id, raw = state.get
        epochs = {int(k): v for k, v in json.loads(raw).items()}
    for pdf in pdfs:
        for row in pdf.itertuples(index=False):
            study_id = int(row.study_id)
            stamp = [int(row.logged_us), int(row.entry_id), float(row.loss)]
            old = epochs.get(int(row.epoch))
            if old is None or stamp[:2] > old[:2]:
                epochs[int(row.epoch)] = stamp
    state.update((study_id, json.dumps({str(k): v for k, v in epochs.items()})))
    best = min(epochs.items(), key=lambda kv: (kv[1][2], kv[0]))
    yield pd.DataFrame({
        "run_id": [run_id], "study_id": [study_id], "best_epoch": [best[0]],
        "min_loss": [best[1][2]], "n_epochs": [len(epochs)],
    })


def stream_best_epoch(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Best validation epoch of every run, maintained while the loss log streams in (late rows
    included). Null/NaN losses are skipped; per epoch the latest entry counts."""
    base = out_path or work_path(spark, "streams", data_tag(data_dir), "best_epoch")
    rows = (
        _file_stream(spark, data_dir, TRAINING_LOG)
        .where((norm_text("set_name") == "validation") & F.col("loss").isNotNull() & ~F.isnan("loss"))
        .select("run_id", "study_id", "epoch", "entry_id", "loss",
                F.unix_micros("logged_at").alias("logged_us"))
    )
    updates = rows.groupBy("run_id").applyInPandasWithState(
        _best_epoch_update, BEST_EPOCH_OUT, BEST_EPOCH_STATE, "update", GroupStateTimeout.NoTimeout
    )
    staged, checkpoint = stream_folders(spark, data_dir, TRAINING_LOG, base)
    _run_stream(updates, staged, checkpoint)
    out = spark.read.parquet(staged)
    latest = Window.partitionBy("run_id").orderBy(F.col("batch").desc())
    return out.withColumn("_r", F.row_number().over(latest)).where("_r = 1").select(
        F.col("run_id").cast("long"), F.col("study_id").cast("long"), F.col("best_epoch").cast("int"),
        F.col("min_loss").cast("double"), F.col("n_epochs").cast("long"),
    )


# ---- held-out accuracy with retries ----

def stream_fold_accuracy(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Held-out accuracy per study, data set, fold and algorithm, maintained as scores stream
    in; a retry replaces the score it supersedes instead of adding to the counts. The state is a
    streaming aggregate: for each scored row its latest retry, and whether that counts and is right
    (small and evenly spread however skewed the studies are). Each batch writes the rows that it
    changed, and the latest of these are counted."""
    # The state of a scored row has its own folder: a checkpoint only fits the query that wrote it.
    base = (out_path or work_path(spark, "streams", data_tag(data_dir), "fold_accuracy")) + "/latest"
    rows = M.with_prediction(
        _file_stream(spark, data_dir, FOLD_SCORES).where(F.col("task").isin("binary", "multiclass"))
    )
    counts = F.coalesce(M.usable() & (F.size("scores") > 0) & ~F.isnan("label"), F.lit(False))
    retry = F.struct("scored_at", "score_id", "data_set", counts.alias("counts"),
                     (counts & (F.col("prediction") == F.col("label"))).alias("correct"))
    latest = rows.groupBy(*M.SCORE_KEY).agg(F.max(retry).alias("retry"))
    staged, checkpoint = stream_folders(spark, data_dir, FOLD_SCORES, base)
    _run_stream(latest, staged, checkpoint)
    last = spark.read.parquet(staged).groupBy(*M.SCORE_KEY).agg(F.max("retry").alias("retry"))
    return last.where("retry.counts").groupBy("study_id", "retry.data_set", "fold_id", "algorithm").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("retry.correct").cast("double")).alias("accuracy")
    ).select(
        F.col("study_id").cast("long"), "data_set", F.col("fold_id").cast("int"), "algorithm", "n_rows", "accuracy",
    )


# ---- DuckDB statements of the final results ----

STREAM_BEST_EPOCH_SQL = """
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC, entry_id DESC) AS rn
    FROM training_log
    WHERE lower(trim(set_name)) = 'validation' AND loss IS NOT NULL AND NOT lower(CAST(loss AS VARCHAR)) LIKE '%nan')
  WHERE rn = 1
)
SELECT CAST(run_id AS BIGINT) AS run_id, CAST(any_value(study_id) AS BIGINT) AS study_id,
       CAST(arg_min(epoch, (loss, epoch)) AS INTEGER) AS best_epoch,
       min(loss)::DOUBLE AS min_loss, CAST(count(*) AS BIGINT) AS n_epochs
FROM v GROUP BY run_id
"""


