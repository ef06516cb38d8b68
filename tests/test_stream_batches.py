"""Stream jobs over tables stored as several part files, one file per micro-batch, so that
state must carry from batch to batch and late rows arrive in later batches."""

from __future__ import annotations

from datetime import datetime

from foldwise.plans import scores
from foldwise.sources import tables
from foldwise.streaming import jobs as streams
from oracle import compare, same_rows


def _parted_copy(spark, src_dir, dst_dir):
    for t in ("training_log", "fold_scores"):
        spark.read.parquet(f"{src_dir}/{t}.parquet").repartition(5).write.parquet(f"{dst_dir}/{t}.parquet")


def test_streams_over_part_files_one_file_per_batch(spark, small_dir, tmp_path, monkeypatch):
    data = str(tmp_path / "data")
    _parted_copy(spark, small_dir, data)
    monkeypatch.setattr(tables, "MAX_FILES_PER_TRIGGER", 1)
    best = streams.stream_best_epoch(spark, data, out_path=str(tmp_path / "best"))
    assert spark.read.parquet(str(tmp_path / "best" / "staged")).select("batch").distinct().count() == 5
    got, ref = compare(best, streams.STREAM_BEST_EPOCH_SQL, small_dir)
    assert same_rows(got, ref)
    acc = streams.stream_fold_accuracy(spark, data, out_path=str(tmp_path / "acc"))
    got, ref = compare(acc, scores.ACCURACY_SQL, small_dir)
    assert same_rows(got, ref)


def test_later_batches_replace_scores_without_python_for_each_row(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "data" / "fold_scores.parquet")
    schema = ("score_id long, study_id long, data_set string, task string, fold_id int, algorithm string, row_id long, "
              "label double, scores array<double>, scored_at timestamp")
    times = [datetime(2024, 1, day) for day in (1, 2, 3)]
    # Made-up scores. Row 1: wrong, then right. Row 2: right, then without a usable score. Row 3: an older retry comes late.
    batches = [
        [(1, [-1.0], times[0]), (2, [1.0], times[0]), (3, [1.0], times[1])],
        [(1, [1.0], times[1]), (2, [float("nan")], times[1]), (3, [-1.0], times[0])],
    ]
    plans = []
    run = streams._run_stream
    monkeypatch.setattr(streams, "_run_stream", lambda frame, *a: (plans.append(frame), run(frame, *a)))
    for i, batch in enumerate(batches):
        rows = [(10 * i + r, 1, "mail", "binary", 0, "knn", r, 1.0, s, t) for r, s, t in batch]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(path)
        got = streams.stream_fold_accuracy(spark, str(tmp_path / "data"), out_path=str(tmp_path / "acc")).collect()
        assert [(r.n_rows, round(r.accuracy, 6)) for r in got] == [[(3, 0.666667)], [(2, 1.0)]][i]
    assert all("InPandas" not in p._jdf.queryExecution().toString() for p in plans)


def test_streams_start_afresh_when_their_table_was_rewritten(spark, small_dir, tmp_path):
    path, out = str(tmp_path / "data" / "training_log.parquet"), str(tmp_path / "best")
    log = spark.read.parquet(f"{small_dir}/training_log.parquet")

    def runs_found():
        return {r.run_id for r in streams.stream_best_epoch(spark, str(tmp_path / "data"), out_path=out).collect()}

    def runs_in(rows):
        valid = rows.where("lower(trim(set_name)) = 'validation' AND loss IS NOT NULL AND NOT isnan(loss)")
        return {r.run_id for r in valid.select("run_id").distinct().collect()}

    def versions():
        return sorted(p.name for p in (tmp_path / "best" / "staged").iterdir())

    first, second, third = (log.where(f"run_id % 3 = {i}") for i in range(3))
    first.write.parquet(path)
    assert runs_found() == runs_in(first)
    second.write.mode("append").parquet(path)
    assert runs_found() == runs_in(first.union(second))
    assert versions() == ["version=0"]
    third.write.mode("overwrite").parquet(path)
    assert runs_found() == runs_in(third)
    assert versions() == ["version=0", "version=1"]
