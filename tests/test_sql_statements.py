"""Every job that has a DuckDB statement of its result must agree with it row for row."""

from __future__ import annotations

import pytest

from foldwise.plans import  history, neighbors, scores
from foldwise.streaming import jobs as streams
from oracle import compare, same_rows
SLOW = {"pairwise_distance"}


def test_pairwise_distance_small(spark, small_dir):
    got, ref = compare(neighbors.pairwise_distance(spark, small_dir), neighbors.PAIRWISE_DISTANCE_SQL, small_dir)
    assert same_rows(got, ref)


def test_stream_best_epoch_matches_sql(spark, small_dir, tmp_path):
    out = streams.stream_best_epoch(spark, small_dir, out_path=str(tmp_path / "s"))
    got, ref = compare(out, streams.STREAM_BEST_EPOCH_SQL, small_dir)
    assert same_rows(got, ref)


def test_stream_accuracy_equals_batch(spark, small_dir, tmp_path):
    out = streams.stream_fold_accuracy(spark, small_dir, out_path=str(tmp_path / "a"))
    got, ref = compare(out, scores.ACCURACY_SQL, small_dir)
    assert same_rows(got, ref)


def test_stream_restart_counts_nothing_twice(spark, small_dir, tmp_path):
    path = str(tmp_path / "r")
    first = sorted(streams.stream_fold_accuracy(spark, small_dir, out_path=path).collect())
    again = sorted(streams.stream_fold_accuracy(spark, small_dir, out_path=path).collect())
    assert first == again
