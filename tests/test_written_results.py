"""Result tables and quarantines that jobs leave behind, and the width of the mail network."""

from foldwise.plans import ingest, neighbors, networks
from foldwise.session import data_tag, work_path


def test_baseline_comparison_is_written(spark, small_dir):
    got = neighbors.knn_baseline_comparison(spark, small_dir)
    written = spark.read.parquet(work_path(spark, "results", data_tag(small_dir), "knn_baseline"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, written.collect()))
    assert got.groupBy("algorithm").count().where("count = 3").count() == 2


def test_quarantine_holds_each_entry_once(spark, small_dir, tmp_path):
    clean = ingest.ingest_training_log(spark, small_dir, str(tmp_path))
    bad = spark.read.parquet(f"{tmp_path}/quarantine")
    assert bad.count() == bad.select("entry_id").distinct().count() > 0
    assert clean.join(bad, "entry_id", "left_semi").isEmpty()


def test_mail_network_has_an_input_for_every_feature(spark, small_dir, monkeypatch):
    seen = []
    fit = networks.train

    def train(rows, specs, **options):
        seen.append(specs[0].layers)
        return fit(rows, specs, **options)

    monkeypatch.setattr(networks, "train", train)
    scores = networks.mlp_binary(spark, small_dir)
    assert seen == [[57, 100, 1]]
    assert scores.where("prediction = 1").count() > 0 and scores.where("prediction = 0").count() > 0
