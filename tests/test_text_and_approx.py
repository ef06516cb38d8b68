"""Delimited-text scans and the approximate neighbour search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from foldwise.operators.approx_neighbors import approx_knn_join, recall_at_k
from foldwise.operators.neighbors import knn_join
from foldwise.sources.text import drop_empty_columns, scan_headerless, scan_with_header


def test_headerless_drops_trailing_empty_column(spark, tmp_path):
    path = tmp_path / "rows.txt"
    # Lines end in the separator, as some exports do; one value is negative, one huge.
    path.write_text("1 800 0.5 -2.25 \n2 250 1.0E7 3.0 \n3 16000 0.0 0.125 \n")
    df = scan_headerless(spark, str(path), sep=" ")
    assert df.columns == ["_c0", "_c1", "_c2", "_c3"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "bigint", "double", "double"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, 800, 0.5, -2.25), (2, 250, 1.0e7, 3.0), (3, 16000, 0.0, 0.125)]


def test_headerless_keeps_columns_with_some_values(spark, tmp_path):
    path = tmp_path / "rows.txt"
    path.write_text("1 2\n3\n")
    df = scan_headerless(spark, str(path), sep=" ")
    assert df.columns == ["_c0", "_c1"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, 2), (3, None)]


def test_with_header_infers_types_and_reads_empty_as_null(spark, tmp_path):
    path = tmp_path / "rows.tsv"
    path.write_text("id\tcount\tvalue\n5000000000\t7\t1.5\n5000000001\t8\t\n")
    df = scan_with_header(spark, str(path), sep="\t")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("id", "bigint"), ("count", "int"), ("value", "double")
    ]
    assert sorted(tuple(r) for r in df.collect()) == [(5000000000, 7, 1.5), (5000000001, 8, None)]


def test_drop_empty_columns_on_all_null_table(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "a int, b string")
    assert drop_empty_columns(df).columns == ["a"]


def _points(spark, seed: int):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 4)) * 5
    # Six clusters of training points, one of them holding half the rows (a hot list),
    # plus an exact duplicate of a training point among the queries.
    sizes = [150, 30, 30, 30, 30, 30]
    xs = np.concatenate([c + rng.normal(size=(n, 4)) for c, n in zip(centres, sizes)])
    labels = np.concatenate([np.full(n, i % 3) for i, n in enumerate(sizes)])
    qs = np.concatenate([centres + rng.normal(size=(6, 4)) for _ in range(8)] + [xs[:1]])
    train = spark.createDataFrame(
        [(int(i), [float(v) for v in x], int(y)) for i, (x, y) in enumerate(zip(xs, labels))],
        "train_id long, features array<double>, label int",
    )
    queries = spark.createDataFrame(
        [(int(1000 + i), [float(v) for v in x]) for i, x in enumerate(qs)],
        "query_id long, features array<double>",
    )
    return queries, train, xs


def _brute_force(queries, xs, k):
    out = {}
    for r in queries.collect():
        d = np.sqrt(((xs - np.asarray(r["features"])) ** 2).sum(axis=1))
        order = np.lexsort((np.arange(len(xs)), d))[:k]
        out[r["query_id"]] = [int(i) for i in order]
    return out


def test_approx_search_with_every_list_probed_is_exact(spark):
    queries, train, xs = _points(spark, 1)
    got = approx_knn_join(queries, train, 5, n_lists=6, n_probe=6, seed=2)
    rows = got.orderBy("query_id", "rank").collect()
    found = {}
    for r in rows:
        found.setdefault(r["query_id"], []).append(r["train_id"])
    assert found == _brute_force(queries, xs, 5)


def test_approx_search_recall_and_distances(spark):
    queries, train, xs = _points(spark, 3)
    approx = approx_knn_join(queries, train, 5, n_lists=6, n_probe=2, seed=4)
    exact = knn_join(
        queries.withColumn("c", F.lit(0)), train.withColumn("c", F.lit(0)), 5, ["c"]
    ).drop("c")
    recall = recall_at_k(approx, exact).agg(F.avg("recall")).first()[0]
    assert recall >= 0.9
    # Every returned distance is the true distance of that pair.
    for r in approx.collect():
        q = np.asarray(queries.where(F.col("query_id") == r["query_id"]).first()["features"])
        assert abs(np.sqrt(((xs[r["train_id"]] - q) ** 2).sum()) - r["distance"]) < 1e-9


def test_approx_classify_stays_close_to_exact_on_handwriting(spark, mid_dir):
    from foldwise.operators.neighbors import vote_smallest_tie
    from foldwise.plans import neighbors as N

    q, t = N._handwriting_split(spark, mid_dir)
    exact = knn_join(q.withColumn("c", F.lit(0)), t.withColumn("c", F.lit(0)), 5, ["c"]).drop("c")
    approx = approx_knn_join(q, t, 5)
    assert recall_at_k(approx, exact).agg(F.avg("recall")).first()[0] >= 0.9
    truth = N._handwriting_images(spark, mid_dir).select(
        F.col("row_id").alias("query_id"), F.col("label").alias("truth")
    )

    def accuracy(pred):
        return pred.join(truth, "query_id").agg(
            F.avg((F.col("prediction") == F.col("truth")).cast("double"))
        ).first()[0]

    got = N.approx_knn_classify(spark, mid_dir).withColumnRenamed("image_id", "query_id")
    assert got.count() == q.count()
    assert got.where(~F.col("n_neighbours").between(1, 5)).count() == 0
    assert abs(accuracy(got) - accuracy(vote_smallest_tie(exact, ["query_id"]))) <= 0.02


def test_headerless_reads_gzip_text(spark, tmp_path):
    import gzip

    path = tmp_path / "rows.txt.gz"
    lines = "".join(f"{i} {i * 0.5} \n" for i in range(1, 201))
    with gzip.open(path, "wt") as fh:
        fh.write(lines)
    df = scan_headerless(spark, str(path), sep=" ")
    assert df.columns == ["_c0", "_c1"]
    assert df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(tuple(r) for r in df.collect()) == [(i, i * 0.5) for i in range(1, 201)]
