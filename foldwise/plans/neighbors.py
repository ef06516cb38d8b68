"""Neighbour-based and featureless learners under cross-validation.

Outer folds: rank rows by md5 of '3:' and the id, fold = (rank - 1) mod 3. For each fold the
model trains on the other two folds. One neighbour search at the largest k serves every
fold (as contexts) and every k of a grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.approx_neighbors import approx_knn_join
from foldwise.operators.crossval import (
    TEST_CONTEXT,
    label_counts_by_context,
    majority_label,
    outer_folds,
    search_contexts,
    training_copies,
)
from foldwise.operators.neighbors import (
    knn_join,
    mean_target,
    pair_distances,
    vote_nearest_tie,
    vote_smallest_tie,
)
from foldwise.operators.scaling import apply_array_zscore, array_stats
from foldwise.session import data_tag, work_path
from foldwise.sources.datasets import (
    DIGIT_PIXELS,
    HANDWRITING_PIXELS,
    prepare_digits,
    valid,
    valid_airfoil,
    valid_digits,
    valid_mail,
)
from foldwise.sources.sinks import write_table
from foldwise.sources.tables import HANDWRITING, read_table

NEIGHBOURS = 5


def outer_knn(rows: DataFrame, k: int) -> DataFrame:
    """Neighbours of every row among the rows of the other folds (context = its own fold)."""
    queries = rows.select(F.col("fold_id").alias("ctx"), F.col("row_id").alias("query_id"), "features")
    train = training_copies(rows).select(
        "ctx", F.col("row_id").alias("train_id"), "features", "label"
    )
    return knn_join(queries, train, k, ["ctx"])


def digits_knn_predictions(rows: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    neigh = outer_knn(rows, k)
    return vote_nearest_tie(neigh, ["ctx", "query_id"]).select(
        F.col("query_id").alias("row_id"), F.col("ctx").alias("fold_id"), "prediction"
    )


def featureless_predictions(rows: DataFrame) -> DataFrame:
    """Every row gets the most frequent label of the other folds (smaller label on ties)."""
    majority = majority_label(label_counts_by_context(rows), ["ctx"]).withColumnRenamed(
        "ctx", "fold_id"
    )
    return rows.select("row_id", "fold_id").join(majority, "fold_id")


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-neighbour vote for each held-out digit scan; a tied vote goes to the label holding
    the nearest of the five."""
    rows = outer_folds(valid_digits(spark, data_dir))
    return digits_knn_predictions(rows).select(
        F.col("row_id").cast("long"), F.col("fold_id").cast("int"), F.col("prediction").cast("int")
    )


def knn_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does 5-NN beat the majority-label baseline on digit scans under 3-fold CV?

    One row per fold and algorithm with the test count, correct count and accuracy, written as a
    result table and read back.
    """
    rows = outer_folds(valid_digits(spark, data_dir)).persist()
    truth = rows.select("row_id", "label")
    preds = digits_knn_predictions(rows).withColumn("algorithm", F.lit("knn")).unionByName(
        featureless_predictions(rows).withColumn("algorithm", F.lit("featureless"))
    )
    result = (
        preds.join(truth, "row_id")
        .groupBy("fold_id", "algorithm")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("n_correct"),
        )
        .select(
            F.lit("digits").alias("data_set"),
            F.col("fold_id").cast("int"),
            "algorithm",
            F.col("n_test").cast("long"),
            F.col("n_correct").cast("long"),
            (F.col("n_correct") / F.col("n_test")).alias("accuracy"),
        )
    )
    path = work_path(spark, "results", data_tag(data_dir), "knn_baseline")
    write_table(result, path)
    rows.unpersist()
    return spark.read.parquet(path)


K_GRID = list(range(1, 21))


def featureless_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent training label (smaller on ties) for every held-out mail row."""
    rows = outer_folds(valid_mail(spark, data_dir))
    return featureless_predictions(rows).select(
        F.col("row_id").cast("long"), F.col("fold_id").cast("int"), F.col("prediction").cast("int")
    )


def training_means(rows: DataFrame, value: str = "label") -> DataFrame:
    """Mean of ``value`` over each fold's training part, from per-fold sums (tiny tables)."""
    per_fold = rows.groupBy("fold_id").agg(F.sum(value).alias("s"), F.count(F.lit(1)).alias("n"))
    return (
        training_copies(per_fold)
        .groupBy("ctx")
        .agg((F.sum("s") / F.sum("n")).alias("prediction"))
        .withColumnRenamed("ctx", "fold_id")
    )


def featureless_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training sound level for every held-out airfoil test."""
    rows = outer_folds(valid_airfoil(spark, data_dir).withColumnRenamed("target", "label"))
    return rows.select("row_id", "fold_id").join(training_means(rows), "fold_id").select(
        F.col("row_id").cast("long"), F.col("fold_id").cast("int"),
        F.col("prediction").cast("double"),
    )


def scaled_outer_knn(rows: DataFrame, k: int) -> DataFrame:
    """Neighbours within each outer fold, on features standardised with the mean and
    population sd of that fold's training part (sd 0 counts as 1)."""
    train = training_copies(rows)
    stats = array_stats(train, ["ctx"], population=True)
    q = apply_array_zscore(rows.withColumn("ctx", F.col("fold_id")), stats, on=["ctx"])
    t = apply_array_zscore(train, stats, on=["ctx"])
    return knn_join(
        q.select("ctx", F.col("row_id").alias("query_id"), "features"),
        t.select("ctx", F.col("row_id").alias("train_id"), "features", "label"),
        k,
        ["ctx"],
    )


def knn_classify_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-neighbour vote on mail features standardised with training statistics; a tied vote
    goes to the smaller label."""
    rows = outer_folds(valid_mail(spark, data_dir))
    pred = vote_smallest_tie(scaled_outer_knn(rows, NEIGHBOURS), ["ctx", "query_id"])
    return pred.select(
        F.col("query_id").cast("long").alias("row_id"), F.col("ctx").cast("int").alias("fold_id"),
        F.col("prediction").cast("int"),
    )


def knn_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airfoil sound level predicted as the plain mean target of the 5 nearest training tests."""
    rows = outer_folds(valid_airfoil(spark, data_dir).withColumnRenamed("target", "label"))
    pred = mean_target(scaled_outer_knn(rows, NEIGHBOURS), ["ctx", "query_id"])
    return pred.select(
        F.col("query_id").cast("long").alias("row_id"), F.col("ctx").cast("int").alias("fold_id"),
        F.col("prediction").cast("double"),
    )


def _handwriting_images(spark: SparkSession, data_dir: str) -> DataFrame:
    d = read_table(spark, data_dir, HANDWRITING)
    px = F.col("pixels")
    return d.where(
        (F.size(px) == HANDWRITING_PIXELS) & ~F.exists(px, lambda x: x.isNull())
    ).select(
        F.col("image_id").alias("row_id"), "label", "split",
        F.transform(px, lambda v: v.cast("double") / F.lit(255.0)).alias("features"),
    )


def nearest_training_images(spark: SparkSession, data_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """For each test image, the k nearest labelled training images (ties to the smaller id)."""
    imgs = _handwriting_images(spark, data_dir)
    q = imgs.where(F.col("split") == "test").select(
        F.lit(0).alias("ctx"), F.col("row_id").alias("query_id"), "features"
    )
    t = imgs.where((F.col("split") == "train") & F.col("label").isNotNull()).select(
        F.lit(0).alias("ctx"), F.col("row_id").alias("train_id"), "features",
        F.col("label").cast("int").alias("label"),
    )
    n = knn_join(q, t, k, ["ctx"])
    return n.select(
        F.col("query_id").cast("long"), F.col("rank").cast("int"), F.col("train_id").cast("long"),
        F.col("label").cast("int").alias("train_label"), F.col("distance").cast("double"),
    )


def _handwriting_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Test images as queries and labelled training images as the searched set."""
    imgs = _handwriting_images(spark, data_dir)
    q = imgs.where(F.col("split") == "test").select(F.col("row_id").alias("query_id"), "features")
    t = imgs.where((F.col("split") == "train") & F.col("label").isNotNull()).select(
        F.col("row_id").alias("train_id"), "features", F.col("label").cast("int").alias("label")
    )
    return q, t


def approx_knn_classify(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS, n_probe: int = 8, seed: int = 0
) -> DataFrame:
    """Classify test images by a majority vote of k approximate nearest training images
    (ties to the smallest label). The search probes the ``n_probe`` nearest of about sqrt(n)
    k-means lists instead of comparing every pair, so its cost grows far slower than exact
    search; distances of the returned neighbours are exact."""
    q, t = _handwriting_split(spark, data_dir)
    n = approx_knn_join(q, t, k, n_probe=n_probe, seed=seed)
    # Vote and neighbour count come from one tally, so the search runs once.
    tally = n.groupBy("query_id", "label").agg(F.count(F.lit(1)).alias("votes"))
    return tally.groupBy("query_id").agg(
        F.sum("votes").cast("int").alias("n_neighbours"),
        F.min_by("label", F.struct(-F.col("votes"), F.col("label"))).cast("int").alias("prediction"),
    ).select(F.col("query_id").cast("long").alias("image_id"), "n_neighbours", "prediction")


def pairwise_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance from every unlabelled digit scan to every labelled one.

    The result is by definition the full query x training product; it is computed in
    bounded blocks by ``pair_distances`` rather than as a cross join."""
    d = prepare_digits(spark, data_dir)
    unlabelled = (
        F.col("label").isNull()
        & (F.size("features") == DIGIT_PIXELS)
        & ~F.exists("features", lambda x: x.isNull())
    )
    q = d.where(unlabelled).select(
        F.col("row_id").alias("query_id"), "features"
    )
    t = valid(d).select(F.col("row_id").alias("train_id"), "features")
    return pair_distances(q, t).select(
        F.col("query_id").cast("long"), F.col("train_id").cast("long"), "distance"
    )


def tie_safe(mean: Column) -> Column:
    """A mean score rounded to 12 decimals for comparisons: means that are equal but were
    summed in a different order differ in the last bits, and must still count as a tie."""
    return F.round(mean, 12)


def choose_k(scores: DataFrame, score_col: str) -> DataFrame:
    """Per outer fold: the k of highest mean inner score, the smaller k on ties."""
    inner = scores.where(F.col("vfold") != TEST_CONTEXT).groupBy("outer", "k").agg(
        F.avg(score_col).alias("mean_score")
    )
    chosen = inner.groupBy("outer").agg(
        F.min_by("k", F.struct(-tie_safe(F.col("mean_score")), F.col("k"))).alias("chosen_k")
    )
    return inner.join(chosen, "outer")


def knn_grid_scores(rows: DataFrame, rule: str, k_inner: int, scaled: bool,
                       vote) -> DataFrame:
    q, t = search_contexts(rows, rule, k_inner)
    ctx = ["outer", "vfold"]
    if scaled:
        stats = array_stats(t, ctx, population=True)
        q = apply_array_zscore(q, stats, on=ctx)
        t = apply_array_zscore(t, stats, on=ctx)
    neigh = knn_join(
        q.select(*ctx, F.col("row_id").alias("query_id"), "features"),
        t.select(*ctx, F.col("row_id").alias("train_id"), "features", "label"),
        max(K_GRID), ctx,
    )
    pred = vote(neigh, [*ctx, "query_id"], K_GRID)
    truth = q.select(*ctx, F.col("row_id").alias("query_id"), F.col("label").alias("truth"))
    scored = pred.join(truth, [*ctx, "query_id"])
    acc = scored.groupBy(*ctx, "k").agg(
        F.avg((F.col("prediction") == F.col("truth")).cast("double")).alias("acc")
    )
    return acc


def knn_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour count k in 1..20 chosen per outer fold by inner 5-fold accuracy (ties to the
    smaller k), then the chosen k refitted on the training part and scored on the fold.
    One neighbour search at k = 20 serves all k, folds and the refit."""
    rows = outer_folds(valid_digits(spark, data_dir))
    acc = knn_grid_scores(rows, "hash", 5, scaled=False, vote=vote_nearest_tie).persist()
    choice = choose_k(acc, "acc")
    test = acc.where(F.col("vfold") == TEST_CONTEXT).select("outer", "k", F.col("acc").alias("test"))
    return choice.join(test, ["outer", "k"], "left").select(
        F.col("outer").cast("int").alias("fold_id"), F.col("k").cast("int"),
        F.col("mean_score").alias("mean_validation_accuracy"),
        (F.col("k") == F.col("chosen_k")).alias("chosen"),
        F.when(F.col("k") == F.col("chosen_k"), F.col("test")).alias("test_accuracy"),
    )


def best_param_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outer fold of the digit scans, the neighbour count k in 1..20 with the highest
    unweighted mean of its inner-fold accuracies (the smaller k on ties), with that mean."""
    rows = outer_folds(valid_digits(spark, data_dir))
    acc = knn_grid_scores(rows, "hash", 5, scaled=False, vote=vote_nearest_tie)
    inner = acc.where(F.col("vfold") != TEST_CONTEXT).groupBy("outer", "k").agg(
        F.avg("acc").alias("mean_score")
    )
    best = inner.groupBy("outer").agg(
        F.min_by(F.struct("k", "mean_score"), F.struct(-tie_safe(F.col("mean_score")), F.col("k"))).alias("b")
    )
    return best.select(
        F.col("outer").cast("int").alias("fold_id"), F.col("b.k").cast("int").alias("param_value"),
        F.col("b.mean_score").cast("double").alias("mean_accuracy"),
    )


def knn_grid_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """k in 1..20 chosen by stratified 5-fold accuracy on scaled mail features (scaling fitted
    on each inner training set, ties to the smaller label), then scored on each outer fold."""
    rows = outer_folds(valid_mail(spark, data_dir))
    acc = knn_grid_scores(rows, "stratified", 5, scaled=True, vote=vote_smallest_tie).persist()
    choice = choose_k(acc, "acc").select("outer", "chosen_k").distinct()
    test = acc.where(F.col("vfold") == TEST_CONTEXT)
    return choice.join(test, (test.outer == choice.outer) & (test.k == choice.chosen_k)).select(
        choice.outer.cast("int").alias("fold_id"), F.col("chosen_k").cast("int"),
        F.col("acc").alias("test_accuracy"),
    )


def knn_grid_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """k in 1..20 chosen by mean R squared on 3 contiguous inner folds (scaling fitted on each
    inner training set), then the test mean squared error of each outer fold."""
    rows = outer_folds(valid_airfoil(spark, data_dir).withColumnRenamed("target", "label"))
    return knn_regress_search(rows)


def knn_regress_search(rows: DataFrame) -> DataFrame:
    """Tuned kNN regression over outer folds of ``rows`` (row_id, features, label, fold_id):
    one row per outer fold with the chosen k and the test mean squared error."""
    q, t = search_contexts(rows, "contiguous", 3)
    ctx = ["outer", "vfold"]
    stats = array_stats(t, ctx, population=True)
    q = apply_array_zscore(q, stats, on=ctx)
    t = apply_array_zscore(t, stats, on=ctx)
    neigh = knn_join(
        q.select(*ctx, F.col("row_id").alias("query_id"), "features"),
        t.select(*ctx, F.col("row_id").alias("train_id"), "features", "label"),
        max(K_GRID), ctx,
    )
    pred = mean_target(neigh, [*ctx, "query_id"], K_GRID)
    truth = q.select(*ctx, F.col("row_id").alias("query_id"), F.col("label").alias("truth"))
    scored = pred.join(truth, [*ctx, "query_id"])
    fit = scored.groupBy(*ctx, "k").agg(
        F.sum(F.pow(F.col("prediction") - F.col("truth"), 2)).alias("sse"),
        (F.var_pop("truth") * F.count(F.lit(1))).alias("sst"),
        F.avg(F.pow(F.col("prediction") - F.col("truth"), 2)).alias("mse"),
    ).withColumn("r2", F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst"))).persist()
    choice = choose_k(fit, "r2").select("outer", "chosen_k").distinct()
    test = fit.where(F.col("vfold") == TEST_CONTEXT)
    return choice.join(test, (test.outer == choice.outer) & (test.k == choice.chosen_k)).select(
        choice.outer.cast("int").alias("fold_id"), F.col("chosen_k").cast("int"),
        F.col("mse").alias("test_mse"),
    )


# ---- DuckDB statements of the same results (brute force over all pairs, small inputs) ----

_DIGIT_FOLDS = """
WITH v AS (
  SELECT scan_id AS row_id, label, CAST(pixels AS DOUBLE[]) AS x FROM digit_scans
  WHERE label BETWEEN 0 AND 9 AND len(pixels) = 256
    AND len(list_filter(pixels, lambda p: p IS NULL)) = 0
), f AS (
  SELECT *, (row_number() OVER (ORDER BY md5('3:' || row_id::VARCHAR), row_id) - 1) % 3 AS fold_id
  FROM v
), nn AS (
  SELECT * FROM (
    SELECT q.row_id, q.fold_id, t.label, t.row_id AS train_id,
           row_number() OVER (PARTITION BY q.row_id
             ORDER BY sqrt(list_sum(list_transform(list_zip(q.x, t.x),
                                   lambda p: (p[1] - p[2]) * (p[1] - p[2])))), t.row_id) AS rk
    FROM f q JOIN f t ON q.fold_id <> t.fold_id)
  WHERE rk <= 5
), votes AS (
  SELECT row_id, fold_id, label, count(*) AS n, min(rk) AS best FROM nn GROUP BY ALL
), knn AS (
  SELECT row_id, fold_id, arg_min(label, (-n, best)) AS prediction FROM votes GROUP BY ALL
), counts AS (
  SELECT o.fold_id, f.label, count(*) AS n FROM f, range(3) o(fold_id)
  WHERE f.fold_id <> o.fold_id GROUP BY ALL
), majority AS (
  SELECT fold_id, arg_min(label, (-n, label)) AS prediction FROM counts GROUP BY fold_id
)
"""

KNN_CLASSIFY_SQL = _DIGIT_FOLDS + """
SELECT CAST(row_id AS BIGINT) AS row_id, CAST(fold_id AS INTEGER) AS fold_id,
       CAST(prediction AS INTEGER) AS prediction
FROM knn
"""

KNN_BASELINE_COMPARISON_SQL = _DIGIT_FOLDS + """
, preds AS (
  SELECT row_id, fold_id, 'knn' AS algorithm, prediction FROM knn
  UNION ALL
  SELECT f.row_id, f.fold_id, 'featureless', m.prediction FROM f JOIN majority m USING (fold_id)
)
SELECT 'digits' AS data_set, CAST(p.fold_id AS INTEGER) AS fold_id, algorithm,
       CAST(count(*) AS BIGINT) AS n_test,
       CAST(sum(CASE WHEN p.prediction = f.label THEN 1 ELSE 0 END) AS BIGINT) AS n_correct,
       (sum(CASE WHEN p.prediction = f.label THEN 1 ELSE 0 END) / count(*))::DOUBLE AS accuracy
FROM preds p JOIN f USING (row_id)
GROUP BY p.fold_id, algorithm
"""

FEATURELESS_CLASSIFY_SQL = """
WITH v AS (
  SELECT mail_id AS row_id, is_spam AS label FROM mail_messages
  WHERE is_spam IN (0, 1) AND COLUMNS(* EXCLUDE (mail_id, is_spam)) IS NOT NULL
), f AS (
  SELECT *, (row_number() OVER (ORDER BY md5('3:' || row_id::VARCHAR), row_id) - 1) % 3 AS fold_id
  FROM v
), counts AS (
  SELECT o.fold_id, f.label, count(*) AS n FROM f, range(3) o(fold_id)
  WHERE f.fold_id <> o.fold_id GROUP BY ALL
), majority AS (
  SELECT fold_id, arg_min(label, (-n, label)) AS prediction FROM counts GROUP BY fold_id
)
SELECT CAST(row_id AS BIGINT) AS row_id, CAST(fold_id AS INTEGER) AS fold_id,
       CAST(prediction AS INTEGER) AS prediction
FROM f JOIN majority USING (fold_id)
"""

FEATURELESS_REGRESS_SQL = """
WITH v AS (
  SELECT test_id AS row_id, sound_db FROM airfoil_tests
  WHERE frequency_hz IS NOT NULL AND angle_deg IS NOT NULL AND chord_m IS NOT NULL
    AND velocity_ms IS NOT NULL AND thickness_m IS NOT NULL AND sound_db IS NOT NULL
), f AS (
  SELECT *, (row_number() OVER (ORDER BY md5('3:' || row_id::VARCHAR), row_id) - 1) % 3 AS fold_id
  FROM v
), m AS (
  SELECT o.fold_id, avg(f.sound_db) AS prediction FROM f, range(3) o(fold_id)
  WHERE f.fold_id <> o.fold_id GROUP BY o.fold_id
)
SELECT CAST(row_id AS BIGINT) AS row_id, CAST(fold_id AS INTEGER) AS fold_id,
       prediction::DOUBLE AS prediction
FROM f JOIN m USING (fold_id)
"""

NEAREST_TRAINING_IMAGES_SQL = """
WITH img AS (
  SELECT image_id, label, split, list_transform(pixels, lambda p: p / 255.0) AS x
  FROM handwriting
  WHERE len(pixels) = 784 AND len(list_filter(pixels, lambda p: p IS NULL)) = 0
), pairs AS (
  SELECT q.image_id AS query_id, t.image_id AS train_id, t.label AS train_label,
         sqrt(list_sum(list_transform(list_zip(q.x, t.x),
              lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
  FROM img q JOIN img t ON q.split = 'test' AND t.split = 'train' AND t.label IS NOT NULL
)
SELECT CAST(query_id AS BIGINT) AS query_id, CAST(rk AS INTEGER) AS rank,
       CAST(train_id AS BIGINT) AS train_id, CAST(train_label AS INTEGER) AS train_label,
       distance::DOUBLE AS distance
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, train_id) AS rk
      FROM pairs)
WHERE rk <= 5
"""

PAIRWISE_DISTANCE_SQL = """
WITH d AS (
  SELECT scan_id, label, CAST(pixels AS DOUBLE[]) AS x FROM digit_scans
  WHERE len(pixels) = 256 AND len(list_filter(pixels, lambda p: p IS NULL)) = 0
)
SELECT CAST(q.scan_id AS BIGINT) AS query_id, CAST(t.scan_id AS BIGINT) AS train_id,
       sqrt(list_sum(list_transform(list_zip(q.x, t.x),
            lambda p: (p[1] - p[2]) * (p[1] - p[2]))))::DOUBLE AS distance
FROM d q JOIN d t ON q.label IS NULL AND t.label BETWEEN 0 AND 9
"""

# Five-neighbour search on features standardised per outer fold with the training rows'
# mean and population sd (sd 0 counts as 1); ``v`` holds row_id, label and feature list x.
_SCALED_NEIGHBOURS = """
, f AS (
  SELECT *, (row_number() OVER (ORDER BY md5('3:' || row_id::VARCHAR), row_id) - 1) % 3 AS fold_id
  FROM v
), long AS (
  SELECT row_id, fold_id, unnest(range(1, len(x) + 1)) AS position, unnest(x) AS v FROM f
), st AS (
  SELECT o.ctx, l.position, avg(l.v) AS mean, stddev_pop(l.v) AS sd
  FROM long l, range(3) o(ctx) WHERE l.fold_id <> o.ctx GROUP BY ALL
), z AS (
  SELECT s.ctx, l.row_id,
         list((l.v - s.mean) / CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END ORDER BY l.position) AS zx
  FROM long l JOIN st s USING (position) GROUP BY s.ctx, l.row_id
), nn AS (
  SELECT * FROM (
    SELECT q.row_id, q.ctx AS fold_id, t.label,
           row_number() OVER (PARTITION BY q.row_id
             ORDER BY sqrt(list_sum(list_transform(list_zip(qz.zx, tz.zx),
                                   lambda p: (p[1] - p[2]) * (p[1] - p[2])))), t.row_id) AS rk
    FROM (SELECT row_id, fold_id AS ctx FROM f) q
    JOIN z qz ON qz.row_id = q.row_id AND qz.ctx = q.ctx
    JOIN f t ON t.fold_id <> q.ctx
    JOIN z tz ON tz.row_id = t.row_id AND tz.ctx = q.ctx)
  WHERE rk <= 5
)
"""

KNN_REGRESS_SQL = """
WITH v AS (
  SELECT test_id AS row_id, sound_db AS label,
         [CAST(frequency_hz AS DOUBLE), angle_deg, chord_m, velocity_ms, thickness_m] AS x
  FROM airfoil_tests
  WHERE frequency_hz IS NOT NULL AND angle_deg IS NOT NULL AND chord_m IS NOT NULL
    AND velocity_ms IS NOT NULL AND thickness_m IS NOT NULL AND sound_db IS NOT NULL
)""" + _SCALED_NEIGHBOURS + """
SELECT CAST(row_id AS BIGINT) AS row_id, CAST(fold_id AS INTEGER) AS fold_id,
       avg(label)::DOUBLE AS prediction
FROM nn GROUP BY row_id, fold_id
"""

# Word shares, character shares and capital-run lengths of mail_messages, in table order.
_MAIL_FEATURES = (
    [f"w{i:02d}" for i in range(1, 49)] + [f"c{i}" for i in range(1, 7)]
    + ["cap_run_avg", "cap_run_max", "cap_run_total"]
)

KNN_CLASSIFY_SCALED_SQL = f"""
WITH v AS (
  SELECT mail_id AS row_id, is_spam AS label,
         [{", ".join(f"CAST({c} AS DOUBLE)" for c in _MAIL_FEATURES)}] AS x
  FROM mail_messages
  WHERE is_spam IN (0, 1) AND COLUMNS(* EXCLUDE (mail_id, is_spam)) IS NOT NULL
)""" + _SCALED_NEIGHBOURS + """
, votes AS (SELECT row_id, fold_id, label, count(*) AS n FROM nn GROUP BY ALL)
SELECT CAST(row_id AS BIGINT) AS row_id, CAST(fold_id AS INTEGER) AS fold_id,
       CAST(arg_min(label, (-n, label)) AS INTEGER) AS prediction
FROM votes GROUP BY row_id, fold_id
"""

# k in 1..20 for digit scans: 5 inner folds per outer training part by md5('<fold>:' || id),
# the nearest-member tie rule, then the chosen k refitted on the whole training part.
KNN_CV_SQL = """
WITH v AS (
  SELECT scan_id AS row_id, label, CAST(pixels AS DOUBLE[]) AS x FROM digit_scans
  WHERE label BETWEEN 0 AND 9 AND len(pixels) = 256
    AND len(list_filter(pixels, lambda p: p IS NULL)) = 0
), f AS (
  SELECT *, (row_number() OVER (ORDER BY md5('3:' || row_id::VARCHAR), row_id) - 1) % 3 AS fold_id
  FROM v
), tr AS (
  SELECT o.ofold, f.row_id, f.label, f.x,
         (row_number() OVER (PARTITION BY o.ofold
            ORDER BY md5(o.ofold::VARCHAR || ':' || f.row_id::VARCHAR), f.row_id) - 1) % 5 AS inner
  FROM f, range(3) o(ofold) WHERE f.fold_id <> o.ofold
), pairs AS (
  SELECT q.ofold, q.inner AS vfold, q.row_id, q.label AS truth, t.label, t.row_id AS train_id,
         q.x AS qx, t.x AS tx
  FROM tr q JOIN tr t ON q.ofold = t.ofold AND t.inner <> q.inner
  UNION ALL
  SELECT q.fold_id, -1, q.row_id, q.label, t.label, t.row_id, q.x, t.x
  FROM f q JOIN tr t ON t.ofold = q.fold_id
), nn AS (
  SELECT * FROM (
    SELECT ofold, vfold, row_id, truth, label,
           row_number() OVER (PARTITION BY ofold, vfold, row_id
             ORDER BY sqrt(list_sum(list_transform(list_zip(qx, tx),
                                   lambda p: (p[1] - p[2]) * (p[1] - p[2])))), train_id) AS rk
    FROM pairs)
  WHERE rk <= 20
), votes AS (
  SELECT ofold, vfold, row_id, truth, g.k, label, count(*) AS n, min(rk) AS best
  FROM nn JOIN range(1, 21) g(k) ON rk <= g.k GROUP BY ALL
), pred AS (
  SELECT ofold, vfold, row_id, truth, k, arg_min(label, (-n, best)) AS p FROM votes GROUP BY ALL
), acc AS (
  SELECT ofold, vfold, k, avg(CASE WHEN p = truth THEN 1.0 ELSE 0.0 END) AS a
  FROM pred GROUP BY ALL
), inner_mean AS (
  SELECT ofold, k, avg(a) AS m FROM acc WHERE vfold >= 0 GROUP BY ALL
), chosen AS (
  SELECT ofold, arg_min(k, (-round(m, 12), k)) AS ck FROM inner_mean GROUP BY ofold
)
SELECT CAST(i.ofold AS INTEGER) AS fold_id, CAST(i.k AS INTEGER) AS k,
       i.m::DOUBLE AS mean_validation_accuracy, (i.k = c.ck) AS chosen,
       CASE WHEN i.k = c.ck THEN t.a END::DOUBLE AS test_accuracy
FROM inner_mean i JOIN chosen c USING (ofold)
LEFT JOIN acc t ON t.ofold = i.ofold AND t.k = i.k AND t.vfold = -1
"""

# k in 1..20 for airfoil: 3 contiguous inner folds by id in each outer training part,
# features scaled on each (inner) training set, k chosen by mean R squared.
KNN_GRID_REGRESS_SQL = """
WITH v AS (
  SELECT test_id AS row_id, sound_db AS label,
         [CAST(frequency_hz AS DOUBLE), angle_deg, chord_m, velocity_ms, thickness_m] AS x
  FROM airfoil_tests
  WHERE frequency_hz IS NOT NULL AND angle_deg IS NOT NULL AND chord_m IS NOT NULL
    AND velocity_ms IS NOT NULL AND thickness_m IS NOT NULL AND sound_db IS NOT NULL
), f AS (
  SELECT *, (row_number() OVER (ORDER BY md5('3:' || row_id::VARCHAR), row_id) - 1) % 3 AS fold_id
  FROM v
), tr AS (
  SELECT o.ofold, f.row_id, f.label, f.x,
         row_number() OVER (PARTITION BY o.ofold ORDER BY f.row_id) AS rnk,
         count(*) OVER (PARTITION BY o.ofold) AS n
  FROM f, range(3) o(ofold) WHERE f.fold_id <> o.ofold
), tri AS (
  SELECT *, CASE WHEN rnk <= (n % 3) * (n // 3 + 1) THEN (rnk - 1) // (n // 3 + 1)
                 ELSE (n % 3) + (rnk - 1 - (n % 3) * (n // 3 + 1)) // greatest(n // 3, 1) END AS inner_fold
  FROM tr
), ctx_rows AS (
  SELECT ofold, i.vf AS vfold, row_id, label, x, (inner_fold = i.vf) AS is_query
  FROM tri, range(3) i(vf)
  UNION ALL
  SELECT ofold, -1, row_id, label, x, false FROM tri
  UNION ALL
  SELECT fold_id, -1, row_id, label, x, true FROM f
), e AS (
  SELECT ofold, vfold, row_id, is_query, label,
         unnest(range(1, 6)) AS position, unnest(x) AS xv
  FROM ctx_rows
), st AS (
  SELECT ofold, vfold, position, avg(xv) AS mean, stddev_pop(xv) AS sd
  FROM e WHERE NOT is_query GROUP BY ALL
), z AS (
  SELECT e.ofold, e.vfold, e.row_id, e.is_query, e.label,
         list((e.xv - s.mean) / CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END ORDER BY e.position) AS zx
  FROM e JOIN st s USING (ofold, vfold, position)
  GROUP BY e.ofold, e.vfold, e.row_id, e.is_query, e.label
), nn AS (
  SELECT * FROM (
    SELECT q.ofold, q.vfold, q.row_id, q.label AS truth, t.label,
           row_number() OVER (PARTITION BY q.ofold, q.vfold, q.row_id
             ORDER BY sqrt(list_sum(list_transform(list_zip(q.zx, t.zx),
                                   lambda p: (p[1] - p[2]) * (p[1] - p[2])))), t.row_id) AS rk
    FROM z q JOIN z t ON q.ofold = t.ofold AND q.vfold = t.vfold AND q.is_query AND NOT t.is_query)
  WHERE rk <= 20
), pred AS (
  SELECT ofold, vfold, row_id, truth, g.k, avg(label) AS p
  FROM nn JOIN range(1, 21) g(k) ON rk <= g.k GROUP BY ALL
), fit AS (
  SELECT ofold, vfold, k, sum((p - truth) * (p - truth)) AS sse,
         var_pop(truth) * count(*) AS sst, avg((p - truth) * (p - truth)) AS mse
  FROM pred GROUP BY ALL
), inner_mean AS (
  SELECT ofold, k, avg(CASE WHEN sst > 0 THEN 1 - sse / sst END) AS m
  FROM fit WHERE vfold >= 0 GROUP BY ALL
), chosen AS (
  SELECT ofold, arg_min(k, (-round(m, 12), k)) AS ck FROM inner_mean GROUP BY ofold
)
SELECT CAST(c.ofold AS INTEGER) AS fold_id, CAST(c.ck AS INTEGER) AS chosen_k,
       t.mse::DOUBLE AS test_mse
FROM chosen c JOIN fit t ON t.ofold = c.ofold AND t.k = c.ck AND t.vfold = -1
"""

# k in 1..20 for mail: 5 stratified inner folds (per label, contiguous by id) in each outer
# training part, features scaled on each (inner) training set, ties to the smallest label.
KNN_GRID_CLASSIFY_SQL = f"""
WITH v AS (
  SELECT mail_id AS row_id, is_spam AS label,
         [{", ".join(f"CAST({c} AS DOUBLE)" for c in _MAIL_FEATURES)}] AS x
  FROM mail_messages
  WHERE is_spam IN (0, 1) AND COLUMNS(* EXCLUDE (mail_id, is_spam)) IS NOT NULL
), f AS (
  SELECT *, (row_number() OVER (ORDER BY md5('3:' || row_id::VARCHAR), row_id) - 1) % 3 AS fold_id
  FROM v
), tr AS (
  SELECT o.ofold, f.row_id, f.label, f.x,
         row_number() OVER (PARTITION BY o.ofold, f.label ORDER BY f.row_id) AS rnk,
         count(*) OVER (PARTITION BY o.ofold, f.label) AS n
  FROM f, range(3) o(ofold) WHERE f.fold_id <> o.ofold
), tri AS (
  SELECT *, CASE WHEN rnk <= (n % 5) * (n // 5 + 1) THEN (rnk - 1) // (n // 5 + 1)
                 ELSE (n % 5) + (rnk - 1 - (n % 5) * (n // 5 + 1)) // greatest(n // 5, 1) END AS inner_fold
  FROM tr
), ctx_rows AS (
  SELECT ofold, i.vf AS vfold, row_id, label, x, (inner_fold = i.vf) AS is_query
  FROM tri, range(5) i(vf)
  UNION ALL
  SELECT ofold, -1, row_id, label, x, false FROM tri
  UNION ALL
  SELECT fold_id, -1, row_id, label, x, true FROM f
), e AS (
  SELECT ofold, vfold, row_id, is_query, label,
         unnest(range(1, len(x) + 1)) AS position, unnest(x) AS xv
  FROM ctx_rows
), st AS (
  SELECT ofold, vfold, position, avg(xv) AS mean, stddev_pop(xv) AS sd
  FROM e WHERE NOT is_query GROUP BY ALL
), z AS (
  SELECT e.ofold, e.vfold, e.row_id, e.is_query, e.label,
         list((e.xv - s.mean) / CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END ORDER BY e.position) AS zx
  FROM e JOIN st s USING (ofold, vfold, position)
  GROUP BY e.ofold, e.vfold, e.row_id, e.is_query, e.label
), nn AS (
  SELECT * FROM (
    SELECT q.ofold, q.vfold, q.row_id, q.label AS truth, t.label,
           row_number() OVER (PARTITION BY q.ofold, q.vfold, q.row_id
             ORDER BY sqrt(list_sum(list_transform(list_zip(q.zx, t.zx),
                                   lambda p: (p[1] - p[2]) * (p[1] - p[2])))), t.row_id) AS rk
    FROM z q JOIN z t ON q.ofold = t.ofold AND q.vfold = t.vfold AND q.is_query AND NOT t.is_query)
  WHERE rk <= 20
), votes AS (
  SELECT ofold, vfold, row_id, truth, g.k, label, count(*) AS n
  FROM nn JOIN range(1, 21) g(k) ON rk <= g.k GROUP BY ALL
), pred AS (
  SELECT ofold, vfold, row_id, truth, k, arg_min(label, (-n, label)) AS p FROM votes GROUP BY ALL
), acc AS (
  SELECT ofold, vfold, k, avg(CASE WHEN p = truth THEN 1.0 ELSE 0.0 END) AS a FROM pred GROUP BY ALL
), inner_mean AS (
  SELECT ofold, k, avg(a) AS m FROM acc WHERE vfold >= 0 GROUP BY ALL
), chosen AS (
  SELECT ofold, arg_min(k, (-round(m, 12), k)) AS ck FROM inner_mean GROUP BY ofold
)
SELECT CAST(c.ofold AS INTEGER) AS fold_id, CAST(c.ck AS INTEGER) AS chosen_k,
       t.a::DOUBLE AS test_accuracy
FROM chosen c JOIN acc t ON t.ofold = c.ofold AND t.k = c.ck AND t.vfold = -1
"""

BEST_PARAM_BY_SCORE_SQL = f"""
SELECT fold_id, k AS param_value, mean_validation_accuracy AS mean_accuracy
FROM ({KNN_CV_SQL}) WHERE chosen
"""
