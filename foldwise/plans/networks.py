"""Dense-network jobs: fixed-weight scoring, binary / regression / ten-class training, early
stopping by cross-validated loss curves, and nested searches over depth and optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import argmax_first, dot, signed_label
from foldwise.operators import folds as FO
from foldwise.operators.crossval import outer_folds, training_copies
from foldwise.operators.learning import (
    Config,
    early_stopping,
    final_test_loss,
    held_out_scores,
    kept_width,
    outer_copies,
    standardise_whole,
    train_test_copy,
)
from foldwise.operators.scaling import apply_array_zscore, array_stats
from foldwise.operators.trainer import ModelSpec, train
from foldwise.session import data_tag, work_path
from foldwise.sources import datasets as D
from foldwise.sources.sinks import write_table
from foldwise.sources.tables import CANDIDATES, NET_LAYERS, read_table

LINEAR_SCORE_NET = 1
MAIL_LINEAR_NET = 4
HANDWRITING_DEEP_NET = 7


# ---- fixed networks from net_layers ----

def _layers(spark: SparkSession, data_dir: str, net_id: int) -> list[tuple]:
    """The dense layers of one network, in order. A network is a handful of rows whose size is
    set by its layer widths, never by the data, so it is read to the driver and broadcast."""
    rows = (
        read_table(spark, data_dir, NET_LAYERS)
        .where(F.col("net_id") == net_id)
        .select("layer_index", "weights", "bias", "activation")
        .orderBy("layer_index")
        .collect()
    )
    return [(np.array(r["weights"], dtype=np.float64), np.array(r["bias"], dtype=np.float64),
             r["activation"]) for r in rows]


def linear_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """f = x.w + b for every scan with 256 non-null pixels, with the one-layer net 1. The layer
    row is joined to the scans (one row, broadcast) and the product stays a JVM expression."""
    layer = read_table(spark, data_dir, NET_LAYERS).where(F.col("net_id") == LINEAR_SCORE_NET).select(
        F.get(F.col("weights"), 0).alias("_w"), F.get(F.col("bias"), 0).alias("_b")
    )
    scans = read_table(spark, data_dir, D.DIGITS).where(
        (F.size("pixels") == D.DIGIT_PIXELS) & ~F.exists("pixels", lambda x: x.isNull())
    )
    return scans.crossJoin(F.broadcast(layer)).select(
        F.col("scan_id").cast("long"), (dot("pixels", "_w") + F.col("_b")).alias("score")
    )


def mlp_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten class scores of every handwriting image from the fixed ReLU net 7 (input pixels/255),
    computed in Arrow batches with the layers broadcast."""
    layers = _layers(spark, data_dir, HANDWRITING_DEEP_NET)
    bc = spark.sparkContext.broadcast(layers)

    def run(batches):
        net = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack(pdf["pixels"].to_numpy()).astype(np.float64) / 255.0
            h = X
            for W, b, act in net:
                h = h @ W.T + b
                if act == "relu":
                    h = np.maximum(h, 0.0)
            yield pdf[["image_id"]].assign(scores=list(h))

    imgs = read_table(spark, data_dir, D.HANDWRITING).where(F.size("pixels") == D.HANDWRITING_PIXELS)
    return imgs.select("image_id", "pixels").mapInPandas(run, "image_id long, scores array<double>")


def logistic_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gradient of ln(1 + exp(-y f)) of the fixed linear net 4 over the valid mail rows,
    position 0 for the intercept. One pass: per-row gradient arrays summed per position by a
    partially aggregated group-by."""
    layer = read_table(spark, data_dir, NET_LAYERS).where(F.col("net_id") == MAIL_LINEAR_NET).select(
        F.get(F.col("weights"), 0).alias("_w"), F.get(F.col("bias"), 0).alias("_b")
    )
    rows = D.valid_mail(spark, data_dir).crossJoin(F.broadcast(layer))
    y = signed_label("label").cast("double")
    f = dot("features", "_w") + F.col("_b")
    coef = -y / (1 + F.exp(y * f))
    per_row = rows.select(F.concat(F.array(coef), F.transform("features", lambda x: coef * x)).alias("g"))
    return per_row.select(F.posexplode("g").alias("position", "v")).groupBy("position").agg(
        F.avg("v").alias("gradient")
    ).select(F.col("position").cast("int"), "gradient")


# ---- training jobs ----

def _mail_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = D.valid_mail(spark, data_dir).withColumn("target", signed_label("label").cast("double"))
    return outer_folds(rows)


def _net_spec(layers, loss, epochs, step, batch, **kw) -> ModelSpec:
    kw.setdefault("model_id", 0)
    return ModelSpec(layers=list(layers), loss=loss, epochs=epochs, step=step, batch_size=batch, **kw)


def mlp_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary ReLU network [57, 100, 1] on z-scored mail (15 epochs, batch 50, step 0.15,
    seeded start) trained on folds 1 and 2; score and prediction of every fold-0 row. A constant
    feature is only centred, so the network keeps an input for it."""
    mail = _mail_binary(spark, data_dir)
    rows = apply_array_zscore(mail, array_stats(mail))
    data = train_test_copy(rows).persist()
    width = kept_width(data)
    spec = _net_spec([width, 100, 1], "logistic", 15, 0.15, 50)
    result = train(data, [spec], record_loss=False)
    s = held_out_scores(data, result)
    score = F.get("scores", 0)
    return s.select(F.col("row_id").cast("long"), score.alias("score"),
                    (score > 0).cast("int").alias("prediction"))


BINARY_NETWORKS = {  # name: (hidden layers, epochs, step)
    "shallow": ([100], 15, 0.15),
    "deep": ([100, 10, 5], 20, 0.5),
}


def _early_stopped_accuracy(spark, copies, configs, k_inner, binary: bool) -> DataFrame:
    es = early_stopping(copies, configs, k_inner)
    scored = held_out_scores(copies, es.refit)
    key_of = {mid: key for key, mid in es.refit_ids.items()}
    pred = (F.when(F.get("scores", 0) > 0, 1.0).otherwise(-1.0) if binary
            else argmax_first("scores").cast("double"))
    acc = scored.groupBy("model_id").agg(F.avg((pred == F.col("target")).cast("double")).alias("acc"))
    rows = [(key_of[r["model_id"]], r["acc"]) for r in acc.collect()]
    return es, dict(rows)


def mlp_binary_cv(spark: SparkSession, data_dir: str, k_inner: int = 3) -> DataFrame:
    """Epoch counts of two binary ReLU networks chosen by 3-fold validation loss inside each
    outer training part (features z-scored on that part), refitted and scored on the fold."""
    copies = outer_copies(_mail_binary(spark, data_dir), k_inner=k_inner).persist()
    width = kept_width(copies)
    configs = []
    for f in range(3):
        for name, (hidden, epochs, step) in BINARY_NETWORKS.items():
            def make(mid, copy, outer, vfold, n_epochs, hidden=hidden, step=step):
                return _net_spec([width, *hidden, 1], "logistic", n_epochs, step, 50,
                                 model_id=mid, copy_id=copy, outer=outer, vfold=vfold)
            configs.append(Config((f, name), f, f, make, epochs))
    es, acc = _early_stopped_accuracy(spark, copies, configs, k_inner, binary=True)
    out = [(k[0], k[1], int(es.best_epoch[k]), float(acc.get(k, float("nan")))) for k in es.best_epoch]
    return spark.createDataFrame(out, "fold_id int, network string, best_epoch int, test_accuracy double")


REGRESSION_NETWORKS = {"linear": [], "deep": [100, 10]}
REGRESSION_EPOCHS, REGRESSION_BATCH, REGRESSION_STEP = 150, 20, 0.025


def _airfoil_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return outer_folds(D.valid_airfoil(spark, data_dir))


def mlp_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and deep regression networks on airfoil tests, features and target z-scored with
    statistics of folds 1 and 2, trained there; standardised predictions for fold 0."""
    copies = outer_copies(_airfoil_rows(spark, data_dir), k_inner=3, scale_target=True)
    data = copies.where(F.col("copy_id") == 0).persist()
    width = kept_width(data)
    specs = [
        _net_spec([width, *hidden, 1], "square", REGRESSION_EPOCHS, REGRESSION_STEP, REGRESSION_BATCH,
                  model_id=i, outer=0, tags={"network": name})
        for i, (name, hidden) in enumerate(REGRESSION_NETWORKS.items())
    ]
    result = train(data, specs, record_loss=False)
    names = F.create_map(*[x for s in specs for x in (F.lit(s.model_id), F.lit(s.tags["network"]))])
    return held_out_scores(data, result).select(
        names[F.col("model_id")].alias("network"), F.col("row_id").cast("long"),
        F.get("scores", 0).alias("prediction"),
    )


def mlp_early_stopping(spark: SparkSession, data_dir: str, k_inner: int = 3) -> DataFrame:
    """Per outer fold and network: train on 3 inner folds to 150 epochs, take the first epoch
    of least mean validation loss, refit for best epoch + 1 epochs and report the test square
    loss (target z-scored on the training part). The loss curves are written out."""
    copies = outer_copies(_airfoil_rows(spark, data_dir), k_inner=k_inner, scale_target=True).persist()
    width = kept_width(copies)
    configs = []
    for f in range(3):
        for name, hidden in REGRESSION_NETWORKS.items():
            def make(mid, copy, outer, vfold, n_epochs, hidden=hidden):
                return _net_spec([width, *hidden, 1], "square", n_epochs, REGRESSION_STEP,
                                 REGRESSION_BATCH, model_id=mid, copy_id=copy, outer=outer, vfold=vfold)
            configs.append(Config((f, name), f, f, make, REGRESSION_EPOCHS))
    es = early_stopping(copies, configs, k_inner)
    curves = [(k[0], k[1], e, a, v) for k, pts in es.curves.items() for e, a, v in pts]
    curve_df = spark.createDataFrame(
        curves, "fold_id int, network string, epoch int, subtrain_loss double, validation_loss double"
    )
    write_table(curve_df, work_path(spark, "loss_curves", data_tag(data_dir), "mlp_early_stopping"),
                ["fold_id"])
    test = final_test_loss(es.refit)
    out = [(k[0], k[1], int(es.best_epoch[k]), float(test[mid])) for k, mid in es.refit_ids.items()]
    return spark.createDataFrame(out, "fold_id int, network string, best_epoch int, test_square_loss double")


MULTICLASS_NETWORKS = {"linear": [], "deep": [100, 10]}
MULTICLASS_EPOCHS, MULTICLASS_BATCH, MULTICLASS_STEP = 100, 20, 0.1


def _handwriting_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled images with pixels / 255; the 'test' split is the held-out fold 0."""
    rows = D.valid_handwriting(spark, data_dir)
    return rows.select(
        "row_id", "features", F.col("label").cast("double").alias("target"),
        F.when(F.col("split") == "test", 0).otherwise(1).alias("fold_id"),
    )


def _predictions(data: DataFrame, result, name_of: dict, name_col: str, name_type: str) -> DataFrame:
    names = F.create_map(*[x for m, n in name_of.items() for x in (F.lit(m), F.lit(n))])
    return held_out_scores(data, result).select(
        names[F.col("model_id")].cast(name_type).alias(name_col),
        F.col("row_id").cast("long").alias("image_id"),
        argmax_first("scores").alias("prediction"),
    )


def mlp_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax ('linear') and deep ten-class networks trained on the 'train' split by
    cross-entropy (100 epochs, batch 20, step 0.1); predicted class of each test image."""
    data = train_test_copy(_handwriting_split(spark, data_dir)).persist()
    width = D.HANDWRITING_PIXELS
    specs = [
        _net_spec([width, *hidden, 10], "softmax", MULTICLASS_EPOCHS, MULTICLASS_STEP, MULTICLASS_BATCH,
                  model_id=i, outer=0)
        for i, hidden in enumerate(MULTICLASS_NETWORKS.values())
    ]
    result = train(data, specs, record_loss=False)
    return _predictions(data, result, dict(enumerate(MULTICLASS_NETWORKS)), "network", "string")


DECAY = ("linear", 0.1, 0.001, 50)
# Adam moves every weight by about the step, whatever the gradient: at 0.1 the first steps leave all
# ReLU units of most networks at zero for good, and a tenth of the schedule shows what they can do.
ADAM_DECAYS = (DECAY, ("linear", 0.01, 0.0001, 50))


def _candidate_specs(spark: SparkSession, data_dir: str, where, width: int, n_classes: int = 10, decay=DECAY):
    """Model settings of the candidate rows selected by ``where`` (a fixed table of a few rows)."""
    cands = read_table(spark, data_dir, CANDIDATES).where(where).orderBy("candidate_id").collect()
    out = []
    for c in cands:
        step = decay if c["step_size"] is None else float(c["step_size"])
        kw = {}
        if c["optimizer"] == "momentum":
            kw = {"optimizer": "momentum", "momentum": float(c["momentum"])}
        elif c["optimizer"] == "adam":
            kw = {"optimizer": "adam", "beta1": float(c["beta1"]), "beta2": float(c["beta2"])}
        out.append((c, [width, *list(c["hidden_layers"] or []), n_classes], step,
                    int(c["batch_size"] or 20), int(c["max_epochs"] or 100), kw))
    return out


def _optimizer_job(spark: SparkSession, data_dir: str, optimizer: str, decays=(DECAY,)) -> DataFrame:
    data = train_test_copy(_handwriting_split(spark, data_dir)).persist()
    specs, name_of = [], {}
    for decay in decays:
        for c, layers, step, batch, epochs, kw in _candidate_specs(
            spark, data_dir, F.col("optimizer") == optimizer, D.HANDWRITING_PIXELS, decay=decay
        ):
            name_of[len(specs)] = (float(decay[1]), int(c["candidate_id"]))
            specs.append(_net_spec(layers, "softmax", epochs, step, batch, model_id=len(specs), outer=0, **kw))
    result = train(data, specs, record_loss=False)
    found = _predictions(data, result, {m: m for m in name_of}, "model", "int")
    names = F.create_map(*[x for m, (step, c) in name_of.items()
                           for x in (F.lit(m), F.struct(F.lit(step).alias("first_step"), F.lit(c).cast("long").alias("candidate_id")))])
    return found.select(names[F.col("model")].alias("name"), "image_id", "prediction").select("name.*", "image_id", "prediction")


def mlp_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep ten-class network per momentum candidate: v = mu v + g, w = w - eta v, with v
    cleared every epoch and eta falling linearly from 0.1 to 0.001 over 50 epochs."""
    return _optimizer_job(spark, data_dir, "momentum").drop("first_step")


def mlp_adam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep ten-class network per Adam candidate (bias-corrected, eps 1e-8, state cleared every
    epoch), with a step falling linearly over 50 epochs from 0.1 and from a tenth of that."""
    return _optimizer_job(spark, data_dir, "adam", ADAM_DECAYS)


# ---- nested searches ----

SEARCH_STAGE = 10  # copy ids of the candidate-selection stage start here


def _search_copies(rows: DataFrame, k_outer: int, k_middle: int, k_inner: int) -> DataFrame:
    """Copies for a nested search. For outer fold f and middle fold m, copy 10 + f k_middle + m
    holds f's training part with hold = middle fold and inner folds inside the rows outside m;
    copies 0..k_outer-1 hold all rows with inner folds inside each outer training part."""
    part = training_copies(rows.select("row_id", "features", "target", "fold_id"), ctx_col="outer")
    part = FO.kfold_assign(part, "row_id", k_middle, seed=F.col("outer"), partition_cols=["outer"],
                           fold_col="middle")
    per_m = part.withColumn("m", F.explode(F.sequence(F.lit(0), F.lit(k_middle - 1))))
    fit_rows = per_m.where(F.col("middle") != F.col("m"))
    inner = FO.kfold_assign(
        fit_rows.select("outer", "m", "row_id"), "row_id", k_inner,
        seed=F.concat(F.col("outer").cast("string"), F.lit("-"), F.col("m").cast("string")),
        partition_cols=["outer", "m"], fold_col="inner",
    )
    stage_a = per_m.join(inner, ["outer", "m", "row_id"], "left").select(
        (F.lit(SEARCH_STAGE) + F.col("outer") * k_middle + F.col("m")).cast("int").alias("copy_id"),
        "row_id", "features", "target", F.col("middle").cast("int").alias("hold"),
        F.coalesce(F.col("inner"), F.lit(-1)).cast("int").alias("inner"),
    )
    stage_b = outer_copies(rows, k_outer=k_outer, k_inner=k_inner, scale_features=False)
    return stage_a.unionByName(stage_b)


def nested_search(spark: SparkSession, data_dir: str, rows: DataFrame, candidates, job: str,
                  k_outer: int = 3, k_middle: int = 2, k_inner: int = 3) -> DataFrame:
    """Nested selection of a ten-class network: for each outer fold, every candidate is fitted
    with early stopping (k_inner folds choose the epoch) on each of k_middle folds' complements
    and scored on the middle fold; the candidate of least mean validation loss (ties to the
    smaller param_number) is refitted the same way on the whole training part and scored on
    the outer fold. Search history and results are written below the work folder."""
    data = _search_copies(rows, k_outer, k_middle, k_inner).persist()

    def maker(layers, step, batch, kw):
        def make(mid, copy, outer, vfold, n_epochs):
            return _net_spec(layers, "softmax", n_epochs, step, batch, model_id=mid, copy_id=copy,
                             outer=outer, vfold=vfold, **kw)
        return make

    configs = []
    for f in range(k_outer):
        for m in range(k_middle):
            for c, layers, step, batch, epochs, kw in candidates:
                configs.append(Config((f, m, int(c["param_number"])), SEARCH_STAGE + f * k_middle + m, m,
                                      maker(layers, step, batch, kw), epochs))
    stage_a = early_stopping(data, configs, k_inner)
    val = final_test_loss(stage_a.refit)
    scores: dict[tuple, list] = {}
    for (f, m, pn), mid in stage_a.refit_ids.items():
        scores.setdefault((f, pn), []).append(val.get(mid, float("nan")))
    mean_val = {k: float(np.mean(v)) for k, v in scores.items()}
    by_param = {int(c["param_number"]): (c, layers, step, batch, epochs, kw)
                for c, layers, step, batch, epochs, kw in candidates}
    winners = {}
    for f in range(k_outer):
        ranked = sorted((mean_val[(f, pn)], pn) for pn in by_param if (f, pn) in mean_val)
        winners[f] = ranked[0][1]
    final = [Config((f,), f, f, maker(*[by_param[winners[f]][i] for i in (1, 2, 3, 5)]),
                    by_param[winners[f]][4]) for f in range(k_outer)]
    stage_b = early_stopping(data, final, k_inner)
    scored = held_out_scores(data, stage_b.refit)
    acc = scored.groupBy("model_id").agg(
        F.avg((argmax_first("scores").cast("double") == F.col("target")).cast("double")).alias("acc")
    ).collect()
    fold_of = {mid: key[0] for key, mid in stage_b.refit_ids.items()}
    test_acc = {fold_of[r["model_id"]]: float(r["acc"]) for r in acc}
    result_rows = [
        (f, pn, mean_val[(f, pn)], pn == winners[f], test_acc.get(f) if pn == winners[f] else None)
        for (f, pn) in sorted(mean_val)
    ]
    history = [(k[0], k[1], k[2], e, a, v) for k, pts in stage_a.curves.items() for e, a, v in pts]
    tag = data_tag(data_dir)
    hist_df = spark.createDataFrame(
        history, "fold_id int, middle_fold int, param_number int, epoch int, subtrain_loss double, "
        "validation_loss double",
    )
    write_table(hist_df, work_path(spark, "search_history", tag, job), ["fold_id"])
    res_df = spark.createDataFrame(
        result_rows,
        "fold_id int, param_number int, validation_loss double, chosen boolean, test_accuracy double",
    )
    path = work_path(spark, "search_results", tag, job)
    write_table(res_df, path)
    data.unpersist()
    return spark.read.parquet(path).select(
        "fold_id", "param_number", "validation_loss", "chosen", "test_accuracy"
    )


def mlp_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested search over 0 to 4 hidden layers of 10 units on z-scored digit scans."""
    rows = standardise_whole(
        outer_folds(D.valid_digits(spark, data_dir).withColumn("target", F.col("label").cast("double")))
    ).persist()
    width = kept_width(rows)
    cands = _candidate_specs(spark, data_dir, F.col("grid_name") == "depth", width)
    return nested_search(spark, data_dir, rows, cands, "mlp_depth_search")


def mlp_optimizer_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested search over momentum and Adam settings (decaying step, state cleared each epoch)
    on handwriting images scaled to [0, 1]."""
    rows = outer_folds(
        D.valid_handwriting(spark, data_dir).withColumn("target", F.col("label").cast("double"))
    ).select("row_id", "features", "target", "fold_id").persist()
    cands = _candidate_specs(spark, data_dir, F.col("grid_name") == "optimizer", D.HANDWRITING_PIXELS)
    return nested_search(spark, data_dir, rows, cands, "mlp_optimizer_search")


# ---- DuckDB statements of the fixed-weight results ----

LINEAR_SCORE_SQL = """
SELECT CAST(d.scan_id AS BIGINT) AS scan_id,
       (list_dot_product(CAST(d.pixels AS DOUBLE[]), l.weights[1]) + l.bias[1])::DOUBLE AS score
FROM digit_scans d, (SELECT weights, bias FROM net_layers WHERE net_id = 1) l
WHERE len(d.pixels) = 256 AND len(list_filter(d.pixels, lambda p: p IS NULL)) = 0
"""

MLP_SCORE_SQL = """
WITH l AS (SELECT layer_index, weights, bias FROM net_layers WHERE net_id = 7),
x AS (
  SELECT image_id, list_transform(pixels, lambda p: CAST(p AS DOUBLE) / 255.0) AS h
  FROM handwriting WHERE len(pixels) = 784
), h1 AS (
  SELECT x.image_id,
         list_transform(l.weights, lambda w, j: greatest(0.0, list_dot_product(w, x.h) + l.bias[j])) AS h
  FROM x, l WHERE l.layer_index = 0
), h2 AS (
  SELECT h1.image_id,
         list_transform(l.weights, lambda w, j: greatest(0.0, list_dot_product(w, h1.h) + l.bias[j])) AS h
  FROM h1, l WHERE l.layer_index = 1
)
SELECT CAST(h2.image_id AS BIGINT) AS image_id,
       list_transform(l.weights, lambda w, j: list_dot_product(w, h2.h) + l.bias[j]) AS scores
FROM h2, l WHERE l.layer_index = 2
"""

# Word shares, character shares and capital-run lengths of mail_messages, in table order.
_MAIL_FEATURES = (
    [f"w{i:02d}" for i in range(1, 49)] + [f"c{i}" for i in range(1, 7)]
    + ["cap_run_avg", "cap_run_max", "cap_run_total"]
)

LOGISTIC_GRADIENT_SQL = f"""
WITH m AS (SELECT weights[1] AS w, bias[1] AS b FROM net_layers WHERE net_id = 4),
v AS (
  SELECT CASE WHEN is_spam = 1 THEN 1.0 ELSE -1.0 END AS y,
         [{", ".join(f"CAST({c} AS DOUBLE)" for c in _MAIL_FEATURES)}] AS x
  FROM mail_messages
  WHERE is_spam IN (0, 1) AND {" AND ".join(f"{c} IS NOT NULL" for c in _MAIL_FEATURES)}
), s AS (
  SELECT y, x, list_dot_product(x, m.w) + m.b AS f FROM v, m
), g AS (
  SELECT unnest(range(0, len(x) + 1)) AS position, unnest(list_prepend(1.0, x)) AS xi, y, f FROM s
)
SELECT CAST(position AS INTEGER) AS position, avg(-y * xi / (1 + exp(y * f)))::DOUBLE AS gradient
FROM g GROUP BY position
"""
