"""Linear logistic regression on the mail data: full-batch gradient descent (fixed or decaying
step), its loss history, mini-batch descent, and epoch counts chosen by cross-validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import argmax_first, signed_label
from foldwise.operators import scaling as S
from foldwise.operators.crossval import outer_folds
from foldwise.operators.learning import (
    Config,
    early_stopping,
    held_out_scores,
    kept_width,
    outer_copies,
    train_test_copy,
)
from foldwise.operators.trainer import REFIT, ModelSpec, train
from foldwise.sources import datasets as D
from foldwise.sources.tables import MAIL, read_table

GD_ITERATIONS = 200
GD_STEP = 0.1
DECAY_ITERATIONS = 100
DECAY_STEP = ("linear", 0.1, 0.001, 50)
SGD_EPOCHS = 50
SGD_BATCH = 10
SGD_STEP = 0.015


def _mail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid mail rows with y = +1 for spam and -1 otherwise, in outer folds."""
    rows = D.valid_mail(spark, data_dir).withColumn("target", signed_label("label").cast("double"))
    return outer_folds(rows)


def _whole_scaled(rows: DataFrame) -> tuple[DataFrame, list[int]]:
    """z-scores over all rows, constant features dropped; also the kept positions (0-based)."""
    stats = S.kept_positions(S.array_stats(rows)).persist()
    kept = [int(i) for i in stats.select("kept").first()["kept"]]
    return S.standardise_dropping_constant(rows, stats), kept


def _gd_spec(width: int, epochs: int, step) -> ModelSpec:
    return ModelSpec(model_id=0, layers=[width, 1], loss="logistic", epochs=epochs, step=step,
                     batch_size=None, init="zeros", outer=-1)


def _weights_frame(spark: SparkSession, data_dir: str, params, kept: list[int]) -> DataFrame:
    names = D.mail_feature_columns(read_table(spark, data_dir, MAIL))
    W, b = params[0], params[1]
    rows = [(0, "intercept", float(b[0]))]
    rows += [(i + 1, names[i], float(W[0, j])) for j, i in enumerate(kept)]
    return spark.createDataFrame(rows, "position int, column_name string, weight double")


def _full_batch(spark: SparkSession, data_dir: str, epochs: int, step) -> DataFrame:
    rows, kept = _whole_scaled(_mail_rows(spark, data_dir))
    data = train_test_copy(rows)
    result = train(data, [_gd_spec(len(kept), epochs, step)], record_loss=False)
    return _weights_frame(spark, data_dir, result.weights[0], kept)


def logreg_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic regression with intercept: 200 full-batch steps of 0.1 from zero on
    whole-table z-scores (constant features dropped). One row per parameter."""
    return _full_batch(spark, data_dir, GD_ITERATIONS, GD_STEP)


def train_step_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """As logreg_gd with 100 iterations and a step falling linearly from 0.1 at iteration 0 to
    0.001 at iteration 50, constant after."""
    return _full_batch(spark, data_dir, DECAY_ITERATIONS, DECAY_STEP)


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean logistic loss on subtrain (folds 1, 2) and validation (fold 0) after every
    iteration of a 200-step full-batch fit on subtrain."""
    rows, kept = _whole_scaled(_mail_rows(spark, data_dir))
    spec = _gd_spec(len(kept), GD_ITERATIONS, GD_STEP)
    spec.outer = 0
    result = train(train_test_copy(rows), [spec])
    h = result.history_frame(spark)
    return h.select(
        F.when(F.col("set_name") == "train", "subtrain").otherwise("validation").alias("set_name"),
        F.col("epoch").cast("int"), F.col("loss").cast("double"),
    )


def logreg_gd_cv(spark: SparkSession, data_dir: str, k_inner: int = 5) -> DataFrame:
    """Iteration count of full-batch logistic regression chosen by 5-fold validation loss in
    each outer training part (features z-scored on that part). One row per outer fold,
    iteration (from 1) and set, with the loss averaged over inner folds and the chosen
    iteration (least mean validation loss, first on ties)."""
    rows = _mail_rows(spark, data_dir)
    copies = outer_copies(rows, k_inner=k_inner).persist()
    width = kept_width(copies)
    specs = []
    for f in range(3):
        for v in range(k_inner):
            s = _gd_spec(width, GD_ITERATIONS, GD_STEP)
            s.model_id, s.copy_id, s.outer, s.vfold = len(specs), f, f, v
            specs.append(s)
    result = train(copies, specs)
    fold_of = {s.model_id: s.outer for s in specs}
    h = result.history_frame(spark)
    fmap = F.create_map(*[x for m, f in fold_of.items() for x in (F.lit(m), F.lit(f))])
    curve = h.withColumn("fold_id", fmap[F.col("model_id")]).groupBy("fold_id", "epoch", "set_name").agg(
        F.avg("loss").alias("loss_value")
    )
    chosen = curve.where(F.col("set_name") == "validation").groupBy("fold_id").agg(
        F.min_by("epoch", F.struct("loss_value", "epoch")).alias("_best")
    )
    return curve.join(chosen, "fold_id").select(
        F.col("fold_id").cast("int"), (F.col("epoch") + 1).cast("int").alias("iteration"),
        "set_name", F.col("loss_value").cast("double"),
        (F.col("_best") + 1).cast("int").alias("chosen_iteration"),
    )


def _sgd_spec(width: int, epochs: int) -> ModelSpec:
    return ModelSpec(model_id=0, layers=[width, 1], loss="logistic", epochs=epochs, step=SGD_STEP,
                     batch_size=SGD_BATCH, grad_reduce="sum", bias=False, init="zeros")


def logreg_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mini-batch linear logistic regression without intercept (batch 10, step 0.015 times the
    summed batch gradient, 50 epochs from zero) on folds 1 and 2; scores of fold 0."""
    rows, kept = _whole_scaled(_mail_rows(spark, data_dir))
    data = train_test_copy(rows).persist()
    spec = _sgd_spec(len(kept), SGD_EPOCHS)
    result = train(data, [spec], record_loss=False)
    s = held_out_scores(data, result)
    score = F.get("scores", 0)
    return s.select(
        F.col("row_id").cast("long"), score.alias("score"), (score > 0).cast("int").alias("prediction")
    )


def _accuracy_by_fold(scored: DataFrame, fold_of: dict, binary: bool) -> DataFrame:
    fmap = F.create_map(*[x for m, f in fold_of.items() for x in (F.lit(m), F.lit(f))])
    if binary:
        pred = F.when(F.get("scores", 0) > 0, 1.0).otherwise(-1.0)
    else:
        pred = argmax_first("scores").cast("double")
    return scored.withColumn("fold_id", fmap[F.col("model_id")]).groupBy("model_id", "fold_id").agg(
        F.avg((pred == F.col("target")).cast("double")).alias("test_accuracy")
    )


def logreg_sgd_cv(spark: SparkSession, data_dir: str, k_inner: int = 3) -> DataFrame:
    """Epoch count of mini-batch linear logistic regression chosen by mean validation loss
    over 3 inner folds per outer training part, refitted and scored on the outer fold."""
    rows = _mail_rows(spark, data_dir)
    copies = outer_copies(rows, k_inner=k_inner).persist()
    width = kept_width(copies)

    def make(mid, copy, outer, vfold, epochs):
        s = _sgd_spec(width, epochs)
        s.model_id, s.copy_id, s.outer, s.vfold = mid, copy, outer, vfold
        return s

    configs = [Config(key=(f,), copy_id=f, outer=f, make=make, max_epochs=SGD_EPOCHS) for f in range(3)]
    es = early_stopping(copies, configs, k_inner)
    scored = held_out_scores(copies, es.refit)
    fold_of = {mid: key[0] for key, mid in es.refit_ids.items()}
    acc = _accuracy_by_fold(scored, fold_of, binary=True)
    best = spark.createDataFrame([(k[0], int(e)) for k, e in es.best_epoch.items()], "fold_id int, best_epoch int")
    return best.join(acc.drop("model_id"), "fold_id").select(
        F.col("fold_id").cast("int"), "best_epoch", F.col("test_accuracy").cast("double")
    )


# ---- DuckDB statements: full-batch descent unrolled as a recursive query ----

# Word shares, character shares and capital-run lengths of mail_messages, in table order.
_MAIL_FEATURES = (
    [f"w{i:02d}" for i in range(1, 49)] + [f"c{i}" for i in range(1, 7)]
    + ["cap_run_avg", "cap_run_max", "cap_run_total"]
)


def _descent_sql(iterations: int, step: str) -> str:
    """Weights after ``iterations`` full-batch steps from zero on z-scored valid mail rows;
    ``step`` is an expression of the 0-based iteration ``it``."""
    feats = ", ".join(f"CAST({c} AS DOUBLE)" for c in _MAIL_FEATURES)
    names = ", ".join(f"'{c}'" for c in _MAIL_FEATURES)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in _MAIL_FEATURES)
    return f"""
WITH RECURSIVE v AS (
  SELECT mail_id AS id, CASE WHEN is_spam = 1 THEN 1.0 ELSE -1.0 END AS y, [{feats}] AS x
  FROM mail_messages WHERE is_spam IN (0, 1) AND {not_null}
), long AS (
  SELECT id, y, unnest(range(1, {len(_MAIL_FEATURES) + 1})) AS pos, unnest(x) AS xv FROM v
), st AS (
  SELECT pos, avg(xv) AS mean, stddev_samp(xv) AS sd FROM long GROUP BY pos
), kept AS (
  SELECT pos, row_number() OVER (ORDER BY pos) AS k FROM st WHERE sd IS NOT NULL AND sd <> 0
), zl AS (
  SELECT l.id, l.y, k.k, (l.xv - s.mean) / s.sd AS z
  FROM long l JOIN st s USING (pos) JOIN kept k USING (pos)
), z AS (
  SELECT id, y, list_prepend(1.0, list(z ORDER BY k)) AS x FROM zl GROUP BY id, y
), gd(it, w) AS (
  SELECT 0, list_transform(range(0, (SELECT count(*) FROM kept) + 1), lambda i: 0.0::DOUBLE)
  UNION ALL
  SELECT it + 1, list_transform(range(1, len(w) + 1), lambda i: w[i] - ({step}) * g[i])
  FROM (
    SELECT it, w, list(gv ORDER BY pos) AS g FROM (
      SELECT it, w, pos, avg(c * xv) AS gv FROM (
        SELECT gd.it, gd.w, -z.y / (1 + exp(z.y * list_dot_product(z.x, gd.w))) AS c,
               unnest(range(1, len(z.x) + 1)) AS pos, unnest(z.x) AS xv
        FROM gd, z WHERE gd.it < {iterations}
      ) GROUP BY it, w, pos
    ) GROUP BY it, w
  )
), final AS (
  SELECT unnest(range(0, len(w))) AS k, unnest(w) AS weight FROM gd WHERE it = {iterations}
)
SELECT CAST(coalesce(kept.pos, 0) AS INTEGER) AS position,
       CASE WHEN final.k = 0 THEN 'intercept' ELSE [{names}][kept.pos] END AS column_name,
       weight::DOUBLE AS weight
FROM final LEFT JOIN kept ON kept.k = final.k
"""


LOGREG_GD_SQL = _descent_sql(GD_ITERATIONS, str(GD_STEP))
TRAIN_STEP_DECAY_SQL = _descent_sql(
    DECAY_ITERATIONS, "CASE WHEN it < 50 THEN 0.1 - 0.099 * it / 50 ELSE 0.001 END"
)
