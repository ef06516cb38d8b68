"""Preparation jobs: label filters, projections, statistics, standardisation, image reshaping
and the catalog of prepared data sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import signed_label as signed
from foldwise.operators import scaling as S
from foldwise.operators.crossval import outer_folds, training_copies
from foldwise.plans import ingest as ingest_jobs
from foldwise.sources import datasets as D
from foldwise.sources.tables import AIRFOIL, DIGITS, FIRES, HANDWRITING, MAIL, read_table

IMAGE_SIDE = 16
INSPECT_ROWS = 10


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per digit label as stored (null is its own group) and the most frequent label
    (non-null, smallest on ties)."""
    counts = read_table(spark, data_dir, DIGITS).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    mode = counts.where(F.col("label").isNotNull()).agg(
        F.min_by("label", F.struct(-F.col("n_rows"), F.col("label"))).alias("_mode")
    )
    return counts.crossJoin(mode).select(
        F.col("label").cast("int"), F.col("n_rows").cast("long"),
        F.coalesce(F.col("label") == F.col("_mode"), F.lit(False)).alias("is_mode"),
    )


def filter_labels(spark: SparkSession, data_dir: str, labels: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Digit scans whose label is in ``labels``; the predicate reaches the Parquet scan."""
    d = read_table(spark, data_dir, DIGITS)
    return d.where(F.col("label").isin(*labels)).select(
        F.col("scan_id").cast("long"), F.col("label").cast("int")
    )


def split_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """is_spam as label, every other non-key column (in order) as a double feature array."""
    d = read_table(spark, data_dir, MAIL)
    feats = D.mail_feature_columns(d)
    return d.select(
        F.col("mail_id").cast("long").alias("row_id"),
        F.array(*[F.col(c).cast("double") for c in feats]).alias("features"),
        F.col("is_spam").cast("int").alias("label"),
    )


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns of fire records in table order; string columns are dropped."""
    d = read_table(spark, data_dir, FIRES)
    keep = [f.name for f in d.schema.fields if isinstance(f.dataType, T.NumericType)]
    return d.select(*keep)


def select_observations(spark: SparkSession, data_dir: str, n: int = INSPECT_ROWS) -> DataFrame:
    """The n handwriting images with the smallest ids (a top-n, executed as one ordered take)."""
    d = read_table(spark, data_dir, HANDWRITING)
    return d.select("image_id", "label", "pixels").orderBy("image_id").limit(n)


def validate_labels(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Per data set: rows, null labels and labels outside the allowed set.

    With ``strict`` the job raises when any data set has a missing or disallowed label."""
    specs = [
        ("digits", DIGITS, "label", list(range(10))),
        ("handwriting", HANDWRITING, "label", list(range(10))),
        ("mail", MAIL, "is_spam", [0, 1]),
    ]
    parts = []
    for name, table, col, allowed in specs:
        c = F.col(col)
        parts.append(
            read_table(spark, data_dir, table).agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(c.isNull()).alias("n_null"),
                F.count_if(c.isNotNull() & ~c.isin(*allowed)).alias("n_outside"),
            ).select(F.lit(name).alias("data_set"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select(
        "data_set", F.col("n_rows").cast("long"), F.col("n_null").cast("long"),
        F.col("n_outside").cast("long"),
        ((F.col("n_null") == 0) & (F.col("n_outside") == 0)).alias("ok"),
    )
    if strict:
        bad = [r["data_set"] for r in out.where(~F.col("ok")).select("data_set").collect()]
        if bad:
            raise ValueError(f"missing or disallowed labels in: {', '.join(sorted(bad))}")
    return out


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample sd of every mail feature, skipping missing values."""
    d = read_table(spark, data_dir, MAIL)
    stats = S.per_column_stats(d, D.mail_feature_columns(d))
    return stats.select(
        F.col("position").cast("int"), "column_name", F.col("n").cast("long"),
        F.col("mean").cast("double"), F.col("sd").cast("double"),
    )


def drop_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which mail features survive whole-table standardisation: a column is dropped when any
    standardised value is missing (it had a null, or it is constant)."""
    d = read_table(spark, data_dir, MAIL)
    stats = S.per_column_stats(d, D.mail_feature_columns(d))
    return stats.select(
        F.col("position").cast("int"), "column_name",
        ((F.col("missing") == 0) & F.col("sd").isNotNull() & (F.col("sd") != 0)).alias("kept"),
    )


def zscore_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mail feature standardised over the whole table (sample sd), one row per message
    and feature. The one-row statistics are joined to every row without a shuffle."""
    d = read_table(spark, data_dir, MAIL)
    cols = D.mail_feature_columns(d)
    moments = S.column_moments(d, cols)
    z = [
        S.zscore(
            F.when(~F.isnan(F.col(c)), F.col(c).cast("double")),
            F.col(f"m{i}"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")),
        )
        for i, c in enumerate(cols)
    ]
    return d.crossJoin(F.broadcast(moments)).select(
        F.col("mail_id").cast("long"), F.posexplode(F.array(*z)).alias("pos", "z")
    ).select("mail_id", (F.col("pos") + 1).cast("int").alias("position"), "z")


def zscore_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airfoil features standardised per held-out fold with the mean and population sd of the
    other folds (sd 0 counts as 1); no z depends on a value of its own fold."""
    rows = outer_folds(D.valid_airfoil(spark, data_dir))
    stats = S.array_stats(training_copies(rows), ["ctx"], population=True).withColumnRenamed(
        "ctx", "fold_id"
    )
    scaled = S.apply_array_zscore(rows, stats, on=["fold_id"])
    return scaled.select(
        F.col("row_id").cast("long").alias("test_id"), F.col("fold_id").cast("int"),
        F.posexplode("features").alias("pos", "z"),
    ).select("test_id", "fold_id", (F.col("pos") + 1).cast("int").alias("position"), "z")


def log1p_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(area + 1) of every fire record; the -1 'unknown' sentinel gives null."""
    d = read_table(spark, data_dir, FIRES)
    return d.select(
        F.col("record_id").cast("long"),
        F.when(F.col("area") >= 0, F.log1p("area")).alias("log_area"),
    )


def _standardised_target(df: DataFrame, y: str) -> DataFrame:
    stats = df.agg(F.avg(y).alias("_m"), F.stddev_samp(y).alias("_s"))
    return df.crossJoin(F.broadcast(stats)).withColumn(
        "label", S.zscore(F.col(y), F.col("_m"), F.col("_s"))
    ).drop("_m", "_s")


def zscore_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire target after the log transform, standardised by mean and sample sd."""
    d = read_table(spark, data_dir, FIRES).where(F.col("area") >= 0)
    y = d.select("record_id", F.log1p("area").alias("y"))
    return _standardised_target(y, "y").select(F.col("record_id").cast("long"), "label")


def stack_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardised targets of both regression data sets, stacked."""
    fires = read_table(spark, data_dir, FIRES).where(F.col("area") >= 0).select(
        F.col("record_id").alias("row_id"), F.log1p("area").alias("y")
    )
    airfoil = read_table(spark, data_dir, AIRFOIL).where(F.col("sound_db").isNotNull()).select(
        F.col("test_id").alias("row_id"), F.col("sound_db").cast("double").alias("y")
    )
    return _standardised_target(fires, "y").select(
        F.lit("fires").alias("data_name"), F.col("row_id").cast("long"), "label"
    ).unionByName(
        _standardised_target(airfoil, "y").select(
            F.lit("airfoil").alias("data_name"), F.col("row_id").cast("long"), "label"
        )
    )


def signed_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """+1 for spam, -1 for everything else (0 and null alike)."""
    d = read_table(spark, data_dir, MAIL)
    return d.select(F.col("mail_id").cast("long"), signed("is_spam").cast("int").alias("y"))


def _pixel_grid(pos: str = "pos", side: int = IMAGE_SIDE):
    return (
        (F.lit(side - 1) - F.floor(F.col(pos) / side)).cast("int").alias("row"),
        F.pmod(F.col(pos), F.lit(side)).cast("int").alias("column"),
    )


def image_to_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of every 256-pixel scan: one row per pixel with its grid position; element
    0 sits at the top-left, which has the largest row number."""
    d = read_table(spark, data_dir, DIGITS).where(F.size("pixels") == IMAGE_SIDE * IMAGE_SIDE)
    e = d.select("scan_id", "label", F.posexplode("pixels").alias("pos", "intensity"))
    return e.select(
        F.col("scan_id").cast("long"), F.col("label").cast("int"), *_pixel_grid(),
        F.col("intensity").cast("double"),
    )


def stack_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long pixel table of every well-formed handwriting image, tagged with observation
    and label: one ``posexplode`` over the whole table, intensities scaled to [0, 1]."""
    side = 28
    d = read_table(spark, data_dir, HANDWRITING).where(F.size("pixels") == side * side)
    e = d.select("image_id", "label", F.posexplode("pixels").alias("pos", "intensity"))
    return e.select(
        F.col("image_id").cast("long").alias("observation"), F.col("label").cast("int"),
        *_pixel_grid(side=side), (F.col("intensity").cast("double") / F.lit(255.0)).alias("intensity"),
    )


def image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled handwriting images as flat feature rows scaled to [0, 1], with their split;
    images of the wrong length or with a missing pixel are left out."""
    d = read_table(spark, data_dir, HANDWRITING)
    px = F.col("pixels")
    return d.where((F.size(px) == D.HANDWRITING_PIXELS) & ~F.exists(px, lambda v: v.isNull())).select(
        F.col("image_id").cast("long").alias("row_id"), F.col("label").cast("int"), "split",
        F.transform(px, lambda v: v.cast("double") / F.lit(255.0)).alias("features"),
    )


def pixel_mean_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean intensity per digit label and pixel position over the valid scans."""
    rows = D.valid_digits(spark, data_dir)
    e = rows.select("label", F.posexplode("features").alias("pos", "x"))
    agg = e.groupBy("label", "pos").agg(
        F.count(F.lit(1)).alias("n_scans"), F.avg("x").alias("mean_intensity")
    )
    return agg.select(
        F.col("label").cast("int"), *_pixel_grid(), F.col("n_scans").cast("long"),
        F.col("mean_intensity").cast("double"),
    )


def duplicate_content_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of mail rows equal in every column but the id (null equals null), which would
    leak across folds. Grouping compares the values themselves, not a hash of them."""
    d = read_table(spark, data_dir, MAIL)
    content = [c for c in d.columns if c != "mail_id"]
    groups = d.groupBy(*content).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("mail_id").alias("first_mail_id"),
        F.sort_array(F.collect_list("mail_id")).alias("mail_ids"),
    )
    return groups.where(F.col("n_copies") >= 2).select(
        F.col("first_mail_id").cast("long"), F.col("n_copies").cast("long"),
        F.col("mail_ids").cast("array<bigint>"),
    )


def label_distribution_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit labels counted per outer fold, with each label's share of its fold."""
    rows = outer_folds(D.valid_digits(spark, data_dir))
    counts = rows.groupBy("fold_id", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("fold_id")
    return counts.select(
        F.col("fold_id").cast("int"), F.col("label").cast("int"), F.col("n_rows").cast("long"),
        (F.col("n_rows") / F.sum("n_rows").over(w)).alias("share"),
    )


PREPARED = {
    "digits": D.valid_digits,
    "handwriting": D.valid_handwriting,
    "mail": D.valid_mail,
    "fires": D.valid_fires,
    "airfoil": D.valid_airfoil,
}


def register_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Register each prepared data set as a temporary view ``<name>`` (raw features) and
    ``<name>_scaled`` (whole-set z-scores, sample sd, constant features dropped)."""
    out = {}
    for name, build in PREPARED.items():
        raw = build(spark, data_dir)
        scaled = S.standardise_dropping_constant(raw, S.array_stats(raw))
        raw.createOrReplaceTempView(name)
        scaled.createOrReplaceTempView(f"{name}_scaled")
        out[name] = raw
        out[f"{name}_scaled"] = scaled
    return out


def dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and feature counts of every prepared data set, raw and standardised."""
    views = register_datasets(spark, data_dir)
    parts = []
    for name in PREPARED:
        for variant, key in (("raw", name), ("scaled", f"{name}_scaled")):
            parts.append(
                views[key].agg(
                    F.count(F.lit(1)).alias("n_rows"),
                    F.max(F.size("features")).alias("n_features"),
                ).select(F.lit(name).alias("data_set"), F.lit(variant).alias("variant"), "*")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "data_set", "variant", F.col("n_rows").cast("long"),
        F.coalesce(F.col("n_features"), F.lit(0)).cast("int").alias("n_features"),
    )


# ---- DuckDB statements of the same results ----

CLASS_COUNTS_SQL = """
WITH c AS (SELECT label, count(*) AS n_rows FROM digit_scans GROUP BY label),
m AS (SELECT label AS mode_label FROM c WHERE label IS NOT NULL ORDER BY n_rows DESC, label LIMIT 1)
SELECT CAST(label AS INTEGER) AS label, CAST(n_rows AS BIGINT) AS n_rows,
       coalesce(label = (SELECT mode_label FROM m), false) AS is_mode
FROM c
"""

FILTER_LABELS_SQL = """
SELECT CAST(scan_id AS BIGINT) AS scan_id, CAST(label AS INTEGER) AS label
FROM digit_scans WHERE label IN (0, 1)
"""

SELECT_NUMERIC_SQL = """
SELECT record_id, X, Y, FFMC, DMC, DC, ISI, temp, RH, wind, rain, area FROM fire_records
"""

SELECT_OBSERVATIONS_SQL = """
SELECT image_id, label, pixels FROM handwriting ORDER BY image_id LIMIT 10
"""

VALIDATE_LABELS_SQL = """
SELECT 'digits' AS data_set, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE label IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE label IS NOT NULL AND label NOT BETWEEN 0 AND 9) AS BIGINT) AS n_outside,
       count(*) FILTER (WHERE label IS NULL OR label NOT BETWEEN 0 AND 9) = 0 AS ok
FROM digit_scans
UNION ALL
SELECT 'handwriting', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE label IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE label IS NOT NULL AND label NOT BETWEEN 0 AND 9) AS BIGINT),
       count(*) FILTER (WHERE label IS NULL OR label NOT BETWEEN 0 AND 9) = 0
FROM handwriting
UNION ALL
SELECT 'mail', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE is_spam IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE is_spam IS NOT NULL AND is_spam NOT IN (0, 1)) AS BIGINT),
       count(*) FILTER (WHERE is_spam IS NULL OR is_spam NOT IN (0, 1)) = 0
FROM mail_messages
"""

LOG1P_LABEL_SQL = """
SELECT CAST(record_id AS BIGINT) AS record_id,
       CASE WHEN area >= 0 THEN ln(area + 1) END::DOUBLE AS log_area
FROM fire_records
"""

ZSCORE_LABEL_SQL = """
WITH y AS (SELECT record_id, ln(area + 1) AS y FROM fire_records WHERE area >= 0)
SELECT CAST(record_id AS BIGINT) AS record_id,
       ((y - avg(y) OVER ()) / stddev_samp(y) OVER ())::DOUBLE AS label
FROM y
"""

STACK_LABELS_SQL = """
WITH f AS (SELECT record_id AS row_id, ln(area + 1) AS y FROM fire_records WHERE area >= 0),
a AS (SELECT test_id AS row_id, CAST(sound_db AS DOUBLE) AS y FROM airfoil_tests
      WHERE sound_db IS NOT NULL)
SELECT 'fires' AS data_name, CAST(row_id AS BIGINT) AS row_id,
       ((y - avg(y) OVER ()) / stddev_samp(y) OVER ())::DOUBLE AS label FROM f
UNION ALL
SELECT 'airfoil', CAST(row_id AS BIGINT),
       ((y - avg(y) OVER ()) / stddev_samp(y) OVER ())::DOUBLE FROM a
"""

SIGNED_LABEL_SQL = """
SELECT CAST(mail_id AS BIGINT) AS mail_id,
       CAST(CASE WHEN is_spam = 1 THEN 1 ELSE -1 END AS INTEGER) AS y
FROM mail_messages
"""

IMAGE_TO_PIXELS_SQL = """
SELECT CAST(scan_id AS BIGINT) AS scan_id, CAST(label AS INTEGER) AS label,
       CAST(15 - (i - 1) // 16 AS INTEGER) AS "row", CAST((i - 1) % 16 AS INTEGER) AS "column",
       CAST(pixels[i] AS DOUBLE) AS intensity
FROM (SELECT *, generate_subscripts(pixels, 1) AS i FROM digit_scans WHERE len(pixels) = 256)
"""

STACK_IMAGES_SQL = """
SELECT CAST(image_id AS BIGINT) AS observation, CAST(label AS INTEGER) AS label,
       CAST(27 - (i - 1) // 28 AS INTEGER) AS "row", CAST((i - 1) % 28 AS INTEGER) AS "column",
       CAST(pixels[i] AS DOUBLE) / 255.0 AS intensity
FROM (SELECT *, generate_subscripts(pixels, 1) AS i FROM handwriting WHERE len(pixels) = 784)
"""

IMAGE_FEATURES_SQL = """
SELECT CAST(image_id AS BIGINT) AS row_id, CAST(label AS INTEGER) AS label, split,
       list_transform(pixels, lambda p: CAST(p AS DOUBLE) / 255.0) AS features
FROM handwriting
WHERE len(pixels) = 784 AND len(list_filter(pixels, lambda p: p IS NULL)) = 0
"""

PIXEL_MEAN_IMAGE_SQL = """
WITH v AS (
  SELECT * FROM digit_scans
  WHERE label BETWEEN 0 AND 9 AND len(pixels) = 256
    AND len(list_filter(pixels, lambda x: x IS NULL)) = 0
), e AS (SELECT label, generate_subscripts(pixels, 1) AS i, unnest(pixels) AS x FROM v)
SELECT CAST(label AS INTEGER) AS label, CAST(15 - (i - 1) // 16 AS INTEGER) AS "row",
       CAST((i - 1) % 16 AS INTEGER) AS "column", CAST(count(*) AS BIGINT) AS n_scans,
       avg(x)::DOUBLE AS mean_intensity
FROM e GROUP BY label, i
"""

LABEL_DISTRIBUTION_BY_FOLD_SQL = """
WITH v AS (
  SELECT scan_id, label FROM digit_scans
  WHERE label BETWEEN 0 AND 9 AND len(pixels) = 256
    AND len(list_filter(pixels, lambda x: x IS NULL)) = 0
), f AS (
  SELECT label, (row_number() OVER (ORDER BY md5('3:' || scan_id::VARCHAR), scan_id) - 1) % 3
         AS fold_id FROM v
), c AS (SELECT fold_id, label, count(*) AS n_rows FROM f GROUP BY ALL)
SELECT CAST(fold_id AS INTEGER) AS fold_id, CAST(label AS INTEGER) AS label,
       CAST(n_rows AS BIGINT) AS n_rows,
       (n_rows / sum(n_rows) OVER (PARTITION BY fold_id))::DOUBLE AS share
FROM c
"""

# The mail feature columns in table order: 48 word shares, 6 character shares and three
# capital-run lengths. The statements below take the same columns as the jobs do.
_MAIL_FEATURES = (
    [f"w{i:02d}" for i in range(1, 49)] + [f"c{i}" for i in range(1, 7)]
    + ["cap_run_avg", "cap_run_max", "cap_run_total"]
)
_MAIL_LONG = f"""
WITH long AS (
  SELECT mail_id,
         unnest(range(1, {len(_MAIL_FEATURES) + 1})) AS position,
         unnest([{", ".join(repr(c) for c in _MAIL_FEATURES)}]) AS column_name,
         unnest([{", ".join(f"CAST({c} AS DOUBLE)" for c in _MAIL_FEATURES)}]) AS x
  FROM mail_messages
), stats AS (
  SELECT position, column_name, count(x) AS n, count(*) - count(x) AS missing,
         avg(x) AS mean, stddev_samp(x) AS sd
  FROM long GROUP BY position, column_name
)
"""

FEATURE_STATS_SQL = _MAIL_LONG + """
SELECT CAST(position AS INTEGER) AS position, column_name, CAST(n AS BIGINT) AS n,
       mean::DOUBLE AS mean, CASE WHEN n >= 2 THEN sd END::DOUBLE AS sd
FROM stats
"""

DROP_NULL_COLUMNS_SQL = _MAIL_LONG + """
SELECT CAST(position AS INTEGER) AS position, column_name,
       (missing = 0 AND n >= 2 AND sd IS NOT NULL AND sd <> 0) AS kept
FROM stats
"""

ZSCORE_FEATURES_SQL = _MAIL_LONG + """
SELECT CAST(l.mail_id AS BIGINT) AS mail_id, CAST(l.position AS INTEGER) AS position,
       CASE WHEN s.n >= 2 AND s.sd <> 0 THEN (l.x - s.mean) / s.sd END::DOUBLE AS z
FROM long l JOIN stats s USING (position)
"""

SPLIT_FEATURES_LABEL_SQL = f"""
SELECT CAST(mail_id AS BIGINT) AS row_id,
       [{", ".join(f"CAST({c} AS DOUBLE)" for c in _MAIL_FEATURES)}] AS features,
       CAST(is_spam AS INTEGER) AS label
FROM mail_messages
"""

DUPLICATE_CONTENT_REPORT_SQL = f"""
SELECT CAST(min(mail_id) AS BIGINT) AS first_mail_id, CAST(count(*) AS BIGINT) AS n_copies,
       list(CAST(mail_id AS BIGINT) ORDER BY mail_id) AS mail_ids
FROM mail_messages
GROUP BY {", ".join(_MAIL_FEATURES)}, is_spam
HAVING count(*) >= 2
"""

ZSCORE_BY_FOLD_SQL = """
WITH v AS (
  SELECT test_id AS row_id,
         [CAST(frequency_hz AS DOUBLE), angle_deg, chord_m, velocity_ms, thickness_m] AS x
  FROM airfoil_tests
  WHERE frequency_hz IS NOT NULL AND angle_deg IS NOT NULL AND chord_m IS NOT NULL
    AND velocity_ms IS NOT NULL AND thickness_m IS NOT NULL AND sound_db IS NOT NULL
), f AS (
  SELECT *, (row_number() OVER (ORDER BY md5('3:' || row_id::VARCHAR), row_id) - 1) % 3 AS fold_id
  FROM v
), long AS (
  SELECT row_id, fold_id, unnest(range(1, 6)) AS position, unnest(x) AS v FROM f
), st AS (
  SELECT o.fold_id, l.position, avg(l.v) AS mean, stddev_pop(l.v) AS sd
  FROM long l, range(3) o(fold_id) WHERE l.fold_id <> o.fold_id GROUP BY ALL
)
SELECT CAST(row_id AS BIGINT) AS test_id, CAST(fold_id AS INTEGER) AS fold_id,
       CAST(position AS INTEGER) AS position,
       ((v - mean) / CASE WHEN sd = 0 THEN 1 ELSE sd END)::DOUBLE AS z
FROM long JOIN st USING (fold_id, position)
"""

# Row counts and feature counts of the five prepared data sets, raw and after whole-table
# standardisation (features with no usable sample sd dropped).
DATASET_CATALOG_SQL = f"""
WITH d AS (
  SELECT 'digits' AS data_set, features FROM ({ingest_jobs.INGEST_DIGIT_SCANS_SQL})
  UNION ALL SELECT 'handwriting', features FROM ({ingest_jobs.INGEST_HANDWRITING_SQL})
  UNION ALL SELECT 'mail', features FROM ({ingest_jobs.INGEST_MAIL_FEATURES_SQL})
  UNION ALL SELECT 'fires', features FROM ({ingest_jobs.INGEST_FIRE_RECORDS_SQL})
  UNION ALL SELECT 'airfoil', features FROM ({ingest_jobs.INGEST_AIRFOIL_TESTS_SQL})
), names(data_set) AS (VALUES ('digits'), ('handwriting'), ('mail'), ('fires'), ('airfoil')),
n AS (SELECT data_set, count(*) AS n_rows, max(len(features)) AS p FROM d GROUP BY data_set),
e AS (SELECT data_set, unnest(range(1, len(features) + 1)) AS pos, unnest(features) AS x FROM d),
sd AS (SELECT data_set, pos, stddev_samp(x) AS s FROM e GROUP BY ALL),
kept AS (SELECT data_set, count(*) FILTER (WHERE s IS NOT NULL AND s <> 0) AS k FROM sd GROUP BY data_set)
SELECT names.data_set, 'raw' AS variant, CAST(coalesce(n.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(n.p, 0) AS INTEGER) AS n_features
FROM names LEFT JOIN n USING (data_set)
UNION ALL
SELECT names.data_set, 'scaled', CAST(coalesce(n.n_rows, 0) AS BIGINT),
       CAST(coalesce(kept.k, 0) AS INTEGER)
FROM names LEFT JOIN n USING (data_set) LEFT JOIN kept USING (data_set)
"""
