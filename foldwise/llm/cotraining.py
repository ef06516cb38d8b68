"""Document quality by co-training: a content view and a metadata view teach each other.

The content view sees a document's words and marks, the metadata view its source, language and
layout figures. In each round both are fitted and score every unlabelled document, and what one is
sure of becomes a label for the other. A last regression on held-out labels calibrates both scores
and combines them.

Without documents, or without labels of both classes, there is nothing to learn: every document gets
the class that the labels have, or 1. Repeated rows are scored alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.features import fit_linear, in_hash_order, probability, with_score, words_and_marks
from foldwise.llm.tables import stored
from foldwise.sources.tables import read_table

# Labelled documents that the views are fitted on; a quarter of them is held out for calibration.
MAX_LABELLED = 16_000
# About so many of the documents that one view is sure of are drawn, by hash, to teach the other.
MAX_TAUGHT = 16_000
ROUNDS = 3
# How sure a view must be to label a document for the other.
CONFIDENCE = 0.95
PENALTY = 1e-4
# Slots for words and marks, and for source and language.
WORD_SLOTS = 1 << 16
CATEGORY_SLOTS = 1 << 12
# Parts of a training sample; so few are summed in one stage per step.
FIT_PARTS = 4
_LAYOUT = ["log_chars", "log_tokens", "chars_per_token", "chars_per_line", "different_share", "end_marks"]


def _layout(text: Column, tokens: Column) -> list[Column]:
    """Size and layout figures, all of about unit scale; 0 for empty texts."""
    chars, n = F.length(text), F.size(tokens)
    lines = F.size(F.split(text, "\n"))
    values = [
        F.log1p(chars) / 8, F.log1p(n) / 6, chars / F.greatest(n, F.lit(1)) / 6, F.log1p(chars / lines) / 6,
        F.size(F.array_distinct(tokens)) / F.greatest(n, F.lit(1)),
        F.log1p(F.length(text) - F.length(F.translate(text, ".!?", ""))) / 4,
    ]
    return [v.cast("double").alias(name) for v, name in zip(values, _LAYOUT, strict=True)]


@dataclass
class QualityModel:
    """Both fitted views and how their scores combine; a constant where labels have one class."""

    content: LogisticRegressionModel | None = None
    metadata: LogisticRegressionModel | None = None
    mix: tuple[float, float, float] = (0.0, 0.0, 0.0)
    constant: float = 1.0

    def score(self, docs: DataFrame, text: str = "text", categories: tuple[str, ...] = ("source", "lang")) -> DataFrame:
        """``docs`` with the probability of good quality in ``quality_score``, which replaces a
        column of that name. Null texts count as empty, null categories as one of their own."""
        names = [c for c in docs.columns if c != "quality_score"]
        if self.content is None:
            return docs.select(*names, F.lit(self.constant).alias("quality_score"))
        rows = _views(docs.select(F.struct(*names).alias("row"), *_inputs(text, categories)))
        rows = with_score(rows, self.content, "words", "by_content")
        rows = with_score(rows, self.metadata, "about", "by_metadata")
        a, b, c = self.mix
        score = probability(F.col("by_content") * a + F.col("by_metadata") * b + c)
        return rows.select(*(F.col("row").getField(n).alias(n) for n in names), score.alias("quality_score"))


def _inputs(text: str, categories: tuple[str, ...]) -> list[Column]:
    facts = F.array(*(F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("\0"))) for c in categories))
    return [F.coalesce(F.col(text), F.lit("")).alias("text"), words_and_marks(text).alias("tokens"), facts.alias("facts")]


def _views(rows: DataFrame) -> DataFrame:
    """Adds the content view (words) and the metadata view (about) to rows with text, tokens and facts."""
    rows = rows.select("*", *_layout(F.col("text"), F.col("tokens"))).drop("text")
    rows = HashingTF(inputCol="tokens", outputCol="words", numFeatures=WORD_SLOTS, binary=True).transform(rows)
    rows = HashingTF(inputCol="facts", outputCol="slots", numFeatures=CATEGORY_SLOTS).transform(rows)
    rows = VectorAssembler(inputCols=[*_LAYOUT, "slots"], outputCol="about").transform(rows)
    return rows.drop("tokens", "slots", "facts", *_LAYOUT)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    label: str = "quality",
    text: str = "text",
    categories: tuple[str, ...] = ("source", "lang"),
) -> QualityModel:
    """Fits both views to a bounded sample of the ``docs`` that ``labels`` rates 0 or 1, and to what
    they teach each other about all other ``docs``."""
    rated = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label"))
    rated = in_hash_order(rated, "id", MAX_LABELLED)
    rows = docs.select(F.col(doc_id).alias("id"), *_inputs(text, categories)).join(F.broadcast(rated), "id", "left")
    # Where a row stands in the order in which documents are drawn, from 0 to 1.
    place = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 40)) / (1 << 40)
    rows = stored(_views(rows.withColumn("place", place)).withColumn("held_out", _held_out()).drop("id"), "quality_views")
    labelled = stored(rows.where("label IS NOT NULL").repartition(FIT_PARTS), "quality_labelled")
    classes = [r.label for r in labelled.select("label").distinct().collect()]
    if len(classes) < 2:
        return QualityModel(constant=classes[0] if classes else 1.0)
    learn, tested = labelled.where("NOT held_out"), labelled.where("held_out")
    if learn.select("label").distinct().count() < 2 or tested.select("label").distinct().count() < 2:
        learn = tested = labelled
    content, metadata = fit_linear(learn, "words", "label", PENALTY), fit_linear(learn, "about", "label", PENALTY)
    others = rows.where("label IS NULL").drop("label")
    for _ in range(ROUNDS - 1):
        by_content, by_metadata = _taught(others, content, "words"), _taught(others, metadata, "about")
        content = fit_linear(learn.unionByName(by_metadata).coalesce(FIT_PARTS), "words", "label", PENALTY)
        metadata = fit_linear(learn.unionByName(by_content).coalesce(FIT_PARTS), "about", "label", PENALTY)
    tested = with_score(with_score(tested, content, "words", "by_content"), metadata, "about", "by_metadata")
    both = VectorAssembler(inputCols=["by_content", "by_metadata"], outputCol="scores").transform(tested)
    mix = fit_linear(both, "scores", "label", 1e-3)
    return QualityModel(content, metadata, (*map(float, mix.coefficients), float(mix.intercept)))


def _held_out() -> Column:
    return F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(4)) == 0


def _taught(others: DataFrame, view: LogisticRegressionModel, features: str) -> DataFrame:
    """Unlabelled documents with the label that ``view`` is sure of: about MAX_TAUGHT, drawn evenly from
    all such documents."""
    p = probability(F.col("score"))
    lesson = F.when(p >= CONFIDENCE, 1.0).when(p <= 1 - CONFIDENCE, 0.0)
    n_sure = with_score(others.select(features), view, features, "score").where(lesson.isNotNull()).count()
    drawn = others.where(F.col("place") * n_sure < MAX_TAUGHT)
    taught = with_score(drawn, view, features, "score").withColumn("label", lesson).where("label IS NOT NULL").drop("score")
    return stored(taught.repartition(FIT_PARTS), "quality_lessons")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is of good quality, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = model.score(docs.select("doc_id", "text", "source", "lang"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))
