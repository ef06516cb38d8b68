"""From raw documents to training sequences.

Each stage takes what the stage before it kept: low-quality documents go, boilerplate lines are cut,
one document of each group of near copies stays, documents that hold benchmark passages go, and the
rest is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.boilerplate import drop_widespread_lines
from foldwise.llm.contamination import find_passages, is_contaminated
from foldwise.llm.cotraining import fit_quality
from foldwise.llm.near_copies import near_copy_groups
from foldwise.llm.packing import pack
from foldwise.llm.tables import stored
from foldwise.llm.tokens import BYTE_BPE, tokenizer_json
from foldwise.sources.tables import read_table

MIN_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the co-trained classifier finds at least as likely good as bad."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return model.score(docs).where(F.col("quality_score") >= MIN_QUALITY).select(docs.columns)


def cut_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many sources share; n_chars follows the text."""
    cut = drop_widespread_lines(docs)
    n_chars = F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; repeated rows stay once.
    A document without an id stays if no other of its group has one."""
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = near_copy_groups(docs).groupBy("root").agg(F.min(order).alias("first")).select(
        F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash")
    )
    is_first = docs.doc_id.eqNullSafe(F.col("first_id")) & (F.xxhash64(docs.text) == F.col("first_hash"))
    return docs.join(first, is_first, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(~is_contaminated()).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, none across documents."""
    return pack(docs, tokenizer_json(None, BYTE_BPE))


STAGES = [
    ("quality", keep_good_quality),
    ("boilerplate lines", cut_boilerplate_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read by the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
