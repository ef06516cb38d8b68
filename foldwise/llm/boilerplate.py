"""Cross-site boilerplate lines: lines that stand on many different sites are removed everywhere.

One HyperLogLog sketch of sites per line hash is built and merged by Spark's partial aggregation, so
a line that a third of all pages share costs each task one small row. Lines whose estimate lies
close to the threshold are then counted exactly.

A text that many sites copy is no boilerplate: it counts for one site only, and a document that
consists almost wholly of widespread lines, as slightly changed copies do, stays whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.tables import stored
from foldwise.sources.tables import read_table

MIN_SITES = 10
# Standard error of a sketch; estimates within three errors of the threshold are counted exactly.
SKETCH_ERROR = 0.1
# A document that would keep less than this share of its words stays whole, unless it is so short
# that it is nothing but a boilerplate line.
MIN_WORDS_KEPT = 0.1
PHRASE_WORDS = 5


def _line_hashes(text: str):
    """Hashes of a text's different lines without surrounding white space; blank lines have none."""
    lines = F.transform(F.split(text, "\n"), lambda x: F.trim(F.regexp_replace(x, "\\s+", " ")))
    return F.array_distinct(F.transform(F.filter(lines, lambda x: x != ""), lambda x: F.xxhash64(x)))


def _one_site_per_text(lines: DataFrame) -> DataFrame:
    """Rows (site, line) from rows (text, site, line), all hashes: each text with one of its sites.

    The order of the sites differs from text to text, so a site that copies all others does not
    stand for all of them.
    """
    least = F.min(F.col("site").bitwiseXOR(F.col("text")))
    return lines.groupBy("text", "line").agg(least.alias("least")).select(
        F.col("least").bitwiseXOR(F.col("text")).alias("site"), "line"
    )


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES, error: float = SKETCH_ERROR) -> DataFrame:
    """The hashes (line) that stand on at least ``min_sites`` sites, from rows (site, line)."""
    spread = stored(
        lines.groupBy("line").agg(F.approx_count_distinct("site", error).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - 3 * error)),
        "line_spread",
    )
    sure = F.col("sites") > min_sites * (1 + 3 * error)
    near = lines.join(spread.where(~sure), "line", "left_semi").distinct()
    exact = near.where(F.col("site").isNotNull()).groupBy("line").count().where(F.col("count") >= min_sites)
    return spread.where(sure).select("line").unionByName(exact.select("line"))


def drop_widespread_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    site: str = "source",
    text: str = "text",
    min_sites: int = MIN_SITES,
) -> DataFrame:
    """``docs`` with the boilerplate lines taken out of ``text`` and a column ``lines_removed``
    (replaced if there is one).

    Lines are compared with runs of white space as one blank. A null site counts as no site, a null
    text stays null, an unchanged text stays as it is, and rows with equal ids are cleaned alike: a
    line is boilerplate wherever it stands. Documents with the same lines count as one, on one site.
    A document of five words or more that would lose over nine tenths of them stays whole.
    """
    key = F.xxhash64(doc_id)
    hashed = docs.select(
        key.alias("doc"), F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site"), _line_hashes(text).alias("all")
    )
    lines = stored(hashed.select("doc", F.xxhash64("all").alias("text"), "site", F.explode("all").alias("line")), "lines")
    sites = stored(_one_site_per_text(lines), "line_sites")
    widespread = stored(widespread_lines(sites, min_sites), "widespread_lines")
    of_doc = lines.join(widespread, "line", "left_semi").groupBy("doc").agg(F.collect_set("line").alias("drop"))
    rows = docs.drop("lines_removed").select(F.struct("*").alias("row"), key.alias("doc"))
    value = F.col("row").getField(text)
    kept = F.filter(
        F.split(value, "\n"),
        lambda x: ~F.array_contains("drop", F.xxhash64(F.trim(F.regexp_replace(x, "\\s+", " ")))),
    )
    words = F.regexp_count(value, F.lit("\\S+"))
    words_kept = F.regexp_count(F.array_join("kept", "\n"), F.lit("\\S+"))
    whole = (words >= PHRASE_WORDS) & (words_kept < words * MIN_WORDS_KEPT)
    joined = rows.join(of_doc, "doc", "left").select(
        "row", F.when(F.col("drop").isNotNull(), kept).alias("kept")
    ).select("row", F.when(F.col("kept").isNotNull() & ~whole, F.col("kept")).alias("kept"))
    removed = F.coalesce(F.size(F.split(value, "\n")) - F.size("kept"), F.lit(0)).cast("long")
    columns = [
        F.coalesce(F.array_join("kept", "\n"), value).alias(c) if c == text else F.col("row").getField(c).alias(c)
        for c in docs.drop("lines_removed").columns
    ]
    return joined.select(*columns, F.when(F.col("kept").isNull(), 0).otherwise(removed).cast("long").alias("lines_removed"))


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand in at least ten sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_widespread_lines(docs)
