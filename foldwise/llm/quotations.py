"""Conversations from messages that quote one another.

A reply repeats what it answers in lines that begin with ``>``, one mark for each level. The quoted
lines of the lowest level are hashed after normalisation and joined to the messages that wrote them
first; that gives each reply its parent. The quotes are then dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.tables import stored

_MARKS = r"^(?:\s*>)+"


def parsed_lines(text: str | Column) -> Column:
    """An array of (level, body) for the lines of a text: how often it is quoted, and the line
    without quotation marks."""
    return F.transform(
        F.split(text, "\n"),
        lambda x: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 0), r"\s", "")).alias("level"),
            F.regexp_replace(x, _MARKS + r"\s?", "").alias("body"),
        ),
    )


def _normalised(body: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(body), r"\s+", " "))


def link_replies(
    messages: DataFrame, conversation: str = "conv_id", position: str = "turn", text: str = "text"
) -> DataFrame:
    """``messages`` with their quotes removed and three more columns: reply_to (the position of the
    message it answers), thread (the position where its chain of replies begins) and depth (replies
    from there). Ordered by conversation, thread, depth and position, every reply stands after the
    message that it answers.

    A quoted line belongs to the earliest message of the conversation that wrote it itself. Of all
    messages a reply quotes, it answers the latest among those on its lowest level of quotation. A
    message that quotes nothing known starts a thread, as does one without a conversation or
    position. Repeated keys share one place in the thread; null and empty texts stay as they are.
    Columns called reply_to, thread or depth are replaced.
    """
    key = [F.col(conversation).alias("c"), F.col(position).alias("p")]
    lines = stored(
        messages.select(*key, F.explode(parsed_lines(text)).alias("line"))
        .select("c", "p", "line.level", _normalised(F.col("line.body")).alias("body"))
        .where("c IS NOT NULL AND p IS NOT NULL AND body <> ''")
        .select("c", "p", "level", F.xxhash64("body").alias("passage")),
        "message_lines",
    )
    written = lines.where("level = 0").groupBy("c", "passage").agg(F.min("p").alias("origin"))
    quoted = lines.where("level > 0").groupBy("c", "p", "passage").agg(F.min("level").alias("level"))
    parents = (
        quoted.join(written, ["c", "passage"]).where("origin < p")
        .groupBy("c", "p").agg(F.max(F.struct(-F.col("level"), "origin"))["origin"].alias("reply_to"))
    )
    # Chains of replies, twice as far in each round; those that have reached their start rest.
    chain = parents.select("c", "p", "reply_to", F.col("reply_to").alias("top"), F.lit(1).alias("depth"), F.lit(True).alias("open"))
    chain = stored(chain, "replies")
    while not chain.where("open").isEmpty():
        up = chain.select("c", F.col("p").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        longer = chain.where("open").join(up, ["c", "top"], "left").select(
            "c", "p", "reply_to", F.coalesce("higher", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("open"),
        )
        chain = stored(longer.unionByName(chain.where("NOT open")), "replies")
    chain = chain.drop("open")
    names = [c for c in messages.columns if c not in ("reply_to", "thread", "depth")]
    rows = messages.select(*key, F.struct(*names).alias("row"))
    own = F.filter(parsed_lines(F.col("row").getField(text)), lambda x: x.level == 0)
    columns = [
        F.trim(F.array_join(F.transform(own, lambda x: x.body), "\n")).alias(n) if n == text
        else F.col("row").getField(n).alias(n)
        for n in names
    ]
    return (
        rows.join(chain, ["c", "p"], "left")
        .select(*columns, "reply_to", F.coalesce("top", "p").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"))
        .orderBy(conversation, "thread", "depth", position)
    )
