"""Chat formatting: conversations in reply order, with quotations turned into links.

Lines that begin with one or more ``>`` quote an earlier message. Each quoted line is normalised,
hashed and joined to the first message of the conversation that says it. A message replies to the
latest message that its outermost quotes come from. Quotes are then dropped from the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm.staging import staged

QUOTE_MARKS = r"^[ \t]*(?:>[ \t]*)+"


def _normalised(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(F.regexp_replace(line, r"\s+", " "))))


def _lines(text: Column) -> Column:
    """The lines of a text as (level, line), without their quote marks."""
    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, QUOTE_MARKS, 0)
        level = F.length(marks) - F.length(F.translate(marks, ">", ""))
        return F.struct(level.alias("level"),
                        F.when(level > 0, F.substring(line, F.length(marks) + 1, F.length(line)))
                        .otherwise(line).alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), parse)


def _said(rows: DataFrame) -> DataFrame:
    """One row per non-empty line, own or quoted, with the hash of its normalised words."""
    return (rows.select("conv_id", "turn", F.explode("lines").alias("l"))
            .where(F.btrim("l.line") != "")
            .select("conv_id", "turn", "l.level", _normalised(F.col("l.line")).alias("passage")))


def _threads(replies: DataFrame) -> DataFrame:
    """For replies (conv_id, turn, reply_to): also the first message and the steps to it.

    Each round doubles the distance that the pointers span; those at a first message are done.
    """
    still = replies.select("conv_id", "turn", F.col("reply_to").alias("thread"),
                           F.lit(1).cast("long").alias("depth"))
    done = still.limit(0)
    while not still.isEmpty():
        above = done.union(still).select(
            "conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"),
            F.col("depth").alias("more"))
        joined = staged(still.join(above, ["conv_id", "thread"], "left"), "threads")
        done = done.union(joined.where("higher is null")
                          .select("conv_id", "turn", "thread", "depth"))
        still = joined.where("higher is not null").select(
            "conv_id", "turn", F.col("higher").alias("thread"),
            (F.col("depth") + F.col("more")).alias("depth"))
    return done


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Conversations without quotes, in reply order.

    ``messages`` has conv_id, turn, role and text. Returns one row per message: conv_id, thread
    (the turn that began it), turn, reply_to, depth, role, text without quoted lines, and
    ``formatted``, the message in chat markup. Rows are sorted by conv_id, thread and turn, so a
    message comes after what it replies to; a conversation may span several partitions.

    Messages that quote nothing known begin a thread. A null text is empty, a null role "user".
    Messages of equal conv_id and turn share their links; a message without a turn has none.
    """
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"),
                           _lines(F.col("text")).alias("lines"))
    said = staged(_said(rows), "said")
    first = (said.where("level = 0 and turn is not null").groupBy("conv_id", "passage")
             .agg(F.min("turn").alias("source")))
    replies = (said.where("level > 0").join(first, ["conv_id", "passage"])
               .where("source < turn").groupBy("conv_id", "turn")
               .agg(F.max(F.struct((-F.col("level")).alias("outer"), "source")).alias("best"))
               .select("conv_id", "turn", F.col("best.source").alias("reply_to")))
    replies = staged(replies, "replies")
    links = replies.join(_threads(replies), ["conv_id", "turn"])
    own = F.btrim(F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0),
                                           lambda x: x["line"]), "\n"), F.lit("\n"))
    rows = rows.select("conv_id", "turn", "role", own.alias("text")).join(
        links, ["conv_id", "turn"], "left")
    markup = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n"))
    return (rows.select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn",
                        "reply_to", F.coalesce("depth", F.lit(0)).cast("long").alias("depth"),
                        "role", "text", markup.alias("formatted"))
            .orderBy("conv_id", "thread", "turn"))
