"""Chats from messages that quote each other: find what each one answers, and drop the quotes.

A quoted passage is a run of lines with the same number of ``>`` marks. Its text, and each of its
lines, is normalised, hashed and joined to the message of the conversation that said it first. The
message quoted at the outermost level is the one replied to. Following replies back to their
first message gives threads, in which every message comes after the one it answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreport.llm.staging import staged

QUOTE = r"^[ \t]*((?:>[ \t]*)+)"


def normalised(text: Column) -> Column:
    """Lower case, with one space for any run of white space."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def passages(text: Column) -> Column:
    """Runs of lines at one quote level, as an array of (level, lines); level 0 is the message's own text."""
    lines = F.transform(F.split(text, "\r?\n"), lambda x: F.struct(F.length(F.regexp_replace(F.regexp_extract(x, QUOTE, 1), r"[ \t]", "")).alias("level"), F.regexp_replace(x, QUOTE, "").alias("line")))

    def joined(done: Column, x: Column) -> Column:
        level, line = x["level"], x["line"]
        same = done["level"] == level
        closed = F.when(same, done["closed"]).otherwise(F.concat(done["closed"], F.array(F.struct(done["level"].alias("level"), done["lines"].alias("lines")))))
        return F.struct(closed.alias("closed"), level.alias("level"), F.when(same, F.concat(done["lines"], F.array(line))).otherwise(F.array(line)).alias("lines"))

    nothing = F.struct(F.lit(None).cast("array<struct<level:int,lines:array<string>>>").alias("closed"), F.lit(0).alias("level"), F.array().cast("array<string>").alias("lines"))
    nothing = nothing.withField("closed", F.array().cast("array<struct<level:int,lines:array<string>>>"))
    return F.aggregate(lines, nothing, joined, lambda x: F.concat(x["closed"], F.array(F.struct(x["level"].alias("level"), x["lines"].alias("lines")))))


def _said(parts: DataFrame) -> DataFrame:
    """Level, hash and length of each passage, and of each of its lines."""
    whole = F.array(F.array_join("part.lines", " "))
    texts = F.filter(F.transform(F.array_distinct(F.concat(whole, "part.lines")), normalised), lambda x: x != "")
    return parts.select("conv", "turn", F.col("part.level").alias("level"), F.explode(texts).alias("said")).select("conv", "turn", "level", F.xxhash64("said").alias("hash"), F.length("said").alias("size"))


def _threads(replies: DataFrame) -> DataFrame:
    """``root`` and ``depth`` of each reply (``conv``, ``turn``, ``parent``), by doubling the steps back."""
    steps = replies.select("conv", "turn", F.col("parent").alias("root"), F.lit(1).alias("depth"), F.lit(True).alias("open"))
    while True:
        steps = staged(steps, "reply-threads")
        if steps.where("open").isEmpty():
            return steps.drop("open")
        further = steps.select("conv", F.col("turn").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("open").alias("next_open"))
        going = steps.where("open").join(further, ["conv", "root"], "left")
        moved = going.select("conv", "turn", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("next_open", F.lit(False)).alias("open"))
        steps = steps.where("not open").union(moved)


def link_replies(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text") -> DataFrame:
    """Messages without their quotes, each with the turn it answers.

    Adds ``reply_to`` (turn of the quoted message, null if nothing earlier in the conversation is
    quoted), ``thread`` (turn that the replies lead back to, or its own), ``depth`` (replies since
    then) and ``n_quoted`` (quoted passages), and leaves in the text column what the message itself says.
    Ordered by conversation, thread and turn, a reply follows what it answers.

    A passage said several times belongs to the message that said it first. Repeated rows and
    turns are linked alike and all stay. Null texts stay null; messages without conversation or turn
    have no links. Input columns named like a result are replaced.
    """
    results = ["reply_to", "thread", "depth", "n_quoted"]
    kept = [c for c in messages.columns if c.lower() not in results]
    rows = messages.select(F.struct(*[messages[f"`{c}`"].alias(c) for c in kept]).alias("row"), messages[conversation].alias("conv"), messages[turn].alias("turn"), passages(messages[text]).alias("parts"))
    said = _said(rows.where("conv is not null and turn is not null").select("conv", "turn", F.explode("parts").alias("part")))
    first = said.where("level = 0").groupBy("conv", "hash").agg(F.min("turn").alias("parent"))
    quoted = said.where("level > 0").groupBy("conv", "turn", "hash").agg(F.min("level").alias("level"), F.max("size").alias("size"))
    matches = quoted.join(first, ["conv", "hash"]).where("parent < turn")
    replies = staged(matches.groupBy("conv", "turn").agg(F.max_by("parent", F.struct(-F.col("level"), "size", "parent")).alias("parent")), "replies")
    links = replies.join(_threads(replies), ["conv", "turn"])
    own = F.array_join(F.flatten(F.transform(F.filter("parts", lambda x: x["level"] == 0), lambda x: x["lines"])), "\n")
    joined = rows.join(links, ["conv", "turn"], "left")
    columns = [(F.trim(F.regexp_replace(own, r"^\s+|\s+$", "")) if c == text else F.col("row").getField(c)).alias(c) for c in kept]
    return joined.select(*columns, F.col("parent").alias("reply_to"), F.coalesce("root", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce(F.size(F.filter("parts", lambda x: x["level"] > 0)), F.lit(0)).alias("n_quoted"))
