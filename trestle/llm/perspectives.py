"""Conversations rendered once from each participant's point of view.

The chosen speaker becomes the assistant and all others become users named
after their role, so every side of a dialogue teaches a model to answer.  The
character ranges that belong to the assistant are the training targets.

A conversation is one record, rendered for each of its participants.  Only one
with more than ``TURNS`` spoken messages is cut, so that no task has to hold it
all.  Its later records start with all instructions given so far and the last
messages before the cut; these are context there and no targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.sources.tables import table_path

TURNS = 4096
INSTRUCTIONS = "system"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _message(turn: Column, speaker: Column) -> Column:
    """Head and body of a message as ``speaker`` sees it."""
    name = F.when(turn["role"] == speaker, "assistant").when(turn["role"] == INSTRUCTIONS, INSTRUCTIONS)
    head = F.concat(F.lit(OPEN), name.otherwise(F.concat(F.lit("user name="), turn["role"])), F.lit("\n"))
    return F.struct(head.alias("head"), F.concat(turn["text"], F.lit(CLOSE)).alias("body"), (turn["new"] & (turn["role"] == speaker)).alias("own"))


def rotate_perspectives(conversations: DataFrame, turns: int = TURNS) -> DataFrame:
    """One row per conversation, record and participant who speaks in it.

    A record has at most ``turns`` spoken messages of its own, and a quarter as
    many from before it.

    Returns ``conv_id``, ``part`` (number of the record in the conversation),
    ``speaker``, ``n_turns`` (messages shown), ``text`` and ``targets``: ranges (``start``,
    ``end``) of characters of ``text`` that the speaker says, closing mark
    included.  Messages are ordered by turn, then role and text.  A null role
    is the speaker ``unknown``, a null text is empty, a null turn counts as 0,
    and repeated rows count once.  Marks inside messages are broken up by a
    blank.  Instructions (role ``system``) are context and no speaker.
    """
    turn = F.coalesce("turn", F.lit(0)).cast("long")
    messages = conversations.select(
        "conv_id",
        F.struct(
            turn.alias("turn"),
            F.coalesce("role", F.lit("unknown")).alias("role"),
            F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
        ).alias("message"),
    ).distinct()
    spoken = F.col("message.role") != INSTRUCTIONS
    so_far = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = messages.select(
        "*", F.count_if(spoken).over(so_far).alias("number"), F.count_if(spoken).over(Window.partitionBy("conv_id")).alias("all")
    )
    record = lambda number: F.floor(F.greatest(F.col(number) - 1, F.lit(0)) / turns).cast("long")
    placed = counted.select("conv_id", "message", "number", record("number").alias("own_part"), record("all").alias("last"))
    carried = F.col("number") > (F.col("own_part") + 1) * turns - turns // 4
    until = F.when(~spoken, F.col("last")).when(carried, F.least("last", F.col("own_part") + 1)).otherwise(F.col("own_part"))
    placed = placed.select("conv_id", "message", "own_part", F.explode(F.sequence("own_part", until)).alias("part"))
    shown = F.struct("message.turn", "message.role", "message.text", (F.col("part") == F.col("own_part")).alias("new"))
    records = placed.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(shown)).alias("said"))
    speakers = F.array_distinct(F.transform(F.filter("said", lambda m: m["new"] & (m["role"] != INSTRUCTIONS)), lambda m: m["role"]))
    each = records.select("*", F.explode(speakers).alias("speaker"))
    each = each.select("*", F.transform("said", lambda t: _message(t, F.col("speaker"))).alias("shown"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("targets"))

    def add(state: Column, message: Column) -> Column:
        start = state["at"] + F.length(message["head"])
        end = start + F.length(message["body"])
        target = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(message["own"], F.concat(state["targets"], target)).otherwise(state["targets"]).alias("targets"))

    return each.select(
        "conv_id",
        "part",
        "speaker",
        F.size("said").cast("long").alias("n_turns"),
        F.array_join(F.transform("shown", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
        F.aggregate("shown", empty, add)["targets"].alias("targets"),
    )


def conversation_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored conversation from each participant's point of view."""
    return rotate_perspectives(spark.read.parquet(table_path(source_dir, "conversations")))
