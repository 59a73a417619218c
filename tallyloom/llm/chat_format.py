"""Renders dialogues from each participant's side, for training on every speaker.

For each participant, the dialogue is written with that speaker as the
assistant and all others as named users. A mask marks the characters that the
assistant says, so that training counts only these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Turns that one row holds at most. Longer dialogues go on in further rows, so that none has to fit into one task.
TURNS_PER_PART = 256
INSTRUCTIONS = "system"
UNNAMED = "unnamed"


def header(speaker: Column, participant: Column) -> Column:
    """The opening of a message as the participant sees it; the instructions stay what they are."""
    return (
        F.when(speaker == INSTRUCTIONS, F.lit("<|system|>\n"))
        .when(speaker == participant, F.lit("<|assistant|>\n"))
        .otherwise(F.concat(F.lit("<|user name="), speaker, F.lit("|>\n")))
    )


def perspectives(turns: DataFrame) -> DataFrame:
    """Render every dialogue once for each of its participants.

    Takes `conv_id`, `turn`, `role` (the speaker's name) and `text`; other
    columns are ignored. Returns `conv_id`, `participant`, `part`, `n_turns`,
    `rendered` and `mask`, an array of (start, end) in code points, the end
    exclusive. A part holds the turns numbered from 256 times `part`; ordinary
    dialogues have one part.

    `system` gives instructions and is no participant; a dialogue of instructions
    alone gives no row. A null role is a speaker called `unnamed`, a null text is
    an empty message, and turns without a number come first, in part -1. A
    repeated row is one message delivered again and is rendered once; messages
    with the same number follow each other by speaker and text.
    """
    messages = turns.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(-1)).cast("long").alias("part"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(UNNAMED)).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    parts = messages.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "text"))).alias("messages"))
    speakers = messages.filter(F.col("speaker") != INSTRUCTIONS).select("conv_id", F.col("speaker").alias("participant")).distinct()
    seen = parts.join(speakers.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv")))
    rendered = F.transform(
        "messages",
        lambda m: F.struct(
            header(m["speaker"], F.col("participant")).alias("header"),
            F.concat(m["text"], F.lit("<|end|>\n")).alias("text"),
            (m["speaker"] == F.col("participant")).alias("spoken"),
        ),
    )
    # What the assistant says counts up to and with the mark that ends the message.
    walked = F.aggregate(
        "rendered",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask")),
        lambda a, m: F.struct(
            (a["at"] + F.length(m["header"]) + F.length(m["text"])).alias("at"),
            F.when(
                m["spoken"],
                F.concat(
                    a["mask"],
                    F.array(
                        F.struct(
                            (a["at"] + F.length(m["header"])).alias("start"),
                            (a["at"] + F.length(m["header"]) + F.length(m["text"]) - 1).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(a["mask"])
            .alias("mask"),
        ),
    )
    return seen.withColumn("rendered", rendered).select(
        "conv_id",
        "participant",
        "part",
        F.size("messages").cast("long").alias("n_turns"),
        F.array_join(F.transform("rendered", lambda m: F.concat(m["header"], m["text"])), "").alias("rendered"),
        walked["mask"].alias("mask"),
    )
