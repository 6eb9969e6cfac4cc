"""Chat training texts from every speaker's point of view.

A dialogue of several people teaches more than one lesson: each speaker can be the assistant
once, with the others as named users.  The loss mask covers what the assistant of that view says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A text trains the turns of so many bytes.  A task holds it several times over while rendering it.
WHOLE_BYTES = 32 << 20
# What a turn takes in memory besides its text and its speaker's name.
TURN_BYTES = 64
SYSTEM = "system"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def harmless(text: Column) -> Column:
    """A text in which the format's own markers can't occur."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def in_parts(turns: DataFrame, whole_bytes: int) -> DataFrame:
    """The turns with their ``part`` and whether it is their ``own`` or holds them as context.

    One rule holds for all dialogues: a turn belongs to the stretch of ``whole_bytes`` in which it begins.  A part
    also holds the last half of the stretch before it and all earlier system turns, so what a turn is trained with
    depends on the turns before it only, however long the dialogue goes on.
    """
    dialogue = Window.partitionBy("conversation", "spread")
    size = F.octet_length("text") + F.octet_length("speaker") + F.lit(TURN_BYTES).cast("long")
    part_at = lambda byte: F.floor(byte / whole_bytes)
    measured = turns.withColumn("end", F.sum(size).over(dialogue.orderBy("turn", "speaker", "text").rowsBetween(Window.unboundedPreceding, 0)))
    measured = measured.withColumn("total", F.sum(size).over(dialogue)).withColumn("first", part_at(F.col("end") - size))
    end = F.col("end") - 1
    places = F.when(F.col("speaker") == SYSTEM, F.sequence("first", part_at(F.col("total") - 1))).otherwise(
        F.array_distinct(F.array("first", part_at(end), part_at(end + whole_bytes // 2)))
    )
    return measured.select("conversation", "spread", "turn", "speaker", "text", F.posexplode(places).alias("copy", "part")).withColumn("own", F.col("copy") == 0)


def rotate_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    whole_bytes: int = WHOLE_BYTES,
) -> DataFrame:
    """One row per dialogue and speaker in it: the dialogue as that speaker's training text.

    Columns: the conversation, ``part``, ``speaker``, ``n_turns``, ``text`` and ``trained``, the spans of ``text``
    that the loss covers (code points from 0, ends exclusive).  System turns keep their role in every view.
    Turns are ordered by number, then speaker, then text; gaps between numbers mean nothing and repeated turns stay.
    A null speaker is called ``unknown``, a null text is empty, and turns without a number, whose place is unknown,
    form texts of their own (``part`` is null).

    Each turn is trained in one part, and each part trains ``whole_bytes`` of turns.  Before them it holds half of that of
    earlier turns and all earlier system turns, which the loss leaves out.
    A part in which a speaker is silent would train nothing and has no row for that speaker.
    """
    speaker = F.coalesce(F.regexp_replace(F.col(speaker_col).cast("string"), r"[\s<>|]+", "_"), F.lit("unknown"))
    rows = turns.select(
        F.col(conversation_col).alias("conversation"),
        F.when(F.col(turn_col).isNull(), F.pmod(F.xxhash64(text_col), F.lit(1024))).alias("spread"),
        F.col(turn_col).alias("turn"),
        speaker.alias("speaker"),
        harmless(F.col(text_col)).alias("text"),
    )
    user_head = lambda name: F.concat(F.lit(f"{OPEN}user name="), name, F.lit("\n"))
    assistant_head, system_head, tail = f"{OPEN}assistant\n", f"{OPEN}system\n", f"{CLOSE}\n"

    # Where a turn ends if no speaker is the assistant; each turn of the assistant then shifts the rest by the same length.
    length = F.when(F.col("speaker") == SYSTEM, len(system_head)).otherwise(F.length(user_head(F.col("speaker")))) + F.length("text") + len(tail)
    so_far = Window.partitionBy("conversation", "spread", "part").orderBy("turn", "speaker", "text", "own").rowsBetween(Window.unboundedPreceding, 0)
    placed = in_parts(rows, whole_bytes).withColumn("end", F.sum(length).over(so_far))
    parts = placed.groupBy("conversation", "spread", "part").agg(F.sort_array(F.collect_list(F.struct("end", "speaker", "text", "own"))).alias("said"))
    trained = F.array_distinct(F.transform(F.filter("said", lambda said: said["own"] & (said["speaker"] != SYSTEM)), lambda said: said["speaker"]))
    views = parts.select("*", F.explode(trained).alias("speaker"))

    def head(said: Column) -> Column:
        return F.when(said["speaker"] == F.col("speaker"), assistant_head).when(said["speaker"] == SYSTEM, system_head).otherwise(user_head(said["speaker"]))

    def span(said: Column, earlier: Column) -> Column:
        end = said["end"] + (earlier + 1) * (len(assistant_head) - F.length(user_head(F.col("speaker")))) - 1
        start = end - F.length(said["text"]) - len(CLOSE)
        return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"), said["own"].alias("own"))

    spans = F.filter(F.transform(F.filter("said", lambda said: said["speaker"] == F.col("speaker")), span), lambda s: s["own"])
    text = F.array_join(F.transform("said", lambda said: F.concat(head(said), said["text"], F.lit(tail))), "")
    return views.select(
        F.col("conversation").alias(conversation_col),
        F.when(F.col("spread").isNull(), F.col("part")).alias("part"),
        "speaker",
        F.size("said").alias("n_turns"),
        text.alias("text"),
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("trained"),
    )
