"""Render dialogues for training, once from the side of every speaker.

For each participant, the dialogue is written out with that participant as the
assistant and all others as named users. Spans mark what the assistant says,
so that a trainer can mask everything else. Long dialogues come in parts of 256
turn numbers each; joined in order, the parts are the whole dialogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TURNS_PER_PART = 256
SYSTEM = "system"
END = "<|end|>\n"


def _header(speaker: Column, me: Column) -> Column:
    name = F.coalesce(speaker, F.lit("unknown"))
    return F.when(speaker == SYSTEM, "<|system|>\n").when(speaker == me, "<|assistant|>\n").otherwise(F.concat(F.lit("<|user:"), name, F.lit("|>\n")))


def _trained(turns: Column, me: Column) -> Column:
    """array(struct(start, end)): where the assistant's words and their end marks stand in the rendered text."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_header(turn["speaker"], me))
        end = begin + F.length(turn["text"]) + len(END)
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(turn["speaker"] == me, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def render_perspectives(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text"
) -> DataFrame:
    """(conversation, speaker, part, n_turns, text, trained), one row per participant and part.

    The speaker `system` gives instructions and is no participant. A null speaker
    is rendered as the user `unknown`, a null text as an empty one. Turns without a
    number form the last part; turns with one number are sorted by speaker and
    text. Exact repeats of a numbered turn count once. Turns without a conversation belong
    to no dialogue and are left out. Markers inside a text are kept as they
    are: the spans in `trained` (code points, end exclusive) tell what counts.
    """
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(speaker).alias("speaker"), F.coalesce(text, F.lit("")).alias("text"),
        F.when(F.col(turn).isNull(), F.monotonically_increasing_id()).alias("row"),  # keeps equal turns without a number apart
    )
    part = F.when(F.col("turn").isNotNull(), F.floor(F.col("turn") / TURNS_PER_PART)).alias("part")
    parts = rows.groupBy("conversation", part).agg(F.sort_array(F.collect_set(F.struct("turn", "speaker", "text", "row"))).alias("turns"))
    speakers = rows.where(F.col("speaker") != SYSTEM).select("conversation", F.col("speaker").alias("me")).distinct()

    def written(t: Column) -> Column:
        return F.concat(_header(t["speaker"], F.col("me")), t["text"], F.lit(END))

    return parts.join(speakers, "conversation").select(
        F.col("conversation").alias(conversation),
        F.col("me").alias("speaker"),
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", written), "").alias("text"),
        _trained(F.col("turns"), F.col("me")).alias("trained"),
    )


def run_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation from the side of each of its speakers."""
    return render_perspectives(spark.read.parquet(f"{base_dir}/conversations.parquet"))
