"""Chat training texts from the view of every speaker of a conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from meterlake.llm.ranks import number_rows
from meterlake.sources.tables import read_table

SYSTEM = "system"
UNNAMED = "unknown"
TURNS_PER_PART = 256


def escaped(text: Column) -> Column:
    """``text`` with a backslash more in every ``<|``, so that what people write starts no turn.

    Taking one backslash out of ``<``, backslashes, ``|`` gives the text back.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def escaped_name(name: Column) -> Column:
    """A name in which no ``|>`` can end the line it stands in either."""
    return F.regexp_replace(escaped(name), r"\|(\\*)>", r"|\\$1>")


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render each dialogue once per participant, who speaks as the assistant.

    ``turns`` has conv_id, turn, role and text.  In a participant's rendering
    their own turns are the assistant's, system turns stay, and everybody else
    is a user under their own name.  ``loss_spans`` gives the start and end (in
    characters of ``text``) of what the assistant says, the only part to train
    on; ``messages`` holds the same turns as records.  Marks of turns inside texts
    and names are escaped in ``text``, see :func:`escaped`.

    A dialogue longer than ``turns_per_part`` turns continues in further rows
    (``part`` 0, 1, ...), so no row has to hold an unbounded conversation.
    Turns are ordered by turn (null first), then speaker and text; repeated
    rows are repeated turns.  Turns without a speaker are shown as a user named
    "unknown" and have no rendering of their own; a conversation of system or
    unnamed turns only gives no row.  Null text is an empty turn.  Rows without
    conv_id belong to no conversation and are left out.  Other columns are ignored.
    """
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.nullif(F.trim("role"), F.lit("")).alias("who"), F.coalesce("text", F.lit("")).alias("said")
    )
    placed = number_rows(said, order=["turn", "who", "said"], within=["conv_id"])
    speakers = said.where(F.col("who").isNotNull() & (F.col("who") != SYSTEM)).select("conv_id", F.col("who").alias("speaker")).distinct()

    own = F.col("who").eqNullSafe(F.col("speaker"))
    role = F.when(own, "assistant").when(F.col("who") == SYSTEM, SYSTEM).otherwise("user")
    name = F.when(F.col("role") == "user", F.coalesce("who", F.lit(UNNAMED)))
    head = F.concat(F.lit("<|"), "role", F.coalesce(F.concat(F.lit(" name="), escaped_name(F.col("name"))), F.lit("")), F.lit("|>\n"))
    part = ["conv_id", "speaker", "part"]
    before = W.partitionBy(*part).orderBy("position").rowsBetween(W.unboundedPreceding, -1)
    rendered = (
        placed.join(speakers, "conv_id")
        .withColumn("part", F.floor(F.col("position") / turns_per_part))
        .withColumn("role", role)
        .withColumn("name", name)
        .withColumn("head", head)
        .withColumn("block", F.concat("head", escaped(F.col("said")), F.lit("<|end|>\n")))
        .withColumn("start", F.coalesce(F.sum(F.length("block")).over(before), F.lit(0)) + F.length("head"))
        # The assistant also learns to end its turn, but not the line break after that.
        .withColumn("end", F.col("start") + F.length("block") - F.length("head") - 1)
    )
    message = F.struct("position", "block", "start", "end", "role", "name", F.col("said").alias("content"))
    turns_of = F.col("turns")
    return (
        rendered.groupBy(*part)
        .agg(F.array_sort(F.collect_list(message)).alias("turns"))
        .select(
            *part,
            F.size(turns_of).alias("n_turns"),
            F.array_join(turns_of["block"], "").alias("text"),
            F.transform(
                F.filter(turns_of, lambda m: m["role"] == "assistant"),
                lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")),
            ).alias("loss_spans"),
            F.transform(
                turns_of,
                lambda m: F.struct(m["role"].alias("role"), m["name"].alias("name"), m["content"].alias("content"), (m["role"] == "assistant").alias("train")),
            ).alias("messages"),
        )
    )


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all ``conversations``, one rendering per participant."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
