"""Mix sources to target weights by a temperature, repeating small sources in whole epochs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.joins import broadcast_if_small
from meterlake.llm.words import words
from meterlake.session import reliable_checkpoint
from meterlake.sources.tables import read_table

ENTROPY_SHARE = 0.95
MAX_EPOCHS = 4.0
BLOCKS = 64
STEPS = 4096
BISECTIONS = 20


def fit_exponent(sources: DataFrame, entropy_share: float = ENTROPY_SHARE, max_epochs: float = MAX_EPOCHS) -> float:
    """The exponent nearest to 1 whose weights reach the entropy, but within the repetition limit.

    Weights are token shares raised to the exponent: 1 keeps the natural mix, 0
    makes all sources equal.  ``entropy_share`` is the entropy wanted as a share
    of that of equal weights.  A source's epochs are counted against the source
    used once; if the limit is in the way of the entropy, the limit holds.
    ``sources`` has a column tokens; each trial is one small aggregation.
    """
    used = sources.where("tokens > 0")
    top, low, n = used.agg(F.max("tokens"), F.min("tokens"), F.count("*")).first()
    if n < 2 or top == low:
        return 1.0
    share = F.col("tokens") / F.lit(float(top))

    def too_flat(exponent: float) -> bool:
        if (top / low) ** (1 - exponent) > max_epochs:
            return True
        power = F.pow(share, F.lit(exponent))
        total, logs = used.agg(F.sum(power), F.sum(power * F.log(power))).first()
        return math.log(total) - logs / total >= entropy_share * math.log(n)

    flat, natural = 0.0, 1.0
    if too_flat(natural):
        return natural
    for _ in range(BISECTIONS):
        middle = (flat + natural) / 2
        flat, natural = (middle, natural) if too_flat(middle) else (flat, middle)
    return flat if (top / low) ** (1 - flat) <= max_epochs else natural


def mix_sources(
    docs: DataFrame,
    entropy_share: float = ENTROPY_SHARE,
    max_epochs: float = MAX_EPOCHS,
    blocks: int = BLOCKS,
) -> DataFrame:
    """Repeat documents so that every source gets its weight of the tokens.

    The budget is the smallest at which every source is used once in full, so no
    document is left out; sources below their weight are repeated: whole epochs,
    then the start of one more permutation of the source.  The permutations are
    cut into ``blocks`` training blocks that each hold all sources at their weights.

    Returns the columns of ``docs`` (one row per use) with epoch (from 0), block
    (from 0), place (a shuffled order inside the block) and weight (the source's).
    Tokens are words between white space.  A null source is a source of its own;
    null or empty texts count no tokens and follow their source's epochs.  Equal
    rows are repeated alike.  Columns of those four names in ``docs`` are replaced.
    """
    docs = docs.drop("epoch", "block", "place", "weight")
    site = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    spot = F.pmod(F.xxhash64("doc_id", "text"), F.lit(STEPS)).cast("int")
    steps = docs.groupBy(site.alias("_site"), spot.alias("_spot")).agg(F.sum(F.size(words(F.col("text"))).cast("long")).alias("n"))
    # At most STEPS rows per source, however many documents it has.
    sums = F.array_sort(F.collect_list(F.struct("_spot", "n")))
    sources = reliable_checkpoint(steps.groupBy("_site").agg(F.sum("n").alias("tokens"), sums.alias("steps")))

    exponent = fit_exponent(sources, entropy_share, max_epochs)
    tokens = F.col("tokens").cast("double")
    power = F.when(F.col("tokens") > 0, F.pow(tokens, F.lit(exponent))).otherwise(0.0)
    total, budget = sources.agg(F.sum(power), F.max(tokens / F.nullif(power, F.lit(0.0)))).first()
    epochs = F.when(F.col("tokens") > 0, F.greatest(F.lit(1.0), F.lit(budget) * power / tokens)).otherwise(1.0)
    # For each step of a permutation: the share of the source's tokens before and up to it.
    spread = F.aggregate(
        "steps",
        F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<struct<spot:int,before:double,upto:double>>").alias("at")),
        lambda a, s: F.struct(
            (a["sum"] + s["n"]).alias("sum"),
            F.concat(
                a["at"],
                F.array(
                    F.struct(
                        s["_spot"].alias("spot"),
                        F.coalesce(F.try_divide(a["sum"], F.col("tokens")), F.lit(0.0)).alias("before"),
                        F.coalesce(F.try_divide(a["sum"] + s["n"], F.col("tokens")), F.lit(0.0)).alias("upto"),
                    )
                ),
            ).alias("at"),
        ),
    )["at"]
    plan = (
        sources.select("_site", F.coalesce(power / F.lit(total), F.lit(0.0)).alias("weight"), epochs.alias("_epochs"), F.explode(spread).alias("_at"))
        .select("_site", "weight", "_epochs", F.col("_at.spot").alias("_spot"), F.col("_at.before").alias("_before"), F.col("_at.upto").alias("_upto"))
    )
    uses = F.floor("_epochs") + F.when(F.col("_upto") <= F.col("_epochs") - F.floor("_epochs"), 1).otherwise(0)
    reached = (F.col("epoch") + F.col("_before")) / F.col("_epochs")
    return (
        docs.withColumn("_site", site)
        .withColumn("_spot", spot)
        .join(broadcast_if_small(plan), ["_site", "_spot"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), (uses - 1).cast("int"))))
        .withColumn("block", F.least(F.floor(reached * blocks), F.lit(blocks - 1)).cast("int"))
        .withColumn("place", F.xxhash64("doc_id", "text", "epoch", "block"))
        .select(*docs.columns, "epoch", "block", "place", "weight")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of every document of ``documents`` in the mixed training order, without the texts."""
    return mix_sources(read_table(spark, folder, "documents")).drop("text")
