"""Spread documents evenly over shards, keeping linked documents together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.ranks import number_rows
from meterlake.session import reliable_checkpoint
from meterlake.sources.tables import read_table

SHARDS = 8
ROUNDS = 8
PARTS = 64


def propagate_labels(groups: DataFrame, capacity: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Give each group of rows with the same ``link`` one ``shard``, where most of its rows lie.

    ``groups`` has link, n (rows) and votes (rows per shard).  In each round every
    group without a shard asks for the one with most of its rows among those with
    room for all of it.  Shards admit whole groups within their ``capacity``, large
    ones first; the others ask again.  Groups that fit nowhere keep a null shard.
    """
    groups, free = groups.withColumn("shard", F.lit(None).cast("int")), list(capacity)
    for turn in range(rounds):
        wishes = [
            F.when(F.col("n") <= room, F.struct(F.col("votes")[s].alias("votes"), F.xxhash64("link", F.lit(s)).alias("tie"), F.lit(s).alias("shard")))
            for s, room in enumerate(free)
        ]
        goal = F.when(F.col("shard").isNull(), F.array_max(F.array(*wishes))["shard"])
        # Groups of like size are admitted in parts drawn by hash, so that only sums reach the driver.
        part = F.floor(F.log2("n")) * PARTS + F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(PARTS))
        asked = groups.withColumn("goal", goal).withColumn("part", part * len(free) + F.col("goal"))
        parts = asked.where("goal is not null").groupBy("part", "goal").agg(F.sum("n").alias("n")).collect()
        admitted = []
        for p in sorted(parts, key=lambda p: -p["part"]):
            if p["n"] <= free[p["goal"]]:
                free[p["goal"]] -= p["n"]
                admitted.append(p["part"])
        if not admitted:
            break
        groups = asked.withColumn("shard", F.when(F.col("part").isin(admitted), F.col("goal")).otherwise(F.col("shard"))).drop("goal", "part")
        groups = reliable_checkpoint(groups, persist=False)
        if len(admitted) == len(parts):
            break  # what still waits fits nowhere
    return groups


def pick(index: Column, values: list[int]) -> Column:
    """``values[index]`` for a short list known to the driver."""
    return F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), index.cast("int") + 1)


def balanced_shards(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Give every row a ``shard`` and a ``slot`` in it; row counts differ by at most one.

    Documents with equal texts are linked and placed in one shard as far as the
    even sizes allow: rows start on a shard drawn from their id, and links pull
    them together under capacity quotas (:func:`propagate_labels`).  Rows without
    links and groups larger than a shard fill what is left.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, law
    ("rows"), shard, slot (gapless from 0 in each shard), grown_shard (null: the
    placement depends on all rows) and ``linked`` (whether another row has the
    same text).  Null texts are all equal, with size 1 and the checksum of an
    empty text; repeated rows are placed one by one; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64("text", F.octet_length("text")).alias("link"),
    )
    rows = reliable_checkpoint(rows.withColumn("_id", F.monotonically_increasing_id()), persist=False)
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]

    start = F.pmod(F.xxhash64("doc_id", "_id"), F.lit(shards)).cast("int").alias("shard")
    votes = F.array(*(F.count_if(F.col("shard") == s) for s in range(shards))).alias("votes")
    groups = rows.select("link", start).groupBy("link").agg(F.count("*").alias("n"), votes).where("n > 1")
    homes = propagate_labels(reliable_checkpoint(groups, persist=False), quota, rounds)
    placed = (
        rows.join(homes.select("link", "n", F.col("shard").alias("_home")), "link", "left")
        .withColumn("linked", F.col("n").isNotNull())
        .withColumn("shard", F.coalesce("_home", start))
        .withColumn("_last", F.col("_home").isNull())
        .drop("_home", "n")
    )
    ranked = number_rows(placed, order=["_last", "link", "_id"], within=["shard"])

    held = {r["shard"]: r["count"] for r in ranked.groupBy("shard").count().collect()}  # one row per shard
    fits = F.col("position") < pick(F.col("shard"), quota)
    stay = ranked.where(fits).withColumn("slot", F.col("position"))
    ends, gaps = [], 0
    for s in range(shards):
        gaps += max(0, quota[s] - held.get(s, 0))
        ends.append(gaps)
    spare = number_rows(ranked.where(~fits).drop("position"), order=["link", "_id"])
    goal = F.size(F.filter(F.array(*(F.lit(e).cast("long") for e in ends)), lambda e: e <= F.col("position")))
    first_free = [min(quota[s], held.get(s, 0)) - (ends[s - 1] if s else 0) for s in range(shards)]
    moved = spare.withColumn("shard", goal).withColumn("slot", F.col("position") + pick(F.col("shard"), first_free))
    out = ["doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot"]
    out += [F.lit(None).cast("int").alias("grown_shard"), "linked"]
    return stay.select(*out).unionByName(moved.select(*out))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` placed in eight even shards."""
    return balanced_shards(read_table(spark, folder, "documents"))
