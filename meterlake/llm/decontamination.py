"""Find benchmark items inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.joins import broadcast_if_small
from meterlake.llm.words import SHINGLE_WORDS, hashed_shingles, words
from meterlake.session import reliable_checkpoint
from meterlake.sources.tables import read_table

SIMILARITY = 0.8
# Fingerprints are compared in 8 blocks of 8 bits, each up to 2 bits apart.  Two
# fingerprints that differ in at most 8 * (2 + 1) - 1 = 23 bits have such a block.
BLOCKS, BLOCK_BITS, FLIPS = 8, 8, 2


def simhash(rows: DataFrame, keys: list[str]) -> DataFrame:
    """A 64-bit SimHash per key over the rows' column ``h``, each row of weight one; with ``size``, their number.

    Counts of two bits share one sum: bit b in its lower half, bit b + 32 in the upper.
    """
    pair = F.lit(0x100000001)
    sums = [F.sum(F.shiftrightunsigned("h", b).bitwiseAND(pair)).alias(f"_{b}") for b in range(32)]
    counted = rows.groupBy(*keys).agg(F.count("*").alias("size"), *sums)
    bits = F.lit(0).cast("long")
    for b in range(32):
        low, high = F.col(f"_{b}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_{b}", 32)
        for n, at in ((low, b), (high, b + 32)):
            bits = bits.bitwiseOR(F.when(2 * n > F.col("size"), F.shiftleft(F.lit(1).cast("long"), at)).otherwise(F.lit(0).cast("long")))
    return counted.select(*keys, "size", bits.alias("print"))


def blocks(bits: Column, flips: int) -> Column:
    """Block numbers with the block's value, and with all values up to ``flips`` bits from it."""
    masks = [m for m in range(1 << BLOCK_BITS) if m.bit_count() <= flips]
    value = lambda b: F.shiftrightunsigned(bits, b * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    near = lambda b: F.transform(F.array(*map(F.lit, masks)), lambda m: F.struct(F.lit(b).alias("block"), value(b).bitwiseXOR(m.cast("long")).alias("value")))
    return F.concat(*(near(b) for b in range(BLOCKS)))


def starts(similarity: float) -> Column:
    """Where windows of ``item_size`` shingles start that hold enough of the sorted shared places ``ats``."""
    ats, size = F.col("ats"), F.col("item_size")
    least = F.greatest(F.ceil(size * similarity - 1e-9), F.lit(1)).cast("int")
    full = F.filter(ats, lambda at, k: F.get(ats, k + least - 1) < at + size)
    cut = F.filter(ats, lambda at, k: (k >= least - 1) & (at < size - 1))
    return F.array_distinct(F.concat(full, F.transform(cut, lambda at: at - size + 1)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold a benchmark item, or nearly so: doc_id, item_id, start_word, distance, similarity.

    Windows as long as the item are laid over the document from every shingle of
    five words that the two share, in any order; sliding a window to its first
    shared shingle loses none, so no other window is more similar.  At the start
    of a document shorter windows end at a shared shingle.  Windows with too few
    shared shingles to reach ``similarity`` are left out.
    Windows and items get a SimHash, a multi-index over its blocks finds all
    fingerprints within 23 bits, and the pairs found are compared exactly: the
    weighted Jaccard similarity, a shingle weighing as often as it occurs, must
    reach ``similarity``.  The best window of each document and item is returned.

    Null or empty texts on either side match nothing; an item of fewer than five
    words matches only a document that consists of it.  Rows that repeat a doc_id
    count as one document, rows that repeat an item_id as one item; rows without
    id are left out.  No documents or no items give no rows.
    """
    shingle = lambda t: F.posexplode(hashed_shingles(words(t))).alias("at", "h")
    items = reliable_checkpoint(benchmark.where("item_id is not null").dropDuplicates(["item_id"]).select("item_id", shingle(F.col("text"))))
    texts = docs.where("doc_id is not null").select("doc_id", "text")

    met = texts.select("doc_id", shingle(F.col("text"))).join(broadcast_if_small(items.select("item_id", "h").distinct()), "h")
    shared = met.groupBy("doc_id", "item_id").agg(F.array_sort(F.collect_set("at")).alias("ats"))
    sizes = items.groupBy("item_id").agg(F.count("*").cast("int").alias("item_size"))
    spots = shared.join(broadcast_if_small(sizes), "item_id").select("doc_id", "item_id", "item_size", F.explode(starts(similarity)).alias("start"))
    spots = reliable_checkpoint(spots)

    hit = broadcast_if_small(spots.select("doc_id").distinct())
    inside = texts.join(hit, "doc_id", "left_semi").select("doc_id", shingle(F.col("text"))).dropDuplicates(["doc_id", "at"])
    window = ["doc_id", "item_id", "start"]
    covered = spots.select(*window, F.explode(F.sequence(F.col("start"), (F.col("start") + F.col("item_size") - 1).cast("int"))).alias("at"))
    held = reliable_checkpoint(covered.join(inside, ["doc_id", "at"]).select(*window, "h"))

    index = simhash(items, ["item_id"]).select("item_id", F.col("print").alias("item_print"), F.explode(blocks(F.col("print"), FLIPS)).alias("near"))
    prints = simhash(held, window).withColumn("near", F.explode(blocks(F.col("print"), 0)))
    found = prints.join(broadcast_if_small(index), ["item_id", "near"]).select(
        *window, "size", F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))).alias("distance")
    ).distinct()

    weights = held.groupBy(*window, "h").agg(F.count("*").alias("n"))
    item_weights = items.groupBy("item_id", "h").agg(F.count("*").alias("item_n"))
    common = weights.join(broadcast_if_small(item_weights), ["item_id", "h"]).groupBy(*window).agg(F.sum(F.least("n", "item_n")).alias("common"))
    exact = found.join(common, window).join(broadcast_if_small(sizes), "item_id")
    exact = exact.withColumn("similarity", F.col("common") / (F.col("size") + F.col("item_size") - F.col("common")))
    best = F.max_by(F.struct("start", "distance", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    leaks = exact.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best)
    return leaks.select("doc_id", "item_id", F.col("best.start").alias("start_word"), "best.distance", "best.similarity")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without doc_id stay."""
    leaked = reliable_checkpoint(find_leaks(docs, benchmark).select("doc_id").distinct())
    return docs.join(broadcast_if_small(leaked), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
