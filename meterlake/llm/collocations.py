"""Phrases whose words occur together far more often than apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from meterlake.session import reliable_checkpoint
from meterlake.sources.tables import read_table

LONGEST = 3
AT_LEAST = 10
TOP = 2000
#: A phrase gives way to a longer one that makes up this percentage of its occurrences.
ABSORBED = 50
UNKNOWN_LANG = "und"

# A phrase ends at . , ; : ! ? and at line breaks, all of which become a full stop here.
STOP = b"."
STOPS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", STOP * 9)
CHUNK_BYTES = 1_500_000
#: Windows are dealt into at least so many buckets; more where there are more shuffle partitions.
BUCKETS = 1024


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts as numbers, 0 between phrases, and the word of each number."""
    data = STOP.join(texts).lower().translate(STOPS).replace(STOP, b" . ")
    codes, found = pd.factorize(np.array([STOP, *data.split(), STOP], dtype=object))
    return codes, found


def chunks(texts: pd.Series) -> Iterator[list[bytes]]:
    """Texts as UTF-8, a megabyte or two at a time."""
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def windows(codes: np.ndarray, found: np.ndarray, longest: int, buckets: int) -> pd.DataFrame:
    """The windows of ``longest`` words at each word, counted and packed.

    Windows end with their phrase.  Columns: bucket (hashed from the first two words),
    n, and seen: all windows of the bucket found n times, one on each line.
    """
    at = np.flatnonzero(codes)
    lead = {"w0": codes[at]}
    for k in range(1, longest):
        lead[f"w{k}"] = np.where(lead[f"w{k - 1}"] > 0, codes[np.minimum(at + k, len(codes) - 1)], 0)
    counted = pd.DataFrame(lead).groupby(list(lead), sort=False).size().reset_index(name="n")
    hashed = pd.util.hash_array(found, categorize=False)
    first, second = (hashed[counted[w]] for w in ("w0", "w1"))
    counted["bucket"] = ((first * np.uint64(0x9E3779B97F4A7C15) ^ second) % np.uint64(buckets)).astype(int)
    counted = counted.sort_values(["bucket", "n", "w0", "w1"], ignore_index=True)
    names = [w.decode("utf-8", "surrogatepass") for w in found]
    behind = np.array(["", *(" " + w for w in names[1:])], dtype=object)
    seen = np.array(names, dtype=object)[counted["w0"]]
    for k in range(1, longest):
        seen = seen + behind[counted[f"w{k}"]]
    key = counted[["bucket", "n"]].to_numpy()
    starts = np.append(0, np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1)
    packed = ["\n".join(seen[i:j]) for i, j in zip(starts, np.append(starts[1:], len(key)))]
    return pd.DataFrame({"bucket": key[starts, 0], "n": key[starts, 1], "seen": packed})


def count_phrases(docs: DataFrame, longest: int = LONGEST, at_least: int = AT_LEAST) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``at_least`` times in their language.

    Columns: lang, words (an array, empty for the number of all words) and n.

    Only the longest windows are counted: at each word, it and the next ones, padded
    with null behind the end of a phrase.  Rolling the counts up over ever shorter
    prefixes adds up those of all shorter phrases.

    Windows travel packed in buckets by their first two words.  The task that gets a
    bucket knows the whole count of its windows and of their prefixes down to two
    words, and cuts rare ones down to a prefix that is not, which leaves the sums as
    they are and few windows to roll up.
    """
    buckets = max(BUCKETS, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for lang, texts in f.groupby("lang")["text"]:
                for codes, found in map(word_codes, chunks(texts)):
                    if codes.any():
                        yield windows(codes, found, longest, buckets).assign(lang=lang)

    text = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"), "text").where("text is not null")
    packed = text.mapInPandas(pack, "lang string, bucket int, n long, seen string").repartition("lang", "bucket")
    counted = packed.select("lang", "bucket", "n", F.explode(F.split("seen", "\n")).alias("window"), F.lit(False).alias("needed"))
    for k in range(longest, 1, -1):
        counted = counted.groupBy("lang", "bucket", "window").agg(F.sum("n").alias("n"), F.bool_or("needed").alias("needed"))
        whole = F.size(F.split("window", " ")) == k
        rare = whole & (F.col("n") < at_least) & ~F.col("needed")
        shorter = F.substring_index("window", " ", k - 1)
        row = F.struct(F.when(rare, shorter).otherwise(F.col("window")).alias("window"), "n", "needed")
        # What remains of a frequent window's prefix belongs to a frequent prefix too.
        prefix = F.struct(shorter.alias("window"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("needed"))
        rows = F.when(whole & ~rare, F.array(row, prefix)).otherwise(F.array(row))
        counted = counted.select("lang", "bucket", F.inline(rows))

    lead = [f"w{k}" for k in range(longest)]
    columns = [F.get(F.split("window", " "), F.lit(k)).alias(w) for k, w in enumerate(lead)]
    levels = counted.select("lang", *columns, "n").rollup("lang", *lead).agg(F.sum("n").alias("n"), F.grouping_id().alias("_rolled"))
    words, complete = F.array().cast("array<string>"), F.col("_rolled") == (1 << longest) - 1
    for k in range(1, longest + 1):
        level = F.col("_rolled") == (1 << (longest - k)) - 1
        words = F.when(level, F.array(*lead[:k])).otherwise(words)
        complete = complete | (level & F.col(lead[k - 1]).isNotNull() & (F.col("n") >= at_least))
    return levels.where(complete).select("lang", words.alias("words"), "n")


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a a / (left right)), exact beyond 64 bits."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, longest: int = LONGEST, at_least: int = AT_LEAST, top: int = TOP) -> DataFrame:
    """The phrases of each language that hold together best.

    A phrase is a run of 2 to ``longest`` words without punctuation or a line break
    inside, found at least ``at_least`` times.  Cut in two, it scores a million times
    the square of its count by the product of its parts' counts; its weakest cut
    decides (the earliest of equals).  A phrase that mostly occurs inside one longer
    phrase is left out in favour of that one.

    Columns: lang, rank (from 1, up to ``top``), phrase, its count a, the counts l and
    r of its parts, n (all words of the language) and score.  Ties are ranked by
    count, then phrase.  A-Z count as a-z.  Null texts are empty, null languages
    count as "und", repeated rows count each time; other columns are ignored.
    """
    counts = reliable_checkpoint(count_phrases(docs, longest, at_least))
    size = F.size("words")
    parts = counts.where(size > 0).select("lang", F.array_join("words", " ").alias("part"), "n")
    phrases = counts.where(size > 1).withColumnRenamed("n", "a")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    left, right = F.slice("words", F.lit(1), F.col("k")), F.slice("words", F.col("k") + 1, size)
    for side, words in (("l", left), ("r", right)):
        found = parts.select("lang", F.col("part").alias(f"{side}_part"), F.col("n").alias(side))
        cuts = cuts.withColumn(f"{side}_part", F.array_join(words, " ")).join(found, ["lang", f"{side}_part"])
    weakest = F.min(F.struct(cut_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "words", "a").agg(weakest.alias("cut"))

    # Every shorter phrase inside each phrase, with the count of the longer one.
    inner = lambda at: F.transform(F.sequence(F.lit(2), F.least(size - 1, size - at)), lambda m: F.slice("words", at + 1, m))
    starts = F.sequence(F.lit(0), size - 2)
    inside = phrases.where(size > 2).select("lang", F.explode(F.flatten(F.transform(starts, inner))).alias("words"), F.col("a").alias("longer"))
    longer = inside.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    kept = scored.join(longer, ["lang", "words"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED * F.col("a")))

    phrase = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = phrase.withColumn("rank", rank).where(F.col("rank") <= top)
    totals = counts.where(size == 0).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of all ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
