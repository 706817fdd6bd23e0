"""Document fingerprints that keep a fixed share of all shingle hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from meterlake.llm.ranks import number_rows
from meterlake.llm.words import hashed_shingles, let, words
from meterlake.sources.tables import read_table

ONE_IN = 4
AT_LEAST = 256
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
RUN = 1024


def sketch(text: Column, one_in: int = ONE_IN, at_least: int = AT_LEAST) -> Column:
    """A text's sketch: ``upto`` and the sorted distinct shingle ``hashes`` not above it.

    Every hash in the lowest ``1 / one_in`` of the hash range is retained, so a
    sketch grows with its text and two sketches can be compared or merged below
    the smaller ``upto``.  A short text with fewer than ``at_least`` of them keeps
    its lowest ``at_least`` hashes instead (``upto`` is then the last one), or all
    it has (``upto`` is the end of the range).
    """
    limit = LOWEST + (1 << 64) // one_in - 1

    def chosen(hashes: Column) -> Column:
        def small(few: Column) -> Column:
            every = F.array_sort(F.array_distinct(hashes))
            upto = F.when(F.size(every) > at_least, F.element_at(F.slice(every, 1, at_least), -1)).otherwise(F.lit(HIGHEST))
            return F.when(F.size(few) >= at_least, F.struct(F.lit(limit).alias("upto"), few.alias("hashes"))).otherwise(
                F.struct(upto.alias("upto"), F.slice(every, 1, at_least).alias("hashes"))
            )

        return let(F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h <= limit))), small)

    return let(hashed_shingles(words(text)), chosen)


def merge(a: Column, b: Column) -> Column:
    """The sketch of two texts together, from their sketches."""
    upto = F.least(a["upto"], b["upto"])
    return F.struct(upto.alias("upto"), F.array_sort(F.filter(F.array_union(a["hashes"], b["hashes"]), lambda h: h <= upto)).alias("hashes"))


def overlap(a: Column, b: Column, contained: bool = False) -> Column:
    """Estimated Jaccard similarity of two texts, or the share of the first contained in the second.

    Two empty texts are alike (1); an empty one is unlike any other (0).  The share
    contained is null where the sketches have no hash of the first text to compare.
    """
    upto = F.least(a["upto"], b["upto"])
    mine, other = F.filter(a["hashes"], lambda h: h <= upto), F.filter(b["hashes"], lambda h: h <= upto)
    both = F.size(F.array_intersect(mine, other))
    whole = F.size(mine) if contained else F.size(mine) + F.size(other) - both
    unknown = (F.size(a["hashes"]) > 0) & (whole == 0)
    return F.when(whole > 0, both / whole).when(~unknown, (F.size(mine) == F.size(other)).cast("double"))


def fingerprint(a: Column) -> Column:
    """A sketch as text: 16 hex digits for ``upto``, then 16 for each hash."""
    return F.array_join(F.transform(F.concat(F.array(a["upto"]), a["hashes"]), lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the following doc_id; the first follows the last.

    Rows are numbered by id and cut into runs; the first row of a run is also
    given to the run before it, so each run finds its neighbours by itself.
    """
    placed = number_rows(docs.select("doc_id").distinct(), order=["doc_id"])
    runs = placed.select("doc_id", "position", F.floor(F.col("position") / RUN).alias("run"))
    last = runs.agg(F.max("run")).first()[0]
    rows = docs.join(runs, "doc_id").withColumn("guest", F.lit(False))
    before = F.when(F.col("run") == 0, F.lit(last)).otherwise(F.col("run") - 1)
    guests = rows.where(F.col("position") % RUN == 0).withColumn("run", before).withColumn("guest", F.lit(True))
    following = F.lead("text").over(W.partitionBy("run").orderBy("guest", "position"))
    return rows.unionByName(guests).withColumn("next_text", following).where("not guest").drop("run", "position", "guest")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare both and the next text.

    The edit replaces the last half of the characters by as many first ones of
    the next document (or all it has).  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (estimated
    Jaccard similarity of word shingles, 0 to 1).  Null text counts as empty; a
    single document is its own next one; rows without doc_id have no place in
    the order and are left out; rows that repeat a doc_id follow each other.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    # Only texts are moved: sketching the next text again is cheaper than carrying its sketch.
    pairs = with_next(texts).withColumn("own", sketch(F.col("text"))).withColumn("next", sketch(F.coalesce("next_text", F.lit(""))))
    own, new = F.col("own"), F.col("new")
    return (
        pairs.withColumn("edited", edited)
        .withColumn("new", sketch(F.col("edited")))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint(own).alias("fingerprint"),
            fingerprint(new).alias("edited_fingerprint"),
            overlap(own, new).alias("near_edited"),
            overlap(own, F.col("next")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents``."""
    return fingerprint_documents(read_table(spark, folder, "documents"))
