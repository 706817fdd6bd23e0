"""Exact join of documents by shingle overlap: T-occurrence search with DivideSkip.

Two documents link when at least 80% of all their distinct shingles are common.
A document with n shingles therefore has at least T = 0.8 n of them in common
with any partner, which settles most documents from counts alone: whoever has
fewer shingles that occur elsewhere links with nobody.  The rest is searched in
blocks through inverted lists, until no shingle counts leave a link open.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from meterlake.functions.joins import broadcast_if_small
from meterlake.llm.arrays import mixed, shingle_set
from meterlake.llm.components import connected_components
from meterlake.session import reliable_checkpoint
from meterlake.sources.tables import read_table

# Similarity 4/5 in whole numbers, so that no rounding decides.
SHARE, WHOLE = 4, 5
# Shingles searched together in one task; larger blocks are divided.
BLOCK_SHINGLES = 2_000_000
# Small blocks are put together up to about so many shingles.
BIN_SHINGLES = 250_000
# A list of so many documents is looked up one by one; it takes less time to merge shorter ones.
LONG_LIST = 500
# Rows of a few numbers each that every task may hold to pick its texts.
PICKED_ROWS = 1_000_000
# Groups of documents whose counts are added up together.
SPREAD = 256


def needed(size: int) -> int:
    """Shingles that a document of ``size`` must have in common with any partner."""
    return -(-SHARE * size // WHOLE)


def set_key(hashes: np.ndarray) -> int:
    """One number for a set of shingles; equal sets have equal keys."""
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """doc_id, n_shingles and key of each text; no key without words."""
    for f in frames:
        sets = [shingle_set(t) for t in f["text"]]
        yield pd.DataFrame(
            {"doc_id": f["doc_id"], "n_shingles": [len(s) for s in sets], "key": pd.array([set_key(s) if len(s) else None for s in sets], "Int64")}
        )


def postings(owners: np.ndarray, labels: np.ndarray, sets: list[np.ndarray], ranges: int) -> pd.DataFrame:
    """The sets' hashes by hash range, packed into one row per range.

    Within a range 32 bits tell hashes apart; a rare mix-up only makes a shingle
    look shared, so that a document is searched in vain.
    """
    owners, first = np.unique(owners, return_index=True)
    sets = [sets[i] for i in first]
    labels = labels[first]
    tokens = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    place = ((tokens >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(place, kind="stable")
    holder = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])[order]
    place, tokens = place[order], tokens[order].astype(np.uint32)
    cuts = np.searchsorted(place, np.arange(ranges + 1))
    rows = []
    for r in range(ranges):
        a, b = cuts[r], cuts[r + 1]
        if a < b:
            who, n = np.unique(holder[a:b], return_counts=True)
            rows.append((r, owners[who].tobytes(), labels[who].tobytes(), n.astype(np.int32).tobytes(), tokens[a:b].tobytes()))
    return pd.DataFrame(rows, columns=["range", "owners", "labels", "counts", "tokens"])


def count_shared(f: pd.DataFrame) -> pd.DataFrame:
    """For one hash range: how many hashes of each owner also occur under another label."""
    owners, labels, counts, tokens = (
        np.concatenate([np.frombuffer(x, kind) for x in f[c]])
        for c, kind in (("owners", np.int64), ("labels", np.int64), ("counts", np.int32), ("tokens", np.uint32))
    )
    # Several tasks can bring the same set; its hashes count once.
    _, first = np.unique(owners, return_index=True)
    once = np.zeros(len(owners), bool)
    once[first] = True
    # A hash and its holder are sorted as one number, in place: a range can hold millions of them.
    pairs = tokens.astype(np.uint64)
    del tokens
    pairs <<= np.uint64(32)
    pairs |= np.repeat(np.arange(len(owners), dtype=np.uint32), counts)
    if not once.all():
        pairs = pairs[np.repeat(once, counts)]
    pairs.sort()
    holder = pairs.astype(np.uint32)
    pairs >>= np.uint64(32)
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    lengths = np.diff(np.append(starts, len(pairs)))
    del pairs
    says = np.unique(labels, return_inverse=True)[1].astype(np.int32)[holder]
    shared = np.repeat(np.minimum.reduceat(says, starts) != np.maximum.reduceat(says, starts), lengths)
    del says, starts, lengths
    found = np.bincount(holder[shared], minlength=len(owners))
    return packed_counts(owners[found > 0], found[found > 0])


def packed_counts(owners: np.ndarray, shared: np.ndarray) -> pd.DataFrame:
    """Counts packed into one row for each of SPREAD groups of owners."""
    group = (owners % SPREAD).astype(np.int32)
    order = np.argsort(group, kind="stable")
    owners, shared = owners[order], shared[order].astype(np.int64)
    cuts = np.searchsorted(group[order], np.arange(SPREAD + 1))
    rows = [(g, owners[a:b].tobytes(), shared[a:b].tobytes()) for g, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return pd.DataFrame(rows, columns=["part", "owners", "shared"])


def add_up(f: pd.DataFrame) -> pd.DataFrame:
    """The counts of each owner over all hash ranges."""
    owners, shared = (np.frombuffer(b"".join(f[c]), np.int64) for c in ("owners", "shared"))
    names, at = np.unique(owners, return_inverse=True)
    return pd.DataFrame({"owner": names, "shared": np.bincount(at, weights=shared).astype(np.int64)})


def shared_shingles(rows: DataFrame) -> DataFrame:
    """How many shingles each owner has in common with any other label; ``rows`` are :func:`postings`."""
    counts = rows.groupBy("range").applyInPandas(count_shared, "part int, owners binary, shared binary")
    return counts.groupBy("part").applyInPandas(add_up, "owner long, shared long")


class InvertedIndex:
    """Shingle to sorted document numbers, for documents searched together."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.docs = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[order]
        self.terms, self.starts = np.unique(tokens[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))

    def search(self, query: np.ndarray) -> np.ndarray:
        """Numbers of all documents that link with ``query``, by DivideSkip.

        The longest lists are set aside, as many as pay by their length.  The short
        lists are merged; whoever misses too many of them cannot reach the overlap.
        The remaining documents are looked up in the long lists by binary search.
        """
        at = np.searchsorted(self.terms, query)
        at = at[(at < len(self.terms)) & (self.terms[np.minimum(at, len(self.terms) - 1)] == query)]
        least = needed(len(query))
        if len(at) < least:
            return np.empty(0, np.int64)
        lengths = self.ends[at] - self.starts[at]
        order = np.argsort(lengths, kind="stable")
        at, lengths = at[order], lengths[order]
        aside = min(least - 1, int(least / (0.01 * math.log2(int(lengths[-1]) + 1) + 1)), np.count_nonzero(lengths >= LONG_LIST))
        short, long = at[: len(at) - aside], at[len(at) - aside :]
        lengths = lengths[: len(short)]
        places = np.arange(lengths.sum()) + np.repeat(self.starts[short] - np.cumsum(lengths) + lengths, lengths)
        found, common = np.unique(self.docs[places], return_counts=True)
        enough = common >= least - aside
        found, common = found[enough], common[enough]
        for left, t in zip(range(len(long) - 1, -1, -1), long):
            if not len(found):
                break
            docs = self.docs[self.starts[t] : self.ends[t]]
            spot = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            common = common + (docs[spot] == found)
            enough = common >= least - left
            found, common = found[enough], common[enough]
        union = len(query) + self.sizes[found] - common
        return found[WHOLE * common >= SHARE * union]


def search_block(f: pd.DataFrame) -> pd.DataFrame:
    """Links that join all linked sets of one block, each joining two groups.

    First every set is searched that no earlier one has found.  A link still
    missing then has an end outside the largest group, so those are searched too.
    """
    f = f.sort_values("id", ignore_index=True)
    sets = [np.frombuffer(h, np.uint64) for h in f["hashes"]]
    index, ids, links = InvertedIndex(sets), f["id"].to_numpy(), []
    _, group = np.unique(f["component"].to_numpy(), return_inverse=True)
    searched, found = np.zeros(len(f), bool), np.zeros(len(f), bool)

    def search(i: int) -> None:
        hits = index.search(sets[i])
        searched[i] = found[hits] = True
        others, first = np.unique(group[hits], return_index=True)
        links.extend((ids[i], ids[hits[k]]) for k, g in zip(first, others) if g != group[i])
        group[np.isin(group, others)] = group[i]

    for i in range(len(f)):
        if not found[i]:
            search(i)
    inside = np.flatnonzero(group == np.bincount(group).argmax())[0]
    for i in range(len(f)):
        if not searched[i] and group[i] != group[inside]:
            search(i)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def binned(sets: DataFrame, name: str) -> Column:
    """Where the block called ``name`` is searched: small ones share a bin, a divided one (``parts`` over 1) keeps its own.

    Sets searched together only find more links, and a task for every few sets would
    take longer to start than to search.
    """
    total = sets.agg(F.sum("n")).first()[0] or 0
    bins = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BIN_SHINGLES)
    return F.when(F.col("parts") > 1, F.col(name)).otherwise(F.pmod(F.xxhash64(name), F.lit(bins)))


def search_blocks(sets: DataFrame, turn: int) -> DataFrame:
    """Links between sets that agree in the smallest hash under this turn's order.

    Similar sets mostly do.  Blocks of more than BLOCK_SHINGLES are divided at
    random; what lies apart now meets in a later turn.
    """

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            low = [mixed(np.frombuffer(h, np.uint64) ^ mixed(np.array([turn + 1], np.uint64))).min() for h in f["hashes"]]
            yield f.assign(block=np.array(low, np.uint64).astype(np.int64))

    keyed = sets.mapInPandas(blocks, "id long, n long, component long, hashes binary, block long")
    sizes = keyed.groupBy("block").agg(F.count("*").alias("docs"), F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"))
    dealt = keyed.join(sizes.where("docs > 1"), "block").withColumn("part", F.pmod(F.xxhash64("id", F.lit(turn)), F.col("parts")))
    dealt = dealt.withColumn("block", binned(sets, "block"))
    return dealt.groupBy("block", "part").applyInPandas(search_block, "a long, b long")


def search_families(sets: DataFrame) -> DataFrame:
    """All links still missing between the given sets.

    Orders every set's shingles by rarity; two sets that link have one in common
    among the first n - T + 1 of each.  Sets connected by such shingles are a
    family and searched together.  A family of more than BLOCK_SHINGLES is cut
    into parts, and every two parts are a block.
    """

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield f[["id", "component", "n"]].loc[f.index.repeat(f["n"])].assign(token=np.frombuffer(b"".join(f["hashes"]), np.int64))

    tokens = sets.mapInPandas(listed, "id long, component long, n long, token long")
    spread = tokens.groupBy("token").agg(F.count("*").alias("df"), (F.min("component") != F.max("component")).alias("between"), F.min("id").alias("hub"))
    ranked = tokens.join(spread, "token").withColumn("rank", F.row_number().over(W.partitionBy("id").orderBy("df", "token")))
    short = ranked.where(F.col("between") & (F.col("rank") <= F.col("n") - F.ceil(F.col("n") * SHARE / WHOLE) + 1))
    # The hub has the shingle too, if not always among its first: that only widens a family.
    family = connected_components(short.select(F.col("id").alias("a"), F.col("hub").alias("b"))).select(F.col("node").alias("id"), F.col("component").alias("family"))
    joined = reliable_checkpoint(sets.join(family, "id"))
    sizes = joined.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    dealt = joined.join(sizes, "family").withColumn("own", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    block = [F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")]
    return dealt.select(binned(joined, "family").alias("family"), *block, "id", "component", "hashes").groupBy("family", "i", "j").applyInPandas(search_block, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns doc_id, n_shingles (distinct runs of five words; a shorter text is one
    run) and component_id, the smallest doc_id reachable over links of at least
    80% common shingles; a document without links is its own component.  Null and
    blank texts have no shingles and link with nothing.  Copies that repeat a
    doc_id are returned one by one; rows without doc_id keep a null component.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = reliable_checkpoint(texts.mapInPandas(measure, "doc_id long, n_shingles long, key long"))

    def all_postings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            sets = [s for s in map(shingle_set, f["text"]) if len(s)]
            keys = np.array([set_key(s) for s in sets], np.int64)
            yield postings(keys, keys, sets, ranges)

    packed = "range int, owners binary, labels binary, counts binary, tokens binary"
    classes = measured.where("key is not null and doc_id is not null").groupBy("key").agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("n"))
    classes = reliable_checkpoint(classes)
    enough = F.col("shared") * WHOLE >= F.col("n") * SHARE
    shared = shared_shingles(texts.where("doc_id is not null").mapInPandas(all_postings, packed))
    candidates = reliable_checkpoint(classes.join(shared.withColumnRenamed("owner", "key"), "key").where(enough).select("id", "key", "n"))

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            sets = [shingle_set(t) for t in f["text"]]
            same = [len(s) > 0 and set_key(s) == k for s, k in zip(sets, f["key"])]
            yield f[["id", "n"]].assign(component=f["id"], hashes=[s.tobytes() for s in sets])[same]

    wanted = texts.withColumnRenamed("doc_id", "id").join(broadcast_if_small(candidates, PICKED_ROWS), "id")
    sets = wanted.mapInPandas(hashed, "id long, n long, component long, hashes binary").dropDuplicates(["id"])
    sets = reliable_checkpoint(sets)

    links = spark.createDataFrame([], "a long, b long")
    members = connected_components(links)
    left, turn = sets.count(), 0
    while left:
        before, final = left, turn > 0 and left > last_left // 2
        found = search_families(sets) if final else search_blocks(sets, turn)
        links = links.union(reliable_checkpoint(found))
        members = reliable_checkpoint(connected_components(links))
        if final:
            break
        named = sets.drop("component").join(members.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))

        def again(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                yield postings(f["id"].to_numpy(), f["component"].to_numpy(), [np.frombuffer(h, np.uint64) for h in f["hashes"]], ranges)

        still = shared_shingles(named.mapInPandas(again, packed)).withColumnRenamed("owner", "id")
        sets = reliable_checkpoint(named.join(still, "id").where(enough).select("id", "n", "component", "hashes"))
        last_left, left, turn = before, sets.count(), turn + 1

    groups = classes.join(members.withColumnRenamed("node", "id"), "id", "left").select("key", F.coalesce("component", "id").alias("component_id"))
    named = measured.join(groups, "key", "left")
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return named.select("doc_id", "n_shingles", group.alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id.

    Repeated rows of one doc_id stay; so do rows without doc_id or words.
    """
    extra = near_duplicates(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(broadcast_if_small(reliable_checkpoint(extra), PICKED_ROWS), "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of all ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
