"""Toxicity of documents, learned from confirmed toxic ones and texts nobody has judged."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.arrays import BYTES, mixed, powers
from meterlake.llm.signs import feature_table, present, telling_features
from meterlake.session import reliable_checkpoint
from meterlake.sources.tables import read_table

#: The classifier is trained on at most so many confirmed toxic and so many unjudged documents.
CONFIRMED, UNJUDGED = 4_000, 8_000
FEATURES = 600
#: Documents that score this much count as toxic.
TOXIC = 0.3
# Insults are inflected, so a word counts with its first bytes too.
STARTS = (4, 5, 6, 8, 1 << 30)
STEPS, RATE, RIDGE = 400, 0.05, 1e-4
ONLY_LETTERS = {i: i if chr(i).isalpha() else 32 for i in range(128)}


def word_starts(text: str | None) -> np.ndarray:
    """Hashes of the beginnings of a text's words, and of whole words; repeats included."""
    data = b" ".join((text or "").lower().translate(ONLY_LETTERS).encode("utf-8", "surrogatepass").split())
    if not data:
        return np.empty(0, np.int64)
    flat = np.frombuffer(data, np.uint8)
    gaps = np.flatnonzero(flat == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(flat))
    up, down = powers(len(flat))
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(BYTES[flat] * up, out=sums[1:])
    stops = np.concatenate([np.minimum(starts + n, ends) for n in STARTS])
    return mixed((sums[stops] - np.tile(sums[starts], len(STARTS))) * np.tile(down[starts], len(STARTS))).view(np.int64)


def distinct_starts(text: str | None) -> np.ndarray:
    return np.unique(word_starts(text))


def train(toxic: np.ndarray, unjudged: np.ndarray, prior: float) -> np.ndarray:
    """Weights of a logistic model (the last one is its intercept) by non-negative PU learning.

    Of the unjudged rows a share of ``prior`` is toxic as well.  Their loss as clean
    rows therefore counts less that share of the confirmed rows' loss as clean ones.
    What remains estimates the loss on clean rows, which cannot be negative: once
    it is, the model has begun to learn the sample by heart, and steps go back.
    """
    toxic, unjudged = (np.hstack([x, np.ones((len(x), 1))]).astype(np.float32) for x in (toxic, unjudged))
    w = np.zeros(toxic.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        a, b = toxic @ w, unjudged @ w
        as_clean = lambda x, z: x.T @ (1 / (1 + np.exp(-z))) / len(z)
        clean = np.logaddexp(0, b).mean() - prior * np.logaddexp(0, a).mean()
        slope = as_clean(unjudged, b) - prior * as_clean(toxic, a)
        if clean >= 0:
            slope -= prior * (toxic.T @ (1 / (1 + np.exp(a)))) / len(a)
        else:
            slope = -slope
        slope[:-1] += RIDGE * w[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        w -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return w.astype(float)


def toxicity_score(docs: DataFrame, labels: DataFrame, confirmed: int = CONFIRMED, unjudged: int = UNJUDGED) -> Column:
    """A column of ``text`` with the probability that it is toxic.

    ``docs`` are texts to learn from and ``labels`` says which of them are toxic; only
    the text enters a score.  Documents are drawn by the hash of their doc_id,
    ``confirmed`` of the toxic ones and ``unjudged`` of all, whose labels stay unread.
    The share of toxic documents is that of all labels.
    """
    known = labels.where("doc_id is not null and toxic is not null")
    n, bad = known.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    prior = (bad + 0.5) / (n + 1)
    draw = lambda ids, most: ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    drawn = draw(known.where("toxic = 1"), confirmed).withColumn("marked", F.lit(1.0))
    drawn = drawn.unionByName(draw(docs.where("doc_id is not null"), unjudged).withColumn("marked", F.lit(0.0)))
    found = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "marked").agg(F.max("text").alias("text"))
    texts = reliable_checkpoint(found)
    used = telling_features(texts, distinct_starts, FEATURES, strict=True)
    marked, flags = feature_table(texts, distinct_starts, used)
    if marked.any() and not marked.all():
        weights = train(flags[marked == 1], flags[marked == 0], prior)
    else:
        weights = np.append(np.zeros(len(used)), np.log(prior / (1 - prior)))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = [weights[present(word_starts(t), used)].sum() + weights[-1] for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(odds, float), -40, 40))))

    return score("text")


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Toxicity of all documents, learned without those where ``held_out`` is true.

    ``held_out`` is an expression of doc_id.  Columns: doc_id, held_out, score (0 to 1)
    and predicted (1 for toxic).  Null texts are empty ones, whose score is that of a
    text without any telling word; repeated rows are scored alike.  Without usable
    labels every score is one half, without toxic ones nearly 0.
    """
    score = toxicity_score(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``; a quarter of them, by a checksum of their number, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), held_out)
