"""Keep or reject documents by their text and by what else their site publishes."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.joins import broadcast_if_small
from meterlake.llm.arrays import run_hashes
from meterlake.llm.signs import feature_table, present, telling_features
from meterlake.session import reliable_checkpoint
from meterlake.sources.tables import read_table

#: At most so many labelled documents train the classifier.
SAMPLE = 12_000
BUCKETS = 1 << 20
LEVELS = 12
FEATURES = 500
# Everything but letters and bytes beyond ASCII parts words.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).decode("latin-1")
ASCII_LETTERS = {i: LETTERS[i] for i in range(128)}


def features(text: str | None) -> np.ndarray:
    """Distinct feature numbers of a text: hashed words, then levels of its shape."""
    text = text or ""
    words = text.split()
    n, size = len(words) + 2, len(text) + 4  # a few more, so that very short texts show no extreme shares
    marks = len(re.findall(r"[^\w\s]", text))
    shape = (
        sum(map(str.isupper, words)) / n,
        marks / size * 4,
        sum(1 for w in words if not w[-1].isalnum()) / n,
        sum(1 for w in words if not any(map(str.isalnum, w))) / n * 2,
        len(set(words)) / n,
        sum(1 for a, b in zip(words, words[1:]) if a == b) / n,
        math.log2(n + 1) / 16,
    )
    levels = [BUCKETS + k * LEVELS + min(LEVELS - 1, int(x * LEVELS)) for k, x in enumerate(shape)]
    hashed = run_hashes(text.translate(ASCII_LETTERS)) % np.uint64(BUCKETS)
    return np.append(np.unique(hashed), levels).astype(np.int32)


def train(flags: np.ndarray, bad: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model that finds ``bad`` rows by their ``flags``.

    The sums of each Newton step are added up over a thousand rows at a time.
    """
    if not len(bad) or bad.all() or not bad.any():
        rate = (bad.sum() + 0.5) / (len(bad) + 2)
        return np.zeros(flags.shape[1]), math.log(rate / (1 - rate))
    w = np.zeros(flags.shape[1] + 1)
    ridge = np.diag(np.append(np.full(flags.shape[1], 0.5), 1e-6))
    for _ in range(25):
        curve, slope = ridge.copy(), -ridge @ w
        for at in range(0, len(flags), 1000):
            x = np.hstack([flags[at : at + 1000], np.ones((len(flags[at : at + 1000]), 1))])
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve += (x * (p * (1 - p) + 1e-6)[:, None]).T @ x
            slope += x.T @ (bad[at : at + 1000] - p)
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def text_evidence(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Column:
    """A column with the log odds that a text is bad, by a classifier trained on labelled documents.

    Bad means low quality or toxic.  At most ``sample`` labelled documents are
    used, those with the smallest hash of their id, each with one text.  Only the
    features that tell most about the label enter, which keeps rare words out.
    """
    known = labels.where("doc_id is not null and (quality is not null or toxic is not null)")
    bad = (F.coalesce(F.col("quality"), F.lit(1)) == 0) | (F.coalesce(F.col("toxic"), F.lit(0)) == 1)
    drawn = known.select("doc_id", bad.cast("double").alias("marked")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    texts = reliable_checkpoint(labelled.groupBy("doc_id").agg(F.max("marked").alias("marked"), F.max("text").alias("text")))
    used = telling_features(texts, features, FEATURES)
    marked, flags = feature_table(texts, features, used)
    weights, base = train(flags, marked)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: base + float(weights[present(features(t), used)].sum())).astype(float)

    return evidence("text")


def site_rates(scored: DataFrame, levels: list[str]) -> tuple[DataFrame, float]:
    """The rate of bad documents of each site, shrunk level by level, and the overall rate.

    ``scored`` has p (the probability that a document is bad) and the columns of
    ``levels``, from the host to the section.  A group's rate is its own mean
    pulled towards its parent's by as many pseudo-documents as the spread between
    groups suggests: alike groups share one rate, and sparse ones follow their parent.
    """
    total = scored.groupBy(*levels).agg(F.sum("p").alias("bad"), F.count("*").alias("n"))
    total = reliable_checkpoint(total)
    bad, n = total.agg(F.sum("bad"), F.sum("n")).first()
    overall = min(max((bad or 0) / (n or 1), 1e-4), 1 - 1e-4)
    rates = total
    parent = F.lit(overall)
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        groups = total.groupBy(*keys).agg(F.sum("bad").alias("_bad"), F.sum("n").alias("_n"))
        own = F.col("_bad") / F.col("_n")
        spread, noise = groups.where("_n > 1").agg(
            F.sum(F.col("_n") * (own - overall) ** 2) / F.sum("_n"), F.sum(own * (1 - own)) / F.sum("_n")
        ).first()
        between = max((spread or 0) - (noise or 0), 1e-6)
        strength = overall * (1 - overall) / between
        rates = rates.join(groups, keys).withColumn(f"rate_{depth}", (F.col("_bad") + strength * parent) / (F.col("_n") + strength)).drop("_bad", "_n")
        parent = F.col(f"rate_{depth}")
    return rates.select(*levels, *(f"rate_{d}" for d in range(1, len(levels) + 1))), overall


def judge_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Add what the classifier finds to each document.

    New columns: evidence (log odds of the text being low quality or toxic),
    site_rate and section_rate (share of bad documents of its source, and of the
    source's documents in its language, both shrunk), p_bad (all combined) and
    keep (p_bad below one half).  Columns of these names in ``docs`` are replaced.

    Null text is judged as an empty one; null sources and languages form groups of
    their own.  Repeated rows are judged alike.  Without any usable label the
    evidence is neutral, and documents are kept.
    """
    docs = docs.drop("evidence", "site_rate", "section_rate", "p_bad", "keep")
    evidence = text_evidence(docs, labels, sample)
    longest = max(docs.columns, key=len)  # names that begin with it are free
    levels = [f"{longest}_site", f"{longest}_section"]
    keys = [F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(k) for c, k in zip(("source", "lang"), levels)]
    odds = lambda p: F.log(p / (1 - p))
    scored = docs.select(*keys, (1 / (1 + F.exp(-evidence))).alias("p"))
    rates, overall = site_rates(scored, levels)
    bounded = F.least(F.greatest("section_rate", F.lit(1e-4)), F.lit(1 - 1e-4))
    rates = reliable_checkpoint(rates.select(*levels, F.col("rate_1").alias("site_rate"), F.col("rate_2").alias("section_rate")))
    joined = docs.select("*", *keys, evidence.alias("evidence")).join(broadcast_if_small(rates), levels)
    combined = F.col("evidence") + odds(bounded) - math.log(overall / (1 - overall))
    return joined.withColumn("p_bad", 1 / (1 + F.exp(-combined))).withColumn("keep", F.col("p_bad") < 0.5).drop(*levels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learned from ``labels``."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).drop("text")
