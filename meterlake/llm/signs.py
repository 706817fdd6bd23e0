"""The features that tell two kinds of texts apart, and which texts have them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.session import reliable_checkpoint


def telling_features(texts: DataFrame, features: Callable[[str | None], np.ndarray], most: int, strict: bool = False, at_least: int = 5) -> np.ndarray:
    """Sorted numbers of the ``most`` features whose presence says most about ``marked``.

    ``texts`` has marked (0 or 1) and text; ``features`` gives the distinct features
    of a text.  They are ranked by the log-likelihood ratio of their presence; those
    of fewer than ``at_least`` texts are left out, as are those that tell nothing or,
    if ``strict``, no more than the best of as many features would by chance.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = [features(t) for t in f["text"]]
            ids, at = np.unique(np.concatenate(found), return_inverse=True)
            marks = np.repeat(f["marked"].to_numpy(float), [len(x) for x in found])
            yield pd.DataFrame({"id": ids.astype(np.int64), "n": np.bincount(at), "marked": np.bincount(at, weights=marks)})

    total, marked = texts.agg(F.count("*"), F.coalesce(F.sum("marked"), F.lit(0.0))).first()

    def fit(k: Column, n: Column) -> Column:
        part = lambda x: F.when(x > 0, x * F.log(x / n)).otherwise(0)
        return part(k) + part(n - k)

    seen = texts.mapInPandas(count, "id long, n long, marked double").groupBy("id").agg(F.sum("n").alias("n"), F.sum("marked").alias("k"))
    gain = fit(F.col("k"), F.col("n")) + fit(marked - F.col("k"), total - F.col("n")) - fit(F.lit(marked), F.lit(total))
    common = reliable_checkpoint(seen.where(F.col("n") >= at_least).select("id", gain.alias("gain")))
    least = math.log(max(common.count(), 1)) if strict else 1e-9
    best = common.where(F.col("gain") > least).orderBy(F.desc("gain"), "id").limit(most)
    return np.sort(np.array([r.id for r in best.collect()], np.int64))


def present(ids: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Places in the sorted ``used`` of the features among ``ids``."""
    if not len(used):
        return np.empty(0, int)
    at = np.minimum(np.searchsorted(used, ids), len(used) - 1)
    return np.unique(at[used[at] == ids])


def feature_table(texts: DataFrame, features: Callable[[str | None], np.ndarray], used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``marked`` of each text, and a row of 0 and 1 for the ``used`` features it has.

    The rows reach the driver with eight features to a byte.
    """

    def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            flags = np.zeros((len(f), len(used)), bool)
            for row, text in zip(flags, f["text"]):
                row[present(features(text), used)] = True
            yield pd.DataFrame({"marked": f["marked"], "flags": [b.tobytes() for b in np.packbits(flags, axis=1)]})

    rows = texts.select("marked", "text").mapInPandas(look, "marked double, flags binary").collect()
    flags = np.frombuffer(b"".join(r.flags for r in rows), np.uint8).reshape(len(rows), -(-len(used) // 8))
    return np.array([r.marked for r in rows]), np.unpackbits(flags, axis=1, count=len(used))
