"""Exact half-away-from-zero rounding of means and sums, against Python decimals."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.functions import exact_sum, mean_half_away, mean_minutes_half_away, ratio_half_away, speed_mean, speed_sum, sum_half_away

# Values with three decimals make exact ties at two decimals common.
values = st.integers(min_value=-200_000, max_value=200_000).map(lambda k: k / 1000)
groups = st.lists(st.lists(values, min_size=1, max_size=12), min_size=1, max_size=30)


def _half_away(q: Fraction, places: int) -> float:
    d = Decimal(q.numerator) / Decimal(q.denominator)
    return float(d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _exact(v: float) -> Fraction:
    return Fraction(Decimal(repr(v)))


@settings(max_examples=12, deadline=None)
@given(groups, st.integers(min_value=1, max_value=6))
def test_mean_and_sum_round_exactly(spark, data, partitions):
    rows = [(g, v) for g, vs in enumerate(data) for v in vs]
    df = spark.createDataFrame(rows, "g int, v double").repartition(partitions)
    got = {
        r["g"]: r
        for r in df.groupBy("g")
        .agg(
            mean_half_away("v").alias("mean"),
            sum_half_away("v").alias("total"),
            ratio_half_away(exact_sum("v"), F.lit(60), 2).alias("per_60"),
        )
        .collect()
    }
    for g, vs in enumerate(data):
        total = sum(_exact(v) for v in vs)
        assert got[g]["mean"] == _half_away(total / len(vs), 2)
        assert got[g]["total"] == _half_away(total, 2)
        assert got[g]["per_60"] == _half_away(total / 60, 2)


def test_null_only_group_has_no_mean(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "g int, v double")
    row = df.groupBy("g").agg(mean_half_away("v").alias("m")).first()
    assert row["m"] is None


def test_mean_of_whole_second_durations_is_exact(spark):
    seconds = [300] * 9 + [303]
    df = spark.createDataFrame([(s / 60,) for s in seconds], "minutes double")
    assert df.agg(mean_minutes_half_away("minutes")).first()[0] == 5.01


def test_mean_speed_on_a_tie_rounds_away(spark):
    """Made-up trips of 36 minutes: their mean speed is 10.025 exactly."""
    df = spark.createDataFrame([(6.02,)] * 5 + [(5.99,)], "miles double").withColumn("speed", F.col("miles") / (F.lit(36.0) / 60))
    assert df.agg(speed_mean(speed_sum("speed"), F.count("speed"))).first()[0] == 10.03
