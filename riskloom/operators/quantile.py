"""Exact quantiles of any number of rows in bounded memory.

Approximate quantiles just below and above each wanted one cut a group's range
into a few parts. The parts are counted exactly, which tells the part that holds
the wanted rank; only values of that narrow part are shuffled and ranked. Poor
cuts would cost time but never change a result.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARGIN = 0.0005  # share of the rows on either side of a wanted quantile
ACCURACY = 10_000  # of the cuts: their rank is off by at most one in so many rows


def exact_quantiles(values: DataFrame, keys: list[str], qs: list[float], interpolate: bool = True) -> DataFrame:
    """(keys..., ``quantiles`` array<double>) of the column ``value``, linearly interpolated.

    Without ``interpolate``, a quantile is the smallest value that at least the
    share ``q`` of the values does not exceed.

    NULL and NaN values are left out; a group without any other value has no
    row. ``keys`` must name few groups, such as columns or sides of a
    comparison: one small row for each is fitted and broadcast.
    """
    known = values.select(*keys, F.col("value").cast("double").alias("value")).where("value is not null and not isnan(value)")
    around = sorted({min(max(q + d, 0.0), 1.0) for q in qs for d in (-MARGIN, MARGIN)})
    # both later passes read the cuts, and Spark reuses their one broadcast
    cuts = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                    F.percentile_approx("value", around, ACCURACY).alias("_cuts"))
    part = reduce(add, ((F.col("value") > F.col("_cuts")[i]).cast("int") for i in range(len(around))))
    parted = known.join(F.broadcast(cuts), keys).select(*keys, "_n", "value", part.alias("_part"))

    # a decimal share of a whole number is exact, so no rank is missed by rounding
    places = [F.lit(q) * (F.col("_n") - 1) if interpolate else F.greatest(F.ceil(F.lit(Decimal(str(q))) * F.col("_n")) - 1, F.lit(0)) for q in qs]

    def holds(rank: Column) -> Column:
        return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_rows"))

    def earlier(within: list[str], order: str) -> Column:
        rows = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_rows").over(rows), F.lit(0))

    wanted = reduce(or_, (holds(rank(p)) for p in places for rank in (F.floor, F.ceil)))
    parts = (parted.groupBy(*keys, "_n", "_part").agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_before", earlier(keys, "_part")).where(wanted).select(*keys, "_part", F.col("_before").alias("_start")))
    ranked = (parted.join(F.broadcast(parts), [*keys, "_part"])
              .groupBy(*keys, "_n", "_part", "_start", "value").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_before", F.col("_start") + earlier([*keys, "_part"], "value")))
    ends = [F.max(F.when(holds(rank(p)), F.col("value"))).alias(f"_{side}{i}")
            for i, p in enumerate(places) for side, rank in (("low", F.floor), ("high", F.ceil))]

    def between(i: int, place: Column) -> Column:
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return (ranked.groupBy(*keys, "_n").agg(*ends)
            .select(*keys, F.array(*(between(i, p) for i, p in enumerate(places))).alias("quantiles")))
