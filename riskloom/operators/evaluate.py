"""Ranking and classification metrics of scored rows, grouped by any keys.

Exact ROC AUC (ties worth one half) is computed without sorting a whole
group in one task: rows are first aggregated per distinct score, scores are
cut into fixed ranges, a small per-range table gives each range's count of
lower-scored negatives, and running sums only run inside a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.quantile import exact_quantiles

AUC_RANGES = 1024


def _range_of(score: Column, ranges: int) -> Column:
    return F.least(F.greatest(F.floor(score * ranges), F.lit(0)), F.lit(ranges - 1)).cast("int")


def auc(scored: DataFrame, by: list[str], score: str = "score", label: str = "label",
        ranges: int = AUC_RANGES) -> DataFrame:
    """(by..., rows, positives, auc) per group; auc NULL when a class is absent."""
    per_score = (scored.groupBy(*by, F.col(score).alias("_s"))
                 .agg(F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n"))
                 .withColumn("_b", _range_of(F.col("_s"), ranges)))
    per_range = per_score.groupBy(*by, "_b").agg(F.sum("_n").alias("_rn"))
    w_range = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.withColumn("_off", F.coalesce(F.sum("_rn").over(w_range), F.lit(0)))
    w_in = Window.partitionBy(*by, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    contrib = (per_score.join(offsets.select(*by, "_b", "_off"), [*by, "_b"])
               .withColumn("_below", F.col("_off") + F.coalesce(F.sum("_n").over(w_in), F.lit(0)))
               .withColumn("_c", F.col("_p") * (F.col("_below") + 0.5 * F.col("_n"))))
    tot = contrib.groupBy(*by).agg(F.sum("_p").alias("positives"), F.sum("_n").alias("_neg"),
                                   F.sum("_c").alias("_c"))
    pairs = F.col("positives").cast("double") * F.col("_neg").cast("double")
    return tot.select(*by, (F.col("positives") + F.col("_neg")).cast("long").alias("rows"),
                      F.col("positives").cast("long").alias("positives"),
                      F.when(pairs > 0, F.col("_c") / pairs).alias("auc"))


def approximate_auc(scored: DataFrame, by: list[str], score: str = "score", label: str = "label", doublings: int = 10) -> DataFrame:
    """Like :func:`auc`, from ``2 ** doublings`` buckets per group that hold about equally many rows.

    Buckets follow the ranks, so scores may lie as close together as they like;
    the result is off by about one bucket's share of rows at most. ``by`` must
    name few groups: their bucket bounds are sent to every task.
    """
    buckets = 1 << doublings
    bounds = scored.groupBy(*by).agg(F.percentile_approx(score, F.array(*(F.lit(i / buckets) for i in range(1, buckets))), 20 * buckets).alias("_bounds"))
    # binary search: how many bounds the score reaches
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(doublings))))
    bucket = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get("_bounds", at + step - 1) <= F.col(score), at + step).otherwise(at))
    same = [F.col(f"_rows.{c}").eqNullSafe(F.col(f"_groups.{c}")) for c in by]
    ranked = scored.alias("_rows").join(F.broadcast(bounds).alias("_groups"), same).select("_rows.*", (bucket / buckets).alias("_ranked"))
    return auc(ranked, by, "_ranked", label)


def confusion(scored: DataFrame, by: list[str], score: str = "score", label: str = "label",
              threshold: float = 0.5) -> DataFrame:
    """tp, fp, fn, tn at ``score > threshold``, positive-class F1 and accuracy."""
    pred = F.col(score) > threshold
    y = F.col(label) == 1
    c = scored.groupBy(*by).agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return c.select(*by, "tp", "fp", "fn", "tn",
                    F.when(den > 0, 2 * F.col("tp") / den).otherwise(0.0).alias("f1"),
                    F.try_divide(F.col("tp") + F.col("tn"), n).alias("accuracy"))


def precision_lift(scored: DataFrame, by: list[str], pct: float = 10.0, score: str = "score",
                   label: str = "label") -> DataFrame:
    """Default rate among rows scoring at or above the (100 - pct) percentile, and its lift."""
    q = 1.0 - pct / 100.0
    thr = (exact_quantiles(scored.select(*by, F.col(score).alias("value")), by, [q])
           .select(*by, F.col("quantiles")[0].alias("threshold")))
    j = scored.join(F.broadcast(thr), by, "left")
    top = F.col(score) >= F.col("threshold")
    agg = j.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(top).alias("top_rows"),
        F.first("threshold").alias("threshold"),
        F.avg(F.when(top, F.col(label))).alias("_prec"), F.avg(F.col(label)).alias("base_rate"))
    prec = F.coalesce(F.col("_prec"), F.lit(0.0))
    lift = (F.when(F.col("top_rows") == 0, 1.0)
            .when(F.col("base_rate") == 0, F.lit(None))
            .otherwise(prec / F.col("base_rate")))
    return agg.select(*by, "rows", "top_rows", "threshold", prec.alias("precision"),
                      F.col("base_rate").cast("double").alias("base_rate"), lift.cast("double").alias("lift"))
