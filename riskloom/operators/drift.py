"""Drift and data summaries comparing a baseline frame with a current frame.

Both frames are tagged with a side and unpivoted into one long
(column, side, value) table, so every column is scored in the same few
aggregates. Per-column decisions (categorical or binned, bin edges) are a
small table with one row per column and are broadcast back.

Bucketing rule: when the baseline has at most ``max_categories`` distinct
non-NULL values, each distinct value of either side is a bucket; otherwise
``ceil(log2 n) + 1`` equal-width bins span the pooled non-NULL range (the
maximum falls in the last bin; one bin when the range is empty). Shares are
over each side's non-NULL values, zero shares become 0.0001, and
PSI = sum((cur - base) * ln(cur / base)).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.profile import long_form
from riskloom.operators.quantile import exact_quantiles

BASE, CUR = "baseline", "current"
ZERO_SHARE = 0.0001


def _dbl(c: str) -> Column:
    return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))


def sided_long(base: DataFrame, cur: DataFrame, cols: list[str]) -> DataFrame:
    """(side, column, _o, value) rows for both frames."""
    def one(df: DataFrame, side: str) -> DataFrame:
        return long_form(df, cols).select(F.lit(side).alias("side"), "column", "_o", "value")
    return one(base, BASE).unionByName(one(cur, CUR))


def _rows_of(side: str) -> Column:
    return F.count_if(F.col("side") == side)


def bucket_plan(known: DataFrame, max_categories: int = 20) -> DataFrame:
    """Per column with values: method, pooled min/max, bin count and per-side row counts.

    ``known`` has no NULL values. An approximate distinct count never doubles a
    count as small as ``max_categories``, so it settles most columns; exact
    distinct values are only shuffled for columns that have few.
    """
    st = known.groupBy("column", "_o").agg(
        F.approx_count_distinct(F.when(F.col("side") == BASE, F.col("value"))).alias("_about"),
        F.min("value").alias("_min"), F.max("value").alias("_max"), F.count(F.lit(1)).alias("_n"),
        _rows_of(BASE).alias("base_rows"), _rows_of(CUR).alias("cur_rows"))
    few = st.where(F.col("_about") <= 2 * max_categories).select("column")
    exact = (known.where(F.col("side") == BASE).join(F.broadcast(few), "column")
             .groupBy("column").agg(F.count_distinct("value").alias("_exact")))
    distinct = F.coalesce("_exact", "_about")
    k = (F.ceil(F.log2(F.col("_n"))) + 1).cast("int")
    return st.join(F.broadcast(exact), "column", "left").select(
        "column", "_o", "_min", "_max", "base_rows", "cur_rows",
        F.when(distinct <= max_categories, "categorical").otherwise("binned").alias("method"),
        F.when(F.col("_max") > F.col("_min"), k).otherwise(1).alias("_k"))


def _bucket_expr() -> Column:
    """Bucket key of a value: the value itself, or its 0-based bin index."""
    w = (F.col("_max") - F.col("_min")) / F.col("_k")
    idx = F.when(F.col("_max") == F.col("_min"), 0).otherwise(
        F.least(F.floor((F.col("value") - F.col("_min")) / w), F.col("_k") - 1))
    return F.when(F.col("method") == "categorical", F.col("value")).otherwise(idx.cast("double"))


def bucket_counts(known: DataFrame, plan: DataFrame) -> DataFrame:
    """(column, bucket, base, cur) counts for buckets holding values on either side.

    The plan has one row per column, so broadcasting it is bounded by the schema.
    """
    vals = known.join(F.broadcast(plan), ["column", "_o"])
    return vals.groupBy("column", "_o", _bucket_expr().alias("bucket")).agg(
        _rows_of(BASE).alias("base"), _rows_of(CUR).alias("cur"))


def psi_by_column(base: DataFrame, cur: DataFrame, cols: list[str], threshold: float,
                  max_categories: int = 20) -> DataFrame:
    """(column, method, buckets, base_rows, cur_rows, psi, drifted) per column, in column order."""
    known = sided_long(base, cur, cols).where("value is not null")
    names = base.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _o int")
    # one row per column, fitted once for the three places that read it
    fitted = bucket_plan(known, max_categories)
    plan = base.sparkSession.createDataFrame(fitted.collect(), fitted.schema)
    counts = bucket_counts(known, plan).join(F.broadcast(plan.select("column", "base_rows", "cur_rows")), "column")
    bs = F.try_divide("base", "base_rows")  # an empty side has no shares, and so no index
    cs = F.try_divide("cur", "cur_rows")
    bs = F.when(bs == 0, ZERO_SHARE).otherwise(bs)
    cs = F.when(cs == 0, ZERO_SHARE).otherwise(cs)
    terms = counts.groupBy("column").agg(F.sum((cs - bs) * F.log(cs / bs)).alias("_psi"),
                                         F.count(F.lit(1)).alias("_nb"))
    out = (names.join(plan.drop("_o"), "column", "left").join(terms, "column", "left"))
    both = (F.coalesce(F.col("base_rows"), F.lit(0)) > 0) & (F.coalesce(F.col("cur_rows"), F.lit(0)) > 0)
    psi = F.when(both, F.col("_psi"))
    buckets = F.when(F.col("method") == "binned", F.col("_k")).otherwise(F.col("_nb"))
    return out.select(
        "column", F.coalesce("method", F.lit("categorical")).alias("method"),
        F.coalesce(buckets, F.lit(0)).cast("int").alias("buckets"),
        F.coalesce("base_rows", F.lit(0)).cast("long").alias("base_rows"),
        F.coalesce("cur_rows", F.lit(0)).cast("long").alias("cur_rows"),
        psi.alias("psi"), F.coalesce(psi >= threshold, F.lit(False)).alias("drifted"), "_o",
    ).orderBy("_o").drop("_o")


def _numbered(counts: DataFrame) -> DataFrame:
    """Number the buckets in value order: inside each range slice, plus the buckets of earlier slices."""
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
              .select("_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy("_slice").orderBy("bucket"))
    return (counts.withColumn("_inside", inside).join(F.broadcast(starts), "_slice")
            .select("bucket", (F.col("_start") + F.col("_inside")).cast("int").alias("_pos")))


def distribution(base: DataFrame, cur: DataFrame, col: str, max_categories: int = 20) -> DataFrame:
    """Counts and shares per side and bucket, empty buckets included."""
    known, spark = sided_long(base, cur, [col]).where("value is not null"), base.sparkSession
    fitted = bucket_plan(known, max_categories)
    p = fitted.first()
    if p is None:
        return spark.createDataFrame([], "side string, bucket int, lower double, upper double, "
                                         "rows long, share double")
    counts = bucket_counts(known, spark.createDataFrame([p], fitted.schema))
    if p["method"] == "binned":
        k, lo, hi = p["_k"], p["_min"], p["_max"]
        w = (hi - lo) / k
        keys = spark.range(k).select(F.col("id").cast("double").alias("bucket"),
                                     (F.col("id") + 1).cast("int").alias("_pos"),
                                     (F.lit(lo) + F.col("id") * F.lit(w)).alias("lower"),
                                     (F.lit(lo) + (F.col("id") + 1) * F.lit(w)).alias("upper"))
    else:
        counts = counts.repartitionByRange("bucket").withColumn("_slice", F.spark_partition_id()).checkpoint()
        keys = _numbered(counts).select("bucket", "_pos", F.col("bucket").alias("lower"), F.col("bucket").alias("upper"))
    filled = keys.join(counts.select("bucket", "base", "cur"), "bucket", "left")
    sides = F.explode(F.array(
        F.struct(F.lit(BASE).alias("side"), F.coalesce("base", F.lit(0)).alias("rows"),
                 F.lit(p["base_rows"]).alias("_n")),
        F.struct(F.lit(CUR).alias("side"), F.coalesce("cur", F.lit(0)).alias("rows"),
                 F.lit(p["cur_rows"]).alias("_n"))))
    return (filled.select("_pos", "lower", "upper", sides.alias("_s"))
            .select(F.col("_s.side").alias("side"), F.col("_pos").cast("int").alias("bucket"),
                    "lower", "upper", F.col("_s.rows").cast("long").alias("rows"),
                    F.try_divide(F.col("_s.rows").cast("double"), F.col("_s._n")).alias("share"))
            .orderBy("side", "bucket"))


def side_quantiles(frames: dict[str, DataFrame], col: str, qs: list[float]) -> DataFrame:
    """(column, side, quantile, value) with linear interpolation; NULL for an empty side."""
    sided = reduce(DataFrame.unionByName, (df.select(F.lit(side).alias("side"), _dbl(col).alias("value"))
                                           for side, df in frames.items()))
    spark = sided.sparkSession
    wanted = spark.createDataFrame([(col, side, i, q) for side in frames for i, q in enumerate(qs)],
                                   "column string, side string, _i int, quantile double")
    return (wanted.join(exact_quantiles(sided, ["side"], qs), "side", "left")
            .select("column", "side", "quantile", F.col("quantiles")[F.col("_i")].alias("value")))


def column_summary(base: DataFrame, cur: DataFrame, cols: list[str]) -> DataFrame:
    """Per side and column: rows, missing, distinct, moments, quartiles and most common value."""
    lf = sided_long(base, cur, cols)
    rows = lf.groupBy("side").agg((F.count(F.lit(1)) / len(cols)).cast("long").alias("rows"))
    stats = lf.groupBy("side", "column", "_o").agg(
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count_distinct("value").alias("distinct"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    freq = (lf.filter(F.col("value").isNotNull()).groupBy("side", "column", "value")
            .agg(F.count(F.lit(1)).alias("_c"))
            .groupBy("side", "column")
            .agg(F.min_by(F.struct("value", "_c"), F.struct(-F.col("_c"), F.col("value"))).alias("_m")))
    quartiles = exact_quantiles(lf, ["side", "column"], [0.25, 0.5, 0.75])
    return (stats.join(rows, "side").join(freq, ["side", "column"], "left").join(quartiles, ["side", "column"], "left")
            .select("side", "column", "rows", "missing", "distinct", "mean", "std", "min",
                    *(F.col("quantiles")[i].alias(p) for i, p in enumerate(("p25", "p50", "p75"))),
                    "max", F.col("_m.value").alias("most_common"),
                    F.col("_m._c").cast("long").alias("most_common_rows"), "_o")
            .orderBy("side", "_o").drop("_o"))
