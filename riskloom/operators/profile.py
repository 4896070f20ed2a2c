"""Column profiles of a wide table, returned as long-form DataFrames.

The input is unpivoted once into (column, value) pairs and every statistic
is a grouped aggregate over that long form, so all columns are profiled in
one scan with map-side partial aggregation. Quantiles are exact and linearly
interpolated.

Statistics that need a second pass (fences, medians) are fitted first as a
small per-column table and broadcast back; that table has one row per
column, so its size is fixed by the schema, never by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.quantile import exact_quantiles


def long_form(df: DataFrame, cols: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """(``keep``..., column, _o column position, value double) rows; NULL and NaN values stay as NULL."""
    # one plain array and a lookup by position keep the plan small for wide tables
    values = ", ".join(f"cast(`{c}` as double)" for c in cols)
    return (df.select(*keep, F.expr(f"posexplode(array({values})) as (_o, value)"))
            .select(*keep, F.element_at(F.lit(cols), F.col("_o") + 1).alias("column"), "_o",
                    F.nanvl("value", F.lit(None).cast("double")).alias("value")))


def medians(lf: DataFrame, name: str) -> DataFrame:
    """(column, ``name``) with the median of each column that has values."""
    return exact_quantiles(lf, ["column"], [0.5]).select("column", F.col("quantiles")[0].alias(name))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column."""
    lf = long_form(df, cols)
    agg = lf.groupBy("column", "_o").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = exact_quantiles(lf, ["column"], [0.25, 0.5, 0.75])
    return agg.join(q, "column", "left").orderBy("_o").select(
        "column", "count", "mean", "std", "min",
        *(F.col("quantiles")[i].alias(p) for i, p in enumerate(("p25", "p50", "p75"))),
        "max")


def _fences(lf: DataFrame, k: float) -> DataFrame:
    low, high = F.col("quantiles")[0], F.col("quantiles")[1]
    return (exact_quantiles(lf, ["column"], [0.25, 0.75])
            .select("column", (low - k * (high - low)).alias("lower"), (high + k * (high - low)).alias("upper")))


def _outlier_counts(lf: DataFrame, bounds: DataFrame, is_out: Column) -> DataFrame:
    joined = lf.join(F.broadcast(bounds), "column", "left")
    out_val = F.when(is_out, F.col("value"))
    return joined.groupBy("column", "_o").agg(
        F.first("lower").alias("lower"), F.first("upper").alias("upper"),
        F.count(out_val).alias("outliers"), F.count("value").alias("_n"),
        F.min(out_val).alias("min_outlier"), F.max(out_val).alias("max_outlier"))


def outliers_iqr(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Fences p25 - k*IQR and p75 + k*IQR; values strictly outside are outliers."""
    lf = long_form(df, cols)
    bounds = _fences(lf, k)
    v = F.col("value")
    c = _outlier_counts(lf, bounds, (v < F.col("lower")) | (v > F.col("upper")))
    return c.orderBy("_o").select(
        "column", "lower", "upper", "outliers",
        F.try_divide(F.col("outliers"), F.col("_n")).alias("share"), "min_outlier", "max_outlier")


def outliers_zscore(df: DataFrame, cols: list[str], z: float = 3.0) -> DataFrame:
    """Outliers by population z-score; reported bounds use the sample deviation."""
    lf = long_form(df, cols)
    stats = lf.groupBy("column").agg(F.avg("value").alias("_m"), F.stddev_pop("value").alias("_sp"),
                                     F.stddev_samp("value").alias("_ss"))
    bounds = stats.select("column", "_m", "_sp", (F.col("_m") - z * F.col("_ss")).alias("lower"),
                          (F.col("_m") + z * F.col("_ss")).alias("upper"))
    v = F.col("value")
    is_out = (F.col("_sp") > 0) & (F.abs(v - F.col("_m")) / F.col("_sp") > z)
    joined = lf.join(F.broadcast(bounds), "column")
    out_val = F.when(is_out, v)
    c = joined.groupBy("column", "_o").agg(
        F.first("lower").alias("lower"), F.first("upper").alias("upper"),
        F.count(out_val).alias("outliers"), F.count("value").alias("_n"),
        F.min(out_val).alias("min_outlier"), F.max(out_val).alias("max_outlier"))
    return c.orderBy("_o").select(
        "column", "lower", "upper", "outliers",
        F.try_divide(F.col("outliers"), F.col("_n")).alias("share"), "min_outlier", "max_outlier")


def value_frequencies(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, _o, value, rows) for every non-NULL value of each column."""
    lf = long_form(df, cols).filter(F.col("value").isNotNull())
    return lf.groupBy("column", "_o", "value").agg(F.count(F.lit(1)).alias("rows"))


def rare_values(df: DataFrame, cols: list[str], share: float = 0.01) -> DataFrame:
    """Values held by fewer than ``share`` of a column's non-NULL rows, with column context."""
    freq = value_frequencies(df, cols)
    col_stats = freq.groupBy("column").agg(
        F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("distinct"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    med = medians(long_form(df, cols), "median")
    ctx = col_stats.join(med, "column")
    return (freq.join(F.broadcast(ctx), "column")
            .filter(F.col("rows") < share * F.col("_n"))
            .orderBy("_o", "value")
            .select("column", "value", "rows", "distinct", "min", "max", "median"))


def rule_violations(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Rows strictly above each column's domain limit; NULL never violates."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, (c, lim) in enumerate(limits.items()):
        aggs.append(F.count_if(F.col(c) > lim).alias(f"_v{i}"))
    row = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(lim).cast("int").alias("limit"),
                 F.col(f"_v{i}").alias("violations"),
                 F.try_divide(F.col(f"_v{i}"), F.col("_n")).alias("share"))
        for i, (c, lim) in enumerate(limits.items())]))
    return row.select(stacked.alias("_r")).select("_r.*")


def outliers_mad(df: DataFrame, cols: list[str], z: float = 3.5) -> DataFrame:
    """Modified z-score outliers: |0.6745 (x - median) / MAD| > z; none when MAD is 0."""
    lf = long_form(df, cols)
    med = medians(lf, "median")
    away = lf.join(F.broadcast(med), "column").select("column", F.abs(F.col("value") - F.col("median")).alias("value"))
    j = lf.join(F.broadcast(med.join(medians(away, "mad"), "column")), "column", "left")
    v = F.col("value")
    is_out = (F.col("mad") != 0) & (F.abs(0.6745 * (v - F.col("median")) / F.col("mad")) > z)
    return (j.groupBy("column", "_o")
            .agg(F.first("median").alias("median"), F.first("mad").alias("mad"),
                 F.count_if(is_out).alias("outliers"), F.count("value").alias("_n"))
            .orderBy("_o")
            .select("column", "median", "mad", "outliers",
                    F.try_divide(F.col("outliers"), F.col("_n")).alias("share")))


def moments(lf: DataFrame) -> DataFrame:
    """Population skewness m3/m2^1.5 and excess kurtosis m4/m2^2 - 3 per column.

    Central moments are taken around the column mean in a second pass, which
    keeps them accurate for large values; NULL when m2 is 0 or empty.
    """
    mean = lf.groupBy("column").agg(F.avg("value").alias("_mu"),
                                    (F.max("value") > F.min("value")).alias("_var"))
    d = lf.join(F.broadcast(mean), "column").withColumn("_d", F.col("value") - F.col("_mu"))
    m = d.groupBy("column").agg(F.avg(F.pow("_d", 2)).alias("_m2"), F.avg(F.pow("_d", 3)).alias("_m3"),
                                F.avg(F.pow("_d", 4)).alias("_m4"), F.first("_var").alias("_var"))
    ok = F.coalesce(F.col("_var"), F.lit(False)) & (F.col("_m2") > 0)
    return m.select("column",
                    F.when(ok, F.col("_m3") / F.pow("_m2", 1.5)).alias("skewness"),
                    F.when(ok, F.col("_m4") / F.pow("_m2", 2) - 3).alias("kurtosis"))


def shape_stats(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """IQR outliers plus population skewness and excess kurtosis of each column."""
    iqr = outliers_iqr(df, cols, k)
    shape = moments(long_form(df, cols))
    order = df.sparkSession.createDataFrame(list(enumerate(cols)), "_o int, column string")
    return (iqr.join(shape, "column").join(F.broadcast(order), "column").orderBy("_o")
            .select("column", "outliers", "share", "skewness", "kurtosis"))


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max] (the maximum in the last bin), empty bins included.

    The range and quartiles are fitted first (one row), then a single pass
    counts rows per bin.
    """
    v = F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    a, b = vals.agg(F.min("v"), F.max("v")).first()
    fitted = exact_quantiles(long_form(df, [col]), ["column"], [0.25, 0.5, 0.75]).first()
    q = fitted["quantiles"] if fitted else [None, None, None]
    spark = df.sparkSession
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if a is None:
        counts = spark.createDataFrame([], "bin int, rows long")
        lower = upper = F.lit(None).cast("double")
    else:
        w = (b - a) / bins
        bin_no = (F.lit(1) if b == a
                  else F.least(F.floor((F.col("v") - F.lit(a)) / F.lit(w)) + 1, F.lit(bins)))
        counts = vals.groupBy(bin_no.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
        lower = F.lit(a) + (F.col("bin") - 1) * F.lit(w)
        upper = F.lit(a) + F.col("bin") * F.lit(w)
    return (spine.join(counts, "bin", "left")
            .select("bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.lit(q[0]).cast("double").alias("p25"), F.lit(q[1]).cast("double").alias("p50"),
                    F.lit(q[2]).cast("double").alias("p75"))
            .orderBy("bin"))
