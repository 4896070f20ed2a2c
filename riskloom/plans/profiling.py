"""Profiling jobs over the training table (all application months).

The training table is assembled once per job and, for jobs that scan it
several times, checkpointed to the shared folder so later passes read the
stored columns instead of re-running the cleaning joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import correlation as R
from riskloom.operators import profile as P
from riskloom.plans.gold import Tables
from riskloom.schema import (
    AVG_FE_COLUMNS, CONTINUOUS_FEATURES, DERIVED_NUMERIC, DISCRETE_FEATURES, FEATURE_STORE_IDS, FEATURES,
    NUMERIC_FEATURES,
)
from riskloom.sources import store

DOMAIN_LIMITS = {"Num_Credit_Card": 20, "Num_Bank_Accounts": 10, "Num_of_Loan": 15,
                 "Delay_from_due_date": 180}


def _numeric_table(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """The numeric feature columns of the training table, checkpointed for multi-pass jobs."""
    store.shared_dir(spark)
    t = Tables(spark, data_dir).training.select(*(cols or NUMERIC_FEATURES))
    return t.checkpoint(eager=True)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL (or NaN) count and share of every training-table column, most missing first."""
    t = Tables(spark, data_dir).training
    cols = t.columns
    def missing(c):
        dtype = dict(t.dtypes)[c]
        miss = F.col(c).isNull()
        if dtype in ("double", "float"):
            miss = miss | F.isnan(F.col(c))
        return F.count_if(miss).alias(c)
    row = t.agg(F.count(F.lit(1)).alias("_n"), *[missing(c) for c in cols])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("missing"))
                                  for c in cols]))
    long = row.select("_n", stacked.alias("_r")).select("_r.column", "_r.missing", "_n")
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("missing"), "column")
    return (long.select("column", "missing", F.try_divide(F.col("missing"), F.col("_n")).alias("share"))
            .withColumn("position", F.row_number().over(w)).orderBy("position"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric feature."""
    return P.describe(Tables(spark, data_dir).training, NUMERIC_FEATURES)


def outliers_iqr(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """IQR fences and outliers of each continuous feature."""
    return P.outliers_iqr(_numeric_table(spark, data_dir, CONTINUOUS_FEATURES), CONTINUOUS_FEATURES, k)


def outliers_zscore(spark: SparkSession, data_dir: str, z: float = 3.0) -> DataFrame:
    """Z-score outliers of each continuous feature."""
    return P.outliers_zscore(_numeric_table(spark, data_dir, CONTINUOUS_FEATURES),
                             CONTINUOUS_FEATURES, z)


def rare_values(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Values of discrete features held by under 1% of rows."""
    return P.rare_values(_numeric_table(spark, data_dir, DISCRETE_FEATURES), DISCRETE_FEATURES, share)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking domain limits on cards, accounts, loans and payment delay."""
    return P.rule_violations(Tables(spark, data_dir).training, DOMAIN_LIMITS)


def outliers_mad(spark: SparkSession, data_dir: str, z: float = 3.5) -> DataFrame:
    """Modified z-score outliers of each discrete feature."""
    return P.outliers_mad(_numeric_table(spark, data_dir, DISCRETE_FEATURES), DISCRETE_FEATURES, z)


SHAPE_COLUMNS = DERIVED_NUMERIC + AVG_FE_COLUMNS


def shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR outliers, skewness and excess kurtosis of derived and click features."""
    return P.shape_stats(_numeric_table(spark, data_dir, SHAPE_COLUMNS), SHAPE_COLUMNS)


def outlier_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action per numeric feature: treat, investigate, review or fine."""
    t = _numeric_table(spark, data_dir)
    iqr = P.outliers_iqr(t, CONTINUOUS_FEATURES).select(
        "column", F.lit("continuous").alias("kind"), (F.col("share") * 100).alias("pct"))
    cont = iqr.select("column", "kind", "pct",
                      F.when(F.col("pct") > 5, "treat").when(F.col("pct") > 1, "investigate")
                      .otherwise("fine").alias("action"))
    rare = P.rare_values(t, DISCRETE_FEATURES).select("column").distinct().withColumn("_rare", F.lit(True))
    mad = P.outliers_mad(t, DISCRETE_FEATURES).select("column", (F.col("outliers") > 0).alias("_mad"))
    rules = P.rule_violations(t, {c: v for c, v in DOMAIN_LIMITS.items() if c in DISCRETE_FEATURES})
    rules = rules.select("column", (F.col("violations") > 0).alias("_rule"))
    order = spark.createDataFrame([(c, i) for i, c in enumerate(NUMERIC_FEATURES)], "column string, _o int")
    disc_names = spark.createDataFrame([(c,) for c in DISCRETE_FEATURES], "column string")
    disc = (disc_names.join(rare, "column", "left").join(mad, "column", "left")
            .join(rules, "column", "left")
            .select("column", F.lit("discrete").alias("kind"), F.lit(None).cast("double").alias("pct"),
                    F.when(F.coalesce("_rare", F.lit(False)) | F.coalesce("_mad", F.lit(False))
                           | F.coalesce("_rule", F.lit(False)), "review").otherwise("fine")
                    .alias("action")))
    return (cont.unionByName(disc).join(order, "column").orderBy("_o").drop("_o"))


def feature_histogram(spark: SparkSession, data_dir: str, col: str = "Outstanding_Debt",
                      bins: int = 50) -> DataFrame:
    """Equal-width histogram of one numeric feature with its quartiles."""
    return P.histogram(_numeric_table(spark, data_dir, [col]), col, bins)


def value_counts(spark: SparkSession, data_dir: str, top: int = 20, smallest: int = 10) -> DataFrame:
    """The most frequent and the smallest values of each discrete feature."""
    from pyspark.sql import Window
    freq = P.value_frequencies(Tables(spark, data_dir).training, DISCRETE_FEATURES)
    w_f = Window.partitionBy("column").orderBy(F.desc("rows"), "value")
    w_s = Window.partitionBy("column").orderBy("value")
    ranked = (freq.withColumn("_rf", F.row_number().over(w_f))
              .withColumn("_rs", F.row_number().over(w_s)))
    kinds = F.explode(F.array(
        F.when(F.col("_rf") <= top, F.struct(F.lit("frequent").alias("kind"), F.col("_rf").alias("rank"))),
        F.when(F.col("_rs") <= smallest, F.struct(F.lit("smallest").alias("kind"),
                                                  F.col("_rs").alias("rank")))))
    out = (ranked.filter((F.col("_rf") <= top) | (F.col("_rs") <= smallest))
           .select("column", "_o", "value", "rows", kinds.alias("_k"))
           .filter(F.col("_k").isNotNull())
           .select("column", "_o", "_k.kind", F.col("_k.rank").cast("int").alias("rank"), "value", "rows"))
    return out.orderBy("_o", "kind", "rank").drop("_o")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of all numeric features."""
    return R.correlation_matrix(_numeric_table(spark, data_dir), NUMERIC_FEATURES)


def correlated_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Numeric feature pairs with |r| at or above the threshold, strongest first."""
    return R.correlated_pairs(correlation_matrix(spark, data_dir), threshold)


def vif(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Variance inflation factor of each numeric feature after median filling."""
    return R.vif(_numeric_table(spark, data_dir), NUMERIC_FEATURES, threshold)


def collinearity_summary(spark: SparkSession, data_dir: str, corr_threshold: float = 0.8,
                         vif_threshold: float = 10.0) -> DataFrame:
    """One-row multicollinearity summary with the columns suggested for removal."""
    t = _numeric_table(spark, data_dir)
    corr = R.correlation_matrix(t, NUMERIC_FEATURES)
    pairs = R.correlated_pairs(corr, corr_threshold).collect()
    off = [abs(r.r) for r in corr.filter(F.col("col_a") != F.col("col_b")).collect() if r.r is not None]
    v = R.vif(t, NUMERIC_FEATURES, vif_threshold).collect()
    high = sorted((r for r in v if r.high), key=lambda r: (-r.vif, r.column))
    finite = [r.vif for r in v if r.vif != float("inf")]
    row = (len(pairs), len({p.col_a for p in pairs} | {p.col_b for p in pairs}),
           max(off) if off else None, len(high), max(finite) if finite else None,
           [r.column for r in high])
    return spark.createDataFrame([row], "pairs_flagged long, features_flagged long, max_abs_r double, "
                                        "high_vif long, max_vif double, candidates array<string>")


def correlated_feature_groups(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Connected components of the correlation network of numeric features."""
    return R.feature_groups(correlated_pairs(spark, data_dir, threshold))


def approx_feature_quantiles(spark: SparkSession, data_dir: str,
                             qs=(0.01, 0.25, 0.5, 0.75, 0.99), rank_error: float = 0.01) -> DataFrame:
    """Quantiles within a bounded rank error, from a mergeable sketch per column."""
    lf = P.long_form(Tables(spark, data_dir).training, NUMERIC_FEATURES)
    acc = int(4.0 / rank_error)
    agg = lf.groupBy("column", "_o").agg(
        F.percentile_approx("value", F.array(*[F.lit(q) for q in qs]), acc).alias("_v"),
        F.count("value").alias("n"))
    # a column without values has no list, but a row per quantile all the same
    return (agg.select("column", "_o", "n", "_v", F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "quantile"))
            .select("column", "_o", "quantile", F.get("_v", F.col("_i")).alias("value"), "n")
            .orderBy("_o", "quantile").drop("_o"))


def approx_customers_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct clickstream customers per month and overall, from HyperLogLog sketches."""
    from riskloom.sources.tables import read_table
    raw = read_table(spark, data_dir, "clickstream").select("Customer_ID", "snapshot_date")
    return (raw.rollup("snapshot_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("Customer_ID", rsd).alias("customers"))
            .select("snapshot_date", "rows", "customers")
            .orderBy(F.col("snapshot_date").asc_nulls_last()))


# Reference SQL (DuckDB dialect, raw tables as views) for the training table
# and the profiles above; the tests compare the jobs with them.
def _training_table_sql() -> str:
    from riskloom.plans import loans
    from riskloom.schema import (
        AVG_FE_COLUMNS, BUCKET_FEATURES, CATEGORY_FEATURES, FINANCIAL_NUMERIC, OCCUPATION_FEATURES,
    )
    cols = (["a.Customer_ID", "a.Name", "a.SSN", "a.snapshot_date", "a.Age"]
            + [f"a.{c}" for c in OCCUPATION_FEATURES] + [f"f.{c}" for c in FINANCIAL_NUMERIC]
            + [f"e.{c}" for c in CATEGORY_FEATURES] + ["x.disposable_income", "x.DTI", "x.num_active_loans"]
            + [f"x.{c}" for c in BUCKET_FEATURES] + [f"c.{c}" for c in AVG_FE_COLUMNS] + ["l.label"])
    return f"""
WITH attr AS ({loans.CLEAN_ATTRIBUTES_SQL}),
fin AS ({loans.CLEAN_FINANCIALS_SQL}),
enc AS ({loans.ENCODE_FINANCIAL_CATEGORIES_SQL}),
feat AS ({loans.FINANCIAL_FEATURES_SQL}),
clicks AS ({loans.PRE_LOAN_CLICK_MEANS_SQL}),
lab AS (SELECT Customer_ID, snapshot_date AS label_date, max(label) AS label
        FROM ({loans.LABEL_STORE_SQL}) GROUP BY Customer_ID, snapshot_date)
SELECT {", ".join(cols)}
FROM attr a
JOIN fin f ON f.Customer_ID = a.Customer_ID AND f.snapshot_date = a.snapshot_date
JOIN enc e ON e.Customer_ID = a.Customer_ID AND e.snapshot_date = a.snapshot_date
JOIN feat x ON x.Customer_ID = a.Customer_ID AND x.snapshot_date = a.snapshot_date
LEFT JOIN clicks c ON c.Customer_ID = a.Customer_ID
JOIN lab l ON l.Customer_ID = a.Customer_ID AND l.label_date = CAST(a.snapshot_date + INTERVAL 6 MONTH AS DATE)
"""


TRAINING_TABLE_SQL = _training_table_sql()


def _long_sql(cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {i} AS o, CAST({c} AS DOUBLE) AS value FROM t" for i, c in enumerate(cols))


DESCRIBE_COLUMNS_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}), l AS ({_long_sql(NUMERIC_FEATURES)})
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM l GROUP BY "column", o ORDER BY o
"""

RULE_VIOLATIONS_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL})
{" UNION ALL ".join(f"SELECT '{c}' AS \"column\", {lim} AS \"limit\", count(*) FILTER (WHERE {c} > {lim}) AS violations, count(*) FILTER (WHERE {c} > {lim}) / count(*) AS share FROM t" for c, lim in DOMAIN_LIMITS.items())}
"""

OUTLIERS_IQR_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}), l AS ({_long_sql(CONTINUOUS_FEATURES)}),
f AS (SELECT "column", quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS lower,
             quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS upper
      FROM l GROUP BY "column")
SELECT l."column", f.lower, f.upper,
       count(*) FILTER (WHERE value < f.lower OR value > f.upper) AS outliers,
       count(*) FILTER (WHERE value < f.lower OR value > f.upper) / count(value) AS share,
       min(value) FILTER (WHERE value < f.lower OR value > f.upper) AS min_outlier,
       max(value) FILTER (WHERE value < f.lower OR value > f.upper) AS max_outlier
FROM l JOIN f ON l."column" = f."column"
GROUP BY l."column", f.lower, f.upper
"""


def _rid_long_sql(cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT rid, '{c}' AS col, {i} AS o, CAST({c} AS DOUBLE) AS v FROM r" for i, c in enumerate(cols))


_NAMES_SQL = " UNION ALL ".join(f"SELECT '{c}' AS col, {i} AS o" for i, c in enumerate(NUMERIC_FEATURES))

CORRELATION_MATRIX_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}), r AS (SELECT row_number() OVER () AS rid, * FROM t),
l AS ({_rid_long_sql(NUMERIC_FEATURES)}),
p AS (SELECT a.col AS col_a, b.col AS col_b, a.v AS x, b.v AS y
      FROM l a JOIN l b ON a.rid = b.rid WHERE a.v IS NOT NULL AND b.v IS NOT NULL),
s AS (SELECT col_a, col_b, count(*) AS n, corr(x, y) AS c,
             max(x) > min(x) AND max(y) > min(y) AS varies FROM p GROUP BY col_a, col_b),
names AS ({_NAMES_SQL})
SELECT na.col AS col_a, nb.col AS col_b, coalesce(s.n, 0) AS n,
       CASE WHEN s.n >= 2 AND s.varies THEN greatest(-1.0, least(1.0, s.c)) END AS r
FROM names na CROSS JOIN names nb LEFT JOIN s ON s.col_a = na.col AND s.col_b = nb.col
"""

_TRAINING_COLUMNS = FEATURE_STORE_IDS + FEATURES + ["label"]

MISSING_COUNTS_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}),
m AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS col, count(*) FILTER (WHERE CAST({c} AS VARCHAR) IS NULL OR lower(CAST({c} AS VARCHAR)) = 'nan') AS missing, count(*) AS n FROM t"
    for c in _TRAINING_COLUMNS)})
SELECT col AS "column", missing, missing / n AS share,
       CAST(row_number() OVER (ORDER BY missing DESC, col) AS INTEGER) AS position
FROM m
"""

VALUE_COUNTS_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}), r AS (SELECT row_number() OVER () AS rid, * FROM t),
l AS ({_rid_long_sql(DISCRETE_FEATURES)}),
f AS (SELECT col, v, count(*) AS rows FROM l WHERE v IS NOT NULL GROUP BY col, v),
k AS (SELECT *, row_number() OVER (PARTITION BY col ORDER BY rows DESC, v) AS rf,
                row_number() OVER (PARTITION BY col ORDER BY v) AS rs FROM f)
SELECT col AS "column", 'frequent' AS kind, CAST(rf AS INTEGER) AS rank, v AS value, rows FROM k WHERE rf <= 20
UNION ALL
SELECT col, 'smallest', CAST(rs AS INTEGER), v, rows FROM k WHERE rs <= 10
"""

OUTLIERS_ZSCORE_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}), r AS (SELECT row_number() OVER () AS rid, * FROM t),
l AS ({_rid_long_sql(CONTINUOUS_FEATURES)}),
s AS (SELECT col, avg(v) AS m, stddev_pop(v) AS sp, stddev_samp(v) AS ss FROM l GROUP BY col),
j AS (SELECT l.col, l.v, s.m, s.sp, s.ss,
             (s.sp > 0 AND abs(l.v - s.m) / s.sp > 3) AS out FROM l JOIN s ON l.col = s.col)
SELECT col AS "column", any_value(m - 3 * ss) AS lower, any_value(m + 3 * ss) AS upper,
       count(*) FILTER (WHERE out) AS outliers, count(*) FILTER (WHERE out) / count(v) AS share,
       min(v) FILTER (WHERE out) AS min_outlier, max(v) FILTER (WHERE out) AS max_outlier
FROM j GROUP BY col
"""

OUTLIERS_MAD_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}), r AS (SELECT row_number() OVER () AS rid, * FROM t),
l AS ({_rid_long_sql(DISCRETE_FEATURES)}),
m AS (SELECT col, quantile_cont(v, 0.5) AS median FROM l GROUP BY col),
d AS (SELECT l.col, m.median, quantile_cont(abs(l.v - m.median), 0.5) AS mad
      FROM l JOIN m ON l.col = m.col GROUP BY l.col, m.median),
j AS (SELECT l.col, l.v, d.median, d.mad FROM l JOIN d ON l.col = d.col)
SELECT col AS "column", any_value(median) AS median, any_value(mad) AS mad,
       count(*) FILTER (WHERE mad <> 0 AND abs(0.6745 * (v - median) / mad) > 3.5) AS outliers,
       count(*) FILTER (WHERE mad <> 0 AND abs(0.6745 * (v - median) / mad) > 3.5) / count(v) AS share
FROM j GROUP BY col
"""

RARE_VALUES_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}), r AS (SELECT row_number() OVER () AS rid, * FROM t),
l AS ({_rid_long_sql(DISCRETE_FEATURES)}),
f AS (SELECT col, v, count(*) AS rows FROM l WHERE v IS NOT NULL GROUP BY col, v),
c AS (SELECT col, sum(rows) AS n, count(*) AS "distinct", min(v) AS mn, max(v) AS mx FROM f GROUP BY col),
m AS (SELECT col, quantile_cont(v, 0.5) AS median FROM l GROUP BY col)
SELECT f.col AS "column", f.v AS value, f.rows, c."distinct", c.mn AS min, c.mx AS max, m.median
FROM f JOIN c ON f.col = c.col JOIN m ON f.col = m.col
WHERE f.rows < 0.01 * c.n
"""

SHAPE_STATS_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}), r AS (SELECT row_number() OVER () AS rid, * FROM t),
l AS ({_rid_long_sql(SHAPE_COLUMNS)}),
q AS (SELECT col, avg(v) AS mu, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
             max(v) > min(v) AS varies FROM l GROUP BY col),
j AS (SELECT l.col, l.v, q.mu, q.varies, q.q1 - 1.5 * (q.q3 - q.q1) AS lo, q.q3 + 1.5 * (q.q3 - q.q1) AS hi
      FROM l JOIN q ON l.col = q.col),
a AS (SELECT col, count(*) FILTER (WHERE v < lo OR v > hi) AS outliers, count(v) AS n,
             avg(power(v - mu, 2)) AS m2, avg(power(v - mu, 3)) AS m3, avg(power(v - mu, 4)) AS m4,
             any_value(varies) AS varies
      FROM j GROUP BY col)
SELECT col AS "column", outliers, outliers / n AS share,
       CASE WHEN varies AND m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN varies AND m2 > 0 THEN m4 / power(m2, 2) - 3 END AS kurtosis
FROM a
"""

FEATURE_HISTOGRAM_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}),
v AS (SELECT CAST(Outstanding_Debt AS DOUBLE) AS x FROM t WHERE Outstanding_Debt IS NOT NULL),
s AS (SELECT min(x) AS a, max(x) AS b, (max(x) - min(x)) / 50 AS w, quantile_cont(x, 0.25) AS p25,
             quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75 FROM v),
c AS (SELECT CASE WHEN s.b = s.a THEN 1 ELSE least(CAST(floor((x - s.a) / s.w) AS INTEGER) + 1, 50) END AS bin,
             count(*) AS rows FROM v, s GROUP BY 1),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT bins.bin, s.a + (bins.bin - 1) * s.w AS lower, s.a + bins.bin * s.w AS upper,
       coalesce(c.rows, 0) AS rows, s.p25, s.p50, s.p75
FROM bins CROSS JOIN s LEFT JOIN c ON c.bin = bins.bin
"""
