"""Pairwise correlation, variance inflation and correlated feature groups.

Pairwise-complete Pearson correlation needs, for every column pair, moments
over the rows where both columns are present. Expressed as SQL aggregates
that is several thousand aggregate expressions for 38 columns, so instead
each task reduces its rows to a few k x k moment matrices with NumPy
(``mapInPandas``), and a grouped sum combines the tasks. Only k x k numbers
per task cross the shuffle, whatever the row count.

Two passes keep the result exact for large values: the first gives each
pair's count, sum, min and max; the second sums products of deviations from
those pair means.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.profile import long_form, medians

_PASS1 = "a int, b int, n double, s double, mn double, mx double"
_PASS2 = "a int, b int, c double, v double"


def _matrix(pdf: pd.DataFrame, cols: list[str]) -> np.ndarray:
    return pdf[cols].to_numpy(dtype="float64", na_value=np.nan)


def _pair_sums(cols: list[str]):
    k = len(cols)

    def run(batches):
        n = np.zeros((k, k))
        s = np.zeros((k, k))
        mn = np.full((k, k), np.inf)
        mx = np.full((k, k), -np.inf)
        for pdf in batches:
            x = _matrix(pdf, cols)
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype("float64")
            n += mf.T @ mf
            s += x0.T @ mf
            for b in range(k):
                both = m & m[:, [b]]
                mn[:, b] = np.minimum(mn[:, b], np.where(both, x, np.inf).min(axis=0, initial=np.inf))
                mx[:, b] = np.maximum(mx[:, b], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
        a_idx, b_idx = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({"a": a_idx.ravel().astype("int32"), "b": b_idx.ravel().astype("int32"),
                            "n": n.ravel(), "s": s.ravel(), "mn": mn.ravel(), "mx": mx.ravel()})

    return run


def _pair_deviations(cols: list[str], mu: np.ndarray):
    k = len(cols)

    def run(batches):
        c = np.zeros((k, k))
        v = np.zeros((k, k))
        for pdf in batches:
            x = _matrix(pdf, cols)
            m = ~np.isnan(x)
            for b in range(k):
                both = m & m[:, [b]]
                da = np.where(both, x - mu[:, b][None, :], 0.0)
                db = np.where(both, x[:, [b]] - mu[b, :][None, :], 0.0)
                c[:, b] += (da * db).sum(axis=0)
                v[:, b] += (da * da).sum(axis=0)
        a_idx, b_idx = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({"a": a_idx.ravel().astype("int32"), "b": b_idx.ravel().astype("int32"),
                            "c": c.ravel(), "v": v.ravel()})

    return run


def pair_moments(df: DataFrame, cols: list[str]) -> dict[str, np.ndarray]:
    """k x k arrays over pairwise-complete rows: n, mean, min, max, co-deviation, deviation.

    Entry [a, b] refers to column a over the rows where a and b are both
    present; ``codev[a, b]`` is the sum of products of deviations from the
    pair means and ``dev[a, b]`` the sum of squared deviations of a.
    """
    k = len(cols)
    x = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
                    for c in cols])
    p1 = (x.mapInPandas(_pair_sums(cols), _PASS1)
          .groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("s").alias("s"),
                                 F.min("mn").alias("mn"), F.max("mx").alias("mx"))
          .collect())
    n = np.zeros((k, k))
    s = np.zeros((k, k))
    mn = np.full((k, k), np.inf)
    mx = np.full((k, k), -np.inf)
    for r in p1:
        n[r.a, r.b], s[r.a, r.b], mn[r.a, r.b], mx[r.a, r.b] = r.n, r.s, r.mn, r.mx
    with np.errstate(invalid="ignore", divide="ignore"):
        mu = np.where(n > 0, s / np.where(n > 0, n, 1), 0.0)
    p2 = (x.mapInPandas(_pair_deviations(cols, mu), _PASS2)
          .groupBy("a", "b").agg(F.sum("c").alias("c"), F.sum("v").alias("v"))
          .collect())
    codev = np.zeros((k, k))
    dev = np.zeros((k, k))
    for r in p2:
        codev[r.a, r.b], dev[r.a, r.b] = r.c, r.v
    return {"n": n, "mean": mu, "min": mn, "max": mx, "codev": codev, "dev": dev}


def correlation_values(m: dict[str, np.ndarray]) -> np.ndarray:
    """Pearson r per pair; NaN when fewer than 2 rows or a deviation is 0."""
    n, mn, mx, codev, dev = m["n"], m["min"], m["max"], m["codev"], m["dev"]
    varies = (mx > mn) & (mx.T > mn.T)
    ok = (n >= 2) & varies & (dev > 0) & (dev.T > 0)
    with np.errstate(invalid="ignore", divide="ignore"):
        r = codev / np.sqrt(dev * dev.T)
    r = np.clip(r, -1.0, 1.0)
    r[np.diag_indices_from(r)] = np.where(np.diag(ok), 1.0, np.nan)
    return np.where(ok, r, np.nan)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """(col_a, col_b, n, r) for every ordered pair, the diagonal included."""
    m = pair_moments(df, cols)
    r = correlation_values(m)
    rows = [(cols[a], cols[b], int(m["n"][a, b]),
             None if np.isnan(r[a, b]) else float(r[a, b]))
            for a in range(len(cols)) for b in range(len(cols))]
    spark: SparkSession = df.sparkSession
    return spark.createDataFrame(rows, "col_a string, col_b string, n long, r double")


def correlated_pairs(corr: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Unordered pairs (col_a < col_b) with |r| >= threshold, strongest first."""
    from pyspark.sql import Window
    pairs = (corr.filter((F.col("col_a") < F.col("col_b")) & (F.abs("r") >= threshold))
             .select("col_a", "col_b", "r", F.abs("r").alias("abs_r")))
    w = Window.orderBy(F.desc("abs_r"), "col_a", "col_b")
    return pairs.withColumn("position", F.row_number().over(w)).orderBy("position")


def vif(df: DataFrame, cols: list[str], threshold: float = 10.0) -> DataFrame:
    """Variance inflation per column after median filling; constant columns left out.

    R^2 of each column on all others comes from the correlation matrix of the
    filled data via a pseudo-inverse, so collinear inputs stay well defined.
    """
    x = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
                    for c in cols])
    med = {r["column"]: r["median"] for r in medians(long_form(x, cols), "median").collect()}  # one row per column
    filled = x.select(*[F.coalesce(F.col(c), F.lit(med[c])).alias(c) if c in med
                        else F.col(c) for c in cols])
    m = pair_moments(filled, cols)
    diag_var = np.array([m["max"][i, i] > m["min"][i, i] for i in range(len(cols))])
    keep = [i for i in range(len(cols)) if diag_var[i] and m["n"][i, i] >= 2]
    r = correlation_values(m)
    rows = []
    for j in keep:
        others = [i for i in keep if i != j]
        if not others:
            r2 = 0.0
        else:
            roo = r[np.ix_(others, others)]
            roj = r[others, j]
            beta = np.linalg.pinv(roo, rcond=1e-10) @ roj
            r2 = float(np.clip(roj @ beta, 0.0, 1.0))
        v = float("inf") if r2 >= 0.999 else 1.0 / (1.0 - r2)
        rows.append((cols[j], r2, v, bool(v > threshold)))
    return df.sparkSession.createDataFrame(rows, "column string, r2 double, vif double, high boolean")


def feature_groups(pairs: DataFrame) -> DataFrame:
    """Connected components of the correlation network.

    The graph has one node per column, so it is bounded by the schema and is
    resolved on the driver; the result does not depend on edge order.
    """
    edges = [(r.col_a, r.col_b) for r in pairs.select("col_a", "col_b").collect()]
    parent: dict[str, str] = {}

    def find(u: str) -> str:
        while parent.setdefault(u, u) != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    degree: dict[str, int] = {}
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
        degree[a] = degree.get(a, 0) + 1
        degree[b] = degree.get(b, 0) + 1
    comp: dict[str, list[str]] = {}
    for node in degree:
        comp.setdefault(find(node), []).append(node)
    rows = []
    for members in comp.values():
        gid = min(members)
        for node in members:
            rows.append((node, gid, len(members), degree[node]))
    rows.sort()
    return pairs.sparkSession.createDataFrame(
        rows, "column string, group_id string, group_size int, degree int")
