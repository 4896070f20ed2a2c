"""Frame-level data summaries and pass/fail data checks.

Every check is a row (suite, check, column, value, lower, upper, status):
status is SUCCESS when lower <= value <= upper, a NULL bound being open
(unless a check says a NULL value or bound fails).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_SCHEMA = ("suite string, check string, column string, value double, lower double, "
                "upper double, status string")


def _missing(df: DataFrame, c: str) -> Column:
    dtype = dict(df.dtypes)[c]
    m = F.col(c).isNull()
    if dtype in ("double", "float"):
        m = m | F.isnan(F.col(c))
    return m


def constant_columns(distinct: list[int], at_most_one: bool = True) -> int:
    return sum(1 for d in distinct if (d <= 1 if at_most_one else d == 1))


def check_row(suite: str, check: str, column, value, lower, upper, null_fails: bool = False) -> tuple:
    """One check row; status follows lower <= value <= upper with NULL bounds open."""
    def num(x):
        return None if x is None else float(x)
    v, lo, hi = num(value), num(lower), num(upper)
    if v is None:
        ok = False
    elif null_fails and (lo is None or hi is None):
        ok = False
    else:
        ok = (lo is None or lo <= v) and (hi is None or v <= hi)
    return (suite, check, column, v, lo, hi, "SUCCESS" if ok else "FAIL")



def profile_sides(df: DataFrame, cols: list[str], sides: list[str], side_col: str = "_side",
                  duplicates: bool = True) -> dict:
    """Per side of a side-tagged frame, in passes shared by all sides: rows, missing cells and
    rows, and per column the missing count, distinct count and most common value's rows.

    Missing counts come from one aggregate; distinct counts and most common
    values from one grouped count over unpivoted (column, value) pairs, which
    shuffles distinct pairs only. With ``duplicates`` it adds the duplicated
    row count (rows less distinct rows) and duplicated column count.
    """
    row_missing = sum((F.when(_missing(df, c), 1).otherwise(0) for c in cols), F.lit(0))
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(row_missing > 0).alias("_rows_missing"),
            F.sum(row_missing).alias("_cells")]
    aggs += [F.count_if(_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]
    base = {r[side_col]: r for r in df.groupBy(side_col).agg(*aggs).collect()}
    arr = F.array(*[F.struct(F.lit(i).alias("i"), F.when(~_missing(df, c), F.col(c).cast("double")).alias("v"))
                    for i, c in enumerate(cols)])
    pairs = (df.select(F.col(side_col), F.explode(arr).alias("_p"))
             .select(side_col, "_p.i", "_p.v").filter(F.col("v").isNotNull()))
    per = {(r[side_col], r["i"]): r for r in
           pairs.groupBy(side_col, "i", "v").agg(F.count(F.lit(1)).alias("n"))
           .groupBy(side_col, "i").agg(F.count(F.lit(1)).alias("d"),
                                       F.min_by(F.struct("v", "n"), F.struct(-F.col("n"), F.col("v"))).alias("top"))
           .collect()}
    dup_rows, dup_cols = {}, {}
    if duplicates:
        dup_rows = {r[side_col]: r["d"] for r in
                    df.groupBy(side_col, *cols).agg(F.count(F.lit(1)).alias("_n"))
                    .groupBy(side_col).agg(F.sum(F.col("_n") - 1).alias("d")).collect()}
        dup_cols = _duplicated_columns_by_side(df, cols, side_col)
    out = {}
    for s in sides:
        r = base.get(s)
        k = len(cols)
        out[s] = {
            "rows": r["_rows"] if r else 0, "rows_missing": r["_rows_missing"] if r else 0,
            "cells": (r["_cells"] or 0) if r else 0,
            "missing": [r[f"m{i}"] for i in range(k)] if r else [0] * k,
            "distinct": [per[(s, i)]["d"] if (s, i) in per else 0 for i in range(k)],
            "top_rows": [per[(s, i)]["top"]["n"] if (s, i) in per else 0 for i in range(k)],
            "dup_rows": int(dup_rows.get(s, 0) or 0),
            "dup_cols": dup_cols.get(s, 0),
        }
    return out


def _duplicated_columns_by_side(df: DataFrame, cols: list[str], side_col: str) -> dict:
    """Per side, columns equal row by row (NULLs equal) to an earlier column.

    A fingerprint per column (sum of hashes of row key and value) finds
    candidates in one pass; candidate pairs are confirmed exactly.
    """
    vals = [F.col(c).cast("double") for c in cols]
    d2 = df.select(F.col(side_col), F.xxhash64(*vals).alias("_rk"), *[v.alias(f"c{i}") for i, v in enumerate(vals)])
    fps = d2.groupBy(side_col).agg(*[
        F.sum(F.xxhash64("_rk", F.col(f"c{i}"), F.col(f"c{i}").isNull()).cast("decimal(38,0)")).alias(f"f{i}")
        for i in range(len(cols))]).collect()
    out = {}
    for r in fps:
        side = r[side_col]
        groups: dict = {}
        for i in range(len(cols)):
            groups.setdefault(r[f"f{i}"], []).append(i)
        cands = [(a, b) for g in groups.values() for bi, b in enumerate(g) for a in g[:bi]]
        if not cands:
            out[side] = 0
            continue
        part = d2.filter(F.col(side_col) == side)
        same = part.agg(*[F.coalesce(F.bool_and(F.col(f"c{a}").eqNullSafe(F.col(f"c{b}"))), F.lit(True))
                          .alias(f"p{n}") for n, (a, b) in enumerate(cands)]).first()
        out[side] = len({b for n, (a, b) in enumerate(cands) if same[f"p{n}"]})
    return out
