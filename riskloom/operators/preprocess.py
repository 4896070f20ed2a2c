"""Fitted preprocessing of model inputs: fill, clip, log when skewed, standardize.

Statistics are fitted on the training split only, one aggregate pass per
step over all columns at once, each step on the previous step's output.
The fitted state is a small JSON document (a few numbers per column), held
by a ``pyspark.ml`` Transformer so it saves and loads inside a
``PipelineModel`` together with the classifier. Applying it is a single
projection of native expressions.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.quantile import exact_quantiles
from riskloom.schema import AVG_FE_COLUMNS, HIGH_VIF_FEATURES, MONITORED_FEATURES


@dataclass(frozen=True)
class Recipe:
    """How one group of columns is prepared."""

    grp: str
    columns: tuple
    fill: str                  # "median" | "mode" | ""
    clip: tuple | None         # ("pct", lo, hi) percentiles in [0, 1] | ("iqr", k) | None
    log_threshold: float | None
    scale: bool


RECIPES = [
    Recipe("high", ("Outstanding_Debt", "Total_EMI_per_month", "Amount_invested_monthly",
                    "Monthly_Balance", "DTI"), "median", ("pct", 0.01, 0.99), 0.5, True),
    Recipe("medium", ("disposable_income",), "median", ("pct", 0.02, 0.98), 0.5, True),
    Recipe("low", ("Age", "Interest_Rate", "Changed_Credit_Limit", "Credit_Utilization_Ratio"),
           "median", ("iqr", 2.0), 0.8, True),
    Recipe("count", ("Num_of_Loan", "Num_Credit_Card", "Num_of_Delayed_Payment", "Num_Bank_Accounts",
                     "Delay_from_due_date"), "mode", ("pct", 0.005, 0.995), None, True),
    Recipe("engineered", tuple(AVG_FE_COLUMNS), "median", ("iqr", 2.5), None, True),
]
_NUMERIC = {c for r in RECIPES for c in r.columns}
# Every monitored indicator passes through unchanged (Annual_Income is left out of all recipes).
PASSTHROUGH = tuple(c for c in MONITORED_FEATURES
                    if c not in _NUMERIC and c != "Annual_Income" and c not in HIGH_VIF_FEATURES)
RECIPES.append(Recipe("passthrough", PASSTHROUGH, "", None, None, False))


def lineage() -> list[tuple[int, str, str]]:
    """(position, group, name) of every output column, in output order."""
    out = []
    for r in RECIPES:
        for c in r.columns:
            out.append((len(out), r.grp, c))
    return out


OUTPUT_COLUMNS = [name for _, _, name in lineage()]


@dataclass
class ColumnStats:
    column: str
    grp: str
    fill: float | None = None
    lower: float | None = None
    upper: float | None = None
    skewness: float | None = None
    log_applied: bool = False
    shift: float = 0.0
    mean: float = 0.0
    std: float = 1.0


def _dbl(c: str) -> Column:
    return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))


def filled(st: ColumnStats) -> Column:
    v = _dbl(st.column)
    return v if st.fill is None else F.coalesce(v, F.lit(st.fill))


def clipped(st: ColumnStats, x: Column) -> Column:
    """Clip to [lower, upper]; NULL stays NULL."""
    if st.lower is not None:
        x = F.when(x < st.lower, F.lit(st.lower)).otherwise(x)
    if st.upper is not None:
        x = F.when(x > st.upper, F.lit(st.upper)).otherwise(x)
    return x


def logged(st: ColumnStats, x: Column) -> Column:
    """ln(1 + x) with no shift, else ln(x + shift); NULL outside the domain."""
    if not st.log_applied:
        return x
    arg = (x + 1.0) if st.shift == 0 else (x + st.shift)
    return F.when(arg > 0, F.log(arg))


def unlogged(st: ColumnStats, t: Column) -> Column:
    """Exact inverse of :func:`logged`."""
    if not st.log_applied:
        return t
    return (F.exp(t) - 1.0) if st.shift == 0 else (F.exp(t) - st.shift)


def scaled(st: ColumnStats, x: Column) -> Column:
    return (x - st.mean) / st.std


def _quantiles(train: DataFrame, columns: dict[str, Column], qs: list[float]) -> dict[str, list[float]]:
    """Quantiles of each expression that has values, by its name; a few numbers per column reach the driver."""
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), v.alias("value")) for c, v in columns.items())))
    found = exact_quantiles(train.select(pairs.alias("_kv")).select("_kv.*"), ["column"], qs)
    return {r["column"]: r["quantiles"] for r in found.collect()}


def fit(train: DataFrame) -> list[ColumnStats]:
    """Fit fill values, clip bounds, log decisions and scaling moments on ``train``."""
    numeric = [r for r in RECIPES if r.grp != "passthrough"]
    stats = {c: ColumnStats(c, r.grp) for r in numeric for c in r.columns}
    cols = list(stats)

    # 1. fill values; columns filled with their mode hold small whole numbers
    middle = _quantiles(train, {c: _dbl(c) for r in numeric if r.fill == "median" for c in r.columns}, [0.5])
    common = train.agg(*(F.mode(_dbl(c), True).alias(c) for r in numeric if r.fill == "mode" for c in r.columns)).first()
    for r in numeric:
        for c in r.columns:
            stats[c].fill = common[c] if r.fill == "mode" else middle.get(c, [None])[0]
    # 2. clip bounds on filled values; one pass finds every quantile that some group wants
    wanted = {r.grp: r.clip[1:] if r.clip[0] == "pct" else (0.25, 0.75) for r in numeric}
    qs = sorted({q for own in wanted.values() for q in own})
    bounds = _quantiles(train, {c: filled(stats[c]) for c in cols}, qs)
    for r in numeric:
        for c in r.columns:
            if c not in bounds:
                continue
            q = [bounds[c][qs.index(w)] for w in wanted[r.grp]]
            if r.clip[0] == "pct":
                stats[c].lower, stats[c].upper = q[0], q[1]
            else:
                iqr = q[1] - q[0]
                stats[c].lower, stats[c].upper = q[0] - r.clip[1] * iqr, q[1] + r.clip[1] * iqr
    # 3. skewness and minimum of clipped values decide the log transform
    aggs = []
    for c in cols:
        x = clipped(stats[c], filled(stats[c]))
        aggs += [F.skewness(x).alias(f"s_{c}"), F.min(x).alias(f"m_{c}"),
                 (F.max(x) > F.min(x)).alias(f"v_{c}")]
    row = train.agg(*aggs).first()
    thresholds = {c: r.log_threshold for r in numeric for c in r.columns}
    for c in cols:
        sk = row[f"s_{c}"] if row[f"v_{c}"] else 0.0
        sk = 0.0 if sk is None or (isinstance(sk, float) and math.isnan(sk)) else sk
        stats[c].skewness = sk
        thr = thresholds[c]
        if thr is not None and abs(sk) > thr:
            stats[c].log_applied = True
            mn = row[f"m_{c}"]
            stats[c].shift = 0.0 if mn is None or mn >= 0 else abs(mn) + 1.0
    # 4. scaling moments of transformed values (population deviation; 0 counts as 1)
    aggs = []
    for c in cols:
        x = logged(stats[c], clipped(stats[c], filled(stats[c])))
        aggs += [F.avg(x).alias(f"a_{c}"), F.stddev_pop(x).alias(f"d_{c}")]
    row = train.agg(*aggs).first()
    for c in cols:
        stats[c].mean = row[f"a_{c}"] or 0.0
        sd = row[f"d_{c}"]
        stats[c].std = sd if sd else 1.0
    return [stats[c] for c in cols]


def output_expressions(stats: list[ColumnStats]) -> list[Column]:
    """The 80 model inputs, in lineage order; a value outside the log domain becomes the mean (0)."""
    by_col = {s.column: s for s in stats}
    exprs = []
    for _, grp, c in lineage():
        if grp == "passthrough":
            exprs.append(F.coalesce(_dbl(c), F.lit(0.0)).alias(c))
        else:
            s = by_col[c]
            v = scaled(s, logged(s, clipped(s, filled(s))))
            exprs.append(F.coalesce(v, F.lit(0.0)).alias(c))
    return exprs


class PreprocessModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted preprocessing; keeps every input column and replaces the 80 model inputs."""

    stats_json = Param(Params._dummy(), "stats_json", "fitted per-column statistics as JSON",
                       typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, stats_json: str = "[]"):
        super().__init__()
        self._setDefault(stats_json="[]")
        kwargs = self._input_kwargs
        self._set(**kwargs)

    @classmethod
    def from_stats(cls, stats: list[ColumnStats]) -> "PreprocessModel":
        return cls(stats_json=json.dumps([asdict(s) for s in stats]))

    def stats(self) -> list[ColumnStats]:
        return [ColumnStats(**d) for d in json.loads(self.getOrDefault(self.stats_json))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        outs = output_expressions(self.stats())
        keep = [c for c in dataset.columns if c not in OUTPUT_COLUMNS]
        return dataset.select(*keep, *outs)
