"""Column expressions for repairing dirty values.

All of them are native Catalyst expressions, so they stay inside whole-stage
code generation, and none raises under ANSI mode: unreadable values become
NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_double(col: Column | str) -> Column:
    """Read text or a number as a double; unreadable text and NaN give NULL."""
    d = _c(col).try_cast("double")
    return F.when(~F.isnan(d), d)


def strip_number(col: Column | str, junk: str = "_") -> Column:
    """Remove junk characters (``28_`` -> 28), then read as a double."""
    return to_double(F.regexp_replace(_c(col).cast("string"), junk, ""))


def to_int(col: Column | str) -> Column:
    """Whole part of a double as an int; out-of-range values give NULL."""
    return _c(col).try_cast("int")


def null_outside(col: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Keep values inside [lo, hi] (bounds are valid); NULL elsewhere."""
    c = _c(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return F.when(cond, c)


def cap_value(col: Column | str, hi: float) -> Column:
    """Clamp to a ceiling; NULL stays NULL (unlike ``least``)."""
    c = _c(col)
    return F.when(c > hi, F.lit(hi)).otherwise(c)


def null_sentinels(col: Column | str, values: list[str]) -> Column:
    c = _c(col)
    return F.when(~c.isin(*values), c)


def keep_matching(col: Column | str, pattern: str) -> Column:
    c = _c(col)
    return F.when(c.rlike(pattern), c)


def clean_name(col: Column | str) -> Column:
    """Keep ASCII letters, whitespace and hyphens, then trim spaces."""
    return F.trim(F.regexp_replace(_c(col), r"[^A-Za-z\s-]", ""))


def normalize_category(col: Column | str) -> Column:
    """All-underscore text gives NULL; otherwise ``_`` to space, lower-case, trim."""
    c = _c(col)
    return F.when(c.isNotNull() & ~c.rlike("^_+$"),
                  F.trim(F.lower(F.regexp_replace(c, "_", " "))))


def duration_months(col: Column | str) -> Column:
    """``"N Years and M Months"`` gives 12N + M; an absent part or NULL text counts 0."""
    c = _c(col)
    years = F.regexp_extract(c, r"(\d+)\s*Year", 1).try_cast("int")
    months = F.regexp_extract(c, r"(\d+)\s*Month", 1).try_cast("int")
    return (F.coalesce(years, F.lit(0)) * 12 + F.coalesce(months, F.lit(0))).cast("int")


def parse_list(col: Column | str) -> Column:
    """Lower-case, split at commas and the whole word ``and``, strip white space, drop empties.

    Order and repeats are kept; NULL gives an empty list.
    """
    parts = F.split(F.lower(_c(col)), r",|\band\b")
    items = F.filter(F.transform(parts, lambda x: F.regexp_replace(x, r"^\s+|\s+$", "")), lambda x: x != "")
    return F.coalesce(items, F.array().cast("array<string>"))


def item_column_suffix(col: Column | str) -> Column:
    """Indicator name of a list item: spaces and hyphens become underscores."""
    return F.regexp_replace(_c(col), "[ -]", "_")


def parse_date(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Text in ``fmt`` as a date; any other text gives NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$") if fmt == "yyyy-MM-dd" else F.lit(True),
                  F.try_to_timestamp(c, F.lit(fmt)).cast("date"))


def flag(cond: Column) -> Column:
    """0/1 int indicator; a NULL condition gives 0."""
    return F.when(cond, 1).otherwise(0).cast("int")
