"""Delinquency and affordability expressions for loan and applicant rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cents(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * 100).cast("long")


def installments_missed(overdue: Column | str, due: Column | str) -> Column:
    """ceil(overdue / due) computed on whole cents; 0 when due is 0 or NULL.

    Working in cents avoids float artefacts such as ceil(0.3 / 0.1) = 4.
    """
    o, d = _cents(overdue), _cents(due)
    q = F.ceil(F.try_divide(o.cast("double"), d.cast("double")))
    return F.coalesce(F.when(d != 0, q), F.lit(0)).try_cast("int")


def first_missed_date(snapshot: Column | str, missed: Column | str) -> Column:
    """Snapshot less ``missed`` months when at least one is missed, else NULL."""
    s = F.col(snapshot) if isinstance(snapshot, str) else snapshot
    m = F.col(missed) if isinstance(missed, str) else missed
    return F.when(m > 0, F.add_months(s, -m))


def days_past_due(snapshot: Column | str, first_missed: Column | str,
                  overdue: Column | str) -> Column:
    """Calendar days since the first miss when overdue, else 0.

    Overdue with no first missed date (nothing due) gives NULL.
    """
    s = F.col(snapshot) if isinstance(snapshot, str) else snapshot
    f = F.col(first_missed) if isinstance(first_missed, str) else first_missed
    o = F.col(overdue) if isinstance(overdue, str) else overdue
    return F.when(o > 0, F.datediff(s, f)).otherwise(F.lit(0)).cast("int")


def disposable_income(salary: Column | str, emi: Column | str) -> Column:
    s = F.col(salary) if isinstance(salary, str) else salary
    e = F.col(emi) if isinstance(emi, str) else emi
    return s - e


def debt_to_income(emi: Column | str, salary: Column | str) -> Column:
    """EMI / salary; NULL for a zero or NULL salary."""
    s = F.col(salary) if isinstance(salary, str) else salary
    e = F.col(emi) if isinstance(emi, str) else emi
    return F.when(s != 0, F.try_divide(e, s))


def bad_flag(dpd: Column | str, cutoff: int = 30) -> Column:
    """1 when days past due reach the cutoff; NULL days count as not bad."""
    d = F.col(dpd) if isinstance(dpd, str) else dpd
    return F.when(d >= cutoff, 1).otherwise(0).cast("int")
