"""Bronze-to-silver cleaning of the four monthly sources.

Each cleaner is a single projection over a de-duplicated input, so Catalyst
collapses it into one whole-stage-codegen stage. De-duplication uses a
grouped aggregate (map-side partial aggregation) rather than a window, so a
hot key never has to be sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.functions import credit as K
from riskloom.schema import (
    CREDIT_MIX_LEVELS, FE_COLUMNS, LEDGER_COLUMNS, LEDGER_MONEY, LOAN_TYPES,
    MIN_AMOUNT_LEVELS, OCCUPATIONS, PAYMENT_BEHAVIOURS, SILVER_LEDGER_COLUMNS,
)


def latest_version(df: DataFrame, keys: list[str], order_col: str,
                   keep: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows that tie on keys and ``order_col`` must be copies, so any of them is
    the answer. ``max_by`` over a struct is a partial aggregate: each task
    keeps one candidate per key before the shuffle.
    """
    keep = keep or [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in keep])
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, F.col(order_col)).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in keep]))


def clean_ledger(raw: DataFrame, keep_ingested: bool = False) -> DataFrame:
    """Silver loan ledger: one row per loan and month, typed, with delinquency columns.

    The row with the latest ``ingested_at`` wins, so corrections replace older
    rows and re-sent copies collapse. ``keep_ingested`` keeps the winning
    row's ``ingested_at`` so later batches can be merged in.
    """
    extra = ["ingested_at"] if keep_ingested else []
    latest = latest_version(raw, ["loan_id", "snapshot_date"], "ingested_at",
                            [c for c in LEDGER_COLUMNS if c not in ("loan_id", "snapshot_date")] + extra)
    return ledger_delinquency(latest, extra)


def ledger_delinquency(latest: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Type and zero-fill one-version-per-key ledger rows and derive MOB and DPD."""
    extra = extra or []
    zero = F.lit(0)
    typed = latest.select(
        "loan_id", "Customer_ID",
        C.parse_date("loan_start_date").alias("loan_start_date"),
        F.coalesce(F.col("tenure"), zero).cast("int").alias("tenure"),
        F.coalesce(F.col("installment_num"), zero).cast("int").alias("installment_num"),
        *[F.coalesce(C.to_double(m), F.lit(0.0)).alias(m) for m in LEDGER_MONEY],
        "snapshot_date", *extra,
    )
    missed = K.installments_missed("overdue_amt", "due_amt")
    first = K.first_missed_date("snapshot_date", missed)
    return typed.select(
        *LEDGER_COLUMNS,
        F.col("installment_num").alias("mob"),
        missed.alias("installments_missed"),
        first.alias("first_missed_date"),
        K.days_past_due("snapshot_date", first, "overdue_amt").alias("dpd"),
        *extra,
    ).select(*SILVER_LEDGER_COLUMNS, *extra)


def distinct_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse re-sent copies: rows equal on ``keys`` are promised to be copies."""
    return df.dropDuplicates(keys)


def clean_attributes(raw: DataFrame) -> DataFrame:
    """Silver attributes: cleaned name, age, SSN, occupation and its indicators."""
    rows = distinct_rows(raw, ["Customer_ID", "snapshot_date"])
    age = F.abs(C.strip_number("Age"))
    occupation = C.normalize_category("Occupation")
    base = rows.select(
        "Customer_ID",
        C.clean_name("Name").alias("Name"),
        C.to_int(C.null_outside(age, hi=120)).alias("Age"),
        C.keep_matching("SSN", r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$").alias("SSN"),
        occupation.alias("Occupation"),
        "snapshot_date",
    )
    return base.select(
        "*",
        *[C.flag(F.col("Occupation") == o.replace("_", " ")).alias(f"occupation_{o}")
          for o in OCCUPATIONS],
        C.flag(F.col("Occupation").isNull()).alias("occupation_unknown"),
    )


def financial_numbers(rows: DataFrame) -> list:
    """Repaired numeric columns of financials rows, as named expressions."""
    abs_ = F.abs
    return [
        C.strip_number("Annual_Income").alias("Annual_Income"),
        C.to_double("Monthly_Inhand_Salary").alias("Monthly_Inhand_Salary"),
        C.to_int(C.null_outside(abs_(C.to_double("Num_Bank_Accounts")), hi=15)).alias("Num_Bank_Accounts"),
        C.to_int(C.null_outside(C.to_double("Num_Credit_Card"), hi=15)).alias("Num_Credit_Card"),
        C.to_int(C.null_outside(C.to_double("Interest_Rate"), hi=40)).alias("Interest_Rate"),
        C.to_int(C.null_outside(abs_(C.strip_number("Num_of_Loan")), hi=15)).alias("Num_of_Loan"),
        C.to_int(abs_(C.to_double("Delay_from_due_date"))).alias("Delay_from_due_date"),
        _delayed_payments().alias("Num_of_Delayed_Payment"),
        abs_(C.to_double(C.null_sentinels("Changed_Credit_Limit", ["_"]))).alias("Changed_Credit_Limit"),
        C.strip_number("Outstanding_Debt").alias("Outstanding_Debt"),
        C.to_double("Credit_Utilization_Ratio").alias("Credit_Utilization_Ratio"),
        C.cap_value(C.to_double("Total_EMI_per_month"), 1000.0).alias("Total_EMI_per_month"),
        C.to_double(C.null_sentinels("Amount_invested_monthly", ["__10000__"])).alias("Amount_invested_monthly"),
        C.to_double("Monthly_Balance").alias("Monthly_Balance"),
        C.to_int(C.null_outside(C.to_double("Num_Credit_Inquiries"), hi=30)).alias("Num_Credit_Inquiries"),
        C.duration_months("Credit_History_Age").alias("Credit_History_Months"),
    ]


def _delayed_payments():
    stripped = F.regexp_replace(F.col("Num_of_Delayed_Payment"), "_", "")
    digits = F.when(stripped.rlike("^[0-9]+$"), stripped)
    return C.to_int(C.null_outside(C.to_double(digits), hi=50))


FINANCIAL_NUMBER_COLUMNS = [
    "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
    "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
    "Changed_Credit_Limit", "Outstanding_Debt", "Credit_Utilization_Ratio",
    "Total_EMI_per_month", "Amount_invested_monthly", "Monthly_Balance",
    "Num_Credit_Inquiries", "Credit_History_Months",
]


def clean_financials(raw: DataFrame) -> DataFrame:
    """Silver financials, numeric part: repaired numbers and credit history months."""
    rows = distinct_rows(raw, ["Customer_ID", "snapshot_date"])
    return rows.select("Customer_ID", "snapshot_date", *financial_numbers(rows))


def category_flags() -> list:
    """Indicator expressions for credit mix, minimum payment, behaviour and loan types.

    Expects a ``loan_types`` column (see :func:`riskloom.functions.columns.parse_list`).
    """
    mix = F.col("Credit_Mix")
    mpa = F.col("Payment_of_Min_Amount")
    beh = F.col("Payment_Behaviour")
    keys = F.transform(F.col("loan_types"), C.item_column_suffix)
    return (
        [C.flag(mix.isNull() | (mix == "_")).alias("Credit_Mix_None")]
        + [C.flag(mix == v).alias(f"Credit_Mix_{v}") for v in CREDIT_MIX_LEVELS]
        + [C.flag(mpa == v).alias(f"Payment_of_Min_Amount_{v}") for v in MIN_AMOUNT_LEVELS]
        + [C.flag(~F.coalesce(mpa.isin(*MIN_AMOUNT_LEVELS), F.lit(False)))
           .alias("Payment_of_Min_Amount_None")]
        + [C.flag(beh == v).alias(f"Payment_Behaviour_{v}") for v in PAYMENT_BEHAVIOURS]
        + [C.flag(~F.coalesce(beh.isin(*PAYMENT_BEHAVIOURS), F.lit(False)))
           .alias("Payment_Behaviour_None")]
        + [C.flag(F.array_contains(keys, "not_specified")).alias("Loan_Not_Specified")]
        + [C.flag(F.array_contains(keys, t)).alias(f"Loan_{t}") for t in LOAN_TYPES]
    )


def encode_financial_categories(raw: DataFrame) -> DataFrame:
    """Indicator columns of each financials row; ``loan_types`` keeps the parsed list."""
    rows = distinct_rows(raw, ["Customer_ID", "snapshot_date"])
    parsed = rows.select("*", C.parse_list("Type_of_Loan").alias("loan_types"))
    return parsed.select("Customer_ID", "snapshot_date", "loan_types", *category_flags())


def silver_financials(raw: DataFrame) -> DataFrame:
    """Numeric repair and category indicators of financials rows in one projection."""
    rows = distinct_rows(raw, ["Customer_ID", "snapshot_date"])
    parsed = rows.select("*", C.parse_list("Type_of_Loan").alias("loan_types"))
    return parsed.select("Customer_ID", "snapshot_date", *financial_numbers(parsed),
                         "loan_types", *category_flags())


def clean_clickstream(raw: DataFrame) -> DataFrame:
    """Silver clickstream: exact re-sent copies once, measures as doubles.

    Different rows of one customer and month all stay; late rows stay under
    their own month.
    """
    rows = raw.distinct()
    return rows.select("Customer_ID", "snapshot_date",
                       *[F.col(c).cast("double").alias(c) for c in FE_COLUMNS],
                       "ingested_at")
