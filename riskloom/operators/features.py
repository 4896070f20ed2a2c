"""Gold layer: labels, point-in-time click features, feature store and training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.functions import credit as K
from riskloom.schema import (
    AVG_FE_COLUMNS, FE_COLUMNS, FEATURE_STORE_IDS, FEATURES, LOAN_TYPES,
)


def _bucket_flags(value, edges: list[tuple[str, float]], last: str, prefix: str) -> list:
    """Left-closed bins as 0/1 columns plus a None flag; exactly one is 1."""
    labels = []
    expr = None
    for name, upper in edges:
        cond = value < upper
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    expr = F.when(value.isNull(), "None").otherwise(expr.otherwise(last))
    names = [n for n, _ in edges] + [last, "None"]
    for n in names:
        labels.append(C.flag(expr == n).alias(f"{prefix}_{n}"))
    return labels


def financial_feature_columns() -> list:
    """Derived affordability values, loan-type count and bucket indicators."""
    history = _bucket_flags(F.col("Credit_History_Months"), [("Short", 12), ("Medium", 36)],
                            "Long", "credit_history_bucket")
    inquiries = _bucket_flags(F.col("Num_Credit_Inquiries"), [("Low", 6), ("Medium", 11)],
                              "High", "credit_inquiries_bucket")
    active = sum((F.col(f"Loan_{t}") for t in LOAN_TYPES), F.lit(0)).cast("int")
    return [
        K.disposable_income("Monthly_Inhand_Salary", "Total_EMI_per_month").alias("disposable_income"),
        K.debt_to_income("Total_EMI_per_month", "Monthly_Inhand_Salary").alias("DTI"),
        active.alias("num_active_loans"),
        *history, *inquiries,
    ]


def financial_features(silver_fin: DataFrame) -> DataFrame:
    """Silver financials (numeric and indicators) plus the derived feature columns."""
    return silver_fin.select("*", *financial_feature_columns())


def label_store(ledger: DataFrame, dpd: int = 30, mob: int = 6) -> DataFrame:
    """One row per loan at the MOB cutoff: label 1 when DPD reaches the cutoff.

    Dated at the label month (the ledger row's snapshot). A loan with several
    rows at the cutoff keeps its earliest one.
    """
    at_cut = ledger.filter(F.col("mob") == mob)
    first = (at_cut.groupBy("loan_id")
             .agg(F.min_by(F.struct("Customer_ID", "dpd", "snapshot_date"),
                           F.col("snapshot_date")).alias("_r")))
    return first.select(
        "loan_id",
        F.col("_r.Customer_ID").alias("Customer_ID"),
        K.bad_flag(F.col("_r.dpd"), dpd).alias("label"),
        F.lit(f"{dpd}dpd_{mob}mob").alias("label_def"),
        F.col("_r.snapshot_date").alias("snapshot_date"),
    )


def anchor_dates(ledger: DataFrame) -> DataFrame:
    """Each borrower's first loan date: the earliest snapshot with MOB 0."""
    return (ledger.filter(F.col("mob") == 0)
            .groupBy("Customer_ID")
            .agg(F.min("snapshot_date").alias("anchor_date"),
                 F.count_distinct("loan_id").alias("loans")))


def monthly_click_sums(clicks: DataFrame) -> DataFrame:
    """Per customer and month: row count and per-measure sums and counts.

    Summing before the join with anchors turns a customer with millions of
    rows into one row per month, so the later join is never skewed.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in FE_COLUMNS:
        aggs += [F.sum(c).alias(f"s_{c}"), F.count(c).alias(f"c_{c}")]
    return clicks.groupBy("Customer_ID", "snapshot_date").agg(*aggs)


def clicks_before_loans(clicks: DataFrame, anchors: DataFrame) -> DataFrame:
    """Click rows strictly before the customer's first loan date, unchanged.

    Taken from raw rows, this leaves fewer of them to search for copies, and
    they lie together by customer, as the sums need them.
    """
    return (clicks.join(anchors.select("Customer_ID", "anchor_date"), "Customer_ID")
            .filter(F.col("snapshot_date") < F.col("anchor_date")).select(*clicks.columns))


def pre_loan_click_means(clicks: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per borrower, mean of each measure over click rows strictly before the anchor.

    Rows on or after the anchor date never reach the aggregate, so later
    behaviour cannot leak into features.
    """
    return click_means_before(monthly_click_sums(clicks), anchors)


def click_means_before(monthly: DataFrame, anchors: DataFrame) -> DataFrame:
    """The same from click rows that are already summed; a customer's month may come in several parts."""
    before = (monthly.join(anchors.select("Customer_ID", "anchor_date"), "Customer_ID")
              .filter(F.col("snapshot_date") < F.col("anchor_date")))
    aggs = [F.sum("n").alias("click_rows")]
    for c in FE_COLUMNS:
        aggs.append(F.try_divide(F.sum(f"s_{c}"), F.sum(f"c_{c}")).alias(f"avg_{c}"))
    return before.groupBy("Customer_ID", "anchor_date").agg(*aggs)


def feature_store(attributes: DataFrame, fin_features: DataFrame,
                  click_means: DataFrame) -> DataFrame:
    """Applicant features per customer and application month (no labels needed).

    Attributes and financials join within the same month; pre-loan click
    means attach per customer and stay NULL for customers without clicks.
    """
    fin = fin_features.drop("loan_types")
    joined = (attributes.join(fin, ["Customer_ID", "snapshot_date"])
              .join(click_means.select("Customer_ID", *AVG_FE_COLUMNS), "Customer_ID", "left"))
    return joined.select(*FEATURE_STORE_IDS, *FEATURES)


def training_table(features: DataFrame, labels: DataFrame, mob: int = 6,
                   labels_known_by=None) -> DataFrame:
    """Feature rows with the label observed ``mob`` months after the application month.

    Labels are reduced to one per customer and label month first (any bad
    loan makes it bad), so the join keeps one row per feature row.
    ``labels_known_by`` optionally drops labels dated after that date.
    """
    lab = labels
    if labels_known_by is not None:
        lab = lab.filter(F.col("snapshot_date") <= F.lit(labels_known_by).cast("date"))
    per_month = (lab.groupBy("Customer_ID", F.col("snapshot_date").alias("label_date"))
                 .agg(F.max("label").alias("label")))
    keyed = features.withColumn("label_date", F.add_months("snapshot_date", mob))
    return (keyed.join(per_month, ["Customer_ID", "label_date"])
            .select(*FEATURE_STORE_IDS, *FEATURES, "label"))
