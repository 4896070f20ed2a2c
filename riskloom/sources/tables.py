"""Raw source tables with declared schemas.

Every raw table is read with an explicit ``StructType`` so no job depends on
schema inference, and Catalyst can prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.schema import FE_COLUMNS

_S, _I, _L, _D, _DT, _TS = (
    T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "loan_ledger": _schema(
        ("loan_id", _S), ("Customer_ID", _S), ("loan_start_date", _S), ("tenure", _I),
        ("installment_num", _I), ("loan_amt", _D), ("due_amt", _D), ("paid_amt", _D),
        ("overdue_amt", _D), ("balance", _D), ("snapshot_date", _DT), ("ingested_at", _TS),
    ),
    "customer_attributes": _schema(
        ("Customer_ID", _S), ("Name", _S), ("Age", _S), ("SSN", _S), ("Occupation", _S),
        ("snapshot_date", _DT),
    ),
    "customer_financials": _schema(
        ("Customer_ID", _S), ("Annual_Income", _S), ("Monthly_Inhand_Salary", _D),
        ("Num_Bank_Accounts", _L), ("Num_Credit_Card", _L), ("Interest_Rate", _L),
        ("Num_of_Loan", _S), ("Type_of_Loan", _S), ("Delay_from_due_date", _L),
        ("Num_of_Delayed_Payment", _S), ("Changed_Credit_Limit", _S),
        ("Num_Credit_Inquiries", _D), ("Credit_Mix", _S), ("Outstanding_Debt", _S),
        ("Credit_Utilization_Ratio", _D), ("Credit_History_Age", _S),
        ("Payment_of_Min_Amount", _S), ("Total_EMI_per_month", _D),
        ("Amount_invested_monthly", _S), ("Payment_Behaviour", _S), ("Monthly_Balance", _S),
        ("snapshot_date", _DT),
    ),
    "clickstream": _schema(
        ("Customer_ID", _S), *[(c, _I) for c in FE_COLUMNS], ("snapshot_date", _DT),
        ("ingested_at", _TS),
    ),
    "model_scores": _schema(
        ("Customer_ID", _S), ("snapshot_date", _DT), ("model_name", _S),
        ("model_predictions", _D), ("data_type", _S), ("run_date", _DT),
    ),
    "load_runs": _schema(
        ("run_id", _L), ("source", _S), ("layer", _S), ("snapshot_date", _DT),
        ("status", _S), ("started_at", _TS), ("finished_at", _TS),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a header CSV export of a raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).option("header", True).csv(path)
