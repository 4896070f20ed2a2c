"""Column names, category levels and feature lists shared by every job.

These values define the silver and gold table layouts, so they must stay
stable across runs: models, monitoring frames and stored scores all refer
to the same names.
"""

from __future__ import annotations

KEY = "Customer_ID"
DATE = "snapshot_date"

LEDGER_MONEY = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]
LEDGER_COLUMNS = [
    "loan_id", "Customer_ID", "loan_start_date", "tenure", "installment_num",
    "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance", "snapshot_date",
]
SILVER_LEDGER_COLUMNS = LEDGER_COLUMNS + ["mob", "installments_missed", "first_missed_date", "dpd"]

FE_COLUMNS = [f"fe_{i}" for i in range(1, 21)]
AVG_FE_COLUMNS = [f"avg_{c}" for c in FE_COLUMNS]

# Occupation levels that get an indicator column (the misspelled source
# level "enterpreneur" is corrected to "entrepreneur").
OCCUPATIONS = [
    "scientist", "teacher", "engineer", "entrepreneur", "developer", "lawyer",
    "media_manager", "doctor", "journalist", "manager", "accountant", "musician",
    "mechanic", "writer", "architect",
]

CREDIT_MIX_LEVELS = ["Good", "Standard"]
MIN_AMOUNT_LEVELS = ["Yes", "No", "NM"]
# Valid payment behaviour codes: {Low,High}_spent_{Small,Medium,Large}_value_payments.
PAYMENT_BEHAVIOURS = [
    f"{spend}_spent_{size}_value_payments"
    for spend in ("Low", "High") for size in ("Small", "Medium", "Large")
]
# Loan types with their own indicator column; "not specified" gets Loan_Not_Specified.
LOAN_TYPES = [
    "debt_consolidation_loan", "personal_loan", "payday_loan", "mortgage_loan",
    "credit_builder_loan", "auto_loan", "home_equity_loan", "student_loan",
]

HISTORY_BUCKETS = ["Short", "Medium", "Long", "None"]
INQUIRY_BUCKETS = ["Low", "Medium", "High", "None"]

# The 85 model features, in the order the training table stores them.
OCCUPATION_FEATURES = [
    "occupation_developer", "occupation_scientist", "occupation_engineer",
    "occupation_teacher", "occupation_manager", "occupation_entrepreneur",
    "occupation_mechanic", "occupation_musician", "occupation_architect",
    "occupation_writer", "occupation_accountant", "occupation_journalist",
    "occupation_lawyer", "occupation_doctor", "occupation_media_manager",
    "occupation_unknown",
]
FINANCIAL_NUMERIC = [
    "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
    "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Changed_Credit_Limit",
    "Outstanding_Debt", "Credit_Utilization_Ratio", "Total_EMI_per_month",
    "Amount_invested_monthly", "Monthly_Balance", "Num_of_Delayed_Payment",
]
CATEGORY_FEATURES = (
    ["Credit_Mix_None", "Credit_Mix_Good", "Credit_Mix_Standard"]
    + ["Payment_of_Min_Amount_Yes", "Payment_of_Min_Amount_No",
       "Payment_of_Min_Amount_NM", "Payment_of_Min_Amount_None"]
    + ["Payment_Behaviour_High_spent_Large_value_payments",
       "Payment_Behaviour_High_spent_Medium_value_payments",
       "Payment_Behaviour_High_spent_Small_value_payments",
       "Payment_Behaviour_Low_spent_Large_value_payments",
       "Payment_Behaviour_Low_spent_Medium_value_payments",
       "Payment_Behaviour_Low_spent_Small_value_payments",
       "Payment_Behaviour_None"]
    + ["Loan_Not_Specified"] + [f"Loan_{t}" for t in LOAN_TYPES]
)
DERIVED_NUMERIC = ["disposable_income", "DTI", "num_active_loans"]
BUCKET_FEATURES = (
    [f"credit_history_bucket_{b}" for b in HISTORY_BUCKETS]
    + [f"credit_inquiries_bucket_{b}" for b in INQUIRY_BUCKETS]
)
FEATURES = (
    ["Age"] + OCCUPATION_FEATURES + FINANCIAL_NUMERIC + CATEGORY_FEATURES
    + DERIVED_NUMERIC + BUCKET_FEATURES + AVG_FE_COLUMNS
)
FEATURE_STORE_IDS = ["Customer_ID", "Name", "SSN", "snapshot_date"]

# Numeric features profiled as a group (38): cleaned numerics, derived values, click means.
NUMERIC_FEATURES = ["Age"] + FINANCIAL_NUMERIC + DERIVED_NUMERIC + AVG_FE_COLUMNS
DISCRETE_FEATURES = [
    "Age", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate", "Num_of_Loan",
    "Delay_from_due_date", "Num_of_Delayed_Payment", "num_active_loans",
]
CONTINUOUS_FEATURES = [c for c in NUMERIC_FEATURES if c not in DISCRETE_FEATURES]

# Columns left out of model inputs and monitoring because of high VIF.
HIGH_VIF_FEATURES = [
    "Monthly_Inhand_Salary", "credit_history_bucket_Medium", "num_active_loans",
    "credit_inquiries_bucket_Medium",
]
MONITORED_FEATURES = [c for c in FEATURES if c not in HIGH_VIF_FEATURES]

SOURCES = {
    "lms": "loan_ledger",
    "attributes": "customer_attributes",
    "financials": "customer_financials",
    "clickstream": "clickstream",
}
