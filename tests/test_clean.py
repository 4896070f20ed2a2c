"""Cleaning rules on hand-made rows (every value below is made up for the test)."""

import datetime as dt

from riskloom.operators import clean, features
from riskloom.sources.tables import RAW_SCHEMAS


def _attr(spark, rows):
    full = [(f"CUS_{i}", r.get("Name"), r.get("Age"), r.get("SSN"), r.get("Occupation"), dt.date(2024, 1, 1))
            for i, r in enumerate(rows)]
    return clean.clean_attributes(spark.createDataFrame(full, RAW_SCHEMAS["customer_attributes"]))


def test_age_name_ssn_occupation(spark):
    rows = [{"Age": "28_", "Name": "Ann O'Neil-Ray ", "SSN": "000-12-3456", "Occupation": "Media_Manager"},
            {"Age": "-40", "SSN": "#bad", "Occupation": "____"},
            {"Age": "120", "Occupation": "Pilot"},
            {"Age": "121", "Occupation": "  Lawyer "},
            {"Age": "-500", "Occupation": "entrepreneur"},
            {"Age": "33.0", "Name": "Zoë", "Occupation": None}]
    out = {r["Customer_ID"]: r for r in _attr(spark, rows).collect()}
    assert [out[f"CUS_{i}"]["Age"] for i in range(6)] == [28, 40, 120, None, None, 33]
    assert out["CUS_0"]["Name"] == "Ann ONeil-Ray"
    assert out["CUS_5"]["Name"] == "Zo"
    assert out["CUS_0"]["SSN"] == "000-12-3456" and out["CUS_1"]["SSN"] is None
    assert out["CUS_0"]["occupation_media_manager"] == 1
    assert out["CUS_1"]["Occupation"] is None and out["CUS_1"]["occupation_unknown"] == 1
    pilot = out["CUS_2"]
    assert sum(v for k, v in pilot.asDict().items() if k.startswith("occupation_")) == 0
    assert out["CUS_3"]["occupation_lawyer"] == 1
    assert out["CUS_4"]["occupation_entrepreneur"] == 1
    assert out["CUS_5"]["occupation_unknown"] == 1


def _fin(spark, **over):
    base = {"Customer_ID": "CUS_1", "Annual_Income": "1000_", "Monthly_Inhand_Salary": 4000.0,
            "Num_Bank_Accounts": 3, "Num_Credit_Card": 4, "Interest_Rate": 5, "Num_of_Loan": "3_",
            "Type_of_Loan": "Auto Loan, Auto Loan, and Not Specified", "Delay_from_due_date": -3,
            "Num_of_Delayed_Payment": "8_", "Changed_Credit_Limit": "-2.5", "Num_Credit_Inquiries": 5.0,
            "Credit_Mix": "Good", "Outstanding_Debt": "500_", "Credit_Utilization_Ratio": 30.0,
            "Credit_History_Age": "2 Years and 11 Months", "Payment_of_Min_Amount": "Yes",
            "Total_EMI_per_month": 1000.0, "Amount_invested_monthly": "__10000__",
            "Payment_Behaviour": "junk", "Monthly_Balance": "__-333333333333333333333333333__",
            "snapshot_date": dt.date(2024, 1, 1)}
    base.update(over)
    names = [f.name for f in RAW_SCHEMAS["customer_financials"].fields]
    return spark.createDataFrame([tuple(base[n] for n in names)], RAW_SCHEMAS["customer_financials"])


def _feat(spark, **over):
    return features.financial_features(clean.silver_financials(_fin(spark, **over))).first()


def test_financial_numbers_and_flags(spark):
    r = _feat(spark)
    assert r["Annual_Income"] == 1000.0 and r["Num_of_Loan"] == 3 and r["Num_of_Delayed_Payment"] == 8
    assert r["Changed_Credit_Limit"] == 2.5 and r["Delay_from_due_date"] == 3
    assert r["Amount_invested_monthly"] is None and r["Monthly_Balance"] is None
    assert r["Credit_History_Months"] == 35 and r["credit_history_bucket_Medium"] == 1
    assert r["credit_inquiries_bucket_Low"] == 1
    assert r["loan_types"] == ["auto loan", "auto loan", "not specified"]
    assert r["Loan_auto_loan"] == 1 and r["Loan_Not_Specified"] == 1 and r["num_active_loans"] == 1
    assert r["Payment_Behaviour_None"] == 1 and r["Credit_Mix_Good"] == 1 and r["Credit_Mix_None"] == 0
    assert r["disposable_income"] == 3000.0 and r["DTI"] == 0.25


def test_financial_edges(spark):
    assert _feat(spark, Num_of_Loan="-2")["Num_of_Loan"] == 2
    assert _feat(spark, Num_of_Loan="-100")["Num_of_Loan"] is None
    assert _feat(spark, Num_of_Delayed_Payment="-1")["Num_of_Delayed_Payment"] is None
    assert _feat(spark, Num_of_Delayed_Payment="50")["Num_of_Delayed_Payment"] == 50
    assert _feat(spark, Num_of_Delayed_Payment="51")["Num_of_Delayed_Payment"] is None
    assert _feat(spark, Changed_Credit_Limit="_")["Changed_Credit_Limit"] is None
    assert _feat(spark, Total_EMI_per_month=1500.0)["Total_EMI_per_month"] == 1000.0
    assert _feat(spark, Total_EMI_per_month=None)["Total_EMI_per_month"] is None
    long_ = _feat(spark, Credit_History_Age="3 Years and 0 Months")
    assert long_["Credit_History_Months"] == 36 and long_["credit_history_bucket_Long"] == 1
    short = _feat(spark, Credit_History_Age=None)
    assert short["Credit_History_Months"] == 0 and short["credit_history_bucket_Short"] == 1
    for q, bucket in ((6.0, "Medium"), (11.0, "High"), (31.0, "None")):
        assert _feat(spark, Num_Credit_Inquiries=q)[f"credit_inquiries_bucket_{bucket}"] == 1
    assert _feat(spark, Type_of_Loan="Standard Loan")["loan_types"] == ["standard loan"]
    assert _feat(spark, Type_of_Loan=None)["loan_types"] == []
    zero = _feat(spark, Monthly_Inhand_Salary=0.0, Total_EMI_per_month=100.0)
    assert zero["disposable_income"] == -100.0 and zero["DTI"] is None


def test_delinquency_and_labels(spark):
    # made-up ledger rows: (snapshot, due, overdue) -> missed, first missed, dpd, label
    cases = [(dt.date(2023, 7, 1), 1000.0, 0.0, 0, None, 0, 0),
             (dt.date(2023, 7, 1), 1000.0, 1000.0, 1, dt.date(2023, 6, 1), 30, 1),
             (dt.date(2023, 7, 1), 1000.0, 1001.0, 2, dt.date(2023, 5, 1), 61, 1),
             (dt.date(2024, 3, 1), 1000.0, 1000.0, 1, dt.date(2024, 2, 1), 29, 0),
             (dt.date(2023, 7, 1), 0.0, 500.0, 0, None, None, 0),
             (dt.date(2023, 7, 1), 0.1, 0.3, 3, dt.date(2023, 4, 1), 91, 1)]
    ts = dt.datetime(2024, 1, 1)
    rows = [(f"L{i}", f"CUS_{i}", "2023-01-01", 10, 6, 1000.0, due, 0.0, od, 0.0, snap, ts)
            for i, (snap, due, od, *_rest) in enumerate(cases)]
    led = clean.clean_ledger(spark.createDataFrame(rows, RAW_SCHEMAS["loan_ledger"]))
    got = {r["loan_id"]: r for r in led.collect()}
    labels = {r["loan_id"]: r["label"] for r in features.label_store(led).collect()}
    for i, (_, _, _, missed, first, dpd, label) in enumerate(cases):
        r = got[f"L{i}"]
        assert (r["installments_missed"], r["first_missed_date"], r["dpd"]) == (missed, first, dpd)
        assert labels[f"L{i}"] == label


def test_latest_version_wins(spark):
    t0, t1 = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    d = dt.date(2024, 1, 1)
    rows = [("L1", "C1", "2023-01-01", 10, 1, 100.0, 10.0, 0.0, 10.0, 90.0, d, t0),
            ("L1", "C1", "2023-01-01", 10, 1, 100.0, 10.0, 10.0, 0.0, 90.0, d, t1),
            ("L1", "C1", "2023-01-01", 10, 1, 100.0, 10.0, 10.0, 0.0, 90.0, d, t1),
            ("L2", "C2", "15/03/2023", None, None, None, None, None, None, None, d, t0)]
    out = {r["loan_id"]: r for r in clean.clean_ledger(
        spark.createDataFrame(rows, RAW_SCHEMAS["loan_ledger"])).collect()}
    assert len(out) == 2 and out["L1"]["overdue_amt"] == 0.0 and out["L1"]["dpd"] == 0
    assert out["L2"]["loan_start_date"] is None and out["L2"]["mob"] == 0 and out["L2"]["tenure"] == 0


def test_click_means_ignore_rows_on_or_after_anchor(spark):
    schema = RAW_SCHEMAS["clickstream"]
    ts = dt.datetime(2024, 1, 1)

    def click(cust, month, v):
        return (cust, *([v] * 20), month, ts)
    clicks = [click("C1", dt.date(2023, 1, 1), 1), click("C1", dt.date(2023, 2, 1), 3),
              click("C1", dt.date(2023, 2, 1), 3), click("C1", dt.date(2023, 3, 1), 100)]
    anchors = spark.createDataFrame([("C1", dt.date(2023, 3, 1), 1)], "Customer_ID string, anchor_date date, loans long")
    cs = clean.clean_clickstream(spark.createDataFrame(clicks, schema))
    r = features.pre_loan_click_means(cs, anchors).first()
    assert r["click_rows"] == 2 and r["avg_fe_1"] == 2.0
    later = clicks + [click("C1", dt.date(2023, 4, 1), 999)]
    r2 = features.pre_loan_click_means(clean.clean_clickstream(spark.createDataFrame(later, schema)), anchors).first()
    assert r2 == r
