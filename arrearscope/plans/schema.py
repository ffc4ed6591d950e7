"""Column layout of the consumer-loan data mart.

This is the only module that names the loan sources' columns; operators
take column names as parameters.
"""

from __future__ import annotations

FINANCIAL_MEASURES = [
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Interest_Rate",
    "Num_of_Loan",
    "Delay_from_due_date",
    "Num_of_Delayed_Payment",
    "Changed_Credit_Limit",
    "Num_Credit_Inquiries",
    "Outstanding_Debt",
    "Credit_Utilization_Ratio",
    "Total_EMI_per_month",
    "Amount_invested_monthly",
    "Monthly_Balance",
]
FINANCIAL_CATEGORIES = ["Credit_Mix", "Credit_History_Age", "Payment_of_Min_Amount", "Payment_Behaviour"]
SIGNALS = [f"fe_{i}" for i in range(1, 21)]
LOAN_AMOUNTS = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]

# Columns each raw source must carry; extra columns are accepted.
REQUIRED_COLUMNS = {
    "attributes": ["Customer_ID", "Name", "Age", "SSN", "Occupation", "snapshot_date"],
    "financials": ["Customer_ID", *FINANCIAL_MEASURES, "Type_of_Loan", *FINANCIAL_CATEGORIES, "snapshot_date"],
    "clickstream": [*SIGNALS, "Customer_ID", "snapshot_date"],
    "lms": [
        "loan_id",
        "Customer_ID",
        "loan_start_date",
        "tenure",
        "installment_num",
        *LOAN_AMOUNTS,
        "snapshot_date",
    ],
}
SOURCES = list(REQUIRED_COLUMNS)

# Inclusive valid ranges; values outside are nulled and the row is kept.
ATTRIBUTE_RANGES = {"Age": (18, 100)}
FINANCIAL_RANGES = {
    "Num_Bank_Accounts": (0, 50),
    "Num_Credit_Card": (0, 100),
    "Interest_Rate": (0, 100),
    "Num_of_Loan": (0, 100),
    "Num_of_Delayed_Payment": (0, 100),
}

# Repayment outcomes that must never reach an application-time feature table.
OUTCOME_COLUMNS = ["due_amt", "paid_amt", "overdue_amt", "balance", "installments_missed", "first_missed_date", "dpd"]

RATIO_COLUMNS = [
    "Debt_to_Income_Ratio",
    "EMI_to_Monthly_Income_Ratio",
    "Investment_to_Monthly_Income_Ratio",
    "Balance_to_Debt_Ratio",
    "Inquiries_per_Loan",
    "Loan_to_Income_Ratio",
    "Repayment_Ability",
]
NUMERIC_FEATURES = [
    "tenure",
    "loan_amt",
    "Age",
    *FINANCIAL_MEASURES,
    "Credit_History_Months",
    "Num_Loan_Types",
    *RATIO_COLUMNS,
    *SIGNALS,
]
CATEGORICAL_FEATURES = ["Occupation", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"]
FEATURE_STORE_COLUMNS = [
    "loan_id",
    "Customer_ID",
    "loan_start_date",
    "snapshot_date",
    "data_split",
    *NUMERIC_FEATURES,
    *CATEGORICAL_FEATURES,
]

SPLITS = ["train", "validation", "test", "oot"]
DEVELOPMENT_SPLITS = ["train", "validation", "test"]
DEFAULT_APPLICATION_END = "2024-12-01"
LABEL_MOB = 6
LABEL_DPD = 30
LABEL_DEF = "30dpd_6mob"
SEED = 42
