"""The data-mart jobs restated as plain SQL over the raw tables.

Each constant is one self-contained query (DuckDB dialect) over views named
``attributes``, ``financials``, ``clickstream`` and ``lms``. They restate the
cleaning, label and coverage rules independently of the Spark code, so the
tests can compare the two on the same tables.
"""

from __future__ import annotations

from arrearscope.plans import schema as S

PLACEHOLDER_LIST = "('', '_', '!@9#%8', 'nan', 'None', 'null')"
NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _cat(x: str) -> str:
    return f"(CASE WHEN trim({x}) IN {PLACEHOLDER_LIST} OR regexp_full_match(trim({x}), '_+') THEN NULL ELSE trim({x}) END)"


def _num(x: str) -> str:
    s = f"regexp_replace(trim({x}), '[_,]', '', 'g')"
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER_RE}') AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END)"


def _date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim({x}) AS DATE) END)"


def _int(v: str) -> str:
    return f"TRY_CAST(trunc({v}) AS INTEGER)"


def _in_range(v: str, lo: float, hi: float) -> str:
    return f"(CASE WHEN {v} BETWEEN {lo} AND {hi} THEN {v} END)"


def _ssn(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({_cat(x)}, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}') THEN {_cat(x)} END)"


def _loan_list(x: str) -> str:
    out = _cat(x)
    for pattern in (r",\s+and\s+", r"\s+and\s+", r"\s*,\s*"):
        out = f"regexp_replace({out}, '{pattern}', ', ', 'g')"
    return out


def _items(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN 0 ELSE len(string_split(regexp_replace({x}, '\\s+and\\s+', ',', 'g'), ',')) END)"


def _months(x: str) -> str:
    y = f"coalesce(TRY_CAST(regexp_extract({x}, '(\\d+)\\s+Years?', 1) AS INTEGER), 0)"
    m = f"coalesce(TRY_CAST(regexp_extract({x}, '(\\d+)\\s+Months?', 1) AS INTEGER), 0)"
    return f"(CASE WHEN {x} IS NOT NULL THEN {y} * 12 + {m} END)"


def _first(source: str, keys: list[str], order: list[str]) -> str:
    by = ", ".join(f"{c} ASC NULLS LAST" for c in order)
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {by}) AS rn "
        f"FROM {source}) WHERE rn = 1"
    )


FIN_RANGES = S.FINANCIAL_RANGES
FIN_MEASURES = S.FINANCIAL_MEASURES
FIN_CATEGORIES = S.FINANCIAL_CATEGORIES
LOAN_COLUMNS = [
    "loan_id",
    "Customer_ID",
    "loan_start_date",
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
    "snapshot_date",
]


def _fin_measure(c: str) -> str:
    v = _num(c)
    return _in_range(v, *FIN_RANGES[c]) if c in FIN_RANGES else v


TYPED_ATTRIBUTES = f"""
SELECT {_cat('Customer_ID')} AS Customer_ID, {_date('snapshot_date')} AS snapshot_date, {_cat('Name')} AS Name,
       {_int(_in_range(_num('Age'), 18, 100))} AS Age, {_ssn('SSN')} AS SSN,
       replace({_cat('Occupation')}, '_', ' ') AS Occupation
FROM attributes"""

TYPED_FINANCIALS = f"""
SELECT {_cat('Customer_ID')} AS Customer_ID, {_date('snapshot_date')} AS snapshot_date,
       {', '.join(f'{_fin_measure(c)} AS {c}' for c in FIN_MEASURES)},
       {_loan_list('Type_of_Loan')} AS Type_of_Loan,
       {', '.join(f'{_cat(c)} AS {c}' for c in FIN_CATEGORIES)},
       Bureau_Ref
FROM financials"""

TYPED_LOANS = f"""
SELECT {_cat('loan_id')} AS loan_id, {_cat('Customer_ID')} AS Customer_ID, {_date('loan_start_date')} AS loan_start_date,
       {_int(_num('tenure'))} AS tenure, {_int(_num('installment_num'))} AS installment_num,
       {', '.join(f'{_num(c)} AS {c}' for c in S.LOAN_AMOUNTS)}, {_date('snapshot_date')} AS snapshot_date
FROM lms"""

FIN_OUT = ["Customer_ID", "snapshot_date", *FIN_MEASURES, "Type_of_Loan", *FIN_CATEGORIES, "Bureau_Ref"]

BASE_CTES = f"""
WITH typed_attributes AS ({TYPED_ATTRIBUTES}),
silver_attributes AS ({_first("typed_attributes WHERE Customer_ID IS NOT NULL AND snapshot_date IS NOT NULL", ["Customer_ID", "snapshot_date"], ["Name", "Age", "SSN", "Occupation"])}),
typed_financials AS ({TYPED_FINANCIALS}),
silver_financials AS ({_first("typed_financials WHERE Customer_ID IS NOT NULL AND snapshot_date IS NOT NULL", ["Customer_ID", "snapshot_date"], FIN_OUT[2:])}),
silver_clickstream AS (
  SELECT {', '.join(f'{_num(s)} AS {s}' for s in S.SIGNALS)}, {_cat('Customer_ID')} AS Customer_ID,
         {_date('snapshot_date')} AS snapshot_date, event_time
  FROM clickstream
  WHERE {_cat('Customer_ID')} IS NOT NULL AND {_date('snapshot_date')} IS NOT NULL),
typed_loans AS ({TYPED_LOANS}),
silver_loans AS ({_first("typed_loans WHERE loan_id IS NOT NULL AND Customer_ID IS NOT NULL AND snapshot_date IS NOT NULL", ["loan_id", "installment_num", "snapshot_date"], ["Customer_ID", "loan_start_date", "tenure", "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"])}),
delinq_base AS (
  SELECT *, installment_num AS mob,
         CASE WHEN due_amt > 0 AND overdue_amt > 0 THEN TRY_CAST(ceil(overdue_amt / due_amt) AS INTEGER) ELSE 0 END AS installments_missed
  FROM silver_loans),
delinquency AS (
  SELECT *, CASE WHEN installments_missed > 0 THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date,
         CASE WHEN installments_missed > 0 THEN date_diff('day', CAST(snapshot_date - to_months(installments_missed) AS DATE), snapshot_date) ELSE 0 END AS dpd
  FROM delinq_base),
applications AS (
  SELECT loan_id, Customer_ID, loan_start_date, snapshot_date, tenure, loan_amt FROM (
    {_first("silver_loans WHERE installment_num = 0 AND snapshot_date <= DATE '2024-12-01'", ["loan_id"], ["snapshot_date", "Customer_ID", "loan_start_date", "tenure", "loan_amt"])})),
observed AS (
  SELECT loan_id, snapshot_date AS label_observation_date, dpd FROM (
    {_first("delinquency WHERE mob = 6", ["loan_id"], ["snapshot_date", "dpd"])})),
labels AS (
  SELECT a.loan_id, a.Customer_ID, a.snapshot_date, o.label_observation_date,
         CAST(o.dpd >= 30 AS INTEGER) AS label, '30dpd_6mob' AS label_def
  FROM applications a JOIN observed o USING (loan_id)),
clickstream_monthly AS (
  SELECT Customer_ID, snapshot_date, count(*) AS event_count, {', '.join(f'avg({s}) AS {s}' for s in S.SIGNALS)}
  FROM silver_clickstream GROUP BY Customer_ID, snapshot_date)
"""

SILVER_ATTRIBUTES_SQL = BASE_CTES + "SELECT Customer_ID, snapshot_date, Name, Age, SSN, Occupation FROM silver_attributes"
SILVER_FINANCIALS_SQL = BASE_CTES + f"SELECT {', '.join(FIN_OUT)} FROM silver_financials"
SILVER_CLICKSTREAM_SQL = BASE_CTES + "SELECT * FROM silver_clickstream"
SILVER_LOANS_SQL = BASE_CTES + f"SELECT {', '.join(LOAN_COLUMNS)} FROM silver_loans"
SILVER_LOANS_BY_MONTH_SQL = BASE_CTES + (
    "SELECT loan_id, installment_num, snapshot_date, Customer_ID, loan_start_date, tenure, loan_amt, due_amt, "
    "paid_amt, overdue_amt, balance FROM silver_loans"
)
LOAN_DELINQUENCY_SQL = BASE_CTES + (
    "SELECT loan_id, installment_num, snapshot_date, mob, installments_missed, first_missed_date, dpd FROM delinquency"
)
LOAN_APPLICATIONS_SQL = BASE_CTES + "SELECT * FROM applications"
LABEL_STORE_SQL = BASE_CTES + "SELECT * FROM labels"
MONTHLY_DEFAULT_RATE_SQL = BASE_CTES + """
SELECT a.snapshot_date, count(*) AS application_count, count(l.label) AS labelled_count,
       count(*) FILTER (WHERE l.label = 1) AS default_count,
       CASE WHEN count(l.label) > 0 THEN CAST(count(*) FILTER (WHERE l.label = 1) AS DOUBLE) / count(l.label) END AS default_rate,
       count(*) - count(l.label) AS pending_count
FROM applications a LEFT JOIN labels l USING (loan_id)
GROUP BY a.snapshot_date"""
VINTAGE_DPD_CURVE_SQL = BASE_CTES + """
SELECT a.snapshot_date AS vintage, d.mob, count(*) AS loan_count,
       avg(CASE WHEN d.dpd > 0 THEN 1.0 ELSE 0.0 END) AS arrears_share,
       avg(CASE WHEN d.dpd >= 30 THEN 1.0 ELSE 0.0 END) AS dpd30_share
FROM (SELECT loan_id, mob, max(dpd) AS dpd FROM delinquency WHERE mob IS NOT NULL GROUP BY loan_id, mob) d
JOIN applications a USING (loan_id)
GROUP BY a.snapshot_date, d.mob"""
CLICKSTREAM_MONTHLY_SQL = BASE_CTES + "SELECT * FROM clickstream_monthly"
CLICKSTREAM_COVERAGE_SQL = BASE_CTES + """
SELECT c.snapshot_date, c.event_count, c.customer_count, CAST(c.top AS DOUBLE) / c.event_count AS top_customer_share,
       v.applicant_coverage
FROM (SELECT snapshot_date, sum(event_count) AS event_count, count(*) AS customer_count, max(event_count) AS top
      FROM clickstream_monthly GROUP BY snapshot_date) c
LEFT JOIN (SELECT a.snapshot_date, avg(CASE WHEN m.Customer_ID IS NOT NULL THEN 1.0 ELSE 0.0 END) AS applicant_coverage
           FROM silver_attributes a LEFT JOIN clickstream_monthly m USING (Customer_ID, snapshot_date)
           GROUP BY a.snapshot_date) v USING (snapshot_date)"""
LATE_CLICKSTREAM_EVENTS_SQL = BASE_CTES + r"""
, months AS (
  SELECT snapshot_date,
         CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                   AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
              THEN CAST(substr(event_time, 1, 7) || '-01' AS DATE) END AS event_month
  FROM silver_clickstream),
gaps AS (
  SELECT snapshot_date, event_month,
         (year(snapshot_date) * 12 + month(snapshot_date)) - (year(event_month) * 12 + month(event_month)) AS gap
  FROM months)
SELECT snapshot_date, count(*) AS event_count, count(*) FILTER (WHERE gap > 0) AS late_count, count(*) FILTER (WHERE gap < 0) AS early_count,
       count(*) FILTER (WHERE event_month IS NULL) AS unknown_count, CAST(count(*) FILTER (WHERE gap > 0) AS DOUBLE) / count(*) AS late_share,
       CAST(coalesce(max(CASE WHEN gap > 0 THEN gap END), 0) AS INTEGER) AS max_lateness_months
FROM gaps GROUP BY snapshot_date"""
FEATURE_JOIN_COVERAGE_SQL = BASE_CTES + """
, flags AS (
  SELECT a.snapshot_date,
         EXISTS (SELECT 1 FROM silver_attributes x WHERE x.Customer_ID = a.Customer_ID AND x.snapshot_date = a.snapshot_date) AS fa,
         EXISTS (SELECT 1 FROM silver_financials x WHERE x.Customer_ID = a.Customer_ID AND x.snapshot_date = a.snapshot_date) AS ff,
         EXISTS (SELECT 1 FROM clickstream_monthly x WHERE x.Customer_ID = a.Customer_ID AND x.snapshot_date = a.snapshot_date) AS fc
  FROM applications a)
SELECT snapshot_date, count(*) AS loan_count,
       CAST(count(*) FILTER (WHERE fa) AS DOUBLE) / count(*) AS attributes_share,
       CAST(count(*) FILTER (WHERE ff) AS DOUBLE) / count(*) AS financials_share,
       CAST(count(*) FILTER (WHERE fc) AS DOUBLE) / count(*) AS clickstream_share,
       CAST(count(*) FILTER (WHERE fa AND ff AND fc) AS DOUBLE) / count(*) AS all_share
FROM flags GROUP BY snapshot_date"""
CREDIT_HISTORY_MONTHS_SQL = BASE_CTES + f"""
SELECT Customer_ID, snapshot_date, Credit_History_Age, {_months('Credit_History_Age')} AS Credit_History_Months
FROM silver_financials"""
FINANCIAL_RATIOS_SQL = BASE_CTES + """
SELECT a.loan_id,
       f.Outstanding_Debt / NULLIF(f.Annual_Income, 0) AS Debt_to_Income_Ratio,
       f.Total_EMI_per_month / NULLIF(f.Monthly_Inhand_Salary, 0) AS EMI_to_Monthly_Income_Ratio,
       f.Amount_invested_monthly / NULLIF(f.Monthly_Inhand_Salary, 0) AS Investment_to_Monthly_Income_Ratio,
       f.Monthly_Balance / NULLIF(f.Outstanding_Debt, 0) AS Balance_to_Debt_Ratio,
       f.Num_Credit_Inquiries / NULLIF(f.Num_of_Loan, 0) AS Inquiries_per_Loan,
       a.loan_amt / NULLIF(f.Annual_Income, 0) AS Loan_to_Income_Ratio,
       f.Monthly_Inhand_Salary - f.Total_EMI_per_month AS Repayment_Ability
FROM applications a LEFT JOIN silver_financials f USING (Customer_ID, snapshot_date)"""

CLEAN_NUMERIC_COLUMNS_SQL = f"""
SELECT Customer_ID, snapshot_date, {', '.join(f'{_num(c)} AS {c}' for c in FIN_MEASURES)}
FROM financials"""
CLEAN_CATEGORY_COLUMNS_SQL = "SELECT Customer_ID, snapshot_date, " + ", ".join(
    f"{_cat(c)} AS {c}, coalesce({_cat(c)}, 'Unknown') AS {c}_filled"
    for c in ["Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour", "Credit_History_Age"]
) + " FROM financials"
ATTRIBUTES_TEXT_CLEANING_SQL = f"""
SELECT {_cat('Customer_ID')} AS Customer_ID, snapshot_date, {_cat('Name')} AS Name, {_ssn('SSN')} AS SSN,
       {_ssn('SSN')} IS NOT NULL AS ssn_valid, replace({_cat('Occupation')}, '_', ' ') AS Occupation
FROM attributes"""


def _range_report(table: str, column: str, lo: float, hi: float) -> str:
    v = _num(column)
    inside = _in_range(v, lo, hi)
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({v}) AS parsed_count, "
        f"count(*) FILTER (WHERE {v} IS NOT NULL AND NOT ({v} BETWEEN {lo} AND {hi})) AS out_of_range_count, "
        f"min({inside}) AS min_kept, max({inside}) AS max_kept FROM {table}"
    )


RANGE_RULE_REPORT_SQL = "\nUNION ALL\n".join(
    [_range_report("attributes", "Age", 18, 100)] + [_range_report("financials", c, *r) for c, r in FIN_RANGES.items()]
)
LOAN_TYPE_NORMALIZATION_SQL = f"""
SELECT raw_text, {_loan_list('raw_text')} AS normalized_text, {_items(_loan_list('raw_text'))} AS item_count, row_count
FROM (SELECT Type_of_Loan AS raw_text, count(*) AS row_count FROM financials GROUP BY Type_of_Loan)"""

RAW_COLUMNS = {
    "attributes": S.REQUIRED_COLUMNS["attributes"],
    "financials": [
        "Customer_ID", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
        "Interest_Rate", "Num_of_Loan", "Type_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
        "Changed_Credit_Limit", "Num_Credit_Inquiries", "Credit_Mix", "Outstanding_Debt", "Credit_Utilization_Ratio",
        "Credit_History_Age", "Payment_of_Min_Amount", "Total_EMI_per_month", "Amount_invested_monthly",
        "Payment_Behaviour", "Monthly_Balance", "snapshot_date", "Bureau_Ref",
    ],
    "clickstream": [*S.SIGNALS, "Customer_ID", "snapshot_date", "event_time"],
    "lms": S.REQUIRED_COLUMNS["lms"],
}

PROFILE_MISSING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '') AS missing_count, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '') AS DOUBLE) / count(*) AS missing_share FROM {t}"
    for t, cols in RAW_COLUMNS.items()
    for c in cols
)


def _dups(table: str, keys: dict[str, str]) -> str:
    raw = ", ".join(RAW_COLUMNS[table])
    key_sel = ", ".join(f"{expr} AS k_{name}" for name, expr in keys.items())
    not_null = " AND ".join(f"k_{name} IS NOT NULL" for name in keys)
    cust = "k_Customer_ID" if "Customer_ID" in keys else "CAST(NULL AS VARCHAR)"
    loan = "k_loan_id" if "loan_id" in keys else "CAST(NULL AS VARCHAR)"
    inst = "k_installment_num" if "installment_num" in keys else "CAST(NULL AS INTEGER)"
    group = ", ".join(f"k_{name}" for name in keys)
    return (
        f"SELECT '{table}' AS table_name, {cust} AS Customer_ID, {loan} AS loan_id, {inst} AS installment_num, "
        f"k_snapshot_date AS snapshot_date, sum(n) AS occurrences, count(*) AS distinct_rows FROM ("
        f"SELECT {key_sel}, {raw}, count(*) AS n FROM {table} GROUP BY ALL) WHERE {not_null} "
        f"GROUP BY {group} HAVING sum(n) >= 2"
    )


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    [
        _dups("attributes", {"Customer_ID": _cat("Customer_ID"), "snapshot_date": _date("snapshot_date")}),
        _dups("financials", {"Customer_ID": _cat("Customer_ID"), "snapshot_date": _date("snapshot_date")}),
        _dups(
            "lms",
            {
                "loan_id": _cat("loan_id"),
                "installment_num": _int(_num("installment_num")),
                "snapshot_date": _date("snapshot_date"),
            },
        ),
    ]
)

MOMENT_COLUMNS = {
    "attributes": ["Age"],
    "financials": FIN_MEASURES,
    "clickstream": S.SIGNALS,
    "lms": ["tenure", "installment_num", *S.LOAN_AMOUNTS],
}
PROFILE_MOMENTS_SQL = BASE_CTES + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null_count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev FROM silver_{'loans' if t == 'lms' else t}"
    for t, cols in MOMENT_COLUMNS.items()
    for c in cols
)


def _audit(table: str, column: str, kind: str, rationale: str, clean: str) -> str:
    raw = f"trim({column})"
    cond = f"{raw} IS NOT NULL AND ({clean}) IS NULL" if kind == "nulled" else f"{raw} IS DISTINCT FROM CAST(({clean}) AS VARCHAR)"
    return (
        f"SELECT '{table}' AS data_file, trim(snapshot_date) AS snapshot_date, trim(Customer_ID) AS Customer_ID, "
        f"CAST(NULL AS VARCHAR) AS loan_id, '{column}' AS column_name, coalesce({raw}, 'NULL') AS original_value, "
        f"coalesce(CAST(({clean}) AS VARCHAR), 'NULL') AS changed_to, '{rationale}' AS rationale FROM {table} WHERE {cond}"
    )


AUDIT_SELECTS = [
    _audit("attributes", "Age", "nulled", "out_of_range_or_unparseable", _int(_in_range(_num("Age"), 18, 100))),
    _audit("attributes", "SSN", "nulled", "invalid_format", _ssn("SSN")),
    _audit("attributes", "Occupation", "changed", "normalised_text", f"replace({_cat('Occupation')}, '_', ' ')"),
    *[_audit("financials", c, "nulled", "out_of_range_or_unparseable", _fin_measure(c)) for c in FIN_RANGES],
    _audit("financials", "Type_of_Loan", "changed", "normalised_text", _loan_list("Type_of_Loan")),
    *[
        _audit("financials", c, "changed", "normalised_text", _cat(c))
        for c in ["Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"]
    ],
]
CLEANING_AUDIT_SQL = "\nUNION ALL\n".join(AUDIT_SELECTS)
AUDIT_SUMMARY_SQL = f"""
SELECT data_file, column_name, rationale, snapshot_date, count(*) AS changed_cells,
       count(DISTINCT Customer_ID) AS distinct_customers
FROM ({CLEANING_AUDIT_SQL}) GROUP BY data_file, column_name, rationale, snapshot_date"""

ROLL_RATE_MATRIX_SQL = BASE_CTES + """
, per_month AS (SELECT loan_id, snapshot_date, max(dpd) AS dpd FROM delinquency GROUP BY loan_id, snapshot_date),
banded AS (
  SELECT loan_id, snapshot_date,
         CASE WHEN dpd <= 0 THEN 'current' WHEN dpd < 30 THEN '1-29' WHEN dpd < 60 THEN '30-59'
              WHEN dpd < 90 THEN '60-89' ELSE '90+' END AS bucket
  FROM per_month),
pairs AS (
  SELECT cur.snapshot_date, prev.bucket AS from_bucket, cur.bucket AS to_bucket
  FROM banded cur JOIN banded prev
    ON prev.loan_id = cur.loan_id AND CAST(prev.snapshot_date + INTERVAL 1 MONTH AS DATE) = cur.snapshot_date)
SELECT snapshot_date, from_bucket, to_bucket, count(*) AS loan_count,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_bucket) AS transition_share
FROM pairs GROUP BY snapshot_date, from_bucket, to_bucket"""

CLICKSTREAM_SIGNAL_DRIFT_SQL = BASE_CTES + f"""
, vals AS (
  SELECT snapshot_date, unnest([{', '.join(repr(x) for x in S.SIGNALS)}]) AS feature_name,
         unnest([{', '.join(S.SIGNALS)}]) AS value
  FROM clickstream_monthly),
base AS (SELECT feature_name, value FROM vals WHERE year(snapshot_date) = 2023 AND isfinite(value)),
stats AS (
  SELECT feature_name, count(DISTINCT value) AS nd,
         list_sort(list_distinct(quantile_cont(value, [{', '.join(str(i / 10) for i in range(11))}]))) AS qs,
         quantile_cont(value, 0.5) AS med
  FROM base GROUP BY feature_name),
fitted AS (
  SELECT feature_name,
         CASE WHEN nd <= 2 THEN [0.5] WHEN len(qs) < 3 THEN [med] ELSE list_slice(qs, 2, len(qs) - 1) END AS cuts
  FROM stats),
cuts AS (
  SELECT f.feature_name, coalesce(c.cuts, CAST([] AS DOUBLE[])) AS cuts
  FROM (SELECT DISTINCT feature_name FROM vals) f LEFT JOIN fitted c USING (feature_name)),
binned AS (
  SELECT v.snapshot_date, v.feature_name, len(list_filter(c.cuts, lambda x: x < v.value)) AS bin
  FROM vals v JOIN cuts c USING (feature_name) WHERE isfinite(v.value)),
expected AS (
  SELECT feature_name, bin, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY feature_name) AS e
  FROM binned WHERE year(snapshot_date) = 2023 GROUP BY feature_name, bin),
groups AS (SELECT snapshot_date, feature_name, count(*) AS n FROM binned GROUP BY snapshot_date, feature_name),
dense AS (
  SELECT g.snapshot_date, g.feature_name, g.n, unnest(range(0, len(c.cuts) + 1)) AS bin
  FROM groups g JOIN cuts c USING (feature_name)),
actual AS (
  SELECT d.snapshot_date, d.feature_name, d.bin, CAST(coalesce(x.cnt, 0) AS DOUBLE) / d.n AS a
  FROM dense d LEFT JOIN (SELECT snapshot_date, feature_name, bin, count(*) AS cnt FROM binned GROUP BY ALL) x
  USING (snapshot_date, feature_name, bin)),
psi AS (
  SELECT a.snapshot_date, a.feature_name,
         sum((greatest(a.a, 1e-6) - greatest(coalesce(e.e, 0), 1e-6)) * ln(greatest(a.a, 1e-6) / greatest(coalesce(e.e, 0), 1e-6))) AS psi
  FROM actual a LEFT JOIN expected e USING (feature_name, bin) GROUP BY a.snapshot_date, a.feature_name),
months AS (
  SELECT snapshot_date, feature_name, count(value) FILTER (WHERE isfinite(value)) AS customer_months
  FROM vals GROUP BY snapshot_date, feature_name)
SELECT m.snapshot_date, m.feature_name, m.customer_months, p.psi,
       CASE WHEN p.psi IS NULL THEN 'significant_drift' WHEN p.psi < 0.10 THEN 'stable'
            WHEN p.psi <= 0.25 THEN 'watch' ELSE 'significant_drift' END AS drift_status
FROM months m LEFT JOIN psi p USING (snapshot_date, feature_name)"""

LEDGER_RECONCILIATION_SQL = BASE_CTES + """
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY installment_num, snapshot_date) AS place
  FROM silver_loans WHERE installment_num IS NOT NULL),
paired AS (
  SELECT a.*, b.place AS earlier, CAST(b.installment_num AS DOUBLE) AS last_num, b.balance - a.paid_amt AS expected_balance,
         b.overdue_amt + a.due_amt - a.paid_amt AS carried
  FROM numbered a LEFT JOIN numbered b ON b.loan_id = a.loan_id AND b.place = a.place - 1)
SELECT loan_id, installment_num, snapshot_date, 'missing_instalment' AS check_name, coalesce(last_num + 1, 0) AS expected_value,
       CAST(installment_num AS DOUBLE) AS actual_value
FROM paired WHERE (earlier IS NULL AND installment_num > 0) OR installment_num - last_num > 1
UNION ALL
SELECT loan_id, installment_num, snapshot_date, 'repeated_instalment', last_num + 1, installment_num FROM paired WHERE installment_num = last_num
UNION ALL
SELECT loan_id, installment_num, snapshot_date, 'balance', expected_balance, balance
FROM paired WHERE installment_num - last_num = 1 AND abs(balance - expected_balance) > 0.005
UNION ALL
SELECT loan_id, installment_num, snapshot_date, 'arrears', CASE WHEN carried > 0 THEN carried ELSE 0 END, overdue_amt
FROM paired WHERE installment_num - last_num = 1 AND abs(overdue_amt - CASE WHEN carried IS NULL THEN NULL WHEN carried > 0 THEN carried ELSE 0 END) > 0.005"""

QUERIES = {
    "silver_attributes": SILVER_ATTRIBUTES_SQL,
    "silver_financials": SILVER_FINANCIALS_SQL,
    "silver_clickstream": SILVER_CLICKSTREAM_SQL,
    "silver_loans": SILVER_LOANS_SQL,
    "silver_loans_month_upsert": SILVER_LOANS_BY_MONTH_SQL,
    "loan_delinquency": LOAN_DELINQUENCY_SQL,
    "loan_applications": LOAN_APPLICATIONS_SQL,
    "label_store_build": LABEL_STORE_SQL,
    "label_store_stream": LABEL_STORE_SQL,
    "monthly_default_rate": MONTHLY_DEFAULT_RATE_SQL,
    "vintage_dpd_curve": VINTAGE_DPD_CURVE_SQL,
    "clickstream_monthly": CLICKSTREAM_MONTHLY_SQL,
    "clickstream_monthly_stream": CLICKSTREAM_MONTHLY_SQL,
    "clickstream_coverage": CLICKSTREAM_COVERAGE_SQL,
    "late_clickstream_events": LATE_CLICKSTREAM_EVENTS_SQL,
    "feature_join_coverage": FEATURE_JOIN_COVERAGE_SQL,
    "ledger_reconciliation": LEDGER_RECONCILIATION_SQL,
    "credit_history_months": CREDIT_HISTORY_MONTHS_SQL,
    "financial_ratios": FINANCIAL_RATIOS_SQL,
    "clean_numeric_columns": CLEAN_NUMERIC_COLUMNS_SQL,
    "clean_category_columns": CLEAN_CATEGORY_COLUMNS_SQL,
    "attributes_text_cleaning": ATTRIBUTES_TEXT_CLEANING_SQL,
    "range_rule_report": RANGE_RULE_REPORT_SQL,
    "loan_type_normalization": LOAN_TYPE_NORMALIZATION_SQL,
    "profile_missing": PROFILE_MISSING_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "profile_moments": PROFILE_MOMENTS_SQL,
    "cleaning_audit_export": CLEANING_AUDIT_SQL,
    "audit_summary": AUDIT_SUMMARY_SQL,
    "roll_rate_matrix": ROLL_RATE_MATRIX_SQL,
    "clickstream_signal_drift": CLICKSTREAM_SIGNAL_DRIFT_SQL,
}
