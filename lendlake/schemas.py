"""Column names and declared schemas shared across the package."""

# Composite key of an application. Both values must match exactly.
APPLICATION_KEY = ["email", "request_id"]

# Key that identifies a transaction in silver.
TRANSACTION_KEY = [*APPLICATION_KEY, "date", "description"]

# The latest transaction date for a bank login. Every lookback period ends on this date.
ANCHOR_DATE_COLUMN = "most_recent_statement_date"
LOOKBACK_DAYS = (30, 60, 90, 180, 365)

# The columns of a bank statement, after header normalization.
STATEMENT_COLUMNS = [
    "username",
    "email",
    "address",
    "financial_institution",
    "employer_name",
    "login_id",
    "request_id",
    "request_date_time",
    "request_status",
    "days_detected",
    "tag",
    "account_name",
    "account_number",
    "account_type",
    "account_balance",
    "date",
    "description",
    "category",
    "subcategory",
    "withdrawals",
    "deposits",
    "balance",
]
MONEY_COLUMNS = ["account_balance", "withdrawals", "deposits", "balance"]

# The columns of a statement line after ingestion for a registered account.
INGESTED_COLUMNS = [*STATEMENT_COLUMNS, "amount", "type", "account_id"]

# Map column holding any file or response fields that aren't statement columns.
EXTRAS = "extras"

# Application statuses tracked in the ledger.
PENDING = "PENDING"
SENT = "SENT"
SCORED = "SCORED"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
STATUSES = [PENDING, SENT, SCORED, COMPLETED, FAILED]

# A 200 response contains the result; a 202 means the result is still pending.
HTTP_OK, HTTP_ACCEPTED = 200, 202

# Statements don't include a business's age, so decisions use this default if none is provided.
DEFAULT_YEARS_IN_BUSINESS = "More than 5 years"

RISK_FACTORS = [
    "average_daily_balance_to_estimated_monthly_revenue",
    "debt_revenue_ratio",
    "change_in_estimated_bank_revenue_qoq",
    "current_balance_to_avg_balance_in_last_6_months",
    "monthly_burn",
    "runway_months",
]

# The fields of a credit decision and their types, whether made in-house or by the service.
DECISION_FIELDS = {
    "average_risk_score": "double",
    **dict.fromkeys(RISK_FACTORS, "double"),
    "debt_maximum_capacity": "double",
    "debt_used": "double",
    "debt_remaining_capacity": "double",
    "debt_guardrail": "double",
    "credit_limit": "double",
    "credit_approval_amount": "double",
    "average_weekly_revenue": "double",
    "average_calculated_daily_revenue": "double",
    "daily_withdrawal": "double",
    "card_max_approval_amount": "double",
    "card_approval_amount": "double",
    "risk_tier": "string",
    "length_multiplier_in_weeks": "int",
    "repayment_frequency": "string",
    "capital_max_approval_amount": "double",
    "capital_mca_approval_amount": "double",
    "capital_approval_amount": "double",
}

BRONZE_SCHEMA = (
    "seq bigint, batch_no int, ingested_at timestamp_ntz, "
    + "".join(f"{name} string, " for name in STATEMENT_COLUMNS)
    + "amount double, type string, account_id string"
)
STATEMENT_RESPONSE_SCHEMA = (
    "response_id bigint, account_number string, fetched_at timestamp_ntz, "
    "http_status int, body string"
)
STATUS_EVENT_SCHEMA = "event_id bigint, email string, request_id string, status string, occurred_at timestamp_ntz"
DECISION_REPLY_SCHEMA = (
    "reply_id bigint, call_id bigint, poll_no int, email string, request_id string, "
    "received_at timestamp_ntz, http_status int, body string"
)
