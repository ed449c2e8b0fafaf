"""Column roles of the churn data model.

The same names appear in the feature table, the model input, the scoring
baseline and the inference log, so every job shares these lists.
"""

from __future__ import annotations

# Source tables and the column that identifies a row in each.  Rows that share
# this key are identical copies, so de-duplicating on the key alone is exact and
# lets the optimizer prune the columns a job does not read.
TABLE_KEYS = {
    "customers": ["customer_id"],
    "service_tickets": ["ticket_id"],
    "churn_labels": ["customer_id"],
    "inference_log": ["request_id"],
    "scoring_baseline": ["customer_id", "model_id"],
    "scoring_requests": ["request_id"],
}

SOURCE_TABLES = ["customers", "service_tickets", "churn_labels"]

# The six optional services counted into num_optional_services.
OPTIONAL_SERVICES = [
    "streaming_tv",
    "streaming_movies",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
]

# The nineteen model inputs, in the order the model signature lists them.
MODEL_INPUTS = [
    "tenure_months",
    "contract_type",
    "monthly_charges",
    "total_charges",
    "payment_method",
    "internet_service",
    "phone_service",
    "paperless_billing",
    "partner",
    "dependents",
    "senior_citizen",
    "num_optional_services",
    "total_tickets",
    "billing_tickets",
    "technical_tickets",
    "cancellation_tickets",
    "high_priority_tickets",
    "avg_resolution_hours",
    "avg_price_increase",
]

# Numeric inputs in encoded-vector order (scaled slots come first).
NUMERIC_INPUTS = [
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "senior_citizen",
    "num_optional_services",
    "total_tickets",
    "billing_tickets",
    "technical_tickets",
    "cancellation_tickets",
    "high_priority_tickets",
    "avg_resolution_hours",
    "avg_price_increase",
]

# Text inputs in encoded-vector order (one-hot slots follow the numeric ones).
TEXT_INPUTS = [
    "contract_type",
    "payment_method",
    "internet_service",
    "phone_service",
    "paperless_billing",
    "partner",
    "dependents",
]

# Declared Spark type of each model input; scoring requests are checked
# against it.
INPUT_TYPES = {
    "tenure_months": "bigint",
    "contract_type": "string",
    "monthly_charges": "double",
    "total_charges": "double",
    "payment_method": "string",
    "internet_service": "string",
    "phone_service": "string",
    "paperless_billing": "string",
    "partner": "string",
    "dependents": "string",
    "senior_citizen": "bigint",
    "num_optional_services": "int",
    "total_tickets": "bigint",
    "billing_tickets": "bigint",
    "technical_tickets": "bigint",
    "cancellation_tickets": "bigint",
    "high_priority_tickets": "bigint",
    "avg_resolution_hours": "double",
    "avg_price_increase": "double",
}

# Customer columns copied into the feature table, in feature-table order.
CUSTOMER_FEATURES = [
    "tenure_months",
    "contract_type",
    "monthly_charges",
    "total_charges",
    "payment_method",
    "internet_service",
    "phone_service",
    "paperless_billing",
    "partner",
    "dependents",
    "senior_citizen",
]

# Per-customer ticket aggregates, in feature-table order.
TICKET_COUNTS = [
    "total_tickets",
    "billing_tickets",
    "technical_tickets",
    "cancellation_tickets",
    "high_priority_tickets",
]

FEATURE_COLUMNS = (
    ["customer_id"]
    + CUSTOMER_FEATURES
    + ["num_optional_services"]
    + TICKET_COUNTS
    + ["avg_resolution_hours", "update_timestamp"]
)

# Monitored columns: numeric ones are compared by distribution, categorical
# ones by value frequencies.
MONITOR_NUMERIC = NUMERIC_INPUTS + ["churn_probability"]
MONITOR_CATEGORICAL = TEXT_INPUTS + ["prediction", "churn_label"]
PROFILE_COLUMNS = NUMERIC_INPUTS + ["churn_probability", "prediction", "churn_label"]

LOG_COLUMNS = (
    ["request_id", "customer_id"]
    + MODEL_INPUTS
    + ["prediction", "churn_probability", "inference_timestamp", "model_id", "churn_label"]
)
