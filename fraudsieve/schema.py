"""Column names and table schemas shared by all jobs."""

KEY = "txn_id"
LABEL = "class_label"
AMOUNT = "amount"
MODEL = "model_id"

# Training steps store all features in one array<double> column and track their names in a separate list, so
# column names in an uploaded file cannot collide with internal ones.
VECTOR = "features"

LEGITIMATE = 0
FRAUD = 1
CLASSES = (LEGITIMATE, FRAUD)

DEFAULT_SEED = 42

# Identifier and timestamp columns, never used as features.
METADATA_COLUMNS = (KEY, "bank_id", "txn_time", "received_at")

# The standard card features: 28 anonymized PCA components and the amount in dollars.
PCA_FEATURES = tuple(f"v{number}" for number in range(1, 29))
CARD_FEATURES = (*PCA_FEATURES, AMOUNT)

# The corresponding field names in uploaded files and the entry form: V1..V28, Amount and Class.
CARD_FIELDS = tuple(name.capitalize() for name in CARD_FEATURES)
AMOUNT_FIELD = "Amount"
LABEL_FIELD = "Class"

_CARD_COLUMNS = ", ".join(f"{name} double" for name in CARD_FEATURES)

TABLE_SCHEMAS = {
    "card_txns": (
        f"txn_id bigint, bank_id bigint, txn_time timestamp_ntz, {_CARD_COLUMNS}, class_label double"
    ),
    "incoming_txns": (
        f"txn_id bigint, bank_id bigint, txn_time timestamp_ntz, received_at timestamp_ntz, {_CARD_COLUMNS}"
    ),
    "txn_outcomes": "txn_id bigint, reported_at timestamp_ntz, class_label double",
    "form_requests": (
        "request_id bigint, submitted_at timestamp_ntz,"
        " entries array<struct<field_name: string, field_value: double>>"
    ),
    "csv_files": "file_id bigint, file_name string, uploaded_at timestamp_ntz, header_line string",
    "csv_lines": "line_id bigint, file_id bigint, line_text string",
    "model_scores": "txn_id bigint, model_id bigint, bank_id bigint, score double",
    "scoring_models": "model_id bigint, model_name string",
    "scorer_terms": "term string, center double, spread double, weight double",
    "saved_scalers": (
        "scaler_row_id bigint, saved_model_id bigint, feature_no int, feature string, center double, spread double"
    ),
    "saved_tree_nodes": (
        "node_id bigint, saved_model_id bigint, tree_no int, node_no int, feature_no int, threshold double,"
        " left_no int, right_no int, fraud_share double"
    ),
}
