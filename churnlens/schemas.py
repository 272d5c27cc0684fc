"""Input table schemas and model feature definitions."""

from collections.abc import Mapping

UNKNOWN = "unknown"

# Input features, in the order the model expects.
NUMERIC_FEATURES = (
    "age",
    "listen_days_7d",
    "listen_days_14d",
    "listen_days_30d",
    "num_25_30d",
    "num_50_30d",
    "num_100_30d",
    "total_secs_30d",
    "completion_ratio_30d",
    "engagement_drop_ratio",
    "days_since_last_listen",
    "transaction_count",
    "service_months",
    "latest_is_auto_renew",
    "had_cancel",
)
CATEGORICAL_FEATURES = ("city", "gender", "dominant_payment_method")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
FEATURE_TYPES = {
    name: "double" if name in NUMERIC_FEATURES else "string" for name in FEATURES
}
FEATURE_DEFAULTS = {
    **dict.fromkeys(NUMERIC_FEATURES, 0.0),
    **dict.fromkeys(CATEGORICAL_FEATURES, UNKNOWN),
}

# Maps each reporting dimension to its feature column.
SEGMENT_DIMENSIONS = {
    "gender": "gender",
    "city": "city",
    "payment_method": "dominant_payment_method",
}

# Source export schemas, with dates encoded as YYYYMMDD integers.
RAW_TABLES = {
    "train_label": {"msno": "string", "is_churn": "int"},
    "members": {
        "msno": "string",
        "city": "int",
        "bd": "int",
        "gender": "string",
        "registered_via": "int",
        "registration_init_time": "int",
    },
    "billing_transactions": {
        "msno": "string",
        "payment_method_id": "int",
        "payment_plan_days": "int",
        "plan_list_price": "double",
        "actual_amount_paid": "double",
        "is_auto_renew": "int",
        "transaction_date": "int",
        "membership_expire_date": "int",
        "is_cancel": "int",
    },
    "user_logs": {
        "msno": "string",
        "date": "int",
        "num_25": "int",
        "num_50": "int",
        "num_75": "int",
        "num_985": "int",
        "num_100": "int",
        "num_unq": "int",
        "total_secs": "double",
    },
}
COMPACT_DATE_COLUMNS = (
    "registration_init_time",
    "transaction_date",
    "membership_expire_date",
    "date",
)

# Tables maintained by the feature, scoring and monitoring jobs. The first column is the row ID.
OPERATIONAL_TABLES = {
    "feature_snapshots": {
        "snapshot_id": "bigint",
        "msno": "string",
        "snapshot_date": "date",
        "features": "string",
        "source_pipeline": "string",
        "created_at": "timestamp",
    },
    "prediction_log": {
        "prediction_id": "bigint",
        "msno": "string",
        "snapshot_date": "date",
        "churn_probability": "double",
        "churn_label": "smallint",
        "model_version": "string",
        "request_source": "string",
        "created_at": "timestamp",
    },
    "label_feedback": {
        "feedback_id": "bigint",
        "prediction_id": "bigint",
        "msno": "string",
        "snapshot_date": "date",
        "actual_churn": "smallint",
        "feedback_date": "date",
        "created_at": "timestamp",
    },
    "monitoring_log": {
        "monitor_id": "bigint",
        "monitor_date": "date",
        "metric_name": "string",
        "metric_value": "double",
        "threshold": "double",
        "drift_detected": "boolean",
        "notes": "string",
        "created_at": "timestamp",
    },
}

TABLES = {
    **RAW_TABLES,
    **OPERATIONAL_TABLES,
    "csv_deliveries": {
        "delivery_id": "bigint",
        "target_table": "string",
        "received_at": "timestamp",
        "content": "string",
    },
    "prediction_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "request_source": "string",
        "body": "string",
    },
    "online_features": {"store_key": "string", "field_values": "map<string,string>"},
    "model_trees": {
        "model_version": "bigint",
        "tree_no": "bigint",
        "nodes": "array<struct<feature:string,threshold:double,category:string,leaf_value:double>>",
    },
}


def get_typed_columns(table: str) -> dict[str, str]:
    """Return a raw table's schema after ingestion, with parsed dates and play counts as doubles."""

    def get_ingested_type(name: str, data_type: str) -> str:
        if name in COMPACT_DATE_COLUMNS:
            return "date"
        return "double" if name.startswith("num_") else data_type

    return {
        name: get_ingested_type(name, data_type)
        for name, data_type in RAW_TABLES[table].items()
    }


EXACT_DECIMAL = "decimal(38,9)"
MONEY_COLUMNS = ("plan_list_price", "actual_amount_paid")


def get_bulk_columns(table: str) -> dict[str, str]:
    """Return a raw table's bulk-load schema, with integer dates and decimal monetary columns."""
    return {
        name: EXACT_DECIMAL if name in MONEY_COLUMNS else data_type
        for name, data_type in RAW_TABLES[table].items()
    }


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
