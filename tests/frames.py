"""Small hand-built frames with the inference-log and baseline schemas."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from churnwatch.schema import INPUT_TYPES, LOG_COLUMNS

TYPES = dict(INPUT_TYPES)
TYPES.update(
    {
        "request_id": "string",
        "customer_id": "string",
        "prediction": "double",
        "churn_probability": "double",
        "inference_timestamp": "timestamp",
        "model_id": "string",
        "churn_label": "double",
    }
)


def log_frame(spark, rows: list[dict], baseline: bool = False):
    """A frame with every log column; columns a row does not give are null."""
    cols = [c for c in LOG_COLUMNS if not (baseline and c == "request_id")]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    schema = ", ".join(f"{c} {TYPES[c]}" for c in cols)
    return spark.createDataFrame(data, schema)


def ts(day: int, hour: int = 12) -> datetime:
    return datetime(2025, 9, day, hour, tzinfo=timezone.utc)


def one_column(df, column: str):
    return df.filter(F.col("column_name") == column).collect()
