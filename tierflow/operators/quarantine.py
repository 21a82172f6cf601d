"""A shared quarantine schema for rejected rows from every source and stage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from tierflow.operators.validation import get_rejected_rows

# Raw fields promoted to top-level columns to make the quarantine table easier to query.
LOOKUP_FIELDS = {
    "order_id": "string",
    "product_id": "string",
    "sku": "string",
    "amount": "double",
    "unit_cost": "double",
    "ingested_at": "string",
    "_corrupt_record": "string",
}

QUARANTINE_COLUMNS = ", ".join(
    [
        "_source string, _id bigint, _date date",
        "stage string, _rule_name string, _dq_flags array<string>",
        *(f"{name} {data_type}" for name, data_type in LOOKUP_FIELDS.items()),
        "payload string",
    ]
)

_PAYLOAD_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def build_quarantine_rows(validated: DataFrame, source: str) -> DataFrame:
    """Return rejected rows in the quarantine schema, with all raw fields as JSON in ``payload``."""
    raw = col("_raw")
    raw_fields = validated.schema["_raw"].dataType.names
    lookup_cols = (
        (raw[name] if name in raw_fields else lit(None)).try_cast(data_type).alias(name)
        for name, data_type in LOOKUP_FIELDS.items()
    )
    return get_rejected_rows(validated).select(
        lit(source).alias("_source"),
        *("_id", "_date", "stage", "_rule_name", "_dq_flags"),
        *lookup_cols,
        to_json(raw, _PAYLOAD_OPTIONS).alias("payload"),
    )


def build_table_quarantine_rows(
    validated: DataFrame, source: str, stage: str
) -> DataFrame:
    """Apply ``build_quarantine_rows`` to rows from a cleaned table, which have no record ID."""
    fields = [name for name in validated.columns if not name.startswith("_")]
    with_metadata = validated.withColumns(
        {"_raw": struct(*fields), "_id": lit(None).cast("bigint"), "stage": lit(stage)}
    )
    return build_quarantine_rows(with_metadata, source)
