"""The columns of the warehouse's tables, as column name to Spark type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Maps each of the eight export fields to its header name in the source CSV files.
EXPORT_HEADERS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}
EXPORT_FIELDS = list(EXPORT_HEADERS)

INVOICE_EXPORT = dict.fromkeys(EXPORT_FIELDS, "string")

CSV_RECORDS = {"file_name": "string", "record_no": "bigint", "content": "binary"}

CLEAN_LINE_COLUMNS = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "unit_price": "decimal(10,2)",
    "customer_id": "bigint",
    "country": "string",
    "line_total": "decimal(18,2)",
    "is_cancellation": "boolean",
    "is_adjustment": "boolean",
    "is_guest_purchase": "boolean",
    "is_valid_sale": "boolean",
    "is_return": "boolean",
}

STAGED_LINES = {
    **CLEAN_LINE_COLUMNS,
    "loaded_at": "timestamp_ntz",
    "batch_id": "string",
    "source_file": "string",
}

FACT_LINES = {
    "sales_key": "bigint",
    "sales_pk_id": "string",
    "product_key": "bigint",
    "customer_key": "bigint",
    "date_key": "int",
    "invoice_no": "string",
    "invoice_timestamp": "timestamp_ntz",
    "quantity": "int",
    "unit_price": "decimal(10,2)",
    "line_total": "decimal(18,2)",
    "is_cancellation": "boolean",
    "is_valid_sale": "boolean",
    "is_return": "boolean",
    "is_guest_purchase": "boolean",
    "batch_id": "string",
    "loaded_at": "timestamp_ntz",
}

# All spelling variants of a stock code share one product key, so the fact table also stores each line's original code.
STORED_FACT = {**FACT_LINES, "stock_code": "string"}

DIM_DATE = {
    "date_key": "int",
    "date_value": "date",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "month_name": "string",
    "day": "int",
    "day_of_week": "int",
    "day_name": "string",
    "week_of_year": "int",
    "is_weekend": "boolean",
}

DIM_PRODUCT = {
    "product_key": "bigint",
    "stock_code": "string",
    "description": "string",
    "avg_unit_price": "decimal(10,2)",
    "min_unit_price": "decimal(10,2)",
    "max_unit_price": "decimal(10,2)",
    "first_seen_date": "date",
    "last_seen_date": "date",
    "total_transactions": "bigint",
    "is_active": "boolean",
}

DIM_CUSTOMER = {
    "customer_key": "bigint",
    "customer_id": "bigint",
    "country": "string",
    "is_guest": "boolean",
    "first_purchase_date": "date",
    "last_purchase_date": "date",
    "total_orders": "bigint",
    "total_revenue": "decimal(38,2)",
    "is_active": "boolean",
}

CUSTOMER_EDITS = {
    "edit_id": "bigint",
    "customer_id": "bigint",
    "country": "string",
    "is_active": "boolean",
    "edited_at": "timestamp_ntz",
}

BATCH_LOG = {
    "batch_id": "string",
    "batch_start": "timestamp_ntz",
    "batch_end": "timestamp_ntz",
    "status": "string",
    "rows_extracted": "bigint",
    "rows_loaded_staging": "bigint",
    "rows_quarantined": "bigint",
    "error_message": "string",
    "execution_duration_seconds": "int",
}

DQ_METRICS = {
    "metric_id": "bigint",
    "batch_id": "string",
    "rule_name": "string",
    "rule_category": "string",
    "rows_processed": "bigint",
    "rows_passed": "bigint",
    "rows_quarantined": "bigint",
    "rows_dropped": "bigint",
    "execution_timestamp": "timestamp_ntz",
    "notes": "string",
}

QUARANTINED_ROW_COLUMNS = {
    "rule_name": "string",
    "dq_reason": "string",
    **{f"original_{field}": "string" for field in EXPORT_FIELDS},
    "raw_row_json": "string",
}

DQ_QUARANTINE = {
    "quarantine_id": "bigint",
    "batch_id": "string",
    "quarantined_at": "timestamp_ntz",
    **QUARANTINED_ROW_COLUMNS,
}

QUALITY_RULES = {
    "rule_id": "string",
    "column_name": "string",
    "check_kind": "string",
    "threshold": "decimal(12,2)",
    "rule_action": "string",
}

INPUT_TABLES: dict[str, Columns] = {
    "invoice_export": INVOICE_EXPORT,
    "csv_records": CSV_RECORDS,
    "staged_lines": STAGED_LINES,
    "fact_lines": FACT_LINES,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "customer_edits": CUSTOMER_EDITS,
    "batch_log": BATCH_LOG,
    "dq_metrics": DQ_METRICS,
    "dq_quarantine": DQ_QUARANTINE,
    "quality_rules": QUALITY_RULES,
}


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string for Spark readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in columns.items()
    )
