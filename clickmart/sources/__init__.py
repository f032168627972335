"""Reading the marketing tables and publishing results."""

from clickmart.sources.schemas import AD_SPEND, LEAD_CHANGES, LEADS, SESSIONS, TABLES
from clickmart.sources.sinks import fresh_output_dir, publish_sql_views, publish_view, store_table, write_csv
from clickmart.sources.tables import (
    MarketingInputs,
    SchemaMismatch,
    check_schema,
    read_inputs,
    read_table,
    table_path,
)

__all__ = [
    "AD_SPEND",
    "LEAD_CHANGES",
    "LEADS",
    "SESSIONS",
    "TABLES",
    "MarketingInputs",
    "SchemaMismatch",
    "check_schema",
    "fresh_output_dir",
    "publish_sql_views",
    "publish_view",
    "read_inputs",
    "read_table",
    "store_table",
    "table_path",
    "write_csv",
]
