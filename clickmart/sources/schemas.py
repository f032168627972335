"""Declared schemas of the marketing inputs.

Times are wall-clock timestamps without a zone (``TIMESTAMP_NTZ``), so day
boundaries never depend on the session time zone. Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

SESSIONS = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("landing_page", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

LEADS = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.LongType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("status_id", T.IntegerType()),
    ]
)

LEAD_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("amount", T.LongType()),
        T.StructField("closing_reason", T.StringType()),
    ]
)

AD_SPEND = T.StructType(
    [
        T.StructField("ad_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("campaign_date", T.TimestampNTZType()),
        T.StructField("daily_spent", T.LongType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "sessions": SESSIONS,
    "leads": LEADS,
    "lead_changes": LEAD_CHANGES,
    "vk_ads": AD_SPEND,
    "ya_ads": AD_SPEND,
}

# Columns the attribution operators read; a table may carry more.
REQUIRED = {
    "sessions": ("visitor_id", "visit_date", "source", "medium", "campaign"),
    "leads": ("visitor_id", "lead_id", "created_at", "amount", "closing_reason", "status_id"),
    "vk_ads": ("utm_source", "utm_medium", "utm_campaign", "campaign_date", "daily_spent"),
    "ya_ads": ("utm_source", "utm_medium", "utm_campaign", "campaign_date", "daily_spent"),
}
