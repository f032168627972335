"""Column expressions: paid test, channel buckets, ISO week, calendar lag, rounding."""

from clickmart.functions.columns import (
    AD_CHANNELS,
    LOST_STATUS,
    OTHER_AD_CHANNEL,
    OTHER_TRAFFIC,
    ORGANIC_MEDIUM,
    PURCHASE_STATUS,
    TRAFFIC_SOURCES,
    ad_channel,
    bucket,
    calendar_lag,
    campaign_label,
    is_organic,
    is_paid,
    iso_week,
    ntz_micros,
    one_feed_cost,
    plain_spelling,
    rounded_ratio,
    traffic_source,
)

__all__ = [
    "AD_CHANNELS",
    "LOST_STATUS",
    "OTHER_AD_CHANNEL",
    "OTHER_TRAFFIC",
    "ORGANIC_MEDIUM",
    "PURCHASE_STATUS",
    "TRAFFIC_SOURCES",
    "ad_channel",
    "bucket",
    "calendar_lag",
    "campaign_label",
    "is_organic",
    "is_paid",
    "iso_week",
    "ntz_micros",
    "one_feed_cost",
    "plain_spelling",
    "rounded_ratio",
    "traffic_source",
]
