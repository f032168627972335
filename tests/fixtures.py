"""Small hand-built inputs with answers worked out by hand.

Visitors a–f are made up for the tests. ``a`` has a later organic visit and
two leads; ``b`` has no lead; ``c`` returns after its lead; ``d`` has a
three-way tie at one instant, a lead at that instant and spend in both
feeds; ``e`` has a NULL medium and ``f`` a NULL source. The VK spend of 90
on 1 June has no last touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from clickmart.sources import MarketingInputs
from clickmart.sources.schemas import AD_SPEND, LEADS, SESSIONS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


SESSION_ROWS = [
    ("a", "2023-06-01 10:00:00", "vk", "cpc", "x"),
    ("a", "2023-06-02 10:00:00", "yandex", "cpc", "x"),
    ("a", "2023-06-03 10:00:00", "google", "organic", None),
    ("b", "2023-06-02 11:00:00", "yandex", "cpc", "x"),
    ("c", "2023-06-01 09:00:00", "vk", "cpc", "x"),
    ("c", "2023-06-05 09:00:00", "vk", "cpc", "x"),
    ("d", "2023-06-04 12:00:00", "vk", "cpc", "y"),
    ("d", "2023-06-04 12:00:00", "yandex", "cpc", "y"),
    ("d", "2023-06-04 12:00:00", "google", "organic", None),
    ("e", "2023-06-06 08:00:00", "vk", None, "x"),
    ("f", "2023-06-07 08:00:00", None, "cpc", "x"),
]

LEAD_ROWS = [
    ("a", "1", "2023-06-04 10:00:00", 1000, "won", 142),
    ("a", "2", "2023-06-05 10:00:00", 200, None, 143),
    ("c", "3", "2023-06-03 09:00:00", 500, "won", 142),
    ("d", "4", "2023-06-04 12:00:00", 300, "won", 142),
    ("e", "5", "2023-06-07 08:00:00", 700, "won", 142),
]

VK_ROWS = [
    ("2023-06-01 00:00:00", "vk", "cpc", "x", 90),
    ("2023-06-04 00:00:00", "vk", "cpc", "y", 40),
    ("2023-06-05 00:00:00", "vk", "cpc", "x", 50),
]

YA_ROWS = [
    ("2023-06-02 00:00:00", "yandex", "cpc", "x", 100),
    ("2023-06-02 00:00:00", "yandex", "cpc", "x", 60),
    ("2023-06-04 00:00:00", "vk", "cpc", "y", 10),
]


def sessions_df(spark: SparkSession, rows=SESSION_ROWS):
    full = [(v, ts(t) if t else None, None, s, m, c, None) for v, t, s, m, c in rows]
    return spark.createDataFrame(full, SESSIONS)


def leads_df(spark: SparkSession, rows=LEAD_ROWS):
    full = [(v, i, ts(t) if t else None, a, r, st) for v, i, t, a, r, st in rows]
    return spark.createDataFrame(full, LEADS)


def ads_df(spark: SparkSession, rows):
    full = [(1, 1, "made-up campaign", s, m, c, None, ts(t) if t else None, spent) for t, s, m, c, spent in rows]
    return spark.createDataFrame(full, AD_SPEND)


def hand_inputs(spark: SparkSession) -> MarketingInputs:
    return MarketingInputs(
        sessions=sessions_df(spark),
        leads=leads_df(spark),
        vk_ads=ads_df(spark, VK_ROWS),
        ya_ads=ads_df(spark, YA_ROWS),
    )
