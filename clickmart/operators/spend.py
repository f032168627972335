"""Daily ad spend from the two platform feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UTM = ("utm_source", "utm_medium", "utm_campaign")
AD_TAGS = (*UTM, "utm_content")


def daily_spend(ads: DataFrame, day_name: str = "day", sum_name: str = "spent", tags: tuple[str, ...] = UTM) -> DataFrame:
    """Spend per campaign tags and calendar day of one feed.

    NULL tags and days form their own groups and tags are compared exactly.
    Every row counts, repeats and negative corrections included; NULL spend
    is ignored and a group of only NULLs sums to NULL. Columns: the ``tags``
    (utm_source, utm_medium, utm_campaign by default), ``day_name``,
    ``sum_name``.
    """
    return ads.groupBy(*tags, F.to_date("campaign_date").alias(day_name)).agg(
        F.sum("daily_spent").alias(sum_name)
    )


def daily_spend_vk(vk_ads: DataFrame) -> DataFrame:
    """VK spend per campaign tags and day: utm_*, day_vk, sum_vk."""
    return daily_spend(vk_ads, "day_vk", "sum_vk")


def daily_ad_spend_vk(vk_ads: DataFrame) -> DataFrame:
    """VK spend per campaign tags, ad tag (utm_content) and day: utm_*, day_vk, sum_vk."""
    return daily_spend(vk_ads, "day_vk", "sum_vk", AD_TAGS)


def daily_ad_spend_yandex(ya_ads: DataFrame) -> DataFrame:
    """Yandex feed spend per campaign tags, ad tag (utm_content) and day: utm_*, day_ya, sum_ya."""
    return daily_spend(ya_ads, "day_ya", "sum_ya", AD_TAGS)


def daily_spend_yandex(ya_ads: DataFrame) -> DataFrame:
    """Yandex feed spend per campaign tags and day: utm_*, day_ya, sum_ya.

    Rows booking another platform's campaigns stay under their own tags.
    """
    return daily_spend(ya_ads, "day_ya", "sum_ya")


def spend_side_by_side(vk_daily: DataFrame, ya_daily: DataFrame) -> DataFrame:
    """Both feeds per key (tags and day), NULL where a feed lacks the key.

    NULL tags or days are keys of their own here, so the join is NULL-safe.
    Columns: utm_source, utm_medium, utm_campaign, day, sum_vk, sum_ya.
    """
    vk = vk_daily.select(*[F.col(c).alias(f"v_{c}") for c in UTM], F.col("day_vk").alias("v_day"), "sum_vk")
    ya = ya_daily.select(*[F.col(c).alias(f"y_{c}") for c in UTM], F.col("day_ya").alias("y_day"), "sum_ya")
    cond = F.col("v_day").eqNullSafe(F.col("y_day"))
    for c in UTM:
        cond = cond & F.col(f"v_{c}").eqNullSafe(F.col(f"y_{c}"))
    both = vk.join(ya, cond, "full")
    keys = [F.coalesce(F.col(f"v_{c}"), F.col(f"y_{c}")).alias(c) for c in UTM]
    return both.select(*keys, F.coalesce("v_day", "y_day").alias("day"), "sum_vk", "sum_ya")


def spend_feed_conflicts(vk_daily: DataFrame, ya_daily: DataFrame) -> DataFrame:
    """Campaign-days with spend in both feeds, whose mart cost stays empty.

    Keys must be fully known (no NULL tag or day). Columns: utm_source,
    utm_medium, utm_campaign, day, sum_vk, sum_ya.
    """
    vk = vk_daily.withColumnRenamed("day_vk", "day")
    ya = ya_daily.withColumnRenamed("day_ya", "day")
    return vk.join(ya, [*UTM, "day"], "inner").select(*UTM, "day", "sum_vk", "sum_ya")


def spend_without_touch(vk_daily: DataFrame, ya_daily: DataFrame, touches: DataFrame) -> DataFrame:
    """Feed campaign-days that no last paid touch matches, so no report shows them.

    A touch matches on its source, medium, campaign and the date of its
    visit; NULL tags or days never match, so such spend rows are always kept.
    Columns: feed, utm_source, utm_medium, utm_campaign, day, spent.
    """
    feeds = vk_daily.select(
        F.lit("vk").alias("feed"), *UTM, F.col("day_vk").alias("day"), F.col("sum_vk").alias("spent")
    ).unionByName(
        ya_daily.select(
            F.lit("yandex").alias("feed"), *UTM, F.col("day_ya").alias("day"), F.col("sum_ya").alias("spent")
        )
    )
    touch_keys = touches.select(
        F.col("source").alias("_s"),
        F.col("medium").alias("_m"),
        F.col("campaign").alias("_c"),
        F.to_date("visit_date").alias("_d"),
    ).distinct()
    cond = (
        (F.col("utm_source") == F.col("_s"))
        & (F.col("utm_medium") == F.col("_m"))
        & (F.col("utm_campaign") == F.col("_c"))
        & (F.col("day") == F.col("_d"))
    )
    return feeds.join(touch_keys, cond, "left_anti")
