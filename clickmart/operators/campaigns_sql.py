"""Reference SQL (DuckDB) for the campaign comparisons, over tables of their names."""

# campaign_daily here is the daily campaign mart.
CAMPAIGN_TOTALS_BY_TAG_LEVEL_SQL = """
SELECT GROUPING(utm_source) = 0 AS by_source, GROUPING(utm_medium) = 0 AS by_medium, GROUPING(utm_campaign) = 0 AS by_campaign,
       utm_source, utm_medium, utm_campaign,
       sum(visitors_count) AS visitors, sum(total_cost) AS cost, sum(leads_count) AS leads,
       sum(purchases_count) AS purchases, sum(revenue) AS revenue
FROM campaign_daily
GROUP BY CUBE (utm_source, utm_medium, utm_campaign)
HAVING count(*) > 0
"""

OVERLAPPING_CAMPAIGN_FLIGHTS_SQL = """
WITH spend AS (
    SELECT utm_source AS s, utm_medium AS m, utm_campaign AS c, CAST(campaign_date AS DATE) AS day, daily_spent FROM vk_ads
    UNION ALL
    SELECT utm_source, utm_medium, utm_campaign, CAST(campaign_date AS DATE), daily_spent FROM ya_ads
), active AS (
    SELECT s, m, c, day FROM spend WHERE s IS NOT NULL AND m IS NOT NULL AND c IS NOT NULL
    GROUP BY ALL HAVING sum(daily_spent) > 0
), marked AS (
    SELECT *, lag(day) OVER (PARTITION BY s, m, c ORDER BY day) IS DISTINCT FROM day - 1 AS begins FROM active
), numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY s, m, c ORDER BY day) AS flight FROM marked
), flights AS (
    SELECT s, m, c, min(day) AS d0, max(day) AS d1 FROM numbered GROUP BY s, m, c, flight
)
SELECT a.s AS first_source, a.m AS first_medium, a.c AS first_campaign, a.d0 AS first_start, a.d1 AS first_end,
       b.s AS second_source, b.m AS second_medium, b.c AS second_campaign, b.d0 AS second_start, b.d1 AS second_end,
       least(a.d1, b.d1) - greatest(a.d0, b.d0) + 1 AS shared_days
FROM flights a JOIN flights b ON (a.s, a.m, a.c) < (b.s, b.m, b.c) AND a.d0 <= b.d1 AND b.d0 <= a.d1
"""
