"""The dashboard's views as Spark SQL.

Spark keeps the text of such a view and plans it anew for each query, files
included, so a view always shows the inputs as they are now. A view over a
DataFrame keeps the files that the DataFrame once listed. ``{sessions}``,
``{leads}``, ``{vk_ads}`` and ``{ya_ads}`` stand for the input tables.
"""

_AD_CHANNEL = "IF(utm_source IN ('vk', 'yandex'), utm_source, 'other_adv_campaign')"

# In order, as later views read earlier ones.
DASHBOARD_VIEWS_SQL = {
    # The last paid visit of each visitor, chosen by one aggregation that combines before the shuffle.
    "paid_visits": """
SELECT visitor_id, touch.visit_date, touch.source, touch.medium, touch.campaign
FROM (
    SELECT visitor_id, min_by(
        struct(visit_date, source, medium, campaign),
        struct(
            visit_date IS NOT NULL,
            -(datediff(visit_date, DATE'1970-01-01') * 86400L + hour(visit_date) * 3600 + minute(visit_date) * 60 + extract(SECOND FROM visit_date)),
            source IS NULL, source, medium IS NULL, medium, campaign IS NULL, campaign
        )
    ) AS touch
    FROM {sessions}
    WHERE medium != 'organic'
    GROUP BY visitor_id
)""",
    # Matched NULL-safely, as only then can adaptive execution split a visitor with very many leads.
    "step_2": """
SELECT t.visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
       lead_id, created_at, amount, closing_reason, status_id
FROM (SELECT * FROM {leads} WHERE visitor_id IS NOT NULL) AS l
JOIN paid_visits AS t ON t.visitor_id <=> l.visitor_id AND visit_date <= created_at""",
    "vk_date_spent": """
SELECT utm_source, utm_medium, utm_campaign, to_date(campaign_date) AS day_vk, sum(daily_spent) AS sum_vk
FROM {vk_ads} GROUP BY ALL""",
    "ya_date_spent": """
SELECT utm_source, utm_medium, utm_campaign, to_date(campaign_date) AS day_ya, sum(daily_spent) AS sum_ya
FROM {ya_ads} GROUP BY ALL""",
    # Leads are summed per visitor before they meet the touches, so no visitor's leads are gathered in one task.
    "step_3": """
WITH credited AS (
    SELECT visitor_id AS owner, count(*) AS pairs, count(lead_id) AS leads,
           count(IF(status_id = 142, lead_id, NULL)) AS purchases, sum(amount) AS revenue
    FROM step_2 GROUP BY visitor_id
), funnel AS (
    SELECT source, medium, campaign, to_date(visit_date) AS day,
           sum(IF(visitor_id IS NULL, 0, coalesce(pairs, 1))) AS visitors_count,
           sum(coalesce(leads, 0)) AS leads_count, sum(coalesce(purchases, 0)) AS purchases_count, sum(revenue) AS revenue
    FROM paid_visits LEFT JOIN credited ON visitor_id = owner
    GROUP BY ALL
)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, day AS visit_date, visitors_count,
       CASE WHEN sum_vk IS NULL THEN sum_ya WHEN sum_ya IS NULL THEN sum_vk END AS total_cost,
       leads_count, purchases_count, revenue
FROM funnel
LEFT JOIN vk_date_spent AS v
    ON source = v.utm_source AND medium = v.utm_medium AND campaign = v.utm_campaign AND day = day_vk
LEFT JOIN ya_date_spent AS y
    ON source = y.utm_source AND medium = y.utm_medium AND campaign = y.utm_campaign AND day = day_ya""",
    "visits_by_source": """
SELECT to_date(visit_date) AS visit_date,
       count(IF(source = 'vk', visitor_id, NULL)) AS vk_visits,
       count(IF(source = 'yandex', visitor_id, NULL)) AS ya_visits,
       count(IF(source = 'google', visitor_id, NULL)) AS google_visits,
       count(IF(source NOT IN ('vk', 'yandex', 'google'), visitor_id, NULL)) AS other_visits,
       count(IF(medium = 'organic', visitor_id, NULL)) AS organic_visits
FROM {sessions} GROUP BY ALL""",
    "gr_1_2": f"""
SELECT {_AD_CHANNEL} AS source, sum(visitors_count) AS vis_count, sum(leads_count) AS sum_leads, sum(purchases_count) AS sum_purch
FROM step_3 GROUP BY ALL""",
    "gr_2_1": f"SELECT {_AD_CHANNEL} AS source, sum(leads_count) AS sum_leads FROM step_3 GROUP BY ALL",
    "gr_2_2": f"SELECT {_AD_CHANNEL} AS source, sum(purchases_count) AS sum_purch FROM step_3 GROUP BY ALL",
    "gr_3_6": "SELECT utm_source, sum(total_cost) AS sum_daily_spent FROM step_3 WHERE utm_source IN ('vk', 'yandex') GROUP BY ALL",
    "gr_3_7": f"SELECT {_AD_CHANNEL} AS source, sum(revenue) AS profit FROM step_3 GROUP BY ALL",
    # Whole months count 30 days each, and the days beyond them as they are.
    "gr_4_4": """
WITH bought AS (
    SELECT to_date(visit_date) AS a, to_date(created_at) AS b, IF(day(created_at) < day(visit_date), 1, 0) AS short
    FROM step_2 WHERE status_id = 142
)
SELECT 30 * (12 * (year(b) - year(a)) + month(b) - month(a) - short) + day(b) - day(a) + short * day(last_day(a)) AS purchaser_age,
       count(*) AS age_count
FROM bought GROUP BY ALL""",
}
