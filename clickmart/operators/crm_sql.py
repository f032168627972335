"""Reference SQL (DuckDB) for the CRM change-feed merge, used to test the operator.

Written as a position-based replay: valid changes are numbered per lead in
(changed_at, change_id) order, and only those after the lead's last delete
shape its final state.
"""

LEAD_UPSERT_SQL = """
WITH base AS (
    SELECT DISTINCT ON (lead_id) lead_id, visitor_id, created_at, amount, closing_reason, status_id
    FROM leads
    WHERE lead_id IS NOT NULL
    ORDER BY lead_id, created_at DESC NULLS LAST, status_id DESC NULLS LAST, amount DESC NULLS LAST,
             closing_reason DESC NULLS LAST, visitor_id DESC NULLS LAST
),
valid AS (
    SELECT DISTINCT ON (change_id) *
    FROM lead_changes
    WHERE lead_id IS NOT NULL AND lead_id <> '' AND op IN ('upsert', 'delete')
    ORDER BY change_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY changed_at, change_id) AS pos FROM valid
),
last_delete AS (
    SELECT lead_id, max(pos) AS del_pos FROM ranked WHERE op = 'delete' GROUP BY lead_id
),
live_upserts AS (
    SELECT r.* FROM ranked AS r LEFT JOIN last_delete AS d USING (lead_id)
    WHERE r.op = 'upsert' AND (d.del_pos IS NULL OR r.pos > d.del_pos)
),
bounds AS (
    SELECT lead_id, min(pos) AS first_pos, max(pos) AS last_pos,
           max(pos) FILTER (WHERE amount IS NOT NULL) AS amount_pos
    FROM live_upserts GROUP BY lead_id
),
summary AS (
    SELECT b.lead_id, f.changed_at AS first_at, l.status_id, l.closing_reason, l.changed_at AS last_at,
           a.amount AS last_amount
    FROM bounds AS b
    JOIN live_upserts AS f ON f.lead_id = b.lead_id AND f.pos = b.first_pos
    JOIN live_upserts AS l ON l.lead_id = b.lead_id AND l.pos = b.last_pos
    LEFT JOIN live_upserts AS a ON a.lead_id = b.lead_id AND a.pos = b.amount_pos
),
keys AS (
    SELECT lead_id FROM base UNION SELECT lead_id FROM last_delete UNION SELECT lead_id FROM summary
)
SELECT k.lead_id,
       CASE WHEN kept THEN b.visitor_id END AS visitor_id,
       CASE WHEN kept THEN b.created_at ELSE s.first_at END AS created_at,
       CASE WHEN s.last_amount IS NOT NULL THEN s.last_amount WHEN kept THEN b.amount END AS amount,
       CASE WHEN s.lead_id IS NOT NULL THEN s.closing_reason ELSE b.closing_reason END AS closing_reason,
       CASE WHEN s.lead_id IS NOT NULL THEN s.status_id ELSE b.status_id END AS status_id,
       s.last_at AS updated_at
FROM keys AS k
LEFT JOIN base AS b USING (lead_id)
LEFT JOIN last_delete AS d USING (lead_id)
LEFT JOIN summary AS s USING (lead_id),
LATERAL (SELECT b.lead_id IS NOT NULL AND d.lead_id IS NULL AS kept) AS f
WHERE kept OR s.lead_id IS NOT NULL
"""
