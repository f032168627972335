"""Reference SQL (DuckDB) for the input checks, used to test the operators."""

DEDUPE_SESSIONS_SQL = "SELECT DISTINCT * FROM sessions"

SESSIONS_BY_DAY_SQL = "SELECT *, CAST(visit_date AS DATE) AS visit_day FROM sessions"


def _rule_counts(table: str, null_columns: tuple[str, ...], spend: bool) -> str:
    rules = [f"SELECT '{table}' AS table_name, 'null_{c}' AS rule, COUNT(*) FILTER (WHERE {c} IS NULL) AS bad_rows, COUNT(*) AS total_rows FROM {table}" for c in null_columns]
    if spend:
        rules.append(
            f"SELECT '{table}', 'negative_daily_spent', COUNT(*) FILTER (WHERE daily_spent < 0), COUNT(*) FROM {table}"
        )
    rules.append(
        f"SELECT '{table}', 'repeated_row', "
        f"(SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})), "
        f"(SELECT COUNT(*) FROM {table})"
    )
    return "\nUNION ALL\n".join(rules)


VALIDATE_MARKETING_INPUTS_SQL = "\nUNION ALL\n".join(
    [
        _rule_counts("sessions", ("visitor_id", "visit_date", "medium"), False),
        _rule_counts("leads", ("visitor_id", "lead_id", "created_at", "status_id"), False),
        _rule_counts("vk_ads", ("campaign_date", "utm_source", "utm_medium", "utm_campaign", "daily_spent"), True),
        _rule_counts("ya_ads", ("campaign_date", "utm_source", "utm_medium", "utm_campaign", "daily_spent"), True),
    ]
)
