"""Column expressions shared by the attribution operators.

Every helper returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation and never sends a
row to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Medium of unpaid search traffic; every other non-NULL medium counts as paid.
ORGANIC_MEDIUM = "organic"
# CRM status ids: 142 is a won deal (purchase), 143 a lost one.
PURCHASE_STATUS = 142
LOST_STATUS = 143
# Sources the traffic reports name; the rest fall into one bucket.
TRAFFIC_SOURCES = ("vk", "yandex", "google")
OTHER_TRAFFIC = "other sources"
# The two ad platforms the spend feeds come from; the rest fall into one bucket.
AD_CHANNELS = ("vk", "yandex")
OTHER_AD_CHANNEL = "other_adv_campaign"
# White space stripped around a tag: ASCII and Unicode spaces, line and
# paragraph separators, and the C0/C1 separator controls.
_EDGE_SPACE = r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_paid(medium: str | Column = "medium", organic: str = ORGANIC_MEDIUM) -> Column:
    """True for a paid visit: medium present and not exactly the organic tag.

    The match is case- and space-sensitive on purpose ('Organic' is paid) and a
    NULL medium is neither paid nor organic.
    """
    m = col(medium)
    return m.isNotNull() & (m != F.lit(organic))


def is_organic(medium: str | Column = "medium", organic: str = ORGANIC_MEDIUM) -> Column:
    return col(medium) == F.lit(organic)


def bucket(source: str | Column, named: tuple[str, ...], other: str) -> Column:
    """The source itself when it is exactly one of ``named``, else ``other``.

    A NULL source falls into ``other``.
    """
    s = col(source)
    return F.when(s.isin(*named), s).otherwise(F.lit(other))


def traffic_source(source: str | Column = "source") -> Column:
    """'vk', 'yandex', 'google' or 'other sources'."""
    return bucket(source, TRAFFIC_SOURCES, OTHER_TRAFFIC)


def ad_channel(source: str | Column = "utm_source") -> Column:
    """'vk', 'yandex' or 'other_adv_campaign'."""
    return bucket(source, AD_CHANNELS, OTHER_AD_CHANNEL)


def iso_week(ts: str | Column) -> Column:
    """ISO week-year and week as 'YYYY-WW' (2021-01-03 is '2020-53'); NULL stays NULL."""
    t = col(ts)
    return F.when(
        t.isNotNull(),
        F.format_string("%04d-%02d", F.extract(F.lit("YEAROFWEEK"), t), F.weekofyear(t)),
    )


def calendar_lag(start: str | Column, end: str | Column) -> Column:
    """Calendar difference from date ``start`` to date ``end`` as a day count.

    Whole months are counted first, borrowing the days of ``start``'s month when
    the end day-of-month is smaller; a month then weighs 30 days. This is the
    order-preserving key of a months-and-days interval, so 1 July to 1 August is
    30 and 31 January to 1 March is 31.
    """
    a, b = col(start), col(end)
    borrow = F.when(F.dayofmonth(b) < F.dayofmonth(a), F.lit(1)).otherwise(F.lit(0))
    months = (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a) - borrow
    days = F.dayofmonth(b) - F.dayofmonth(a) + borrow * F.dayofmonth(F.last_day(a))
    return (months * 30 + days).cast("int")


def campaign_label(
    source: str | Column = "utm_source",
    medium: str | Column = "utm_medium",
    campaign: str | Column = "utm_campaign",
) -> Column:
    """'source/medium/campaign' with NULL parts as empty text, e.g. 'a//c'."""
    parts = [F.coalesce(col(c), F.lit("")) for c in (source, medium, campaign)]
    return F.concat_ws("/", *parts)


def rounded_ratio(numerator: str | Column, denominator: str | Column, places: int) -> Column:
    """``n / d`` computed exactly and rounded half away from zero, as a double.

    Integer operands are divided with exact integral division on decimals,
    so no intermediate rounding can move a value across a half boundary.
    NULL when either side is NULL or the divisor is 0.
    """
    scale = 10**places
    n = col(numerator).cast("decimal(20,0)")
    d = col(denominator).cast("decimal(20,0)")
    q = F.call_function("div", F.abs(n) * (2 * scale) + F.abs(d), F.abs(d) * 2)
    signed = q * F.signum(n) * F.signum(d)
    return F.when(d != 0, (signed / F.lit(float(scale))).cast("double"))


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, free of time zones."""
    t = col(ts)
    seconds = F.hour(t) * 3600 + F.minute(t) * 60
    return (
        F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * 86_400_000_000
        + seconds.cast("long") * 1_000_000
        + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    )


def one_feed_cost(vk: str | Column = "sum_vk", ya: str | Column = "sum_ya") -> Column:
    """Spend of a campaign-day taken from exactly one platform feed.

    The VK sum when the Yandex feed has none, the Yandex sum when the VK feed
    has none, and NULL when both feeds report the key (or neither does).
    """
    v, y = col(vk), col(ya)
    return F.when(v.isNull(), y).when(y.isNull(), v)


def plain_spelling(tag: str | Column) -> Column:
    """A campaign tag without white space around it and in lower case; NULL stays NULL."""
    return F.lower(F.regexp_replace(col(tag), _EDGE_SPACE, ""))
