"""Reading parameters out of landing-page URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decoded_parameter(raw: Column) -> Column:
    """A query parameter's text with percent-escapes decoded as UTF-8 and '+' as a space.

    Text with malformed escapes or escapes that are no valid UTF-8 is returned
    as it stands. The decoder puts U+FFFD in place of invalid bytes, so a text
    is valid when it decodes to no more of these than it spells out itself.
    """
    decoded = F.try_url_decode(raw)
    well_formed = ~raw.rlike("%(?![0-9A-Fa-f]{2})")
    spelled_out = F.regexp_count(raw, F.lit("(?i)%EF%BF%BD|\\x{FFFD}"))
    valid = F.regexp_count(decoded, F.lit("\\x{FFFD}")) == spelled_out
    return F.when(well_formed & valid, decoded).otherwise(raw)


def url_parameter(url: str, name: str) -> Column:
    """The first non-empty value of a URL's query parameter, decoded; NULL without one.

    Parameters stand between the first '?' and the first '#', separated by
    '&'. Names match exactly.
    """
    page = F.substring_index(F.col(url), "#", 1)
    query = F.when(F.contains(page, F.lit("?")), F.regexp_replace(page, r"(?s)\A[^?]*\?", ""))
    start = f"{name}="
    values = F.filter(F.split(query, "&"), lambda p: p.startswith(start) & (F.length(p) > len(start)))
    return decoded_parameter(F.substring(F.try_element_at(values, F.lit(1)), len(start) + 1, 2**31 - 1))
