"""Comparing campaigns: flights that overlapped, tags that may be misspelled, audiences that are shared."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import is_paid, rounded_ratio
from clickmart.functions.intervals import containing_blocks, covering_blocks
from clickmart.operators.spend import UTM

# --- flights ------------------------------------------------------------------------------

_DAY_BITS = 22  # days of the years 1 to 9999
_DAY_ONE = "0001-01-01"


def campaign_flights(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Each campaign's unbroken runs of days with spend: utm_source, utm_medium, utm_campaign, start, end.

    A day has spend if that of both feeds together is over 0. Campaigns with a NULL tag are left out.
    """
    feeds = [feed.select(*UTM, F.to_date("campaign_date").alias("day"), "daily_spent") for feed in (vk_ads, ya_ads)]
    active = (
        reduce(DataFrame.unionByName, feeds)
        .dropna(subset=[*UTM, "day"])
        .groupBy(*UTM, "day")
        .agg(F.sum("daily_spent").alias("spent"))
        .filter(F.col("spent") > 0)
    )
    # Within a run, a day minus its number stays the same.
    run = F.date_sub("day", F.row_number().over(Window.partitionBy(*UTM).orderBy("day")))
    return active.withColumn("_run", run).groupBy(*UTM, "_run").agg(F.min("day").alias("start"), F.max("day").alias("end")).drop("_run")


def overlapping_flights(flights: DataFrame) -> DataFrame:
    """Pairs of flights of different campaigns that share at least one day, each pair once.

    The campaign whose tags come first is first_*. Of two flights that overlap,
    one has the other's first day, so each flight's first day is matched with the
    flights that contain it, through equal keys.
    """

    def day(column: str) -> Column:
        return F.datediff(F.col(column), F.lit(_DAY_ONE).cast("date"))

    flight = flights.select(F.struct(*UTM).alias("tags"), "start", "end")
    running = flight.select(
        F.struct("tags", "start", "end").alias("a"), F.explode(covering_blocks(day("start"), day("end") + 1, _DAY_BITS)).alias("block")
    )
    starting = flight.select(F.struct("tags", "start", "end").alias("b"), F.explode(containing_blocks(day("start"), _DAY_BITS)).alias("block"))
    # Flights that start on the same day contain each other's first day.
    once = (F.col("a.start") < F.col("b.start")) | (F.col("a.tags") < F.col("b.tags"))
    pairs = running.join(starting, "block").filter((F.col("a.tags") != F.col("b.tags")) & once)
    in_order = F.col("a.tags") < F.col("b.tags")
    pairs = pairs.select(F.when(in_order, F.col("a")).otherwise(F.col("b")).alias("first"), F.when(in_order, F.col("b")).otherwise(F.col("a")).alias("second"))

    def columns(side: str) -> list[Column]:
        tags = [F.col(f"{side}.tags.{tag}").alias(f"{side}_{tag.removeprefix('utm_')}") for tag in UTM]
        return [*tags, F.col(f"{side}.start").alias(f"{side}_start"), F.col(f"{side}.end").alias(f"{side}_end")]

    shared = F.datediff(F.least("first.end", "second.end"), F.greatest("first.start", "second.start")) + 1
    return pairs.select(*columns("first"), *columns("second"), shared.alias("shared_days"))


FLIGHT_SURROUNDINGS = 7  # days


def flight_response(flights: DataFrame, sessions: DataFrame, credited: DataFrame) -> DataFrame:
    """Daily visits and leads before, during and after each flight, to tell what it brought and how long that lasted.

    ``flights`` is ``campaign_flights``, ``credited`` the attributed leads. Up to
    ``FLIGHT_SURROUNDINGS`` days before and after a flight count, but none of
    another flight of the campaign, and none before the first or after the last
    day of the session log. A day between two flights can come after one and
    before the other. Visits are those with the campaign's tags; leads are those
    credited to it, on the day they were left. Columns: utm_source, utm_medium,
    utm_campaign, flight_start, flight_end, phase, days, visits, leads,
    visits_per_day, leads_per_day. A phase without days has no row.
    """
    first, last = (F.lit(day).cast("date") for day in sessions.agg(F.to_date(F.min("visit_date")), F.to_date(F.max("visit_date"))).first())
    visits = sessions.select(*(F.col(tag.removeprefix("utm_")).alias(tag) for tag in UTM), F.to_date("visit_date").alias("day"))
    counted = [
        visits.groupBy(*UTM, "day").agg(F.count("*").alias("visits")),
        credited.groupBy(*UTM, F.to_date("created_at").alias("day")).agg(F.count("*").alias("leads")),
    ]

    per_campaign = Window.partitionBy(*UTM).orderBy("start")
    around = flights.withColumn("_ended", F.lag("end").over(per_campaign)).withColumn("_next", F.lead("start").over(per_campaign))
    phases = {
        "before": (F.greatest(F.date_sub("start", FLIGHT_SURROUNDINGS), F.date_add("_ended", 1), first), F.date_sub("start", 1)),
        "during": (F.col("start"), F.col("end")),
        "after": (F.date_add("end", 1), F.least(F.date_add("end", FLIGHT_SURROUNDINGS), F.date_sub("_next", 1), last)),
    }
    spans = F.array(*(F.struct(F.lit(name).alias("phase"), F.greatest(a, first).alias("a"), F.least(b, last).alias("b")) for name, (a, b) in phases.items()))
    days = (
        around.select(*UTM, F.col("start").alias("flight_start"), F.col("end").alias("flight_end"), F.explode(spans).alias("span"))
        .filter(first.isNotNull() & (F.col("span.a") <= F.col("span.b")))
        .select(*UTM, "flight_start", "flight_end", "span.phase", F.explode(F.sequence("span.a", "span.b")).alias("day"))
    )
    for counts in counted:
        days = days.join(counts, [*UTM, "day"], "left")
    totals = days.groupBy(*UTM, "flight_start", "flight_end", "phase").agg(
        F.count("*").alias("days"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("visits", "leads"))
    )
    return totals.select("*", *(rounded_ratio(c, "days", 2).alias(f"{c}_per_day") for c in ("visits", "leads")))


# --- similar tags ---------------------------------------------------------------------------

_EDITS = 2
# Up to this length a tag has at most 1,177 shortened forms; longer ones are looked up by thirds.
_SHORTENED = 48


def tag_rows(sessions: DataFrame, *ads: DataFrame) -> DataFrame:
    """How many rows of the session log and the spend feeds hold each campaign tag: tag, tag_rows."""
    tags = [sessions.select(F.col("campaign").alias("tag")), *(feed.select(F.col("utm_campaign").alias("tag")) for feed in ads)]
    counts = [one.filter(F.col("tag").isNotNull()).groupBy("tag").agg(F.count("*").alias("rows")) for one in tags]
    return reduce(DataFrame.unionByName, counts).groupBy("tag").agg(F.sum("rows").alias("tag_rows"))


def _one_shorter(tag: Column) -> Column:
    """All forms of a text that lack one character."""
    places = F.filter(F.sequence(F.lit(1), F.greatest(F.length(tag), F.lit(1))), lambda _: F.length(tag) > 0)
    return F.transform(places, lambda i: F.concat(F.substring(tag, 1, i - 1), F.substr(tag, i + 1)))


def _shortened(tag: Column) -> Column:
    """The text and all its forms that lack one or two characters."""
    once = F.array_distinct(_one_shorter(tag))
    return F.array_distinct(F.concat(F.array(tag), once, F.flatten(F.transform(once, _one_shorter))))


def _thirds(tag: Column, length: Column, shifts: range) -> Column:
    """The thirds that a text of ``length`` characters is cut into, taken from ``tag`` at their places and nearby."""
    size = F.floor(length / (_EDITS + 1)).cast("int")
    pieces = [
        F.struct(length.alias("length"), F.lit(n).alias("third"), F.substr(tag, F.greatest(size * n + 1 + shift, F.lit(1)), size).alias("text"))
        for n in range(_EDITS + 1)
        for shift in shifts
    ]
    return F.array_distinct(F.array(*pieces))


def similar_tags(tags: DataFrame) -> DataFrame:
    """Pairs of tags that one or two edits of single characters turn into each other.

    ``tags`` has tag and tag_rows. Columns: tag, the one with fewer rows (if
    equal, the later one in binary order), similar_tag, distance, tag_rows,
    similar_tag_rows.

    Tags this close have a form in common that lacks at most two characters of
    each, so short tags meet in an index of such forms. Long tags have too many
    forms. But two edits leave one third of a tag whole, at most two places from
    where it was, so they meet by equal thirds. Candidates are then measured.
    """
    length = F.length("tag")
    short = tags.filter(length <= _SHORTENED).select("tag", "tag_rows", F.explode(_shortened(F.col("tag"))).alias("key"))
    long = tags.filter(length > _SHORTENED - _EDITS)
    nearby = range(-_EDITS, _EDITS + 1)
    # The shorter of two tags looks for the thirds of the longer one.
    asking = F.flatten(F.array(*(_thirds(F.col("tag"), length + more, nearby) for more in range(_EDITS + 1))))
    cut = long.select("tag", "tag_rows", F.explode(_thirds(F.col("tag"), length, range(1))).alias("key"))
    asked = long.select("tag", "tag_rows", F.explode(asking).alias("key"))

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        other = right.select(F.col("tag").alias("similar_tag"), F.col("tag_rows").alias("similar_tag_rows"), "key")
        return left.join(other, "key").drop("key")

    rarer = (F.col("tag_rows") < F.col("similar_tag_rows")) | (
        (F.col("tag_rows") == F.col("similar_tag_rows")) & (F.col("tag") > F.col("similar_tag"))
    )
    by_thirds = pairs(cut, asked)
    turned = by_thirds.select(
        F.col("similar_tag").alias("tag"), F.col("similar_tag_rows").alias("tag_rows"), F.col("tag").alias("similar_tag"), F.col("tag_rows").alias("similar_tag_rows")
    )
    candidates = pairs(short, short).unionByName(by_thirds).unionByName(turned).filter((F.col("tag") != F.col("similar_tag")) & rarer)
    return (
        candidates.distinct()
        .withColumn("distance", F.levenshtein("tag", "similar_tag", _EDITS))
        .filter(F.col("distance") > 0)
        .select("tag", "similar_tag", "distance", "tag_rows", "similar_tag_rows")
    )


# --- shared audiences -----------------------------------------------------------------------

# Each sketch keeps up to 2^14 hashes, for a standard error under 0.8%.
_SKETCH_BITS = 14


def daily_audiences(sessions: DataFrame) -> DataFrame:
    """A sketch of each campaign's paid visitors per day: campaign, day, audience."""
    visits = sessions.filter(is_paid("medium")).select("campaign", F.to_date("visit_date").alias("day"), "visitor_id").dropna()
    return visits.groupBy("campaign", "day").agg(F.theta_sketch_agg("visitor_id", _SKETCH_BITS).alias("audience"))


def audience_overlap(audiences: DataFrame, first_day: str | None = None, last_day: str | None = None, parts: int = 8) -> DataFrame:
    """How many visitors each two campaigns share over a range of days, estimated from ``daily_audiences`` alone.

    Every pair of campaigns with an audience has a row: campaign_a, campaign_b,
    audience_a, audience_b, shared. Campaigns are dealt into ``parts``, and each
    two parts are compared in a task of their own.
    """
    chosen = audiences
    if first_day is not None:
        chosen = chosen.filter(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        chosen = chosen.filter(F.col("day") <= F.lit(last_day).cast("date"))
    part = F.pmod(F.xxhash64("campaign"), F.lit(parts)).cast("int")
    whole = chosen.groupBy("campaign").agg(F.theta_union_agg("audience", _SKETCH_BITS).alias("audience")).withColumn("part", part)
    others = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    a = whole.select(F.col("campaign").alias("campaign_a"), F.col("audience").alias("a"), F.col("part").alias("part_a"), others.alias("part_b"))
    b = whole.select(F.col("campaign").alias("campaign_b"), F.col("audience").alias("b"), F.col("part").alias("part_b"), others.alias("part_a"))
    return (
        a.join(b, ["part_a", "part_b"])
        .filter(F.col("campaign_a") < F.col("campaign_b"))
        .select(
            "campaign_a",
            "campaign_b",
            F.theta_sketch_estimate("a").alias("audience_a"),
            F.theta_sketch_estimate("b").alias("audience_b"),
            F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared"),
        )
    )
