"""Judging URLs by allow and block rules on hosts and paths.

A rule covers its host, all subdomains, and every path that starts with its own.
With the host's labels reversed, such a prefix is an interval of sorted keys:
``com.example//en/`` covers all keys from itself to the last one that starts so.
Intervals never cross, they only nest, so one sweep over the sorted keys of URLs,
starts and ends finds each URL's longest rule: it is the top of the stack of
rules that have started but not ended. The stack needs no code of its own. Its
height is a running sum of starts and ends, and its top is the last rule that
started at this height.

A URL has one key for each number of labels that rules have, since each
parent domain has paths of its own. No URL ever meets a list of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.exact_dedup import normalized
from clickmart.llm.slices import in_slices
from clickmart.llm.storage import stored


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty if it is NULL or has no ``://``."""
    start = F.instr(url, "://")
    address = F.coalesce(F.when(start > 0, F.substr(url, start + 3)), F.lit(""))
    address = F.substring_index(F.substring_index(address, "?", 1), "#", 1)
    host = F.substring_index(address, "/", 1)
    return normalized(host), F.substr(address, F.length(host) + 1)


def _key(host: Column, path: Column) -> Column:
    """Host with its labels reversed, a slash that no host has, and the path, ordered by bytes."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("/"), path).cast("binary")


def longest_rules(places: DataFrame, rules: DataFrame, levels: list[int]) -> DataFrame:
    """The longest of ``rules`` (host, path, rule) that covers each host and path: host, path, rule.

    ``places`` are distinct. ``levels`` are the numbers of labels that hosts of
    rules have. rule is NULL where none fits; the greatest of several counts.
    """
    after_all = F.lit(b"\xff")  # in no UTF-8 text
    key = _key(F.col("host"), F.col("path"))
    starts = rules.select(key.alias("key"), F.lit(1).alias("step"), "rule")
    ends = rules.select(F.concat(key, after_all).alias("key"), F.lit(-1).alias("step"))
    parents = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in levels)))
    asked = (
        places.select("host", "path", F.explode(parents).alias("parent"))
        .select(_key(F.col("parent"), F.col("path")).alias("key"), F.lit(0).alias("step"), "host", "path")
    )
    events = starts.unionByName(ends, True).unionByName(asked, True).withColumn("place", -F.col("step"))
    order = ["key", "place", "host", "path"]  # a rule starts before the URLs that equal it
    events = in_slices(events, *order, job="url-sweep")

    earlier = (Window.unboundedPreceding, -1)
    below = events.groupBy("slice").agg(F.sum("step").alias("steps")).select(
        "slice", F.coalesce(F.sum("steps").over(Window.orderBy("slice").rowsBetween(*earlier)), F.lit(0)).alias("below")
    )
    running = Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_height = Window.partitionBy("slice", "height").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (
        events.withColumn("height", F.sum("step").over(running))
        .join(below, "slice")
        .withColumn("height", F.col("height") + F.col("below"))
        .withColumn("top", F.last("rule", ignorenulls=True).over(same_height))
    )
    swept = stored(swept.select("slice", "height", "key", "step", "host", "path", "rule", "top"), "url-sweep")

    # A rule that started in an earlier slice: the last one there of this height.
    started = F.when(F.col("step") == 1, F.col("key"))
    over_slices = Window.partitionBy("height").orderBy("slice").rowsBetween(*earlier)
    carried = swept.groupBy("slice", "height").agg(F.max_by("rule", started).alias("last")).select(
        "slice", "height", F.last("last", ignorenulls=True).over(over_slices).alias("carried")
    )
    found = F.when(F.col("height") > 0, F.coalesce("top", "carried"))
    return (
        swept.where("step = 0").join(carried, ["slice", "height"]).groupBy("host", "path").agg(F.max(found).alias("rule"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, *, default: str = "allow") -> DataFrame:
    """The verdict on each page's url: page_id, host, path, rule, verdict.

    ``pages`` has page_id and url; repeated rows are judged once each and other
    columns are ignored. ``rules`` has host, path and verdict. Of the rules that
    fit, the one with the most characters counts, and of those with equally many
    the one with the longer host; rule is its host and path. Where the
    same host and path has several verdicts, the last in the alphabet counts, so
    block beats allow. A rule without host is left out, and a NULL path is empty,
    which fits every URL of the host. A URL that no rule fits gets ``default``.

    Rules see only so many labels of a host and characters of a path as they have
    themselves. URLs that are equal as far as that are judged together, so a site
    with a third of all pages is a few rows in the sweep.
    """
    rules = (
        rules.where(rules["host"].isNotNull())
        .groupBy(normalized(rules["host"]).alias("host"), F.coalesce(rules["path"], F.lit("")).alias("path"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("name", F.concat("host", "path"))
        .withColumn("rule", F.struct(F.length("name").alias("length"), F.length("host").alias("host_length"), "name", "verdict"))
    )
    labels = F.size(F.split("host", r"\."))
    levels, longest = rules.agg(F.sort_array(F.collect_set(labels)), F.max(F.length("path"))).first()
    host, path = split_url(pages["url"])
    urls = pages.select(pages["page_id"].alias("page_id"), host.alias("host"), path.alias("path"))
    if not levels:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    seen_host, seen_path = F.substring_index("host", ".", -levels[-1]), F.substring("path", 1, longest)
    places = urls.select(seen_host.alias("host"), seen_path.alias("path")).distinct()
    found = longest_rules(places, rules, levels).select(F.col("host").alias("_host"), F.col("path").alias("_path"), "rule")
    return urls.join(found, (seen_host == F.col("_host")) & (seen_path == F.col("_path"))).select(
        "page_id", "host", "path", F.col("rule.name").alias("rule"), F.coalesce("rule.verdict", F.lit(default)).alias("verdict")
    )
