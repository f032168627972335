"""Channel credit by Shapley values: what each channel adds to every mix of channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import PURCHASE_STATUS
from clickmart.operators.markov import channel_state


def channel_mixes(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Visitors and purchasers per set of channels that they came through: channels (sorted), visitors, purchasers."""
    buyers = leads.filter((F.col("status_id") == PURCHASE_STATUS) & F.col("visitor_id").isNotNull()).select(
        F.col("visitor_id").alias("_buyer")
    )
    used = (
        sessions.filter(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(F.sort_array(F.collect_set(channel_state())).alias("channels"))
    )
    return (
        used.join(buyers.distinct(), F.col("visitor_id") == F.col("_buyer"), "left")
        .groupBy("channels")
        .agg(F.count("*").alias("visitors"), F.count("_buyer").alias("purchasers"))
    )


def _share_of_orderings(before: Column, size: Column) -> Column:
    """How often, among all orderings of ``size`` channels, a given set of ``before`` others comes right before one channel."""
    choices = F.aggregate(
        F.sequence(F.lit(1), before), F.lit(1.0), lambda product, i: product * (size - i) / i
    )
    return 1 / (size * F.when(before > 0, choices).otherwise(1.0))


def shapley_channel_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Each channel's credit for purchases: its gain, averaged over all orders in which the channels could be added.

    With only the channels S running, a visitor is expected to buy as often as
    those who came through exactly the visitor's channels within S. Columns:
    channel, visitors, purchasers, credited_conversions. Credits add up to the
    number of visitors who bought, and may be negative.

    Only mixes that some purchaser had add anything, so each mix of a visitor
    meets the purchasers' mixes within it instead of all its subsets: such a mix
    U credits its own channels, whose arrival completes it, and debits the
    others, whose arrival spoils it. Both sides have one row per mix.
    """
    mixes = channel_mixes(sessions, leads)
    bought = mixes.filter(F.col("purchasers") > 0).select(
        F.col("channels").alias("part"), (F.col("purchasers") / F.col("visitors")).alias("rate"), F.col("channels")[0].alias("_any")
    )
    within = mixes.select("channels", "visitors", F.explode("channels").alias("_any")).join(bought, "_any").filter(
        F.size(F.array_except("part", "channels")) == 0
    )
    own = F.array_contains("part", F.col("channel"))
    size, part = F.size("channels"), F.size("part")
    gain = F.col("visitors") * F.col("rate") * F.when(own, _share_of_orderings(part - 1, size)).otherwise(-_share_of_orderings(part, size))
    credit = (
        within.select("channels", "visitors", "part", "rate", F.explode("channels").alias("channel"))
        .groupBy("channel")
        .agg(F.sum(gain).alias("credited_conversions"))
    )
    present = (
        mixes.select(F.explode("channels").alias("_channel"), "visitors", "purchasers")
        .groupBy("_channel")
        .agg(F.sum("visitors").alias("visitors"), F.sum("purchasers").alias("purchasers"))
    )
    return present.join(credit, F.col("_channel") == F.col("channel"), "left").select(
        F.col("_channel").alias("channel"), "visitors", "purchasers", F.coalesce("credited_conversions", F.lit(0.0)).alias("credited_conversions")
    )
