"""Reports on complete listings of the directory, and how it developed month by month.

A listing holds every entry of the directory as it was at one moment, so an id that the newest listing
lacks is gone. The landing only says what a brewery looked like when it was fetched; its state at a
month's end is that of the last fetch before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions.time import utc_date
from tapline.plans.silver import landing_table
from tapline.sources.tables import read_input


def listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory listings in `data_dir`: listed_at, id and country of every entry."""
    return read_input(spark, data_dir, "directory_listing")


def month_of(ts: str) -> Column:
    """The first day of an instant's UTC month."""
    return F.trunc(utc_date(ts), "month")


def gone_breweries(listings: DataFrame) -> DataFrame:
    """id, country and gone_at of every brewery that the newest listing lacks. gone_at is the first
    listing after the last one that holds it, whatever it missed before; country is the smallest text
    it has there. A listing without any id counts like the others."""
    # One row per listing, however many entries it has.
    dates = listings.select("listed_at").distinct()
    following = dates.withColumn("gone_at", F.lead("listed_at").over(Window.orderBy("listed_at")))
    entries = listings.filter(F.col("id").isNotNull()).groupBy("id", "listed_at").agg(F.min("country").alias("country"))
    last = entries.groupBy("id").agg(F.max("listed_at").alias("listed_at"), F.max_by("country", "listed_at").alias("country"))
    return last.join(following.filter(F.col("gone_at").isNotNull()), "listed_at").select("id", "country", "gone_at")


def listed_ids(listings: DataFrame) -> DataFrame:
    """Per id: first_listed, last_listed and in how many listings it is.

    Listings are numbered, and the ones that hold an id are kept as the bits of a number for each 64
    listings. Each task thus combines an id's entries before they are sent, repeated ones included.
    """
    entries = listings.filter(F.col("id").isNotNull()).select("id", "listed_at")
    # One row per listing, however many entries it has.
    dates = entries.select("listed_at").distinct()
    numbered = dates.withColumn("number", F.row_number().over(Window.orderBy("listed_at")))
    entries = entries.join(F.broadcast(numbered), "listed_at")
    held = entries.groupBy("id", F.floor(F.col("number") / 64).alias("block")).agg(
        F.min("listed_at").alias("first"), F.max("listed_at").alias("last"), F.bit_or(F.expr("shiftleft(1L, number % 64)")).alias("held")
    )
    return held.groupBy("id").agg(
        F.min("first").alias("first_listed"), F.max("last").alias("last_listed"), F.sum(F.bit_count("held")).alias("listings")
    )


def state_changes(landing: DataFrame) -> DataFrame:
    """Per month, country and type: how many more breweries are in that state from that month on.

    A brewery enters the state of its last fetch in a month, and leaves it in the next month with a
    fetch. So there is a row per id and month with fetches, not per id and month.
    """
    fetches = landing.filter(F.col("id").isNotNull()).withColumn("month", month_of("fetched_at"))
    # Of rows with equal stamps each field takes its greatest text.
    states = fetches.groupBy("id", "month", "fetched_at", "landed_at").agg(*[F.max(c).alias(c) for c in ("country", "brewery_type")])
    last = states.groupBy("id", "month").agg(F.max_by(F.struct("country", "brewery_type"), F.struct("fetched_at", "landed_at")).alias("state"))
    # At most one row per month for each id.
    until = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
    steps = F.explode(F.array(F.struct("month", F.lit(1).alias("n")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("n"))))
    steps = last.withColumn("until", until).select("state.*", steps.alias("step")).filter("step.month is not null")
    return steps.groupBy(F.col("step.month").alias("month"), "country", "brewery_type").agg(F.sum("step.n").alias("change"))


def monthly_states(changes: DataFrame) -> DataFrame:
    """Breweries per month, country and type from `state_changes`: every change counts from its month
    to the last one, months without changes included."""
    last = changes.agg(F.max("month").alias("last"))
    months = F.explode(F.sequence("month", "last", F.expr("interval 1 month"))).alias("month")
    totals = changes.crossJoin(F.broadcast(last)).select(months, "country", "brewery_type", "change")  # `last` is one row
    return totals.groupBy("month", "country", "brewery_type").agg(F.sum("change").alias("breweries")).filter("breweries > 0")


# Queries over the tables in `data_dir` --------------------------------------------------------


def brewery_gone_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries that the directory no longer lists, per country and month they went."""
    gone = gone_breweries(listings_table(spark, data_dir))
    return gone.groupBy("country", month_of("gone_at").alias("month")).agg(F.count("*").alias("gone"))


def gold_history_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries per country and type as they stood at the end of every month."""
    return monthly_states(state_changes(landing_table(spark, data_dir)))


def unlanded_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries that were listed but never landed, those that have left the directory included."""
    ids = listed_ids(listings_table(spark, data_dir))
    # Both sides have one row per id, so no id weighs more than another.
    landed = landing_table(spark, data_dir).filter(F.col("id").isNotNull()).select("id").distinct()
    # An anti join would be moved in front of the grouping, and every entry of every listing sent.
    return ids.join(landed.withColumn("landed", F.lit(True)), "id", "left").filter("landed is null").drop("landed")
