"""The delivered trips over time: every version of a trip with its validity
period, the trips as they were at a given moment, and how each month's revenue
was restated as feeds arrived."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.plans.feeds import distinct_by_trip, in_all_parts, split_shared
from taxilens.schema import TRIP_COLUMNS
from taxilens.storage import StepTables

REVENUE = "decimal(28,2)"


def _last_per_arrival(feed_rows: DataFrame, arrival: str = "received_at") -> DataFrame:
    """Of a trip's rows with the same ``arrival``, the one delivered last, as the struct ``trip``.

    ``max_by`` combines map-side, so a trip id that fills a large share of the feed
    reaches the windows below with one row per arrival.
    """
    order = F.struct("received_at", "feed_file", "line_no")
    return feed_rows.groupBy("trip_id", arrival).agg(F.max_by(F.struct(*TRIP_COLUMNS), order).alias("trip"))


def trip_version_history(feed_rows: DataFrame) -> DataFrame:
    """Every delivered version of each trip with the period in which it was current.

    A delivery starts a new version unless all its trip columns equal those of the one
    before; a return to earlier values is a new version. A version is valid from its
    first delivery up to, not including, ``valid_to``, which is NULL for the latest.
    """
    by_arrival = Window.partitionBy("trip_id").orderBy("received_at")
    before = F.lag("trip").over(by_arrival)
    starts = (
        _last_per_arrival(feed_rows)
        .withColumn("_same", F.col("trip").eqNullSafe(before))
        .where(~F.col("_same"))
    )
    return starts.select(
        "trip.*",
        F.row_number().over(by_arrival).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(by_arrival).alias("valid_to"),
    )


def trips_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The delivered trips as they were known at ``moment``: one row per trip id."""
    at = F.lit(moment).cast("timestamp_ntz")
    current = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(current).select(*TRIP_COLUMNS)


def revenue_restatement_history(trips: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """How each trip month's revenue changed with each month of deliveries.

    The stored trips are the state before the first delivery. In every arrival month a
    delivered trip takes its last version of that month, in place of the version or the
    stored rows that it had. Per arrival month and trip month with any changed row: new
    trips and their revenue, the revenue now, and ``corrected_revenue``, the rest of the
    change. Revenue now is a running sum over the changes, so no month's state is built.

    The delivered versions are written once, as they are needed several times and parsing
    them is costly. Of the stored rows, only those that may be repeated or replaced are shuffled.
    """
    month = F.trunc("received_at", "month")
    delivered = StepTables(trips.sparkSession, "restated-trips").put(
        _last_per_arrival(feed_rows.withColumn("arrival", month), "arrival")
    )
    # Rows without a trip id can't be delivered again. Leaving them out here lets Spark
    # shuffle the stored rows once for both of their uses.
    shared, alone = split_shared(trips.where("trip_id IS NOT NULL"), delivered)
    stored = distinct_by_trip(shared)
    nameless = trips.where("trip_id IS NULL").select(*TRIP_COLUMNS).distinct()
    # In a struct, a missing arrival is the least, as it is in the window below.
    first = delivered.groupBy("trip_id").agg(F.min(F.struct("arrival")).alias("first"))
    # Merged, as a broadcast would put every delivered trip id into each task's memory, once per part.
    fed = stored.join(in_all_parts(first, "first").hint("merge"), ["trip_id", "_part"])

    def measured(row: str) -> list:
        return [
            F.year(f"{row}start_ts").alias("trip_year"),
            F.month(f"{row}start_ts").alias("trip_month"),
            F.coalesce(f"{row}trip_total", F.lit(0)).alias("total"),
        ]

    steps = delivered.withColumn("before", F.lag("trip").over(Window.partitionBy("trip_id").orderBy("arrival"))).join(
        fed.select("trip_id").distinct().withColumn("stored", F.lit(True)), "trip_id", "left"
    )
    is_new = F.col("before").isNull() & F.col("stored").isNull()
    gained = F.struct("trip", is_new.alias("is_new"), F.lit(1).alias("sign"))
    lost = F.struct(F.col("before").alias("trip"), F.lit(False).alias("is_new"), F.lit(-1).alias("sign"))
    versions = steps.select("arrival", F.inline(F.array(gained, lost))).where("trip IS NOT NULL")
    # Stored rows leave when their trip's first delivery replaces them.
    left = fed.select("first.arrival", F.struct(*TRIP_COLUMNS), F.lit(False), F.lit(-1))
    # A row that leaves and comes back in the same month hasn't changed.
    moved = versions.union(left).groupBy("arrival", "trip").agg(
        F.max("is_new").alias("is_new"), F.sum("sign").alias("sign")
    )
    rows = moved.where(F.col("sign") != 0).select("arrival", "is_new", "sign", *measured("trip."))
    changes = rows.groupBy("arrival", "trip_year", "trip_month").agg(
        F.count_if("is_new").alias("new_trips"),
        F.sum(F.when(F.col("is_new"), F.col("total")).otherwise(0)).cast(REVENUE).alias("new_revenue"),
        F.sum(F.col("total") * F.col("sign")).cast(REVENUE).alias("change"),
    )
    # Months of stored revenue open the running sums.
    opening = (
        stored.select(*measured(""))
        .union(alone.select(*measured("")))
        .union(nameless.select(*measured("")))
        .groupBy("trip_year", "trip_month")
        .agg(F.sum("total").cast(REVENUE).alias("change"))
    )
    so_far = F.sum("change").over(Window.partitionBy("trip_year", "trip_month").orderBy(F.asc_nulls_first("arrival")))
    return (
        opening.unionByName(changes, allowMissingColumns=True)
        .withColumn("revenue", so_far.cast(REVENUE))
        .where(F.col("arrival").isNotNull())
        .select(
            F.year("arrival").alias("received_year"),
            F.month("arrival").alias("received_month"),
            "trip_year",
            "trip_month",
            "new_trips",
            "new_revenue",
            (F.col("change") - F.col("new_revenue")).cast(REVENUE).alias("corrected_revenue"),
            "revenue",
        )
    )
