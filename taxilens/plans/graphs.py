"""Reports on the route graph between regions.

The graph has one node per region and one directed edge per distinct
(pickup, dropoff) pair of trips with both regions present, weighted by its
trips. Building it is one aggregation over the trips; the iterative
algorithms then run on the edge table, whose size is bounded by the number of
region pairs rather than by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions import present
from taxilens.operators import graph
from taxilens.operators.ranking import top_k
from taxilens.storage import StepTables


def route_graph(trips: DataFrame) -> DataFrame:
    """(src, dst, weight) edges of the route graph."""
    return (
        trips.where(present("pickup_region") & present("dropoff_region"))
        .groupBy(F.col("pickup_region").alias("src"), F.col("dropoff_region").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def stored_route_graph(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """The route graph, written once so that no later step reads the trips again."""
    return StepTables(spark, "route-graph").put(route_graph(trips))


def region_components(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Each region's undirected connected component, named by its smallest
    region id, with the component's size."""
    labels = graph.connected_components(spark, stored_route_graph(spark, trips))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("region"), "component", "component_size")


def region_pagerank(spark: SparkSession, trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every region on the trip-weighted route graph."""
    ranks = graph.pagerank(spark, stored_route_graph(spark, trips), damping)
    return ranks.select(F.col("node").alias("region"), "rank")


def busiest_pickup(edges: DataFrame) -> DataFrame:
    """One row (node): the pickup region with most trips, ties to the smallest id."""
    out = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    return top_k(out, [F.col("_w").desc(), F.col("src")], 1).select(F.col("src").alias("node"))


def hop_distance_from_region(spark: SparkSession, trips: DataFrame, source: str | None = None) -> DataFrame:
    """Fewest directed trip hops from `source` (default: the busiest pickup
    region) to every region reachable from it."""
    edges = stored_route_graph(spark, trips)
    start = busiest_pickup(edges) if source is None else spark.createDataFrame([(source,)], "node string")
    hops = graph.bfs_hops(spark, edges, start)
    return hops.select(F.col("node").alias("region"), F.col("hops").cast("int").alias("hops"))


def region_reach_counts(spark: SparkSession, trips: DataFrame, k: int = 2) -> DataFrame:
    """Per region: other regions one hop away and within k hops."""
    r = graph.reach_within(spark, stored_route_graph(spark, trips), k)
    return r.select(F.col("node").alias("region"), "reach_1", "reach_k")


QUARTER_HOUR_SECONDS = 900


def expected_shift_income(spark: SparkSession, trips: DataFrame, hours: int = 8) -> DataFrame:
    """Per pickup region: its trips, and the income to expect from a shift of `hours` that begins there.

    A driver takes any trip from the region they are in, each equally likely, earns its
    total and goes on from where it ends, until the time is up or no trip starts there.

    Trips are summed once to legs: (pickup, dropoff, quarter hours taken). The income for
    each further quarter hour then follows from the shorter shifts at the legs' ends, so
    every step reads the legs and one row per region, however many trips there are.
    """
    steps, shift = StepTables(spark, "shift-income"), 4 * hours
    known = trips.where(present("pickup_region") & present("dropoff_region") & (F.col("trip_seconds") > 0))
    taken = F.least(F.ceil(F.col("trip_seconds") / QUARTER_HOUR_SECONDS), F.lit(shift))
    legs = steps.put(
        known.where(F.col("trip_total").isNotNull())
        .groupBy(F.col("pickup_region").alias("src"), F.col("dropoff_region").alias("dst"), taken.cast("int").alias("quarters"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("trip_total").alias("total"))
    )
    # `income` holds the expected income of a shift of 0, 1, 2 ... quarter hours.
    regions = steps.put(
        legs.groupBy("src")
        .agg(F.sum("n").alias("trips"), F.sum("total").cast("double").alias("total"))
        .withColumn("income", F.array(F.lit(0.0)))
    )
    side = graph.node_side(regions.count())
    for quarters in range(1, shift + 1):
        onward = (
            legs.where(F.col("quarters") < quarters)
            .join(side(regions.select(F.col("src").alias("dst"), "income")), "dst")
            .groupBy("src")
            .agg(F.sum(F.col("n") * F.get("income", quarters - F.col("quarters"))).alias("onward"))
        )
        earned = (F.col("total") + F.coalesce("onward", F.lit(0.0))) / F.col("trips")
        regions = steps.put(
            regions.join(side(onward), "src", "left").select(
                "src", "trips", "total", F.concat("income", F.array(earned)).alias("income")
            )
        )
    steps.release(keep=[regions])
    return regions.select(
        F.col("src").alias("pickup_region"), "trips", F.get("income", F.lit(shift)).alias("shift_income")
    )
