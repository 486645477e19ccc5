"""Cases that once lost rows or failed; all trips and feed lines here are made up."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from taxilens.plans import approx, feeds
from taxilens.schema import TRIP_SCHEMA
from taxilens.streaming import feed_stream

LINES = "feed_file string, line_no long, received_at timestamp_ntz, line string"


def _trip_line(trip_id):
    fields = [""] * 23
    fields[0], fields[1], fields[2] = trip_id, "taxi", "03/04/2019 12:15:00 AM"
    return ";".join(fields)


def test_stream_keeps_deliveries_that_come_late(spark, scratch_dir):
    deliveries = [("a", 10), ("b", 12), ("c", 5), ("a", 10), ("d", 13)]
    for k, (name, day) in enumerate(deliveries):
        rows = [(name, 1, datetime(2021, 1, day), _trip_line(name)), (name, 2, datetime(2021, 1, day), "junk " + name)]
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        lines = spark.readStream.schema(LINES).parquet(f"{scratch_dir}/in")
        query = feed_stream.start_feed_ingest(lines, f"{scratch_dir}/out", f"{scratch_dir}/cp", {"availableNow": True})
        query.awaitTermination(120)
    trips = feed_stream.read_ingested_trips(spark, f"{scratch_dir}/out").collect()
    rejected = feed_stream.read_quarantine(spark, f"{scratch_dir}/out").collect()
    assert sorted(r.trip_id for r in trips) == ["a", "b", "c", "d"]
    assert sorted(r.line for r in rejected) == ["junk a", "junk b", "junk c", "junk d"]


def test_ingest_of_clean_and_of_rejected_feeds(spark, scratch_dir):
    for name, line, counts in (("clean", _trip_line("t"), (1, 0)), ("bad", "junk", (0, 1))):
        lines = spark.createDataFrame([("f", 1, datetime(2021, 1, 1), line)], LINES)
        trips, quarantine = feeds.ingest_feed(lines, f"{scratch_dir}/{name}")
        assert (feeds.read_ingested_trips(spark, trips).count(), feeds.read_quarantine(spark, quarantine).count()) == counts


def _trips(spark, totals):
    frame = spark.createDataFrame([(str(i), t) for i, t in enumerate(totals)], "trip_id string, trip_total decimal(18,2)")
    others = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA}
    own = {"trip_id": F.col("trip_id"), "trip_total": F.col("trip_total"), "pickup_region": F.lit("A").alias("pickup_region")}
    own["dropoff_region"] = F.lit("B").alias("dropoff_region")
    return frame.select(*(own.get(name, other) for name, other in others.items()))


def test_repeated_rows_are_sampled_independently(spark, scratch_dir):
    _trips(spark, [Decimal(1)] * 20_000).withColumn("trip_id", F.lit("same")).write.parquet(f"{scratch_dir}/t")
    n = approx.trip_sample_by_year(spark.read.parquet(f"{scratch_dir}/t"), 0.1).count()
    assert 1800 < n < 2200
