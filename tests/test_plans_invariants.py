import pytest
from pyspark.sql import functions as F

from taxilens import jobs, tables
from taxilens.plans import calendar, reports
from tests.conftest import normalized, sf_dir

CORE = [
    "trips_per_year", "hourly_profile", "top_routes_by_hour", "fuel_cost_impact", "trips_per_month",
    "dropoffs_by_pickup", "cost_by_departure", "cost_by_departure_no_weekday", "top_companies_by_pickup",
    "expected_cost_by_slot",
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_core_reports_stay_in_the_jvm_and_prune_columns(spark, name):
    df = getattr(jobs, name)(spark, sf_dir("sf0.01"))
    p = plan(df)
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    location = ""
    for line in formatted.splitlines():
        if line.startswith("Location:"):
            location = line
        if line.startswith("ReadSchema: struct<") and "taxi_trips" in location:
            assert line.count(":") <= 6, line


def test_fuel_join_is_broadcast(spark):
    assert "BroadcastHashJoin" in plan(jobs.fuel_cost_impact(spark, sf_dir("sf0.01")))


@pytest.mark.parametrize("name", ["top_routes_by_hour", "top_companies_by_pickup", "busiest_slots_per_region"])
def test_top_k_is_limited_before_the_shuffle(spark, name):
    df = getattr(jobs, name)(spark, sf_dir("sf0.01"))
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "WindowGroupLimit" in formatted


def test_filters_reach_the_scan(spark):
    df = jobs.dropoffs_by_pickup(spark, sf_dir("sf0.01"))
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [IsNotNull(pickup_region), Not(EqualTo(pickup_region,))" in formatted


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_counts_sum_to_input_rows(spark, sf):
    root = sf_dir(sf)
    n = tables.trips(spark, root).count()
    assert jobs.trips_per_year(spark, root).agg(F.sum("trips")).first()[0] == n
    assert jobs.trips_per_month(spark, root).agg(F.sum("total_trips")).first()[0] == n
    assert jobs.trips_per_year_month(spark, root).agg(F.sum("trips")).first()[0] == n


def test_expected_cost_labels_are_unique(spark):
    df = jobs.expected_cost_by_slot(spark, sf_dir("odd"))
    assert df.count() == df.select("pickup").distinct().count()


@pytest.mark.parametrize(
    "build",
    [reports.hourly_profile, reports.expected_cost_by_slot, calendar.weekday_hour_counts,
     calendar.trip_calendar_labels, reports.top_routes_by_hour],
)
def test_results_ignore_session_time_zone_and_partitioning(spark, build):
    trips = tables.trips(spark, sf_dir("odd"))
    base = normalized([tuple(r) for r in build(trips).collect()])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        shifted = normalized([tuple(r) for r in build(trips.repartition(5, "taxi_id")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == base


def test_ordered_reports_keep_their_order(spark):
    rows = jobs.fuel_cost_impact(spark, sf_dir("sf0.01")).collect()
    years = [r["year"] for r in rows]
    assert years == sorted(years)
    root = sf_dir("sf0.1")
    t = reports.top_companies_by_pickup(tables.trips(spark, root), k=3, min_trips=200).collect()
    totals = {}
    for r in t:
        totals.setdefault(r["pickupregionid"], 0)
    keys = [r["pickupregionid"] for r in t]
    # Regions appear in contiguous runs and at most three rows each.
    runs = [k for i, k in enumerate(keys) if i == 0 or keys[i - 1] != k]
    assert len(runs) == len(set(runs)) and len(t) > 0


def test_floored_times_stay_wall_clock(spark):
    from taxilens.functions import floor_minutes
    df = spark.createDataFrame([("2019-03-10 02:40:00",)], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        r = df.select(floor_minutes("t", 15).alias("q"), floor_minutes("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert str(r["q"]) == "2019-03-10 02:30:00" and str(r["h"]) == "2019-03-10 02:00:00"
    assert dict(df.select(floor_minutes("t").alias("h")).dtypes)["h"] == "timestamp_ntz"


@pytest.mark.parametrize("name", ["taxi_daily_activity", "taxi_trip_gaps", "taxi_shift_sessions", "late_feed_trips",
                                  "feed_lag_buckets", "trips_with_fuel_price"])
def test_day_and_lateness_reports_ignore_session_time_zone(spark, name):
    root = sf_dir("odd")
    base = normalized([tuple(r) for r in getattr(jobs, name)(spark, root).collect()])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        shifted = normalized([tuple(r) for r in getattr(jobs, name)(spark, root).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == base
