"""Streams over a few made-up deliveries, one file each."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from taxilens.schema import TRIP_SCHEMA
from taxilens.streaming import feed_stream as fs

LINES = "feed_file string, line_no long, received_at timestamp_ntz, line string"


def _line(trip_id: str, total: str) -> str:
    fields = [trip_id, "taxi", "01/02/2024 10:15:00 AM", *[""] * 11, total, *[""] * 8]
    return ";".join(fields)


def _deliver(spark, folder: str, n: int, trips: dict[str, str]) -> None:
    """The n-th delivery, with its trips' totals by id."""
    received = datetime(2024, 1, 3) + timedelta(days=n)
    rows = [(f"file{n}", k, received, _line(*t)) for k, t in enumerate(trips.items(), 1)]
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, start, folder: str, out: str) -> None:
    lines = spark.readStream.schema(LINES).option("maxFilesPerTrigger", 1).parquet(folder)
    query = start(lines, out, f"{out}-checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None


def _bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)


def _totals(df) -> dict[str, str]:
    return {r["trip_id"]: str(r["trip_total"]) for r in df.collect()}


def test_upsert_writes_what_arrives(spark, scratch_dir):
    arrivals, table = f"{scratch_dir}/arrivals", f"{scratch_dir}/table"
    stored = spark.range(20000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("trip_id"),
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA[1:]),
    )
    fs.init_versioned_trips(stored, table)
    base = _bytes(table)
    expected = {}
    for n in range(4):
        expected |= {"same": f"{n}.00", f"new{n}": "7.00"}
        _deliver(spark, arrivals, n, {"same": f"{n}.00", f"new{n}": "7.00"})
        before = _bytes(table)
        _run(spark, fs.start_trip_upsert, arrivals, table)  # each run restarts from the checkpoint
        assert _bytes(table) - before < base / 10
    now = fs.read_stored_trips(spark, table)
    assert _totals(now.where(F.length("trip_id") < 64)) == expected and now.count() == 20005


def test_small_bases_are_compacted_and_late_versions_lose(spark, scratch_dir):
    arrivals, table = f"{scratch_dir}/arrivals", f"{scratch_dir}/table"
    fs.init_versioned_trips(spark.createDataFrame([], TRIP_SCHEMA), table)
    for n, total in ((5, "5.00"), (1, "1.00"), (6, "6.00")):  # the second delivery is older than the first
        _deliver(spark, arrivals, n, {"a": total, f"b{n}": total})
        _run(spark, fs.start_trip_upsert, arrivals, table)
        assert _totals(fs.read_stored_trips(spark, table))["a"] == max(total, "5.00")
    assert fs.latest_version(spark, table) > 0
    assert fs.read_stored_trips(spark, table).count() == 4


def test_stored_trips_are_read_once(spark, scratch_dir):
    arrivals, table = f"{scratch_dir}/arrivals", f"{scratch_dir}/table"
    twice = [("old", *[None] * 22)] * 2 + [("a", *[None] * 22)] * 2 + [(None, *[None] * 22)] * 2
    fs.init_versioned_trips(spark.createDataFrame(twice, TRIP_SCHEMA), table)
    for n, total in ((5, "5.00"), (1, "1.00")):
        _deliver(spark, arrivals, n, {"a": total, f"b{n}": total})
        _run(spark, fs.start_trip_upsert, arrivals, table)
        now = fs.read_stored_trips(spark, table)
        assert now.count() == len(_totals(now))
        assert _totals(now)["a"] == "5.00" and _totals(now)["old"] == "None"
    base = fs.latest_version(spark, table)
    scans = now._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert base > 0 and sum(f"/table/version={base:010d}" in s for s in scans) == 1


def test_bases_with_delivered_trips_among_the_others_are_still_read(spark, scratch_dir):
    arrivals, table = f"{scratch_dir}/arrivals", f"{scratch_dir}/table"
    version = F.struct(F.lit(datetime(2024, 1, 20)).cast("timestamp_ntz"), F.lit("file"), F.lit(1).cast("long"))
    rows = spark.createDataFrame([("held", *[None] * 22), ("old", *[None] * 22)], TRIP_SCHEMA)
    held = F.when(F.col("trip_id") == "held", version).cast(fs._FEED_VERSION_TYPE)
    fs.init_versioned_trips(rows.where("false"), table)
    rows.withColumn(fs._FEED_VERSION, held).write.parquet(fs.version_dir(table, 1))
    for n in range(2):  # the base has the first batch; both are older than what it holds
        _deliver(spark, arrivals, n, {"held": f"{n}.00", "old": f"{n}.00"})
    _run(spark, fs.start_trip_upsert, arrivals, table)
    assert _totals(fs.read_stored_trips(spark, table)) == {"held": "None", "old": "1.00"}


def test_first_arrivals_are_remembered_across_restarts(spark, scratch_dir):
    arrivals, out = f"{scratch_dir}/arrivals", f"{scratch_dir}/out"
    for n in range(3):
        _deliver(spark, arrivals, n, {"same": f"{n}.00", f"new{n}": "7.00"})
        _run(spark, fs.start_first_arrivals, arrivals, out)
    assert _totals(fs.read_first_arrivals(spark, out)) == {"same": "0.00", "new0": "7.00", "new1": "7.00", "new2": "7.00"}
    assert fs.read_first_arrivals(spark, out).count() == 4


@pytest.mark.parametrize("start", [
    fs.start_feed_ingest,
    fs.start_first_arrivals,
    fs.start_hourly_revenue_by_company,
    fs.start_trip_counts_by_slot,
    fs.start_region_running_counts,
    fs.start_trip_upsert,
])
def test_state_has_no_more_partitions_than_tasks_run_at_once(spark, scratch_dir, start):
    arrivals, out = f"{scratch_dir}/arrivals", f"{scratch_dir}/out"
    _deliver(spark, arrivals, 0, {"a": "1.00", "b": "2.00"})
    if start is fs.start_trip_upsert:
        fs.init_versioned_trips(spark.createDataFrame([], TRIP_SCHEMA), out)
    before = spark.conf.get(fs.SHUFFLE_PARTITIONS)
    spark.conf.set(fs.SHUFFLE_PARTITIONS, "40")
    try:
        _run(spark, start, arrivals, out)
        assert spark.conf.get(fs.SHUFFLE_PARTITIONS) == "40"
    finally:
        spark.conf.set(fs.SHUFFLE_PARTITIONS, before)
    partitions = [p for p in os.listdir(f"{out}-checkpoint/state/0") if p.isdigit()]
    assert 1 < len(partitions) <= max(spark.sparkContext.defaultParallelism, fs.LEAST_STATE_PARTITIONS)


@pytest.mark.parametrize("start", [
    fs.start_feed_ingest,
    fs.start_first_arrivals,
    fs.start_hourly_revenue_by_company,
    fs.start_trip_counts_by_slot,
    fs.start_region_running_counts,
    fs.start_trip_upsert,
])
def test_the_parser_is_put_together_once_a_stream(spark, scratch_dir, monkeypatch, start):
    arrivals, out = f"{scratch_dir}/arrivals", f"{scratch_dir}/out"
    for n in range(3):
        _deliver(spark, arrivals, n, {f"trip{n}": "1.00"})
    if start is fs.start_trip_upsert:
        fs.init_versioned_trips(spark.createDataFrame([], TRIP_SCHEMA), out)
    classify, started = fs.feed.classify_rows, []

    def only_before_the_start(lines):
        assert not started
        return classify(lines)

    run = fs._start

    def noted(*args):
        started.append(True)
        return run(*args)

    monkeypatch.setattr(fs.feed, "classify_rows", only_before_the_start)
    monkeypatch.setattr(fs, "_start", noted)
    _run(spark, start, arrivals, out)
