"""Trip versions and restated revenue against plain Python models."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from taxilens import jobs
from taxilens.plans import history
from taxilens.plans.feeds import split_shared
from taxilens.schema import LINEAGE_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from tests.conftest import normalized, sf_dir
from tests.test_feed_jobs import _accepted

EMPTY = dict.fromkeys(TRIP_COLUMNS)


def _delivery_order(row):
    return row["received_at"], row["feed_file"], row["line_no"]


def _trip(row):
    return tuple(row[c] for c in TRIP_COLUMNS)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = sf_dir(request.param)
    return root, sorted(_accepted(root), key=_delivery_order)


def test_versions_match_model(spark, case):
    root, rows = case
    last = {(r["trip_id"], r["received_at"]): r for r in rows}
    versions = defaultdict(list)
    for r in last.values():
        own = versions[r["trip_id"]]
        if not own or repr(own[-1][0]) != repr(_trip(r)):
            own.append((_trip(r), r["received_at"]))
    want = []
    for own in versions.values():
        ends = [since for _, since in own[1:]] + [None]
        want += [(*trip, k, since, until) for k, ((trip, since), until) in enumerate(zip(own, ends), 1)]
    got = jobs.trip_version_history(spark, root)
    assert got.columns == [*TRIP_COLUMNS, "version", "valid_from", "valid_to"]
    assert normalized([tuple(r) for r in got.collect()]) == normalized(want)


def test_a_return_to_earlier_values_is_a_version_of_its_own(spark):
    # Made-up deliveries of one trip: 5, 5 again, 6 and 5 on the same day, then 6, then 5.
    steps = [(1, "f", 1, 5), (2, "f", 1, 5), (3, "f", 1, 6), (3, "g", 1, 5), (4, "f", 1, 6), (6, "f", 1, 5)]
    rows = [
        tuple((EMPTY | {"trip_id": "t", "trip_seconds": value, "feed_file": f, "line_no": n, "received_at": datetime(2024, 1, day)}).values())
        for day, f, n, value in steps
    ]
    ddl = ", ".join(f"{f.name} {'int' if f.name == 'trip_seconds' else f.dataType.simpleString()}" for f in TRIP_SCHEMA)
    feed_rows = spark.createDataFrame(rows, f"{ddl}, feed_file string, line_no long, received_at timestamp_ntz")
    assert feed_rows.columns == [*TRIP_COLUMNS, *LINEAGE_COLUMNS]
    found = history.trip_version_history(feed_rows)
    spans = [(r.version, r.trip_seconds, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.orderBy("version").collect()]
    assert spans == [(1, 5, 1, 4), (2, 6, 4, 6), (3, 5, 6, None)]
    on = {day: [r.trip_seconds for r in history.trips_as_of(found, datetime(2024, 1, day)).collect()] for day in range(1, 8)}
    assert history.trips_as_of(found, datetime(2023, 12, 31)).count() == 0
    assert on == {1: [5], 2: [5], 3: [5], 4: [6], 5: [6], 6: [5], 7: [5]}


def test_latest_versions_are_the_merged_trips(spark, case):
    root, _ = case
    latest = jobs.trip_version_history(spark, root).where("valid_to IS NULL").select(*TRIP_COLUMNS)
    merged = jobs.merge_feed_into_trips(spark, root).join(latest.select("trip_id"), "trip_id", "left_semi")
    assert latest.exceptAll(merged).count() == 0 and merged.count() == latest.count()


def _months(state):
    """Sorted rows and revenue per trip month."""
    rows, revenue = defaultdict(list), defaultdict(int)
    for own in state.values():
        for trip in own:
            start, total = trip[TRIP_COLUMNS.index("start_ts")], trip[TRIP_COLUMNS.index("trip_total")]
            month = (start.year, start.month) if start else (None, None)
            rows[month].append(repr(trip))
            revenue[month] += total or 0
    return {m: sorted(r) for m, r in rows.items()}, revenue


def test_restatements_match_states_built_month_by_month(spark, case):
    root, rows = case
    state = defaultdict(list)
    for trip in duckdb.connect().execute(f"SELECT DISTINCT {', '.join(TRIP_COLUMNS)} FROM read_parquet('{root}/taxi_trips.parquet')").fetchall():
        state[trip[0]].append(trip)
    want = []
    for arrival in sorted({(r["received_at"].year, r["received_at"].month) for r in rows}):
        now = dict(state)
        for r in rows:
            if (r["received_at"].year, r["received_at"].month) == arrival:
                now[r["trip_id"]] = [_trip(r)]
        (old, old_revenue), (new, revenue) = _months(state), _months(now)
        added, added_revenue = _months({k: v for k, v in now.items() if k not in state})
        for month in set(old) | set(new):
            if old.get(month) != new.get(month):
                fresh = Decimal(added_revenue[month])
                correction = revenue[month] - fresh - old_revenue[month]
                want.append((*arrival, *month, len(added.get(month, ())), fresh, correction, Decimal(revenue[month])))
        state = defaultdict(list, now)
    got = jobs.revenue_restatement_history(spark, root)
    assert [f.dataType.simpleString() for f in got.schema][-3:] == ["decimal(28,2)"] * 3
    assert normalized([tuple(r) for r in got.collect()]) == normalized(want)


def test_stored_trips_are_shuffled_once_for_all_uses(spark, scratch_dir):
    trips = [tuple((EMPTY | {"trip_id": i, "taxi_id": "x", "start_ts": datetime(2024, 1, 1)}).values()) for i in "abc"]
    spark.createDataFrame(trips, TRIP_SCHEMA).write.parquet(f"{scratch_dir}/trips")
    stored = spark.read.parquet(f"{scratch_dir}/trips")
    fed = stored.where("trip_id = 'a'").selectExpr("*", "start_ts AS received_at", "'f' AS feed_file", "1L AS line_no")
    fed.write.parquet(f"{scratch_dir}/feed")
    found = history.revenue_restatement_history(stored, spark.read.parquet(f"{scratch_dir}/feed"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
    assert len(shuffles) == 1


def test_restatements_read_the_feed_once(spark, scratch_dir):
    def trip(trip_id, seconds, day):
        return EMPTY | {"trip_id": trip_id, "taxi_id": "x", "start_ts": datetime(2024, 1, day), "trip_seconds": Decimal(seconds), "trip_total": Decimal(seconds)}

    # Made-up trips: one repeated, one with two versions, two without an id, one that is delivered again, many alone.
    rows = [trip("r", 1, 1), trip("r", 1, 1), trip("v", 2, 1), trip("v", 3, 1), trip(None, 4, 1), trip(None, 4, 1), trip("d", 5, 1)]
    rows += [trip(f"alone{i}", 10, 1) for i in range(500)]
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA)
    spark.createDataFrame([tuple(r.values()) for r in rows], ddl).write.parquet(f"{scratch_dir}/trips")
    fed = [("d", 5, 2), ("d", 7, 3), ("new", 20, 2)]  # the first delivery repeats the stored trip
    delivered = [(*trip(i, seconds, 1).values(), datetime(2024, month, 1), "f", n) for n, (i, seconds, month) in enumerate(fed)]
    lineage = "received_at timestamp_ntz, feed_file string, line_no long"
    spark.createDataFrame(delivered, f"{ddl}, {lineage}").write.parquet(f"{scratch_dir}/feed")
    found = history.revenue_restatement_history(spark.read.parquet(f"{scratch_dir}/trips"), spark.read.parquet(f"{scratch_dir}/feed"))
    stored = 1 + 2 + 3 + 4 + 5 + 500 * 10
    assert sorted(tuple(r) for r in found.collect()) == [
        (2024, 2, 2024, 1, 1, 20, 0, stored + 20), (2024, 3, 2024, 1, 0, 0, 2, stored + 22),
    ]
    assert not [f for f in found.inputFiles() if f"{scratch_dir}/feed/" in f]


def test_only_trips_that_share_their_id_are_set_apart(spark):
    trips = spark.createDataFrame([(*(EMPTY | {"trip_id": i}).values(),) for i in ["r", "r", "d", *(f"alone{n}" for n in range(50))]], TRIP_SCHEMA)
    shared, alone = split_shared(trips, spark.createDataFrame([("d",), ("new",)], "trip_id string"))
    assert sorted(r.trip_id for r in shared.collect()) == ["d", "r", "r"]
    assert alone.count() == 50
