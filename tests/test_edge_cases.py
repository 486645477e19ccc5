"""Hand-worked trips run through the text parser and every core report."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from taxilens.plans import fleet, reports
from taxilens.schema import MONTH_COLUMNS
from taxilens.sources import feed

# Made-up trips: (start text, miles, pickup, dropoff, total, company); '' is an empty field.
EDGE = [
    ("03/04/2019 12:15:00 AM", "2.00", "A", "B", "10.00", "X"),
    ("03/04/2019 12:15:00 AM", "4.00", "A", "B", "10.01", "Y"),
    ("03/11/2019 12:45:00 AM", "6.00", "A", "C", "40.00", "X"),
    ("03/10/2019 02:15:00 AM", "1.00", "A", "A", "5.00", "Z"),
    ("03/10/2019 12:00:00 PM", "263.00", "B", "", "1,345.98", "X"),
    ("01/01/2020 05:00:00 PM", "0.00", "B", "A", "3.25", ""),
    ("01/01/2021 05:00:00 PM", "3.00", "", "A", "", "Y"),
    ("not-a-date", "1.00", "B", "C", "7.00", "Y"),
]


def _line(i, start, miles, pickup, dropoff, total, company):
    f = [""] * 23
    f[0], f[1], f[2], f[5], f[6], f[7], f[14], f[16] = f"t{i}", "taxi", start, miles, pickup, dropoff, total, company
    return ";".join(f'"{v}"' if ";" in v else v for v in f)


@pytest.fixture(scope="module")
def trips(spark):
    lines = spark.createDataFrame(
        [("edge.csv", i + 1, _line(i + 1, *e)) for i, e in enumerate(EDGE)], "feed_file string, line_no long, line string"
    ).withColumn("received_at", F.lit("2021-02-01 00:00:00").cast("timestamp_ntz"))
    return feed.parse_feed(lines).cache()


@pytest.fixture(scope="module")
def prices(spark):
    rows = [(2019, *[2.5] * 12), (2020, 3.0, *[None] * 11)]
    return spark.createDataFrame(rows, "year int, " + ", ".join(f"{m} double" for m in MONTH_COLUMNS))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_trips_per_year(trips):
    assert rows(reports.trips_per_year(trips)) == sorted([(2019, 5), (2020, 1), (2021, 1), (None, 1)], key=repr)


def test_hourly_profile(trips):
    want = [("12 AM", 3, "4.00", "20.00"), ("02 AM", 1, "1.00", "5.00"), ("12 PM", 1, "263.00", "1,345.98"),
            ("05 PM", 2, "1.50", "3.25")]
    assert rows(reports.hourly_profile(trips)) == sorted(want, key=repr)


def test_top_routes_k1(trips):
    want = [("12 AM A B", 2, "3.00", "10.01"), ("02 AM A A", 1, "1.00", "5.00"), ("05 PM B A", 1, "0.00", "3.25"),
            ("B C", 1, "1.00", "7.00")]
    assert rows(reports.top_routes_by_hour(trips, k=1)) == sorted(want, key=repr)


def test_fuel_cost_impact(trips, prices):
    assert [tuple(r) for r in reports.fuel_cost_impact(trips, prices).collect()] == [
        (2019, 1.86, 2.5, 5.11), (2020, 0.0, 3.0, None)]


def test_trips_per_month(trips):
    assert rows(reports.trips_per_month(trips)) == sorted([("01", 2), ("03", 5), (None, 1)], key=repr)


def test_dropoffs_by_pickup(trips):
    got = {r[0]: list(r[1]) for r in reports.dropoffs_by_pickup(trips).collect()}
    assert got == {"A": ["A", "B", "C"], "B": ["A", "C"]}


def test_cost_by_departure(trips):
    want = [("A_0_12_AM", 10.01), ("A_0_12_AM", 40.0), ("A_6_02_AM", 5.0), ("B_6_12_PM", 1345.98),
            ("B_2_05_PM", 3.25), (None, 7.0)]
    assert rows(reports.cost_by_departure(trips)) == sorted(want, key=repr)


def test_cost_by_departure_no_weekday(trips):
    want = [("A_12_AM", 10.01), ("A_12_AM", 40.0), ("A_02_AM", 5.0), ("B_12_PM", 1345.98), ("B_05_PM", 3.25),
            (None, 7.0)]
    assert rows(reports.cost_by_departure_no_weekday(trips)) == sorted(want, key=repr)
    assert rows(reports.cost_by_departure_no_weekday(trips, sep="__"))[0][0] in {"A__12_AM", "A__02_AM", None}


@pytest.mark.parametrize("min_trips,want", [(4, [("A", "X", 2), ("A", "Y", 1)]), (3, [("A", "X", 2), ("A", "Y", 1)]),
                                            (5, [])])
def test_top_companies(trips, min_trips, want):
    assert [tuple(r) for r in reports.top_companies_by_pickup(trips, k=2, min_trips=min_trips).collect()] == want


def test_expected_cost_by_slot(trips):
    want = [("A_0_12_AM", 20.0), ("A_6_02_AM", 5.0), ("B_6_12_PM", 1345.98), ("B_2_05_PM", 3.25)]
    assert rows(reports.expected_cost_by_slot(trips)) == sorted(want, key=repr)


def test_grouped_number_parsed_exactly(trips):
    assert trips.where("trip_id = 't5'").first()["trip_total"] == Decimal("1345.98")


def test_clashing_trips_of_one_taxi(spark):
    def at(hour, minute=0):
        return datetime(2024, 1, 1, hour, minute)

    rows = [
        ("t", "long", at(8), at(12)),
        ("t", "inside", at(9), at(10)),
        ("t", "inside", at(9), at(10)),
        ("t", "inside", at(11), at(11, 30)),  # another version of the same trip
        ("t", "moment", at(9, 30), at(9, 30)),
        ("t", "next", at(12), at(13)),
        ("t", "moment2", at(13), at(13)),
        ("t", "moment3", at(13), at(13)),
        ("t", "backwards", at(9), at(8)),
        ("t", "open", at(9), None),
        ("u", "other", at(9), at(10)),
    ]
    trips = spark.createDataFrame(rows, "taxi_id string, trip_id string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    found = {(r.trip_id, r.start_ts.hour): r.clashes for r in fleet.double_booked_taxis(trips).collect()}
    assert found == {("long", 8): 2, ("inside", 9): 2, ("inside", 11): 1, ("moment", 9): 2}
