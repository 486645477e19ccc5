"""The cleaned trip table on made-up rows and on whole tables."""

from datetime import datetime
from decimal import Decimal

import pytest

from taxilens import tables
from taxilens.plans import cleaning, companies, quality
from taxilens.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tests.conftest import sf_dir


def _trips(spark, rows):
    return spark.createDataFrame([tuple((dict.fromkeys(TRIP_COLUMNS) | r).values()) for r in rows], TRIP_SCHEMA)


def test_hand_worked_rows(spark, scratch_dir):
    rows = [
        {"trip_id": "1", "company": "Blue Cab", "pickup_region": " 17 "},
        {"trip_id": "1", "company": "BLUE  CAB", "pickup_region": "17"},  # the same trip, once cleaned
        {"trip_id": "2", "company": "Blue Cab "},
        {"trip_id": "2", "company": "blue cab", "payment_type": "\t"},
        {"trip_id": "3", "company": "Cá Taxi"},  # both spellings once: the smaller text wins
        {"trip_id": "4", "company": "Cá Taxi", "dropoff_region": ""},
        {"trip_id": "5", "company": "  "},
        {"trip_id": "6", "company": "blue cab", "trip_miles": Decimal(300), "trip_seconds": Decimal(0)},
        {"trip_id": "6", "company": "blue cab", "trip_miles": Decimal(300), "trip_seconds": Decimal(0)},
        {"trip_id": "7", "start_ts": datetime(2024, 1, 2), "end_ts": datetime(2024, 1, 1)},
    ]
    # Three trimmed "blue cab" and two "Blue Cab" rows: the quarantined ones count too.
    clean = cleaning.build_clean_trip_table(_trips(spark, rows), f"{scratch_dir}/clean")
    found = sorted((r.trip_id, r.company, r.pickup_region, r.payment_type, r.dropoff_region) for r in clean.collect())
    assert found == [
        ("1", "blue cab", "17", None, None),
        ("2", "blue cab", None, None, None),
        ("3", "Cá Taxi", None, None, None),
        ("4", "Cá Taxi", None, None, None),
        ("5", None, None, None, None),
    ]
    aside = spark.read.parquet(f"{scratch_dir}/clean/quarantine").collect()
    assert sorted((r.trip_id, r.company, r.reasons) for r in aside if r.company) == [
        ("6", "blue cab", ["distance_without_time", "too_far"])
    ] * 2
    assert [r.reasons for r in aside if not r.company] == [["end_before_start"]]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_laws_on_whole_tables(spark, scratch_dir, sf):
    trips = tables.trips(spark, sf_dir(sf))
    clean = cleaning.build_clean_trip_table(trips, f"{scratch_dir}/once")
    again = cleaning.build_clean_trip_table(clean, f"{scratch_dir}/twice")
    assert clean.columns == TRIP_COLUMNS and clean.count() == clean.distinct().count() == again.count()
    assert clean.exceptAll(again).count() == 0
    assert companies.company_name_variants(clean).count() == 0
    assert quality.implausible_trips(clean).count() == 0
    aside = spark.read.parquet(f"{scratch_dir}/once/quarantine")
    assert aside.count() == quality.implausible_trips(trips).count() > 0
