import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from taxilens.schema import TRIP_SCHEMA
from taxilens.sources import catalog


def _row(trip_id, start, total="1.00"):
    values = [None] * 23
    values[0], values[1], values[2], values[14] = trip_id, "taxi", start, Decimal(total)
    return tuple(values)


def test_partition_overwrite_replaces_only_written_months(spark, scratch_dir):
    path = os.path.join(scratch_dir, "by_month")
    jan, feb = dt.datetime(2020, 1, 5, 10, 15), dt.datetime(2020, 2, 5, 10, 15)
    first = spark.createDataFrame([_row("a", jan), _row("b", feb), _row("n", None)], TRIP_SCHEMA)
    catalog.write_trips_partitioned(first, path)
    update = spark.createDataFrame([_row("c", feb, "2.00")], TRIP_SCHEMA)
    catalog.write_trips_partitioned(update, path)
    back = {r["trip_id"]: (r["year"], r["month"]) for r in catalog.read_trips_partitioned(spark, path).collect()}
    assert back == {"a": (2020, 1), "c": (2020, 2), "n": (None, None)}


def test_text_table_keeps_quotes_padding_and_grouped_numbers(spark, scratch_dir):
    # Made-up delivered lines for the test.
    fields = ["t1", "x", "03/04/2019 12:15:00 AM", "", "1,345", "2.50", " Q7 ", "", "", "", "", "", "", "", "1,345.98",
              "Cash", '"Sun; ""Moon"" Cab"', "", "", "", "", "", ""]
    # Numbers and a time in forms that the feed doesn't use, and a community above 999.
    odd = "t2;x;03/04/2019 12:15:00 am;;8d;1e2;;;1,008;1,2"
    src = os.path.join(scratch_dir, "files")
    spark.createDataFrame([(";".join(fields) + "\r",), ("",), ("Trip ID;Taxi ID",), ("   ",), (odd,)], "value string").coalesce(1).write.text(src)
    t = catalog.load_trip_table(spark, "text_table_check", src)
    rows = {r["trip_id"]: r for r in t.collect()}
    r = rows["t1"]
    assert r["start_ts"] == dt.datetime(2019, 3, 4, 0, 15)
    assert r["trip_seconds"] == Decimal("1345.00") and r["trip_total"] == Decimal("1345.98")
    assert r["pickup_region"] == " Q7 " and r["company"] == 'Sun; "Moon" Cab'
    assert rows["Trip ID"]["taxi_id"] == "Taxi ID" and rows["Trip ID"]["start_ts"] is None
    assert rows["   "]["taxi_id"] is None
    odd = rows["t2"]
    assert odd["pickup_community"] == 1008
    assert [odd[c] for c in ("start_ts", "trip_seconds", "trip_miles", "dropoff_community")] == [None] * 4
    assert len(rows) == 4


def test_wide_price_sheet_round_trip(spark, scratch_dir):
    from taxilens.operators.reshape import unpivot_months
    from taxilens.sources import price_sheets
    from tests.conftest import sf_dir

    stored = spark.read.parquet(f"{sf_dir('sf0.01')}/fuel_prices.parquet")
    header = "Year;" + ";".join(m.capitalize() for m in stored.columns[1:])
    body = stored.select(F.concat_ws(";", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in stored.columns]).alias("value"))
    path = os.path.join(scratch_dir, "gas_price")
    spark.createDataFrame([(header,)], "value string").union(body).coalesce(1).write.text(path)
    back = price_sheets.read_wide_price_sheet(spark, path)
    assert back.columns == stored.columns
    a, b = unpivot_months(back), unpivot_months(stored)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_identical_rows_spread_over_write_tasks(spark, scratch_dir):
    # Made-up trips: one row repeated many times inside one month.
    path = os.path.join(scratch_dir, "copies")
    row = _row("same", dt.datetime(2020, 3, 1, 8, 0))
    df = spark.createDataFrame([row] * 4000, TRIP_SCHEMA).repartition(4)
    catalog.write_trips_partitioned(df, path, tasks=4)
    month = os.path.join(path, "year=2020", "month=3")
    files = [f for f in os.listdir(month) if f.endswith(".parquet")]
    assert len(files) >= 2
    assert catalog.read_trips_partitioned(spark, path).count() == 4000
