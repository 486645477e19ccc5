import pytest
from pyspark.sql import functions as F

from taxilens import jobs, tables
from taxilens.plans import publish, summaries
from tests.conftest import sf_dir


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_views_follow_their_tables_in_every_session(spark, sf):
    trips, prices = tables.trips(spark, sf_dir(sf)), tables.fuel_prices(spark, sf_dir(sf))
    database = f"views_{sf.replace('.', '_')}"
    spark.sql(f"CREATE DATABASE {database}")
    # The first copy has too few trips for the busy regions' report, the second enough.
    trips.limit(500).write.saveAsTable(f"{database}.trips")
    prices.write.saveAsTable(f"{database}.prices")
    names = publish.publish_report_views(spark, database, f"{database}.trips", f"{database}.prices")
    assert len(names) == 10
    for _ in range(4):
        trips.write.insertInto(f"{database}.trips")
    other = spark.newSession()
    now = publish.report_builders(spark.table(f"{database}.trips"), prices)
    for name in names:
        _same(spark.table(name), now[name.split(".")[1]]())
        assert other.table(name).count() == spark.table(name).count()
    assert spark.sql(f"SELECT {database}.day_of_week(TIMESTAMP_NTZ '2024-01-01 00:00:00')").first()[0] == 0


def test_view_listing_counts_each_report(spark):
    counts = dict(jobs.report_sql_views(spark, sf_dir("sf0.001")).collect())
    assert len(counts) == 10
    assert counts["expected_cost_by_slot"] == jobs.expected_cost_by_slot(spark, sf_dir("sf0.001")).count()


def test_a_second_refresh_changes_nothing(spark, scratch_dir):
    root = sf_dir("sf0.001")
    prices, lines = tables.fuel_prices(spark, root), tables.feed_lines(spark, root)
    tables.trips(spark, root).write.option("path", f"{scratch_dir}/trips").saveAsTable("refreshed_trips")
    before = {n: build().count() for n, build in publish.report_builders(tables.trips(spark, root), prices).items()}
    first = publish.refresh_reports_from_feed(spark, "refreshed_trips", lines, prices, "refreshed_").collect()
    assert {r["report"]: r["row_count"] - r["added_rows"] + r["removed_rows"] for r in first} == before
    assert any(r["added_rows"] for r in first)
    merged = jobs.merge_feed_into_trips(spark, root)
    for name, build in publish.report_builders(merged, prices).items():
        _same(spark.table(f"refreshed_{name}"), build())
    second = publish.refresh_reports_from_feed(spark, "refreshed_trips", lines, prices, "refreshed_").collect()
    assert [(r["row_count"], r["added_rows"], r["removed_rows"]) for r in second] == [(r["row_count"], 0, 0) for r in first]


def test_later_feeds_correct_the_stored_sums(spark, scratch_dir, monkeypatch):
    root = sf_dir("odd")
    prices = tables.fuel_prices(spark, root)
    lines = tables.feed_lines(spark, root)
    arrivals = sorted(r[0] for r in lines.select("received_at").distinct().collect())
    middle = arrivals[(len(arrivals) - 1) // 2]
    tables.trips(spark, root).write.option("path", f"{scratch_dir}/trips").saveAsTable("corrected_trips")
    publish.refresh_reports_from_feed(spark, "corrected_trips", lines.where(F.col("received_at") <= middle), prices, "corrected_")

    def summed_again(trips):
        raise AssertionError("the whole trip table was summed up again")

    with monkeypatch.context() as patched:
        whole = publish.summaries.summarised
        patched.setattr(
            publish.summaries, "summarised", lambda t: whole(t) if "weight" in t.columns else summed_again(t)
        )
        rest = publish.refresh_reports_from_feed(spark, "corrected_trips", lines, prices, "corrected_").collect()
        assert sum(r["added_rows"] for r in rest) > 0
        again = publish.refresh_reports_from_feed(spark, "corrected_trips", lines, prices, "corrected_").collect()
        assert all((r["added_rows"], r["removed_rows"]) == (0, 0) for r in again)
    for name, build in publish.report_builders(jobs.merge_feed_into_trips(spark, root), prices).items():
        _same(spark.table(f"corrected_{name}"), build())

    # Rows that something else writes are noticed.
    tables.trips(spark, root).limit(50).write.insertInto("corrected_trips")
    assert publish._stored_summaries(spark, "corrected_trips", "corrected_") is None


@pytest.mark.parametrize("report", ["cost_by_departure", "cost_by_departure_no_weekday"])
def test_departures_are_not_summed_up_again(spark, scratch_dir, report):
    root = sf_dir("sf0.001")
    stored = {}
    for name, sums in summaries.summarised(tables.trips(spark, root)).items():
        sums.write.parquet(f"{scratch_dir}/{name}")
        stored[name] = spark.read.parquet(f"{scratch_dir}/{name}")
    found = summaries.reports_from(stored, tables.fuel_prices(spark, root))[report]()
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
    _same(found, publish.report_builders(tables.trips(spark, root), tables.fuel_prices(spark, root))[report]())
