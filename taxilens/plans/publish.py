"""Publishing the ten trip reports: as written output tables, and as SQL
views over the current trip and price tables.

Output tables come from the report functions; the views have SQL texts of their
own, because only a text is planned anew over the tables' current files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.plans import reports, summaries
from taxilens.plans.feeds import (
    ingest_feed,
    latest_feed_versions,
    merge_feed_into_table,
    read_ingested_trips,
    read_quarantine,
)
from taxilens.plans.report_views import report_view_texts
from taxilens.storage import fresh_dir

REPORTS = "trip_reports"
TRIP_TABLE = "taxi_trips"
PRICE_TABLE = "fuel_prices"
WEEKDAY_FUNCTION = "day_of_week"
#: Property of the stored sums: the folder of the trip files that they cover.
SUMMED_FILES = "summed_files"


def report_builders(trips: DataFrame, fuel_prices: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The ten reports with their default parameters, by name."""
    return {
        "trips_per_year": lambda: reports.trips_per_year(trips),
        "hourly_profile": lambda: reports.hourly_profile(trips),
        "top_routes_by_hour": lambda: reports.top_routes_by_hour(trips),
        "fuel_cost_impact": lambda: reports.fuel_cost_impact(trips, fuel_prices),
        "trips_per_month": lambda: reports.trips_per_month(trips),
        "dropoffs_by_pickup": lambda: reports.dropoffs_by_pickup(trips),
        "cost_by_departure": lambda: reports.cost_by_departure(trips),
        "cost_by_departure_no_weekday": lambda: reports.cost_by_departure_no_weekday(trips),
        "top_companies_by_pickup": lambda: reports.top_companies_by_pickup(trips),
        "expected_cost_by_slot": lambda: reports.expected_cost_by_slot(trips),
    }


def run_all_reports(
    spark: SparkSession, trips: DataFrame, fuel_prices: DataFrame, table_prefix: str = "trip_report_"
) -> DataFrame:
    """Writes every report to its own catalog table `<prefix><report>`,
    replacing earlier contents, and returns (report, row_count) read back
    from the written tables."""
    counts = []
    for name, build in report_builders(trips, fuel_prices).items():
        table = f"{table_prefix}{name}"
        build().write.mode("overwrite").saveAsTable(table)
        counts.append(spark.table(table).agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionAll, counts)


def attach_table(spark: SparkSession, table: str, path: str) -> None:
    """Names the Parquet files under ``path`` as the catalog table ``table``.

    A table of that name from an earlier call is pointed at ``path``; no data is moved or removed.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def publish_report_views(spark: SparkSession, database: str, trips: str, fuel_prices: str) -> list[str]:
    """Publishes the ten reports over the named catalog tables as views in ``database``.

    The views and the SQL function ``day_of_week(ts)`` (0 = Monday) are permanent, so
    other sessions of the catalog can use them, and each query of a view reads the
    tables as they are then. Files that something other than Spark SQL adds to a
    table are seen after ``REFRESH TABLE``. Returns the views' full names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {database}.{WEEKDAY_FUNCTION}(ts TIMESTAMP_NTZ) RETURNS INT RETURN weekday(ts)"
    )
    names = []
    for report, text in report_view_texts(trips, fuel_prices).items():
        names.append(f"{database}.{report}")
        spark.sql(f"CREATE OR REPLACE VIEW {names[-1]} AS {text}")
    return names


def report_sql_views(spark: SparkSession, trips_path: str, prices_path: str, database: str = REPORTS) -> DataFrame:
    """Publishes the report views over the stored tables and returns (view_name, row_count), in SQL over the views."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    trips, prices = f"{database}.{TRIP_TABLE}", f"{database}.{PRICE_TABLE}"
    attach_table(spark, trips, trips_path)
    attach_table(spark, prices, prices_path)
    names = publish_report_views(spark, database, trips, prices)
    counts = (f"SELECT '{n.split('.')[-1]}' AS view_name, count(*) AS row_count FROM {n}" for n in names)
    return spark.sql(" UNION ALL ".join(counts))


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows after, rows without an equal row before, and rows before without an equal row after.

    Equal rows of both sides are summed in one grouping, +1 after and -1 before.
    """
    both = after.withColumn("_side", F.lit(1)).unionByName(before.withColumn("_side", F.lit(-1)))
    surplus = both.groupBy(*after.columns).agg(
        F.count_if(F.col("_side") == 1).alias("_after"), F.sum("_side").alias("_more")
    )
    return surplus.agg(
        F.coalesce(F.sum("_after"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.greatest("_more", F.lit(0))), F.lit(0)).alias("added_rows"),
        F.coalesce(F.sum(F.greatest(-F.col("_more"), F.lit(0))), F.lit(0)).alias("removed_rows"),
    )


def _location(spark: SparkSession, table: str) -> str:
    """The folder that a catalog table's files are in."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def _stored_summaries(spark: SparkSession, trip_table: str, table_prefix: str) -> dict[str, DataFrame] | None:
    """The report sums of an earlier refresh, unless the trip table has changed since."""
    tables = {name: f"{table_prefix}{name}" for name in summaries.TABLES}
    if not all(spark.catalog.tableExists(t) for t in tables.values()):
        return None
    stored = {name: spark.read.parquet(_location(spark, t)) for name, t in tables.items()}
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {tables[summaries.TABLES[0]]}").collect())
    trips = stored[summaries.TABLES[0]].agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0]
    same_files = properties.get(SUMMED_FILES) == _location(spark, trip_table)
    return stored if same_files and trips == spark.table(trip_table).count() else None


def _replaced_trips(trips: DataFrame, delivered: DataFrame) -> DataFrame:
    """What merging the feed changes: stored trips that go count -1, delivered ones +1."""
    latest = latest_feed_versions(delivered)
    columns = summaries.SOURCE_COLUMNS
    gone = trips.join(latest.select("trip_id"), "trip_id", "left_semi").select(*columns, F.lit(-1).alias(summaries.WEIGHT))
    return gone.unionByName(latest.select(*columns, F.lit(1).alias(summaries.WEIGHT)))


def refresh_reports_from_feed(
    spark: SparkSession, trip_table: str, feed_lines: DataFrame, fuel_prices: DataFrame, table_prefix: str
) -> DataFrame:
    """Takes a delivered feed into ``trip_table`` and brings the stored reports up to date.

    The reports are made from sums that are stored beside them (see ``summaries``). The
    first refresh sums up the whole trip table, as does one after something else wrote
    to it; later ones correct the sums by the trips that the feed replaces and adds.

    Lines that aren't trip records go to the table ``<prefix>quarantine``. Each report
    is written as the next version beside the current one, and the table
    ``<prefix><report>`` is then pointed at it, so readers never see half a report.
    Returns per report its rows and how many were added and removed; a second run
    with the same feed changes nothing.
    """
    folder = fresh_dir(spark, "report-versions")

    def written(tables: dict[str, DataFrame], version: str) -> dict[str, DataFrame]:
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{version}/{name}")
        return {name: spark.read.parquet(f"{folder}/{version}/{name}") for name in tables}

    ingest_feed(feed_lines, f"{folder}/feed")
    read_quarantine(spark, f"{folder}/feed/kind=quarantine").write.parquet(f"{folder}/quarantine")
    attach_table(spark, f"{table_prefix}quarantine", f"{folder}/quarantine")
    delivered = read_ingested_trips(spark, f"{folder}/feed/kind=trip")

    before = _stored_summaries(spark, trip_table, table_prefix)
    if before is None:
        before = written(summaries.summarised(spark.table(trip_table)), "sums-before")
        merged = merge_feed_into_table(spark, trip_table, delivered, f"{folder}/trips")
        after = written(summaries.summarised(merged), "sums")
    else:
        changes = written({"changes": _replaced_trips(spark.table(trip_table), delivered)}, "feed-changes")["changes"]
        after = written(summaries.corrected(before, changes), "sums")
        merge_feed_into_table(spark, trip_table, delivered, f"{folder}/trips")
    for name in summaries.TABLES:
        attach_table(spark, f"{table_prefix}{name}", f"{folder}/sums/{name}")
    files = _location(spark, trip_table)
    spark.sql(f"ALTER TABLE {table_prefix}{summaries.TABLES[0]} SET TBLPROPERTIES ('{SUMMED_FILES}' = '{files}')")

    reports_now = written({n: build() for n, build in summaries.reports_from(after, fuel_prices).items()}, "reports")
    changes = []
    for name, build in summaries.reports_from(before, fuel_prices).items():
        attach_table(spark, f"{table_prefix}{name}", f"{folder}/reports/{name}")
        found = _changes(build(), reports_now[name])
        changes.append(found.select(F.lit(name).alias("report"), "row_count", "added_rows", "removed_rows"))
    return reduce(DataFrame.unionAll, changes)
