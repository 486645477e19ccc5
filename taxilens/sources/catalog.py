"""Catalog tables over delivered text, and partitioned columnar storage.

`load_trip_table` keeps the trip table as a managed catalog table over
';'-separated text: it is dropped (which deletes its files), recreated,
given the 12-hour AM/PM timestamp pattern, and the rows of every delivered
file are appended, typed by the same parser as the feed ingest. A rerun
therefore yields the same table.

`write_trips_partitioned` stores trips as Parquet under year=/month=
folders with dynamic partition overwrite, so a write replaces only the
months it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.schema import TRIP_COLUMNS, TRIP_FIELDS
from taxilens.sources import feed

#: About 200 MB of stored trips.
ROWS_PER_TASK = 2_000_000

TIMESTAMP_PATTERN = "M/d/yyyy h:mm:ss a"

# Options of the delivered trip text: ';' between fields, double quotes
# around fields that hold ';', doubled quotes inside them, no header, and
# text kept exactly (Spark's CSV writer trims white space unless told not to).
TEXT_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def _ddl() -> str:
    return ", ".join(f"`{name}` {dtype.simpleString()}" for name, dtype in TRIP_FIELDS)


def _options_sql(options: dict[str, str]) -> str:
    return ", ".join(f"'{k}' = '{v}'" if "'" not in v else f"'{k}' = \"{v}\"" for k, v in options.items())


def read_trip_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Delivered trip files, every line that isn't blank as one typed trip row."""
    return feed.permissive_rows(spark.read.text(paths, lineSep="\n").withColumnRenamed("value", "line"))


def load_trip_table(spark: SparkSession, table: str, files: str | list[str]) -> DataFrame:
    """Drops, recreates and reloads the catalog trip table from `files`."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({_ddl()}) USING csv OPTIONS ({_options_sql(TEXT_OPTIONS)})")
    spark.sql(
        f"ALTER TABLE {table} SET SERDEPROPERTIES ('timestampNTZFormat' = '{TIMESTAMP_PATTERN}')"
    )
    spark.sql(f"REFRESH TABLE {table}")
    read_trip_text(spark, files).select(*TRIP_COLUMNS).write.insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def with_start_partitions(trips: DataFrame) -> DataFrame:
    """The 23 trip columns plus integer year and month of the start."""
    return trips.select(*TRIP_COLUMNS, F.year("start_ts").alias("year"), F.month("start_ts").alias("month"))


def write_trips_partitioned(trips: DataFrame, path: str, tasks: int | None = None) -> None:
    """Writes trips as Parquet partitioned by start year and month, replacing
    only the partitions present in `trips`. NULL starts go to the default
    partition of NULL year and month.

    Rows are range-partitioned on (year, month, trip_id, row position) into
    `tasks` tasks (default: one for every `ROWS_PER_TASK` rows). The bounds
    come from a sample, so a busy month is split over as many tasks as its
    size needs, and the row position (fixed by the input split, so a retried
    task sees the same value) splits even a large group of identical rows.
    Each task writes files for only a few months.
    """
    rows = with_start_partitions(trips).withColumn("_pos", F.monotonically_increasing_id())
    n = tasks or -(-trips.count() // ROWS_PER_TASK) or 1
    (
        rows.repartitionByRange(n, "year", "month", "trip_id", "_pos")
        .drop("_pos")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", ROWS_PER_TASK)
        .partitionBy("year", "month")
        .parquet(path)
    )


def read_trips_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*TRIP_COLUMNS, F.col("year").cast("int"), F.col("month").cast("int"))
