"""Jobs over the delivered trip feed: ingest into a typed trip table with a
quarantine, per-file validation, upsert of the feed into the stored trip
table, late deliveries, lateness buckets and trip ids delivered more than once.

All of them start from `classify_lines`, which deduplicates the raw lines on
(feed_file, line_no) and parses each line once with JVM expressions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.schema import LINEAGE_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from taxilens.sources import feed
from taxilens.storage import fresh_dir

TRIP_KIND = "trip"
QUARANTINE_KIND = "quarantine"
#: Tasks over which the stored rows of one trip id may spread, a power of two.
TRIP_PARTS = 4
#: The filter of changed trip ids has 64 times so many bits, whatever the size of the table.
FILTER_WORDS = 1 << 20


def ingest_feed(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Parses the feed once and writes the typed trip table and the
    quarantine as the two partitions of one output folder, in one job.

    Returns the folders of the trip table and of the quarantine.
    """
    classified = feed.classify_lines(lines)
    is_trip = F.col("reason").isNull()
    out = classified.select(
        *feed.typed_trip_columns(F.col("_values"), keep=is_trip),
        *LINEAGE_COLUMNS,
        F.when(~is_trip, F.col("line")).alias("line"),
        "reason",
        F.when(is_trip, F.lit(TRIP_KIND)).otherwise(F.lit(QUARANTINE_KIND)).alias("kind"),
    )
    out.write.mode("overwrite").partitionBy("kind").parquet(out_dir)
    return f"{out_dir}/kind={TRIP_KIND}", f"{out_dir}/kind={QUARANTINE_KIND}"


def read_kind(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The rows of one kind under an ingest's output folder; none where the feed had no such line."""
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA]
    lineage = ["feed_file string", "line_no bigint", "received_at timestamp_ntz"]
    schema = ", ".join([*columns, *lineage, "line string", "reason string", "kind string"])
    return spark.read.schema(schema).parquet(out_dir).where(F.col("kind") == kind)


def read_ingested_trips(spark: SparkSession, trips_dir: str) -> DataFrame:
    rows = read_kind(spark, trips_dir.rsplit("/", 1)[0], TRIP_KIND)
    return rows.select(*TRIP_COLUMNS, *LINEAGE_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    rows = read_kind(spark, quarantine_dir.rsplit("/", 1)[0], QUARANTINE_KIND)
    return rows.select(*LINEAGE_COLUMNS, "line", "reason")


def ingest_trip_feed(spark: SparkSession, lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Writes the typed trip table and quarantine, returns the trip table."""
    out_dir = out_dir or fresh_dir(spark, "feed-ingest")
    trips_dir, _ = ingest_feed(lines, out_dir)
    return read_ingested_trips(spark, trips_dir)


def feed_validation_summary(lines: DataFrame) -> DataFrame:
    """Per feed file: distinct lines, accepted and rejected lines, header and
    field-count rejects, exact repeated rows and unparseable field values."""
    c = feed.classify_lines(lines)
    ok = F.col("reason").isNull()
    return c.groupBy("feed_file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, F.lit(1))).alias("accepted"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
        F.count(F.when(F.col("reason") == F.lit("header"), F.lit(1))).alias("header_lines"),
        F.count(F.when(F.col("reason") == F.lit("field_count"), F.lit(1))).alias("field_count_lines"),
        F.sum(F.col("_copies") - F.lit(1)).cast("bigint").alias("repeated_rows"),
        F.coalesce(
            F.sum(F.when(ok, feed.unparsed_field_count(F.col("_values")))), F.lit(0)
        ).cast("bigint").alias("unparsed_fields"),
    )


def latest_feed_versions(feed_rows: DataFrame) -> DataFrame:
    """One row per trip id: its feed version with the greatest received_at,
    then feed_file, then line_no. `max_by` combines map-side, so a trip id
    delivered many times never gathers all of its versions in one place."""
    order = F.struct("received_at", "feed_file", "line_no")
    latest = feed_rows.groupBy("trip_id").agg(
        F.max_by(F.struct(*TRIP_COLUMNS), order).alias("_row")
    )
    return latest.select("_row.*")


def distinct_by_trip(trips: DataFrame) -> DataFrame:
    """The distinct trip rows, spread by trip id and ``_part``.

    Joins on these two need no further shuffle of the rows. The parts divide a trip id
    that carries a large share of the rows.
    """
    part = F.xxhash64("taxi_id", "start_ts", "trip_total").bitwiseAND(F.lit(TRIP_PARTS - 1))
    return trips.select(*TRIP_COLUMNS, part.alias("_part")).repartition("trip_id", "_part").distinct()


def in_all_parts(trip_ids: DataFrame, *more: str) -> DataFrame:
    """Each trip id, and the columns ``more``, with every ``_part`` that its rows can have."""
    return trip_ids.select("trip_id", *more, F.explode(F.array(*(F.lit(p).cast("bigint") for p in range(TRIP_PARTS)))).alias("_part"))


def merge_feed(trips: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """The trip table after upserting the feed by trip id: each fed trip id
    holds exactly its latest feed version, other trip ids keep their distinct
    stored rows. Applying it again with the same feed changes nothing.

    Stored rows are shuffled once, both to drop exact repeats and to leave out
    fed trip ids. Latest feed versions come from a `max_by` aggregate that
    combines map-side.
    """
    return _upserted(trips, latest_feed_versions(feed_rows))


def _upserted(trips: DataFrame, latest: DataFrame) -> DataFrame:
    kept = distinct_by_trip(trips).join(in_all_parts(latest), ["trip_id", "_part"], "left_anti")
    return kept.select(*TRIP_COLUMNS).unionByName(latest.select(*TRIP_COLUMNS))


def _filter_word(trip: Column) -> Column:
    return F.pmod(F.shiftright(trip, 6), F.lit(FILTER_WORDS))


def _filter_bit(trip: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(trip, F.lit(64)).cast("int"))


def _id_filter(hashed: DataFrame) -> DataFrame:
    """A filter (word, bits) that trips pass whose hashed trip id is in the column ``id``."""
    trip = F.col("id")
    return hashed.groupBy(_filter_word(trip).alias("word")).agg(F.bit_or(_filter_bit(trip)).alias("bits"))


def _changed_trips(trips: DataFrame, latest: DataFrame) -> DataFrame:
    """A filter (word, bits) that the trip ids pass whose rows change when the latest feed versions are upserted.

    It is empty if the trips hold the feed already. Rows are compared by 128 bits of
    hashes, so that only these are shuffled.
    """
    # Hashes pass over nulls, so which columns are null is hashed too.
    values = [*TRIP_COLUMNS, *(F.col(c).isNull() for c in TRIP_COLUMNS)]
    row = [F.xxhash64("trip_id").alias("id"), F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b")]
    stored = trips.select(*row, F.lit(False).alias("fed"))
    versions = (
        stored.union(latest.select(*row, F.lit(True)))
        .groupBy("id", "a", "b")
        .agg(F.count_if(~F.col("fed")).alias("copies"), F.bool_or("fed").alias("fed"))
    )
    changed = versions.groupBy("id").agg(
        F.max("copies").alias("most"), F.min("copies").alias("least"), F.bool_or("fed").alias("fed"), F.count("*").alias("rows")
    ).where("most > 1 OR least = 0 OR (fed AND rows > 1)")
    return _id_filter(changed)


def _passing(rows: DataFrame, changed: DataFrame, passes: bool) -> DataFrame:
    """The trip rows whose trip id passes the filter, or those whose id doesn't."""
    trip = F.xxhash64("trip_id")
    found = F.coalesce(F.col("bits").bitwiseAND(_filter_bit(trip)) != 0, F.lit(False))
    with_bits = rows.withColumn("word", _filter_word(trip)).join(F.broadcast(changed), "word", "left")
    return with_bits.where(found if passes else ~found).select(*TRIP_COLUMNS)


def split_shared(trips: DataFrame, trip_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trip rows whose trip id other rows or ``trip_ids`` have too, and the rows that are alone with theirs.

    Only the first have to be shuffled to find repeats and replaced rows. A few rows that
    are alone may be among them. Hashed ids are all that is shuffled to tell them apart.
    """
    hashed = F.xxhash64("trip_id").alias("id")
    shared = _id_filter(trips.select(hashed).union(trip_ids.select(hashed)).groupBy("id").count().where("count > 1"))
    return _passing(trips, shared, True), _passing(trips, shared, False)


def merge_feed_into_table(spark: SparkSession, table: str, feed_rows: DataFrame, version_dir: str) -> DataFrame:
    """Upserts the feed into the catalog table `table`.

    The merged rows are written once, to the new folder `version_dir`, and the
    table is then pointed at it. Only trips that may change are shuffled for
    this, the others are copied. A run that fails before that leaves the table
    as it was; the files of the version before stay where they are. A table that
    holds the feed already stays as it is.
    """
    versions, filter_dir = fresh_dir(spark, "feed-versions"), fresh_dir(spark, "changed-trips")
    latest_feed_versions(feed_rows).write.parquet(versions)
    latest, trips = spark.read.schema(TRIP_SCHEMA).parquet(versions), spark.table(table)
    _changed_trips(trips, latest).write.parquet(filter_dir)
    changed = spark.read.schema("word long, bits long").parquet(filter_dir)  # at most FILTER_WORDS rows
    if changed.isEmpty():
        return trips
    merged = _upserted(_passing(trips, changed, True), _passing(latest, changed, True))
    merged.unionByName(_passing(trips, changed, False)).write.parquet(version_dir)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{version_dir}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def late_feed_trips(feed_rows: DataFrame, allowed_lateness: timedelta = timedelta(days=7)) -> DataFrame:
    """Delivered trips that arrived more than `allowed_lateness` after they
    started, with their lateness in whole hours."""
    limit = F.col("received_at") - F.make_dt_interval(
        days=F.lit(allowed_lateness.days), secs=F.lit(allowed_lateness.seconds)
    )
    return feed_rows.where(F.col("start_ts").isNotNull() & (F.col("start_ts") < limit)).select(
        "feed_file", "line_no", "trip_id", "start_ts", "received_at",
        F.timestamp_diff("HOUR", F.col("start_ts"), F.col("received_at")).alias("lateness_hours"),
    )


_HOUR_US = 3_600_000_000


def feed_lag_buckets(feed_rows: DataFrame) -> DataFrame:
    """Per arrival month, delivered trips by lateness bucket."""
    lag = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("received_at"))
    day, week, sixty = 24 * _HOUR_US, 7 * 24 * _HOUR_US, 60 * 24 * _HOUR_US

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return (
        feed_rows.where(F.col("start_ts").isNotNull())
        .select(F.year("received_at").alias("year"), F.month("received_at").alias("month"), lag.alias("_lag"))
        .groupBy("year", "month")
        .agg(
            n(F.col("_lag") < F.lit(0)).alias("ahead"),
            n((F.col("_lag") >= F.lit(0)) & (F.col("_lag") < F.lit(day))).alias("within_day"),
            n((F.col("_lag") >= F.lit(day)) & (F.col("_lag") < F.lit(week))).alias("within_week"),
            n((F.col("_lag") >= F.lit(week)) & (F.col("_lag") < F.lit(sixty))).alias("within_60_days"),
            n(F.col("_lag") >= F.lit(sixty)).alias("later"),
        )
    )


def duplicate_feed_trips(feed_rows: DataFrame) -> DataFrame:
    """Trip ids delivered on two or more feed lines: lines, distinct
    versions and the first and last arrival."""
    versions = feed_rows.groupBy(*TRIP_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    return (
        versions.groupBy("trip_id")
        .agg(
            F.sum("_n").cast("bigint").alias("lines"),
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("first_received"),
            F.max("_last").alias("last_received"),
        )
        .where(F.col("lines") >= F.lit(2))
    )
