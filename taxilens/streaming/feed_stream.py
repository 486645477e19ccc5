"""Continuous ingest and aggregation of delivered trip-feed lines.

The input is a stream of raw feed lines (feed_file, line_no, received_at,
line) in arrival order, for example `spark.readStream.parquet(folder)` over
a folder that receives one file per delivery.

Common shape of every job:

* Repeated rows of one line are dropped by (feed_file, line_no), whenever they
  come; no delivery is too late to be counted.
* Lines are parsed with the same JVM expressions as the batch ingest. This is part
  of the stream's own plan, which is built once, so a `foreachBatch` writer gets typed
  rows and no micro-batch has to put the parser's expressions together again.
* Writers are idempotent per batch id: a batch writes only into folders
  named after its own id, overwriting them, so a batch replayed after a
  failure or a restart from the checkpoint replaces its earlier partial
  output instead of adding to it. Together with the checkpointed source
  offsets this gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxilens.functions import floor_minutes, present
from taxilens.plans.feeds import QUARANTINE_KIND, TRIP_KIND, read_kind
from taxilens.schema import LINEAGE_COLUMNS, TRIP_COLUMNS
from taxilens.sources import feed

BATCH = "batch_id"
DEFAULT_LATENESS = timedelta(days=7)
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: For clusters whose executors haven't all registered when a stream starts.
LEAST_STATE_PARTITIONS = 8


def distinct_lines(lines: DataFrame) -> DataFrame:
    """The stream with repeated (feed_file, line_no) rows dropped, in whatever order deliveries come.

    There is no watermark: it would make Spark discard whole deliveries that arrive
    long after newer ones. The state holds one key per line instead, and belongs in
    the RocksDB state store.
    """
    return lines.dropDuplicates(["feed_file", "line_no"])


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Writes one micro-batch's rows under `path/.../batch_id=<id>`,
    replacing whatever an earlier attempt of the same batch wrote there."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or []), BATCH)
        .parquet(path)
    )


@contextmanager
def _state_sized_to_cluster(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in about as many partitions as tasks run at once.

    Each micro-batch reads and commits every partition of the state, however few lines it
    brings, and adaptive execution can't merge these as it does for other shuffles. A
    restarted stream keeps the number in its checkpoint.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    at_once = max(spark.sparkContext.defaultParallelism, LEAST_STATE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(before), at_once)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def _start(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str, trigger: dict | None,
    output_mode: str = "append",
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
    if trigger:
        writer = writer.trigger(**trigger)
    with _state_sized_to_cluster(stream.sparkSession):  # the query copies the settings when it starts
        return writer.start()


@contextmanager
def _kept(batch: DataFrame) -> Iterator[DataFrame]:
    """The batch, kept while several tables are written from it."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def _distinct_trips(lines: DataFrame) -> DataFrame:
    """The stream's typed trips, each line once."""
    return feed.accepted_trips(feed.classify_rows(distinct_lines(lines)))


# Feed ingest --------------------------------------------------------------


def start_feed_ingest(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Appends parsed trips to `out_dir/kind=trip` and rejected lines with
    their reason to `out_dir/kind=quarantine` as the stream advances."""

    is_trip = F.col("reason").isNull()
    parsed = feed.classify_rows(distinct_lines(lines)).select(
        *feed.typed_trip_columns(F.col("_values"), keep=is_trip),
        *LINEAGE_COLUMNS,
        F.when(~is_trip, F.col("line")).alias("line"),
        "reason",
        F.when(is_trip, F.lit(TRIP_KIND)).otherwise(F.lit(QUARANTINE_KIND)).alias("kind"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id, ["kind"])

    return _start(parsed, handle, checkpoint_dir, trigger)


def read_ingested_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_kind(spark, out_dir, TRIP_KIND).select(*TRIP_COLUMNS, *LINEAGE_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_kind(spark, out_dir, QUARANTINE_KIND).select(*LINEAGE_COLUMNS, "line", "reason")


# Windowed counts with a lateness limit -----------------------------------------


def _on_time(rows: DataFrame, allowed_lateness: timedelta) -> tuple[DataFrame, DataFrame]:
    limit = F.col("received_at") - F.make_dt_interval(
        days=F.lit(allowed_lateness.days), secs=F.lit(allowed_lateness.seconds)
    )
    late = F.col("start_ts").isNotNull() & (F.col("start_ts") < limit)
    return rows.where(F.col("start_ts").isNotNull() & ~late), rows.where(late)


def slot_start(ts: str = "start_ts", minutes: int = 15):
    """The timestamp floored to a `minutes` boundary of its hour."""
    return floor_minutes(ts, minutes)


def start_trip_counts_by_slot(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None,
    allowed_lateness: timedelta = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Per micro-batch trip counts per (pickup_region, 15-minute slot) go to
    `out_dir/counts`; too-late rows go to `out_dir/late`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _kept(batch) as rows:
            kept, late = _on_time(rows, allowed_lateness)
            counts = (
                kept.where(present("pickup_region"))
                .groupBy("pickup_region", slot_start().alias("slot_start"))
                .agg(F.count(F.lit(1)).alias("trips"))
            )
            write_batch(counts, f"{out_dir}/counts", batch_id)
            write_batch(late, f"{out_dir}/late", batch_id)

    return _start(_distinct_trips(lines), handle, checkpoint_dir, trigger)


def read_trip_counts_by_slot(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals over every micro-batch's counts."""
    return (
        spark.read.parquet(f"{out_dir}/counts")
        .groupBy("pickup_region", "slot_start")
        .agg(F.sum("trips").cast("bigint").alias("trips"))
    )


def read_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/late").drop(BATCH)


def start_hourly_revenue_by_company(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None,
    allowed_lateness: timedelta = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Per micro-batch trips and revenue per (company, start hour)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _kept(batch) as rows:
            kept, late = _on_time(rows, allowed_lateness)
            totals = (
                kept.where(present("company"))
                .groupBy("company", floor_minutes("start_ts").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_total").alias("revenue"))
            )
            write_batch(totals, f"{out_dir}/totals", batch_id)
            write_batch(late, f"{out_dir}/late", batch_id)

    return _start(_distinct_trips(lines), handle, checkpoint_dir, trigger)


def read_hourly_revenue_by_company(spark: SparkSession, out_dir: str) -> DataFrame:
    return (
        spark.read.parquet(f"{out_dir}/totals")
        .groupBy("company", "hour_start")
        .agg(F.sum("trips").cast("bigint").alias("trips"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    )


# First arrival of each trip id -------------------------------------------


def _first_lines(accepted: DataFrame) -> DataFrame:
    """Each trip id's first line of the batch in which the id is new.

    The state is one line per trip id and the times of the first and the latest batch
    that brought the id, so a batch touches the ids it brings and no earlier output.
    An id is new while both times are the same; a replayed batch keeps its time.
    """
    first = F.min(F.struct("received_at", "feed_file", "line_no", "line"))
    return (
        accepted.withColumn("_batch_time", F.current_timestamp())
        .groupBy("trip_id")
        .agg(first.alias("_first"), F.min("_batch_time").alias("_since"), F.max("_batch_time").alias("_latest"))
        .where(F.col("_since") == F.col("_latest"))
        .select("_first.*")
    )


def start_first_arrivals(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Appends each trip id's first accepted row (least received_at, then
    feed_file, then line_no) the first time the id is seen.

    Repeated lines need no state of their own here: a repeat brings a known trip id.
    """
    accepted = feed.classify_rows(lines).where(F.col("reason").isNull())
    trip_id = feed.typed_trip_columns(F.col("_values"))[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    first = _first_lines(accepted.select(trip_id, *LINEAGE_COLUMNS, "line"))
    return _start(feed.accepted_trips(feed.classify_rows(first)), handle, checkpoint_dir, trigger, "update")


def read_first_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*TRIP_COLUMNS, *LINEAGE_COLUMNS)


# Full tables rewritten per batch ------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


VERSION = "version"


def version_dir(table_dir: str, version: int) -> str:
    return f"{table_dir}/{VERSION}={version:010d}"


def latest_version(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    """The greatest complete version of a versioned table (a version folder
    with Spark's success marker), optionally below a bound."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith(f"{VERSION}="):
            continue
        v = int(name.split("=", 1)[1])
        if below is not None and v >= below:
            continue
        if fs.exists(status.getPath().suffix("/_SUCCESS")) and (best is None or v > best):
            best = v
    return best


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    v = latest_version(spark, table_dir)
    if v is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.parquet(version_dir(table_dir, v))


def start_region_running_counts(
    lines: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Keeps the full (pickup_region, trips, last_received) table over
    everything delivered so far; batch k writes version k+1 from version k."""
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        inc = batch.where(present("pickup_region")).groupBy("pickup_region").agg(
            F.count(F.lit(1)).alias("trips"), F.max("received_at").alias("last_received")
        )
        prev_v = latest_version(spark, table_dir, below=batch_id + 1)
        if prev_v is not None:
            prev = spark.read.parquet(version_dir(table_dir, prev_v))
            inc = (
                prev.unionByName(inc)
                .groupBy("pickup_region")
                .agg(F.sum("trips").cast("bigint").alias("trips"), F.max("last_received").alias("last_received"))
            )
        inc.write.mode("overwrite").parquet(version_dir(table_dir, batch_id + 1))

    return _start(_distinct_trips(lines), handle, checkpoint_dir, trigger)


# The stored trip table: a base and what came since --------------------------

_FEED_VERSION = "_feed_version"
_FEED_VERSION_TYPE = "struct<received_at:timestamp_ntz,feed_file:string,line_no:bigint>"
#: The changes are merged into a new base once they take this share of its bytes.
COMPACT_AT = 0.25
NO_LIMIT = 1 << 62


def init_versioned_trips(trips: DataFrame, table_dir: str) -> None:
    """Writes the stored trip table's starting version 0; its rows carry no
    feed version."""
    trips.select(*TRIP_COLUMNS).withColumn(_FEED_VERSION, F.lit(None).cast(_FEED_VERSION_TYPE)).write.mode(
        "overwrite"
    ).parquet(version_dir(table_dir, 0))


def _newest(rows: DataFrame) -> DataFrame:
    """One row per trip id: the one with the greatest feed version."""
    return rows.groupBy("trip_id").agg(
        F.max_by(F.struct(*TRIP_COLUMNS, _FEED_VERSION), _FEED_VERSION).alias("_r")
    ).select("_r.*")


def upsert_versions(untouched: DataFrame, delivered: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merges delivered rows into a stored table that remembers which feed
    version each upserted trip holds: a trip id takes the newest delivered row
    only if it is newer than the version it already holds.

    The table is given and returned as two parts: rows that no delivery has replaced, and
    delivered trips, one row per trip id. Only the second can hold a version to compare.
    """
    incoming = _newest(rows)
    held = delivered.select("trip_id", F.col(_FEED_VERSION).alias("_held"))
    winners = incoming.join(held, "trip_id", "left").where(
        F.col("_held").isNull() | (F.col(_FEED_VERSION) > F.col("_held"))
    ).drop("_held")
    kept = delivered.join(winners.select("trip_id"), "trip_id", "left_anti")
    return untouched.join(rows.select("trip_id"), "trip_id", "left_anti"), kept.unionByName(winners)


def _delivered_dir(table_dir: str, version: int) -> str:
    """The delivered trips of a base version; its own folder has the other rows."""
    return version_dir(f"{table_dir}/delivered", version)


def _changes_dir(table_dir: str) -> str:
    return f"{table_dir}/changes"


def _stored_bytes(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def _current(spark: SparkSession, table_dir: str, batches: int) -> tuple[DataFrame, DataFrame, int]:
    """The stored table after the first ``batches`` micro-batches, and the base version it starts from.

    The table comes in the two parts of ``upsert_versions``. Base version v holds batches
    0 to v - 1; later ones lie in the changes.
    """
    base = latest_version(spark, table_dir, below=batches + 1)
    if base is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    untouched = spark.read.parquet(version_dir(table_dir, base))
    if _exists(spark, _delivered_dir(table_dir, base)):
        delivered = spark.read.schema(untouched.schema).parquet(_delivered_dir(table_dir, base))
    elif base == 0:
        delivered = untouched.limit(0)
    else:  # a base written before its delivered trips had a folder of their own
        whole, is_delivered = untouched, F.col(_FEED_VERSION).isNotNull()
        untouched, delivered = whole.where(~is_delivered), whole.where(is_delivered)
    if not _exists(spark, _changes_dir(table_dir)):
        return untouched, delivered, base
    since = (F.col(BATCH) >= base) & (F.col(BATCH) < batches)
    schema = f"{untouched._jdf.schema().toDDL()}, {BATCH} bigint"
    changes = spark.read.schema(schema).parquet(_changes_dir(table_dir)).where(since).drop(BATCH)
    return *upsert_versions(untouched, delivered, changes), base


def start_trip_upsert(
    lines: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Merges each micro-batch into the stored trip table.

    A batch writes only its own trips, in their newest version, to
    ``changes/batch_id=<id>``; readers put them in place of the base's rows. Once the
    changes since the last base take ``COMPACT_AT`` of its bytes, the batch also writes a
    new base, so that what is written stays in proportion to what arrives. A replayed
    batch writes the same files again.
    """
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = F.struct("received_at", "feed_file", "line_no").alias(_FEED_VERSION)
        write_batch(_newest(batch.select(*TRIP_COLUMNS, version)), _changes_dir(table_dir), batch_id)
        untouched, delivered, base = _current(spark, table_dir, batch_id + 1)
        if base > batch_id:
            return  # an earlier attempt of this batch got that far
        waiting = sum(
            _stored_bytes(spark, f"{_changes_dir(table_dir)}/{BATCH}={b}") for b in range(base, batch_id + 1)
        )
        folders = version_dir(table_dir, base), _delivered_dir(table_dir, base)
        if waiting >= COMPACT_AT * sum(_stored_bytes(spark, f) for f in folders):
            # The base counts as complete once its own folder is, so that comes last.
            delivered.write.mode("overwrite").parquet(_delivered_dir(table_dir, batch_id + 1))
            untouched.write.mode("overwrite").parquet(version_dir(table_dir, batch_id + 1))

    return _start(_distinct_trips(lines), handle, checkpoint_dir, trigger)


def read_stored_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored trip table after all batches written so far: exact repeats
    among rows never touched by the feed collapse to one."""
    untouched, delivered, _ = _current(spark, table_dir, NO_LIMIT)
    return untouched.select(*TRIP_COLUMNS).distinct().unionByName(delivered.select(*TRIP_COLUMNS))
