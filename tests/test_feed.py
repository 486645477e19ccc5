import duckdb
import pytest
from pyspark.sql import functions as F

from taxilens.sources import feed
from tests.conftest import normalized, sf_dir
from tests import feed_model


def _distinct_lines(root):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT feed_file, line_no, received_at, line FROM read_parquet('{root}/trip_feed_lines.parquet')"
    ).fetchall()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_parse_matches_line_model(spark, sf):
    root = sf_dir(sf)
    lines = spark.read.parquet(f"{root}/trip_feed_lines.parquet")
    got_ok = normalized([tuple(r) for r in feed.parse_feed(lines).collect()])
    got_bad = normalized([tuple(r) for r in feed.quarantine_feed(lines).collect()])
    want_ok, want_bad = [], []
    for f, n, rec, line in _distinct_lines(root):
        reason, fields = feed_model.classify(line)
        if reason is None:
            want_ok.append(tuple(feed_model.typed_row(fields)) + (f, n, rec))
        else:
            want_bad.append((f, n, rec, line, reason))
    want_ok, want_bad = normalized(want_ok), normalized(want_bad)
    assert len(got_bad) == len(want_bad)
    assert got_bad == want_bad
    assert len(got_ok) == len(want_ok)
    for g, w in zip(got_ok, want_ok):
        assert g == w


def test_quote_and_number_edges(spark):
    # Made-up feed lines for the test.
    base = ["id1", "taxi", "03/04/2019 05:15:00 PM", "03/10/2019 02:15:00 AM", "1,345.98", "12.5O"]
    rest = ["" for _ in range(17)]
    good = ";".join(base + rest)
    quoted = ";".join(base + rest[:10] + ['"Sun; ""Moon"" Cab"'] + rest[11:])
    unclosed = ";".join(base + rest[:10] + ['"Sun; Moon'] + rest[11:])
    rows = [
        ("f", 1, good + "\r"),
        ("f", 2, quoted),
        ("f", 3, unclosed),
        ("f", 4, "\r"),
        ("f", 5, "   "),
        ("f", 6, ";" * 22),
        ("f", 7, "Trip ID;Taxi ID"),
        ("f", 8, good + ";extra"),
    ]
    df = spark.createDataFrame(rows, "feed_file string, line_no long, line string").withColumn(
        "received_at", F.lit("2019-03-11 00:00:00").cast("timestamp_ntz")
    )
    c = {r["line_no"]: r for r in feed.classify_lines(df).collect()}
    assert [c[i]["reason"] for i in range(1, 9)] == [
        None, None, "unclosed_quote", "blank", "field_count", "missing_trip_id", "header", "field_count",
    ]
    parsed = {r["line_no"]: r for r in feed.parse_feed(df).collect()}
    assert str(parsed[1]["trip_seconds"]) == "1345.98"
    assert parsed[1]["trip_miles"] is None
    assert parsed[1]["end_ts"].hour == 2
    assert parsed[2]["company"] == 'Sun; "Moon" Cab'


def _model_feed(root):
    """(accepted rows as dicts, rejected tuples, copies per line) from the line model."""
    con = duckdb.connect()
    raw = con.execute(
        f"SELECT feed_file, line_no, received_at, line, count(*) FROM read_parquet('{root}/trip_feed_lines.parquet') GROUP BY ALL"
    ).fetchall()
    from taxilens.schema import TRIP_COLUMNS
    acc, rej = [], []
    for f, n, rec, line, copies in raw:
        reason, fields = feed_model.classify(line)
        if reason is None:
            row = dict(zip(TRIP_COLUMNS, feed_model.typed_row(fields)))
            row.update(feed_file=f, line_no=n, received_at=rec, _copies=copies, _fields=fields)
            acc.append(row)
        else:
            rej.append((f, n, rec, line, reason, copies))
    return acc, rej


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_feed_validation_summary_matches_model(spark, sf):
    from collections import defaultdict
    from taxilens.plans import feeds
    from taxilens.schema import TRIP_FIELDS
    root = sf_dir(sf)
    acc, rej = _model_feed(root)
    want = defaultdict(lambda: [None, 0, 0, 0, 0, 0, 0, 0])
    for r in acc:
        w = want[r["feed_file"]]
        w[0] = r["received_at"]; w[1] += 1; w[2] += 1; w[6] += r["_copies"] - 1
        for i, (name, _) in enumerate(TRIP_FIELDS):
            raw = r["_fields"][i]
            if raw != "" and r[name] is None:
                w[7] += 1
    for f, n, rec, line, reason, copies in rej:
        w = want[f]
        w[0] = rec; w[1] += 1; w[3] += 1; w[6] += copies - 1
        w[4] += reason == "header"; w[5] += reason == "field_count"
    want_rows = normalized([(f, *v) for f, v in want.items()])
    lines = spark.read.parquet(f"{root}/trip_feed_lines.parquet")
    got = normalized([tuple(r) for r in feeds.feed_validation_summary(lines).collect()])
    assert got == want_rows


def test_ingest_writes_trip_table_and_quarantine(spark, scratch_dir):
    from taxilens.plans import feeds
    root = sf_dir("sf0.01")
    lines = spark.read.parquet(f"{root}/trip_feed_lines.parquet")
    trips_dir, q_dir = feeds.ingest_feed(lines, f"{scratch_dir}/ingest")
    written = feeds.read_ingested_trips(spark, trips_dir)
    assert normalized([tuple(r) for r in written.collect()]) == normalized(
        [tuple(r) for r in feed.parse_feed(lines).collect()]
    )
    q = feeds.read_quarantine(spark, q_dir)
    assert normalized([tuple(r) for r in q.collect()]) == normalized(
        [tuple(r) for r in feed.quarantine_feed(lines).collect()]
    )
    distinct = lines.select("feed_file", "line_no").distinct().count()
    assert written.count() + q.count() == distinct


def _render(c, dtype):
    """Delivered-file text of one typed trip column."""
    from pyspark.sql import types as T
    col = F.col(c)
    if isinstance(dtype, T.StringType):
        needs_quotes = col.contains(";") | col.contains('"')
        return F.when(needs_quotes, F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(col)
    if isinstance(dtype, T.TimestampNTZType):
        h = F.hour(col)
        two = lambda x: F.lpad(x.cast("string"), 2, "0")
        return F.concat(
            two(F.month(col)), F.lit("/"), two(F.dayofmonth(col)), F.lit("/"), F.year(col).cast("string"), F.lit(" "),
            two(((h + 11) % 12) + 1), F.lit(":"), two(F.minute(col)), F.lit(":"), two(F.second(col)), F.lit(" "),
            F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM")),
        )
    if isinstance(dtype, T.DecimalType):
        return F.format_number(col, 2)
    return col.cast("string")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_trip_table_round_trips_through_text(spark, sf):
    from taxilens.schema import TRIP_COLUMNS, TRIP_FIELDS
    from pyspark.sql import types as T
    trips = spark.read.parquet(f"{sf_dir(sf)}/taxi_trips.parquet")
    text = F.concat_ws(";", *[F.coalesce(_render(c, t), F.lit("")) for c, t in TRIP_FIELDS])
    lines = trips.select(
        F.lit("roundtrip.csv").alias("feed_file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.lit("2027-01-09 00:00:00").cast("timestamp_ntz").alias("received_at"),
        text.alias("line"),
    )
    back = feed.permissive_rows(lines)
    want = trips.select(*[
        (F.when(F.col(c) != F.lit(""), F.col(c)) if isinstance(t, T.StringType) else F.col(c)).alias(c)
        for c, t in TRIP_FIELDS
    ])
    assert back.columns == TRIP_COLUMNS
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
