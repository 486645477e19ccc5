import os
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from taxilens import jobs
from taxilens.plans import feeds
from taxilens.schema import TRIP_COLUMNS, TRIP_SCHEMA
from taxilens.sources import feed
from tests import feed_model
from tests.conftest import normalized, sf_dir


def _accepted(root):
    con = duckdb.connect()
    raw = con.execute(
        f"SELECT DISTINCT feed_file, line_no, received_at, line FROM read_parquet('{root}/trip_feed_lines.parquet')"
    ).fetchall()
    out = []
    for f, n, rec, line in raw:
        reason, fields = feed_model.classify(line)
        if reason is None:
            row = dict(zip(TRIP_COLUMNS, feed_model.typed_row(fields)))
            row.update(feed_file=f, line_no=n, received_at=rec)
            out.append(row)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = sf_dir(request.param)
    return root, _accepted(root)


def test_merge_matches_model(spark, case):
    root, acc = case
    latest = {}
    for r in acc:
        k = (r["received_at"], r["feed_file"], r["line_no"])
        if r["trip_id"] not in latest or k > latest[r["trip_id"]][0]:
            latest[r["trip_id"]] = (k, tuple(r[c] for c in TRIP_COLUMNS))
    stored = duckdb.connect().execute(f"SELECT DISTINCT * FROM read_parquet('{root}/taxi_trips.parquet')").fetchall()
    want = [row for row in stored if row[0] not in latest] + [v for _, v in latest.values()]
    got = jobs.merge_feed_into_trips(spark, root)
    assert normalized([tuple(r) for r in got.collect()]) == normalized(want)
    again = feeds.merge_feed(got, feed.parse_feed(spark.read.parquet(f"{root}/trip_feed_lines.parquet")))
    assert again.count() == len(want) and again.exceptAll(got).count() == 0


def test_late_trips_match_model(spark, case):
    root, acc = case
    want = [
        (r["feed_file"], r["line_no"], r["trip_id"], r["start_ts"], r["received_at"],
         int((r["received_at"] - r["start_ts"]) // timedelta(hours=1)))
        for r in acc
        if r["start_ts"] is not None and r["start_ts"] < r["received_at"] - timedelta(days=7)
    ]
    got = [tuple(r) for r in jobs.late_feed_trips(spark, root).collect()]
    assert normalized(got) == normalized(want)


def test_lag_buckets_match_model(spark, case):
    root, acc = case
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in acc:
        if r["start_ts"] is None:
            continue
        lag = r["received_at"] - r["start_ts"]
        b = want[(r["received_at"].year, r["received_at"].month)]
        if lag < timedelta(0):
            b[0] += 1
        elif lag < timedelta(days=1):
            b[1] += 1
        elif lag < timedelta(days=7):
            b[2] += 1
        elif lag < timedelta(days=60):
            b[3] += 1
        else:
            b[4] += 1
    got = [tuple(r) for r in jobs.feed_lag_buckets(spark, root).collect()]
    assert normalized(got) == normalized([(y, m, *v) for (y, m), v in want.items()])


def test_duplicate_feed_trips_match_model(spark, case):
    root, acc = case
    by_id = defaultdict(list)
    for r in acc:
        by_id[r["trip_id"]].append(r)
    want = []
    for t, rows in by_id.items():
        if len(rows) >= 2:
            versions = {tuple(feed_model_key(r[c]) for c in TRIP_COLUMNS) for r in rows}
            rec = [r["received_at"] for r in rows]
            want.append((t, len(rows), len(versions), min(rec), max(rec)))
    got = [tuple(r) for r in jobs.duplicate_feed_trips(spark, root).collect()]
    assert normalized(got) == normalized(want)


def feed_model_key(v):
    return repr(v)


def test_run_all_reports_overwrites(spark, case):
    root, _ = case
    first = dict(jobs.run_all_reports(spark, root).collect())
    second = dict(jobs.run_all_reports(spark, root).collect())
    assert first == second and len(first) == 10
    assert first["trips_per_year"] == jobs.trips_per_year(spark, root).count()
    assert spark.table("trip_report_dropoffs_by_pickup").count() == first["dropoffs_by_pickup"]


def _price_sheet_model(root):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT sheet, line_no, line FROM read_parquet('{root}/price_sheet_lines.parquet')"
    ).fetchall()
    by_sheet = defaultdict(list)
    for s, n, line in rows:
        by_sheet[s].append((n, line))
    months = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
    out = {}
    for s, lines in by_sheet.items():
        lines.sort()
        header = lines[0][1].split(";")
        pos = {i: months.index(h.strip().lower()) + 1 for i, h in enumerate(header) if h.strip().lower() in months}
        for n, line in lines[1:]:
            f = line.split(";")
            if not (len(f[0]) == 4 and f[0].isdigit()):
                continue
            for i, m in pos.items():
                cell = f[i] if i < len(f) else ""
                try:
                    price = Decimal(cell).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP) if cell else None
                except Exception:
                    price = None
                key = (s, int(f[0]), m)
                if key not in out or out[key][0] < n:
                    out[key] = (n, price)
    return {k: v[1] for k, v in out.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_price_sheets_match_model(spark, sf):
    root = sf_dir(sf)
    want = _price_sheet_model(root)
    got = {(r["sheet"], r["year"], r["month"]): r["price"] for r in jobs.ingest_price_sheets(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_price_spread_matches_model(spark, sf):
    root = sf_dir(sf)
    sheets = _price_sheet_model(root)
    months = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
    regular = {}
    for row in duckdb.connect().execute(f"SELECT * FROM read_parquet('{root}/fuel_prices.parquet')").df().to_dict("records"):
        for i, m in enumerate(months):
            v = row[m]
            if v == v and v is not None:
                regular[(int(row["year"]), i + 1)] = Decimal(repr(v)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    want = [
        (s, y, m, p - regular[(y, m)], float(p) / float(regular[(y, m)]))
        for (s, y, m), p in sheets.items()
        if p is not None and (y, m) in regular
    ]
    got = [tuple(r) for r in jobs.price_spread_by_month(spark, root).collect()]
    assert normalized(got) == normalized(want)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_company_name_variants_match_model(spark, sf):
    root = sf_dir(sf)
    rows = duckdb.connect().execute(
        f"SELECT company, count(*) FROM read_parquet('{root}/taxi_trips.parquet') WHERE company IS NOT NULL AND company <> '' GROUP BY 1"
    ).fetchall()
    groups = defaultdict(lambda: [set(), 0])
    for c, n in rows:
        key = " ".join(unicodedata.normalize("NFC", c).split()).lower()
        groups[key][0].add(c)
        groups[key][1] += n
    want = [(k, tuple(sorted(v[0])), v[1]) for k, v in groups.items() if len(v[0]) >= 2]
    got = [(r["normal_name"], tuple(r["spellings"]), r["trips"]) for r in jobs.company_name_variants(spark, root).collect()]
    assert sorted(got) == sorted(want)
    assert len(want) > 0


def test_merging_a_feed_again_writes_nothing(spark, scratch_dir):
    empty = {f.name: None for f in TRIP_SCHEMA}
    stored = [empty | {"trip_id": i, "taxi_id": "x", "pickup_region": p} for i, p in (("a", "1"), ("a", "2"), ("b", "1"), ("b", "1"), ("c", "1"))]
    arrival = {"received_at": datetime(2024, 1, 1), "feed_file": "f", "line_no": 1}
    lineage = ", received_at timestamp_ntz, feed_file string, line_no bigint"
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA)

    def merge(version, region, dropoff=None):
        rows = [tuple((empty | {"trip_id": "a", "taxi_id": "x", "pickup_region": region, "dropoff_region": dropoff} | arrival).values())]
        got = feeds.merge_feed_into_table(spark, "merged_again", spark.createDataFrame(rows, schema + lineage), f"{scratch_dir}/{version}")
        trips = sorted((r.trip_id, r.pickup_region, r.dropoff_region) for r in got.collect())
        return trips, os.path.exists(f"{scratch_dir}/{version}")

    spark.createDataFrame([tuple(r.values()) for r in stored], schema).write.option("path", f"{scratch_dir}/first").saveAsTable("merged_again")
    rest = [("b", "1", None), ("c", "1", None)]
    assert merge("second", "3") == ([("a", "3", None), *rest], True)
    assert merge("third", "3") == ([("a", "3", None), *rest], False)
    assert merge("fourth", None, "3") == ([("a", None, "3"), *rest], True)



def test_a_merge_shuffles_only_trips_that_may_change(spark):
    trips = spark.range(500).select(
        F.concat(F.lit("trip"), "id").alias("trip_id"),
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA[1:]),
    )
    ids = F.col("trip_id")
    fed = trips.where(ids.isin("trip1", "trip2")).withColumn("company", F.when(ids == "trip1", "new"))
    changed = feeds._changed_trips(trips.union(trips.where(ids == "trip3")), fed)
    moved, copied = (sorted(r.trip_id for r in feeds._passing(trips, changed, passes).collect()) for passes in (True, False))
    assert moved == ["trip1", "trip3"]  # trip2 is stored as it was delivered
    assert len(copied) == 498 and not set(copied) & set(moved)
