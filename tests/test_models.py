import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from taxilens import jobs
from tests.conftest import sf_dir


def _df(root, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW taxi_trips AS SELECT * FROM read_parquet('{root}/taxi_trips.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_linear_fit_matches_lstsq(spark, sf):
    root = sf_dir(sf)
    df = _df(root, "SELECT year(start_ts) AS year, CAST(trip_miles AS DOUBLE) x1, CAST(trip_seconds AS DOUBLE) x2, "
                   "CAST(trip_total AS DOUBLE) y FROM taxi_trips WHERE start_ts IS NOT NULL AND trip_total IS NOT NULL "
                   "AND trip_miles IS NOT NULL AND trip_seconds IS NOT NULL")
    got = {r["year"]: r for r in jobs.fare_linear_fit(spark, root).collect()}
    assert set(got) == set(df["year"].unique())
    for year, g in df.groupby("year"):
        x = np.column_stack([np.ones(len(g)), g["x1"], g["x2"]])
        coef, _, rank, _ = np.linalg.lstsq(x, g["y"].to_numpy(), rcond=None)
        r = got[year]
        assert r["rows"] == len(g)
        for want, name in zip(coef, ["intercept", "per_mile", "per_second"]):
            assert r[name] is None if rank < 3 else math.isclose(r[name], want, rel_tol=1e-6, abs_tol=1e-9)
        resid = g["y"].to_numpy() - x @ coef
        tss = ((g["y"] - g["y"].mean()) ** 2).sum()
        if tss == 0:
            assert r["r2"] is None
            continue
        assert math.isclose(r["r2"], 1 - (resid ** 2).sum() / tss, rel_tol=1e-6, abs_tol=1e-9)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_outliers_match_brute_force(spark, sf):
    root = sf_dir(sf)
    df = _df(root, "SELECT trip_id, pickup_region, dropoff_region, trip_total FROM taxi_trips WHERE trip_total IS NOT NULL "
                   "AND pickup_region IS NOT NULL AND pickup_region <> '' AND dropoff_region IS NOT NULL AND dropoff_region <> ''")
    want = []
    for (p, d), g in df.groupby(["pickup_region", "dropoff_region"]):
        vals = sorted(g["trip_total"])
        n = len(vals)
        if n < 20:
            continue
        med = vals[math.ceil(n / 2) - 1]
        devs = sorted(abs(v - med) for v in vals)
        mad = devs[math.ceil(n / 2) - 1]
        for t, v in zip(g["trip_id"], g["trip_total"]):
            if (mad > 0 and (v - med) / mad > 5) or (mad == 0 and v > med):
                want.append((t, p, d, float(v), float(med), None if mad == 0 else float((v - med) / mad)))
    got = [
        (r["trip_id"], r["pickup_region"], r["dropoff_region"], float(r["trip_total"]), float(r["route_median"]), r["score"])
        for r in jobs.fare_outliers_by_route(spark, root).collect()
    ]
    key = lambda r: (r[0], r[3])
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert g[:5] == w[:5]
        assert (g[5] is None and w[5] is None) or math.isclose(g[5], w[5], rel_tol=1e-9)


def test_fare_model_beats_a_median_lookup_on_held_out_trips(spark):
    root = sf_dir("sf0.1")
    scored = jobs.fare_prediction_model(spark, root).toPandas().set_index("trip_id")
    trips = _df(root, "SELECT trip_id, floor(trip_miles) AS m, floor(trip_seconds / 300) AS s, CAST(trip_total AS DOUBLE) AS y "
                      "FROM taxi_trips WHERE trip_total IS NOT NULL AND trip_miles IS NOT NULL AND trip_seconds IS NOT NULL")
    held_out = trips["trip_id"].isin(scored.index)
    lookup = trips[~held_out].groupby(["m", "s"])["y"].median().rename("typical")
    tested = trips[held_out].join(lookup, on=["m", "s"])
    tested["typical"] = tested["typical"].fillna(trips[~held_out]["y"].median())
    error = (scored["trip_total"].astype(float) - scored["prediction"]).abs()
    assert len(scored) > 1000
    assert error.mean() < (tested["y"] - tested["typical"]).abs().mean()


def test_tip_model_beats_base_rate_on_held_out_trips(spark):
    root = sf_dir("sf0.1")
    scored = jobs.tip_likelihood_model(spark, root).toPandas()
    y = scored["tipped"].astype(float)
    p = scored["tip_probability"].clip(1e-6, 1 - 1e-6)
    base = y.mean()
    model_ll = -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()
    base_ll = -(y * math.log(base) + (1 - y) * math.log(1 - base)).mean()
    assert model_ll <= base_ll + 1e-3


def test_clusters_are_as_tight_as_an_independent_k_means(spark):
    root = sf_dir("sf0.01")
    points = _df(root, "SELECT pickup_lat AS lat, pickup_lon AS lon, count(*) AS n FROM taxi_trips "
                       "WHERE pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL GROUP BY ALL")
    zones = jobs.pickup_centroid_clusters(spark, root).toPandas()
    assert len(zones) == 8 and zones["trips"].sum() == points["n"].sum() and zones["centroids"].sum() == len(points)
    scale = np.array([1.0, math.cos(math.radians(points["lat"].mean()))])
    at, weight = points[["lat", "lon"]].to_numpy() * scale, points["n"].to_numpy()

    def cost(centers):
        return (((at[:, None] - centers) ** 2).sum(axis=2).min(axis=1) * weight).sum()

    best, random = math.inf, np.random.default_rng(1)
    for _ in range(10):
        centers = at[random.choice(len(at), 8, replace=False, p=weight / weight.sum())]
        for _ in range(50):
            nearest = ((at[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
            centers = np.array([
                np.average(at[nearest == c], axis=0, weights=weight[nearest == c]) if (nearest == c).any() else centers[c]
                for c in range(8)
            ])
        best = min(best, cost(centers))
    assert cost(zones[["center_lat", "center_lon"]].to_numpy() * scale) <= 1.15 * best
