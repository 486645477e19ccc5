import math
from collections import defaultdict, deque
from decimal import Decimal
from functools import lru_cache

import duckdb
import numpy as np
import pytest

from taxilens import jobs
from taxilens.plans.graphs import expected_shift_income
from tests.conftest import sf_dir

PRESENT = "pickup_region IS NOT NULL AND pickup_region <> '' AND dropoff_region IS NOT NULL AND dropoff_region <> ''"


def _edges(root):
    con = duckdb.connect()
    return con.execute(
        f"SELECT pickup_region, dropoff_region, count(*) FROM read_parquet('{root}/taxi_trips.parquet') WHERE {PRESENT} GROUP BY 1, 2"
    ).fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def graph_case(request):
    root = sf_dir(request.param)
    edges = _edges(root)
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    return root, edges, nodes


def test_components_match_union_find(spark, graph_case):
    root, edges, nodes = graph_case
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v, _ in edges:
        if u != v:
            a, b = find(u), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: (min(members[find(n)]), len(members[find(n)])) for n in nodes}
    got = {r["region"]: (r["component"], r["component_size"]) for r in jobs.region_components(spark, root).collect()}
    assert got == want


def test_hops_match_bfs(spark, graph_case):
    root, edges, nodes = graph_case
    out = defaultdict(set)
    weight = defaultdict(int)
    for u, v, w in edges:
        out[u].add(v)
        weight[u] += w
    source = sorted(weight.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    dist = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        for v in out[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    got = {r["region"]: r["hops"] for r in jobs.hop_distance_from_region(spark, root).collect()}
    assert got == dist


def test_reach_counts_match_brute_force(spark, graph_case):
    root, edges, nodes = graph_case
    out = defaultdict(set)
    for u, v, _ in edges:
        out[u].add(v)
    want = {}
    for n in nodes:
        one = out[n] - {n}
        seen = set(out[n])
        for m in list(out[n]):
            seen |= out[m]
        want[n] = (len(one), len(seen - {n}))
    got = {r["region"]: (r["reach_1"], r["reach_k"]) for r in jobs.region_reach_counts(spark, root).collect()}
    assert got == want


def test_pagerank_matches_dense_solution(spark, graph_case):
    root, edges, nodes = graph_case
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[u], idx[v]] += w
    rows = m.sum(axis=1)
    p = np.where(rows[:, None] > 0, m / np.where(rows[:, None] > 0, rows[:, None], 1), 1.0 / n)
    d = 0.85
    a = np.eye(n) - d * p.T
    exact = np.linalg.solve(a, np.full(n, (1 - d) / n))
    got = {r["region"]: r["rank"] for r in jobs.region_pagerank(spark, root).collect()}
    assert set(got) == set(nodes)
    for node, i in idx.items():
        assert abs(got[node] - exact[i]) <= 1e-4 * exact[i]


def _trips(root, where="TRUE"):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{root}/taxi_trips.parquet') WHERE {where}").df()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_taxis_within_five_percent(spark, sf):
    root = sf_dir(sf)
    exact = dict(
        ((y, m), (t, d))
        for y, m, t, d in duckdb.connect().execute(
            f"SELECT year(start_ts), month(start_ts), count(*), count(DISTINCT taxi_id) FROM read_parquet('{root}/taxi_trips.parquet') WHERE start_ts IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r["year"], r["month"]): (r["trips"], r["taxis_estimate"]) for r in jobs.approx_distinct_taxis_per_month(spark, root).collect()}
    assert set(got) == set(exact)
    for k, (t, est) in got.items():
        assert t == exact[k][0]
        assert abs(est - exact[k][1]) <= 0.05 * exact[k][1] and est >= 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, sf):
    root = sf_dir(sf)
    df = _trips(root, "company IS NOT NULL AND company <> '' AND trip_total IS NOT NULL")
    got = {r["company"]: r for r in jobs.approx_trip_total_quantiles_by_company(spark, root).collect()}
    groups = df.groupby("company")["trip_total"]
    assert set(got) == set(groups.groups)
    for company, vals in groups:
        v = sorted(float(x) for x in vals)
        n = len(v)
        assert got[company]["trips"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[lo - 1] <= got[company][name] <= v[hi - 1]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_heavy_routes_guarantees(spark, sf):
    root = sf_dir(sf)
    counts = {(u, v): c for u, v, c in _edges(root)}
    n = sum(counts.values())
    s = 0.001
    got = {(r["pickup_region"], r["dropoff_region"]): r["trips_estimate"] for r in jobs.approx_heavy_routes(spark, root).collect()}
    for route, c in counts.items():
        if c >= s * n:
            assert route in got
        if c < 0.9 * s * n:
            assert route not in got
    for route, est in got.items():
        assert abs(est - counts[route]) <= 0.1 * s * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_routes_per_hour_within_five_percent(spark, sf):
    root = sf_dir(sf)
    exact = {
        h: (t, r)
        for h, t, r in duckdb.connect().execute(
            f"SELECT hour(start_ts), count(*), count(DISTINCT (pickup_region, dropoff_region)) FROM read_parquet('{root}/taxi_trips.parquet') WHERE start_ts IS NOT NULL AND {PRESENT} GROUP BY 1"
        ).fetchall()
    }
    got = {r["hour"]: (r["trips"], r["routes_estimate"]) for r in jobs.approx_distinct_routes_per_hour(spark, root).collect()}
    assert set(got) == set(exact)
    for h, (t, est) in got.items():
        assert t == exact[h][0] and abs(est - exact[h][1]) <= 0.05 * exact[h][1]


def test_sample_is_reproducible_stratified_sub_bag(spark):
    root = sf_dir("sf0.1")
    a = jobs.trip_sample_by_year(spark, root)
    rows_a = sorted(map(repr, a.collect()))
    rows_b = sorted(map(repr, jobs.trip_sample_by_year(spark, root).repartition(3).collect()))
    assert rows_a == rows_b
    from pyspark.sql import functions as F
    full = spark.read.parquet(f"{root}/taxi_trips.parquet")
    per = dict(full.groupBy(F.year("start_ts")).count().collect())
    got = dict(a.groupBy(F.year("start_ts")).count().collect())
    for y, n in per.items():
        assert abs(got.get(y, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert a.exceptAll(full).count() == 0


def test_components_on_a_long_chain(spark):
    from taxilens.operators import graph
    # Made-up graph: a 300-node path given in shuffled direction, a node with only a
    # self-loop, and a separate pair.
    ids = [f"n{i:03d}" for i in range(300)]
    edges = [(ids[i + 1], ids[i], 1) if i % 2 else (ids[i], ids[i + 1], 1) for i in range(299)]
    edges += [("solo", "solo", 3), ("x", "y", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r["node"]: r["component"] for r in graph.connected_components(spark, df).collect()}
    assert all(got[i] == "n000" for i in ids)
    assert got["solo"] == "solo" and got["x"] == "x" and got["y"] == "x"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_shift_income_matches_recursion(spark, sf):
    root = sf_dir(sf)
    rows = duckdb.execute(
        f"""SELECT pickup_region, dropoff_region, trip_total::DOUBLE, ceil(trip_seconds / 900)::INT
            FROM read_parquet('{root}/taxi_trips.parquet')
            WHERE {PRESENT} AND trip_total IS NOT NULL AND trip_seconds > 0"""
    ).fetchall()
    trips = defaultdict(list)
    for region, *trip in rows:
        trips[region].append(trip)

    @lru_cache(None)
    def income(region, left):
        own = trips.get(region)
        if left <= 0 or not own:
            return 0.0
        return sum(total + income(end, left - taken) for end, total, taken in own) / len(own)

    got = {r.pickup_region: (r.trips, r.shift_income) for r in jobs.expected_shift_income(spark, root).collect()}
    assert got == {r: (len(own), pytest.approx(income(r, 32), rel=1e-9)) for r, own in trips.items()}


def test_shift_income_by_hand(spark):
    rows = [("a", "b", 10, 900), ("a", "a", 20, 901), ("b", "c", 7, 5000), ("b", "", 99, 60), ("c", "a", None, 60), ("c", "a", 5, 0)]
    trips = spark.createDataFrame(
        [(p, d, None if t is None else Decimal(t), Decimal(s)) for p, d, t, s in rows],
        "pickup_region string, dropoff_region string, trip_total decimal(18,2), trip_seconds decimal(18,2)",
    )
    # From a, in four quarters: 10 and then b's 7, or 20 and then two more quarters from a, worth (10 + 7 + 20) / 2.
    found = {r.pickup_region: tuple(r)[1:] for r in expected_shift_income(spark, trips, hours=1).collect()}
    assert found == {"a": (2, pytest.approx((17 + 20 + 18.5) / 2)), "b": (1, 7.0)}
