"""Graph algorithms against brute force, and estimates against exact answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow import tables
from dockflow.operators import approx, graph, journeys
from dockflow.sources.parse import parse_trips
from tests.conftest import raw_rows


def _trips(spark, pairs):
    # Made-up trips given as (origin, destination) pairs.
    rows = [{"_id": str(i), "user_day_code": f"u{i % 3}", "source_file": "f.json", "ageRange": 1, "user_type": 1,
             "idunplug_station": a, "idplug_station": b, "unplug_hourTime": f"2018-03-0{1 + i % 3}T0{i % 10}:00:00.000+0100",
             "travel_time": 60 * (i + 1)} for i, (a, b) in enumerate(pairs)]
    return parse_trips(raw_rows(spark, rows))


def test_pagerank_matches_power_iteration(spark):
    pairs = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 1), (2, 6)]
    got = {r.station: r.rank for r in graph.station_pagerank(_trips(spark, pairs)).collect()}
    nodes = sorted({n for p in pairs for n in p})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b in pairs:
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = 0.15 / len(nodes) + 0.85 * (contrib + dangling / len(nodes))
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for n in nodes:
        assert got[n] == pytest.approx(r[idx[n]], abs=1e-9)


def test_components_match_union_find(spark):
    pairs = [(1, 2)] * 3 + [(2, 1)] * 2 + [(2, 3)] * 5 + [(4, 5)] * 4 + [(6, 6)] * 9 + [(7, 8)] * 6
    got = {r.station: (r.component, r.size) for r in graph.station_components(_trips(spark, pairs)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1), 7: (7, 2), 8: (7, 2)}


def _communities(spark, pairs):
    found = {}
    for r in graph.station_communities(_trips(spark, pairs)).collect():
        found.setdefault(r.community, set()).add(r.station)
        assert r.size >= 1
    return found


def test_communities_of_a_linked_pair_a_star_and_a_lone_station(spark):
    pairs = [(1, 2)] * 10 + [(10, leaf) for leaf in range(11, 15)] * 6 + [(20, 20)] * 9 + [(1, 10)] * 4
    assert _communities(spark, pairs) == {1: {1, 2}, 10: {10, 11, 12, 13, 14}, 20: {20}}


def test_communities_split_at_a_weak_link(spark):
    groups = [(1, 2, 3, 4), (5, 6, 7, 8)]
    pairs = [(a, b) for g in groups for a in g for b in g if a < b] * 8 + [(4, 5)] * 6
    assert _communities(spark, pairs) == {1: {1, 2, 3, 4}, 5: {5, 6, 7, 8}}


def test_pagerank_reports_unsettled_ranks(spark):
    with pytest.raises(RuntimeError):
        graph.station_pagerank(_trips(spark, [(1, 2), (2, 3), (3, 1), (1, 3)]), max_rounds=1)


def test_user_day_chains(spark):
    rows = [
        # Made-up rider-day: 10 -> 20 -> 30, then a fresh start at 50 -> 10.
        ("u", "2018-01-01T07:00:00.000+0100", 10, 20),
        ("u", "2018-01-01T08:00:00.000+0100", 20, 30),
        ("u", "2018-01-01T09:00:00.000+0100", 50, 10),
        ("v", "2018-01-01T09:00:00.000+0100", 1, 1),
    ]
    raw = raw_rows(spark, [{"_id": str(i), "user_day_code": c, "source_file": "f.json", "ageRange": 1, "user_type": 1,
                            "idunplug_station": a, "idplug_station": b, "unplug_hourTime": t, "travel_time": 60}
                           for i, (c, t, a, b) in enumerate(rows)])
    got = {(r.user_day_code, r.chain_no): (r.legs, r.first_station, r.last_station)
           for r in journeys.user_day_chains(parse_trips(raw)).collect()}
    assert got == {("u", 1): (2, 10, 30), ("u", 2): (1, 50, 10), ("v", 1): (1, 1, 1)}


@pytest.fixture(scope="module")
def sample_trips(spark, data_root):
    return tables.parsed_trips(spark, f"{data_root}/sf0.1")


def test_distinct_riders_within_five_percent(sample_trips):
    est = approx.approx_distinct_riders_by_station_month(sample_trips)
    exact = sample_trips.filter("user_day_code IS NOT NULL").groupBy(
        F.year("trip_date").alias("year"), F.month("trip_date").alias("month"), F.col("start_station").alias("station")
    ).agg(F.count_distinct("user_day_code").alias("exact"), F.count("*").alias("n"))
    joined = est.join(exact, ["year", "month", "station"]).collect()
    assert len(joined) == exact.count() == est.count()
    good = sum(abs(r.riders - r.exact) <= 0.05 * r.exact for r in joined)
    assert good >= 0.95 * len(joined)
    assert all(r.trips == r.n for r in joined)


def test_duration_quantiles_are_close_in_rank(sample_trips):
    est = {(r.year, r.dimension, r.code): r for r in approx.approx_duration_quantiles(sample_trips).collect()}
    groups = sample_trips.selectExpr("year(trip_date) AS year", "age_range", "travel_time_s").collect()
    by = {}
    for r in groups:
        by.setdefault((r.year, "age_range", r.age_range), []).append(r.travel_time_s)
    for key, values in by.items():
        values.sort()
        n = len(values)
        e = est[key]
        assert e.trips == n and e.p50 <= e.p90 <= e.p99
        for q, v in ((0.5, e.p50), (0.9, e.p90), (0.99, e.p99)):
            target = math.ceil(q * n)
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_contain_every_heavy_route(sample_trips):
    share = 0.001
    routes = {(r.start_station, r.end_station): r.trips for r in approx.heavy_hitter_routes(sample_trips, share).collect()}
    exact = sample_trips.groupBy("start_station", "end_station").count().collect()
    total = sum(r["count"] for r in exact)
    for r in exact:
        key = (r.start_station, r.end_station)
        if r["count"] >= share * total:
            assert key in routes
        if r["count"] < 0.5 * share * total:
            assert key not in routes
        if key in routes:
            assert abs(routes[key] - r["count"]) <= 0.05 * share * total


def test_sample_sizes_are_within_bounds(sample_trips):
    f = 0.05
    got = approx.sample_trips_by_month(sample_trips, f).groupBy(F.year("trip_date"), F.month("trip_date")).count()
    total = sample_trips.groupBy(F.year("trip_date"), F.month("trip_date")).count()
    for r in got.join(total.withColumnRenamed("count", "n"), ["year(trip_date)", "month(trip_date)"]).collect():
        assert abs(r["count"] - r.n * f) <= 4 * math.sqrt(r.n * f * (1 - f)) + 1


def test_user_day_chains_with_a_hot_group_match_a_sequential_walk(spark):
    # Made-up rider-day with many identical one-way trips, round trips and continuations.
    legs = [("u", 7, 1, 2)] * 11 + [("u", 7, 2, 2)] * 3 + [("u", 8, 2, 5)] * 2 + [("u", 9, 7, 1)] + [("w", 9, 3, 4)] * 6
    raw = raw_rows(spark, [{"_id": str(i), "user_day_code": c, "source_file": "f.json", "ageRange": 1, "user_type": 1,
                            "idunplug_station": a, "idplug_station": b, "travel_time": 60,
                            "unplug_hourTime": f"2018-01-01T{h:02d}:00:00.000+0100"}
                           for i, (c, h, a, b) in enumerate(legs)])
    got = sorted((r.user_day_code, r.chain_no, r.legs, r.first_station, r.last_station)
                 for r in journeys.user_day_chains(parse_trips(raw)).collect())
    expected = []
    for code in ("u", "w"):
        rows = sorted((h, a, b) for c, h, a, b in legs if c == code)
        chains = []
        for h, a, b in rows:
            if chains and chains[-1][2] == a:
                chains[-1] = [chains[-1][0] + 1, chains[-1][1], b]
            else:
                chains.append([1, a, b])
        expected += [(code, i + 1, n, f, last) for i, (n, f, last) in enumerate(chains)]
    assert got == sorted(expected)


def test_sample_is_the_same_when_recomputed(sample_trips):
    sample = approx.sample_trips_by_month(sample_trips, 0.02)
    first = sorted(map(tuple, sample.collect()))
    again = sorted(map(tuple, sample.collect()))
    assert first == again and len(first) > 0


def test_merged_sketches_rank_the_busiest_stations(spark, scratch_dir):
    # Made-up trips: station i has about 6000 / i departures, far more stations than a sketch keeps.
    counts = {i: 6000 // i for i in range(1, 600)}
    days = {"201801.json": "2018-01-05", "201802.json": "2018-02-05"}
    trips = spark.createDataFrame(list(counts.items()), "station long, n int").selectExpr("station AS start_station", "explode(sequence(1, n)) AS i")
    files = {name: trips.filter(f"i % 2 = {k}").selectExpr("start_station", f"DATE'{day}' AS trip_date", f"'{name}' AS source_file")
             for k, (name, day) in enumerate(days.items())}
    path = f"{scratch_dir}/sketches"
    for name in (*days, "201802.json"):  # the last file comes twice and counts once
        sketches = approx.store_station_sketches(approx.station_sketches(files[name], 128), path)
    ranks = {r.station: r for r in approx.approx_station_rank_by_departures(sketches, 128).collect()}
    total = sum(counts.values())
    assert {r.months for r in ranks.values()} == {2}
    for station in range(1, 13):
        assert abs(ranks[station].rank - station) <= 1
        assert abs(ranks[station].departures - counts[station]) <= total / 64
