"""Rider-day chains and frequent station sequences, spread over many parts, against a walk in Python."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from dockflow.operators import journeys
from dockflow.sources.parse import parse_trips
from tests.conftest import raw_rows


@pytest.fixture(scope="module")
def rider_days(spark):
    """Made-up trips; one rider-day has most of them, so that it lies in several parts."""
    rng = random.Random(3)
    days = ["hot"] * 250 + [f"u{i % 30}" for i in range(150)]
    rows = [(code, rng.randrange(24), rng.randint(1, 4), rng.randint(1, 4), rng.choice([60, 90])) for code in days]
    raw = raw_rows(spark, [
        {"_id": str(i), "user_day_code": code, "source_file": "f.json", "ageRange": 1, "user_type": 1, "idunplug_station": a, "idplug_station": b,
         "travel_time": seconds, "unplug_hourTime": f"2018-01-01T{hour:02d}:00:00.000+0100"}
        for i, (code, hour, a, b, seconds) in enumerate(rows)
    ])
    kept = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield {code: list(own) for code, own in groupby(sorted(rows), lambda row: row[0])}, parse_trips(raw)
    for name, value in kept.items():
        spark.conf.set(name, value)


def test_chains_equal_a_sequential_walk(rider_days):
    days, trips = rider_days
    assert journeys._ordered_legs(trips).filter("user_day_code = 'hot'").select("part").distinct().count() > 2
    expected = []
    for code, legs in days.items():
        chains = []
        for _, _, start, end, _ in legs:
            if chains and chains[-1][2] == start:
                chains[-1] = [chains[-1][0] + 1, chains[-1][1], end]
            else:
                chains.append([1, start, end])
        expected += [(code, number, *chain) for number, chain in enumerate(chains, 1)]
    found = journeys.user_day_chains(trips).select("user_day_code", "chain_no", "legs", "first_station", "last_station").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_no_two_parts_share_a_task(rider_days):
    legs = journeys._ordered_legs(rider_days[1])
    tasks = legs.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("part").alias("parts"), F.count("last").alias("legs")).collect()
    assert sum(t.parts for t in tasks) > 2 and max(t.parts for t in tasks) == 1 and sum(t.legs for t in tasks) == 399


def test_sequences_equal_counting_all_parts_of_all_days(rider_days):
    days, trips = rider_days
    counts = Counter()
    for legs in days.values():
        stops = [station for station, _ in groupby(stop for _, _, start, end, _ in legs for stop in (start, end))]
        counts.update({tuple(stops[i:j]) for i in range(len(stops)) for j in range(i + 2, min(len(stops), i + 12) + 1)})
    expected = {(stations, len(stations), n) for stations, n in counts.items() if n >= 5}
    found = {(tuple(r.stations), r.visits, r.rider_days) for r in journeys.frequent_station_sequences(trips).collect()}
    assert found == expected and max(visits for _, visits, _ in found) > 2
    assert journeys.frequent_station_sequences(trips.filter("false")).collect() == []
