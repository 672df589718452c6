"""Breaks in a station's share of all departures: against every possible split, and planted ones."""

import math
import random
from datetime import date
from itertools import combinations

import numpy as np

from dockflow.operators.trends import best_runs, station_usage_breaks


def _best_of_all(own, totals, penalty):
    def cost(starts):
        total = 0
        for low, high in zip(starts, [*starts[1:], len(own)]):
            x, n = sum(own[low:high]), sum(totals[low:high])
            total += penalty - (2 * x * math.log(x / n) if x else 0)
        return round(total, 6)

    months = range(1, len(own))
    splits = ([0, *breaks] for size in range(len(own)) for breaks in combinations(months, size))
    return min(splits, key=lambda starts: (cost(starts), len(starts), starts))


def test_runs_equal_the_best_of_all_splits():
    rng = random.Random(9)
    for _ in range(300):
        n = rng.randint(1, 9)
        level, own = rng.randint(0, 30), []
        for _ in range(n):
            level = rng.choice([level, level, rng.randint(0, 60)])
            own.append(rng.randint(max(0, level - 3), level))
        totals = [x + rng.randint(50, 90) for x in own]
        for penalty in (1.0, 10.0):
            assert best_runs(np.array(own), np.array(totals), penalty) == _best_of_all(own, totals, penalty)


def test_planted_breaks_are_found_and_seasons_are_not(spark):
    # Made-up months: all stations double in summer; station 3 opens in May and takes trips from station 2.
    counts = []
    for month in (*range(1, 8), *range(9, 13)):
        season = 2 if 5 < month < 10 else 1
        counts += [(1, month, 200 * season), (2, month, (100 if month < 5 else 40) * season), (3, month, (0 if month < 5 else 60) * season)]
    trips = spark.createDataFrame([c for c in counts if c[2]], "start_station long, month int, n int").selectExpr(
        "start_station", "make_date(2018, month, 1 + month) AS trip_date", "explode(sequence(1, n)) AS i"
    )
    found = sorted(map(tuple, station_usage_breaks(trips).select("station", "run", "first_month", "last_month").collect()))
    january, april, may, december = (date(2018, m, 1) for m in (1, 4, 5, 12))
    assert found == [(1, 1, january, december), (2, 1, january, april), (2, 2, may, december), (3, 1, january, april), (3, 2, may, december)]
    assert station_usage_breaks(trips.filter("false")).collect() == []
