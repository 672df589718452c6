"""Bikes and docks: against simulation, exhaustive search and counts from SQL."""

import itertools
import random
from datetime import date, timedelta

import numpy as np
import pytest

from dockflow import jobs
from dockflow.operators import fleet
from dockflow.sources.parse import parse_trips
from tests.conftest import raw_rows
from tests.test_oracles import duck

CATALOGUE = "id long, district string, latitude double, longitude double, total_bases int"


def test_transfers_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(150):
        surplus = [rng.randint(1, 3) for _ in range(rng.randint(1, 3))]
        lack = [rng.randint(1, 3) for _ in range(rng.randint(1, 3))]
        cost = np.array([[rng.randint(0, 20) for _ in lack] for _ in surplus])
        sent = fleet.cheapest_transfers(np.array(surplus), np.array(lack), cost)
        assert (sent >= 0).all() and (sent.sum(1) <= surplus).all() and (sent.sum(0) <= lack).all()
        assert sent.sum() == min(sum(surplus), sum(lack))
        # Every single bike against every single gap.
        few, many = sorted(([i for i, n in enumerate(own) for _ in range(n)] for own in (surplus, lack)), key=len)
        by_few = cost if sum(surplus) <= sum(lack) else cost.T
        least = min(sum(by_few[i, j] for i, j in zip(few, chosen)) for chosen in set(itertools.permutations(many, len(few))))
        assert (sent * cost).sum() == least


def _simulated(trips, docks):
    """Walk through every hour of every day with the least favourable order within an hour."""
    moves = {}
    for start, end, day, hour, seconds in trips:
        moves.setdefault((start, day), []).append((hour, -1))
        arrival = hour * 3600 + max(seconds, 0)
        moves.setdefault((end, day + timedelta(days=arrival // 86_400)), []).append((arrival % 86_400 // 3600, 1))
    found = {}
    for (station, day), own in moves.items():
        if station not in docks:
            continue
        needs = []
        for sign in (1, -1):  # bikes first, then free docks, which arrivals use up
            stock = lowest = 0
            for hour in range(24):
                for change in sorted(sign * change for at, change in own if at == hour):
                    stock += change
                    lowest = min(lowest, stock)
            needs.append(-lowest)
        leaving = sum(change < 0 for _, change in own)
        found[station, day] = (leaving, len(own) - leaving, *needs, sum(needs) <= docks[station])
    return found


def test_opening_stock_equals_a_simulation_of_every_hour(spark):
    # Made-up trips: some last for days, one never ends, one has no hour, and station 9 is in no catalogue.
    rng, docks = random.Random(1), {1: 3, 2: 6, 3: 0}
    trips = [
        (rng.choice([1, 2, 3, 9]), rng.choice([1, 2, 3, 9]), date(2018, 3, rng.randint(23, 26)), rng.randint(0, 23), rng.choice([-50, 0, 600, 4000, 90_000, 200_000]))
        for _ in range(300)
    ]
    rows = [(a, b, day, hour, seconds) for a, b, day, hour, seconds in trips]
    df = spark.createDataFrame(
        rows + [(1, 2, date(2018, 3, 23), None, 60), (1, 2, date(2018, 3, 23), 5, 2**60)],
        "start_station long, end_station long, trip_date date, hour int, travel_time_s long",
    )
    catalogue = spark.createDataFrame([(i, "d", 0.0, 0.0, n) for i, n in docks.items()], CATALOGUE)
    got = {(r.station, r.day): tuple(r)[2:] for r in fleet.station_opening_stock(df, catalogue).collect()}
    # The trip without end only leaves; it is simulated as one that ends at an unknown station.
    assert got == _simulated(trips + [(1, 9, date(2018, 3, 23), 5, 0)], docks)


@pytest.mark.parametrize("n", [1, 4, 50])
def test_new_docks_leave_the_least_shortage(spark, n):
    docks = {1: 2, 2: 5, 3: 4}
    needs = {1: [4, 2, 3, 1], 2: [6, 8, 5], 3: [5, 6, 6]}
    rows = [(i, day, need // 2, need - need // 2) for i, own in needs.items() for day, need in enumerate(own)]
    stock = spark.createDataFrame(rows, "station long, day int, bikes_needed long, docks_needed long")
    catalogue = spark.createDataFrame([(i, "d", 0.0, 0.0, k) for i, k in docks.items()], CATALOGUE)

    def shortage(station, new):
        return sum(max(0, need - docks[station] - new) for need in needs[station])

    plans = [p for p in itertools.product(range(4), repeat=3) if sum(p) <= n]
    # The least shortage, then no dock that lowers nothing, then the most for the lowest ids.
    best = min(plans, key=lambda p: (sum(map(shortage, docks, p)), sum(p), [-x for x in p]))
    expected = {(i, x, shortage(i, 0), shortage(i, x)) for i, x in zip(docks, best) if x}
    assert {tuple(r) for r in fleet.allocate_new_docks(stock, catalogue, n).collect()} == expected


def test_plan_moves_all_it_can_between_stations_of_one_district(spark, data_root):
    plan = jobs.plan_rebalancing(spark, f"{data_root}/odd").cache()
    moved = {(r.trip_date, r.district, r.bikes) for r in plan.groupBy("trip_date", "district").agg({"bikes": "sum"}).toDF("trip_date", "district", "bikes").collect()}
    con = duck(f"{data_root}/odd")
    assert moved == set(con.execute(fleet.BIKES_TO_MOVE_SQL).fetchall())
    districts = dict(con.execute("SELECT id, district FROM bike_stations").fetchall())
    assert all(districts[r.from_station] == districts[r.to_station] == r.district and r.bikes > 0 for r in plan.collect())


def test_plan_of_a_small_day(spark):
    # Made-up trips along a street: stations 1 to 4 lie one thousandth of a degree apart; 5 has no position.
    pairs = [(2, 1), (2, 1), (3, 4), (5, 4), (3, 8)]
    rows = [{"_id": str(i), "user_day_code": "u", "source_file": "f", "ageRange": 1, "user_type": 1, "idunplug_station": a, "idplug_station": b,
             "unplug_hourTime": "2018-03-01T08:00:00.000+0100", "travel_time": 60} for i, (a, b) in enumerate(pairs)]
    places = [(i, "d", 0.0, i / 1000, 9) for i in range(1, 5)] + [(5, "d", None, None, 9)]
    trips, catalogue = parse_trips(raw_rows(spark, rows)), spark.createDataFrame(places, CATALOGUE)
    plan = sorted((r.from_station, r.to_station, r.bikes, round(r.metres, 3)) for r in fleet.plan_rebalancing(trips, catalogue).collect())
    assert plan == [(1, 2, 2, 111.195), (4, 3, 2, 111.195)]
    assert fleet.plan_rebalancing(trips.filter("false"), catalogue).collect() == []
