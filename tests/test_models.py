"""Model queries: held-out quality and shapes checked against simple exact baselines."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from dockflow import tables
from dockflow.operators import models


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return tables.parsed_trips(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def catalogue(spark, data_root):
    return tables.stations(spark, f"{data_root}/sf0.01")


def test_user_type_classifier_beats_the_majority_rule(trips):
    rows = models.predict_user_type(trips).collect()
    total = sum(r.trips for r in rows)
    majority = max(r.trips for r in rows) / total
    accuracy = rows[0].accuracy
    assert sum(r.correct for r in rows) / total == pytest.approx(accuracy)
    assert accuracy >= majority - 0.01


def test_travel_time_regression_explains_some_variance(trips):
    r = models.predict_travel_time(trips).collect()[0]
    assert 0.0 < r.r2_log < 1.0 and r.test_trips > 0 and r.train_trips > r.test_trips


def test_zones_cover_every_station(catalogue):
    zones = models.station_zones_kmeans(catalogue, k=5).collect()
    assert len(zones) == catalogue.count() and {z.zone for z in zones} <= set(range(5))
    sizes = {}
    for z in zones:
        sizes[z.zone] = sizes.get(z.zone, 0) + 1
    assert all(sizes[z.zone] == z.zone_stations for z in zones)


def test_profile_clusters_shares(trips):
    rows = models.station_usage_profile_clusters(trips, k=3).collect()
    assert len(rows) == trips.filter("hour IS NOT NULL").select("start_station").distinct().count()
    assert all(0.0 <= r.weekday_share <= 1.0 + 1e-9 and 0 <= r.peak_hour <= 23 for r in rows)


def test_forecast_has_the_weekday_mean_for_every_station_and_day(spark):
    # Made-up departures (station, day, trips), all in one season; the last day is a Tuesday.
    counts = [(1, "2018-07-09", 3), (1, "2018-07-16", 1), (2, "2018-07-17", 2), (3, "2018-06-28", 5)]
    trips = spark.createDataFrame([(s, date.fromisoformat(d)) for s, d, n in counts for _ in range(n)], "start_station long, trip_date date")
    rows = models.forecast_station_demand(trips, horizon_days=7, weeks=2).collect()
    found = {(r.station, r.forecast_date.isoformat()): r.departures for r in rows}
    assert len(rows) == len(found) == 3 * 7
    assert {k: v for k, v in found.items() if v} == {(1, "2018-07-23"): 2.0, (2, "2018-07-24"): 1.0}


def test_anomalies_are_above_threshold(trips, catalogue):
    rows = models.rider_day_anomalies(trips, catalogue, threshold=3.5).collect()
    assert all(r.score > 3.5 for r in rows)
    days = trips.filter("user_day_code IS NOT NULL").select("user_day_code", "trip_date").distinct().count()
    assert len(rows) < days
