"""A small hand-made fixture with known answers: boundaries, ties, duplicates, empty groups."""

import pytest
from pyspark.sql import functions as F

from dockflow.functions.calendar import with_season
from dockflow.operators import filters, quality, stations, usage
from dockflow.sources.parse import parse_trips
from tests.conftest import raw_rows

# Invented trips: (code, departure text, origin, destination, age, user type, seconds).
FIXTURE = [
    ("a", "2018-01-01T00:00:00.000+0100", 64, 90, 4, 1, 600),
    ("a", "2018-01-01T00:00:00.000+0100", 64, 90, 4, 1, 600),
    ("b", "2018-03-19T08:00:00.000+0100", 64, 162, 4, 1, 900),
    ("c", "2018-03-20T08:00:00.000+0100", 91, 64, 5, 1, 300),
    ("d", "2018-06-20T08:00:00.000+0200", 70, 64, 0, 2, 3600),
    ("e", "2018-06-21T00:00:00.000+0200", 70, 70, 0, 2, 1800),
    ("f", "2018-09-21T08:00:00.000+0200", 82, 162, 5, 3, 7200),
    ("g", "2018-09-22T08:00:00.000+0200", 82, 10, 3, 1, 450),
    ("h", "2018-12-20T08:00:00.000+0100", 65, 64, 1, 0, 120),
    ("i", "2018-12-21T08:00:00.000+0100", 90, 64, 6, 1, 0),
    ("j", "2018-05-06T08:00:00.000+0200", 63, 64, 2, 1, 500),
    ("k", "2018-05-06T08:00:00.000+0200", 92, 64, 2, 1, 700),
    ("l", "2019-01-07T08:00:00.000+0100", 64, 65, 4, 1, 660),
]


@pytest.fixture(scope="module")
def trips(spark):
    rows = [
        {
            "_id": f"id{i}",
            "user_day_code": code,
            "unplug_hourTime": when,
            "idunplug_station": start,
            "idplug_station": end,
            "ageRange": age,
            "user_type": utype,
            "travel_time": secs,
            "source_file": "fixture.json",
        }
        for i, (code, when, start, end, age, utype, secs) in enumerate(FIXTURE)
    ]
    return parse_trips(raw_rows(spark, rows))


def as_map(df, key, *values):
    out = {}
    for r in df.filter("year = 2018").collect():
        v = tuple(r[c] for c in values)
        out[r[key]] = v[0] if len(v) == 1 else v
    return out


def test_top_departure_by_weekday(trips):
    got = as_map(stations.top_departure_by_weekday(trips), "weekday", "station", "trips")
    assert got == {0: (64, 3), 1: (91, 1), 2: (70, 1), 3: (65, 1), 4: (82, 1), 5: (82, 1), 6: (None, 0)}


def test_top_arrival_by_weekday(trips):
    got = as_map(stations.top_arrival_by_weekday(trips), "weekday", "station", "trips")
    assert got == {0: (90, 2), 1: (64, 1), 2: (64, 1), 3: (64, 1), 4: (64, 1), 5: (10, 1), 6: (None, 0)}


def test_top_by_user_type(trips):
    dep = as_map(stations.top_departure_by_user_type(trips), "user_type", "station", "trips")
    arr = as_map(stations.top_arrival_by_user_type(trips), "user_type", "station", "trips")
    assert dep == {0: (65, 1), 1: (64, 3), 2: (70, 2), 3: (82, 1)}
    assert arr == {0: (64, 1), 1: (64, 2), 2: (64, 1), 3: (162, 1)}


def test_top_by_age(trips):
    dep = as_map(stations.top_departure_by_age(trips), "age_range", "station", "trips")
    arr = as_map(stations.top_arrival_by_age(trips), "age_range", "station", "trips")
    assert dep == {0: (70, 2), 1: (65, 1), 2: (None, 0), 3: (82, 1), 4: (64, 3), 5: (82, 1), 6: (90, 1)}
    assert arr == {0: (64, 1), 1: (64, 1), 2: (None, 0), 3: (10, 1), 4: (90, 2), 5: (64, 1), 6: (64, 1)}


def test_min_stations_gives_the_single_station_rule(trips):
    got = as_map(stations.top_departure_by_user_type(trips, min_stations=2), "user_type", "station", "trips")
    assert got == {0: (None, 0), 1: (64, 3), 2: (None, 0), 3: (None, 0)}


def test_counts(trips):
    assert as_map(usage.trips_by_age(trips), "age_range", "trips") == {0: 2, 1: 1, 3: 1, 4: 3, 5: 2, 6: 1}
    assert as_map(usage.trips_by_user_type(trips), "user_type", "trips") == {0: 1, 1: 6, 2: 2, 3: 1}


def test_means(trips):
    age = as_map(usage.mean_duration_by_age(trips), "age_range", "mean_minutes")
    expected_age = {0: 45.0, 1: 2.0, 3: 7.5, 4: 11.666666666666666, 5: 62.5, 6: 0.0}
    assert age == pytest.approx(expected_age)
    ut = as_map(usage.mean_duration_by_user_type(trips), "user_type", "mean_minutes")
    assert ut == pytest.approx({0: 2.0, 1: 7.916666666666667, 2: 45.0, 3: 120.0})


def test_trips_by_month_zero_fills(trips):
    got = as_map(usage.trips_by_month(trips), "month", "trips")
    assert got == {1: 2, 2: 0, 3: 2, 4: 0, 5: 0, 6: 2, 7: 0, 8: 0, 9: 2, 10: 0, 11: 0, 12: 2}


def test_shares(trips):
    age = as_map(usage.age_share(trips), "age_range", "pct")
    assert age == pytest.approx({0: 20.0, 1: 10.0, 2: 0.0, 3: 10.0, 4: 30.0, 5: 20.0, 6: 10.0})
    ut = as_map(usage.user_type_share(trips), "user_type", "pct")
    assert ut == pytest.approx({1: 66.66666666666667, 2: 22.22222222222222, 3: 11.11111111111111})


def test_seasons(trips):
    scoped = filters.filter_district(trips).filter("year(trip_date) = 2018")
    got = {r.season: r["count"] for r in with_season(scoped).groupBy("season").count().collect()}
    assert got == {"Fall": 2, "Spring": 2, "Summer": 2, "Winter": 4}


def test_district_tests_origin_only(trips):
    kept = filters.filter_district(trips).collect()
    assert {r.start_station for r in kept} <= set(range(64, 92))
    assert 162 in {r.end_station for r in kept}
    assert filters.filter_district(trips, []).count() == 0


def test_unknown_season_rejected(trips):
    with pytest.raises(ValueError):
        filters.scope_trips(trips, season="spring")


def test_year_with_no_trips_is_zero_filled(trips):
    got = stations.top_departure_by_weekday(trips, years=[2017]).collect()
    assert len(got) == 7 and all(r.station is None and r.trips == 0 for r in got)


def test_year_comes_from_the_record_unless_overridden(spark):
    from dockflow.functions.calendar import with_calendar

    # A made-up trip misfiled in another year's batch: 2019-01-07 is a Monday, 2018-01-07 a Sunday.
    raw = raw_rows(spark, [{"_id": "m", "user_day_code": "u", "source_file": "201801_trips.json", "ageRange": 1,
                            "user_type": 1, "idunplug_station": 64, "idplug_station": 65, "travel_time": 60,
                            "unplug_hourTime": "2019-01-07T08:00:00.000+0100"},
                           {"_id": "l", "user_day_code": "u", "source_file": "201602_trips.json", "ageRange": 1,
                            "user_type": 1, "idunplug_station": 64, "idplug_station": 65, "travel_time": 60,
                            "unplug_hourTime": "2016-02-29T08:00:00.000+0100"}])
    trips = parse_trips(raw)
    own = {r.trip_date.isoformat(): (r.year, r.weekday) for r in with_calendar(trips).collect()}
    assert own == {"2019-01-07": (2019, 0), "2016-02-29": (2016, 0)}
    forced = {r.trip_date.isoformat(): (r.year, r.weekday) for r in with_calendar(trips, year_override=2018).collect()}
    assert forced == {"2019-01-07": (2018, 6), "2016-02-29": (None, None)}


def test_ties_go_to_the_lowest_station_id(spark):
    # Made-up Monday trips: stations 80 and 70 tie with two departures each, 90 has one.
    rows = [(80, 10), (70, 11), (80, 12), (90, 13), (70, 14)]
    raw = raw_rows(spark, [{"_id": f"t{i}", "user_day_code": "u", "source_file": "f.json", "ageRange": 1,
                            "user_type": 1, "idunplug_station": start, "idplug_station": end, "travel_time": 60,
                            "unplug_hourTime": "2018-01-01T08:00:00.000+0100"}
                           for i, (start, end) in enumerate(reversed(rows))])
    monday = [r for r in stations.top_departure_by_weekday(parse_trips(raw)).collect() if r.weekday == 0]
    assert [(r.station, r.trips) for r in monday] == [(70, 2)]


def test_hour_profile_keeps_years_without_readable_hours(spark):
    # A made-up year whose only trip has a departure text without an hour.
    raw = raw_rows(spark, [{"_id": "x", "user_day_code": "u", "source_file": "f.json", "ageRange": 1, "user_type": 1,
                            "idunplug_station": 64, "idplug_station": 65, "travel_time": 60,
                            "unplug_hourTime": "2016-05-02"}])
    rows = usage.trips_by_hour(parse_trips(raw)).collect()
    assert len(rows) == 24 and {r.year for r in rows} == {2016} and all(r.trips == 0 for r in rows)


def test_white_space_beyond_ascii_is_white_space(spark):
    row = spark.sql("SELECT '\u00a028\u2003005' AS zip, '\u00a0Sol \u2003 Norte\u00a0' AS name, 1L AS id, 'd' AS district")
    assert row.select(quality.clean_zip(F.col("zip"))).first()[0] == "28005"
    assert row.select(quality.normalized_name(F.col("name"))).first()[0] == "sol norte"
