"""Published tables: report versions, the open data release and the warehouse."""

import os

import pytest

from dockflow.plans import cube, open_data, report, versions
from dockflow.sources import warehouse
from dockflow.sources.files import scan_trip_files
from dockflow.sources.parse import parse_trips
from dockflow.sources.warehouse import TripWarehouse
from tests.conftest import raw_rows

STATIONS = "id long, district string"


def _record(record_id, file, day="2018-03-05", start=64, end=70, rider="u1", **other):
    # A made-up record of a trip from a station of the default district.
    return {"_id": record_id, "source_file": file, "user_day_code": rider, "ageRange": 4, "user_type": 1, "idunplug_station": start,
            "idplug_station": end, "unplug_hourTime": f"{day}T08:00:00.000+0100", "travel_time": 600} | other


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def deliveries(spark):
    return raw_rows(spark, [
        _record("a", "201803_trips.json"), _record("b", "201803_trips.json", start=65), _record("b", "201803_trips.json", start=65),
        _record("c", "201804_trips.json", "2018-04-02", start=66), _record("d", "201804_trips.json", "2017-12-30", start=3),
        _record("e", "201804_trips_fix.json", "2018-02-30"),
        _record("a", "201901_trips.json"), _record("f", "201901_trips.json", "2019-01-07", ageRange=9, end=3),
    ])


def test_versions_equal_reports_over_the_deliveries_so_far(spark, deliveries, scratch_dir):
    trips, years = parse_trips(deliveries), {
        "201803_trips.json": [2018], "201804_trips.json": [2017, 2018], "201804_trips_fix.json": [], "201901_trips.json": [2018, 2019],
    }
    expected = {
        name: [(name, *r) for r in _sorted(report.multi_year_report(trips.filter(trips.source_file <= name), years=touched))]
        for name, touched in years.items()
    }
    path = f"{scratch_dir}/versions"
    published = _sorted(versions.publish_report_versions(trips, path))
    assert published == sorted(sum(expected.values(), []), key=repr) and len(published) > 100

    files = {name: os.listdir(f"{path}/source_file={name}") for name in years if years[name]}
    again = versions.publish_report_versions(trips, path, ["201804_trips.json"])
    assert _sorted(again) == published
    changed = {name for name, before in files.items() if os.listdir(f"{path}/source_file={name}") != before}
    assert changed == {"201804_trips.json"}


def test_release_pools_small_groups_and_counts_their_riders_once(spark, scratch_dir):
    # Made-up riders: enough on one route; few on two routes of one origin, partly the same; few elsewhere.
    routes = [(1, 2, "abcde"), (1, 3, "abc"), (1, 4, "bcde"), (5, 6, "ab"), (7, 8, "cd"), (7, 8, "aa")]
    rows = [_record(f"{a}-{b}-{i}", "f", start=a, end=b, rider=rider) for a, b, riders in routes for i, rider in enumerate(riders)]
    rows += [_record("x", "f", "2018-04-01", rider=None), _record("y", "f", "2018-04-01")]
    trips = parse_trips(raw_rows(spark, rows))
    release, withheld = open_data.publish_open_trip_data(trips, f"{scratch_dir}/open", k=5)
    assert _sorted(release) == [
        (2018, 3, "origin", 1, None, 7, 5, 600.0), (2018, 3, "route", 1, 2, 5, 5, 600.0),
    ]
    assert _sorted(withheld) == [(2018, 3, 6), (2018, 4, 2)]
    release, withheld = open_data.publish_open_trip_data(trips, f"{scratch_dir}/open", k=4)
    assert _sorted(release) == [
        (2018, 3, "month", None, None, 9, 4, 600.0), (2018, 3, "route", 1, 2, 5, 5, 600.0), (2018, 3, "route", 1, 4, 4, 4, 600.0),
    ]
    assert _sorted(withheld) == [(2018, 4, 2)]
    none = open_data.pooled_trips(trips.filter("false"))
    assert none.collect() == []


def test_warehouse_marks_repeats_and_keeps_incomplete_trips(spark, deliveries, scratch_dir):
    rows = [_record("g", "201901_trips.json", "2019-01-08", start=999, unplug_hourTime="2019-01-08", zip_code="28 005")]
    store = TripWarehouse(spark, f"{scratch_dir}/warehouse")
    catalogue = spark.createDataFrame([(64, "Centre"), (70, "Park")], STATIONS)
    with pytest.raises(ValueError):
        store.trips()
    first = store.build(deliveries.unionByName(raw_rows(spark, rows)), catalogue)
    trips = store.trips()
    assert sorted((r.record_id, r.source_file[:6], r.is_repeat) for r in trips.collect()) == [
        ("a", "201803", False), ("a", "201901", True), ("b", "201803", False), ("b", "201803", True), ("c", "201804", False),
        ("d", "201804", False), ("f", "201901", False), ("g", "201901", False),
    ]
    last = trips.filter("record_id = 'g'").first()
    assert (last.hour, last.zip, last.start_district, last.end_district, last.start_dock) == (None, "28005", "unknown", "Park", None)
    assert [tuple(r) for r in store.quarantine().collect()] == [("201804_trips_fix.json", "e", "date")]

    # A build that stops midway leaves the table as it was; a finished one replaces it.
    broken = deliveries.selectExpr("* EXCEPT (travel_time)", "CAST(raise_error('stopped') AS BIGINT) AS travel_time")
    with pytest.raises(Exception, match="stopped"):
        store.build(broken, catalogue)
    assert store.trips().count() == 8
    second = store.build(scan_trip_files(deliveries, ["201803_trips.json"]), catalogue)
    assert store.trips().count() == 3 and store.trips(first).count() == 8 and store.builds() == [second, first]


def test_only_repeated_records_are_shuffled_to_find_repeats(spark, monkeypatch):
    # Made-up records: "a" comes three times, twice in the same file, and one record without an id comes alone.
    rows = spark.createDataFrame([("a", "2", None), ("a", "1", None), ("a", "1", None), ("b", "1", None), (None, "1", "date")], "record_id string, source_file string, reason string")
    expected = [("None", "1", False), ("a", "1", False), ("a", "1", True), ("a", "2", True), ("b", "1", False)]
    marked = warehouse.mark_repeats(rows)
    alone = marked._jdf.queryExecution().optimizedPlan().toString().split("LeftAnti")[0]
    assert "Aggregate" not in alone and "Window" not in alone
    found = lambda df: sorted((str(r.record_id), r.source_file, r.is_repeat) for r in df.collect())
    assert found(marked) == expected
    monkeypatch.setattr(warehouse, "MAX_REPEATED", 0)
    assert found(warehouse.mark_repeats(rows)) == expected


def test_a_year_s_report_reads_that_year_of_the_warehouse(spark, data_root, scratch_dir):
    raw, stations = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("trip_records", "bike_stations"))
    store = TripWarehouse(spark, f"{scratch_dir}/warehouse")
    store.build(raw, stations)
    trips = store.trips()
    assert _sorted(report.annual_report(trips, 2018)) == _sorted(report.annual_report(parse_trips(raw), 2018))
    plan = trips.filter("year = 2018").selectExpr("start_station")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "(year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_cube_counts_a_rider_of_several_districts_once(spark):
    # Made-up trips: u1 rides in two districts, u2 in one, and one trip has no rider code.
    rows = [_record("a", "f"), _record("b", "f", start=70), _record("c", "f", rider="u2"), _record("d", "f", rider="u2"), _record("e", "f", rider=None)]
    trips, catalogue = parse_trips(raw_rows(spark, rows)), spark.createDataFrame([(64, "Centre")], STATIONS)
    found = {tuple(r)[:6]: tuple(r)[6:] for r in cube.usage_cube(trips, catalogue).collect()}
    assert len(found) == 3 * 2**5
    assert found[None, None, None, None, None, None] == found[2018, 3, 0, 1, 4, None] == (5, 2, 3000)
    assert found[2018, None, None, None, None, "Centre"] == (4, 2, 2400) and found[None, 3, None, None, None, "unknown"] == (1, 1, 600)
    assert cube.usage_cube(trips.filter("false"), catalogue).collect() == []
