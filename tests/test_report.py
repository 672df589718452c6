"""Reports: agreement with the standalone operators, one scan, and the text rendering."""

import os

import pytest

from dockflow import jobs, tables
from dockflow.operators import stations, usage
from dockflow.plans import report
from dockflow.sources.ingest import TripStore
from dockflow.sources.parse import parse_trips
from tests.conftest import raw_rows


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return tables.parsed_trips(spark, f"{data_root}/sf0.01")


def test_multi_year_report_equals_standalone_operators(trips):
    rep = report.multi_year_report(trips)
    got = {(r.year, r.metric, r.code): (r.station, r.trips, r.mean_minutes) for r in rep.collect()}
    expected = {}
    for name in ["top_departure_by_weekday", "top_arrival_by_weekday", "top_departure_by_user_type",
                 "top_arrival_by_user_type", "top_departure_by_age", "top_arrival_by_age"]:
        df = getattr(stations, name)(trips)
        code = df.columns[1]
        for r in df.collect():
            expected[(r.year, name, r[code])] = (r.station, r.trips, None)
    for name, code in [("trips_by_age", "age_range"), ("trips_by_user_type", "user_type")]:
        for r in getattr(usage, name)(trips).collect():
            expected[(r.year, name, r[code])] = (None, r.trips, None)
    for name, code in [("mean_duration_by_age", "age_range"), ("mean_duration_by_user_type", "user_type")]:
        for r in getattr(usage, name)(trips).collect():
            expected[(r.year, name, r[code])] = (None, None, r.mean_minutes)
    for r in usage.trips_by_month(trips).collect():
        expected[(r.year, "trips_by_month", r.month)] = (None, r.trips, None)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][:2] == v[:2]
        assert (got[k][2] is None and v[2] is None) or got[k][2] == pytest.approx(v[2], rel=1e-12)


def test_report_reads_its_input_once(trips):
    base = report.base_aggregate(trips)
    plan = base._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan


def test_unknown_season_is_rejected_before_any_work(trips):
    with pytest.raises(ValueError):
        report.multi_year_report(trips, season="Autumn")


def test_month_ranges_and_empty_years(trips):
    rep = report.multi_year_report(trips, years=[2017, 2030], month_range={2017: (4, 12)})
    months = {(r.year, r.code) for r in rep.filter("metric = 'trips_by_month'").collect()}
    assert months == {(2017, m) for m in range(4, 13)} | {(2030, m) for m in range(1, 13)}
    empty = rep.filter("year = 2030").collect()
    assert all(r.trips == 0 for r in empty)
    assert {r.metric for r in empty} == set(report.SECTION_ORDER) - {
        "trips_by_age", "mean_duration_by_age", "trips_by_user_type", "mean_duration_by_user_type"}


def test_annual_report_has_months_only_for_complete_years(trips):
    assert report.annual_report(trips, 2018).filter("metric = 'trips_by_month'").count() == 12
    assert report.annual_report(trips, 2017).filter("metric = 'trips_by_month'").count() == 0


def test_report_lines_and_text_output(trips, scratch_dir):
    lines = report.report_lines(report.multi_year_report(trips)).collect()
    assert lines and all(r.line and "\n" not in r.line for r in lines)
    by_section = {}
    for r in lines:
        by_section.setdefault((r.year, r.section), []).append(r.line_no)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_section.values())
    tops = [r for r in lines if r.section.startswith("top_")]
    assert any("none" in r.line for r in tops) or all(any(ch.isdigit() for ch in r.line) for r in tops)
    means = [r.line for r in lines if r.section.startswith("mean_")]
    assert all("." in m.split("lasts ")[1] for m in means)
    path = f"{scratch_dir}/text"
    report.write_report_text(report.report_lines(report.multi_year_report(trips)), path)
    assert sorted(d for d in os.listdir(path) if d.startswith("year=")) == ["year=2017", "year=2018", "year=2019"]


def test_operators_run_on_the_stored_table(spark, data_root, scratch_dir):
    TripStore(spark, scratch_dir).load(tables.raw_trips(spark, f"{data_root}/odd"))
    stored = tables.stored_trips(spark, scratch_dir)
    parsed = tables.parsed_trips(spark, f"{data_root}/odd")
    for op in (stations.top_arrival_by_age, usage.trips_by_month, usage.age_share):
        assert sorted(map(tuple, op(stored).collect())) == sorted(map(tuple, op(parsed).collect()))
    one_year = stored.filter("year = 2018")
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "(year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert sorted(map(tuple, report.annual_report(stored, 2018).collect())) == sorted(
        map(tuple, report.annual_report(parsed, 2018).collect()))
    assert sorted(map(tuple, report.multi_year_report(one_year).collect())) == sorted(
        map(tuple, report.multi_year_report(parsed, years=[2018]).collect()))


def test_codes_outside_a_domain_enter_no_ranking(spark):
    # 104 and -96 would land on code 4 of a neighbouring section if codes were only offset.
    record = {"_id": "x", "user_day_code": "u", "user_type": 1, "travel_time": 60, "source_file": "201801_trips.json",
              "unplug_hourTime": "2018-01-01T07:00:00.000+0100"}
    rows = [record | {"ageRange": age, "idunplug_station": station, "idplug_station": station}
            for age, station, times in [(4, 70, 2), (104, 65, 5), (-96, 66, 6)] for _ in range(times)]
    rows += [record | {"ageRange": 104, "idunplug_station": 70, "idplug_station": 70, "unplug_hourTime": "2019-01-01"}]
    trips = parse_trips(raw_rows(spark, rows))
    found = {(r.year, r.metric, r.code): (r.station, r.trips) for r in report.multi_year_report(trips).collect()}
    for name in ("top_departure_by_age", "top_arrival_by_age", "top_departure_by_user_type"):
        ranking = getattr(stations, name)(trips)
        expected = {(r.year, name, r[1]): (r.station, r.trips) for r in ranking.collect()}
        assert expected == {k: v for k, v in found.items() if k[1] == name}
    assert found[2018, "top_arrival_by_age", 4] == (70, 2)


def test_text_is_replaced_on_a_rerun(spark, data_root, scratch_dir):
    for _ in range(2):
        lines = jobs.write_report_lines(spark, f"{data_root}/sf0.001", f"{scratch_dir}/text")
    written = spark.read.text(f"{scratch_dir}/text")
    assert written.filter("value NOT LIKE '== %'").count() == lines.count()


def test_a_scope_without_trips_gives_an_empty_stored_report(spark, data_root):
    out = jobs.multi_year_report(spark, f"{data_root}/sf0.01", district=[])
    assert out.columns == report.REPORT_COLUMNS
    assert out.collect() == []


def test_years_may_be_empty_or_any_iterable(trips):
    assert report.multi_year_report(trips, years=[]).collect() == []
    listed = report.multi_year_report(trips, years=[2018, 2019]).collect()
    generated = report.multi_year_report(trips, years=(year for year in (2018, 2019, 2018))).collect()
    assert sorted(map(str, generated)) == sorted(map(str, listed))
