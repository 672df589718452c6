"""Each query against an independent DuckDB statement of the same result."""

import math

import duckdb
import pytest

from dockflow import jobs
from dockflow.functions import columns_sql
from dockflow.operators import approx, filters, fleet, graph, journeys, network, quality, stations, usage
from dockflow.plans import cube, open_data, report, versions
from dockflow.sources import files, parse, warehouse

PAIRS = {
    "scan_trip_files": (jobs.scan_trip_files, files.SCAN_TRIP_FILES_SQL),
    "scan_trip_directory": (jobs.scan_trip_directory, files.SCAN_TRIP_DIRECTORY_SQL),
    "scan_trip_year": (jobs.scan_trip_year, files.SCAN_TRIP_YEAR_SQL),
    "union_trips": (jobs.union_trips, files.UNION_TRIPS_SQL),
    "ingest_trip_files": (jobs.ingest_trip_files, parse.INGEST_TRIP_FILES_SQL),
    "quarantine_invalid_trips": (jobs.quarantine_invalid_trips, parse.QUARANTINE_INVALID_TRIPS_SQL),
    "with_calendar": (jobs.with_calendar, columns_sql.WITH_CALENDAR_SQL),
    "with_weekday_name": (jobs.with_weekday_name, columns_sql.WITH_WEEKDAY_NAME_SQL),
    "with_season": (jobs.with_season, columns_sql.WITH_SEASON_SQL),
    "with_user_type_label": (jobs.with_user_type_label, columns_sql.WITH_USER_TYPE_LABEL_SQL),
    "with_age_label": (jobs.with_age_label, columns_sql.WITH_AGE_LABEL_SQL),
    "filter_district": (jobs.filter_district, filters.FILTER_DISTRICT_SQL),
    "filter_season": (jobs.filter_season, filters.FILTER_SEASON_SQL),
    "departures_for_age": (jobs.departures_for_age, filters.DEPARTURES_FOR_AGE_SQL),
    "arrivals_for_age": (jobs.arrivals_for_age, filters.ARRIVALS_FOR_AGE_SQL),
    "departures_for_user_type": (jobs.departures_for_user_type, filters.DEPARTURES_FOR_USER_TYPE_SQL),
    "arrivals_for_user_type": (jobs.arrivals_for_user_type, filters.ARRIVALS_FOR_USER_TYPE_SQL),
    "departures_on_weekday": (jobs.departures_on_weekday, filters.DEPARTURES_ON_WEEKDAY_SQL),
    "arrivals_on_weekday": (jobs.arrivals_on_weekday, filters.ARRIVALS_ON_WEEKDAY_SQL),
    "station_traffic": (jobs.station_traffic, stations.STATION_TRAFFIC_SQL),
    "top_departure_by_weekday": (jobs.top_departure_by_weekday, stations.TOP_DEPARTURE_BY_WEEKDAY_SQL),
    "top_arrival_by_weekday": (jobs.top_arrival_by_weekday, stations.TOP_ARRIVAL_BY_WEEKDAY_SQL),
    "top_departure_by_user_type": (jobs.top_departure_by_user_type, stations.TOP_DEPARTURE_BY_USER_TYPE_SQL),
    "top_arrival_by_user_type": (jobs.top_arrival_by_user_type, stations.TOP_ARRIVAL_BY_USER_TYPE_SQL),
    "top_departure_by_age": (jobs.top_departure_by_age, stations.TOP_DEPARTURE_BY_AGE_SQL),
    "top_arrival_by_age": (jobs.top_arrival_by_age, stations.TOP_ARRIVAL_BY_AGE_SQL),
    "top_departure_by_season": (jobs.top_departure_by_season, stations.TOP_DEPARTURE_BY_SEASON_SQL),
    "top_k_departure_stations": (jobs.top_k_departure_stations, stations.TOP_K_DEPARTURE_STATIONS_SQL),
    "busiest_hour_by_station": (jobs.busiest_hour_by_station, stations.BUSIEST_HOUR_BY_STATION_SQL),
    "trips_by_age": (jobs.trips_by_age, usage.TRIPS_BY_AGE_SQL),
    "trips_by_user_type": (jobs.trips_by_user_type, usage.TRIPS_BY_USER_TYPE_SQL),
    "mean_duration_by_age": (jobs.mean_duration_by_age, usage.MEAN_DURATION_BY_AGE_SQL),
    "mean_duration_by_user_type": (jobs.mean_duration_by_user_type, usage.MEAN_DURATION_BY_USER_TYPE_SQL),
    "trips_by_month": (jobs.trips_by_month, usage.TRIPS_BY_MONTH_SQL),
    "age_share": (jobs.age_share, usage.AGE_SHARE_SQL),
    "user_type_share": (jobs.user_type_share, usage.USER_TYPE_SHARE_SQL),
    "year_coverage": (jobs.year_coverage, usage.YEAR_COVERAGE_SQL),
    "trips_by_season": (jobs.trips_by_season, usage.TRIPS_BY_SEASON_SQL),
    "trips_by_weekday": (jobs.trips_by_weekday, usage.TRIPS_BY_WEEKDAY_SQL),
    "trips_by_hour": (jobs.trips_by_hour, usage.TRIPS_BY_HOUR_SQL),
    "weekday_hour_profile": (jobs.weekday_hour_profile, usage.WEEKDAY_HOUR_PROFILE_SQL),
    "monthly_year_over_year": (jobs.monthly_year_over_year, usage.MONTHLY_YEAR_OVER_YEAR_SQL),
    "district_share_by_month": (jobs.district_share_by_month, usage.DISTRICT_SHARE_BY_MONTH_SQL),
    "round_trip_share": (jobs.round_trip_share, usage.ROUND_TRIP_SHARE_SQL),
    "user_day_trip_distribution": (jobs.user_day_trip_distribution, usage.USER_DAY_TRIP_DISTRIBUTION_SQL),
    "annual_report": (jobs.annual_report, report.ANNUAL_REPORT_SQL),
    "multi_year_report": (jobs.multi_year_report, report.MULTI_YEAR_REPORT_SQL),
    "load_new_month": (jobs.load_new_month, parse.INGEST_TRIP_FILES_SQL),
    "od_matrix": (jobs.od_matrix, network.OD_MATRIX_SQL),
    "top_routes": (jobs.top_routes, network.TOP_ROUTES_SQL),
    "station_daily_net_flow": (jobs.station_daily_net_flow, network.STATION_DAILY_NET_FLOW_SQL),
    "trips_with_station_names": (jobs.trips_with_station_names, network.TRIPS_WITH_STATION_NAMES_SQL),
    "district_flows": (jobs.district_flows, network.DISTRICT_FLOWS_SQL),
    "unknown_station_audit": (jobs.unknown_station_audit, network.UNKNOWN_STATION_AUDIT_SQL),
    "station_utilization": (jobs.station_utilization, network.STATION_UTILIZATION_SQL),
    "station_year_growth": (jobs.station_year_growth, network.STATION_YEAR_GROWTH_SQL),
    "trips_by_district": (jobs.trips_by_district, network.TRIPS_BY_DISTRICT_SQL),
    "station_idle_days": (jobs.station_idle_days, network.STATION_IDLE_DAYS_SQL),
    "dedup_trips": (jobs.dedup_trips, quality.DEDUP_TRIPS_SQL),
    "late_record_audit": (jobs.late_record_audit, quality.LATE_RECORD_AUDIT_SQL),
    "file_quality_summary": (jobs.file_quality_summary, quality.FILE_QUALITY_SUMMARY_SQL),
    "duration_outliers": (jobs.duration_outliers, quality.DURATION_OUTLIERS_SQL),
    "trips_by_zip_code": (jobs.trips_by_zip_code, quality.TRIPS_BY_ZIP_CODE_SQL),
    "station_name_conflicts": (jobs.station_name_conflicts, quality.STATION_NAME_CONFLICTS_SQL),
    "station_components": (jobs.station_components, graph.STATION_COMPONENTS_SQL),
    "frequent_station_sequences": (jobs.frequent_station_sequences, journeys.FREQUENT_STATION_SEQUENCES_SQL),
    "user_day_chains": (jobs.user_day_chains, journeys.USER_DAY_CHAINS_SQL),
    "heavy_hitter_routes": (jobs.heavy_hitter_routes, approx.HEAVY_HITTER_ROUTES_SQL),
    "approx_station_rank_by_departures": (jobs.approx_station_rank_by_departures,
                                          approx.APPROX_STATION_RANK_BY_DEPARTURES_SQL),
    "build_trip_warehouse": (jobs.build_trip_warehouse, warehouse.TRIP_WAREHOUSE_SQL),
    "build_usage_cube": (jobs.build_usage_cube, cube.USAGE_CUBE_SQL),
    "report_without_repeats": (jobs.report_without_repeats, versions.REPORT_WITHOUT_REPEATS_SQL),
    "publish_open_trip_data": (jobs.publish_open_trip_data, open_data.OPEN_TRIP_DATA_SQL),
    "station_opening_stock": (jobs.station_opening_stock, fleet.STATION_OPENING_STOCK_SQL),
    "allocate_new_docks": (jobs.allocate_new_docks, fleet.ALLOCATE_NEW_DOCKS_SQL),
}

TABLES = ["trip_records", "bike_stations", "trip_files"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, duck(d)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb(spark, dataset, name):
    data_dir, con = dataset
    job, sql = PAIRS[name]
    df = job(spark, data_dir)
    got = df.collect()
    cur = con.execute(sql)
    assert df.columns == [c[0] for c in cur.description]
    assert _rows(got) == _rows(cur.fetchall())
