"""Ready-to-run jobs over a data folder: each takes ``(spark, data_dir, **parameters)``.

``data_dir`` holds the input tables as Parquet (see :mod:`dockflow.tables`). Each job
reads them, runs one operator with its default parameters unless told otherwise, and
returns the result DataFrame without collecting it. Jobs that store tables write them under
the session's checkpoint folder (see :mod:`dockflow.session`) and return what they stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from dockflow import tables
from dockflow.functions import calendar, labels
from dockflow.operators import approx, filters, fleet, graph, journeys, models, network, quality, stations, trends, usage
from dockflow.plans import cube, open_data, report, versions
from dockflow.schema import DEFAULT_DISTRICT, STORED_COLUMNS, TRIP_COLUMNS
from dockflow.session import new_work_dir
from dockflow.sources import files, ingest, parse, warehouse

DEFAULT_YEAR = 2018


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.parsed_trips(spark, data_dir)


def _seven(df: DataFrame) -> DataFrame:
    return df.select(*TRIP_COLUMNS)


# Sources -------------------------------------------------------------------------------

def scan_trip_files(spark: SparkSession, data_dir: str, file_names: Iterable[str] | None = None) -> DataFrame:
    """Run ``files.scan_trip_files`` over the tables of ``data_dir``."""
    return files.scan_trip_files(tables.raw_trips(spark, data_dir), file_names)


def scan_trip_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``files.scan_trip_directory`` over the tables of ``data_dir``."""
    return files.scan_trip_directory(tables.trip_files(spark, data_dir))


def scan_trip_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Run ``files.scan_trip_year`` over the tables of ``data_dir``."""
    return files.scan_trip_year(tables.trip_files(spark, data_dir), year)


def union_trips(spark: SparkSession, data_dir: str, years: Iterable[int] = (2017, 2018, 2019)) -> DataFrame:
    """Raw records of the monthly files of the given years by name, one batch per year, in one table."""
    listing, raw = tables.trip_files(spark, data_dir), tables.raw_trips(spark, data_dir)
    names = {year: [r.file_name for r in files.scan_trip_year(listing, year).collect()] for year in sorted(set(years))}
    return files.union_trips([files.scan_trip_files(raw, of_year) for of_year in names.values()], spark)


def ingest_trip_files(spark: SparkSession, data_dir: str, on_error: str = "drop", output_path: str | None = None) -> DataFrame:
    """Store all raw records in one load under ``output_path`` (or a new folder) and return the trips."""
    store = ingest.TripStore(spark, output_path or new_work_dir(spark, "ingest"))
    store.load(tables.raw_trips(spark, data_dir), on_error=on_error)
    return store.trips().select(*STORED_COLUMNS)


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``parse.quarantine`` over the tables of ``data_dir``."""
    return parse.quarantine(tables.raw_trips(spark, data_dir))


def load_new_month(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Load every file that ``output_path`` (or a new folder) lacks, in name order, one by one."""
    raw = tables.raw_trips(spark, data_dir)
    store = ingest.TripStore(spark, output_path or new_work_dir(spark, "monthly"))
    store.resume(raw, [r.source_file for r in raw.select("source_file").distinct().collect()])
    return store.trips().select(*STORED_COLUMNS)


def build_trip_warehouse(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Rebuild the warehouse under ``output_path`` (or a new folder) from all raw records and return its trips."""
    store = warehouse.TripWarehouse(spark, output_path or new_work_dir(spark, "warehouse"))
    store.build(tables.raw_trips(spark, data_dir), tables.stations(spark, data_dir))
    return store.trips()


# Trip columns and filters ---------------------------------------------------------------

def with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``calendar.with_calendar`` over the tables of ``data_dir``."""
    return calendar.with_calendar(_seven(_trips(spark, data_dir)))


def with_weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``calendar.with_weekday_name`` over the tables of ``data_dir``."""
    return calendar.with_weekday_name(_seven(_trips(spark, data_dir)))


def with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``calendar.with_season`` over the tables of ``data_dir``."""
    return calendar.with_season(_seven(_trips(spark, data_dir)))


def with_user_type_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``labels.with_user_type_label`` over the tables of ``data_dir``."""
    return labels.with_user_type_label(_seven(_trips(spark, data_dir)))


def with_age_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``labels.with_age_label`` over the tables of ``data_dir``."""
    return labels.with_age_label(_seven(_trips(spark, data_dir)))


def filter_district(spark: SparkSession, data_dir: str, stations_list: Iterable[int] = DEFAULT_DISTRICT) -> DataFrame:
    """Run ``filters.filter_district`` over the tables of ``data_dir``."""
    return filters.filter_district(_seven(_trips(spark, data_dir)), stations_list)


def filter_season(spark: SparkSession, data_dir: str, season: str = "Spring") -> DataFrame:
    """Run ``filters.filter_season`` over the tables of ``data_dir``."""
    return filters.filter_season(_seven(_trips(spark, data_dir)), season)


def scope_trips(spark: SparkSession, data_dir: str, district=DEFAULT_DISTRICT, season: str | None = None) -> DataFrame:
    """Run ``filters.scope_trips`` over the tables of ``data_dir``."""
    return filters.scope_trips(_seven(_trips(spark, data_dir)), district, season)


def departures_for_age(spark: SparkSession, data_dir: str, age: int = 4) -> DataFrame:
    """Run ``filters.departures_for_age`` over the tables of ``data_dir``."""
    return filters.departures_for_age(_trips(spark, data_dir), age)


def arrivals_for_age(spark: SparkSession, data_dir: str, age: int = 4) -> DataFrame:
    """Run ``filters.arrivals_for_age`` over the tables of ``data_dir``."""
    return filters.arrivals_for_age(_trips(spark, data_dir), age)


def departures_for_user_type(spark: SparkSession, data_dir: str, user_type: int = 1) -> DataFrame:
    """Run ``filters.departures_for_user_type`` over the tables of ``data_dir``."""
    return filters.departures_for_user_type(_trips(spark, data_dir), user_type)


def arrivals_for_user_type(spark: SparkSession, data_dir: str, user_type: int = 1) -> DataFrame:
    """Run ``filters.arrivals_for_user_type`` over the tables of ``data_dir``."""
    return filters.arrivals_for_user_type(_trips(spark, data_dir), user_type)


def departures_on_weekday(spark: SparkSession, data_dir: str, weekday: int = 0) -> DataFrame:
    """Run ``filters.departures_on_weekday`` over the tables of ``data_dir``."""
    return filters.departures_on_weekday(_trips(spark, data_dir), weekday)


def arrivals_on_weekday(spark: SparkSession, data_dir: str, weekday: int = 0) -> DataFrame:
    """Run ``filters.arrivals_on_weekday`` over the tables of ``data_dir``."""
    return filters.arrivals_on_weekday(_trips(spark, data_dir), weekday)


# Station rankings -----------------------------------------------------------------------

def top_departure_by_weekday(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``stations.top_departure_by_weekday`` over the tables of ``data_dir``."""
    return stations.top_departure_by_weekday(_trips(spark, data_dir), **kw)


def top_arrival_by_weekday(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``stations.top_arrival_by_weekday`` over the tables of ``data_dir``."""
    return stations.top_arrival_by_weekday(_trips(spark, data_dir), **kw)


def top_departure_by_user_type(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``stations.top_departure_by_user_type`` over the tables of ``data_dir``."""
    return stations.top_departure_by_user_type(_trips(spark, data_dir), **kw)


def top_arrival_by_user_type(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``stations.top_arrival_by_user_type`` over the tables of ``data_dir``."""
    return stations.top_arrival_by_user_type(_trips(spark, data_dir), **kw)


def top_departure_by_age(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``stations.top_departure_by_age`` over the tables of ``data_dir``."""
    return stations.top_departure_by_age(_trips(spark, data_dir), **kw)


def top_arrival_by_age(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``stations.top_arrival_by_age`` over the tables of ``data_dir``."""
    return stations.top_arrival_by_age(_trips(spark, data_dir), **kw)


def top_departure_by_season(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``stations.top_departure_by_season`` over the tables of ``data_dir``."""
    return stations.top_departure_by_season(_trips(spark, data_dir), **kw)


def station_traffic(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``stations.station_traffic`` over the tables of ``data_dir``."""
    return stations.station_traffic(_trips(spark, data_dir), **kw)


def top_k_departure_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Run ``stations.top_k_departure_stations`` over the tables of ``data_dir``."""
    return stations.top_k_departure_stations(_trips(spark, data_dir), k)


def busiest_hour_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``stations.busiest_hour_by_station`` over the tables of ``data_dir``."""
    return stations.busiest_hour_by_station(_trips(spark, data_dir))


# Usage ------------------------------------------------------------------------------------

def trips_by_age(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``usage.trips_by_age`` over the tables of ``data_dir``."""
    return usage.trips_by_age(_trips(spark, data_dir), **kw)


def trips_by_user_type(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``usage.trips_by_user_type`` over the tables of ``data_dir``."""
    return usage.trips_by_user_type(_trips(spark, data_dir), **kw)


def mean_duration_by_age(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``usage.mean_duration_by_age`` over the tables of ``data_dir``."""
    return usage.mean_duration_by_age(_trips(spark, data_dir), **kw)


def mean_duration_by_user_type(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``usage.mean_duration_by_user_type`` over the tables of ``data_dir``."""
    return usage.mean_duration_by_user_type(_trips(spark, data_dir), **kw)


def trips_by_month(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``usage.trips_by_month`` over the tables of ``data_dir``."""
    return usage.trips_by_month(_trips(spark, data_dir), **kw)


def age_share(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``usage.age_share`` over the tables of ``data_dir``."""
    return usage.age_share(_trips(spark, data_dir), **kw)


def user_type_share(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``usage.user_type_share`` over the tables of ``data_dir``."""
    return usage.user_type_share(_trips(spark, data_dir), **kw)


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``usage.year_coverage`` over the tables of ``data_dir``."""
    return usage.year_coverage(_trips(spark, data_dir))


def trips_by_season(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``usage.trips_by_season`` over the tables of ``data_dir``."""
    return usage.trips_by_season(_trips(spark, data_dir), **kw)


def trips_by_weekday(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``usage.trips_by_weekday`` over the tables of ``data_dir``."""
    return usage.trips_by_weekday(_trips(spark, data_dir), **kw)


def trips_by_hour(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``usage.trips_by_hour`` over the tables of ``data_dir``."""
    return usage.trips_by_hour(_trips(spark, data_dir), **kw)


def weekday_hour_profile(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``usage.weekday_hour_profile`` over the tables of ``data_dir``."""
    return usage.weekday_hour_profile(_trips(spark, data_dir), **kw)


def monthly_year_over_year(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``usage.monthly_year_over_year`` over the tables of ``data_dir``."""
    return usage.monthly_year_over_year(_trips(spark, data_dir), **kw)


def district_share_by_month(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Run ``usage.district_share_by_month`` over the tables of ``data_dir``."""
    return usage.district_share_by_month(_trips(spark, data_dir), **kw)


def station_usage_breaks(spark: SparkSession, data_dir: str, penalty: float = 10.0) -> DataFrame:
    """Run ``trends.station_usage_breaks`` over the tables of ``data_dir``."""
    return trends.station_usage_breaks(_trips(spark, data_dir), penalty)


def round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``usage.round_trip_share`` over the tables of ``data_dir``."""
    return usage.round_trip_share(_trips(spark, data_dir))


def user_day_trip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``usage.user_day_trip_distribution`` over the tables of ``data_dir``."""
    return usage.user_day_trip_distribution(_trips(spark, data_dir))


# Reports ------------------------------------------------------------------------------------

def annual_report(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, district=DEFAULT_DISTRICT,
                  season: str | None = None) -> DataFrame:
    """Run ``report.annual_report`` over the tables of ``data_dir``."""
    return report.annual_report(_trips(spark, data_dir), year, district, season)


def multi_year_report(spark: SparkSession, data_dir: str, district=DEFAULT_DISTRICT, season: str | None = None,
                      years: Iterable[int] | None = None,
                      month_range: Mapping[int, tuple[int, int]] | None = None,
                      output_path: str | None = None) -> DataFrame:
    """Compute the report for every year and store it by year under ``output_path`` (or a new folder)."""
    out = report.multi_year_report(_trips(spark, data_dir), district, season, years, month_range)
    path = output_path or new_work_dir(spark, "report")
    report.write_report(out, path)
    # A report without rows leaves no file to take the columns from.
    return spark.read.schema(out.schema).parquet(path).select(*report.REPORT_COLUMNS)


def write_report_lines(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Render the default multi-year report as text and return the lines.

    The text goes to one folder per year under ``output_path`` (or a new folder); a rerun replaces them.
    """
    # The report reads a checkpointed base aggregate, so deriving the lines again for the
    # returned table costs no second scan of the trips.
    lines = report.report_lines(report.multi_year_report(_trips(spark, data_dir)))
    report.write_report_text(lines, output_path or new_work_dir(spark, "report-text"))
    return lines


def publish_report_versions(spark: SparkSession, data_dir: str, output_path: str | None = None,
                            deliveries: Iterable[str] | None = None) -> DataFrame:
    """Publish the report as it stood after each delivery under ``output_path`` (or a new folder)."""
    return versions.publish_report_versions(_trips(spark, data_dir), output_path or new_work_dir(spark, "report-versions"), deliveries)


def report_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``versions.report_without_repeats`` over the tables of ``data_dir``."""
    return versions.report_without_repeats(_trips(spark, data_dir))


def publish_open_trip_data(spark: SparkSession, data_dir: str, k: int = 5, output_path: str | None = None) -> DataFrame:
    """Write the public release and the withheld counts under ``output_path`` (or a new folder); return the release."""
    return open_data.publish_open_trip_data(_trips(spark, data_dir), output_path or new_work_dir(spark, "open-data"), k)[0]


def build_usage_cube(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the usage cube to ``output_path`` (or a new folder) and return it."""
    return cube.write_usage_cube(_trips(spark, data_dir), tables.stations(spark, data_dir), output_path or new_work_dir(spark, "usage-cube"))


# Fleet -----------------------------------------------------------------------------------------

def station_opening_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``fleet.station_opening_stock`` over the tables of ``data_dir``."""
    return fleet.station_opening_stock(_trips(spark, data_dir), tables.stations(spark, data_dir))


def allocate_new_docks(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Run ``fleet.allocate_new_docks`` over the tables of ``data_dir``."""
    return fleet.allocate_new_docks(station_opening_stock(spark, data_dir), tables.stations(spark, data_dir), n)


def plan_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``fleet.plan_rebalancing`` over the tables of ``data_dir``."""
    return fleet.plan_rebalancing(_trips(spark, data_dir), tables.stations(spark, data_dir))


# Network and catalogue ----------------------------------------------------------------------

def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``network.od_matrix`` over the tables of ``data_dir``."""
    return network.od_matrix(_trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Run ``network.top_routes`` over the tables of ``data_dir``."""
    return network.top_routes(_trips(spark, data_dir), k)


def station_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``network.station_daily_net_flow`` over the tables of ``data_dir``."""
    return network.station_daily_net_flow(_trips(spark, data_dir))


def trips_with_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``network.trips_with_station_names`` over the tables of ``data_dir``."""
    return network.trips_with_station_names(_trips(spark, data_dir), tables.stations(spark, data_dir))


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``network.district_flows`` over the tables of ``data_dir``."""
    return network.district_flows(_trips(spark, data_dir), tables.stations(spark, data_dir))


def unknown_station_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``network.unknown_station_audit`` over the tables of ``data_dir``."""
    return network.unknown_station_audit(_trips(spark, data_dir), tables.stations(spark, data_dir))


def station_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``network.station_utilization`` over the tables of ``data_dir``."""
    return network.station_utilization(_trips(spark, data_dir), tables.stations(spark, data_dir))


def trips_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``network.trips_by_district`` over the tables of ``data_dir``."""
    return network.trips_by_district(_trips(spark, data_dir), tables.stations(spark, data_dir))


def station_idle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``network.station_idle_days`` over the tables of ``data_dir``."""
    return network.station_idle_days(_trips(spark, data_dir), tables.stations(spark, data_dir))


def station_year_growth(spark: SparkSession, data_dir: str, year_before: int = 2018, year_after: int = 2019) -> DataFrame:
    """Run ``network.station_year_growth`` over the tables of ``data_dir``."""
    return network.station_year_growth(_trips(spark, data_dir), year_before, year_after)


# Data quality -----------------------------------------------------------------------------------

def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid trips by record id and store them as their own table."""
    out = quality.dedup_trips(_trips(spark, data_dir))
    path = f"{new_work_dir(spark, 'dedup')}/trips"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``quality.late_record_audit`` over the tables of ``data_dir``."""
    return quality.late_record_audit(_trips(spark, data_dir))


def file_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``quality.file_quality_summary`` over the tables of ``data_dir``."""
    return quality.file_quality_summary(tables.raw_trips(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``quality.duration_outliers`` over the tables of ``data_dir``."""
    return quality.duration_outliers(_trips(spark, data_dir))


def trips_by_zip_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``quality.trips_by_zip_code`` over the tables of ``data_dir``."""
    return quality.trips_by_zip_code(_trips(spark, data_dir))


def station_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``quality.station_name_conflicts`` over the tables of ``data_dir``."""
    return quality.station_name_conflicts(tables.stations(spark, data_dir))


# Graphs and estimates -------------------------------------------------------------------------

def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``graph.station_pagerank`` over the tables of ``data_dir``."""
    return graph.station_pagerank(_trips(spark, data_dir))


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``graph.station_components`` over the tables of ``data_dir``."""
    return graph.station_components(_trips(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``graph.station_communities`` over the tables of ``data_dir``."""
    return graph.station_communities(_trips(spark, data_dir))


def user_day_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``journeys.user_day_chains`` over the tables of ``data_dir``."""
    return journeys.user_day_chains(_trips(spark, data_dir))


def frequent_station_sequences(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Run ``journeys.frequent_station_sequences`` over the tables of ``data_dir``."""
    return journeys.frequent_station_sequences(_trips(spark, data_dir), k)


def approx_distinct_riders_by_station_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``approx.approx_distinct_riders_by_station_month`` over the tables of ``data_dir``."""
    return approx.approx_distinct_riders_by_station_month(_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``approx.approx_duration_quantiles`` over the tables of ``data_dir``."""
    return approx.approx_duration_quantiles(_trips(spark, data_dir))


def heavy_hitter_routes(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Run ``approx.heavy_hitter_routes`` over the tables of ``data_dir``."""
    return approx.heavy_hitter_routes(_trips(spark, data_dir), share)


def approx_station_rank_by_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch the departures of all files and rank the stations by the merged sketches."""
    sketches = approx.store_station_sketches(approx.station_sketches(_trips(spark, data_dir)), new_work_dir(spark, "station-sketches"))
    return approx.approx_station_rank_by_departures(sketches)


def sample_trips_by_month(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """Run ``approx.sample_trips_by_month`` over the tables of ``data_dir``."""
    return approx.sample_trips_by_month(_trips(spark, data_dir), fraction)


# Models ------------------------------------------------------------------------------------------

def station_zones_kmeans(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Run ``models.station_zones_kmeans`` over the tables of ``data_dir``."""
    return models.station_zones_kmeans(tables.stations(spark, data_dir), k)


def station_usage_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Run ``models.station_usage_profile_clusters`` over the tables of ``data_dir``."""
    return models.station_usage_profile_clusters(_trips(spark, data_dir), k)


def rider_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``models.rider_day_anomalies`` over the tables of ``data_dir``."""
    return models.rider_day_anomalies(_trips(spark, data_dir), tables.stations(spark, data_dir))


def forecast_station_demand(spark: SparkSession, data_dir: str, horizon_days: int = 14) -> DataFrame:
    """Run ``models.forecast_station_demand`` over the tables of ``data_dir``."""
    return models.forecast_station_demand(_trips(spark, data_dir), horizon_days)


def predict_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``models.predict_user_type`` over the tables of ``data_dir``."""
    return models.predict_user_type(_trips(spark, data_dir))


def predict_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``models.predict_travel_time`` over the tables of ``data_dir``."""
    return models.predict_travel_time(_trips(spark, data_dir))
