"""Usage counts, shares and mean durations per year.

All of these are one partial aggregate over the scoped trips followed by work on a result
whose size depends on years and codes, never on the number of trips. Zero-filled outputs
fold each year's few codes into a map and explode the domain against it, so the year list
comes from the same aggregate instead of a second scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.calendar import season_sql as season_expr
from dockflow.functions.calendar import weekday_sql
from dockflow.operators.common import fill_domain, years_table
from dockflow.operators.filters import district_condition, duckdb_district, duckdb_season, scope_trips
from dockflow.schema import AGE_RANGES, DEFAULT_DISTRICT, SEASONS, SHARE_USER_TYPES, WEEKDAYS
from dockflow.sources.parse import CALENDAR_TRIPS_SQL

WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

ZERO = "CAST(0 AS BIGINT)"
TRIPS = "count(1) AS trips"
# Integer sum divided by the count, then by 60 for minutes: exact up to one rounding.
MEAN_SECONDS = "CAST(sum(travel_time_s) AS DOUBLE) / count(1) AS mean_seconds"


def _by_year(trips: DataFrame, code_sql: str, name: str, *aggs: str) -> DataFrame:
    return trips.selectExpr("year(trip_date) AS year", f"{code_sql} AS {name}", "travel_time_s").groupBy(
        "year", name
    ).agg(*[F.expr(a) for a in aggs])


def trips_by_code(trips: DataFrame, code: str) -> DataFrame:
    """Trips per year and observed value of ``code``."""
    return _by_year(trips, code, code, TRIPS)


def trips_by_age(trips: DataFrame, district=DEFAULT_DISTRICT, season=None) -> DataFrame:
    """Scoped trips per year and observed age range code."""
    return trips_by_code(scope_trips(trips, district, season), "age_range")


def trips_by_user_type(trips: DataFrame, district=DEFAULT_DISTRICT, season=None) -> DataFrame:
    """Scoped trips per year and observed user type code."""
    return trips_by_code(scope_trips(trips, district, season), "user_type")


def mean_duration_by_code(trips: DataFrame, code: str) -> DataFrame:
    """Mean duration in seconds and minutes per year and observed value of ``code``."""
    means = _by_year(trips, code, code, MEAN_SECONDS)
    return means.selectExpr("*", "mean_seconds / 60.0D AS mean_minutes")


def mean_duration_by_age(trips: DataFrame, district=DEFAULT_DISTRICT, season=None) -> DataFrame:
    """Mean scoped trip duration per year and age range code, every duration included."""
    return mean_duration_by_code(scope_trips(trips, district, season), "age_range")


def mean_duration_by_user_type(trips: DataFrame, district=DEFAULT_DISTRICT, season=None) -> DataFrame:
    """Mean scoped trip duration per year and user type code, every duration included."""
    return mean_duration_by_code(scope_trips(trips, district, season), "user_type")


def month_counts_filled(
    counts: DataFrame,
    years: Iterable[int] | None = None,
    month_range: Mapping[int, tuple[int, int]] | None = None,
) -> DataFrame:
    """Spread per-(year, month) ``trips`` over each year's month range, 0 where absent.

    ``month_range`` gives (first, last) per year; other years use 1..12.
    """
    per_year = counts.groupBy("year").agg(F.expr("map_from_entries(collect_list(struct(month, trips))) AS found"))
    if years is not None:
        per_year = years_table(counts.sparkSession, years).join(per_year, "year", "left")
    ranges = sorted((month_range or {}).items())
    first = "CASE " + " ".join(f"WHEN year = {int(y)} THEN {int(a)}" for y, (a, _) in ranges) + " ELSE 1 END" if ranges else "1"
    last = "CASE " + " ".join(f"WHEN year = {int(y)} THEN {int(b)}" for y, (_, b) in ranges) + " ELSE 12 END" if ranges else "12"
    months = per_year.selectExpr("year", "found", f"explode(sequence({first}, {last})) AS month")
    return months.selectExpr("year", "month", f"coalesce(element_at(found, month), {ZERO}) AS trips")


def trips_by_month(
    trips: DataFrame,
    district=DEFAULT_DISTRICT,
    season=None,
    years: Iterable[int] | None = None,
    month_range: Mapping[int, tuple[int, int]] | None = None,
) -> DataFrame:
    """Scoped trips per year and month of the departure date, zero-filled over the range."""
    counts = _by_year(scope_trips(trips, district, season), "month(trip_date)", "month", TRIPS)
    return month_counts_filled(counts, years, month_range)


def _share(trips: DataFrame, code: str, domain: list[int]) -> DataFrame:
    filled = fill_domain(trips_by_code(trips, code), code, domain, None, {"trips": ("trips", ZERO)})
    return filled.selectExpr(
        "*",
        "CAST(CASE WHEN sum(trips) OVER (PARTITION BY year) > 0 "
        "THEN 100.0D * trips / sum(trips) OVER (PARTITION BY year) END AS DOUBLE) AS pct",
    )


def age_share(trips: DataFrame, district=DEFAULT_DISTRICT, season=None) -> DataFrame:
    """Trips and percentage of each age code 0-6 per year; other codes are left out."""
    return _share(scope_trips(trips, district, season), "age_range", AGE_RANGES)


def user_type_share(trips: DataFrame, district=DEFAULT_DISTRICT, season=None) -> DataFrame:
    """Trips and percentage of user types 1-3 per year; undetermined users are left out."""
    return _share(scope_trips(trips, district, season), "user_type", SHARE_USER_TYPES)


def year_coverage(trips: DataFrame) -> DataFrame:
    """Per year of all trips, the number of months with trips and whether all 12 have some."""
    months = trips.selectExpr("year(trip_date) AS year", "month(trip_date) AS month").distinct()
    per_year = months.groupBy("year").agg(F.expr("CAST(count(1) AS INT) AS months_present"))
    return per_year.selectExpr("*", "months_present = 12 AS is_complete")


def trips_by_season(trips: DataFrame, district=DEFAULT_DISTRICT) -> DataFrame:
    """Scoped trips per year and season, all four seasons present."""
    counts = _by_year(scope_trips(trips, district, None), season_expr("trip_date"), "season", TRIPS)
    return fill_domain(counts, "season", SEASONS, None, {"trips": ("trips", ZERO)})


def trips_by_weekday(trips: DataFrame, district=DEFAULT_DISTRICT, season=None) -> DataFrame:
    """Scoped trips per year and weekday (Monday 0) with the weekday name, zero-filled."""
    counts = _by_year(scope_trips(trips, district, season), weekday_sql("trip_date"), "weekday", TRIPS)
    filled = fill_domain(counts, "weekday", WEEKDAYS, None, {"trips": ("trips", ZERO)})
    names = ", ".join(f"'{n}'" for n in WEEKDAY_NAMES)
    return filled.selectExpr("year", "weekday", f"element_at(array({names}), weekday + 1) AS weekday_name", "trips")


def trips_by_hour(trips: DataFrame, district=DEFAULT_DISTRICT, season=None) -> DataFrame:
    """Scoped trips per year and local departure hour 0-23, zero-filled.

    Expects the ``hour`` column kept by :func:`dockflow.sources.parse.parse_trips`.
    """
    # Trips without a readable hour count under -1, outside the domain: they only make their
    # year appear.
    counts = _by_year(scope_trips(trips, district, season), "coalesce(hour, -1)", "hour", TRIPS)
    return fill_domain(counts, "hour", list(range(24)), None, {"trips": ("trips", ZERO)})


def weekday_hour_profile(trips: DataFrame, district=DEFAULT_DISTRICT, season=None) -> DataFrame:
    """Trips and mean duration per year, weekday and hour; all 168 cells per year."""
    scoped = scope_trips(trips, district, season)
    # Years come from all scoped trips; trips without a readable hour give the cell -1,
    # which is outside the domain and only makes its year appear.
    cell = f"CASE WHEN hour IS NULL THEN -1 ELSE {weekday_sql('trip_date')} * 24 + hour END"
    agg = _by_year(scoped, cell, "cell", TRIPS, MEAN_SECONDS)
    filled = fill_domain(
        agg, "cell", list(range(168)), None, {"trips": ("trips", ZERO), "mean_seconds": ("mean_seconds", None)}
    )
    return filled.selectExpr(
        "year", "CAST(cell DIV 24 AS INT) AS weekday", "CAST(cell % 24 AS INT) AS hour", "trips", "mean_seconds"
    )


def monthly_year_over_year(trips: DataFrame, district=DEFAULT_DISTRICT, season=None) -> DataFrame:
    """Each month's scoped trips next to the same month a year earlier, first to last year."""
    counts = _by_year(scope_trips(trips, district, season), "month(trip_date)", "month", TRIPS)
    # One row holding a map of at most (years x 12) month counts: bounded by the calendar.
    summary = counts.agg(
        F.expr("map_from_entries(collect_list(struct(year * 100 + month, trips))) AS m"),
        F.expr("min(year) AS y0"),
        F.expr("max(year) AS y1"),
    ).filter("y0 IS NOT NULL")
    grid = summary.selectExpr("m", "explode(sequence(y0, y1)) AS year").selectExpr(
        "m", "year", "explode(sequence(1, 12)) AS month"
    )
    return grid.selectExpr(
        "year",
        "month",
        f"coalesce(element_at(m, year * 100 + month), {ZERO}) AS trips",
        f"coalesce(element_at(m, (year - 1) * 100 + month), {ZERO}) AS prev_trips",
    ).selectExpr(
        "*", "CAST(CASE WHEN prev_trips <> 0 THEN 100.0D * (trips - prev_trips) / prev_trips END AS DOUBLE) AS change_pct"
    )


def district_share_by_month(trips: DataFrame, district=DEFAULT_DISTRICT) -> DataFrame:
    """Per year and month of all trips, the share starting in ``district``."""
    inside = district_condition(district)
    agg = trips.selectExpr(
        "year(trip_date) AS year", "month(trip_date) AS month", f"{inside} AS inside"
    ).groupBy("year", "month").agg(
        F.expr("count(1) AS total_trips"), F.expr("count(CASE WHEN inside THEN 1 END) AS district_trips")
    )
    return agg.selectExpr("*", "100.0D * district_trips / total_trips AS pct")


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Per year and user type, trips, round trips (origin = destination) and their share."""
    agg = trips.selectExpr(
        "year(trip_date) AS year", "user_type", "start_station = end_station AS round_trip"
    ).groupBy("year", "user_type").agg(F.expr(TRIPS), F.expr("count(CASE WHEN round_trip THEN 1 END) AS round_trips"))
    return agg.selectExpr("*", "100.0D * round_trips / trips AS pct")


def user_day_trip_distribution(trips: DataFrame) -> DataFrame:
    """How many rider-days (code, date, user type) make 1, 2, 3, ... trips, per year."""
    days = (
        trips.filter("user_day_code IS NOT NULL")
        .groupBy("user_day_code", "trip_date", "user_type")
        .agg(F.expr("count(1) AS trips_per_day"))
    )
    return days.selectExpr("year(trip_date) AS year", "user_type", "trips_per_day").groupBy(
        "year", "user_type", "trips_per_day"
    ).agg(F.expr("count(1) AS rider_days"))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results, over the raw table trip_records.

def _scoped(district=DEFAULT_DISTRICT, season=None) -> str:
    where = ["TRUE"]
    if district is not None:
        where.append(f"start_station IN {duckdb_district(district)}")
    if season is not None:
        where.append(f"{duckdb_season()} = '{season}'")
    return f"(SELECT * FROM ({CALENDAR_TRIPS_SQL}) c WHERE {' AND '.join(where)})"


TRIPS_BY_AGE_SQL = f"SELECT year, age_range, count(*) AS trips FROM {_scoped()} s GROUP BY year, age_range"
TRIPS_BY_USER_TYPE_SQL = f"SELECT year, user_type, count(*) AS trips FROM {_scoped()} s GROUP BY year, user_type"
MEAN_DURATION_BY_AGE_SQL = f"""
SELECT year, age_range, CAST(sum(travel_time_s) AS DOUBLE) / count(*) AS mean_seconds,
       CAST(sum(travel_time_s) AS DOUBLE) / count(*) / 60.0 AS mean_minutes
FROM {_scoped()} s GROUP BY year, age_range
"""
MEAN_DURATION_BY_USER_TYPE_SQL = f"""
SELECT year, user_type, CAST(sum(travel_time_s) AS DOUBLE) / count(*) AS mean_seconds,
       CAST(sum(travel_time_s) AS DOUBLE) / count(*) / 60.0 AS mean_minutes
FROM {_scoped()} s GROUP BY year, user_type
"""
TRIPS_BY_MONTH_SQL = f"""
WITH s AS {_scoped()},
grid AS (SELECT y.year, CAST(m.month AS INTEGER) AS month FROM (SELECT DISTINCT year FROM s) y, range(1, 13) m(month))
SELECT g.year, g.month, count(s.year) AS trips
FROM grid g LEFT JOIN s ON s.year = g.year AND s.month = g.month GROUP BY g.year, g.month
"""


def _share_sql(code: str, domain: list[int]) -> str:
    values = ", ".join(f"({c})" for c in domain)
    return f"""
WITH s AS {_scoped()},
grid AS (SELECT y.year, CAST(d.code AS INTEGER) AS code FROM (SELECT DISTINCT year FROM s) y, (VALUES {values}) d(code)),
c AS (SELECT g.year, g.code, count(s.year) AS trips FROM grid g
      LEFT JOIN s ON s.year = g.year AND s.{code} = g.code GROUP BY g.year, g.code)
SELECT year, code AS {code}, trips,
       CASE WHEN sum(trips) OVER (PARTITION BY year) > 0
            THEN 100.0 * trips / sum(trips) OVER (PARTITION BY year) END AS pct
FROM c
"""


AGE_SHARE_SQL = _share_sql("age_range", AGE_RANGES)
USER_TYPE_SHARE_SQL = _share_sql("user_type", SHARE_USER_TYPES)
YEAR_COVERAGE_SQL = f"""
SELECT year, CAST(count(DISTINCT month) AS INTEGER) AS months_present, count(DISTINCT month) = 12 AS is_complete
FROM ({CALENDAR_TRIPS_SQL}) c GROUP BY year
"""
TRIPS_BY_SEASON_SQL = f"""
WITH s AS (SELECT *, {duckdb_season()} AS season FROM {_scoped()} x),
grid AS (SELECT y.year, d.season FROM (SELECT DISTINCT year FROM s) y,
         (VALUES ('Spring'), ('Summer'), ('Fall'), ('Winter')) d(season))
SELECT g.year, g.season, count(s.year) AS trips FROM grid g
LEFT JOIN s ON s.year = g.year AND s.season = g.season GROUP BY g.year, g.season
"""
TRIPS_BY_WEEKDAY_SQL = f"""
WITH s AS {_scoped()},
grid AS (SELECT y.year, CAST(d.weekday AS INTEGER) AS weekday FROM (SELECT DISTINCT year FROM s) y, range(0, 7) d(weekday))
SELECT g.year, g.weekday,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][g.weekday + 1] AS weekday_name,
       count(s.year) AS trips
FROM grid g LEFT JOIN s ON s.year = g.year AND s.weekday = g.weekday GROUP BY g.year, g.weekday
"""
TRIPS_BY_HOUR_SQL = f"""
WITH s AS {_scoped()},
grid AS (SELECT y.year, CAST(d.hour AS INTEGER) AS hour FROM (SELECT DISTINCT year FROM s) y, range(0, 24) d(hour))
SELECT g.year, g.hour, count(s.year) AS trips
FROM grid g LEFT JOIN s ON s.year = g.year AND s.hour = g.hour GROUP BY g.year, g.hour
"""
WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH s AS {_scoped()},
grid AS (SELECT y.year, CAST(w.weekday AS INTEGER) AS weekday, CAST(h.hour AS INTEGER) AS hour
         FROM (SELECT DISTINCT year FROM s) y, range(0, 7) w(weekday), range(0, 24) h(hour))
SELECT g.year, g.weekday, g.hour, count(s.year) AS trips,
       CAST(sum(s.travel_time_s) AS DOUBLE) / count(s.year) AS mean_seconds
FROM grid g LEFT JOIN s ON s.year = g.year AND s.weekday = g.weekday AND s.hour = g.hour
GROUP BY g.year, g.weekday, g.hour
"""
MONTHLY_YEAR_OVER_YEAR_SQL = f"""
WITH s AS {_scoped()},
c AS (SELECT year, month, count(*) AS trips FROM s GROUP BY year, month),
grid AS (SELECT CAST(y.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month
         FROM range((SELECT min(year) FROM s), (SELECT max(year) FROM s) + 1) y(year), range(1, 13) m(month))
SELECT g.year, g.month, COALESCE(a.trips, 0) AS trips, COALESCE(b.trips, 0) AS prev_trips,
       CASE WHEN COALESCE(b.trips, 0) <> 0 THEN 100.0 * (COALESCE(a.trips, 0) - b.trips) / b.trips END AS change_pct
FROM grid g LEFT JOIN c a ON a.year = g.year AND a.month = g.month
LEFT JOIN c b ON b.year = g.year - 1 AND b.month = g.month
"""
DISTRICT_SHARE_BY_MONTH_SQL = f"""
SELECT year, month, count(*) AS total_trips,
       count(*) FILTER (WHERE start_station IN {duckdb_district()}) AS district_trips,
       100.0 * count(*) FILTER (WHERE start_station IN {duckdb_district()}) / count(*) AS pct
FROM ({CALENDAR_TRIPS_SQL}) c GROUP BY year, month
"""
ROUND_TRIP_SHARE_SQL = f"""
SELECT year, user_type, count(*) AS trips,
       count(*) FILTER (WHERE start_station = end_station) AS round_trips,
       100.0 * count(*) FILTER (WHERE start_station = end_station) / count(*) AS pct
FROM ({CALENDAR_TRIPS_SQL}) c GROUP BY year, user_type
"""
USER_DAY_TRIP_DISTRIBUTION_SQL = f"""
SELECT CAST(year(trip_date) AS INTEGER) AS year, user_type, trips_per_day, count(*) AS rider_days FROM (
  SELECT user_day_code, trip_date, user_type, count(*) AS trips_per_day
  FROM ({CALENDAR_TRIPS_SQL}) c WHERE user_day_code IS NOT NULL
  GROUP BY user_day_code, trip_date, user_type
) d GROUP BY year(trip_date), user_type, trips_per_day
"""
