"""District and season filters and the keyed slices of the station reports.

The district filter tests the origin station only: "arrivals" of a district are where the
trips that start in it end, which may lie outside it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from dockflow.functions.calendar import season_condition_sql
from dockflow.functions.calendar import weekday_sql
from dockflow.schema import DEFAULT_DISTRICT, SEASONS


def check_season(season: str | None) -> None:
    """Reject an unknown season name (case-sensitive) before any work is planned."""
    if season is not None and season not in SEASONS:
        raise ValueError(f"unknown season {season!r}; expected one of {SEASONS}")


def filter_district(trips: DataFrame, stations: Iterable[int] = DEFAULT_DISTRICT) -> DataFrame:
    """Trips whose origin station is in ``stations``; an empty list keeps nothing."""
    return trips.filter(district_condition(stations))


def filter_season(trips: DataFrame, season: str = "Spring") -> DataFrame:
    """Trips whose departure date falls in ``season`` (Spring, Summer, Fall or Winter)."""
    check_season(season)
    return trips.filter(season_condition_sql(season, "trip_date"))


def scope_condition(district: Iterable[int] | None = DEFAULT_DISTRICT, season: str | None = None) -> str:
    """SQL condition of the scope: origin in ``district`` (if given) and in ``season`` (if named)."""
    check_season(season)
    terms = ["TRUE"]
    if district is not None:
        terms.append(district_condition(district))
    if season is not None:
        terms.append(season_condition_sql(season, "trip_date"))
    return " AND ".join(terms)


def scope_trips(
    trips: DataFrame,
    district: Iterable[int] | None = DEFAULT_DISTRICT,
    season: str | None = None,
) -> DataFrame:
    """Apply the district filter when a list is given and the season filter when named."""
    return trips.filter(scope_condition(district, season))


def district_condition(stations: Iterable[int] = DEFAULT_DISTRICT, column: str = "start_station") -> str:
    """SQL condition: ``column`` is one of ``stations``; an empty list matches nothing."""
    ids = sorted({int(s) for s in stations})
    return f"{column} IN ({', '.join(str(i) for i in ids)})" if ids else "FALSE"


def _slice(trips: DataFrame, condition: str, station: str, other: str) -> DataFrame:
    return trips.filter(condition).selectExpr(
        f"{station} AS station", "user_day_code", f"{other} AS other_station", "trip_date"
    )


def departures_for_age(trips: DataFrame, age: int) -> DataFrame:
    """Trips of one age code keyed by origin station."""
    return _slice(trips, f"age_range = {int(age)}", "start_station", "end_station")


def arrivals_for_age(trips: DataFrame, age: int) -> DataFrame:
    """Trips of one age code keyed by destination station."""
    return _slice(trips, f"age_range = {int(age)}", "end_station", "start_station")


def departures_for_user_type(trips: DataFrame, user_type: int) -> DataFrame:
    """Trips of one user type keyed by origin station."""
    return _slice(trips, f"user_type = {int(user_type)}", "start_station", "end_station")


def arrivals_for_user_type(trips: DataFrame, user_type: int) -> DataFrame:
    """Trips of one user type keyed by destination station."""
    return _slice(trips, f"user_type = {int(user_type)}", "end_station", "start_station")


def departures_on_weekday(trips: DataFrame, weekday: int) -> DataFrame:
    """Trips of one weekday (Monday 0) keyed by origin station."""
    return _slice(trips, f"{weekday_sql('trip_date')} = {int(weekday)}", "start_station", "end_station")


def arrivals_on_weekday(trips: DataFrame, weekday: int) -> DataFrame:
    """Trips of one weekday (Monday 0) keyed by destination station."""
    return _slice(trips, f"{weekday_sql('trip_date')} = {int(weekday)}", "end_station", "start_station")


def duckdb_district(stations: Iterable[int] = DEFAULT_DISTRICT) -> str:
    """SQL list literal of a district, for the DuckDB statements."""
    ids = sorted({int(s) for s in stations})
    return "(" + ", ".join(str(i) for i in ids) + ")" if ids else "(NULL)"


def duckdb_season(date: str = "trip_date") -> str:
    """DuckDB expression of the season of a date column."""
    md = f"(month({date}) * 100 + day({date}))"
    return (
        f"CASE WHEN {date} IS NULL THEN NULL WHEN {md} BETWEEN 320 AND 620 THEN 'Spring' "
        f"WHEN {md} BETWEEN 621 AND 921 THEN 'Summer' WHEN {md} BETWEEN 922 AND 1220 THEN 'Fall' "
        f"ELSE 'Winter' END"
    )


def _trips_sql() -> str:
    from dockflow.sources.parse import VALID_TRIPS_SQL

    cols = "age_range, user_day_code, start_station, end_station, trip_date, travel_time_s, user_type"
    return f"SELECT {cols} FROM ({VALID_TRIPS_SQL}) v"


def _slice_sql(condition: str, station: str, other: str) -> str:
    return (
        f"SELECT {station} AS station, user_day_code, {other} AS other_station, trip_date "
        f"FROM ({_trips_sql()}) t WHERE {condition}"
    )


FILTER_DISTRICT_SQL = f"SELECT * FROM ({_trips_sql()}) t WHERE start_station IN {duckdb_district()}"
FILTER_SEASON_SQL = f"SELECT * FROM ({_trips_sql()}) t WHERE {duckdb_season()} = 'Spring'"
SCOPE_TRIPS_SQL = FILTER_DISTRICT_SQL
DEPARTURES_FOR_AGE_SQL = _slice_sql("age_range = 4", "start_station", "end_station")
ARRIVALS_FOR_AGE_SQL = _slice_sql("age_range = 4", "end_station", "start_station")
DEPARTURES_FOR_USER_TYPE_SQL = _slice_sql("user_type = 1", "start_station", "end_station")
ARRIVALS_FOR_USER_TYPE_SQL = _slice_sql("user_type = 1", "end_station", "start_station")
DEPARTURES_ON_WEEKDAY_SQL = _slice_sql("isodow(trip_date) - 1 = 0", "start_station", "end_station")
ARRIVALS_ON_WEEKDAY_SQL = _slice_sql("isodow(trip_date) - 1 = 0", "end_station", "start_station")
