"""Station rankings: busiest origin and destination per weekday, user type, age and season.

Each ranking counts trips per (year, code, station) with a partial aggregate, keeps the
station with the most trips per (year, code) - ties to the lowest id - and zero-fills every
code of the domain so an empty group shows as (NULL, 0). Codes outside the domain are ranked
nowhere but still decide which years appear.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.functions.calendar import season_sql as season_expr
from dockflow.functions.calendar import weekday_sql
from dockflow.operators.common import fill_domain
from dockflow.operators.filters import duckdb_district, duckdb_season, scope_trips
from dockflow.schema import AGE_RANGES, DEFAULT_DISTRICT, SEASONS, USER_TYPES, WEEKDAYS


def _dimension(name: str) -> str:
    if name == "weekday":
        return weekday_sql("trip_date")
    if name == "season":
        return season_expr("trip_date")
    return name


TRIPS = "count(1) AS trips"
BEST = "max(named_struct('t', trips, 's', -station)) AS b"


def busiest_station(
    trips: DataFrame,
    dimension: str,
    station_col: str,
    domain: Sequence,
    years: Iterable[int] | None = None,
    min_stations: int = 1,
) -> DataFrame:
    """Busiest ``station_col`` per year and code of ``dimension``, zero-filled over ``domain``.

    Output: ``year, <dimension>, station, trips``. Counts per (year, code, station) are a
    partial aggregate, so a hot station is combined before the shuffle; the winner per
    (year, code) is the maximum of (trips, -station), so ties go to the lowest id without a
    sort. With ``min_stations=2`` a group served by a single station also reports (NULL, 0).
    """
    counts = trips.selectExpr(
        "year(trip_date) AS year", f"{_dimension(dimension)} AS {dimension}", f"{station_col} AS station"
    ).groupBy("year", dimension, "station").agg(F.expr(TRIPS))
    best = counts.groupBy("year", dimension).agg(F.expr(BEST), F.expr("count(1) AS n_stations"))
    ok = f"n_stations >= {int(min_stations)}"
    best = best.selectExpr(
        "year", dimension, f"CASE WHEN {ok} THEN -b.s END AS station", f"CASE WHEN {ok} THEN b.t END AS trips"
    )
    return fill_domain(
        best, dimension, domain, years, {"station": ("station", None), "trips": ("trips", "CAST(0 AS BIGINT)")}
    )


def _ranked(direction: str, dimension: str, domain: Sequence):
    station_col = "start_station" if direction == "departure" else "end_station"

    def op(
        trips: DataFrame,
        district: Iterable[int] | None = DEFAULT_DISTRICT,
        season: str | None = None,
        years: Iterable[int] | None = None,
        min_stations: int = 1,
    ) -> DataFrame:
        scoped = scope_trips(trips, district, season)
        return busiest_station(scoped, dimension, station_col, domain, years, min_stations)

    op.__name__ = f"top_{direction}_by_{dimension}"
    op.__doc__ = (
        f"Busiest {'origin' if direction == 'departure' else 'destination'} station per year and "
        f"{dimension} code among scoped trips; columns year, {dimension}, station, trips."
    )
    return op


top_departure_by_weekday = _ranked("departure", "weekday", WEEKDAYS)
top_arrival_by_weekday = _ranked("arrival", "weekday", WEEKDAYS)
top_departure_by_user_type = _ranked("departure", "user_type", USER_TYPES)
top_arrival_by_user_type = _ranked("arrival", "user_type", USER_TYPES)
top_departure_by_age = _ranked("departure", "age_range", AGE_RANGES)
top_arrival_by_age = _ranked("arrival", "age_range", AGE_RANGES)


def top_departure_by_season(
    trips: DataFrame,
    district: Iterable[int] | None = DEFAULT_DISTRICT,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Busiest origin per season and year among district trips (no season filter)."""
    scoped = scope_trips(trips, district, None)
    return busiest_station(scoped, "season", "start_station", SEASONS, years)


def station_traffic(
    trips: DataFrame,
    district: Iterable[int] | None = DEFAULT_DISTRICT,
    season: str | None = None,
) -> DataFrame:
    """Trips per year, direction, dimension, code and station, for every observed code.

    Each trip is unpivoted into six (direction, dimension, code, station) rows inside the
    scan stage and counted with one partial aggregate, so the trips cross the shuffle once.
    """
    scoped = scope_trips(trips, district, season)
    dims = {"weekday": weekday_sql("trip_date"), "user_type": "user_type", "age_range": "age_range"}
    entries = [
        f"named_struct('direction', '{direction}', 'dimension', '{dim}', 'code', CAST({code} AS INT), "
        f"'station', {col})"
        for direction, col in (("departure", "start_station"), ("arrival", "end_station"))
        for dim, code in dims.items()
    ]
    exploded = scoped.selectExpr("year(trip_date) AS year", f"inline(array({', '.join(entries)}))")
    return exploded.groupBy("year", "direction", "dimension", "code", "station").agg(F.expr(TRIPS))


def top_k_departure_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest origin stations per year over the whole network.

    Ranking runs on per-(year, station) counts, so each window partition holds one year's
    stations, not its trips; Spark applies the rank limit before the window sort.
    """
    counts = trips.selectExpr("year(trip_date) AS year", "start_station AS station").groupBy(
        "year", "station"
    ).agg(F.expr(TRIPS))
    w = Window.partitionBy("year").orderBy(F.desc("trips"), F.asc("station"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("year", F.col("rank").cast("int"), "station", "trips")


def busiest_hour_by_station(trips: DataFrame) -> DataFrame:
    """For every origin station, the local departure hour with most trips (ties to lower hour).

    Expects the ``hour`` column kept by :func:`dockflow.sources.parse.parse_trips`.
    """
    counts = (
        trips.filter(F.col("hour").isNotNull())
        .groupBy(F.col("start_station").alias("station"), "hour")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    best = counts.groupBy("station").agg(
        F.max(F.struct(F.col("trips").alias("t"), (-F.col("hour")).alias("h"))).alias("b"),
        F.sum("trips").alias("total"),
    )
    return best.select("station", (-F.col("b.h")).cast("int").alias("hour"), F.col("b.t").alias("trips"), "total")


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results, over the raw table trip_records.

def _scope_where(district=DEFAULT_DISTRICT, season=None) -> str:
    terms = ["TRUE"]
    if district is not None:
        terms.append(f"start_station IN {duckdb_district(district)}")
    if season is not None:
        terms.append(f"{duckdb_season()} = '{season}'")
    return " AND ".join(terms)


def busiest_station_sql(dimension: str, station_col: str, domain: Sequence, where: str) -> str:
    """DuckDB statement of :func:`busiest_station` over the scoped calendar trips."""
    from dockflow.sources.parse import CALENDAR_TRIPS_SQL

    code = duckdb_season() if dimension == "season" else dimension
    values = ", ".join(f"('{c}')" if isinstance(c, str) else f"({c})" for c in domain)
    cast = "" if dimension == "season" else "CAST(g.code AS INTEGER)"
    return f"""
WITH t AS (SELECT *, {code} AS code FROM ({CALENDAR_TRIPS_SQL}) c WHERE {where}),
counts AS (SELECT year, code, {station_col} AS station, count(*) AS trips FROM t GROUP BY year, code, {station_col}),
best AS (SELECT *, row_number() OVER (PARTITION BY year, code ORDER BY trips DESC, station) AS rn FROM counts),
years AS (SELECT DISTINCT year FROM t),
grid AS (SELECT year, d.code FROM years, (VALUES {values}) d(code))
SELECT g.year, {cast or 'g.code'} AS {dimension}, b.station, COALESCE(b.trips, 0) AS trips
FROM grid g LEFT JOIN best b ON b.year = g.year AND b.code = g.code AND b.rn = 1
"""


TOP_DEPARTURE_BY_WEEKDAY_SQL = busiest_station_sql("weekday", "start_station", WEEKDAYS, _scope_where())
TOP_ARRIVAL_BY_WEEKDAY_SQL = busiest_station_sql("weekday", "end_station", WEEKDAYS, _scope_where())
TOP_DEPARTURE_BY_USER_TYPE_SQL = busiest_station_sql("user_type", "start_station", USER_TYPES, _scope_where())
TOP_ARRIVAL_BY_USER_TYPE_SQL = busiest_station_sql("user_type", "end_station", USER_TYPES, _scope_where())
TOP_DEPARTURE_BY_AGE_SQL = busiest_station_sql("age_range", "start_station", AGE_RANGES, _scope_where())
TOP_ARRIVAL_BY_AGE_SQL = busiest_station_sql("age_range", "end_station", AGE_RANGES, _scope_where())
TOP_DEPARTURE_BY_SEASON_SQL = busiest_station_sql("season", "start_station", SEASONS, _scope_where())


def _station_traffic_sql() -> str:
    from dockflow.sources.parse import CALENDAR_TRIPS_SQL

    parts = []
    for direction, col in (("departure", "start_station"), ("arrival", "end_station")):
        for dim in ("weekday", "user_type", "age_range"):
            parts.append(
                f"SELECT year, '{direction}' AS direction, '{dim}' AS dimension, CAST({dim} AS INTEGER) AS code, "
                f"{col} AS station FROM t"
            )
    union = " UNION ALL ".join(parts)
    return f"""
WITH t AS (SELECT * FROM ({CALENDAR_TRIPS_SQL}) c WHERE {_scope_where()})
SELECT year, direction, dimension, code, station, count(*) AS trips
FROM ({union}) u GROUP BY year, direction, dimension, code, station
"""


STATION_TRAFFIC_SQL = _station_traffic_sql()


def _top_k_sql(k: int = 10) -> str:
    from dockflow.sources.parse import CALENDAR_TRIPS_SQL

    return f"""
SELECT year, CAST(rank AS INTEGER) AS rank, station, trips FROM (
  SELECT year, start_station AS station, count(*) AS trips,
         row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, start_station) AS rank
  FROM ({CALENDAR_TRIPS_SQL}) c GROUP BY year, start_station
) r WHERE rank <= {k}
"""


TOP_K_DEPARTURE_STATIONS_SQL = _top_k_sql()


def _busiest_hour_sql() -> str:
    from dockflow.sources.parse import VALID_TRIPS_SQL

    return f"""
WITH c AS (SELECT start_station AS station, hour, count(*) AS trips FROM ({VALID_TRIPS_SQL}) v
           WHERE hour IS NOT NULL GROUP BY start_station, hour),
r AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY trips DESC, hour) AS rn,
             sum(trips) OVER (PARTITION BY station) AS total FROM c)
SELECT station, CAST(hour AS INTEGER) AS hour, trips, CAST(total AS BIGINT) AS total FROM r WHERE rn = 1
"""


BUSIEST_HOUR_BY_STATION_SQL = _busiest_hour_sql()
