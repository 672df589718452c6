"""Network views of the trips: origin-destination pairs, routes, daily flows, catalogue joins.

Joins with the station catalogue run after trips are aggregated to station pairs where the
result allows it, so the join input is bounded by stations, not trips, and the catalogue
side is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.operators.common import small_side
from dockflow.session import materialize
from dockflow.sources.parse import CALENDAR_TRIPS_SQL, VALID_TRIPS_SQL


def _mean_seconds() -> Column:
    return (F.sum("travel_time_s").cast("double") / F.count(F.lit(1))).alias("mean_seconds")


def od_matrix(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per year, month and origin-destination pair."""
    return trips.groupBy(
        F.year("trip_date").alias("year"), F.month("trip_date").alias("month"), "start_station", "end_station"
    ).agg(F.count(F.lit(1)).alias("trips"), _mean_seconds())


def top_routes(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used routes between two different stations per year."""
    counts = (
        trips.filter(F.col("start_station") != F.col("end_station"))
        .groupBy(F.year("trip_date").alias("year"), "start_station", "end_station")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("trips"), "start_station", "end_station")
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("year", F.col("rank").cast("int"), "start_station", "end_station", "trips")


def _ends(trips: DataFrame, *extra: str) -> DataFrame:
    """Each trip as two rows: its departure at the origin and its arrival at the destination."""
    ends = F.array(
        F.struct(F.col("start_station").alias("station"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station").alias("station"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    return trips.select(*extra, F.explode(ends).alias("e")).select(*extra, "e.*")


def station_daily_net_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net gain per departure date and station."""
    flows = _ends(trips, "trip_date").groupBy("trip_date", "station").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")
    )
    return flows.withColumn("net", F.col("arrivals") - F.col("departures"))


def _catalogue(stations: DataFrame) -> DataFrame:
    return stations.select(
        F.col("id"), F.regexp_replace("name", r"(?U)^\s+|\s+$", "").alias("name"), F.col("district")
    ).dropDuplicates(["id"])


def trips_with_station_names(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Every trip with origin and destination names and districts (NULL when unknown)."""
    cat = small_side(_catalogue(stations))
    start = cat.select(F.col("id").alias("start_station"), F.col("name").alias("start_name"),
                       F.col("district").alias("start_district"))
    end = cat.select(F.col("id").alias("end_station"), F.col("name").alias("end_name"),
                     F.col("district").alias("end_district"))
    return trips.join(start, "start_station", "left").join(end, "end_station", "left").select(
        "age_range", "user_day_code", "start_station", "end_station", "trip_date", "travel_time_s", "user_type",
        "start_name", "start_district", "end_name", "end_district",
    )


def district_flows(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips and mean duration per year between catalogue districts ('unknown' if missing)."""
    pairs = trips.groupBy(F.year("trip_date").alias("year"), "start_station", "end_station").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("travel_time_s").alias("seconds")
    )
    cat = small_side(_catalogue(stations))
    start = cat.select(F.col("id").alias("start_station"), F.col("district").alias("start_district"))
    end = cat.select(F.col("id").alias("end_station"), F.col("district").alias("end_district"))
    named = pairs.join(start, "start_station", "left").join(end, "end_station", "left")
    unknown = F.lit("unknown")
    flows = named.groupBy(
        "year",
        F.coalesce("start_district", unknown).alias("start_district"),
        F.coalesce("end_district", unknown).alias("end_district"),
    ).agg(F.sum("trips").alias("trips"), F.sum("seconds").alias("seconds"))
    return flows.select(
        "year", "start_district", "end_district", F.col("trips").cast("bigint"),
        (F.col("seconds").cast("double") / F.col("trips")).alias("mean_seconds"),
    )


def unknown_station_audit(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids used by trips but missing from the catalogue, with use counts and dates."""
    used = _ends(trips, "trip_date").groupBy("station").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.sum("arr").cast("bigint").alias("arrivals"),
        F.min("trip_date").alias("first_date"),
        F.max("trip_date").alias("last_date"),
    )
    known = small_side(stations.select(F.col("id").alias("station")).distinct())
    return used.join(known, "station", "left_anti")


def station_utilization(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Average daily departures per dock for each catalogue station and month with trips.

    The months with trips are a calendar-bounded list (at most 12 per year); it is computed
    as a scalar subquery and generated onto each catalogue row, with no join between the two.
    """
    # Departures per station and month: bounded by stations x months, computed once and read
    # both for the month list and for the counts.
    counts = materialize(trips.groupBy(
        F.col("start_station").alias("station"), F.year("trip_date").alias("year"), F.month("trip_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("departures")))
    months = counts.agg(F.array_sort(F.collect_set(F.struct("year", "month")))).scalar()
    grid = stations.select(F.col("id").alias("station"), "total_bases", F.explode(months).alias("ym")).select(
        "station", "total_bases", "ym.year", "ym.month"
    )
    joined = grid.join(counts, ["station", "year", "month"], "left")
    days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    dep = F.coalesce(F.col("departures"), F.lit(0).cast("bigint"))
    return joined.select(
        "station", "year", "month", dep.alias("departures"), days.alias("days"),
        F.try_divide(dep.cast("double"), days * F.col("total_bases")).alias("per_dock_day"),
    )


def station_year_growth(trips: DataFrame, year_before: int = 2018, year_after: int = 2019) -> DataFrame:
    """Departures per station in the months both years have trips, and their change."""
    if not year_before < year_after:
        raise ValueError("year_before must be earlier than year_after")
    # Departures per station, year and month of the two years: bounded by stations x 24,
    # computed once and read both for the shared months and for the per-station sums.
    monthly = materialize(
        trips.filter(F.year("trip_date").isin(year_before, year_after))
        .groupBy(F.year("trip_date").alias("year"), F.month("trip_date").alias("month"),
                 F.col("start_station").alias("station"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Calendar months with trips in both years: a scalar subquery of at most 12 values.
    shared = (
        monthly.groupBy("month").agg(F.count_distinct("year").alias("years")).filter("years = 2")
        .agg(F.coalesce(F.collect_list("month"), F.array().cast("array<int>")))
        .scalar()
    )
    compared = monthly.filter(F.array_contains(shared, F.col("month")))
    per = compared.groupBy("station").agg(
        F.sum(F.when(F.col("year") == year_before, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("trips_before"),
        F.sum(F.when(F.col("year") == year_after, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("trips_after"),
    )
    return per.select(
        "station",
        F.size(shared).cast("int").alias("months"),
        "trips_before",
        "trips_after",
        F.when(F.col("trips_before") != 0,
               F.lit(100.0) * (F.col("trips_after") - F.col("trips_before")) / F.col("trips_before")).alias("change_pct"),
    )


def trips_by_district(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips, mean duration and round-trip share per year and origin district.

    Trips are first counted per (year, origin station), so the catalogue join sees one row
    per station and year; stations missing from the catalogue fall under 'unknown'.
    """
    per_station = trips.selectExpr(
        "year(trip_date) AS year", "start_station", "travel_time_s", "start_station = end_station AS round_trip"
    ).groupBy("year", "start_station").agg(
        F.expr("count(1) AS trips"), F.expr("sum(travel_time_s) AS seconds"),
        F.expr("count(CASE WHEN round_trip THEN 1 END) AS round_trips"),
    )
    cat = small_side(_catalogue(stations).select(F.col("id").alias("start_station"), "district"))
    named = per_station.join(cat, "start_station", "left")
    agg = named.groupBy("year", F.coalesce("district", F.lit("unknown")).alias("district")).agg(
        F.expr("CAST(sum(trips) AS BIGINT) AS trips"), F.expr("sum(seconds) AS seconds"),
        F.expr("CAST(sum(round_trips) AS BIGINT) AS round_trips"),
    )
    return agg.selectExpr(
        "year", "district", "trips", "CAST(seconds AS DOUBLE) / trips AS mean_seconds",
        "100.0D * round_trips / trips AS round_trip_pct",
    )


def station_idle_days(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per catalogue station and month with trips, the days without any departure there.

    Distinct departure days per (station, year, month) are an aggregate bounded by stations x
    days; the months with trips come from the same aggregate (a scalar subquery of at most
    12 per year) and are generated onto each catalogue row.
    """
    active = materialize(
        trips.selectExpr("start_station AS station", "year(trip_date) AS year", "month(trip_date) AS month",
                         "trip_date").groupBy("station", "year", "month").agg(
            F.expr("count(DISTINCT trip_date) AS active_days"))
    )
    months = active.agg(F.array_sort(F.collect_set(F.struct("year", "month")))).scalar()
    grid = stations.select(F.col("id").alias("station"), F.explode(months).alias("ym")).select(
        "station", "ym.year", "ym.month"
    )
    joined = grid.join(active, ["station", "year", "month"], "left")
    return joined.selectExpr(
        "station", "year", "month",
        "CAST(dayofmonth(last_day(make_date(year, month, 1))) AS INT) AS days",
        "CAST(coalesce(active_days, 0) AS INT) AS active_days",
    ).selectExpr("*", "days - active_days AS idle_days")


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results, over trip_records and bike_stations.

OD_MATRIX_SQL = f"""
SELECT year, month, start_station, end_station, count(*) AS trips,
       CAST(sum(travel_time_s) AS DOUBLE) / count(*) AS mean_seconds
FROM ({CALENDAR_TRIPS_SQL}) c GROUP BY year, month, start_station, end_station
"""
TOP_ROUTES_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, start_station, end_station, trips FROM (
  SELECT year, start_station, end_station, count(*) AS trips,
         row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, start_station, end_station) AS rank
  FROM ({CALENDAR_TRIPS_SQL}) c WHERE start_station <> end_station GROUP BY year, start_station, end_station
) r WHERE rank <= 20
"""
STATION_DAILY_NET_FLOW_SQL = f"""
WITH e AS (SELECT trip_date, start_station AS station, 1 AS dep, 0 AS arr FROM ({VALID_TRIPS_SQL}) v
           UNION ALL SELECT trip_date, end_station, 0, 1 FROM ({VALID_TRIPS_SQL}) w)
SELECT trip_date, station, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM e GROUP BY trip_date, station
"""
TRIPS_WITH_STATION_NAMES_SQL = f"""
SELECT t.age_range, t.user_day_code, t.start_station, t.end_station, t.trip_date, t.travel_time_s, t.user_type,
       regexp_replace(s.name, '^\\s+|\\s+$', '', 'g') AS start_name, s.district AS start_district,
       regexp_replace(e.name, '^\\s+|\\s+$', '', 'g') AS end_name, e.district AS end_district
FROM ({VALID_TRIPS_SQL}) t
LEFT JOIN bike_stations s ON s.id = t.start_station
LEFT JOIN bike_stations e ON e.id = t.end_station
"""
DISTRICT_FLOWS_SQL = f"""
SELECT t.year, COALESCE(s.district, 'unknown') AS start_district, COALESCE(e.district, 'unknown') AS end_district,
       count(*) AS trips, CAST(sum(t.travel_time_s) AS DOUBLE) / count(*) AS mean_seconds
FROM ({CALENDAR_TRIPS_SQL}) t
LEFT JOIN bike_stations s ON s.id = t.start_station
LEFT JOIN bike_stations e ON e.id = t.end_station
GROUP BY ALL
"""
UNKNOWN_STATION_AUDIT_SQL = f"""
WITH e AS (SELECT trip_date, start_station AS station, 1 AS dep, 0 AS arr FROM ({VALID_TRIPS_SQL}) v
           UNION ALL SELECT trip_date, end_station, 0, 1 FROM ({VALID_TRIPS_SQL}) w)
SELECT station, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       min(trip_date) AS first_date, max(trip_date) AS last_date
FROM e WHERE station NOT IN (SELECT id FROM bike_stations) GROUP BY station
"""
STATION_UTILIZATION_SQL = f"""
WITH c AS (SELECT * FROM ({CALENDAR_TRIPS_SQL}) x),
m AS (SELECT DISTINCT year, month FROM c),
d AS (SELECT start_station AS station, year, month, count(*) AS departures FROM c GROUP BY ALL)
SELECT s.id AS station, m.year, m.month, COALESCE(d.departures, 0) AS departures,
       CAST(day(last_day(make_date(m.year, m.month, 1))) AS INTEGER) AS days,
       CASE WHEN s.total_bases <> 0 THEN COALESCE(d.departures, 0) / (day(last_day(make_date(m.year, m.month, 1))) * s.total_bases) END AS per_dock_day
FROM bike_stations s CROSS JOIN m LEFT JOIN d ON d.station = s.id AND d.year = m.year AND d.month = m.month
"""
STATION_YEAR_GROWTH_SQL = f"""
WITH c AS (SELECT year, month, start_station AS station FROM ({CALENDAR_TRIPS_SQL}) x WHERE year IN (2018, 2019)),
shared AS (SELECT month FROM c GROUP BY month HAVING count(DISTINCT year) = 2),
k AS (SELECT * FROM c WHERE month IN (SELECT month FROM shared))
SELECT station, CAST((SELECT count(*) FROM shared) AS INTEGER) AS months,
       count(*) FILTER (WHERE year = 2018) AS trips_before, count(*) FILTER (WHERE year = 2019) AS trips_after,
       CASE WHEN count(*) FILTER (WHERE year = 2018) <> 0
            THEN 100.0 * (count(*) FILTER (WHERE year = 2019) - count(*) FILTER (WHERE year = 2018))
                 / count(*) FILTER (WHERE year = 2018) END AS change_pct
FROM k GROUP BY station
"""
TRIPS_BY_DISTRICT_SQL = f"""
SELECT t.year, COALESCE(s.district, 'unknown') AS district, count(*) AS trips,
       CAST(sum(t.travel_time_s) AS DOUBLE) / count(*) AS mean_seconds,
       100.0 * count(*) FILTER (WHERE t.start_station = t.end_station) / count(*) AS round_trip_pct
FROM ({CALENDAR_TRIPS_SQL}) t LEFT JOIN bike_stations s ON s.id = t.start_station
GROUP BY ALL
"""
STATION_IDLE_DAYS_SQL = f"""
WITH c AS (SELECT * FROM ({CALENDAR_TRIPS_SQL}) x),
m AS (SELECT DISTINCT year, month FROM c),
a AS (SELECT start_station AS station, year, month, count(DISTINCT trip_date) AS active_days FROM c GROUP BY ALL)
SELECT s.id AS station, m.year, m.month,
       CAST(day(last_day(make_date(m.year, m.month, 1))) AS INTEGER) AS days,
       CAST(COALESCE(a.active_days, 0) AS INTEGER) AS active_days,
       CAST(day(last_day(make_date(m.year, m.month, 1))) - COALESCE(a.active_days, 0) AS INTEGER) AS idle_days
FROM bike_stations s CROSS JOIN m LEFT JOIN a ON a.station = s.id AND a.year = m.year AND a.month = m.month
"""
