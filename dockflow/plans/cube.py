"""The usage cube: trips, rider-days and riding time for every combination of dimensions, with all totals.

Trips and seconds of finer cells add up to those of coarser ones, but rider-days do not, as one rider-day
can have trips in several cells. Most have trips in a single cell, though, and count once in each of its
totals. Only the others are counted as distinct codes, so few rows are expanded to all 64 combinations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.calendar import weekday_sql
from dockflow.operators.common import small_side
from dockflow.session import materialize
from dockflow.sources.parse import CALENDAR_TRIPS_SQL

DIMENSIONS = ["year", "month", "weekday", "user_type", "age_range", "district"]


def usage_cube(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per combination of values of some of the ``DIMENSIONS`` that has trips; null means all values.

    ``district`` is that of the origin, 'unknown' for stations missing from the catalogue. Repeated records
    count. ``rider_days`` counts distinct codes; trips without a code add none.
    """
    districts = small_side(stations.select(F.col("id").alias("start_station"), "district").dropDuplicates(["start_station"]))
    cells = trips.join(districts, "start_station", "left").selectExpr(
        "year(trip_date) AS year", "month(trip_date) AS month", f"{weekday_sql('trip_date')} AS weekday", "user_type", "age_range",
        "coalesce(district, 'unknown') AS district", "user_day_code", "travel_time_s",
    )
    riders = materialize(
        cells.groupBy(*DIMENSIONS, "user_day_code").agg(F.count("*").alias("trips"), F.sum("travel_time_s").alias("total_seconds"))
        .withColumn("cells", F.expr("IF(user_day_code IS NULL, 0, count(*) OVER (PARTITION BY user_day_code))"))
    )
    added = riders.groupBy(*DIMENSIONS).agg(
        F.sum("trips").alias("trips"), F.count_if(F.col("cells") == 1).alias("rider_days"), F.sum("total_seconds").alias("total_seconds")
    ).cube(*DIMENSIONS).agg(*(F.sum(c).alias(c) for c in ("trips", "rider_days", "total_seconds")))
    distinct = riders.filter("cells > 1").cube(*DIMENSIONS).agg(F.count_distinct("user_day_code").alias("rider_days"))
    both = added.unionByName(distinct, allowMissingColumns=True)
    return both.groupBy(*DIMENSIONS).agg(*(F.sum(c).alias(c) for c in ("trips", "rider_days", "total_seconds")))


def write_usage_cube(trips: DataFrame, stations: DataFrame, path: str) -> DataFrame:
    """Store the cube under ``path``, replacing an earlier one, and return the stored table."""
    usage_cube(trips, stations).write.mode("overwrite").parquet(path)
    return trips.sparkSession.read.parquet(path)


# DuckDB statement of the same result.
USAGE_CUBE_SQL = f"""
SELECT year, month, weekday, user_type, age_range, district, count(*) AS trips, count(DISTINCT user_day_code) AS rider_days,
       CAST(sum(travel_time_s) AS BIGINT) AS total_seconds
FROM (SELECT c.*, COALESCE(s.district, 'unknown') AS district FROM ({CALENDAR_TRIPS_SQL}) c LEFT JOIN bike_stations s ON s.id = c.start_station) t
GROUP BY CUBE (year, month, weekday, user_type, age_range, district)
"""
