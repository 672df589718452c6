"""Trip counts for public release in which no figure describes only a few people.

Routes with too few rider-days in a month are pooled by their origin, origins that are still too
small by month, and what remains then is withheld. A pool's riders are counted exactly: one person on
two small routes is one rider of the pool. Only the riders of small groups are carried from one
level to the next, fewer than ``k`` for each, so the later levels are small whatever the trips are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.common import small_side
from dockflow.session import materialize
from dockflow.sources.parse import CALENDAR_TRIPS_SQL

# Levels of detail, finest first, with the stations that a published row names.
LEVELS = {"route": ["start_station", "end_station"], "origin": ["start_station"], "month": []}
WITHHELD = "withheld"


def pooled_trips(trips: DataFrame, k: int = 5) -> DataFrame:
    """Every trip in exactly one group of ``k`` or more rider-days, or in its month's withheld rest.

    ``detail`` is ``route``, ``origin``, ``month`` or ``withheld``; stations that a group does not share
    are null. ``rider_days`` counts distinct ``user_day_code`` values; trips without a code add none.
    """
    rows = trips.selectExpr(
        "year(trip_date) AS year", "month(trip_date) AS month", "start_station", "end_station", "user_day_code", "1L AS trips", "travel_time_s AS seconds"
    )
    levels = []
    for detail, stations in LEVELS.items():
        keys = ["year", "month", *stations]
        riders = rows.groupBy(*keys, "user_day_code").agg(F.sum("trips").alias("trips"), F.sum("seconds").alias("seconds"))
        groups = materialize(riders.groupBy(*keys).agg(
            F.count("user_day_code").alias("rider_days"), F.sum("trips").alias("trips"), F.sum("seconds").alias("seconds")
        ))
        levels.append(groups.filter(F.col("rider_days") >= k).withColumn("detail", F.lit(detail)))
        small = groups.filter(F.col("rider_days") < k)
        if stations:
            rows = materialize(riders.join(small_side(small.select(*keys)), keys, "left_semi"))
    levels.append(small.withColumn("detail", F.lit(WITHHELD)))
    pooled = levels[0]
    for level in levels[1:]:
        pooled = pooled.unionByName(level, allowMissingColumns=True)
    return pooled.selectExpr(
        "year", "month", "detail", "start_station", "end_station", "trips", "rider_days", "CAST(seconds AS DOUBLE) / trips AS mean_seconds"
    )


def publish_open_trip_data(trips: DataFrame, path: str, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Write the release to ``path``/trips and return it with the trips withheld per month.

    A rerun replaces the release. The withheld counts go to ``path``/withheld, for the publisher only:
    a month's total less its published trips would tell as much.
    """
    pooled = materialize(pooled_trips(trips, k))
    parts = {
        "trips": pooled.filter(F.col("detail") != WITHHELD),
        "withheld": pooled.filter(F.col("detail") == WITHHELD).select("year", "month", "trips"),
    }
    for name, part in parts.items():
        part.write.mode("overwrite").parquet(f"{path}/{name}")
    release, withheld = (trips.sparkSession.read.parquet(f"{path}/{name}") for name in parts)
    return release, withheld


# ---------------------------------------------------------------------------------------
# DuckDB statement of the release.

OPEN_TRIP_DATA_SQL = f"""
WITH t AS (SELECT *, count(DISTINCT user_day_code) OVER (PARTITION BY year, month, start_station, end_station) AS on_route
           FROM ({CALENDAR_TRIPS_SQL}) c),
o AS (SELECT *, count(DISTINCT user_day_code) OVER (PARTITION BY year, month, start_station, on_route >= 5) AS from_origin FROM t),
d AS (SELECT *, CASE WHEN on_route >= 5 THEN 'route' WHEN from_origin >= 5 THEN 'origin' ELSE 'month' END AS detail FROM o)
SELECT year, month, detail, CASE WHEN detail <> 'month' THEN start_station END AS start_station,
       CASE WHEN detail = 'route' THEN end_station END AS end_station, count(*) AS trips,
       count(DISTINCT user_day_code) AS rider_days, CAST(sum(travel_time_s) AS DOUBLE) / count(*) AS mean_seconds
FROM d GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT user_day_code) >= 5
"""
