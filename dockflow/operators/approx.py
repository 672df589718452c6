"""Estimates for exploration at scale: distinct riders, duration quantiles, heavy routes,
mergeable monthly rankings and stratified samples.

Each uses a mergeable summary that Spark combines before the shuffle - a HyperLogLog++
sketch, a quantile summary, a sketch of frequent stations - so a hot station or route costs no more than
a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.schema import TRIP_COLUMNS
from dockflow.session import materialize

# Stations whose departures a sketch counts; it takes some 200 kB at most.
TRACKED_STATIONS = 10_000


def approx_distinct_riders_by_station_month(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct rider-day codes and exact trips per year, month and origin.

    ``rsd`` is the relative standard deviation of the HyperLogLog++ sketch.
    """
    coded = trips.filter(F.col("user_day_code").isNotNull())
    return coded.groupBy(
        F.year("trip_date").alias("year"), F.month("trip_date").alias("month"), F.col("start_station").alias("station")
    ).agg(
        F.approx_count_distinct("user_day_code", rsd).alias("riders"),
        F.count(F.lit(1)).alias("trips"),
    )


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated 50th, 90th and 99th duration percentiles per year, dimension and code.

    Each trip is unpivoted into its age range and user type rows; ``percentile_approx``
    returns actual durations whose rank error is at most ``1/accuracy`` of the group size.
    """
    entries = F.array(
        F.struct(F.lit("age_range").alias("dimension"), F.col("age_range").alias("code")),
        F.struct(F.lit("user_type").alias("dimension"), F.col("user_type").alias("code")),
    )
    rows = trips.select(F.year("trip_date").alias("year"), "travel_time_s", F.explode(entries).alias("e"))
    q = rows.groupBy("year", "e.dimension", "e.code").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("travel_time_s", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "year", "dimension", F.col("code").cast("int"), "trips",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def heavy_hitter_routes(trips: DataFrame, share: float = 0.001) -> DataFrame:
    """Routes (round trips included) carrying at least ``share`` of all trips.

    Route counts are exact: a partial aggregate per route is bounded by the number of station
    pairs, and is computed once; the total is a scalar subquery over those counts, so no value
    passes through the driver and no join is needed.
    """
    routes = materialize(trips.groupBy("start_station", "end_station").agg(F.count(F.lit(1)).alias("trips")))
    total = routes.agg(F.sum("trips")).scalar()
    return routes.filter(F.col("trips") >= F.lit(share) * total)


def station_sketches(trips: DataFrame, tracked: int = TRACKED_STATIONS) -> DataFrame:
    """One sketch of departure counts per ``source_file, year, month``, for :func:`approx_station_rank_by_departures`.

    A sketch keeps the ``tracked`` busiest stations, whatever the number of trips.
    """
    return trips.groupBy("source_file", F.year("trip_date").alias("year"), F.month("trip_date").alias("month")).agg(
        F.expr(f"approx_top_k_accumulate(start_station, {int(tracked)}) AS sketch")
    )


def store_station_sketches(sketches: DataFrame, path: str) -> DataFrame:
    """Add the sketches of new files to those under ``path`` and return all of them.

    A file that is stored again replaces its earlier sketches. No trips of other files are read.
    """
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(path)
    return sketches.sparkSession.read.schema(sketches.schema).parquet(path).select(*sketches.columns)


def approx_station_rank_by_departures(sketches: DataFrame, tracked: int = TRACKED_STATIONS) -> DataFrame:
    """Station departure ranks per year, from merged :func:`station_sketches` alone.

    Counts are exact while a year has at most about ``tracked`` stations. Beyond that the rarest
    stations may be missing, and a count may be too high by a small share of the year's trips. Rank is
    dense by departures descending, ties sharing a rank; ``months`` says how many months were merged.
    """
    yearly = sketches.groupBy("year").agg(
        F.expr(f"approx_top_k_combine(sketch, {int(tracked)}) AS sketch"), F.count_distinct("month").cast("int").alias("months")
    )
    counts = yearly.selectExpr("year", "months", f"inline(approx_top_k_estimate(sketch, {int(tracked)})) AS (station, departures)")
    w = Window.partitionBy("year").orderBy(F.desc("departures"))
    return counts.select("year", "station", "departures", "months", F.dense_rank().over(w).cast("int").alias("rank"))


def sample_trips_by_month(trips: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A Bernoulli sample: every trip kept independently with probability ``fraction``.

    Independent per-row sampling is stratified by construction - each year-month keeps
    about ``fraction`` of its own trips - and copies of a record are sampled separately.
    The seeded generator gives the same sample when a task is recomputed.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be between 0 and 1")
    return trips.filter(F.rand(seed) < F.lit(fraction)).select(*TRIP_COLUMNS)


def _exact_sql() -> tuple[str, str]:
    from dockflow.sources.parse import CALENDAR_TRIPS_SQL

    heavy = f"""
WITH r AS (SELECT start_station, end_station, count(*) AS trips FROM ({CALENDAR_TRIPS_SQL}) c
           GROUP BY start_station, end_station)
SELECT * FROM r WHERE trips >= 0.001 * (SELECT sum(trips) FROM r)
"""
    ranks = f"""
WITH m AS (SELECT year, month, start_station AS station, count(*) AS departures FROM ({CALENDAR_TRIPS_SQL}) c
           GROUP BY year, month, start_station),
y AS (SELECT year, station, CAST(sum(departures) AS BIGINT) AS departures,
             (SELECT CAST(count(DISTINCT month) AS INTEGER) FROM m o WHERE o.year = m.year) AS months
      FROM m GROUP BY year, station)
SELECT year, station, departures, months,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY departures DESC) AS INTEGER) AS rank FROM y
"""
    return heavy, ranks


# DuckDB statements of the two estimates that are exact by construction.
HEAVY_HITTER_ROUTES_SQL, APPROX_STATION_RANK_BY_DEPARTURES_SQL = _exact_sql()
