"""Published versions of the usage report: one for each delivery and year that it touched.

Every version covers the delivery and all before it. Instead of one report for each, the report's
facts are counted once per delivery. Running sums over the deliveries then give the counts as they
stood after each of them, and the sections of all versions are derived together.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.operators.quality import dedup_trips
from dockflow.plans.report import MULTI_YEAR_REPORT_SQL, REPORT_COLUMNS, base_aggregate, multi_year_report, sections_from_base
from dockflow.schema import DEFAULT_DISTRICT
from dockflow.session import materialize
from dockflow.sources.parse import VALID_TRIPS_SQL

VERSION_COLUMNS = ["source_file", *REPORT_COLUMNS]


def report_versions(
    trips: DataFrame, deliveries: Iterable[str] | None = None, district: Iterable[int] | None = DEFAULT_DISTRICT, season: str | None = None
) -> DataFrame:
    """The report of every year that a delivery touches, as it stood after that delivery.

    A delivery is a ``source_file``; they follow each other by name. It touches the years of its trips'
    dates, wherever the trips start. Repeated records count. ``deliveries`` limits the result to
    versions that these deliveries made. The last version of a year is its report over all trips.
    """
    spark = trips.sparkSession
    base = materialize(base_aggregate(trips, district, season, with_coverage=True, also_by=["source_file"]))
    # One entry per year and delivery. A year's versions are numbered in a row, and the numbers stand for years below.
    touched = sorted(tuple(r) for r in base.select("year", "source_file").distinct().collect())
    last = {year: number for number, (year, _) in enumerate(touched)}
    versions = spark.createDataFrame(
        [(number, year, name, last[year]) for number, (year, name) in enumerate(touched)], "version int, year int, source_file string, last int"
    )
    wanted = None if deliveries is None else set(deliveries)
    chosen = [number for number, (_, name) in enumerate(touched) if wanted is None or name in wanted]
    in_order = Window.partitionBy("year", "kind", "code", "station").orderBy("source_file")
    running = base.filter("kind <> 'coverage'").select(
        "year", "source_file", "kind", "code", "station", F.sum("trips").over(in_order).alias("trips"),
        F.sum("seconds").over(in_order).alias("seconds"), F.lead("source_file").over(in_order).alias("next_file"),
    )
    following = versions.select("year", F.col("source_file").alias("next_file"), F.col("version").alias("next"))
    # A count holds from the version that brought it to the one before the next change.
    standing = running.join(F.broadcast(versions), ["year", "source_file"]).join(F.broadcast(following), ["year", "next_file"], "left").selectExpr(
        "explode(sequence(version, coalesce(next - 1, last))) AS year", "kind", "code", "station", "trips", "seconds"
    )
    sections = sections_from_base(standing, chosen).withColumnRenamed("year", "version")
    return sections.join(F.broadcast(versions.drop("last")), "version").select(*VERSION_COLUMNS)


def publish_report_versions(trips: DataFrame, path: str, deliveries: Iterable[str] | None = None) -> DataFrame:
    """Store the versions under ``path``, a folder per delivery, and return all that are stored there.

    After a new delivery, name it in ``deliveries``: only its versions are written, and those of others
    stay as they are. Publishing a delivery again replaces its versions.
    """
    versions = report_versions(trips, deliveries)
    (
        versions.repartition("source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file").parquet(path)
    )
    return trips.sparkSession.read.schema(versions.schema).parquet(path).select(*VERSION_COLUMNS)


def report_without_repeats(trips: DataFrame) -> DataFrame:
    """Each figure of the report with all deliveries counted (``_all``) and with one trip per record id (``_once``).

    A figure is null where its report has none, for instance a code that only repeated records had.
    """
    keys, figures = ["year", "metric", "code"], ["station", "trips", "mean_minutes"]
    every, once = (
        multi_year_report(rows).withColumnsRenamed({c: f"{c}_{which}" for c in figures})
        for which, rows in (("all", trips), ("once", dedup_trips(trips)))
    )
    return every.join(once, keys, "full").select(*keys, *(f"{c}_{which}" for c in figures for which in ("all", "once")))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results.

# Raw records with one valid copy of each record id, as the report's statement reads them.
_ONE_PER_RECORD_SQL = f"""
SELECT record_id AS _id, user_day_code, user_type, travel_time_s AS travel_time, start_station AS idunplug_station, age_range AS ageRange,
       end_station AS idplug_station, departure_text AS unplug_hourTime, zip_code, source_file
FROM ({VALID_TRIPS_SQL}) v QUALIFY row_number() OVER (
  PARTITION BY record_id ORDER BY source_file, travel_time_s, start_station, age_range, user_day_code, end_station, trip_date, user_type) = 1
"""
REPORT_WITHOUT_REPEATS_SQL = f"""
WITH one_per_record AS ({_ONE_PER_RECORD_SQL}),
every AS ({MULTI_YEAR_REPORT_SQL}),
once AS ({MULTI_YEAR_REPORT_SQL.replace("FROM trip_records", "FROM one_per_record")})
SELECT year, metric, code, e.station AS station_all, o.station AS station_once, e.trips AS trips_all, o.trips AS trips_once,
       e.mean_minutes AS mean_minutes_all, o.mean_minutes AS mean_minutes_once
FROM every e FULL JOIN once o USING (year, metric, code)
"""
