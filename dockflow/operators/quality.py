"""Data quality: repeated deliveries, misfiled records, per-file health, odd durations,
postal codes and colliding station names."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from dockflow.schema import RAW_COLUMNS, TRIP_COLUMNS
from dockflow.sources.parse import CALENDAR_TRIPS_SQL, REASON_SQL, TYPED_SQL, VALID_TRIPS_SQL


def dedup_trips(trips: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One parsed trip per record id, with the earliest file holding it and its copy count.

    When copies differ, the copy from the earliest file wins, then the lowest duration, then
    the lowest origin station (remaining columns break any further tie). This is a plain
    aggregate over a struct ordered that way, combined before the shuffle, so an id delivered
    many times costs no more than one delivered once. ``also`` names further columns to keep.
    """
    order = ["source_file", "travel_time_s", "start_station"]
    rest = [*(c for c in TRIP_COLUMNS if c not in order), *also]
    best = trips.groupBy("record_id").agg(
        F.min(F.struct(*[F.col(c) for c in order + rest])).alias("b"),
        F.count(F.lit(1)).alias("copies"),
    )
    return best.select("record_id", *[F.col(f"b.{c}").alias(c) for c in (*TRIP_COLUMNS, *also)], "b.source_file", "copies")


def _file_month_index(name) -> F.Column:
    ym = F.regexp_extract(name, r"^([0-9]{4})([0-9]{2})", 0)
    return F.when(
        F.length(ym) == 6, F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 5, 2).cast("int") - 1
    )


def late_record_audit(trips: DataFrame) -> DataFrame:
    """Per file, valid rows, rows from the previous month (late) and from elsewhere (misfiled)."""
    trip_month = F.year("trip_date") * 12 + F.month("trip_date") - 1
    file_month = _file_month_index(F.col("source_file"))
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(trip_month == file_month - 1, F.lit(1))).alias("late_rows"),
        F.count(F.when(~(trip_month == file_month) & ~(trip_month == file_month - 1), F.lit(1))).alias("misfiled_rows"),
    )


def file_quality_summary(raw: DataFrame) -> DataFrame:
    """Per input file: records, valid and invalid ones by reason, and exact repeats.

    Identical rows are grouped first (one shuffle of the raw rows), so validation runs once
    per distinct row and repeats are the group sizes minus one.
    """
    distinct = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    typed = distinct.selectExpr("source_file", "n", *[f"{sql} AS {name}" for name, sql in TYPED_SQL.items()])
    reason = typed.selectExpr("source_file", "n", f"{REASON_SQL} AS reason")
    n = F.col("n")

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    r = F.col("reason")
    return reason.groupBy("source_file").agg(
        F.sum(n).cast("bigint").alias("records"),
        rows_where(r.isNull()).alias("valid"),
        rows_where(r.isNotNull()).alias("invalid"),
        rows_where(r == "date").alias("bad_date"),
        rows_where(r.isin("age_range", "user_type")).alias("missing_code"),
        rows_where(r.isin("start_station", "end_station")).alias("missing_station"),
        rows_where(r == "travel_time").alias("missing_duration"),
        F.sum(n - 1).cast("bigint").alias("repeated"),
    )


def duration_outliers(trips: DataFrame, min_route_trips: int = 20, whisker: float = 3.0) -> DataFrame:
    """Trips whose duration is non-positive, over a day, or far above their route's range.

    Route quartiles are exact nearest-rank percentiles (``percentile_disc``), aggregated per
    route with partial value counts; the per-route result is then joined back to the trips,
    where adaptive execution splits a hot route's partition.
    """
    stats = trips.groupBy("start_station", "end_station").agg(
        F.expr("percentile_disc(0.25) WITHIN GROUP (ORDER BY travel_time_s)").alias("q1"),
        F.expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY travel_time_s)").alias("q3"),
        F.count(F.lit(1)).alias("n"),
    ).filter(F.col("n") >= min_route_trips)
    t = F.col("travel_time_s")
    route_cut = F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1"))
    joined = trips.join(stats, ["start_station", "end_station"], "left")
    reason = (
        F.when(t <= 0, F.lit("non_positive"))
        .when(t > 86400, F.lit("too_long"))
        .when(F.col("n").isNotNull() & (t > route_cut), F.lit("route"))
    )
    return joined.select("start_station", "end_station", "trip_date", "travel_time_s", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def clean_zip(zip_code) -> F.Column:
    """The postal code without white space if it is then exactly five ASCII digits, else 'unknown'."""
    squeezed = F.regexp_replace(zip_code, r"(?U)\s", "")
    return F.when(squeezed.rlike("^[0-9]{5}$"), squeezed).otherwise(F.lit("unknown"))


def trips_by_zip_code(trips: DataFrame) -> DataFrame:
    """Trips per year and cleaned postal code."""
    return trips.groupBy(F.year("trip_date").alias("year"), clean_zip(F.col("zip_code")).alias("zip")).agg(
        F.count(F.lit(1)).alias("trips")
    )


@F.pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC normal form (composed accents), vectorised over an Arrow batch."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def normalized_name(name) -> F.Column:
    """NFC, white-space runs collapsed to one space, trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(nfc(name), r"(?U)\s+", " ")))


def station_name_conflicts(stations: DataFrame) -> DataFrame:
    """Catalogue stations whose normalised names are shared with another station."""
    named = stations.select(F.col("id"), normalized_name(F.col("name")).alias("norm_name"))
    w = Window.partitionBy("norm_name")
    counted = named.withColumn("stations", F.count(F.lit(1)).over(w))
    return counted.filter(F.col("stations") > 1)


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results.

DEDUP_TRIPS_SQL = f"""
SELECT record_id, age_range, user_day_code, start_station, end_station, trip_date, travel_time_s, user_type,
       source_file, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY record_id) AS copies,
         row_number() OVER (PARTITION BY record_id ORDER BY source_file, travel_time_s, start_station,
                            age_range, user_day_code, end_station, trip_date, user_type) AS rn
  FROM ({VALID_TRIPS_SQL}) v
) d WHERE rn = 1
"""
LATE_RECORD_AUDIT_SQL = f"""
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE year * 12 + month - 1 = fm - 1) AS late_rows,
       count(*) FILTER (WHERE NOT (year * 12 + month - 1 = fm) AND NOT (year * 12 + month - 1 = fm - 1)) AS misfiled_rows
FROM (SELECT *, CAST(substr(source_file, 1, 4) AS INTEGER) * 12 + CAST(substr(source_file, 5, 2) AS INTEGER) - 1 AS fm
      FROM ({CALENDAR_TRIPS_SQL}) c) x
GROUP BY source_file
"""
FILE_QUALITY_SUMMARY_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM trip_records GROUP BY ALL),
r AS (SELECT source_file, n,
        CASE
          WHEN unplug_hourTime IS NULL
            OR NOT regexp_full_match(substr(unplug_hourTime, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR try_strptime(substr(unplug_hourTime, 1, 10), '%Y-%m-%d') IS NULL THEN 'date'
          WHEN ageRange IS NULL THEN 'age_range'
          WHEN user_type IS NULL THEN 'user_type'
          WHEN idunplug_station IS NULL THEN 'start_station'
          WHEN idplug_station IS NULL THEN 'end_station'
          WHEN travel_time IS NULL THEN 'travel_time'
        END AS reason FROM d)
SELECT source_file, CAST(sum(n) AS BIGINT) AS records,
       CAST(sum(n) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid,
       CAST(COALESCE(sum(n) FILTER (WHERE reason IS NOT NULL), 0) AS BIGINT) AS invalid,
       CAST(COALESCE(sum(n) FILTER (WHERE reason = 'date'), 0) AS BIGINT) AS bad_date,
       CAST(COALESCE(sum(n) FILTER (WHERE reason IN ('age_range', 'user_type')), 0) AS BIGINT) AS missing_code,
       CAST(COALESCE(sum(n) FILTER (WHERE reason IN ('start_station', 'end_station')), 0) AS BIGINT) AS missing_station,
       CAST(COALESCE(sum(n) FILTER (WHERE reason = 'travel_time'), 0) AS BIGINT) AS missing_duration,
       CAST(sum(n - 1) AS BIGINT) AS repeated
FROM r GROUP BY source_file
"""
DURATION_OUTLIERS_SQL = f"""
WITH t AS ({VALID_TRIPS_SQL}),
ranked AS (SELECT start_station, end_station, travel_time_s,
                  row_number() OVER (PARTITION BY start_station, end_station ORDER BY travel_time_s) AS rn,
                  count(*) OVER (PARTITION BY start_station, end_station) AS n FROM t),
q AS (SELECT start_station, end_station, max(n) AS n,
             min(travel_time_s) FILTER (WHERE rn >= ceil(0.25 * n)) AS q1,
             min(travel_time_s) FILTER (WHERE rn >= ceil(0.75 * n)) AS q3
      FROM ranked GROUP BY start_station, end_station HAVING max(n) >= 20)
SELECT t.start_station, t.end_station, t.trip_date, t.travel_time_s,
       CASE WHEN t.travel_time_s <= 0 THEN 'non_positive' WHEN t.travel_time_s > 86400 THEN 'too_long'
            WHEN q.n IS NOT NULL AND t.travel_time_s > q.q3 + 3.0 * (q.q3 - q.q1) THEN 'route' END AS reason
FROM t LEFT JOIN q ON q.start_station = t.start_station AND q.end_station = t.end_station
WHERE t.travel_time_s <= 0 OR t.travel_time_s > 86400
   OR (q.n IS NOT NULL AND t.travel_time_s > q.q3 + 3.0 * (q.q3 - q.q1))
"""
TRIPS_BY_ZIP_CODE_SQL = f"""
SELECT year, CASE WHEN regexp_full_match(regexp_replace(COALESCE(zip_code, ''), '\\s', '', 'g'), '[0-9]{{5}}')
                  THEN regexp_replace(zip_code, '\\s', '', 'g') ELSE 'unknown' END AS zip, count(*) AS trips
FROM ({CALENDAR_TRIPS_SQL}) c GROUP BY ALL
"""
STATION_NAME_CONFLICTS_SQL = """
SELECT id, norm_name, count(*) OVER (PARTITION BY norm_name) AS stations FROM (
  SELECT id, lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g'))) AS norm_name FROM bike_stations
) n QUALIFY count(*) OVER (PARTITION BY norm_name) > 1
"""
