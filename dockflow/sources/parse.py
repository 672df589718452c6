"""Validation and typing of raw trip records.

A raw record becomes a trip when its age range, user type, both stations, duration and
departure date are all present and readable. Codes outside their domains, unknown stations
and odd durations stay valid: they are facts of the feed, counted by the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.calendar import date_sql, hour_sql
from dockflow.schema import TRIP_COLUMNS

# Validation checks in the order they are reported; the first failing one is the reason.
REASONS = ["date", "age_range", "user_type", "start_station", "end_station", "travel_time"]

# SQL of each typed trip column over a raw record (raw schema, see ``RAW_SCHEMA``).
TYPED_SQL = {
    "age_range": "CAST(ageRange AS INT)",
    "user_day_code": "user_day_code",
    "start_station": "CAST(idunplug_station AS BIGINT)",
    "end_station": "CAST(idplug_station AS BIGINT)",
    "trip_date": date_sql("unplug_hourTime"),
    "travel_time_s": "CAST(travel_time AS BIGINT)",
    "user_type": "CAST(user_type AS INT)",
}

# Lineage kept next to the trip columns: record id, file, hour as written, raw postal code.
LINEAGE_SQL = {
    "record_id": "_id",
    "source_file": "source_file",
    "hour": hour_sql("unplug_hourTime"),
    "zip_code": "zip_code",
    "departure_text": "unplug_hourTime",
}

# Typed column tested by each check.
_CHECKED = {
    "date": "trip_date",
    "age_range": "age_range",
    "user_type": "user_type",
    "start_station": "start_station",
    "end_station": "end_station",
    "travel_time": "travel_time_s",
}

REASON_SQL = "CASE " + " ".join(f"WHEN {_CHECKED[r]} IS NULL THEN '{r}'" for r in REASONS) + " END"
VALID_SQL = " AND ".join(f"{c} IS NOT NULL" for c in _CHECKED.values())


def _typed(raw: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    cols = {**TYPED_SQL, **(extra if extra is not None else LINEAGE_SQL)}
    return raw.selectExpr(*[f"{sql} AS {name}" for name, sql in cols.items()])


def validate(raw: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Typed records with lineage and ``reason`` (NULL when valid).

    Besides the seven trip columns this keeps ``record_id``, ``source_file``, the departure
    ``hour`` as written, the raw ``zip_code`` and ``departure_text``; unused columns are
    pruned by the optimizer, so a query reading two columns scans only those it needs.
    ``extra`` adds columns, given as SQL over the raw record.
    """
    return _typed(raw, {**LINEAGE_SQL, **(extra or {})}).selectExpr("*", f"{REASON_SQL} AS reason")


def parse_trips(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid trips of ``raw`` with the columns of :func:`validate` minus ``reason``.

    ``on_error="drop"`` leaves invalid records out (they belong to the quarantine);
    ``on_error="fail"`` stops the job on the first invalid record.
    """
    typed = _typed(raw)
    if on_error == "drop":
        return typed.filter(VALID_SQL)
    if on_error == "fail":
        # raise_error sits in the filter itself, because a projected but unused column
        # holding it would be pruned away.
        return typed.filter(
            f"CASE WHEN {VALID_SQL} THEN TRUE ELSE CAST(raise_error(concat('invalid trip record ', "
            "coalesce(record_id, '<no id>'), ' in ', coalesce(source_file, '<unknown file>'), ': ', "
            f"{REASON_SQL})) AS BOOLEAN) END"
        )
    raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")


def trips(raw: DataFrame) -> DataFrame:
    """Only the seven parsed trip columns of the valid records."""
    return parse_trips(raw).select(*TRIP_COLUMNS)


def quarantine(raw: DataFrame) -> DataFrame:
    """Every invalid record with its file and the first failing check."""
    extra = {"record_id": "_id", "source_file": "source_file"}
    return (
        _typed(raw, extra)
        .selectExpr("source_file", "record_id", f"{REASON_SQL} AS reason")
        .filter(F.col("reason").isNotNull())
    )


# DuckDB statement of the validation rule over the raw table ``trip_records``: the valid
# records with the typed trip columns and the lineage columns used by other statements.
VALID_TRIPS_SQL = """
SELECT * FROM (
  SELECT CAST(ageRange AS INTEGER) AS age_range,
         user_day_code,
         CAST(idunplug_station AS BIGINT) AS start_station,
         CAST(idplug_station AS BIGINT) AS end_station,
         CASE WHEN regexp_full_match(substr(unplug_hourTime, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(unplug_hourTime, 1, 10), '%Y-%m-%d') AS DATE) END AS trip_date,
         CAST(travel_time AS BIGINT) AS travel_time_s,
         CAST(user_type AS INTEGER) AS user_type,
         _id AS record_id,
         source_file,
         CASE WHEN regexp_full_match(substr(unplug_hourTime, 12, 2), '([01][0-9]|2[0-3])')
              THEN CAST(substr(unplug_hourTime, 12, 2) AS INTEGER) END AS hour,
         zip_code,
         unplug_hourTime AS departure_text
  FROM trip_records
) t
WHERE trip_date IS NOT NULL AND age_range IS NOT NULL AND user_type IS NOT NULL
  AND start_station IS NOT NULL AND end_station IS NOT NULL AND travel_time_s IS NOT NULL
"""

# The valid trips with calendar columns, as the statements of the reports use them.
CALENDAR_TRIPS_SQL = f"""
SELECT *, CAST(isodow(trip_date) - 1 AS INTEGER) AS weekday,
       CAST(day(trip_date) AS INTEGER) AS day,
       CAST(month(trip_date) AS INTEGER) AS month,
       CAST(year(trip_date) AS INTEGER) AS year
FROM ({VALID_TRIPS_SQL}) v
"""

INGEST_TRIP_FILES_SQL = f"""
SELECT age_range, user_day_code, start_station, end_station, trip_date, travel_time_s,
       user_type, year, month, source_file
FROM ({CALENDAR_TRIPS_SQL}) c
"""

QUARANTINE_INVALID_TRIPS_SQL = """
SELECT source_file, record_id, reason FROM (
  SELECT source_file, _id AS record_id,
    CASE
      WHEN unplug_hourTime IS NULL
        OR NOT regexp_full_match(substr(unplug_hourTime, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        OR try_strptime(substr(unplug_hourTime, 1, 10), '%Y-%m-%d') IS NULL THEN 'date'
      WHEN ageRange IS NULL THEN 'age_range'
      WHEN user_type IS NULL THEN 'user_type'
      WHEN idunplug_station IS NULL THEN 'start_station'
      WHEN idplug_station IS NULL THEN 'end_station'
      WHEN travel_time IS NULL THEN 'travel_time'
    END AS reason
  FROM trip_records
) q WHERE reason IS NOT NULL
"""
